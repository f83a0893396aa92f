"""SQL expressions over points in the scaled feature space.

A point's coordinates ``x``, ``y`` and ``z`` are its scaled recency, frequency and monetary value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import double_literal

AXES = ("x", "y", "z")

# Widens a squared radius just enough that rounding error does not exclude points exactly on the boundary.
BOUNDARY_TOLERANCE_FACTOR = 1 + 1e-12


def coordinate_columns(prefix: str) -> list[str]:
    """Return the prefixed coordinate column names, such as ``a.x``, ``a.y`` and ``a.z``."""
    return [prefix + axis for axis in AXES]


def squared_distance(left: Sequence[str], right: Sequence[str]) -> str:
    """Build SQL for the squared Euclidean distance between two points given as coordinate expressions."""
    return (
        "("
        + " + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right))
        + ")"
    )


def squared_distances_to_centers(centers: Iterable[Sequence[float]]) -> str:
    """Build a SQL array of a point's squared distances to fixed centers."""
    return f"array({', '.join(squared_distance(AXES, [*map(double_literal, center)]) for center in centers)})"


def squared_distances_by_key(
    key: str, centers_by_key: Mapping[int, Iterable[Sequence[float]]]
) -> str:
    """Build SQL that applies ``squared_distances_to_centers`` to the centers for each row's ``key``."""
    cases = " ".join(
        f"WHEN {value}L THEN {squared_distances_to_centers(centers)}"
        for value, centers in centers_by_key.items()
    )
    return f"CASE {key} {cases} END" if centers_by_key else "array(0D)"


def mark_coordinates_non_nullable(points_df: DataFrame) -> DataFrame:
    """Mark the coordinate columns as non-nullable so that Spark omits null checks.

    With a null check at every step, the generated code for a dozen clusters is too large for the JVM to compile.
    """
    return points_df.withColumns(
        {axis: F.expr(f"coalesce({axis}, 0D)") for axis in AXES}
    )


def with_nearest_center(points_df: DataFrame, squared_distances: str) -> DataFrame:
    """Add the nearest center's zero-based index (``place``) and ``distance``, breaking ties by lowest index."""
    return (
        mark_coordinates_non_nullable(points_df)
        .selectExpr("*", f"{squared_distances} AS squares")
        .selectExpr(
            *points_df.columns,
            "int(array_position(squares, array_min(squares))) - 1 AS place",
            "sqrt(array_min(squares)) AS distance",
        )
    )
