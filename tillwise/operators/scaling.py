"""Feature scaling for RFM values: a log transform, then robust scaling.

Frequency and spend have long tails, so they are compressed with ``ln(1 + x)``. Every feature is
then centered on its median and divided by its interquartile range, both robust to outliers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import double_literal
from tillwise.functions.geometry import AXES
from tillwise.operators import quantiles
from tillwise.operators.rfm import FEATURES
from tillwise.runtime import broadcast_if_small, checkpoint, create_local_dataframe

SCALED = tuple(f"{name}_scaled" for name in FEATURES)
CENTER_COLUMNS = tuple(f"{name}_center" for name in FEATURES)
SCALE_COLUMNS = tuple(f"{name}_scale" for name in FEATURES)
SCALER_SCHEMA = "feature string, n_customers bigint, center double, q25 double, q75 double, scale double"


def log_transform_sql(suffix: str = "") -> dict[str, str]:
    """Return SQL for each feature after the log transform, reading the columns ``<feature><suffix>``."""
    return {
        "recency": f"double(recency{suffix})",
        "frequency": f"log1p(frequency{suffix})",
        "monetary": f"log1p(monetary{suffix})",
    }


def log_transform(rfm: DataFrame) -> DataFrame:
    """Apply ``log1p`` to frequency and monetary value, and cast recency to double."""
    return rfm.withColumns(
        {name: F.expr(sql) for name, sql in log_transform_sql().items()}
    )


def scaled_point_sql(
    centers: Iterable[str] = CENTER_COLUMNS,
    scales: Iterable[str] = SCALE_COLUMNS,
    suffix: str = "",
) -> list[str]:
    """Return SQL for the three scaled features, given SQL for each feature's center and scale."""
    terms = zip(log_transform_sql(suffix).values(), centers, scales)
    return [f"({value} - {center}) / {scale}" for value, center, scale in terms]


@dataclass(frozen=True)
class RobustScaler:
    """A median/IQR scaler holding each transformed feature's quartiles; empty if fitted on no customers."""

    n_customers: int
    quartiles: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, rfm: DataFrame) -> RobustScaler:
        """Fit with exact quartiles. ``rfm`` is scanned a few times, so it should be materialised."""
        values = log_transform(rfm).unpivot([], list(FEATURES), "column_name", "value")
        feature_stats = quantiles.compute_column_quantiles(
            values.selectExpr("*", "1L AS n_rows")
        )
        if not feature_stats:
            return cls(0, {})
        return cls(
            feature_stats[FEATURES[0]].n_values,
            {name: feature_stats[name].quantiles for name in FEATURES},
        )

    @classmethod
    def fit_approximately(cls, rfm: DataFrame) -> RobustScaler:
        """Fit with approximate quartiles, in a single scan."""
        quartiles_sql = map(
            quantiles.approximate_quartiles, log_transform_sql().values()
        )
        n_customers, *quartiles = rfm.selectExpr("count(*)", *quartiles_sql).first()
        return cls(n_customers, dict(zip(FEATURES, quartiles)) if n_customers else {})

    @classmethod
    def from_frame(cls, scaler_df: DataFrame) -> RobustScaler:
        """Restore a scaler from a DataFrame produced by ``to_frame``."""
        rows = scaler_df.take(len(FEATURES))
        quartiles = {row.feature: [row.q25, row.center, row.q75] for row in rows}
        return cls(rows[0].n_customers if rows else 0, quartiles)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the scaler to a DataFrame with one row per feature, for storage."""
        rows = [
            (name, self.n_customers, q50, q25, q75, self.scale(name))
            for name, (q25, q50, q75) in self.quartiles.items()
        ]
        return create_local_dataframe(spark, rows, SCALER_SCHEMA)

    def center(self, feature: str) -> float:
        """Return the feature's median, or 0 if the scaler is empty."""
        return self.quartiles[feature][1] if self.quartiles else 0.0

    def scale(self, feature: str) -> float:
        """Return the feature's interquartile range, or 1 if it is zero."""
        q25, _, q75 = self.quartiles.get(feature, (0.0, 0.0, 0.0))
        return (q75 - q25) or 1.0

    def transform(self, rfm: DataFrame) -> DataFrame:
        """Add the three ``*_scaled`` columns."""
        centers = [double_literal(self.center(name)) for name in FEATURES]
        scaled_sql = scaled_point_sql(
            centers, [double_literal(self.scale(name)) for name in FEATURES]
        )
        return rfm.selectExpr(
            "*", *(f"{sql} AS {name}" for sql, name in zip(scaled_sql, SCALED))
        )


def scale(rfm: DataFrame) -> DataFrame:
    """Fit a scaler on ``rfm`` and return the feature table: RFM plus the ``*_scaled`` columns."""
    return RobustScaler.fit(rfm).transform(rfm)


def scale_by_group(rfm: DataFrame, key: str) -> DataFrame:
    """Scale each group of ``key`` by its own quartiles. Supports any number of groups."""
    value_counts = (
        log_transform(rfm)
        .unpivot(key, list(FEATURES), "feature", "value")
        .groupBy(key, "feature", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    scalers = (
        quantiles.compute_grouped_quantiles(value_counts, [key, "feature"])
        .groupBy(key)
        .pivot("feature", list(FEATURES))
        .agg(
            F.max("q50").alias("center"),
            F.max(F.expr("if(q75 = q25, 1D, q75 - q25)")).alias("scale"),
        )
    )
    scaled_sql = (f"{sql} AS {name}" for sql, name in zip(scaled_point_sql(), SCALED))
    return rfm.join(broadcast_if_small(checkpoint(scalers)), key).selectExpr(
        *rfm.columns, *scaled_sql
    )


def as_points(features: DataFrame) -> DataFrame:
    """Rename the scaled columns to ``x``, ``y`` and ``z``, the input format of all clustering algorithms.

    Distances to an infinite coordinate are meaningless, so evaluating one fails the job.
    """
    error_sql = "raise_error(concat('Customer ', customer_id, ' has an infinite spend and cannot be clustered.'))"
    coordinates = {
        axis: F.expr(f"if({name} < double('inf'), {name}, {error_sql})")
        for axis, name in zip(AXES, SCALED)
    }
    return features.withColumns(coordinates).drop(*SCALED)
