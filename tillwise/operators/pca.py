"""Principal component analysis (PCA) for plotting the three customer features in two dimensions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.columns import double_literal
from tillwise.functions.geometry import AXES
from tillwise.operators.labelings import NOISE_LABEL
from tillwise.runtime import create_local_dataframe

_COMPONENT_SCHEMA = (
    "component int, variance double, explained_pct double, "
    "recency_loading double, frequency_loading double, monetary_loading double"
)


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit-length components by descending variance, each signed so its largest-magnitude loading is positive."""

    n_points: int
    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, points: DataFrame, n_components: int = 2) -> PrincipalAxes:
        """Fit PCA by eigendecomposition of the 3 x 3 covariance matrix, computed in a single aggregation."""
        upper_indices = np.triu_indices(len(AXES))
        n_points, *moments = points.selectExpr(
            "count(*)",
            *(f"avg({axis})" for axis in AXES),
            *(f"covar_samp({AXES[i]}, {AXES[j]})" for i, j in zip(*upper_indices)),
        ).first()
        mean, upper_values = np.split(
            np.array([value or 0.0 for value in moments]), [len(AXES)]
        )
        covariance = np.zeros((len(AXES), len(AXES)))
        covariance[upper_indices] = upper_values
        variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        loadings = np.array(
            [
                axis * np.sign(max(axis, key=abs))
                for axis in eigenvectors.T[::-1][:n_components]
            ]
        )
        return cls(
            n_points,
            mean,
            loadings,
            variances[::-1][:n_components].clip(0),
            float(covariance.trace()),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per component with its variance, explained variance percentage and loadings."""
        rows = [
            (
                component,
                variance,
                100 * variance / self.total_variance if self.total_variance else None,
                *axis,
            )
            for component, (variance, axis) in enumerate(
                zip(self.variances, self.loadings), 1
            )
        ]
        return create_local_dataframe(
            spark, rows if self.n_points else [], _COMPONENT_SCHEMA
        )

    def project(self, points: DataFrame) -> DataFrame:
        """Project the mean-centred points onto the components, adding columns ``pc1``, ``pc2``, etc."""

        def projection_sql(axis: np.ndarray) -> str:
            terms = zip(AXES, map(double_literal, self.mean), map(double_literal, axis))
            return " + ".join(
                f"({name} - {mean}) * {loading}" for name, mean, loading in terms
            )

        return points.selectExpr(
            "*",
            *(
                f"{projection_sql(axis)} AS pc{i}"
                for i, axis in enumerate(self.loadings, 1)
            ),
        )

    def scatter(self, labelled: DataFrame) -> DataFrame:
        """Return scatter plot data: each labeling's customers on the first two components, with a legend entry."""
        legend = f"if(label = {NOISE_LABEL}, 'Noise', concat('C', label)) AS legend"
        return self.project(labelled).selectExpr(
            "labeling", "customer_id", "label", legend, "pc1", "pc2"
        )
