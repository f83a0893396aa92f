"""Customer cluster assignments, stored in long format as ``(customer_id, labeling, label)``.

One table holds any number of labelings, whether fitted or manually assigned, so each operator
processes all of them in one pass. Label -1 marks noise: a customer not assigned to any cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import percent

NOISE_LABEL = -1
CLUSTER_KEYS = ("labeling", "label")


def drop_noise(df: DataFrame) -> DataFrame:
    """Filter out rows labelled as noise."""
    return df.filter(f"label != {NOISE_LABEL}")


def join_labels(
    customers: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to their labels.

    Forces a sort-merge join: both sides scale with the number of customers, and labels compress
    so well that Spark would underestimate their size and broadcast millions of rows.
    """
    return customers.join(labels.hint("merge"), "customer_id", how)


def union_labelings(
    assignments: Mapping[str, DataFrame], columns: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Union named DataFrames with a ``cluster_id`` into one label table, keeping the given columns."""
    label_dfs = (
        df.select(
            *columns, F.lit(name).alias("labeling"), F.col("cluster_id").alias("label")
        )
        for name, df in assignments.items()
    )
    return reduce(DataFrame.unionByName, label_dfs)


def pivot_labels(labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per labelled customer, with a column for each named labeling."""
    labeling = F.col("labeling")
    return (
        labels.filter(labeling.isin(*names))
        .groupBy("customer_id")
        .agg(
            *(
                F.max(F.when(labeling == name, F.col("label"))).alias(name)
                for name in names
            )
        )
    )


def sizes(labels: DataFrame) -> DataFrame:
    """Return ``n_customers`` per labeling and label, including noise."""
    return labels.groupBy(*CLUSTER_KEYS).agg(F.count("*").alias("n_customers"))


def compute_coverage(cluster_sizes: DataFrame, *sum_columns: str) -> DataFrame:
    """Aggregate the output of ``sizes`` into customer, cluster and noise counts per labeling.

    ``scorable`` requires at least two clusters and more members than clusters. Any ``sum_columns`` are also summed.
    """
    counts = cluster_sizes.groupBy("labeling").agg(
        F.sum("n_customers").alias("n_customers"),
        F.expr(
            f"int(count_if(label != {NOISE_LABEL} AND n_customers > 0)) AS n_clusters"
        ),
        F.expr(f"sum(if(label = {NOISE_LABEL}, n_customers, 0)) AS n_noise"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return counts.select(
        "labeling",
        "n_customers",
        "n_clusters",
        "n_noise",
        percent("n_noise", "n_customers", 1).alias("noise_pct"),
        *sum_columns,
        F.expr("n_clusters >= 2 AND n_clusters < n_customers - n_noise AS scorable"),
    )


def build_noise_report(labels: DataFrame, customers: DataFrame) -> DataFrame:
    """Run ``compute_coverage`` for the given distinct customers, counting labels with no match as ``n_unmatched``."""
    joined = join_labels(
        customers.selectExpr("customer_id", "true AS known"), labels, "right"
    )
    counts = joined.groupBy(*CLUSTER_KEYS).agg(
        F.count("known").alias("n_customers"),
        F.expr("count(*) - count(known) AS n_unmatched"),
    )
    return compute_coverage(counts, "n_unmatched")
