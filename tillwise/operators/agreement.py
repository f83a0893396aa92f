"""Pairwise agreement metrics for customer cluster labelings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.labelings import NOISE_LABEL
from tillwise.runtime import checkpoint

_PAIR_KEYS = ["labeling_a", "labeling_b"]
_VIEWS = ("a", "b", "both")
_TERM_EXPRESSIONS = {
    "clusters": "1",
    "pairs": "CAST(n AS DECIMAL(18)) * (n - 1)",
    "entropy": "n / n_compared * ln(n_compared / n)",
}


def build_contingency_table(labels: DataFrame) -> DataFrame:
    """Count the customers (``n``) per ``label_a`` and ``label_b`` for every pair of labelings.

    Expects one row per customer and labeling. Customers with identical labels across all labelings
    are aggregated before the labelings are paired.
    """
    customer_labels = F.sort_array(F.collect_list(F.struct("labeling", "label"))).alias(
        "own"
    )
    return (
        labels.groupBy("customer_id")
        .agg(customer_labels)
        .groupBy("own")
        .count()
        .selectExpr("*", "posexplode(own) AS (at, a)")
        .selectExpr("count", "a", "explode(slice(own, at + 2, size(own))) AS b")
        .groupBy(
            *(
                F.col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in ("labeling", "label")
                for side in "ab"
            )
        )
        .agg(F.sum("count").alias("n"))
    )


def compute_pairwise_agreement(labels: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index and normalized mutual information for each pair of labelings sharing a customer.

    Of the ``n_shared`` customers, both metrics use the ``n_compared`` that neither labeling marks as
    noise. They are null unless each labeling has at least two clusters among those customers.
    """
    contingency = checkpoint(build_contingency_table(labels))
    non_noise = f"label_a != {NOISE_LABEL} AND label_b != {NOISE_LABEL}"
    totals = contingency.groupBy(_PAIR_KEYS).agg(
        F.sum("n").alias("n_shared"),
        F.expr(f"sum(if({non_noise}, n, 0)) AS n_compared"),
    )
    # Each cell contributes to the marginal counts of both labelings and to the joint counts.
    stack_expr = "stack(3, 'a', label_a, 0, 'b', 0, label_b, 'both', label_a, label_b) AS (view, label_a, label_b)"
    groups = (
        contingency.filter(non_noise)
        .selectExpr(*_PAIR_KEYS, "n", stack_expr)
        .groupBy(*_PAIR_KEYS, "view", "label_a", "label_b")
    )
    sum_exprs = (
        f"sum(if(view = '{view}', {term}, 0)) AS {name}_{view}"
        for name, term in _TERM_EXPRESSIONS.items()
        for view in _VIEWS
    )
    pair_stats = (
        totals.join(groups.agg(F.sum("n").alias("n")), _PAIR_KEYS, "left")
        .groupBy(totals.columns)
        .agg(*map(F.expr, sum_exprs))
        .withColumn(
            "pairs", F.expr("CAST(n_compared AS DECIMAL(18)) * (n_compared - 1)")
        )
    )
    expected_disagreement = "(double(pairs_a) * (pairs - pairs_b) + double(pairs_b) * (pairs - pairs_a)) / pairs"
    metrics = {
        "adjusted_rand": f"1 - coalesce(try_divide(pairs_a + pairs_b - 2 * pairs_both, {expected_disagreement}), 0)",
        "normalized_mutual_info": "greatest(2 - 2 * entropy_both / (entropy_a + entropy_b), 0)",
    }
    metric_exprs = (
        f"if(least(clusters_a, clusters_b) >= 2, {sql}, NULL) AS {name}"
        for name, sql in metrics.items()
    )
    return pair_stats.selectExpr(*totals.columns, *metric_exprs)
