"""Per-file data quality checks for delivered exports. All checks take the output of ``parse_exports``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import parsing
from tillwise.sources.exports import HEADER, READABLE, cast_columns
from tillwise.sources.tables import LINE_COLUMNS

# Ordered from narrowest to widest. A column's inferred type is the widest that any of its values requires.
_TYPES = ("bigint", "double", "string")


def validate_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its status and, if readable, its total and malformed record counts."""
    counts = {
        "n_records": F.count("record_no"),
        "n_short": F.count_if(F.col("n_fields") < len(HEADER)),
        "n_bad_dates": F.count("record_no")
        - F.count(parsing.sale_time("invoice_date")),
    }
    return records.groupBy("file_id", "file_name", "status", "reason").agg(
        *(
            F.when(F.col("status") == READABLE, count).alias(name)
            for name, count in counts.items()
        )
    )


def _narrowest_type_index(name: str) -> Column:
    """Return the index in ``_TYPES`` of the narrowest type that can represent each value."""
    text = F.col(name)
    return (
        F.when(~text.rlike(parsing.DECIMAL_PATTERN), _TYPES.index("string"))
        .when(
            text.rlike(parsing.INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
            _TYPES.index("bigint"),
        )
        .otherwise(_TYPES.index("double"))
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer column types separately for each file to detect schema drift.

    Integer columns containing nulls are inferred as ``double``, matching tools without nullable integers.
    """
    column_stats = [
        F.struct(
            F.lit(header).alias("column_name"),
            F.get(F.lit(list(_TYPES)), F.max(_narrowest_type_index(name))).alias(
                "inferred_type"
            ),
            F.expr(f"count(*) - count({name}) AS n_nulls"),
        )
        for header, name in zip(HEADER, LINE_COLUMNS)
    ]
    return (
        records.filter("record_no IS NOT NULL")
        .groupBy("file_id")
        .agg(F.array(*column_stats).alias("columns"))
        .select("file_id", F.inline("columns"))
    )


def head_and_tail(records: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` records of each file, without duplicates where they overlap."""
    flagged = records.selectExpr(
        "*", f"record_no <= {n} AS in_head", f"record_no > n_records - {n} AS in_tail"
    )
    return cast_columns(flagged.filter("in_head OR in_tail")).select(
        "file_id", "record_no", "in_head", "in_tail", *LINE_COLUMNS
    )
