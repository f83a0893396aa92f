"""Column expressions and joins shared by the corpus operators. All of them run entirely in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ("doc_id", "text_tag")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns: the id, and a hash that distinguishes texts with the same id."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_tag"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a higher-order array function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def struct_array_literal(rows: Iterable[Sequence], ddl: str) -> Column:
    """Build a constant array of structs from a small collection of rows."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return F.from_json(
        F.lit(json.dumps(records)), ArrayType(schema), {"mode": "FAILFAST"}
    )


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it as one identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, overwriting any with the same names."""
    fields = F.inline(F.array(struct))
    field_names = df.select(fields).columns
    other_cols = df.drop(*field_names).columns
    input_order = [
        name for name in df.columns if name in other_cols or name in field_names
    ]
    return df.select(*map(quoted, other_cols), fields).select(
        *map(quoted, dict.fromkeys(input_order + field_names))
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``, overwriting any with the same names.

    ``keys`` are columns of ``df``, or expressions over it, whose names match columns of ``lookup_df``.
    The join is null-safe. Semi and anti joins add no columns.
    """
    key_names = df.select(*keys).columns
    left = df.select(*keys, F.struct("*").alias("_row")).alias("own")
    conditions = [
        F.col(f"own.{name}").eqNullSafe(F.col(f"other.{name}")) for name in key_names
    ]
    new_cols = [] if how in ("semi", "anti") else lookup_df.drop(*key_names).columns
    return left.join(lookup_df.alias("other"), conditions, how).select(
        *(f"own._row.{quoted(name)}" for name in df.drop(*new_cols).columns),
        *(f"other.{name}" for name in new_cols),
    )
