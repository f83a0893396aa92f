"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import physical_plan
from tillwise.runtime import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal or output columns, plus some that need quoting in SQL.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "_row",
        "own",
        "other",
        "text_tag",
        "digest",
        "size",
        "n_words",
        "kept",
        "ids",
        "score",
        "spans",
    ),
    *(
        "removed",
        "name",
        "node",
        "role",
        "trusted",
        "epoch",
        "level",
        "thresholds",
        "replacements",
        "a.b",
        "x y",
    ),
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    n_words: int,
    seed: int,
    syllables: Sequence[str] = ("ta", "ne", "ro", "mi", "lu", "ka", "so", "pe"),
) -> str:
    """Generate synthetic text with a Zipf-like word distribution and 12 words per line."""
    rng = random.Random(seed)
    ranks = (int(3000 ** rng.random()) for _ in range(n_words))
    tokens = ("".join(syllables[int(digit)] for digit in f"{rank:o}") for rank in ranks)
    return "".join(
        token + ("\n" if i % 12 == 11 else " ") for i, token in enumerate(tokens)
    ).strip()


def edge_case_docs() -> list[Doc]:
    """Return edge cases: nulls in every column; blank, Unicode and very long texts; duplicate rows and ids."""
    return [
        Doc(9000, None),
        Doc(9001, ""),
        Doc(9002, " \t\r\n\x0b\x0c "),
        Doc(None, generate_text(80, 9003)),
        Doc(9004, generate_text(80, 9004), None, None),
        Doc(9005, "naïve café \x00 😀😀 中文 x\x1cy İK 'll <|endoftext|>  \n\n end "),
        Doc(9006, generate_text(60_000, 9006)),
        Doc(9007, "z" * 50_000),
        Doc(9008, "la " * 5000),
        Doc(9009, generate_text(70, 9009)),
        Doc(9009, generate_text(70, 9009)),
        Doc(9009, generate_text(75, 9010)),
        Doc(None, None, None, None),
    ]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for name collisions."""
    df = create_local_dataframe(spark, docs, SCHEMA).repartition(n_partitions)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(
    result: DataFrame, replaced: Sequence[str] = ()
) -> None:
    preserved_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert {dtype for _, dtype in result.select(*preserved_cols).dtypes} == {"string"}


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(df))


def load_sample_docs(tables_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{tables_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def load_sample_quality_labels(tables_dir: str) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{tables_dir}/labels.parquet").to_pylist()
    }


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def min_component_ids(ids: Sequence[int], edges: Iterable[Sequence[int]]) -> list[int]:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    component_ids = list(ids)
    for left, right in edges:
        if component_ids[left] != component_ids[right]:
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids
