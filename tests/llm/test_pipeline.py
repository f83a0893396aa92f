"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import Doc, create_docs_df, edge_case_docs, generate_text
from tillwise.runtime import create_local_dataframe, stage

# Synthetic address, not real PII.
EMAIL_ADDRESS = "someone.7@mail.example.com"


@pytest.fixture
def folder(spark, tmp_path):
    labels = create_local_dataframe(
        spark, [(i, 1, 0) for i in range(100)], "doc_id bigint, quality int, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_applies_its_transformation(spark, folder):
    clean_docs = [
        Doc(i, generate_text(150, i), source="abc"[i % 3]) for i in range(150)
    ]
    dirty_docs = [
        Doc(200, generate_text(150, 200).upper()),
        Doc(201, generate_text(150, 7) + " ta"),
    ]
    dirty_docs.append(Doc(202, f"{generate_text(150, 202)} {EMAIL_ADDRESS}"))
    docs = create_docs_df(spark, clean_docs + dirty_docs + edge_case_docs()).withColumn(
        "n_chars", F.lit(0).cast("bigint")
    )
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(stage_fn(spark, docs, folder))
        outputs.append(docs.collect())
    filtered, deduplicated, pseudonymized, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert set(range(150)) | {201, 202} <= set(filtered) and not {
        200,
        9000,
        9001,
        9002,
        9008,
    } & set(filtered)
    assert filtered - deduplicated == Counter([201, 9009])
    assert pseudonymized == deduplicated and all(
        EMAIL_ADDRESS not in row.text and row.n_chars == len(row.text)
        for row in outputs[2]
    )
    assert len({row.text for row in outputs[2]} - {row.text for row in outputs[1]}) == 1
    assert {row.text for row in outputs[3]} <= {
        row.text for row in outputs[2]
    } and mixed[0] == 2
    assert encoded == mixed and all(
        row.round_trip and row.n_tokens == len(row.ids) > 0 for row in outputs[4]
    )


@pytest.mark.parametrize(
    "function", [stage_fn for _, stage_fn in corpus_pipeline.STAGES[2:]]
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, folder, function):
    actual_ids = {
        row.doc_id
        for row in function(
            spark, create_docs_df(spark, edge_case_docs()), folder
        ).collect()
    }
    dropped_ids = (
        {9000, 9001, 9002} if function is corpus_pipeline.mix_sources else set()
    )
    assert actual_ids == {doc.doc_id for doc in edge_case_docs()} - dropped_ids


def test_encode_preserves_row_order_across_files(spark, folder):
    # Later files are larger, so Spark would read them first.
    docs = spark.range(0, 120, 1, 4).selectExpr(
        "id AS doc_id", "repeat('ta ', int(id * 9)) AS text", "'a' AS source"
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.encode(spark, stage(docs), folder).collect()
    ] == list(range(120))
    mixed = corpus_pipeline.mix_sources(spark, stage(docs), folder)
    expected = [row.doc_id for row in mixed.collect()]
    for df in (mixed, stage(mixed)):
        assert [
            row.doc_id for row in corpus_pipeline.encode(spark, df, folder).collect()
        ] == expected


def test_pipeline_handles_empty_corpus(spark, folder):
    create_docs_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert (
        result.columns == ["doc_id", "source", "ids", "n_tokens", "round_trip"]
        and result.collect() == []
    )
