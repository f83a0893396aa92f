"""Test the command-line interface for the corpus queries."""

import pandas as pd
import pytest

from tillwise.llm import __main__ as command


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        command.parse_args(["--help"])
    assert (
        len(command.QUERIES) == 10
        and "Each document's licences" in capsys.readouterr().out
    )


def test_query_writes_result_to_parquet(spark, tables, tmp_path):
    command.run(
        spark,
        command.parse_args(
            ["source_mix", "--tables", tables, "--output", str(tmp_path)]
        ),
    )
    assert len(pd.read_parquet(tmp_path / "result")) == len(
        pd.read_parquet(f"{tables}/documents.parquet")
    )
