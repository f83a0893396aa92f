"""Test the command-line interface."""

import pandas as pd
import pytest

from tests import brute_force
from tests.support import HEADER_LINE, read_report
from tillwise import cli
from tillwise.settings import Settings


@pytest.fixture
def export(tmp_path):
    records = (
        f"{n},K1,Café,{1 + n % 7},{1 + n % 12}/{1 + n % 28}/2024 9:00,2.5,{n % 47},Home\n"
        for n in range(120)
    )
    (tmp_path / "till.csv").write_bytes(
        "".join([HEADER_LINE, *records]).encode("latin1")
    )
    return str(tmp_path / "till.csv")


def test_parses_options_into_settings():
    options = cli.parse_args(
        "segment --csv in --output out --eps 0.5 --ward-k 4 --algorithm GMM --approximate-ward".split()
    )
    assert options.settings == Settings(
        eps=0.5, ward_k=4, algorithm="GMM", exact_ward=False
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("segment --output out", "--csv"),
        ("segment --csv in --output out --kmeans-k 0", "kmeans_k must be positive"),
        ("diagnose --csv in --output out --min-k 9", "at most max_k"),
        ("query no_such --tables in --output out", "invalid choice"),
        ("query rfm_table --tables in --output out --eps 0.5", "takes no settings"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(arguments.split())
    assert complaint in capsys.readouterr().err


def test_list_prints_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["monthly_revenue"] == "Clean revenue per calendar month."
        and "points" not in descriptions
    )


def test_segment_csv_and_resume_with_different_settings(
    spark, export, tmp_path, capsys
):
    common_args = ["--encoding", "latin1", "--output", str(tmp_path / "out")]
    cli.run(
        spark,
        cli.parse_args(
            [
                "segment",
                "--csv",
                export,
                "--max-k",
                "3",
                "--algorithm",
                "GMM",
                *common_args,
            ]
        ),
    )
    assert "Occasional Buyers" in capsys.readouterr().out
    cli.run(
        spark,
        cli.parse_args(
            [
                "resume",
                "--csv",
                str(tmp_path / "gone.csv"),
                "--kmeans-k",
                "2",
                *common_args,
            ]
        ),
    )
    profile = read_report(tmp_path / "out" / "cluster_profile")
    assert len(profile) == 2 and profile.customer_count.sum() == 47
    for chart in ("cluster_sizes", "snake", "profile_heatmap"):
        assert set(read_report(tmp_path / "out" / "charts" / chart).cluster_id) == {
            0,
            1,
        }
    for table in ("labels", "charts/pca_scatter"):
        assert set(
            pd.read_parquet(tmp_path / "out" / table)
            .query("labeling == 'K-Means'")
            .label
        ) == {0, 1}
    assert (
        read_report(tmp_path / "out" / "algorithm_comparison")
        .set_index("algorithm")
        .n_clusters["K-Means"]
        == 2
    )


def test_explore_delivered_files(spark, export, tmp_path, capsys):
    cli.run(
        spark,
        cli.parse_args(
            [
                "explore",
                "--deliveries",
                export,
                "--encoding",
                "latin1",
                "--output",
                str(tmp_path),
            ]
        ),
    )
    assert "Café" in capsys.readouterr().out
    assert read_report(tmp_path / "shape").values.tolist() == [[120, 8]]


def test_query_command_writes_result(spark, tables, tmp_path):
    cli.run(
        spark,
        cli.parse_args(
            ["query", "top_countries", "--tables", tables, "--output", str(tmp_path)]
        ),
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "position",
        "country",
        "revenue",
        "revenue_text",
    ]


def test_query_command_applies_settings(spark, tables, history, tmp_path):
    def run_query(*args):
        cli.run(
            spark,
            cli.parse_args(
                ["query", *args, "--tables", tables, "--output", str(tmp_path)]
            ),
        )
        return pd.read_parquet(tmp_path / "result")

    dbscan_labels = (
        run_query("dbscan_clusters", "--eps", "0.5", "--min-points", "7")
        .sort_values("customer_id")
        .cluster_id
    )
    assert (dbscan_labels == brute_force.dbscan(history.points, 0.5, 7)[0]).all()
    kmeans_labels = (
        run_query("kmeans_clusters", "--kmeans-k", "5")
        .sort_values("customer_id")
        .cluster_id.values
    )
    best_inertia = brute_force.squared_error(
        history.points, brute_force.best_kmeans(history.points, 5)
    )
    assert (
        set(kmeans_labels) == set(range(5))
        and brute_force.squared_error(history.points, kmeans_labels)
        <= 1.02 * best_inertia
    )
    assert len(run_query("top_countries", "--top-n", "3")) == 3
    assert len(run_query("dendrogram_sample", "--dendrogram-size", "40")) == 39
