"""Customer segmentation on Apache Spark: from raw till exports to named, scored segments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import scaling
from tillwise.operators.summary import GridSummary
from tillwise.plans import diagnostics, exploration, features, ingest, segmentation
from tillwise.queries.catalog import discover_queries
from tillwise.runtime import build_session
from tillwise.settings import ALGORITHMS, DEFAULTS, Settings
from tillwise.sinks.folder import OutputFolder
from tillwise.sources import csv_files
from tillwise.sources.tables import read_table

_SETTING_HELP = {
    "kmeans_k": "clusters for k-means",
    "ward_k": "clusters for Ward's method",
    "mixture_k": "components of the Gaussian mixture",
    "eps": "DBSCAN's radius",
    "min_points": "customers that a DBSCAN core needs within the radius",
    "min_k": "smallest cluster count of the sweeps",
    "max_k": "largest cluster count of the sweeps",
    "seed": "fixes the random starts and the dendrogram's sample",
    "dendrogram_size": "customers in the drawn dendrogram",
    "top_n": "countries in a ranking by revenue",
}


def _load_records(options: argparse.Namespace, out: OutputFolder) -> DataFrame:
    if options.tables:
        return ingest.load(read_table(out.spark, options.tables, "export_files"), out)
    dialect = options.delimiter, options.encoding
    if options.deliveries:
        return ingest.load(
            csv_files.read_deliveries(out.spark, options.deliveries, *dialect), out
        )
    return ingest.load_records(
        csv_files.read_csv(out.spark, options.csv, *dialect, options.date_format), out
    )


def _segment_sizes(segmented_df: DataFrame) -> DataFrame:
    return segmented_df.groupBy("cluster_id", "segment").count().orderBy("cluster_id")


def explore(options: argparse.Namespace, out: OutputFolder) -> DataFrame:
    """Profile every column of the raw exports."""
    return exploration.write_full_profile(_load_records(options, out), out)


def diagnose(options: argparse.Namespace, out: OutputFolder) -> DataFrame:
    """Build the features and the tables for choosing cluster counts and the density radius."""
    summary = GridSummary.of(
        scaling.as_points(features.build_from_records(_load_records(options, out), out))
    )
    return diagnostics.run(
        summary, options.settings, out.subfolder("diagnostics")
    ).sweep.orderBy("k")


def segment(options: argparse.Namespace, out: OutputFolder) -> DataFrame:
    """Run the whole job, from raw exports to named segments with all reports."""
    return _segment_sizes(
        segmentation.run(_load_records(options, out), out, options.settings)
    )


def resume(options: argparse.Namespace, out: OutputFolder) -> DataFrame:
    """Segment again with other settings, reusing the features stored in the output folder."""
    return _segment_sizes(
        segmentation.resume(
            lambda: ingest.to_invoice_lines(_load_records(options, out)),
            out,
            options.settings,
        )
    )


def query(options: argparse.Namespace, out: OutputFolder) -> DataFrame:
    """Run a named batch or streaming query on a folder of tables and store its result."""
    query_fn = discover_queries()[options.name]
    optional_args = {
        "output": out.root,
        "settings": options.settings,
        "interval": options.interval,
    }
    kwargs = {
        name: value
        for name, value in optional_args.items()
        if name in inspect.signature(query_fn).parameters
    }
    return out.write_table("result", query_fn(out.spark, options.tables, **kwargs))


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", metavar="PATH", help="large CSV files; a broken one fails the job"
    )
    source.add_argument(
        "--deliveries",
        metavar="PATH",
        help="many small CSV files; broken ones are set aside",
    )
    source.add_argument(
        "--tables", metavar="FOLDER", help="a folder that holds export_files.parquet"
    )
    parser.add_argument("--delimiter", default=",")
    parser.add_argument("--encoding", default="utf-8")
    date_format_help = "the Spark pattern of the dates in --csv files, such as 'd.M.yyyy H:mm' (ISO or month first)"
    parser.add_argument("--date-format", metavar="PATTERN", help=date_format_help)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    parser.add_argument(
        "--tables",
        metavar="FOLDER",
        required=True,
        help="the folder that holds the Parquet tables",
    )
    parser.add_argument(
        "--interval",
        help="keep a stream running, with a batch this often, such as '1 minute'",
    )


def _add_settings(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("clustering")
    group.add_argument(
        "--algorithm",
        choices=ALGORITHMS,
        default=DEFAULTS.algorithm,
        help="whose clusters are named",
    )
    group.add_argument(
        "--approximate-ward",
        dest="exact_ward",
        action="store_false",
        help="for very many customers",
    )
    for name, help_text in _SETTING_HELP.items():
        flag = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULTS, name)
        group.add_argument(
            flag, type=type(default), default=default, help=f"{help_text} ({default})"
        )


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message before Spark starts if they are invalid."""
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (explore, diagnose, segment, resume, query):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        (_add_query_options if job is query else _add_export_options)(subparser)
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="where tables and reports are written",
        )
        _add_settings(subparser)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)

    options = parser.parse_args(argv)
    try:
        options.settings = Settings(
            **{f.name: getattr(options, f.name, f.default) for f in fields(Settings)}
        )
    except ValueError as error:
        parser.error(str(error))
    if options.job is query:
        parameters = inspect.signature(discover_queries()[options.name]).parameters
        for name, default in (("settings", DEFAULTS), ("interval", None)):
            if name not in parameters and getattr(options, name) != default:
                parser.error(f"{options.name} takes no {name}")
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job and show the first rows of its result."""
    options.job(options, OutputFolder.at(spark, options.output)).show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI in its own Spark session."""
    options = parse_args(argv)
    if options.job is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, options)
