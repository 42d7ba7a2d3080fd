"""Command-line interface: `python -m quarterhouse COMMAND ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.diagnostics import coverage, merges, values
from quarterhouse.jobs import ingest, load, maintenance, retention, serving, update
from quarterhouse.jobs import queries as jobs
from quarterhouse.jobs.task_log import TaskLog
from quarterhouse.models import queries as models
from quarterhouse.operators.unions import union_strict
from quarterhouse.plans import tables
from quarterhouse.plans.buckets import bucket_facts
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.quality import queries as quality
from quarterhouse.quality.audits import snapshot_totals
from quarterhouse.quality.ingests import bronze_snapshot_stats, file_histories
from quarterhouse.reports import queries as reports
from quarterhouse.session import build_session
from quarterhouse.sources import landing
from quarterhouse.streaming.feeds import STREAM_SPECS, WAREHOUSE_STREAM_SPEC
from quarterhouse.streaming.landing import start_bronze


def get_public_functions(*modules) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = get_public_functions(reports, quality, models, values, coverage, merges)
JOBS = get_public_functions(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        streams = {name: spec.starter for name, spec in STREAM_SPECS.items()}
        for command, functions in {
            "build": JOBS,
            "report": REPORTS,
            "stream": streams,
        }.items():
            for name, function in functions.items():
                print(f"{command} {name}: {inspect.getdoc(function).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterhouse").setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.check(_read_manifest(spark, options.manifest), options.landing_dir)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    manifest = _read_manifest(spark, options.manifest)
    if options.complete_cities_only:
        manifest = landing.filter_complete_cities(manifest, options.landing_dir)
    job = (
        update.update_warehouse if options.command == "update" else load.load_warehouse
    )
    warehouse = job(
        options.landing_dir, manifest, options.warehouse_dir, options.wave_files
    )
    return load.get_table_status(warehouse)


def _files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return file_histories(Warehouse(spark, options.warehouse_dir))


def _retire(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse_dir)
    retention.retire_snapshots(warehouse, options.oldest_kept_quarter)
    return retention.count_stored_rows(warehouse)


def _layout(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse_dir)
    return union_strict(
        maintenance.describe_file_layout(warehouse, spec)
        for spec in tables.CLUSTERED_SPECS
    )


def _bucket(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse_dir)
    bucket_facts(warehouse, options.buckets)
    return maintenance.superseded_folders(warehouse)


def _quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return TaskLog(Warehouse(spark, options.warehouse_dir)).figures()


def _malformed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    manifest = _read_manifest(spark, options.manifest)
    pending_files = landing.Delivery.expected(manifest, options.landing_dir)
    return ingest.store_malformed_records(
        Warehouse(spark, options.warehouse_dir), pending_files
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    read_manifest = partial(_read_manifest, spark, options.manifest)
    warehouse = Warehouse(spark, options.warehouse_dir)
    start_bronze(
        options.landing_dir, read_manifest, warehouse, options.every
    ).awaitTermination()
    return bronze_snapshot_stats(warehouse)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    spec = STREAM_SPECS[options.name]
    warehouse = Warehouse(spark, options.warehouse_dir)
    spec.start(options.incoming_dir, warehouse, options.every).awaitTermination()
    return warehouse.read_or_empty(spec.maintains)


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse_dir)
    WAREHOUSE_STREAM_SPEC.start(
        options.incoming_dir, warehouse, options.every
    ).awaitTermination()
    return snapshot_totals(warehouse)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return maintenance.superseded_folders(Warehouse(spark, options.warehouse_dir))


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return JOBS[options.name](spark, options.data_dir, options.warehouse_dir)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return REPORTS[options.name](spark, options.data_dir)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    serving.register_views(Warehouse(spark, options.warehouse_dir))
    return spark.sql(options.statement)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    df = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return df.select("city", "quarter_label")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="quarterhouse")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every job, report and stream")

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        *positionals: str,
        names: Sequence[str] = (),
    ):
        command = commands.add_parser(name, parents=[common], help=summary)
        command.set_defaults(run=handler)
        if names:
            command.add_argument("name", choices=names, metavar="name")
        for positional in positionals:
            command.add_argument(positional)
        return command

    landing_args = ("landing_dir", "manifest")
    check = add_command(
        "check", _check, "hold a landing folder against a manifest", *landing_args
    )
    for flag, function, summary in (
        ("--headers", landing.header_drift, "check columns instead of presence"),
        (
            "--changes",
            landing.header_changes,
            "compare each header with its city's previous one",
        ),
        (
            "--contents",
            landing.check_contents,
            "read every file to its end to find damage",
        ),
    ):
        check.add_argument(
            flag, dest="check", action="store_const", const=function, help=summary
        )
    check.set_defaults(check=landing.check_manifest)
    load_commands = {
        "load": "run or resume the whole load",
        "update": "load new and republished files",
    }
    for name, summary in load_commands.items():
        command = add_command(name, _load, summary, *landing_args, "warehouse_dir")
        command.add_argument(
            "--complete-cities-only",
            action="store_true",
            help="leave out cities that lack a file",
        )
        command.add_argument(
            "--wave-files", type=int, help="files to parse between save points"
        )
    add_command(
        "files", _files, "show how the ingest of each file has gone", "warehouse_dir"
    )
    add_command(
        "quality",
        _quality,
        "show the quality figures of loads and updates",
        "warehouse_dir",
    )
    add_command(
        "retire",
        _retire,
        "drop older snapshots",
        "warehouse_dir",
        "oldest_kept_quarter",
    )
    add_command(
        "layout", _layout, "show which partitions need compaction", "warehouse_dir"
    )
    bucket = add_command(
        "bucket",
        _bucket,
        "copy both facts for joins without a shuffle",
        "warehouse_dir",
    )
    bucket.add_argument("--buckets", type=int, help="files for each fact")
    add_command(
        "malformed",
        _malformed,
        "keep records that misfit their header",
        *landing_args,
        "warehouse_dir",
    )
    add_command(
        "superseded",
        _superseded,
        "list the folders that no table uses any more",
        "warehouse_dir",
    )
    add_command(
        "build",
        _build,
        "run one job on bronze data",
        "data_dir",
        "warehouse_dir",
        names=[*JOBS],
    )
    add_command(
        "report", _report, "run a report, check or model", "data_dir", names=[*REPORTS]
    )
    add_command("sql", _sql, "query a warehouse's views", "warehouse_dir", "statement")
    stream_args = ("incoming_dir", "warehouse_dir")
    for command in (
        add_command(
            "watch",
            _watch,
            "add files to bronze as they land",
            *landing_args,
            "warehouse_dir",
        ),
        add_command(
            "follow",
            _follow,
            "keep a loaded warehouse current as rows arrive",
            *stream_args,
        ),
        add_command(
            "stream",
            _stream,
            "keep a table current as rows arrive",
            *stream_args,
            names=[*STREAM_SPECS],
        ),
    ):
        command.add_argument(
            "--every", help='keep running at an interval such as "10 minutes"'
        )
    return parser
