"""Command-line interface: one subcommand per job, ``load`` for CSV folders, and ``sql``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

import tillwise
from tillwise.jobs import discover_jobs
from tillwise.plans.loading.exports import load_exports
from tillwise.session import build_session
from tillwise.sources import catalog
from tillwise.sources.csv_splits import folder_lines
from tillwise.sources.warehouse import DEFAULT_NAME, LAYERS, Warehouse
from tillwise.streaming.runner import AVAILABLE_NOW, TriggerConfig

# Job parameters annotated with these types are exposed as CLI options.
_OPTION_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


class _RawLayer(dict):
    def __missing__(self, table: str) -> DataFrame:
        raise SystemExit(
            f"the warehouse's raw layer has no {table}: load it, or give a --source"
        )


def _run_job(options: Namespace, warehouse: Warehouse) -> DataFrame:
    parameters = inspect.signature(options.job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    job_kwargs["source"] = options.source or _RawLayer(warehouse.layer("raw"))
    if "warehouse" in parameters:
        job_kwargs["warehouse"] = warehouse
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(options.files_per_batch, options.every)
    return options.job(warehouse.spark, **job_kwargs)


def _run_load(options: Namespace, warehouse: Warehouse) -> DataFrame:
    if folder_lines(warehouse.spark, options.folder).isEmpty():
        raise SystemExit(f"there is no *.csv file under {options.folder}")
    summary_df = load_exports(options.folder, warehouse)
    return summary_df.select("table_name", "row_count", "files_loaded", "files_refused")


def _list_superseded(_options: Namespace, warehouse: Warehouse) -> DataFrame:
    tables = (table for layer in LAYERS for table in warehouse.tables(layer))
    folders = [
        (table, folder) for table in tables for folder in warehouse.superseded(table)
    ]
    return warehouse.spark.createDataFrame(folders, "table_name string, folder string")


def _run_sql(options: Namespace, warehouse: Warehouse) -> DataFrame:
    catalog.publish_tables(warehouse)
    return catalog.run_query(warehouse, options.statement, options.layer)


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", help="root folder of the stored tables; default: scratch"
    )
    parser.add_argument(
        "--name", default=DEFAULT_NAME, help="prefix of the catalog's namespaces"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    parameters = inspect.signature(job).parameters
    is_stream = "pace" in parameters
    parser.add_argument(
        "--source",
        required=is_stream,
        help="folder of Parquet tables; default: the raw layer",
    )
    for name, parameter in parameters.items():
        if converter := _OPTION_PARSERS.get(parameter.annotation):
            flag = "--" + name.replace("_", "-")
            help_text = "default: %(default)s"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
    if is_stream:
        parser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    parser.set_defaults(run=_run_job, job=job, writes="warehouse" in parameters)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwise", description=tillwise.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parents = [_build_common_parser()]

    load_parser = subparsers.add_parser(
        "load", parents=parents, help="Load CSV files into the raw layer."
    )
    load_parser.add_argument("folder", help="each file's name must mention its table")
    load_parser.set_defaults(run=_run_load, writes=True)

    sql_parser = subparsers.add_parser(
        "sql", parents=parents, help="Run Spark SQL on the warehouse."
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--layer", choices=LAYERS, default="raw", help="layer of bare table names"
    )
    sql_parser.set_defaults(run=_run_sql, writes=False)

    help_text = (
        "List the folders of old table versions, which a retention job may delete."
    )
    superseded_parser = subparsers.add_parser(
        "superseded", parents=parents, help=help_text
    )
    superseded_parser.set_defaults(run=_list_superseded, writes=False)

    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        summary = doc.partition("\n")[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=parents, help=summary, description=doc
        )
        job_parser.formatter_class = RawDescriptionHelpFormatter
        _add_job_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = build_session()
    if options.warehouse:
        warehouse = Warehouse(spark, options.warehouse, options.name)
    else:
        warehouse = Warehouse.scratch(spark)

    result_df = options.run(options, warehouse)
    if options.output:
        result_df.write.parquet(options.output, mode="errorifexists")
        result_df = spark.read.parquet(options.output)
    result_df.show(options.show, truncate=False)
    if options.warehouse and options.writes:
        catalog.publish_tables(warehouse)
