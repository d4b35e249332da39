"""Arguments and exit codes: 0 for success, 1 if the data failed a check, 2 for a wrong call."""

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

import cartilha
from cartilha.cli import commands
from cartilha.domain import REPORT_YEAR
from cartilha.errors import CheckFailed
from cartilha.plans.analyses.export import ANALYSES
from cartilha.plans.privacy.classification import Sensitivity
from cartilha.plans.quality.gate import Coverage
from cartilha.registry import QUERIES
from cartilha.sources.schemas import RAW_TABLES
from cartilha.streaming.consumer import FILES_PER_BATCH
from cartilha.streaming.jobs import JOBS

log = logging.getLogger(__name__)


def _pair(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _lake(parser: ArgumentParser, required: bool = True) -> None:
    root = os.environ.get("CARTILHA_LAKE")
    parser.add_argument(
        "--lake", default=root, required=required and not root, help="lake root"
    )
    environment = os.environ.get("CARTILHA_ENV", "dev")
    parser.add_argument(
        "--env", default=environment, help="prefix of the catalog databases"
    )


def _optional_lake(parser: ArgumentParser) -> None:
    _lake(parser, required=False)


def _source(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument("--source", help="folder of Parquet tables")
    either.add_argument("--connector", help="Spark data source format, such as jdbc")
    parser.add_argument(
        "--option",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="connector option, in which {table} stands for the table's name",
    )


def _states(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--states", help="folder with an estados table (default: built in)"
    )


def _corrected(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--corrected", action="store_true", help="apply what `correct` took in"
    )
    _states(parser)


def _origin(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from-lake", help="lake to read from (default: the one written to)"
    )


def _layout(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--partition-students", action="store_true", help="by state within a year"
    )


def _coverage(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--expect-municipalities", type=int, default=Coverage().municipalities
    )
    parser.add_argument("--expect-years", type=int, default=Coverage().years)


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result (default: show the first rows)"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartilha", description=cartilha.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Namespace], None], *options: Callable) -> ArgumentParser:
        name = run.__name__.removeprefix("run_")
        text = commands.summary(run)
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(run=run)
        for add_options in options:
            add_options(subparser)
        return subparser

    command(commands.run_preview, _source, _output).add_argument("table")

    ingest = command(commands.run_ingest, _source, _lake)
    ingest.add_argument(
        "--tables", nargs="+", default=RAW_TABLES, help="names in the source"
    )
    ingest.add_argument(
        "--folder", type=_pair, action="append", default=[], metavar="TABLE=FOLDER"
    )
    ingest.add_argument(
        "--keep-history", action="store_true", help="also append to the history"
    )

    command(commands.run_audit, _lake, _output)
    command(commands.run_catalog, _lake)

    validate = command(commands.run_validate, _lake, _output)
    validate.add_argument(
        "--fallback", nargs="+", default=[], help="folders to try after the lake"
    )

    silver = command(commands.run_silver, _lake, _origin, _states, _layout)
    silver.add_argument("--input", choices=["folder", "catalog"], default="folder")

    command(commands.run_reload, _lake, _states).add_argument("year", type=int)

    quality = command(commands.run_quality, _lake, _states, _coverage)
    quality.add_argument(
        "--raw-database", help="read this database instead of the folders"
    )
    quality.add_argument(
        "--refined-database", help="read this database instead of the folders"
    )
    quality.add_argument(
        "--reports", help="folder for the report (default: in the lake)"
    )

    command(commands.run_gold, _lake, _origin, _states)
    command(commands.run_workflow, _lake, _states, _coverage, _layout)
    command(commands.run_repair, _source, _lake, _states)

    export = command(commands.run_export, _optional_lake, _corrected)
    export.add_argument(
        "analyses", nargs="*", choices=list(ANALYSES), metavar="ANALYSIS"
    )
    export.add_argument("--all", action="store_true")
    export.add_argument(
        "--output", help="folder for the exports (default: in the lake)"
    )

    sql = command(commands.run_sql, _lake, _corrected, _output)
    sql.add_argument("file", help="file that holds the statement")
    sql.add_argument("--layer", choices=list(commands.LAYER_TABLES), default="silver")

    release = command(commands.run_release, _lake)
    classes = [sensitivity.name.lower() for sensitivity in Sensitivity]
    release.add_argument(
        "--highest", choices=classes, default="public", help="class allowed"
    )

    forecast = command(commands.run_forecast, _lake, _output)
    forecast.add_argument("sources", nargs="+", type=_pair, metavar="NAME=PATH")
    forecast.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="the year to predict"
    )

    stream = command(commands.run_stream, _lake, _output)
    stream.add_argument("job", choices=list(JOBS))
    stream.add_argument(
        "--inbox", required=True, help="folder that event files arrive in"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--every", help="such as '1 minute' (default: stop once caught up)"
    )

    refresh = command(commands.run_refresh, _lake, _states, _output)
    refresh.add_argument(
        "--events", required=True, help="Parquet table of result corrections"
    )

    correct = command(commands.run_correct, _lake, _states)
    correct.add_argument(
        "--inbox", required=True, help="folder with a subfolder for each feed"
    )
    correct.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    command(commands.run_compact, _lake).add_argument(
        "job", choices=commands.COMPACTED_JOBS
    )

    query = command(commands.run_query, _optional_lake, _output)
    query.add_argument("name", nargs="?", choices=list(QUERIES), metavar="NAME")
    query.add_argument(
        "--data", help="folder of raw tables (default: the lake's raw layer)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(cartilha.__name__).setLevel(logging.INFO)
    try:
        args.run(args)
    except commands.UsageError as error:
        parser.error(str(error))
    except CheckFailed as error:
        log.error("%s", error)
        return 1
    return 0
