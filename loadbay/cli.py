"""Command-line interface for scheduled batch jobs. A failed job exits with a non-zero status."""

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.objects import DATA_PREFIX
from loadbay.plans import delivery, report_run, text_files, uploads
from loadbay.schemas import Manifest, manifest_from_json
from loadbay.session import get_session
from loadbay.sinks.tables import replace_table
from loadbay.sources.inbox import Inbox
from loadbay.streaming.files import publish_lines
from loadbay.streaming.runner import run_available_now


def _load_manifest(path: str) -> Manifest:
    return manifest_from_json(Path(path).read_text(encoding="utf-8"))


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"loadbay.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV dumps, export the result of a query over them, and deliver the dumps and the export."""
    query = (
        args.query.read_text(encoding="utf-8") if args.query else report_run.mean_scores
    )
    receipts_df = report_run.load_query_export(
        spark, args.root, args.database, args.manifest, query, args.destination
    )
    print(f"delivered {receipts_df.count()} files")


def _load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a table with the valid CSV files under a directory, and list invalid files in TABLE_rejected."""
    loaded_df = uploads.load_uploads(
        spark, args.folder, args.manifest[args.entry], args.table
    )
    print(
        f"loaded {loaded_df.count()} rows, rejected {spark.table(f'{args.table}_rejected').count()} files"
    )


def _text_to_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a table with the records from delimited text files that have a header."""
    print(
        f"loaded {text_files.text_to_table(spark, args.input, args.output, args.schema).count()} rows"
    )


def _text_to_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each line of the matching files as a separate message."""
    if args.checkpoint:
        inbox = Inbox(spark, args.input, f"{args.checkpoint}/announced")
        run_available_now(
            spark, publish_lines(inbox.arrivals(), args.topic), args.checkpoint
        )
    else:
        text_files.text_to_topic(spark, args.input, args.topic)


def _lines_to_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one JSON document per person record to a new directory."""
    text_files.lines_to_json(spark, args.input, args.folder)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver the CSV objects under a prefix to a flat directory, copying only missing or changed files."""
    if args.audit_only:
        files_by_outcome = delivery.audit_destination(
            spark, args.root, args.prefix, args.destination
        ).groupBy("status")
    else:
        files_by_outcome = delivery.resume_delivery(
            spark, args.root, args.prefix, args.destination
        ).groupBy("action")
    for outcome, n_files in sorted(files_by_outcome.count().collect()):
        print(f"{outcome}: {n_files}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over the landed datasets, and save its result or show the first rows."""
    result_df = args.name(spark, args.data_dir)
    if args.table:
        print(f"stored {replace_table(result_df, args.table).count()} rows")
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadbay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job_parser(name: str, handler) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    manifest_kwargs = {
        "required": True,
        "type": _load_manifest,
        "help": "local JSON file of table names and their fields",
    }
    input_kwargs = {"required": True, "help": "a file, a folder or a glob pattern"}

    command = add_job_parser("run-report", _run_report)
    command.add_argument(
        "--root", required=True, help="folder that holds data/<table>.csv"
    )
    command.add_argument("--database", required=True)
    command.add_argument("--manifest", **manifest_kwargs)
    command.add_argument(
        "--query", type=Path, help="local Spark SQL file (default: the score report)"
    )
    command.add_argument("--destination", required=True)

    command = add_job_parser("load-uploads", _load_uploads)
    command.add_argument("--folder", required=True)
    command.add_argument("--manifest", **manifest_kwargs)
    command.add_argument(
        "--entry", required=True, help="the manifest entry that the files follow"
    )
    command.add_argument("--table", required=True)

    command = add_job_parser("text-to-table", _text_to_table)
    command.add_argument("--input", **input_kwargs)
    command.add_argument(
        "--output", default=text_files.NAMES_TABLE, help="default: %(default)s"
    )
    command.add_argument(
        "--schema", default=text_files.NAMES_SCHEMA, help="a name:TYPE list"
    )

    command = add_job_parser("text-to-topic", _text_to_topic)
    command.add_argument("--input", **input_kwargs)
    command.add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )
    command.add_argument(
        "--checkpoint",
        help="keep progress in this folder, and publish only files not yet seen",
    )

    command = add_job_parser("lines-to-json", _lines_to_json)
    command.add_argument("--input", **input_kwargs)
    command.add_argument("--folder", required=True)

    command = add_job_parser("deliver", _deliver)
    command.add_argument("--root", required=True)
    command.add_argument("--prefix", default=DATA_PREFIX, help="default: %(default)s")
    command.add_argument("--destination", required=True)
    command.add_argument(
        "--audit-only",
        action="store_true",
        help="compare the two sides and write nothing",
    )

    command = add_job_parser("query", _query)
    command.add_argument(
        "name", type=_resolve_query, help="for example reports.scores.user_year_scores"
    )
    command.add_argument("--data-dir", required=True)
    command.add_argument("--table", help="replace this table with the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or get_session(), args)
