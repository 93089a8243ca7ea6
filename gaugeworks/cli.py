"""The command line: list and run jobs, fetch feeds, and keep and query a warehouse."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from gaugeworks.catalog import JOBS, SECTIONS
from gaugeworks.files import Location
from gaugeworks.marts import local_today
from gaugeworks.plans.fetching import LIVE_FEEDS, Run, fetch_live
from gaugeworks.plans.refresh import update_warehouse
from gaugeworks.plans.registers import import_reference_tables
from gaugeworks.plans.sql_views import create_views
from gaugeworks.session import build_session
from gaugeworks.sinks.table import find_superseded_folders

# Options of ``run`` that are forwarded to the job as keyword arguments of the same name.
_JOB_OPTIONS = (
    "output_dir as_of first_month last_month held_out_from every buckets".split()
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list(_: Namespace) -> None:
    for title, jobs in SECTIONS.items():
        print(title)
        for job in jobs:
            print(f"  {job.__name__:<34}{job.__doc__.splitlines()[0]}")


def _run(options: Namespace) -> None:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(options, name))
    }
    if unsupported := job_kwargs.keys() - job_params.keys():
        raise SystemExit(f"{options.job} takes no {', '.join(sorted(unsupported))}")
    if "as_of" in job_params:
        # A long-running stream must resolve the current date again for each micro-batch.
        job_kwargs.setdefault("as_of", None if options.every else local_today())
    result_df = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def _fetch(options: Namespace) -> None:
    pages_df = fetch_live(
        build_session(options.master),
        options.data_dir,
        options.output_dir,
        options.feed,
        Run(
            options.run_utc, options.network_id, options.first_month, options.last_month
        ),
        options.key_file.read_text(encoding="utf-8").strip(),
        options.max_parallel,
    )
    pages_df.groupBy("succeeded", "tries", "http_status").count().orderBy(
        "tries"
    ).show()


def _update(options: Namespace) -> None:
    spark = build_session(options.master)
    as_of = options.as_of or local_today()
    update_warehouse(spark, options.data_dir, options.output_dir, as_of).show(
        truncate=False
    )


def _registers(options: Namespace) -> None:
    dirs = (options.data_dir, options.output_dir)
    csv_paths = (options.districts, options.addresses)
    import_reference_tables(build_session(options.master), *dirs, *csv_paths).show(
        options.show
    )


def _superseded(options: Namespace) -> None:
    warehouse = Location(build_session(options.master), options.output_dir)
    layers = {"raw_data", "analytics", "live", "quarantine"}
    for layer in sorted(layers.intersection(warehouse.subfolders())):
        for path in find_superseded_folders(warehouse / layer, options.keep_versions):
            print(path)


def _sql(options: Namespace) -> None:
    spark = build_session(options.master)
    create_views(spark, options.data_dir, options.output_dir)
    spark.sql(options.statement).show(options.show, truncate=False)


def _utc(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugeworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    def add_spark_command(
        name: str, handler, summary: str, needs_output: bool
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the input folder"
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=needs_output,
            help="the warehouse folder",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        return subparser

    run = add_spark_command("run", _run, "run one job", needs_output=False)
    run.add_argument("job", choices=JOBS, metavar="job", help="a name from the list")
    run.add_argument(
        "--held-out-from", type=date.fromisoformat, help="first date not learned from"
    )
    run.add_argument(
        "--every", help="keep a stream running at this interval, e.g. '5 minutes'"
    )
    run.add_argument("--buckets", type=int, help="partitions of the station board")
    run.add_argument("--save", help="write the result to this new Parquet folder")

    fetch = add_spark_command(
        "fetch", _fetch, "fetch a feed into its reply log", needs_output=True
    )
    fetch.add_argument("feed", choices=LIVE_FEEDS)
    fetch.add_argument(
        "--run-utc", type=_utc, required=True, help="the run's scheduled time"
    )
    fetch.add_argument(
        "--key-file", type=Path, required=True, help="holds the service key"
    )
    fetch.add_argument(
        "--network-id", type=int, default=1, help="label for the replies"
    )
    fetch.add_argument("--max-parallel", type=int, default=8, help="calls at a time")

    update = add_spark_command(
        "update", _update, "load all that is new, and report", needs_output=True
    )

    registers = add_spark_command(
        "registers", _registers, "import both registers", needs_output=True
    )
    registers.add_argument(
        "--districts", required=True, help="the district register as CSV"
    )
    registers.add_argument(
        "--addresses", required=True, help="the address register as CSV"
    )

    superseded = subparsers.add_parser(
        "superseded", help="list the folders that may be deleted"
    )
    superseded.set_defaults(command=_superseded)
    superseded.add_argument(
        "--output", dest="output_dir", required=True, help="the warehouse"
    )
    superseded.add_argument(
        "--keep-versions", type=int, default=2, help="of each table"
    )
    superseded.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    sql = add_spark_command("sql", _sql, "query the stored tables", needs_output=True)
    sql.add_argument("statement")

    for subparser in (run, fetch):
        subparser.add_argument(
            "--first-month", metavar="YYYY-MM", help="start of a full refresh"
        )
        subparser.add_argument(
            "--last-month", metavar="YYYY-MM", help="end of a full refresh"
        )
    for subparser in (run, update):
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, help="default: today in Korea"
        )
    for subparser in (run, registers, sql):
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
    return parser
