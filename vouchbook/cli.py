"""The command line: ``python -m vouchbook COMMAND``. Errors end it with a non-zero status."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from vouchbook.catalog import get_builtin_queries
from vouchbook.jobs.archive import archive_detail
from vouchbook.jobs.backfill import backfill_city_summary
from vouchbook.jobs.daily_report import run_daily_report
from vouchbook.jobs.detail_store import DetailStore, FullyFedDetailStore
from vouchbook.jobs.live_report import LiveCityReport
from vouchbook.jobs.repair import repair_detail
from vouchbook.rules import Rules
from vouchbook.session import session_builder
from vouchbook.settings import Settings
from vouchbook.sources.schemas import LOOKUP_FEEDS
from vouchbook.sources.tables import Tables
from vouchbook.sources.text_import import import_lines
from vouchbook.storage.snapshots import Snapshots
from vouchbook.storage.versions import publish, find_unreferenced_parts
from vouchbook.streaming.alerts import (
    ActiveReferrerStream,
    BurstStream,
    QuickCancellationStream,
)
from vouchbook.streaming.feed import CitySummaryStream, HourlyActivityStream
from vouchbook.streaming.ledger import EnrichedLedgerStream, OrderReconciliationStream

_STREAMS = {
    "enriched-ledger": EnrichedLedgerStream,
    "order-reconciliation": OrderReconciliationStream,
    "city-summary": CitySummaryStream,
    "hourly-activity": HourlyActivityStream,
    "active-referrers": ActiveReferrerStream,
    "quick-cancellations": QuickCancellationStream,
    "bursts": BurstStream,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vouchbook").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    options.command(options)


def daily_report(options: argparse.Namespace) -> None:
    """Publish the city, manager and referrer reports for one run date."""
    tables, rules = _load_inputs(options)
    run_daily_report(
        tables,
        options.output,
        options.as_of,
        rules,
        options.export_to,
        options.case_blind,
    )


def backfill(options: argparse.Namespace) -> None:
    """Publish the city report for each unfinished run date in a range."""
    tables, rules = _load_inputs(options)
    snapshots = Snapshots(tables.spark, options.output)
    backfill_city_summary(tables, snapshots, options.first, options.last, rules)


def archive(options: argparse.Namespace) -> None:
    """Store the whole reconciled detail by month in time order."""
    tables, rules = _load_inputs(options)
    print(archive_detail(tables, options.output, rules))


def refresh_detail(options: argparse.Namespace) -> None:
    """Bring a stored ledger and its reconciled detail up to date with the change feeds."""
    tables, rules = _load_inputs(options)
    store_type, feeds = DetailStore, ["reward_changes"]
    if options.lookup_feeds:
        store_type, feeds = FullyFedDetailStore, [*feeds, *LOOKUP_FEEDS.values()]
    store = store_type(tables, options.output, rules=rules)
    if options.as_of:
        store.followers.append(
            LiveCityReport(store, options.output, options.as_of).follow
        )
    store.refresh(options.days_per_batch, **{name: tables[name] for name in feeds})


def repair(options: argparse.Namespace) -> None:
    """Check a stored detail against a full reconciliation of the source, and mend what differs."""
    tables, rules = _load_inputs(options)
    store = DetailStore(tables, options.output, rules=rules)
    repair_detail(store, f"{options.output}/drift").show()


def import_text(options: argparse.Namespace) -> None:
    """Give types to entries that arrived as text, and quarantine the bad lines."""
    tables, _ = _load_inputs(options)
    import_lines(tables.reward_dump, options.output, options.strict)


def stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    tables, rules = _load_inputs(options)
    job_type = _STREAMS[options.name]
    job = job_type(
        tables, options.output, rules, **_get_run_date_kwargs(options, job_type)
    )
    trigger = {"processingTime": options.every} if options.every else {}
    job.follow(options.landing, options.files_per_batch, **trigger).awaitTermination()


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query; publish its result or show the first rows."""
    run = get_builtin_queries()[options.name]
    settings = _load_settings(options)
    arguments = _get_run_date_kwargs(options, run)
    if settings.lists:
        raise SystemExit(
            "queries read the rule tables in --source and would ignore [lists]"
        )
    if "rules" in inspect.signature(run).parameters:
        arguments["rules"] = settings.rules
    result = run(_spark(), options.source, **arguments)
    if options.output:
        print(publish(result, options.output))
    else:
        result.show()


def list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, run in get_builtin_queries().items():
        print(f"{name:31} {inspect.getdoc(run).splitlines()[0]}")


def list_unused(options: argparse.Namespace) -> None:
    """List the replaced and abandoned data under an output folder, for a retention job."""
    for path in find_unreferenced_parts(_spark(), options.output):
        print(path)


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _load_settings(options: argparse.Namespace) -> Settings:
    return Settings.load(options.settings) if options.settings else Settings()


def _load_inputs(options: argparse.Namespace) -> tuple[Tables, Rules]:
    settings = _load_settings(options)
    return (
        settings.tables(_spark(), options.source, f"{options.output}/extract"),
        settings.rules,
    )


def _get_run_date_kwargs(
    options: argparse.Namespace, target: Callable
) -> dict[str, date]:
    """The ``as_of`` argument for a query or job. One that takes a run date must be given one."""
    takes_date = "as_of" in inspect.signature(target).parameters
    if takes_date != bool(options.as_of):
        raise SystemExit(
            f"{options.name} {'needs' if takes_date else 'takes no'} --as-of"
        )
    return {"as_of": options.as_of} if options.as_of else {}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchbook", description="Referral-programme analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, parents=parents)
        added.set_defaults(command=run)
        return added

    job = argparse.ArgumentParser(add_help=False)
    job.add_argument(
        "--source", help="folder of Parquet tables; default: the settings' database"
    )
    job.add_argument("--settings", help="TOML file with rules, lists and the database")
    job.add_argument(
        "--output", required=True, help="folder that the job keeps its results in"
    )
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    options = command(daily_report, job)
    options.add_argument("--as-of", required=True, help="the run date", **day)
    options.add_argument(
        "--export-to", help="also export the reports as CSV to this folder"
    )
    options.add_argument(
        "--case-blind", action="store_true", help="ignore case in codes, orders"
    )

    options = command(backfill, job)
    options.add_argument("--first", required=True, help="the first run date", **day)
    options.add_argument("--last", required=True, help="the last run date", **day)

    command(archive, job)

    options = command(refresh_detail, job)
    options.add_argument(
        "--lookup-feeds", action="store_true", help="follow the lookup tables too"
    )
    options.add_argument("--days-per-batch", type=int, default=1)
    options.add_argument(
        "--as-of", help="also keep the city report for this run date", **day
    )

    command(repair, job)

    options = command(import_text, job)
    options.add_argument(
        "--strict", action="store_true", help="fail on a time that is not valid"
    )

    options = command(stream, job)
    options.add_argument("name", choices=_STREAMS)
    options.add_argument(
        "--landing", required=True, help="folder in which new files arrive"
    )
    options.add_argument("--files-per-batch", type=int, default=100)
    options.add_argument(
        "--every", help="such as '1 minute'; default: stop when up to date"
    )
    options.add_argument("--as-of", help="the run date of the city summary", **day)

    options = command(query)
    options.add_argument("name", choices=get_builtin_queries(), metavar="NAME")
    options.add_argument("--source", required=True, help="folder of Parquet tables")
    options.add_argument("--settings", help="TOML file with the rules")
    options.add_argument("--output", help="folder to publish the result in")
    options.add_argument(
        "--as-of", help="the run date, for queries that have one", **day
    )

    command(list_queries)
    command(list_unused).add_argument(
        "output", help="a folder given to a job as its output"
    )
    return parser
