"""The command line: one subcommand per job that a scheduler or an operator starts."""

import argparse
import os
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from heliofeed.functions.times import parse_date, list_sundays, today
from heliofeed.operators.batching import EVENT_TIME_COLUMN
from heliofeed.plans import (
    archive_loads,
    maintenance,
    mirror,
    response_loads,
    retention,
)
from heliofeed.queries import get_all_queries, streams
from heliofeed.reports import batches
from heliofeed.session import build_session
from heliofeed.settings import (
    WEEKLY_SELECTION,
    Monitoring,
    Selection,
    build_threshold_rules,
)
from heliofeed.sources import landing, remote, tables
from heliofeed.streaming import analyses as analysis_streams
from heliofeed.streaming import responses as response_streams
from heliofeed.streaming.ingest import ingest
from heliofeed.warehouse.batches import BatchTable, Target
from heliofeed.warehouse.catalog import Warehouse
from heliofeed.warehouse.database import Database, DatabaseTable
from heliofeed.warehouse.day_archive import DayArchive
from heliofeed.warehouse.journal import Journal
from heliofeed.warehouse.outbox import Outbox
from heliofeed.warehouse.recorded import RecordedTable

API_KEY_ENV_VAR = "HELIOFEED_API_KEY"


class Commands:
    """The subcommands, bound to a session and to parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        if "warehouse" in args:
            self.warehouse = Warehouse(spark, args.warehouse, args.database)

    def weekly(self) -> None:
        """Fetch one date's window from the remote feed and replace that date's batch."""
        rows = response_loads.load_from_feed(
            self._feed(),
            self.args.landing,
            *self._destination(),
            self.args.date,
            self._selection(),
        )
        print(f"loaded {rows} rows")

    def load(self) -> None:
        """Replace one date's batch from the archive."""
        run_date = self.args.date or today()
        target, journal = self._destination()
        with journal.attempting("extract", [(None, run_date.isoformat())]):
            analyses = self._analyses_for([run_date])
        _print_load_summary(
            archive_loads.weekly_load(
                analyses, target, journal, run_date, self._selection()
            )
        )

    def backfill(self) -> None:
        """Replace the batch of every Sunday in a range from the archive."""
        dates = list_sundays(self.args.first, self.args.last)
        if self.args.by_day and self.args.window_on != EVENT_TIME_COLUMN:
            raise ValueError("the archive by day serves windows of event times only")
        _print_load_summary(
            archive_loads.load_dates(
                self._analyses_for(dates),
                *self._destination(),
                dates,
                self._selection(),
                self.args.window_on,
            )
        )

    def resume(self) -> None:
        """Load only those Sundays of a range that the table lacks."""
        table, journal = self._destination()
        _print_load_summary(
            archive_loads.resume_backfill(
                self._analyses(),
                table,
                journal,
                self.args.first,
                self.args.last,
                self._selection(),
            )
        )

    def reload(self) -> None:
        """Replace the batch of every date that a run request names, from the archive."""
        _print_load_summary(
            archive_loads.reload_requested(
                self._analyses(),
                self._requests(),
                *self._destination(),
                self._selection(),
            )
        )

    def prepare(self) -> None:
        """Compute a named load of a range's Sundays and reserve its ids, unseen by readers."""
        dates = list_sundays(self.args.first, self.args.last)
        table = RecordedTable(self.warehouse)
        load = archive_loads.prepare_load(
            self._analyses_for(dates), table, self.args.name, dates, self._selection()
        )
        print(
            f"{load.name} is {load.state}, with the ids {load.first_id} to {load.last_id}"
        )

    def prepare_reload(self) -> None:
        """Compute a named load of every date that a run request names, unseen by readers."""
        dates = archive_loads.requested_dates(self._requests())
        table = RecordedTable(self.warehouse)
        archive_loads.prepare_load(
            self._analyses(), table, self.args.name, dates, self._selection()
        )

    def commit(self) -> None:
        """Show a prepared load, except for the dates that a later one has committed."""
        load = RecordedTable(self.warehouse).commit(self.args.name)
        print(f"{load.name} replaced {len(load.taken)} of {len(load.dates)} date(s)")

    def undo(self) -> None:
        """Bring back all that a recorded load replaced, or discard a pending load."""
        RecordedTable(self.warehouse).undo(self.args.name)

    def loads(self) -> None:
        """Show the latest recorded loads, with their states and ids."""
        ledger = (
            RecordedTable(self.warehouse)
            .ledger.read()
            .orderBy("number", ascending=False)
        )
        sizes = (f"size({name}) AS {name}" for name in ("dates", "taken", "returned"))
        ledger.selectExpr("name", "state", "first_id", "last_id", *sizes).show(
            truncate=False
        )

    def expire_loads(self) -> None:
        """Forget older recorded loads and drop the batches that were kept to undo them."""
        print(f"forgot {RecordedTable(self.warehouse).expire(self.args.keep)} load(s)")

    def file_analyses(self) -> None:
        """Add the analyses that it lacks to the warehouse's archive by event day."""
        DayArchive(self.warehouse).deliver(self._analyses())

    def compact(self) -> None:
        """Merge the small files of the table's batches, or of the archive's days."""
        table = DayArchive(self.warehouse) if self.args.by_day else self._files()
        print(f"rewrote {len(table.compact(self.args.rows_per_file))} partition(s)")

    def sync_mirror(self) -> None:
        """Make the warehouse's table ejections_mirror equal to the database's table."""
        source = DatabaseTable(self.spark, Database.from_session(self.spark))
        actions = mirror.sync_mirror(
            source, BatchTable(self.warehouse, "ejections_mirror")
        )
        print(
            ", ".join(
                f"{n} {action}"
                for action, n in sorted(Counter(actions.values()).items())
            )
        )

    def catch_up(self) -> None:
        """Add to the stored batches the records that have reached the archive since."""
        added = archive_loads.catch_up(
            self._analyses(), self._target(), self._selection()
        )
        print(f"added {added.count()} rows")

    def fetch(self) -> None:
        """Ask the remote feed for the window of each run request and land the responses."""
        requests = self._requests().filter(f"run_id >= {self.args.from_run}")
        landing.write_to_landing(
            remote.fetch(requests, self._feed(), self._selection()), self.args.landing
        )

    def load_landed(self) -> None:
        """Give each date the batch of its latest successful run in the landing folder."""
        job = (
            response_loads.replay_schedule
            if self.args.replay
            else response_loads.load_responses
        )
        landed = landing.read_landing(self.spark, self.args.landing)
        job(self._requests(), landed, *self._destination()).groupBy(
            "cause"
        ).count().show()

    def ingest(self) -> None:
        """Load the responses that have landed since the last start."""
        stream = landing.read_landing_stream(self.spark, self.args.landing)
        ingest(stream, self._requests(), self.warehouse, *self._destination())

    def restore(self) -> None:
        """Fill the table from the export among the input tables."""
        self._files().restore(tables.read_warehouse_export(self.spark, self.args.data))

    def export(self) -> None:
        """Write the whole table to a new folder, as input for the ready-made queries."""
        self._target().read().write.parquet(self.args.output)

    def summary(self) -> None:
        """Show the size, the event dates and the top speed of the latest batches."""
        batches.summary(self._target().read()).orderBy(
            "process_date", ascending=False
        ).show()

    def delete(self) -> None:
        """Remove one date's batch."""
        self._target().delete([self.args.date.isoformat()])

    def roll_back(self) -> None:
        """Undo a date's latest recorded load, for that date alone."""
        RecordedTable(self.warehouse).roll_back(self.args.date.isoformat())

    def retire(self) -> None:
        """Move the database's batches from before a date to the warehouse's archive table."""
        table = DatabaseTable(self.spark, Database.from_session(self.spark))
        archive = BatchTable(self.warehouse, "ejections_archive")
        print(
            f"moved {len(retention.retire_batches(table, archive, self.args.before))} batch(es)"
        )

    def add_column(self) -> None:
        """Add a text column to the table and fill it from the landed responses."""
        landed = landing.read_landing(self.spark, self.args.landing)
        maintenance.backfill_column(
            landed, self._files(), self.args.key, self.args.column
        )

    def offer(self) -> None:
        """Write the messages that are not yet acknowledged to a new folder, for a mailer."""
        lease = self.args.lease_minutes and timedelta(minutes=self.args.lease_minutes)
        self._outbox().offer(lease or None, self.args.limit).write.parquet(
            self.args.output
        )

    def acknowledge(self) -> None:
        """Record that the messages in a folder have been sent, so that none is offered again."""
        self._outbox().acknowledge(self.spark.read.parquet(self.args.sent))

    def repair(self) -> None:
        """Write a repaired copy of the table, and set aside the rows that cannot be repaired."""
        maintenance.repair(self._target().read(), self.warehouse)

    def merge(self) -> None:
        """Merge the archive's latest analyses into the table of current ejections."""
        current = maintenance.open_current_table(self.warehouse, self._target().read())
        maintenance.merge_analyses(self._analyses(), current)

    def history(self) -> None:
        """Rebuild the history of each ejection's preferred analysis."""
        maintenance.rebuild_history(self._analyses(), self.warehouse)

    def follow_analyses(self) -> None:
        """Bring the tables that follow arriving analyses up to date, and send their alerts."""
        stream = tables.stream_table(self.spark, self.args.data, "ejection_analyses")
        analysis_streams.alert_on_arrival(stream, self.warehouse, self._monitoring())
        analysis_streams.archive_distinct_analyses(stream, self.warehouse)
        analysis_streams.track_best_analyses(stream, self.warehouse)
        analysis_streams.track_revision_bursts(
            stream, self.warehouse, streams.BURST_GAP_HOURS
        )
        analysis_streams.track_daily_activity(
            stream, self.warehouse, float(self.args.max_speed), streams.LATE_AFTER_HOURS
        )

    def follow_responses(self) -> None:
        """Route landed records to the clean and quarantine tables, and show overdue runs."""
        pages = landing.read_landing_stream(self.spark, self.args.landing)
        requests = tables.stream_table(self.spark, self.args.data, "run_requests")
        response_streams.route_records(pages, self.warehouse)
        runs = response_streams.monitor_run_latency(
            requests, pages, self.warehouse, streams.TIMELY_HOURS
        )
        runs.filter("state != 'on_time'").orderBy("run_id", ascending=False).show()

    def query(self) -> None:
        """Run a ready-made query, and show its first rows or write all of them to a new folder."""
        result = get_all_queries()[self.args.name](self.spark, self.args.data)
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show()

    def _analyses(self) -> DataFrame:
        return tables.analyses(self.spark, self.args.data)

    def _analyses_for(self, dates: Sequence[date]) -> DataFrame:
        if self.args.by_day:
            return DayArchive(self.warehouse).windows(dates, self.args.lookback_days)
        return self._analyses()

    def _requests(self) -> DataFrame:
        return tables.run_requests(self.spark, self.args.data)

    def _feed(self) -> remote.Feed:
        return remote.Feed(
            self.args.url, os.environ.get(API_KEY_ENV_VAR), self.args.connections
        )

    def _selection(self) -> Selection:
        return Selection(
            *(getattr(self.args, option.name) for option in fields(Selection))
        )

    def _monitoring(self) -> Monitoring:
        rules = build_threshold_rules(self.args.max_speed, self.args.max_half_angle)
        return Monitoring(rules, self.args.sender, self.args.recipient)

    def _target(self) -> Target:
        if self.args.jdbc:
            return DatabaseTable(self.spark, Database.from_session(self.spark))
        return RecordedTable(self.warehouse) if self.args.undoable else self._files()

    def _files(self) -> BatchTable:
        """Once a table has a ledger, every writer has to go through it."""
        has_ledger = self.warehouse.holds("ejections_loads")
        return (RecordedTable if has_ledger else BatchTable)(self.warehouse)

    def _outbox(self) -> Outbox:
        return Outbox(self.warehouse, "ejections_outbox")

    def _destination(self) -> tuple[Target, Journal]:
        return self._target(), Journal(self.warehouse, self._monitoring())


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each stores its method of :class:`Commands` as ``run``."""
    data = _options(data=dict(required=True, help="folder of the input tables"))
    warehouse = _options(
        warehouse=dict(required=True, help="folder of the warehouse's tables"),
        database=dict(help="name of the warehouse in the catalog"),
    )
    jdbc = _options(
        jdbc=dict(action="store_true", help="use the spark.heliofeed.jdbc.* database"),
        undoable=dict(
            action="store_true", help="from now on, record loads for undoing"
        ),
    )
    monitoring = _options(
        max_speed=dict(required=True, help="alert on speeds above this, in km/s"),
        max_half_angle=dict(
            required=True, help="alert on half-angles above this, in degrees"
        ),
        sender=dict(required=True, help="sender of the outbox's messages"),
        recipient=dict(required=True, help="their recipient"),
    )
    selection = _options(
        lookback_days=dict(
            type=int,
            default=WEEKLY_SELECTION.lookback_days,
            help="days before the run date",
        ),
        most_accurate_only=dict(
            action=argparse.BooleanOptionalAction,
            default=WEEKLY_SELECTION.most_accurate_only,
            help="take only analyses with the most-accurate flag",
        ),
        min_speed=dict(
            type=float, default=WEEKLY_SELECTION.min_speed, help="lowest speed to load"
        ),
        min_half_angle=dict(
            type=float,
            default=WEEKLY_SELECTION.min_half_angle,
            help="lowest half-angle",
        ),
        catalog=dict(
            default=WEEKLY_SELECTION.catalog, help="one catalog instead of all"
        ),
    )
    folder = _options(landing=dict(required=True, help="folder of landed responses"))
    feed = _options(
        url=dict(
            required=True, help=f"address of the feed; its key is in ${API_KEY_ENV_VAR}"
        ),
        connections=dict(
            type=int, default=remote.Feed.connections, help="parallel requests"
        ),
    )
    day = _options(date=dict(type=parse_date, help="run date; today in UTC by default"))
    span = _options(
        first=dict(type=parse_date, required=True),
        last=dict(type=parse_date, required=True),
    )
    archive = _options()
    either = archive.add_mutually_exclusive_group(required=True)
    either.add_argument("--data", help="folder of the input tables")
    either.add_argument(
        "--by-day", action="store_true", help="read the archive by event day"
    )
    load_name = _options(name=dict(required=True, help="name of the load"))
    loading = [warehouse, jdbc, monitoring]

    parser = argparse.ArgumentParser(prog="heliofeed", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        method: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        text = method.__doc__
        command = commands.add_parser(name, help=text, description=text, parents=shared)
        command.set_defaults(run=method)
        return command

    add(Commands.weekly, feed, folder, day, selection, *loading)
    add(Commands.load, archive, day, selection, *loading)
    add(Commands.backfill, archive, span, selection, *loading).add_argument(
        "--window-on",
        choices=[EVENT_TIME_COLUMN, "uploaded_at"],
        default=EVENT_TIME_COLUMN,
    )
    add(Commands.resume, data, span, selection, *loading)
    add(Commands.reload, data, selection, *loading)
    add(Commands.prepare, load_name, archive, span, selection, warehouse)
    add(Commands.prepare_reload, load_name, data, selection, warehouse)
    add(Commands.commit, load_name, warehouse)
    add(Commands.undo, load_name, warehouse)
    add(Commands.loads, warehouse)
    add(Commands.expire_loads, warehouse).add_argument(
        "--keep", type=int, required=True
    )
    add(Commands.file_analyses, data, warehouse)
    file_size = _options(
        rows_per_file=dict(type=int, required=True, help="rows of a full file"),
        by_day=dict(action="store_true", help="compact the archive by event day"),
    )
    add(Commands.compact, warehouse, file_size)
    add(Commands.sync_mirror, warehouse)
    add(Commands.catch_up, data, selection, warehouse, jdbc)
    add(Commands.fetch, data, feed, folder, selection).add_argument(
        "--from-run", type=int, default=0, help="skip requests with a lower run_id"
    )
    add(Commands.load_landed, data, folder, *loading).add_argument(
        "--replay", action="store_true", help="let a failed run clear its date"
    )
    add(Commands.ingest, data, folder, *loading)
    add(Commands.restore, data, warehouse)
    add(Commands.export, warehouse, jdbc).add_argument(
        "--output", required=True, help="a Parquet folder that does not exist yet"
    )
    add(Commands.summary, warehouse, jdbc)
    add(Commands.delete, warehouse, jdbc).add_argument(
        "--date", type=parse_date, required=True
    )
    add(Commands.roll_back, warehouse).add_argument(
        "--date", type=parse_date, required=True
    )
    add(Commands.retire, warehouse).add_argument(
        "--before", type=parse_date, required=True
    )
    new_field = _options(
        key=dict(required=True, help="the field's key in the feed's records"),
        column=dict(required=True, help="the name of its column"),
    )
    add(Commands.add_column, folder, warehouse, new_field)
    sharing = _options(
        lease_minutes=dict(
            type=float, help="offer these messages to no one else for so long"
        ),
        limit=dict(type=int, help="take at most this many messages"),
    )
    add(Commands.offer, warehouse, sharing).add_argument(
        "--output", required=True, help="a Parquet folder that does not exist yet"
    )
    add(Commands.acknowledge, warehouse).add_argument(
        "--sent", required=True, help="a Parquet folder of offered messages"
    )
    add(Commands.repair, warehouse, jdbc)
    add(Commands.merge, data, warehouse, jdbc)
    add(Commands.history, data, warehouse)
    add(Commands.follow_analyses, data, warehouse, monitoring)
    add(Commands.follow_responses, data, folder, warehouse)
    query = add(Commands.query, data)
    query.add_argument("name", choices=sorted(get_all_queries()), metavar="NAME")
    query.add_argument("--output", help="a Parquet folder that does not exist yet")
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. A failed job raises, so the process ends with a failure status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in get_all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.run(Commands(build_session("heliofeed", settings), args))


def _options(**options: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    for name, details in options.items():
        parser.add_argument("--" + name.replace("_", "-"), **details)
    return parser


def _print_load_summary(sizes: Mapping[str, int]) -> None:
    print(f"loaded {sum(sizes.values())} rows for {len(sizes)} date(s)")
