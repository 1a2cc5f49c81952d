"""Command-line interface for streaming and scheduled batch jobs."""

import argparse
import csv
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.indices import DEFAULT_PATTERN, DEFAULT_PREFIX
from logweir.operators import governance, loading, upkeep
from logweir.operators.records import REDELIVERY_HORIZON
from logweir.operators.render import format_flows
from logweir.schema import DEFAULT_TOPIC
from logweir.session import session_builder
from logweir.sources.broker import DEFAULT_CLIENT_ID, Broker, open_broker, publish_lines
from logweir.sources.positions import OffsetStore
from logweir.sources.store import LogStore, Quarantine, write_logs
from logweir.streaming import group, ingest, relay
from logweir.streaming.alerts import (
    BurstAlerts,
    CorrelatedFailures,
    FloodAlerts,
    TimeBucketedAlerts,
)
from logweir.streaming.runner import FLUSH_INTERVAL
from logweir.streaming.sessions import DeniedSessions
from logweir.streaming.totals import TopDestinations, HourlyTotals, SenderStatus

# Read secrets from the environment, since CLI arguments appear in process lists and job histories.
PASSWORD_ENV_VAR = "LOGWEIR_SEARCH_PASSWORD"
SECRET_ENV_VAR = "LOGWEIR_PSEUDONYM_SECRET"
MONITORS = {
    "bursts": BurstAlerts,
    "floods": FloodAlerts,
    "failures": CorrelatedFailures,
    "sessions": DeniedSessions,
    "senders": SenderStatus,
    "totals": HourlyTotals,
    "destinations": TopDestinations,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    try:
        args.run(
            spark or session_builder(f"logweir {args.command}").getOrCreate(), args
        )
    except upkeep.IncompleteDeletionError as error:
        print(*(f"still on disk: {folder}" for folder in error.folders), sep="\n")
        raise SystemExit(f"incomplete: {error}") from error


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Parse lines from a broker and append them to a store of daily indices."""
    ingest.ingest_stream(
        spark,
        _source(args),
        args.store,
        args.progress,
        args.prefix,
        topic=args.topic,
        submit_time=args.since,
        quarantine=Quarantine(spark, args.quarantine) if args.quarantine else None,
        refine=(
            ingest.make_governance_step(spark.read.parquet(args.senders))
            if args.senders
            else None
        ),
        all_formats=args.all_formats,
        year=args.year,
        horizon=args.horizon_days,
        interval=_get_trigger_interval(args),
    )


def _ingest_to_search(spark: SparkSession, args: Arguments) -> None:
    """Parse lines from a broker and index them in a search cluster."""
    ingest.ingest_to_search_cluster(
        spark,
        _source(args),
        args.hosts,
        args.user,
        os.environ.get(PASSWORD_ENV_VAR, ""),
        args.progress,
        args.prefix,
        topic=args.topic,
        submit_time=args.since,
        quarantine=Quarantine(spark, args.quarantine) if args.quarantine else None,
        horizon=args.horizon_days,
        interval=_get_trigger_interval(args),
    )


def _ingest_batch(spark: SparkSession, args: Arguments) -> None:
    """Ingest records from a consumer group's committed offsets, then commit the new offsets."""
    store = LogStore(spark, args.store)
    offset_store = OffsetStore(spark, args.positions)
    _print_rows(
        loading.ingest_batch(
            _source(args), store, offset_store, args.group, args.prefix, args.topic
        )
    )


def _ingest_in_group(spark: SparkSession, args: Arguments) -> None:
    """Ingest partitions as a consumer group member, taking them over from another job if needed."""
    group.ingest_in_group(
        spark,
        *(
            args.source,
            args.store,
            args.positions,
            args.progress,
            args.group,
            args.job,
            args.partitions,
        ),
        options=args.connector_options,
        batch_records=args.batch_records,
        prefix=args.prefix,
        topic=args.topic,
        interval=_get_trigger_interval(args),
    )


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that maintains a table of alerts or aggregates."""
    broker = _source(args)
    monitor_cls = MONITORS[args.kind]
    retention = {} if args.keep_days is None else {"keep": args.keep_days}
    if retention and not issubclass(monitor_cls, TimeBucketedAlerts):
        raise SystemExit("--keep-days applies only to bursts, floods and failures")
    monitor = monitor_cls(
        spark,
        args.folder,
        redelivers=broker.redelivers,
        horizon=args.horizon_days,
        **retention,
    )
    monitor.run(broker.stream(spark, args.topic), _get_trigger_interval(args))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of log files into a store."""
    ingest.backfill_files(spark, args.folder, args.store, args.prefix)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a Parquet table of connection records as syslog lines."""
    lines_df = format_flows(spark.read.parquet(args.flows))
    publish_lines(
        lines_df,
        open_broker(args.target, args.connector_options),
        args.topic,
        args.client_id,
        ["flow_id"],
    )


def _publish_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream connection records from a folder and publish them as syslog lines."""
    target = open_broker(args.target, args.connector_options)
    relay.publish_continuously(
        spark,
        args.flows,
        target,
        args.progress,
        args.topic,
        args.client_id,
        interval=_get_trigger_interval(args),
    )


def _pseudonymize(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of a store with user identifiers and addresses pseudonymized."""
    secret = os.environ.get(SECRET_ENV_VAR, "").encode()
    write_logs(
        governance.pseudonymize(LogStore(spark, args.store).read(), secret, args.keys),
        args.copy,
    )


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Report indices past their retention period; with --delete, expire them."""
    store = LogStore(spark, args.store)
    if args.policies:
        report_df = upkeep.apply_policies(
            store, spark.read.parquet(args.policies), args.today, not args.delete
        )
    else:
        report_df = upkeep.apply_retention(
            store, args.today, args.days, args.pattern, not args.delete
        )
    _print_outcome(report_df.filter("expired"), store)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in closed indices."""
    store = LogStore(spark, args.store)
    _print_outcome(upkeep.compact(store, args.today), store)


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Delete log entries for data subjects with an erasure request in a Parquet table."""
    store = LogStore(spark, args.store)
    requests_df = spark.read.parquet(args.requests).filter("request_kind = 'erase'")
    _print_outcome(upkeep.erase_subjects(store, requests_df), store)


def _print_rows(report_df: DataFrame) -> None:
    """Print a report as sorted TSV with a header row."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report_df.columns)
    writer.writerows(report_df.orderBy(*report_df.columns).toLocalIterator())


def _print_outcome(report_df: DataFrame, store: LogStore) -> None:
    _print_rows(report_df)
    for folder in store.retired_folders():
        print(f"retired, safe to delete: {folder}")
    for folder in store.unfinished_folders():
        print(f"unfinished, safe to delete unless a job is writing it: {folder}")


def _source(args: Arguments) -> Broker:
    return open_broker(
        args.source,
        args.connector_options,
        args.group,
        args.partitions,
        args.batch_records,
    )


def _get_trigger_interval(args: Arguments) -> timedelta | None:
    return None if args.once else FLUSH_INTERVAL


def _parse_datetime(text: str) -> datetime:
    return datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)


def _parse_duration(days: str) -> timedelta | None:
    return None if days == "forever" else timedelta(days=float(days))


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _build_parser() -> argparse.ArgumentParser:
    broker_help = "Kafka servers as host:port,host:port or a folder of records"
    options = {
        "source": {"required": True, "help": broker_help},
        "target": {"required": True, "help": broker_help},
        "store": {"required": True, "help": "folder of the store"},
        "progress": {"required": True, "help": "folder from which a restart resumes"},
        "positions": {
            "required": True,
            "help": "folder of the consumer groups' positions",
        },
        "group": {"default": DEFAULT_CLIENT_ID, "help": "name of the consumer group"},
        "job": {"required": True, "help": "name of this job within its group"},
        "partitions": {"type": int, "nargs": "+", "help": "read only these partitions"},
        "batch-records": {
            "type": int,
            "help": "records per batch; the rest wait for the next",
        },
        "connector-options": {
            "type": _read_json_file,
            "help": "JSON file of Kafka options, such as security settings",
        },
        "horizon-days": {
            "type": _parse_duration,
            "default": REDELIVERY_HORIZON,
            "help": "how long redeliveries are recognised, or 'forever'",
        },
        "keep-days": {
            "type": _parse_duration,
            "help": "how long alerts and their evidence are kept; by default forever",
        },
        "all-formats": {
            "action": "store_true",
            "help": "also read RFC 5424 and 3164 lines, JSON and bracket items",
        },
        "year": {
            "type": int,
            "help": "of RFC 3164 lines; by default that of their arrival",
        },
        "copy": {
            "required": True,
            "help": f"folder of the new store; the secret is read from {SECRET_ENV_VAR}",
        },
        "keys": {
            "nargs": "+",
            "default": governance.PERSONAL_KEYS,
            "help": "the personal properties",
        },
        "policies": {
            "help": "Parquet table of lifecycle policies, in place of --days and --pattern"
        },
        "folder": {"required": True},
        "flows": {"required": True, "help": "Parquet table of connection records"},
        "requests": {
            "required": True,
            "help": "Parquet table with user_name and request_kind",
        },
        "kind": {"required": True, "choices": MONITORS},
        "hosts": {"required": True, "help": "scheme:host:port,scheme:host:port"},
        "user": {
            "required": True,
            "help": f"the password is read from {PASSWORD_ENV_VAR}",
        },
        "prefix": {"default": DEFAULT_PREFIX, "help": "start of the index names"},
        "pattern": {
            "default": DEFAULT_PATTERN,
            "help": "index names, with * for any text",
        },
        "topic": {"default": DEFAULT_TOPIC},
        "client-id": {"default": DEFAULT_CLIENT_ID},
        "since": {
            "type": _parse_datetime,
            "help": "'now' or an ISO time: a new job skips what is older",
        },
        "quarantine": {"help": "folder for invalid lines or refused documents"},
        "senders": {
            "help": "device register: store needed senders only, without personal text"
        },
        "once": {"action": "store_true", "help": "take what has arrived and stop"},
        "today": {
            "type": date.fromisoformat,
            "default": datetime.now(timezone.utc).date(),
        },
        "days": {"type": int, "default": upkeep.RETENTION_DAYS},
        "delete": {"action": "store_true"},
    }
    parser = argparse.ArgumentParser(prog="logweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], option_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, batch_records=None)
        for option in option_names.split():
            subparser.add_argument(f"--{option}", **options[option])

    source_options = "source topic group partitions connector-options"
    stream_options = f"{source_options} batch-records once"
    ingest_options = f"{stream_options} progress prefix since quarantine horizon-days"
    add_command("ingest", _ingest, f"{ingest_options} store senders all-formats year")
    add_command("ingest-to-search", _ingest_to_search, f"{ingest_options} hosts user")
    add_command(
        "ingest-batch", _ingest_batch, f"{source_options} store positions prefix"
    )
    add_command(
        "ingest-in-group",
        _ingest_in_group,
        f"{stream_options} job store positions progress prefix",
    )
    add_command(
        "monitor", _monitor, f"{stream_options} kind folder horizon-days keep-days"
    )
    add_command("backfill", _backfill, "folder store prefix")
    add_command("publish", _publish, "flows target topic client-id connector-options")
    add_command(
        "publish-stream",
        _publish_stream,
        "flows target progress topic client-id connector-options once",
    )
    add_command("pseudonymize", _pseudonymize, "store copy keys")
    add_command("expire", _expire, "store today days pattern policies delete")
    add_command("compact", _compact, "store today")
    add_command("erase", _erase, "store requests")
    return parser
