"""Command line: run the live metering job or the hourly rollup.

    python -m bytemeter metering --kafka HOST:PORT --topic devices \\
        --archive ROOT/data --checkpoint ROOT/checkpoint --metrics TABLE
    python -m bytemeter metering --landed FOLDER --once ...   (replay a landed topic)
    python -m bytemeter hourly --archive ROOT/data --users TABLE --hour 2026-02-26T19 \\
        --metrics TABLE --breaches TABLE

A TABLE is a folder (Parquet serving table) or a ``jdbc:`` URL followed by
``#table``; JDBC credentials come from ``--jdbc-user`` / ``--jdbc-password``
and the driver class from ``--jdbc-driver``.  The session is created with
whatever ``spark-submit`` configured.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from bytemeter.plans.hourly import run_hourly
from bytemeter.schemas import BREACH_SCHEMA, METRIC_SCHEMA, USER_SCHEMA
from bytemeter.sources.archive import read_archive_hour
from bytemeter.sources.messages import kafka_messages, landed_messages
from bytemeter.sources.serving import JdbcTable, PathTable
from bytemeter.streaming.metering import start_metering


# Off-heap window state, so millions of open (window, key) groups do not live on the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _table(spark, spec: str, schema, args):
    if spec.startswith("jdbc:"):
        url, _, name = spec.partition("#")
        options = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password),
                                     ("driver", args.jdbc_driver)) if v}
        return JdbcTable(spark, url, name, schema, **options)
    return PathTable(spark, spec, schema)


def main(argv=None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="bytemeter")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--jdbc-driver")
    jobs = parser.add_subparsers(dest="job", required=True)
    live = jobs.add_parser("metering", help="5-minute metrics and the archive from the topic")
    source = live.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the topic")
    source.add_argument("--landed", help="folder where the topic was landed as Parquet files")
    live.add_argument("--topic", default="devices")
    live.add_argument("--once", action="store_true", help="process what is there, then stop")
    live.add_argument("--archive", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--metrics", required=True)
    live.add_argument("--quarantine", help="folder for records that cannot be metered")
    live.add_argument("--max-event-lead-hours", type=float,
                      help="leave events stamped further ahead of their broker time out of the metrics")
    live.add_argument("--state-store", choices=("rocksdb", "default"), default="rocksdb",
                      help="window state provider; keep the same one across restarts")
    hourly = jobs.add_parser("hourly", help="roll one archive hour up and report quota breaches")
    hourly.add_argument("--archive", required=True)
    hourly.add_argument("--users", required=True)
    hourly.add_argument("--hour", required=True, help="any instant within the hour, ISO-8601, UTC if no zone")
    hourly.add_argument("--metrics", required=True)
    hourly.add_argument("--breaches", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bytemeter-{args.job}").getOrCreate()
    if args.job == "metering":
        key = "spark.sql.streaming.stateStore.providerClass"
        if args.state_store == "rocksdb" and not spark.conf.get(key, None):
            spark.conf.set(key, ROCKSDB_PROVIDER)
        metrics = _table(spark, args.metrics, METRIC_SCHEMA, args).ensure()
        messages = (kafka_messages(spark, args.kafka, args.topic) if args.kafka
                    else landed_messages(spark, args.landed))
        job = start_metering(messages, metrics, args.archive, args.checkpoint,
                             trigger={"availableNow": True} if args.once else None,
                             quarantine_root=args.quarantine,
                             max_event_lead_micros=None if args.max_event_lead_hours is None
                             else int(args.max_event_lead_hours * 3_600_000_000))
        job.wait()
    else:
        hour = datetime.fromisoformat(args.hour)
        if hour.tzinfo is None:
            hour = hour.replace(tzinfo=timezone.utc)
        users = _table(spark, args.users, USER_SCHEMA, args).read()
        run = run_hourly(read_archive_hour(spark, args.archive, hour), users, hour,
                         _table(spark, args.metrics, METRIC_SCHEMA, args),
                         _table(spark, args.breaches, BREACH_SCHEMA, args))
        print(f"metrics appended: {run.metrics_written}, breaches appended: {run.breaches_written}")


if __name__ == "__main__":
    main()
