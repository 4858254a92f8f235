"""Command line for scheduled runs, for example::

    spark-submit --py-files sipsentry.zip sipsentry/__main__.py daily \
        --knowledge s3://b/service_knowledge --sink s3://b/abnormal_findings
    python -m sipsentry rerun --knowledge ... --sink ... --as-of 2026-10-20
    python -m sipsentry backfill --knowledge ... --sink ... --from 2026-10-01 --to 2026-10-30

Session settings (master, ``spark.checkpoint.dir`` on shared storage, memory)
come from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sipsentry.operators.days import DEFAULT_OFFSET_DAYS, resolve_run_day
from sipsentry.operators.quality import quarantine_bad_entries
from sipsentry.plans import daily, sink
from sipsentry.sources.jdbc import Database
from sipsentry.sources.tables import read_knowledge
from sipsentry.streaming import (
    knowledge_stream,
    start_detect_outliers_stream,
    start_merge_histogram_stream,
    start_finding_alert_stream,
    start_windowed_findings_stream,
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sipsentry", description="Find abnormal VoIP services.")
    sub = p.add_subparsers(dest="command", required=True)

    def day_args(cmd):
        cmd.add_argument("--as-of", default=None, help="reference day, default today")
        cmd.add_argument("--offset-days", type=int, default=DEFAULT_OFFSET_DAYS)

    for name, text in (("daily", "judge the run day and append findings"),
                       ("rerun", "judge the run day and replace that day's findings")):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--knowledge", required=True)
        cmd.add_argument("--sink", required=True)
        cmd.add_argument("--quarantine", default=None, help="also replace the day's malformed groups here")
        day_args(cmd)

    cmd = sub.add_parser("database", help="judge the run day between databases and append findings")
    cmd.add_argument("--url", required=True, help="JDBC URL of the database")
    cmd.add_argument("--driver", required=True, help="JDBC driver class")
    cmd.add_argument("--properties", type=json.loads, default={}, help="connection properties as JSON")
    cmd.add_argument("--knowledge", required=True, help="knowledge table")
    cmd.add_argument("--sink", required=True, help="findings table")
    cmd.add_argument("--columns", type=json.loads, default={}, help="names of the findings columns there, as JSON")
    cmd.add_argument("--layout", choices=["arrays", "positions"], default="arrays")
    day_args(cmd)

    cmd = sub.add_parser("backfill", help="judge every day of a range and append the findings")
    cmd.add_argument("--knowledge", required=True)
    cmd.add_argument("--sink", required=True)
    cmd.add_argument("--from", dest="from_day", required=True)
    cmd.add_argument("--to", dest="to_day", required=True)

    cmd = sub.add_parser("dedupe", help="write the findings sink without repeats to a new folder")
    cmd.add_argument("--sink", required=True)
    cmd.add_argument("--out", required=True)

    for name, text in (("compact", "write one merged knowledge row per service and day"),
                       ("export", "write the legacy delimited format")):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--knowledge", required=True)
        cmd.add_argument("--out", required=True)
        day_args(cmd)
        cmd.add_argument("--all-days", action="store_true", help="every day instead of the run day")

    cmd = sub.add_parser("stream", help="keep merged histograms or findings current from landing files")
    cmd.add_argument("--landing", required=True)
    cmd.add_argument("--out", required=True)
    cmd.add_argument("--checkpoint", required=True)
    cmd.add_argument("--kind", choices=["findings", "merged", "windowed", "alerts"], default="findings")
    cmd.add_argument("--lateness-days", type=int, default=5)
    cmd.add_argument("--files-per-trigger", type=int, default=None)
    cmd.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return p


def _counts(counts: daily.RunCounts) -> dict:
    return {"run_day": counts.run_day.isoformat(), "n_evaluations": counts.n_evaluations, "n_findings": counts.n_findings}


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sipsentry-{args.command}").getOrCreate()
    report: dict = {"command": args.command}
    if args.command in ("daily", "rerun"):
        knowledge = read_knowledge(spark, args.knowledge)
        if args.quarantine:
            day = resolve_run_day(args.as_of, args.offset_days)
            defects = quarantine_bad_entries(knowledge.where(F.col("stat_time") == F.lit(day)))
            sink.replace_day(spark, defects, args.quarantine, day, "stat_time")
            args.as_of, args.offset_days = day, 0
        if args.command == "daily":
            counts = sink.run_daily_detection(knowledge, args.sink, args.as_of, args.offset_days)
        else:
            counts = sink.rerun_day(spark, knowledge, args.sink, args.as_of, args.offset_days)
        report.update(_counts(counts))
    elif args.command == "database":
        db = Database(args.url, args.driver, args.properties)
        _, counts = daily.detect_outliers_jdbc(
            spark, db, args.knowledge, db, args.sink, args.as_of, args.offset_days, args.layout, column_names=args.columns
        )
        report.update(_counts(counts))
    elif args.command == "backfill":
        knowledge = read_knowledge(spark, args.knowledge)
        sink.append_findings(daily.detect_day_range(knowledge, args.from_day, args.to_day), args.sink)
    elif args.command == "dedupe":
        sink.dedupe_sink(spark, args.sink, args.out)
    elif args.command in ("compact", "export"):
        knowledge = read_knowledge(spark, args.knowledge)
        day = None if args.all_days else resolve_run_day(args.as_of, args.offset_days)
        (sink.compact_days if args.command == "compact" else sink.export_days)(knowledge, args.out, day)
    elif args.command == "stream":
        stream = knowledge_stream(spark, args.landing, args.files_per_trigger)
        trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
        if args.kind == "findings":
            query = start_detect_outliers_stream(stream, args.out, args.checkpoint, trigger)
        elif args.kind == "alerts":
            query = start_finding_alert_stream(stream, args.out, args.checkpoint, args.lateness_days, trigger)
        elif args.kind == "merged":
            query = start_merge_histogram_stream(stream, args.out, args.checkpoint, trigger)
        else:
            query = start_windowed_findings_stream(stream, args.out, args.checkpoint, args.lateness_days, trigger)
        query.awaitTermination()
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
