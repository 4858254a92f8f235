"""Alerts on services that become abnormal or normal again, one of each, while knowledge streams in."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sipsentry.operators.rules import MEASURE_COLUMNS, fired_types, judged, row_measures
from sipsentry.streaming.jobs import keep_state_on_disk

DAY_MICROS = 86_400_000_000
# Long before any row arrives, so final from the start.
NO_DAY = -1_000_000
BEFORE = "_before"


def _final_at(day: Column, lag_days: int) -> Column:
    """The moment, in microseconds, from which an arriving row makes ``day`` final."""
    return (day + lag_days).cast("long") * DAY_MICROS


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one service and day in a batch as one row, so that a busy service sends few."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["service_name", "day"]).aggregate(
            [("ingest_time", "max"), *((name, "sum") for name in MEASURE_COLUMNS)]
        )
        rows = rows.select(["service_name", "day", "ingest_time_max", *(f"{name}_sum" for name in MEASURE_COLUMNS)])
        yield from rows.rename_columns(batch.schema.names).to_batches()


def finding_alerts(stream: DataFrame, lag_days: int = 5) -> DataFrame:
    """One row per alert: ``alert_day``, ``service_name``, ``abnormal_type`` and ``event``.

    A day is final once a row has arrived ``lag_days`` or more after its
    beginning; rows of it that arrive from then on change nothing.  ``opened``
    means that a final day has a finding which the day before hasn't, ``closed``
    the reverse; a day without rows has none.  ``stream`` must bring knowledge
    rows in the order of ``ingest_time``, across batches of any size.
    """
    day = F.unix_date("stat_time")
    on_time = F.unix_micros("ingest_time") < _final_at(day, lag_days)
    # Late rows and those without a service count for nothing, but still tell the time, so no filter may drop them.
    rows = row_measures(stream, F.when(on_time, day).otherwise(NO_DAY).alias("day"), "ingest_time")
    counted = (F.when(F.col("service_name").isNotNull(), F.col(c)).otherwise(0).cast("long").alias(c) for c in MEASURE_COLUMNS)
    rows = rows.select("service_name", "day", "ingest_time", *counted)
    # A day's sums serve twice: for the day itself, and for the next one as those of the day before.
    twice = rows.mapInArrow(_summed, rows.schema).withWatermark("ingest_time", "0 seconds").withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
    twice = twice.withColumn("day", F.col("day") + F.col("later"))
    # Sessions of a day all end when it is final, so they are one, and its sums are given out then.
    left = (_final_at(F.col("day"), lag_days) - F.unix_micros("ingest_time")) / F.lit(1_000_000).cast("decimal(7,0)")
    sums = lambda later, suffix: [F.sum(F.when(F.col("later") == later, F.col(c)).otherwise(0)).alias(c + suffix) for c in MEASURE_COLUMNS]
    days = twice.groupBy("service_name", "day", F.session_window("ingest_time", F.make_interval(secs=left))).agg(*sums(0, ""), *sums(1, BEFORE))
    types = lambda suffix: F.when(judged(suffix), fired_types(suffix=suffix)).otherwise(F.array().cast("array<int>"))
    changes = lambda event, a, b: F.transform(F.array_except(a, b), lambda t: F.struct(t.alias("abnormal_type"), F.lit(event).alias("event")))
    return days.withColumns({"now": types(""), "before": types(BEFORE)}).select(
        F.date_from_unix_date("day").alias("alert_day"), "service_name",
        F.inline(F.concat(changes("opened", F.col("now"), F.col("before")), changes("closed", F.col("before"), F.col("now")))),
    )


def start_finding_alert_stream(
    stream: DataFrame, alerts_path: str, checkpoint_path: str, lag_days: int = 5, trigger: dict | None = None
) -> StreamingQuery:
    """Append each alert to a Parquet folder as soon as its day is final.

    Progress and state lie in ``checkpoint_path``, and the file sink commits
    each batch once, so a restart neither loses nor repeats an alert.
    """
    keep_state_on_disk(stream.sparkSession)
    writer = finding_alerts(stream, lag_days).writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", alerts_path).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
