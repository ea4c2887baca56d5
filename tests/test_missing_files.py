"""Alerts of the stream against a plain look at all lines, also when it is stopped in between."""

from __future__ import annotations

import datetime as dt
import os

from jobtide.schema import BOARD_FILES
from jobtide.streaming.exports import export_stream
from jobtide.streaming.missing import ALERT, start_missing_file_alerts

from .tables import EXPORT_SCHEMA, export_row


def plain(lines, due=dt.time(10)):
    seen = [(r[1], r[2], r[-1]) for r in lines]
    day, last = min(d for d, _, _ in seen), max(t for _, _, t in seen)
    out = set()
    while (at := dt.datetime.combine(day, due)) < last:
        out |= {(day, b, at) for b in BOARD_FILES if not any((d, f) == (day, b) and t <= at for d, f, t in seen)}
        day += dt.timedelta(days=1)
    return out


def line(n, day, board, landed):
    return export_row(n, day, board, n, "A", "분석가", f"u{n}", loaded_at=dt.datetime.fromisoformat(landed))


def test_alerts_equal_plain_search_also_after_a_restart(spark, scratch):
    batches = [
        [line(1, "2026-06-02", "wanted", "2026-06-02 09:45"), line(2, "2026-06-02", "saramin", "2026-06-02 10:00"), line(3, "2026-06-02", "jobkorea", "2026-06-02 10:00:01")],
        [line(4, "2026-06-01", "remember", "2026-06-02 11:00"), line(4, "2026-06-01", "remember", "2026-06-02 11:00")],
        [line(5, "2026-06-03", b, "2026-06-03 09:00") for b in BOARD_FILES] + [line(6, "2026-06-02", "remember", "2026-06-03 09:30")],
        [line(7, "2026-06-06", "wanted", "2026-06-06 09:00")],
        [line(8, "2026-06-07", "wanted", "2026-06-07 10:00")],
    ]
    landing, alerts = scratch + "/landing", scratch + "/alerts"
    schema = spark.createDataFrame([], EXPORT_SCHEMA).schema
    done = []
    for batch in batches:
        spark.createDataFrame(batch, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        done += batch
        start_missing_file_alerts(export_stream(spark, landing, schema, 1), alerts, scratch + "/ckpt").awaitTermination()
        got = [tuple(r) for r in spark.read.schema(ALERT).parquet(alerts).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(done)


def test_state_has_a_partition_for_each_board_on_any_cluster(spark, scratch):
    lines = [line(1, "2026-06-02", "wanted", "2026-06-02 09:45"), line(2, "2026-06-03", "wanted", "2026-06-03 10:30")]
    spark.createDataFrame(lines, EXPORT_SCHEMA).coalesce(1).write.parquet(scratch + "/landing")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        stream = export_stream(spark, scratch + "/landing", spark.createDataFrame([], EXPORT_SCHEMA).schema)
        start_missing_file_alerts(stream, scratch + "/alerts", scratch + "/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([x for x in os.listdir(scratch + "/ckpt/state/0") if x.isdigit()]) == len(BOARD_FILES)
    assert {tuple(r) for r in spark.read.schema(ALERT).parquet(scratch + "/alerts").collect()} == plain(lines)
