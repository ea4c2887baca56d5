"""Alerts for board files that are missing when a day's postings are due.

The lines of landed files are a stream with their landing time. Every board has a
state with the days that are still open and those whose file came in time. When the
stream's time passes a day's due time, the day is closed, and a board without a line in
time gets its alert; nothing waits for the missing file. State and output are
checkpointed, so each alert is given once, also after a restart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schema

DUE = dt.time(10, 0)
ALERT = "run_date date, file_source string, due timestamp_ntz"
EPOCH = dt.date(1970, 1, 1)
DAY_MS = 86_400_000


def _arrivals(lines: DataFrame) -> DataFrame:
    """(board, day, own, landed) of the lines: per batch of a task only the first and last landing of each file, for every board."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = batch.groupby(["day", "file_source"], as_index=False)["landed"].agg(["min", "max"])
            slim = ends.melt(["day", "file_source"], ["min", "max"], value_name="landed").drop(columns="variable").drop_duplicates()
            # Any board's lines move the time of all boards on.
            slim = slim.merge(pd.DataFrame({"board": schema.BOARD_FILES}), how="cross")
            yield pd.DataFrame({"board": slim["board"], "day": slim["day"], "own": slim["board"] == slim["file_source"], "landed": slim["landed"]})

    day = F.datediff("run_date", F.lit(EPOCH))
    known = lines.select(day.alias("day"), "file_source", F.col("loaded_at").cast("timestamp").alias("landed"))
    return known.mapInPandas(reduce, "board string, day int, own boolean, landed timestamp")


def missing_file_alerts(lines: DataFrame, due: dt.time = DUE) -> DataFrame:
    """(run_date, file_source, due): boards of which no line had landed at ``due`` of a day.

    ``lines`` is a stream with the columns run_date, file_source and loaded_at that comes in
    order of ``loaded_at``, a few files at a time. Every calendar day from the earliest run
    date on is watched. The session's time zone is UTC.
    """
    due_ms = (due.hour * 60 + due.minute) * 60_000 + due.second * 1000

    def judge(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # First day watched, next day to close, and days from then on whose file came in time.
        first, following, in_time = state.get if state.exists else (None, None, [])
        in_time, missing = set(in_time), []
        for frame in frames:
            if frame.empty:  # called because time has passed
                continue
            earliest = int(frame["day"].min())
            if first is None:
                first = following = earliest
            # Days before the first one known were due before any of their lines landed.
            missing += range(earliest, first)
            first = min(first, earliest)
            landed = frame["landed"].astype("datetime64[ms]").astype("int64")
            punctual = frame["own"] & (landed <= frame["day"].astype("int64") * DAY_MS + due_ms)
            in_time |= set(frame["day"][punctual].tolist())
        missing = [d for d in missing if d not in in_time]
        now = state.getCurrentWatermarkMs()
        while following * DAY_MS + due_ms < now:
            if following not in in_time:
                missing.append(following)
            following += 1
        state.update((first, following, sorted(d for d in in_time if d >= following)))
        state.setTimeoutTimestamp(max(following * DAY_MS + due_ms, now) + 1)
        dates = [EPOCH + dt.timedelta(days=d) for d in missing]
        yield pd.DataFrame({"run_date": dates, "file_source": key[0], "due": pd.to_datetime([dt.datetime.combine(d, due) for d in dates])})

    arrivals = _arrivals(lines).withWatermark("landed", "0 seconds")
    return arrivals.groupBy("board").applyInPandasWithState(
        judge, ALERT, "first int, following int, in_time array<int>", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_missing_file_alerts(lines: DataFrame, alerts_dir: str, checkpoint: str, available_now: bool = True, due: dt.time = DUE) -> StreamingQuery:
    """Append the alerts to the Parquet table ``alerts_dir``, each one once."""
    writer = missing_file_alerts(lines, due).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # Only boards have a state, however large the files are. A stream takes over the setting when it
    # starts, and every partition more would be an empty task with a Python worker in each batch.
    conf, name = lines.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    conf.set(name, str(len(schema.BOARD_FILES)))
    try:
        return writer.start(alerts_dir)
    finally:
        conf.set(name, usual)
