"""Streaming jobs for device monitoring: counter alerts and online sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotally.functions.times import floor_time, seconds_between, time_literal
from heliotally.operators.counters import (
    LAG_DEPTH,
    counter_deltas,
    classify_counter_steps,
)
from heliotally.operators.filters import filter_not_null, prepare_report_readings
from heliotally.operators.report import union_with_context
from heliotally.operators.sequence import get_latest_readings
from heliotally.operators.timestamps import collect_single_row
from heliotally.settings import DEFAULT_RULES, Rules
from heliotally.sources import schemas
from heliotally.sources.carry import StateStore
from heliotally.sources.keyed import KeyedFileTable
from heliotally.sources.layouts import BY_READING_DAY, partition_by_local_day
from heliotally.sources.scratch import cached
from heliotally.streaming.job import StreamJob

_ALERTS_SCHEMA = schemas.schema(
    reading_id=schemas.LONG,
    counter_name=schemas.STRING,
    topic=schemas.STRING,
    created_at=schemas.TIMESTAMP,
    alert=schemas.STRING,
    delta_wh=schemas.DOUBLE,
)
_SESSIONS_SCHEMA = schemas.schema(
    topic=schemas.STRING,
    online_from=schemas.TIMESTAMP,
    online_until=schemas.TIMESTAMP,
    readings=schemas.LONG,
    closed=schemas.BOOLEAN,
)


class CounterAlertsStream(StreamJob):
    """Appends a row to ``<folder>/alerts`` for each counter dip or spike.

    Readings must arrive in event-time order. Each device's last two readings are kept in state,
    so the result does not depend on micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        key = ("reading_id", "counter_name")
        self.table = KeyedFileTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, layout=BY_READING_DAY, key=key
        )
        self._context = StateStore(spark, f"{folder}/context", schemas.REPORT_READINGS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return prepare_report_readings(stream, self.rules).select(
            *schemas.REPORT_READINGS.names
        )

    def process(self, batch: DataFrame, micro_batch_id: int) -> None:
        readings = union_with_context(self._context.before(micro_batch_id), batch)
        steps = classify_counter_steps(counter_deltas(readings, self.rules)).filter(
            ~F.col("counted")
        )
        anomalies = steps.filter(F.col("verdict").isin("dip", "spike"))
        with cached(
            anomalies.withColumnRenamed("verdict", "alert").select(
                *_ALERTS_SCHEMA.names
            )
        ) as alerts:
            self.table.append_missing(alerts)
        self._context.hand_on(micro_batch_id, get_latest_readings(readings, LAG_DEPTH))

    def result(self) -> DataFrame:
        return self.table.read_or_empty().select(*_ALERTS_SCHEMA.names)


class OnlineSessionsStream(StreamJob):
    """Sessionizes each device's readings, splitting on gaps longer than ``max_silence_s``.

    Readings must be streamed in arrival order. Closed sessions are written to ``<folder>/closed``.
    Open sessions are kept as state in ``<folder>/open``, where the app can also query them;
    Spark's session windows would emit a session only after it has ended.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_silence_s: int = 5400
    ) -> None:
        super().__init__(spark, folder)
        self.max_silence_s = max_silence_s
        layout = partition_by_local_day("online_until", "end_day")
        key = ("topic", "online_until")
        self.table = KeyedFileTable(
            spark, f"{folder}/closed", _SESSIONS_SCHEMA, layout=layout, key=key
        )
        self._open = StateStore(spark, f"{folder}/open", _SESSIONS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "topic").select("topic", "received_at")

    def process(self, batch: DataFrame, micro_batch_id: int) -> None:
        # Arrivals in the same max_silence_s bucket always share a session, so buckets can be
        # pre-aggregated map-side and even a hot key sends few rows to the window function.
        buckets = batch.groupBy("topic", floor_time("received_at", self.max_silence_s))
        intervals = buckets.agg(
            F.min("received_at").alias("online_from"),
            F.max("received_at").alias("online_until"),
            F.count("*").alias("readings"),
        )
        open_sessions = self._open.before(micro_batch_id).drop("closed")
        with cached(
            self._join_up(open_sessions.union(intervals.select(*open_sessions.columns)))
        ) as sessions:
            latest_arrival = collect_single_row(
                sessions.agg(F.max("online_until").alias("now"))
            ).now
            inactive_s = seconds_between("online_until", time_literal(latest_arrival))
            flagged = sessions.withColumn("closed", inactive_s > self.max_silence_s)
            self.table.append_missing(flagged.filter("closed"))
            self._open.hand_on(micro_batch_id, flagged.filter(~F.col("closed")))

    def result(self) -> DataFrame:
        return (
            self.table.read_or_empty()
            .select(*_SESSIONS_SCHEMA.names)
            .union(self._open.latest())
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        device_window = Window.partitionBy("topic").orderBy("online_from")
        prev_end = F.max("online_until").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "begins", seconds_between(prev_end, "online_from") > self.max_silence_s
            )
            .withColumn("session", F.count_if("begins").over(device_window))
            .groupBy("topic", "session")
            .agg(
                F.min("online_from").alias("online_from"),
                F.max("online_until").alias("online_until"),
                F.sum("readings").alias("readings"),
            )
            .drop("session")
        )
