"""Streaming jobs that maintain the app's live view tables. Readings may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotally.functions.times import floor_time
from heliotally.jobs.totals import upsert_increments, additive_schema
from heliotally.operators.filters import (
    filter_dated_readings,
    filter_valid_timestamps,
    filter_not_null,
)
from heliotally.operators.registry import with_device_labels
from heliotally.operators.sequence import ORDER
from heliotally.settings import RUN_PERIOD_S
from heliotally.sources import schemas
from heliotally.sources.keyed import KeyedFileTable
from heliotally.sources.layouts import partition_by_device, partition_by_local_day
from heliotally.streaming.job import StreamJob

_LATEST_STATE_SCHEMA = schemas.schema(
    topic=schemas.STRING,
    last_seen=schemas.TIMESTAMP,
    last_reading_id=schemas.LONG,
    **schemas.MEASURE_TYPES,
)
_PERIOD_SUM_TYPES = {
    "readings": schemas.LONG,
    "idle_readings": schemas.LONG,
    "sum_pac_w": schemas.DOUBLE,
}
_PERIODS_SCHEMA = schemas.schema(
    district=schemas.STRING,
    period_start=schemas.TIMESTAMP,
    **_PERIOD_SUM_TYPES,
    max_pac_w=schemas.DOUBLE,
)


class LatestStateStream(StreamJob):
    """Maintains each device's latest non-null values in ``<folder>/latest``.

    Readings are ordered by event time, so a late reading cannot overwrite a newer one. The state
    holds one row per device.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        path = f"{folder}/latest"
        self.table = KeyedFileTable(
            spark,
            path,
            _LATEST_STATE_SCHEMA,
            layout=partition_by_device(),
            key=("topic",),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sort_key = F.struct(*ORDER)
        latest_values = [
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in schemas.MEASURES
        ]
        by_device = filter_dated_readings(filter_valid_timestamps(stream)).groupBy(
            "topic"
        )
        return by_device.agg(
            F.max("created_at").alias("last_seen"),
            F.max_by("reading_id", sort_key).alias("last_reading_id"),
            *latest_values,
        )

    def process(self, batch: DataFrame, micro_batch_id: int) -> None:
        # Spark 4.1 cannot cache a batch that still carries the sort order of its state operator.
        self.table.replace_rows(batch.repartition("topic"))

    def result(self) -> DataFrame:
        return self.table.read_or_empty().select(*_LATEST_STATE_SCHEMA.names)


class DistrictPowerStream(StreamJob):
    """Aggregates inverter output per district and sliding window into ``<folder>/periods``.

    Running sums are kept in that table rather than in the state store, so arbitrarily late
    readings are still counted and no state accumulates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        devices: DataFrame,
        slide_s: int = RUN_PERIOD_S,
        slides_per_period: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.devices = devices
        self.slide_s = slide_s
        self.period_s = slide_s * slides_per_period
        self.table = KeyedFileTable(
            spark,
            f"{folder}/periods",
            additive_schema(_PERIODS_SCHEMA, _PERIOD_SUM_TYPES),
            layout=partition_by_local_day("period_start", "period_day"),
            key=("district", "period_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = filter_not_null(
            filter_dated_readings(filter_valid_timestamps(stream)), "pac"
        )
        return readings.select(
            "topic", floor_time("created_at", self.slide_s).alias("slot"), "pac"
        )

    def process(self, batch: DataFrame, micro_batch_id: int) -> None:
        # Pre-aggregate per device so that a hot key does not skew the join with the device registry.
        slot_totals = batch.groupBy("topic", "slot").agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("pac") <= 0).alias("idle_readings"),
            F.sum("pac").alias("sum_pac_w"),
            F.max("pac").alias("max_pac_w"),
        )
        sliding_window = F.window(
            "slot", f"{self.period_s} seconds", f"{self.slide_s} seconds"
        )
        max_power = F.max("max_pac_w")
        periods = (
            with_device_labels(slot_totals, self.devices, "district")
            .withColumn("period_start", sliding_window["start"])
            .groupBy(*self.table.key)
            .agg(
                *(F.sum(name).alias(name) for name in _PERIOD_SUM_TYPES),
                max_power.alias("max_pac_w"),
            )
        )
        upsert_increments(
            self.table,
            periods,
            micro_batch_id - 1,
            micro_batch_id,
            special={"max_pac_w": max_power},
        )

    def result(self) -> DataFrame:
        mean_power = (F.col("sum_pac_w") / F.col("readings")).alias("mean_pac_w")
        periods = self.table.read_or_empty()
        return periods.select(
            *self.table.key, "readings", "idle_readings", mean_power, "max_pac_w"
        )
