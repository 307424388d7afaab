"""Streaming jobs that ingest messages and merge batch totals exactly once.

Duplicates can arrive arbitrarily late, so a watermark cannot bound them. Instead of keeping every
id in the state store, these jobs deduplicate against the matching date partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliotally.functions.numbers import null_to_zero
from heliotally.functions.times import HOUR_S, floor_time
from heliotally.jobs.totals import upsert_increments, additive_schema, totals_table
from heliotally.operators.documents import LOADED, classify_messages
from heliotally.operators.records import total_sum_exprs, totals_by_key
from heliotally.sources import schemas
from heliotally.sources.keyed import KeyedFileTable
from heliotally.sources.layouts import BY_KEY_DAY, partition_by_local_day
from heliotally.sources.scratch import cached
from heliotally.sources.tables import PartitionedTable
from heliotally.streaming.job import StreamJob

_MERGED_SCHEMA = schemas.schema(
    record_key=schemas.STRING,
    **schemas.TOTAL_TYPES,
    batches_added=schemas.LONG,
    last_batch_id=schemas.LONG,
)
_LEDGER_SCHEMA = schemas.schema(
    batch_id=schemas.LONG, record_key=schemas.STRING, delivery=schemas.LONG
)


class IngestDocumentsStream(StreamJob):
    """Loads valid messages into ``<folder>/telemetry`` and others into ``<folder>/quarantine``."""

    source_schema = schemas.TELEMETRY_DOCS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = self._by_arrival("telemetry", schemas.TYPED_MESSAGES)
        self.quarantine = self._by_arrival("quarantine", schemas.QUARANTINED_MESSAGES)

    def process(self, batch: DataFrame, micro_batch_id: int) -> None:
        is_valid = F.col("outcome") == LOADED
        with cached(classify_messages(batch)) as messages:
            self.table.append_missing(messages.filter(is_valid))
            self.quarantine.append_missing(messages.filter(~is_valid))

    def result(self) -> DataFrame:
        """Return the number of stored messages per arrival hour and outcome."""
        loaded = self.table.read_or_empty().withColumn("outcome", F.lit(LOADED))
        messages = loaded.unionByName(
            self.quarantine.read_or_empty(), allowMissingColumns=True
        )
        by_hour = messages.groupBy(
            floor_time("received_at", HOUR_S).alias("received_hour"), "outcome"
        )
        return by_hour.agg(
            F.count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
        )

    def _by_arrival(self, name: str, schema: StructType) -> KeyedFileTable:
        layout = partition_by_local_day("received_at", "received_day")
        path = f"{self.folder}/{name}"
        return KeyedFileTable(
            self.spark, path, schema, layout=layout, key=("message_id",)
        )


class MergeBatchesStream(StreamJob):
    """Adds batch totals to ``<folder>/totals``; a ledger tells which have been added already."""

    source_schema = schemas.METRIC_BATCHES

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = additive_schema(_MERGED_SCHEMA, (*schemas.TOTALS, "batches_added"))
        self.table = totals_table(spark, f"{folder}/totals", schema)
        self._ledger = PartitionedTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, layout=BY_KEY_DAY
        )

    def open_with(self, existing_totals: DataFrame) -> None:
        """Initialize the table from existing totals. Call this before the stream first starts."""
        self.table.create(totals_by_key(existing_totals))

    def process(self, batch: DataFrame, micro_batch_id: int) -> None:
        ledger = self._ledger.read_partitions(self._ledger.partitions_of(batch))
        applied = ledger.filter(F.col("delivery") < micro_batch_id)
        with cached(
            batch.distinct().join(applied, ["batch_id", "record_key"], "left_anti")
        ) as new_records:
            increments = new_records.groupBy("record_key").agg(
                *total_sum_exprs(),
                F.count("*").alias("batches_added"),
                F.max("batch_id").alias("last_batch_id"),
            )
            merge_exprs = {"last_batch_id": F.max("last_batch_id")}
            upsert_increments(
                self.table,
                increments,
                micro_batch_id - 1,
                micro_batch_id,
                special=merge_exprs,
            )
            self._ledger.append(
                new_records.withColumn("delivery", F.lit(micro_batch_id))
            )

    def result(self) -> DataFrame:
        totals = self.table.read_or_empty().select(*_MERGED_SCHEMA.names)
        return totals.withColumn("batches_added", null_to_zero("batches_added"))
