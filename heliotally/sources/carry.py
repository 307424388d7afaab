"""State persisted between consecutive steps of a job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliotally.sources import schemas
from heliotally.sources.tables import PartitionLayout, PartitionedTable

_ALTERNATING_LAYOUT = PartitionLayout(
    "turn", lambda: F.pmod("step", F.lit(2)).cast("string")
)


@dataclass(frozen=True)
class StateStore:
    """State store for a job whose steps are numbered sequentially from 0.

    Writes alternate between two partitions. A step retried after a crash therefore finds the
    previous step's state intact, and storage never exceeds twice the state size.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def before(self, step: int) -> DataFrame:
        """Return the state saved by the previous step, which is empty for the first step."""
        state_df = self._table().read_partitions([str((step - 1) % 2)])
        return state_df.filter(F.col("step") == step - 1).drop("step")

    def latest(self) -> DataFrame:
        """Return the most recently saved state."""
        state_df = self._table().read_or_empty()
        latest_step = state_df.agg(F.max("step")).scalar()
        return state_df.filter(F.col("step") == latest_step).select(*self.schema.names)

    def hand_on(self, step: int, state_df: DataFrame) -> None:
        """Save this step's state for the next step to read."""
        self._table().replace_partitions(state_df.withColumn("step", F.lit(step)))

    def _table(self) -> PartitionedTable:
        schema_with_step = schemas.schema(self.schema, step=schemas.LONG)
        return PartitionedTable(
            self.spark, self.path, schema_with_step, layout=_ALTERNATING_LAYOUT
        )
