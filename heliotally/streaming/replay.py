"""Replay historical data through a streaming job as a sequence of micro-batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.sources.files import Location
from heliotally.sources.scratch import create_scratch_dir
from heliotally.sources.tables import Table
from heliotally.streaming.job import StreamJob


def _assign_micro_batch(
    df: DataFrame, num_batches: int, in_order_of: str | None
) -> Column:
    if in_order_of is None:
        return F.floor(F.rand(seed=0) * num_batches)
    micros = F.unix_micros(in_order_of)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(F.percentile_approx(micros, quantiles, 100)).first()[0] or []
    return sum(
        (F.when(micros > bound, 1).otherwise(0) for bound in upper_bounds[:-1]),
        F.lit(0),
    )


def replay(
    job: StreamJob, df: DataFrame, num_batches: int = 3, in_order_of: str | None = None
) -> DataFrame:
    """Stream ``df`` through a new job in several micro-batches and return the job's result.

    Rows are batched in order of the timestamp column ``in_order_of``, or randomly if it is None.
    The job stops after each micro-batch and restarts from its checkpoint for the next.
    """
    spark = job.spark
    scratch_dir = create_scratch_dir(job.spark)
    source_table = Table(spark, f"{scratch_dir}/inbox", job.source_schema)
    batched = df.withColumn(
        "delivery", _assign_micro_batch(df, num_batches, in_order_of)
    )
    batched.write.partitionBy("delivery").parquet(f"{scratch_dir}/waiting")
    Location(spark, source_table.path).make_folder()
    for batch_index in range(num_batches):
        staged_dir = Location(spark, f"{scratch_dir}/waiting/delivery={batch_index}")
        if staged_dir.exists():
            staged_dir.move_to(Location(spark, f"{source_table.path}/{batch_index}"))
            job.start(source_table.read_stream()).awaitTermination()
    return job.result()
