"""Staged appends that let a job reuse rows while computing and writing them only once."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from heliotally.sources.files import Location
from heliotally.sources.lock import check_leases
from heliotally.sources.tables import PartitionedTable

_INCOMING_DIR = "_incoming"


@contextmanager
def appending(table: PartitionedTable, rows: DataFrame) -> Iterator[DataFrame]:
    """Write the rows to a staging directory under the table and yield the staged DataFrame.

    The staged files are moved into the table on exit. If the block raises, nothing is appended.
    """
    staging_table = replace(
        table, path=f"{table.path}/{_INCOMING_DIR}/{uuid.uuid4().hex}"
    )
    source = Location(table.spark, staging_table.path)
    target = Location(table.spark, table.path)
    source.make_new_folder()
    try:
        staging_table.append(rows)
        yield staging_table.read().select(*table.schema.names)
        check_leases()
        for value in staging_table.partitions():
            partition_dir = f"{table.layout.column}={value}"
            (target / partition_dir).make_folder()
            for name in (source / partition_dir).names():
                (source / f"{partition_dir}/{name}").move_to(
                    target / f"{partition_dir}/{name}"
                )
    finally:
        source.remove_new_folder()
