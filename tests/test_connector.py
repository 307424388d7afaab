"""Tests for the scheduled job against a connector that upserts documents by key."""

import pickle
import sys
import uuid
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from heliotally.cli import main
from heliotally.jobs import app_store
from heliotally.jobs.run_log import read_progress
from heliotally.jobs.totals import STORED_TOTALS_SCHEMA
from heliotally.operators.extract import get_last_checkpoint
from heliotally.session import setting
from heliotally.settings import FAILURE, LOG_TYPE, SUCCESS
from heliotally.sources import schemas
from heliotally.sources.keyed import KeyedConnectorTable
from heliotally.sources.tables import Table
from tests.builders import DAY, MORNING_READINGS, A, telemetry, totals_by_topic, utc
from tests.faults import SHORT_LEASE_S, Killed, crash_before_logging
from tests.site import TWO_BATCH_TOTALS, Deployment

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeDocumentStore(DataSourceReader, DataSourceWriter):
    """Fake document store with one file per document, visible as soon as it is written.

    If the ``key`` option is set, writes are upserts keyed on that field.
    """

    def __init__(self, options, fields=()):
        self.folder = Path(options["collection"])
        self.key = options.get("key")
        self.fields = fields

    def find(self):
        return [pickle.loads(path.read_bytes()) for path in self.folder.glob("*")]

    def save(self, document):
        self.folder.mkdir(exist_ok=True)
        filename = str(document[self.key]) if self.key else uuid.uuid4().hex
        (self.folder / filename).write_bytes(pickle.dumps(document))

    def read(self, partition):
        return (tuple(map(document.get, self.fields)) for document in self.find())

    def write(self, iterator):
        for row in iterator:
            self.save(row.asDict())
        return WriterCommitMessage()


class DocumentStore(DataSource):
    def reader(self, schema):
        return FakeDocumentStore(self.options, schema.names)

    def writer(self, schema, overwrite):
        return FakeDocumentStore(self.options)


def test_batches_are_applied_exactly_once_with_non_transactional_writes(
    spark, tmp_path
):
    spark.dataSource.register(DocumentStore)
    deployment = Deployment(spark, tmp_path)
    log_options = {"collection": str(tmp_path / "runs"), "key": "log_id"}
    deployment.log = Table(spark, "", schemas.RUN_LOG, "DocumentStore", log_options)
    deployment.totals = KeyedConnectorTable(
        spark,
        "",
        STORED_TOTALS_SCHEMA,
        "DocumentStore",
        {"collection": str(tmp_path / "stats"), "key": "record_key"},
        key=("record_key",),
        lease_path=str(tmp_path / "lease"),
        lease_s=SHORT_LEASE_S,
    )
    deployment.run("04:36").check()
    with pytest.raises(Killed), crash_before_logging():
        deployment.run("04:45")
    deployment.run("18:00").check()
    assert totals_by_topic(deployment.totals.read()) == TWO_BATCH_TOTALS
    assert deployment.logged("log_id", "shape") == [(1, "(2, 12)"), (2, "(2, 12)")]


def test_cli_resumes_from_and_updates_app_documents(spark, tmp_path):
    spark.dataSource.register(DocumentStore)
    stats_path = str(tmp_path / "stats")
    midnight = datetime(2025, 10, 6)
    existing_total = {
        "Topic": A,
        "Date": midnight,
        "OP_kWh": 10.0,
        "key": f"{A}_{DAY}_solar_inv",
    }
    FakeDocumentStore({"collection": stats_path, "key": "key"}).save(
        {**existing_total, "type": "OnGrid_report_metrics"}
    )
    collection = FakeDocumentStore({"collection": stats_path})
    last_run = {
        "type": "OnGrid_report_metrics_log",
        "status": "success",
        "endtime": utc("04:45"),
    }
    collection.save(last_run)
    telemetry(spark, MORNING_READINGS).write.parquet(str(tmp_path / "telemetry"))

    main(f"""run --source {tmp_path}/telemetry --clock {DAY}T18:00Z
        --app-documents --state {tmp_path}/state
        --totals-connector DocumentStore --totals-option collection={stats_path} --totals-option key=key
        --log-connector DocumentStore --log-option collection={stats_path}""".split())
    documents = collection.find()
    (total,) = (document for document in documents if document.get("Topic") == A)
    (log_entry,) = (document for document in documents if "shape" in document)
    assert (len(documents), total["Date"], total["OP_kWh"]) == (4, midnight, 10.1)
    assert " ".join(total) == (
        "Topic Date PV_kWh OP_kWh Grid_to_load_kWh PV_to_grid_kWh PV_to_load_kWh Total_Load_kWh"
        " solar_flag insert_datetime type key"
    )
    assert (
        " ".join(log_entry)
        == "starttime endtime shape type status error run_time insert_datetime"
    )


@pytest.mark.parametrize(
    ("failed_days", "rows_read"), [(1, [4]), (30, [4, 91]), (500, [4, 91, 1000])]
)
def test_app_log_lookback_expands_until_a_successful_run_is_found(
    spark, tmp_path, capsys, failed_days, rows_read
):
    collection = app_store.file_backed_collection(spark, f"{tmp_path}/stats")
    now = utc("18:00")
    runs = [
        (
            LOG_TYPE,
            FAILURE if days_ago < failed_days else SUCCESS,
            now - timedelta(days=days_ago),
        )
        for days_ago in range(1000)
    ]
    collection.append(
        spark.createDataFrame(runs, "type string, status string, endtime timestamp")
    )
    scanned_dfs = []

    def summarize(df):
        scanned_dfs.append(df)
        return get_last_checkpoint(df)

    progress = read_progress(
        app_store.app_log(collection), summarize, "checkpoint", now
    )
    assert progress.checkpoint == now - timedelta(days=failed_days)
    assert [df.count() for df in scanned_dfs] == rows_read
    with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
        scanned_dfs[0].explain()
    assert "GreaterThanOrEqual(endtime," in capsys.readouterr().out


def test_documents_without_metadata_fields_are_updated_exactly_once(spark, tmp_path):
    deployment = Deployment(spark, tmp_path)
    collection = app_store.file_backed_collection(spark, f"{tmp_path}/stats")
    totals = app_store.app_totals(collection, f"{tmp_path}/state")
    deployment.totals = replace(totals, lease_s=SHORT_LEASE_S)
    deployment.log = app_store.app_log(collection)
    deployment.run("04:36").check()
    with pytest.raises(Killed), crash_before_logging():
        deployment.run("04:45")
    deployment.run("18:00").check()
    assert totals_by_topic(deployment.totals.read()) == TWO_BATCH_TOTALS
    stored_df = spark.read.json(collection.path).drop("key_day")
    assert stored_df.count() == 4
    assert set(stored_df.columns) == set(app_store.DOCUMENT_SCHEMA.names) - {
        "_id",
        "error",
    }
