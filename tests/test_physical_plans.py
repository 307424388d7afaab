"""Tests for physical plan properties that determine scalability on a large cluster."""

import re

import pytest

from heliotally import daily_energy_report
from heliotally.jobs import ingest
from heliotally.operators.extract import fetch_readings
from heliotally.operators.sequence import MIN_SEGMENT_ROWS_CONF, TASK_ROWS_CONF
from heliotally.plans.catalog import discover_queries, get_reference_sql
from heliotally.session import setting
from heliotally.sources.scratch import ScratchDir
from heliotally.sources.tables import load
from tests.builders import utc
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_report_uses_one_pruned_scan_one_shuffle_and_no_python_udfs(
    spark, awkward_dir, plan_of
):
    plan = plan_of(daily_energy_report(load(spark, awkward_dir, "telemetry")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "StringStartsWith(topic,EZMCOGX)" in plan
    assert not re.search("pac|ct_power|received_at|Python|Join", plan)


@pytest.mark.usefixtures("tiny_segments")
def test_skewed_device_does_not_add_second_scan(spark, awkward_dir, plan_of):
    plan = plan_of(daily_energy_report(load(spark, awkward_dir, "telemetry")))
    assert plan.count("FileScan") == 1
    assert re.search(r"Exchange hashpartitioning\(topic#\d+, segment#\d+", plan)
    assert "Join" not in plan


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize(
    "name",
    [
        "report_rated_capacity",
        "panel_energy_own_interval",
        "repair_meter_counters",
        "reporting_outages",
    ],
)
def test_readings_are_shuffled_once_by_device_and_segment(
    spark, awkward_dir, capsys, monkeypatch, name
):
    original_write = ScratchDir.table

    def explain_and_write(scratch, df):
        df.explain("formatted")
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchDir, "table", explain_and_write)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        QUERIES[name](spark, awkward_dir).explain("formatted")
    plans = capsys.readouterr().out
    shuffles = re.findall(r"\) Exchange\nInput .*reading_id.*\nArguments: (.*)", plans)
    assert plans.count("telemetry.parquet") == len(shuffles) == 1
    assert re.match(r"hashpartitioning\(topic#\d+, segment#\d+", shuffles[0])
    assert not re.search(r"windowspecdefinition\(topic#\d+, (?!segment)", plans)


@pytest.mark.parametrize("segment_rows", [20, 32_000], ids=["cut", "whole"])
@pytest.mark.parametrize("name", ["panel_energy_own_interval", "reporting_outages"])
def test_gaps_are_aggregated_without_extra_shuffle(
    spark, awkward_dir, capsys, monkeypatch, name, segment_rows
):
    original_write = ScratchDir.table

    def explain_and_write(scratch, df):
        df.explain("formatted")
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchDir, "table", explain_and_write)
    with setting(spark, MIN_SEGMENT_ROWS_CONF, segment_rows), setting(
        spark, TASK_ROWS_CONF, 100
    ):
        result = QUERIES[name](spark, awkward_dir)
    result.explain("formatted")
    assert not re.search(r"\) Exchange\nInput .*\bgap_s#", capsys.readouterr().out)
    assert_same_rows(result, run_sql(get_reference_sql(QUERIES[name]), awkward_dir))


def test_archive_fetch_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, awkward_dir, plan_of
):
    archive = ingest.archive_table(spark, str(tmp_path))
    readings = load(spark, awkward_dir, "telemetry")
    ingest.archive_telemetry(readings, archive)
    bounds = utc("2024-03-02 18:29:59"), utc("2024-03-03 18:29:59")
    batch_df = fetch_readings(archive.read(), *bounds)
    plan = plan_of(batch_df)
    assert re.search(r"PartitionFilters: \[[^]]*<= 2024-03-03[^]]*>= 2024-03-02", plan)
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(created_at", plan)
    assert batch_df.count() == fetch_readings(readings, *bounds).count() > 0


def test_message_body_is_parsed_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(QUERIES["normalize_read_times"](spark, awkward_dir)).count("parseJson")
        == 1
    )


def test_top_n_ranking_applies_partial_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["top_yield_devices"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "report_rated_capacity",
        "run_coverage_audit",
        "failure_streaks",
        "device_day_completeness",
        "approx_arrival_delay",
        "flooding_topics",
        "registry_coverage",
        "yield_trend",
        "merge_additive",
    ],
)
def test_joins_are_equi_joins_without_forced_broadcast(
    spark, awkward_dir, plan_of, name
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian", plan)
