"""Compare each named query with its reference SQL, where one exists."""

import pyarrow.parquet as pq
import pytest

from heliotally.plans.catalog import discover_queries, get_reference_sql
from heliotally.session import setting
from heliotally.sources.schemas import SCHEMAS_BY_TABLE
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
CORE_QUERIES = [
    "daily_energy_report",
    "incremental_run",
    "documents_daily_report",
    "merge_additive",
]


def _mark_non_core_slow(names):
    return [
        pytest.param(name, marks=() if name in CORE_QUERIES else pytest.mark.slow)
        for name in names
    ]


def _assert_matches_sql(spark, name, data_dir):
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert_same_rows(QUERIES[name](spark, str(data_dir)), expected)
    return expected


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_segmented_devices_and_other_time_zone(
    spark, awkward_dir, name
):
    with setting(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        assert _assert_matches_sql(spark, name, awkward_dir).num_rows > 0


@pytest.mark.parametrize("name", _mark_non_core_slow(QUERIES_WITH_SQL))
def test_matches_sql_on_sample_tables(spark, data_root, name):
    assert _assert_matches_sql(spark, name, data_root / "sf0.01").num_rows > 0


@pytest.mark.parametrize("name", _mark_non_core_slow(QUERIES))
def test_handles_empty_tables(spark, tmp_path, name):
    for table, schema in SCHEMAS_BY_TABLE.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{table}.parquet")
    if name in QUERIES_WITH_SQL:
        _assert_matches_sql(spark, name, tmp_path)
    else:
        QUERIES[name](spark, str(tmp_path)).collect()
