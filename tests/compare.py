"""Compare Spark results with reference SQL or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heliotally.sources.schemas import SCHEMAS_BY_TABLE


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query, registering each fleet table found in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS_BY_TABLE:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def _canonicalize(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns, exact_keys, float_keys = {}, {}, {}
    for name, values in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_timestamp(values.type):
            values = values.cast(pa.timestamp("us"))
        columns[name] = values
        if pa.types.is_floating(values.type):
            float_keys[name] = np.round(values.to_numpy(), 6)
        elif not pa.types.is_nested(values.type):
            exact_keys[name] = values
    sort_keys = pa.table({**exact_keys, **float_keys})
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that column names, types, nulls and values match, with floats within ``tolerance``."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"
