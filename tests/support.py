"""Test helpers for running DuckDB reference queries and comparing DataFrames."""

import csv
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.session import BLOCK_ROWS_CONF, BROADCAST_BYTES_CONF
from factorloom.sources.tables import OutputFolder, Table

# Thresholds low enough that a few hundred rows exercise the code paths for skewed groups and large lookups.
SMALL_BLOCKS_CONF = {BLOCK_ROWS_CONF: 40, BROADCAST_BYTES_CONF: 0}


def sql(query: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table().to_pandas()


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Convert to pandas, asserting that Spark results contain no NaN, which pandas cannot distinguish from null."""
    if isinstance(df, pd.DataFrame):
        return df
    table = df.toArrow()
    for name, column in zip(table.column_names, table.columns):
        assert not (
            pa.types.is_floating(column.type) and pc.any(pc.is_nan(column)).as_py()
        ), f"NaN in {name}"
    return table.to_pandas()


def precompute_job_runs(request, spark, data_dir: str) -> dict:
    """Run the ``job`` of each test using the requesting fixture in a thread pool; return completed futures by job."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: to_pandas(job(spark, data_dir)), job)
            for job in jobs
        }


def stored(spark, out_dir, table_name: str) -> pd.DataFrame:
    return to_pandas(OutputFolder.at(spark, out_dir).table(table_name).read())


def read_matrices(folder: Path, partition_column: str) -> pd.DataFrame:
    """Read the non-empty cells of exported matrices with a standard CSV reader, validating shape and sort order."""
    cells = []
    for partition_dir in {path.parent for path in folder.rglob("*.csv")}:
        text = "".join(
            path.read_text(encoding="utf-8")
            for path in sorted(partition_dir.glob("*.csv"))
        )
        (date_header, *assets), *rows = csv.reader(text.splitlines(keepends=True))
        assert (
            date_header == "DATE"
            and rows == sorted(rows)
            and assets == sorted(set(assets))
        )
        partition_value = str(partition_dir.relative_to(folder)).removeprefix(
            f"{partition_column}="
        )
        for month, *fields in rows:
            non_empty = [
                cell
                for cell in enumerate(zip(assets, fields, strict=True), 2)
                if cell[1][1]
            ]
            cells += [
                (partition_value, month, asset, col_no, float(text))
                for col_no, (asset, text) in non_empty
            ]
    return pd.DataFrame(
        cells,
        columns=[partition_column, "month_label", "asset_id", "col_no", "cell_value"],
    )


def _sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    float_columns = list(df.select_dtypes(float))
    sort_columns = [name for name in df if name not in float_columns] + float_columns
    df = df.reset_index(drop=True)
    return df.loc[df.round(7).sort_values(sort_columns).index].reset_index(drop=True)


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = to_pandas(actual)
    expected = to_pandas(expected)
    assert list(actual) == list(expected)
    assert len(actual) == len(expected)
    actual, expected = _sort_rows(actual), _sort_rows(expected.astype(actual.dtypes))
    for name in actual:
        if actual[name].dtype == float:
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance / 100, err_msg=name
            )
        else:
            assert actual[name].tolist() == expected[name].tolist(), name


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Stopped(Exception):
    pass


def inject_write_failure(monkeypatch, table_name: str, label: str = "") -> None:
    """Simulate a killed job by failing the next matching table write midway, leaving partial output."""
    original_publish = Table.publish

    def failing_save(folder):
        Path(folder).mkdir(parents=True)
        (Path(folder) / "part-00000.parquet").write_text(
            "made-up remains of an unfinished file"
        )
        monkeypatch.setattr(Table, "publish", original_publish)
        raise Stopped

    def patched_publish(table, save, kind="full", write_label=""):
        should_fail = table.path.endswith(table_name) and write_label == label
        return original_publish(
            table, failing_save if should_fail else save, kind, write_label
        )

    monkeypatch.setattr(Table, "publish", patched_publish)


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
