"""Test helpers for building small tables, comparing results and simulating job crashes."""

import hashlib
import itertools
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfsight.plans.definitions import sql_definition
from shelfsight.schemas import SCHEMAS
from shelfsight.sources.files import Location

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def day(offset: float) -> datetime:
    return NEW_YEAR + timedelta(days=offset)


def book_id(title: str) -> str:
    return hashlib.md5(title.encode()).hexdigest()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name].toNullable()))


def table(spark, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(make_arrow_table(name, list(rows)))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def values(result: DataFrame | list[dict], *columns: str) -> list:
    """Collect the given columns as a list of scalars (one column) or tuples (multiple columns)."""
    selected = [tuple(row[name] for name in columns) for row in collect_rows(result)]
    return selected if len(columns) > 1 else [row[0] for row in selected]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, sql_definition(name))


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.13g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(
            sorted((name, _normalize_value(field)) for name, field in value.items())
        )
    return value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both results are equal as multisets of rows, comparing floats to 13 significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, collect_rows(result)))
        for result in (actual, expected)
    )
    extra, missing = (
        sorted(diff, key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected, {len(missing)} missing:\n{extra[:2]}\n{missing[:2]}"


def crash_after_each_write(monkeypatch, job) -> int:
    """Crash the job after each committed write and restart it until it completes. Return the number of crashes."""
    original_rename = Location.rename_to

    def rename_and_crash(source, target):
        original_rename(source, target)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr(Location, "rename_to", rename_and_crash)
        for crash_count in itertools.count():
            assert crash_count < 50, "the job never runs out of things to write"
            try:
                job()
                return crash_count
            except Exception as error:
                if "stopped by the test" not in str(error):
                    raise
