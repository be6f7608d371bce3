"""Test helpers for building tables and comparing results."""

import io
import math
import os
import random
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aspectflow.schema import PRED_COLUMNS
from aspectflow.sources.tables import SCHEMAS, table_path

Record = dict[str, Any]


def arrow_table(table_name: str, rows: Sequence[Record]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Sequence[Record]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def add_file(
    data_dir: Path | str,
    table_name: str,
    rows: Sequence[Record],
    modified: float | None = None,
) -> None:
    """Add a Parquet file to a table atomically, since a streaming query may be reading the directory."""
    path = Path(table_path(str(data_dir), table_name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path / "_draft")
    if modified is not None:
        os.utime(path / "_draft", (modified, modified))
    (path / "_draft").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Record]], files: int = 1
) -> str:
    for table_name, rows in tables.items():
        shuffled = random.Random(0).sample(list(rows), len(rows))
        for file_index in range(files):
            add_file(data_dir, table_name, shuffled[file_index::files])
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in records(df)]


def result_row(
    row_id: int,
    processed_at: datetime | None,
    code: int | None = -1,
    review: str = "tốt",
) -> Record:
    """Build a result table row with the same predicted code for every aspect."""
    return {
        "id": row_id,
        "review": review,
        **dict.fromkeys(PRED_COLUMNS, code),
        "processed_at": processed_at,
    }


def get_predicted_codes(row: Record) -> list[int | None]:
    return [row[column] for column in PRED_COLUMNS]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_input_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the number of input records read by its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counting the rows read")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages get evicted from the status store in long-running sessions.
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""

    def sort_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
        result_rows = rows(result) if isinstance(result, DataFrame) else result
        return sorted(
            result_rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(df, expected)
