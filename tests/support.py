"""Test helpers for comparing results and building small inputs."""

import json
import math
import os
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorline import schemas

TABLES = {
    "raw_posts": schemas.RAW_POSTS,
    "feed_messages": schemas.FEED_MESSAGES,
    "scored_lines": schemas.SCORED_LINES,
    "stored_sentences": schemas.SENTENCES,
    "stored_tags": schemas.TAGS,
    "rated_sentences": schemas.RATED_SENTENCES,
    "polarity_lexicon": schemas.LEXICON,
    "tracked_terms": schemas.TRACKED_TERMS,
    "saved_searches": schemas.SAVED_SEARCHES,
    "place_names": schemas.PLACE_NAMES,
}


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so it can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(folder, **rows: Iterable[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(rows.get(name, []), schema),
            os.path.join(folder, f"{name}.parquet"),
        )
    return str(folder)


def write_source_file(folder, rows: Iterable[tuple], schema: StructType) -> None:
    """Add a Parquet file to a streaming source directory, with a later mtime than all previous files."""
    os.makedirs(folder, exist_ok=True)
    file_index = len(os.listdir(folder))
    path = os.path.join(folder, f"{file_index:04d}.parquet")
    pq.write_table(arrow_table(rows, schema), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files and caches."""
    return sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics(spark, action)
    )


def records_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics(spark, action)
    )


def task_metrics(spark: SparkSession, action: Callable[[], object]) -> list[dict]:
    """Run ``action`` and return the metrics for each of its tasks, captured in a dedicated event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def bytes_in(folder) -> int:
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to UTC."""
    selected_df = df.select(*columns) if columns else df
    return _sorted(
        [_to_utc(value, local=True) for value in row] for row in selected_df.collect()
    )


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
                connection.read_parquet(files).create_view(name)
        result = connection.sql(statement)
        rows = _sorted(
            [_to_utc(value, local=False) for value in row] for row in result.fetchall()
        )
        return result.columns, rows


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> list[tuple]:
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns
    actual = collect_sorted_rows(df)
    assert_same_rows(actual, expected)
    return actual


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, allowing for floating-point error due to summation order."""
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _to_utc(value, local: bool):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if local or value.tzinfo else value.replace(tzinfo=UTC)


def _sorted(rows) -> list[tuple]:
    def sort_key(row):
        exact_values = [
            (v is None, v) for v in row if not isinstance(v, float) and v is not None
        ]
        return (
            repr(exact_values),
            [v is None for v in row],
            [round(v, 7) for v in row if isinstance(v, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)
