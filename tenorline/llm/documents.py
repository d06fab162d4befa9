"""Shared helpers for reading, sampling and filtering DataFrames with ``doc_id`` and ``text`` columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorline.llm import worker
from tenorline.operators.joins import JoinSide
from tenorline.runtime import distribute_package

# Text is processed in slices of about this size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 20


def sanitize_text(text_col: str = "text") -> Column:
    """Return a string column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    Only the IDs are shuffled unless there are duplicates.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs
    row = struct("*")
    ranked = docs.select(
        "doc_id", row.alias("row"), struct("text", to_json(row)).alias("rank")
    )
    return (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving all columns of ``docs``."""
    excluded_ids = JoinSide(
        excluded_docs.select(col("doc_id").alias("unwanted_id")).distinct()
    )
    keyed_docs = docs.select(
        col("doc_id").alias("unwanted_id"), struct("*").alias("row")
    )
    return excluded_ids.joined_to(keyed_docs, ["unwanted_id"], "left_anti").select(
        "row.*"
    )


def sample_by_id(df: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows from a narrow DataFrame, deterministically and independently of partitioning."""
    return df.orderBy(xxhash64(id_col), id_col).limit(limit)


def join_texts(
    sample: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Join one text from ``docs`` to each row of ``sample``, which must be small enough to broadcast."""
    joined = docs.select(id_col, sanitize_text(text_col).alias(text_col)).join(
        broadcast(sample), id_col
    )
    return joined.groupBy(*sample.columns).agg(F.max(text_col).alias(text_col))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents with their text and binary (0/1) ``label_cols``.

    Rows whose labels are all null are treated as unlabelled. Conflicting labels for an ID resolve to 1.
    """
    binary_labels = labels.select(
        "doc_id",
        *[(col(name).cast("int") > 0).cast("int").alias(name) for name in label_cols]
    )
    matched_labels = binary_labels.dropna("all", subset=list(label_cols)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    resolved_labels = matched_labels.groupBy("doc_id").agg(
        *[F.max(name).alias(name) for name in label_cols]
    )
    return join_texts(sample_by_id(resolved_labels, "doc_id", limit), docs)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Any]]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's slices. It must yield mappings of column name to values matching ``schema``."""
    distribute_package(df.sparkSession)
    worker.limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with worker.task():
            for columns in func(slice_batches(batches, slice_bytes)):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def annotate(
    df: DataFrame,
    func: Callable[[list[str]], Mapping[str, Any]],
    schema: str,
    keep_cols: Sequence[str | Column],
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """For each input row, return ``keep_cols`` followed by the columns that ``func`` computes from its text.

    No shuffle is performed. A computed column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    input_df = df.select(
        struct(*keep_cols).alias("kept_columns"), sanitize_text(text_col).alias("text")
    )

    def annotate_slices(
        slices: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for batch in slices:
            yield {
                "kept_columns": batch["kept_columns"],
                **func(batch["text"].to_pylist()),
            }

    passthrough_field = input_df.schema["kept_columns"]
    result = map_slices(
        input_df,
        annotate_slices,
        StructType([passthrough_field, *computed_schema]),
        slice_bytes,
    )
    passthrough_names = [
        name
        for name in passthrough_field.dataType.names
        if name.lower() not in computed_schema.names
    ]
    return result.select(
        *[col("kept_columns")[name].alias(name) for name in passthrough_names],
        *computed_schema.names
    )
