"""Readers for text files in a landing directory: JSON messages from a feed, or scored lines from a producer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from tenorline.operators.joins import JoinSide
from tenorline.operators.messages import classify_messages, extract_posts
from tenorline.runtime import batch_limit_options

# Allows 68 billion lines per batch and 40 years of ten-second batches.
_LINES_PER_BATCH = 1 << 36
_SPLIT_COLUMNS = ["received_at", "_file", "_offset"]


def read_text(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read each line of the files under ``path`` as ``value``, with the file modification time as ``received_at``."""
    reader = (spark.readStream if streaming else spark.read).option(
        "recursiveFileLookup", "true"
    )
    if streaming:
        reader = reader.options(**batch_limit_options(spark, files_per_batch))
    return reader.text(path).select(
        col("_metadata.file_modification_time").alias("received_at"),
        "value",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_offset"),
    )


def has_ordering_columns(lines_df: DataFrame) -> bool:
    """Return whether the lines can be uniquely ordered, by either line number or file position."""
    return {"line_no", "received_at"} <= set(lines_df.columns) or set(
        _SPLIT_COLUMNS
    ) <= set(lines_df.columns)


def number_lines(lines_df: DataFrame, batch_id: int = 0) -> DataFrame:
    """Return the lines with ``line_no`` and ``received_at`` columns; later batches get higher numbers.

    Lines from ``read_text`` are numbered by batch, then file modification time, then file position.
    Part files from one Spark write are treated as a single file, so sorted output keeps its order.
    Only the per-split line counts are shuffled, not the lines themselves.
    Without file metadata, missing columns default to the batch's first number and a null arrival time.
    """
    if not set(_SPLIT_COLUMNS) <= set(lines_df.columns):
        defaults = {
            "line_no": lit(batch_id * _LINES_PER_BATCH).cast("long"),
            "received_at": lit(None).cast("timestamp"),
        }
        return lines_df.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in lines_df.columns
            }
        )
    indexed_df = lines_df.withColumn("_row", monotonically_increasing_id())
    splits_df = indexed_df.groupBy(_SPLIT_COLUMNS).agg(
        count("*").alias("lines"), F.min("_row").alias("first_row")
    )
    write_window = Window.partitionBy(
        regexp_replace("_file", r"/part-\d+-([0-9a-f-]{36})[^/]*\z", "/$1")
    )
    splits_df = splits_df.withColumn(
        "finished", F.max("received_at").over(write_window)
    )
    preceding_lines = F.sum("lines").over(
        Window.orderBy("finished", "_file", "_offset")
    ) - col("lines")
    line_offsets = JoinSide(
        splits_df.select(
            *_SPLIT_COLUMNS, (preceding_lines - col("first_row")).alias("_shift")
        )
    )
    line_no = col("_row") + col("_shift") + batch_id * _LINES_PER_BATCH
    return line_offsets.joined_to(indexed_df, _SPLIT_COLUMNS).select(
        line_no.alias("line_no"), "received_at", "value"
    )


def read_messages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read JSON Lines files as unparsed messages with ``body`` and ``received_at`` columns."""
    return read_text(spark, path, streaming).select(
        "received_at", col("value").alias("body")
    )


def read_json_posts(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read raw posts from JSON Lines files, dropping notices and corrupt records."""
    return extract_posts(classify_messages(read_messages(spark, path, streaming)))
