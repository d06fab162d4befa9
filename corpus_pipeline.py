"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``. ``sf_dir`` is the data directory containing ``documents``,
the ``labels`` used to train the toxicity model, and the ``benchmark`` used for decontamination.

Edge cases: null or empty text passes every stage and is packed as a single end token. From the second
stage on, rows with a null id are dropped and rows are deduplicated by id, keeping the maximum text
value. Text is never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tenorline.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    queries,
    toxicity,
)
from tenorline.llm.documents import deduplicate_by_id, exclude_documents
from tenorline.runtime import ScratchTables, ensure_parallelism

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity chain on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    chain = queries.train_toxicity_chain(
        queries.table(spark, sf_dir, "documents"),
        queries.table(spark, sf_dir, "labels"),
    )
    scored = toxicity.score_toxicity(
        ensure_parallelism(docs), chain, keep=[struct("*").alias("row")]
    )
    return scored.filter(~col("flagged")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines (80% similarity) and drop documents left blank as a result."""
    deduplicated = line_dedup.dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("row")),
        removed_column="removed",
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("removed") > 0, length).otherwise(col("row.n_chars"))
        )
    return (
        deduplicated.filter(
            (col("removed") == 0) | col("text").rlike(_NON_WHITESPACE_PATTERN)
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        jaccard_join.near_duplicates(docs).filter(col("component_id") != col("doc_id")),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        decontamination.find_leaked_passages(
            docs, queries.table(spark, sf_dir, "benchmark")
        ).passages,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents. Return one row per chunk with ``ids``, ``sequence_id`` and ``offset``."""
    return packing.pack(packing.tokenize_and_split(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    with ScratchTables(spark, "corpus") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)
