"""Jobs that run each corpus operator on a data directory, with the signature ``job(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tenorline.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    minhash_dedup,
    packing,
    quality,
    token_files,
    toxicity,
)
from tenorline.llm.documents import sanitize_text
from tenorline.runtime import new_scratch_path, ensure_parallelism

# Common English insults, used only to categorize toxic training examples. The models learn their own vocabulary.
INSULTS = (
    "clown",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using an 85% Jaccard similarity threshold on 4-word shingles."""
    return jaccard_join.near_duplicates(
        table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash component and whether it is kept, using an 80% threshold on 4-word shingles."""
    return minhash_dedup.dedup_documents(
        table(spark, data_dir, "documents"), shingle_words=4, min_percent=80
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and spans. One third, selected by id hash, is ``held_out`` from training."""
    docs = ensure_parallelism(table(spark, data_dir, "documents"))
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = language_id.train_language_model(docs.filter(~held_out))
    return language_id.identify_languages(
        docs, model, keep=["doc_id", held_out.alias("held_out")]
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines at least 80% similar to an earlier line, returning each document's text and removed line count."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, removed_column="n_removed_lines")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = packing.tokenize_and_split(table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of their notices."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a copy of a benchmark item, and identify the matches."""
    return decontamination.flag_contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is ``flagged``."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        ensure_parallelism(docs),
        train_toxicity_chain(docs, table(spark, data_dir, "labels")),
    )


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityChain:
    """Train a classifier chain from only the ``toxic`` and ``quality`` labels, deriving two subcategories.

    ``insult`` is toxic text containing one of ``INSULTS``, and ``toxic_spam`` is toxic text of low quality.
    """
    is_toxic = col("toxic") > 0
    categories = {
        "insult": is_toxic
        & sanitize_text().rlike(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b"),
        "toxic_spam": is_toxic & col("quality").eqNullSafe(0),
        "toxic": is_toxic,
    }
    return toxicity.train_toxicity_chain(
        docs, labels.select("doc_id", "toxic", "quality"), categories
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, notices, comments and markup."""
    pages = table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(
        pages, html_extraction.train_extractor(pages)
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back the location of each document's token ids."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), output_dir)
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rule-based and model-based quality filters."""
    docs = table(spark, data_dir, "documents")
    return quality.score_quality(
        ensure_parallelism(docs),
        quality.train_quality_model(docs, table(spark, data_dir, "labels")),
    )
