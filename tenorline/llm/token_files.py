"""Token ID storage with one zstandard frame per document and a shared compression dictionary.

Short documents compress poorly on their own, and a multi-document stream has no random access. The
dictionary lets each frame benefit from corpus-wide statistics, and an index locates individual frames.
A token directory holds two Parquet tables, so that Spark commits them safely on any file system:

``blocks``    Frames of consecutive documents, sorted by ascending ``doc_id`` across files. Each block has
              its concatenated ``frames``, the index columns ``doc_ids``, ``token_offsets`` and
              ``byte_offsets``, and the ``dictionary_sha256`` that it was written with.
``manifest``  One row, written last: the dictionary and its hash, the bytes per token ID (little-endian,
              unsigned), and the starting token offset of each shard of blocks.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrays_overlap, col, lit, octet_length

from tenorline.llm import tokenizing
from tenorline.llm.documents import (
    select_unique_texts,
    map_slices,
    sample_by_id,
    join_texts,
)
from tenorline.llm.words import offsets
from tenorline.runtime import distribute_package, shuffle_partitions

DICTIONARY_BYTES = 110 * 1024
# The dictionary targets short documents, so it is trained only on texts of at most this many bytes.
SAMPLE_TEXT_BYTES = 8192
_COMPRESSION_LEVEL = 3
_DOCUMENTS_PER_BLOCK = 256
_ROW_GROUP_BYTES = 4 << 20

_BLOCK_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, doc_ids array<long>, token_offsets array<long>, "
    "byte_offsets array<long>, dictionary_sha256 string, frames binary"
)
_MANIFEST_SCHEMA = "dictionary binary, dictionary_sha256 string, id_bytes int, shard_starts array<long>"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    eos_id: int = 2,
    sample_size: int = 4000,
) -> None:
    """Tokenize each document, append ``eos_id`` and write the token IDs to the new directory ``output_dir``.

    The dictionary is trained on at most ``sample_size`` short documents and is empty if there are
    too few. A null or empty text is encoded as just ``eos_id``, and each text is one frame regardless
    of length. Rows with a null ID are dropped, duplicate IDs are resolved by keeping the maximum
    text, and other columns are ignored. Empty input produces a directory that reads back as empty.
    """
    spark = docs.sparkSession
    texts = select_unique_texts(docs)
    tokenizer_bc = tokenizing.broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        tokenizing.get_encoder(tokenizer_bc.value).vocabulary_size - 1, eos_id
    )
    id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    dictionary = _train_dictionary(texts, tokenizer_bc, eos_id, id_dtype, sample_size)
    digest = hashlib.sha256(dictionary).hexdigest()

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping[str, Any]]:
        encoder = tokenizing.get_encoder(tokenizer_bc.value)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        tokens_written = 0
        for batch in batches:
            encoded = encoder.encode(batch["text"], eos_id)
            for start in range(0, len(batch), _DOCUMENTS_PER_BLOCK):
                documents = encoded[start : start + _DOCUMENTS_PER_BLOCK]
                doc_ids = batch["doc_id"].slice(start, len(documents)).to_pylist()
                frames = [
                    compressor.compress(ids.astype(id_dtype).tobytes())
                    for ids in documents
                ]
                token_offsets = tokens_written + offsets(
                    [len(ids) for ids in documents]
                )
                tokens_written = token_offsets[-1]
                yield {
                    "shard": [TaskContext.get().partitionId()],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "doc_ids": [doc_ids],
                    "token_offsets": [token_offsets],
                    "byte_offsets": [offsets([len(frame) for frame in frames])],
                    "dictionary_sha256": [digest],
                    "frames": [b"".join(frames)],
                }

    sorted_texts = texts.repartitionByRange(
        shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id")
    map_slices(
        sorted_texts, encode_blocks, _BLOCK_SCHEMA, tokenizing.SLICE_BYTES
    ).write.options(
        **{"parquet.block.size": _ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1}
    ).parquet(
        f"{output_dir}/blocks", compression="snappy"
    )

    totals = dict(
        _read_blocks(spark, output_dir)
        .groupBy("shard")
        .agg(F.max(array_max("token_offsets")))
        .collect()
    )
    shard_starts = accumulate(
        (totals.get(shard, 0) for shard in range(max(totals, default=0))), initial=0
    )
    manifest = [(dictionary, digest, id_dtype.itemsize, list(shard_starts))]
    spark.createDataFrame(manifest, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's ``start`` (global token offset), ``n_tokens`` and ``ids`` from a token directory.

    ``ids`` are little-endian unsigned 32-bit integers. If ``doc_ids`` is given, only blocks that may
    contain those documents are read, and only the matching frames are decompressed. A frame that
    fails its checksum or was written with a different dictionary raises an error.
    """
    distribute_package(spark)
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest").first()
    )
    dictionary = bytes(manifest.dictionary)
    id_dtype = np.dtype(f"<u{manifest.id_bytes}")
    digest = hashlib.sha256(dictionary).hexdigest()
    shard_starts = manifest.shard_starts
    blocks = _read_blocks(spark, input_dir)
    id_set = None if doc_ids is None else set(doc_ids)
    if id_set is not None:
        in_range = (col("first_doc_id") <= max(id_set, default=0)) & (
            col("last_doc_id") >= min(id_set, default=0)
        )
        blocks = blocks.filter(
            in_range
            & arrays_overlap("doc_ids", lit(sorted(id_set)).cast("array<long>"))
        )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            if block["dictionary_sha256"] != digest:
                raise ValueError(
                    f"The block from document {block['first_doc_id']} needs another dictionary"
                )
            byte_offsets, rows = block["byte_offsets"], []
            for i, doc_id in enumerate(block["doc_ids"]):
                if id_set is None or doc_id in id_set:
                    frame = block["frames"][byte_offsets[i] : byte_offsets[i + 1]]
                    ids = np.frombuffer(decompressor.decompress(frame), id_dtype)
                    start = shard_starts[block["shard"]] + block["token_offsets"][i]
                    rows.append(
                        (
                            doc_id,
                            start,
                            len(ids),
                            ids.astype(tokenizing.TOKEN_ID_DTYPE).tobytes(),
                        )
                    )
            yield pa.record_batch(
                dict(zip(("doc_id", "start", "n_tokens", "ids"), zip(*rows)))
            )

    return blocks.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{token_dir}/blocks")


def _train_dictionary(
    texts: DataFrame,
    tokenizer_bc: Broadcast,
    eos_id: int,
    id_dtype: np.dtype,
    sample_size: int,
) -> bytes:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            encoded = tokenizing.get_encoder(tokenizer_bc.value).encode(
                batch["text"], eos_id
            )
            yield {
                "doc_id": batch["doc_id"],
                "ids": [ids.astype(id_dtype).tobytes() for ids in encoded],
            }

    short_docs = texts.filter(octet_length("text") <= SAMPLE_TEXT_BYTES).select(
        "doc_id"
    )
    sample = map_slices(
        join_texts(sample_by_id(short_docs, "doc_id", sample_size), texts),
        tokenize,
        "doc_id long, ids binary",
    )
    serialized = [bytes(row.ids) for row in sorted(sample.collect())]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, serialized, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""
