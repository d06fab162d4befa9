"""Test tokenization, sequence packing and token files against direct tokenizer output."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tenorline.llm import packing, queries, token_files, tokenizing
from tests.llm.samples import deduplicate_by_id, documents, edge_case_rows, prose
from tests.support import table

EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*" \t\n\r\v\x1c\x85 ́aeΣİ's1.!🙂中", "<|endoftext|>", "'ll"]),
    max_size=30,
)


def encode_text(tokenizer, text, eos_id):
    return [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    "name", [tokenizing.DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.Encoder(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(EDGE_CASE_FRAGMENTS.map("".join) | st.text(), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        sliced = pa.array(["left out", *texts]).slice(1)
        assert [ids.tolist() for ids in encoder.encode(sliced, 2)] == [
            encode_text(reference, text, 2) for text in texts
        ]

    assert_matches_reference()


def test_best_two_fit_swaps_shortest_piece_for_better_fitting_pair():
    lengths = [50, 40, 27, 23, 60]
    assert [
        [lengths[i] for i in indexes] for indexes in packing.best_two_fit(lengths, 100)
    ] == [[60, 40], [50, 27, 23]]
    # Greedy packing alone would keep 50 + 40 together and need a third bin.
    lengths = [50, 40, 30, 30, 25, 25]
    assert [
        [lengths[i] for i in indexes] for indexes in packing.best_two_fit(lengths, 100)
    ] == [[50, 25, 25], [40, 30, 30]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_every_piece_is_packed_once_and_no_bin_overflows(lengths):
    bins = packing.best_two_fit(lengths, 20)
    assert sorted(index for indexes in bins for index in indexes) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[index] for index in indexes) <= 20 for indexes in bins)


def reference_best_two_fit(lengths, capacity):
    remaining, bins = set(range(len(lengths))), []

    def sort_longest_first():
        return sorted(remaining, key=lambda index: (-lengths[index], index))

    def sum_lengths(indexes):
        return sum(lengths[index] for index in indexes)

    while remaining:
        packed = []
        for index in sort_longest_first():
            if sum_lengths([*packed, index]) <= capacity:
                packed.append(index)
        unpacked = [index for index in sort_longest_first() if index not in packed]
        swapped = (
            [[*packed[:-1], *pair] for pair in combinations(unpacked, 2)]
            if len(packed) > 1
            else []
        )
        bins.append(
            max(
                (
                    candidate
                    for candidate in [packed, *swapped]
                    if sum_lengths(candidate) <= capacity
                ),
                key=sum_lengths,
            )
        )
        remaining -= set(bins[-1])
    return bins


def test_best_two_fit_matches_brute_force_including_ties():
    for seed in range(500):
        lengths = random.Random(seed).choices(
            range(1 + seed % 7, 14 + seed % 17), k=seed % 40
        )
        assert packing.best_two_fit(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_best_two_fit_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        packing.best_two_fit([21], 20)


def test_packed_sequences_round_trip_with_high_utilization(spark, tokenizer):
    rows = [
        (n, prose(n, random.Random(n).randint(1, 90))) for n in range(400)
    ] + edge_case_rows()
    rows += [(-1, "a " * 255), (-2, "a " * 256)]
    pieces_df = packing.tokenize_and_split(
        documents(spark, rows), capacity=256
    ).withColumn("offset", lit("extra"))
    packed_df = packing.pack(pieces_df, 256, pieces_per_shard=150)
    sequences = {
        row.sequence_id: unpack_ids(row.ids)
        for row in packing.build_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    packed_rows = packed_df.orderBy("doc_id", "piece").collect()
    for row in packed_rows:
        assert row.start == len(restored[row.doc_id]) == 256 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {
        doc_id: encode_text(tokenizer, text, 1)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    assert [(row.doc_id, row.length) for row in packed_rows[:3]] == [
        (-2, 256),
        (-2, 1),
        (-1, 256),
    ]
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= 1.02 * sum(map(len, sequences.values())) / 256


def test_pack_handles_empty_input(no_documents):
    assert packing.pack(packing.tokenize_and_split(no_documents)).collect() == []


def test_token_files_round_trip_ids_in_order(spark, tmp_path, tokenizer):
    rows = [
        (n * 37 % 1009 - 500, prose(n, n % 60)) for n in range(700)
    ] + edge_case_rows()
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, rows), output_dir)
    expected = {
        doc_id: encode_text(tokenizer, text, 2)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    start_offsets = dict(
        zip(expected, accumulate(map(len, expected.values()), initial=0))
    )

    def read_rows(*args):
        stored_rows = token_files.read_token_files(spark, output_dir, *args).collect()
        return sorted(
            (row.doc_id, row.start, row.n_tokens, unpack_ids(row.ids))
            for row in stored_rows
        )

    assert read_rows() == [
        (doc_id, start_offsets[doc_id], len(ids), ids)
        for doc_id, ids in expected.items()
    ]
    assert read_rows([-463, 9001, 123456]) == [
        row for row in read_rows() if row[0] in (-463, 9001)
    ]
    assert spark.read.parquet(f"{output_dir}/manifest").first().dictionary


def test_read_rejects_mismatched_compression_dictionary(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, [(1, "too little to train on")]), str(tmp_path / "good")
    )
    assert token_files.read_token_files(spark, str(tmp_path / "good")).count() == 1
    spark.read.parquet(str(tmp_path / "good/blocks")).write.parquet(
        str(tmp_path / "mixed/blocks")
    )
    table(spark, [(b"other", "", 2, [0])], token_files._MANIFEST_SCHEMA).write.parquet(
        str(tmp_path / "mixed/manifest")
    )
    with pytest.raises(PythonException, match="another dictionary"):
        token_files.read_token_files(spark, str(tmp_path / "mixed")).collect()


def test_empty_input_writes_empty_token_files(spark, tmp_path, no_documents):
    token_files.write_token_files(no_documents, str(tmp_path / "tokens"))
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_corpus_checksums_match_reference_tokenizer(spark, data_dir, tokenizer):
    texts = deduplicate_by_id(
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )

    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    stored_checksums = {
        row.doc_id: row.ids_crc32
        for row in queries.stored_token_ids(spark, data_dir).collect()
    }
    assert stored_checksums == {
        doc_id: checksum(encode_text(tokenizer, text, 2))
        for doc_id, text in texts.items()
    }
    for row in queries.packed_pieces(spark, data_dir).collect():
        assert row.ids_crc32 == checksum(
            encode_text(tokenizer, texts[row.doc_id], 1)[row.start : row.start + 4096]
        )
