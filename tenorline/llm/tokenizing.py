"""Tokenization with a pretrained tokenizer file and a per-worker cache of encoded words."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tenorline.llm import worker
from tenorline.llm.words import offsets

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
SLICE_BYTES = 3 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")

# Enough for about a million words and their token IDs.
_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 200
_PROBE_TEXT = " The cat's\tsat,  on\n\n12 mats \r\n(é)\v- New\fYork . "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def get_encoder(tokenizer_json: str) -> "Encoder":
    """Return the worker's cached encoder. It is evicted, with its word cache, after a task that does not use it."""
    return worker.kept(tokenizer_json, lambda: Encoder(tokenizer_json))


class Encoder:
    """Produces the token IDs of ``Tokenizer.encode`` without special tokens, truncation or padding.

    If the tokenizer discards whitespace, encoding a text is equivalent to encoding its words
    separately. Most words in a corpus are repeats, so caching them saves most of the work. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        encoded_text, *encoded_words = self._whole([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._by_word = encoded_text == b"".join(encoded_words)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, eos_id: int) -> list[np.ndarray]:
        """Return the token IDs of each text with ``eos_id`` appended."""
        eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
        encoded = (
            self._word_by_word(texts)
            if self._by_word
            else self._whole(texts.to_pylist())
        )
        return [np.frombuffer(ids + eos_bytes, TOKEN_ID_DTYPE) for ids in encoded]

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._remembered(
            dict_encoded.dictionary.cast(pa.large_string())
        )
        ids_per_word = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        ids_per_text = pa.LargeListArray.from_arrays(words.offsets, ids_per_word)
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _remembered(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word in ``vocabulary``, encoding and caching any misses."""
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newest entries.
            n_retained = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        vocab_indices = pc.index_in(self._words, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        new_ids = [
            self._learn(new_words[i:][:_WORDS_PER_CALL].to_pylist())
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return cache_indices

    def _learn(self, words: list[str]) -> pa.Array:
        """Encode new words in a single call, then split the token IDs by word using their character offsets."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        bounds = TOKEN_ID_DTYPE.itemsize * np.searchsorted(
            token_starts, offsets([len(word) + 1 for word in words])
        )
        buffers = [
            None,
            pa.py_buffer(bounds),
            pa.py_buffer(np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
