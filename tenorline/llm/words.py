"""Vectorised word splitting and hashing for batches of texts, using flat arrays to avoid per-word Python code."""

from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import regex

CODE_POINTS = 0x110000
WHITE_SPACE = " \t\n\v\f\r"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by ``starts`` and ``lengths``."""
    output_offsets = offsets(lengths)
    return np.arange(output_offsets[-1]) + np.repeat(
        starts - output_offsets[:-1], lengths
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer or boolean ``values`` between adjacent ``bounds``. Empty segments sum to 0."""
    return np.diff(offsets(values)[bounds])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )


def lookup_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in the sorted ``table``, and their positions in it."""
    positions = np.searchsorted(table, values)
    in_bounds = np.flatnonzero(positions < len(table))
    matches = in_bounds[table[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]


@cache
def characters(pattern: str) -> np.ndarray:
    """Return a boolean lookup table of the code points that match the single-character ``pattern``."""
    all_chars = (
        np.arange(CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(CODE_POINTS, bool)
    for match in regex.finditer(f"(?:{pattern})++", all_chars, regex.V1):
        table[match.start() : match.end()] = True
    return table


@cache
def lower_case(pattern: str = r"\p{Changes_When_Lowercased}") -> np.ndarray:
    """Return a lookup table that lowercases code points matching ``pattern`` and leaves the rest unchanged."""
    table = np.arange(CODE_POINTS, dtype=np.uint32)
    upper = np.flatnonzero(characters(pattern))
    table[upper] = [ord(chr(code).lower()[0]) for code in upper]
    return table


class Words:
    """The words in a batch of texts: runs of code points with the same non-zero entry in ``class_map``.

    ``codes`` concatenates all texts, each followed by a newline, and ``text_starts`` holds their offsets.
    Word ``i`` is ``codes[starts[i]:ends[i]]``; text ``t`` has the words ``first[t]:first[t + 1]``.
    ``fold_map`` normalises code points before words are compared. Each code point flagged in
    ``standalone`` forms a single-character word.
    """

    def __init__(
        self,
        texts: Sequence[str],
        class_map: np.ndarray,
        fold_map: np.ndarray | None = None,
        standalone: np.ndarray | None = None,
    ):
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.text_starts = offsets([len(text) + 1 for text in texts])
        self.codes = codes if fold_map is None else fold_map.take(codes)
        char_classes = class_map.take(codes)
        boundaries = np.diff(char_classes, prepend=char_classes.dtype.type(0)) != 0
        if standalone is not None:
            is_standalone = standalone.take(codes)
            boundaries |= is_standalone | np.roll(is_standalone, 1)
        boundaries = np.flatnonzero(boundaries)
        start_indices = np.flatnonzero(char_classes[boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.lengths = self.ends - self.starts
        self.kinds = char_classes[self.starts]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @classmethod
    def between_spaces(
        cls, texts: Sequence[str], fold_map: np.ndarray | None = None
    ) -> "Words":
        """Split on ASCII whitespace, keeping punctuation."""
        return cls(texts, characters(r"[^\x20\x09-\x0D]"), fold_map)

    @classmethod
    def normalised(cls, texts: Sequence[str]) -> "Words":
        """Split into lowercase alphanumeric words, so that matching ignores case and punctuation."""
        return cls(texts, characters(r"[\p{L}\p{M}\p{N}]"), lower_case())

    @classmethod
    def of_any_script(cls, texts: Sequence[str]) -> "Words":
        """Split like ``normalised``, but treat each character as a word in scripts written without spaces."""
        unspaced = characters(
            r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
        )
        return cls(texts, characters(r"[\p{L}\p{M}\p{N}]"), lower_case(), unspaced)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.prefix_hashes(self.lengths)

    def prefix_hashes(self, lengths: np.ndarray) -> np.ndarray:
        """Hash the first ``lengths`` code points of each word."""
        return mix64(
            self._hash_sums[self.starts + lengths] - self._hash_sums[self.starts]
        )

    def ngrams(
        self, n: int, short_as_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every word n-gram within each text.

        With ``short_as_one``, a text with fewer than ``n`` words yields one n-gram of all its words, if any.
        """
        n_words = len(self.starts)
        remaining = self.first[self.owners + 1] - np.arange(n_words)
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        hashes = np.zeros(n_words, np.uint64)
        for i in range(n):
            hashes = hashes * _ODD_MULTIPLIER + padded[i : i + n_words] * (
                remaining > i
            )
        is_valid = remaining >= n
        if short_as_one:
            is_valid[self.first[:-1][self.counts > 0]] = True
        start_indices = np.flatnonzero(is_valid)
        return start_indices, mix64(hashes[start_indices])

    @cached_property
    def _hash_sums(self) -> np.ndarray:
        """Prefix sums of the hashes of each (code point, position in word) pair."""
        bounds = np.concatenate([[0], self.starts, [len(self.codes)]])
        values = np.arange(len(self.codes)) - np.repeat(bounds[:-1], np.diff(bounds))
        values <<= 21
        values += self.codes
        values = values.view(np.uint64)
        for _ in range(2):
            values *= _ODD_MULTIPLIER
            values ^= values >> np.uint64(32)
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=prefix_sums[1:])
        return prefix_sums
