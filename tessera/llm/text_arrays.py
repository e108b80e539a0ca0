"""Words, lines and n-grams of many texts at once, as numpy arrays.

Tasks receive texts in Arrow batches.  Looping over words in Python costs far more than the work
on them, so a block of texts is joined into one byte array and every word, line or window of
words becomes a 64-bit hash computed by array operations.

A word is a run of bytes other than space and the control characters 9 to 13.  Lower-casing
folds A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 19
BLOCK_TEXTS = 4096

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit scrambler: nearby inputs give unrelated outputs."""
    z = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_BYTE_CODE = mix(np.arange(256, dtype=np.uint64), 1)
_BYTE_CODE_FOLDED = _BYTE_CODE.copy()
_BYTE_CODE_FOLDED[65:91] = _BYTE_CODE[97:123]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + BLOCK_TEXTS)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


def blocks(texts: list[bytes | None], most_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, texts) in runs of ``most_bytes``; a longer text is a run of its own."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if run and (size + len(text) > most_bytes or len(run) == BLOCK_TEXTS):
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield start, run


class TextBlock:
    """Texts joined by line feeds, with the positions of their words."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
        self.ends = self.starts + lengths
        self.space = _SPACE[self.data]
        edges = np.flatnonzero(self.space[1:] != self.space[:-1]) + 1
        if len(self.data) and not self.space[0]:
            edges = np.concatenate(([0], edges))
        self.word_starts, self.word_ends = edges[0::2], edges[1::2]
        self.first_word = np.searchsorted(self.word_starts, self.starts)
        self.n_words = np.searchsorted(self.word_starts, self.ends) - self.first_word
        self._sums: dict[bool, np.ndarray] = {}

    def _prefix_sums(self, fold_case: bool) -> np.ndarray:
        if fold_case not in self._sums:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            codes = (_BYTE_CODE_FOLDED if fold_case else _BYTE_CODE)[self.data]
            np.cumsum(codes * _power_tables(len(self.data))[0], out=sums[1:])
            self._sums[fold_case] = sums
        return self._sums[fold_case]

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        """One hash for the bytes of each span; equal bytes give equal hashes wherever they stand."""
        sums, inverse = self._prefix_sums(fold_case), _power_tables(len(self.data))[1]
        return mix((sums[ends] - sums[starts]) * inverse[np.minimum(starts, len(self.data) - 1)]
                   + (ends - starts).astype(np.uint64))

    def window_hashes(self, size: int) -> np.ndarray:
        """A hash of the ``size`` bytes that start at each place."""
        sums, inverse = self._prefix_sums(False), _power_tables(len(self.data))[1]
        return mix((sums[size:] - sums[:-size]) * inverse[:len(self.data) - size + 1])

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends, fold_case)

    def text_of_words(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.starts)), self.n_words)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of n consecutive words of the block (runs may cross texts)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for j in range(n):
        total += mix(words[j:len(words) - n + 1 + j], j + 2)
    return mix(total, n)


def shingle_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 52-bit shingle hash) of every text's distinct n-word shingles, sorted by both.

    A text of fewer than n words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    words = block.word_hashes(fold_case=True)
    grams = ngram_hashes(words, n)
    text = block.text_of_words()
    inside = np.arange(len(grams)) + n <= (block.first_word + block.n_words)[text[:len(grams)]]
    texts, hashes = [text[:len(grams)][inside]], [grams[inside]]
    for m in range(1, n):
        few = np.flatnonzero(block.n_words == m)
        if len(few):
            first = block.first_word[few]
            total = np.full(len(few), m, np.uint64)
            for j in range(m):
                total += mix(words[first + j], j + 2)
            texts.append(few)
            hashes.append(mix(total, 100 + m))
    keys = (np.concatenate(texts).astype(np.uint64) << np.uint64(52)) | (np.concatenate(hashes) >> np.uint64(12))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)
