"""Packs tokenised documents into fixed-length training sequences by bounded-space best fit.

Texts are tokenised where they are read.  Only the small rows that describe pieces are shuffled to
the packing tasks.  A packing task keeps a fixed number of open bins in a bitset keyed by free
space: the best fit for a piece is the lowest set bit at or above its length, and when a new bin
is needed and none is left, the fullest open bin closes.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_pairs import PairRanks, byte_characters, merge_side_by_side
from .texts import byte_texts, give_back_memory

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
OPEN_BINS = 1024
TEXTS = 200
_CACHED_WORDS = 400_000
_LEARN_WORDS = 20_000
# A letter or digit and the ASCII punctuation after it; apostrophes can belong to a contraction.
_BEFORE_PUNCTUATION = re.compile(rb"(?<=[a-z0-9])(?=[!-&(-/:-@\[-`{-~])")
_SHORT_WORD = 64
_BYTE_CHARACTERS = dict(enumerate(byte_characters()))


def is_latin_letters(word: str) -> bool:
    """Lower-case Latin letters in one code point each, which normalisation leaves as they are."""
    return word.isalpha() and max(word) < "\u0250" and word == word.lower()


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that never joins text across white space.

    Each distinct word between spaces and control characters is tokenised once and its ids are
    reused, which gives the ids of the whole text for such a vocabulary.  A vocabulary that also
    ignores case and parts words from punctuation needs fewer distinct words: texts are then
    lower-cased and parted before the look-up, unless they may hold a special token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.parts_words = self._ids("Stone7.,B") == self._ids("stone7 .,b")
        self.plain_letters = self._ids("caf\u00e9") == self._letter_ids("caf\u00e9")
        if self.plain_letters:
            with open(path, encoding="utf-8") as file:
                model = json.load(file)["model"]
            ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
            pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
            self.pairs = PairRanks([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
            self.byte_ids, self.last_ids = (np.array([ids.get(c + end, -1) for c in _BYTE_CHARACTERS.values()])
                                            for end in ("", suffix))
        self.number: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_ids(self, word: str) -> list[int]:
        """Ids of a word of lower-case Latin letters, straight from the vocabulary."""
        characters = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return [t.id for t in self.tokenizer.model.tokenize(characters)]

    def _words(self, text: bytes | None) -> list[bytes]:
        if text and self.parts_words and b"<|" not in text:
            text = _BEFORE_PUNCTUATION.sub(b" ", text.lower())
        return (text or b"").split()

    def _forget(self, keep: int) -> None:
        """Drop all but the first ``keep`` words: frequent words are met early."""
        self.number = dict(islice(self.number.items(), keep))
        self.starts, self.sizes = self.starts[:keep].copy(), self.sizes[:keep].copy()
        self.ids = self.ids[:int(self.sizes.sum())].copy()

    def _learn(self, words: list[bytes]) -> None:
        texts = {w: w.decode("utf-8", "replace") for w in words}
        letters = sorted((w for w, text in texts.items() if self.plain_letters and len(w) <= _SHORT_WORD
                          and is_latin_letters(text)), key=len)
        for word in letters:
            del texts[word]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(list(texts.values()), add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        if letters:
            merged, counts = merge_side_by_side(letters, self.byte_ids, self.pairs, self.last_ids)
            flat, sizes = np.concatenate((flat, merged.astype(np.uint32))), np.concatenate((sizes, counts))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        for word in [*texts, *letters]:
            self.number[word] = len(self.number)
        self.ids, self.starts, self.sizes = (np.concatenate(x) for x in (
            (self.ids, flat), (self.starts, starts), (self.sizes, sizes)))

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        if len(self.number) > _CACHED_WORDS:
            self._forget(_CACHED_WORDS // 2)
        split = [self._words(t) for t in texts]
        new = set().union(*split).difference(self.number)
        new = sorted(new)
        for low in range(0, len(new), _LEARN_WORDS):
            self._learn(new[low:low + _LEARN_WORDS])
        out = []
        for words in split:
            n = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
            sizes = self.sizes[n]
            ends = np.cumsum(sizes)
            at = np.repeat(self.starts[n] - ends + sizes, sizes) + np.arange(int(sizes.sum()))
            out.append(self.ids[at])
        return out


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker; later tasks find the words that earlier ones learnt."""
    return WordTokenizer(path)


class OpenBins:
    """Bins of one task that still take pieces."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0
        self.by_free: dict[int, list[int]] = {}
        self.open = self.opened = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        number = bins.pop()
        if not bins:
            del self.by_free[free]
            self.free ^= 1 << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """(bin number, offset in it) for a piece; full bins close at once."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.limit and length < self.capacity:
                self._take((self.free & -self.free).bit_length() - 1)
            free, number = self.capacity, self.opened
            self.opened += 1
        if free > length:
            self.by_free.setdefault(free - length, []).append(number)
            self.free |= 1 << (free - length)
            self.open += 1
        return number, self.capacity - free


def _piece_task(path: str, capacity: int, end_token: int, keep_ids: bool):
    def run(batches):
        tokenizer = worker_tokenizer(path)
        end = np.array([end_token], np.uint32)
        give_back_memory()
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for low in range(0, len(texts), TEXTS):
                rows = []
                for doc_id, ids in zip(doc_ids[low:low + TEXTS], tokenizer.encode(texts[low:low + TEXTS])):
                    ids = np.concatenate((ids, end)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()),
                                     part.astype(np.int32) if keep_ids else None))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            give_back_memory()
    return run


def _pack_task(capacity: int, open_bins: int):
    def run(batches):
        bins = OpenBins(capacity, open_bins)
        task = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task + b for b, _ in placed], pa.int64()),
                 pa.array([offset for _, offset in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])
    return run


def packed_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                  end_token: int = END_TOKEN, open_bins: int = OPEN_BINS, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, ids, sequence_id and offset.

    A document is the token ids of its text followed by ``end_token``; null and empty texts are
    that token alone.  Only documents longer than ``capacity`` are cut.  Pieces arrive in an order
    given by a hash, so long and short ones alternate.  Repeated rows are packed as often as they
    occur, a null doc_id is returned as it is, other columns are ignored, and an empty table gives
    an empty result.  ``ids`` is null unless ``keep_ids`` is set: the ids then travel with the
    pieces.  ``tokenizer`` is a file that executors can read.
    """
    pieces = byte_texts(documents).mapInArrow(
        _piece_task(tokenizer, capacity, end_token, keep_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (pieces.repartition(order).sortWithinPartitions(order, "doc_id", "piece")
            .mapInArrow(_pack_task(capacity, open_bins),
                        "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, "
                        "sequence_id long, offset long"))


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"), default_tokenizer()).drop("ids")
