"""Byte-pair encoding and decoding of whole texts with a given byte-level vocabulary.

A word starts as its bytes, and the pair of neighbours with the lowest rank merges, the leftmost
first, until no neighbours can merge.  A segment tree over the pairs finds it: every leaf holds a
pair's rank and place, every node the smaller of its two children, so the root is the next merge and
a merge changes three leaves and the nodes above them.  Words of similar length are merged side by
side in arrays, long ones alone.

Texts are encoded where they are read.  Each task keeps the ids of the words it has met.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .texts import byte_texts, give_back_memory

TEXTS = 200
_KNOWN_WORDS = 400_000
_LONG_WORD = 128
_SIDE_BY_SIDE = 1 << 14
_NONE = np.iinfo(np.int64).max
# The split pattern of byte-level vocabularies: contractions, then letters, digits, signs and white space.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> str:
    """The characters that stand for the bytes 0 to 255 in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the n-th other byte is character 256 + n.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


class PairRanks:
    """Which neighbours merge, in which order and into what; ``merges`` lists (left, right, merged) ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        keys = (left << 32) | right
        order = np.argsort(keys)
        self.keys, self.rank_at, self.merged = np.append(keys[order], _NONE), np.append(order, 0), merged
        self.by_pair = {key: rank for rank, key in enumerate(keys.tolist())}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or _NONE."""
        keys = (left << 32) | right
        at = np.searchsorted(self.keys, keys)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank_at[at], _NONE)


def merge_word(ids: list[int], pairs: PairRanks) -> list[int]:
    """The ids of one word after all merges."""
    n = len(ids)
    leaves = 1 << max(n - 2, 0).bit_length()
    ids, before, after = [*ids], [*range(-1, n - 1)], [*range(1, n + 1)]

    def entry(i):
        j = after[i]
        rank = pairs.by_pair.get(ids[i] << 32 | ids[j]) if j < n else None
        return _NONE if rank is None else rank * leaves + i

    tree = [_NONE] * leaves + [entry(i) for i in range(n - 1)]
    tree += [_NONE] * (2 * leaves - len(tree))
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != _NONE:
        rank, i = divmod(tree[1], leaves)
        j = after[i]
        ids[i], ids[j] = int(pairs.merged[rank]), -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        changes = [(i, entry(i)), (before[i], entry(before[i]) if before[i] >= 0 else _NONE), (j, _NONE)]
        for leaf, value in changes:
            node = leaves + leaf
            if leaf < 0 or leaf >= leaves:
                continue
            while node and tree[node] != value:
                tree[node] = value
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])
    return [i for i in ids if i >= 0]


def merge_side_by_side(words: list[bytes], byte_ids: np.ndarray, pairs: PairRanks,
                       last_ids: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words after all merges, number of ids of each); every word has a tree of its own.

    Vocabularies that mark word ends have other ids for a word's last byte, ``last_ids``.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    leaves = 1 << int(sizes.max() - 1).bit_length()
    width, n = leaves + 1, len(words)
    ids = np.full((n, width), -1, np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    ids[np.arange(width) < sizes[:, None]] = byte_ids[data]
    if last_ids is not None:
        ids[np.arange(n), sizes - 1] = last_ids[data[np.cumsum(sizes) - 1]]
    tree = np.full((n, 2 * leaves), _NONE)
    rank = pairs.ranks(ids[:, :-1], ids[:, 1:])
    tree[:, leaves:] = np.where(rank == _NONE, _NONE, rank * leaves + np.arange(leaves))
    level = leaves
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    before, after = np.tile(np.arange(width) - 1, (n, 1)), np.tile(np.arange(width) + 1, (n, 1))
    after[:, -1] = leaves
    ids, tree, before, after = ids.ravel(), tree.ravel(), before.ravel(), after.ravel()
    rows = np.arange(n)
    while len(rows := rows[tree[rows * 2 * leaves + 1] != _NONE]):
        words_at, trees_at = rows * width, rows * 2 * leaves
        rank, i = np.divmod(tree[trees_at + 1], leaves)
        j = after[words_at + i]
        k, h = after[words_at + j], np.maximum(before[words_at + i], 0)
        ids[words_at + i], ids[words_at + j] = pairs.merged[rank], -1
        after[words_at + i], before[words_at + k] = k, i
        first = before[words_at + i] < 0
        here, right = ids[words_at + i], ids[words_at + k]
        ranks = pairs.ranks(np.concatenate((np.where(first, here, ids[words_at + h]), here)),
                            np.concatenate((np.where(first, right, here), right)))
        # For a word's first id, the leaf before it is the same leaf, with the same value.
        h = np.where(first, i, h)
        leaf, trees = np.concatenate((h, i, np.minimum(j, leaves - 1))), np.tile(trees_at, 3)
        values = np.concatenate((np.where(ranks == _NONE, _NONE, ranks * leaves + leaf[:len(ranks)]),
                                 np.full(len(rows), _NONE)))
        node = leaves + leaf
        tree[trees + node] = values
        while node[0] > 1:
            node >>= 1
            tree[trees + node] = np.minimum(tree[trees + 2 * node], tree[trees + 2 * node + 1])
    ids = ids.reshape(n, width)
    return ids[ids >= 0], (ids >= 0).sum(axis=1)


class BytePairs:
    """Encoder and decoder for a byte-level vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, words, decoder = spec["model"], spec["pre_tokenizer"] or {}, spec["decoder"] or {}
        unusual = [model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                                          "byte_fallback", "ignore_merges")]
        added = spec["added_tokens"]
        unusual += [t[k] for t in added for k in ("single_word", "lstrip", "rstrip")]
        if (spec["normalizer"] or any(unusual) or words.get("type") != "ByteLevel" or decoder.get("type") != "ByteLevel"
                or words.get("add_prefix_space") or not words.get("use_regex", True)):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        vocabulary, characters = model["vocab"], byte_characters()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.pairs = PairRanks([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.byte_ids = np.array([vocabulary[c] for c in characters], np.int64)
        self.special = {t["content"]: t["id"] for t in added}
        codes = {ord(c): b for b, c in enumerate(characters)}
        by_id = {i: token.translate(codes).encode("latin-1") for token, i in vocabulary.items()}
        by_id |= {i: token.encode() for token, i in self.special.items()}
        self.tokens = np.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], object)
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self._words = regex.compile(_WORDS)
        self._known: dict[str, bytes] = {token: np.array(i, "<u4").tobytes() for token, i in self.special.items()}

    def _split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone."""
        parts = self._special.split(text) if self._special else [text]
        if len(parts) == 1:
            return self._words.findall(text)
        return [w for part in parts for w in ([part] if part in self.special else self._words.findall(part))]

    def _learn(self, words: list[str]) -> None:
        """Find and keep the ids of new words."""
        words.sort(key=lambda w: (len(w), w))
        found = {word: word.encode() for word in words}
        for word in [w for w, data in found.items() if len(data) > _LONG_WORD]:
            ids = merge_word(self.byte_ids[np.frombuffer(found.pop(word), np.uint8)].tolist(), self.pairs)
            self._known[word] = np.array(ids, "<u4").tobytes()
        rest = iter(found.items())
        while some := dict(islice(rest, _SIDE_BY_SIDE)):
            ids, sizes = merge_side_by_side(list(some.values()), self.byte_ids, self.pairs)
            data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(sizes)
            self._known |= {word: data[low:high] for word, low, high in zip(some, [0, *ends.tolist()], ends.tolist())}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self._known) > _KNOWN_WORDS:  # frequent words are met early
            self._known = dict(islice(self._known.items(), _KNOWN_WORDS // 2))
        split = [self._split(text) for text in texts]
        self._learn(list(set().union(*split).difference(self._known)))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def worker_byte_pairs(path: str) -> BytePairs:
    """The vocabulary of this Python worker; later tasks find the words that earlier ones met."""
    return BytePairs(path)


def _encode_task(path: str):
    def run(batches):
        vocabulary = worker_byte_pairs(path)
        for batch in batches:
            for low in range(0, batch.num_rows, TEXTS):
                part = batch.slice(low, TEXTS)
                ids = vocabulary.encode([(t or b"").decode("utf-8", "replace") for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([vocabulary.decode(i) for i in ids], pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])
            give_back_memory()
    return run


def encoded_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded text of every document.

    ``ids`` are little-endian unsigned 32-bit numbers, the format of token files; ``decoded`` is the
    text they stand for, which shows that nothing was lost.  ``vocabulary`` is a file that executors
    can read.  Special tokens in a text get their own ids.  Null and empty texts have no ids and
    decode to an empty text.  Repeated rows and rows without doc_id are returned as they are, other
    columns are ignored, and an empty table gives an empty result.
    """
    return byte_texts(documents).mapInArrow(_encode_task(vocabulary), "doc_id long, n_tokens long, ids binary, decoded string")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoded_documents(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
