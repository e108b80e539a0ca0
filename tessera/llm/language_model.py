"""Masked pseudo-likelihood scores from a small bidirectional network.

The network predicts every word from the two words on either side of it; the sum of the
conditional log-probabilities scores a text.  Three choices of one in 40 lead to
one of 64,000 leaves.  The most frequent words have a leaf each.  The others share leaves by their endings,
which the words around them foretell best, and word counts over the whole corpus give P(word | leaf).

Every task trains the common start on all of its texts with numpy, and the parameters are averaged
with the number of their uses as weights (iterative parameter mixing), so no text leaves its task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .text_arrays import TextBlock, blocks
from .texts import byte_texts

CLASSES = 1024
SHARED = 64
WIDTH = 40
TABLES = 1 + WIDTH + WIDTH ** 2
SHARED_LEAVES = 1024
KNOWN_WORDS = WIDTH ** 3 - SHARED_LEAVES
HIDDEN = 16
STEP_WORDS = 16_384
ROWS = 16
BLOCKS = 128
RATE = 0.1
WINDOW = (-2, -1, 1, 2)
PART = 32_768
TASKS_TOGETHER = 64
PART_SCHEMA = "part long, group long, numbers binary, weights binary"


def _count_words(batches):
    """(word hash, count) of a task's words, merged now and then to bound memory."""
    kept, pending = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), []

    def merged(parts):
        words, counts = (np.concatenate(x) for x in zip(*parts))
        unique, at = np.unique(words, return_inverse=True)
        return unique, np.bincount(at, weights=counts, minlength=len(unique)).astype(np.int64)

    for batch in batches:
        for _, texts in blocks(batch.column(0).to_pylist()):
            pending.append(np.unique(word_ids(TextBlock(texts)), return_counts=True))
            if len(pending) == 16:
                kept, pending = merged([kept, *pending]), []
        if len(kept[0]) > 2_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(kept[0].view(np.int64)), pa.array(kept[1])], ["word", "n"])
            kept = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    words, counts = merged([kept, *pending])
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def word_ids(block: TextBlock) -> np.ndarray:
    """A number for every word; its last bits, which choose the leaf of a rare word, come from the word's last three bytes."""
    endings = block.span_hashes(np.maximum(block.word_starts, block.word_ends - 3), block.word_ends, True)
    low = np.uint64(SHARED_LEAVES - 1)
    return (block.word_hashes(True) & ~low) | (endings & low)


class Vocabulary:
    """Classes of the words around a word, and the leaves of the words to predict."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, shared: np.ndarray):
        """``words`` are the ids of the most frequent words, by falling count; ``shared`` counts the others by leaf."""
        mass = np.zeros(WIDTH ** 3)
        mass[:len(words)] = counts
        mass[len(words):len(words) + len(shared)] = np.maximum(shared, 1 / len(shared))
        tables = np.concatenate([mass.reshape(-1, WIDTH ** k).sum(axis=1) for k in (2, 1, 0)]).reshape(TABLES, WIDTH)
        self.log_frequency = np.log(np.maximum(tables / np.maximum(tables.sum(axis=1, keepdims=True), 1e-30), 1e-30))
        self.places = np.argsort(words)
        self.words, self.shared_log_p = words[self.places], -np.log(np.maximum(shared, 1))

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class, leaf) of every word; leaves from ``len(self.words)`` on are shared."""
        leaves = len(self.words) + (words % np.uint64(len(self.shared_log_p))).astype(np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            leaves = np.where(self.words[at] == words, self.places[at], leaves)
        own = CLASSES - SHARED
        return np.where(leaves < min(own, len(self.words)), leaves, own + (words % np.uint64(SHARED)).astype(np.int64)), leaves


def start_parameters(vocabulary: Vocabulary) -> np.ndarray:
    """Small random vectors around a word, and tables that give every word its frequency."""
    around = np.random.default_rng(5).normal(0, 0.3, len(WINDOW) * (CLASSES + 1) * HIDDEN)
    tables = np.zeros((TABLES, HIDDEN, WIDTH))
    tables[:, -1] = vocabulary.log_frequency
    return np.concatenate((around, np.zeros(HIDDEN), tables.ravel())).astype(np.float32)


def _views(flat: np.ndarray) -> list[np.ndarray]:
    """Vectors of the classes by place in the window, their bias, and the tables of all choices."""
    around = len(WINDOW) * (CLASSES + 1) * HIDDEN
    embed, bias, tables = np.split(flat, [around, around + HIDDEN])
    return [embed.reshape(len(WINDOW), CLASSES + 1, HIDDEN), bias, tables.reshape(TABLES, HIDDEN, WIDTH)]


def windows(classes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The classes around every word; places outside its text hold a class of their own."""
    out = np.full((len(WINDOW), len(classes)), CLASSES)
    for row, shift in zip(out, WINDOW):
        near, here = (slice(None, shift), slice(-shift, None)) if shift < 0 else (slice(shift, None), slice(None, -shift))
        row[here] = np.where(text[near] == text[here], classes[near], CLASSES)
    return out


def hidden_values(flat: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The hidden layer of every word, whose last value is always one, and a row of zeros."""
    embed, bias, _ = _views(flat)
    hidden = np.zeros((around.shape[1] + 1, HIDDEN), np.float32)
    hidden[:-1] = bias
    for k in range(len(WINDOW)):
        hidden[:-1] += embed[k].take(around[k], axis=0)
    np.tanh(hidden, out=hidden)
    hidden[:-1, -1] = 1
    return hidden


def choices(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three choices that lead to each leaf, in blocks of ``ROWS`` that share a table.

    Returns the table of every block, and for each of its rows the number of the choice and the column
    chosen.  The choices of word i have the numbers i, i + n + 1 and i + 2 (n + 1); rows that fill up a
    block have the number n.
    """
    n = len(leaves)
    upper, group = leaves // WIDTH ** 2, leaves // WIDTH
    table = np.concatenate((np.zeros(n, np.int16), 1 + upper, 1 + WIDTH + group)).astype(np.int16)
    column = np.concatenate((upper, group - upper * WIDTH, leaves - group * WIDTH))
    order = np.argsort(table, kind="stable")
    sizes = np.bincount(table, minlength=TABLES)
    n_blocks = -(-sizes // ROWS)
    shift = (np.cumsum(n_blocks) - n_blocks) * ROWS - (np.cumsum(sizes) - sizes)
    at = np.arange(3 * n) + np.repeat(shift, sizes)
    numbers, columns = np.full(n_blocks.sum() * ROWS, n), np.zeros(n_blocks.sum() * ROWS, np.int64)
    numbers[at], columns[at] = order + (order >= n) + (order >= 2 * n), column[order]
    return np.repeat(np.arange(TABLES), n_blocks), numbers.reshape(-1, ROWS), columns.reshape(-1, ROWS, 1)


def _exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of each row's ``logits`` and their sum.

    Rows whose sum would leave the range of numbers are lowered by their maximum first, in place.
    """
    with np.errstate(over="ignore"):
        powers = np.exp(logits)
    total = np.einsum("ijk->ij", powers)
    wide = ~((total > 1e-20) & (total < 1e20))
    if wide.any():
        logits[wide] -= logits[wide].max(axis=1, keepdims=True)
        powers[wide] = np.exp(logits[wide])
        total[wide] = powers[wide].sum(axis=1)
    return powers, total


def word_log_p(flat: np.ndarray, around: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """log P(leaf | window) of every word.

    All products have one shape, so the rounding of a word's value does not depend on the words beside it.
    """
    n, hidden, tables = len(leaves), hidden_values(flat, around), _views(flat)[2]
    used, numbers, columns = choices(leaves)
    hidden = np.concatenate([hidden] * 3)
    log_p = np.zeros(3 * (n + 1))
    for low in range(0, len(used), BLOCKS):
        part = slice(low, low + BLOCKS)
        number = numbers[part]
        logits = hidden.take(number, axis=0) @ tables.take(used[part], axis=0)
        total = _exponentials(logits)[1]
        log_p[number] = np.take_along_axis(logits, columns[part], 2)[..., 0] - np.log(total)
    return log_p.reshape(3, -1)[:, :n].sum(axis=0)


def _move(values: np.ndarray, squares: np.ndarray, at: np.ndarray | slice, gradient: np.ndarray) -> None:
    total = squares[at] + gradient * gradient
    squares[at] = total
    gradient /= np.sqrt(total, out=total)
    gradient *= np.float32(RATE)
    values[at] -= gradient


def train_step(flat: np.ndarray, squares: np.ndarray, around: np.ndarray, leaves: np.ndarray) -> None:
    """Adagrad on a batch of words, in place: tables move after every few blocks, the window's vectors once."""
    n, hidden = len(leaves), hidden_values(flat, around)
    embed, bias, tables = _views(flat)
    embed_squares, bias_squares, table_squares = _views(squares)
    used, numbers, columns = choices(leaves)
    every = np.concatenate([hidden] * 3)
    back = np.zeros_like(every)
    for low in range(0, len(used), BLOCKS):
        part = slice(low, low + BLOCKS)
        number, table = numbers[part], used[part]
        near, weights = every.take(number, axis=0), tables.take(table, axis=0)
        error, total = _exponentials(near @ weights)
        total = total[..., None]
        np.put_along_axis(error, columns[part], np.take_along_axis(error, columns[part], 2) - total, 2)
        back[number] = (error @ weights.transpose(0, 2, 1)) / total
        near /= total
        gradient, moved = near.transpose(0, 2, 1) @ error, np.unique(table)
        if len(moved) < len(table):
            gradient = ((moved[:, None] == table).astype(np.float32) @ gradient.reshape(len(table), -1)).reshape(-1, HIDDEN, WIDTH)
        _move(tables, table_squares, moved, gradient)
    back = (back.reshape(3, n + 1, HIDDEN).sum(axis=0) * (1 - hidden * hidden))[:n]
    _move(bias, bias_squares, slice(None), back.sum(axis=0))
    columns = np.ascontiguousarray(back.T, np.float64)
    for k in range(len(WINDOW)):
        gradient = np.stack([np.bincount(around[k], weights=c, minlength=CLASSES + 1) for c in columns], axis=1)
        _move(embed[k], embed_squares[k], slice(None), gradient.astype(np.float32))


def _train_task(vocabulary: Vocabulary, start: np.ndarray):
    def run(batches):
        flat, squares, seen = start.copy(), np.ones_like(start), 0
        uses = np.full(TABLES, 1e-3)
        for batch in batches:
            for _, texts in blocks(batch.column(0).to_pylist()):
                block = TextBlock(texts)
                classes, leaves = vocabulary.look_up(word_ids(block))
                around = windows(classes, block.text_of_words())
                for low in range(0, len(classes), STEP_WORDS):
                    step = slice(low, low + STEP_WORDS)
                    train_step(flat, squares, around[:, step], leaves[step])
                uses[1:1 + WIDTH] += np.bincount(leaves // WIDTH ** 2, minlength=WIDTH)
                uses[1 + WIDTH:] += np.bincount(leaves // WIDTH, minlength=WIDTH ** 2)
                seen += len(classes)
        if seen:
            uses[0] = seen
            weights = np.full_like(flat, seen)
            _views(weights)[2][:] = uses[:, None, None]
            group = TaskContext.get().partitionId() // TASKS_TOGETHER
            for part, low in enumerate(range(0, len(flat), PART)):
                yield _part_batch(part, group, flat[low:low + PART], weights[low:low + PART])
    return run


def _part_batch(part: int, group: int, numbers: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([group]), *(pa.array([x.astype(np.float32).tobytes()], pa.binary())
                                                                              for x in (numbers, weights))],
                                      ["part", "group", "numbers", "weights"])


def _average_task(batches):
    """The weighted mean of each part of the parameters in each group of tasks, and the sum of the weights."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for part, group, *pair in zip(*(c.to_pylist() for c in batch.columns)):
            numbers, weights = (np.frombuffer(x, np.float32).astype(float) for x in pair)
            sums[part, group] = sums.get((part, group), 0) + np.stack((numbers * weights, weights))
    for (part, group), (total, weights) in sums.items():
        yield _part_batch(part, group, total / weights, weights)


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): the hash of every word of ``documents`` and how often it occurs."""
    texts = byte_texts(documents).select("bytes")
    return cut_lineage(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


class WindowModel:
    """A trained network with its vocabulary."""

    def __init__(self, vocabulary: Vocabulary, parameters: np.ndarray):
        self.vocabulary, self.parameters = vocabulary, parameters

    @classmethod
    def fit(cls, documents: DataFrame, passes: int = 1, counts: DataFrame | None = None) -> WindowModel:
        """Train on every text of ``documents``; ``counts`` are its word counts, if known.

        The 62,976 most frequent words have leaves of their own.
        """
        texts = byte_texts(documents).select("bytes")
        counts = count_words(documents) if counts is None else counts
        # rare words are left out before sorting, so tasks together return little more than the words kept
        share = max(0.0, 1 - 1.1 * KNOWN_WORDS / max(counts.count(), 1))
        least = counts.agg(F.percentile_approx("n", share, 100_000)).first()[0] or 0
        top = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toPandas()
        words, numbers = top.word.to_numpy(np.int64), top.n.to_numpy(np.int64)
        leaf = F.pmod("word", F.lit(SHARED_LEAVES)).alias("leaf")
        shared = np.zeros(SHARED_LEAVES)
        for row in counts.groupBy(leaf).agg(F.sum("n").alias("n")).collect():
            shared[row.leaf] = row.n
        shared -= np.bincount(words % SHARED_LEAVES, weights=numbers, minlength=SHARED_LEAVES)
        vocabulary = Vocabulary(words.view(np.uint64), numbers, shared)
        parameters = start_parameters(vocabulary)
        for _ in range(passes):
            trained = texts.mapInArrow(_train_task(vocabulary, parameters), PART_SCHEMA)
            nearby = trained.repartition("part", "group").mapInArrow(_average_task, PART_SCHEMA)
            mean = (nearby.withColumn("group", F.lit(0).cast("long")).repartition("part").mapInArrow(_average_task, PART_SCHEMA)
                    .select("part", "numbers").collect())
            parameters = parameters.copy()
            for part, numbers in mean:
                parameters[part * PART:(part + 1) * PART] = np.frombuffer(numbers, np.float32)
        return cls(vocabulary, parameters)

    def score_texts(self, texts: list[bytes | None]) -> pd.DataFrame:
        """n_words, log_likelihood and rare_words, the hashes of words on shared leaves, which count as seen once."""
        parts = []
        for _, run in blocks(texts):
            block = TextBlock(run)
            words, text = word_ids(block), block.text_of_words()
            classes, leaves = self.vocabulary.look_up(words)
            around, rare = windows(classes, text), leaves >= len(self.vocabulary.words)
            log_p = np.zeros(len(words))
            log_p[rare] = self.vocabulary.shared_log_p[leaves[rare] - len(self.vocabulary.words)]
            for low in range(0, len(words), STEP_WORDS):
                step = slice(low, low + STEP_WORDS)
                log_p[step] += word_log_p(self.parameters, around[:, step], leaves[step])
            ends = np.cumsum(np.bincount(text[rare], minlength=len(run)))
            rare_words = np.split(words[rare].view(np.int64), ends[:-1])
            total = np.bincount(text, weights=log_p, minlength=len(run))
            parts.append(pd.DataFrame({"n_words": block.n_words, "log_likelihood": total, "rare_words": rare_words}))
        return pd.concat(parts, ignore_index=True)

    def score(self, text: str) -> Column:
        """A struct (n_words, log_likelihood, rare_words) for a text column."""
        model = self

        @F.pandas_udf("n_words long, log_likelihood double, rare_words array<long>")
        def score(column: pd.Series) -> pd.DataFrame:
            return model.score_texts(column.tolist() if len(column) else [None])

        return score(F.col(text).cast("binary"))


def score_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, log_likelihood and mean_log_likelihood per word.

    The model is trained on all of ``documents``, and every word has the probability that its count
    gives it on its leaf.  Null and blank texts have no words, a log-likelihood of zero and a null
    mean.  Repeated rows score alike, a null doc_id is returned as it is, other columns are ignored
    and an empty table gives an empty result.
    """
    counts = count_words(documents)
    model = WindowModel.fit(documents, counts=counts)
    scored = cut_lineage(documents.select("doc_id", model.score("text").alias("s"))
                         .select("doc_id", "s.*", F.monotonically_increasing_id().alias("row")))
    # whole billionths, so that sums do not depend on the order of rows
    more = (scored.select("row", F.explode("rare_words").alias("word"))
            .join(counts.where("n > 1").select("word", F.round(F.log("n") * 1e9).cast("long").alias("more")), "word")
            .groupBy("row").agg((F.sum("more") / 1e9).alias("more")))
    return (scored.join(more, "row", "left")
            .select("doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document."""
    return score_documents(read_table(spark, data_dir, "documents"))
