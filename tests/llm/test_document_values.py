import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mix_sources
from tessera.llm import language_model
from tessera.llm.language_model import WindowModel, score_documents
from tessera.llm.mixing import mixed_documents
from tessera.llm.packing import OpenBins, WordTokenizer, default_tokenizer, packed_pieces
from tessera.llm.quality import keep_good_documents, quality_verdicts
from tessera.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_measures_match_plain_python(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, None), (None, 1, 0), (2, None, 0)], "doc_id long, quality int, toxic int")
    texts = {r.doc_id: r.text for r in odd_documents.where("doc_id IS NOT NULL").collect()}
    found = quality_verdicts(odd_documents, labels).collect()
    assert len(found) == odd_documents.count()
    for r in found:
        if r.doc_id is not None:
            assert tuple(r)[1:7] == base_measures(texts[r.doc_id])
            assert r.kept == (not r.base_failed)
    assert quality_verdicts(no_documents, labels.where("false")).count() == 0


def test_quality_rules_tell_held_out_junk_from_prose(spark, tiny, sf):
    documents, labels = read_table(spark, sf, "documents"), read_table(spark, sf, "labels")
    fitted = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(3)) > 0)
    verdicts = quality_verdicts(documents, fitted).where("NOT base_failed")
    held = verdicts.join(labels.join(fitted, "doc_id", "left_anti"), "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int"))).collect()
    shares = dict(map(tuple, held))
    assert shares[1] > 0.95 and shares.get(0, 0) < 0.4
    assert keep_good_documents(documents, labels).columns == documents.columns


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, sf):
    documents = read_table(spark, sf, "documents")
    model = WindowModel.fit(documents.where("doc_id % 5 <> 0"))
    held = [r.text.encode() for r in documents.where("doc_id % 5 = 0 AND text IS NOT NULL").select("text").collect()]
    plain = WindowModel(model.vocabulary, language_model.start_parameters(model.vocabulary))
    assert model.score_texts(held).log_likelihood.sum() > plain.score_texts(held).log_likelihood.sum()


def test_language_model_scores_odd_rows(odd_documents, no_documents):
    found = score_documents(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all((r.mean_log_likelihood is None) == (r.n_words == 0) for r in found)
    assert len({(r.n_words, r.log_likelihood) for r in found if r.doc_id in (30, 31)}) == 1
    assert score_documents(no_documents).count() == 0


def test_rare_words_count_by_their_frequency(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 4)
    monkeypatch.setattr(language_model, "SHARED_LEAVES", 1)
    common = "one two three four " * 50
    rows = [(0, common + "seldom " * 20 + "once"), (1, "seldom"), (2, "once")]
    found = {r.doc_id: r.log_likelihood for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert abs(found[1] - found[2] - np.log(21 / 2)) < 1e-6


def test_word_probabilities_match_plain_arithmetic():
    """Every leaf's probability is the product of three softmax choices, and all together sum to one."""
    random = np.random.default_rng(3)
    words = np.arange(1, 3003, dtype=np.uint64)
    vocabulary = language_model.Vocabulary(words, random.integers(1, 900, 3002), np.ones(language_model.SHARED_LEAVES))
    flat = language_model.start_parameters(vocabulary)
    embed, bias, tables = language_model._views(flat)
    tables[:] += random.normal(0, 0.5, tables.shape)
    tables[3, -1, 5] = 300  # far beyond what a 32-bit exponential can hold
    leaves, width = np.arange(language_model.WIDTH ** 3), language_model.WIDTH
    around = np.repeat(np.array([[7], [1], [20], [language_model.CLASSES]]), len(leaves), axis=1)
    hidden = np.tanh(bias + sum(embed[k][around[k, 0]] for k in range(4)).astype(float))
    hidden[-1] = 1
    logits = hidden @ tables.astype(float)
    logits -= logits.max(axis=1, keepdims=True)
    log_p = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
    plain = (log_p[0][leaves // width ** 2] + log_p[1 + leaves // width ** 2, leaves // width % width]
             + log_p[1 + width + leaves // width, leaves % width])
    found = language_model.word_log_p(flat, around, leaves)
    assert np.allclose(found, plain, atol=1e-3) and abs(np.exp(found).sum() - 1) < 1e-3


def test_context_tells_words_beyond_the_most_frequent_apart():
    """Each of 3000 equally frequent words follows one of two signs."""
    words = np.arange(1, 3003, dtype=np.uint64)
    vocabulary = language_model.Vocabulary(words, np.concatenate(([150_000] * 2, [100] * 3000)), np.zeros(language_model.SHARED_LEAVES))
    flat = language_model.start_parameters(vocabulary)
    squares, random = np.ones_like(flat), np.random.default_rng(1)
    around = np.full((4, 2048), language_model.CLASSES)
    for _ in range(300):
        target = random.integers(2000, 3002, 2048)
        around[1] = target % 2
        language_model.train_step(flat, squares, around, target)
    right = language_model.word_log_p(flat, around, target)
    around[1] = 1 - around[1]
    assert (right - language_model.word_log_p(flat, around, target)).mean() > 0.5


def test_mix_reaches_its_targets(spark, sf, odd_documents, no_documents):
    documents = read_table(spark, sf, "documents")
    mixed = mixed_documents(documents)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixed_documents(documents.repartition(5)).collect()))
    for r in mixed.join(documents, "doc_id").groupBy("source").agg(
            F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("copies")).collect():
        assert abs(r.taken - r.target) < 0.15 * r.target and r.copies <= 3
    assert mixed_documents(odd_documents).count() == odd_documents.count()
    assert mixed_documents(no_documents).count() == 0


def test_capped_sources_pass_their_excess_on(spark):
    rows = [(i, "w " * 10, "a") for i in range(2)] + [(i, "w " * 10, s) for s in ("b", None) for i in range(10, 60)]
    found = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {round(r.target, 6) for r in found.collect()} == {60, 640, 320}


def test_copies_depend_on_the_source_too(spark):
    """Source a is taken three times, b once or twice; both have a document 1 and one without doc_id."""
    rows = [(i, "w " * 10, "a") for i in (None, 1)] + [(i, "w " * 10, "b") for i in (None, 1, *range(10, 58))]
    rows += [(i, "w " * 10, None) for i in range(60, 110)]
    found = Counter((r.source, r.doc_id) for r in mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect())
    assert found["a", None] == found["a", 1] == 3
    assert {found["b", None], found["b", 1]} <= {1, 2}


def test_packing_keeps_every_token_once(odd_documents, no_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in odd_documents.where("doc_id IS NOT NULL").collect()}
    packed = packed_pieces(odd_documents, default_tokenizer(), keep_ids=True).collect()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        copies = 2 if doc_id == 30 else 1
        assert sum((list(r.ids) for r in pieces[::copies]), []) == ids
        assert all(r.start == r.piece * 4096 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 4096
    assert packed_pieces(no_documents, default_tokenizer()).count() == 0


def test_words_have_the_ids_of_the_whole_text():
    # corrupted and odd texts, made up for the test
    texts = ["Don't stop'S, <|ENDOFTEXT|> a<|endoftext|>b", "rock&'s 'tis dogs', x''s,y", "\u0130 \u0130A, KK.\u00df\u03a3 \u03a3.",
             "\u00e9,\u00e9 a\u0338 \u226e e\u0301te\u0301 \u00c9T\u00c9", "a.\u0301b a_b-c~d 12,3", "x\x00y\x1cz q", "\\a]b[c^d`e{f}", "", None]
    words = WordTokenizer(default_tokenizer())
    plain = Tokenizer.from_file(default_tokenizer())
    for _ in range(2):
        found = words.encode([None if t is None else t.encode() for t in texts])
        assert [ids.tolist() for ids in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_open_bins_take_the_best_fit_and_close_the_fullest():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 4, 10)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (3, 0)]
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]
