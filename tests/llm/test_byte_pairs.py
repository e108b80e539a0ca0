import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import byte_pairs
from tessera.llm.byte_pairs import BytePairs, encoded_documents, merge_side_by_side, merge_word
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return BytePairs(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def check(vocabulary, library, texts):
    ids = vocabulary.encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == expected
    assert [vocabulary.decode(i) for i in ids] == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_every_character_splits_and_encodes_as_in_the_library(vocabulary, library):
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1 {c} {c}{c}b  {c}." for c in characters[low:low + 1000]) for low in range(0, len(characters), 1000)]
    check(vocabulary, library, texts)


def test_random_and_odd_texts_encode_as_in_the_library(vocabulary, library):
    r = random.Random(3)
    # Made-up texts of letters, signs, white space, special tokens and long runs.
    pieces = ["the", "ing", " ", "  ", "\n", "\t", "'s", "'LL", "é", "中文", "🙂", "12", "!", "<|endoftext|>", "<|endof", "\x00"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randrange(60))) for _ in range(3000)]
    texts += ["", "a" * 70_000, "".join(r.choice("acgt") for _ in range(20_000)), " " * 5000 + "x", "ab" * 65, "=" * 129]
    check(vocabulary, library, texts)


def test_one_word_and_many_words_merge_alike(vocabulary):
    r = random.Random(8)
    words = ["".join(r.choice("theinro é") for _ in range(r.randrange(1, 60))).encode() for _ in range(2000)]
    ids, sizes = merge_side_by_side(words, vocabulary.byte_ids, vocabulary.pairs)
    alone = [merge_word([int(vocabulary.byte_ids[b]) for b in word], vocabulary.pairs) for word in words]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == alone


def test_documents_survive_the_round_trip(spark, sf, path, library, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_KNOWN_WORDS", 50)
    for documents in (odd_documents, read_table(spark, sf, "documents")):
        texts = sorted((r.text or "" for r in documents.select("text").collect()))
        rows = encoded_documents(documents, path).collect()
        assert sorted(r.decoded for r in rows) == texts
        ids = {tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in rows}
        assert ids == {tuple(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)}
        assert all(r.n_tokens == len(r.ids) // 4 for r in rows)
    assert encoded_documents(no_documents, path).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
