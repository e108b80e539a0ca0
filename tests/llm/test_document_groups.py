import hashlib
import random
from collections import Counter

import numpy as np

from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tessera.llm.repeated_passages import cut_repeated_passages
from tessera.llm.sketches import fast_sketches

from .conftest import prose


def groups_by_pairs(rows, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect() if r.doc_id is not None]
    found = near_duplicate_groups(odd_documents, percent=85).collect()
    assert len(found) == odd_documents.count()
    expected = groups_by_pairs(rows, 85)
    assert {r.doc_id: tuple(r)[1:] for r in found if r.doc_id is not None} == expected
    assert {(r.component_id, r.kept) for r in found if r.doc_id is None} == {(30, False), (None, True)}
    assert expected[33][1] == 30 and expected[34][1] == 34


def test_large_family_is_linked_through_blocks(spark):
    words = prose(7, 400).split()
    rows = []
    for i in range(600):
        copy = list(words)
        for at in random.Random(i).sample(range(400), 2 + i % 9):
            copy[at] = f"new{i}x{at}"
        rows.append((i, " ".join(copy)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    label = {r.doc_id: r.component_id for r in found.collect()}
    sets = [{tuple(t.split()[i:i + 5]) for i in range(396)} for _, t in rows]
    for a in range(0, 600, 7):
        for b in range(600):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                assert label[a] == label[b]


def test_one_document_stays_of_each_group(odd_documents, no_documents):
    left = drop_near_duplicates(odd_documents)
    ids = Counter(r.doc_id for r in left.collect())
    assert left.columns == odd_documents.columns
    assert 31 not in ids and 33 not in ids and ids[34] == 1 and ids[40] == 1
    assert near_duplicate_groups(no_documents).count() == 0


def test_repeated_and_unnamed_copies_go(spark):
    text, other = prose(1, 90), prose(2, 90)
    rows = [(5, text), (5, text), (None, text), (3, text + " more"), (None, other), (None, other), (7, ""), (7, ""), (8, ""), (None, None)]
    left = drop_near_duplicates(spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row int"))
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(3, text + " more"), (None, other), (7, ""), (8, ""), (None, None)])


def test_sketches_fill_and_estimate_similarity():
    a, b = np.arange(3000, dtype=np.uint64), np.arange(1000, 4000, dtype=np.uint64)
    sets = np.concatenate((np.zeros(3000, int), np.ones(3000, int), [2]))
    sketches = fast_sketches(sets, np.concatenate((a, b, [np.uint64(5)])), 3, 128)
    assert (sketches != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
    assert abs((sketches[0] == sketches[1]).mean() - 0.5) < 0.15


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 150), (200, 150)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == (
        {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {150: 150, 200: 150})


def cut_by_hand(rows, length):
    first = {}
    for doc_id, data in rows:
        for p in range(len(data) - length + 1):
            key = data[p:p + length]
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, data in rows:
        gone = set()
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < doc_id:
                gone.update(range(p, p + length))
        out.append((doc_id, len(data), hashlib.sha256(bytes(x for i, x in enumerate(data) if i not in gone)).hexdigest()))
    return sorted(out)


def test_repeated_passages_match_a_plain_search(odd_documents, no_documents):
    documents = odd_documents.where("doc_id IS NULL OR doc_id <> 50").repartition(3)
    largest = 1 << 62
    rows = [(largest if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    for length in (50, 20):
        cut = cut_repeated_passages(documents, length).collect()
        found = sorted((largest if r.doc_id is None else r.doc_id, r.n_bytes,
                        hashlib.sha256(bytes(r.kept or b"")).hexdigest()) for r in cut)
        assert found == cut_by_hand(rows, length)
        assert all(sum(r.span_ends) - sum(r.span_starts) == r.n_bytes - len(r.kept or b"") for r in cut)
    assert cut_repeated_passages(no_documents).count() == 0


def test_cut_texts_stay_valid(spark):
    rows = [(1, "é" * 60), (2, "ab" + "é" * 60 + "cd"), (3, "\u00e8" + "é" * 40)]
    cut = cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True)
    assert {r.doc_id: bytes(r.kept).decode() for r in cut.collect()} == {1: "é" * 60, 2: "abcd", 3: "\u00e8"}
