import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm.target_resampling import RunTable, WordRuns, resample_to_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_sample(documents, target, longest, buckets, percent, min_words, seed):
    """The same sample in plain Python; documents are (doc_id, text)."""
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    raw = Counter(bucket(f) for _, text in documents for f in features(text, longest)[1])
    goal = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    s_all, t_all = sum(raw.values()), sum(goal.values())
    gain = [math.floor(1000 * math.log((goal[b] + 1) * (s_all + buckets) / ((raw[b] + 1) * (t_all + buckets))))
            for b in range(buckets)]
    rows = []
    for doc_id, text in documents:
        n_words, found = features(text, longest)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, n_words, len(found), weight, score))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {}
    for i, r in enumerate(able[:len(able) * percent // 100]):
        ranks.setdefault(r, []).append(i + 1)
    return [(*r, ranks[r].pop() if ranks.get(r) else None) for r in rows]


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 45)])
def test_sample_equals_plain_python(spark, odd_documents, longest, percent):
    target = ["Quiet7 harbor RIVER3, river3", None, "", "a b c"]
    table = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    documents = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = resample_to_target(odd_documents, table, longest, 500, percent, 5, seed=3).collect()
    expected = plain_sample(documents, target, longest, 500, percent, 5, 3)
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark, odd_documents, no_documents):
    target = spark.createDataFrame([("x",)], "text string")
    assert resample_to_target(no_documents, target).count() == 0
    assert resample_to_target(odd_documents, target.where("false")).count() == odd_documents.count()


def test_hashes_slots_and_buckets_of_runs():
    r = random.Random(4)
    texts = [" ".join("".join(r.choice("abéZ9") for _ in range(r.randrange(1, 45))) for _ in range(200)).encode()
             for _ in range(5)] + [b"", b" . ", b"A a"]
    runs = WordRuns(texts, 2)
    assert runs.hashes.tolist() == [xxhash.xxh64_intdigest(runs.bytes_of(i)) for i in range(len(runs.starts))]
    spoilt = np.minimum(runs.hashes, np.uint64(7))  # nearly all hashes equal: only the bytes tell runs apart
    for hashes in (runs.hashes, spoilt):
        runs.hashes = hashes
        table = RunTable(runs, 97)
        owners = {}
        for i, slot in enumerate(table.slots.tolist()):
            assert owners.setdefault(slot, runs.bytes_of(i)) == runs.bytes_of(i)
            assert table.bucket[slot] == zlib.crc32(runs.bytes_of(i)) % 97
        assert len(set(owners.values())) == len(owners)
        assert table.count.sum() == len(runs.starts)
