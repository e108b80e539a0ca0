import random

import pytest

WORDS = ["stone", "river", "Amber", "fold", "quiet", "harbor", "seven", "lantern", "été", "straße", "moss", "copper",
         "idle", "north", "velvet", "under", "timber", "glass", "orbit", "plain"]


def prose(seed, n):
    """Made-up text of n words."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, blanks, repeated rows and a clashing column."""
    base = prose(1, 300)
    words = base.split()
    rows = [(i, prose(i + 10, 80 + i)) for i in range(20)]
    rows += [(30, base), (31, base), (32, base + " one"), (33, " ".join(words[:150] + ["changed"] + words[150:])),
             (34, " ".join(words[:100] + prose(99, 100).split() + words[200:])), (35, prose(3, 60) + "\n" + base[:400]),
             (40, None), (41, ""), (42, " \n\t "), (43, "two words"), (44, "TWO words"), (45, "a"), (46, "\x00" * 70),
             (47, "x" * 200), (48, "same line here\n" * 40), (30, base), (None, base), (None, None),
             (50, prose(5, 20_000)), (51, "ends in \u00e9" * 30), (52, "ends in \u00e8" * 30)]
    return spark.createDataFrame([(i, t, None if i is None else f"s{i % 3}", 7, "x") for i, t in rows],
                                 "doc_id long, text string, source string, kept int, component string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
