from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.components import connected_components


@pytest.fixture
def folder(spark, tmp_path):
    """Writes documents, with a few made-up labels, as tables."""
    def write(documents):
        documents.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, 1, 0), (2, 1, 0), (48, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return write


def with_clashing_names(documents):
    return documents.withColumns({"copy": F.lit("c"), "copies": F.lit(9), "n_chars": F.length("text").cast("long")})


def test_pipeline_packs_odd_documents(spark, folder, odd_documents):
    """With a null as the only source, the mix takes every document once."""
    documents = with_clashing_names(odd_documents).withColumn("source", F.lit(None).cast("string"))
    packed = corpus_pipeline.run(spark, folder(documents)).collect()
    kept = {r.doc_id for r in packed}
    assert set(range(20)) <= kept  # prose without copies
    assert not kept & {40, 41, 42, 43, 44, 45, 46, 47, 48}  # too short or repetitive
    assert len(kept & {None, 30, 31, 32, 33}) == 1  # copies of one text
    assert all(len(r.ids) == r.length <= 4096 for r in packed)


def test_pipeline_packs_nothing_from_nothing(spark, folder, no_documents):
    assert corpus_pipeline.run(spark, folder(with_clashing_names(no_documents))).count() == 0


def test_mix_keeps_columns_named_like_its_own(spark, odd_documents):
    documents = with_clashing_names(odd_documents)
    mixed = corpus_pipeline.mix_sources(spark, documents, "")
    assert mixed.columns == documents.columns
    assert {(r.copy, r.copies) for r in mixed.select("copy", "copies").collect()} == {("c", 9)}


def test_components_with_hubs_match_a_plain_search(spark):
    """Two hubs with many neighbours, chains between them and a lone pair."""
    edges = [(5, i) for i in range(100, 2500)] + [(i, 7000) for i in range(3000, 5200)]
    edges += [(i, i + 1) for i in range(2600, 2660)] + [(2660, 3001), (9000, 8999), (5, 5)]
    near, component = {}, {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    for start in sorted(near):
        waiting = [start] if start not in component else []
        while waiting:
            node = waiting.pop()
            if node not in component:
                component[node] = start
                waiting += near[node]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert Counter(map(tuple, found)) == Counter(component.items())
