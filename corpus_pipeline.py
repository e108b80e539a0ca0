"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and read
again by the next stage.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import source_copies
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import default_tokenizer, packed_pieces
from tessera.llm.quality import keep_good_documents
from tessera.llm.repeated_passages import cut_repeated_passages
from tessera.session import fresh_run_dir
from tessera.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept.

    Null and blank texts have too few words and go.  Repeated rows share a verdict; an empty table stays empty.
    """
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, repeated rows included.

    Texts without words resemble nothing and stay; an empty table stays empty.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 50 bytes or more that an earlier document has.

    Characters of which only some bytes repeat are left out too.  A document of which nothing but
    white space is left goes; one that was blank before stays.
    """
    cut = cut_repeated_passages(docs, whole_characters=True, carry=tuple(c for c in docs.columns if c != "text"))
    changed, text = F.size("span_starts") > 0, F.col("kept").cast("string")
    values = {c: F.col(f"others.{c}") for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.length(text).cast("long")).otherwise(values["n_chars"])
    return cut.where(~changed | text.rlike(r"\S")).select(*(values[c].alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it.

    A null source is a source of its own, and columns may have any names; an empty table stays empty.
    """
    copies = source_copies(docs).select(F.struct("source", "doc_id").alias("mixed"), "copies").dropDuplicates(["mixed"])
    same = (F.col("document.source").eqNullSafe(F.col("mixed.source"))
            & F.col("document.doc_id").eqNullSafe(F.col("mixed.doc_id")))
    return (docs.select(F.struct(*docs.columns).alias("document")).join(copies, same)
            .select("document", F.explode(F.expr("array_repeat(1, int(copies))"))).select("document.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences, token ids included.

    A null text is packed as an empty one, repeated rows are packed side by side, an empty table gives no pieces.
    """
    return packed_pieces(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; results lie in the session's work folder."""
    folder = fresh_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
