"""Preparation of a training corpus: a chain of stages over the documents table.

Each stage takes (spark, docs, root), where ``root`` holds the input tables as
``<root>/<name>.parquet``, and returns the documents it keeps. Its result is
stored and read again before the next stage starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm import decontaminate, jaccard_join, line_dedup, quality, trie_bpe
from bodega.llm.common import cut_lineage, may_contain, read_table
from bodega.llm.tables import tokenizer_file
from bodega.session import shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    score = quality.quality_score(docs, read_table(spark, root, "labels"))
    return docs.filter(score("text") >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that at least 10 of them share."""
    cleaned = line_dedup.drop_lines(docs, line_dedup.frequent_lines([docs], min_docs=10))
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))
    kinds = dict(docs.dtypes)
    return cleaned.select(
        *(changed[c].cast(kinds[c]).alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns)
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Different texts with the same id are different documents. Of rows that
    repeat both id and text one stays; documents without an id all stay.
    """
    groups = jaccard_join.join_texts(docs, n=5, percent=80)
    # Most documents are alone in their group: only those that go, or that repeat,
    # are looked at, and the other documents are not shuffled.
    goes = (F.col("doc_id") != F.col("component_id")) | (F.col("text_key") != F.col("component_text"))
    doubtful = cut_lineage(
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "text_key")
        .agg(F.count("*").alias("n"), F.max(goes).alias("goes"))
        .filter("n > 1 OR goes")
        .select("doc_id", "text_key", F.xxhash64("doc_id", "text_key").alias("key"), "goes")
    )
    maybe = may_contain(doubtful, "key")("key")
    rows = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
        .withColumn("key", F.xxhash64("doc_id", "text_key"))
        .withColumn("maybe", F.col("doc_id").isNotNull() & maybe)
    )
    looked_at = (
        rows.filter("maybe")
        .join(doubtful.select("doc_id", "text_key", "goes"), ["doc_id", "text_key"], "left")
        .filter("goes IS NOT TRUE")
        .withColumn("copy", F.expr("row_number() OVER (PARTITION BY doc_id, text_key ORDER BY key)"))
        .filter("copy = 1")
    )
    return rows.filter("NOT maybe").select("row").union(looked_at.select("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    found = decontaminate.find_contamination(
        keyed.select(F.col("text_key").alias("doc_id"), "text"), read_table(spark, root, "benchmark")
    )
    # Few texts are contaminated: only rows that may hold one are shuffled.
    bad = cut_lineage(found.filter("contaminated").select(F.col("doc_id").alias("text_key")).distinct())
    marked = keyed.withColumn("maybe", may_contain(bad, "text_key")("text_key"))
    looked_at = marked.filter("maybe").join(bad, "text_key", "left_anti")
    return marked.filter("NOT maybe").select(*docs.columns).union(looked_at.select(*docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return trie_bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is kept as
    Parquet in the session's shared folder."""
    docs = read_table(spark, root, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
