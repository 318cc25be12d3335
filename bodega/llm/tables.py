"""Each corpus operator applied to its whole input table.

Every function takes (spark, root), where ``root`` holds the tables as
``<root>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm import collocations, decontaminate, jaccard_join, license_scan, line_dedup, minhash_join, nearest, quality, substring_dedup, token_alignment, token_counts, trie_bpe, url_filter
from bodega.llm.common import read_table

#: Verdict, host and path of the URL rules.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Phrases that name a licence.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.judge_urls(read_table(spark, root, "pages"), rules)


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of about 50 words and more that stand in several documents."""
    return substring_dedup.repeated_passages(read_table(spark, root, "documents"))


def document_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 over 4-word shingles."""
    return jaccard_join.join_documents(read_table(spark, root, "documents"), n=4, percent=85)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector."""
    return nearest.nearest_vectors(read_table(spark, root, "embeddings"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of 13 words in each document."""
    return decontaminate.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from the labels."""
    return quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def file_batches(table: DataFrame, batches: int = 4) -> list[DataFrame]:
    """A stored table in ``batches`` parts of whole files, as if they had arrived
    one by one. A part reads only its own files."""
    part = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(batches))
    return [table.filter(part == i) for i in range(batches)]


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that at least 10 documents share."""
    docs = read_table(spark, root, "documents")
    return line_dedup.drop_lines(docs, line_dedup.frequent_lines(file_batches(docs), min_docs=10)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_bpe_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return trie_bpe.encode_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"), LICENSE_PHRASES)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.mine_phrases(read_table(spark, root, "documents"))


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document."""
    return token_alignment.align_documents(
        read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates with a similarity of 0.85 over 5-word shingles, and the document that stays."""
    return minhash_join.near_duplicates(read_table(spark, root, "documents"), n=5, percent=85)
