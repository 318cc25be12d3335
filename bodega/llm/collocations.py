"""Phrases whose words stand together more often than chance explains.

Texts are parsed by their content: wherever a run of words hashes to a trigger,
a chunk ends and the next one begins with that same run. Equal passages thus
fall into equal chunks wherever they stand, and the distinct chunks with their
frequencies are a dictionary of the corpus. Phrases are counted inside distinct
chunks only, weighted by frequency. Each chunk owns the places before the next
one begins, so that a phrase in the overlap of two chunks counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import cut_lineage, key_filter, may_contain, store
from bodega.llm.words import byte_table, ranges, run_hashes, text_buffer, word_slices

#: Characters that end a piece of text; no phrase reaches across one.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK_BYTES = np.frombuffer(BREAKS, np.uint8)
WORDS = byte_table(b" \t" + BREAKS)
WORDS[0] = 255  # NUL is part of a word
#: Bits of the hashes by which runs of words are counted.
KEY_MASK = (1 << 40) - 1
#: One run of words in so many ends a chunk.
TRIGGER = 32


@dataclass
class Words:
    """Words of some rows of a text column: bytes starts[i] .. ends[i] of ``text``, which has one byte more."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    piece: np.ndarray

    def join(self, first: np.ndarray, count: np.ndarray) -> pa.Array:
        """Strings of ``count`` words each from word ``first``: one space between
        words of a piece, a full stop between pieces."""
        words = ranges(first, first + count)
        sizes = self.ends[words] - self.starts[words] + 1
        joined = self.text[ranges(self.starts[words], self.ends[words] + 1)]
        follows = np.append(self.piece[1:] == self.piece[:-1], False)
        joined[np.cumsum(sizes) - 1] = np.where(follows[words], ord(" "), ord("."))
        closes = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(count))]
        kept = np.ones(len(joined), bool)
        kept[closes[1:] - 1] = False  # what follows a string's last word
        offsets = closes - np.arange(len(closes))
        strings = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(joined[kept]))
        return strings.cast(pa.string())

    def run_keys(self, starts: np.ndarray, size: int) -> np.ndarray:
        """40-bit hashes of runs of ``size`` words. They only rule runs out, so a collision costs no result."""
        return run_hashes(self.hashes, starts, starts + size).view(np.int64) & KEY_MASK


def split_words(column: pa.Array) -> Iterator[Words]:
    """Words of a text column with A-Z lower-cased, some rows at a time."""
    data, _ = text_buffer(column)
    for words in word_slices(column, WORDS):
        if len(words.hashes):
            begin, end = words.starts[0], words.ends[-1]
            text = np.append(data[begin:end], np.uint8(0))
            text[(text >= ord("A")) & (text <= ord("Z"))] += 32
            breaks = np.cumsum(np.isin(text, BREAK_BYTES), dtype=np.int32)
            starts = words.starts - begin
            row = words.first + np.repeat(np.arange(words.n_docs), np.diff(words.bounds))
            yield Words(text, starts, words.ends - begin, words.hashes, row, breaks[starts])


def chunk_dictionary(docs: DataFrame, longest: int) -> DataFrame:
    """(lang, chunk, own, n): distinct chunks of ``docs`` (lang, text), how many
    words each owns, and their frequencies."""
    overlap = longest - 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                n = len(words.row)
                opens = np.append(True, words.row[1:] != words.row[:-1])
                last = np.append(np.flatnonzero(opens)[1:], n)[np.cumsum(opens) - 1]
                places = np.flatnonzero(np.arange(n) + overlap <= last)
                opens[places[run_hashes(words.hashes, places, places + overlap) % np.uint64(TRIGGER) == 0]] = True
                begins = np.flatnonzero(opens)
                ends = np.append(begins[1:], n)
                chunk = words.join(begins, np.minimum(ends + overlap, last[begins]) - begins)
                lang = batch.column(0).take(pa.array(words.row[begins]))
                yield pa.RecordBatch.from_arrays([lang, chunk, pa.array(ends - begins)], ["lang", "chunk", "own"])

    chunks = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        parse, "lang string, chunk string, own long"
    ).withColumn("key", F.xxhash64("lang", "chunk", "own"))
    # Most chunks stand only once. They are told apart by their keys, and only the text of the others is shuffled.
    repeated = chunks.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    marked = chunks.select("lang", "chunk", "own", may_contain(repeated, "key")("key").alias("again"))
    once = store(marked.filter("NOT again").select("lang", "chunk", "own", F.lit(1).cast("long").alias("n")))
    return once.union(store(marked.filter("again").groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))))


def count_phrases(docs: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, size, f), (lang, n)): phrases of up to ``longest`` words that
    occur at least ``min_count`` times, and the words of each language.

    A phrase is at most as frequent as each word and each pair of neighbours in it.
    So pairs are counted where both words are frequent and longer runs where all their
    pairs are, all by hash; only what may be frequent is then counted as text.
    """
    chunks = chunk_dictionary(docs, longest)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))

    def frequent_runs(sizes: range, joins: Callable[[Words], np.ndarray]) -> DataFrame:
        """(run): keys of the frequent runs of words that all join their next one."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, n = (batch.column(i).to_numpy() for i in (1, 2))
                for words in split_words(batch.column(0)):
                    found = [(starts, words.run_keys(starts, size)) for size, starts in _runs(own, words, joins(words), sizes)]
                    starts, key = (np.concatenate(c) for c in zip(*found, strict=True))
                    key, at = np.unique(key, return_inverse=True)
                    total = np.zeros(len(key), np.int64)
                    np.add.at(total, at, n[words.row[starts]])
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(total)], ["run", "f"])

        counted = chunks.select("chunk", "own", "n").mapInArrow(count, "run long, f long")
        return cut_lineage(counted.groupBy("run").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count).select("run"))

    single = frequent_runs(range(1, 2), lambda words: np.zeros(len(words.row) - 1, bool))
    frequent_word = key_filter(single, "run")

    def pairs_of_words(words: Words) -> np.ndarray:
        """Whether a word and the next one are both frequent and in one piece."""
        fits = frequent_word(words.run_keys(np.arange(len(words.row)), 1))
        return fits[1:] & fits[:-1] & (words.piece[1:] == words.piece[:-1]) & (words.row[1:] == words.row[:-1])

    pairs = frequent_runs(range(2, 3), pairs_of_words)
    frequent_pair = key_filter(pairs, "run")

    def pairs_of_pairs(words: Words) -> np.ndarray:
        joins = pairs_of_words(words)
        pair = np.flatnonzero(joins)
        joins[pair] = frequent_pair(words.run_keys(pair, 2))
        return joins

    frequent_run = key_filter(single.union(pairs).union(frequent_runs(range(3, longest + 1), pairs_of_pairs)), "run")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(2).to_numpy()
            for words in split_words(batch.column(1)):
                for size, starts in _runs(own, words, pairs_of_pairs(words), range(1, longest + 1)):
                    starts = starts[frequent_run(words.run_keys(starts, size))]
                    of = pa.array(words.row[starts])
                    phrase = words.join(starts, np.full(len(starts), size))
                    sizes = pa.array(np.full(len(starts), size, np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(of), phrase, sizes, batch.column(3).take(of)], ["lang", "phrase", "size", "n"]
                    )

    counted = (
        chunks.select("lang", "chunk", "own", "n")
        .mapInArrow(count, "lang string, phrase string, size int, n long")
        .groupBy("lang", "phrase", "size")
        .agg(F.sum("n").alias("f"))
        .filter(F.col("f") >= min_count)
    )
    return cut_lineage(counted), totals


def _runs(own: np.ndarray, words: Words, joins: np.ndarray, sizes: range) -> Iterator[tuple[int, np.ndarray]]:
    """(size, first words) of the runs that begin at words their chunk owns.

    ``own`` holds each row's number of owned words, ``joins[i]`` whether word i goes on to the next.
    """
    place = np.arange(len(words.row)) - np.searchsorted(words.row, words.row)
    starts = np.flatnonzero(place < own[words.row])
    joins = np.append(joins, np.zeros(sizes.stop, bool))
    for size in range(1, sizes.stop):
        if size > 1:
            starts = starts[joins[starts + size - 2]]
        if size in sizes:
            yield size, starts


def mine_phrases(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language in ``docs`` (lang, text).

    Texts are lower-cased (A-Z) and split at . , ; : ! ? and line ends into
    pieces, and those at spaces and tabs into words. Phrases of 2 to ``longest``
    words with a >= ``min_count`` occurrences are candidates. n counts the words
    of the language. Cutting a phrase in two gives the counts l and r of its
    parts and the score floor(1000 * a * n / (l * r)); the cut with the lowest
    score counts, at ties the first. Phrases that never occur outside one longer
    candidate are left out. Order: score, then a, both descending, then phrase.
    A null language is ``und``; null or empty texts have no words; repeated rows
    count each time; without any candidate, as in an empty table, there are no
    rows. Other columns are ignored.
    """
    counts, totals = count_phrases(docs, longest, min_count)
    phrases = counts.filter("size > 1").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = (
        phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
        .withColumn("head", F.expr("array_join(slice(words, 1, k), ' ')"))
        .withColumn("rest", F.expr("array_join(slice(words, k + 1, size - k), ' ')"))
        .join(part("head", "l"), ["lang", "head"])
        .join(part("rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
    )
    wide = {c: f"CAST({c} AS DECIMAL(18, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) DIV ({wide['l']} * {wide['r']})")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))

    inside = (
        phrases.filter("size > 2")
        .withColumn("m", F.explode(F.expr("sequence(2, size - 1)")))
        .withColumn("i", F.explode(F.expr("sequence(1, size - m + 1)")))
        .groupBy("lang", F.expr("array_join(slice(words, i, m), ' ')").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(inside, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < cut.a")
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY cut.score DESC, cut.a DESC, phrase)")
    return kept.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"
    )
