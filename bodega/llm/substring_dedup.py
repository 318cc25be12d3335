"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash over the words cuts every text where the next few words say
so, not at fixed places, so a passage is cut at the same words wherever it
stands. From each cut a run of words is compared by digest. The cuts are so
close that every window of the wanted length holds such a run; only windows
whose run stands in several documents are then compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import id_schema, key_filter
from bodega.llm.words import WHITESPACE_WORDS, WordSlice, mix, run_hashes, word_slices

#: Words on which a cut depends.
GEAR_WORDS = 3


def windows_and_cuts(words: WordSlice, size: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``size`` words, and the cut that each window holds.

    That is the place with the smallest gear hash among the window's first
    ``reach`` words, so equal windows are cut at the same word.
    """
    count = len(words.hashes)
    gear = np.zeros(count, np.uint64)
    for k in range(min(GEAR_WORDS, size - reach + 1, count)):
        gear[: count - k] += words.hashes[k:] << np.uint64(k)
    # The place in the lower half makes the first of equal hashes the smallest.
    least = (mix(gear) >> np.uint64(32) << np.uint64(32)) | np.arange(count, dtype=np.uint64)
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    starts = np.flatnonzero(np.arange(count) + size <= ends)
    return starts, (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, first_word, n_words, first_doc_id) for each repeated passage.

    A passage is a longest stretch of a text (doc_id, text) of which every
    window of ``min_words`` words stands in another document too and has the
    same first holder, first_doc_id: the smallest id of a document with that
    window. Where it equals doc_id, this is the copy to keep. Passages with
    different first holders can overlap. Words are separated by ASCII white
    space and compared without A-Z case. Documents without an id or with fewer
    words have no passages; rows that repeat an id are one document, and the
    passages of each of its different texts are reported; other columns are
    ignored.
    """
    reach = max(1, min_words // 3)
    run = min_words - reach + 1

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), WHITESPACE_WORDS):
                cuts = np.unique(windows_and_cuts(words, min_words, reach)[1])
                rows = words.first + np.searchsorted(words.bounds, cuts, side="right") - 1
                digests = run_hashes(words.hashes, cuts, cuts + run).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(digests)], ["doc_id", "run"])

    known = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    runs = known.mapInArrow(to_runs, id_schema(docs, "run long"))
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first <> last")
    may_repeat = key_filter(shared, "run")

    def to_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), WHITESPACE_WORDS):
                starts, cuts = windows_and_cuts(words, min_words, reach)
                starts = starts[may_repeat(run_hashes(words.hashes, cuts, cuts + run).view(np.int64))]
                doc = np.searchsorted(words.bounds, starts, side="right") - 1
                texts = run_hashes(words.hashes, words.bounds[:-1], words.bounds[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(words.first + doc)),
                        pa.array(texts[doc]),
                        pa.array(run_hashes(words.hashes, starts, starts + min_words).view(np.int64)),
                        pa.array(starts - words.bounds[doc]),
                    ],
                    ["doc_id", "text_key", "digest", "start"],
                )

    windows = known.mapInArrow(to_windows, id_schema(docs, "text_key long, digest long, start long"))
    repeated = (
        windows.withColumns(
            {
                "first_doc_id": F.expr("min(doc_id) OVER (PARTITION BY digest)"),
                "last_doc_id": F.expr("max(doc_id) OVER (PARTITION BY digest)"),
            }
        )
        .filter("first_doc_id <> last_doc_id")
        .select("doc_id", "text_key", "first_doc_id", "start")
    )
    # Windows in a row share the difference between their start and their rank;
    # rows that repeat a text share the rank.
    stretch = F.expr("start - dense_rank() OVER (PARTITION BY doc_id, text_key, first_doc_id ORDER BY start)")
    return (
        repeated.withColumn("stretch", stretch)
        .groupBy("doc_id", "text_key", "first_doc_id", "stretch")
        .agg(F.min("start").alias("first_word"), (F.max("start") - F.min("start") + min_words).alias("n_words"))
        .select("doc_id", "first_word", "n_words", "first_doc_id")
    )
