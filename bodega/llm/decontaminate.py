"""Search of benchmark passages through a positional index of the corpus.

For each term that helps to tell benchmark passages apart, the corpus keeps a
posting: a text and the places where the term stands in it. A passage is looked
up by the rarest terms of each of its windows. Shifted back by a term's own
place in the passage, the postings of all of them give the same start wherever the
passage occurs, so their lists are intersected by grouping on that start. Only the
texts in which at least two terms agree are read again, to compare word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import cut_lineage, id_schema, key_filter, may_contain, store
from bodega.llm.words import ALPHANUMERIC_WORDS, word_slices

_FOUND = "n_words long, n_hit long, items_sha256 string, items array<string>, near_items array<string>"


def read_items(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, words): the distinct items that have an id and words, with word hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), ALPHANUMERIC_WORDS):
                lists = pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), pa.array(words.hashes.view(np.int64)))
                ids = batch.column(0).slice(words.first, words.n_docs)
                yield pa.RecordBatch.from_arrays([ids, lists], ["item_id", "words"])

    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    items = known.mapInArrow(split, "item_id string, words array<long>").filter("size(words) > 0").distinct()
    return cut_lineage(items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words"))


def term_counts(docs: DataFrame, known: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(term, n): how often the ``known`` terms occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(0), ALPHANUMERIC_WORDS):
                terms = words.hashes.view(np.int64)
                terms, n = np.unique(terms[known(terms)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def choose_terms(items: DataFrame, counts: DataFrame, size: int, near: int) -> DataFrame:
    """(term, item, place): the rarest terms of each window of ``size`` words, two more
    than may be changed. A shorter item is one window."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                terms, n = (words.values.field(name).to_numpy(zero_copy_only=False) for name in ("term", "n"))
                windows = np.lib.stride_tricks.sliding_window_view(n, min(size, len(n)))
                rarest = windows.argsort(axis=1, kind="stable")[:, : near + 2]
                places = np.unique(rarest + np.arange(len(windows))[:, None])
                rows += [(terms[place], item, place) for place in places]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["term", "item", "place"])

    words = items.select("item", F.posexplode("words").alias("place", "term")).join(counts, "term", "left")
    word = F.struct("place", "term", F.coalesce("n", F.lit(0)).alias("n"))
    return words.groupBy("item").agg(F.array_sort(F.collect_list(word)).alias("words")).mapInArrow(
        choose, "term long, item long, place long"
    )


def postings(docs: DataFrame, known: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(term, text_key, places): where each of the ``known`` terms stands in each distinct text."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in word_slices(batch.column(1), ALPHANUMERIC_WORDS):
                terms = words.hashes.view(np.int64)
                at = np.flatnonzero(known(terms))
                doc = np.searchsorted(words.bounds, at, side="right") - 1
                order = np.lexsort((at, terms[at], doc))
                at, doc = at[order], doc[order]
                opens = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (terms[at[1:]] != terms[at[:-1]]))[: len(at)])
                places = pa.array((at - words.bounds[doc]).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(np.append(opens, len(at)), pa.int32()), places)
                columns = [pa.array(terms[at[opens]]), pa.array(keys[words.first + doc[opens]]), lists]
                yield pa.RecordBatch.from_arrays(columns, ["term", "text_key", "places"])

    found = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(index, "term long, text_key long, places array<int>")
    return store(found.groupBy("term", "text_key").agg(F.first("places").alias("places")))


def compare(own: np.ndarray, item: np.ndarray, start: int, size: int, near: int, hit: np.ndarray) -> tuple[bool, bool]:
    """Whether a text with the words ``own`` holds a window of ``item``, which begins at
    ``start`` in it, exactly, and whether with up to ``near`` words changed. Marks exact ones in ``hit``."""
    size = min(size, len(item))
    begin, end = max(0, start), min(len(own), start + len(item))
    if end - begin < size:
        return False, False
    same = np.append(0, np.cumsum(own[begin:end] == item[begin - start : end - start]))
    agree = same[size:] - same[:-size]
    exact = np.flatnonzero(agree == size)
    for place in exact:
        hit[begin + place : begin + place + size] = True
    return len(exact) > 0, bool(((agree >= size - near) & (agree < size)).any())


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, near: int = 2) -> DataFrame:
    """Benchmark passages in each row of ``docs`` (doc_id, text).

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, A-Z lower-cased. Windows are ``size`` consecutive words of an
    item of ``benchmark`` (item_id, text); a shorter item is one window. Columns:
    doc_id, n_words, n_hit (words inside an exact occurrence of a window),
    n_items, items_sha256 (of the item ids with an occurrence, sorted as
    strings, comma-joined), contaminated (n_hit > 0 and at least a twentieth of
    the words), items (those ids) and near_items (ids of items with a window
    that occurs with one to ``near`` words changed).

    Null texts have no words, and items without an id or words are not searched.
    Repeated rows stay repeated; other columns are ignored.
    """
    items = read_items(benchmark)
    counts = cut_lineage(term_counts(docs, key_filter(items.select(F.explode("words").alias("term")), "term")))
    chosen = cut_lineage(choose_terms(items, counts, size, near))
    # Where a passage occurs, with its permitted changes, at least two of its terms agree on its start.
    starts = (
        chosen.join(postings(docs, key_filter(chosen, "term")), "term")
        .select("text_key", "item", F.explode(F.transform("places", lambda p: p - F.col("place"))).alias("start"))
        .groupBy("text_key", "item", "start")
        .agg(F.count("*").alias("n"))
        .join(items, "item")
        .filter(F.col("n") >= F.least(F.size("words"), F.lit(2)))
    )
    places = cut_lineage(
        starts.groupBy("text_key").agg(F.collect_list(F.struct("item_id", "words", "start")).alias("places"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in word_slices(batch.column(1), ALPHANUMERIC_WORDS):
                for i in range(words.n_docs):
                    own = words.hashes[words.bounds[i] : words.bounds[i + 1]].view(np.int64)
                    hit, exact_items, near_items = np.zeros(len(own), bool), set(), set()
                    for place in batch.column(2)[words.first + i].as_py() or ():
                        passage = np.array(place["words"])
                        # Short items must match exactly.
                        changes = near if len(passage) >= size else 0
                        exact, close = compare(own, passage, place["start"], size, changes, hit)
                        exact_items.update([place["item_id"]] * exact)
                        near_items.update([place["item_id"]] * close)
                    digest = hashlib.sha256(",".join(sorted(exact_items)).encode()).hexdigest()
                    rows.append((len(own), int(hit.sum()), digest, sorted(exact_items), sorted(near_items)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string())]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(c.split()[0] for c in _FOUND.split(", "))])

    # Only texts with such places are shuffled; the others just have their words counted.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    marked = keyed.withColumn("maybe", may_contain(places, "text_key")("text_key"))
    nothing = F.lit(None).cast(places.schema["places"].dataType).alias("places")
    looked_at = marked.filter("maybe").join(places, "text_key", "left").select("doc_id", "text", "places")
    found = marked.filter("NOT maybe").select("doc_id", "text", nothing).union(looked_at).mapInArrow(search, id_schema(docs, _FOUND))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        "items_sha256",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "items",
        "near_items",
    )
