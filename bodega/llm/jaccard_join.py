"""Exact Jaccard self-join of documents over word n-grams.

1. Every document becomes the set of its n-gram hashes. Two linked sets differ
   in few members, so when the hash range is cut into one part more than that,
   some part is equal in both. Documents that share such a part are candidates,
   unless small sketches of their sets prove that they cannot link. Where very many
   documents share a part, usually that of a common passage, they are candidates
   only if they also share one of their less common n-grams.
2. Each cluster of candidates is joined through an inverted index whose lists
   are ordered by set size: blocks of sizes that cannot link are skipped, and
   the overlaps of a set are derived from those of the similar set before it by
   following only the lists of the members in which the two differ.

A cluster larger than a block is joined block against block, so no task holds
an unbounded group. Only one link to a representative leaves a block, never
all pairs.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import cut_lineage, key_filter, may_contain, store
from bodega.llm.set_join import LIST_SETS, document_sets, join_clusters, links_only_equal, plausible_edges, set_key, set_table
from bodega.llm.words import mix, ranges

#: Entries of the inverted index that are read at a time.
INDEX_ROWS = 400_000
#: Sets whose parts a task remembers having sent, so that copies are sent once.
SENT_SETS = 200_000


@functools.lru_cache(maxsize=8)
def _size_classes(percent: int) -> np.ndarray:
    """Largest set size of each class; linked sets are in the same class or in neighbours."""
    sizes = [next(size for size in itertools.count(1) if not links_only_equal(size, percent))]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 102 // percent + 1)
    return np.array(sizes)


@functools.lru_cache(maxsize=512)
def _cuts(size_class: int, percent: int) -> tuple[int, np.ndarray]:
    """(most members in which linked sets differ, starts of the parts of the hash
    range) for pairs whose smaller set is in ``size_class``."""
    largest = int(_size_classes(percent)[size_class])
    differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    parts = (differ + 1) * 112 // 100 + 3
    return differ, np.array([(k << 64) // parts for k in range(parts)], dtype=np.uint64)


def part_hashes(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes such that linked, unequal sets have at least one in common.

    ``members`` are the sorted hashes of a set. Only parts with at least two
    members are sent, because texts that merely share a passage easily agree in
    a part with one. That loses nothing: if more of a set's parts qualify than
    can differ, one of those is equal in the other set. Where too few qualify,
    smaller parts are sent too.
    """
    classes = _size_classes(percent)
    own = int(np.searchsorted(classes, len(members)))
    result = []
    for size_class in (own - 1, own):
        if size_class < 0 or (size_class < own and len(members) > int(classes[size_class]) * 100 // percent):
            continue
        differ, starts = _cuts(size_class, percent)
        if differ == 0:
            continue  # only equal sets link
        ends = np.append(np.searchsorted(members, starts), len(members))
        total = np.append(np.uint64(0), np.cumsum(mix(members + np.uint64(size_class + 1))))
        place = np.arange(len(starts), dtype=np.uint64) + (np.uint64(size_class) << np.uint64(40))
        parts, sizes = mix(total[ends[1:]] - total[ends[:-1]] + mix(place)), np.diff(ends)
        least = next(k for k in (2, 1, 0) if (sizes >= k).sum() > differ)
        result.append(parts[sizes >= least])
    return np.concatenate(result) if result else np.zeros(0, np.uint64)


def rarest_members(members: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The members of a set of which linked sets have at least one in common.

    All sets must order their members alike: here the ``common`` ones come last.
    Linked sets share at least ``percent`` / 100 of each, so the first member that
    both hold stands before that many last ones in both orders.
    """
    order = np.lexsort((members, common))
    return members[order[: len(members) - -(-len(members) * percent // 100) + 1]]


def link_sets(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(component, number of links) of each set; distinct sorted hash arrays.

    With ``side`` (0 or 1 for each set), only links between the sides count.
    """
    n = len(sets)
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in by_size])
    sides = None if side is None else side[by_size]
    begins = np.append(0, np.cumsum(sizes))
    hashes = np.concatenate([sets[i] for i in by_size])
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rank = np.zeros(len(hashes), np.int32)
    np.cumsum(hashes[1:] != hashes[:-1], out=rank[1:])
    del hashes
    tokens = np.empty_like(rank)
    tokens[order] = rank
    # The inverted index: for every member, the sets that hold it by size. A set
    # comes before the larger ones in ``order``, so this is sorted.
    index = np.repeat(np.arange(n, dtype=np.int32), sizes)[order].astype(np.int64)
    del order
    index += rank.astype(np.int64) * n
    del rank
    own = [tokens[begins[i] : begins[i + 1]] for i in range(n)]

    component, links = np.arange(n), np.zeros(n, np.int64)
    low = high = 0
    before = np.zeros(0, tokens.dtype)
    overlap = np.zeros(n, np.int64)

    def count(which: np.ndarray) -> np.ndarray:
        """How many of the members each set from low to high holds; other blocks are skipped."""
        total = np.zeros(n, np.int64)
        first = which.astype(np.int64) * n
        step = 1 + INDEX_ROWS // (high - low)  # high - low sets at most hold a member
        for begin in range(0, len(first), step):
            part = first[begin : begin + step]
            rows = ranges(np.searchsorted(index, part + low), np.searchsorted(index, part + high))
            total += np.bincount(index[rows] % n, minlength=n)
        return total

    # Sets that share their first hashes are likely similar: visit them in a row.
    for i in sorted(range(n), key=lambda i: own[i][:8].tolist()):
        least = np.searchsorted(sizes, -(-sizes[i] * percent // 100))
        most = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        gone = np.setdiff1d(before, own[i], assume_unique=True)
        if low <= least and most <= high and 2 * len(gone) < len(before):
            overlap += count(np.setdiff1d(own[i], before, assume_unique=True)) - count(gone)
        else:
            # A little more room, so that the next similar set can start from here.
            low = np.searchsorted(sizes, sizes[i] * percent // 110)
            high = np.searchsorted(sizes, sizes[i] * 110 // percent, side="right")
            overlap = count(own[i])
        before = own[i]
        linked = 100 * overlap[low:high] >= percent * (sizes[i] + sizes[low:high] - overlap[low:high])
        if sides is not None:
            linked &= sides[low:high] != sides[i]
        found = np.flatnonzero(linked) + low
        found = found[found != i]
        links[i] = len(found)
        joined = np.unique(component[found])
        if len(joined) and (len(joined) > 1 or joined[0] != component[i]):
            joined = np.append(joined, component[i])
            component[np.isin(component, joined)] = joined.min()
    result = np.empty(n, np.int64), np.empty(n, np.int64)
    result[0][by_size], result[1][by_size] = by_size[component], links
    return result


def _shared_lists(parts: DataFrame) -> DataFrame:
    """(list, set_key, first, n) of the lists that hold different sets; ``first`` is the smallest key."""
    return cut_lineage(
        parts.withColumns(
            {
                "first": F.expr("min(set_key) OVER (PARTITION BY list)"),
                "last": F.expr("max(set_key) OVER (PARTITION BY list)"),
                "n": F.expr("count(*) OVER (PARTITION BY list)"),
            }
        )
        .filter("first <> last")
        .select("list", "set_key", "first", "n")
    )


def _edges_of_crowded(docs: DataFrame, sets: DataFrame, crowded: DataFrame, n: int, percent: int) -> DataFrame:
    """(node, other) that connect all ``crowded`` sets (set_key) that link with each other."""
    chosen = cut_lineage(sets.join(crowded, "set_key").groupBy("set_key").agg(F.min("text_key").alias("text_key")).select("text_key"))
    texts = store(
        docs.select(F.xxhash64("text").alias("text_key"), "text")
        .filter(may_contain(chosen, "text_key")("text_key"))
        .groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .join(chosen, "text_key")
        .select("text")
    )

    def to_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in document_sets(batch.column(0), n):
                yield pa.RecordBatch.from_arrays([members.view(np.int64)], ["member"])

    counts = texts.mapInArrow(to_members, "member long").groupBy("member").agg(F.count("*").alias("n"))
    is_common = key_filter(counts.filter(F.col("n") > LIST_SETS), "member")

    def to_rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in document_sets(batch.column(0), n):
                rarest = rarest_members(members, is_common(members.view(np.int64)), percent).view(np.int64)
                yield pa.RecordBatch.from_arrays([np.full(len(rarest), set_key(members)), rarest], ["set_key", "list"])

    shared = _shared_lists(texts.mapInArrow(to_rarest, "set_key long, list long"))
    # What is still crowded consists of common n-grams for the most part.
    long = shared.filter((F.col("n") > LIST_SETS) & (F.col("set_key") != F.col("first"))).select(
        F.col("set_key").alias("node"), F.col("first").alias("other")
    )
    return long.union(plausible_edges(shared.filter(F.col("n") <= LIST_SETS).select("list", "set_key"), sets, percent))


def join_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for each row of ``docs`` (doc_id, text)."""
    return join_texts(docs, n, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def join_texts(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, component_text, n_links) for each row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A document's set holds its distinct n-grams; with fewer than n words, the
    whole sequence. Two documents link when their sets' intersection is at
    least ``percent`` / 100 of the union. component_id is the smallest doc_id
    that links reach, the document's own included; n_links counts the other
    sets (distinct texts, not their copies) that the document's set links with.
    A document without words, or with a null text, has an empty set, links with
    nothing and keeps its own id. Repeated rows stay repeated; null ids take
    part, but never name a component. Other columns are ignored. text_key is the
    text's xxhash64, and component_text that of the text that component_id stands
    for, because different texts can have the same id.
    """

    def to_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            keys, parts = [], []
            for members in document_sets(batch.column(0), n):
                key = set_key(members)
                if key not in sent and not links_only_equal(len(members), percent):
                    sent.add(key)
                    parts.append(part_hashes(members, percent).view(np.int64))
                    keys.append(np.full(len(parts[-1]), key))
                if len(keys) >= 200:
                    yield pa.RecordBatch.from_arrays([np.concatenate(keys), np.concatenate(parts)], ["set_key", "list"])
                    keys, parts = [], []
            if keys:
                yield pa.RecordBatch.from_arrays([np.concatenate(keys), np.concatenate(parts)], ["set_key", "list"])
            if len(sent) > SENT_SETS:
                sent.clear()

    sets = set_table(docs, n, percent)
    # Candidates: sets that share a part.
    shared = _shared_lists(docs.select("text").mapInArrow(to_parts, "set_key long, list long"))
    short = plausible_edges(shared.filter(F.col("n") <= LIST_SETS).select("list", "set_key"), sets, percent)
    crowded = cut_lineage(shared.filter(F.col("n") > LIST_SETS).select("set_key").distinct())
    edges = short if crowded.isEmpty() else short.union(_edges_of_crowded(docs, sets, crowded, n, percent))
    return join_clusters(docs, sets, edges, n, percent, link_sets)
