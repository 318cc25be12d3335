"""What self-joins of documents by the similarity of their n-gram sets share.

A join proposes pairs of sets in its own way. Here, proposals that cannot link are
struck out by small sketches, the clusters that remain are compared on their
full texts by the join's own function, and documents are named by the
component that their links span.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import cut_lineage, id_schema, may_contain, store
from bodega.llm.components import components
from bodega.llm.words import WHITESPACE_WORDS, mix, shingle_hashes, word_slices

#: N-grams of all sets in one block of a candidate cluster.
BLOCK_SHINGLES = 400_000
#: Sets of a list that are compared with each other by their sketches. Longer lists stay together.
LIST_SETS = 64
#: Bytes of sketches that are compared at a time.
COMPARED_BYTES = 1 << 20

#: Finds links among sets of sorted hashes: (sets, percent, side) -> (component, number of links) of each.
#: With ``side`` (0 or 1 for each set), only links between the sides are needed.
Link = Callable[[list[np.ndarray], int, np.ndarray | None], tuple[np.ndarray, np.ndarray]]


def set_key(members: np.ndarray) -> int:
    """64-bit identity of a set of hashes."""
    total = np.uint64(len(members)) + (mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def document_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct n-grams of each text."""
    for words in word_slices(column, WHITESPACE_WORDS):
        for begin, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield np.unique(shingle_hashes(words.hashes[begin:end], n))


def links_only_equal(size: int, percent: int) -> bool:
    """Whether a set of ``size`` members is too small to link with a different one."""
    return (2 * size + 1) * (100 - percent) < 100 + percent


def parity_sketch(members: np.ndarray, percent: int) -> bytes:
    """One bit for each bucket of hashes: whether an odd number of members fell there.

    Two sets differ in at least as many members as their sketches do in bits. There
    are at least four bits for every member in which linked sets may differ, and
    the number of bits is a power of two, so that a sketch can be folded in half.
    """
    bits = 64
    while bits * (100 + percent) < 8 * len(members) * (100 - percent):
        bits *= 2
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def plausible_links(node: np.ndarray, size: np.ndarray, sketch: pa.Array, percent: int) -> np.ndarray:
    """For each row, the first row that it may be linked with, directly or through
    others, among the neighbouring rows of the same ``node``."""
    data, offsets = np.frombuffer(sketch.buffers()[2], np.uint8), np.frombuffer(sketch.buffers()[1], np.int32)
    offsets = offsets[sketch.offset : sketch.offset + len(sketch) + 1].astype(np.int64)
    lengths = np.diff(offsets)
    found = []
    for step in range(1, len(node)):
        i = np.flatnonzero(node[step:] == node[:-step])
        if not len(i):
            break
        found.append((i, i + step))
    first = np.arange(len(node))
    if not found:
        return first
    i, j = (np.concatenate(side) for side in zip(*found, strict=True))
    fits = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
    i, j = i[fits], j[fits]

    def folded(rows: np.ndarray, length: int) -> np.ndarray:
        begins = offsets[rows][:, None] + np.arange(length)
        own = data[begins]
        longer = lengths[rows] > length
        own[longer] ^= data[begins[longer] + length]
        return own

    linked = np.zeros(len(i), bool)
    shorter = np.minimum(lengths[i], lengths[j])
    for length in np.unique(shorter):
        of_length = np.flatnonzero(shorter == length)
        for begin in range(0, len(of_length), step := 1 + COMPARED_BYTES // int(length)):
            part = of_length[begin : begin + step]
            differ = np.bitwise_count(folded(i[part], length) ^ folded(j[part], length)).sum(axis=1, dtype=np.int64)
            linked[part] = differ * (100 + percent) <= (size[i[part]] + size[j[part]]) * (100 - percent)
    i, j = i[linked], j[linked]
    while True:
        least = np.minimum(first[i], first[j])
        before = first.copy()
        np.minimum.at(first, i, least)
        np.minimum.at(first, j, least)
        if (before == first).all():
            return first


def plausible_edges(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, other) between sets of the same list that their sketches allow to link.

    ``lists`` (list, set_key) holds at most LIST_SETS rows for each list, ``sets``
    the sizes and sketches. Each group of plausible sets is a tree of edges.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                rest = rows if rest is None else pa.concat_tables([rest, rows])
            if rest is None or len(rest) == 0:
                continue
            node = rest["list"].to_numpy()
            # The last list may go on in the next batch.
            done = len(node) if batch is None else int(np.searchsorted(node, node[-1]))
            ready, rest = rest.slice(0, done).combine_chunks(), rest.slice(done)
            if done:
                key = ready["set_key"].to_numpy()
                sketch = ready["sketch"].combine_chunks()
                first = plausible_links(node[:done], ready["size"].to_numpy(), sketch, percent)
                other = key[first]
                yield pa.RecordBatch.from_arrays([pa.array(key[key != other]), pa.array(other[key != other])], ["node", "other"])

    marks = sets.filter("sketch IS NOT NULL").groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    ordered = lists.join(marks, "set_key").repartition("list").sortWithinPartitions("list")
    return ordered.select("list", "set_key", "size", "sketch").mapInArrow(compare, "node long, other long")


def set_table(docs: DataFrame, n: int, percent: int, tokens: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """(doc_id, text_key, set_key, n_shingles, sketch, tokens) of each row of ``docs`` (doc_id, text).

    text_key is the text's xxhash64. An empty set has no key. Sets that link only
    with equal ones have no sketch and no tokens.
    """

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, sketches, chosen = [], [], [], []
            for members in document_sets(batch.column(2), n):
                alone = links_only_equal(len(members), percent)
                keys.append(set_key(members) if len(members) else None)
                sizes.append(len(members))
                sketches.append(None if alone else parity_sketch(members, percent))
                chosen.append(None if alone or tokens is None else tokens(members))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(keys, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(sketches, pa.binary()),
                    pa.array(chosen, pa.list_(pa.int32())),
                ],
                ["doc_id", "text_key", "set_key", "n_shingles", "sketch", "tokens"],
            )

    schema = id_schema(docs, "text_key long, set_key long, n_shingles long, sketch binary, tokens array<int>")
    return store(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(to_sets, schema))


def join_clusters(docs: DataFrame, sets: DataFrame, edges: DataFrame, n: int, percent: int, link: Link) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, component_text, n_links) for each row of ``sets``.

    ``edges`` (node, other) must connect all sets that link; ``link`` finds the
    true links of each cluster that they span. A cluster larger than a block is
    compared block against block, so no task holds an unbounded group, and only
    one link to a representative leaves a block.
    """
    # One text for each candidate set. The pair (i, j) with i <= j holds both blocks.
    clusters = components(edges)
    one_text = sets.groupBy("set_key").agg(F.min("text_key").alias("text_key"), F.max("n_shingles").alias("size"))
    chosen = cut_lineage(
        one_text.join(clusters.withColumnRenamed("node", "set_key"), "set_key").select("text_key", "component", "size")
    )
    blocks = chosen.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    pairs = (
        chosen.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("text_key", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block")
    )
    dealt = (
        docs.select(F.xxhash64("text").alias("text_key"), "text")
        .filter(may_contain(chosen, "text_key")("text_key"))
        # Copies go here, before texts are shuffled; the join keeps the partitioning.
        .groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .join(pairs, "text_key")
        # Dealt by block pair, so that the pairs of one cluster go to many tasks.
        .repartition("component", "i", "j")
    )

    def link_block(group: pa.Table) -> pa.Table:
        side, i, j = None, group.column("i")[0].as_py(), group.column("j")[0].as_py()
        if i != j:
            side = np.array([b == j for b in group.column("block").to_pylist()]).astype(np.int64)
        members = [s for text in group.column("text").chunks for s in document_sets(text, n)]
        keys = np.array([set_key(s) for s in members])
        component, links = link(members, percent, side)
        return pa.table({"node": keys, "other": keys[component], "n_links": links})

    linked = cut_lineage(dealt.groupBy("component", "i", "j").applyInArrow(link_block, "node long, other long, n_links long"))
    found = linked.groupBy(F.col("node").alias("set_key")).agg(F.sum("n_links").alias("n_links"))
    joined = components(linked.select("node", "other")).withColumnRenamed("node", "set_key")

    # A component is named by the smallest document id of all its sets.
    name = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    smallest = sets.groupBy("set_key").agg(F.min(name).alias("smallest"))
    whole = smallest.join(joined, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    names = whole.groupBy("component").agg(F.min("smallest").alias("name"))
    named = cut_lineage(
        whole.join(names, "component").join(found, "set_key", "left").select(
            "set_key", F.col("name.doc_id").alias("component_id"), F.col("name.text_key").alias("component_text"), "n_links"
        )
    )
    return (
        sets.select("doc_id", "text_key", "n_shingles", "set_key")
        .join(named.filter("set_key IS NOT NULL").repartition("set_key", "component_id"), "set_key", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("component_text", "text_key").alias("component_text"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )
