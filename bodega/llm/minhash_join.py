"""Near-duplicate documents by paths of minwise tokens.

The minwise token of a set under a hash function is the member with the smallest
hash; two sets agree in it as often as they are similar. In a tree, every node
chooses hash functions and sends each of its sets to the children named by
the set's tokens under them. Unrelated sets part after a step or two; small nodes
are compared exhaustively and large ones branch again. Several independent trees
make it all but sure that linked sets meet. Links are confirmed on full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import cut_lineage
from bodega.llm.set_join import LIST_SETS, join_clusters, plausible_edges, set_table
from bodega.llm.words import mix

#: Trees, and the children to which a node sends each set in the first STEPS steps.
#: Sets with a similarity of 0.85 part in a tree once in 33 times by then, and in all
#: trees once in 40 million.
TREES, CHILDREN, STEPS = 5, 2, 2
#: The most steps of a path. A large node sends each set on to one child: linked sets
#: usually share most of their nodes, so that one of these keeps them together all
#: but 3 times in a million. Sets that still share a large node at the end stay together.
MOST_STEPS = 4
#: Hash functions: one for each child of the first steps of all trees, and some for later steps.
FIRST_HASHES = TREES * sum(CHILDREN**step for step in range(1, STEPS + 1))
HASHES = FIRST_HASHES + 18
#: Members that are hashed at a time.
HASHED_MEMBERS = 1 << 16

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))[:, None]


def minwise_tokens(members: np.ndarray) -> np.ndarray:
    """32 bits of the set's minwise token under each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for begin in range(0, len(members), HASHED_MEMBERS):
        hashed = (members[begin : begin + HASHED_MEMBERS] ^ _SEEDS) * (_SEEDS | np.uint64(1))
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least >> np.uint64(20)).astype(np.uint32).view(np.int32)


def _step(node: Column, choice: Column) -> Column:
    """The child of ``node`` to which a set's token under hash function ``choice`` leads."""
    return F.xxhash64(node, choice, F.element_at("tokens", choice + 1))


def first_paths(sets: DataFrame) -> DataFrame:
    """(node, set_key): the nodes that each set reaches in all trees after STEPS steps."""
    paths = [(F.lit(tree), tree) for tree in range(TREES)]
    chosen = 0
    for _ in range(STEPS):
        children = []
        for node, _ in paths:
            for _ in range(CHILDREN):
                children.append((_step(node, F.lit(chosen)), chosen))
                chosen += 1
        paths = children
    return sets.filter("tokens IS NOT NULL").select(F.explode(F.array(*(node for node, _ in paths))).alias("node"), "set_key")


def candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """(node, other) between sets that meet in a small node and may link by their
    sketches, or that share a large node after the last step."""
    edges = None
    frontier = first_paths(sets)
    for step in range(STEPS, MOST_STEPS + 1):
        # Copies of a text count once. The second grouping key shuffles both sides of
        # the join anew, so that adaptive execution can split a large node.
        nodes = frontier.distinct()
        shared = nodes.groupBy("node", F.hash("node").alias("h")).agg(F.count("*").alias("n"), F.min("set_key").alias("first"))
        members = cut_lineage(nodes.join(shared.filter("n > 1").drop("h"), "node"))
        small = members.filter(F.col("n") <= LIST_SETS).select(F.col("node").alias("list"), "set_key")
        found = plausible_edges(small, sets, percent)
        large = members.filter(F.col("n") > LIST_SETS)
        edges = found if edges is None else edges.union(found)
        if large.isEmpty():
            return edges
        if step == MOST_STEPS:
            return edges.union(large.filter("set_key <> first").select(F.col("set_key").alias("node"), F.col("first").alias("other")))
        tokens = sets.filter("tokens IS NOT NULL").groupBy("set_key").agg(F.first("tokens").alias("tokens"))
        # A node chooses its later hash functions by its own name.
        choice = F.pmod(F.hash("node"), F.lit(HASHES - FIRST_HASHES)) + FIRST_HASHES
        frontier = large.select("node", "set_key").join(tokens, "set_key").select(_step(F.col("node"), choice).alias("node"), "set_key")
    return edges


def link_components(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(component, number of links found) of each set; distinct sorted hash arrays.

    One set after the other is compared with all. Sets that are in one component
    by then need no comparison with each other, so once all that are left are in one,
    nothing is missing. Links within a side are found as well.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    component, links, left = np.arange(n), np.zeros(n, np.int64), np.ones(n, bool)
    held = np.zeros(tokens.max() + 1, bool)
    while True:
        open_sets = np.flatnonzero(left)
        names, counts = np.unique(component[open_sets], return_counts=True)
        if len(names) < 2:
            return component, links
        # The largest component comes last.
        i = open_sets[component[open_sets] != names[counts.argmax()]][0]
        own = tokens[starts[i] : starts[i] + sizes[i]]
        held[own] = True
        overlap = np.add.reduceat(held[tokens], starts, dtype=np.int64)
        held[own] = False
        linked = 100 * overlap >= percent * (sizes + sizes[i] - overlap)
        linked[i] = left[i] = False
        links[i] = linked.sum()
        joined = np.unique(np.append(component[linked], component[i]))
        component[np.isin(component, joined)] = joined[0]


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A document's set holds its distinct n-grams; with fewer than n words, the whole
    sequence. Documents link when their sets' intersection is at least ``percent`` /
    100 of the union; ``percent`` must be above 50. component_id is the smallest
    doc_id that links reach, the document's own included, and kept says whether that
    is the document's own. A document without words, or with a null text, has an
    empty set, links with nothing and is kept. Repeated rows stay repeated; a null id
    never names a component, and is kept only where no other id can. Other columns
    are ignored; an empty table gives no rows.
    """
    sets = set_table(docs, n, percent, minwise_tokens)
    joined = join_clusters(docs, sets, candidate_edges(sets, percent), n, percent, link_components)
    return joined.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
