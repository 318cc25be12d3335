"""The near-duplicate join against a comparison of all pairs, and its parts alone."""

import random
from collections import Counter

import numpy as np
import pytest

from bodega.llm import jaccard_join, minhash_join, set_join
from tests.llm.corpus import frame, sentence, texts
from tests.llm.test_corpus_operators import plain_groups, rows_of


def families():
    """Made-up texts: one family of 90 near copies, and documents that share a long passage."""
    rng = random.Random(11)
    base, passage = sentence(rng, 60).split(), sentence(rng, 60)
    rows = []
    for i in range(90):
        changed = list(base)
        for _ in range(i % 3):
            changed[rng.randrange(60)] = f"v{i}"
        rows.append((i, " ".join(changed)))
    return rows + [(200 + i, f"{passage} {sentence(rng, 50)}") for i in range(80)]


@pytest.mark.parametrize(("n", "percent", "block", "longest"), [(5, 85, 1_000_000, 64), (5, 80, 400, 3)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, n, percent, block, longest):
    """Also with small blocks, and with nodes that must branch."""
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(minhash_join, "LIST_SETS", longest)
    rows = texts() + [(2000 + i, t) for i, t in families()]
    got = minhash_join.near_duplicates(frame(spark, rows), n, percent)
    expected = Counter((i, size, c, c == i) for i, size, c, _ in plain_groups(rows, n, percent))
    assert rows_of(got, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_no_documents(spark):
    assert minhash_join.near_duplicates(frame(spark, [])).count() == 0


def pairs_at_the_bound(percent, count):
    """Pairs of random sets that only just link."""
    rng = np.random.default_rng(4)
    for _ in range(count):
        size = int(rng.integers(10, 400))
        members = np.unique(rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64))
        spare = size * (100 - percent) // percent
        left = int(rng.integers(0, spare + 1))
        yield members[: size + left], np.append(members[:size], members[size + left : size + spare])


@pytest.mark.parametrize("percent", [80, 85])
def test_sketches_never_part_linked_sets(percent):
    import pyarrow as pa

    for pair in pairs_at_the_bound(percent, 1000):
        sketch = pa.array([set_join.parity_sketch(s, percent) for s in pair])
        sizes = np.array([len(s) for s in pair])
        assert set_join.plausible_links(np.zeros(2), sizes, sketch, percent).tolist() == [0, 0]


def test_linked_sets_take_a_common_path():
    """Each tree parts sets at a similarity of 0.85 about once in 33 times."""
    met = []
    for a, b in pairs_at_the_bound(85, 1000):
        same = minhash_join.minwise_tokens(a) == minhash_join.minwise_tokens(b)
        first, second = same[:10].reshape(5, 2), same[10:30].reshape(5, 2, 2)
        met.append((first[:, :, None] & second).any(axis=(1, 2)))
    assert np.mean(met) > 0.96
    assert np.all(np.any(met, axis=1))


def test_many_tiny_texts_form_no_cluster(spark):
    """Sets too small to link with a different one are no candidates."""
    docs = spark.range(100_000).selectExpr("id AS doc_id", "concat('w', id % 50000) AS text")
    for join in (jaccard_join.join_documents, minhash_join.near_duplicates):
        joined = join(docs)
        assert joined.filter("component_id <> doc_id % 50000 OR n_shingles <> 1").isEmpty()
    assert set_join.set_table(docs, 5, 80).filter("sketch IS NOT NULL").isEmpty()


def test_a_common_passage_alone_makes_no_candidates(spark, monkeypatch):
    passage = " ".join(f"common{k}" for k in range(84))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{k}" for k in range(36))) for i in range(300)]
    rows += [(1000 + i, f"{rows[i][1]} more") for i in range(0, 300, 50)]
    proposed = []

    def join_clusters(docs, sets, edges, *rest):
        proposed.extend(edges.filter("node <> other").distinct().collect())
        return set_join.join_clusters(docs, sets, edges, *rest)

    monkeypatch.setattr(jaccard_join, "join_clusters", join_clusters)
    found = jaccard_join.join_documents(frame(spark, rows), n=5, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert len({frozenset(edge) for edge in proposed}) == 6
