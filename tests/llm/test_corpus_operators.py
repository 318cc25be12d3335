"""Every corpus operator against its plain definition on a small made-up corpus."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bodega.llm import decontaminate, jaccard_join, license_scan, line_dedup, nearest, quality, set_join, substring_dedup, tables, token_counts, trie_bpe, url_filter
from tests.llm.corpus import BLANK_WORDS, PLAIN_WORDS, frame, lower, sentence, sha, texts


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def rows_of(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("rows", [texts(), []], ids=["corpus", "empty"])
def test_token_counts(spark, rows):
    model = tokenizer("piece_bpe_32k.model")
    extra = [(900, "  two  spaces "), (901, "▁x▁▁"), (902, "<s> </s>"), (903, "漢字 😀")] if rows else []
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = [(i, len((t or "").encode()), n := len(encoder.encode(t or "")), n > 4096) for i, t in rows + extra]
    got = token_counts.count_tokens(frame(spark, rows + extra), model)
    assert rows_of(got, "doc_id", "n_bytes", "n_tokens", "over_limit") == Counter(expected)


@pytest.mark.parametrize("rows", [texts(), []], ids=["corpus", "empty"])
def test_bpe_encoding_and_decoding(spark, rows):
    definition = tokenizer("word_bpe_49k.json").decode()
    extra = [(900, "ΑΣ ς <|endoftext|>it's<|startoftext|>"), (901, "x</w> ½ 12 ?!"), (902, "é ﬁ\u0085İ")] if rows else []
    library = Tokenizer.from_str(definition)
    expected = []
    for i, t in rows + extra:
        ids = library.encode(t or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), sha(" ".join(map(str, ids))), sha(text), str(ids)))
    got = trie_bpe.encode_documents(frame(spark, rows + extra), definition, with_ids=True)
    found = Counter((*r[:4], str(r.ids)) for r in got.collect())
    assert found == Counter(expected)


def test_url_verdicts(spark):
    rules = spark.createDataFrame(
        [("allow", "org", "/"), ("block", "a.org", "/x/"), ("block", "a.org", "/y/1"), ("block", "b.a.org", "/")],
        "verdict string, host string, path string",
    )
    urls = {
        "http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"),
        "http://www.a.org/y/12#t": ("www.a.org", "/y/12", "a.org/y/1", "block"),
        "http://b.a.org/z": ("b.a.org", "/z", "b.a.org/", "block"),
        "http://xa.org/x/": ("xa.org", "/x/", "org/", "allow"),
        "ftp://c.com?://a.org/x/": ("c.com", "", None, "allow"),
        "a.org/x/": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "h") for i, u in enumerate(urls)] * 2 + [(None, "http://a.org/x/", "h")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    expected = Counter((i, *urls[u]) if u in urls else (i, "a.org", "/x/", "a.org/x/", "block") for i, u, _ in rows)
    columns = ("page_id", "host", "path", "rule", "verdict")
    assert rows_of(url_filter.judge_urls(pages, rules), *columns) == expected
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def plain_passages(rows, size=50):
    where, found = {}, set()
    split = {(i, t): BLANK_WORDS.findall(lower(t)) for i, t in rows if i is not None}
    for (i, _), words in split.items():
        for k in range(len(words) - size + 1):
            where.setdefault(tuple(words[k : k + size]), set()).add(i)
    for (i, _), words in split.items():
        holders = [where[tuple(words[k : k + size])] for k in range(len(words) - size + 1)]
        first = [min(ids) if len(ids) > 1 else None for ids in holders] + [None]
        begin = 0
        for k in range(1, len(first)):
            if first[k] != first[begin]:
                if first[begin] is not None:
                    found.add((i, begin, k - begin + size - 1, first[begin]))
                begin = k
    return found


def test_repeated_passages(spark):
    rows = texts()
    where = {}
    for i, t in rows:
        words = BLANK_WORDS.findall(lower(t))
        for k in range(len(words) - 49):
            where.setdefault(tuple(words[k : k + 50]), set()).add(i)
    repeated = set().union(*(ids for ids in where.values() if len(ids - {None}) > 1)) - {None}
    result = substring_dedup.repeated_passages(frame(spark))
    got = result.collect()
    assert repeated <= {r.doc_id for r in got}
    # Plain documents that share only a short line are left alone.
    assert not {r.doc_id for r in got} & set(range(3, 60))
    assert all(r.first_doc_id <= r.doc_id for r in got)
    assert rows_of(result, "doc_id", "first_word", "n_words", "first_doc_id") == Counter(plain_passages(rows))
    assert substring_dedup.repeated_passages(frame(spark, [])).count() == 0


def test_one_copy_of_a_passage_is_kept(spark):
    """Also where unrelated documents with smaller ids hold short pieces of it."""
    rng = random.Random(7)
    passages = [sentence(rng, 60 + 5 * k).split() for k in range(8)]
    pieces = [" ".join(p[k : k + 12]) for p in passages for k in range(0, len(p), 12)]
    rows = [(i, f"{sentence(rng, 9)} {piece} {sentence(rng, 9)}") for i, piece in enumerate(pieces)]
    rows += [(1000 + 10 * k + c, f"{sentence(rng, 20)} {' '.join(p)} {sentence(rng, 20)}") for k, p in enumerate(passages) for c in range(3)]
    got = substring_dedup.repeated_passages(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.first_doc_id, r.n_words) for r in got) == Counter(
        (1000 + 10 * k + c, 1000 + 10 * k, len(p)) for k, p in enumerate(passages) for c in range(3)
    )


def test_pieces_from_different_documents_are_no_passage(spark):
    rng = random.Random(8)
    pieces = [sentence(rng, 20) for _ in range(6)]
    rows = [(i, f"{sentence(rng, 40)} {piece} {sentence(rng, 40)}") for i, piece in enumerate(pieces)]
    assert substring_dedup.repeated_passages(frame(spark, [*rows, (900, " ".join(pieces))])).count() == 0


def plain_groups(rows, n, percent):
    sets, links = [], {}
    for _, t in rows:
        words = BLANK_WORDS.findall(lower(t))
        sets.append(frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset())
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[a] if g == group[b] else g for g in group]
                if x != y:
                    links.setdefault(x, set()).add(y)
                    links.setdefault(y, set()).add(x)
    for a, (i, _) in enumerate(rows):
        ids = [j for b, (j, _) in enumerate(rows) if group[b] == group[a] and j is not None]
        yield i, len(sets[a]), min(ids, default=None), len(links.get(sets[a], ()))


@pytest.mark.parametrize(("n", "percent", "block"), [(4, 85, 1_000_000), (5, 80, 400)])
def test_jaccard_join(spark, monkeypatch, n, percent, block):
    """Also with blocks that hold only a few texts of a cluster."""
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", block)
    got = jaccard_join.join_documents(frame(spark), n, percent)
    assert rows_of(got, "doc_id", "n_shingles", "component_id", "n_links") == Counter(plain_groups(texts(), n, percent))


def test_jaccard_join_of_nothing(spark):
    assert jaccard_join.join_documents(frame(spark, [])).count() == 0


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        size, percent = int(rng.integers(1, 300)), int(rng.choice([80, 85]))
        common = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        spare = size * (100 - percent) // percent
        left = int(rng.integers(0, spare + 1))
        a = np.unique(np.append(common, rng.integers(0, 1 << 63, left, dtype=np.uint64) * np.uint64(2)))
        b = np.unique(np.append(common, rng.integers(0, 1 << 63, spare - left, dtype=np.uint64) * np.uint64(2) + np.uint64(1)))
        if len(a) != len(b) or (a != b).any():
            assert np.intersect1d(jaccard_join.part_hashes(a, percent), jaccard_join.part_hashes(b, percent)).size


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.standard_normal(24).tolist() for i in range(400)}
    vectors[7] = vectors[100]  # a tie
    vectors |= {400: None, 401: [0.0] * 24, 402: [float("nan")] * 24, 450: [None] * 24, 403: [], 500: [1.0, 2.0]}
    rows = [*vectors.items(), (3, vectors[3]), (None, vectors[3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    usable = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items() if i < 400}
    expected = []
    for q in range(0, 400, 50):
        near = sorted(
            (-(v @ usable[q]) / np.linalg.norm(v) / np.linalg.norm(usable[q]), i) for i, v in usable.items() if i != q
        )[:5]
        expected += [(q, rank, i, round(-s, 9)) for rank, (s, i) in enumerate(near, 1)]
    got = nearest.nearest_vectors(table).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in got) == sorted(expected)
    assert nearest.nearest_vectors(table.limit(0)).count() == 0


def test_contamination(spark):
    rows = texts()
    plain = {i: t for i, t in rows}
    items = [(1, plain[5]), (20, " ".join(plain[6].split()[:20])), (3, "A b"), (4, None), (5, "?"), (None, plain[7]), (6, plain[5])]
    windows = {}
    for i, t in items:
        words = PLAIN_WORDS.findall(lower(t))
        for k in range(max(1, len(words) - 12) if words and i else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(i))
    expected = []
    for i, t in rows:
        words, hit, found = PLAIN_WORDS.findall(lower(t)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[k : k + size])):
                    found |= ids
                    hit.update(range(k, k + size))
        dirty = len(hit) > 0 and 20 * len(hit) >= len(words)
        expected.append((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), dirty))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_contamination(frame(spark), benchmark)
    assert rows_of(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == Counter(expected)
    assert decontaminate.find_contamination(frame(spark), benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.find_contamination(frame(spark, []), benchmark).count() == 0


def test_near_contamination(spark):
    words = [f"w{i}" for i in range(13)]
    changed = [*words[:5], "other", *words[6:]]
    docs = frame(spark, [(1, " ".join(changed)), (2, " ".join(words[:9]))])
    got = decontaminate.find_contamination(docs, spark.createDataFrame([(8, " ".join(words))], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.near_items) for r in got.collect()} == {1: (0, ["8"]), 2: (0, [])}


def test_any_two_words_of_a_near_copy_may_change(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [(100 * a + b, " ".join("other" if k in (a, b) else w for k, w in enumerate(words))) for a in range(13) for b in range(a + 1)]
    rows.append((9999, " ".join(["other"] * 3 + words[3:])))
    got = decontaminate.find_contamination(frame(spark, rows), spark.createDataFrame([(8, " ".join(words))], "item_id long, text string"))
    assert {r.doc_id for r in got.collect() if r.near_items == ["8"]} == {i for i, _ in rows} - {9999}


def test_quality_on_held_out_documents(spark):
    """Made-up junk: words with symbols at their end, among plain texts."""
    plain = [t for _, t in texts()[:60]]
    junk = [" ".join(w + "$%#"[k % 3] * 3 for k, w in enumerate(t.split())) for t in plain]
    rows = list(enumerate(plain + junk)) + [(998, None), (999, "")]
    labels = [(i, int(i < 60)) for i in range(120)] + [(5, 1), (None, 1), (3000, 0), (7, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(frame(spark, rows), labels).collect()}
    held_out = [r for i, r in got.items() if r.held_out and i < 120]
    assert len(got) == len(rows) and held_out
    assert np.mean([r.predicted == (r.doc_id < 60) for r in held_out]) > 0.95
    assert got[998].score == got[999].score and all(0 <= r.score <= 1 for r in got.values())
    assert {r.predicted for r in quality.score_quality(frame(spark, rows), labels.limit(0)).collect()} == {1}
    # The order of the rows changes nothing, also where one id has two texts.
    twice = [*rows, (5, junk[0])]
    scores = [
        {(r.doc_id, r.score) for r in quality.score_quality(frame(spark, some).repartition(n), labels.repartition(n)).collect()}
        for n, some in ((1, twice), (4, twice[::-1]))
    ]
    assert scores[0] == scores[1]
    assert quality.score_quality(frame(spark, []), labels).count() == 0


@pytest.mark.parametrize("batches", [1, 6])
def test_line_dedup(spark, batches):
    """Also with so many batches that runs are merged."""
    rows = texts()

    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    count = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    expected = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or count[key(x)] < 10]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert any(e[2] for e in expected)
    parts = [frame(spark, rows[k::batches]) for k in range(batches)]
    got = line_dedup.drop_lines(frame(spark), line_dedup.frequent_lines(parts, min_docs=10))
    assert rows_of(got, "row.doc_id", "n_lines", "n_dropped", "kept") == Counter(expected)


def test_license_scan(spark):
    phrases = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
    rows = texts() + [
        (901, "Released UNDER the MIT-License. cc-by-nc cc by\nnc"),
        (902, "This work is licensed under the GNU General Public License, version 3."),
        (903, "mit license; under the mit"),
    ]
    expected = []
    for i, t in rows:
        words, starts, labels = PLAIN_WORDS.findall(lower(t)), [], set()
        for phrase, label in phrases.items():
            wanted = phrase.split()
            here = [k for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
            starts += here
            labels |= {label} if here else set()
        expected.append((i, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))))
    got = license_scan.scan_licenses(frame(spark, rows), phrases)
    assert rows_of(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == Counter(expected)
    labels = {r.doc_id: (r.labels, r.score) for r in got.filter(F.col("doc_id") > 900).collect()}
    assert labels[901] == ("cc-by-nc,mit", 1.0) and labels[902] == ("gpl-3", 1.0)
    assert labels[903][0] == "mit" and 0 < labels[903][1] < 1


def test_standard_license_headers(spark):
    header = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version {} of the License"
    named = {
        header.format(3): "gpl-3",
        header.format(2): "gpl-2",
        header.format(3).replace("either ", ""): "gpl-3",
        header.format(3).replace("published", "issued").replace("terms", "rules"): "gpl-3",
        header.format(4): "",
        "GNU General Public License v3.0": "gpl-3",
        "Licensed under the Apache License 2.0": "apache-2",
        "BSD 3-Clause License": "bsd",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        # The key phrase and a version in its place, but none of the header's other words.
        "GNU General Public License " + "x " * 8 + "version 3": "",
    }
    got = license_scan.scan_licenses(frame(spark, list(enumerate(named))), {"cc by nc": "cc-by-nc"})
    assert {r.doc_id: r.labels for r in got.collect()} == dict(enumerate(named.values()))


def test_line_dedup_reads_batches_from_a_folder_with_a_space(spark, scratch_dir):
    root = f"{scratch_dir}/with space%20"
    frame(spark).write.parquet(f"{root}/documents.parquet")
    got = tables.document_line_dedup(spark, root)
    expected = line_dedup.drop_lines(frame(spark), line_dedup.frequent_lines([frame(spark)], min_docs=10))
    assert rows_of(got, "doc_id", "n_lines", "n_dropped") == rows_of(expected, "row.doc_id", "n_lines", "n_dropped")
    assert sum(r.n_dropped for r in got.collect()) > 0
