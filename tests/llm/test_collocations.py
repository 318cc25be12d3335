"""Mined phrases against a plain count over a small made-up corpus."""

import random
import re
from collections import Counter

from bodega.llm import collocations
from tests.llm.corpus import lower


def plain_phrases(rows, longest, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i : i + m] for p, a in phrases.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a == found[p[i : i + m]]}
        scored = []
        for p, a in phrases.items():
            if p in hidden:
                continue
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    rng = random.Random(3)
    fixed = ["new york city", "as well as", "of the best of the best", "x\x00y É z", "a  b\tc"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("the of And to in é".split()) for _ in range(rng.randrange(60))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for p in parts)
        rows.append((rng.choice(["en", "es", None]), text))
    long = " ".join(rng.choice("ab") for _ in range(30_000))
    return rows + [rows[0]] * 40 + [("en", None), ("en", ""), (None, " . "), ("zz zz", "zz " * 5000), ("en", long), ("und", "to in the")]


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "lang string, text string, n long, phrase string, f int").repartition(3)
    for longest, min_count, top in [(5, 20, 2000), (3, 5, 7)]:
        got = collocations.mine_phrases(docs, longest, min_count, top).collect()
        assert sorted(map(tuple, got)) == plain_phrases(rows, longest, min_count, top)


def test_chunks_own_every_word_once(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    owned = collocations.chunk_dictionary(docs, 5).selectExpr("sum(own * n)").head()[0]
    assert owned == sum(len(re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", t or "")) for _, t in rows)


def test_no_documents(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
