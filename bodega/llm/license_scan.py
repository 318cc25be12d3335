"""Licence detection by a positional index of rare licence words.

Licence phrases and notices are indexed once: their words get an inverse
document frequency over the notices, and each notice is filed under the rarest
word of its key phrase with the word's position. A text is looked up at the
places of those words only; there the key phrase must stand word by word, and
enough of the whole notice's rare words at their relative positions. So a notice
is also found where some of its words differ.
The index is small and fixed, so it travels inside the query plan and a scan
reads the texts once without any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import lower_ascii

#: What separates words once A-Z count as letters: ASCII other than 0-9, A-Z, a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: all its words, and what must match in it.

    The key phrase and, after it, the version must match exactly. Of the notice's
    other rare words the share ``enough`` must stand in place: none where phrase
    and version name the licence by themselves.
    """

    label: str
    words: str
    phrase: str
    version: str = ""
    enough: float = 0.0


#: Start of the GPL's standard header; the version follows.
GPL_HEADER = "under the terms of the gnu general public license as published by the free software foundation"


#: Common notices, lower case, words only.
NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "granted free of charge to any person obtaining a copy"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "this program is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("apache-2", "licensed under the apache license 2 0", "apache license 2 0"),
    Notice("lgpl", "under the terms of the gnu library general public license", "gnu library general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2 0"),
    Notice("bsd", "licensed under the bsd 2 clause license", "bsd 2 clause"),
    Notice("bsd", "licensed under the bsd 3 clause license", "bsd 3 clause"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    *(
        notice
        for v in "23"
        for notice in (
            Notice(f"gpl-{v}", f"{GPL_HEADER} either version {v} of the license", "gnu general public license", f"version {v}", 0.5),
            Notice(f"gpl-{v}", f"{GPL_HEADER} version {v} of the license", "gnu general public license", f"version {v}", 0.5),
            Notice(f"gpl-{v}", f"licensed under the gnu general public license v{v} 0", f"gnu general public license v{v}"),
        )
    ),
)


@dataclass(frozen=True)
class Entry:
    """One index entry; words stand with their offsets from the start.

    All ``required`` words must be in place (the text is looked up at the first),
    and at least ``least`` of the ``rare`` ones.
    """

    label: str
    required: tuple[tuple[str, int], ...]
    rare: tuple[tuple[str, int], ...] = ()
    least: int = 0
    base: bool = field(default=False)


def build_index(phrases: Mapping[str, str], notices: Sequence[Notice] = NOTICES, rare_words: int = 6) -> list[Entry]:
    """Index entries of exact ``phrases`` (phrase -> label) and of ``notices``."""
    texts = [p.split() for p in phrases] + [n.words.split() for n in notices]
    known = {w for words in texts for w in words}
    idf = {w: math.log(len(texts) / sum(w in words for words in texts)) for w in known}

    def rarest(places: list[tuple[str, int]]) -> tuple[tuple[str, int], ...]:
        return tuple(sorted(places, key=lambda x: (-idf[x[0]], -len(x[0]), x[1])))

    def places(words: list[str], part: list[str], begin: int = 0) -> list[tuple[str, int]]:
        at = next(i for i in range(begin, len(words) + 1) if words[i : i + len(part)] == part)
        return [(w, at + k) for k, w in enumerate(part)]

    entries = [Entry(label, rarest(places(p.split(), p.split())), base=True) for p, label in phrases.items()]
    for n in notices:
        words = n.words.split()
        phrase = places(words, n.phrase.split())
        required = rarest(phrase) + tuple(places(words, n.version.split(), phrase[-1][1] + 1))
        rare = rarest([(w, i) for i, w in enumerate(words) if (w, i) not in required])[:rare_words]
        entries.append(Entry(n.label, required, rare, math.ceil(n.enough * len(rare))))
    return entries


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with the licences it names.

    ``phrases`` maps exact phrases (lower-case words) to labels; each place
    where a phrase's words stand one after the other counts. Columns: n_words,
    n_base (all such places), first_word and last_word (smallest and largest
    start, words counted from 0, null without a place), base_labels, labels
    (with those of ``notices``; both distinct, sorted, comma-joined) and score:
    1 for an exact phrase, else the share of a notice's words that stand in
    their places around its key phrase, else 0. A null text counts as
    empty; other columns are ignored; repeated rows stay repeated.
    """
    index = build_index(phrases, notices)
    anchors = sorted({e.required[0][0] for e in index})
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SEPARATORS, -1), "")
    # lower() is only a fast first look; lower_ascii decides below.
    rare_at = F.array_compact(F.transform("words", lambda w, i: F.when(F.lower(w).isin(anchors), i)))
    found = docs.select("doc_id", words.alias("words")).select("doc_id", "words", rare_at.alias("rare_at"))

    def word(position: Column) -> Column:
        return lower_ascii(F.get("words", position))

    def starts(entry: Entry) -> Column:
        """Starts at which the entry's required words and enough of its rare ones stand in place."""
        anchor, offset = entry.required[0]

        def fits(p: Column) -> Column:
            test = word(p) == anchor
            for w, o in entry.required[1:]:
                test &= word(p + (o - offset)) == w
            if entry.least:
                there = [F.when(word(p + (o - offset)) == w, 1).otherwise(0) for w, o in entry.rare]
                test &= sum(there[1:], there[0]) >= entry.least
            return F.coalesce(test, F.lit(False))

        return F.transform(F.filter("rare_at", fits), lambda p: p - offset)

    def best_score(entry: Entry, notice: Notice) -> Column:
        """Largest share of the notice's words in their places, null without a match."""
        expected = notice.words.split()

        def share(start: Column) -> Column:
            same = [F.when(word(start + k) == w, 1.0).otherwise(0.0) for k, w in enumerate(expected)]
            return sum(same[1:], same[0]) / len(same)

        return F.array_max(F.transform(starts(entry), share))

    base = [e for e in index if e.base]
    more = [e for e in index if not e.base]
    looked_up = found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.size("rare_at") > 0, F.array(*(starts(e) for e in base))).alias("base"),
        F.when(
            F.size("rare_at") > 0, F.array(*(best_score(e, n) for e, n in zip(more, notices, strict=True)))
        ).alias("scores"),
    )
    places = F.coalesce(F.flatten("base"), F.array().cast("array<int>"))

    def labels(tests: list[tuple[str, Column]]) -> Column:
        named = F.array(*(F.when(test, F.lit(label)) for label, test in tests))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    in_base = [(e.label, F.size(F.col("base")[i]) > 0) for i, e in enumerate(base)]
    in_more = [(e.label, F.col("scores")[i].isNotNull()) for i, e in enumerate(more)]
    return looked_up.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        labels(in_base).alias("base_labels"),
        labels(in_base + in_more).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max("scores"), F.lit(0.0))).alias("score"),
    )
