"""Alignment of two tokenizers' tokens over the same texts.

Tokens of both tokenizers are laid over the bytes of a text. Where a token of
each ends at the same byte, the text is cut: the ends of both are kept in
dictionaries from end to index, and their sorted common keys slice the two id
lists into groups. Inside a group every pair of overlapping tokens is a link.

Neither tokenizer joins a space that follows a visible character to what
stands before it, so texts fall apart into words there, and each distinct word
is aligned once.

Counting how often two ids are linked in the whole corpus takes a second step.
Texts are kept in packs of bounded size; only the distinct links of a pack are
joined with the counts, which then come back to the pack.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import id_schema, store
from bodega.llm.trie_bpe import byte_alphabet

#: How byte-level BPE splits a text before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space after a visible character.
WORD_CUT = re.compile(r"(?<=\S) ")
#: Characters of words that a task remembers before it starts its memo anew.
MEMO_CHARS = 2_000_000
#: Links of one pack, but for a longer text.
PACK_LINKS = 1_000_000
#: A link is one long: the first tokenizer's id above these bits, the second's in them.
ID_BITS = 32


class Word(NamedTuple):
    """Alignment of one word: numbers of tokens and groups, the groups as text, and its links (packed longs)."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def align(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> Word:
    """Align the ids ``a`` and ``b`` of one text; size_a[i] and size_b[i] are the bytes of id i."""
    ends_a = dict(zip(accumulate(map(size_a.__getitem__, a)), count(1)))
    ends_b = dict(zip(accumulate(map(size_b.__getitem__, b)), count(1)))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        part_a, part_b = a[i : ends_a[end]], b[j : ends_b[end]]
        i, j = ends_a[end], ends_b[end]
        if len(part_a) == len(part_b) == 1:
            groups.append(f"{part_a[0]}|{part_b[0]}")
            links.append(part_a[0] << ID_BITS | part_b[0])
            continue
        groups.append(",".join(map(str, part_a)) + "|" + ",".join(map(str, part_b)))
        if len(part_a) == 1 or len(part_b) == 1:
            links += [x << ID_BITS | y for x in part_a for y in part_b]
            continue
        # Walk both lists: whichever token ends first makes way for the next.
        x = y = 0
        end_a, end_b = size_a[part_a[0]], size_b[part_b[0]]
        while True:
            links.append(part_a[x] << ID_BITS | part_b[y])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                x += 1
                if x == len(part_a):
                    break
                end_a += size_a[part_a[x]]
            if step_b:
                y += 1
                end_b += size_b[part_b[y]]
    return Word(len(a), len(b), len(groups), ";".join(groups), struct.pack(f"={len(links)}q", *links))


def byte_level_encoder(definition: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """(encoder, bytes of each id) for a byte-level BPE file of the ``tokenizers`` library.

    Raises ValueError if its ids do not follow the order of its merges, by which
    the encoder goes.
    """
    parsed = json.loads(definition)
    added = {token["content"] for token in parsed["added_tokens"]}
    vocab = {s: i for s, i in parsed["model"]["vocab"].items() if s not in added}
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in parsed["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens must follow the order of the merges")
    byte_of = {c: b for b, c in byte_alphabet().items()}
    ranks = {bytes(byte_of[c] for c in s): i for s, i in vocab.items()}
    spelled = [b""] * (max(ranks.values()) + 1)
    for text, i in ranks.items():
        spelled[i] = text
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}), spelled


class Aligner:
    """Aligns words for a byte-level BPE file of the ``tokenizers`` library (A) and
    a SentencePiece BPE model (B), which adds a space before the text itself."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.bytes_a = byte_level_encoder(definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.size_a, self.size_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.space = self.b.piece_to_id("▁")
        self.memo: dict[str, Word | None] = {}
        self.chars = 0

    def _learn(self, words: list[str]) -> None:
        for word, b in zip(words, self.b.encode(words, num_threads=1), strict=True):
            a, text = self.a.encode_ordinary(" " + word), b" " + word.encode()
            b = b or [self.space]  # the encoder leaves an empty text empty
            same = b"".join(map(self.bytes_a.__getitem__, a)) == text == b"".join(map(self.bytes_b.__getitem__, b))
            self.memo[word] = align(a, b, self.size_a, self.size_b) if same else None
            self.chars += len(word)

    def words(self, text: str) -> list[Word] | None:
        """The aligned words of a text, or None if the tokens of either do not spell it."""
        if not text:
            return None
        words = WORD_CUT.split(text)
        if self.chars > MEMO_CHARS:
            self.memo, self.chars = {}, 0
        if new := list(set(words).difference(self.memo)):
            self._learn(new)
        found = list(map(self.memo.__getitem__, words))
        return None if None in found else found


_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"


def pack_texts(doc_ids: pa.Array, pack: int, codes: list[np.ndarray], rows: list[tuple]) -> pa.RecordBatch:
    """One row for each text of a pack, with its links as numbers of the pack's
    distinct pairs. The first row also holds these pairs and how often each occurs."""
    pairs, places, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)

    def lists(sizes: list[int], values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))

    first = [len(pairs)] + [0] * (len(codes) - 1)
    columns = [lists([len(c) for c in codes], places.astype(np.int32)), lists(first, pairs), lists(first, times)]
    columns += [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()] * 2, strict=True)]
    names = ["doc_id", "pack", "places", "pairs", "times", *(c.split()[0] for c in _COUNTS.split(", "))]
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(np.full(len(codes), pack)), *columns], names)


def align_documents(docs: DataFrame, definition: str, model: bytes, with_groups: bool = False) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row of ``docs`` (doc_id, text).

    ``definition`` is a byte-level BPE file of the ``tokenizers`` library and
    ``model`` a SentencePiece BPE model. Both encode the text with a space
    before it, without special tokens. A link is a pair of tokens, one of each,
    whose bytes overlap, and its count says how many links of the corpus join the
    same two ids. n_best counts a text's links whose count is the highest for
    their second id, count_sum adds up the counts. groups_sha256 is the digest
    of the groups, written ``a1,a2|b1;a3|b2,b3``, which ``with_groups`` adds as
    a column. A text that is null or empty, or that the tokens of either do not
    spell byte by byte, has no tokens: zeros and empty strings. Repeated rows
    each count and stay; other columns are ignored; an empty table gives none.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pack = Aligner(definition, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, codes, links, begin = [], [], 0, 0
            for end, text in enumerate(batch.column(1), 1):
                words = aligner.words(text.as_py()) or []
                groups = ";".join([w.groups for w in words])
                codes.append(np.frombuffer(b"".join([w.links for w in words]), np.int64))
                links += len(codes[-1])
                digest = hashlib.sha256(groups.encode()).hexdigest() if words else ""
                sums = [sum([w[i] for w in words]) for i in range(3)]
                rows.append((*sums, len(codes[-1]), digest, groups if with_groups else None))
                if links > PACK_LINKS or end == len(batch):
                    yield pack_texts(batch.column(0).slice(begin, end - begin), pack, codes, rows)
                    rows, codes, links, begin, pack = [], [], 0, end, pack + 1

    schema = id_schema(docs, f"pack long, places array<int>, pairs array<long>, times array<long>, {_COUNTS}")
    aligned = store(docs.select("doc_id", "text").mapInArrow(encode, schema))

    in_pack = aligned.select("pack", F.inline(F.arrays_zip(F.col("pairs").alias("link"), F.col("times").alias("n"))))
    second = F.col("link").bitwiseAND((1 << ID_BITS) - 1)
    pairs = in_pack.groupBy("link").agg(F.sum("n").alias("count")).withColumn("b", second)
    # One row for each id of the second vocabulary.
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    counts = pairs.join(F.broadcast(highest), "b").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = in_pack.select(F.col("pack").alias("of"), "link").join(counts, "link")

    def look_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["link"].to_numpy())  # the order in which the pack numbers its pairs
        times, best = (known[c].to_numpy()[order] for c in ("count", "best"))
        lists = texts["places"].combine_chunks()
        place = lists.flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy())
        for name, values in (("n_best", best), ("count_sum", times)):
            total = np.append(0, np.cumsum(values[place].astype(np.int64))) if len(place) else np.zeros(1, np.int64)
            texts = texts.append_column(name, pa.array(np.diff(total[ends], prepend=0)))
        return texts.drop_columns(["pack", "places"])

    result = aligned.drop("pairs", "times").groupBy("pack").cogroup(known.groupBy("of")).applyInArrow(
        look_up, id_schema(docs, f"{_COUNTS}, n_best long, count_sum long")
    )
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return result.select(*columns, *["groups"] * with_groups)
