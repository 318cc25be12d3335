"""BPE encoding and decoding of words through a trie of their prefixes.

The last token of a prefix's encoding depends only on the last tokens of
shorter prefixes: it is the one vocabulary token that ends there and that
merging would leave apart from the token before it. So the distinct words of a
batch are visited in sorted order, which is a depth-first walk of their trie;
the last tokens along the current path are kept, and a prefix that many words
share is worked out once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from bodega.llm.common import id_schema

#: Characters of words whose encodings an encoder remembers before it starts that memo anew.
MEMO_CHARS = 2_000_000
#: Findings about tokens that an encoder remembers before it starts anew.
MEMO_FINDINGS = 500_000


def byte_alphabet() -> dict[int, str]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves and the
    others, in order, as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(other)}


class TrieEncoder:
    """Word-level encoder for a tokenizer file of the ``tokenizers`` library that
    holds a BPE model with an end-of-word suffix and a byte-level alphabet."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.strings = {i: s for s, i in self.vocab.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): (r, self.vocab[a + b]) for r, (a, b) in enumerate(pairs)}
        formed = {token: r for r, token in self.ranks.values()}
        if len(formed) < len(self.ranks) or any(r < formed.get(t, -1) for pair, (r, _) in self.ranks.items() for t in pair):
            raise ValueError("merges must be listed in the order in which their parts arise")
        self.edges: dict[int, tuple[list[tuple[int, float]], list[tuple[int, float]]] | None] = {}
        bodies = {i: s.removesuffix(self.end) or s for s, i in self.vocab.items()}
        self.lengths = {i: len(s) for i, s in bodies.items()}
        self.beginnings = {s[:n] for s in bodies.values() for n in range(1, len(s) + 1)}
        self.alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.strings |= {i: s for s, i in self.special.items()}
        # The library's own normalizer; the word pattern is the file's.
        self.normalizer = Tokenizer.from_str(definition).normalizer
        split = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        space = r"\t-\r \x85\xa0  -     　"
        self.words = regex.compile(split.replace(r"\s", space))
        self.ascii_words = re.compile(
            split.replace(r"\s", r"\t-\r ").replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
        )
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.forget()
        self.forget_words()

    def forget_words(self) -> None:
        """Keep only the special tokens' written ids and decoded texts."""
        self.ids = {s: str(i) for s, i in self.special.items()}
        self.decoded = {s: s for s in self.special}
        self.chars = 0

    def learn(self, words: set[str]) -> None:
        """Give each of ``words`` its entry in ``ids`` and ``decoded``."""
        if self.chars > MEMO_CHARS:
            self.forget_words()
        new = words.difference(self.ids)
        for word, found in self.encode(list(new)).items():
            self.ids[word] = " ".join(map(str, found))
            self.decoded[word] = " ".join(map(self.strings.__getitem__, found))
        self.chars += sum(map(len, new))

    def forget(self) -> None:
        """Drop what was worked out so far, to free memory."""
        self.apart: dict[int, bool] = {}
        self.steps: dict[str, tuple[str, list[tuple[int, int]], list[tuple[int, int]]]] = {}

    def pieces(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        if self.specials and "<|" in text:
            found: list[str] = []
            for part in self.specials.split(text):
                found += [part] if part in self.special else self._words(part)
            return found
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii_words.findall(text.lower())
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.words.findall(self.normalizer.normalize_str(text))
        return self.words.findall(text.lower())  # Latin-1 text is composed already

    def _symbols(self, token: int) -> list[int]:
        text = self.strings[token]
        body = text.removesuffix(self.end) if len(text) > len(self.end) else text
        symbols = [self.vocab[c] for c in body]
        if body != text:
            symbols[-1] = self.vocab[body[-1] + self.end]
        return symbols

    def _edges(self, token: int) -> tuple[list[tuple[int, float]], list[tuple[int, float]]] | None:
        """The symbols that are first, and last, while a token is merged from its
        characters, each with the rank of the merge that ends its time there.

        None if merging its characters gives something else.
        """
        symbols, first, last = self._symbols(token), [], []
        while len(symbols) > 1:
            # The lowest rank merges first, leftmost first.
            best = min(
                (found + (i,) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := self.ranks.get(pair))),
                default=None,
            )
            if best is None:
                return None
            rank, merged, i = best
            if i == 0:
                first.append((symbols[0], rank))
            if i == len(symbols) - 2:
                last.append((symbols[-1], rank))
            symbols[i : i + 2] = [merged]
        never = float("inf")
        return ([*first, (token, never)], [*last, (token, never)]) if symbols == [token] else None

    def _stay_apart(self, before: int, token: int) -> bool:
        """Whether merging leaves ``before`` and ``token`` as they are (before -1: the word's start).

        Merges happen in the order of their ranks, so the two stay apart if no
        pair of symbols that ever meet between them merges before one of the
        symbols is used up on its own side.
        """
        for t in (before, token):
            if t >= 0 and t not in self.edges:
                self.edges[t] = self._edges(t)
        if self.edges[token] is None or before < 0:
            return self.edges[token] is not None
        if self.edges[before] is None:
            return False
        left, right = self.edges[before][1], self.edges[token][0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            found = self.ranks.get((a, b))
            if found and found[0] < a_ends and found[0] <= b_ends:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _step(self, text: str) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]]]:
        """What can end with ``text``: its longest end that begins a vocabulary
        string, and (length, token) of the tokens that end inside a word and of
        those that end a word, longest first."""
        ends = [text[i:] for i in range(len(text))]
        inner = [(len(e), self.vocab[e]) for e in ends if e in self.vocab]
        final = [(len(e), self.vocab[e + self.end]) for e in ends if e + self.end in self.vocab]
        self.steps[text] = found = (next((e for e in ends if e in self.beginnings), ""), inner, final)
        return found

    def _last(self, last: list[int], stop: int, tokens: list[tuple[int, int]]) -> int:
        """Which of ``tokens`` ends the encoding of a prefix of length ``stop``."""
        for length, token in tokens:
            before = last[stop - length]
            pair = before * len(self.vocab) + token
            apart = self.apart.get(pair)
            if apart is None:
                apart = self.apart[pair] = self._stay_apart(before, token)
            if apart:
                return token
        raise ValueError("the vocabulary cannot spell a word")

    def encode(self, words: list[str]) -> dict[str, list[int]]:
        """Token ids of distinct words, found in one walk of their trie."""
        if len(self.apart) + len(self.steps) > MEMO_FINDINGS:
            self.forget()
        written = sorted((w.encode().decode("latin-1").translate(self.alphabet), w) for w in words)
        result, path, steps = {}, "", self.steps
        # Of path[:i], as the start of a longer word: the last token, and the end
        # that may grow into a longer token.
        last, open_ends = [-1], [""]
        for text, word in written:
            shared, size = 0, len(text)
            most = min(len(last), size) - 1
            while shared < most and path[shared] == text[shared]:
                shared += 1
            del last[shared + 1 :], open_ends[shared + 1 :]
            for stop in range(shared + 1, size):
                grown = open_ends[-1] + text[stop - 1]
                begun, inner, _ = steps.get(grown) or self._step(grown)
                last.append(self._last(last, stop, inner))
                open_ends.append(begun)
            grown = open_ends[-1] + text[-1]
            ids, stop = [self._last(last, size, (steps.get(grown) or self._step(grown))[2])], size
            stop -= self.lengths[ids[0]]
            while stop > 0:
                ids.append(last[stop])
                stop -= self.lengths[ids[-1]]
            result[word] = ids[::-1]
            path = text
        return result


def in_groups(column: pa.Array, chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts of a column (null: empty) in groups of about ``chars`` characters."""
    group, size = [], 0
    for value in column:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for each row of ``docs`` (doc_id, text).

    ``definition`` is the JSON content of the tokenizer file. Ids are those the
    ``tokenizers`` library gives without added special tokens, truncation or
    padding; special strings inside a text become their own ids. ids_sha256 is
    taken of the decimal ids joined by one space, decoded_sha256 of the decoded
    text (tokens joined by one space: the file defines no decoder). With
    ``with_ids``, the column ids holds the ids themselves. A null
    text counts as empty; other columns are ignored; repeated rows stay.
    """
    if json.loads(definition).get("decoder") is not None:
        raise ValueError("only tokenizer files without a decoder are supported")

    schema = id_schema(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder(definition)
        types = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
        for batch in batches:
            done = 0
            for texts in in_groups(batch.column(1), chars=1_000_000):
                rows: list[list] = [[] for _ in types]
                pieces = [encoder.pieces(text) for text in texts]
                encoder.learn(set().union(*pieces))
                for words in pieces:
                    all_ids = " ".join(map(encoder.ids.__getitem__, words))
                    decoded = " ".join(map(encoder.decoded.__getitem__, words))
                    rows[0].append(all_ids.count(" ") + 1 if all_ids else 0)
                    rows[1].append(hashlib.sha256(all_ids.encode()).hexdigest())
                    rows[2].append(hashlib.sha256(decoded.encode()).hexdigest())
                    if with_ids:
                        rows[3].append(np.array(all_ids.split(), np.int32))
                columns = [pa.array(r, t) for r, t in zip(rows, types, strict=True)]
                keys = batch.column(0).slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([keys, *columns[: len(names) - 1]], names)
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)
