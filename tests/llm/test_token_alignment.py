"""Token alignment against the tokenizer libraries over whole texts."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from bodega.llm import token_alignment
from bodega.llm.tables import tokenizer_file
from bodega.llm.trie_bpe import byte_alphabet
from tests.llm.corpus import frame, sha, texts

ODD = [
    (900, "  two  spaces \n\n  and\t tabs "), (901, "▁x▁▁"), (902, "<s> </s> <0x41> <|endoftext|>"), (903, "漢字 😀 don't 'tis 12345"),
    (904, "a \x1c b   c　 d\u0085 e"), (905, " "), (906, "it's\r\nI'LL  "), (907, "é ﬁ ﻿ x\x00y"),
]


def plain_alignment(rows):
    """Encode each text as a whole and compare all ends of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: x for x, c in byte_alphabet().items()}

    def spelled_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    found, total = [], Counter()
    for doc_id, text in rows:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [spelled_b(i) for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((doc_id, 0, 0, [], ""))
            continue
        spans_a, spans_b = ([(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(len(sizes))] for sizes in (list(map(len, bytes_a)), list(map(len, bytes_b))))
        ends = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups, links, start = [], [], 0
        for end in ends:
            part_a = [(i, s) for i, s in zip(ids_a, spans_a) if start <= s[0] < end]
            part_b = [(i, s) for i, s in zip(ids_b, spans_b) if start <= s[0] < end]
            links += [(i, j) for i, s in part_a for j, t in part_b if s[0] < t[1] and t[0] < s[1]]
            groups.append(",".join(str(i) for i, _ in part_a) + "|" + ",".join(str(j) for j, _ in part_b))
            start = end
        total.update(links)
        found.append((doc_id, len(ids_a), len(ids_b), links, ";".join(groups)))
    best = {}
    for (_, j), n in total.items():
        best[j] = max(best.get(j, 0), n)
    return Counter(
        (i, n_a, n_b, g.count(";") + 1 if g else 0, len(k), sum(total[x] == best[x[1]] for x in k), sum(total[x] for x in k), sha(g) if g else "", g)
        for i, n_a, n_b, k, g in found
    )


@pytest.mark.parametrize("pack_links", [token_alignment.PACK_LINKS, 50])
def test_alignment_equals_the_libraries(spark, monkeypatch, pack_links):
    monkeypatch.setattr(token_alignment, "PACK_LINKS", pack_links)
    rows = [(i, t if t is None or len(t) < 5000 else t[:5000]) for i, t in texts()] + ODD
    got = token_alignment.align_documents(frame(spark, rows), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"), with_groups=True)
    assert Counter(map(tuple, got.collect())) == plain_alignment(rows)


def test_links_are_the_overlapping_tokens():
    # Bytes: A is 3 + 2 + 4 long, B is 2 + 4 + 3.
    word = token_alignment.align([1, 2, 3], [4, 5, 6], [0, 3, 2, 4], [0, 0, 0, 0, 2, 4, 3])
    links = np.frombuffer(word.links, np.int64)
    assert [(code >> 32, code & 0xFFFF) for code in links] == [(1, 4), (1, 5), (2, 5), (3, 5), (3, 6)]
    assert (word.n_groups, word.groups) == (1, "1,2,3|4,5,6")


def test_no_documents(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    assert token_alignment.align_documents(frame(spark, []), tokenizer_file("byte_bpe_50k.json").decode(), model).count() == 0
