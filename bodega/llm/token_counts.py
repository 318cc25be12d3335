"""Token counts of a SentencePiece BPE model without tokenizing every word.

No piece of the vocabulary holds a space after another character, so a text
falls apart before each space that follows a non-space, and the parts encode
independently. For most parts no merging is needed: which vocabulary strings
encode alone as one token is proved once, before the job starts, and such a
part counts 1 by lookup. Only the other parts are merged, each distinct one
once per memo.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import id_schema

#: The character that stands for a space inside pieces; in a text it means the same.
SPACE = "▁"
PARTS = re.compile(" +[^ ]*")

#: Characters of parts that a task remembers before it starts its memo anew.
MEMO_CHARS = 16_000_000


def whole_tokens(model: bytes) -> frozenset[str]:
    """Parts, without their first space, that are a single token.

    Raises ValueError if the vocabulary does not allow cutting at spaces.
    """
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.vocab_size())]
    if SPACE not in pieces or any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("texts can only be cut at spaces if a space is a piece and no piece continues after one")
    words = [p[1:].replace(SPACE, " ") for p in pieces if p.startswith(SPACE)]
    alone = {w for w, ids in zip(words, encoder.encode(words, num_threads=1), strict=True) if len(ids) == 1}
    return frozenset(alone | {""})  # a lone space is one piece; the encoder adds it, so it can't be asked


def parts_of(text: str) -> list[str]:
    """The independent parts of a text, each without its first space."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [p[1:] for p in PARTS.findall(" " + text)]
    return text.split(" ")


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs`` (doc_id, text).

    ``model`` is the content of a SentencePiece BPE model file. Counts are those
    of the model's own encoder without begin or end tokens. A null text counts
    as empty and has 0 tokens; other columns are ignored; repeated rows stay.
    """
    single = whole_tokens(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        memo, chars = dict.fromkeys(single, 1), 0
        for batch in batches:
            totals = []
            for text in batch.column(2):
                parts = parts_of(text.as_py() or "")
                if new := list(set(parts).difference(memo)):
                    memo.update(zip(new, map(len, encoder.encode(new, num_threads=1)), strict=True))
                    chars += sum(map(len, new))
                totals.append(sum(map(memo.__getitem__, parts)))
                if chars > MEMO_CHARS:
                    memo, chars = dict.fromkeys(single, 1), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), "text").mapInArrow(
        count, id_schema(docs, "n_bytes long, n_tokens long")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
