"""Text quality classifier: naive Bayes features, support vector weights.

Features are indicators of character n-grams (and of a word said three times in
a row), hashed into a fixed table. Each is scaled by the log ratio of its
frequencies in good and bad texts; a linear model with hinge loss is then
fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.llm.words import WHITESPACE_WORDS, text_buffer, word_slices

TABLE_BITS = 18
#: The last entry of the table stands for a word that is said three times in a row.
REPEATED = (1 << TABLE_BITS) - 1
#: Labelled texts that the model is fitted on at most, chosen by the hash of their id.
TRAINING_DOCS = 10_000


def features(column: pa.Array, longest: int = 3) -> Iterator[np.ndarray]:
    """The distinct features of each text; a null text has none."""
    data, offsets = text_buffer(column)
    seen = np.zeros(1 << TABLE_BITS, np.int64)
    repeated = np.zeros(len(column), bool)
    for words in word_slices(column, WHITESPACE_WORDS):
        h = words.hashes
        thrice = np.flatnonzero((h[2:] == h[1:-1]) & (h[1:-1] == h[:-2])) if len(h) > 2 else np.zeros(0, np.int64)
        doc = np.searchsorted(words.bounds, thrice, side="right") - 1
        repeated[words.first + doc[thrice + 2 < words.bounds[doc + 1]]] = True
    for i in range(len(column)):
        text = data[offsets[i] : offsets[i + 1]].astype(np.uint32)
        gram, found = np.zeros(len(text), np.uint32), []
        for n in range(1, min(longest, len(text)) + 1):
            gram = gram[: len(text) - n + 1] * np.uint32(257) + text[n - 1 :] + np.uint32(1)
            found.append((gram * np.uint32(2654435769)) >> np.uint32(32 - TABLE_BITS))
        if repeated[i]:
            found.append(np.array([REPEATED], np.uint32))
        rows = np.concatenate(found) if found else np.zeros(0, np.uint32)
        order = np.arange(len(rows))
        seen[rows] = order
        yield rows[seen[rows] == order]


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 20) -> tuple[np.ndarray, np.ndarray, float]:
    """(ratios, weights, bias) from the features and labels of texts.

    Without texts of both classes every text gets the only class there is
    (good, if there is none).
    """
    size = 1 << TABLE_BITS
    ratios, weights = np.zeros(size), np.zeros(size)
    if len(set(good.tolist())) < 2:
        return ratios, weights, 1.0 if good.all() else -1.0
    counts = [np.ones(size), np.ones(size)]
    for row, label in zip(rows, good, strict=True):
        counts[int(label)][row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    # The rarer class counts as much as the other one.
    share = good.mean()
    most = np.where(good, cost * 0.5 / share, cost * 0.5 / (1 - share))
    sign = np.where(good, 1.0, -1.0)
    # Scaled rows are made when they are needed: all of them take twice the memory of the features.
    lengths = [max(np.linalg.norm(ratios[row]), 1e-9) for row in rows]
    dual, bias = np.zeros(len(rows)), 0.0
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            values = ratios[rows[i]] / lengths[i]
            gradient = sign[i] * (weights[rows[i]] @ values + bias) - 1
            # The row's squared length is 1, and 1 more for the bias.
            new = min(max(dual[i] - gradient / (2.0 if len(rows[i]) else 1.0), 0.0), most[i])
            if change := (new - dual[i]) * sign[i]:
                weights[rows[i]] += change * values
                bias += change
                dual[i] = new
    return ratios, weights, bias


def train(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model on ``labelled`` (doc_id, text, good: boolean), at most
    TRAINING_DOCS of its rows, in one task.

    The task gets features, whose number is bounded, not texts. It takes them in
    order of doc_id, so the same rows always give the same model. Of different texts
    with one id, one is used, always the same.
    """

    def to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([np.sort(f).astype(np.int32) for f in features(batch.column(3))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], ["id", "good", "text_key", "features"])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        rows = [np.asarray(f.values) for f in table.column("features")]
        ratios, weights, bias = fit(rows, np.array(table.column("good").to_pylist(), bool))
        return pa.table({"ratios": [ratios.astype(np.float32).tobytes()], "weights": [weights.astype(np.float32).tobytes()], "bias": [float(bias)]})

    row = (
        labelled.select(F.col("doc_id").cast("string").alias("id"), "good", F.xxhash64("text").alias("text_key"), "text")
        .mapInArrow(to_features, "id string, good boolean, text_key long, features array<int>")
        .groupBy("id", "good")
        .agg(F.min(F.struct("text_key", "features"))["features"].alias("features"))
        .groupBy(F.lit(0).alias("all"))
        .applyInArrow(run, "ratios binary, weights binary, bias double")
        .head()
    )
    if row is None:
        return fit([], np.zeros(0, bool))
    return np.frombuffer(row.ratios, np.float32), np.frombuffer(row.weights, np.float32), row.bias


def held_out() -> Column:
    """Whether a document is kept from learning: crc32 of its id as text leaves 1 when divided by 3."""
    return (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3) == 1


def quality_score(docs: DataFrame, labels: DataFrame) -> Callable[[Column | str], Column]:
    """Function from a text column to its score, 0 to 1, higher for better texts.

    The model learns from ``labels`` (doc_id, quality 0 or 1) whose documents in
    ``docs`` (doc_id, text) are not held out. Labels that are null, or of unknown
    documents, are ignored. Null and empty texts have no features and all get
    the same score.
    """
    known = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .filter(~held_out())
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCS)
    )
    ratios, weights, bias = train(docs.select("doc_id", "text").join(known, "doc_id"))
    scaled, squares = (ratios * weights).astype(np.float64), ratios.astype(np.float64) ** 2

    def score(text: pa.Array) -> pa.Array:
        margins = [scaled[f].sum() / max(squares[f].sum() ** 0.5, 1e-9) for f in features(text)]
        return pa.array(1 / (1 + np.exp(-2 * np.clip(np.array(margins) + bias, -300, 300))), pa.float64())

    return F.arrow_udf(score, "double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs``, by
    :func:`quality_score`; predicted is 1 from a score of 0.5 on. Repeated rows
    stay repeated; other columns are ignored."""
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, labels)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
