"""Nearest vectors by cosine through randomly rotated one-bit codes.

Every vector is scaled to length 1 and rotated at random; of each coordinate
only the sign is kept, with one correction scalar for the vector. The code
estimates inner products within a known error, so only vectors whose upper
bound reaches the best lower bounds are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000
#: Width of the error bound in standard deviations of the estimate.
ERROR_WIDTH = 4.0


def rotation(dimension: int) -> np.ndarray:
    """The same random orthogonal matrix for a dimension everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed sign bits, inner product of each code with its vector)."""
    rotated = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / vectors.shape[1] ** 0.5


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def search(ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, fit: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query id, vector id, cosine) of the k nearest vectors of each query."""
    dimension = vectors.shape[1]
    signs = (np.unpackbits(bits, axis=1, count=dimension).astype(np.float32) * 2 - 1) / np.float32(dimension**0.5)
    units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / max(dimension - 1, 1) ** 0.5 + 1e-5
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (units @ rotation(dimension)).astype(np.float32)
    result = []
    for begin in range(0, len(queries), 64):
        estimates = turned[begin : begin + 64] @ signs.T / fit
        for i, estimate in enumerate(estimates, begin):
            other = ids != query_ids[i]
            lower = np.where(other, estimate - error, -np.inf)
            reach = np.partition(lower, -k - 1)[-k - 1 :].min() if len(ids) > k + 1 else -np.inf
            reach = np.partition(lower, -k)[-k] if len(ids) > k else reach
            rows = np.flatnonzero(other & (estimate + error >= reach))
            score = vectors[rows] @ queries[i] / (lengths[rows] * np.linalg.norm(queries[i]))
            for j in np.lexsort((ids[rows], -score))[:k]:
                result.append((int(query_ids[i]), int(ids[rows[j]]), float(score[j])))
    return result


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest vectors of each query.

    Queries are the rows of ``vectors`` (vec_id, embedding) whose vec_id is
    divisible by ``every``; candidates are all rows but the query's own. score
    is the cosine of the original vectors in double precision; nearest first,
    ties to the smaller vec_id. Vectors that are null, empty or zero, or hold a
    null or non-finite component, take no part, nor do rows without a vec_id.
    Rows that repeat a vec_id count once (with the smallest vector). Only
    vectors of equal dimension are compared. Other columns are ignored.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .filter("vec_id IS NOT NULL")
        .filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )

    def to_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in np.unique(batch.column(2)):
                part = batch.filter(pa.array(np.asarray(batch.column(2)) == dimension))
                bits, fit = encode(_matrix(part.column(1)))
                codes = pa.array([b.tobytes() for b in bits], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, codes, pa.array(fit)], ["vec_id", "vector", "dimension", "code", "fit"])

    is_query = F.col("vec_id") % every == 0
    total, asked = usable.agg(F.count("*"), F.count_if(is_query)).head()
    shards, rounds = -(-total // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    number = F.xxhash64("vec_id")
    index = usable.mapInArrow(to_codes, "vec_id long, vector array<double>, dimension int, code binary, fit double")
    index = index.withColumn("shard", F.pmod(number, F.lit(shards))).withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))
    )
    queries = usable.filter(is_query).withColumn("round", F.pmod(number, F.lit(rounds)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    )

    def compare(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            bits = np.frombuffer(b"".join(block.column("code").to_pylist()), np.uint8).reshape(len(block), -1)
            found = search(
                block.column("vec_id").to_numpy(), _matrix(block.column("vector")), bits, block.column("fit").to_numpy(),
                asked.column("vec_id").to_numpy(), _matrix(asked.column("vector")), k,
            )
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    key = ["dimension", "shard", "round"]
    best = index.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    return (
        best.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
