"""Removal of lines that many documents share.

Line counts are kept like a log-structured merge tree. Each batch of documents
adds one run: its distinct line hashes, sorted, with the number of documents
that hold them. When a level has collected ``fanout`` runs they are merged into
one run of the next level. Hashes that a run already proves frequent need no
more counting, so a new batch is first anti-joined with them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.common import cut_lineage, lower_ascii
from bodega.session import shared_dir

BLANKS = " \t\n\x0b\x0c\r"
HASHES = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """Lines are the same when they agree without outer blanks and A-Z case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def _hashes(value: Column, names: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes, together one 128-bit identity."""
    return [F.xxhash64(value).alias(names[0]), F.xxhash64(F.lit(1), value).alias(names[1])]


def _lines(docs: DataFrame) -> Column:
    return F.split(F.coalesce(docs["text"], F.lit("")), "\n", -1)


class LineRuns:
    """Levelled runs of (h1, h2, n_docs) below ``folder``, which only this object writes."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, min_chars: int = 1, fanout: int = 4):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.min_docs, self.min_chars, self.fanout = min_docs, min_chars, fanout
        self.levels: list[list[str]] = [[]]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("h1 long, h2 long, n_docs long").parquet(*paths)

    def _write(self, run: DataFrame, level: int) -> str:
        path = f"{self.folder}/level{level}-{uuid.uuid4().hex}"
        run.sortWithinPartitions(*HASHES).write.parquet(path)
        return path

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy(*HASHES).agg(F.sum("n_docs").alias("n_docs"))

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a new batch of documents (each row is one document)."""
        keys = F.array_distinct(F.transform(_lines(docs), line_key))
        lines = docs.select(F.explode(keys).alias("key")).filter(F.length("key") >= self.min_chars)
        run = lines.select(*_hashes(F.col("key"), HASHES)).groupBy(*HASHES).agg(F.count("*").alias("n_docs"))
        stored = [path for level in self.levels for path in level]
        if stored:
            settled = self._read(stored).filter(F.col("n_docs") >= self.min_docs).select(*HASHES)
            run = run.join(settled, HASHES, "left_anti")
        self.levels[0].append(self._write(run, 0))
        self._compact()

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= self.fanout:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merged(self.levels[level]), level + 1))
            self.levels[level] = []
            level += 1

    def frequent(self) -> DataFrame:
        """Hashes of the lines that at least ``min_docs`` documents hold."""
        stored = [path for level in self.levels for path in level]
        return self._merged(stored).filter(F.col("n_docs") >= self.min_docs).select(*HASHES)

    def remove(self) -> None:
        """Delete the runs."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def frequent_lines(batches: Sequence[DataFrame], min_docs: int, min_chars: int = 1) -> DataFrame:
    """Hashes (h1, h2) of lines in at least ``min_docs`` documents of all batches together."""
    spark = batches[0].sparkSession
    runs = LineRuns(spark, f"{shared_dir(spark)}/line-runs-{uuid.uuid4().hex}", min_docs, min_chars)
    try:
        for batch in batches:
            runs.add(batch)
        return cut_lineage(runs.frequent())
    finally:
        runs.remove()


def drop_lines(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``docs`` without the lines whose hashes are in ``frequent``.

    Returns a column ``row``, the whole input row as a struct, beside n_lines
    (before dropping), n_dropped and kept, the other lines joined by a line
    feed. A null text counts as one empty line. Every row is a document of its
    own, also where ids or texts repeat.
    """
    text = ["t1", "t2"]
    lines = _lines(docs)
    # The hashes are taken before the lines are laid out, once for each text.
    hashed = docs.select(*_hashes(docs["text"], text), lines.alias("lines"))
    places = hashed.select(*text, "lines", F.size("lines").alias("n")).select(
        *text, "n", F.posexplode("lines").alias("at", "line")
    )
    dropped = (
        places.select(*text, "n", "at", *_hashes(line_key(F.col("line")), HASHES))
        .join(frequent, HASHES)
        # n keeps the join below on fresh shuffles of both sides, which adaptive
        # execution can split when very many documents have the same text.
        .groupBy(*text, "n")
        .agg(F.array_sort(F.collect_set("at")).alias("drop"))
        .select(*text, "drop")
    )
    joined = (
        docs.select(F.struct("*").alias("row"), *_hashes(docs["text"], text))
        .join(dropped, text, "left")
        .select("row", F.split(F.coalesce("row.text", F.lit("")), "\n", -1).alias("lines"), "drop")
    )
    # The kept lines are the stretches between dropped positions.
    edges = F.concat(F.array(F.lit(-1)), F.col("drop"), F.array(F.size("lines")))
    stretches = F.zip_with(
        F.slice(edges, 1, F.size("drop") + 1),
        F.slice(edges, 2, F.size("drop") + 1),
        lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1),
    )
    return joined.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long").alias("n_dropped"),
        F.when(F.col("drop").isNull(), F.coalesce("row.text", F.lit("")))
        .otherwise(F.array_join(F.flatten(stretches), "\n"))
        .alias("kept"),
    )
