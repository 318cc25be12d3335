"""URL filtering by host and path rules.

A rule names a host (and with it every subdomain) and a path prefix. Each URL
is expanded into the host-suffix/path-prefix expressions that some rule could
equal; expressions meet rules in an equi-join on a short prefix of their
SHA-256 digest, the full digest confirms the hit, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import lower_ascii

#: Hex digits of the digest that the join compares first.
PREFIX_DIGITS = 8


def _digests(expression):
    full = F.sha2(expression, 256)
    return full.alias("digest"), F.substring(full, 1, PREFIX_DIGITS).alias("short")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row (page_id, host, path, rule, verdict) for each row of ``pages``.

    ``pages`` needs page_id and url; ``rules`` needs host, path and verdict.
    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased; the path follows up to ``?``, ``#`` or the end. A null
    url, or one without ``://``, has an empty host and path and fits no rule.
    The longest fitting rule wins (ties: the longer host); without one, ``rule``
    is null and the verdict is ``default``. Repeated pages stay repeated, and
    other columns are ignored. An empty table gives an empty result.
    """
    rest = F.expr("CASE WHEN locate('://', url) > 0 THEN substring(url, locate('://', url) + 3) ELSE '' END")
    parts = pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        lower_ascii(F.regexp_extract("rest", r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    ruled = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )
    # A URL can only equal a rule with as many host labels and path characters
    # as it was cut to; these shapes are few, whatever the number of rules.
    shapes = [(r.labels, r.path_length) for r in ruled.select("labels", "path_length").distinct().collect()]
    if not shapes:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    expressions = F.array(
        *(
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
            for labels, length in sorted(shapes)
        )
    )
    places = parts.filter("host <> ''").select("host", "path").distinct()
    expanded = places.select("host", "path", F.explode(F.array_distinct(expressions)).alias("expression"))
    found = (
        expanded.select("host", "path", *_digests(F.col("expression")))
        .join(ruled.select("*", *_digests(F.col("rule"))).withColumnRenamed("digest", "rule_digest"), "short")
        .filter(F.col("digest") == F.col("rule_digest"))
        # The extra grouping key keeps the join below on fresh shuffles of both
        # sides, which adaptive execution can split when one URL is very common.
        .groupBy("host", "path", F.length("path").alias("n"))
        .agg(F.max(F.struct(F.length("rule").alias("l"), "host_length", "rule", "rule_verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.rule_verdict")
    )
    return parts.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict")
    )
