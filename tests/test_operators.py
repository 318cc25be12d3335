from pyspark.sql import functions as F

from bodega.operators.aggregate import rollup_levels, top_k
from bodega.operators.dedupe import keep_first
from bodega.operators.keys import assign_keys, assign_ordered_keys
from bodega.operators.lookup import lookup_key
from bodega.operators.validate import column_checks, fail_on_duplicate_keys


def test_assign_keys_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 1000).cast("string").alias("k"))
    a = {r.k: r.key for r in assign_keys(df, "key", ["k"], buckets=8).collect()}
    b = {r.k: r.key for r in assign_keys(df.repartition(13), "key", ["k"], buckets=8).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 501))


def test_assign_ordered_keys_follow_order(spark):
    df = spark.range(0, 300).select((F.col("id") * 3).alias("first"), F.lit("x").alias("name"))
    rows = assign_ordered_keys(df.repartition(5), "key", ["first", "name"], buckets=8).orderBy("first").collect()
    assert [r.key for r in rows] == list(range(1, 301))


def test_keep_first_takes_whole_row(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, None), ("b", 5, "only")], "k string, o int, v string"
    )
    out = {r.k: r.v for r in keep_first(df, ["k"], [F.col("o")], ["v"]).collect()}
    assert out == {"a": None, "b": "only"}


def test_lookup_never_adds_rows(spark):
    fact = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "code string, n int")
    dim = spark.createDataFrame([(1, "x"), (2, "x"), (3, "z")], "id long, code string")
    out = lookup_key(fact, dim, {"code": "code"}, "id").orderBy("n").collect()
    assert [(r.n, r.id) for r in out] == [(1, 2), (2, 2), (3, None), (4, None)]


def test_top_k_breaks_ties_by_label(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 5), ("d", 9)], "label string, n int")
    rows = top_k(df, "n", 3, [F.asc("label")]).collect()
    assert [r.label for r in rows] == ["d", "a", "b"]


def test_rollup_levels_sum_to_total(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 2, 5), (2, None, 7)], "a int, b int, v int")
    out = rollup_levels(df, ["a", "b"], {"v": F.sum("v")}).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r.level, 0)
        by_level[r.level] += r.v
    assert by_level == {0: 22, 1: 22, 2: 22}
    # The NULL member (a=2, b=NULL) is level 2, distinct from the a=2 subtotal.
    assert sorted((r.level, r.a, r.b) for r in out if r.a == 2) == [(1, 2, None), (2, 2, None)]


def test_column_checks_include_zero_counts(spark):
    df = spark.createDataFrame([("abc", None), ("abcdef", "x")], "a string, b string")
    out = {(r.column_name, r.rule): r.violations for r in column_checks(df, ["a", "b"], {"a": 3}).collect()}
    assert out == {("a", "not_null"): 0, ("b", "not_null"): 1, ("a", "max_length:3"): 1}


def test_duplicate_key_check_fails_the_plan(spark):
    members = spark.createDataFrame([("m",)], "member string")
    dim = spark.createDataFrame([(1,), (1,)], "k int")
    checked = fail_on_duplicate_keys(members, [(dim, ["k"], "DimX")])
    try:
        checked.collect()
        raised = False
    except Exception as exc:
        raised = "DimX" in str(exc)
    assert raised
    ok = fail_on_duplicate_keys(members, [(dim.distinct(), ["k"], "DimX")])
    assert ok.count() == 1


def test_approx_distinct_exact_when_small_and_close_when_large(spark):
    from bodega.plans.approx import approx_distinct, approx_percentiles

    sizes = {"a": 1, "b": 7, "c": 50, "d": 100, "e": 30000}
    frames = [
        spark.range(0, n * 3).select(F.lit(g).alias("g"), (F.col("id") % n).cast("string").alias("v"))
        for g, n in sizes.items()
    ]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    est = {r.g: r.n for r in approx_distinct(df, "g", "v", "n").collect()}
    for g, n in sizes.items():
        if n <= 100:
            assert est[g] == n, g
        else:
            assert abs(est[g] - n) <= 0.05 * n, g
    q = approx_percentiles(spark.range(0, 1000).select(F.lit(1).alias("g"), F.col("id").cast("int").alias("v")), "g", "v", {"p50": 0.5, "p99": 0.99}).head()
    assert abs(q.p50 - 500) <= 10 and abs(q.p99 - 990) <= 10
