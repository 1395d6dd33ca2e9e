"""Order-dependent operators equal their single-task definitions, including with one very hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from registrar.operators.ordering import assign_ids, drop_copies, first_per_key, last_before, max_before, one_row_per


def skewed_rows(n=3000, seed=7):
    # Made-up rows: key "hot" holds a third of them; values are often NULL.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(200)}"
        a = None if rng.random() < 0.4 else rng.randrange(5)
        b = None if rng.random() < 0.7 else f"v{rng.randrange(9)}"
        rows.append((key, i * 7 % n * 10 + i % 7, a, b))
    return rows


def test_last_before_equals_window(spark):
    df = spark.createDataFrame(skewed_rows(), "k string, o long, a int, b string")
    got = last_before(df, "k", "o", ["a", "b"], partitions=13)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "*", F.last("a", ignorenulls=True).over(w).alias("_before_a"), F.last("b", ignorenulls=True).over(w).alias("_before_b")
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_assign_ids_dense_in_order(spark):
    df = spark.createDataFrame([(i * 3 + 1, f"x{i}") for i in range(500)], "o long, v string")
    out = assign_ids(df, ["o"], F.lit(1000), partitions=7).orderBy("o").collect()
    assert [r["_id"] for r in out] == list(range(1001, 1501))


def test_first_per_key(spark):
    rows = skewed_rows(600)
    df = spark.createDataFrame(rows, "k string, o long, a int, b string")
    got = {r["k"]: r["o"] for r in first_per_key(df, ["k"], "o").collect()}
    want = {}
    for k, o, _, _ in rows:
        want[k] = min(o, want.get(k, o))
    assert got == want


def test_max_before_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(50), rng.randrange(1000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "t long, v long")
    got = {r["t"]: r["_max_before"] for r in max_before(df, "t", "v", partitions=5).collect()}
    for t in got:
        earlier = [v for s, v in rows if s < t]
        assert got[t] == (max(earlier) if earlier else None)


def test_drop_copies_keeps_each_line_once(spark):
    # Made-up lines: a third are copies of line 0, others are re-delivered twice, NULLs included.
    rows = [(0, "hot", None)] * 300 + [(i, f"l{i}", None if i % 4 else i) for i in range(1, 601) for _ in range(1 + i % 2)]
    df = spark.createDataFrame(rows, "row_seq long, text string, n int").repartition(9)
    got = sorted(map(tuple, drop_copies(df).collect()), key=str)
    assert got == sorted(set(rows), key=str)
    assert sorted(map(tuple, one_row_per(df, "row_seq").collect()), key=str) == got


def test_ids_stay_unique_beyond_the_range_sample(spark):
    """Ranges come from a sample, which differs from run to run once a partition outgrows it."""
    rows = spark.range(0, 400_000, 1, 12).select(F.xxhash64("id").alias("order"), F.repeat(F.lit("x"), 20).alias("other"))
    ids = assign_ids(rows, ["order"], F.lit(5), partitions=16)
    found = ids.agg(F.countDistinct("_id"), F.min("_id"), F.max("_id"), F.count("other")).first()
    assert tuple(found) == (400_000, 6, 400_005, 400_000)


def test_last_before_equals_a_window_beyond_the_range_sample(spark):
    rows = spark.range(0, 300_000, 1, 12).select((F.xxhash64("id") % 50).alias("k"), "id", F.when(F.col("id") % 3 == 0, F.col("id")).alias("v"))
    window = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.withColumn("want", F.last("v", ignorenulls=True).over(window)).select("id", "want")
    found = last_before(rows, "k", "id", ["v"], partitions=16)
    assert found.join(expected, "id").where("NOT (_before_v <=> want)").count() == 0
