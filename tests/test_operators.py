"""Properties of the scalable operators against plain versions."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.geo import haversine_km_py
from geopulse.operators.timeline import with_previous


def _brute(points, radius):
    best = {}
    for i, (a, la, lo) in enumerate(points):
        for b, lb, lob in points[i + 1:]:
            if a == b:
                continue
            d = haversine_km_py(la, lo, lb, lob)
            if d <= radius:
                key = (max(a, b), min(a, b))
                best[key] = min(best.get(key, d), d)
    return best


def test_timeline_scan_matches_plain_window(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 else rnd.randint(2, 40)  # user 1 holds two thirds of the rows
        rows.append((user, rnd.randint(0, 500), rnd.randint(1, 4)))
    df = spark.createDataFrame(rows, "user_id long, t long, city_id int").distinct()
    got = with_previous(df, ["user_id"], ["t", "city_id"], ["city_id"], span=F.floor(F.col("t") / 30))
    w = Window.partitionBy("user_id").orderBy("t", "city_id")
    plain = df.select("*", F.lag("city_id").over(w).alias("p"))
    a = [(r["user_id"], r["t"], r["city_id"], r["prev_city_id"] or 0) for r in got.collect()]
    b = [(r["user_id"], r["t"], r["city_id"], r["p"] or 0) for r in plain.collect()]
    assert sorted(a) == sorted(b)


def test_runs_match_plain_window(spark):
    from geopulse.operators.timeline import runs

    rnd = random.Random(8)
    rows = []
    for i in range(4000):
        user = 1 if i % 3 else rnd.randint(2, 30)
        rows.append((user, rnd.randint(0, 900), rnd.choice([1, 1, 2, 3])))
    df = spark.createDataFrame(rows, "user_id long, t long, v int").distinct()
    got = runs(df, ["user_id"], ["t", "v"], "v", span=F.floor(F.col("t") / 50))
    w = Window.partitionBy("user_id").orderBy("t", "v")
    flagged = df.select("*", F.lag("v").over(w).alias("p")).withColumn(
        "s", (F.col("p").isNull() | (F.col("p") != F.col("v"))).cast("long")
    )
    plain = flagged.withColumn("n", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    a = sorted((r["user_id"], r["t"], r["v"], r["prev_v"], r["is_start"], r["run_no"]) for r in got.collect())
    b = sorted((r["user_id"], r["t"], r["v"], r["p"], bool(r["s"]), r["n"]) for r in plain.collect())
    assert a == b


@settings(max_examples=6, deadline=None)
@given(st.data())
def test_as_of_equals_plain_search(spark, data):
    from geopulse.operators.timeline import as_of

    key, time = st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(0, 300))
    facts = data.draw(st.lists(st.tuples(key, st.integers(0, 300), st.integers(0, 3)), max_size=60, unique=True))
    lookups = data.draw(st.lists(st.tuples(key, time, st.integers(0, 9)), max_size=60))
    f = spark.createDataFrame([(k, t, rank, f"{k} {t} {rank}") for k, t, rank in facts], "k int, t long, rank int, v string")
    q = spark.createDataFrame(lookups, "k int, t long, n int")
    found = as_of(f, q, ["k"], ["t", "rank"], "v", span=F.floor(F.col("t") / 50)).collect()

    def last(k, t):
        known = [] if k is None or t is None else [x for x in facts if x[0] == k and x[1] <= t]
        return "{} {} {}".format(*max(known, key=lambda x: x[1:])) if known else ""

    assert sorted((str(r["k"]), str(r["t"]), r["n"], r["v"] or "") for r in found) == sorted((str(k), str(t), n, last(k, t)) for k, t, n in lookups)
