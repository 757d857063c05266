"""Approximate jobs against exact answers; refresh, backfill and clean-load behaviour."""

import math
import os

import pytest
from pyspark.sql import functions as F

from geopulse.operators import social
from geopulse.plans import common, quality, zones


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_zone_senders_within_five_percent(spark, root):
    approx = zones.approx_zone_senders(spark, root).toPandas().set_index(["month", "week", "city"])
    located = common.located_messages(common.events(spark, root), common.cities(spark, root))
    exact_w = located.groupBy(
        F.trunc(F.to_date("ts"), "month").alias("month"), F.trunc(F.to_date("ts"), "week").alias("week"), "city"
    ).agg(F.count_distinct("user_id").alias("n")).toPandas().set_index(["month", "week", "city"])
    assert len(approx) == len(exact_w)
    for k, row in exact_w.iterrows():
        assert abs(approx.loc[k, "week_senders"] - row.n) <= 0.05 * row.n


def test_approx_quantiles_ranks_within_one_percent(spark, root):
    got = zones.approx_activity_quantiles(spark, root).toPandas().set_index("city")
    from geopulse.operators.nearest import nearest_city

    ev = common.events(spark, root).where("event_type = 'message' AND message_from IS NOT NULL")
    per = nearest_city(ev.select("message_from", "lat", "lon"), common.cities(spark, root)).groupBy(
        "city", "message_from").count().toPandas()
    for city, grp in per.groupby("city"):
        counts = sorted(grp["count"])
        n = len(counts)
        assert got.loc[city, "users"] == n and got.loc[city, "max"] == counts[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(counts) if v == got.loc[city, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1


def test_stratified_sample_shares(spark, root):
    sample = quality.town_stratified_sample(spark, root, fraction=0.05).toPandas()
    from geopulse.operators.nearest import nearest_city

    counts = nearest_city(common.events(spark, root).select("lat", "lon"), common.cities(spark, root)).groupBy(
        "city").count().toPandas().set_index("city")["count"]
    per = sample.groupby("city").size()
    for city, n in counts.items():
        mean = 0.05 * n
        bound = max(4 * math.sqrt(mean * 0.95), 4)
        assert abs(per.get(city, 0) - mean) <= bound


def test_clean_load_rejects_and_deduplicates(spark, scratch):
    import builders as B

    # Made-up rows for the test, some deliberately malformed (bad time text, id, kind, latitude).
    rows = [
        B.message(1, "2022-03-01 10:00:00", "Alpha", to=2),
        B.message(1, "2022-03-01 10:00:00", "Alpha", to=2),
        B.event("message", "2022-03-01 10:00:00", -30.0, 150.0, landed="2022-03-02", message_from=1, message_to=2),
        B.event("message", "03/01/2022", -30.0, 150.0, landed="2022-03-01", message_from=3),
        B.event("subscription", "2022-03-01 11:00:00", -30.0, 150.0, user="x12", subscription_channel=5),
        B.event("like", "2022-03-01 11:00:00", -30.0, 150.0),
        B.event("message", "2022-03-01 12:00:00", -91.0, 150.0, message_from=4),
    ]
    clean, rejected = quality.clean_events(B.raw_events(spark, rows))
    got = clean.collect()
    assert len(got) == 1 and got[0]["landing_date"].isoformat() == "2022-03-01" and got[0]["actor"] == 1
    reasons = sorted(r["reject_reason"] for r in rejected.collect())
    assert reasons == ["bad datetime", "bad event_type", "bad user id", "lat out of range"]
