"""Open-ended analytics jobs: held-out accuracy against simple baselines and invariants."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.operators import mobility, social
from geopulse.plans import common, models


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_next_city_beats_chance_on_held_out_moves(spark, root):
    located = common.located_messages(common.events(spark, root), common.cities(spark, root))
    train = located.where(F.col("ts") < F.lit("2022-03-10").cast("timestamp_ntz"))
    test = located.where(F.col("ts") >= F.lit("2022-03-10").cast("timestamp_ntz"))
    model = models.transition_model(train)
    sums = model.groupBy("from_city").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
    moves = mobility.city_transitions(test)
    held = mobility.visit_steps(test).where(F.col("is_start") & F.col("prev_city").isNotNull()).select(
        F.col("prev_city").alias("from_city"), F.col("city").alias("actual")
    )
    best = model.where("rank = 1").select("from_city", F.col("to_city").alias("guess"))
    scored = held.join(best, "from_city")
    total = scored.count()
    hits = scored.where(F.col("guess") == F.col("actual")).count()
    n_towns = common.cities(spark, root).count()
    assert moves.count() > 0 and total > 50
    assert hits / total > 3.0 / (n_towns - 1)


def test_stationary_distribution_is_a_fixed_point(spark, root):
    located = common.located_messages(common.events(spark, root), common.cities(spark, root))
    trans = mobility.city_transitions(located).toPandas()
    pi = models.stationary_distribution(mobility.city_transitions(located)).toPandas()
    towns = sorted(set(trans.from_city) | set(trans.to_city))
    idx = {t: i for i, t in enumerate(towns)}
    p = np.zeros((len(towns), len(towns)))
    for r in trans.itertuples():
        p[idx[r.from_city], idx[r.to_city]] += r.transitions
    for i in range(len(towns)):
        p[i] = p[i] / p[i].sum() if p[i].sum() > 0 else 1.0 / len(towns)
    v = np.array([pi.set_index("city").share[t] for t in towns])
    assert v.sum() == pytest.approx(1.0, abs=1e-9)
    assert np.allclose(v @ p, v, atol=1e-9)


def test_channel_recommender_hits_held_out_subscriptions(spark, root):
    subs = social.subscriptions(common.events(spark, root)).toPandas()
    counts = subs.groupby("user_id").channel.count()
    keep = counts[counts >= 3].index
    held = subs[subs.user_id.isin(keep)].groupby("user_id").tail(1)
    train = subs.drop(held.index)
    train_df = spark.createDataFrame(train)
    recs = models.recommend_channels(models.fit_channel_factors(train_df), train_df, 10).toPandas()
    got = set(zip(recs.user_id, recs.channel))
    hit = np.mean([(u, c) in got for u, c in zip(held.user_id, held.channel)])
    chance = 10.0 / subs.channel.nunique()
    assert hit > 2 * chance


def test_home_inference_learns_known_homes(spark, root):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    cities = common.cities(spark, root)
    located = common.located_messages(common.events(spark, root), cities)
    towns = sorted(r["city"] for r in cities.select("city").collect())
    homes = mobility.home_city(mobility.city_streaks(mobility.daily_presence(located), 7), 7)
    data = models.home_features(located, towns).join(homes.select("user_id", "home_city"), "user_id")
    data = VectorAssembler(inputCols=[f"f{i}" for i in range(len(towns))], outputCol="features").transform(data)
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    indexer = StringIndexer(inputCol="home_city", outputCol="label", handleInvalid="keep").fit(train)
    model = LogisticRegression(maxIter=100, regParam=0.01, family="multinomial").fit(indexer.transform(train))
    scored = model.transform(indexer.transform(test))
    acc = scored.where(F.col("label") == F.col("prediction")).count() / max(1, scored.count())
    majority = test.groupBy("home_city").count().agg(F.max("count")).first()[0] / max(1, test.count())
    assert acc >= 0.6 and acc > majority


def test_busiest_fixed_position_sender_scores_highest(spark, root):
    scores = models.bot_account_detection(spark, root).orderBy(F.col("score").desc()).first()
    busiest = (
        common.events(spark, root).where("event_type = 'message' AND message_from IS NOT NULL")
        .groupBy("message_from").count().orderBy(F.col("count").desc()).first()["message_from"]
    )
    assert scores["user_id"] == busiest


def test_hotspots_are_dense_and_within_the_log(spark, root):
    clusters = models.location_clusters(spark, root, cell_km=0.5, min_points=20).collect()
    positioned = common.events(spark, root).where("lat IS NOT NULL AND lon IS NOT NULL").count()
    assert clusters
    assert all(c["events"] >= 20 * 1 for c in clusters)
    assert sum(c["events"] for c in clusters) <= positioned
    assert len({c["cluster_id"] for c in clusters}) == len(clusters)


def test_stationary_distribution_finds_moves_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [("Alpha", "Beta", 2), ("Beta", "Alpha", 1), ("Beta", "Gamma", 1)]
    moves = spark.createDataFrame(rows, "from_city string, to_city string, transitions long")
    shares = models.stationary_distribution(moves.mapInPandas(counted, moves.schema)).collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0) and len(shares) == 3
    assert seen.value == len(rows)
