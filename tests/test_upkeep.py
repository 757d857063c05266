"""Marts written by their own jobs, reloads, and rows at the edge of what jobs accept."""

import datetime as dt
import os
import threading

import builders as B
import pytest
from pyspark.sql import functions as F

from geopulse.plans import models, quality
from geopulse.sources.cities import RAW_CITY_SCHEMA


def write_root(spark, scratch, rows):
    root = os.path.join(scratch, "root")
    B.raw_events(spark, rows).write.parquet(f"{root}/geo_events.parquet")
    spark.createDataFrame(B.TOWNS, RAW_CITY_SCHEMA).write.parquet(f"{root}/geo_cities.parquet")
    return root


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_reload_of_a_day_without_positions_adds_nothing(spark, scratch):
    lost = dict(message_from=1, message="hi")
    rows = [B.event("message", "2022-03-01 10:00:00", None, None, landed=day, **lost) for day in ("2022-03-01", "2022-03-02")]
    root = write_root(spark, scratch, [*rows, B.message(2, "2022-03-02 10:00:00", "Alpha")])
    out = os.path.join(scratch, "clean")
    log = f"{root}/geo_events.parquet"
    quality.write_clean_events(spark, log, out)
    before = rows_of(spark.read.parquet(f"{out}/events"))
    quality.write_clean_events(spark, log, out, "2022-03-02")
    assert len(before) == 2 and rows_of(spark.read.parquet(f"{out}/events")) == before


def test_a_clockwork_sender_ranks_first(spark, scratch):
    start = dt.datetime(2022, 3, 1)
    clock = [B.message(99, str(start + dt.timedelta(minutes=10 * i)), "Alpha", to=i % 40) for i in range(400)]
    people = [B.message(u, str(start + dt.timedelta(minutes=(i * i * 97 + u * 531) % 40_000)), town, to=u + 1)
              for u in range(1, 30) for i, town in enumerate(["Alpha", "Beta", "Gamma"] * 4)]
    odd = [B.event("message", None, *B.CENTRES["Alpha"], message_from=200), B.event("message", "2022-03-01 10:00:00", None, None, message_from=201)]
    root = write_root(spark, scratch, clock + people + odd)
    scores = models.bot_account_detection(spark, root).orderBy(F.desc("score")).collect()
    assert scores[0]["user_id"] == 99 and {200, 201} <= {r["user_id"] for r in scores}
    assert all(r["score"] is not None for r in scores)


def test_a_line_of_dense_cells_is_one_hotspot(spark, scratch):
    line = [B.message(1, "2022-03-01 10:00:00", at=(-33.9 + 0.004 * i, 151.2)) for i in range(40) for _ in range(3)]
    root = write_root(spark, scratch, [*line, *[B.message(2, "2022-03-01 10:00:00", "Gamma")] * 3])
    assert sorted(r["events"] for r in models.location_clusters(spark, root, 0.5, 3).collect()) == [3, 120]


def test_recommendations_of_several_runs_are_made_side_by_side(spark, scratch, monkeypatch):
    import threading

    from geopulse.plans import incremental

    together = threading.Barrier(3, timeout=120)

    def recommend(events, cities, radius_km, run):
        together.wait()
        return spark.createDataFrame([(2, 1), (run.month + 2, 2)], "user_left long, user_right long")

    monkeypatch.setattr(incremental.common, "events", lambda *_: None)
    monkeypatch.setattr(incremental.common, "cities", lambda *_: None)
    monkeypatch.setattr(incremental.social, "recommend_friends", recommend)
    found = incremental.recommendation_history_merge(spark, "", scratch, "2022-02-20", "2022-03-27").collect()
    seen = {(r["user_left"], r["user_right"]): (str(r["first_run"]), str(r["last_run"]), r["runs"]) for r in found}
    assert seen == {(2, 1): ("2022-02-20", "2022-03-27", 6), (4, 2): ("2022-02-20", "2022-02-27", 2), (5, 2): ("2022-03-06", "2022-03-27", 4)}
