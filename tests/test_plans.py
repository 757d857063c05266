"""Plan shape of the marts: pushed window filters, pruned columns, no all-pairs joins and no
Python evaluation."""

import os
import re

import pytest

from builders import TOWNS, message, raw_events
from geopulse.plans import  zones
from geopulse.sources.cities import RAW_CITY_SCHEMA


def test_words_are_told_apart_by_more_tasks_in_larger_logs(spark, tmp_path, monkeypatch):
    said = [message(user, "2022-03-01 10:00:00", "Alpha", message="rain and Rain") for user in range(60)]
    raw_events(spark, said).write.parquet(f"{tmp_path}/geo_events.parquet")
    spark.createDataFrame(TOWNS, RAW_CITY_SCHEMA).write.parquet(f"{tmp_path}/geo_cities.parquet")
    monkeypatch.setattr(zones, "TASK_MESSAGES", 2)
    found = zones.trending_words(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(city#\d+, week#\d+, message_from#\d+L, 30\)", plan)
    assert [(r["word"], r["senders"]) for r in found.orderBy("rank").collect()] == [("and", 60), ("rain", 60)]
