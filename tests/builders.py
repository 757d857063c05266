"""Small hand-built inputs for tests: raw event rows and town rows as the jobs receive them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.sources.cities import RAW_CITY_SCHEMA, normalize_cities
from geopulse.sources.events import EVENT_LOG_SCHEMA, flatten_events
import datetime as dt

# Three made-up towns used by the hand-built cases.
TOWNS = [
    ("1", "Alpha", "-30,0", "150,0", "Australia/Sydney"),
    ("2", "Beta", "-30,0", "151,0", "Australia/Brisbane"),
    ("3", "Gamma", "-35,0", "138,0", "Australia/Adelaide"),
]

CENTRES = {"Alpha": (-30.0, 150.0), "Beta": (-30.0, 151.0), "Gamma": (-35.0, 138.0)}


def towns(spark: SparkSession, rows=TOWNS) -> DataFrame:
    return normalize_cities(spark.createDataFrame(rows, RAW_CITY_SCHEMA))


def event(kind: str, when: str | None, lat: float | None, lon: float | None, landed: str | None = None,
          **fields) -> tuple:
    payload = {
        "message_id": None, "message_from": None, "message_to": None, "message_channel_to": None,
        "message": None, "reaction_from": None, "reaction_type": None, "subscription_channel": None,
        "user": None, "datetime": when,
    }
    payload.update(fields)
    day = landed or (when[:10] if when else "2022-03-01")
    return (payload, kind, lat, lon, dt.date.fromisoformat(day))


def message(sender: int, when: str, town: str | None = None, to: int | None = None, at=None, **kw) -> tuple:
    lat, lon = at if at is not None else CENTRES[town]
    return event("message", when, lat, lon, message_from=sender, message_to=to, **kw)


def raw_events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return flatten_events(raw_events(spark, rows))
