"""Geopulse: location analytics for a social network's geotagged event log, on Spark.

The library turns a date-partitioned log of messages, reactions and subscriptions plus a
table of towns into marts and reports: where each user is and lives, how active each
town is, who should be introduced to whom, and how the contact graph is shaped.

Layout:

* ``geopulse.functions`` - Column expressions (distance, time zones, ids).
* ``geopulse.sources`` - readers for the event log, town table and refresh requests, and
  the dated Parquet sink.
* ``geopulse.operators`` - DataFrame-to-DataFrame building blocks (nearest town,
  timelines, streaks, radius join, graph algorithms).
* ``geopulse.plans`` - the jobs: each takes ``(spark, root, **params)`` where ``root`` is a
  folder holding ``geo_events``, ``geo_cities`` and ``mart_requests``.
* ``geopulse.streaming`` - Structured Streaming jobs over the landing-day log.
"""

__version__ = "0.1.0"
