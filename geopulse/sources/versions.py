"""Tables kept up to date in parts, with one commit for each update.

An update writes its rows to new folders and then adds a line to the log, which names them. Readers
follow the log, so an update that stopped half-way is never seen, nothing that is in use is ever
overwritten, and the next run simply does the update again in folders of its own.

A table may hold several rows for a key, from different updates; :func:`latest` takes the newest.
Every ``merge_after`` updates a commit with the merged rows replaces all parts before it, which bounds
the number of parts that a reader opens.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.sources.sinks import read_existing

LOG = "number int, part string, replaces boolean, days array<date>"
NUMBER = "__number"


@dataclass
class Versions:
    """The tables of one job below ``root``."""

    spark: SparkSession
    root: str

    def log(self) -> list:
        """All commits in order: as many as there were updates."""
        found = read_existing(self.spark, f"{self.root}/_log", LOG)
        return [] if found is None else sorted(found.collect(), key=lambda c: c["number"])

    def days(self) -> set[dt.date]:
        """The landing days that are merged."""
        return {day for c in self.log() for day in c["days"]}

    def write(self, df: DataFrame, table: str, part: str, by: Sequence[str] = ()) -> None:
        df.write.partitionBy(*by).parquet(f"{self.root}/{table}/{part}")

    def commit(self, part: str, days: Sequence[dt.date] = (), replaces: bool = False) -> None:
        """Make the tables' folders ``part`` count. Written as one file, so it is there or it isn't."""
        number = max((c["number"] for c in self.log()), default=0) + 1
        self.spark.createDataFrame([(number, part, replaces, list(days))], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def parts(self) -> list[tuple[int, str]]:
        """Number and name of the parts in use."""
        log = self.log()
        start = max((i for i, c in enumerate(log) if c["replaces"]), default=0)
        return [(c["number"], c["part"]) for c in log[start:]]

    def read(self, table: str, schema: str, *further: tuple[int, str]) -> DataFrame:
        """All rows of the parts in use and of ``further`` ones, with the number of their update."""
        read = self.spark.read.schema(schema)
        found = [read.parquet(f"{self.root}/{table}/{part}").withColumn(NUMBER, F.lit(n)) for n, part in [*self.parts(), *further]]
        return reduce(DataFrame.unionByName, found, self.spark.createDataFrame([], f"{schema}, {NUMBER} int"))


def new_part() -> str:
    return uuid.uuid4().hex


def latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each key the rows' values from its newest update."""
    others = [c for c in rows.columns if c not in key and c != NUMBER]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*others), NUMBER).alias("__row")).select(*key, "__row.*")
