"""The town dimension.

Towns arrive as text, as a header-only CSV read gives them: ``id;city;lat;lng;timezone`` with
a decimal comma in the coordinates. Parsing is a Spark projection; a coordinate that does not
parse or lies off the globe fails the job through ``raise_error`` rather than yielding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_CITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lng", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)


def read_raw_cities(spark: SparkSession, path: str) -> DataFrame:
    """Town table as text. ``.csv`` paths are read as semicolon CSV with a header."""
    if path.lower().rstrip("/").endswith(".csv"):
        return spark.read.csv(path, schema=RAW_CITY_SCHEMA, sep=";", header=True, encoding="UTF-8")
    raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).cast("string").alias(f.name) for f in RAW_CITY_SCHEMA.fields])


def _decimal_comma(col: str, low: float, high: float) -> F.Column:
    text = F.trim(F.col(col))
    value = F.translate(text, ",", ".").try_cast("double")
    bad = value.isNull() | (value < low) | (value > high) | F.isnan(value)
    message = F.concat(
        F.lit(f"town table: bad {col} '"), F.coalesce(text, F.lit("NULL")), F.lit("' for id "),
        F.coalesce(F.col("id"), F.lit("NULL")),
    )
    return F.when(bad, F.raise_error(message)).otherwise(value)


def normalize_cities(raw: DataFrame) -> DataFrame:
    """``city_id int, city, lat double, lon double, timezone``; fails on a bad coordinate or id."""
    city_id = F.trim(F.col("id")).try_cast("int")
    return raw.select(
        F.when(city_id.isNull(), F.raise_error(F.concat(F.lit("town table: bad id '"),
                                                         F.coalesce(F.col("id"), F.lit("NULL")),
                                                         F.lit("'"))))
        .otherwise(city_id).alias("city_id"),
        F.col("city"),
        _decimal_comma("lat", -90.0, 90.0).alias("lat"),
        _decimal_comma("lng", -180.0, 180.0).alias("lon"),
        F.col("timezone"),
    )


def load_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the town table."""
    return normalize_cities(read_raw_cities(spark, path))
