"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory). Tables with a declared schema are read with it, so
column pruning and filter pushdown reach the Parquet scan and a drifted file
fails at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyroad import schemas
from skyroad.session import prepare

DECLARED = {
    "weather_payloads": schemas.WEATHER_ENVELOPE,
    "traffic_payloads": schemas.TRAFFIC_ENVELOPE,
    "raw_weather": schemas.RAW_WEATHER,
    "raw_traffic": schemas.RAW_TRAFFIC,
    "raw_coord": schemas.RAW_COORD,
    "weather_facts_3h_stored": schemas.WEATHER_FACTS_3H,
    "weather_facts_daily_stored": schemas.WEATHER_FACTS_DAILY,
    "traffic_facts_stored": schemas.TRAFFIC_FACTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a data folder with its declared schema."""
    prepare(spark)
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The whole table, unordered, as a dashboard reads it."""
    return read_table(spark, folder, name)


def raw_weather_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The weather staging table, whole, as the weather dashboard loads it."""
    return table_scan(spark, folder, "raw_weather")
