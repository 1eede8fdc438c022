"""Catalog tables for staging and facts, created if absent.

Each table is a Parquet table at an explicit location, partitioned by the day
column the jobs prune on; fact tables stamp ``load_timestamp`` with the
current time when an insert leaves it out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from skyroad import schemas

# Table name -> (schema, partition columns as the jobs write them).
TABLES = {
    "raw_weather_data": (schemas.RAW_WEATHER, {"obs_date": "date", "batch_id": "string"}),
    "raw_traffic_data": (schemas.RAW_TRAFFIC, {"ext_date": "date", "batch_id": "string"}),
    "raw_coord_data": (schemas.RAW_COORD, {"ext_date": "date", "batch_id": "string"}),
    "weather_facts_every_3h": (schemas.WEATHER_FACTS_3H, {"record_day": "date"}),
    "weather_facts_daily": (schemas.WEATHER_FACTS_DAILY, {"record_day": "date"}),
    "traffic_facts_every_3h": (schemas.TRAFFIC_FACTS, {"record_day": "date"}),
}


def _column_ddl(field: T.StructField) -> str:
    ddl = f"`{field.name}` {field.dataType.simpleString()}"
    if field.name == "load_timestamp":
        ddl += " DEFAULT current_timestamp()"
    return ddl


def create_tables(spark: SparkSession, namespace: str, root: str) -> list[str]:
    """Create the namespace and the six tables under ``root`` unless they exist."""
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{root}'")
    created = []
    for name, (schema, partitions) in TABLES.items():
        columns = ", ".join([*(_column_ddl(f) for f in schema.fields), *(f"`{c}` {t}" for c, t in partitions.items())])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{root}/{name}'"
        )
        created.append(f"{namespace}.{name}")
    return created


def table_location(spark: SparkSession, qualified: str) -> str:
    """The storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")
