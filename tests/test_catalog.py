"""Catalog tables are created once, partitioned by day, and stamp load time by default."""

from __future__ import annotations

from skyroad.plans.ingest import weather_hourly_ingest_job
from skyroad.sources.catalog import TABLES, create_tables, table_location


def test_ingested_rows_are_read_through_the_catalog(spark, sf_small, tmp_path):
    create_tables(spark, "skyroad_staging_test", str(tmp_path / "tables"))
    table = "skyroad_staging_test.raw_weather_data"
    location = table_location(spark, table)
    weather_hourly_ingest_job(spark, f"{sf_small}/weather_payloads.parquet", location, str(tmp_path / "tables" / "rejects"))
    spark.sql(f"MSCK REPAIR TABLE {table}")
    assert spark.table(table).count() == spark.read.parquet(location).count() > 0


def test_create_tables_is_idempotent_and_stamps_load_time(spark, tmp_path):
    root = str(tmp_path / "catalog")
    first = create_tables(spark, "skyroad_catalog_test", root)
    again = create_tables(spark, "skyroad_catalog_test", str(tmp_path / "elsewhere"))
    assert first == again and len(first) == len(TABLES) == 6
    assert table_location(spark, "skyroad_catalog_test.weather_facts_daily").endswith("/catalog/weather_facts_daily")
    spark.sql(
        "INSERT INTO skyroad_catalog_test.weather_facts_daily (country, city_name, record_date, record_day) "
        "VALUES ('XX', 'Made-up city', DATE'2025-09-01', DATE'2025-09-01')"
    )
    row = spark.table("skyroad_catalog_test.weather_facts_daily").collect()[0]
    assert row.load_timestamp is not None and row.avg_temp is None
    partitions = [r[0] for r in spark.sql("SHOW PARTITIONS skyroad_catalog_test.weather_facts_daily").collect()]
    assert partitions == ["record_day=2025-09-01"]
