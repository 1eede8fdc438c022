"""Road segments recovered from geometry: readings that share a vertex position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.operators.graph import membership_components, with_component_size
from skyroad.session import prepare
from skyroad.sources.tables import read_table


def segment_network_components(coords: DataFrame) -> DataFrame:
    """Per reading id: its component (smallest id) and the component's size.

    Ids are linked when one of their vertices has exactly the same latitude
    and longitude; an id sharing no position is a component of its own.
    """
    ids = coords.filter(F.col("traffic_data_id").isNotNull())
    positioned = ids.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    members = positioned.select("traffic_data_id", "latitude", "longitude")
    linked = membership_components(members, "traffic_data_id", ["latitude", "longitude"])
    # Ids whose vertices all lack a position still form components of one.
    lonely = ids.select("traffic_data_id").distinct().join(linked, "traffic_data_id", "left_anti").select(
        "traffic_data_id", F.col("traffic_data_id").alias("component")
    )
    return with_component_size(linked.unionByName(lonely), "traffic_data_id")


def segment_network_components_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of readings sharing vertex positions."""
    prepare(spark)
    return segment_network_components(read_table(spark, tables_dir, "raw_coord"))
