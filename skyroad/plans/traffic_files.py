"""Loading landed traffic files: a file of readings and the file of their vertices.

The two files of a fetch are loaded together or not at all. One bad field, a reading
that is already known, or a vertex without a reading refuses the whole pair, and the
reason is kept. Nothing in the landing folder is changed: the table of loaded files
tells its owner what can be deleted, and a later run passes over them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroad import schemas
from skyroad.operators.quality import field_failure, typed_rows
from skyroad.plans.loads import under_reading_days
from skyroad.session import as_timestamp, prepare, work_dir
from skyroad.sources.batches import publish, read_batches
from skyroad.sources.landing import read_traffic_landing
from skyroad.sources.reading_ids import IDS, find_stored, ids_of, ids_path
from skyroad.sources.tables import read_table

_UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_FILE = T.StructType([T.StructField("file_name", T.StringType())])


def _filled(text: DataFrame, columns: list[str]) -> DataFrame:
    """Empty fields as NULL, and identical rows once."""
    return text.select("file_name", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns]).dropDuplicates()


def _bad_field(schema: T.StructType, uuid_column: str) -> Column:
    """Whether any field of a row breaks its type or length."""
    failures = [field_failure(F.col(f.name), f.dataType, schemas.TRAFFIC_STRING_LIMITS.get(f.name)).isNotNull()
                for f in schema.fields if f.name != uuid_column]
    return reduce(Column.__or__, failures) | F.coalesce(~F.col(uuid_column).rlike(_UUID), F.lit(False))


def _reading_file(vertex_file: Column) -> Column:
    return F.replace(vertex_file, F.lit("_coord_traffic_"), F.lit("_main_traffic_"))


def pair_problems(readings: DataFrame, vertices: DataFrame, stored: DataFrame) -> DataFrame:
    """``file_name`` of each refused reading file with a ``reason``, one row per reason.

    Takes landed text with NULL for empty fields, and the stored ids in lower case.
    """
    def reason(rows: DataFrame, text: str) -> DataFrame:
        return rows.select("file_name", F.lit(text).alias("reason"))

    keys = readings.groupBy("file_name", F.lower("id").alias("id")).agg(F.count(F.lit(1)).alias("times"))
    first = keys.groupBy("id").agg(F.min("file_name").alias("first_file"))
    partners = vertices.select(_reading_file(F.col("file_name")).alias("file_name"), *schemas.RAW_COORD_COLUMNS)
    references = partners.filter("traffic_data_id is not null").select(
        "file_name", F.lower("traffic_data_id").alias("id")).distinct()
    unknown = references.join(keys.filter("id is not null"), ["file_name", "id"], "left_anti")
    found = [
        reason(readings.join(partners.select("file_name").distinct(), "file_name", "left_anti"), "missing_vertex_file"),
        reason(readings.filter(_bad_field(schemas.RAW_TRAFFIC, "id")), "bad_reading_field"),
        reason(partners.filter(_bad_field(schemas.RAW_COORD, "traffic_data_id")), "bad_vertex_field"),
        reason(keys.filter("id is null"), "null_id"),
        reason(keys.filter("id is not null and times > 1"), "repeated_id"),
        reason(keys.join(stored, "id", "left_semi"), "stored_id"),
        reason(keys.join(first, "id").filter("file_name > first_file"), "id_in_earlier_file"),
        reason(unknown.join(stored, "id", "left_anti"), "unknown_reading"),
        reason(partners.join(readings.select("file_name").distinct(), "file_name", "left_anti"), "missing_reading_file"),
    ]
    return reduce(DataFrame.unionAll, found).distinct()


def load_pairs(readings: DataFrame, vertices: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed readings and vertices of the accepted pairs, with their file names, and the problems of the others.

    ``readings`` and ``vertices`` are landed text, ``stored`` has the ``id`` of every reading
    stored before that the pairs may name, in lower case.
    """
    readings, vertices = _filled(readings, schemas.RAW_TRAFFIC_COLUMNS), _filled(vertices, schemas.RAW_COORD_COLUMNS)
    problems = pair_problems(readings, vertices, stored)
    refused = problems.select("file_name").distinct()
    loaded = typed_rows(readings, schemas.RAW_TRAFFIC).withColumn("id", F.lower("id")).join(refused, "file_name", "left_anti")
    placed = typed_rows(vertices, schemas.RAW_COORD).withColumn("traffic_data_id", F.lower("traffic_data_id")).withColumn(
        "reading_file", _reading_file(F.col("file_name")))
    kept = placed.join(refused.withColumnRenamed("file_name", "reading_file"), "reading_file", "left_anti")
    return loaded, kept, problems


def traffic_csv_load(readings: DataFrame, vertices: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per reading of the accepted pairs, with how many ``vertices`` its partner file has for it."""
    loaded, kept, _ = load_pairs(readings, vertices, stored)
    counts = kept.filter("traffic_data_id is not null").groupBy(
        F.col("reading_file").alias("file_name"), F.col("traffic_data_id").alias("id")).agg(F.count(F.lit(1)).alias("vertices"))
    return loaded.join(counts, ["file_name", "id"], "left").select(
        "file_name", *schemas.RAW_TRAFFIC_COLUMNS, F.coalesce("vertices", F.lit(0)).alias("vertices"))


def traffic_csv_load_job(spark: SparkSession, landing_path: str, readings_path: str, vertices_path: str, files_path: str,
                         refused_path: str, batch_id: str | None = None, run_ts=None) -> dict:
    """Load the pairs of a landing folder that no earlier run has loaded.

    Readings, vertices, the names of loaded files and the problems of refused ones become
    visible together. A refused pair is judged again by the next run, as its partner may
    have landed by then. Runs must not overlap.
    """
    prepare(spark)
    batch = f"{batch_id or 'traffic_csv_' + as_timestamp(run_ts).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    known, stored = read_batches(spark, {files_path: _FILE, ids_path(readings_path): IDS}, may_be_missing=True)
    readings, vertices = (text.join(known.select("file_name"), "file_name", "left_anti")
                          for text in read_traffic_landing(spark, landing_path))
    named = readings.select(F.lower("id").alias("id")).unionAll(vertices.select(F.lower("traffic_data_id")))
    scratch = work_dir(spark, "traffic-files")
    # The checks and the tables to write all read these copies, not the landing folder.
    for name, rows in (("readings", readings), ("vertices", vertices), ("stored", find_stored(stored, named))):
        rows.write.parquet(f"{scratch}/{name}")
    readings, vertices, stored = (spark.read.parquet(f"{scratch}/{name}") for name in ("readings", "vertices", "stored"))
    loaded, kept, problems = load_pairs(readings, vertices, stored)
    loaded = loaded.withColumn("ext_date", F.to_date("extraction_timestamp_utc"))
    days = loaded.select("id", "ext_date").unionAll(stored.groupBy("id").agg(F.min("ext_date").alias("ext_date")))
    files = loaded.select("file_name").unionAll(kept.select("file_name")).distinct()
    publish(spark, batch, {
        vertices_path: (under_reading_days(kept, days), "ext_date"), readings_path: (loaded.drop("file_name"), "ext_date"),
        files_path: (files, None), refused_path: (problems, None), **ids_of(loaded, readings_path)})
    return {"batch_id": batch, "readings": readings_path, "vertices": vertices_path, "files": files_path}


def traffic_csv_load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the landed traffic file pairs that pass every check."""
    stored = read_table(spark, tables_dir, "raw_traffic").select(F.lower("id").alias("id"))
    return traffic_csv_load(read_table(spark, tables_dir, "traffic_landing"), read_table(spark, tables_dir, "coord_landing"), stored)
