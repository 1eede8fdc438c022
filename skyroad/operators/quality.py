"""Table constraints as queries: keys, references, types, lengths and NULLs.

A relational database enforces these on insert. Parquet tables do not, so
each constraint becomes a query that returns its violations; loads run the
queries first and refuse what they report. All checks are aggregates or
anti-joins, so they run distributed and combine map-side before shuffling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def primary_key_check(df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Key values that break a primary key.

    ``null`` when any key column is NULL (one row per such key value),
    ``repeated`` when a key value is on more than one row, and, when the
    stored table is given, ``exists`` for keys already stored.
    ``row_count`` is the number of batch rows carrying the value.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    violations = counts.withColumn(
        "violation",
        F.when(any_null, F.lit("null")).when(F.col("row_count") > 1, F.lit("repeated")),
    )
    if existing is not None:
        stored = existing.select(*keys).distinct().withColumn("_stored", F.lit(True))
        violations = violations.join(stored, list(keys), "left").withColumn(
            "violation",
            F.coalesce(F.col("violation"), F.when(F.col("_stored"), F.lit("exists"))),
        ).drop("_stored")
    return violations.filter(F.col("violation").isNotNull()).select(*keys, "violation", "row_count")


def foreign_key_check(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key; repeats stay."""
    parent_keys = parent.select(F.col(pk).alias("_pk")).distinct()
    referenced = child.filter(F.col(fk).isNotNull())
    return referenced.join(parent_keys, referenced[fk] == parent_keys["_pk"], "left_anti")


# -- text fields against declared types ---------------------------------------------

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\+00:00\z"


def typed_value(raw: Column, data_type: T.DataType) -> Column:
    """Cast checked text to its declared type; NULL when it does not conform.

    Integers accept an optional sign and digits only; decimals at most as many
    integer and fractional digits as their type has; booleans ``true`` and ``false``
    in any case; timestamps the UTC form ``2025-09-22 03:14:24[.ffffff]+00:00``
    naming a real instant.
    """
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast(data_type))
    if isinstance(data_type, T.DecimalType):
        whole, fraction = data_type.precision - data_type.scale, data_type.scale
        return F.when(raw.rlike(rf"^[+-]?[0-9]{{1,{whole}}}(\.[0-9]{{1,{fraction}}})?\z"), raw.try_cast(data_type))
    if isinstance(data_type, T.BooleanType):
        return F.when(F.lower(raw).isin("true", "false"), F.lower(raw) == "true")
    if isinstance(data_type, T.TimestampType):
        return F.when(raw.rlike(_TIMESTAMP_TEXT), raw.try_cast(T.TimestampType()))
    return raw


def field_failure(raw: Column, data_type: T.DataType, max_length: int | None) -> Column:
    """``type``, ``length`` or NULL for one text field; empty and NULL never fail."""
    filled = raw.isNotNull() & (raw != F.lit(""))
    if isinstance(data_type, T.StringType):
        if max_length is None:
            return F.lit(None).cast("string")
        return F.when(filled & (F.char_length(raw) > max_length), F.lit("length"))
    return F.when(filled & typed_value(raw, data_type).isNull(), F.lit("type"))


def column_type_check(
    text: DataFrame,
    schema: T.StructType,
    limits: Mapping[str, int],
    id_columns: Sequence[str] = ("file_name",),
) -> DataFrame:
    """One row per failing text field: ids, column_name, raw_value, violation.

    Each row's failures are gathered into an array and exploded, so the check
    is one narrow pass over the text, whatever the number of columns.
    """
    failures = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f.name).alias("raw_value"),
            field_failure(F.col(f.name), f.dataType, limits.get(f.name)).alias("violation"),
        )
        for f in schema.fields
    ]
    found = F.filter(F.array(*failures), lambda s: s.getField("violation").isNotNull())
    return (
        text.select(*id_columns, F.explode(found).alias("f"))
        .select(*id_columns, "f.column_name", "f.raw_value", "f.violation")
    )


def typed_rows(
    text: DataFrame,
    schema: T.StructType,
    keep: Sequence[str] = ("file_name",),
    blank_is_null: bool = True,
) -> DataFrame:
    """Text fields cast to their declared types.

    Empty text and NULL become NULL; with ``blank_is_null=False`` string
    columns keep an empty string as it is.
    """
    cols = []
    for f in schema.fields:
        raw = F.col(f.name)
        if isinstance(f.dataType, T.StringType) and not blank_is_null:
            cols.append(raw.alias(f.name))
            continue
        blank = raw.isNull() | (raw == F.lit(""))
        cols.append(F.when(~blank, typed_value(raw, f.dataType)).cast(f.dataType).alias(f.name))
    return text.select(*keep, *cols)


# -- NULL profile ------------------------------------------------------------------


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and NULLs per column of a table, from one aggregate pass."""
    columns = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(columns)]
    )
    return counts.select(F.col("_rows").alias("row_count"), F.explode(pairs).alias("p")).select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column_name").alias("column_name"),
        "row_count",
        F.col("p.null_count").alias("null_count"),
        (F.col("p.null_count") / F.col("row_count")).cast("double").alias("null_share"),
    )
