"""Learned traffic models: typical segment speeds and a road-closure classifier.

Both train and score as Spark jobs. The speed model is a small table of
robust statistics (medians minimise absolute error) per segment and per hour
of day, computed with mergeable quantile sketches; the closure model is a
logistic regression fitted with Spark ML over standardised speed, time and
confidence features.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroad.functions import utc_hour
from skyroad.plans.traffic_facts import distinct_rows, segment_readings
from skyroad.schemas import TRAFFIC_SEGMENT
from skyroad.session import prepare
from skyroad.sources.tables import read_table

EXTRACTED = "extraction_timestamp_utc"
# Readings from this instant on form the last week of September 2025, which is forecast.
FORECAST_FROM = "2025-09-24 00:00:00"


def _median(c: Column) -> Column:
    return F.percentile_approx(c.cast("double"), 0.5, 10_000)


def speed_forecast(readings: DataFrame, coords: DataFrame, forecast_from: str = FORECAST_FROM) -> DataFrame:
    """Predict the current speed of readings from ``forecast_from`` on.

    Learned from earlier readings only: each segment's median ratio of current
    to free-flow speed, and a pooled hour-of-day factor (the median ratio in
    that UTC hour over the overall median ratio). A test reading's prediction
    is its own free-flow speed times its segment's ratio times its hour's
    factor; unseen segments use the overall ratio, and readings without a
    free-flow speed use their segment's (or the overall) median speed.
    Test readings contribute nothing but segment, road class, free-flow
    values and time.
    """
    start = dt.datetime.fromisoformat(forecast_from).replace(tzinfo=dt.timezone.utc)
    usable = segment_readings(readings, coords).filter(F.col("currentspeed").isNotNull())
    ffs = F.col("freeflowspeed").cast("double")
    usable = usable.withColumn("hour_of_day", utc_hour(EXTRACTED)).withColumn(
        "ratio", F.when(ffs > 0, F.col("currentspeed").cast("double") / ffs)
    )
    train = usable.filter(F.col(EXTRACTED) < F.lit(start))
    test = usable.filter(F.col(EXTRACTED) >= F.lit(start)).drop("currentspeed", "ratio", "roadclosure",
                                                                  "currenttraveltime")
    segment = train.groupBy(*TRAFFIC_SEGMENT).agg(
        _median(F.col("ratio")).alias("segment_ratio"), _median(F.col("currentspeed")).alias("segment_speed")
    )
    # One row of global medians: a constant of the model, not data.
    overall = train.agg(_median(F.col("ratio")).alias("r"), _median(F.col("currentspeed")).alias("s")).collect()[0]
    overall_ratio = F.lit(overall["r"]).cast("double")
    overall_speed = F.lit(overall["s"]).cast("double")
    hourly = train.groupBy("hour_of_day").agg((_median(F.col("ratio")) / overall_ratio).alias("hour_factor"))
    scored = test.join(segment, TRAFFIC_SEGMENT, "left").join(hourly, "hour_of_day", "left")
    base = F.coalesce(
        F.when(ffs > 0, ffs * F.coalesce(F.col("segment_ratio"), overall_ratio)),
        F.col("segment_speed"),
        overall_speed,
    )
    prediction = base * F.coalesce(F.col("hour_factor"), F.lit(1.0))
    return scored.select("id", EXTRACTED, prediction.cast("double").alias("predicted_speed"))


# -- closure classifier --------------------------------------------------------------

FEATURES = [
    "f_speed", "f_freeflow", "f_ratio", "f_travel", "f_freetravel", "f_travel_ratio", "f_confidence",
    "f_frc", "f_hour", "f_speed_missing", "f_ratio_missing", "f_travel_missing", "f_confidence_missing",
]


def closure_features(readings: DataFrame) -> DataFrame:
    """Numeric features of a reading; missing values become 0 plus a missing flag."""
    cs, ffs = F.col("currentspeed").cast("double"), F.col("freeflowspeed").cast("double")
    ctt, fftt = F.col("currenttraveltime").cast("double"), F.col("freeflowtraveltime").cast("double")
    ratio = F.when(ffs > 0, cs / ffs)
    travel_ratio = F.when(ctt > 0, fftt / ctt)
    frc = F.regexp_extract(F.col("frc"), r"(\d+)", 1)
    return readings.select(
        "*",
        F.coalesce(cs, F.lit(0.0)).alias("f_speed"),
        F.coalesce(ffs, F.lit(0.0)).alias("f_freeflow"),
        F.coalesce(ratio, F.lit(0.0)).alias("f_ratio"),
        F.coalesce(ctt, F.lit(0.0)).alias("f_travel"),
        F.coalesce(fftt, F.lit(0.0)).alias("f_freetravel"),
        F.coalesce(travel_ratio, F.lit(0.0)).alias("f_travel_ratio"),
        F.coalesce(F.col("confidence").cast("double"), F.lit(0.0)).alias("f_confidence"),
        F.coalesce(F.when(frc != "", frc.cast("double")), F.lit(-1.0)).alias("f_frc"),
        utc_hour(EXTRACTED).cast("double").alias("f_hour"),
        cs.isNull().cast("double").alias("f_speed_missing"),
        ratio.isNull().cast("double").alias("f_ratio_missing"),
        travel_ratio.isNull().cast("double").alias("f_travel_missing"),
        F.col("confidence").isNull().cast("double").alias("f_confidence_missing"),
    )


def closure_classifier(readings: DataFrame, test_suffixes: tuple[str, ...] = ("0", "1", "2")) -> DataFrame:
    """Score held-out readings with the probability of a road closure.

    Labelled distinct readings whose id ends in one of ``test_suffixes`` are
    held out and scored; the rest train a standardised logistic regression.
    """
    labelled = closure_features(distinct_rows(readings).filter(F.col("roadclosure").isNotNull()))
    held_out = F.lower(F.substring(F.col("id"), -1, 1)).isin(*test_suffixes)
    train = labelled.filter(~held_out).withColumn("label", F.col("roadclosure").cast("double"))
    test = labelled.filter(held_out)
    # The optimiser passes over the training rows many times; keep them
    # (memory, spilling to disk) instead of re-reading and re-deduplicating.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(test)
    return scored.select("id", EXTRACTED, vector_to_array("probability")[1].alias("p_closure"))


# -- runs over a data folder ------------------------------------------------------------


def speed_forecast_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted speeds for the last week of readings, learned from earlier weeks."""
    prepare(spark)
    return speed_forecast(read_table(spark, tables_dir, "raw_traffic"), read_table(spark, tables_dir, "raw_coord"))


def closure_classifier_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closure probabilities of held-out readings from a classifier trained on the rest."""
    prepare(spark)
    return closure_classifier(read_table(spark, tables_dir, "raw_traffic"))
