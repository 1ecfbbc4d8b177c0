"""A model of arrival delay: the chance that a flight arrives 15 or more
minutes late, learned from past flight records.

Features are what is known before departure: carrier, origin, destination,
scheduled departure hour, day of week, month and distance. The model is a
Spark ML pipeline (string indexing, one-hot encoding, logistic regression),
so fitting is distributed: category counts and gradient sums are aggregated
across the cluster and only the coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import parse_number, parse_whole
from tarmac.plans.normalize import normalize_flights
from tarmac.sources.readers import read_table

CATEGORIES = ["carrier", "origin", "dest"]


def delay_examples(raw_flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """One example per flight with a known arrival delay and date: features
    and ``late`` (1 when the arrival delay is at least ``late_minutes``)."""
    flights = normalize_flights(raw_flights, extra=["crs_dep_time", "distance"])
    crs = parse_whole(F.col("crs_dep_time"))
    return flights.where(F.col("arr_delay").isNotNull() & F.col("flight_date").isNotNull()).select(
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORIES],
        "flight_date",
        F.when(crs.between(0, 2400), F.floor(crs / 100) % 24).otherwise(-1).cast("double").alias("dep_hour"),
        F.dayofweek("flight_date").cast("double").alias("day_of_week"),
        F.month("flight_date").cast("double").alias("month"),
        F.coalesce(parse_number(F.col("distance")), F.lit(0.0)).alias("distance"),
        (F.col("arr_delay") >= late_minutes).cast("double").alias("late"),
    )


def delay_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep")
    hours = OneHotEncoder(inputCols=["dep_hour_ix", "day_of_week"], outputCols=["dep_hour_vec", "dow_vec"],
                          handleInvalid="keep", dropLast=False)
    hour_ix = StringIndexer(inputCol="dep_hour", outputCol="dep_hour_ix", handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORIES] + ["dep_hour_vec", "dow_vec", "month", "distance"],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="late", regParam=reg_param, maxIter=max_iter,
                            standardization=True)
    return Pipeline(stages=[*indexers, hour_ix, encoder, hours, assembler, lr])


def fit_delay_model(examples: DataFrame, **params) -> PipelineModel:
    return delay_pipeline(**params).fit(examples)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Examples with ``late_probability``, the model's chance of a late arrival."""
    out = model.transform(examples)
    return out.select(*CATEGORIES, "flight_date", F.col("late").cast("int").alias("late"),
                      vector_to_array("probability")[1].alias("late_probability"))


def split_by_date(examples: DataFrame, holdout_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Past flights to learn from and later ones to test on: the cut is the
    date below which ``1 - holdout_share`` of the examples fall (one
    approximate quantile, a single aggregate)."""
    day = F.datediff("flight_date", F.lit("1970-01-01"))
    cut = examples.select(day.alias("d")).approxQuantile("d", [1 - holdout_share], 0.001)
    if not cut:
        return examples, examples.limit(0)
    return examples.where(day < cut[0]), examples.where(day >= cut[0])


def arrival_delay_model(raw_flights: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Learns from earlier flights and scores the later, held-out ones."""
    examples = delay_examples(raw_flights)
    train, test = split_by_date(examples, holdout_share)
    return score(fit_delay_model(train), test)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of scored, held-out examples."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="late",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("late", F.col("late").cast("double")))


def run_arrival_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_delay_model(read_table(spark, folder, "ontime"))
