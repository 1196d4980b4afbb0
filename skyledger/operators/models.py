"""Models of flight outcomes from schedule facts, trained and scored with Spark MLlib.

Features are only what is known at scheduling time: carrier, origin,
destination, scheduled departure hour, report month, day of week and
distance.  Categorical features are indexed and one-hot encoded; distance
enters as log(1 + miles).  Training rows are the periods up to a cut-off
month and test rows the periods after it, so quality is always measured on
months the model has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD

CATEGORICAL = ["f_carrier", "f_origin", "f_dest", "f_dep_hour", "f_month", "f_day_of_week"]
# Cancellations depend on carrier and calendar far more than on the airport
# pair; per-airport indicators only add noise at this label rate.
CANCELLATION_CATEGORICAL = ["f_carrier", "f_dep_hour", "f_month", "f_day_of_week"]
TRAIN_LAST_PERIOD = (2025, 6)


def schedule_features(flights: DataFrame) -> DataFrame:
    """Flights with the model's feature columns added, and ``split`` = 'train' or 'test'."""
    last = TRAIN_LAST_PERIOD[0] * 12 + TRAIN_LAST_PERIOD[1]
    period = F.col("report_year") * 12 + F.col("report_month")
    return flights.select(
        "*",
        F.coalesce(F.col("Reporting_Airline"), F.lit("?")).alias("f_carrier"),
        F.coalesce(F.col("Origin"), F.lit("?")).alias("f_origin"),
        F.coalesce(F.col("Dest"), F.lit("?")).alias("f_dest"),
        F.coalesce(F.substring(F.col("CRSDepTime"), 1, 2), F.lit("?")).alias("f_dep_hour"),
        F.col("report_month").cast("string").alias("f_month"),
        F.coalesce(F.col("DayOfWeek").cast("string"), F.lit("?")).alias("f_day_of_week"),
        F.log1p(F.greatest(F.coalesce(F.nanvl("Distance", F.lit(0.0)), F.lit(0.0)), F.lit(0.0))).alias("f_log_distance"),
        F.when(period <= last, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def _feature_stages(categorical: list[str] = CATEGORICAL) -> list:
    # One indexer for all columns counts their values in one pass.
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                        outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + ["f_log_distance"], outputCol="features")
    return [idx, ohe, asm]


def delay_labels(flights: DataFrame, threshold: float = DEFAULT_DELAY_THRESHOLD) -> DataFrame:
    """Rows with an arrival result, labelled 1.0 when delayed by at least the threshold."""
    delay = F.col("ArrDelay")
    rows = flights.where(~F.col("Cancelled") & delay.isNotNull())
    return rows.withColumn("label", (delay >= F.lit(float(threshold))).cast("double"))


def cancellation_labels(flights: DataFrame) -> DataFrame:
    return flights.withColumn("label", F.col("Cancelled").cast("double"))


def fit_classifier(labelled: DataFrame, categorical: list[str] = CATEGORICAL,
                   reg: float = 0.001) -> tuple[PipelineModel, DataFrame]:
    """Fit a regularised logistic regression on the training split; score every row."""
    data = schedule_features(labelled)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=100)
    model = Pipeline(stages=_feature_stages(categorical) + [lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    return model, scored


def classifier_quality(scored: DataFrame) -> DataFrame:
    """Per split: rows, positive rate and area under the ROC curve of the scores."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    parts = []
    for split in ("train", "test"):
        s = scored.where(F.col("split") == split)
        stats = s.agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("positive_rate")).first()
        auc = ev.evaluate(s) if stats["rows"] else None
        parts.append((split, stats["rows"], stats["positive_rate"], auc))
    return scored.sparkSession.createDataFrame(parts, "split string, rows bigint, positive_rate double, auc double")


def regression_labels(flights: DataFrame) -> DataFrame:
    """Rows with an arrival result and a finite delay; the label is the delay in minutes."""
    delay = F.col("ArrDelay")
    rows = flights.where(~F.col("Cancelled") & delay.isNotNull() & ~F.isnan(delay)
                         & (F.abs(delay) < F.lit(float("inf"))))
    return rows.withColumn("label", delay)


def fit_regressor(labelled: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit a Huber-loss linear model (robust to the long tail of delays) and predict every row."""
    data = schedule_features(labelled)
    lr = LinearRegression(featuresCol="features", labelCol="label", loss="huber", regParam=0.1, maxIter=100)
    model = Pipeline(stages=_feature_stages() + [lr]).fit(data.where(F.col("split") == "train"))
    return model, model.transform(data)


def regressor_quality(predicted: DataFrame) -> DataFrame:
    """Per split: rows, mean target, model MAE and the MAE of predicting the training median."""
    median = (predicted.where(F.col("split") == "train")
              .agg(F.percentile_approx("label", 0.5, 100_000).alias("m")).first()["m"])
    g = predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean_target"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("label") - F.lit(median))).alias("baseline_mae"))
    return g.select("split", "rows", "mean_target", "mae", "baseline_mae")
