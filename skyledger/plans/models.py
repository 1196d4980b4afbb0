"""Model jobs: fit on months up to 2025-06, measure on later months, save model and test scores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import models
from skyledger.plans.inputs import StageInputs
from skyledger.plans.storage import materialize, shared_dir


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or f"{shared_dir(spark)}/models/{name}-{uuid.uuid4().hex}"


FLIGHT_COLUMNS = ["report_year", "report_month", "source_file", "Reporting_Airline", "Flight_Number_Reporting_Airline", "FlightDate",
                  "Origin", "Dest", "CRSDepTime", "DayOfWeek", "Distance", "Cancelled", "ArrDelay"]


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted flights with the columns that models use, written once: a fit reads them several times."""
    return materialize(StageInputs(spark, folder).accepted_flights.select(*FLIGHT_COLUMNS), "model-flights")


def _save(model, scored: DataFrame, out: str, score_col: str) -> None:
    model.write().overwrite().save(f"{out}/model")
    keep = ["report_year", "report_month", "source_file", "Reporting_Airline", "Flight_Number_Reporting_Airline",
            "FlightDate", "Origin", "Dest", "CRSDepTime", "label", score_col]
    (scored.where(F.col("split") == "test").select(*keep)
     .write.mode("overwrite").partitionBy("report_year", "report_month").parquet(f"{out}/test_scores"))


def arrival_delay_classifier(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Chance of arriving 15+ minutes late; quality per split. Saves the model and test scores."""
    flights = _flights(spark, folder)
    model, scored = models.fit_classifier(models.delay_labels(flights))
    _save(model, scored, _out(spark, out_dir, "arrival_delay_classifier"), "score")
    return models.classifier_quality(materialize(scored.select("split", "label", "score"), "scores"))


def cancellation_risk_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Chance that a scheduled flight is cancelled; quality per split. Saves the model and test scores."""
    flights = _flights(spark, folder)
    model, scored = models.fit_classifier(models.cancellation_labels(flights), models.CANCELLATION_CATEGORICAL,
                                          reg=0.03)
    _save(model, scored, _out(spark, out_dir, "cancellation_risk_model"), "score")
    return models.classifier_quality(materialize(scored.select("split", "label", "score"), "scores"))


def arrival_delay_regressor(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Arrival delay minutes; model MAE against the training-median baseline. Saves the model."""
    flights = _flights(spark, folder)
    model, predicted = models.fit_regressor(models.regression_labels(flights))
    out = _out(spark, out_dir, "arrival_delay_regressor")
    model.write().overwrite().save(f"{out}/model")
    return models.regressor_quality(materialize(predicted.select("split", "label", "prediction"), "predictions"))
