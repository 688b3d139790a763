"""Predicting the total amount of trips as their monthly files land, from a saved model.

The model is trained once and saved with everything that its features need:
medians, scaling, top zones and categories. Scoring reads that file alone, never
the rows it was trained on.
"""

from __future__ import annotations

import dataclasses
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright import schemas as S
from tripwright.operators.conform import conform_trips
from tripwright.operators.features import FeatureModel
from tripwright.operators.linear import LinearModel, fit_ridge
from tripwright.operators.obt import build_obt
from tripwright.plans.modelling import Workspace
from tripwright.sources import warehouse as W
from tripwright.streaming.trip_files import landing_stream, newest_deliveries, start_batches

PREDICTION_COLUMNS = ["service_type", "partition_year", "partition_month", "trip_id", "pickup_datetime",
                      "dropoff_datetime", "trip_distance", "total_amount"]


def train_for_scoring(ws: Workspace, alpha: float = 1.0) -> LinearModel:
    """Ridge fitted on train and validation together; the features stay those of train."""
    return fit_ridge(ws.split_stats("train") + ws.split_stats("validation"), alpha)


def save_model(spark: SparkSession, features: FeatureModel, model: LinearModel, path: str) -> None:
    """Write a model and its features as one JSON document to a new folder."""
    saved = {"features": dataclasses.asdict(features), "coefficients": model.coef.tolist(), "intercept": model.intercept}
    spark.createDataFrame([(json.dumps(saved),)], "value string").coalesce(1).write.text(path)


def load_model(spark: SparkSession, path: str) -> tuple[FeatureModel, LinearModel]:
    saved = json.loads(spark.read.text(path, wholetext=True).first().value)
    return FeatureModel(**saved["features"]), LinearModel(np.array(saved["coefficients"]), saved["intercept"])


def score_trips(obt: DataFrame, features: FeatureModel, model: LinearModel) -> DataFrame:
    """Wide-table rows with their predicted total amount; each depends on its own row only."""
    return (features.transform(obt).withColumn("prediction", model.prediction())
            .select(*PREDICTION_COLUMNS, "prediction"))


def prediction_table(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create (if needed) the table of predictions, partitioned by period and service."""
    types = dict(S.OBT_COLUMNS) | {"prediction": S.DOUBLE}
    columns = [c for c in [*PREDICTION_COLUMNS, "prediction"] if c not in S.OBT_PARTITION_COLUMNS]
    return W.create_partitioned_table(spark, name or W.new_table_name("predictions"),
                                      [(c, types[c]) for c in [*columns, *S.OBT_PARTITION_COLUMNS]],
                                      S.OBT_PARTITION_COLUMNS, location)


def score_stream(spark: SparkSession, landing_dir: str, schema, service: str, model_path: str, table: str,
                 zones: DataFrame, checkpoint_dir: str, available_now: bool = True,
                 max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Keep ``table`` filled with predictions for one service's monthly files as they land.

    A file that arrives again replaces the predictions of its service and period,
    also when none of its rows is valid any more.
    """
    features, model = load_model(spark, model_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        raw = conform_trips(newest_deliveries(batch), service, "", "").persist()
        try:
            # A row for each monthly file.
            periods = raw.select("source_year", "source_month").dropna().distinct().collect()
            trips = build_obt(raw if service == "yellow" else None, raw if service == "green" else None, zones)
            written = W.replace_partitions(spark, W.gather(spark, score_trips(trips, features, model), table), table)
            W.empty_partitions(spark, table, [{"partition_year": year, "partition_month": month, "service_type": service}
                                              for year, month in periods if (year, month, service) not in written])
        finally:
            raw.unpersist()

    return start_batches(landing_stream(spark, landing_dir, schema, max_files), score, checkpoint_dir, available_now, wait)
