"""Predict export durations from features available at start time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.export_status import READY
from tableferry.operators.exports import get_export_outcomes
from tableferry.storage import pin, materialize

_CATEGORICAL_COLUMNS = ["worker_class", "lob_mode"]
_NUM_HASH_FEATURES = 128
_RIDGE_REG_PARAM = 1e-4
# Exponent limit that keeps exp() from overflowing or underflowing in double precision.
_MAX_EXPONENT = 700


@dataclass(frozen=True)
class DurationModel:
    """A ridge regression of log duration on log export size.

    Worker class and LOB mode have multiplicative effects on throughput, so they are additive in
    log space. A quadratic term models the range where fixed startup overhead dominates. Outside the
    training range (``log_sizes``) the model extrapolates linearly, so much larger exports get much
    longer predictions. Training is a single distributed pass that aggregates a small matrix.
    """

    regression: PipelineModel | None
    median_seconds: float | None
    log_sizes: tuple[float, float]

    @classmethod
    def train(cls, tasks_df: DataFrame) -> DurationModel:
        """Fit the model on tasks with a positive ``actual_seconds``."""
        seconds = F.col("actual_seconds").cast("double")
        training_data = pin(
            tasks_df.filter(seconds > 0).withColumn("label", F.log(seconds)),
            median=F.percentile_approx(seconds, 0.5),
            varied=F.min(seconds) < F.max(seconds),
            smallest=F.zeroifnull(F.min(_log_size())),
            largest=F.zeroifnull(F.max(_log_size())),
        )
        stats, regression = training_data.metrics, None
        log_size_range = stats["smallest"], stats["largest"]
        if stats["varied"]:
            features = _numeric_features(log_size_range)
            regression = _build_pipeline(list(features)).fit(
                training_data.frame.withColumns(features)
            )
        return cls(regression, stats["median"], log_size_range)

    def predict(self, tasks_df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is null only if the training set was empty."""
        if self.regression is None:
            return tasks_df.withColumn(
                "predicted_seconds", F.lit(self.median_seconds).cast("double")
            )
        seconds = F.exp(_clamp(F.col("prediction"), -_MAX_EXPONENT, _MAX_EXPONENT))
        scored_df = self.regression.transform(
            tasks_df.withColumns(_numeric_features(self.log_sizes))
        )
        return scored_df.select(*tasks_df.columns, seconds.alias("predicted_seconds"))

    def errors(self, predictions_df: DataFrame) -> DataFrame:
        """Return one row with the mean absolute log error of the model and the median baseline."""

        def mean_abs_log_error(predicted: Column) -> Column:
            return F.avg(F.abs(F.log(predicted / F.col("actual_seconds"))))

        return predictions_df.agg(
            F.count("actual_seconds").alias("finished_tasks"),
            mean_abs_log_error(F.col("predicted_seconds")).alias("model_error"),
            mean_abs_log_error(F.lit(self.median_seconds).cast("double")).alias(
                "baseline_error"
            ),
        )


def forecast_durations(
    tasks_df: DataFrame, polls_df: DataFrame, cutoff: date
) -> tuple[DurationModel, DataFrame]:
    """Train on tasks started before ``cutoff`` and predict durations for the rest."""
    is_finished = (F.col("outcome") == READY) & (F.col("wait_seconds") > 0)
    features_df = tasks_df.select(
        "task_id",
        "started_at",
        *_CATEGORICAL_COLUMNS,
        "estimated_rows",
        "avg_row_bytes",
    )
    labelled_df = get_export_outcomes(features_df, polls_df).withColumn(
        "actual_seconds", F.when(is_finished, F.col("wait_seconds"))
    )
    history_df = materialize(labelled_df)
    is_before_cutoff = F.col("started_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    model = DurationModel.train(history_df.filter(is_before_cutoff))
    predictions_df = model.predict(history_df.filter(~is_before_cutoff))
    return model, predictions_df.select(
        "task_id", "actual_seconds", "predicted_seconds"
    )


def _numeric_features(log_size_range: tuple[float, float]) -> dict[str, Column]:
    """Build numeric features, with missing-value indicators for null or non-positive estimates."""
    log_rows = F.log("estimated_rows")
    log_width = F.log("avg_row_bytes")
    log_size = _log_size()
    clamped_log_size = _clamp(log_size, *log_size_range)
    features = {
        "log_size": log_size,
        "log_size_squared": clamped_log_size * (2 * log_size - clamped_log_size),
        "only_log_rows": F.when(F.isnull(log_width), log_rows),
        "only_log_width": F.when(F.isnull(log_rows), log_width),
        "rows_unknown": F.isnull(log_rows).cast("double"),
        "width_unknown": F.isnull(log_width).cast("double"),
        "size_unknown": F.isnull(log_size).cast("double"),
    }
    return {name: F.zeroifnull(feature) for name, feature in features.items()}


def _log_size() -> Column:
    return F.log("estimated_rows") + F.log("avg_row_bytes")


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_pipeline(numeric_features: list[str]) -> Pipeline:
    """Build the ridge regression pipeline.

    Feature hashing keeps the model small regardless of category cardinality, and ignores nulls.
    """
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=_CATEGORICAL_COLUMNS,
                outputCol="kinds",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "kinds"], outputCol="features"
            ),
            LinearRegression(
                solver="normal", regParam=_RIDGE_REG_PARAM, standardization=False
            ),
        ]
    )
