"""Predict whether a run will fail from its submission and input records."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.runs import FAILED, FINISHED
from tallyweir.workspace import staged

# Features available before a run ends.
_PREDICTORS = {
    "release": "jar_version",
    "origin": "submitted_by",
    "is_rerun": "rerun_of IS NOT NULL",
    "log_tasks": "ln(greatest(parallelism, 1))",
    "log_records": "log1p(success_count + error_count)",
    "bad_share": "error_count / greatest(success_count + error_count, 1)",
    "has_bad_record": "error_count > 0",
}
# Predictors are hashed into this many features, so a new release needs no vocabulary update.
_NUM_HASH_FEATURES = 2**12
# L2 regularization strength, measured in runs: significant for a short history, negligible for a long one.
_PRIOR_RUNS = 10.0
_TOLERANCE = 1e-5
# Round scores so they do not depend on the order in which tasks sum gradients.
_SCORE_DIGITS = 6


def label_runs(runs_with_counts: DataFrame) -> DataFrame:
    """Return runs with a known outcome, adding the ``failed`` label and a 25% ``held_out`` flag.

    Job ids are random hex strings, so the last digit gives a uniform, deterministic split.
    """
    return runs_with_counts.where(F.col("state").isin(FAILED, FINISHED)).withColumns(
        {
            "failed": F.col("state") == FAILED,
            "held_out": F.col("job_id").rlike(r"[0-3]\z"),
        }
    )


def train_failure_model(training_runs: DataFrame, path: str) -> None:
    """Fit a logistic regression on the ``failed`` label and save the model to ``path``.

    Runs with identical features and label are aggregated into one weighted example, so the table
    scanned on each training iteration barely grows with the history.
    """
    runs = training_runs.select(
        *_predictor_columns(), F.col("failed").cast("double").alias("label")
    )
    # One dummy row per class keeps the fit well-defined when the history is empty or has no failures.
    dummy_rows = runs.sparkSession.range(2).selectExpr("double(id) AS label")
    weighted_df = (
        runs.unionByName(dummy_rows, allowMissingColumns=True)
        .groupBy(runs.columns)
        .count()
    )
    with staged(weighted_df.sortWithinPartitions(runs.columns), "examples") as examples:
        reg_param = _PRIOR_RUNS / examples.agg(F.sum("count")).first()[0]
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, tol=_TOLERANCE
        )
        estimator.fit(_hash_features(examples)).write().save(path)


def score_runs(runs_with_counts: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the failure probability predicted by the model saved at ``path``."""
    predictions = LogisticRegressionModel.load(path).transform(
        _hash_features(runs_with_counts.select("*", *_predictor_columns()))
    )
    score = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
    return predictions.select(*runs_with_counts.columns, score.alias("score"))


def _predictor_columns() -> list[Column]:
    return [F.expr(expression).alias(name) for name, expression in _PREDICTORS.items()]


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(_PREDICTORS),
        outputCol="features",
    )
    return hasher.transform(df)
