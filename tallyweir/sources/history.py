"""Load the run history by joining the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators.routing import count_outcomes, validate_records
from tallyweir.operators.runs import join_submissions_with_status, with_record_counts
from tallyweir.sources.tables import INPUT_RECORDS, RUN_STATUSES, RUN_SUBMISSIONS


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every submission with its current state and timestamps."""
    return join_submissions_with_status(
        RUN_SUBMISSIONS.load(spark, data_dir), RUN_STATUSES.load(spark, data_dir)
    )


def load_runs_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of :func:`load_runs` with valid and invalid record counts per run."""
    validated_df = validate_records(INPUT_RECORDS.load(spark, data_dir))
    return with_record_counts(
        load_runs(spark, data_dir), count_outcomes(validated_df, ["job_id"])
    )
