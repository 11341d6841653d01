"""Range queries over time series with arbitrary labels.

A labelled sample has a ``metric``, a map of ``labels``, a ``sample_ts`` and a ``sample_value``. A
series is identified by its metric and non-null labels, regardless of their order in the map. When
filtering or grouping series, a null or missing label is treated as an empty string.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.dashboard import (
    UNBOUNDED_GRID,
    TimeGrid,
    explode_spans,
    build_series_spans,
)
from tallyweir.operators.series import LABEL_COLUMNS

_RUN_LABELS = ("jar_version", "submitted_by")
_MATCH_OPERATORS: Mapping[str, Callable[[Column, str], Column]] = {
    "=": lambda label, value: label == value,
    "!=": lambda label, value: label != value,
    "=~": lambda label, pattern: label.rlike(rf"\A(?:{pattern})\z"),
    "!~": lambda label, pattern: ~label.rlike(rf"\A(?:{pattern})\z"),
}


@dataclass(frozen=True)
class LabelMatcher:
    """A label filter: ``=`` or ``!=`` for a string, ``=~`` or ``!~`` for a fully anchored regex."""

    label: str
    test: str
    value: str

    def __post_init__(self):
        if self.test not in _MATCH_OPERATORS:
            raise ValueError(f"The test must be one of {' '.join(_MATCH_OPERATORS)}")

    def holds(self) -> Column:
        return _MATCH_OPERATORS[self.test](_label_value(self.label), self.value)


@dataclass(frozen=True)
class Panel:
    """A ``metric`` query, filtered by all ``where`` matchers and grouped ``by`` labels per step."""

    metric: str
    where: Sequence[LabelMatcher] = ()
    by: Sequence[str] = ()

    def selects(self) -> Column:
        return reduce(
            and_,
            [matcher.holds() for matcher in self.where],
            F.col("metric") == self.metric,
        )

    def group(self) -> Column:
        """Return the grouping labels as a JSON object with keys in ascending order."""
        if not self.by:
            return F.lit("{}")
        return F.to_json(
            F.struct(*[_label_value(name).alias(name) for name in sorted(set(self.by))])
        )


def with_labels(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` into the ``labels`` map as strings, overwriting labels of the same name."""
    values = [F.col(name).cast("string") for name in columns]
    labels = F.map_from_arrays(F.lit(list(columns)), F.array(*values)).cast(
        "map<string,string>"
    )
    if "labels" in samples.columns:
        other_labels = F.map_filter("labels", lambda name, _: ~name.isin(*columns))
        labels = F.coalesce(F.map_concat(other_labels, labels), labels)
    return samples.withColumn("labels", labels).drop(*columns)


def with_run_labels(samples: DataFrame, submissions: DataFrame) -> DataFrame:
    """Label scraped samples with their own label columns and their run's release and submitter."""
    runs = submissions.select("job_id", *_RUN_LABELS)
    return with_labels(
        samples.join(runs, "job_id", "left"), [*LABEL_COLUMNS, *_RUN_LABELS]
    )


def range_query(
    samples: DataFrame, panels: Mapping[str, Panel], grid: TimeGrid = UNBOUNDED_GRID
) -> DataFrame:
    """Return the ``total`` and count of active ``series`` per ``panel``, ``labels`` group and step.

    All panels are evaluated in one pass. Series are filtered before the shuffle, and a series used
    by several panels is sorted only once.
    """
    predicate = reduce(or_, [panel.selects() for panel in panels.values()])
    keyed = samples.withColumn("series", _canonical_label_key(F.col("labels")))
    spans = build_series_spans(keyed, ["metric", "series"], predicate, grid)
    panel_matches = [
        F.when(
            panel.selects(),
            F.struct(F.lit(name).alias("panel"), panel.group().alias("labels")),
        )
        for name, panel in panels.items()
    ]
    panel_spans = (
        spans.withColumn("labels", F.from_json("series", "map<string,string>"))
        .select("value", "first_step", "last_step", F.inline(F.array(*panel_matches)))
        .where("panel IS NOT NULL")
    )
    return (
        explode_spans(panel_spans, grid)
        .groupBy("panel", "labels", "step_ts")
        .agg(F.sum("value").alias("total"), F.count("*").alias("series"))
    )


def _label_value(name: str) -> Column:
    return F.coalesce(F.try_element_at("labels", F.lit(name)), F.lit(""))


def _canonical_label_key(labels: Column) -> Column:
    """Serialize labels to a canonical string, since Spark cannot sort or partition by maps."""
    non_null_entries = F.map_entries(
        F.map_filter(labels, lambda _, value: value.isNotNull())
    )
    return F.coalesce(
        F.to_json(F.map_from_entries(F.sort_array(non_null_entries))), F.lit("{}")
    )
