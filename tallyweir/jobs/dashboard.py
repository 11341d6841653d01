"""Jobs that write the dashboard panels as tables to a dedicated output directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyweir.operators import dashboard, routing, series
from tallyweir.sinks.lines import append_lines
from tallyweir.sinks.parquet import store
from tallyweir.workspace import staged


class DashboardPanels(NamedTuple):
    totals: DataFrame
    series: DataFrame
    gauge: DataFrame


def build_dashboard_from_samples(
    samples: DataFrame, output: str, grid: dashboard.TimeGrid = dashboard.UNBOUNDED_GRID
) -> DashboardPanels:
    """Write the ``totals``, ``series`` and ``gauge`` panels. The samples are sorted only once."""
    spans = dashboard.build_value_spans(
        samples, list(dashboard.TOTALS_PANEL_METRICS.values()), grid
    )
    with staged(spans, "spans") as spans:
        totals = store(dashboard.build_totals_panel(spans, grid), f"{output}/totals")
        points = store(dashboard.build_error_points(spans, grid), f"{output}/series")
        gauge = store(dashboard.compute_gauge_readings(spans, grid), f"{output}/gauge")
    return DashboardPanels(totals, points, gauge)


def build_dashboard_from_records(
    records: DataFrame,
    output: str,
    policy: routing.RoutingPolicy = routing.DEFAULT_POLICY,
) -> DataFrame:
    """Route records to ``lines``, write their counter ``samples``, and return the ``totals``."""
    routed = routing.route_records(records, policy)
    append_lines(routed, f"{output}/lines")
    samples = store(series.sample_counters(routed), f"{output}/samples")
    return store(dashboard.build_live_task_panel(samples), f"{output}/totals")
