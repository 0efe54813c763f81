"""Chart definitions and aggregations for the dashboard."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.catalog import Tables
from voltlake.functions.calendar import GRAINS, truncate_time
from voltlake.models.gold import sessions_at_stations
from voltlake.models.model import Model
from voltlake.operators.joins import union_all
from voltlake.operators.ranking import get_top_rows

# Selected dashboard filter values, keyed by column name.
Filters = Mapping[str, Sequence[str]]
# Columns that uniquely identify a data point across all charts.
DATA_POINT_KEYS = ("chart", "grain", "bucket", "label")


@dataclass(frozen=True)
class Chart:
    """A SQL aggregate over a table, optionally grouped by a dimension.

    ``where`` is a SQL row filter, and ``limit`` keeps only the top N values. Setting ``time`` makes
    the chart a time series, bucketed by one of the `GRAINS` or by raw timestamp, and excludes rows
    with a null time. A metric may reference ``copies``, a weight giving the number of rows that each
    row represents. It defaults to 1 if the table has no such column.
    """

    name: str
    dataset: str
    metric: str
    dimension: str | None = None
    where: str | None = None
    limit: int | None = None
    time: str | None = None
    grain: str | None = None

    def __post_init__(self) -> None:
        if self.grain and (self.grain not in GRAINS or not self.time):
            raise ValueError(
                f"A grain needs a time column, and is one of {', '.join(GRAINS)}"
            )


CHARTS = (
    Chart("total_revenue", "customer_lifetime_value", "sum(total_spent)"),
    Chart("customer_count", "customer_lifetime_value", "count(*)"),
    Chart("top_customers", "customer_lifetime_value", "sum(total_spent)", "first_name"),
    Chart("payment_methods", "enriched_sales", "sum(copies)", "payment_method"),
    Chart(
        "sessions_by_city",
        "charging_station_utilization",
        "sum(total_sessions)",
        "city",
    ),
    Chart(
        "energy_by_type",
        "charging_station_utilization",
        "sum(total_energy_consumed)",
        "station_type",
    ),
    Chart("fleet_health", "vehicle_health_analysis", "count(*)", "health_status"),
    Chart("customers_by_state", "customer_segmentation", "count(*)", "state"),
)

_sales_chart = partial(Chart, dataset="enriched_sales", time="sale_date")
_session_chart = partial(Chart, dataset="sessions_at_stations", time="start_time")
TIME_CHARTS = (
    _sales_chart(
        "revenue_by_model",
        metric="sum(sale_price * copies)",
        dimension="vehicle_model",
        grain="P1M",
    ),
    _sales_chart("sales_count", metric="sum(copies)", grain="P1W"),
    _session_chart(
        "energy_by_type",
        metric="sum(energy_consumed_kwh * copies)",
        dimension="station_type",
        grain="P1D",
    ),
    _session_chart(
        "sessions_by_city", metric="sum(copies)", dimension="city", grain="P3M"
    ),
)
# The time series charts need this silver-derived dataset in addition to the gold tables.
SESSION_DATASETS = {
    "sessions_at_stations": Model(
        sessions_at_stations, ("charging_sessions", "stations")
    )
}


def apply_filters(df: DataFrame, selections: Filters) -> DataFrame:
    """Apply the selected filters, ignoring any whose column is not in the DataFrame."""
    for column, values in selections.items():
        if column in df.columns:
            df = df.filter(F.col(column).isin(*values))
    return df


def dashboard(
    gold: Tables, charts: Sequence[Chart] = CHARTS, selections: Filters | None = None
) -> DataFrame:
    """Compute each ``chart``'s ``value`` per ``label``. The label is null without a dimension.

    If any chart is a time series, the result also includes ``grain`` and ``bucket``. The selected
    filters apply to all charts, and charts that share input rows are computed in a single pass.
    """
    chart_groups = defaultdict(list)
    for chart in charts:
        chart_groups[
            chart.dataset, chart.where, None if chart.limit is None else chart
        ].append(chart)

    results = []
    for (dataset, condition, top_n_chart), chart_group in chart_groups.items():
        df = apply_filters(gold[dataset], selections or {})
        if "copies" not in df.columns:
            df = df.withColumn("copies", F.lit(1))
        points_df = _points(df.filter(condition) if condition else df, chart_group)
        if top_n_chart:
            points_df = get_top_rows(
                points_df, top_n_chart.limit, "value", ["bucket", "label"]
            ).drop("position")
        results.append(points_df)
    points_df = union_all(results)
    return (
        points_df
        if any(chart.time for chart in charts)
        else points_df.drop("grain", "bucket")
    )


def _build_metric_column(chart: Chart) -> Column:
    return F.expr(chart.metric).cast("double")


def _points(df: DataFrame, charts: Sequence[Chart]) -> DataFrame:
    def build_keys(chart: Chart) -> list[Column]:
        label = F.col(chart.dimension) if chart.dimension else F.lit(None)
        time = F.col(chart.time) if chart.time else F.lit(None)
        bucket = (
            truncate_time(time, chart.grain)
            if chart.grain
            else time.cast("timestamp_ntz")
        )
        values = (
            F.lit(chart.name),
            F.lit(chart.grain).cast("string"),
            bucket,
            label.cast("string"),
        )
        return [value.alias(name) for name, value in zip(DATA_POINT_KEYS, values)]

    metric_value = F.coalesce(
        *(
            F.when(F.col("_place.chart") == c.name, _build_metric_column(c))
            for c in charts
        )
    )
    non_time_series = [chart.name for chart in charts if not chart.time]
    points_df = (
        df.withColumn(
            "_place", F.explode(F.array(*(F.struct(*build_keys(c)) for c in charts)))
        )
        .filter(
            F.col("_place.chart").isin(non_time_series)
            | F.col("_place.bucket").isNotNull()
        )
        .groupBy(*(f"_place.{name}" for name in DATA_POINT_KEYS))
        .agg(metric_value.alias("value"))
    )
    # groupBy returns no rows for empty input, but global aggregates must still produce one.
    fallback_dfs = [
        df.limit(0).agg(*build_keys(chart), _build_metric_column(chart).alias("value"))
        for chart in charts
        if not chart.dimension and not chart.time
    ]
    if not fallback_dfs:
        return points_df
    candidates_df = points_df.withColumn("is_real", F.lit(True)).unionByName(
        union_all(fallback_dfs).withColumn("is_real", F.lit(False))
    )
    return candidates_df.groupBy(*DATA_POINT_KEYS).agg(
        F.max_by("value", "is_real").alias("value")
    )
