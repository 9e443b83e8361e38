"""Daily invoice count forecasts per plant.

Demand varies by weekday and drops on dry days. Some day types have few observations, so each plant's mean
is shrunk towards the global seasonality to the extent that sampling error could explain the difference.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.plans.holidays import with_dry_day_flag
from salesrefine.session import materialize

DAY_TYPE_COLUMNS = ("weekday", "is_dry_day")


def _aggregate_daily_demand(
    invoices: DataFrame, dates: DataFrame, start: date, cutoff: date, end: date
) -> DataFrame:
    """Count invoices per plant and day from ``start`` to ``end``, for plants with a line on or before ``cutoff``."""
    billing_date = F.col("billing_date")
    plants = (
        invoices.filter(F.col("plant").isNotNull() & billing_date.between(start, end))
        .groupBy("plant", billing_date)
        .agg(F.count_distinct("billing_doc").alias("invoices"))
        .groupBy("plant")
        .agg(
            F.min(billing_date).alias("since"),
            F.map_from_entries(
                F.collect_list(F.struct(billing_date, "invoices"))
            ).alias("on"),
        )
        .filter(F.col("since") <= cutoff)
    )
    date_spine = plants.withColumn(
        "day", F.explode(F.sequence(F.unix_date(F.lit(start)), F.unix_date(F.lit(end))))
    )
    day = F.date_from_unix_date("day")
    demand = date_spine.select(
        "plant",
        day.alias("date"),
        F.weekday(day).alias("weekday"),
        F.zeroifnull(F.col("on")[day]).alias("invoices"),
    )
    return with_dry_day_flag(demand, dates, "date")


def _compute_global_seasonality(history: DataFrame) -> dict[tuple[int, bool], float]:
    """Return each day type's demand relative to the overall mean. Unseen types use only the dry-day flag."""
    rows = (
        history.rollup("is_dry_day", "weekday")
        .agg(F.avg("invoices").alias("mean"))
        .collect()
    )
    means = {(row.weekday, row.is_dry_day): row.mean for row in rows}
    baseline = means.get((None, None)) or 1.0
    day_types = [(weekday, dry) for weekday in range(7) for dry in (False, True)]
    return {
        (day, dry): means.get((day, dry), means.get((None, dry), baseline)) / baseline
        for day, dry in day_types
    }


def _shrink_estimate(estimate: Column, squared_error: Column, prior: Column) -> Column:
    """Shrink ``estimate`` towards ``prior`` by at most half a standard error."""
    squared_diff = (estimate - prior) ** 2
    return F.coalesce(
        F.try_divide(
            squared_diff * estimate + squared_error * prior,
            squared_diff + squared_error,
        ),
        prior,
    )


def daily_demand_forecast(
    spark: SparkSession,
    source: Source,
    start_date: date = date(2024, 1, 1),
    cutoff_date: date = date(2025, 5, 31),
    horizon_days: int = 30,
) -> DataFrame:
    """Forecast daily invoice counts per plant from history through ``cutoff_date``, with actuals for comparison."""
    data = open_sales_data(spark, source)
    end_date = cutoff_date + timedelta(horizon_days)
    demand = materialize(
        _aggregate_daily_demand(
            data.invoices, data.dates, start_date, cutoff_date, end_date
        )
    )
    is_history = F.col("date") <= cutoff_date
    observed = F.when(is_history, F.col("invoices"))

    seasonality = _compute_global_seasonality(demand.filter(is_history))
    regular_factors, dry_factors = (
        F.lit([seasonality[day, is_dry] for day in range(7)])
        for is_dry in (False, True)
    )
    seasonal_factor = F.when(F.col("is_dry_day"), dry_factors).otherwise(
        regular_factors
    )[F.col("weekday")]
    window = Window.partitionBy("plant", *DAY_TYPE_COLUMNS)
    estimates = {
        "shared": F.avg(observed).over(Window.partitionBy("plant")) * seasonal_factor,
        "own": F.avg(observed).over(window),
        "squared_error": F.try_divide(
            F.var_pop(observed).over(window), F.count(observed).over(window)
        ),
    }
    return (
        demand.withColumns(estimates)
        .withColumn(
            "forecast_invoices",
            _shrink_estimate(F.col("own"), F.col("squared_error"), F.col("shared")),
        )
        .filter(~is_history)
        .selectExpr(
            "plant",
            "date AS forecast_date",
            "invoices AS actual_invoices",
            "forecast_invoices",
        )
    )
