"""Invoice anomaly scoring based on deviation from each outlet's baseline.

Each invoice is compared with the outlet's other invoices (leave-one-out), so an outlier cannot mask itself
by inflating the variance. A global prior stabilizes the baseline for outlets with few invoices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import SalesData, Source, open_sales_data
from salesrefine.functions.columns import alias_columns
from salesrefine.operators.joins import join_dimension
from salesrefine.operators.ranking import with_global_row_number
from salesrefine.plans.billing import INVOICE, LINE_KEY
from salesrefine.plans.products import material_attributes
from salesrefine.plans.sales import resolve_customers
from salesrefine.session import materialize

# Weight of the global prior, expressed as an equivalent number of an outlet's own invoices.
PRIOR_INVOICE_COUNT = 5
# Standard deviation floor per feature, so a small change from a constant baseline is not scored as an anomaly.
MIN_STDDEV = {"quantity": 0.25, "price": 0.05, "discount": 1.0, "entry_lag": 0.5}
# Quantiles used to estimate the global prior: the median and one standard deviation on either side.
ONE_SIGMA_QUANTILES = [0.16, 0.5, 0.84]
WEEKDAYS = range(7)


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _max_by_magnitude(value: Column) -> Column:
    max_value, min_value = F.max(value), F.min(value)
    return F.when(max_value >= -min_value, max_value).otherwise(min_value)


def _build_invoice_features(data: SalesData) -> DataFrame:
    """Return one row per invoice with each feature's largest-magnitude value across the invoice's lines."""
    list_prices = material_attributes(data.materials).select(
        "material_id", "list_price"
    )
    quantity = F.col("quantity").cast("double")
    discount = F.col("discount_pct").cast("double")
    expected_value = quantity * F.col("list_price") * (1 - F.zeroifnull(discount) / 100)
    features = {
        "quantity": _max_by_magnitude(_signed_log(quantity)),
        "price": _max_by_magnitude(
            _signed_log(F.col("net_value")) - _signed_log(expected_value)
        ),
        "discount": _max_by_magnitude(discount),
        "entry_lag": _max_by_magnitude(
            _signed_log(F.datediff("created_date", "billing_date"))
        ),
    }
    lines = data.lines(INVOICE, through="discount_pct").dropna(subset=["billing_doc"])
    return (
        join_dimension(
            resolve_customers(lines, data.outlets), list_prices, "material_id", LINE_KEY
        )
        .groupBy("billing_doc")
        .agg(
            F.min("customer_id").alias("outlet_id"),
            F.min("billing_date").alias("billing_date"),
            F.count("*").alias("line_count"),
            F.sum("net_value").alias("net_value"),
            *alias_columns(features),
        )
    )


def _count_invoices_by_weekday() -> Column:
    return F.array(
        *(F.count_if(F.weekday("billing_date") == weekday) for weekday in WEEKDAYS)
    )


def _aggregate_outlet_stats(invoices: DataFrame) -> DataFrame:
    """Aggregate the per-outlet counts, sums and sums of squares needed for leave-one-out statistics."""
    sums = {
        f"{name}_sums": F.array(
            F.count(name), F.sum(name), F.sum(F.col(name) * F.col(name))
        )
        for name in MIN_STDDEV
    }
    return invoices.groupBy("outlet_id").agg(
        *alias_columns(sums),
        _count_invoices_by_weekday().alias("by_weekday"),
        F.count("billing_date").alias("dated"),
    )


def _leave_one_out_z_score(feature: str, prior_quantiles: list[float] | None) -> Column:
    """Return a feature's absolute z-score against the outlet's other invoices, or 0 if the value is null."""
    lower, median, upper = prior_quantiles or (0.0, 0.0, 0.0)
    value = F.col(feature)
    sums = F.col(f"{feature}_sums")
    weight = sums[0] - 1 + PRIOR_INVOICE_COUNT
    mean = (sums[1] - value + PRIOR_INVOICE_COUNT * median) / weight
    mean_square = (
        sums[2]
        - value * value
        + PRIOR_INVOICE_COUNT * (median**2 + ((upper - lower) / 2) ** 2)
    ) / weight
    stddev = F.sqrt(
        F.greatest(mean_square - mean * mean, F.lit(MIN_STDDEV[feature] ** 2))
    )
    return F.zeroifnull(F.abs(value - mean) / stddev)


def _weekday_anomaly_score(global_counts: list[int]) -> Column:
    """Score how rare the billing weekday is for the outlet, on a z-score scale. Typical weekdays score 0."""
    weekday = F.weekday("billing_date")
    priors = F.lit(
        [(count + 1) / (sum(global_counts) + len(WEEKDAYS)) for count in global_counts]
    )
    other_weekday_count = F.col("by_weekday")[weekday] - 1
    other_count = F.col("dated") - 1
    probability = (other_weekday_count + PRIOR_INVOICE_COUNT * priors[weekday]) / (
        other_count + PRIOR_INVOICE_COUNT
    )
    return F.sqrt(F.greatest(-2 * F.log(probability * len(WEEKDAYS)), F.lit(0.0)))


def invoice_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score and rank invoices by quantity, price, discount and timing anomalies.

    Returns one row per non-null ``billing_doc``; ``position`` 1 is the most anomalous. The price score compares
    the billed value with quantity times discounted list price. The timing score combines the weekday and the
    lag in days between billing and entry. ``anomaly_score`` is the Euclidean norm of the four scores.
    """
    invoices = materialize(_build_invoice_features(open_sales_data(spark, source)))
    quantiles = (
        F.percentile_approx(name, ONE_SIGMA_QUANTILES).alias(name)
        for name in MIN_STDDEV
    )
    global_stats = invoices.agg(
        *quantiles, _count_invoices_by_weekday().alias("by_weekday")
    ).first()
    z_scores = {
        name: _leave_one_out_z_score(name, global_stats[name]) for name in MIN_STDDEV
    }
    z_scores["timing"] = F.hypot(
        z_scores.pop("entry_lag"), _weekday_anomaly_score(global_stats.by_weekday)
    )
    scored = join_dimension(
        invoices,
        _aggregate_outlet_stats(invoices),
        "outlet_id",
        spread_by=["billing_doc"],
    ).select(
        "billing_doc",
        "outlet_id",
        "billing_date",
        "line_count",
        "net_value",
        *(
            F.round(z_score, 4).alias(f"{name}_score")
            for name, z_score in z_scores.items()
        ),
    )
    scores = {name: F.col(f"{name}_score") for name in z_scores}
    reasons = (
        F.struct(score.alias("score"), F.lit(name.upper()).alias("name"))
        for name, score in scores.items()
    )
    summary_columns = {
        "anomaly_score": F.round(
            F.sqrt(sum(score * score for score in scores.values())), 4
        ),
        "main_reason": F.greatest(*reasons)["name"],
    }
    return with_global_row_number(
        scored.withColumns(summary_columns), [F.desc("anomaly_score"), "billing_doc"]
    )
