"""Checks of a day's load against the days before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unusual_sales_days(totals: DataFrame, run_days: DataFrame, history: int = 28, least: int = 7, limit: float = 5.0) -> DataFrame:
    """Every day from the first to the last run day, with what the days before it lead one to expect.

    ``totals`` has ds, sales and price_total of the days with sales; ``run_days`` has every ds that was asked
    for. Returns ds, sales, expected_sales, mean_price, expected_mean_price and reason: ``no_sales``,
    ``fewer_sales``, ``more_sales``, ``lower_prices``, ``higher_prices``, or null for a usual day.

    The expected value is the median of those of the last ``history`` days that had sales, and a day is unusual
    if it lies more than ``limit`` usual deviations away. Medians keep one odd day from hiding the next. With fewer
    than ``least`` such days nothing is expected, and only a day without sales is unusual. The windows run over one
    row per day, so they are bounded by the calendar.
    """
    span = run_days.agg(F.sequence(F.min("ds"), F.max("ds")).alias("days")).select(F.explode("days").alias("ds"))
    days = span.join(totals, "ds", "left").withColumn("mean_price", F.col("price_total") / F.col("sales"))
    earlier = Window.orderBy("ds").rowsBetween(-history, -1)
    for measure in ("sales", "mean_price"):
        days = days.withColumn("known", F.collect_list(F.col(measure).cast("double")).over(earlier))
        middle = F.when(F.size("known") >= least, _median(F.col("known")))
        days = days.withColumn(f"expected_{measure}", middle)
        away = F.transform("known", lambda x: F.abs(x - middle))
        days = days.withColumn(f"usual_{measure}", 1.4826 * _median(away))  # a standard deviation, if they are normal
    count, price = F.col("sales") - F.col("expected_sales"), F.col("mean_price") - F.col("expected_mean_price")
    # Counts vary by their root even if all earlier days agree, and a mean of few prices varies more than one of many.
    count_limit = limit * F.greatest("usual_sales", F.sqrt("expected_sales"))
    few = F.greatest(F.lit(1.0), F.sqrt(F.col("expected_sales") / F.col("sales")))
    price_limit = limit * few * F.greatest("usual_mean_price", 0.01 * F.abs("expected_mean_price"))
    reason = (
        F.when(F.col("sales").isNull(), "no_sales")
        .when(count < -count_limit, "fewer_sales").when(count > count_limit, "more_sales")
        .when(price < -price_limit, "lower_prices").when(price > price_limit, "higher_prices")
    )
    return days.select("ds", F.coalesce("sales", F.lit(0)).alias("sales"), "expected_sales", "mean_price", "expected_mean_price", reason.alias("reason"))


def _median(values: Column) -> Column:
    """The median of an array; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
