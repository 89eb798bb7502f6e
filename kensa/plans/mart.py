"""Sales marts: the daily area mart and its monthly and per-category kin.

All marts aggregate lines before they meet budgets or returns: lines are
many, budgets and return marks are few per group, and joining after the
aggregation keeps the large side from being shuffled more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kensa.functions import expressions as X
from kensa.functions import parse

RETURNED_MARK = "○"              # U+25CB: the mark the daily mart counts
RETURN_MARKS = ("○", "1")        # marks that mean "returned" in return reports
WINDOW_DAYS = 30

MART_COLUMNS = (
    "order_day", "area", "total_sales", "total_profit", "total_orders_cnt", "total_quantity",
    "avg_price", "avg_profit_rate", "returns_cnt", "daily_budget", "achievement_rate",
    "achievement_rate_eval",
)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_start(as_of, days: int = WINDOW_DAYS) -> dt.date:
    """First order day a refresh on ``as_of`` recomputes."""
    return as_date(as_of) - dt.timedelta(days=days)


def monthly_budget(budgets: DataFrame) -> DataFrame:
    """Budget per area and month label, summed over categories (NULL if all
    budgets of the group are NULL)."""
    return (budgets.groupBy("area", "year_month")
            .agg(F.sum("budget").cast("decimal(38,0)").alias("budget")))


def _orders_per_group(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Lines reduced to one row per group and order: the order's sums.

    Two distinct counts (orders, returned orders) would otherwise expand
    every line; per-order rows make both plain counts.
    """
    return (lines.groupBy(*keys, "order_id")
            .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                 F.sum("quantity").alias("quantity")))


def daily_area_sales(lines: DataFrame, budgets: DataFrame, returns: DataFrame,
                     as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows of the daily area mart for order days on or after ``as_of - days``.

    Per order day and area (a NULL area is its own group): sums of sales,
    profit and quantity, distinct orders, average sales per order, profit
    rate as percent text, distinct orders marked returned (returned lines
    still count in the sums), the area's monthly budget over all categories
    prorated to one day, and profit against that daily budget with its grade.
    """
    since = window_start(as_of, days)
    recent = lines.filter(F.col("order_day") >= F.lit(since)).select(
        "order_day", "area", "order_id", "sales", "profit", "quantity")
    per_order = _orders_per_group(recent, ["order_day", "area"])
    marked = (returns.filter(F.col("return_flag") == RETURNED_MARK)
              .select("order_id", F.lit(1).alias("_returned")))
    return mart_from_orders(per_order.join(marked, "order_id", "left"), budgets)


def mart_from_orders(per_order: DataFrame, budgets: DataFrame) -> DataFrame:
    """Mart rows from one row per order day, area and order (with its sales,
    profit and quantity sums and ``_returned`` = 1 for a returned order)."""
    daily = (per_order.groupBy("order_day", "area")
             .agg(F.sum("sales").cast("decimal(38,0)").alias("total_sales"),
                  F.sum("profit").cast("decimal(38,0)").alias("total_profit"),
                  F.count("order_id").alias("total_orders_cnt"),
                  F.sum("quantity").cast("decimal(38,0)").alias("total_quantity"),
                  F.count(F.when(F.col("order_id").isNotNull(), F.col("_returned"))).alias("returns_cnt"))
             .withColumn("year_month", X.month_label("order_day")))
    month_budget = monthly_budget(
        budgets.filter(F.col("year_month").isNotNull()))
    joined = daily.join(month_budget, ["area", "year_month"], "left")
    days_col = X.days_in_month("order_day")
    exact_num = F.col("total_profit") * days_col
    return joined.select(
        "order_day", "area", "total_sales", "total_profit", "total_orders_cnt",
        "total_quantity",
        X.safe_ratio("total_sales", "total_orders_cnt").alias("avg_price"),
        X.percent_label("total_profit", "total_sales").alias("avg_profit_rate"),
        "returns_cnt",
        X.safe_ratio("budget", days_col).alias("daily_budget"),
        X.safe_ratio(exact_num, "budget").alias("achievement_rate"),
        X.exact_grade(exact_num, "budget").alias("achievement_rate_eval"),
    )


def with_order_month(mart: DataFrame) -> DataFrame:
    """Partition column of the mart table: the order month as ``yyyy-MM``."""
    return mart.withColumn("order_month", F.date_format("order_day", "yyyy-MM"))


def monthly_area_achievement(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per order month label and area: sums, distinct orders, the month's
    budget over categories and profit against it, graded."""
    dated = lines.filter(F.col("order_day").isNotNull()).withColumn(
        "year_month", X.month_label("order_day"))
    per_order = _orders_per_group(dated, ["year_month", "area"])
    monthly = (per_order.groupBy("year_month", "area")
               .agg(F.sum("sales").cast("decimal(38,0)").alias("total_sales"),
                    F.sum("profit").cast("decimal(38,0)").alias("total_profit"),
                    F.count("order_id").alias("total_orders_cnt")))
    joined = monthly.join(monthly_budget(budgets), ["area", "year_month"], "left")
    return joined.select(
        "year_month", "area", "total_sales", "total_profit", "total_orders_cnt", "budget",
        X.safe_ratio("total_profit", "budget").alias("achievement_rate"),
        X.exact_grade("total_profit", "budget").alias("grade"))


def category_budget_achievement(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per category, area and month label: profit against that category's own
    budget row, graded like the daily mart."""
    dated = lines.filter(F.col("order_day").isNotNull()).withColumn(
        "year_month", X.month_label("order_day"))
    totals = (dated.groupBy("category", "area", "year_month")
              .agg(F.sum("sales").cast("decimal(38,0)").alias("total_sales"),
                   F.sum("profit").cast("decimal(38,0)").alias("total_profit")))
    own = budgets.select(F.col("product_category").alias("category"), "area", "year_month",
                         "budget")
    joined = totals.join(own, ["category", "area", "year_month"], "left")
    return joined.select(
        "category", "area", "year_month", "total_sales", "total_profit", "budget",
        X.safe_ratio("total_profit", "budget").alias("achievement_rate"),
        X.exact_grade("total_profit", "budget").alias("grade"))


def monthly_area_budget(budgets: DataFrame) -> DataFrame:
    """Budget per area and label with the month's day count and the daily
    prorated budget."""
    monthly = monthly_budget(budgets)
    days = X.label_days_in_month("year_month")
    return monthly.select(
        "area", "year_month", "budget", days.alias("days_in_month"),
        X.safe_ratio("budget", days).alias("daily_budget"))


def unbudgeted_sales_months(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Area-months with lines but no budget row under the unpadded label;
    ``reason`` tells whether a zero-padded label exists for them."""
    dated = (lines.filter(F.col("order_day").isNotNull() & F.col("area").isNotNull())
             .withColumn("year_month", X.month_label("order_day"))
             .withColumn("_padded", X.padded_month_label("order_day")))
    totals = (dated.groupBy("area", "year_month", "_padded")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("sales").cast("decimal(38,0)").alias("total_sales")))
    labels = budgets.select("area", "year_month").distinct()
    missing = totals.join(labels, ["area", "year_month"], "left_anti")
    padded = labels.select("area", F.col("year_month").alias("_padded"),
                           F.lit(True).alias("_has_padded"))
    return (missing.join(padded, ["area", "_padded"], "left")
            .select("area", "year_month", "lines", "total_sales",
                    F.when(F.col("_has_padded"), "padded_label").otherwise("absent").alias("reason")))


def returns_by_area_month(lines: DataFrame, returns: DataFrame,
                          marks=RETURN_MARKS) -> DataFrame:
    """Per area and order month: orders, returned orders, their share and the
    sales of returned orders."""
    dated = (lines.filter(F.col("order_day").isNotNull() & F.col("order_id").isNotNull())
             .withColumn("year_month", X.month_label("order_day")))
    per_order = (dated.groupBy("area", "year_month", "order_id")
                 .agg(F.sum("sales").alias("sales")))
    returned = (returns.filter(F.col("return_flag").isin(*marks))
                .select("order_id", F.lit(True).alias("_returned")))
    flagged = per_order.join(returned, "order_id", "left")
    out = (flagged.groupBy("area", "year_month")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count(F.col("_returned")).alias("returned_orders"),
                F.coalesce(F.sum(F.when(F.col("_returned"), F.col("sales"))),
                           F.lit(0)).cast("decimal(38,0)").alias("returned_sales")))
    return out.select("area", "year_month", "orders", "returned_orders",
                      X.safe_ratio("returned_orders", "orders").alias("return_rate"),
                      "returned_sales")


def weather_sales_days(lines: DataFrame, precipitation: DataFrame, temperature: DataFrame) -> DataFrame:
    """Per prefecture and day: sales, quantity and orders beside the day's most rain and
    highest temperature.

    Each table is reduced to one row per prefecture and day before they meet, so several
    stations never multiply sales, and a full join keeps days that only one of them has.
    Prefectures match as exact text."""
    key = ["prefecture", "day"]

    def weather(observations: DataFrame, column: str, name: str) -> DataFrame:
        # NULL where the parts name no real day
        day = parse.parse_slash_date(F.format_string("%04d/%02d/%02d", "year_now", "month_now", "day_now"))
        dated = observations.select(F.col("prefectures").alias("prefecture"), column, day.alias("day"))
        return dated.dropna(subset=key).groupBy(*key).agg(F.max(column).alias(name))

    sales = (lines.withColumnRenamed("order_day", "day").dropna(subset=key).groupBy(*key, "order_id")
             .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")).groupBy(*key)
             .agg(F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
                  F.count("order_id").alias("orders")))
    days = (sales.join(weather(precipitation, "max_value_the_day", "max_precipitation"), key, "full")
            .join(weather(temperature, "max_temperature_the_day", "max_temperature"), key, "full"))

    def or_zero(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return days.select(*key, or_zero("total_sales", "decimal(38,0)"), or_zero("total_quantity", "decimal(38,0)"),
                       or_zero("orders", "bigint"), "max_precipitation", "max_temperature")
