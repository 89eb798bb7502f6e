"""Learned and projected views of the warehouse: return risk and daily sales
forecasts.

Both are built from per-order or per-day aggregates computed by Spark; model
fitting uses Spark ML, so training data never passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kensa.plans import mart

RETURN_MARKS = mart.RETURN_MARKS
CATEGORICAL = ("shipping_mode", "customer_type", "area", "gender", "marital_status")
NUMERIC = ("lines", "log_sales", "quantity", "avg_discount", "max_discount", "furniture_lines",
           "appliance_lines", "office_lines", "avg_list_price", "ship_days")
CATEGORIES = {"furniture_lines": "家具", "appliance_lines": "家電", "office_lines": "事務用品"}


def order_features(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order (non-NULL id and day): its first order day and
    features from its lines, its customer and its products."""
    one_customer = (customers.groupBy("customer_id")
                    .agg(F.min("gender").alias("gender"), F.min("marital_status").alias("marital_status")))
    one_product = products.groupBy("product_id").agg(F.avg("list_price").alias("_list"))
    dated = (lines.filter(F.col("order_id").isNotNull() & F.col("order_day").isNotNull())
             .join(one_product, "product_id", "left"))
    aggs = [
        F.min("order_day").alias("order_day"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.log1p(F.greatest(F.coalesce(F.sum("sales"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("quantity"),
        F.coalesce(F.avg("discount_rate"), F.lit(0)).cast("double").alias("avg_discount"),
        F.coalesce(F.max("discount_rate"), F.lit(0)).cast("double").alias("max_discount"),
        F.coalesce(F.avg("_list"), F.lit(0)).cast("double").alias("avg_list_price"),
        F.coalesce(F.avg(F.datediff("shipping_day", "order_day")), F.lit(0)).cast("double").alias("ship_days"),
        F.min("shipping_mode").alias("shipping_mode"),
        F.min("customer_type").alias("customer_type"),
        F.min("area").alias("area"),
        F.min("customer_id").alias("customer_id"),
    ]
    aggs += [F.count(F.when(F.col("category") == v, 1)).cast("double").alias(k)
             for k, v in CATEGORIES.items()]
    orders = dated.groupBy("order_id").agg(*aggs)
    return orders.join(one_customer, "customer_id", "left")


def return_labels(returns: DataFrame, marks=RETURN_MARKS) -> DataFrame:
    return returns.filter(F.col("return_flag").isin(*marks)).select(
        "order_id", F.lit(1.0).alias("label"))


def labelled_orders(lines: DataFrame, returns: DataFrame, customers: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Orders with their features and label: 1 if returned, else 0."""
    orders = order_features(lines, customers, products)
    return (orders.join(return_labels(returns), "order_id", "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))


def return_risk(labelled: DataFrame, split=dt.date(2024, 10, 1), reg_param: float = 0.05) -> DataFrame:
    """Fit a logistic regression of "order returned" on orders dated before
    ``split`` and score every order dated on or after it.  The fit reads
    ``labelled`` many times, so pass stored ``labelled_orders``.

    Features come only from the order's lines and the masters.  The model is
    regularised; with an intercept its mean prediction matches the training
    share of returned orders, so scores stay calibrated even when labels
    carry little signal."""
    cats = list(CATEGORICAL)
    filled = labelled.fillna({c: "(none)" for c in cats})
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                                outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=list(NUMERIC) + [f"{c}_vec" for c in cats],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label",
                                     regParam=reg_param, elasticNetParam=0.0, standardization=True))
    train = filled.filter(F.col("order_day") < F.lit(split))
    score = filled.filter(F.col("order_day") >= F.lit(split))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("order_id", vector_to_array("probability")[1].alias("probability"))


def daily_sales_history(lines: DataFrame) -> DataFrame:
    """Sales per area and order day over current lines, with zero-sales days
    filled in between each area's first and last day."""
    daily = (lines.filter(F.col("order_day").isNotNull() & F.col("area").isNotNull())
             .groupBy("area", "order_day").agg(F.sum("sales").alias("sales")))
    span = daily.groupBy("area").agg(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
    days = span.select("area", F.explode(F.sequence("first", "last")).alias("order_day"))
    return (days.join(daily, ["area", "order_day"], "left")
            .withColumn("sales", F.coalesce(F.col("sales"), F.lit(0)).cast("double")))


def daily_sales_forecast(lines: DataFrame, horizon: int = 30, half_life: int = 42) -> DataFrame:
    """Forecast each area's daily sales for the ``horizon`` days after its
    last order day from its whole history (zero-sales days included), in
    which a day's weight halves every ``half_life`` days.

    ``forecast_sales`` is the weighted mean, the expected sales of a day, so
    30 days of forecasts add up to the expected month.  Days are lumpy (a few
    large orders make a day), so ``typical_sales`` gives the median day and
    ``lower``/``upper`` the 10th and 90th percentiles.  Weekday means were
    tried and backtested worse: the history shows no weekly pattern."""
    hist = daily_sales_history(lines)
    last = hist.groupBy("area").agg(F.max("order_day").alias("last"))
    age = F.date_diff("last", "order_day")
    weight = F.greatest(F.round(1e6 * F.pow(F.lit(0.5), age / half_life)), F.lit(1)).cast("long")
    level = (hist.join(last, "area").withColumn("weight", weight).groupBy("area", "last").agg(
        (F.sum(F.col("sales") * F.col("weight")) / F.sum("weight")).alias("mean"),
        F.percentile("sales", [0.1, 0.5, 0.9], F.col("weight")).alias("q")))
    future = level.select("area", "mean", "q", F.explode(F.sequence(
        F.date_add("last", 1), F.date_add("last", horizon))).alias("forecast_day"))
    return future.select("area", "forecast_day", F.col("mean").alias("forecast_sales"),
                         F.col("q")[1].alias("typical_sales"),
                         F.col("q")[0].alias("lower"), F.col("q")[2].alias("upper"))


def forecast_backtest(lines: DataFrame, cutoff: dt.date, horizon: int = 30) -> DataFrame:
    """Errors per area of forecasts made from lines ordered before ``cutoff``
    against the actual sales of the next ``horizon`` days (days without sales
    count as zero): mean absolute error, root mean squared error, bias
    (forecast minus actual) and the root mean squared error a zero forecast
    would have."""
    history = lines.filter(F.col("order_day") < F.lit(cutoff))
    fc = daily_sales_forecast(history, horizon)
    actual = (lines.filter(F.col("order_day").isNotNull() & F.col("area").isNotNull())
              .groupBy("area", F.col("order_day").alias("forecast_day"))
              .agg(F.sum("sales").cast("double").alias("sales")))
    joined = fc.join(actual, ["area", "forecast_day"], "left").withColumn(
        "sales", F.coalesce(F.col("sales"), F.lit(0.0)))
    err = F.col("forecast_sales") - F.col("sales")
    return (joined.groupBy("area")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(err).alias("bias"),
                 F.avg("sales").alias("mean_sales"),
                 F.sqrt(F.avg(F.col("sales") * F.col("sales"))).alias("rmse_zero")))
