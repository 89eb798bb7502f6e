"""Row-level findings, profiles and analytics over feeds and warehouse tables.

Where a check in ``suites`` gives a number, the listings here give the rows
behind it, so a data team can fix them.  Analytics reports (top-k, quantiles,
approximate distinct counts) answer dashboard questions over the current
lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kensa.functions import expressions as X
from kensa.functions import parse
from kensa.operators.membership import marked
from kensa.plans import feeds, suites
from kensa.plans.feeds import FILE_MODIFIED_AT, FILE_NAME


# ---------------------------------------------------------------------------
# Feed listings
# ---------------------------------------------------------------------------

def duplicate_row_ids(raw: DataFrame) -> DataFrame:
    """Row ids that occur in more than one feed row, with their row count,
    number of distinct versions (all columns but the file ones) and files.

    Repeated ids are found first with a narrow count (partial aggregation on
    the id alone); only rows that may have one of them then take part in the
    distinct counts, so all other rows are never shuffled whole."""
    ids = raw.select("row_id").filter(F.col("row_id").isNotNull())
    repeated = ids.groupBy("row_id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    values = [c for c in raw.columns if c not in (FILE_NAME, FILE_MODIFIED_AT)]
    flagged, maybe = marked(raw, ["row_id"], repeated.select("row_id"))
    rows = flagged.filter(F.col(maybe))
    versions = rows.select(*values).distinct().groupBy("row_id").agg(F.count(F.lit(1)).alias("versions"))
    files = rows.select("row_id", FILE_NAME).distinct().groupBy("row_id").agg(F.count(FILE_NAME).alias("files"))
    return repeated.join(versions, "row_id").join(files, "row_id").select("row_id", "rows", "versions", "files")


def customer_address_mismatches(customers: DataFrame, post_codes: DataFrame) -> DataFrame:
    """Customer rows whose address is not the post code's municipality
    followed by town; one row per failing comparison."""
    pc = post_codes.select(F.col("post_code").alias("_p_code"), "municipality", "town")
    joined = customers.join(pc, customers["post_code"] == pc["_p_code"], "left")
    expected = F.concat(F.col("municipality"), F.col("town"))
    reason = (F.when(F.col("_p_code").isNull(), "no_post_code")
              .when(F.col("address").isNull() | expected.isNull(), "null_value")
              .otherwise("differs"))
    return (joined.filter(~F.coalesce(F.col("address") == expected, F.lit(False)))
            .select("customer_id", "post_code", "address", expected.alias("expected"),
                    reason.alias("reason")))


def transaction_rule_failures(raw: DataFrame, customers: DataFrame, products: DataFrame,
                              areas: DataFrame) -> DataFrame:
    """Raw transaction rows with ``failed``: the names of columns that are
    required and missing or present and breaking their rule (format, length,
    allowed values, known reference), in feed order."""
    df = suites.flag_known(raw, "customer_id", customers, "customer_id", "_customer_known")
    df = suites.flag_known(df, "product_id", products, "product_id", "_product_known")
    df = suites.flag_known(df, "area", areas, "area", "_area_known")
    L = suites.LEN
    rules = {
        "row_id": parse.is_integer_text("row_id", 38),
        "order_id": L("order_id", 20),
        "order_day": parse.is_year_first_date("order_day"),
        "shipping_day": parse.is_year_first_date("shipping_day"),
        "shipping_mode": L("shipping_mode", 50) & F.col("shipping_mode").isin(*suites.SHIPPING_MODES),
        "customer_id": L("customer_id", 20) & F.col("_customer_known"),
        "country": L("country", 50),
        "area": L("area", 50) & F.col("_area_known"),
        "product_id": L("product_id", 50) & F.col("_product_known"),
        "sales": parse.is_integer_text("sales", 38),
        "quantity": parse.is_integer_text("quantity", 38),
        "discount_rate": parse.matches("discount_rate", parse.RATE_TEXT),
        "profit": parse.is_integer_text("profit", 38),
    }
    flags = []
    for name in feeds.TRANSACTIONS.names:
        if name not in rules:
            continue
        bad = F.col(name).isNull() | ~F.coalesce(rules[name], F.lit(False))
        flags.append(F.when(bad, F.lit(name)))
    failed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return df.withColumn("failed", failed).drop("_customer_known", "_product_known", "_area_known")


def quarantine_invalid_transactions(raw: DataFrame, customers: DataFrame, products: DataFrame,
                                    areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (quarantine, clean): quarantined rows keep all
    their columns plus ``failed``; clean rows are the rest, unchanged."""
    checked = transaction_rule_failures(raw, customers, products, areas)
    bad = F.size("failed") > 0
    return checked.filter(bad), checked.filter(~bad).drop("failed")


def transaction_column_profile(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values and the shortest and
    longest value in characters.

    Values are unpivoted and reduced per (column, value) first, so a value
    held by most rows (a country) is combined before any shuffle."""
    columns = list(columns or [c for c in raw.columns if c != FILE_MODIFIED_AT])
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_cv")).select("_cv.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"))
    return profile


def missing_with_sentinels(raw: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Per column: values that are NULL or exactly a sentinel text, and how
    many of those are sentinels."""
    aggs = []
    for c in raw.columns:
        hit = F.col(c).isin(*sentinels)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.when(F.col(c).isNull() | hit, F.lit(1))).alias("missing"),
            F.count(F.when(hit, F.lit(1))).alias("sentinel_hits")))
    return raw.agg(F.array(*aggs).alias("_a")).select(F.inline("_a"))


# ---------------------------------------------------------------------------
# Warehouse listings
# ---------------------------------------------------------------------------

def orphan_transaction_lines(lines: DataFrame, customers: DataFrame, products: DataFrame,
                             areas: DataFrame) -> DataFrame:
    """Lines whose customer, product or area is absent from its master."""
    df = suites.flag_known(lines.select("row_id", "customer_id", "product_id", "area"),
                           "customer_id", customers, "customer_id", "_c")
    df = suites.flag_known(df, "product_id", products, "product_id", "_p")
    df = suites.flag_known(df, "area", areas, "area", "_a")
    out = df.select(
        "row_id",
        (F.col("customer_id").isNotNull() & ~F.col("_c")).alias("missing_customer"),
        (F.col("product_id").isNotNull() & ~F.col("_p")).alias("missing_product"),
        (F.col("area").isNotNull() & ~F.col("_a")).alias("missing_area"))
    return out.filter(F.col("missing_customer") | F.col("missing_product") | F.col("missing_area"))


def _long(df: DataFrame, key: str, attributes: Sequence[tuple[str, str]], value_name: str) -> DataFrame:
    """Unpivot ``(attribute name, column)`` pairs to rows of key, attribute, value."""
    return df.select(F.col(key), F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(c).alias(value_name)) for a, c in attributes
    ])).alias("_x")).select(key, "_x.*").filter(F.col(value_name).isNotNull())


def master_attribute_mismatches(lines: DataFrame, customers: DataFrame, post_codes: DataFrame,
                                products: DataFrame) -> DataFrame:
    """Each line attribute that differs from a master value: the customer's
    name, the municipality and prefecture of the customer's post code, and the
    product's category, sub-category and name."""
    cust_pc = customers.select("customer_id", "customer_name", "post_code").join(
        post_codes.select("post_code", F.col("municipality").alias("_m"), F.col("prefecture").alias("_p")),
        "post_code", "left")
    cust_long = _long(cust_pc, "customer_id", [("customer_name", "customer_name"),
                                               ("municipality", "_m"), ("prefecture", "_p")],
                      "master_value").distinct()
    prod_long = _long(products, "product_id", [("category", "category"),
                                               ("sub_category", "sub_category"),
                                               ("product_name", "product_name")],
                      "master_value").distinct()
    line_c = lines.select("row_id", "customer_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("line_value"))
        for a in ("customer_name", "municipality", "prefecture")])).alias("_x")
    ).select("row_id", "customer_id", "_x.*").filter(F.col("line_value").isNotNull())
    line_p = lines.select("row_id", "product_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("line_value"))
        for a in ("category", "sub_category", "product_name")])).alias("_x")
    ).select("row_id", "product_id", "_x.*").filter(F.col("line_value").isNotNull())
    cols = ["row_id", "attribute", "line_value", "master_value"]
    by_customer = line_c.join(cust_long, ["customer_id", "attribute"]).select(*cols)
    by_product = line_p.join(prod_long, ["product_id", "attribute"]).select(*cols)
    return (by_customer.unionByName(by_product)
            .filter(F.col("line_value") != F.col("master_value")))


def sales_above_list_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose sales exceed a list price of their product."""
    prices = (products.select("product_id", "list_price")
              .filter(F.col("product_id").isNotNull() & F.col("list_price").isNotNull()).distinct())
    return (lines.select("row_id", "product_id", "sales").filter(F.col("sales").isNotNull())
            .join(prices, "product_id")
            .filter(F.col("sales") > F.col("list_price"))
            .select("row_id", "product_id", "sales", "list_price"))


def profit_formula_violations(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose profit is not sales minus a cost price of their product."""
    costs = (products.select("product_id", "cost_price")
             .filter(F.col("product_id").isNotNull() & F.col("cost_price").isNotNull()).distinct())
    expected = (F.col("sales") - F.col("cost_price")).cast("decimal(38,0)")
    return (lines.select("row_id", "product_id", "sales", "profit")
            .filter(F.col("sales").isNotNull() & F.col("profit").isNotNull())
            .join(costs, "product_id")
            .filter(F.col("profit") != expected)
            .select("row_id", "profit", "sales", "cost_price", expected.alias("expected_profit")))


def same_day_shipping_violations(lines: DataFrame) -> DataFrame:
    """Same-day-delivery lines shipped on another day than ordered."""
    return (lines.filter((F.col("shipping_mode") == suites.SAME_DAY_MODE)
                         & F.col("order_day").isNotNull() & F.col("shipping_day").isNotNull()
                         & (F.col("order_day") != F.col("shipping_day")))
            .select("row_id", "order_day", "shipping_day",
                    F.datediff("shipping_day", "order_day").alias("days_late")))


def incomplete_weather_records(precipitation: DataFrame, temperature: DataFrame) -> DataFrame:
    """Observations whose record value is present without its quality code or
    a date part; ``missing`` names the absent parts."""
    groups = {
        "precipitation": (precipitation, (("top1", "top1_value_until_the_day_before"),
                                          ("monthtop1", "monthtop1_value_until_the_day_before"))),
        "temperature": (temperature, (("this_year", "max_temperature_this_year"),
                                      ("top1", "top1_temperature_until_the_day_before"),
                                      ("monthtop1", "monthtop1_temperature_until_the_day_before"))),
    }
    parts = []
    for feed, (df, members) in groups.items():
        records = []
        for label, value in members:
            missing = F.filter(F.array(*[F.when(F.col(f"{p}_{value}").isNull(), F.lit(p))
                                         for p in suites.GROUP_PARTS]), lambda x: x.isNotNull())
            records.append(F.struct(F.lit(label).alias("record_group"),
                                    F.col(value).isNotNull().alias("_present"),
                                    missing.alias("missing")))
        parts.append(df.select(F.lit(feed).alias("feed"), *feeds.WEATHER_KEY,
                               F.explode(F.array(*records)).alias("_r"))
                     .select("feed", *feeds.WEATHER_KEY, "_r.*")
                     .filter(F.col("_present") & (F.size("missing") > 0)).drop("_present"))
    return reduce(DataFrame.unionByName, parts)


def precipitation_above_daily_max(precipitation: DataFrame) -> DataFrame:
    """Observations whose current value exceeds the day's maximum."""
    return (precipitation.filter(F.col("value_now") > F.col("max_value_the_day"))
            .select(*feeds.WEATHER_KEY, "value_now", "max_value_the_day",
                    (F.col("value_now") - F.col("max_value_the_day")).cast("decimal(38,1)").alias("excess")))


# ---------------------------------------------------------------------------
# Analytics
# ---------------------------------------------------------------------------

def approx_distinct_customers(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buying customers per area and order month.

    Uses mergeable HLL sketches (relative error about 0.8% at ``lg_config_k``
    14; small counts are held as exact coupon lists), plus the exact number
    of lines."""
    dated = lines.filter(F.col("order_day").isNotNull()).withColumn(
        "year_month", X.month_label("order_day"))
    agg = dated.groupBy("area", "year_month").agg(
        F.hll_sketch_agg(F.col("customer_id"), lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("lines"))
    return agg.select("area", "year_month",
                      F.hll_sketch_estimate("_sketch").cast("double").alias("customers"), "lines")


def approx_sales_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per
    category; values are actual sales with rank error at most n/accuracy."""
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    agg = (lines.filter(F.col("sales").isNotNull()).groupBy("category")
           .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")))
    return agg.select("category", "lines",
                      *[F.col("_q")[i].cast("decimal(38,0)").alias(n) for i, n in
                        enumerate(("p50", "p90", "p99"))])


def top_customers_by_sales(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest total sales (ties by id)."""
    totals = (lines.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.sum("sales").cast("decimal(38,0)").alias("total_sales"),
                   F.count_distinct("order_id").alias("orders"))
              .filter(F.col("total_sales").isNotNull()))
    top = totals.orderBy(F.col("total_sales").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "total_sales", "orders")


def top_products_by_area(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per area, the ``k`` products sold in the largest quantity."""
    totals = (lines.filter(F.col("area").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("area", "product_id")
              .agg(F.sum("quantity").cast("decimal(38,0)").alias("quantity"))
              .filter(F.col("quantity").isNotNull()))
    w = Window.partitionBy("area").orderBy(F.col("quantity").desc(), F.col("product_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("area", "rank", "product_id", "quantity"))


def lines_missed_by_mart(raw: DataFrame, window_days: int = 30) -> DataFrame:
    """Raw lines that arrived more than ``window_days`` after their order day,
    after the mart's refresh window had passed them, per area and month."""
    order_day = parse.parse_slash_date("order_day")
    delay = F.datediff(parse.file_date(FILE_NAME), order_day)
    late = (raw.select("area", order_day.alias("_day"), delay.alias("_delay"),
                       parse.parse_integer("sales").alias("_sales"))
            .filter(F.col("_day").isNotNull() & (F.col("_delay") > window_days)))
    return (late.groupBy("area", X.month_label("_day").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.coalesce(F.sum("_sales"), F.lit(0)).cast("decimal(38,0)").alias("late_sales"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


DISCOUNT_EDGES = (0.00, 0.10, 0.20, 0.50)
DISCOUNT_WEIGHTS = (0.55, 0.25, 0.15, 0.05)


def distribution_distance(values: Column, df: DataFrame, edges: Sequence[float],
                          weights: Sequence[float], check_id: str,
                          max_distance: float = 0.1) -> DataFrame:
    """Total variation distance between the binned values of a column and
    reference weights.  Bins are inclusive upper edges plus an overflow bin
    of weight 0.  One row: check_id, value, outcome."""
    v = F.col("_v")
    bin_expr = None
    for i, e in enumerate(edges):
        cond = v <= F.lit(str(e)).cast("decimal(38,10)")
        bin_expr = F.when(cond, i) if bin_expr is None else bin_expr.when(cond, i)
    bin_expr = bin_expr.otherwise(len(edges))
    ref = list(weights) + [0.0]
    counts = (df.select(values.alias("_v")).filter(F.col("_v").isNotNull())
              .select(bin_expr.alias("_bin")).groupBy("_bin").agg(F.count(F.lit(1)).alias("_n")))
    total = F.sum("_n").over(Window.partitionBy())
    shares = counts.withColumn("_share", F.col("_n") / total)
    per_bin = F.array(*[F.lit(w) for w in ref])
    # bins present in the data contribute |share - weight|; absent bins |weight|
    dist = shares.agg(
        F.sum(F.abs(F.col("_share") - per_bin[F.col("_bin")])).alias("_present"),
        F.sum(per_bin[F.col("_bin")]).alias("_covered"),
        F.count(F.lit(1)).alias("_bins"))
    value = F.when(F.col("_bins") > 0,
                   (F.col("_present") + (F.lit(sum(ref)) - F.col("_covered"))) / 2)
    return dist.select(F.lit(check_id).alias("check_id"), value.cast("double").alias("value"),
                       F.when(F.coalesce(value <= max_distance, F.lit(False)), "pass")
                       .otherwise("fail").alias("outcome"))


def file_load_summary(raw: DataFrame, feed) -> DataFrame:
    """Per landed file of a file feed, what the ordered load makes of it:
    rows, rows with a bad key, keys it holds, keys it holds conflicting rows
    for (not applied), keys whose current version comes from it, and keys it
    applied that a later file superseded.

    The counts follow the load: keys that may repeat are compared per file, and
    a row whose key stands alone is current.  So a file whose rows never reach
    the warehouse stands out."""
    from kensa.operators import merge
    from kensa.plans import loads
    compared, single = loads.split_batch(raw, feed, loads.repeated_keys(raw, feed))
    per_file = (loads.per_file_versions(compared, feed)
                .select(*feed.key, merge.ORDER, F.col("_lo").eqNullSafe(F.col("_hi")).alias("_agree")))
    winners = per_file.filter("_agree").groupBy(*feed.key).agg(F.max(merge.ORDER).alias("_win"))
    keyed = (per_file.join(winners, [*feed.key], "left")
             .select(F.col(merge.ORDER).getField("file_name").alias(FILE_NAME), "_agree",
                     (F.col(merge.ORDER) == F.col("_win")).alias("_is_current")))
    alone = single.select(FILE_NAME, F.lit(True).alias("_agree"), F.lit(True).alias("_is_current"))
    per_key = keyed.unionByName(alone).groupBy(FILE_NAME).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(~F.col("_agree"), 1)).alias("conflicting_keys"),
        F.count(F.when(F.col("_is_current"), 1)).alias("current_keys"))
    valid = loads.key_is_valid(feed)
    per_row = raw.groupBy(FILE_NAME).agg(F.count(F.lit(1)).alias("rows"),
                                          F.count(F.when(~valid, 1)).alias("bad_key_rows"))
    out = per_row.join(per_key, FILE_NAME, "left").fillna(0, ["keys", "conflicting_keys", "current_keys"])
    return out.select(FILE_NAME, parse.file_date(FILE_NAME).alias("file_date"), "rows", "bad_key_rows",
                      "keys", "conflicting_keys", "current_keys",
                      (F.col("keys") - F.col("conflicting_keys") - F.col("current_keys")).alias("superseded_keys"))


# ---------------------------------------------------------------------------
# Products bought together
# ---------------------------------------------------------------------------

def order_baskets(lines: DataFrame) -> DataFrame:
    """Each order's different products, in binary order."""
    return (lines.select("order_id", "product_id").dropna().groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("products")))


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products that an order holds together, with how many orders hold both
    and each, and the lift: how much more often than by chance.

    ``baskets`` is read several times, so pass stored ones.  Pairs grow with the square of
    an order, which holds few products."""
    orders = baskets.count()
    singles = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = (baskets.select("products", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("pair_orders")))
    for side in "ab":
        counted = singles.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        pairs = pairs.join(counted, f"product_{side}")
    lift = F.col("pair_orders").cast("double") * orders / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))
