"""Check suites of the feeds, the staging and warehouse layers and the mart.

Feed suites check raw text as it landed.  Lookups against masters are left
joins in which a repeated master key multiplies rows; every check of a feed
suite counts the joined rows.  The warehouse suite counts each line once, by
looking only at the first copy of every master key (``_first``), and pairs of
a line and a master row where it compares them.  Everything except key checks
is one aggregation over the joined table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kensa.functions import parse
from kensa.operators import checks as C
from kensa.operators.suite import run_suite
from kensa.plans import feeds

SHIPPING_MODES = ("通常配送", "セカンド クラス", "ファースト クラス", "即日配送")
SAME_DAY_MODE = "即日配送"
CUSTOMER_TYPES = ("消費者", "小規模事業所", "大企業")
CONSUMER_TYPE = "消費者"
GENDERS = ("男", "女", "F", "M")
MARITAL_STATUSES = ("既婚", "未婚")
BLOOD_TYPES = ("AB型", "A型", "B型", "O型")
RETURN_FLAG_VALUES = ("○", "1")
# Product id: 1-5 kana/kanji, '-', 1-5 kana/kanji, '-', eight ASCII digits.
PRODUCT_ID_TEXT = r"^[\x{3040}-\x{30FF}\x{4E00}-\x{9FAF}]{1,5}-[\x{3040}-\x{30FF}\x{4E00}-\x{9FAF}]{1,5}-[0-9]{8}\z"

LEN = C.max_length


def _c(name: str) -> Column:
    return F.col(name)


def _all(conds: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def with_ordinal(df: DataFrame, key: str, ordinal: str) -> DataFrame:
    """Number the rows sharing a key value 1, 2, ... (deterministically).

    Rows are dealt by key and its length, not by key alone.  So a join on the key shuffles
    them itself, and only then can adaptive execution split the lines of a customer who has
    a large share of all."""
    w = Window.partitionBy(key, F.length(key)).orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])
    return df.withColumn(ordinal, F.row_number().over(w))


def known_values(values: DataFrame, column: str, marker: str) -> DataFrame:
    """Distinct non-NULL values of a column with a TRUE marker, for a left
    join that flags known references without multiplying rows.  Grouped by the length too,
    for the same reason as in ``with_ordinal``."""
    value = f"{marker}_value"
    return (values.select(F.col(column).alias(value)).filter(F.col(value).isNotNull())
            .groupBy(value, F.length(value).alias("_length")).agg(F.lit(True).alias(marker)).drop("_length"))


def flag_known(df: DataFrame, column: str, values: DataFrame, value_column: str,
               marker: str) -> DataFrame:
    known = known_values(values, value_column, marker)
    return (df.join(known, df[column] == known[f"{marker}_value"], "left")
            .drop(f"{marker}_value")
            .withColumn(marker, F.coalesce(F.col(marker), F.lit(False))))


def _decimal_int(c: Column, max_len: int = 38) -> Column:
    """Valid integer text (optional sign) as a decimal, else NULL."""
    return F.when(parse.is_integer_text(c, max_len),
                  F.regexp_replace(c, r"^\+", "").try_cast("decimal(38,0)"))


def _check_date(c: Column) -> Column:
    """Valid check-format date as a date, else NULL."""
    return F.when(parse.is_year_first_date(c),
                  F.try_to_date(F.regexp_replace(c, r"[-.]", "/"), "yyyy/M/d"))


def _suite_results(df: DataFrame, checks: Sequence[C.Check],
                   by: Sequence[str] = ()) -> DataFrame:
    return run_suite(df, checks, by=by).select(*by, "check_id", "metric", "value", "outcome")


def _presence_and_length(columns: dict[str, int], required: Sequence[str]) -> list[C.Check]:
    out = [C.missing(c) for c in required]
    out += [C.invalid(c, LEN(c, n)) for c, n in columns.items()]
    return out


# ---------------------------------------------------------------------------
# Master feeds
# ---------------------------------------------------------------------------

def validate_makers(makers: DataFrame) -> DataFrame:
    """Key uniqueness, required values and lengths of the maker feed."""
    checks = [C.duplicates(["maker_id"])]
    checks += _presence_and_length({"maker_id": 50, "maker_name": 50}, ["maker_id", "maker_name"])
    return _suite_results(makers, checks)


def validate_area_managers(areas: DataFrame, min_rows: int = 10) -> DataFrame:
    """At least ``min_rows`` rows, unique areas, required values, lengths."""
    checks = [C.row_count(min_rows), C.duplicates(["area"])]
    checks += _presence_and_length({"area": 50, "area_manager": 50}, ["area", "area_manager"])
    return _suite_results(areas, checks)


POST_CODE_LIMITS = {"post_code": 7, "prefecture": 10, "municipality": 20, "town": 50,
                    "prefecture_roman": 20, "municipality_roman": 50, "town_roman": 100}


def validate_post_codes(post_codes: DataFrame) -> DataFrame:
    """Unique codes, seven required columns and their maximum lengths."""
    checks = [C.duplicates(["post_code"])]
    checks += _presence_and_length(POST_CODE_LIMITS, list(POST_CODE_LIMITS))
    return _suite_results(post_codes, checks)


def validate_customers(customers: DataFrame, post_codes: DataFrame) -> DataFrame:
    """Unique ids, required and allowed values, formats, and that the address
    equals the post code's municipality followed by town."""
    codes = post_codes.select(F.col("post_code").alias("_p_code"), F.concat("municipality", "town").alias("_p_address"))
    df = customers.join(codes, customers["post_code"] == codes["_p_code"], "left")
    rules = {
        "customer_id": LEN("customer_id", 20),
        "customer_name": LEN("customer_name", 20),
        "gender": LEN("gender", 1) & C.allowed("gender", GENDERS),
        "birthday": parse.is_year_first_date("birthday"),
        "marital_status": LEN("marital_status", 2) & C.allowed("marital_status", MARITAL_STATUSES),
        "blood_type": LEN("blood_type", 3) & C.allowed("blood_type", BLOOD_TYPES),
        "prefecture": LEN("prefecture", 10),
        "carrier": LEN("carrier", 100),
        "curry_style": LEN("curry_style", 100),
        "post_code": parse.matches("post_code", parse.POST_CODE_TEXT),
        "address": LEN("address", 500),
    }
    checks = [C.duplicates(["customer_id"])]
    checks += [C.missing(c) for c in feeds.CUSTOMERS.names]
    checks += [C.invalid(c, ok) for c, ok in rules.items()]
    checks.append(C.flag_mismatch("address", C.equality_flag("address", "_p_address")))
    return _suite_results(df, checks)


def validate_products(products: DataFrame, makers: DataFrame,
                      list_above_cost_expected: bool = False) -> DataFrame:
    """Unique ids, required values, lengths, formats, known makers, sale
    period and price against cost.

    The price rule counts products whose list price exceeds the cost price:
    it expects no margin, as the feed's rule book defines it
    (``list_above_cost_expected=False``)."""
    df = flag_known(products, "maker_id", makers, "maker_id", "_maker_known")
    rules = {
        "product_id": LEN("product_id", 50),
        "maker_id": LEN("maker_id", 50) & F.col("_maker_known"),
        "category": LEN("category", 50),
        "sub_category": LEN("sub_category", 50),
        "product_name": LEN("product_name", 50),
        "cost_price": parse.is_integer_text("cost_price", 38),
        "list_price": parse.is_integer_text("list_price", 38),
        "sale_start": parse.is_year_first_date("sale_start"),
        "sale_end": parse.is_year_first_date("sale_end"),
    }
    start, end = _check_date(_c("sale_start")), _check_date(_c("sale_end"))
    cost, price = _decimal_int(_c("cost_price")), _decimal_int(_c("list_price"))
    above = F.coalesce(price > cost, F.lit(False))
    checks = [C.duplicates(["product_id"])]
    checks += [C.missing(c) for c in feeds.PRODUCTS.names]
    checks += [C.invalid(c, ok) for c, ok in rules.items()]
    checks.append(C.failed_rows("start_after_end", F.coalesce(start > end, F.lit(False))))
    checks.append(C.failed_rows("list_above_cost", above != F.lit(list_above_cost_expected)))
    return _suite_results(df, checks)


def validate_budgets(budgets: DataFrame, areas: DataFrame) -> DataFrame:
    """Unique category-area-month keys, required values, known areas, month
    label length and format, integer budgets."""
    df = flag_known(budgets, "area", areas, "area", "_area_known")
    checks = [C.duplicates(["product_category", "area", "year_month"], "duplicate_count:key")]
    checks += [C.missing(c) for c in feeds.BUDGETS.names]
    checks += [
        C.invalid("product_category", LEN("product_category", 50)),
        C.invalid("area", LEN("area", 50) & F.col("_area_known")),
        C.invalid("budget", parse.is_integer_text("budget", 38)),
        C.invalid("year_month", LEN("year_month", 10), check_id="invalid_count:year_month:length"),
        C.invalid("year_month", parse.matches("year_month", parse.MONTH_LABEL_TEXT),
                  check_id="invalid_count:year_month:format"),
    ]
    return _suite_results(df, checks)


def validate_returns(returns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unique order ids, required values, lengths and the allowed marks."""
    checks = [
        C.duplicates(["order_id"]),
        C.missing("order_id"), C.missing("return_flag"),
        C.invalid("order_id", LEN("order_id", 20)),
        C.invalid("return_flag", LEN("return_flag", 1) & C.allowed("return_flag", RETURN_FLAG_VALUES)),
    ]
    return _suite_results(returns, checks, by)


# ---------------------------------------------------------------------------
# Transactions: lookups shared by the feed and warehouse suites
# ---------------------------------------------------------------------------

def enrich_lines(lines: DataFrame, customers: DataFrame, post_codes: DataFrame,
                 products: DataFrame, number_copies: bool = False) -> DataFrame:
    """Left-join lines to their customer, the customer's post code and their
    product.  Repeated master keys multiply rows; with ``number_copies``,
    ``_c_ord``, ``_p_ord`` and ``_d_ord`` number the copies of each master key
    so checks can pick the multiplicity they need."""
    cust = customers.select(
        F.col("customer_id").alias("_c_id"), F.col("customer_name").alias("_c_name"),
        F.col("post_code").alias("_c_post"))
    post = post_codes.select(
        F.col("post_code").alias("_p_code"), F.col("municipality").alias("_p_muni"),
        F.col("prefecture").alias("_p_pref"))
    prod = products.select(
        F.col("product_id").alias("_d_id"), F.col("category").alias("_d_cat"),
        F.col("sub_category").alias("_d_sub"), F.col("product_name").alias("_d_name"),
        F.col("list_price").alias("_d_list"), F.col("cost_price").alias("_d_cost"))
    if number_copies:
        cust, post, prod = (with_ordinal(cust, "_c_id", "_c_ord"), with_ordinal(post, "_p_code", "_p_ord"),
                            with_ordinal(prod, "_d_id", "_d_ord"))
    out = lines.join(cust, lines["customer_id"] == cust["_c_id"], "left")
    out = out.join(post, out["_c_post"] == post["_p_code"], "left")
    return out.join(prod, out["product_id"] == prod["_d_id"], "left")


def _first(*ords: str) -> Column:
    return _all([F.coalesce(F.col(o), F.lit(1)) == 1 for o in ords])


def validate_transactions(lines: DataFrame, customers: DataFrame, post_codes: DataFrame,
                          areas: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The 36 checks of the raw transaction feed."""
    df = enrich_lines(lines, customers, post_codes, products)
    df = flag_known(df, "area", areas, "area", "_area_known")
    df = df.withColumn("order_product", F.concat("order_id", "product_id"))
    required = ["row_id", "order_id", "order_day", "shipping_day", "shipping_mode", "customer_id",
                "country", "area", "product_id", "sales", "quantity", "discount_rate", "profit"]
    rules = {
        "row_id": parse.is_integer_text("row_id", 38),
        "order_id": LEN("order_id", 20),
        "order_day": parse.is_year_first_date("order_day"),
        "shipping_day": parse.is_year_first_date("shipping_day"),
        "shipping_mode": LEN("shipping_mode", 50) & C.allowed("shipping_mode", SHIPPING_MODES),
        "customer_id": LEN("customer_id", 20) & F.col("_c_id").isNotNull(),
        "country": LEN("country", 50),
        "area": LEN("area", 50) & F.col("_area_known"),
        "product_id": LEN("product_id", 50) & F.col("_d_id").isNotNull(),
        "sales": parse.is_integer_text("sales", 38),
        "quantity": parse.is_integer_text("quantity", 38),
        "discount_rate": parse.matches("discount_rate", parse.RATE_TEXT),
        "profit": parse.is_integer_text("profit", 38),
    }
    sales, profit = _decimal_int(_c("sales")), _decimal_int(_c("profit"))
    list_price, cost = _decimal_int(_c("_d_list")), _decimal_int(_c("_d_cost"))
    checks = [C.duplicates(["row_id"]), C.duplicates(["order_product"], "duplicate_count:order_product")]
    checks += [C.missing(c) for c in required]
    checks += [C.invalid(c, rules[c]) for c in required]
    for col, master in (("customer_name", "_c_name"), ("municipality", "_p_muni"),
                        ("prefecture", "_p_pref"), ("category", "_d_cat"),
                        ("sub_category", "_d_sub"), ("product_name", "_d_name")):
        checks.append(C.flag_mismatch(col, C.equality_flag(col, master)))
    checks.append(C.failed_rows("sales_above_list", F.coalesce(sales > list_price, F.lit(False))))
    checks.append(C.failed_rows("profit_formula",
                                ~F.coalesce(profit == sales - cost, F.lit(False))))
    return _suite_results(df, checks, by)


def _row_count_where(df: DataFrame, cond: Column, sign: int) -> DataFrame:
    return df.agg((F.count(F.when(cond, F.lit(1))) * sign).alias("_n"))


def validate_warehouse_transactions(lines: DataFrame, staged: DataFrame, customers: DataFrame,
                                    post_codes: DataFrame, areas: DataFrame,
                                    products: DataFrame, as_of) -> DataFrame:
    """The 26 checks of the warehouse transaction table: content,
    references, agreement with masters (inner-join semantics: only present,
    unequal pairs count), price and profit rules, and the row count since
    ``as_of`` reconciled with staging."""
    df = enrich_lines(lines, customers, post_codes, products, number_copies=True)
    df = flag_known(df, "area", areas, "area", "_area_known")
    df = df.withColumn("order_product", F.concat("order_id", "product_id"))
    first = _first("_c_ord", "_p_ord", "_d_ord")
    per_customer = _first("_p_ord", "_d_ord")     # one row per (line, customer row)
    per_post = _first("_d_ord")                   # one row per (line, customer, post row)
    per_product = _first("_c_ord", "_p_ord")      # one row per (line, product row)

    def differs(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) != F.col(b), F.lit(False))

    checks = [C.missing(c, where=first) for c in
              ("row_id", "order_id", "order_day", "shipping_day", "shipping_mode", "customer_id")]
    checks.append(C.duplicates(["row_id"]))
    checks += [
        C.invalid("order_id", C.exact_length("order_id", 15), where=first),
        C.invalid("shipping_mode", C.allowed("shipping_mode", SHIPPING_MODES), where=first),
        C.invalid("customer_type", C.allowed("customer_type", CUSTOMER_TYPES), where=first),
        C.invalid("product_id", parse.matches("product_id", PRODUCT_ID_TEXT), where=first),
        C.failed_rows("same_day", first & (F.col("shipping_mode") == SAME_DAY_MODE)
                      & F.coalesce(F.col("shipping_day") != F.col("order_day"), F.lit(False))),
        C.failed_rows("consumer_name", first & (F.col("customer_type") == CONSUMER_TYPE)
                      & F.col("customer_name").isNull()),
        C.failed_rows("customer_id", first & F.col("customer_id").isNotNull() & F.col("_c_id").isNull(),
                      metric="orphan_count"),
        C.failed_rows("area", first & F.col("area").isNotNull() & ~F.col("_area_known"),
                      metric="orphan_count"),
        C.failed_rows("product_id", first & F.col("product_id").isNotNull() & F.col("_d_id").isNull(),
                      metric="orphan_count"),
        C.surplus_rows(["order_id", "product_id"], "surplus_rows:order_product"),
    ]
    mism = [
        ("customer_name", per_customer & differs("customer_name", "_c_name")),
        ("municipality", per_post & F.col("_p_code").isNotNull() & differs("municipality", "_p_muni")),
        ("prefecture", per_post & F.col("_p_code").isNotNull() & differs("prefecture", "_p_pref")),
        ("category", per_product & differs("category", "_d_cat")),
        ("sub_category", per_product & differs("sub_category", "_d_sub")),
        ("product_name", per_product & differs("product_name", "_d_name")),
    ]
    checks += [C.failed_rows(name, cond, metric="mismatch_count") for name, cond in mism]
    checks += [
        C.failed_rows("sales_above_list", per_product
                      & F.coalesce(F.col("sales") > F.col("_d_list"), F.lit(False))),
        C.failed_rows("profit_formula", per_product
                      & F.coalesce(F.col("profit") != F.col("sales") - F.col("_d_cost"), F.lit(False))),
    ]
    results = run_suite(df, checks, key_df=lines).select("check_id", "metric", "value", "outcome")
    # staging reconciliation: warehouse rows since as_of minus staging rows since as_of
    since = F.lit(as_of).cast("date")
    diff = (_row_count_where(lines, F.col("order_day") >= since, 1)
            .unionByName(_row_count_where(staged, F.col("order_day") >= since, -1))
            .agg(F.sum("_n").alias("value")))
    recon = diff.select(F.lit("reconcile:stg_rows").alias("check_id"), F.lit("reconcile").alias("metric"),
                        F.col("value").cast("bigint").alias("value"),
                        F.when(F.col("value") == 0, "pass").otherwise("fail").alias("outcome"))
    return results.unionByName(recon)


# ---------------------------------------------------------------------------
# Weather feeds
# ---------------------------------------------------------------------------

PRECIPITATION_MEASURES = ("value_now", "max_value_the_day", "top1_value_until_the_day_before",
                          "monthtop1_value_until_the_day_before")
PRECIPITATION_GROUPS = ("top1_value_until_the_day_before", "monthtop1_value_until_the_day_before")
TEMPERATURE_MEASURES = ("max_temperature_the_day", "deviation_temperature_common_year",
                        "deviation_temperature_the_day_before", "max_temperature_this_year",
                        "top1_temperature_until_the_day_before",
                        "monthtop1_temperature_until_the_day_before")
TEMPERATURE_GROUPS = ("max_temperature_this_year", "top1_temperature_until_the_day_before",
                      "monthtop1_temperature_until_the_day_before")
WEATHER_REQUIRED = ("observatory_no", "prefectures", "place", "year_now", "month_now", "day_now",
                    "hour_now", "minute_now", "year_statistics_start")
GROUP_PARTS = ("quality", "year", "month", "day")


def weather_integer_width(column: str, one_digit: Sequence[str] = ()) -> int:
    """Maximum characters of an integer column of the weather feeds."""
    if column in ("observatory_no", "international_price"):
        return 10
    if column.startswith("year_"):
        return 4
    if column.startswith("quality_") or column in one_digit:
        return 1
    return 2


def incomplete_group(value_column: str) -> Column:
    """The record value is present but a quality code or date part is not."""
    parts = [F.col(f"{p}_{value_column}").isNull() for p in GROUP_PARTS]
    missing_any = parts[0] | parts[1] | parts[2] | parts[3]
    return F.col(value_column).isNotNull() & missing_any


def _weather_checks(feed: feeds.Feed, measures: Sequence[str], signed: bool,
                    one_digit: Sequence[str] = ()) -> list[C.Check]:
    pattern = parse.SIGNED_MEASURE_TEXT if signed else parse.MEASURE_TEXT
    checks = [C.duplicates(list(feeds.WEATHER_KEY), "duplicate_count:key")]
    checks += [C.missing(c) for c in WEATHER_REQUIRED]
    for c in feed.names:
        if c in ("prefectures", "place"):
            ok = LEN(c, 50)
        elif c in measures:
            ok = parse.matches(c, pattern)
        else:
            ok = parse.is_integer_text(c, weather_integer_width(c, one_digit))
        checks.append(C.invalid(c, ok))
    return checks


def _any_incomplete(groups: Sequence[str]) -> Column:
    cond = F.lit(False)
    for g in groups:
        cond = cond | incomplete_group(g)
    return cond


def validate_precipitation(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The 41 checks of the precipitation feed."""
    checks = _weather_checks(feeds.PRECIPITATION, PRECIPITATION_MEASURES, signed=False)
    now = parse.parse_measure("value_now")
    top = parse.parse_measure("max_value_the_day")
    checks.append(C.failed_rows("now_above_max", F.coalesce(now > top, F.lit(False))))
    checks.append(C.failed_rows("required_together", _any_incomplete(PRECIPITATION_GROUPS)))
    return _suite_results(obs, checks, by)


def validate_temperature(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The 48 checks of the temperature feed."""
    checks = _weather_checks(feeds.TEMPERATURE, TEMPERATURE_MEASURES, signed=True,
                             one_digit=("tenday_the_tenday_period", "highest_this_year"))
    checks.append(C.failed_rows("required_together", _any_incomplete(TEMPERATURE_GROUPS)))
    return _suite_results(obs, checks, by)


# ---------------------------------------------------------------------------
# Layer key checks and reconciliation
# ---------------------------------------------------------------------------

def validate_keys(tables: dict[str, tuple[DataFrame, Sequence[str]]],
                  surplus: dict[str, tuple[DataFrame, Sequence[str]]] | None = None) -> DataFrame:
    """Duplicate-key checks (and surplus-row checks) over several tables,
    named ``duplicate_count:<table>.<key>``."""
    parts = []
    for name, (df, key) in tables.items():
        label = key[0] if len(key) == 1 else "key"
        parts.append(_suite_results(df, [C.duplicates(list(key), f"duplicate_count:{name}.{label}")]))
    for name, (df, cols) in (surplus or {}).items():
        parts.append(_suite_results(df, [C.surplus_rows(list(cols), f"surplus_rows:{name}")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_distinct_days(mart: DataFrame, lines: DataFrame, since,
                            column: str = "order_day") -> DataFrame:
    """Distinct order days since ``since`` in the mart minus the warehouse."""
    cutoff = F.lit(since).cast("date")

    def days(df: DataFrame, sign: int) -> DataFrame:
        return (df.select(column).filter(F.col(column) >= cutoff).distinct()
                .agg((F.count(F.lit(1)) * sign).alias("_n")))

    diff = days(mart, 1).unionByName(days(lines, -1)).agg(F.sum("_n").cast("bigint").alias("value"))
    return diff.select(F.lit("reconcile:order_days").alias("check_id"), "value",
                       F.when(F.col("value") == 0, "pass").otherwise("fail").alias("outcome"))
