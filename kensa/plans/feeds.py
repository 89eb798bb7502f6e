"""The retail and weather feeds: their columns, warehouse types and keys.

A feed is landed as all-text rows.  Its ``Feed`` description says how each
column is typed for staging and the warehouse (``typed``), which columns form
the warehouse key, and where the rows come from (``read_feed``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.functions import parse

# Column kinds and how each is typed.
TEXT = "text"              # kept byte for byte
DECIMAL_INT = "decimal0"   # integer text -> decimal(38,0)
INT = "int"                # integer text -> int
BIGINT = "bigint"          # integer text -> bigint
RATE = "rate"              # one digit, point, one or two digits -> decimal(3,2)
DATE = "date"              # YYYY/M/D, real day -> date
MEASURE = "measure"        # digits, point, one digit -> decimal(38,1)
SIGNED_MEASURE = "smeasure"  # optional '-', digits, point, one digit -> decimal(38,1)

FILE_NAME = "file_name"
FILE_MODIFIED_AT = "file_modified_at"


def typed_value(c: Column, kind: str) -> Column:
    if kind == TEXT:
        return c
    if kind == DECIMAL_INT:
        return parse.parse_integer(c, "decimal(38,0)")
    if kind == INT:
        return parse.parse_integer(c, "int")
    if kind == BIGINT:
        return parse.parse_integer(c, "bigint")
    if kind == RATE:
        return parse.parse_rate(c)
    if kind == DATE:
        return parse.parse_slash_date(c)
    if kind == MEASURE:
        return parse.parse_measure(c, signed=False)
    if kind == SIGNED_MEASURE:
        return parse.parse_measure(c, signed=True)
    raise ValueError(f"unknown column kind {kind!r}")


@dataclass(frozen=True)
class Feed:
    """One landed feed: table name, ordered ``(column, kind)`` pairs, key."""

    table: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    has_files: bool = True
    headers: tuple[str, ...] = field(default=())
    # warehouse partition: (column name, kind of expression over typed rows)
    partition: tuple[str, str] | None = None
    # rows grow with the business (transactions, customers, observations)
    grows: bool = False

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, name: str) -> str:
        return dict(self.columns)[name]

    def partition_value(self) -> Column | None:
        """Warehouse partition of a typed row (the month it belongs to)."""
        if self.partition is None:
            return None
        _, kind = self.partition
        if kind == "order_month":
            return F.date_format("order_day", "yyyy-MM")
        if kind == "observation_month":
            return F.when(F.col("year_now").isNotNull() & F.col("month_now").isNotNull(),
                          F.format_string("%04d-%02d", "year_now", "month_now"))
        raise ValueError(f"unknown partition kind {kind!r}")

    def typed(self, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Type every column by its kind; ``keep`` columns pass through as they are."""
        cols = [typed_value(F.col(c), k).alias(c) for c, k in self.columns]
        return raw.select(*cols, *[F.col(c) for c in keep])


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for item in spec.split():
        name, _, kind = item.partition(":")
        out.append((name, kind or TEXT))
    return tuple(out)


TRANSACTIONS = Feed(
    "transaction_data",
    _cols(
        "row_id:decimal0 order_id order_day:date shipping_day:date shipping_mode customer_id "
        "customer_name customer_type municipality prefecture country area product_id category "
        "sub_category product_name sales:decimal0 quantity:decimal0 discount_rate:rate profit:decimal0"
    ),
    key=("row_id",),
    partition=("order_month", "order_month"),
    grows=True,
    # Landing CSV header of the transaction feed, in column order.
    headers=(
        "行 ID", "オーダー ID", "オーダー日", "出荷日", "出荷モード", "顧客 ID", "顧客名",
        "顧客区分", "市区町村", "都道府県", "国", "地域", "製品 ID", "カテゴリ",
        "サブカテゴリ", "製品名", "売上", "数量", "割引率", "利益",
    ),
)

RETURNS = Feed("return_marks", _cols("order_id return_flag"), key=("order_id",), grows=True)

BUDGETS = Feed(
    "budget_master",
    _cols("product_category area year_month budget:decimal0"),
    key=("product_category", "area", "year_month"),
    has_files=False,
)

WEATHER_KEY = ("observatory_no", "year_now", "month_now", "day_now", "hour_now", "minute_now")

PRECIPITATION = Feed(
    "precipitation_obs",
    _cols(
        "observatory_no:bigint prefectures place international_price:bigint year_now:int "
        "month_now:int day_now:int hour_now:int minute_now:int value_now:measure "
        "quality_value_now:int max_value_the_day:measure quality_max_value_the_day:int "
        "hour_max_value_the_day_start:int minute_max_value_the_day_start:int "
        "quality_max_value_the_day_start:int extreme_value_update:int "
        "extreme_value_less_ten_years_update:int top1_value_until_the_day_before:measure "
        "quality_top1_value_until_the_day_before:int year_top1_value_until_the_day_before:int "
        "month_top1_value_until_the_day_before:int day_top1_value_until_the_day_before:int "
        "monthtop1_value_until_the_day_before:measure "
        "quality_monthtop1_value_until_the_day_before:int "
        "year_monthtop1_value_until_the_day_before:int "
        "month_monthtop1_value_until_the_day_before:int "
        "day_monthtop1_value_until_the_day_before:int year_statistics_start:int"
    ),
    key=WEATHER_KEY,
    partition=("obs_month", "observation_month"),
    grows=True,
)

TEMPERATURE = Feed(
    "temperature_obs",
    _cols(
        "observatory_no:bigint prefectures place international_price:bigint year_now:int "
        "month_now:int day_now:int hour_now:int minute_now:int "
        "max_temperature_the_day:smeasure quality_max_temperature_the_day:int "
        "hour_max_temperature_the_day_start:int minute_max_temperature_the_day_start:int "
        "quality_max_temperature_the_day_start:int deviation_temperature_common_year:smeasure "
        "deviation_temperature_the_day_before:smeasure month_the_tenday_period:int "
        "tenday_the_tenday_period:int extreme_value_update:int "
        "extreme_value_less_ten_years_update:int highest_this_year:int "
        "max_temperature_this_year:smeasure quality_max_temperature_this_year:int "
        "year_max_temperature_this_year:int month_max_temperature_this_year:int "
        "day_max_temperature_this_year:int top1_temperature_until_the_day_before:smeasure "
        "quality_top1_temperature_until_the_day_before:int "
        "year_top1_temperature_until_the_day_before:int "
        "month_top1_temperature_until_the_day_before:int "
        "day_top1_temperature_until_the_day_before:int "
        "monthtop1_temperature_until_the_day_before:smeasure "
        "quality_monthtop1_temperature_until_the_day_before:int "
        "year_monthtop1_temperature_until_the_day_before:int "
        "month_monthtop1_temperature_until_the_day_before:int "
        "day_monthtop1_temperature_until_the_day_before:int year_statistics_start:int"
    ),
    key=WEATHER_KEY,
    partition=("obs_month", "observation_month"),
    grows=True,
)

CUSTOMERS = Feed(
    "customer_master",
    _cols("customer_id customer_name gender birthday:date marital_status blood_type prefecture "
          "carrier curry_style post_code address"),
    has_files=False,
    grows=True,
)

PRODUCTS = Feed(
    "product_master",
    _cols("product_id maker_id category sub_category product_name cost_price:decimal0 "
          "list_price:decimal0 sale_start:date sale_end:date"),
    has_files=False,
)

POST_CODES = Feed(
    "post_code_data",
    _cols("post_code prefecture municipality town prefecture_roman municipality_roman town_roman"),
    has_files=False,
)

MAKERS = Feed("maker_master", _cols("maker_id maker_name"), has_files=False)

AREA_MANAGERS = Feed("area_managers", _cols("area area_manager"), has_files=False)

MASTERS = (MAKERS, AREA_MANAGERS, POST_CODES, CUSTOMERS, PRODUCTS)
FILE_FEEDS = (TRANSACTIONS, RETURNS, PRECIPITATION, TEMPERATURE)
ALL_FEEDS = (MAKERS, AREA_MANAGERS, POST_CODES, CUSTOMERS, PRODUCTS, BUDGETS,
             TRANSACTIONS, RETURNS, PRECIPITATION, TEMPERATURE)


def read_feed(spark: SparkSession, landing: str, feed: Feed | str) -> DataFrame:
    """Raw rows of a landed feed stored as ``<landing>/<table>.parquet``."""
    table = feed.table if isinstance(feed, Feed) else feed
    return spark.read.parquet(f"{landing.rstrip('/')}/{table}.parquet")
