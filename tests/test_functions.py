import datetime as dt
from decimal import Decimal
from kensa.functions import parse


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_integer_text(spark):
    values = ["12", "-7", "007", "1,280", "3.0", "３", "+5", " 1", "", None, "9" * 39]
    got = [r[0] for r in one_col(spark, values).select(parse.parse_integer("v")).collect()]
    assert got == [Decimal(12), Decimal(-7), Decimal(7), None, None, None, None, None, None, None, None]


def test_parse_rate_and_measure(spark):
    rates = ["0.15", "0.3", "15%", "0.155", "1.00", None]
    got = [r[0] for r in one_col(spark, rates).select(parse.parse_rate("v")).collect()]
    assert got == [Decimal("0.15"), Decimal("0.30"), None, None, Decimal("1.00"), None]
    measures = ["12.5", "-3.2", "3.25", "12", "--", "0.0"]
    unsigned = [r[0] for r in one_col(spark, measures).select(parse.parse_measure("v")).collect()]
    signed = [r[0] for r in one_col(spark, measures).select(parse.parse_measure("v", signed=True)).collect()]
    assert unsigned == [Decimal("12.5"), None, None, None, None, Decimal("0.0")]
    assert signed == [Decimal("12.5"), Decimal("-3.2"), None, None, None, Decimal("0.0")]


def test_parse_dates(spark):
    values = ["2024/1/5", "2024/01/05", "2023/02/30", "2024-01-05", "2024/001/05", "24/1/5", None]
    got = [r[0] for r in one_col(spark, values).select(parse.parse_slash_date("v")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]
    checks = [r[0] for r in one_col(spark, values).select(parse.is_year_first_date("v")).collect()]
    assert checks[:6] == [True, True, False, True, False, False]


def test_file_date_and_feed(spark):
    df = one_col(spark, ["TRANSACTION_DATA_20241230.csv", "RETURNS_20240229.csv", "odd.csv"])
    got = df.select(parse.file_date("v"), parse.feed_of("v")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 12, 30), "TRANSACTION_DATA"),
                                       (dt.date(2024, 2, 29), "RETURNS"), (None, "")]
