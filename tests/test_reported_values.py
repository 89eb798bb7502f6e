"""Results worked out by hand for cases that the sample feeds do not hold."""

import pytest
from pyspark.sql import functions as F

from kensa.__main__ import read_parameter
from kensa.plans import jobs


def test_command_line_parameters_take_the_kind_of_their_default():
    assert read_parameter("quality_gate", "stop=false") == ("stop", False)
    assert read_parameter("daily_sales_forecast", "horizon=7") == ("horizon", 7)
    assert read_parameter("daily_area_sales", "as_of=2024-12-01") == ("as_of", "2024-12-01")
    with pytest.raises(ValueError):
        read_parameter("quality_gate", "halt=true")


def test_deleting_without_a_condition_empties_the_table(spark, sf0001):
    assert jobs.delete_old_transactions(spark, sf0001, cutoff=None).count() == 0


def test_forecast_weighs_all_days_and_recent_ones_most(spark):
    from kensa.plans.models import daily_sales_forecast

    days = spark.sql("select 'x' area, explode(sequence(date'2023-01-01', date'2024-12-31')) order_day")
    sales = F.when(F.col("order_day") >= "2024-10-01", 200).otherwise(100)
    row = daily_sales_forecast(days.withColumn("sales", sales), horizon=1).first()
    assert 160 < row.forecast_sales < 200 and row.lower == 100 and row.typical_sales == row.upper == 200
