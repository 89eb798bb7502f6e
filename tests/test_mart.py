from kensa.plans import jobs
from kensa.plans.sql import with_current

from compare import assert_same


def test_current_lines_match_sql(spark, sf001):
    df = jobs.load_transactions(spark, sf001)
    n = assert_same(df, sf001, with_current("SELECT * FROM lines", "lines"))
    assert n > 1000
