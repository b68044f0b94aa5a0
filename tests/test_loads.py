"""Loads that share a day, codes of many digits, unscored tables and other time zones."""

from propwise.functions import canonical_code
from propwise.plans import impressions
from propwise.plans.upserts import account_month_table
from propwise.session import run_folder

COLUMNS = "cust_id long, _open_key string, open_date string, month string, row_id long, segment string, activity int, loaded_at string"


def test_two_loads_of_one_day_equal_one_load(spark):
    rows = [(i % 7, "d", "d", "m", i, f"s{i}", 0, "t") for i in range(20)]
    loads = [rows[:10], rows[10:], rows[:10]]
    split, whole = (account_month_table(spark, run_folder(spark, "test-loads")) for _ in range(2))
    for load in loads:
        split.merge(spark.createDataFrame(load, COLUMNS), "one-day")
    whole.merge(spark.createDataFrame(rows, COLUMNS), "one-day")
    assert sorted(split.read().collect()) == sorted(whole.read().collect()) and whole.read().count() == 7


def test_long_codes_keep_their_digits(spark):
    codes = {"12345678901234567": "12345678901234567", "12345678901234568.0": "12345678901234568", "1000000000000000": "1000000000000000",
             "0.0001": "0.0001", "-0.0": "0", "+007.50": "7.5", "000": "0", "1d": "1d", " 1": "1", "-2.0": "-2"}
    got = spark.createDataFrame([(c,) for c in codes], "c string").select("c", canonical_code("c")).collect()
    assert {r[0]: r[1] for r in got} == codes


def test_offer_history_ends_at_the_utc_new_year(spark, sf0001):
    want = impressions.offer_click_ratio_encode(spark, sf0001).count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert impressions.offer_click_ratio_encode(spark, sf0001).count() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
