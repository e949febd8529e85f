"""Weekly load, labour costs and daily messages against their SQL."""

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck
from teamload.plans import planning
from teamload.sources.catalog import TableSet
from teamload.sources.tables import new_folder, scan_table

DAY = "2025-07-01"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rounded(df, *columns):
    """Sums of doubles depend on the order of the rows in their last digits."""
    return df.withColumns({c: F.round(c, 6) for c in columns})


def rounded_sql(sql, *columns):
    return f"SELECT * REPLACE ({', '.join(f'round({c}, 6) AS {c}' for c in columns)}) FROM ({sql})"


def test_weekly_load(spark, folder):
    got = planning.weekly_load_job(spark, folder)
    assert_same(rounded(got, "hours", "load"), duck(folder), rounded_sql(planning.WEEKLY_LOAD_SQL, "hours", "load"))


def test_labour_costs(spark, folder):
    sums = ("hours", "cost", "unpriced_hours")
    got = planning.labour_costs_job(spark, folder)
    assert_same(rounded(got, *sums), duck(folder), rounded_sql(planning.LABOUR_COSTS_SQL, *sums))


def test_messages_are_added_to_the_notifications(spark, folder):
    out = new_folder(spark, "notify_test")
    messages = planning.notify_users_job(spark, folder, DAY, 7, out)
    assert_same(messages, duck(folder), planning.notify_users_sql(DAY, 7))
    old, all_rows = scan_table(spark, folder, "notifications"), TableSet.open(spark, out).read(spark, "notifications")
    last = old.agg(F.max("id")).head()[0]
    new = all_rows.filter(F.col("id") > last)
    assert all_rows.filter(F.col("id") <= last).exceptAll(old).isEmpty() and all_rows.count() == old.count() + messages.count()
    assert new.filter("is_read or message is null or title is null").isEmpty()
    assert new.select("id").distinct().count() == messages.count() > 0
