"""Worked cases for the scalar expressions: parsing, rounding, file names."""

import random
from datetime import date

from pyspark.sql import functions as F
from teamload.functions.numeric import round0, round2
from teamload.functions.parsing import parse_date, parse_double, parse_long


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_date_strict(spark):
    cases = {
        "2025-3-4": date(2025, 3, 4),
        "2025-03-04": date(2025, 3, 4),
        "2024-02-29": date(2024, 2, 29),
        "2024-02-30": None,
        "2025-13-01": None,
        "31/12/2025": None,
        "2025-06-01T09:00": None,
        "2025-6-1 ": None,
        " 2025-6-1": None,
        "2025-001-01": None,
        "12025-01-01": None,
        "TBD": None,
        "": None,
        None: None,
    }
    rows = _one_column(spark, list(cases)).select("v", parse_date("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_parse_numbers(spark):
    longs = {"12": 12, " 40 ": 40, "-5": -5, "+7": 7, "12.5": None, "1_000": None, "1e3": None,
             "": None, "abc": None, "99999999999999999999": None, None: None}
    rows = _one_column(spark, list(longs)).select("v", parse_long("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == longs
    doubles = {"12.5": 12.5, " 3.25 ": 3.25, "1e3": 1000.0, "-5": -5.0, ".5": None, "Infinity": float("inf"),
               "1_000": None, "abc": None, "": None, "0x10": None, "1d": None}
    rows = _one_column(spark, list(doubles)).select("v", parse_double("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == doubles
    nan = _one_column(spark, ["NaN"]).select(parse_double("v").alias("x")).first().x
    assert nan != nan
    signed = {"-Infinity": float("-inf"), "+Infinity": float("inf"), " -2.5e-1 ": -0.25, "5.": 5.0, "inf": None,
              "nan": None, "1,5": None, "--1": None}
    rows = _one_column(spark, list(signed)).select("v", parse_double("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == signed


def test_round2_matches_binary_rounding(spark):
    # workload-like values: hours 1..600 over five capacities and 1..100 days
    rng = random.Random(7)
    values = [
        (h / (w * (d / 7.0))) * 100
        for h, w, d in ((rng.randint(1, 600), rng.choice([7, 20, 35, 40, 61]), rng.randint(1, 100))
                        for _ in range(20000))
    ] + [2.675, 1.005, 0.125, 0.375, 100.00000000000003, 1234567.125]
    df = _one_column(spark, values, "double").select("v", round2("v").alias("r"))
    got = {r.v: r.r for r in df.collect()}
    assert all(got[v] == round(v, 2) for v in values)


def test_round0_half_to_even(spark):
    rows = _one_column(spark, [0.5, 1.5, 2.5, 3.5, 74.5, -0.5, 2.4999], "double").select(
        "v", round0("v").alias("r")).collect()
    assert {r.v: r.r for r in rows} == {0.5: 0, 1.5: 2, 2.5: 2, 3.5: 4, 74.5: 74, -0.5: 0, 2.4999: 2}
