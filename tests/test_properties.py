"""Properties of the parsing and rounding expressions on generated inputs."""

import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from teamload.functions.numeric import round2
from teamload.functions.parsing import parse_date, parse_long

DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
INTEGER = re.compile(r"^[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)[ \t\n\x0b\x0c\r]*$")


def python_date(s):
    if s is None or not DATE.match(s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%d").date()
    except ValueError:
        return None


def python_long(s):
    m = INTEGER.match(s) if s is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(0, 12000), st.integers(0, 14), st.integers(0, 33)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(1, 12), st.integers(1, 31)),
    st.text(alphabet="0123456789-/ T:", max_size=12),
)
number_like = st.one_of(
    st.integers(-(2 ** 70), 2 ** 70).map(str),
    st.builds(lambda a, n, b: f"{a}{n}{b}", st.sampled_from(["", " ", "\t", "+", "-", " +"]),
              st.integers(0, 10 ** 6), st.sampled_from(["", " ", ".5", "e3", "_0", "x"])),
    st.text(alphabet="0123456789+- ._eE", max_size=8),
)

SETTINGS = settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(date_like, min_size=300, max_size=300))
def test_parse_date_is_strict(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.d for r in df.select("v", parse_date("v").alias("d")).collect()}
    assert got == {v: python_date(v) for v in values}


@SETTINGS
@given(st.lists(number_like, min_size=300, max_size=300))
def test_parse_long_matches_integer_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.x for r in df.select("v", parse_long("v").alias("x")).collect()}
    assert got == {v: python_long(v) for v in values}


@SETTINGS
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=500, max_size=500))
def test_round2_matches_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: r.r for r in df.select("v", round2("v").alias("r")).collect()}
    assert all(got[v] == round(v, 2) for v in values)
