"""Worked cases for workload, lifecycle and scoring on small tables built here."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from teamload.functions.numeric import advance_status
from teamload.functions.parsing import parse_date
from teamload.operators.scoring import STANDIN_MODEL, score_members
from teamload.operators.workload import lead_workload

USERS = "id long, first_name string, last_name string, email string, password string, role string, " \
        "company_id long, profile_img string, created_at timestamp"
MEMBERS = "id long, ressource_id long, chef_id long, niveau_experience long, disponibilite_hebdo long, " \
          "cout_horaire double, charge_affectee long, competence_moyenne double, score long"
PROJECTS = "id long, name string, description string, difficulty string, estimated_hours long, " \
           "start_date string, end_date string, duration_days long, days_remaining long, status string, " \
           "company_id long, chef_id long, created_at timestamp"


def _lead(spark, chef_id=1):
    # a made-up lead user; the password column holds a placeholder, not a credential
    return spark.createDataFrame(
        [(chef_id, "a", "b", f"l{chef_id}@x", "h", "CHEF", 1, None, None)], USERS)


def _members(spark, hours, chef_id=1):
    rows = [(i, 100 + i, chef_id, 1, h, 1.0, 0, 50.0, 50) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, MEMBERS)


def _projects(spark, items, chef_id=1):
    rows = [(i, f"p{i}", None, None, h, s, e, 0, 0, st, 1, chef_id, None) for i, (h, s, e, st) in enumerate(items)]
    return spark.createDataFrame(rows, PROJECTS)


BASE = [(200, "2024-01-01", "2024-01-28", "active")]


@pytest.mark.parametrize(
    "hours, projects, expected",
    [
        ([40, 30], BASE, 71.43),
        ([40, 30], BASE + [(80, "2024-03-04", "2024-03-24", "planned")], 33.33),
        ([40, 30], BASE + [(999, "2024-01-01", "2024-12-31", "finished")], 71.43),
        ([40], [(500, "2024-01-01", "2024-01-07", "active")], 100.0),
        ([], BASE, 0.0),
        ([0, None], BASE, 0.0),
        ([40, 30], [], 0.0),
        ([40, 30], BASE + [(10, "TBD", "2024-02-01", "planned")], 0.0),
    ],
)
def test_workload_cases(spark, hours, projects, expected):
    members = _members(spark, hours) if hours else spark.createDataFrame([], MEMBERS)
    projs = _projects(spark, projects) if projects else spark.createDataFrame([], PROJECTS)
    row = lead_workload(_lead(spark), members, projs).first()
    assert row.charge == expected


def test_workload_float_error_kept(spark):
    # 61 hours over 61 days for a team of 7 hours: the ratio lands a hair above 100
    members = _members(spark, [7])
    projs = _projects(spark, [(61, "2024-01-01", "2024-03-01", "planned")])
    from teamload.operators.workload import lead_figures
    ratio = lead_figures(_lead(spark).select(F.col("id").alias("chef_id")), members, projs).first().ratio
    assert ratio == (61 / (7 * (61 / 7.0))) * 100 and ratio > 100


LIFECYCLE = [
    ("planned", "2024-01-15", "2024-01-31", "planned", 5),
    ("planned", "2024-01-10", "2024-01-31", "active", 21),
    ("planned", "2024-01-01", "2024-01-09", "finished", 0),
    ("active", "2024-01-01", "2024-01-10", "active", 0),
    ("active", "2024-01-01", "2024-01-09", "finished", 0),
    ("active", "2024-01-15", "2024-01-31", "active", 21),
    ("finished", "2024-01-15", "2024-01-31", "finished", 0),
    ("planned", None, "2024-01-09", "planned", 77),
    (None, "2024-01-01", "2024-01-09", None, 0),
]


def test_lifecycle_cases(spark):
    df = spark.createDataFrame([(s, a, b, 77) for s, a, b, _, _ in LIFECYCLE],
                               "status string, s string, e string, days long")
    status, days = advance_status(F.col("status"), parse_date("s"), parse_date("e"),
                                  F.lit(date(2024, 1, 10)), F.col("days"))
    got = [(r.st, r.d) for r in df.select(status.alias("st"), days.alias("d")).collect()]
    assert got == [(st, d) for _, _, _, st, d in LIFECYCLE]


def test_lifecycle_idempotent(spark):
    df = spark.createDataFrame([(s, a, b, 77) for s, a, b, _, _ in LIFECYCLE],
                               "status string, s string, e string, days long")
    as_of = F.lit(date(2024, 1, 10))
    st, d = advance_status(F.col("status"), parse_date("s"), parse_date("e"), as_of, F.col("days"))
    once = df.select(st.alias("status"), "s", "e", d.alias("days"))
    st2, d2 = advance_status(F.col("status"), parse_date("s"), parse_date("e"), as_of, F.col("days"))
    twice = once.select(st2.alias("status"), "s", "e", d2.alias("days"))
    assert once.collect() == twice.collect()


SCORING = [
    ((5, 40, 5.0, 0, 50.0), 0, 74.25, 74),
    ((10, 32, 52.0, 50, 48.0), 1, 58.5, 58),
    ((14, 32, 68.0, 50, 64.0), 1, 74.5, 74),
    ((20, 40, 84.0, 0, 96.0), 2, 127.0, 100),
    ((0, 0, 100.0, 100, 0.0), 1, -38.0, 0),
    ((5, None, 5.0, 0, 50.0), None, None, None),
    ((5, 40, float("nan"), 0, 50.0), None, None, None),
]


def test_scoring_cases(spark):
    rows = [(i, 1000 + i, 1, *f, 50) for i, (f, _, _, _) in enumerate(SCORING)]
    members = spark.createDataFrame(
        [(a, b, c, d, e, f, g, h, i) for a, b, c, (d, e, f, g, h), i in
         [(r[0], r[1], r[2], r[3:8], r[8]) for r in rows]], MEMBERS)
    got = score_members(members, STANDIN_MODEL).orderBy("id").select("cluster", "prediction", "new_score").collect()
    assert [(r.cluster, r.prediction, r.new_score) for r in got] == [(c, p, s) for _, c, p, s in SCORING]
