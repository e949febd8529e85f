"""Worked cases of the maintenance operators on small tables built here."""

import random
from datetime import datetime
from teamload.operators import reports as rp
from teamload.operators.admission import check_edit_capacity
from teamload.operators.integrity import find_orphans
from teamload.operators.scoring import STANDIN_MODEL
from teamload.sources.exports import roster_documents
from teamload.sources.schemas import CHANGE_REQUESTS, SOURCE_TABLES

T0 = datetime(2024, 1, 1)
FIELDS = [f.name for f in CHANGE_REQUESTS.fields]


def request(spark, rows):
    """Change requests from dicts; fields not given are absent (null)."""
    full = [tuple(r.get(f, T0 if f == "sent_at" else None) for f in FIELDS) for r in rows]
    return spark.createDataFrame(full, CHANGE_REQUESTS)


def tables(spark):
    # a made-up tenant: company 1 with HR user 1, lead 10 (members 100, 101), lead 20 (member 200)
    users = [
        (1, "Ana", "Rh", "rh@x.example", "h", "RH", 1, None, T0),
        (10, "Leo", "Lead", "lead10@x.example", "h", "CHEF", 1, None, T0),
        (20, "Lia", "Lead", "lead20@x.example", "h", "CHEF", 1, None, T0),
        (100, "Max", "M", "m100@x.example", "h", "RESSOURCE", 1, None, T0),
        (101, "Mia", "M", "m101@x.example", "h", "RESSOURCE", 1, None, T0),
        (200, "Noa", "M", "m200@x.example", "h", "RESSOURCE", 1, None, T0),
        (2, "Hr", "Only", "rh2@x.example", "h", "RH", 2, None, T0),
    ]
    data = {
        "companies": [(1, "Acme", T0), (2, "Solo", T0)],
        "users": users,
        "chef_profiles": [(1, 10, 0.0, 50, 40), (2, 20, 0.0, 50, 40)],
        "ressource_profiles": [
            (1, 100, 10, 3, 40, 20.0, 10, 60.0, 50), (2, 101, 10, 5, 30, 25.0, 0, 50.0, 50),
            (3, 200, 20, 8, 35, 30.0, 0, 70.0, 50),
        ],
        "projects": [
            (1, "Base", None, None, 200, "2024-01-01", "2024-01-28", 27, 0, "active", 1, 10, T0),
            (2, "Second", None, None, 50, "2024-02-01", "2024-02-28", 27, 0, "planned", 1, 10, T0),
            (3, "Big", None, None, 150, "2024-03-01", "2024-03-28", 27, 0, "planned", 1, 10, T0),
            (4, "Other", None, None, 10, "2024-03-01", "2024-03-28", 27, 0, "active", 1, 20, T0),
        ],
    }
    return {name: spark.createDataFrame(rows, SOURCE_TABLES[name]) for name, rows in data.items()}


def test_edit_capacity_cases(spark):
    t = tables(spark)
    reqs = request(spark, [
        dict(seq=1, kind="update_project", actor_role="RH", actor_company_id=1, target_id=2, estimated_hours="80"),
        dict(seq=2, kind="update_project", actor_role="RH", actor_company_id=1, target_id=2, estimated_hours="81"),
        dict(seq=3, kind="update_project", actor_role="RH", actor_company_id=1, target_id=3, estimated_hours="100"),
        dict(seq=4, kind="update_project", actor_role="RH", actor_company_id=1, target_id=3, estimated_hours="150"),
        dict(seq=5, kind="update_project", actor_role="RH", actor_company_id=1, target_id=3, estimated_hours=str(2**63 - 1)),
    ])
    got = {r.seq: (r.verdict, r.future_charge) for r in check_edit_capacity(reqs, t["projects"], t["ressource_profiles"]).collect()}
    assert got.pop(5)[0] == "overloaded"
    assert got == {1: ("accepted", 100), 2: ("overloaded", 100), 3: ("overloaded", 107), 4: ("unchecked", None)}


def test_hr_only_company_statistics(spark):
    t = tables(spark)
    stats = {r.company_id: r for r in rp.company_statistics(t["companies"], t["users"], t["projects"],
                                                           t["chef_profiles"]).collect()}
    assert (stats[2].chefs, stats[2].resources, stats[2].projects, stats[2].average_charge) == (0, 0, {}, 0.0)
    roster = {r.chef.chef_id: r.resources for r in rp.nested_roster(
        rp.company_roster(t["users"], t["chef_profiles"], t["ressource_profiles"])).collect()}
    assert len(roster[10]) == 2 and len(roster[20]) == 1


def test_nested_roster_in_blocks_holds_every_line(spark):
    t = tables(spark)
    flat = rp.company_roster(t["users"], t["chef_profiles"], t["ressource_profiles"])
    found = rp.nested_roster(flat, size=1).collect()
    assert all(len(r.resources) <= 1 for r in found)
    lines = {(r.chef_id, m.ressource_id) for r in found for m in r.resources or [type(r)(ressource_id=None)]}
    assert lines == {(r.chef_id, r.ressource_id) for r in flat.collect()} and len(found) == flat.count()


def test_exported_member_without_user_row_keeps_its_figures(spark):
    t = tables(spark)
    docs = roster_documents(t["users"].filter("id != 101"), t["chef_profiles"], t["ressource_profiles"]).collect()
    assert sorted((r.position, r.resource.id, r.resource.niveau_experience) for r in docs) == [(1, 100, 3), (2, 101, 5), (3, 200, 8)]
