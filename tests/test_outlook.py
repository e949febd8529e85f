"""Outlook, effort and image audit against plain counts."""

from collections import Counter, defaultdict

import pytest

from teamload.operators.workload import lead_workload, open_projects
from teamload.plans import workload
from teamload.sources.exports import audit_images, audit_images_job
from teamload.sources.tables import load_tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outlook_equals_each_date_alone(spark, data_dir, scale):
    folder, dates = f"{data_dir}/{scale}", ["2025-07-01", "2024-03-01", "2026-12-01", "2025-07-01"]
    t = load_tables(spark, folder, "users", "ressource_profiles", "projects")
    want = Counter()
    for day in set(dates):
        moved = workload.advanced_projects(t["projects"], day)
        held = Counter(r.chef_id for r in open_projects(moved).select("chef_id").collect())
        for r in lead_workload(t["users"], t["ressource_profiles"], moved).collect():
            want[day, r.chef_id, r.company_id, held[r.chef_id], r.charge] += 1
    got = workload.workload_outlook_job(spark, folder, dates).collect()
    assert Counter((str(r.as_of), *r[1:]) for r in got) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_project_effort(spark, data_dir, scale):
    t = load_tables(spark, f"{data_dir}/{scale}", "projects", "tasks")
    sums = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for task in t["tasks"].collect():
        figures = (1, task.status == "done", task.estimated_hours or 0, task.actual_hours or 0)
        sums[task.project_id] = [a + b for a, b in zip(sums[task.project_id], figures)]
    got = workload.project_effort_job(spark, f"{data_dir}/{scale}").collect()
    assert sorted(r.project_id for r in got) == sorted(r.id for r in t["projects"].collect())
    for r in got:
        assert [r.tasks, r.done_tasks, r.task_hours, r.actual_hours] == pytest.approx(sums[r.project_id])
        assert r.used_percent == (pytest.approx(r.actual_hours / r.estimated_hours * 100) if r.estimated_hours else None)


def test_audit_images(spark, data_dir):
    images = spark.createDataFrame([("up/a.png", 5), ("old/a.png", 7), ("B.png", 1), ("up/b.png", None)], "path string, length long")
    users = spark.createDataFrame([("a.png",), ("b.png",), ("b.png",), ("lost.png",), ("",), (None,)], "profile_img string")
    assert {tuple(r) for r in audit_images(images, users).collect()} == {
        ("a.png", "used", 2, 1, 12), ("B.png", "unused", 1, 0, 1), ("b.png", "used", 1, 2, 0), ("lost.png", "missing", 0, 1, 0)}
    stored = spark.read.parquet(f"{data_dir}/odd/images.parquet").count()
    assert sum(r.files for r in audit_images_job(spark, f"{data_dir}/odd").collect()) == stored
