"""Report export round trip and the image manifest."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from teamload.operators import reports as rp
from teamload.sources.exports import export_reports, image_folder_manifest, image_manifest
from teamload.sources.tables import load_tables


def test_export_round_trip(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/reports"
    counts = {r.report: r.documents for r in export_reports(spark, tables_dir, out).collect()}
    t = load_tables(spark, tables_dir, "users", "companies", "chef_profiles", "ressource_profiles", "projects")
    assert counts["statistics"] == t["companies"].count()
    assert counts["profile"] == rp.own_profile(t["users"], t["companies"], t["chef_profiles"],
                                               t["ressource_profiles"]).count()
    assert counts["roster"] == rp.company_roster(t["users"], t["chef_profiles"], t["ressource_profiles"]).count()
    assert counts["project_list"] == rp.project_listing(t["projects"], t["users"]).count()
    # nulls are written, not dropped: every profile document names both profile objects
    first = next(f for f in sorted(os.listdir(f"{out}/profile")) if f.endswith(".json"))
    with open(f"{out}/profile/{first}") as fh:
        doc = json.loads(fh.readline())
    assert "lead_profile" in doc and "member_profile" in doc and "password" not in doc


def test_image_manifest(spark):
    # made-up upload requests for the test
    rows = [(1, "a.b.PNG", 3145728), (2, "a.b.PNG", 3145729), (3, "png", 1), (4, "x.gif", 1), (5, "", 1),
            (6, "me.jpeg", 10)]
    uploads = spark.createDataFrame(rows, "seq long, image_name string, image_size long")
    got = {r.seq: (r.reason, r.stored_name) for r in image_manifest(uploads).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    assert [got[k][0] for k in (1, 2, 3, 4, 6)] == [None, "too_large", "bad_format", "bad_extension", None]
    assert got[1][1].endswith(".png") and len(got[1][1]) == 36
    assert all(c in "0123456789abcdef" for c in got[6][1][:32]) and got[6][1].endswith(".jpeg")
    again = {r.seq: r.stored_name for r in image_manifest(uploads).collect()}
    assert again[1] == got[1][1]


def test_image_folder_manifest(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, size in (("ok.png", 10), ("big.jpg", 3145729), ("doc.gif", 5)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"\0" * size)
    got = {os.path.basename(r.path): (r.length, r.reason) for r in image_folder_manifest(spark, folder).collect()}
    assert got == {"ok.png": (10, None), "big.jpg": (3145729, "too_large"), "doc.gif": (5, "bad_extension")}
