"""Report export as nested JSON, and the manifest of uploaded images.

Reports are written as JSON lines with nulls kept (``ignoreNullFields`` off),
one folder per report. Each document nests what belongs to one row: a roster
line carries its lead and member as objects, a listed project its lead, a
profile the role's figures, a company its status map. No report folds an
unbounded group (a company's projects, a lead's team) into one document, so
no single task or row has to hold a hot tenant.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.functions.files import check_image, file_extension
from teamload.operators import reports as rp
from teamload.sources.tables import load_tables, new_folder, scan_table, table_path

REPORTS = ("roster", "project_list", "profile", "statistics")


def roster_documents(users: DataFrame, chef_profiles: DataFrame, members: DataFrame) -> DataFrame:
    """One document per roster line: company, position, lead object and member object (null if none)."""
    flat = rp.roster_lines(users, chef_profiles, members)
    positions = rp.order_roster(users, members).select(
        F.col("chef_id").alias("_lead"), F.col("member_id").alias("_member"), "position"
    )
    # leads without a team have a null member id on both sides
    j = flat.join(positions, (F.col("chef_id") == F.col("_lead")) & F.col("member_id").eqNullSafe(F.col("_member")), "left")
    chef = F.struct(
        F.col("chef_id").alias("id"), F.col("chef_first_name").alias("first_name"),
        F.col("chef_last_name").alias("last_name"), F.col("chef_email").alias("email"),
        F.col("chef_profile_img").alias("profile_img"), F.col("chef_charge").alias("charge_affectee"),
        F.col("chef_disponibilite").alias("disponibilite_hebdo"), F.col("chef_score").alias("score"),
    )
    member = F.when(F.col("member_id").isNotNull(), F.struct(
        F.col("member_id").alias("id"), F.col("ressource_first_name").alias("first_name"),
        F.col("ressource_last_name").alias("last_name"), F.col("ressource_email").alias("email"),
        F.col("ressource_profile_img").alias("profile_img"), "niveau_experience", "disponibilite_hebdo",
        "cout_horaire", "charge_affectee", "competence_moyenne", F.col("ressource_score").alias("score"),
    ))
    return j.select("company_id", "position", chef.alias("chef"), member.alias("resource"))


def project_list_documents(projects: DataFrame, users: DataFrame) -> DataFrame:
    listing = rp.project_listing(projects, users)
    lead = F.struct(
        F.col("chef_first_name").alias("first_name"), F.col("chef_last_name").alias("last_name"),
        F.col("chef_profile_img").alias("profile_img"),
    )
    return listing.select("actor_id", "position", "project_id", "status", "start_date", lead.alias("chef"))


def export_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Write the four reports as JSON folders; returns (report, folder, documents) read back."""
    t = load_tables(spark, tables_dir, "users", "companies", "chef_profiles", "ressource_profiles", "projects")
    out_dir = out_dir or new_folder(spark, "reports")
    docs = {
        "roster": roster_documents(t["users"], t["chef_profiles"], t["ressource_profiles"]),
        "project_list": project_list_documents(t["projects"], t["users"]),
        "profile": rp.own_profile(t["users"], t["companies"], t["chef_profiles"], t["ressource_profiles"]),
        "statistics": rp.company_statistics(t["companies"], t["users"], t["projects"], t["chef_profiles"]),
    }

    def write_one(item: tuple[str, DataFrame]) -> None:
        name, df = item
        out = df if partitions is None else df.repartition(partitions)
        out.write.mode("errorifexists").option("ignoreNullFields", False).json(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=len(docs)) as pool:
        list(pool.map(write_one, docs.items()))
    parts = [
        spark.read.json(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(name).alias("report"), F.lit(f"{out_dir}/{name}").alias("folder"), "documents"
        )
        for name in REPORTS
    ]
    return reduce(DataFrame.unionByName, parts)


def stored_image_name(key, name) -> F.Column:
    """``<32 hex>.<ext>``: an md5 of a stable key, so a retried upload gets the same name."""
    return F.concat(F.md5(key.cast("string")), F.lit("."), file_extension(name))


def image_manifest(uploads: DataFrame) -> DataFrame:
    """(seq, image_name, size, reason, stored_name) for every upload named in requests.

    ``reason`` is the image verdict (null when accepted); accepted images get
    a stored name of 32 hex digits plus their lower-cased extension.
    """
    u = uploads.filter(F.col("image_name").isNotNull() & (F.col("image_name") != ""))
    reason = check_image("image_name", "image_size")
    key = F.concat_ws("/", F.col("seq").cast("string"), F.col("image_name"))
    return u.select(
        "seq", "image_name", F.col("image_size").alias("size"), reason.alias("reason"),
        F.when(reason.isNull(), stored_image_name(key, F.col("image_name"))).alias("stored_name"),
    )


def image_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the files that the listing of the upload folder names."""
    return file_manifest(spark.read.parquet(table_path(tables_dir, "images")))


def audit_images(images: DataFrame, users: DataFrame) -> DataFrame:
    """Image names found in the upload folder or in user rows: (name, state, files, users, bytes).

    ``state`` is used, unused (no user has the image) or missing (there is no
    file). Both sides are counted per name before they are joined.
    """
    files = images.groupBy(F.substring_index("path", "/", -1).alias("name")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    shown = users.filter(F.col("profile_img") != "").groupBy(F.col("profile_img").alias("name")).agg(
        F.count(F.lit(1)).alias("users"))
    both = files.join(shown, "name", "full").fillna(0, ["files", "users", "bytes"])
    state = F.when(F.col("users") == 0, "unused").when(F.col("files") == 0, "missing").otherwise("used")
    return both.select("name", state.alias("state"), "files", "users", "bytes")


def audit_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload folder against profile images: files nobody uses, and images whose file is lost."""
    return audit_images(spark.read.parquet(table_path(tables_dir, "images")), scan_table(spark, tables_dir, "users"))


def image_folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of image files in a folder: (path, length, reason, stored_name).

    Lists files with the ``binaryFile`` source without reading their content.
    That source skips empty files and names starting with '_' or '.', so
    uploads known only by name and size go through ``image_manifest``.
    """
    return file_manifest(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))


def file_manifest(files: DataFrame) -> DataFrame:
    """(path, length, reason, stored_name) of files; ``reason`` is null where the image is fine."""
    name = F.substring_index(F.col("path"), "/", -1)
    reason = check_image(name, F.col("length"))
    return files.select(
        "path", "length", reason.alias("reason"),
        F.when(reason.isNull(), stored_image_name(F.col("path"), name)).alias("stored_name"),
    )
