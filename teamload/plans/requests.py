"""Request-log and column jobs: parsing, defaults, validation, ids and counts.

The change-request log is append-only and may deliver a request twice (same
seq, identical row); every job reads it through ``read_requests``, which
keeps one row per seq.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.functions.files import check_image, file_extension
from teamload.functions.numeric import capacity_weeks, day_diff, initial_status, round0, round2
from teamload.functions.parsing import parse_date, parse_double, parse_long
from teamload.operators import validation as va
from teamload.operators.ordering import assign_ids, with_positions
from teamload.plans.workload import duck_date
from teamload.sources.tables import (
    new_folder,
    read_requests,
    requests_of_kind,
    scan_table,
    write_table,
)

_DUCK_REQUESTS = "(SELECT DISTINCT * FROM change_requests)"


def parse_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict year-month-day parsing of project dates."""
    p = scan_table(spark, tables_dir, "projects")
    return p.select("id", parse_date("start_date").alias("start"), parse_date("end_date").alias("end"))


PARSE_DATE_SQL = f"""
SELECT id, {duck_date('start_date')} AS "start", {duck_date('end_date')} AS "end" FROM projects
"""


def parse_number_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer and float parsing of form numbers."""
    r = read_requests(spark, tables_dir).filter(F.col("estimated_hours").isNotNull() | F.col("cost_hour").isNotNull())
    return r.select("seq", parse_long("estimated_hours").alias("hours"), parse_double("cost_hour").alias("cost"))


PARSE_NUMBER_SQL = f"""
SELECT seq,
  CASE WHEN regexp_full_match(estimated_hours, '\\s*[+-]?[0-9]+\\s*')
       THEN TRY_CAST(trim(estimated_hours, ' \t\n\r\x0b\x0c') AS BIGINT) END AS hours,
  CASE WHEN regexp_full_match(cost_hour, '\\s*[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\\s*')
       THEN TRY_CAST(trim(cost_hour, ' \t\n\r\x0b\x0c') AS DOUBLE) END AS cost
FROM {_DUCK_REQUESTS} WHERE estimated_hours IS NOT NULL OR cost_hour IS NOT NULL
"""


def date_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day count and capacity weeks of each project."""
    p = scan_table(spark, tables_dir, "projects").select(
        "id", parse_date("start_date").alias("s"), parse_date("end_date").alias("e")
    ).filter(F.col("s").isNotNull() & F.col("e").isNotNull())
    return p.select("id", day_diff("e", "s").alias("duration_days"), capacity_weeks("s", "e").alias("weeks"))


DATE_SPANS_SQL = f"""
WITH p AS (SELECT id, {duck_date('start_date')} AS s, {duck_date('end_date')} AS e FROM projects)
SELECT id, (e - s)::BIGINT AS duration_days, ((e - s) + 1)::DOUBLE / 7.0 AS weeks
FROM p WHERE s IS NOT NULL AND e IS NOT NULL
"""


def initial_status_job(spark: SparkSession, tables_dir: str, as_of: date | str) -> DataFrame:
    """Status and countdown a new project gets on a date."""
    r = read_requests(spark, tables_dir, "create_project").select(
        "seq", parse_date("start_date").alias("s"), parse_date("end_date").alias("e")
    ).filter(F.col("s").isNotNull() & F.col("e").isNotNull())
    status, days = initial_status(F.col("s"), F.col("e"), F.to_date(F.lit(str(as_of))))
    return r.select("seq", status.alias("status"), days.alias("days_remaining"))


def initial_status_sql(as_of: str) -> str:
    """DuckDB SQL of initial_status at a date."""
    return f"""
WITH r AS (SELECT DISTINCT seq, {duck_date('start_date')} AS s, {duck_date('end_date')} AS e, DATE '{as_of}' AS d
           FROM change_requests WHERE kind = 'create_project')
SELECT seq, CASE WHEN d < s THEN 'planned' WHEN d <= e THEN 'active' ELSE 'finished' END AS status,
       (CASE WHEN d < s THEN s - d WHEN d <= e THEN greatest(e - d, 0) ELSE 0 END)::BIGINT AS days_remaining
FROM r WHERE s IS NOT NULL AND e IS NOT NULL
"""


def round_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-decimal and integer rounding as stored values use it."""
    p = scan_table(spark, tables_dir, "projects")
    x = F.col("estimated_hours") * F.lit(100) / F.lit(7.0)
    return p.select("id", round2(x).alias("r2"), round0(x).alias("r0"))


ROUND_PERCENT_SQL = """
SELECT id, printf('%.2f', estimated_hours * 100 / 7.0)::DOUBLE AS r2,
       round_even(estimated_hours * 100 / 7.0, 0)::BIGINT AS r0
FROM projects
"""


def file_extension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased extension of each attachment name."""
    a = scan_table(spark, tables_dir, "task_attachments")
    return a.select("id", file_extension("filename").alias("extension"))


FILE_EXTENSION_SQL = """
SELECT id, CASE WHEN contains(filename, '.') THEN lower(regexp_extract(filename, '\\.([^.]*)$', 1)) END AS extension
FROM task_attachments
"""


def dedupe_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request in arrival order, with its 1-based position."""
    r = read_requests(spark, tables_dir).select("seq", "kind", "sent_at")
    return with_positions(r, [], [F.col("seq").asc()])


DEDUPE_REQUESTS_SQL = f"""
SELECT seq, kind, sent_at, row_number() OVER (ORDER BY seq)::BIGINT AS position FROM {_DUCK_REQUESTS}
"""


#: Groups whose estimate is below this are counted again exactly.
RECOUNT_BELOW = 40


def approx_active_requesters(requests: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct callers per company and UTC month of sending; small counts are exact.

    HyperLogLog++ sketches merge map-side, so a busy tenant costs one bounded
    sketch per task however many requests it sends; duplicate deliveries do
    not change a distinct count, so the log is not deduplicated first. Two
    callers can share a sketch cell, so groups with a small estimate are
    counted exactly; they hold few callers each by definition.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("sent_at") / F.lit(86_400_000_000)).cast("int"))
    callers = requests.filter(F.col("actor_company_id").isNotNull() & F.col("actor_id").isNotNull()).select(
        F.col("actor_company_id").alias("company_id"), F.trunc(utc_day, "month").alias("month"), "actor_id"
    )
    keys = ["company_id", "month"]
    estimates = callers.groupBy(*keys).agg(F.approx_count_distinct("actor_id", relative_error).alias("estimate"))
    small = estimates.filter(F.col("estimate") < RECOUNT_BELOW)
    exact = callers.join(small, keys, "left_semi").distinct().groupBy(*keys).agg(F.count("actor_id").alias("exact"))
    return estimates.join(exact, keys, "left").select(*keys, F.coalesce("exact", "estimate").alias("actors"))


def approx_active_requesters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct callers per company and month."""
    return approx_active_requesters(scan_table(spark, tables_dir, "change_requests"))


def assign_ids_job(spark: SparkSession, tables_dir: str, last_id: int) -> DataFrame:
    """Ids for add_lead and add_member requests above ``last_id``, in arrival order."""
    r = read_requests(spark, tables_dir).filter(F.col("kind").isin("add_lead", "add_member")).select("seq")
    return assign_ids(r, last_id).select("seq", "new_id")


ASSIGN_IDS_SQL = f"""
SELECT seq, (SELECT max(id) FROM users) + row_number() OVER (ORDER BY seq) AS new_id
FROM {_DUCK_REQUESTS} WHERE kind IN ('add_lead', 'add_member')
"""


def read_requests_job(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Change requests of one kind as untyped form fields, one row per request."""
    return requests_of_kind(spark, tables_dir, kind)


def read_requests_sql(kind: str) -> str:
    """DuckDB SQL of read_requests for one kind."""
    return f"""
SELECT DISTINCT seq, sent_at, actor_id, actor_role, actor_company_id, name, estimated_hours, chef_id,
       start_date, end_date, description, difficulty
FROM change_requests WHERE kind = '{kind}'
"""


def check_image_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image verdict of each request (dot, extension, size)."""
    r = read_requests(spark, tables_dir).filter(F.col("image_name").isNotNull())
    return r.select(
        "seq", "image_name", file_extension("image_name").alias("extension"),
        check_image("image_name", "image_size").alias("reason"),
    )


CHECK_IMAGE_SQL = f"""
WITH r AS (SELECT seq, image_name, image_size,
                  CASE WHEN contains(image_name, '.') THEN lower(regexp_extract(image_name, '\\.([^.]*)$', 1)) END AS ext
           FROM {_DUCK_REQUESTS} WHERE image_name IS NOT NULL)
SELECT seq, image_name, ext AS extension,
       CASE WHEN image_name = '' THEN NULL
            WHEN NOT contains(image_name, '.') THEN 'bad_format'
            WHEN ext NOT IN ('png', 'jpg', 'jpeg') THEN 'bad_extension'
            WHEN image_size > 3145728 THEN 'too_large' END AS reason
FROM r
"""


def require_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required form fields that are absent or empty, per request."""
    return va.require_fields(read_requests(spark, tables_dir))


def _duck_missing() -> str:
    def arr(fields, extra=""):
        items = [f"CASE WHEN {f} IS NULL{'' if f == 'target_id' else f" OR {f} = ''"} THEN '{f}' END"
                 for f in fields]
        if extra:
            items.append(extra)
        return f"list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))"
    cases = []
    for kind, fields in va.REQUIRED_FIELDS.items():
        extra = ""
        if kind == "add_member":
            extra = "CASE WHEN actor_role = 'RH' AND (chef_id IS NULL OR chef_id = '') THEN 'chef_id' END"
        cases.append(f"WHEN kind = '{kind}' THEN {arr(fields, extra)}")
    return "CASE " + " ".join(cases) + " ELSE []::VARCHAR[] END"


REQUIRE_FIELDS_SQL = f"""
WITH r AS (SELECT seq, kind, ({_duck_missing()}) AS missing FROM {_DUCK_REQUESTS})
SELECT seq, kind, missing, CASE WHEN len(missing) > 0 THEN 'missing_data' END AS reason FROM r
"""


def apply_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent form fields filled with the kind's defaults."""
    return va.apply_defaults(read_requests(spark, tables_dir), scan_table(spark, tables_dir, "users"))


APPLY_DEFAULTS_SQL = f"""
WITH r AS (SELECT q.*, u.role AS trole FROM {_DUCK_REQUESTS} q
           LEFT JOIN users u ON q.kind = 'update_user' AND u.id = q.target_id
           WHERE q.kind IN ('add_lead', 'add_member', 'update_user', 'create_project'))
SELECT seq, kind,
  coalesce(disponibilite_hebdo, CASE WHEN kind = 'add_lead' THEN '100' WHEN kind = 'add_member' THEN '40'
           WHEN kind = 'update_user' AND trole IN ('RESSOURCE', 'CHEF') THEN '40' END) AS disponibilite_hebdo,
  coalesce(experience, CASE WHEN kind = 'add_member' THEN '5' WHEN kind = 'update_user' AND trole = 'RESSOURCE' THEN '0' END) AS experience,
  coalesce(cost_hour, CASE WHEN kind = 'add_member' THEN '5' WHEN kind = 'update_user' AND trole = 'RESSOURCE' THEN '0' END) AS cost_hour,
  coalesce(charge_affectee, CASE WHEN kind = 'add_member' OR (kind = 'update_user' AND trole = 'RESSOURCE') THEN '0' END) AS charge_affectee,
  coalesce(competence_moyenne, CASE WHEN kind = 'add_member' OR (kind = 'update_user' AND trole = 'RESSOURCE') THEN '50' END) AS competence_moyenne,
  coalesce(description, CASE WHEN kind = 'create_project' THEN '' END) AS description,
  coalesce(difficulty, CASE WHEN kind = 'create_project' THEN 'medium' END) AS difficulty
FROM r
"""


def check_date_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date order of new and edited projects."""
    return va.check_date_order(read_requests(spark, tables_dir), scan_table(spark, tables_dir, "projects"))


CHECK_DATE_ORDER_SQL = f"""
WITH c AS (SELECT seq, kind, {duck_date('start_date')} AS s, {duck_date('end_date')} AS e, true AS strict
           FROM {_DUCK_REQUESTS} WHERE kind = 'create_project'),
u AS (SELECT r.seq, r.kind, {duck_date('coalesce(r.start_date, p.start_date)')} AS s,
             {duck_date('coalesce(r.end_date, p.end_date)')} AS e, false AS strict
      FROM {_DUCK_REQUESTS} r JOIN projects p ON p.id = r.target_id WHERE r.kind = 'update_project'),
b AS (SELECT * FROM c UNION ALL SELECT * FROM u)
SELECT seq, kind, CASE WHEN (strict AND e <= s) OR (NOT strict AND e < s) THEN 'date_order' END AS reason
FROM b WHERE s IS NOT NULL AND e IS NOT NULL
"""


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails already taken by a user or an earlier request."""
    return va.check_unique(read_requests(spark, tables_dir), scan_table(spark, tables_dir, "users"))


CHECK_UNIQUE_SQL = f"""
WITH r AS (SELECT seq, email FROM {_DUCK_REQUESTS}
           WHERE kind IN ('register', 'add_lead', 'add_member') AND email IS NOT NULL AND email <> ''),
t AS (SELECT r.*, email IN (SELECT email FROM users) AS taken FROM r),
f AS (SELECT email, min(seq) AS first_seq FROM t WHERE NOT taken GROUP BY email)
SELECT t.seq, t.email, CASE WHEN t.taken OR t.seq <> f.first_seq THEN 'email_taken' END AS reason
FROM t LEFT JOIN f ON f.email = t.email
"""


def check_constraints_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Broken NOT NULL, range and enum rules per row of one table."""
    return va.check_constraints(scan_table(spark, tables_dir, table), table)


CHECK_CONSTRAINTS_MEMBERS_SQL = """
SELECT id, list_sort(list_filter([
  CASE WHEN ressource_id IS NULL THEN 'ressource_id:null' END,
  CASE WHEN chef_id IS NULL THEN 'chef_id:null' END,
  CASE WHEN niveau_experience IS NULL THEN 'niveau_experience:null' END,
  CASE WHEN cout_horaire IS NULL THEN 'cout_horaire:null' END,
  CASE WHEN niveau_experience NOT BETWEEN 0 AND 20 THEN 'niveau_experience:range' END,
  CASE WHEN disponibilite_hebdo NOT BETWEEN 0 AND 168 THEN 'disponibilite_hebdo:range' END,
  CASE WHEN cout_horaire < 0 OR isnan(cout_horaire) THEN 'cout_horaire:range' END,
  CASE WHEN charge_affectee NOT BETWEEN 0 AND 100 THEN 'charge_affectee:range' END,
  CASE WHEN competence_moyenne NOT BETWEEN 0 AND 100 OR isnan(competence_moyenne) THEN 'competence_moyenne:range' END,
  CASE WHEN score NOT BETWEEN 0 AND 100 THEN 'score:range' END], lambda x: x IS NOT NULL)) AS violations
FROM ressource_profiles
"""


def scan_table_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One table read under its fixed schema."""
    return scan_table(spark, tables_dir, table)


SCAN_PROJECTS_SQL = "SELECT * FROM projects"


def write_table_job(spark: SparkSession, tables_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Write ``table`` to a new folder and return it read back; the source is untouched."""
    out_dir = out_dir or new_folder(spark, f"write_{table}")
    write_table(scan_table(spark, tables_dir, table), out_dir, table)
    return scan_table(spark, out_dir, table)

