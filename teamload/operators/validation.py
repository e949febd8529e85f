"""Validation of form requests and of stored rows.

Request checks label each request row with a ``reason`` (first failure wins);
table checks list every broken schema rule of a row as ``<column>:<kind>``.
Everything is a Column expression or an equi-join, so whole tables are
checked in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamload.functions.parsing import is_blank, parse_date

# Required form fields per request kind; add_member also needs chef_id when
# sent by HR, and user and project changes need their target id.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "register": ("company_name", "first_name", "last_name", "email"),
    "add_lead": ("first_name", "last_name", "email"),
    "add_member": ("first_name", "last_name", "email"),
    "create_project": ("name", "estimated_hours", "chef_id", "start_date", "end_date"),
    "update_user": ("target_id",),
    "delete_user": ("target_id",),
    "update_project": ("target_id",),
    "delete_project": ("target_id",),
}

# Defaults for absent (null) form fields, as text, per request kind.
CREATE_MEMBER_DEFAULTS = {
    "experience": "5", "cost_hour": "5", "disponibilite_hebdo": "40",
    "charge_affectee": "0", "competence_moyenne": "50",
}
UPDATE_MEMBER_DEFAULTS = {
    "experience": "0", "cost_hour": "0", "disponibilite_hebdo": "40",
    "charge_affectee": "0", "competence_moyenne": "50",
}
CREATE_LEAD_DEFAULTS = {"disponibilite_hebdo": "100"}
UPDATE_LEAD_DEFAULTS = {"disponibilite_hebdo": "40"}
CREATE_PROJECT_DEFAULTS = {"description": "", "difficulty": "medium"}

DEFAULTED_FIELDS = (
    "disponibilite_hebdo", "experience", "cost_hour", "charge_affectee", "competence_moyenne",
    "description", "difficulty",
)


def _blank_any(c: str) -> Column:
    return F.col(c).isNull() if c == "target_id" else is_blank(c)


def missing_fields() -> Column:
    """Sorted required fields of the row's kind that are absent or empty."""
    kind = F.col("kind")
    expr = None
    for k, fields in REQUIRED_FIELDS.items():
        items = [F.when(_blank_any(f), F.lit(f)) for f in fields]
        if k == "add_member":
            items.append(F.when((F.col("actor_role") == "RH") & is_blank("chef_id"), F.lit("chef_id")))
        arr = F.array_sort(F.array_compact(F.array(*items)))
        expr = F.when(kind == k, arr) if expr is None else expr.when(kind == k, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def require_fields(requests: DataFrame) -> DataFrame:
    r = requests.withColumn("missing", missing_fields())
    return r.select(
        "seq", "kind", "missing",
        F.when(F.size("missing") > 0, F.lit("missing_data")).alias("reason"),
    )


def apply_defaults(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Fill absent fields with the defaults of the kind and, for updates, the target's role."""
    r = requests.filter(F.col("kind").isin("add_lead", "add_member", "update_user", "create_project"))
    roles = users.select(F.col("id").alias("_uid"), F.col("role").alias("_target_role"))
    # Requests without a target to look up have no key in common, or one task would get them all.
    target = F.when(F.col("kind") == "update_user", F.col("target_id"))
    sought = F.struct(target.alias("id"), F.when(target.isNull(), F.col("seq")).alias("alone"))
    stored = F.struct(F.col("_uid").alias("id"), F.lit(None).cast("long").alias("alone"))
    r = r.join(roles.filter("_uid is not null"), sought == stored, "left")
    kind, role = F.col("kind"), F.col("_target_role")
    cases = [
        (kind == "add_lead", CREATE_LEAD_DEFAULTS),
        (kind == "add_member", CREATE_MEMBER_DEFAULTS),
        ((kind == "update_user") & (role == "RESSOURCE"), UPDATE_MEMBER_DEFAULTS),
        ((kind == "update_user") & (role == "CHEF"), UPDATE_LEAD_DEFAULTS),
        (kind == "create_project", CREATE_PROJECT_DEFAULTS),
    ]
    out = []
    for f in DEFAULTED_FIELDS:
        default = None
        for cond, values in cases:
            if f in values:
                default = (F.when(cond, F.lit(values[f])) if default is None
                           else default.when(cond, F.lit(values[f])))
        out.append(F.coalesce(F.col(f), default).alias(f) if default is not None else F.col(f))
    return r.select("seq", "kind", *out)


def check_date_order(requests: DataFrame, projects: DataFrame) -> DataFrame:
    """date_order when a new project does not end after its start, or an edited one ends before it."""
    creates = requests.filter(F.col("kind") == "create_project").select(
        "seq", "kind", parse_date("start_date").alias("s"), parse_date("end_date").alias("e"), F.lit(True).alias("strict")
    )
    stored = projects.select(F.col("id").alias("_pid"), F.col("start_date").alias("_ps"), F.col("end_date").alias("_pe"))
    edits = requests.filter(F.col("kind") == "update_project").join(
        stored, F.col("target_id") == F.col("_pid"), "inner"
    ).select(
        "seq", "kind",
        parse_date(F.coalesce(F.col("start_date"), F.col("_ps"))).alias("s"),
        parse_date(F.coalesce(F.col("end_date"), F.col("_pe"))).alias("e"),
        F.lit(False).alias("strict"),
    )
    both = creates.unionByName(edits).filter(F.col("s").isNotNull() & F.col("e").isNotNull())
    bad = F.when(F.col("strict"), F.col("e") <= F.col("s")).otherwise(F.col("e") < F.col("s"))
    return both.select("seq", "kind", F.when(bad, F.lit("date_order")).alias("reason"))


def first_claims(rows: DataFrame, key: str, eligible: Column) -> DataFrame:
    """(key, _first_seq): the smallest seq per key among eligible rows.

    A grouped min with a map-side partial aggregate: a key claimed by a third
    of all rows still shuffles one partial row per map task.
    """
    return rows.filter(eligible).groupBy(key).agg(F.min("seq").alias("_first_seq"))


def check_unique(requests: DataFrame, users: DataFrame) -> DataFrame:
    """email_taken for an email already in users or claimed by an earlier untaken request."""
    r = requests.filter(F.col("kind").isin("register", "add_lead", "add_member") & ~is_blank("email")).select(
        "seq", "email"
    )
    existing = users.select(F.col("email").alias("_taken")).distinct()
    r = r.join(existing, F.col("email") == F.col("_taken"), "left")
    first = first_claims(r, "email", F.col("_taken").isNull())
    r = r.join(first, "email", "left")
    taken = F.col("_taken").isNotNull() | (F.col("seq") != F.col("_first_seq"))
    return r.select("seq", "email", F.when(taken, F.lit("email_taken")).alias("reason"))


# ---------------------------------------------------------------------------
# Schema rules of the stored tables.

# Columns that must never be null, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "companies": ("name",),
    "users": ("first_name", "last_name", "email", "password", "role", "company_id"),
    "chef_profiles": ("chef_id",),
    "ressource_profiles": ("ressource_id", "chef_id", "niveau_experience", "cout_horaire"),
    "projects": ("name", "estimated_hours", "start_date", "end_date", "company_id", "chef_id"),
    "tasks": ("project_id", "title"),
    "task_comments": ("task_id", "user_id", "comment"),
    "task_attachments": ("task_id", "filename", "uploaded_by"),
    "notifications": ("user_id", "title", "message", "type"),
    "activity_log": ("user_id", "action", "entity_type", "entity_id"),
}

# Allowed values of enum columns (case-sensitive).
ENUMS: dict[str, dict[str, tuple[str, ...]]] = {
    "users": {"role": ("RH", "CHEF", "RESSOURCE")},
    "projects": {"difficulty": ("easy", "medium", "hard"), "status": ("planned", "active", "finished")},
    "tasks": {"priority": ("low", "medium", "high", "urgent"), "status": ("todo", "in_progress", "review", "done")},
    "notifications": {"type": ("task_assigned", "deadline_near", "project_created", "status_change")},
    "activity_log": {"entity_type": ("task", "project", "user", "comment")},
}

# Inclusive ranges (low, high); None means unbounded on that side.
RANGES: dict[str, dict[str, tuple[float | None, float | None]]] = {
    "chef_profiles": {"charge_affectee": (0, 100), "score": (0, 100), "disponibilite_hebdo": (0, 168)},
    "ressource_profiles": {
        "niveau_experience": (0, 20), "disponibilite_hebdo": (0, 168), "cout_horaire": (0, None),
        "charge_affectee": (0, 100), "competence_moyenne": (0, 100), "score": (0, 100),
    },
    "projects": {"estimated_hours": (1, None), "duration_days": (0, None)},
}

# Date text columns; required ones fail the date rule when null as well.
DATE_COLUMNS: dict[str, tuple[tuple[str, bool], ...]] = {
    "projects": (("start_date", True), ("end_date", True)),
    "tasks": (("start_date", False), ("end_date", False)),
}


def _out_of_range(c: str, low, high) -> Column:
    x = F.col(c)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (x < F.lit(low))
    if high is not None:
        bad = bad | (x > F.lit(high))
    # NaN is outside every range (for integer columns this test is always false)
    bad = bad | F.isnan(x.cast("double"))
    return x.isNotNull() & bad


def rule_checks(table: str) -> list[tuple[str, Column]]:
    """(rule name, broken?) pairs of one table."""
    checks: list[tuple[str, Column]] = []
    for c in NOT_NULL.get(table, ()):
        checks.append((f"{c}:null", F.col(c).isNull()))
    for c, values in ENUMS.get(table, {}).items():
        checks.append((f"{c}:enum", F.col(c).isNotNull() & ~F.col(c).isin(*values)))
    for c, (low, high) in RANGES.get(table, {}).items():
        checks.append((f"{c}:range", _out_of_range(c, low, high)))
    for c, required in DATE_COLUMNS.get(table, ()):
        parsed_missing = parse_date(c).isNull()
        checks.append((f"{c}:date", parsed_missing if required else F.col(c).isNotNull() & parsed_missing))
    return checks


def violations(table: str) -> Column:
    """Sorted list of the rules a row breaks ([] when none)."""
    checks = rule_checks(table)
    if not checks:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))


def check_constraints(rows: DataFrame, table: str) -> DataFrame:
    """(id, violations) for every row of ``table``."""
    return rows.select("id", violations(table).alias("violations"))
