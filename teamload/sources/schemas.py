"""Fixed schemas of the stored tables and of the change-request log.

Every table is read under an explicit schema, so a file that lacks a column
reads it as null and extra stored columns never leak into a job. Dates of
projects and tasks are stored as typed text; they are parsed by the jobs that
need real dates (see ``teamload.functions.parsing.parse_date``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, D, T, B, DT = LongType(), StringType(), DoubleType(), TimestampType(), BooleanType(), DateType()

COMPANIES = _schema(("id", L), ("name", S), ("created_at", T))

USERS = _schema(
    ("id", L), ("first_name", S), ("last_name", S), ("email", S), ("password", S),
    ("role", S), ("company_id", L), ("profile_img", S), ("created_at", T),
)

CHEF_PROFILES = _schema(
    ("id", L), ("chef_id", L), ("charge_affectee", D), ("score", L), ("disponibilite_hebdo", L),
)

RESSOURCE_PROFILES = _schema(
    ("id", L), ("ressource_id", L), ("chef_id", L), ("niveau_experience", L),
    ("disponibilite_hebdo", L), ("cout_horaire", D), ("charge_affectee", L),
    ("competence_moyenne", D), ("score", L),
)

PROJECTS = _schema(
    ("id", L), ("name", S), ("description", S), ("difficulty", S), ("estimated_hours", L),
    ("start_date", S), ("end_date", S), ("duration_days", L), ("days_remaining", L),
    ("status", S), ("company_id", L), ("chef_id", L), ("created_at", T),
)

TASKS = _schema(
    ("id", L), ("project_id", L), ("ressource_id", L), ("title", S), ("description", S),
    ("priority", S), ("status", S), ("estimated_hours", D), ("actual_hours", D),
    ("start_date", S), ("end_date", S), ("completed_at", S), ("created_at", T),
)

TASK_COMMENTS = _schema(("id", L), ("task_id", L), ("user_id", L), ("comment", S), ("created_at", T))

TASK_ATTACHMENTS = _schema(
    ("id", L), ("task_id", L), ("filename", S), ("uploaded_by", L), ("uploaded_at", T),
)

NOTIFICATIONS = _schema(
    ("id", L), ("user_id", L), ("title", S), ("message", S), ("type", S), ("is_read", B),
    ("created_at", T),
)

ACTIVITY_LOG = _schema(
    ("id", L), ("user_id", L), ("action", S), ("entity_type", S), ("entity_id", L),
    ("details", S), ("created_at", T),
)

# Form fields of the change-request log: everything a form sends is text,
# null meaning "absent" and "" meaning "sent empty".
REQUEST_TEXT_FIELDS = (
    "company_name", "first_name", "last_name", "email", "image_name",
)
REQUEST_NUMBER_FIELDS = (
    "disponibilite_hebdo", "experience", "cost_hour", "charge_affectee", "competence_moyenne",
)
REQUEST_PROJECT_FIELDS = (
    "chef_id", "name", "description", "difficulty", "estimated_hours", "start_date", "end_date",
    "status",
)

CHANGE_REQUESTS = _schema(
    ("seq", L), ("sent_at", T), ("kind", S), ("actor_id", L), ("actor_role", S),
    ("actor_company_id", L), ("target_id", L),
    ("company_name", S), ("first_name", S), ("last_name", S), ("email", S),
    ("image_name", S), ("image_size", L),
    *[(f, S) for f in REQUEST_NUMBER_FIELDS],
    *[(f, S) for f in REQUEST_PROJECT_FIELDS],
)

SCORE_LABELS = _schema(("label_id", L), ("ressource_id", L), ("rated_on", DT), ("rating", D))

SOURCE_TABLES: dict[str, StructType] = {
    "companies": COMPANIES,
    "users": USERS,
    "chef_profiles": CHEF_PROFILES,
    "ressource_profiles": RESSOURCE_PROFILES,
    "projects": PROJECTS,
    "tasks": TASKS,
    "task_comments": TASK_COMMENTS,
    "task_attachments": TASK_ATTACHMENTS,
    "notifications": NOTIFICATIONS,
    "activity_log": ACTIVITY_LOG,
}

ALL_TABLES: dict[str, StructType] = {
    **SOURCE_TABLES,
    "change_requests": CHANGE_REQUESTS,
    "score_labels": SCORE_LABELS,
}

# Form fields each request kind carries, besides seq, sent_at and the actor.
KIND_FIELDS: dict[str, tuple[str, ...]] = {
    "register": ("company_name", "first_name", "last_name", "email", "image_name", "image_size"),
    "add_lead": ("first_name", "last_name", "email", "disponibilite_hebdo", "image_name", "image_size"),
    "add_member": (
        "first_name", "last_name", "email", "disponibilite_hebdo", "experience", "cost_hour",
        "charge_affectee", "competence_moyenne", "chef_id", "image_name", "image_size",
    ),
    "update_user": (
        "target_id", "company_name", "first_name", "last_name", "email", "disponibilite_hebdo",
        "experience", "cost_hour", "charge_affectee", "competence_moyenne", "image_name",
        "image_size",
    ),
    "delete_user": ("target_id",),
    "create_project": (
        "name", "estimated_hours", "chef_id", "start_date", "end_date", "description", "difficulty",
    ),
    "update_project": (
        "target_id", "name", "description", "estimated_hours", "start_date", "end_date", "status",
    ),
    "delete_project": ("target_id",),
}
