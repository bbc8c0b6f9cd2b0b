"""Declared schemas of the source tables, the extract and the history.

The names are English renderings of the operational database's columns; the
legacy CSV uses the same names, so no renaming is needed on import or export.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()

STEP_SCHEMA = T.StructType(
    [
        T.StructField("step_id", LONG),
        T.StructField("case_id", LONG),
        T.StructField("workflow_id", LONG),
        T.StructField("event_code", STR),
        T.StructField("created_at", TS),
        T.StructField("due_at", TS),
        T.StructField("clock_start_at", TS),
        T.StructField("status_id", LONG),
        T.StructField("reason_id", LONG),
        T.StructField("assignee_id", LONG),
        T.StructField("requester_id", LONG),
        T.StructField("requested_id", LONG),
        T.StructField("completed_by", LONG),
        T.StructField("completed_at", TS),
        T.StructField("note", STR),
    ]
)
STEP_COLUMNS = [f.name for f in STEP_SCHEMA.fields]

CASE_SCHEMA = T.StructType(
    [
        T.StructField("case_id", LONG),
        T.StructField("workgroup", INT),
        T.StructField("case_number", STR),
        T.StructField("opened_at", TS),
    ]
)
STATUS_SCHEMA = T.StructType([T.StructField("status_id", LONG), T.StructField("description", STR)])
REASON_SCHEMA = T.StructType([T.StructField("reason_id", LONG), T.StructField("description", STR)])

# The 26 extract columns, in export order.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("workgroup", INT),
        T.StructField("created_at", TS),
        T.StructField("due_at", TS),
        T.StructField("clock_start_at", TS),
        T.StructField("event_code", STR),
        T.StructField("item_id", LONG),
        T.StructField("workflow_id", LONG),
        T.StructField("step_id", LONG),
        T.StructField("case_id", LONG),
        T.StructField("status_id", LONG),
        T.StructField("reason_id", LONG),
        T.StructField("sub_count", LONG),
        T.StructField("sub_min_created_at", TS),
        T.StructField("sub_min_clock_start_at", TS),
        T.StructField("sub_min_due_at", TS),
        T.StructField("sub_max_created_at", TS),
        T.StructField("sub_max_clock_start_at", TS),
        T.StructField("sub_max_due_at", TS),
        T.StructField("assignee_id", LONG),
        T.StructField("requester_id", LONG),
        T.StructField("requested_id", LONG),
        T.StructField("completed_by", LONG),
        T.StructField("completed_at", TS),
        T.StructField("note", STR),
        T.StructField("status", STR),
        T.StructField("justification", STR),
    ]
)
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]

# The typed history: the extract plus a column analysts maintain by hand.
HISTORY_SCHEMA = T.StructType(EXTRACT_SCHEMA.fields + [T.StructField("review_mark", STR)])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# A history row is identified by its first principal step and its workflow;
# standalone rows have a NULL workflow, and NULL matches NULL.
HISTORY_KEY = ("step_id", "workflow_id")

INTEGER_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields if isinstance(f.dataType, (T.LongType, T.IntegerType))]
TIMESTAMP_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields if isinstance(f.dataType, T.TimestampNTZType)]
TEXT_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# The legacy history and the downloaded extract files hold every value as text.
LEGACY_HISTORY_SCHEMA = T.StructType(
    [T.StructField("line_no", LONG)] + [T.StructField(c, STR) for c in HISTORY_COLUMNS]
)
EXTRACT_FILE_SCHEMA = T.StructType(
    [T.StructField("line_no", LONG), T.StructField("file_id", LONG), T.StructField("downloaded_at", TS)]
    + [T.StructField(c, STR) for c in EXTRACT_COLUMNS]
)

TABLE_SCHEMAS = {
    "steps": STEP_SCHEMA,
    "cases": CASE_SCHEMA,
    "statuses": STATUS_SCHEMA,
    "reasons": REASON_SCHEMA,
    "history": LEGACY_HISTORY_SCHEMA,
    "extract_files": EXTRACT_FILE_SCHEMA,
}
