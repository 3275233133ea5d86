"""Row-level lineage: JSON metadata recording who wrote a row, when and in which batch."""

import re

from loadgate.functions.sqltext import literal

COLUMN = "import_metadata"
INSERTED = "I"
UPDATED = "U"

# Fields of the lineage object; import_temp_table holds the batch name.
_LINEAGE_SCHEMA = (
    "import_login STRING, import_temp_table STRING, import_time STRING, action STRING"
)


def batch_name(upload_id: str, series: str) -> str:
    """Build an upload's batch name. ``series`` prevents upload id collisions across queues."""
    return f"concat('temp_', string({upload_id}), {literal('_' + series)})"


def extract_upload_id(batch: str, series: str) -> str:
    """Extract the upload id from a batch name, or null if it belongs to another series."""
    pattern = literal(rf"\Atemp_(-?[0-9]+)_{re.escape(series)}\z")
    upload_id = f"try_cast(regexp_extract({batch}, {pattern}, 1) AS BIGINT)"
    return f"CASE WHEN endswith({batch}, {literal(series)}) THEN {upload_id} END"


def import_time(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 without a time zone, rounded half up to whole seconds."""
    rounded = f"CAST({timestamp} AS TIMESTAMP_NTZ) + INTERVAL '0.5' SECOND"
    return f"replace(substring_index(string({rounded}), '.', 1), ' ', 'T')"


def stamp(series: str, action: str) -> str:
    """The lineage of a row that has its upload's upload_id, user_login and submitted_at."""
    return (
        "named_struct('import_login', user_login, "
        f"'import_temp_table', {batch_name('upload_id', series)}, "
        f"'import_time', {import_time('submitted_at')}, 'action', {action})"
    )


def parse(json_expr: str = COLUMN) -> str:
    """Parse stored lineage into a struct. All fields are null if the input is not a JSON object."""
    parsed = f"from_json({json_expr}, {literal(_LINEAGE_SCHEMA)}, map('allowSingleQuotes', 'false'))"
    return f"CASE WHEN endswith(trim(TRAILING ' \\t\\r\\n' FROM {json_expr}), '}}') THEN {parsed} END"
