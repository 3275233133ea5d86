"""Join uploads to their destinations and rules, and audit the configuration tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from loadgate.config import (
    CRITERIA_TYPES,
    DEFAULT_SCHEMA,
    GEOMETRY_COLUMNS,
    MODES,
    SCOPE_COLUMNS,
    Configuration,
)
from loadgate.functions.sqltext import literal, is_in
from loadgate.sources.tables import local_table

UPLOAD_ORDER = ("submitted_at", "upload_id")
SOURCE_ORDER = (*UPLOAD_ORDER, "row_no")

_ATTRIBUTE_TYPES = {"destination_id": "BIGINT"} | dict.fromkeys(
    ["target_fields", "duplicate_check_fields", "geometry_columns", "kept_columns"],
    "ARRAY<STRING>",
)


def with_schema(uploads: DataFrame) -> DataFrame:
    """Replace a null or empty ``table_schema`` with the default schema."""
    schema_expr = f"coalesce(nullif(table_schema, ''), {literal(DEFAULT_SCHEMA)})"
    return uploads.withColumn("table_schema", F.expr(schema_expr))


def with_destination(
    uploads: DataFrame, config: Configuration, attributes: Sequence[str] = ()
) -> DataFrame:
    """Add each upload's ``destination_id`` and requested attributes, or nulls if unmatched."""
    columns = ["destination_id", *SCOPE_COLUMNS, *attributes]
    destinations = local_table(
        uploads.sparkSession,
        (
            [getattr(dest, name) for name in columns]
            for dest in config.destinations.values()
        ),
        ", ".join(f"{name} {_ATTRIBUTE_TYPES.get(name, 'STRING')}" for name in columns),
    )
    return with_schema(uploads).join(
        broadcast(destinations), list(SCOPE_COLUMNS), "left"
    )


def import_modes(uploads: DataFrame, config: Configuration) -> DataFrame:
    """Return the ``import_type`` and ``unique_id_field`` of each upload that has a destination."""
    attributes = ["import_type", "unique_id_field"]
    return (
        with_destination(uploads, config, attributes)
        .select("upload_id", *attributes)
        .dropna()
    )


def with_rules(uploads: DataFrame, config: Configuration) -> DataFrame:
    """Return one row per upload and applicable rule, with the rule's ``run_order``."""
    rules = local_table(
        uploads.sparkSession,
        (
            (
                destination_id,
                rule.rule_id,
                rule.criteria_type,
                rule.rule_code,
                run_order,
            )
            for destination_id, destination in config.destinations.items()
            for run_order, rule in enumerate(config.rules_for(destination), start=1)
        ),
        "destination_id BIGINT, rule_id BIGINT, criteria_type STRING, rule_code STRING, "
        "run_order INT",
    )
    return with_destination(uploads, config).join(broadcast(rules), "destination_id")


def audit_destinations(destinations: DataFrame) -> DataFrame:
    """Return one row per destination and violated constraint."""
    string_cols = [*SCOPE_COLUMNS, "import_type", "geometry_source", "unique_id_field"]
    array_cols = ["target_fields", "duplicate_check_fields"]
    blank_conditions = [f"{name} = ''" for name in string_cols]
    blank_conditions += [f"size(array_compact({name})) = 0" for name in array_cols]
    return _find_violations(
        destinations,
        "destination_id",
        bad_import_type=f"NOT {is_in('import_type', MODES)}",
        bad_geometry_source=f"NOT {is_in('geometry_source', GEOMETRY_COLUMNS)}",
        repeated_scope=_is_duplicate("destination_id", SCOPE_COLUMNS),
        blank_required=" OR ".join(blank_conditions),
    )


def audit_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule and violated constraint."""
    string_cols = [
        "table_schema",
        "table_name",
        "rule_code",
        "rule_label",
        "rule_condition",
    ]
    return _find_violations(
        rules,
        "rule_id",
        bad_criteria_type=f"NOT {is_in('criteria_type', CRITERIA_TYPES)}",
        repeated_code=_is_duplicate(
            "rule_id", ["table_schema", "table_name", "rule_code"]
        ),
        blank_required=" OR ".join(f"{name} = ''" for name in string_cols),
    )


def _is_duplicate(id_col: str, key_cols: Sequence[str]) -> str:
    return f"{id_col} > min({id_col}) OVER (PARTITION BY {', '.join(key_cols)})"


def _find_violations(df: DataFrame, id_col: str, **predicates: str) -> DataFrame:
    violations = ", ".join(
        f"if({expr}, {literal(name)}, NULL)" for name, expr in predicates.items()
    )
    return df.selectExpr(
        f"{id_col} AS config_id", f"array({violations}) AS problems"
    ).selectExpr("config_id", "explode(array_compact(problems)) AS problem")
