"""Jobs that resolve each upload's configuration and audit the configuration tables."""

from pyspark.sql import DataFrame, SparkSession

from loadgate.functions.sqltext import join_sorted_names
from loadgate.jobs.register import Register
from loadgate.operators import routing


def resolve_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload with its destination, or with nulls if no destination matches."""
    register = Register(spark, folder)
    output_columns = ["import_type", "geometry_source", "unique_id_field"]
    routed_df = routing.with_destination(
        register.uploads, register.routes, [*output_columns, "kept_columns"]
    )
    return routed_df.selectExpr(
        "upload_id",
        "destination_id",
        *output_columns,
        f"{join_sorted_names('kept_columns')} AS kept_columns",
    )


def resolve_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rules that apply to each upload, with their execution order."""
    register = Register(spark, folder)
    return routing.with_rules(register.uploads, register.config).select(
        "upload_id", "rule_id", "criteria_type", "rule_code", "run_order"
    )


def config_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows in either configuration table that would violate database constraints."""
    tables = Register(spark, folder).tables
    destination_audit_df = routing.audit_destinations(tables["destinations"])
    rule_audit_df = routing.audit_rules(tables["field_rules"])
    return destination_audit_df.selectExpr("'destinations' AS config_table", "*").union(
        rule_audit_df.selectExpr("'field_rules'", "*")
    )
