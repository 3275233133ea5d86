"""Jobs that profile the backlog of uploaded trees before it is merged."""

from pyspark.sql import DataFrame, SparkSession

from loadgate.functions import formats
from loadgate.functions.sqltext import is_finite, is_in
from loadgate.jobs.register import LEAF_TYPES, TREE_KEY, TREES, Register
from loadgate.operators import backlog, sketches
from loadgate.operators.joins import join_aggregates
from loadgate.operators.reports import WEEK_START
from loadgate.operators.staging import ROW_KEY
from loadgate.sources.workspace import Workspace

# Given the sketch's error bound, values making up at least 2% of a column's invalid cells are
# always reported, and values below 1% never are.
FREQUENT_SHARE = 0.015


def overlapping_upload_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group uploads that share tree keys; each group can be imported independently."""
    staged_df = Register(spark, folder).clean("staged_trees")
    with Workspace(spark) as workspace:
        return workspace.keep(backlog.overlap_groups(staged_df, TREE_KEY, workspace))


def import_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule uploads into the fewest waves that preserve upload order for each tree."""
    register = Register(spark, folder)
    staged_df = register.clean("staged_trees")
    with Workspace(spark) as workspace:
        return workspace.keep(
            backlog.schedule_waves(staged_df, register.uploads, "tree_code", workspace)
        )


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of uploaded tree codes."""
    register = Register(spark, folder)
    weeks_df = register.uploads.selectExpr("upload_id", WEEK_START)
    staged_df = register.clean("staged_trees").join(weeks_df, "upload_id")
    counts_df = sketches.distinct_by_period(staged_df, "week_start", "tree_code")
    return counts_df.toDF("week_start", "coded_rows", "week_codes", "codes_so_far")


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of uploaded heights per genus, to help set bounds for range rules."""
    height_expr = f"CASE WHEN {formats.REAL.accepts('height')} THEN try_cast(height AS DOUBLE) END"
    heights_df = (
        Register(spark, folder)
        .clean("staged_trees")
        .filter("genus IS NOT NULL")
        .selectExpr("genus", f"{height_expr} AS height")
        .selectExpr("genus", f"if({is_finite('height')}, height, NULL) AS height")
    )
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles_df = sketches.quantiles_by_group(heights_df, "genus", "height", quantiles)
    return quantiles_df.withColumnRenamed("total", "heights")


def approx_frequent_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which invalid heights, genera and leaf types cause the most violations."""
    register = Register(spark, folder)
    genera_df = (
        register.lookups["genera"].selectExpr("genus", "true AS is_listed").distinct()
    )
    staged_df = join_aggregates(register.clean("staged_trees"), genera_df, ["genus"])
    bad_value_exprs = {
        "height": f"if({formats.REAL.fits('height')}, NULL, height)",
        "genus": "if(is_listed, NULL, genus)",
        "leaf_type": f"if({is_in('leaf_type', LEAF_TYPES)}, NULL, leaf_type)",
    }
    frequent_df = sketches.frequent_values(staged_df, bad_value_exprs, FREQUENT_SHARE)
    return frequent_df.withColumnRenamed("value", "bad_value")


def approx_duplicate_screen(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flag possible duplicate trees using a sketch of the stored keys, written to ``key_screen``.

    Only rows flagged ``maybe_stored`` need the exact duplicate check.
    """
    register = Register(spark, folder)
    path = f"{register.output(output)}/key_screen"
    key_screen = sketches.KeyScreen.build(register.targets[TREES.name], TREE_KEY, path)
    return key_screen.screen(register.clean("staged_trees"), TREE_KEY).select(
        *ROW_KEY, "maybe_stored"
    )
