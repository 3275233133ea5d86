"""Jobs that parse and validate the coordinates and geometries of uploaded rows."""

from pyspark.sql import DataFrame, SparkSession

from loadgate.functions import formats, geometry
from loadgate.jobs.register import FOOTWAYS, GARDENS, TREES, Register
from loadgate.operators import spatial
from loadgate.operators.keys import anti_join_stored
from loadgate.operators.profiles import with_upload_blocked
from loadgate.operators.staging import ROW_KEY
from loadgate.sources.tables import local_table
from loadgate.sources.workspace import Workspace

# Trees within this distance (about two metres) are likely duplicates.
DUPLICATE_TOLERANCE_DEGREES = 0.00002

_POINT = f"{formats.lonlat_point('longitude', 'latitude')} AS point"


def check_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each uploaded WKT geometry and report its type, dimensions and vertex count."""
    staged_df = Register(spark, folder).clean("staged_shapes")
    return spatial.parse_shapes(
        staged_df, "wkt", [*ROW_KEY, "wkt IS NULL AS is_blank"]
    ).selectExpr(
        *ROW_KEY,
        "is_blank OR shape IS NOT NULL AS fits",
        f"{geometry.kind('shape')} AS kind",
        f"{geometry.dimensions('shape')} AS dimensions",
        f"{geometry.vertex_count('shape')} AS vertices",
    )


def point_from_lonlat(spark: SparkSession, folder: str) -> DataFrame:
    """Build a point for each uploaded tree, flagging missing or invalid coordinates.

    Coordinates are not range-checked.
    """
    points_df = Register(spark, folder).clean("staged_trees").selectExpr("*", _POINT)
    return points_df.selectExpr(
        *ROW_KEY,
        "CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'missing' "
        "WHEN point IS NULL THEN 'unfit' ELSE 'point' END AS status",
        "point.x",
        "point.y",
        f"if(point IS NULL, NULL, {TREES.srid}) AS srid",
    )


def geometry_from_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Explode well-formed uploaded WKT into one row per vertex, with its path in the geometry."""
    staged_df = Register(spark, folder).clean("staged_shapes")
    return spatial.explode_vertices(
        spatial.parse_shapes(staged_df, "wkt", ROW_KEY), ROW_KEY
    )


def conform_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each uploaded geometry conforms to its layer. Any mismatch blocks the upload."""
    register = Register(spark, folder)
    layers_df = local_table(
        spark,
        (
            (layer.name, layer.geometry_kind, layer.srid)
            for layer in (FOOTWAYS, GARDENS)
        ),
        "table_name STRING, wanted_kind STRING, layer_srid INT",
    )
    geometry_types_df = spatial.parse_shapes(
        register.clean("staged_shapes"), "wkt", ROW_KEY
    ).selectExpr(
        *ROW_KEY,
        f"{geometry.kind('shape')} AS kind",
        f"{geometry.dimensions('shape')} AS width",
    )
    srid_expr = "if(status = 'ok', layer_srid, NULL) AS srid"
    is_mismatch = "status IN ('wrong_kind', 'wrong_dimensions')"
    with Workspace(spark) as workspace:
        checked_df = (
            workspace.save(geometry_types_df, "shapes")
            .join(register.uploads.join(layers_df, "table_name"), "upload_id")
            .selectExpr(
                "*",
                f"{geometry.check_conformance('kind', 'width', 'wanted_kind')} AS status",
            )
            .selectExpr(*ROW_KEY, "wanted_kind", "kind", "status", srid_expr)
        )
        return workspace.keep(with_upload_blocked(checked_df, is_mismatch))


def nearby_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicates that key checks miss: uploaded trees with a new code near a stored tree."""
    register = Register(spark, folder)
    trees_df = register.targets[TREES.name]
    unmatched_df = anti_join_stored(
        register.clean("staged_trees"), ["tree_code"], trees_df, ["tree_code"]
    )
    sites_df = trees_df.selectExpr("tree_id AS site_id", "geom.x", "geom.y")
    output_exprs = "near_sites AS near_trees", "site_id AS tree_id", "distance"
    with Workspace(spark) as workspace:
        nearby_df = spatial.within_distance(
            _materialize_points(unmatched_df, workspace),
            sites_df,
            DUPLICATE_TOLERANCE_DEGREES,
        )
        return workspace.keep(nearby_df.selectExpr(*ROW_KEY, *output_exprs))


def rule_inside_garden(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each uploaded tree is in a garden, with the match count and first garden id."""
    register = Register(spark, folder)
    gardens_df = register.targets[GARDENS.name]
    polygons_df = gardens_df.filter(
        f"{geometry.kind('geom')} = '{GARDENS.geometry_kind}'"
    )
    areas_df = spatial.parse_shapes(polygons_df, "geom", ["garden_id AS area_id"])
    output_exprs = (
        "area_count AS garden_count",
        "area_id AS garden_id",
        "area_count > 0 AS passes",
    )
    with Workspace(spark) as workspace:
        coverage_df = spatial.covering_areas(
            _materialize_points(register.clean("staged_trees"), workspace),
            areas_df,
            workspace,
        )
        return workspace.keep(coverage_df.selectExpr(*ROW_KEY, *output_exprs))


def _materialize_points(df: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.save(
        df.selectExpr(*ROW_KEY, _POINT).select(*ROW_KEY, "point.*"), "points"
    )
