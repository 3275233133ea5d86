"""Jobs that train on accepted data to suggest repairs for rejected uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadgate.functions import cells, formats
from loadgate.functions.sqltext import is_finite
from loadgate.jobs.register import (
    INSPECTIONS,
    LEAF_TYPES,
    TREE_COLUMNS,
    TREES,
    Register,
)
from loadgate.operators import learning
from loadgate.operators.learning import FeatureGroup
from loadgate.operators.staging import ROW_KEY
from loadgate.operators.structure import with_header
from loadgate.sources.workspace import Workspace

COLUMN_ROLES = (*TREE_COLUMNS, "remark")
TRAINING_END = "2025-05-01 00:00:00"

# Genus almost fully determines leaf type, so one sample of a genus outweighs the height feature.
LEAF_TYPE_FEATURES = (
    FeatureGroup(("height_band",), inertia=200),
    FeatureGroup(("genus",), inertia=0.5),
    FeatureGroup(("genus", "height_band"), inertia=50),
)
HEIGHT_BAND_METRES = 5

# Outlier cutoff for crown width predicted from girth, in multiples of the typical residual.
OUTLIER_THRESHOLD = 4


def learn_column_roles(
    spark: SparkSession, folder: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict the role of each column in a tree file from its values alone, to repair headers.

    Trains on files submitted before ``training_end`` and predicts on later ones. Files with
    ragged rows are excluded because their columns are misaligned.
    """
    with Workspace(spark) as workspace:
        return workspace.keep(
            _predict_column_roles(Register(spark, folder), training_end, workspace)
        )


def _predict_column_roles(
    register: Register, training_end: str, workspace: Workspace
) -> DataFrame:
    files = with_header(
        register.uploads.filter(f"table_name = '{TREES.name}'"), register.lines
    )
    files = workspace.save(files.filter("header IS NOT NULL"), "headers")
    cells_df = (
        register.lines.join(files, "upload_id")
        .filter("line_no > header_line_no AND line_text <> ''")
        .selectExpr("*", f"{cells.split_cells('line_text', 'separator_name')} AS cells")
        # A ragged row yields one cell with a null position, which flags its file for exclusion.
        .selectExpr(
            "upload_id", "posexplode_outer(if(size(cells) = size(header), cells, NULL))"
        )
        .selectExpr(
            "upload_id", "pos + 1 AS column_no", f"{cells.clean('col')} AS cell"
        )
    )
    column_key = ["upload_id", "column_no"]
    features = workspace.save(
        learning.count_cell_features(cells_df, column_key), "traits"
    )
    headers = (
        files.join(features.filter("column_no IS NULL"), "upload_id", "anti")
        .selectExpr(
            "upload_id", "submitted_at", "posexplode(header) AS (pos, header_name)"
        )
        .withColumn("column_no", expr("pos + 1"))
    )
    is_training = f"submitted_at < TIMESTAMP_NTZ '{training_end}'"
    training_df = features.join(
        headers.filter(is_training).selectExpr(*column_key, "header_name AS role"),
        column_key,
    )
    inference_df = headers.filter(f"NOT {is_training}").select(
        *column_key, "header_name"
    )
    model = learning.ColumnRoleClassifier(
        workspace.save(training_df, "training"), column_key, COLUMN_ROLES
    )
    return inference_df.join(
        model.predict(features.join(inference_df, column_key, "semi")), column_key
    )


def learn_leaf_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each uploaded tree's leaf type from existing trees, by genus and height band."""
    register = Register(spark, folder)

    def with_height_band(df: DataFrame) -> DataFrame:
        band_expr = (
            f"if({is_finite('metres')}, floor(metres / {HEIGHT_BAND_METRES}), NULL)"
        )
        parsed_df = df.selectExpr(
            "*", f"{formats.REAL.value('trim(height)')} AS metres"
        )
        return parsed_df.selectExpr("*", f"{band_expr} AS height_band")

    training_df = with_height_band(register.targets[TREES.name])
    counts = learning.count_classes(
        training_df, "leaf_type", LEAF_TYPES, ["genus", "height_band"]
    )
    uploaded_df = with_height_band(register.clean("staged_trees"))
    with Workspace(spark) as workspace:
        counts = workspace.save(counts, "leaf-counts")
        predictions = learning.suggest_class(
            uploaded_df, counts, LEAF_TYPES, LEAF_TYPE_FEATURES
        )
        return workspace.keep(
            predictions.select(*ROW_KEY, "leaf_type", "suggested", "confidence")
        )


def learn_crown_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Flag well-formed crown widths that are outliers for their girth, such as unit errors."""
    register = Register(spark, folder)
    model = learning.fit_linear_regression(
        register.targets[INSPECTIONS.name], "girth_cm", "crown_m"
    )
    measurements = (
        register.clean("staged_inspections")
        .selectExpr(
            *ROW_KEY,
            f"{formats.INTEGER.value('girth_cm')} AS girth",
            f"{formats.REAL.value('crown_m')} AS crown",
        )
        .filter(f"girth IS NOT NULL AND {is_finite('crown')}")
    )
    flagged_df = learning.flag_outliers(
        measurements, model, "girth", "crown", OUTLIER_THRESHOLD
    )
    return flagged_df.selectExpr(*ROW_KEY, "expected AS expected_crown", "implausible")
