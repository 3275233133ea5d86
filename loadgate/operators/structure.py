"""Structural audits of raw files: headers, column counts, separators and duplicate uploads.

``lines`` has ``upload_id``, ``line_no`` and ``line_text``, with one record per row. Lines are
pre-aggregated to a few rows per upload before the shuffle, so a very large file causes no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from loadgate.config import SCOPE_COLUMNS, Configuration
from loadgate.functions import cells
from loadgate.functions.sqltext import literal, join_sorted_names, count_occurrences
from loadgate.operators.ordering import (
    GroupOrder,
    compute_over_ordered_groups,
    slice_of,
)
from loadgate.operators.routing import UPLOAD_ORDER, with_destination, with_schema
from loadgate.sources.archive import join_lines_with_uploads, file_uploads
from loadgate.sources.workspace import Workspace

# Destination attributes referenced by HEADER_PROBLEM.
HEADER_CHECK_ATTRIBUTES = ("unique_id_field", "geometry_columns", "kept_columns")

# The first validation error for ``header``, or null if it is valid.
HEADER_PROBLEM = """CASE
    WHEN header IS NULL THEN 'no_header'
    WHEN NOT array_contains(header, unique_id_field) THEN 'no_id_column'
    WHEN size(array_except(geometry_columns, header)) > 0 THEN 'no_geometry_columns'
    WHEN size(array_except(kept_columns, header)) > 0 THEN 'missing_fields' END"""

# A string listing the ``kept_columns`` missing from ``header``, or null if there are none.
MISSING_COLUMNS = join_sorted_names(
    "array_except(kept_columns, coalesce(header, array()))"
)


def with_header(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the parsed ``header`` and ``header_line_no`` to file uploads (null without a header)."""
    # Aggregate only line numbers, then join back for just the header text. A line containing only
    # a byte-order mark (BOM) counts as empty at the start of a file and as content elsewhere.
    is_bom = f"line_text = {literal(cells.BYTE_ORDER_MARK)}"
    candidates = lines.groupBy(
        "upload_id", expr(f"if({is_bom}, line_no, NULL) AS mark_no")
    ).agg(
        expr("min(line_no) AS first_no"),
        expr("min(if(line_text = '', NULL, line_no)) AS filled_no"),
    )
    positions = (
        candidates.selectExpr(
            "*", "min(first_no) OVER (PARTITION BY upload_id) AS first_line_no"
        )
        .groupBy("upload_id", "first_line_no")
        .agg(expr("min(if(mark_no = first_line_no, NULL, filled_no)) AS line_no"))
    )
    text = f"if(line_no = first_line_no, {cells.strip_bom('line_text')}, line_text)"
    # Fall back to the first line for files without a header, so an inner join retains them.
    positions = positions.withColumnRenamed("line_no", "header_line_no")
    positions = positions.withColumn(
        "line_no", coalesce("header_line_no", "first_line_no")
    )
    headers = lines.join(positions, ["upload_id", "line_no"]).selectExpr(
        "upload_id", "first_line_no", "header_line_no", f"nullif({text}, '') AS header"
    )
    parsed_header = expr(cells.split_cells("header", "separator_name"))
    return uploads.join(headers, "upload_id").withColumn("header", parsed_header)


def audit_headers(
    uploads: DataFrame, lines: DataFrame, config: Configuration
) -> DataFrame:
    """Report the header status and missing, extra and duplicate columns of each routed file."""
    routed = with_destination(uploads, config, HEADER_CHECK_ATTRIBUTES).filter(
        "destination_id IS NOT NULL"
    )
    duplicate_names = "filter(header, (name, i) -> array_position(header, name) <= i)"
    return with_header(routed, lines).selectExpr(
        "upload_id",
        f"coalesce({HEADER_PROBLEM}, 'ok') AS status",
        f"{MISSING_COLUMNS} AS missing",
        f"{join_sorted_names('array_except(header, kept_columns)')} AS additional",
        f"{join_sorted_names(duplicate_names)} AS repeated",
    )


def audit_row_shapes(
    uploads: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count each file's rows with fewer or more cells than its header, and locate the first."""
    files = file_uploads(uploads.select("upload_id", "separator_name"), lines)
    files = workspace.save(files, "files")
    width_counts = (
        join_lines_with_uploads(files, lines)
        .selectExpr(
            "upload_id",
            "line_no",
            f"size({cells.split_cells('line_text', 'separator_name')}) AS width",
        )
        .groupBy("upload_id", "width")
        .agg(expr("count(*) AS lines"), expr("min(line_no) AS line_no"))
        .selectExpr(
            "*", "first(width) OVER (PARTITION BY upload_id ORDER BY line_no) AS wanted"
        )
    )
    shape_stats = width_counts.groupBy("upload_id").agg(
        expr("max(wanted) AS header_cells"),
        expr("sum(lines) - 1 AS data_rows"),
        expr("sum(if(width < wanted, lines, 0)) AS short_rows"),
        expr("sum(if(width > wanted, lines, 0)) AS long_rows"),
        expr("min(if(width <> wanted, line_no, NULL)) AS first_bad_line"),
    )
    count_columns = ("header_cells", "data_rows", "short_rows", "long_rows")
    return files.join(shape_stats, "upload_id", "left").selectExpr(
        "upload_id",
        "CASE WHEN header_cells IS NULL THEN 'no_header' WHEN data_rows = 0 THEN 'no_rows' "
        "WHEN first_bad_line IS NOT NULL THEN 'ragged' ELSE 'ok' END AS status",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        "first_bad_line",
    )


def detect_separators(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each file's declared separator with the one occurring equally often on every line."""
    # A BOM is stripped only from a file's first line, which a task cannot identify locally. To
    # scan once, count the few BOM-prefixed lines both ways and filter out the wrong variant later.
    has_bom = f"startswith(line_text, {literal(cells.BYTE_ORDER_MARK)})"
    variants = f"if({has_bom}, array(true, false), NULL)"
    text = f"nullif(if(as_first, {cells.strip_bom('line_text')}, line_text), '')"
    counts = (
        lines.withColumn("as_first", expr(f"explode_outer({variants})"))
        .selectExpr("*", f"{text} AS content")
        .selectExpr("*", f"{cells.extract_unquoted_text('content')} AS bare")
        .selectExpr(
            "*",
            *(
                f"{count_occurrences('bare', sep)} AS {name}"
                for name, sep in cells.SEPARATORS.items()
            ),
        )
    )
    min_max_exprs = (
        f"{agg}({name}) AS {agg}_{name}"
        for name in cells.SEPARATORS
        for agg in ("min", "max")
    )
    consistent_count_exprs = (
        f"if(min(min_{name}) = max(max_{name}), nullif(min(min_{name}), 0), NULL) AS {name}"
        for name in cells.SEPARATORS
    )
    consistent_counts = (
        counts.groupBy(
            "upload_id", "as_first", expr("nvl2(as_first, line_no, NULL) AS marked")
        )
        .agg(F.min("line_no").alias("line_no"), *map(expr, min_max_exprs))
        .selectExpr(
            "*", "line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_first"
        )
        .filter("coalesce(as_first = is_first, true)")
        .groupBy("upload_id")
        .agg(*map(expr, consistent_count_exprs))
    )
    max_count = f"greatest({', '.join(cells.SEPARATORS)})"
    separator_cases = " ".join(
        f"WHEN {name} THEN {literal(name)}" for name in cells.SEPARATORS
    )
    return (
        uploads.join(consistent_counts, "upload_id")
        .selectExpr(
            "upload_id",
            f"{cells.resolve_separator_name('separator_name')} AS declared",
            f"CASE {max_count} {separator_cases} END AS detected",
            f"{max_count} + 1 AS cell_count",
        )
        .selectExpr("*", "coalesce(detected <> declared, false) AS mismatch")
    )


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Compute each file's ``line_count`` and an order-sensitive 240-bit ``fingerprint``.

    Each line is hashed together with its rank and the hashes are combined by XOR, so the parts
    of a file can be hashed in different tasks.
    """
    line_order = GroupOrder(["upload_id"], ["line_no"], slice_by="slice")
    line_hashes = lines.selectExpr(
        "upload_id",
        "line_no",
        f"{slice_of('line_no')} AS slice",
        "unhex(sha2(line_text, 256)) AS digest",
    )
    xor_exprs = ", ".join(
        f"bit_xor(bigint(conv(substr(digest, {1 + 15 * i}, 15), 16, 10)))"
        for i in range(4)
    )
    return (
        line_order.look_back(line_hashes, totals={"rank": "1"})
        .selectExpr(
            "upload_id", "sha2(concat(digest, binary(string(rank))), 256) AS digest"
        )
        .groupBy("upload_id")
        .agg(expr("count(*) AS line_count"), expr(f"array({xor_exprs}) AS fingerprint"))
    )


def find_duplicate_files(
    uploads: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find uploads that duplicate an earlier file for the same table and scope, line for line."""
    metadata = with_schema(uploads).select(*UPLOAD_ORDER, *SCOPE_COLUMNS)
    files = workspace.save(
        metadata.join(fingerprint_files(lines), "upload_id"), "fingerprints"
    )

    def rank_duplicates(df: DataFrame, group_order: GroupOrder) -> DataFrame:
        ranked = group_order.look_back(df, totals={"earlier": "1"})
        first_upload = {"first_upload_id": "if(earlier = 0, upload_id, NULL)"}
        return (
            group_order.look_back(ranked, latest=first_upload)
            .filter("earlier > 0")
            .selectExpr(
                "upload_id", "first_upload_id", "earlier + 1 AS copy_no", "line_count"
            )
        )

    group_key = [*SCOPE_COLUMNS, "line_count", "fingerprint"]
    return compute_over_ordered_groups(
        files, group_key, UPLOAD_ORDER, rank_duplicates, workspace
    )
