"""Explode geometries into vertices, and run exact planar distance and point-in-polygon joins.

Both joins are equi-joins on grid cells. Coordinates and shapes are deduplicated before the join and
their duplicates are counted afterwards, so many rows at one location cost no more than one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.functions import geometry
from loadgate.functions.sqltext import is_finite
from loadgate.operators.joins import join_aggregates
from loadgate.sources.workspace import Workspace

# Polygons are split into horizontal bands of about this many edges. A point probes only one band.
EDGES_PER_BAND = 16

_FINITE = f"{is_finite('x')} AND {is_finite('y')}"
_CROSSES = (
    "(e.y1 > y) <> (e.y2 > y) AND x < e.x1 + (e.x2 - e.x1) * (y - e.y1) / (e.y2 - e.y1)"
)
_TOUCHES = (
    "(e.x2 - e.x1) * (y - e.y1) = (e.y2 - e.y1) * (x - e.x1) "
    "AND (x - e.x1) * (x - e.x2) <= 0 AND (y - e.y1) * (y - e.y2) <= 0"
)


def parse_shapes(
    df: DataFrame, wkt_expr: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and ``shape``, which is the WKT if valid and null otherwise."""
    return df.selectExpr(
        *passthrough_cols, f"{geometry.valid_wkt_or_null(wkt_expr)} AS shape"
    )


def explode_rings(shapes: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each ``shape`` into one row per ring, line or point.

    ``numbers`` is a flat coordinate array with ``width`` values per vertex.
    """
    base_cols = [*passthrough_cols, "kind", "tag", "width"]
    # A null or EMPTY shape explodes to no rows, avoiding a filter that would parse the WKT again.
    members = f"if(NOT {geometry.is_empty('shape')}, {geometry.members('shape', 'kind')}, NULL)"
    return (
        shapes.selectExpr(
            *passthrough_cols,
            "shape",
            f"{geometry.kind('shape')} AS kind",
            f"{geometry.tag('shape')} AS tag",
            f"{geometry.dimensions('shape')} AS width",
        )
        .selectExpr(*base_cols, f"posexplode({members}) AS (member, text)")
        .selectExpr(
            *base_cols,
            "member",
            f"posexplode({geometry.split_rings('text')}) AS (ring, text)",
        )
        .selectExpr(
            *base_cols,
            "member + 1 AS member_no",
            "ring + 1 AS ring_no",
            f"{geometry.extract_coordinates('text')} AS numbers",
        )
    )


def explode_vertices(shapes: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each ``shape`` into one row per vertex, numbered from 1 in its member and ring."""
    offsets_expr = (
        "posexplode(sequence(0, size(numbers) - width, width)) AS (vertex, at)"
    )
    return (
        explode_rings(shapes, passthrough_cols)
        .selectExpr("*", offsets_expr)
        .selectExpr(
            *passthrough_cols,
            "member_no",
            "ring_no",
            "vertex + 1 AS vertex_no",
            "kind",
            "numbers[at] AS x",
            "numbers[at + 1] AS y",
            "if(width > 2 AND tag <> 'M', numbers[at + 2], NULL) AS z",
            "if(width = 4 OR tag = 'M', numbers[at + width - 1], NULL) AS m",
        )
    )


def within_distance(points: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    """Return the points that have a site within ``radius``.

    Both inputs need ``x`` and ``y``, and sites also need ``site_id``. Adds the ``near_sites`` count
    and the ``site_id`` and ``distance`` of the nearest site, breaking ties by lowest id.
    """
    cell_size = f"{2.5 * radius!r}d"
    buffer = f"{1.001 * radius!r}d"
    points = points.filter(_FINITE)
    probes = points.select("x", "y").distinct()
    for axis in "xy":
        cell_range = f"{_grid_cell(f'{axis} - {buffer}', cell_size)}, {_grid_cell(f'{axis} + {buffer}', cell_size)}"
        probes = probes.selectExpr(
            "*", f"explode(sequence({cell_range})) AS cell_{axis}"
        )
    site_locations = (
        sites.filter(_FINITE)
        .groupBy(expr("x AS site_x"), expr("y AS site_y"))
        .agg(expr("count(*) AS sites"), expr("min(site_id) AS site_id"))
        .selectExpr(
            "*",
            f"{_grid_cell('site_x', cell_size)} AS cell_x",
            f"{_grid_cell('site_y', cell_size)} AS cell_y",
        )
    )
    distance_expr = "sqrt((x - site_x) * (x - site_x) + (y - site_y) * (y - site_y))"
    nearest = (
        probes.join(site_locations, ["cell_x", "cell_y"])
        .selectExpr("*", f"{distance_expr} AS distance")
        .filter(f"distance <= {radius!r}d")
        .groupBy("x", "y")
        .agg(
            expr("sum(sites) AS near_sites"),
            expr("min(struct(distance, site_id)).site_id AS site_id"),
            expr("min(distance) AS distance"),
        )
    )
    return join_aggregates(points, nearest, ["x", "y"], "inner")


def covering_areas(
    points: DataFrame, areas: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the finite points with the ``area_count`` and lowest ``area_id`` of covering areas.

    Areas need an ``area_id`` and a polygonal ``shape``. A polygon covers a point inside or on its
    outer ring, unless the point is strictly inside a hole.
    """
    distinct_areas = areas.groupBy("shape").agg(
        expr("min(area_id) AS area_id"), expr("count(*) AS copies")
    )
    edges = workspace.save(
        _explode_edges(explode_rings(distinct_areas, ["area_id", "copies"])), "edges"
    )
    polygon_key = ["area_id", "member_no"]
    bboxes = (
        edges.groupBy(*polygon_key, "copies")
        .agg(
            *(
                expr(f"{agg}({axis}1) AS {agg}_{axis}")
                for agg in ("min", "max")
                for axis in "xy"
            ),
            expr(f"ceil(count(*) / {EDGES_PER_BAND}) AS bands"),
        )
        .selectExpr("*", "greatest(max_x - min_x, max_y - min_y, 1e-9) AS extent")
        .filter(is_finite("extent"))
        .selectExpr("*", "pow(4, round(log(4, extent))) AS size")
    )
    bboxes = workspace.save(bboxes, "boxes")
    bands = (
        edges.drop("copies")
        .join(bboxes, polygon_key)
        .selectExpr(
            "*", f"explode(sequence({_band_index('y1')}, {_band_index('y2')})) AS band"
        )
        .groupBy(*polygon_key, "band")
        .agg(expr("collect_list(struct(ring_no, x1, y1, x2, y2)) AS edges"))
    )

    points = points.filter(_FINITE)
    candidates = _join_points_to_boxes(points.select("x", "y").distinct(), bboxes)
    candidates = candidates.selectExpr(
        "x", "y", *polygon_key, "copies", f"{_band_index('y')} AS band"
    )
    enclosing_rings = (
        "filter(crossed, ring -> size(filter(crossed, other -> other = ring)) % 2 = 1)"
    )
    coverage = (
        join_aggregates(candidates, bands, [*polygon_key, "band"], "inner")
        .selectExpr(
            "*",
            f"filter(edges, e -> {_CROSSES}).ring_no AS crossed",
            f"filter(edges, e -> {_TOUCHES}).ring_no AS touched",
        )
        .selectExpr("*", f"{enclosing_rings} AS around")
        .selectExpr(
            "*",
            "(array_contains(around, 1) OR array_contains(touched, 1)) "
            "AND size(array_except(array_remove(around, 1), touched)) = 0 AS covers",
        )
        .groupBy("x", "y", "area_id", "copies")
        .agg(expr("bool_or(covers) AS covers"))
        .filter("covers")
        .groupBy("x", "y")
        .agg(expr("sum(copies) AS area_count"), expr("min(area_id) AS area_id"))
    )
    return join_aggregates(points, coverage, ["x", "y"]).fillna({"area_count": 0})


def _grid_cell(coordinate: str, cell_size: str) -> str:
    return f"floor(least(greatest(({coordinate}) / {cell_size}, -1e18), 1e18))"


def _band_index(y: str) -> str:
    return f"if(max_y = min_y, 0, least(floor(({y} - min_y) / (max_y - min_y) * bands), bands - 1))"


def _explode_edges(rings: DataFrame) -> DataFrame:
    end_offsets = rings.selectExpr(
        "*", "explode(sequence(width, size(numbers) - width, width)) AS at"
    )
    return end_offsets.selectExpr(
        "area_id",
        "copies",
        "member_no",
        "ring_no",
        "numbers[at - width] AS x1",
        "numbers[at - width + 1] AS y1",
        "numbers[at] AS x2",
        "numbers[at + 1] AS y2",
    )


def _join_points_to_boxes(points: DataFrame, bboxes: DataFrame) -> DataFrame:
    """Join points to the bounding boxes that contain them.

    Each box spans a few cells of a grid whose cell ``size`` is close to the box's extent, and each
    point probes one cell per grid in use. Cell sizes are powers of four, so there are few grids.
    """
    cell_sizes = ", ".join(
        f"{row[0]!r}d" for row in bboxes.select("size").distinct().collect()
    )
    probes = points.selectExpr(
        "*", f"explode(CAST(array({cell_sizes}) AS ARRAY<DOUBLE>)) AS size"
    )
    for axis in "xy":
        cell_range = (
            f"{_grid_cell(f'min_{axis}', 'size')}, {_grid_cell(f'max_{axis}', 'size')}"
        )
        bboxes = bboxes.selectExpr(
            "*", f"explode(sequence({cell_range})) AS cell_{axis}"
        )
        probes = probes.selectExpr("*", f"{_grid_cell(axis, 'size')} AS cell_{axis}")
    return probes.join(bboxes, ["cell_x", "cell_y", "size"]).filter(
        "x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y"
    )
