"""Expected output of each job, as tuples. Functions are named after their jobs."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np

from tests.model import values
from tests.model.register import (
    CRITERIA_TYPES,
    GEOMETRY_COLUMNS,
    INSPECTION_TYPES,
    GEOMETRY_TYPES,
    SCOPE_COLUMNS,
    RuleEvaluationError,
    has_changes,
    group_rows,
    has_consistent_column_count,
    get_header_status,
    coalesce_key_nulls,
    select_values,
    build_staged_rows,
)
from tests.model.values import listed, parse, same

ROW_ID_COLUMNS = "upload_id row_no"
TREE_KEY_COLUMNS = ["genus", "tree_code"]
TREE_COLUMNS = "id_csv tree_code genus leaf_type height longitude latitude wkt"
STAGING_TABLES = ("staged_trees", "staged_inspections", "staged_shapes")
LAST_WRITE_COLUMNS = "upload_id import_action"
RESUME_CUTOFF = datetime(2025, 5, 1)


def failing(pairs):
    return {row["row_no"]: row for row, _ in pairs}


def get_week_start(upload):
    day = upload["submitted_at"].date()
    return day - timedelta(days=day.weekday())


def _build_report_row(upload, destination, rule, pairs):
    ids = sorted(
        row[destination["id"]] for row, _ in pairs if row.get(destination["id"])
    )
    label = rule["rule_description"] or rule["rule_label"]
    rule_values = select_values(rule, "rule_id criteria_type rule_code")
    return (
        upload["upload_id"],
        *rule_values,
        label,
        len(failing(pairs)),
        len(ids),
        listed(ids),
    )


def _project_tree_rows(target, planted_year="planted_year"):
    return [
        (
            *select_values(row, "stored_id tree_code genus leaf_type height"),
            *(row.get("geom") or (None, None)),
            *select_values(row, f"{planted_year} {LAST_WRITE_COLUMNS}"),
        )
        for row in target.rows
    ]


def check_files(model):
    for file in model.files:
        status, rows, findings = model.check(file)
        failed_count = (
            None
            if findings is None
            else len(failing(p for _, pairs in findings for p in pairs))
        )
        yield file["upload_id"], status, rows and len(rows), failed_count


def check_files_report(model):
    for file in model.files:
        for rule, pairs in model.check(file)[2] or []:
            if pairs:
                yield _build_report_row(file, model.destination(file), rule, pairs)


def import_files_outcome(model):
    return [
        (f["upload_id"], *model.load(f, model.stored, write=False)) for f in model.files
    ]


def import_files_insert(model):
    return _project_tree_rows(model.load_in_order("trees", "town/planting")[0]["trees"])


def import_files_upsert(model):
    return _project_tree_rows(model.load_in_order("trees", "town/census")[0]["trees"])


def import_files_update(model):
    return _project_tree_rows(
        model.load_in_order("trees", "town/pruning")[0]["trees"], planted_year=""
    )


def import_footway_files(model):
    for row in model.load_in_order("footways", "town/paths")[0]["footways"].rows:
        metrics = (None,) * 4
        if row["geom"]:
            path = [vertex[:2] for vertex in row["geom"].vertices]
            length = float(sum(math.dist(*segment) for segment in pairwise(path)))
            metrics = (len(path), length, *(path[0] if path else (None, None)))
        attributes = select_values(row, "stored_id feature_code highway place_name lit")
        yield *attributes, *metrics, *select_values(row, LAST_WRITE_COLUMNS)


def import_garden_files(model):
    for row in model.load_in_order("gardens", "town/parks")[0]["gardens"].rows:
        geometry = row["geom"]
        counts = (None,) * 3
        bounds = (None,) * 4
        if geometry:
            counts = (
                len(geometry.members),
                sum(map(len, geometry.members)),
                len(geometry.vertices),
            )
        if geometry and geometry.members:
            xs, ys, *_ = zip(*geometry.vertices)
            bounds = (min(xs), min(ys), max(xs), max(ys))
        attributes = select_values(row, "garden_id feature_code leisure place_name")
        yield *attributes, *counts, *bounds, *select_values(row, LAST_WRITE_COLUMNS)


def import_inspection_files(model):
    rows = model.load_in_order("inspections", "town/health")[0]["inspections"].rows
    return [
        select_values(
            row, ["stored_id", *INSPECTION_TYPES, *LAST_WRITE_COLUMNS.split()]
        )
        for row in rows
    ]


def import_files_in_order(model):
    return [
        (upload_id, *outcome) for upload_id, outcome in model.load_in_order()[1].items()
    ]


def import_command(model):
    targets = model.fresh_targets()
    for file in sorted(
        model.files, key=lambda file: (-len(file["raw"]), file["upload_id"])
    )[:1]:
        for call_no, action in enumerate(["check", "import", "import"], start=1):
            rules_evaluated = model.check(file, targets)[2] is not None
            status, inserted, updated = model.load(
                file | {"check_or_import": action}, targets
            )
            affected_count = inserted + updated if status == "imported" else None
            yield call_no, file["upload_id"], status, int(rules_evaluated), int(
                affected_count is not None
            ), affected_count


def parse_inspections(model):
    for row in model.staged("staged_inspections"):
        parsed = {
            name: parse(row[name], parser) for name, parser in INSPECTION_TYPES.items()
        }
        yield row, parsed, sorted(
            k for k in parsed if row[k] is not None and parsed[k] is None
        )


def write_target_atomic(model):
    girths = [row["girth_cm"] or 0 for row in model.stored["inspections"].rows]
    parsed_rows = list(parse_inspections(model))
    valid_girths = [
        parsed["girth_cm"] or 0
        for _, parsed, invalid_columns in parsed_rows
        if not invalid_columns
    ]
    attempts = [
        [],
        valid_girths if len(valid_girths) == len(parsed_rows) else None,
        valid_girths,
    ]
    for attempt, added in enumerate(attempts):
        girths = girths + (added or [])
        yield attempt, added is not None, len(girths), len(girths), sum(girths)


def import_resume_after_stop(model):
    _, outcomes = model.load_in_order("trees", "town/planting")
    for upload_id, (status, inserted, *_) in outcomes.items():
        run_no = 1 if model.uploads[upload_id]["submitted_at"] < RESUME_CUTOFF else 2
        yield upload_id, run_no, status, inserted, inserted


def stream_import_restart(model):
    targets, outcomes = model.load_in_order("inspections", "town/health")
    written_counts = Counter(
        row.get("upload_id") for row in targets["inspections"].rows
    )
    return [
        (key, *outcome[:3], written_counts[key]) for key, outcome in outcomes.items()
    ]


def stream_import_files(model):
    trees = model.load_in_order("trees", "town/census", "county/census")[0]["trees"]
    return [row for row in _project_tree_rows(trees, planted_year="") if row[-1]]


def stream_rule_counts(model):
    for upload, _, _, rule, pairs in model.findings("staged_inspections"):
        if rows := failing(pairs):
            yield upload["upload_id"], rule["rule_id"], rule["rule_code"], len(
                rows
            ), min(rows)


def stream_repeated_ids(model):
    for key, rows in group_rows(
        model.staged("staged_trees"), "upload_id tree_code"
    ).items():
        if None not in key and len(rows) > 1:
            yield *key, len(rows), rows[0]["row_no"], rows[-1]["row_no"]


def stream_latest_per_key(model):
    for key, rows in group_rows(
        model.in_source_order("staged_trees"), TREE_KEY_COLUMNS
    ).items():
        if None not in key:
            yield *key, *select_values(
                rows[-1], f"height leaf_type {ROW_ID_COLUMNS} submitted_at"
            ), len(rows)


def stream_upload_sessions(model):
    for (login,), uploads in group_rows(model.uploads.values(), "user_login").items():
        sessions = [uploads[:1]]
        for previous, upload in pairwise(uploads):
            if upload["submitted_at"] - previous["submitted_at"] > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(upload)
        for session in sessions if login else []:
            import_count = sum(
                upload["check_or_import"] == "import" for upload in session
            )
            time_range = session[0]["submitted_at"], session[-1]["submitted_at"]
            yield login, *time_range, len(session) - import_count, import_count


def read_delimited_files(model):
    for file in model.files:
        for row_no, cells in enumerate(file["records"], start=1):
            yield file["upload_id"], row_no, len(cells), cells


def header_audit(model):
    for file in model.files:
        if destination := model.destination(file):
            header_counts, expected = Counter(file["header"]), set(destination["kept"])
            issues = (
                expected - set(header_counts),
                set(header_counts) - expected,
                {k for k in header_counts if header_counts[k] > 1},
            )
            status = get_header_status(file["header"], destination)
            yield file["upload_id"], status, *(
                listed(sorted(columns)) for columns in issues
            )


def row_shape_audit(model):
    for file in model.files:
        header_width, row_widths = len(file["header"] or []), [
            len(cells) for cells in file["records"]
        ]
        malformed_lines = [
            line_no
            for line_no, w in zip(list(file["lines"])[1:], row_widths)
            if w != header_width
        ]
        status = (
            "ragged"
            if malformed_lines
            else "ok" if row_widths else "no_rows" if header_width else "no_header"
        )
        counts = (
            len(row_widths),
            sum(w < header_width for w in row_widths),
            sum(w > header_width for w in row_widths),
        )
        yield file["upload_id"], status, header_width, *counts, min(
            malformed_lines, default=None
        )


def detect_separator(model):
    for file in model.files:
        unquoted_text = [
            "".join(text.split('"')[::2]) for text in file["lines"].values()
        ]
        detected, max_count = None, 0
        for name, separator in values.SEPARATORS.items():
            counts = {text.count(separator) for text in unquoted_text}
            if len(counts) == 1 and max(counts) > max_count:
                detected, max_count = name, max(counts)
        declared = file["separator_name"]
        declared = declared if declared in values.SEPARATORS else "comma"
        mismatch = detected not in (None, declared)
        yield file[
            "upload_id"
        ], declared, detected, detected and max_count + 1, mismatch


def resent_files(model):
    files = (file | {"raw": tuple(file["raw"])} for file in model.files)
    for first, *duplicates in group_rows(files, [*SCOPE_COLUMNS, "raw"]).values():
        for copy_no, file in enumerate(duplicates, start=2):
            yield file["upload_id"], first["upload_id"], copy_no, len(file["raw"])


def stage_tree_files(model):
    for file in model.files:
        destination = model.destination(file)
        if destination and select_values(file, "table_schema table_name") == (
            "public",
            "trees",
        ):
            if get_header_status(
                file["header"], destination
            ) == "ok" and has_consistent_column_count(file):
                for row in build_staged_rows(file, destination):
                    yield file["upload_id"], *select_values(
                        row, f"row_no {TREE_COLUMNS}"
                    )


def normalize_cells(model):
    return [
        select_values(row, f"{ROW_ID_COLUMNS} {TREE_COLUMNS} remark")
        for row in model.staged("staged_trees")
    ]


def project_import_columns(model):
    for _, destination, rows in model.routed("staged_trees"):
        for row in rows:
            projected = {name: row.get(name) for name in destination["kept"]}
            ids = destination["destination_id"], projected[destination["id"]]
            yield *select_values(row, ROW_ID_COLUMNS), *ids, *select_values(
                projected, TREE_COLUMNS
            )


def resolve_destination(model):
    for upload_id, upload in model.uploads.items():
        destination = model.destination(upload) or {}
        destination_values = select_values(
            destination, "destination_id import_type geometry_source id"
        )
        yield upload_id, *destination_values, listed(destination.get("kept"))


def resolve_rules(model):
    for upload_id, upload in model.uploads.items():
        if destination := model.destination(upload):
            for position, rule in enumerate(model.rules_of(destination), start=1):
                yield upload_id, *select_values(
                    rule, "rule_id criteria_type rule_code"
                ), position


def config_audit(model):
    for position, destination in enumerate(model.destinations):
        required_values = select_values(
            destination, [*SCOPE_COLUMNS, "import_type", "geometry_source", "id"]
        )
        previous_scopes = [
            select_values(other, SCOPE_COLUMNS)
            for other in model.destinations[:position]
        ]
        issues = {
            "bad_import_type": destination["import_type"]
            not in ("insert", "update", "upsert"),
            "bad_geometry_source": destination["geometry_source"]
            not in GEOMETRY_COLUMNS,
            "repeated_scope": select_values(destination, SCOPE_COLUMNS)
            in previous_scopes,
            "blank_required": "" in required_values
            or not destination["fields"]
            or not destination["key"],
        }
        yield from (
            ("destinations", destination["destination_id"], k)
            for k in issues
            if issues[k]
        )
    key_columns = "table_schema table_name rule_code"
    for position, rule in enumerate(model.rules):
        issues = {
            "bad_criteria_type": rule["criteria_type"] not in CRITERIA_TYPES,
            "repeated_code": select_values(rule, key_columns)
            in [select_values(r, key_columns) for r in model.rules[:position]],
            "blank_required": ""
            in select_values(rule, f"{key_columns} rule_label rule_condition"),
        }
        yield from (
            ("field_rules", rule["rule_id"], name) for name in issues if issues[name]
        )


def violation_report(model):
    for table in STAGING_TABLES:
        for upload, destination, _, rule, pairs in model.findings(table):
            if pairs:
                yield _build_report_row(upload, destination, rule, pairs)


def skipped_rules(model):
    for table in STAGING_TABLES:
        for upload, destination, rows in model.routed(table):
            for rule in model.rules_of(destination):
                try:
                    model.false_pairs(rule, rows, destination["kept"], model.stored)
                except RuleEvaluationError as error:
                    yield upload["upload_id"], rule["rule_id"], rule[
                        "rule_code"
                    ], error.args[0]


def file_rule_outcomes(model):
    rule_columns = "rule_id rule_code rule_label rule_description rule_condition"
    rules_by_table = {
        table: model.read(table) for table in ("field_rules", "trial_rules")
    }
    for file in model.files:
        status, rows, _ = model.check(file)
        destination = model.destination(file)
        for table, rules in (
            rules_by_table.items() if status in ("ok", "violations") else ()
        ):
            for rule in model.rules_of(destination, rules):
                try:
                    pairs = model.false_pairs(
                        rule, rows, destination["kept"], model.stored
                    )
                    outcome, count = "failed" if pairs else "passed", len(
                        failing(pairs)
                    )
                except RuleEvaluationError as error:
                    outcome, count = error.args[0], None
                yield file["upload_id"], table, *select_values(
                    rule, rule_columns
                ), outcome, count


def import_change_log(model):
    def get_tracked_values(row):
        return *select_values(row, "height leaf_type"), *(
            row.get("geom") or (None, None)
        )

    for old, new in model.load_in_order("trees")[0]["trees"].log:
        changes = (
            value
            for pair in zip(get_tracked_values(old), get_tracked_values(new))
            for value in pair
        )
        yield *select_values(
            new, f"{LAST_WRITE_COLUMNS} stored_id tree_code genus"
        ), *changes


def _get_failures_by_type(model, table, criteria_type):
    for _, destination, _, rule, pairs in model.findings(table):
        if rule["criteria_type"] == criteria_type:
            for row in failing(pairs).values():
                yield *select_values(row, ROW_ID_COLUMNS), *select_values(
                    rule, "rule_id rule_code"
                ), row.get(destination["id"])


def rule_not_null(model):
    return _get_failures_by_type(model, "staged_trees", "not_null")


def rule_format(model):
    return _get_failures_by_type(model, "staged_inspections", "format")


def rule_valid(model):
    return _get_failures_by_type(model, "staged_trees", "valid")


def rule_join_table(model):
    for _, destination, _, rule, pairs in model.findings("staged_trees"):
        for row, genus in pairs if rule["join_table"] == "genera" else []:
            row_id = row.get(destination["id"])
            yield *select_values(row, ROW_ID_COLUMNS), rule[
                "rule_id"
            ], row_id, *select_values(genus, "genus max_height")


def rule_lookup(model):
    for code, rows in group_rows(
        model.staged("staged_inspections"), "tree_code"
    ).items():
        if code != (None,) and code not in model.stored["trees"].index(["tree_code"]):
            yield from (
                (*select_values(row, ROW_ID_COLUMNS), *code, len(rows)) for row in rows
            )


def rule_user_function(model):
    for row in model.staged("staged_trees"):
        code = row["tree_code"] or ""
        if re.fullmatch("T[0-9]{10}", code):
            if (check_digit := str(sum(map(int, code[1:10])) % 10)) != code[-1]:
                yield *select_values(row, ROW_ID_COLUMNS), code, check_digit


def rule_errors(model):
    """Yield each tree rule's status. The last field indicates whether an error message is expected."""
    rows = [
        row | {"row_no": position}
        for position, row in enumerate(model.staged("staged_trees"))
    ]
    for rule in model.rules:
        if select_values(rule, "table_schema table_name") == ("public", "trees"):
            try:
                pairs = model.false_pairs(
                    rule, rows, f"{TREE_COLUMNS} remark".split(), model.stored
                )
                yield rule["rule_id"], rule["rule_code"], "ok", len(
                    failing(pairs)
                ), False
            except RuleEvaluationError as error:
                yield rule["rule_id"], rule["rule_code"], error.args[0], None, True


def quarantine_bad_rows(model):
    failed_rule_codes = defaultdict(list)
    for *_, rule, pairs in sorted(
        model.findings("staged_trees"), key=lambda f: f[3]["rule_id"]
    ):
        for row in failing(pairs).values():
            failed_rule_codes[select_values(row, ROW_ID_COLUMNS)].append(
                rule["rule_code"]
            )
    statuses = {}
    for _, destination, rows in model.routed("staged_trees"):
        for row_id, group in group_rows(rows, [destination["id"]]).items():
            for key in (select_values(row, ROW_ID_COLUMNS) for row in group):
                status = "violation" if failed_rule_codes[key] else "accepted"
                statuses[key] = (
                    "repeated_id" if row_id != (None,) and len(group) > 1 else status
                )
    for key in (
        select_values(row, ROW_ID_COLUMNS)
        for row in model.in_source_order("staged_trees")
    ):
        yield *key, statuses.get(key, "no_destination"), listed(failed_rule_codes[key])


def rule_failure_trend(model):
    weekly_counts = defaultdict(list)
    for table in STAGING_TABLES:
        for upload, _, rows, rule, pairs in model.findings(table):
            counts = upload["upload_id"], len(rows), len(failing(pairs))
            weekly_counts[
                get_week_start(upload), rule["rule_id"], rule["rule_code"]
            ].append(counts)
    for key, counts in weekly_counts.items():
        uploads, checked, failed = zip(*counts)
        failed_uploads = {upload for upload, _, failures in counts if failures}
        failure_rate = sum(failed) / sum(checked)
        yield *key, len(set(uploads)), len(failed_uploads), sum(checked), sum(
            failed
        ), failure_rate


def _check(model, column):
    for row in model.staged("staged_inspections"):
        parsed = parse(row[column], INSPECTION_TYPES[column])
        yield *select_values(row, ROW_ID_COLUMNS), row[column], row[
            column
        ] is None or parsed is not None, parsed


def check_integer(model):
    return _check(model, "girth_cm")


def check_real(model):
    return _check(model, "crown_m")


def check_boolean(model):
    return _check(model, "is_hazard")


def check_date(model):
    return _check(model, "inspected_on")


def check_time(model):
    return _check(model, "start_time")


def check_timestamp(model):
    return _check(model, "recorded_at")


def check_uuid(model):
    for *row, cell, is_valid, parsed in _check(model, "inspection_uuid"):
        yield *row, cell, is_valid, parsed, cell is not None and cell.lower() == parsed


def column_type_profile(model):
    rows = model.staged("staged_inspections")
    for column in INSPECTION_TYPES:
        cells = [row[column] for row in rows if row[column] is not None]
        for type_name in [*values.PARSERS, "text", "money"]:
            valid_count = sum(values.fits(cell, type_name) for cell in cells)
            yield column, type_name, len(rows) - len(cells), valid_count, len(
                cells
            ) - valid_count


def cast_to_target(model):
    parsed_rows = list(parse_inspections(model))
    blocked_uploads = {
        row["upload_id"] for row, _, invalid_columns in parsed_rows if invalid_columns
    }
    for row, parsed, invalid_columns in parsed_rows:
        yield *select_values(row, ROW_ID_COLUMNS), *parsed.values(), listed(
            invalid_columns
        ), row["upload_id"] in blocked_uploads


def check_wkt(model):
    for row in model.staged("staged_shapes"):
        geometry = parse(row["wkt"], values.shape)
        properties = (
            (geometry.kind, geometry.dimensions, len(geometry.vertices))
            if geometry
            else (None,) * 3
        )
        yield *select_values(row, ROW_ID_COLUMNS), values.fits(
            row["wkt"], "wkt"
        ), *properties


def point_from_lonlat(model):
    for row in model.staged("staged_trees"):
        point = values.point(row)
        error_status = (
            "missing" if None in select_values(row, "longitude latitude") else "unfit"
        )
        yield *select_values(row, ROW_ID_COLUMNS), *(
            ("point", *point, 4326) if point else (error_status, None, None, None)
        )


def geometry_from_wkt(model):
    for row in model.staged("staged_shapes"):
        geometry = parse(row["wkt"], values.shape)
        for member_no, member in enumerate(
            geometry.members if geometry else [], start=1
        ):
            for ring_no, ring in enumerate(member, start=1):
                for vertex_no, vertex in enumerate(ring, start=1):
                    coordinates = dict(
                        zip("xym" if geometry.tag == "M" else "xyzm", vertex)
                    )
                    position = member_no, ring_no, vertex_no
                    yield *select_values(
                        row, ROW_ID_COLUMNS
                    ), *position, geometry.kind, *select_values(coordinates, "x y z m")


def conform_geometry(model):
    for (upload_id,), rows in group_rows(
        model.in_source_order("staged_shapes"), "upload_id"
    ).items():
        if (table := model.uploads[upload_id]["table_name"]) in ("footways", "gardens"):
            expected_type, results = GEOMETRY_TYPES[table], []
            for row in rows:
                geometry, status = parse(row["wkt"], values.shape), "no_geometry"
                if geometry:
                    status = "ok" if geometry.dimensions == 2 else "wrong_dimensions"
                    status = status if geometry.kind == expected_type else "wrong_kind"
                results.append(
                    (row["row_no"], expected_type, geometry and geometry.kind, status)
                )
            is_blocked = any(status.startswith("wrong") for *_, status in results)
            for result in results:
                yield upload_id, *result, (
                    4326 if result[-1] == "ok" else None
                ), is_blocked


def _iter_finite_points(model):
    for row in model.staged("staged_trees"):
        if (point := values.point(row)) and all(map(math.isfinite, point)):
            yield row, point


def nearby_duplicates(model):
    trees = model.stored["trees"]
    trees_with_geom = [tree for tree in trees.rows if tree["geom"]]
    xs, ys = (
        np.array([tree["geom"][axis] for tree in trees_with_geom], float)
        for axis in (0, 1)
    )
    for row, (x, y) in _iter_finite_points(model):
        if select_values(row, "tree_code") not in trees.index(["tree_code"]):
            distances = np.sqrt((xs - x) ** 2 + (ys - y) ** 2)
            neighbors = [
                (distances[i], trees_with_geom[i]["tree_id"])
                for i in np.flatnonzero(distances <= 2e-5)
            ]
            if neighbors:
                yield *select_values(row, ROW_ID_COLUMNS), len(neighbors), min(
                    neighbors
                )[1], float(min(neighbors)[0])


def _locate_point_in_ring(x, y, ring):
    """Return 1 if the point is strictly inside the ring, 0 if on its boundary, or -1 if outside."""
    inside = False
    for (x1, y1, *_), (x2, y2, *_) in pairwise(ring):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return 0
        inside ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
    return 1 if inside else -1


def rule_inside_garden(model):
    polygons = [
        (garden["garden_id"], rings)
        for garden in model.stored["gardens"].rows
        if garden["geom"] and garden["geom"].kind == "MULTIPOLYGON"
        for rings in garden["geom"].members
    ]
    bbox_min, bbox_max = (
        np.array([agg_func(rings[0], axis=0)[:2] for _, rings in polygons]).reshape(
            -1, 2
        )
        for agg_func in (np.min, np.max)
    )
    for row, point in _iter_finite_points(model):
        candidates = (
            polygons[i]
            for i in np.flatnonzero(((bbox_min <= point) & (point <= bbox_max)).all(1))
        )
        covering_ids = {
            garden_id
            for garden_id, (exterior, *holes) in candidates
            if _locate_point_in_ring(*point, exterior) >= 0
            and all(_locate_point_in_ring(*point, hole) <= 0 for hole in holes)
        }
        yield *select_values(row, ROW_ID_COLUMNS), len(covering_ids), min(
            covering_ids, default=None
        ), bool(covering_ids)


def unique_id_check(model):
    for upload, destination, rows in model.routed("staged_trees"):
        id_counts = Counter(
            row[destination["id"]] for row in rows if row.get(destination["id"])
        )
        duplicates = sorted(
            (item for item in id_counts.items() if item[1] > 1),
            key=lambda i: (-i[1], i[0]),
        )
        status, most_frequent = (
            ("error", duplicates[0]) if duplicates else ("ok", (None, None))
        )
        yield upload["upload_id"], status, len(rows), id_counts.total(), len(
            id_counts
        ), *most_frequent


def target_key_check(model):
    for destination in model.destinations:
        name = destination["table_name"]
        if (
            destination["table_schema"] == "public"
            and name in model.stored
            and destination["key"]
        ):
            string_columns = {
                field.name
                for field in model.table(name).schema
                if field.type == "string"
            }
            index = (
                model.stored[name].index(destination["key"])
                if string_columns >= set(destination["key"])
                else {}
            )
            for key, rows in index.items():
                if len(ids := [row["stored_id"] for row in rows]) > 1:
                    yield destination["destination_id"], min(ids), max(
                        ids
                    ), name, listed(key), len(ids)


def existing_duplicates(model):
    target_index = model.stored["trees"].index(TREE_KEY_COLUMNS, loose=True)
    for _, destination, rows in model.routed("staged_trees"):
        for row in rows if destination["import_type"] == "insert" else []:
            if ids := [
                tree["tree_id"]
                for tree in target_index.get(
                    coalesce_key_nulls(select_values(row, TREE_KEY_COLUMNS)), []
                )
            ]:
                yield *select_values(row, ROW_ID_COLUMNS), row.get(
                    destination["id"]
                ), len(ids), min(ids)


def missing_ids(model):
    target_index = model.stored["trees"].index(["tree_code"])
    for _, destination, rows in model.routed("staged_trees"):
        if select_values(destination, "import_type id") == ("update", "tree_code"):
            for row in rows:
                if row["tree_code"] and (row["tree_code"],) not in target_index:
                    yield select_values(row, f"{ROW_ID_COLUMNS} tree_code")


def id_summary(model):
    duplicates = {(row[0], row[2]) for row in existing_duplicates(model) if row[2]}
    violations = sorted(
        [*duplicates, *((row[0], row[2]) for row in missing_ids(model))]
    )
    for upload, destination, _ in model.routed("staged_trees"):
        is_insert = destination["import_type"] == "insert"
        if is_insert or select_values(destination, "import_type id") == (
            "update",
            "tree_code",
        ):
            ids = [
                row_id
                for upload_id, row_id in violations
                if upload_id == upload["upload_id"]
            ]
            check_name = "duplicates" if is_insert else "missing"
            yield upload["upload_id"], check_name, len(ids), listed(ids)


def first_row_per_key(model):
    for key, rows in group_rows(
        model.staged("staged_trees"), ["upload_id", *TREE_KEY_COLUMNS]
    ).items():
        for first, *duplicates in [[row] for row in rows] if None in key else [rows]:
            yield *select_values(
                first, f"{ROW_ID_COLUMNS} genus tree_code height"
            ), len(duplicates)


def _iter_new_trees(model):
    seen = set(model.stored["trees"].index(TREE_KEY_COLUMNS))
    for row in model.in_source_order("staged_trees"):
        if (
            None in select_values(row, TREE_KEY_COLUMNS)
            or select_values(row, TREE_KEY_COLUMNS) not in seen
        ):
            seen.add(select_values(row, TREE_KEY_COLUMNS))
            yield row


def assign_keys(model):
    max_id = max((tree["tree_id"] for tree in model.stored["trees"].rows), default=0)
    return [
        (*select_values(row, ROW_ID_COLUMNS), key)
        for key, row in enumerate(_iter_new_trees(model), start=max_id + 1)
    ]


def _build_incoming_tree(row, key=TREE_KEY_COLUMNS):
    return {"geom": values.point(row)} | {
        name: row[name] for name in ("height", "leaf_type", *key)
    }


def merge_insert(model):
    trees = model.fresh_targets()["trees"]
    for row in _iter_new_trees(model):
        trees.add(_build_incoming_tree(row), row["upload_id"])
    return _project_tree_rows(trees)


def _merge_latest(model, trees, key, adds):
    action_counts = Counter()
    for row_key, rows in group_rows(model.in_source_order("staged_trees"), key).items():
        for row in rows if None in row_key else rows[-1:]:
            incoming = _build_incoming_tree(row, key)
            matches = trees.index(key).get(row_key, [])
            for tree in matches:
                action_counts[
                    "updated" if has_changes(tree, incoming) else "unchanged"
                ] += 1
                if has_changes(tree, incoming):
                    trees.overwrite(tree, incoming, row["upload_id"])
            if adds and not matches:
                action_counts["inserted"] += 1
                trees.add(incoming, row["upload_id"])
    return (
        action_counts["inserted"],
        action_counts["updated"],
        action_counts["unchanged"],
        len(trees.rows),
    )


def merge_upsert(model):
    trees = model.fresh_targets()["trees"]
    _merge_latest(model, trees, TREE_KEY_COLUMNS, adds=True)
    return _project_tree_rows(trees)


def merge_update(model):
    trees = model.fresh_targets()["trees"]
    _merge_latest(model, trees, ["tree_code"], adds=False)
    return _project_tree_rows(trees)


def reimport_counts(model):
    trees = model.fresh_targets()["trees"]
    return [
        (pass_no, *_merge_latest(model, trees, TREE_KEY_COLUMNS, adds=True))
        for pass_no in (1, 2)
    ]


def insert_then_undo(model):
    for stored_id, code, genus, *_, upload_id, _ in merge_insert(model):
        if upload_id is None or model.uploads[upload_id]["check_or_import"] == "import":
            yield stored_id, code, genus, upload_id


def changed_rows(model):
    for row in model.staged("staged_trees"):
        incoming = _build_incoming_tree(row, key=[])
        for tree in (
            model.stored["trees"]
            .index(TREE_KEY_COLUMNS)
            .get(select_values(row, TREE_KEY_COLUMNS), [])
        ):
            changed_columns = [
                name for name in incoming if not same(tree[name], incoming[name])
            ]
            has_non_null_change = any(
                tree[name] is not None and incoming[name] is not None
                for name in changed_columns
            )
            yield *select_values(row, ROW_ID_COLUMNS), tree["tree_id"], bool(
                changed_columns
            ), listed(changed_columns), has_non_null_change


def affected_rows(model):
    target_index = model.stored["inspections"].index(["inspection_uuid"])
    counts_by_upload = defaultdict(Counter)
    for row, parsed, invalid_columns in parse_inspections(model):
        matches = target_index.get((parsed["inspection_uuid"],), [])
        action = (
            "updated"
            if any(has_changes(match, parsed) for match in matches)
            else "unchanged"
        )
        counts_by_upload[row["upload_id"]][
            "unfit" if invalid_columns else action if matches else "inserted"
        ] += 1
    for upload_id, action_counts in counts_by_upload.items():
        counts = (
            action_counts["unfit"],
            action_counts["inserted"],
            action_counts["updated"],
            action_counts["unchanged"],
        )
        yield upload_id, *counts, action_counts["inserted"] + action_counts["updated"]


def _lineage(row):
    try:
        metadata = json.loads(row.get("import_metadata") or "")
    except ValueError:
        return {}
    return metadata if isinstance(metadata, dict) else {}


def add_lineage_column(model):
    for name, target in model.stored.items():
        column_added = "import_metadata" not in target.columns
        for row in target.rows:
            yield name, row["stored_id"], column_added, _lineage(row).get(
                "import_temp_table"
            )


def stamp_lineage(model):
    """Yield row lineage metadata. The last field holds the JSON object's sorted key-value pairs."""
    for row in model.in_source_order("staged_trees"):
        if login := model.uploads[row["upload_id"]]["user_login"]:
            rounded_time = (row["submitted_at"] + timedelta(seconds=0.5)).replace(
                microsecond=0
            )
            metadata = {
                "import_login": login,
                "import_temp_table": f"temp_{row['upload_id']}_target",
                "import_time": rounded_time.isoformat(),
                "action": (
                    "U"
                    if select_values(row, TREE_KEY_COLUMNS)
                    in model.stored["trees"].index(TREE_KEY_COLUMNS)
                    else "I"
                ),
            }
            yield *select_values(row, ROW_ID_COLUMNS), *metadata.values(), sorted(
                metadata.items()
            )


def lineage_audit(model):
    for name in ("trees", "inspections"):
        batches = defaultdict(list)
        for metadata in map(_lineage, model.stored[name].rows):
            batches[metadata.get("import_temp_table") or ""].append(metadata)
        for batch, rows in batches.items():
            action_counts = Counter(row.get("action") for row in rows)
            logins = {row.get("import_login") for row in rows} - {None}
            times = {row.get("import_time") for row in rows} - {None}
            counts = len(rows), action_counts["I"], action_counts["U"], len(logins)
            yield name, batch, *counts, min(logins, default=None), max(
                times, default=None
            )


def undo_imports(model):
    trees = model.stored["trees"].rows
    lineage_entries = {
        select_values(_lineage(tree), "import_login import_time import_temp_table")
        for tree in trees
    }
    latest_batch_by_login = {
        login: batch
        for login, _, batch in sorted(
            entry for entry in lineage_entries if None not in entry
        )
    }
    batches_to_delete = set(latest_batch_by_login.values())
    for tree in trees:
        if (batch := _lineage(tree).get("import_temp_table")) not in batches_to_delete:
            yield *select_values(tree, "tree_id tree_code genus"), batch


def tree_version_history(model):
    for key, rows in group_rows(
        model.in_source_order("staged_trees"), TREE_KEY_COLUMNS
    ).items():
        versions = [
            list(version_rows)
            for _, version_rows in groupby(
                rows, lambda row: select_values(row, "height leaf_type")
            )
        ]
        end_times = [
            version_rows[0]["submitted_at"] for version_rows in versions[1:]
        ] + [None]
        for version_no, (version_rows, end_time) in enumerate(
            zip(versions, end_times) if None not in key else [], start=1
        ):
            first_values = select_values(
                version_rows[0], "height leaf_type upload_id submitted_at"
            )
            yield *key, version_no, *first_values, end_time, len(version_rows)


def overlapping_upload_groups(model):
    rows = model.staged("staged_trees")
    row_counts = Counter(row["upload_id"] for row in rows)
    components = {upload_id: {upload_id} for upload_id in row_counts}
    for key, key_rows in group_rows(rows, TREE_KEY_COLUMNS).items():
        uploads = {row["upload_id"] for row in key_rows}
        if None not in key and not uploads <= components[min(uploads)]:
            merged = set().union(*(components[upload_id] for upload_id in uploads))
            components.update(dict.fromkeys(merged, merged))
    return [
        (k, min(component), len(component), sum(row_counts[i] for i in component))
        for k, component in components.items()
    ]


def import_waves(model):
    waves, last_wave_by_code = {}, {}
    for (upload_id,), rows in group_rows(
        model.in_source_order("staged_trees"), "upload_id"
    ).items():
        codes = [row["tree_code"] for row in rows if row["tree_code"]]
        if len(set(codes)) == len(codes):
            waves[upload_id] = 1 + max(
                (last_wave_by_code.get(code, 0) for code in codes), default=0
            )
            last_wave_by_code.update(dict.fromkeys(codes, waves[upload_id]))
    wave_sizes = Counter(waves.values())
    return [(upload_id, wave, wave_sizes[wave]) for upload_id, wave in waves.items()]


def learn_crown_rule(model):
    def get_measurements(row):
        girth, crown = select_values(row, "girth_cm crown_m")
        return (
            None
            if None in (girth, crown) or not math.isfinite(crown)
            else (girth, crown)
        )

    training_data = np.array(
        list(filter(None, map(get_measurements, model.stored["inspections"].rows)))
    )
    is_fitted = len(training_data) > 0 and len(set(training_data[:, 0])) > 1
    if is_fitted:
        regression = np.poly1d(np.polyfit(training_data[:, 0], training_data[:, 1], 1))
        outlier_threshold = 4 * math.sqrt(
            np.mean((training_data[:, 1] - regression(training_data[:, 0])) ** 2)
        )
    for row, parsed, _ in parse_inspections(model):
        if measurements := get_measurements(parsed):
            predicted = float(regression(measurements[0])) if is_fitted else None
            yield *select_values(row, ROW_ID_COLUMNS), predicted, (
                abs(measurements[1] - predicted) > outlier_threshold
                if is_fitted
                else None
            )
