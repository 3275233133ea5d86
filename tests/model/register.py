"""Reference model that holds the register's tables as lists of dicts and imports files serially."""

import re
from collections import Counter, defaultdict
from functools import cached_property

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.model import values
from tests.model.values import clean, parse, same

PRIMARY_KEYS = {
    "trees": "tree_id",
    "inspections": "inspection_id",
    "footways": "footway_id",
    "gardens": "garden_id",
}
GEOMETRY_TYPES = {"trees": "POINT", "footways": "LINESTRING", "gardens": "MULTIPOLYGON"}
GEOMETRY_COLUMNS = {"none": [], "lonlat": ["longitude", "latitude"], "wkt": ["wkt"]}
CRITERIA_TYPES = ["not_null", "format", "valid"]
SCOPE_COLUMNS = ["table_schema", "table_name", "repository", "project"]
INSPECTION_TYPES = {
    "inspection_uuid": values.canonical_uuid,
    "tree_code": str,
    "inspected_on": values.day,
    "start_time": values.time,
    "recorded_at": values.timestamp,
    "girth_cm": values.integer,
    "crown_m": values.real,
    "is_hazard": values.boolean,
    "fee": values.fee,
    "remark": str,
}


def select_values(row, columns):
    return tuple(
        row.get(name)
        for name in (columns.split() if isinstance(columns, str) else columns)
    )


def group_rows(rows, columns):
    groups = defaultdict(list)
    for row in rows:
        groups[select_values(row, columns)].append(row)
    return dict(groups)


class RuleEvaluationError(Exception):
    """Raised when a rule cannot be evaluated, with "invalid" or "raises" as the reason."""


class TargetTable:
    """An in-memory target table whose rows track their ``stored_id`` and last write."""

    def __init__(self, name, table):
        self.name = name
        self.columns = table.column_names
        self.rows = table.to_pylist()
        self._indexes = {}
        self.types = INSPECTION_TYPES if name == "inspections" else {}
        self.log = []
        for row in self.rows:
            row["stored_id"] = row[PRIMARY_KEYS[name]]
            if name == "trees":
                row["geom"] = row["geom"] and select_values(row["geom"], "x y")
            elif name in GEOMETRY_TYPES:
                row["geom"] = parse(row["geom"], values.shape)

    def index(self, key_columns, loose=False):
        """Index rows by key. Skip keys with nulls or, if ``loose``, treat nulls as empty strings."""
        indexed_count, index = self._indexes.get((tuple(key_columns), loose), (0, {}))
        for row in self.rows[indexed_count:]:
            key = (
                coalesce_key_nulls(select_values(row, key_columns))
                if loose
                else select_values(row, key_columns)
            )
            if None not in key:
                index.setdefault(key, []).append(row)
        self._indexes[tuple(key_columns), loose] = (len(self.rows), index)
        return index

    def add(self, source_row, upload_id):
        self.rows.append({**source_row, "upload_id": upload_id, "import_action": "I"})
        self.log.append(({}, dict(self.rows[-1])))

    def overwrite(self, row, source_row, upload_id):
        changed_columns = {
            name for name in source_row if not same(row.get(name), source_row[name])
        }
        self._indexes = {
            k: v for k, v in self._indexes.items() if changed_columns.isdisjoint(k[0])
        }
        old_row = dict(row)
        row.update(source_row, upload_id=upload_id, import_action="U")
        self.log.append((old_row, dict(row)))


def coalesce_key_nulls(key):
    return tuple("" if part is None else part for part in key)


def has_changes(row, source_row):
    return not all(same(row.get(name), value) for name, value in source_row.items())


class Model:
    def __init__(self, folder):
        self.folder = folder
        uploads = [
            u | {"table_schema": u["table_schema"] or "public"}
            for u in self.read("uploads")
        ]
        uploads.sort(key=lambda upload: select_values(upload, "submitted_at upload_id"))
        self.uploads = {upload["upload_id"]: upload for upload in uploads}
        self.rules = sorted(self.read("field_rules"), key=lambda rule: rule["rule_id"])
        self.destinations = sorted(
            self.read("destinations"), key=lambda d: d["destination_id"]
        )
        for dest in self.destinations:
            dest["fields"] = [
                name for name in dest["target_fields"] if name is not None
            ]
            dest["key"] = [
                name for name in dest["duplicate_check_fields"] if name is not None
            ]
            dest["id"] = dest["unique_id_field"]
            dest["geometry_cells"] = GEOMETRY_COLUMNS.get(dest["geometry_source"], [])
            dest["kept"] = sorted(
                {*dest["fields"], dest["id"], *dest["geometry_cells"]}
            )
        self.stored = self.fresh_targets()
        self.genera = self.table("genera")
        self._failures = {}
        self._sql = duckdb.connect(config={"threads": 1})
        self._sql.create_function(
            "is_type",
            lambda cells, types: pa.array(
                map(values.fits, cells.to_pylist(), types.to_pylist())
            ),
            ["VARCHAR", "VARCHAR"],
            "BOOLEAN",
            type="arrow",
            null_handling="special",
        )

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def read(self, name):
        return self.table(name).to_pylist()

    def fresh_targets(self):
        return {name: TargetTable(name, self.table(name)) for name in PRIMARY_KEYS}

    def staged(self, name):
        """Return the rows of a staging table with their cell values cleaned."""
        rows = sorted(
            self.read(name), key=lambda row: select_values(row, "upload_id row_no")
        )
        return [
            {k: v if isinstance(v, int) else clean(v) for k, v in row.items()}
            for row in rows
        ]

    def in_source_order(self, name):
        rows = [row for row in self.staged(name) if row["upload_id"] in self.uploads]
        for row in rows:
            row["submitted_at"] = self.uploads[row["upload_id"]]["submitted_at"]
        return sorted(
            rows, key=lambda row: select_values(row, "submitted_at upload_id row_no")
        )

    def routed(self, name):
        """Yield (upload, destination, staged rows) for each known upload with a destination."""
        for (upload_id,), rows in group_rows(self.staged(name), "upload_id").items():
            upload = self.uploads.get(upload_id)
            if upload and (destination := self.destination(upload)):
                yield upload, destination, rows

    def destination(self, upload):
        for dest in self.destinations:
            is_valid = dest["import_type"] in ("insert", "update", "upsert")
            is_valid &= dest["geometry_source"] in GEOMETRY_COLUMNS
            if is_valid and select_values(dest, SCOPE_COLUMNS) == select_values(
                upload, SCOPE_COLUMNS
            ):
                return dest
        return None

    def rules_of(self, destination, rules=None):
        return [
            rule
            for criteria_type in CRITERIA_TYPES
            for rule in (self.rules if rules is None else rules)
            if rule["criteria_type"] == criteria_type
            and all(rule[name] in (None, destination[name]) for name in SCOPE_COLUMNS)
        ]

    def false_pairs(self, rule, rows, columns, targets):
        """Return (row, join table row or None) pairs for which the rule condition is false."""
        rule_text = f"{rule['rule_condition']} {rule['join_table']}"
        arrays = {
            name: pa.array([row.get(name) for row in rows], pa.string())
            for name in columns
        }
        arrays.pop("", None)
        self._sql.register(
            "sent_rows", pa.table({"__place": range(len(rows)), **arrays})
        )
        self._sql.register("genera", self.genera)
        if "nation" in rule_text:
            self._sql.register("atlas_nation", self.table("nation"))
        for name, target in targets.items():
            if name in rule_text:
                used_columns = [
                    column for column in target.columns if column in rule_text
                ] or ["stored_id"]
                table = {
                    column: [row.get(column) for row in target.rows]
                    for column in used_columns
                }
                target_arrays = {
                    k: pa.array(v, None if any(v) else pa.string())
                    for k, v in table.items()
                }
                self._sql.register(name, pa.table(target_arrays))
        # DuckDB casts 6.5, 0x1F and 1_000 to integers, whereas Spark raises an error.
        strict_cast = r"CAST(regexp_replace(\1, '[.eEx_]', '!') AS INT)"
        condition = re.sub(
            r"CAST\(([\w.]+) AS INT\)", strict_cast, rule["rule_condition"]
        )
        # DuckDB also allows division by zero and accepts a number as a predicate.
        strict_divisor = r"/ CAST(if(\1 = 0, '!', \1::TEXT) AS INT)"
        condition = re.sub(r"/ (CAST\(.* AS INT\))", strict_divisor, condition)
        if re.fullmatch(r"length\(\w+\)", condition):
            raise RuleEvaluationError("invalid")
        if not rule.get("quoted_names"):
            condition = re.sub(
                r"('[^']*')|\"(\w*)\"", lambda m: m[1] or f"'{m[2]}'", condition
            )
        joined_expr, join_clause = (
            ("t", f", {rule['join_table']} t") if rule["join_table"] else ("NULL", "")
        )
        query = f"SELECT __place, {joined_expr} FROM sent_rows o {join_clause} WHERE NOT ({condition})"
        query = re.sub(r'"?public"?\.', "", query).replace("atlas.", "atlas_")
        try:
            return [
                (rows[i], joined_row)
                for i, joined_row in self._sql.execute(query).fetchall()
            ]
        except duckdb.ConversionException:
            raise RuleEvaluationError("raises") from None
        except (
            duckdb.ParserException,
            duckdb.BinderException,
            duckdb.CatalogException,
        ):
            raise RuleEvaluationError("invalid") from None

    def apply_rules(self, destination, rows, targets=None):
        """Return (rule, violations) pairs, skipping rules that cannot be evaluated on these rows."""
        results = []
        for rule in self.rules_of(destination):
            try:
                violations = self.false_pairs(
                    rule, rows, destination["kept"], targets or self.stored
                )
            except RuleEvaluationError:
                continue
            results.append((rule, violations))
        return results

    def findings(self, name):
        """Return (upload, destination, rows, rule, violations) tuples for a staging table."""
        if name not in self._failures:
            self._failures[name] = [
                (upload, destination, rows, rule, violations)
                for upload, destination, rows in self.routed(name)
                for rule, violations in self.apply_rules(destination, rows)
            ]
        return self._failures[name]

    @cached_property
    def files(self):
        """The file uploads in upload order, with their ``lines``, ``header`` and ``records``."""
        lines = sorted(self.read("upload_lines"), key=lambda line: line["line_no"])
        lines_by_upload = group_rows(lines, "upload_id")
        files = []
        for upload_id, upload in self.uploads.items():
            if (upload_id,) in lines_by_upload:
                raw = [
                    select_values(line, "line_no line_text")
                    for line in lines_by_upload[upload_id,]
                ]
                first_line = (raw[0][0], raw[0][1].removeprefix("\N{BYTE ORDER MARK}"))
                content = {
                    line_no: text for line_no, text in [first_line, *raw[1:]] if text
                }
                records = [
                    values.split(text, upload["separator_name"])
                    for text in content.values()
                ]
                parsed = {
                    "header": records[0] if records else None,
                    "records": records[1:],
                }
                files.append(
                    upload
                    | parsed
                    | {"raw": [text for _, text in raw], "lines": content}
                )
        return files

    def check(self, file, targets=None):
        """Dry-run a file and return (status, staged rows, rule results), None where not reached."""
        destination = self.destination(file)
        header = file["header"]
        if not (file["file_name"] or "").lower().endswith(".csv"):
            return "not_csv", None, None
        if destination is None:
            return "no_destination", None, None
        if (status := get_header_status(header, destination)) != "ok":
            return status, None, None
        if not file["records"] or not has_consistent_column_count(file):
            return "bad_shape", None, None
        rows = build_staged_rows(file, destination)
        id_counts = Counter(row[destination["id"]] for row in rows)
        if any(count > 1 for row_id, count in id_counts.items() if row_id is not None):
            return "repeated_ids", rows, None
        results = self.apply_rules(destination, rows, targets)
        return (
            "violations" if any(violations for _, violations in results) else "ok",
            rows,
            results,
        )

    def load(self, file, targets, write=True):
        """Validate and import one file. Return (status, inserted count, updated count)."""
        status, rows, _ = self.check(file, targets)
        if status != "ok":
            return status, 0, 0
        if file["check_or_import"] != "import":
            return "checked", 0, 0
        if not file["user_login"]:
            return "no_login", 0, 0

        destination = self.destination(file)
        mode, fields, unique_key = select_values(destination, "import_type fields key")
        merge_key = [destination["id"]] if mode == "update" else unique_key
        geometry_columns = ["geom"] if destination["geometry_cells"] else []
        target = (
            targets.get(file["table_name"])
            if file["table_schema"] == "public"
            else None
        )
        if (
            not target
            or not unique_key
            or not {*fields, *unique_key, *merge_key, *geometry_columns}
            <= set(target.columns)
        ):
            return "bad_target", 0, 0
        if max(map(len, target.index(unique_key).values()), default=0) > 1:
            return "bad_target", 0, 0

        parsers = target.types
        typed_rows = [
            {k: parse(row.get(k), parsers.get(k, str)) for k in fields + merge_key}
            for row in rows
        ]
        keys = [select_values(row, merge_key) for row in typed_rows]
        if mode == "insert" and any(
            coalesce_key_nulls(k) in target.index(unique_key, loose=True) for k in keys
        ):
            return "duplicates", 0, 0
        keys_with_id = (
            k for k, row in zip(keys, rows) if row[destination["id"]] is not None
        )
        if mode == "update" and any(
            k not in target.index(merge_key) for k in keys_with_id
        ):
            return "missing_ids", 0, 0
        source_rows = [{name: row[name] for name in fields} for row in typed_rows]
        is_valid = all(
            (row[k] is None) == (source_row[k] is None)
            for row, source_row in zip(rows, source_rows)
            for k in source_row
        )
        if geometry_columns:
            is_valid &= all(
                [
                    _add_geometry(source_row, row, destination)
                    for row, source_row in zip(rows, source_rows)
                ]
            )
        non_null_keys = [k for k in keys if None not in k]
        if not is_valid or (
            mode == "upsert" and len(set(non_null_keys)) < len(non_null_keys)
        ):
            return "merge_failed", 0, 0

        inserts, updates, seen_keys = [], [], set()
        for row_key, source_row in zip(keys, source_rows):
            matches = target.index(merge_key).get(row_key, [])
            updates += [
                (row, source_row) for row in matches if has_changes(row, source_row)
            ]
            if (
                mode != "update"
                and not matches
                and (None in row_key or row_key not in seen_keys)
            ):
                inserts.append(source_row)
            seen_keys.add(row_key)
        if write:
            for row, source_row in updates:
                target.overwrite(row, source_row, file["upload_id"])
            for source_row in inserts:
                target.add(source_row, file["upload_id"])
        return "imported", len(inserts), len(updates)

    def load_in_order(self, table=None, *scopes, targets=None):
        """Import files sequentially. Return the targets and the outcomes keyed by upload id."""
        targets = targets or self.fresh_targets()
        outcomes = {}
        for file in self.files:
            default_scopes = [select_values(file, "repository project")]
            selected_scopes = [
                ("public", table, *s)
                for s in [scope.split("/") for scope in scopes] or default_scopes
            ]
            if table is None or select_values(file, SCOPE_COLUMNS) in selected_scopes:
                outcome = self.load(file, targets)
                row_count = (
                    len(targets[file["table_name"]].rows)
                    if outcome[0] == "imported"
                    else None
                )
                outcomes[file["upload_id"]] = (*outcome, row_count)
        return targets, outcomes


def get_header_status(header, destination):
    if header is None:
        return "no_header"
    if destination["id"] not in header:
        return "no_id_column"
    if not set(destination["geometry_cells"]) <= set(header):
        return "no_geometry_columns"
    return "ok" if set(destination["fields"]) <= set(header) else "missing_fields"


def has_consistent_column_count(file):
    column_counts = {
        len(file["header"]),
        len(set(file["header"])),
        *map(len, file["records"]),
    }
    return len(column_counts) == 1


def build_staged_rows(file, destination):
    return [
        {
            name: clean(record[file["header"].index(name)])
            for name in destination["kept"]
        }
        | {"row_no": row_no}
        for row_no, record in enumerate(file["records"], start=1)
    ]


def _add_geometry(source_row, staged_row, destination):
    """Add the parsed geometry to ``source_row`` and return whether it is valid for the layer."""
    geometry_type = GEOMETRY_TYPES[destination["table_name"]]
    if destination["geometry_source"] == "lonlat":
        source_row["geom"] = values.point(staged_row)
        return geometry_type == "POINT" or source_row["geom"] is None
    geometry = source_row["geom"] = parse(staged_row["wkt"], values.shape)
    if geometry and geometry_type == "POINT":
        source_row["geom"] = geometry.vertices[0] if geometry.vertices else None
    return geometry is None or (geometry.kind, geometry.dimensions) == (
        geometry_type,
        2,
    )
