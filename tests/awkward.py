"""A small synthetic register full of key collisions and edge cases.

Many uploads share a few keys, so files conflict with, depend on and overwrite each other. Logins,
lineage and cell values are synthetic, and many are deliberately corrupted.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model.values import SEPARATORS
from tests.spellings import VALID_VALUES, INVALID_VALUES

TREE_FIELDS = ["tree_code", "genus", "leaf_type", "height"]
TREE_KEY = ["genus", "tree_code"]
VISIT_CELLS = (
    "inspection_uuid tree_code inspected_on start_time recorded_at girth_cm crown_m is_hazard fee "
    "remark"
)
SCOPE = "table_schema table_name repository project"

# Columns are strings unless a type follows the name.
COLUMNS = {
    "uploads": f"upload_id:long submitted_at:time user_login {SCOPE} file_name separator_name "
    "check_or_import",
    "upload_lines": "upload_id:long line_no:long line_text",
    "staged_trees": "upload_id:long row_no:long id_csv tree_code genus leaf_type height longitude "
    "latitude wkt remark",
    "staged_inspections": f"upload_id:long row_no:long {VISIT_CELLS}",
    "staged_shapes": "upload_id:long row_no:long feature_code highway leisure place_name lit wkt",
    "destinations": f"destination_id:long {SCOPE} import_type target_fields:list geometry_source "
    "unique_id_field duplicate_check_fields:list",
    "field_rules": f"rule_id:long {SCOPE} criteria_type rule_code rule_label rule_description "
    "rule_condition join_table",
    "trial_rules": f"rule_id:long {SCOPE} criteria_type rule_code rule_label rule_description "
    "rule_condition join_table quoted_names:bool",
    "nation": "n_name",
    "loose_cells": "cell_id:long type_name cell_text",
    "genera": "genus leaf_type max_height:double",
    "trees": "tree_id:long geom:point height leaf_type genus tree_code planted_year:int "
    "import_metadata",
    "inspections": "inspection_id:long inspection_uuid tree_code inspected_on:date start_time "
    "recorded_at:time girth_cm:int crown_m:float is_hazard:bool fee:money remark import_metadata",
    "footways": "footway_id:long geom highway place_name lit feature_code",
    "gardens": "garden_id:long geom leisure place_name feature_code",
}
TYPES = {
    "": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "bool": pa.bool_(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "money": pa.decimal128(10, 2),
    "list": pa.list_(pa.string()),
    "point": pa.struct([("x", pa.float64()), ("y", pa.float64())]),
}

# Table and scope, mode, target fields, geometry source, ID field and business key.
DESTINATIONS = [
    ("trees town planting", "insert", TREE_FIELDS, "lonlat", "id_csv", TREE_KEY),
    (
        "trees town census",
        "upsert",
        [*TREE_FIELDS, None],
        "lonlat",
        "tree_code",
        TREE_KEY,
    ),
    ("trees town pruning", "update", ["height"], "none", "tree_code", TREE_KEY),
    ("trees county census", "upsert", TREE_FIELDS, "wkt", "id_csv", [None, *TREE_KEY]),
    (
        "trees county heritage",
        "update",
        ["leaf_type"],
        "lonlat",
        "tree_code",
        ["tree_code"],
    ),
    (
        "footways town paths",
        "upsert",
        ["feature_code", "lit"],
        "wkt",
        "feature_code",
        ["feature_code"],
    ),
    (
        "gardens town parks",
        "update",
        ["leisure"],
        "wkt",
        "feature_code",
        ["feature_code"],
    ),
    (
        "inspections town health",
        "upsert",
        VISIT_CELLS.split(),
        "none",
        "inspection_uuid",
        ["inspection_uuid"],
    ),
    ("trees town census", "insert", TREE_FIELDS, "none", "id_csv", TREE_KEY),
    ("trees county pruning", "replace", ["height"], "WKT", "", []),
    (
        "trees county thinning",
        "update",
        ["height", "leaf_type"],
        "none",
        "tree_code",
        TREE_KEY,
    ),
    ("trees county planting", "insert", ["remark"], "none", "id_csv", TREE_KEY),
    (
        "ponds town water",
        "insert",
        ["feature_code"],
        "wkt",
        "feature_code",
        ["feature_code"],
    ),
]
# These update key columns or insert rows under a different key, so they need multiple merge passes.
TANGLED_DESTINATIONS = [
    ("trees town renaming", "update", ["genus"], "none", "tree_code", ["tree_code"]),
    (
        "trees town recount",
        "upsert",
        ["tree_code", "height"],
        "none",
        "id_csv",
        ["tree_code"],
    ),
    (
        "gardens county parks",
        "upsert",
        ["leisure"],
        "lonlat",
        "feature_code",
        ["feature_code"],
    ),
]

_TOO_TALL = "CASE WHEN is_type(o.height, 'real') THEN CAST(o.height AS DOUBLE) <= t.max_height END"
_LIMIT = "SELECT 1 FROM genera g WHERE g.max_height = CAST(o.height AS DOUBLE) + 100"
_CODES = "SELECT s.tree_code FROM trees s"

# Table and scope (* for any), criteria type, condition and join table.
BASE_RULES = [
    ("trees town pruning", "not_null", "height IS NOT NULL", None),
    ("trees * *", "not_null", "trunk_count IS NOT NULL", None),
    ("trees * *", "format", "is_type(height, 'real')", None),
    ("trees * *", "advice", "remark IS NOT NULL", None),
    ("trees * *", "valid", "leaf_type IN ('broad', 'needle', '{scale}')", None),
    ("trees * census", "valid", "(height >", None),
    ("trees * *", "valid", "row_no < 0", None),
    ("trees county *", "valid", "CAST(height AS INT) BETWEEN 1 AND 20", None),
    ("trees * *", "valid", f"o.genus <> t.genus OR {_TOO_TALL}", "genera"),
    ("trees * *", "valid", "o.tree_code <> t.tree_code", "felled_trees"),
    (
        "trees * *",
        "valid",
        "genus IN (SELECT genus FROM genera WHERE genus <> '')",
        None,
    ),
    (
        "trees * *",
        "valid",
        "genus = 'Ash' OR genus IN (SELECT genus FROM genera)",
        None,
    ),
    (
        "inspections * *",
        "format",
        "is_type(girth_cm, 'integer') AND is_type(fee, 'money')",
        None,
    ),
    ("inspections * *", "valid", "CAST(crown_m AS INT) < 5", None),
    (
        "inspections * *",
        "valid",
        f"o.tree_code IN ({_CODES} WHERE s.tree_code IS NOT NULL)",
        None,
    ),
    ("footways * *", "valid", f"NOT EXISTS ({_CODES} WHERE s.tree_code = o.lit)", None),
    ("gardens * *", "valid", "o.leisure <> t.tree_code", "trees"),
]
# These read their own table or a column that imports overwrite, or raise an error inside a join.
MULTI_PASS_RULES = [
    (
        "trees town recount",
        "valid",
        f"tree_code NOT IN ({_CODES} WHERE s.genus = 'Elm')",
        None,
    ),
    (
        "gardens * *",
        "valid",
        "(SELECT count(*) FROM trees WHERE height = '12') % 4 > 0",
        None,
    ),
    (
        "trees town renaming",
        "valid",
        "CAST(o.genus AS DOUBLE) < t.max_height",
        "genera",
    ),
    ("trees town recount", "valid", f"NOT EXISTS ({_LIMIT})", None),
]
# Trial rules: table, condition, join table, and whether double quotes delimit identifiers.
TRIAL_RULES = [
    ("trees", '"genus" IS NOT NULL', None, True),
    ("trees", 'genus <> "Ash"', None, None),
    ("trees", "CAST(height AS INT) < 12", None, False),
    (
        "trees",
        "o.tree_code <> t.tree_code OR o.height = t.height",
        "public.trees",
        False,
    ),
    ("trees", "o.tree_code <> t.tree_code", "archive.trees", False),
    (
        "trees",
        "o.height IN (SELECT height FROM public.trees WHERE genus = o.genus)",
        None,
        None,
    ),
    (
        "footways",
        "upper(trim(lit)) NOT IN (SELECT n_name FROM atlas.nation)",
        None,
        False,
    ),
]

SQUARE_WKT = (
    "MULTIPOLYGON(((0 0,4 0,4 4,0 4,0 0),(1 1,3 1,3 3,1 3,1 1)),((3 3,9 3,9 9,3 3)))"
)
MULTIPOLYGON_WKTS = [
    SQUARE_WKT,
    SQUARE_WKT.lower().replace("4 4", "4.0  4"),
    "MULTIPOLYGON(((1 2,2 2,2 3,1 2)))",
]
LINESTRING_WKTS = [
    "LINESTRING(0 0,3 4)",
    "linestring (0.0 0, 3 4.00)",
    "LINESTRING(3 4,0 0,1 1)",
]
REMARKS = [
    'say "hi"',
    "a,b;c|d\te",
    "two\nlines\n\n",
    '"',
    "back\\slash",
    "é😀",
    " NULL ",
    "x\r",
]


def write_register(output_dir, seed, tangled=False, uploads=150):
    """Write all tables to a directory. ``tangled`` adds imports that need multiple passes."""
    write_tables(output_dir, _RegisterBuilder(seed, tangled).build(uploads))


def write_tables(output_dir, tables):
    """Write lists of dicts or tuples as Parquet. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        column_specs = (column.partition(":") for column in columns.split())
        schema = pa.schema(
            (column, TYPES[type_name]) for column, _, type_name in column_specs
        )
        rows = [
            r if isinstance(r, dict) else dict(zip(schema.names, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )


def build_config_tables(tangled=False):
    """Build the rows of each configuration table, keyed by table name."""
    destinations = DESTINATIONS + TANGLED_DESTINATIONS * tangled
    rules = []
    for index, (scope, criteria_type, *rule_spec) in enumerate(
        BASE_RULES + MULTI_PASS_RULES * tangled
    ):
        scope_values = [None if name == "*" else name for name in scope.split()]
        metadata = (
            f"code_{index % 11}",
            "label" * (index % 5),
            [None, "", "Why"][index % 3],
        )
        rules.append(
            (
                100 - 3 * index,
                "public",
                *scope_values,
                criteria_type,
                *metadata,
                *rule_spec,
            )
        )
    trial_rules = [
        (
            100 - 3 * index,
            "public",
            table,
            None,
            None,
            "valid",
            "trial",
            "label",
            None,
            *rule_spec,
        )
        for index, (table, *rule_spec) in enumerate(TRIAL_RULES)
    ]
    return {
        "destinations": [
            (i, "public", *d[0].split(), *d[1:]) for i, d in enumerate(destinations)
        ],
        "field_rules": rules,
        "trial_rules": trial_rules,
        "nation": [("NEVER",)],
    }


class _RegisterBuilder(random.Random):
    def __new__(cls, *args):
        return super().__new__(cls)

    def __init__(self, seed, tangled):
        super().__init__(seed)
        self.tables = {name: [] for name in COLUMNS} | build_config_tables(tangled)
        self.codes = 12
        raw_values = [
            None,
            " 7 Mar 24",
            *VALID_VALUES["wkt"],
            *INVALID_VALUES["wkt"],
            *INVALID_VALUES["date"],
        ]
        typed_cells = product(["date", "time", "timestamp", "wkt", None], raw_values)
        self.tables["loose_cells"] = [
            (cell_id, *cell) for cell_id, cell in enumerate(typed_cells)
        ]

    def mostly(self, common_values, rare_values, rare_probability=0.06):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def build(self, uploads):
        self.store()
        submitted_at = datetime(2025, 4, 27, 23, 0, 0, 500_000)
        intervals = [
            timedelta(minutes=minutes)
            for minutes in (0, 0, 7, 30, 30 + 1e-6, 45_000 / uploads)
        ]
        for index, upload_id in enumerate(self.sample(range(-20, 900), uploads)):
            submitted_at += self.choice(intervals)
            self.codes = 12 + index // 3
            self.upload(upload_id, submitted_at)
        for rows in self.tables.values():
            self.shuffle(rows)
        return self.tables

    def store(self):
        height_limits = [
            ("Ash", 30.0),
            ("Ash", 20.0),
            ("Ash", 20.0),
            ("Elm", None),
            (None, 5.0),
        ]
        self.tables["genera"] = [
            (genus, "broad", limit) for genus, limit in height_limits
        ]
        codes = [*map(_make_tree_code, range(10)), None, None, "", " T "]
        # In some registers, trees with a null genus share their codes with other trees.
        codes += [
            _make_tree_code(self.randrange(4)) for _ in range(self.choice([0, 12]))
        ]
        points = [
            None,
            {"x": 1.5, "y": 2.0},
            {"x": 1.50001, "y": 2.0},
            {"x": float("nan"), "y": 2.0},
        ]
        for index, code in enumerate(codes):
            attributes = self.choice(["12", " 7", None]), self.choice(
                ["broad", "broad", "", None]
            )
            genus = self.mostly(["Ash"], ["Elm", None], 0.2) if code else "Elm"
            genus = genus if index < 14 else None
            tree = (
                3 * index - 5,
                self.choice(points),
                *attributes,
                genus,
                code,
                1990,
                self.lineage(),
            )
            self.tables["trees"].append(tree)
        for index in range(6):
            times = date(2024, 3, 7), "09:05:00", datetime(2024, 3, 8)
            measures = (
                7 + index // 4,
                [3.0, 6.5, float("nan")][index % 3],
                True,
                Decimal("1.50"),
            )
            inspection = (
                index,
                _make_uuid(index) if index else None,
                _make_tree_code(1),
                *times,
                *measures,
                None,
            )
            self.tables["inspections"].append((*inspection, self.lineage()))
        linestrings = [
            *LINESTRING_WKTS,
            None,
            "LINESTRING EMPTY",
            "LINESTRING(0 0)",
            "LINESTRING Z (0 0 1,3 4 1)",
        ]
        polygons = [
            *MULTIPOLYGON_WKTS,
            SQUARE_WKT,
            None,
            "MULTIPOLYGON EMPTY",
            "POLYGON((0 0,9 0,9 9,0 0))",
            "park",
        ]
        self.tables["footways"] = [
            (i, g, "walk", None, "never", f"F{i}") for i, g in enumerate(linestrings)
        ]
        self.tables["gardens"] = [
            (9 - i, g, "lawn", None, f"F{i}") for i, g in enumerate(polygons)
        ]

    def lineage(self):
        fields = [
            ("import_login", self.choice(["ana", "Ana", "é"])),
            ("import_temp_table", f"temp_{self.randrange(8)}_target"),
            ("import_time", f"2024-01-0{self.randint(1, 2)}T00:00:00"),
            ("action", self.choice("IUi")),
        ]
        text = json.dumps(dict(self.sample(fields, self.mostly([4], [0, 3], 0.2))))
        malformed = [
            None,
            "",
            text[:-2],
            f"[{text}]",
            text + " x",
            text.replace('"', "'"),
        ]
        return self.mostly([text], malformed, 0.3)

    def upload(self, upload_id, submitted_at):
        destinations = self.tables["destinations"]
        valid_destinations = destinations[:8] * 2 + destinations[10:11] * 2
        _, _, table, repository, project, mode, *_ = self.choice(
            valid_destinations + destinations
        )
        upload = {
            "upload_id": upload_id,
            "submitted_at": submitted_at,
            "user_login": self.mostly(["ana", "ana", 'd"é\\'], [None, ""]),
            "table_schema": self.mostly(["public", None, ""], ["archive"], 0.02),
            "table_name": table,
            "repository": repository,
            "project": self.mostly([project], [None, project.title()], 0.03),
            "file_name": self.mostly(
                ["a.csv", "B.CSV"], [None, "a.csv\n", "csv"], 0.03
            ),
            "separator_name": self.choice([*SEPARATORS, None, "Tab"]),
            "check_or_import": self.mostly(["import"], ["check", None, "Import"]),
        }
        if self.random() < 0.98:
            self.tables["uploads"].append(upload)
        staging_table, make_row = {
            "trees": ("staged_trees", self.tree),
            "inspections": ("staged_inspections", self.inspection),
        }.get(table, ("staged_shapes", self.shape))
        num_rows = self.mostly([1, 2, 3], [0, 7], 0.08)
        self.file(
            upload,
            list(make_row(table, mode)),
            [make_row(table, mode) for _ in range(num_rows)],
        )
        for row_no in self.sample(range(-2, 40), self.choice([0, 0, 1, 2, 5])):
            self.tables[staging_table].append(
                {"upload_id": upload_id, "row_no": row_no} | make_row(table, mode)
            )

    def file(self, upload, header, rows):
        separator = SEPARATORS.get(upload["separator_name"], ",")
        header = self.sample(header, len(header))
        header = self.mostly(
            [header], [header[1:], header + header[:1], ["Genus", "", *header]], 0.1
        )

        def format_line(cells):
            special_chars = self.mostly([set(separator + '"\n')], [None], 0.3)
            return separator.join(
                (
                    cell
                    if special_chars and special_chars.isdisjoint(cell)
                    else _quote_cell(cell)
                )
                for cell in cells
            )

        records = [header, *([row.get(name) or "" for name in header] for row in rows)]
        lines = [
            format_line(self.mostly([cells], [cells[1:], [*cells, ""]], 0.01))
            for cells in records
        ]
        lines.insert(self.randint(0, len(lines)), "")
        lines = self.mostly([lines], [[""]], 0.03)
        lines[0] = self.mostly([""], ["\N{BYTE ORDER MARK}"], 0.3) + lines[0]
        num_duplicates = self.mostly([0], [1, 3], 0.1)
        for copy_index in range(num_duplicates + 1):
            upload_id = upload["upload_id"] + 1000 * copy_index
            line_numbers = sorted(self.sample(range(-3, 12), len(lines)))
            self.tables["upload_lines"] += [
                (upload_id, *item) for item in zip(line_numbers, lines)
            ]
            if copy_index:
                resubmitted_at = upload["submitted_at"] + timedelta(
                    hours=copy_index % 3
                )
                self.tables["uploads"].append(
                    upload | {"upload_id": upload_id, "submitted_at": resubmitted_at}
                )

    def tree_code(self, mode):
        start = self.codes - 4 if mode == "insert" else 0
        code = _make_tree_code(
            self.randrange(start, self.codes + (3 if mode == "insert" else -2))
        )
        return self.mostly([code, f" {code}"], [None, "NULL"])

    def tree(self, table, mode):
        return {
            "id_csv": self.mostly([str(self.randrange(300))], [None, "7", "07"]),
            "tree_code": self.tree_code(mode),
            "genus": self.mostly(["Ash"], ["Elm", None, "Oak"], 0.1),
            "leaf_type": self.mostly(
                ["broad", "broad", ""], ["null", "\t", "needle"], 0.05
            ),
            "height": self.mostly(
                ["12", "12", "7", "12.0"], [None, "25", "35", "NaN", "2 m"], 0.12
            ),
            "longitude": self.mostly(
                ["1.5", "3.5", "0.1"], [None, "1,5", "NaN", "4", "3e38"], 0.2
            ),
            "latitude": self.mostly(["2", "2.0"], ["3.25", "0", "1e39", "-inf"], 0.3),
            "wkt": self.mostly(
                ["POINT(1.5 2)", "POINT(0.1 2)"], VALID_VALUES["wkt"][:6] + ["x"], 0.2
            ),
            "remark": self.choice(REMARKS),
        }

    def inspection(self, table, mode):
        def sample_value(common_values, type_name):
            return self.mostly(
                [self.mostly(common_values, VALID_VALUES[type_name])],
                INVALID_VALUES[type_name],
                0.01,
            )

        uuid = _make_uuid(self.randrange(10))
        return {
            "inspection_uuid": sample_value(
                [uuid, uuid.upper(), "{" + uuid + "}", ""], "uuid"
            ),
            "tree_code": self.mostly(
                [_make_tree_code(1)], [self.tree_code("upsert")], 0.4
            ),
            "inspected_on": sample_value(["2024-03-07"], "date"),
            "start_time": sample_value(["9:05", "09:05:00.0"], "time"),
            "recorded_at": sample_value(
                ["2024-03-08", "2024-03-07T24:00Z"], "timestamp"
            ),
            "girth_cm": sample_value(["7", "+007", "8"], "integer"),
            "crown_m": self.choice(["3", "3", "3", "6", "6.5", "nan", None]),
            "is_hazard": sample_value(["YES", "t"], "boolean"),
            "fee": sample_value(["1.5", "1.495"], "fee"),
            "remark": self.mostly([None], REMARKS, 0.2),
        }

    def shape(self, table, mode):
        edge_cases = [
            None,
            "LINESTRING EMPTY",
            "MULTIPOLYGON EMPTY",
            *VALID_VALUES["wkt"],
            *INVALID_VALUES["wkt"],
        ]
        return {
            "feature_code": self.mostly([f"F{self.randrange(9)}"], [None]),
            "leisure": self.mostly(["lawn", None], [self.tree_code("insert")], 0.2),
            "lit": self.mostly(["never"], [None, self.tree_code("insert")], 0.3),
            "wkt": self.mostly(
                LINESTRING_WKTS if table == "footways" else MULTIPOLYGON_WKTS,
                edge_cases,
                0.3,
            ),
            "longitude": self.mostly([None], ["1"], 0.1),
            "latitude": "2",
        }


def _make_tree_code(number):
    return f"T{number:09}{number % 10}"


def _make_uuid(number):
    return f"{number:08x}-abcd-4000-8000-00000000000f"


def _quote_cell(cell):
    return '"' + cell.replace('"', '""') + '"'
