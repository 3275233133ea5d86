"""End-to-end importer tests covering validation, rejection, inserts, updates and resubmission.

All files, logins and tree records are synthetic.
"""

import json
import os
import random
from datetime import datetime
from pathlib import Path

import pytest

from loadgate.__main__ import main
from loadgate.config import CRITERIA_TYPES, Configuration, Destination, Layer
from loadgate.operators.rules import RuleBook
from loadgate.plans import importer as importing
from loadgate.plans.importer import Importer, recorded_outcomes
from loadgate.plans.queue import REFUSED_ROWS_TABLE
from loadgate.sources import delimited
from loadgate.sources.delimited import read_files
from loadgate.sources.tables import local_table
from loadgate.sources.warehouse import Warehouse, WriteConflictError
from loadgate.streaming.deliveries import run_until_caught_up
from loadgate.streaming.inbox import import_stream, waiting_files
from tests.awkward import TREE_FIELDS, TREE_KEY, write_tables
from tests.helpers import collect_sorted_rows

# These column names collide with the library's internal columns or require quoting.
POSTS_LAYER = Layer(
    "posts", "post id", "POINT", "the.shape", defaults={"status": "'standing'"}
)
POSTS_SCHEMA = "`post id` INT, position BIGINT, upload_id STRING, status STRING, `the.shape` STRING"
HEADER = "position,upload_id,longitude,latitude\n"
UPLOADS_SCHEMA = (
    "upload_id BIGINT, submitted_at TIMESTAMP_NTZ, user_login STRING, table_schema STRING, "
    "table_name STRING, repository STRING, project STRING, file_name STRING, "
    "separator_name STRING, check_or_import STRING"
)


@pytest.fixture
def importer(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    transaction = warehouse.begin()
    transaction.replace(
        "posts",
        local_table(spark, [(40, 7, "old", "leaning", "POINT(1 2)")], POSTS_SCHEMA),
    )
    transaction.commit()
    load_settings = ("position", "upload_id"), "lonlat", "position", ("position",)
    modes = enumerate(["insert", "upsert", "update"])
    destinations = [
        Destination(i, "public", "posts", "town", mode, mode, *load_settings)
        for i, mode in modes
    ]
    return Importer(
        warehouse, Configuration(destinations), [POSTS_LAYER], RuleBook(spark)
    )


@pytest.fixture
def queue(spark, tmp_path, work):
    """Return a factory that builds (file pieces, uploads) from {upload_id: (mode, rows)}."""

    def build_batch(files):
        input_dir = tmp_path / f"files-{min(files)}"
        input_dir.mkdir()
        uploads = []
        for upload_id, (mode, rows) in files.items():
            (input_dir / f"{upload_id}.csv").write_text(
                HEADER + "\n".join(rows.split())
            )
            submitted_at = datetime(2025, 1, upload_id)
            uploads.append(
                (
                    upload_id,
                    submitted_at,
                    "ana",
                    None,
                    "posts",
                    "town",
                    mode,
                    "a.csv",
                    None,
                    "import",
                )
            )
        return read_files(str(input_dir), work), local_table(
            spark, uploads, UPLOADS_SCHEMA
        )

    return build_batch


def test_batch_with_all_import_modes(importer, queue):
    batch = queue(
        {
            1: ("insert", "8,a,0,0 007,a,0,0"),
            2: ("update", "8,b,0,0 7,b,0,0 x,b,0,0"),
            3: ("insert", "9,a,0,0 8,a,0.5,0 +9,skipped,0,0 ,a,,"),
            4: ("insert", "9,a,0,0"),
            5: ("upsert", "7,old,1.0,2 8,b,0.5,0 10,a,x,0"),
            6: ("upsert", "7,old,1.0,2 8,b,0.5,0 10,a,x,0"),
            7: ("upsert", "11,a,0,0 011,a,0,0"),
            8: ("update", "7,NULL,1,2 9,a,0,0"),
            9: ("insert", "x,a,0,0"),
        }
    )
    tables = importer.run(*batch)
    assert collect_sorted_rows(
        recorded_outcomes(tables), "upload_id", "status", "inserted", "updated"
    ) == [
        (1, "duplicates", 0, 0),
        (2, "missing_ids", 0, 0),
        (3, "imported", 3, 0),
        (4, "duplicates", 0, 0),
        (5, "imported", 1, 1),
        (6, "imported", 0, 0),
        (7, "merge_failed", 0, 0),
        (8, "imported", 0, 1),
        (9, "merge_failed", 0, 0),
    ]
    rejected_rows = collect_sorted_rows(
        tables[REFUSED_ROWS_TABLE], "upload_id", "row_id"
    )
    assert rejected_rows == [(1, "007"), (2, "8"), (2, "x"), (4, "9")]
    posts = collect_sorted_rows(tables["posts"])
    assert [post[:-1] for post in posts] == [
        (40, 7, None, "leaning", "POINT(1.0 2.0)"),
        (41, 9, "a", "standing", "POINT(0.0 0.0)"),
        (42, 8, "b", "standing", "POINT(0.5 0.0)"),
        (43, None, "a", "standing", None),
        (44, 10, "a", "standing", None),
    ]
    assert [json.loads(post[-1])["action"] for post in posts] == list("UIUII")
    assert json.loads(posts[0][-1]) == {
        "import_login": "ana",
        "import_temp_table": f"temp_8_{tables.series}",
        "import_time": "2025-01-08T00:00:00",
        "action": "U",
    }
    assert importer.run(*batch).version == tables.version


def test_conflicting_import_is_revalidated_against_latest_commit(importer, queue):
    slow_batch = queue({1: ("insert", "8,slow,0,0")})
    fast_batch = queue({2: ("insert", "8,fast,0,0")})
    pending_transaction = importer.warehouse.begin()
    importer.write(pending_transaction, *slow_batch)
    assert importer.warehouse.read("posts").count() == 1
    importer.run(*fast_batch)
    with pytest.raises(WriteConflictError):
        pending_transaction.commit()
    tables = importer.run(*slow_batch)
    statuses = collect_sorted_rows(recorded_outcomes(tables), "upload_id", "status")
    assert statuses == [(1, "duplicates"), (2, "imported")]
    assert collect_sorted_rows(tables["posts"], "`post id`", "upload_id") == [
        (40, "old"),
        (41, "fast"),
    ]


def test_concurrent_upserts_are_serializable_and_staged_once(
    importer, queue, monkeypatch
):
    slow_batch = queue({1: ("upsert", "7,old,1,2 8,slow,0,0")})
    fast_batch = queue({2: ("upsert", "7,fast,1,2 8,fast,0,0 9,fast,0,0")})
    staging_calls = []
    attempts = []
    original_screen_files = importing.screen_files
    monkeypatch.setattr(
        importing,
        "screen_files",
        lambda *args: staging_calls.append(args) or original_screen_files(*args),
    )

    def inject_write_conflict(transaction):
        attempts.append(transaction.version)
        if len(attempts) == 1:
            importer.run(*fast_batch)

    tables = importer.run(*slow_batch, also=inject_write_conflict)
    assert (len(attempts), len(staging_calls)) == (2, 2)
    assert collect_sorted_rows(
        recorded_outcomes(tables), "upload_id", "inserted", "updated"
    ) == [
        (1, 0, 2),
        (2, 2, 1),
    ]
    posts = collect_sorted_rows(tables["posts"], "position", "upload_id")
    assert posts == [(7, "old"), (8, "slow"), (9, "fast")]


def test_stream_does_not_drop_files(spark, importer, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", 200)
    inbox = tmp_path / "in box [a+b]"
    parts_by_upload = {1: None, 3: 2, 4: None, 5: None, 6: None}
    inbox.mkdir()

    def read_uploads():
        metadata = "ana", None, "posts", "town", "insert", "a.csv", None, "import"
        rows = [
            (n, datetime(2025, 1, n), *metadata, parts)
            for n, parts in parts_by_upload.items()
        ]
        return local_table(spark, rows, f"{UPLOADS_SCHEMA}, parts INT")

    def ingest_files(files):
        for name, text in files.items():
            (inbox / name).write_text(text)
            if name == "4.csv":
                os.utime(inbox / name, (0, 0))
        run_until_caught_up(import_stream(importer, read_uploads, str(inbox)))
        return collect_sorted_rows(
            waiting_files(importer.warehouse.snapshot()), "upload_id", "reason"
        )

    def build_csv_rows(start, count):
        return "".join(f"{start + n},a,0,0\n" for n in range(count))

    first_batch = {f"{n}.csv": HEADER + build_csv_rows(100 * n, 2) for n in (1, 2, 3)}
    assert ingest_files(first_batch) == [(2, "no_request"), (3, "incomplete")]
    second_batch = {
        "3.1.csv": build_csv_rows(310, 3),
        "4.csv": HEADER + build_csv_rows(400, 1),
        "1.1.csv": build_csv_rows(110, 1),
    }
    second_batch |= {
        "5.csv": HEADER + build_csv_rows(500, 60),
        "6.csv": "",
        "notes.txt": "x",
    }
    assert ingest_files(second_batch) == [
        (None, "bad_name"),
        (1, "too_late"),
        (2, "no_request"),
    ]
    parts_by_upload[2] = None
    assert ingest_files({}) == [(None, "bad_name"), (1, "too_late")]

    tables = importer.warehouse.snapshot()
    expected_imports = [
        (n, "imported", count) for n, count in enumerate([2, 2, 5, 1, 60], start=1)
    ]
    outcomes = collect_sorted_rows(
        recorded_outcomes(tables), "upload_id", "status", "inserted"
    )
    assert outcomes == [*expected_imports, (6, "no_header", 0)]
    ingest_files({})
    assert importer.warehouse.snapshot().version == tables.version


def test_key_uniqueness_is_rechecked_after_external_write(spark, importer, queue):
    assert list(
        importer.run(*queue({1: ("upsert", "8,a,0,0")})).notes("posts").values()
    ) == [True]
    transaction = importer.warehouse.begin()
    transaction.append(
        "posts", transaction["posts"].replace({40: 1, 41: 2}, subset="`post id`")
    )
    transaction.commit()
    tables = importer.run(*queue({2: ("upsert", "9,a,0,0")}))
    assert collect_sorted_rows(recorded_outcomes(tables), "status") == [
        ("bad_target",),
        ("imported",),
    ]


def test_cli_validates_and_imports_files(spark, tmp_path, capsys):
    rules = [("not_null", "genus IS NOT NULL"), ("format", "is_type(height, 'real')")]
    rules += [("valid", "trunks > 1"), ("valid", "int(height) > 0")]
    write_tables(
        tmp_path,
        {
            "destinations": [
                (
                    1,
                    "public",
                    "trees",
                    "a",
                    "b",
                    "insert",
                    TREE_FIELDS,
                    "none",
                    "tree_code",
                    TREE_KEY,
                )
            ],
            "field_rules": [
                (
                    i,
                    "public",
                    "trees",
                    None,
                    None,
                    criteria_type,
                    criteria_type,
                    "Label",
                    None,
                    condition,
                    None,
                )
                for i, (criteria_type, condition) in enumerate(rules)
            ],
        },
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())

    def submit_file(name, rows, action, header=TREE_FIELDS):
        if rows:
            (tmp_path / name).write_text("\n".join([";".join(header), *rows]))
        options = f"--table trees --scope a/b --separator semicolon --action {action}"
        return run_command(tmp_path, name, options, capsys)

    exit_code, report, invalid_rows = submit_file(
        "dirty.csv", ["T2;;;tall", "T10;Ash;;2 m"], "whatever"
    )
    assert (exit_code, report["action"], report["status"]) == (1, "check", "violations")
    violations = {
        criteria_type: [rule["rule_condition"] for rule in report[criteria_type]]
        for criteria_type in CRITERIA_TYPES
    }
    assert violations == {
        "not_null": [rules[0][1]],
        "format": [rules[1][1]],
        "valid": [],
    }
    assert invalid_rows == [(0, "T2"), (1, "T10"), (1, "T2")]
    assert [rule["outcome"] for rule in report["skipped"]] == ["invalid", "raises"]
    _, report, _ = submit_file(
        "narrow.csv", ["T2;Elm"], "import", header=TREE_FIELDS[:2]
    )
    assert (report["status"], report["missing_columns"]) == (
        "missing_fields",
        "height, leaf_type",
    )
    exit_code, report, _ = submit_file("_a.csv", ["T2;Elm;;3", "T10;Ash;;2"], "import")
    assert (exit_code, report["status"], report["nb"], len(report["skipped"])) == (
        0,
        "imported",
        2,
        1,
    )
    exit_code, report, invalid_rows = submit_file(
        "a[1].csv", ["T2;Elm;;3", "T3;Ash;;2"], "import"
    )
    assert (exit_code, report["status"], invalid_rows) == (
        1,
        "duplicates",
        [("duplicates", "T2")],
    )

    (tmp_path / "parts").mkdir()
    parts = {
        "": ";".join(TREE_FIELDS) + "\nT6;Elm;;1",
        ".2": "T5;Elm;;1",
        ".10": "T4;Elm;;1",
    }
    for suffix, text in parts.items():
        (tmp_path / f"parts/census.2025{suffix}.csv").write_text(text)
    assert submit_file("parts", None, "import")[1]["nb"] == 3
    trees = collect_sorted_rows(
        Warehouse(spark, f"{tmp_path}/warehouse").read("trees"), "tree_id", "tree_code"
    )
    assert [tree_code for _, tree_code in trees] == ["T2", "T10", "T6", "T5", "T4"]
    (tmp_path / "parts/other census.csv").write_text(parts[""])
    assert submit_file("parts", None, "import")[1]["status"] == "ambiguous_parts"
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


def run_command(base_dir, name, options, capsys):
    """Run the CLI. Return the exit code, JSON report and (problem or rule id, row id) pairs."""

    def read_json_lines(directory):
        contents = (part.read_text() for part in directory.glob("*.json"))
        return [json.loads(line) for text in contents for line in text.splitlines()]

    report_dir = base_dir / f"report-{len(list(base_dir.iterdir()))}"
    path_options = (
        f"--register {base_dir} --warehouse {base_dir}/warehouse --report {report_dir}"
    )
    exit_code = main(
        [
            str(base_dir / name),
            "--login",
            "ana",
            *options.split(),
            *path_options.split(),
        ]
    )
    (report,) = read_json_lines(report_dir)
    assert json.loads(capsys.readouterr().out).items() <= report.items()
    invalid_rows = (
        (row.get("problem") or row["rule_id"], row["row_id"])
        for row in read_json_lines(report_dir / "rows")
    )
    return exit_code, report, sorted(invalid_rows)


def test_cli_imports_into_any_catalog_table(spark, tmp_path, capsys):
    scope = ("demo", "posts", "a", "b")
    fields = ["label", "zone", "metres"]
    zone_height_rule = "o.zone <> t.zone OR double(metres) <= t.highest", "demo.zones"
    config_tables = {
        "destinations": [(1, *scope, "upsert", fields, "lonlat", "label", ["label"])],
        "field_rules": [
            (1, *scope, "valid", "fits", "Too high", None, *zone_height_rule)
        ],
    }
    write_tables(tmp_path, config_tables)
    schema = "id INT, label STRING, zone STRING, metres DOUBLE, spot STRING"
    for name in ("posts", "demo.posts"):
        local_table(spark, [(4, "old", "a", 1.0, None)], schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    local_table(spark, [("a", 3)], "zone STRING, highest INT").write.parquet(
        f"{tmp_path}/limits"
    )
    posts_layer = dict(
        name="posts", primary_key="id", geometry_kind="POINT", geometry_column="spot"
    )
    zones_lookup = {"schema": "demo", "name": "zones", "path": "limits"}
    catalog = {
        "layers": [posts_layer, posts_layer | {"schema": "demo"}],
        "lookups": [zones_lookup],
    }
    (tmp_path / "catalog.json").write_text(json.dumps(catalog))

    options = f"--table demo.posts --scope a/b --action import --catalog {tmp_path}/catalog.json"
    for metres, expected_status in (("3.5", "violations"), ("2.50", "imported")):
        (tmp_path / "new.csv").write_text(
            f"label,zone,metres,longitude,latitude\nP,a,{metres},1,2"
        )
        assert (
            run_command(tmp_path, "new.csv", options, capsys)[1]["status"]
            == expected_status
        )
    tables = Warehouse(spark, f"{tmp_path}/warehouse").snapshot()
    assert collect_sorted_rows(tables["demo.posts"], "id", "metres", "spot")[1:] == [
        (5, 2.5, "POINT(1.0 2.0)")
    ]
    assert tables["posts"].count() == 1
