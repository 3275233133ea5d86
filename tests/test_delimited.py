"""Test that files written by Python's csv module round-trip exactly, however they are split."""

import csv
import random

import pytest

from loadgate.functions.cells import split_cells
from loadgate.sources import delimited
from loadgate.sources.archive import file_uploads, restore_files
from loadgate.sources.delimited import data_rows, index_chunks, read_files
from loadgate.sources.tables import local_table
from tests.helpers import evaluate, collect_sorted_rows
from tests.model.values import SEPARATORS

# Synthetic cell contents that exercise CSV parsing edge cases.
FRAGMENTS = [
    "a",
    "é😀",
    " ",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\\",
    "NULL",
    *SEPARATORS.values(),
]


def read(path, work, separators, upload_id=None):
    uploads_df = local_table(
        work.spark, separators.items(), "upload_id BIGINT, separator_name STRING"
    )
    pieces_df = read_files(str(path), work, upload_id)
    index_df = index_chunks(pieces_df, uploads_df)
    headers = collect_sorted_rows(index_df.filter("is_first"), "upload_id", "header")
    return headers, collect_sorted_rows(data_rows(pieces_df, index_df))


@pytest.fixture(params=["whole", "split"])
def reading(request, monkeypatch, settings):
    """Run the test with whole-file reads and with small splits that simulate large files."""
    if request.param == "split":
        monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(delimited, "PIECE_LINES", 3)
        settings({"spark.sql.files.maxPartitionBytes": "331"})


def test_round_trip(tmp_path, work, reading):
    rng = random.Random(3)
    expected_headers = []
    expected_rows = []
    for upload_id, separator in enumerate(SEPARATORS.values()):
        records = [
            [
                "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5)))
                for _ in range(column_count)
            ]
            for column_count in rng.choices([1, 3, 3, 4], k=150)
        ]
        encoding = "utf-8-sig" if upload_id < 2 else "utf-8"
        with open(
            tmp_path / f"{upload_id}.csv", "w", newline="", encoding=encoding
        ) as file:
            quoting, newline = [(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\r\n")][
                upload_id % 2
            ]
            writer = csv.writer(
                file, delimiter=separator, quoting=quoting, lineterminator=newline
            )
            writer.writerows(records)
        expected_headers.append((upload_id, records[0]))
        expected_rows += [
            (upload_id, row_no, cells)
            for row_no, cells in enumerate(records[1:], start=1)
        ]
    assert read(tmp_path, work, dict(enumerate(SEPARATORS))) == (
        expected_headers,
        expected_rows,
    )


def test_quote_in_unquoted_cell_does_not_merge_lines(tmp_path, work, reading):
    (tmp_path / "any name.csv").write_text('item,n\n5" nail,1\n\nplank,2\n7" nail,3')
    _, rows = read(tmp_path / "any name.csv", work, {9: None}, upload_id=9)
    assert rows == [
        (9, 1, ['5" nail', "1"]),
        (9, 2, ["plank", "2"]),
        (9, 3, ['7" nail', "3"]),
    ]


def test_unterminated_quote_does_not_merge_lines(tmp_path, work, reading):
    trailing_rows = [[f"row {n}", ""] for n in range(200)]
    text = 'item,note\nnail,"bent\n' + "".join(
        f'{item},""\n' for item, _ in trailing_rows
    )
    (tmp_path / "1.csv").write_text(text)
    _, rows = read(tmp_path, work, {1: None})
    assert [cells for *_, cells in rows] == [["nail", '"bent'], *trailing_rows]
    ((max_record_count,),) = collect_sorted_rows(
        read_files(str(tmp_path), work), "max(record_count)"
    )
    assert max_record_count <= delimited.PIECE_LINES


def test_whole_and_split_reads_match_for_arbitrary_quoting(tmp_path, work, monkeypatch):
    rng = random.Random(5)
    separators = dict.fromkeys(range(150))
    # Generate synthetic files with randomly placed quotes.
    for upload_id in separators:
        weights = [6, 4, 6, upload_id % 4 + 0.2, 1, 0.3]
        text = "".join(rng.choices(["a", ",", "\n", '"', '""', '","'], weights, k=90))
        (tmp_path / f"{upload_id}.csv").write_text(text)
    whole_file_result = read(tmp_path, work, separators)
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(delimited, "PIECE_LINES", 3)
    assert read(tmp_path, work, separators) == whole_file_result


def test_non_enclosing_quotes_are_preserved(spark):
    records = ['"a";"";"b",c""d', '"a",,"",",",', '"open,x']
    actual = evaluate(spark, records, split_cells("cell", "'comma'"))
    assert actual == [['"a";"";"b"', 'c""d'], ["a", "", "", ",", ""], ['"open', "x"]]


def test_part_files_are_read_in_numeric_order(tmp_path, work, reading):
    parts = {
        "5.csv": "\n",
        "5.2.csv": "h\na\n",
        "5.10.csv": "b\n",
        "6.csv": "",
        "notes.txt": "x\n",
    }
    for name, text in parts.items():
        (tmp_path / name).write_text(text)
    headers, rows = read(tmp_path, work, {5: "comma", 6: "comma"})
    assert headers == [(5, ["h"]), (6, None)]
    assert rows == [(5, 1, ["a"]), (5, 2, ["b"])]


def test_restore_files_writes_lines_in_order(spark, tmp_path):
    lines = [
        (1, 70, "c"),
        (1, -4, "\N{BYTE ORDER MARK}a"),
        (1, 9, ""),
        (2, 1, "unlisted"),
    ]
    lines = local_table(
        spark, lines, "upload_id BIGINT, line_no BIGINT, line_text STRING"
    )
    uploads_df = file_uploads(
        local_table(spark, [(1,), (3,)], "upload_id BIGINT"), lines
    )
    output_dir = tmp_path / "with space"
    for _ in range(2):
        restore_files(uploads_df, lines, str(output_dir))
    restored = {file.name: file.read_text() for file in output_dir.iterdir()}
    assert restored == {"1.csv": "\N{BYTE ORDER MARK}a\n\nc\n"}
