"""Invariants and error bounds for jobs with approximate results, looked up by job name."""

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.model import curves, values
from tests.model.jobs import (
    TREE_KEY_COLUMNS,
    RESUME_CUTOFF,
    ROW_ID_COLUMNS,
    TREE_COLUMNS,
    failing,
    get_week_start,
)
from tests.model.register import group_rows, coalesce_key_nulls, select_values
from tests.model.values import parse

LEAF_TYPES = ("broad", "frond", "needle", "scale")


def concurrent_imports(model, result):
    """Assert that the result matches importing the scopes serially in commit order."""
    targets, outcomes, commits = model.fresh_targets(), {}, {}
    for row in sorted(result, key=lambda row: row.commit_no):
        commits.setdefault(model.uploads[row.upload_id]["repository"], row.commit_no)
    for repository, commit_no in commits.items():
        _, scope_outcomes = model.load_in_order(
            "trees", f"{repository}/census", targets=targets
        )
        outcomes |= {
            upload_id: (commit_no, *outcome[:3])
            for upload_id, outcome in scope_outcomes.items()
        }
    assert set(outcomes) == set(
        model.load_in_order("trees", "town/census", "county/census")[1]
    )

    trees = targets["trees"].rows
    checksums = defaultdict(list)
    for tree in trees:
        fields = (
            field
            for field in select_values(tree, [*TREE_KEY_COLUMNS, "leaf_type", "height"])
            if field is not None
        )
        checksums[tree.get("upload_id")].append(zlib.crc32("|".join(fields).encode()))
    duplicate_key_count = sum(
        len(rows) > 1 for rows in model.stored["trees"].index(TREE_KEY_COLUMNS).values()
    )
    expected = [
        (
            upload_id,
            *outcome,
            len(checksums[upload_id]),
            sum(checksums[upload_id]),
            len(trees),
            len(trees),
            duplicate_key_count,
        )
        for upload_id, outcome in outcomes.items()
    ]
    assert sorted((row.upload_id, *row[2:]) for row in result) == sorted(expected)


def sampled_rule_check(model, result):
    row_counts, failure_counts = Counter(), Counter()
    for _, _, rows, rule, pairs in model.findings("staged_trees"):
        row_counts[rule["rule_id"]] += len(rows)
        failure_counts[rule["rule_id"]] += len(failing(pairs))
    assert sorted(row[:2] for row in result) == sorted(row_counts.items())
    for rule_id, total, sample_size, sample_rate in result:
        assert abs(sample_size - 0.1 * total) <= 1.5 * math.sqrt(total) + 3
        true_rate = failure_counts[rule_id] / total
        if sample_size == 0:
            assert sample_rate is None
        else:
            assert (
                abs(sample_rate - true_rate)
                <= 5 * math.sqrt(true_rate * (1 - true_rate) / sample_size)
                + 3 / sample_size
            )


def check_lenient_spellings(model, result):
    column_types = {
        "inspected_on": "date",
        "start_time": "time",
        "recorded_at": "timestamp",
        "wkt": "wkt",
    }
    expected_strict = [
        (
            *select_values(row, ROW_ID_COLUMNS),
            column,
            type_name,
            values.fits(row[column], type_name),
        )
        for row in model.staged("staged_inspections") + model.staged("staged_shapes")
        for column, type_name in column_types.items()
        if column in row
    ]
    assert sorted(row[:5] for row in result) == sorted(expected_strict)
    for row in result:
        assert row.fits == (row.fits_strictly or row.respelled is not None)
        assert row.type_name == "wkt" or values.fits(row.respelled, row.type_name)


def check_loose_cells(model, result):
    cells = [
        select_values(row, "cell_id type_name cell_text")
        for row in model.read("loose_cells")
    ]
    cleaned = [
        (cell_id, type_name, values.clean(text)) for cell_id, type_name, text in cells
    ]
    assert sorted(row[:3] for row in result) == sorted(cleaned)
    for row in result:
        assert row.fits_strictly == values.fits(row.cell, row.type_name)
        assert row.fits == (row.fits_strictly or row.respelled is not None)
        if row.type_name == "wkt":
            assert row.fits == (
                row.cell is None or curves.is_geometry(row.cell)
            ), row.cell
        else:
            assert values.fits(row.respelled, row.type_name)


def approx_key_cardinality(model, result):
    keys_by_week = defaultdict(list)
    for row in model.in_source_order("staged_trees"):
        keys_by_week[get_week_start(row)] += filter(None, [row["tree_code"]])
    assert sorted(row[:2] for row in result) == [
        (week, len(keys_by_week[week])) for week in keys_by_week
    ]
    cumulative_keys = set()
    for week, _, *estimates in sorted(result):
        cumulative_keys.update(keys_by_week[week])
        for estimate, exact_count in zip(
            estimates, (len(set(keys_by_week[week])), len(cumulative_keys))
        ):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 3)


def approx_height_quantiles(model, result):
    heights = defaultdict(list)
    for row in model.staged("staged_trees"):
        height = parse(row["height"], values.real)
        if row["genus"] and height is not None and math.isfinite(height):
            heights[row["genus"]].append(float(row["height"]))
    assert sorted(row[:2] for row in result) == sorted(
        (k, len(v)) for k, v in heights.items()
    )
    for genus, count, *estimates in result:
        assert estimates == sorted(estimates)
        sorted_heights = sorted(heights[genus])
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            ranks = range(
                bisect_left(sorted_heights, estimate) + 1,
                bisect_right(sorted_heights, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def approx_frequent_bad_values(model, result):
    genera = set(model.genera["genus"].to_pylist())
    validators = {
        "height": lambda cell: values.fits(cell, "real"),
        "genus": genera.__contains__,
        "leaf_type": LEAF_TYPES.__contains__,
    }
    rows = model.staged("staged_trees")
    for column, is_valid in validators.items():
        invalid_counts = Counter(
            row[column] for row in rows if row[column] and not is_valid(row[column])
        )
        estimates = {value: count for name, value, count in result if name == column}
        assert {
            value
            for value in invalid_counts
            if invalid_counts[value] >= 0.02 * invalid_counts.total()
        } <= set(estimates)
        for value, count in estimates.items():
            assert (
                invalid_counts[value]
                >= 0.01 * invalid_counts.total()
                >= abs(count - invalid_counts[value])
            )


def approx_duplicate_screen(model, result):
    stored_index = model.stored["trees"].index(TREE_KEY_COLUMNS, loose=True)
    keys = {
        select_values(row, ROW_ID_COLUMNS): coalesce_key_nulls(
            select_values(row, TREE_KEY_COLUMNS)
        )
        for row in model.staged("staged_trees")
    }
    assert sorted(row[:2] for row in result) == sorted(keys)
    predictions = {(keys[row[:2]], row.maybe_stored) for row in result}
    assert len(predictions) == len(set(keys.values()))
    assert all(
        maybe_stored is True for key, maybe_stored in predictions if key in stored_index
    )
    false_positive_flags = [
        maybe_stored for key, maybe_stored in predictions if key not in stored_index
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def learn_column_roles(model, result):
    roles = f"{TREE_COLUMNS} remark".split()
    training_roles = set()
    test_columns = []
    for file in model.files:
        matches_header_width = {len(cells) for cells in file["records"]} == {
            len(file["header"] or [])
        }
        if file["table_name"] == "trees" and matches_header_width:
            if file["submitted_at"] < RESUME_CUTOFF:
                training_roles.update(name for name in file["header"] if name in roles)
            else:
                test_columns += [
                    (file["upload_id"], *item)
                    for item in enumerate(file["header"], start=1)
                ]
    assert sorted(row[:3] for row in result) == sorted(test_columns)
    assert all(row.predicted_role in roles for row in result)
    error_flags = [
        row.predicted_role != row.header_name
        for row in result
        if row.header_name in training_roles
    ]
    assert sum(error_flags) <= 0.1 * len(error_flags) + 3


def learn_leaf_type(model, result):
    rows = {
        select_values(row, ROW_ID_COLUMNS): row for row in model.staged("staged_trees")
    }
    assert Counter(row[:3] for row in result) == Counter(
        (*k, rows[k]["leaf_type"]) for k in rows
    )
    assert all(
        row.suggested in LEAF_TYPES and 0 <= row.confidence <= 1 for row in result
    )

    def get_majority_class(trees):
        counts = Counter(tree["leaf_type"] for tree in trees)
        return max(LEAF_TYPES, key=lambda name: counts[name])

    training_rows = [
        tree for tree in model.stored["trees"].rows if tree["leaf_type"] in LEAF_TYPES
    ]
    majority_by_genus = {
        genus: get_majority_class(trees)
        for (genus,), trees in group_rows(training_rows, "genus").items()
    }
    overall_majority = majority_by_genus[None] = get_majority_class(training_rows)
    labeled_rows = [row for row in result if row.leaf_type in LEAF_TYPES]
    baseline = sum(
        majority_by_genus.get(rows[row[:2]]["genus"], overall_majority) == row.leaf_type
        for row in labeled_rows
    )
    assert sum(
        row.suggested == row.leaf_type for row in labeled_rows
    ) >= baseline - 0.03 * len(labeled_rows)
