"""Compare job results with the reference model."""

import json
import math
from collections import Counter, defaultdict
from decimal import Decimal

from tests.model import bounds, jobs

# For jobs whose last column has no fixed text format, extract the part that must match.
_COLUMN_NORMALIZERS = {
    "rule_errors": lambda error_text: error_text is not None,
    "stamp_lineage": lambda text: sorted(json.loads(text).items()),
}


def verify_job_result(job_name, model, result):
    if hasattr(bounds, job_name):
        getattr(bounds, job_name)(model, result)
        return
    if job_name == "violation_report":
        result = _merge_list_chunks(result)
    if job_name in _COLUMN_NORMALIZERS:
        result = [(*row[:-1], _COLUMN_NORMALIZERS[job_name](row[-1])) for row in result]
    assert_same_rows(result, getattr(jobs, job_name)(model))


def _merge_list_chunks(report):
    chunks_by_key = defaultdict(list)
    for *key, chunk_index, ids in sorted(report, key=lambda row: row.piece):
        assert chunk_index == len(chunks_by_key[tuple(key)])
        chunks_by_key[tuple(key)].append(ids)
    return [
        (*key, chunks[0] and ", ".join(chunks)) for key, chunks in chunks_by_key.items()
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Floats may differ by rounding, and NaN equals NaN."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    extra = sorted((actual - expected).elements(), key=_row_sort_key)
    missing = sorted((expected - actual).elements(), key=_row_sort_key)
    if len(extra) == len(missing):
        mismatches = [
            pair for pair in zip(extra, missing) if not _rows_approx_equal(*pair)
        ]
        extra, missing = [pair[0] for pair in mismatches], [
            pair[1] for pair in mismatches
        ]
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float | Decimal):
        return "NaN" if math.isnan(value) else value + 0
    return value


def _row_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _rows_approx_equal(left, right):
    return len(left) == len(right) and all(
        math.isclose(a, b, rel_tol=1e-10) if type(a) is type(b) is float else a == b
        for a, b in zip(left, right)
    )
