"""Test SQL validation rules: row violations, invalid rules and per-upload error isolation."""

from dataclasses import replace
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf, udf

from loadgate.config import Configuration, Destination, Rule
from loadgate.functions import conditions
from loadgate.functions.user import SqlFunction
from loadgate.operators import ordering
from loadgate.operators.reports import violation_report
from loadgate.operators.rules import BrokenRuleError, RuleBook
from loadgate.operators.staging import stage_all_cells, stage_table
from loadgate.sources.tables import local_table
from tests.helpers import count_spark_jobs, collect_sorted_rows

CELL_COLUMNS = ["genus", "height"]
ROWS = [
    (1, 1, "Ash", "5"),
    (1, 2, "Oak", "40"),
    (2, 1, "Ash", "tall"),
    (2, 2, None, "50"),
    (3, 1, "Ash", "25"),
]
ROWS_WITH_GENUS = [row[:2] for row in ROWS if row[2]]


@pytest.fixture
def table(spark, work):
    schema = "upload_id BIGINT, row_no BIGINT, genus STRING, height STRING"
    return work.save(local_table(spark, ROWS, schema), "rows")


@pytest.fixture
def book(spark, work):
    height_limits = [("Ash", 20.0), ("Ash", 10.0), ("Elm", None), (None, 1.0)]
    genera_df = work.save(
        local_table(spark, height_limits, "genus STRING, max_height DOUBLE"), "genera"
    )

    @pandas_udf("double")
    def metres(heights: pd.Series) -> pd.Series:
        return heights.astype(float)

    functions = {
        "metres": metres,
        "whole": udf(lambda height: int(height), "int"),
        "initial": SqlFunction("word STRING", "STRING", "left(word, 1)"),
    }
    lookups = {"genera": genera_df, "atlas.genera": genera_df.where("genus = 'Elm'")}
    return RuleBook(spark, lookups, {"stored": genera_df}, functions)


def run(book, df, work, *rules):
    staged_df = stage_all_cells(df).selectExpr("*", "cell_genus AS row_id")
    result = book.evaluate(
        staged_df, [book.bind(rule, CELL_COLUMNS) for rule in rules], work
    )
    return result, collect_sorted_rows(
        result.failures.where("rule_id = 1"), "upload_id", "row_no"
    )


@pytest.mark.parametrize(
    ("condition", "failing"),
    [
        ("genus IN ('Ash') -- no oaks, isn't it (", [(1, 2)]),
        ("height RLIKE '^[0-9]{2}$'", [(1, 1), (2, 1)]),
        ("initial(o.`genus`) = 'O'", [(1, 1), (2, 1), (3, 1)]),
        ("genus IN (SELECT genus FROM genera WHERE genus IS NOT NULL)", [(1, 2)]),
        ("genus IN (SELECT genus FROM stored)", []),
        ("genus NOT IN (SELECT s.genus FROM stored AS s)", [(1, 1), (2, 1), (3, 1)]),
        ("genus IN (SELECT genus FROM stored WHERE false)", [row[:2] for row in ROWS]),
        (
            "(genus IN (SELECT genus FROM genera WHERE genus > '')) IS NOT NULL",
            [(2, 2)],
        ),
        (
            "genus || '' IN (SELECT max(genus) FROM stored GROUP BY genus HAVING genus > '')",
            [(1, 2)],
        ),
        ("left(genus, 1) IN (SELECT 'A' UNION SELECT 'E' FROM genera)", [(1, 2)]),
        (
            "NOT(genus IS NULL) IN (SELECT max(genus) IS NULL FROM genera) AND true",
            ROWS_WITH_GENUS,
        ),
        ("EXISTS (SELECT 1 FROM stored s WHERE s.genus = o.genus)", [(1, 2), (2, 2)]),
        (
            "genus IS NULL OR Exists/*(*/((SELECT 1 FROM stored WHERE genus = o.genus))",
            [(1, 2)],
        ),
        (
            "try_cast(height AS INT) < (SELECT 2 * max(max_height) FROM genera)",
            [(1, 2), (2, 2)],
        ),
        (
            "CASE WHEN '😀' > '' THEN upper(trim(genus)) IN (SELECT upper(genus) FROM stored) END",
            [],
        ),
        (
            "coalesce('x' IN (SELECT string(max_height) FROM stored s WHERE s.genus = o.genus "
            "OR o.genus = 'Oak'), true)",
            [(1, 1), (2, 1), (2, 2), (3, 1)],
        ),
        (
            "genus IN (SELECT genera.genus FROM Public.genera WHERE genus > '')",
            [(1, 2)],
        ),
        ("genus IN (SELECT genera.genus FROM atlas.genera)", ROWS_WITH_GENUS),
        (
            "genus IN (WITH own AS (SELECT 'Ash' FROM genera) SELECT * FROM own)",
            [(1, 2)],
        ),
        (
            "genus IN (SELECT g.genus FROM genera g "
            "WHERE (max_height + 1 IN (SELECT max_height FROM stored)) IS NULL AND g.genus > '')",
            [(1, 2)],
        ),
        (
            "if(height < 'a', int(height) IN (SELECT 5 FROM genera), NULL)",
            [(1, 2), (2, 2), (3, 1)],
        ),
    ],
)
def test_row_fails_only_when_condition_is_false(book, table, work, condition, failing):
    result, failed_rows = run(book, table, work, Rule(1, condition))
    assert (failed_rows, result.any_skipped) == (failing, False)


@pytest.mark.parametrize("correlation", ["", "AND o.`genus` || '' <=> o.genus"])
def test_multi_column_in_uses_three_valued_logic(spark, work, correlation):
    def evaluate_in(probe, lookup_rows):
        comparisons = [
            [a and b and a == b for a, b in zip(probe, row)] for row in lookup_rows
        ]
        candidates = [
            comparison for comparison in comparisons if False not in comparison
        ]
        return (
            "true" if [True, True] in candidates else "NULL" if candidates else "false"
        )

    probes = list(product(["a", "b", None], repeat=2))
    lookups = [
        [],
        [("a", "a")],
        [("a", None)],
        [(None, "b"), ("b", "a")],
        [(None, None)],
    ]
    pairs = [(n, *row) for n, lookup_rows in enumerate(lookups) for row in lookup_rows]
    book = RuleBook(
        spark, {"pairs": local_table(spark, pairs, "n INT, one STRING, two STRING")}
    )
    rows = [(1, n, *probe) for n, probe in enumerate(probes)]
    df = local_table(
        spark, rows, "upload_id BIGINT, row_no BIGINT, genus STRING, height STRING"
    )
    cases = list(product(range(len(lookups)), ["true", "NULL"]))
    template = (
        "NOT ((genus, height) IN (SELECT one, two FROM pairs WHERE n = {} {})) <=> {}"
    )
    rules = [
        Rule(i, template.format(n, correlation, value))
        for i, (n, value) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        run(book, df, work, *rules)[0].failures, "rule_id", "row_no"
    ) == [
        (i, row_no)
        for i, (n, value) in enumerate(cases)
        for row_no, probe in enumerate(probes)
        if evaluate_in(probe, lookups[n]) == value
    ]


def test_double_quoted_identifiers_are_opt_in(book, table, work):
    condition = """"genus" IS NOT NULL AND height <> '"x"'"""
    assert run(book, table, work, Rule(1, condition))[1] == []
    assert run(book, table, work, Rule(1, condition, quoted_names=True))[1] == [(2, 2)]


def test_rules_use_ansi_mode_and_preserve_session_setting(spark, table, work, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    result, _ = run(RuleBook(spark), table, work, Rule(1, "CAST(height AS INT) > 0"))
    assert collect_sorted_rows(result.skipped) == [(2, 1)]
    assert spark.conf.get("spark.sql.ansi.enabled") == "false"


@pytest.mark.parametrize(
    ("condition", "join_table"),
    [
        ("(height >", None),
        ("true) OR (true", None),
        ("height", None),
        ("count(*) > 0", None),
        ("trunk IS NULL", None),
        ("upload_id > 0", None),
        ("no_such_function(height)", None),
        ("genus IN (SELECT genus FROM felled)", None),
        ("genus IN (SELECT genus FROM atlas.stored)", None),
        ("genus IN (SELECT genus, max_height FROM genera)", None),
        ("o.genus = t.genus", "felled"),
        ("genus = 'Ash'", "genera"),
    ],
)
def test_bind_rejects_invalid_rules(book, condition, join_table):
    with pytest.raises(BrokenRuleError):
        book.bind(Rule(1, condition, join_table=join_table), CELL_COLUMNS)


@pytest.mark.parametrize(
    ("condition", "join_table", "failing"),
    [
        ("CAST(height AS INT) BETWEEN 1 AND 30", None, [(1, 2)]),
        ("metres(height) < 30", None, [(1, 2)]),
        ("WHOLE(height) < 30", None, [(1, 2)]),
        ("metres(int(height)) < 30", None, [(1, 2)]),
        ("height NOT IN (SELECT 2 * max_height FROM stored)", None, [(1, 2)]),
        ("height <> 2 * t.max_height", "public.stored", [(1, 2)]),
        (
            "height > (SELECT s.genus FROM stored s "
            "WHERE s.genus = map('tall', 'Ash', '40', 'Elm')[o.height])",
            None,
            [(1, 2)],
        ),
        (
            "NOT EXISTS (SELECT 1 FROM stored s WHERE s.genus = o.genus AND max_height < height)",
            None,
            [(3, 1)],
        ),
        (
            "CAST(height AS INT) < (SELECT 30 + min(max_height) FROM genera)",
            None,
            [(1, 2)],
        ),
        ("o.genus <> t.genus OR CAST(height AS INT) <= max_height", "genera", [(3, 1)]),
        ("o.genus <> t.genus OR CAST(height AS INT) <= max_height", "stored", [(3, 1)]),
        (
            "NOT EXISTS (SELECT 1 FROM genera g WHERE g.genus = o.genus AND max_height < height)",
            None,
            [(3, 1)],
        ),
    ],
)
def test_rule_that_raises_is_skipped_only_for_affected_upload(
    book, table, work, condition, join_table, failing
):
    rules = Rule(1, condition, join_table=join_table), Rule(2, "genus IS NOT NULL")
    result, failed_rows = run(book, table, work, *rules)
    assert failed_rows == failing
    assert collect_sorted_rows(result.skipped) == [(2, 1)]
    assert collect_sorted_rows(
        result.failures.where("rule_id = 2"), "upload_id", "row_no"
    ) == [(2, 2)]


@pytest.mark.parametrize(
    "condition",
    [
        "height RLIKE '('",
        "height = (SELECT genus FROM genera)",
        "length(height) > 1 / 0",
    ],
)
def test_rule_that_always_raises_is_skipped_for_all_uploads(
    book, table, work, condition
):
    result, _ = run(book, table, work, Rule(1, condition), Rule(2, "genus IS NOT NULL"))
    assert collect_sorted_rows(result.skipped) == [(1, 1), (2, 1), (3, 1)]
    assert collect_sorted_rows(result.failures, "rule_id", "upload_id", "row_no") == [
        (2, 2, 2)
    ]


def test_spark_job_count_does_not_grow_with_upload_errors(spark, book, table, work):
    join_rule = Rule(
        2, "o.genus <> t.genus OR int(height) < max_height", join_table="stored"
    )

    def count_jobs(num_bad_uploads):
        rows = [
            (n, 1, "Ash", "tall" if n % 2 else "5") for n in range(2 * num_bad_uploads)
        ]
        df = work.save(local_table(spark, rows, table.schema.toDDL()), "rows")

        def evaluate_rules():
            result, _ = run(book, df, work, Rule(1, "metres(height) < 30"), join_rule)
            assert result.skipped.count() == 2 * num_bad_uploads

        return count_spark_jobs(spark, evaluate_rules)

    assert count_jobs(1) == count_jobs(40) < 15


def test_lookup_error_is_attributed_to_affected_upload(book, table, work):
    condition = "EXISTS (SELECT 1 FROM genera g WHERE g.genus = o.genus AND int(height) < max_height)"
    result, failed_rows = run(book, table, work, Rule(1, condition))
    assert (failed_rows, collect_sorted_rows(result.skipped)) == (
        [(1, 2), (3, 1)],
        [(2, 1)],
    )


def test_row_level_rules_share_one_job_even_if_they_raise(spark, book, table, work):
    rules = [Rule(i, f"CAST(height AS INT) BETWEEN {i} AND 30") for i in range(1, 30)]
    staged_df = stage_all_cells(table).selectExpr("*", "cell_genus AS row_id")
    checks = [book.bind(rule, CELL_COLUMNS) for rule in rules]
    save_calls = []
    original_save, work.save = work.save, lambda *args: save_calls.append(
        args
    ) or original_save(*args)
    assert book.evaluate(staged_df, checks, work).skipped.count() == len(rules)
    assert len(save_calls) == 1


def test_strict_mode_never_skips_rules(spark, table, work):
    book = RuleBook(spark, strict=True)
    _, failed_rows = run(book, table, work, Rule(1, "CAST(height AS INT) < 30"))
    assert failed_rows == [(1, 2), (2, 1), (2, 2)]
    destination = Destination(
        1, "public", "trees", "a", "b", "update", (), "none", "genus", ()
    )
    config = Configuration(
        [destination], [Rule(1, "height IS NULL", table_name="trees")]
    )
    with pytest.raises(BrokenRuleError, match="height"):
        book.checks(config, [destination])


def test_missing_input_file_is_not_treated_as_rule_error(
    spark, book, table, work, tmp_path
):
    table.coalesce(1).write.parquet(str(tmp_path / "rows"))
    input_df = spark.read.parquet(str(tmp_path / "rows"))
    next((tmp_path / "rows").glob("*.parquet")).unlink()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        run(book, input_df, work, Rule(1, "genus IS NOT NULL"))


def test_report_counts_rows_once_and_ids_per_joined_pair(book, table, work):
    rules = [
        Rule(
            1,
            "o.genus <> t.genus OR try_cast(height AS INT) <= max_height",
            join_table="genera",
        ),
        Rule(2, "length(height) = 1", rule_label="Label", rule_description="Too long"),
    ]
    report_df = violation_report(
        run(book, table, work, *rules)[0].failures, rules, work
    )
    assert collect_sorted_rows(
        report_df.drop("criteria_type", "rule_code", "piece")
    ) == [
        (1, 2, "Too long", 1, 1, "Oak"),
        (2, 2, "Too long", 2, 1, "Ash"),
        (3, 1, "", 1, 2, "Ash, Ash"),
        (3, 2, "Too long", 1, 1, "Ash"),
    ]


def test_long_id_list_is_split_into_bounded_chunks(spark, work, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 7)
    columns = "1L AS upload_id", "1L AS rule_id", "string(id) AS row_id", "1L AS pairs"
    report_df = violation_report(
        spark.range(200).selectExpr(*columns), [Rule(1, "false")], work
    )
    chunks = [
        text.split(", ")
        for _, text in collect_sorted_rows(report_df, "piece", "ids_text")
    ]
    assert max(map(len, chunks)) <= 7 and sum(chunks, []) == sorted(
        map(str, range(200))
    )


def test_rules_use_only_staged_columns_and_treat_missing_ones_as_null(
    spark, book, table, work
):
    def make_destination(destination_id, *fields):
        scope = "public", "trees", "town", str(destination_id)
        return Destination(
            destination_id, *scope, "insert", fields, "none", "height", ("genus",)
        )

    destinations = [
        make_destination(1, "genus"),
        make_destination(2, "Odd `name`"),
        make_destination(3, "Genus"),
    ]
    rule_conditions = ["genus = 'Elm'", "`Odd ``name``` IS NOT NULL"]
    config = Configuration(
        destinations,
        [Rule(*rule, table_name="trees") for rule in enumerate(rule_conditions)],
    )
    uploads_df = local_table(
        spark,
        [(upload_id, None, "trees", "town", str(upload_id)) for upload_id in (1, 2, 3)],
        "upload_id BIGINT, table_schema STRING, table_name STRING, "
        "repository STRING, project STRING",
    )
    _, staged = stage_table(table, uploads_df, config, work)
    failures_df = book.evaluate(
        staged.rows, book.checks(config, staged.destinations), work
    ).failures
    assert collect_sorted_rows(failures_df, "rule_id", "row_id") == [
        (0, "40"),
        (0, "5"),
        (1, "50"),
        (1, "tall"),
    ]


@pytest.mark.parametrize(
    ("condition", "is_safe"),
    [
        ("NOT (o.genus = 'a' AND height IS NOT NULL) OR is_type(height, 'real')", True),
        ("genus NOT IN ('a', 'it\\'s')", True),
        ("height > 1", False),
        ("genus", False),
        ("is_type(raise_error(genus), 'real')", False),
    ],
)
def test_cannot_raise_is_conservative(spark, condition, is_safe):
    assert conditions.cannot_raise(condition) == is_safe


@pytest.mark.parametrize(
    "condition",
    [
        "(SELECT count(*) FROM stored) > 0",
        "genus IN (SELECT genus FROM stored ORDER BY genus LIMIT 1)",
        "genus IN (SELECT a.genus FROM stored a, stored b)",
        "genus IN (SELECT max(genus) FROM stored)",
        "EXISTS (SELECT 1 FROM genera WHERE genus IN (SELECT genus FROM stored))",
    ],
)
def test_point_in_time_rewrite_skips_complex_subqueries(book, condition):
    check = book.bind(Rule(1, condition), CELL_COLUMNS)
    assert book.dated(check, ["stored"]) is None
    assert conditions.POSITION_COLUMN not in check.condition


@pytest.mark.parametrize(("threshold", "scans"), [("10m", 2), ("-1", 5)])
def test_rules_with_broadcast_lookups_share_scans(
    book, table, work, settings, monkeypatch, threshold, scans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rules = [
        Rule(1, "genus IS NOT NULL"),
        Rule(2, "EXISTS (SELECT 1 FROM genera g WHERE g.genus = o.genus)"),
        Rule(
            3,
            "NOT EXISTS (SELECT 1 FROM genera g WHERE g.max_height = 2 * int(o.height))",
        ),
        Rule(
            4,
            "o.genus <> t.genus OR int(o.height) <= t.max_height",
            join_table="genera",
        ),
        Rule(5, "o.genus <> t.genus OR t.max_height < 15", join_table="genera"),
    ]
    scopes = (1, 2), (1, 3), (1, 2), (2, 3), (1, 3)
    checks = [
        replace(book.bind(rule, CELL_COLUMNS), destination_ids=ids)
        for rule, ids in zip(rules, scopes)
    ]
    staged_df = stage_all_cells(table.union(table.where("upload_id = 1")))
    staged_df = work.save(
        staged_df.selectExpr("*", "cell_genus row_id", "upload_id destination_id"),
        "sent",
    )
    saved_dfs, original_save = [], work.save
    monkeypatch.setattr(
        work, "save", lambda df, label: saved_dfs.append(df) or original_save(df, label)
    )

    result = book.evaluate(staged_df, checks, work)
    assert collect_sorted_rows(
        result.failures, "rule_id", "upload_id", "row_no", "pairs"
    ) == [
        (1, 2, 2, 1),
        *[(2, 1, 2, 1)] * 2,
        *[(3, 1, 1, 1)] * 2,
        (4, 3, 1, 2),
        (5, 1, 1, 2),
        (5, 3, 1, 1),
    ]
    assert collect_sorted_rows(result.skipped) == [(2, 3), (2, 4)]
    (plan,) = (df._jdf.queryExecution().sparkPlan().toString() for df in saved_dfs)
    assert plan.count("FileScan parquet [upload_id") == scans
    assert book.evaluate(staged_df.limit(0), checks, work).verdicts.isEmpty()
