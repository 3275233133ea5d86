"""Evaluate rules that are stored as SQL text against staged rows.

A broken rule never stops the others. A rule that Spark cannot analyse is excluded. Runtime errors
are caught per row, and the rule is skipped only for the affected uploads. An error that is not
specific to a row, such as an invalid regex or a failing subquery, fails the job. The rules are then
retried individually, and any rule that fails again is skipped for all of its uploads.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException, PythonException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from loadgate.config import Configuration, Destination, Rule
from loadgate.functions import conditions
from loadgate.functions.formats import register_is_type
from loadgate.functions.user import SqlFunction, register_functions
from loadgate.operators.checks import Check, CheckPlanner
from loadgate.operators.joins import join_aggregates, union_all
from loadgate.operators.subqueries import UnknownTableError
from loadgate.session import ansi_mode, configure_session, parallel_map
from loadgate.sources.tables import local_table
from loadgate.sources.workspace import Workspace

# SQLSTATE classes caused by a condition or its data rather than the cluster: unsupported feature,
# cardinality, data exception, external routine, syntax, and raise_error. The full error message is
# searched because Spark wraps the cause when several stages fail together.
_RULE_ERROR = re.compile(
    "SQLSTATE: (?:0A|21|22|38|39|426|P0)|PythonException|PatternSyntax"
)

_TRIAL_SCHEMA = "rule_id BIGINT, rule_code STRING, status STRING, failing_rows BIGINT, error_text STRING"


@dataclass(frozen=True)
class Findings:
    """Results of rule evaluation.

    ``failures`` has one record per failing row and rule, with ``upload_id``, ``row_no``,
    ``row_id``, ``rule_id`` and the number of failing joined ``pairs`` (1 without a join table).
    ``skipped`` has the ``upload_id`` and ``rule_id`` of rules that raised an error; these are
    excluded from ``failures``.
    """

    verdicts: DataFrame
    any_skipped: bool

    @staticmethod
    def merge(parts: Sequence["Findings"]) -> "Findings":
        """Union the findings of several evaluations. A rule that raised in one is skipped in all."""
        verdicts = union_all([part.verdicts for part in parts])
        return Findings(verdicts, any(part.any_skipped for part in parts))

    @property
    def skipped(self) -> DataFrame:
        errors = self.verdicts.filter("raised" if self.any_skipped else "false")
        return errors.select("upload_id", "rule_id").distinct()

    @property
    def failures(self) -> DataFrame:
        violations = self.verdicts.drop("raised")
        if not self.any_skipped:
            return violations
        return join_aggregates(
            violations, self.skipped, ["upload_id", "rule_id"], "anti"
        )


class BrokenRuleError(ValueError):
    """A condition cannot be analysed, or has raised an error that failed a job."""


class RuleBook:
    """Rule engine that binds and evaluates conditions using the registered tables and functions.

    ``lookups`` are small reference tables, and ``targets`` are tables that grow with the data; both
    are keyed by ``table_key``. ``functions`` maps the names used in conditions to ``SqlFunction``
    objects or UDFs. Bindings are cached, so each rule is analysed only once.

    In ``strict`` mode no rule is skipped: a configuration with a rule that cannot be analysed is
    rejected, and a row on which a rule raises an error fails that rule.
    """

    def __init__(
        self,
        spark: SparkSession,
        lookups: Mapping[str, DataFrame] | None = None,
        targets: Mapping[str, DataFrame] | None = None,
        functions: Mapping[str, SqlFunction | Callable] | None = None,
        strict: bool = False,
    ):
        self.spark = configure_session(spark)
        self._strict = strict
        with ansi_mode(spark):
            register_is_type(spark)
            functions_with_variants = register_functions(spark, functions or {})
        self._plans = CheckPlanner(
            spark, lookups or {}, targets or {}, functions_with_variants
        )
        self._bound: dict[tuple, Check | BrokenRuleError | None] = {}
        self._lists: _SubqueryCache | None = None

    def with_targets(self, targets: Mapping[str, DataFrame]) -> "RuleBook":
        """Return a copy that uses a different snapshot of the target tables."""
        book = copy(self)
        book._plans, book._bound, book._lists = (
            replace(self._plans, targets=targets),
            {},
            None,
        )
        return book

    def keeping_lists(self, workspace: Workspace) -> "RuleBook":
        """Return a copy that caches ``IN`` subquery results across evaluations."""
        book = copy(self)
        book._lists = _SubqueryCache(workspace)
        return book

    def bind(self, rule: Rule, columns: Iterable[str]) -> Check:
        """Bind a rule to the given columns and return the resulting check.

        Raises ``BrokenRuleError`` if the condition doesn't parse, isn't a predicate, or references
        a column, function or table that isn't available.
        """
        if isinstance(check := self._try_bind(rule, columns), BrokenRuleError):
            raise check
        return check

    def checks(
        self,
        config: Configuration,
        destinations: Iterable[Destination],
        rule_filter: Callable[[Rule], bool] = lambda rule: True,
    ) -> list[Check]:
        """Bind the destinations' rules, each for the destinations that keep its required columns."""
        dest_ids_by_binding: dict[tuple[Rule, tuple[str, ...]], list[int]] = (
            defaultdict(list)
        )
        for destination in sorted(destinations, key=lambda dest: dest.destination_id):
            available_cols = sorted(destination.kept_columns)
            for rule in filter(rule_filter, config.rules_for(destination)):
                used_cols = conditions.find_referenced_columns(
                    rule.spark_condition, available_cols
                )
                dest_ids_by_binding[rule, used_cols].append(destination.destination_id)
        bind = self.bind if self._strict else self._try_bind
        bound = parallel_map(
            self.spark, lambda binding: bind(*binding), dest_ids_by_binding
        )
        return [
            replace(check, destination_ids=tuple(dest_ids))
            for check, dest_ids in zip(bound, dest_ids_by_binding.values(), strict=True)
            if isinstance(check, Check)
        ]

    def dated(self, check: Check, growing_tables: Collection[str]) -> Check | None:
        """Rebind a check for tables that gain rows in the same pass. Return None if unsupported."""
        growing_tables = tuple(name for name in check.tables if name in growing_tables)
        bound = (
            self._try_bind(check.rule, check.cells, growing_tables)
            if growing_tables
            else check
        )
        if isinstance(bound, Check):
            return replace(bound, destination_ids=check.destination_ids)
        return None

    def evaluate(
        self,
        df: DataFrame,
        checks: Sequence[Check],
        workspace: Workspace,
        join_table: str | None = None,
    ) -> Findings:
        """Run checks on staged rows.

        ``join_table`` may name a table that all checks join to. Each failing pair is then reported
        as a separate failure, with the joined row in the ``partner`` struct.
        """

        def save(verdicts: DataFrame) -> DataFrame:
            return workspace.save(verdicts, "verdicts")

        def skip_for_all_uploads(check: Check) -> DataFrame:
            skip_markers = df.filter(check.applies).selectExpr(
                "upload_id", f"{check.rule.rule_id}L AS rule_id", "true AS raised"
            )
            empty_df = self._plans.verdicts(
                df, [], _SubqueryCache(workspace), join_table
            )
            return save(
                empty_df.unionByName(skip_markers.distinct(), allowMissingColumns=True)
            )

        saved, errors = self._run(df, checks, save, workspace, join_table)
        if self._strict and errors:
            raise next(iter(errors.values()))
        verdicts = union_all(
            [*saved, *parallel_map(self.spark, skip_for_all_uploads, errors)]
        )
        return Findings(
            verdicts, not self._strict and not verdicts.filter("raised").isEmpty()
        )

    def try_out(
        self, df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]
    ) -> DataFrame:
        """Dry-run rules on all rows as a single batch.

        Each rule's status is ``ok`` (with a count of failing rows), ``invalid`` or ``raises``.
        """

        def collect_counts(verdicts: DataFrame) -> list:
            first_error = expr("min(if(raised, upload_id, NULL))")
            totals = verdicts.groupBy("rule_id").agg(
                count("*"), count_if("raised"), first_error
            )
            return totals.collect()

        results = {rule.rule_id: ("ok", 0, None) for rule in rules}
        bound = parallel_map(
            self.spark, lambda rule: self._try_bind(rule, columns), rules
        )
        for rule, error in zip(rules, bound, strict=True):
            if isinstance(error, BrokenRuleError):
                results[rule.rule_id] = ("invalid", None, str(error))
        checks = [item for item in bound if isinstance(item, Check)]
        with Workspace(self.spark) as workspace:
            counts, errors = self._run(df, checks, collect_counts, workspace)
        for rule_id, num_failures, num_errors, upload_id in (
            row for part in counts for row in part
        ):
            message = f"The condition raises an error on {num_errors} rows, first in upload {upload_id}."
            results[rule_id] = (
                ("raises", None, message) if num_errors else ("ok", num_failures, None)
            )
        for check, error in errors.items():
            results[check.rule.rule_id] = ("raises", None, str(error))
        result_rows = (
            (rule.rule_id, rule.rule_code, *results[rule.rule_id]) for rule in rules
        )
        return local_table(self.spark, result_rows, _TRIAL_SCHEMA)

    def _try_bind(
        self, rule: Rule, columns: Iterable[str], growing_tables: tuple[str, ...] = ()
    ) -> Check | BrokenRuleError | None:
        cache_key = (
            rule,
            conditions.find_referenced_columns(rule.spark_condition, columns),
            growing_tables,
        )
        if cache_key not in self._bound:
            try:
                with ansi_mode(self.spark), _translate_rule_errors():
                    self._bound[cache_key] = self._plans.bind(*cache_key)
            except (BrokenRuleError, UnknownTableError) as error:
                self._bound[cache_key] = BrokenRuleError(*error.args)
        return self._bound[cache_key]

    def _run(
        self,
        df: DataFrame,
        checks: Sequence[Check],
        action: Callable[[DataFrame], object],
        workspace: Workspace,
        join_table: str | None = None,
    ) -> tuple[list, dict[Check, BrokenRuleError]]:
        """Run ``action`` on the verdicts of all checks together, retrying individually on failure.

        Returns the action's results, and the error of each check that still fails when retried.
        """
        subquery_cache = self._lists or _SubqueryCache(workspace)

        def try_run(batch: Sequence[Check]) -> object:
            try:
                with ansi_mode(self.spark), _translate_rule_errors():
                    return action(
                        self._plans.verdicts(df, batch, subquery_cache, join_table)
                    )
            except BrokenRuleError as error:
                return error

        batch_result = try_run(checks)
        if not isinstance(batch_result, BrokenRuleError):
            return [batch_result], {}
        retry_results = parallel_map(self.spark, lambda check: try_run([check]), checks)
        results = dict(zip(checks, retry_results, strict=True))
        errors = {
            check: result
            for check, result in results.items()
            if isinstance(result, BrokenRuleError)
        }
        return [
            result for check, result in results.items() if check not in errors
        ], errors


class _SubqueryCache:
    """Cache that materializes the result of each ``IN`` subquery only once."""

    def __init__(self, workspace: Workspace):
        self._work = workspace
        self._saved: dict[str, DataFrame] = {}

    def __call__(self, query: str, df: DataFrame) -> DataFrame:
        if query not in self._saved:
            self._saved[query] = self._work.save(df, "list")
        return self._saved[query]


@contextmanager
def _translate_rule_errors() -> Iterator[None]:
    """Re-raise errors caused by a condition as ``BrokenRuleError``.

    These errors are expected, so PySpark's stack trace logging is suppressed. Infrastructure
    failures, such as a lost executor or a full disk, remain fatal.
    """
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    log_filter = logging.Filter(name=__name__)
    logger.addFilter(log_filter)
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        lines = str(error).strip().splitlines()
        matching_lines = list(filter(_RULE_ERROR.search, lines))
        if matching_lines or isinstance(error, AnalysisException | PythonException):
            raise BrokenRuleError((matching_lines or lines)[0]) from error
        raise
    finally:
        logger.removeFilter(log_filter)
