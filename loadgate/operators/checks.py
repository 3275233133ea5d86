"""Compile validation rules into query plans.

A plan produces *verdicts*: one row for each staged row and rule that fails or raises an error on
it. All row-local rules share a single scan, along with rules whose subqueries read only small
lookup tables. Rules that join the same small lookup table on the same keys share one join. Any
other rule that reads a table gets its own join, on the equality predicates in its condition.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadgate.config import Destination, Rule
from loadgate.functions import conditions
from loadgate.functions.conditions import POSITION_COLUMN, SINCE_COLUMN
from loadgate.functions.sqltext import is_in, quoted
from loadgate.operators.joins import join_aggregates, union_all
from loadgate.operators.staging import cell_column
from loadgate.operators.subqueries import (
    JoinKeys,
    ConditionRewriter,
    resolve_table,
    find_table_references,
    rewrite_table_references,
)
from loadgate.sources.tables import is_broadcastable, local_table

_VERDICT_SCHEMA = "upload_id BIGINT, row_no BIGINT, row_id STRING, rule_id BIGINT, pairs BIGINT, raised BOOLEAN"

_ROW_STRUCT = "struct(upload_id, row_no, row_id) AS _subject"

# Takes the SQL and result of one of a check's list subqueries; returns a DataFrame to read instead.
ListMaterializer = Callable[[str, DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A rule that passes Spark analysis against the cells that its destinations expose.

    ``destination_ids`` is None if the check applies to every row. ``growing`` names the tables
    that the condition reads as of each row's queue ``position``. ``lists`` and ``keys`` come from
    the condition's ``ConditionRewriter``.
    """

    rule: Rule
    condition: str
    cells: tuple[str, ...]
    tables: tuple[str, ...] = ()
    join_table: str | None = None
    is_row_local: bool = True
    destination_ids: tuple[int, ...] | None = None
    growing: tuple[str, ...] = ()
    lists: tuple[str, ...] = ()
    keys: JoinKeys = JoinKeys()

    @property
    def applies(self) -> str:
        """The SQL predicate that selects the staged rows this check applies to."""
        if self.destination_ids is None:
            return "row_no IS NOT NULL"
        return is_in("destination_id", self.destination_ids)

    def is_for(self, destinations: Iterable[Destination]) -> bool:
        return any(dest.destination_id in self.destination_ids for dest in destinations)


@dataclass(frozen=True)
class CheckPlanner:
    """Builds query plans for checks over the lookup and target tables, without executing them."""

    spark: SparkSession
    lookups: Mapping[str, DataFrame]
    targets: Mapping[str, DataFrame]
    python_functions: Collection[str] = ()

    def bind(
        self, rule: Rule, cells: tuple[str, ...], growing_tables: tuple[str, ...]
    ) -> Check | None:
        """Return the rule's check, or None if it cannot read ``growing_tables`` point-in-time.

        Raises an error unless the condition is a predicate over the available cells and tables.
        """
        condition_sql = rule.spark_condition
        known_tables = [*self.lookups, *self.targets]
        check = Check(rule, condition_sql, cells)
        reads_tables = rule.join_table is not None or conditions.has_subquery(
            condition_sql
        )
        if not (reads_tables or self.python_functions):
            return self._analysed(check)

        tree = conditions.parse(condition_sql)
        table_refs = find_table_references(tree, known_tables)
        join_table = (
            None
            if rule.join_table is None
            else resolve_table(rule.join_table, known_tables)
        )
        check = replace(
            check,
            tables=tuple(sorted({*table_refs.values(), join_table} - {None})),
            join_table=join_table,
            is_row_local=join_table is None
            and not tree.find(*conditions.SUBQUERY_NODE_TYPES),
            growing=growing_tables,
        )
        fallback_check = self._analysed(
            replace(check, condition=rewrite_table_references(tree, table_refs))
        )

        def infer_types(query: str) -> list | None:
            try:
                tables = self._tables(replace(check, lists=tuple(rewriter.lists)))
                return [column.dataType for column in self._sql(query, tables).schema]
            except AnalysisException:
                return None

        from_clause = f"{_sample_row_sql(check)} o"
        rewriter = ConditionRewriter(
            table_refs, from_clause, infer_types, self.python_functions, growing_tables
        )
        keys = (
            rewriter.join_keys(tree, False, f"{quoted(join_table)} t")
            if join_table
            else JoinKeys()
        )
        if join_table in self.targets and not keys.equalities:
            _log.warning(
                "Rule %s has no equality, so meets all of %s.", rule.rule_id, join_table
            )
        rewriter.rows = _join_clause(check, _sample_row_sql(check))
        condition = rewriter.of(tree)
        try:
            rewritten_check = replace(
                check, condition=condition, lists=tuple(rewriter.lists), keys=keys
            )
            return self._analysed(rewritten_check) if rewriter.is_traced else None
        except AnalysisException:
            # For example, Spark cannot resolve a correlated reference two subquery levels deep.
            return None if growing_tables else fallback_check

    def _analysed(self, check: Check) -> Check:
        from_clause = _join_clause(check, _sample_row_sql(check))
        self._sql(
            f"SELECT 1 FROM {from_clause} WHERE (\n{check.condition}\n)",
            self._tables(check),
        )
        return check

    def verdicts(
        self,
        df: DataFrame,
        checks: Sequence[Check],
        materialize_list: ListMaterializer,
        partners: str | None = None,
    ) -> DataFrame:
        """Return the checks' verdicts on staged rows. For ``partners``, see ``RuleBook.evaluate``."""
        verdict_dfs = [
            (
                self._row_local(df, group)
                if any(check.is_row_local for check in group)
                else self._joined(df, group, materialize_list, partners is not None)
            )
            for group in self._by_scan(checks)
        ]
        if verdict_dfs:
            return union_all(verdict_dfs)
        partner_field = (
            f", partner {self._table(partners).schema.simpleString()}"
            if partners
            else ""
        )
        return local_table(self.spark, [], _VERDICT_SCHEMA + partner_field)

    def _by_scan(self, checks: Sequence[Check]) -> list[list[Check]]:
        """Group checks that have the same FROM clause, so that each group scans the rows once."""
        groups, checks_by_join = [], defaultdict(list)
        for check in checks:
            if check.is_row_local or self._reads_short_lists(check):
                checks_by_join[check.join_table, check.keys.equalities].append(check)
            else:
                groups.append([check])
        for group in checks_by_join.values():
            cells = {name for check in group for name in check.cells}
            unique_ignoring_case = len({name.lower() for name in cells}) == len(cells)
            groups += [group] if unique_ignoring_case else [[check] for check in group]
        return groups

    def _reads_short_lists(self, check: Check) -> bool:
        """Return whether a check reads only broadcastable lookups and needs no separate query.

        Any other check would shuffle the rows and cells of its entire group.
        """
        if not check.tables or check.lists or check.keys.errors:
            return False
        return all(
            name not in self.targets and is_broadcastable(self.lookups[name])
            for name in check.tables
        )

    def _row_local(self, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
        tables = {name: self._table(name) for check in checks for name in check.tables}
        query = f"SELECT _subject, {_states_expr(checks)} FROM _subjects o"
        failures_df = _explode_failed_checks(
            self._sql(query, tables | {"_subjects": _subjects(df, checks)})
        )
        verdict_exprs = _rule_id_expr(checks), "1L AS pairs", "state = 2 AS raised"
        return failures_df.selectExpr("_subject.*", *verdict_exprs)

    def _joined(
        self,
        df: DataFrame,
        checks: Sequence[Check],
        materialize_list: ListMaterializer,
        include_partners: bool,
    ) -> DataFrame:
        df = df.filter(" OR ".join(check.applies for check in checks))
        tables = {}
        for check in checks:
            tables |= self._tables(check, materialize_list)
        # A check that reads a target table is always alone in its group.
        first_check = checks[0]
        input_cols = [*map(cell_column, first_check.cells)]
        alias_exprs = _alias_cell_columns(first_check.cells)
        if first_check.growing:
            input_cols.append("position")
            alias_exprs.append(f"position AS {POSITION_COLUMN}")
        if input_cols and any(name in self.targets for name in first_check.tables):
            # Evaluate once per distinct input so that a frequent value does not skew the join.
            subject_exprs = (
                f"struct({', '.join(input_cols)}) AS _subject",
                "true AS _applies_0",
            )
            subjects_df = (
                df.select(*input_cols)
                .distinct()
                .selectExpr(*subject_exprs, *alias_exprs)
            )
            failures_df = join_aggregates(
                df,
                self._ask(subjects_df, checks, tables, include_partners),
                input_cols,
                "inner",
            )
        else:
            failures_df = self._ask(
                _subjects(df, checks), checks, tables, include_partners
            )
        columns = ["upload_id", "row_no", "row_id", _rule_id_expr(checks)]
        return failures_df.selectExpr(
            *columns, "pairs", "raised", *(["partner"] if include_partners else [])
        )

    def _ask(
        self,
        subjects_df: DataFrame,
        checks: Sequence[Check],
        tables: dict[str, DataFrame],
        include_partners: bool,
    ) -> DataFrame:
        """Return the fields of each ``_subject`` with each ``_check`` that fails or raises on it."""
        first_check = checks[0]
        # The guard is always true, but stops Spark from optimising away the CASE of a check that
        # applies to every subject.
        states = _states_expr(checks, f"hash(_subject) <= {2**31 - 1}")
        partner_expr = ", struct(t.*) AS partner" if include_partners else ""
        query = f"SELECT _subject, {states}{partner_expr} FROM {_join_clause(first_check, '_subjects')}"
        if first_check.keys.errors:
            error_query = f"SELECT _subject, array(2){', NULL' * include_partners} FROM _subjects o"
            query += (
                f" UNION ALL {error_query} WHERE {' OR '.join(first_check.keys.errors)}"
            )
        failures_df = _explode_failed_checks(
            self._sql(query, tables | {"_subjects": subjects_df})
        )
        if first_check.join_table is None or include_partners:
            failures_df = failures_df.selectExpr(
                "* EXCEPT (state)", "1L AS pairs", "state = 2 AS raised"
            )
        else:
            aggregates = expr("count(*) AS pairs"), expr("max(state) = 2 AS raised")
            failures_df = failures_df.groupBy("_subject", "_check").agg(*aggregates)
        return failures_df.selectExpr("_subject.*", "* EXCEPT (_subject)")

    def _table(self, name: str) -> DataFrame:
        return (self.targets if name in self.targets else self.lookups)[name]

    def _tables(
        self, check: Check, materialize_list: ListMaterializer = lambda query, df: df
    ) -> dict[str, DataFrame]:
        tables = {name: self._table(name) for name in check.tables}
        for name in check.growing:
            if SINCE_COLUMN not in tables[name].columns:
                tables[name] = tables[name].selectExpr("*", f"0L AS {SINCE_COLUMN}")
        for index, query in enumerate(check.lists):
            df = self._sql(query, tables)
            tables[f"_list_{index}"] = materialize_list(
                ";".join(check.lists[: index + 1]), df
            )
        return tables

    def _sql(self, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build a query with the tables bound as CTEs, leaving no temp views in the session."""
        if not tables:
            return self.spark.sql(query)
        table_args = {f"table_{i}": table for i, table in enumerate(tables.values())}
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(tables, table_args, strict=True)
        )
        escaped = query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} {escaped}", **table_args)


def _subjects(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Select each staged row's identifiers, input cells and an applicability flag per check."""
    return df.selectExpr(
        _ROW_STRUCT,
        *(f"{check.applies} AS _applies_{i}" for i, check in enumerate(checks)),
        *_alias_cell_columns({name for check in checks for name in check.cells}),
    )


def _states_expr(checks: Sequence[Check], guard: str = "true") -> str:
    # Spark does not share subexpressions between CASE branches, so none runs outside its guard.
    case_exprs = (
        f"CASE WHEN _applies_{i} AND {guard} THEN {conditions.safe_condition_state(check.condition)} END"
        for i, check in enumerate(checks)
    )
    return f"array({', '.join(case_exprs)}) AS states"


def _explode_failed_checks(df: DataFrame) -> DataFrame:
    """Explode ``states`` into one row per ``_check`` that failed or raised, with its ``state``."""
    # A filter would be pushed down with a copy of the conditions, duplicating their joins.
    explode_expr = (
        "posexplode(if(array_max(states) > 0, states, NULL)) AS (_check, state)"
    )
    return df.selectExpr("* EXCEPT (states)", explode_expr).filter("state > 0")


def _rule_id_expr(checks: Sequence[Check]) -> str:
    return f"array({', '.join(f'{check.rule.rule_id}L' for check in checks)})[_check] AS rule_id"


def _alias_cell_columns(names: Iterable[str]) -> list[str]:
    return [f"{cell_column(name)} AS {quoted(name)}" for name in sorted(names)]


def _sample_row_sql(check: Check) -> str:
    """Build a single-row subquery with the columns available to a check."""
    columns = [f"string(NULL) AS {quoted(name)}" for name in check.cells]
    columns.append(f"0L AS {POSITION_COLUMN if check.growing else '_nothing'}")
    return f"(SELECT {', '.join(columns)})"


def _join_clause(check: Check, source_sql: str) -> str:
    if check.join_table is None:
        return f"{source_sql} o"
    predicates = ["true", *check.keys.equalities]
    if check.join_table in check.growing:
        predicates.append(f"t.{SINCE_COLUMN} < {POSITION_COLUMN}")
    return f"{source_sql} o JOIN {quoted(check.join_table)} t ON {' AND '.join(predicates)}"
