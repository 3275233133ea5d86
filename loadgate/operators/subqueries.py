"""Rewrite a SQL condition so that its lookups scale and its errors can be caught per row.

Spark extracts subqueries, join keys and Python UDFs from an expression, moving them outside any
error guard around the condition. It also executes ``NOT IN`` by broadcasting the whole subquery,
and elsewhere turns a null ``IN`` result into false. These nodes, identified by Spark's parser, are
therefore replaced with plain SQL that never raises on its own and defers errors to the condition.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql.types import DataType, StringType

from loadgate.config import DEFAULT_SCHEMA
from loadgate.functions.conditions import (
    POSITION_COLUMN,
    SINCE_COLUMN,
    SUBQUERY_NODE_TYPES,
    Node,
    safe_condition_state,
    raises,
    iter_implied_predicates,
    try_or_null,
)
from loadgate.functions.sqltext import quoted
from loadgate.functions.user import safe_udf_name


class UnknownTableError(LookupError):
    """Raised when a condition references a table that is not available to rules."""


def resolve_table(name: str, table_keys: Collection[str]) -> str:
    """Resolve a case-insensitive table name to its key. The default schema prefix is optional."""
    normalized_name = name.lower().removeprefix(f"{DEFAULT_SCHEMA}.")
    for key in table_keys:
        if key.lower() == normalized_name:
            return key
    raise UnknownTableError(f"The table {name!r} is not available.")


def find_table_references(
    condition: Node, table_keys: Collection[str]
) -> dict[Node, str]:
    """Map each table reference in a condition to its table key, ignoring CTEs."""
    ctes = {
        definition.name[0].lower()
        for clause in condition.find("UnresolvedWith")
        for definition in clause.children[1:]
    }
    names = {node: ".".join(node.name) for node in condition.find("UnresolvedRelation")}
    return {
        node: resolve_table(name, table_keys)
        for node, name in names.items()
        if name.lower() not in ctes
    }


def rewrite_table_references(node: Node, tables: dict[Node, str]) -> str:
    """Return the node's SQL with table names replaced by their keys and no other changes."""
    return node.rewritten(lambda child: _rewrite_table_reference(child, tables))


def _rewrite_table_reference(node: Node, tables: dict[Node, str]) -> str | None:
    table = node.children[0] if node.kind == "SubqueryAlias" else node
    if table not in tables:
        return None
    key, alias = tables[table], node.name[-1]
    return quoted(key) if key == alias else f"{quoted(key)} AS {quoted(alias)}"


@dataclass(frozen=True)
class JoinKeys:
    """Equi-join predicates, and predicates that detect errors in the outer row's join keys."""

    equalities: tuple[str, ...] = ()
    errors: tuple[str, ...] = ()
    are_everything: bool = True


@dataclass(frozen=True)
class _PlainQuery:
    """A subquery of the form ``SELECT items FROM table [alias] [WHERE test]``."""

    items: Sequence[Node]
    table: Node
    alias: str
    test: Node | None

    @staticmethod
    def of(subquery: Node) -> "_PlainQuery | None":
        plan = subquery.children[-1]
        if plan.kind == "Distinct":
            plan = plan.children[0]
        if plan.kind != "Project" or plan.find(
            *SUBQUERY_NODE_TYPES, "WindowExpression"
        ):
            return None
        (source, *items), predicate = plan.children, None
        if source.kind == "Filter":
            source, predicate = source.children
        table = source.children[0] if source.kind == "SubqueryAlias" else source
        if table.kind != "UnresolvedRelation":
            return None
        unaliased = [
            item.children[0] if item.kind.endswith("Alias") else item for item in items
        ]
        return _PlainQuery(unaliased, table, quoted(source.name[-1]), predicate)


@dataclass
class ConditionRewriter:
    """Rewrites the table references, subqueries and UDF calls in a single condition.

    ``types_of`` returns a query's column types, or None if Spark cannot analyse it, and ``rows`` is
    the FROM clause of the rows to validate. A plain subquery under IN or EXISTS reads a ``growing``
    table as of the upload's position; any other read of such a table sets ``is_traced`` to false.
    ``lists`` collects the lookup queries that the rewritten SQL references as ``_list_0`` etc.
    """

    tables: dict[Node, str]
    rows: str
    types_of: Callable[[str], list[DataType] | None]
    python_functions: Collection[str] = ()
    growing: Collection[str] = ()
    lists: list[str] = field(default_factory=list)
    is_traced: bool = True

    def of(self, node: Node) -> str:
        return node.rewritten(self._change)

    def join_keys(self, condition: Node, outcome: bool, source: str) -> JoinKeys:
        """Extract the join keys to ``source`` implied when the condition yields ``outcome``."""
        equalities = []
        errors = []
        predicates = list(iter_implied_predicates(condition, outcome))
        for predicate, expected in predicates:
            operator = {"EqualTo": "=", "EqualNullSafe": "<=>"}.get(predicate.kind)
            if not (operator and expected) or predicate.find(*SUBQUERY_NODE_TYPES):
                continue
            for outer, inner in (predicate.children, reversed(predicate.children)):
                types = self.types_of(f"SELECT {inner.text} FROM {source}")
                if types and self.types_of(f"SELECT {outer.text} FROM {self.rows}"):
                    key_expr, key_errors = self._compared(outer, types[0])
                    equalities.append(f"{key_expr} {operator} ({self.of(inner)})")
                    errors += key_errors
                    break
        return JoinKeys(
            tuple(equalities), tuple(errors), len(equalities) == len(predicates)
        )

    def _change(self, node: Node) -> str | None:
        first_child = node.children[0] if node.children else None
        if table_sql := _rewrite_table_reference(node, self.tables):
            self.is_traced &= self.tables[first_child or node] not in self.growing
            return table_sql
        if node.kind == "Not" and first_child.kind == "InSubquery":
            return f"(NOT {self._membership(first_child)})"
        if node.kind == "InSubquery":
            return self._membership(node)
        if node.kind == "Exists":
            query, errors = self._query(node, may_date=True)
            return _raise_if_any(errors, f"EXISTS {query}")
        if node.kind == "ScalarSubquery":
            return self._single_value(node)
        if (
            node.kind == "UnresolvedFunction"
            and node.name[-1].lower() in self.python_functions
        ):
            return self._call(node)
        return None

    def _source(self, plain: _PlainQuery) -> str:
        return f"{quoted(self.tables[plain.table])} AS {plain.alias}"

    def _compared(
        self, node: Node, other_type: DataType | None
    ) -> tuple[str, list[str]]:
        """Coerce an operand for comparison with ``other_type``; return it and its error checks."""
        expr = f"({self.of(node)})"
        is_string = other_type in (None, StringType())
        if is_string and node.kind in ("UnresolvedAttribute", "Literal"):
            return expr, []
        if not is_string:
            expr = f"coalesce({expr}, CAST(NULL AS {other_type.simpleString()}))"
        return try_or_null(expr), [raises(expr)]

    def _as_written(self, subquery: Node) -> str:
        sql = subquery.rewritten(
            lambda node: None if node is subquery else self._change(node)
        )
        return sql[sql.index("(") :]

    def _is_fixed(self, subquery: Node) -> bool:
        """Return whether a subquery is uncorrelated."""
        sql = rewrite_table_references(subquery, self.tables)
        return bool(self.types_of(f"SELECT 1 FROM {sql[sql.index('(') :]}"))

    def _query(self, subquery: Node, may_date: bool) -> tuple[str, list[str]]:
        """Guard a subquery's predicates except for join keys; return its SQL and error checks."""
        plain = _PlainQuery.of(subquery)
        if plain is None:
            return self._as_written(subquery), []
        source = self._source(plain)
        keys = self.join_keys(plain.test, True, source) if plain.test else JoinKeys()
        predicates = ["true", *keys.equalities]
        errors = list(keys.errors)
        if self.tables[plain.table] in self.growing:
            predicates.append(f"{plain.alias}.{SINCE_COLUMN} < {POSITION_COLUMN}")
            self.is_traced &= may_date
        clauses = f"FROM {source} WHERE {' AND '.join(predicates)}"
        if not keys.are_everything:
            state = safe_condition_state(f"NOT ({self.of(plain.test)})")
            errors.append(f"EXISTS (SELECT 1 {clauses} AND {state} = 2)")
            clauses += f" AND {state} = 1"
        return f"(SELECT {', '.join(map(self.of, plain.items))} {clauses})", errors

    def _single_value(self, subquery: Node) -> str:
        if self._is_fixed(subquery):
            return self._as_written(subquery)
        query, errors = self._query(subquery, may_date=False)
        distinct = "DISTINCT " * (subquery.children[-1].kind == "Distinct")
        from_clause = f"FROM {query} AS _found(_value)"
        multiple_rows = f"(SELECT count({distinct}struct(_value)) {from_clause}) > 1"
        return _raise_if_any(
            [*errors, multiple_rows], f"(SELECT any_value(_value) {from_clause})"
        )

    def _listed(self, subquery: Node, columns: str) -> tuple[str, str | None]:
        """Register an uncorrelated subquery's distinct rows as a lookup.

        Returns the lookup name and the position column for as-of reads. A static lookup needs no
        position (None), so checking that it is non-empty only requires its first row.
        """
        plain = _PlainQuery.of(subquery)
        if plain and self.tables[plain.table] in self.growing:
            items = ", ".join([*map(self.of, plain.items), SINCE_COLUMN])
            predicate = self.of(plain.test) if plain.test else "true"
            query = f"(SELECT {items} FROM {self._source(plain)} WHERE {predicate})"
            position = POSITION_COLUMN
        else:
            query = f"(SELECT *, 0L FROM {self._as_written(subquery)})"
            position = None
        aliased = f"{query} AS _found({columns}, {SINCE_COLUMN})"
        self.lists.append(
            f"SELECT {columns}, min({SINCE_COLUMN}) AS {SINCE_COLUMN} FROM {aliased} GROUP BY ALL"
        )
        return f"_list_{len(self.lists) - 1}", position

    def _membership(self, node: Node) -> str:
        """Rewrite ``IN`` using only equi-joins, preserving three-valued logic.

        The result is true if a subquery row equals the probe in every column. Otherwise it is null
        if there is a row where each column is equal, null in the subquery or null in the probe.
        """
        *operands, subquery = node.children
        names = [f"_value_{i}" for i in range(len(operands))]
        columns, position, errors = ", ".join(names), None, []
        if self._is_fixed(subquery):
            source, position = self._listed(subquery, columns)
            types = self.types_of(self.lists[-1])
        else:
            query, errors = self._query(subquery, may_date=True)
            source = f"{query} AS _found({columns})"
            types = self.types_of(f"SELECT _found.* FROM {self.rows}, LATERAL {source}")
        probes, probe_errors = zip(
            *map(self._compared, operands, types or [None] * len(names))
        )

        def build_match_predicate(match_kinds: Sequence[str]) -> str:
            cases = list(zip(match_kinds, names, probes))
            predicates = [
                f"{name} = {probe}" for kind, name, probe in cases if kind == "equal"
            ]
            predicates += [
                f"{name} IS NULL" for kind, name, _ in cases if kind == "listed null"
            ]
            clauses = f"FROM {source} WHERE {' AND '.join(['true', *predicates])}"
            if position is None:
                exists = f"EXISTS (SELECT 1 {clauses})"
            elif "equal" in match_kinds:
                exists = f"EXISTS (SELECT 1 {clauses} AND {SINCE_COLUMN} < {position})"
            else:
                exists = f"(SELECT min({SINCE_COLUMN}) {clauses}) < {position}"
            null_checks = (
                f"{probe} IS NULL" for kind, _, probe in cases if kind == "probe null"
            )
            return " AND ".join([*null_checks, exists])

        combinations = product(
            ("equal", "listed null", "probe null"), repeat=len(names)
        )
        is_match, *is_unknown = map(build_match_predicate, combinations)
        cases = f"WHEN {is_match} THEN true WHEN {' OR '.join(is_unknown)} THEN NULL ELSE false"
        return _raise_if_any(sum(probe_errors, errors), f"CASE {cases} END")

    def _call(self, node: Node) -> str:
        arguments = [self._compared(child, None) for child in node.children]
        call = f"{safe_udf_name(node.name[-1])}({', '.join(expr for expr, _ in arguments)})"
        errors = [
            error for _, argument_errors in arguments for error in argument_errors
        ]
        return _raise_if_any([*errors, f"{call}.raised"], f"{call}.value")


def _raise_if_any(errors: Sequence[str], expr: str) -> str:
    if not errors:
        return f"({expr})"
    return f"if({' OR '.join(errors)}, raise_error('A part of the condition raised.'), {expr})"
