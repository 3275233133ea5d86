"""Parse, inspect and rewrite rule conditions using Spark's SQL parser."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import SparkSession

from loadgate.functions.sqltext import quoted

# The queue position at which a row was inserted into a table being loaded (0 for existing rows),
# and the position of the upload being validated.
SINCE_COLUMN = "_since"
POSITION_COLUMN = "_position"

SUBQUERY_NODE_TYPES = ("ListQuery", "Exists", "ScalarSubquery")

_NAME_ACCESSORS = {
    "UnresolvedRelation": "multipartIdentifier",
    "UnresolvedAttribute": "nameParts",
    "UnresolvedFunction": "nameParts",
}
_NON_CODE_PATTERN = r"`[^`]*`|\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|--[^\n]*|/\*.*?\*/"
_QUOTED_OR_COMMENT = re.compile(
    rf'{_NON_CODE_PATTERN}|\b[rR]"[^"]*"|"(?:[^"\\]|\\.)*"', re.DOTALL
)
_QUOTED_NAME = re.compile(rf'{_NON_CODE_PATTERN}|"((?:[^"]|"")*)"', re.DOTALL)


@dataclass(frozen=True, eq=False)
class Node:
    """An AST node of a parsed condition, with its Catalyst class and its span in ``source``."""

    kind: str
    name: tuple[str, ...]
    children: tuple["Node", ...]
    source: str
    start: int
    end: int

    @property
    def text(self) -> str:
        return self.rewritten(lambda node: None)

    def find(self, *kinds: str) -> list["Node"]:
        """Return all nodes of the given kinds in this subtree, including its root."""
        self_match = [self] if self.kind in kinds else []
        return self_match + [
            node for child in self.children for node in child.find(*kinds)
        ]

    def rewritten(self, rewrite: Callable[["Node"], str | None]) -> str:
        """Return the SQL, replacing the outermost nodes for which ``rewrite`` returns a string."""
        parts = ["(" * self._opened_before]
        offset = self.start
        for node, text in sorted(
            self._changes(rewrite), key=lambda change: change[0].start
        ):
            parts += [
                self.source[offset : node.start],
                f" {text} ",
                ")" * node._opened_before,
            ]
            offset = node.end
        return "".join([*parts, self.source[offset : self.end]])

    def _changes(
        self, rewrite: Callable[["Node"], str | None]
    ) -> list[tuple["Node", str]]:
        if (text := rewrite(self)) is not None:
            return [(self, text)]
        return [change for child in self.children for change in child._changes(rewrite)]

    @property
    def _opened_before(self) -> int:
        """The number of unmatched closing parentheses. Spark starts ``(a, b) IN ...`` at ``a``."""
        masked_sql = _mask_quotes_and_comments(self.source[self.start : self.end])
        return masked_sql.count(")") - masked_sql.count("(")


def _parse_expression(condition: str):
    parser = SparkSession.active()._jsparkSession.sessionState().sqlParser()
    return parser.parseExpression(condition)


@lru_cache(maxsize=4096)
def has_subquery(condition: str) -> bool:
    """Check for a subquery. Like ``parse``, raise ``ParseException`` unless given one expression."""
    expressions = SparkSession.active()._jvm.org.apache.spark.sql.catalyst.expressions
    return expressions.SubqueryExpression.hasSubquery(_parse_expression(condition))


@lru_cache(maxsize=4096)
def parse(condition: str) -> Node:
    return _build_node(_parse_expression(condition), condition, is_plan=False)


def _build_node(jvm_node, source: str, is_plan: bool) -> Node:
    def to_list(seq) -> list:
        return [seq.apply(i) for i in range(seq.size())]

    kind = jvm_node.nodeName()
    origin = jvm_node.origin()
    children = [
        _build_node(child, source, is_plan) for child in to_list(jvm_node.children())
    ]
    if kind in SUBQUERY_NODE_TYPES:
        children.append(_build_node(jvm_node.plan(), source, is_plan=True))
    elif kind == "UnresolvedWith":
        children += [
            _build_node(child, source, is_plan=True)
            for child in to_list(jvm_node.innerChildren())
        ]
    elif is_plan:
        children += [
            _build_node(child, source, is_plan=False)
            for child in to_list(jvm_node.expressions())
        ]

    name = (
        to_list(getattr(jvm_node, _NAME_ACCESSORS[kind])())
        if kind in _NAME_ACCESSORS
        else []
    )
    if kind == "SubqueryAlias":
        name = [jvm_node.alias()]
    spans = [(child.start, child.end) for child in children if child.source is source]
    if kind == "Exists":
        spans = [_find_exists_span(source, children[-1].start)]
    # Literals such as TRUE are singletons whose origin points to the first SQL text that used them.
    elif (start_index := origin.startIndex()).isDefined() and origin.sqlText().contains(
        source
    ):
        spans.append((start_index.get(), origin.stopIndex().get() + 1))
    if not spans:
        text = "" if is_plan else jvm_node.sql()
        return Node(kind, (), (), text, 0, len(text))
    starts, ends = zip(*spans)
    return Node(kind, tuple(name), tuple(children), source, min(starts), max(ends))


def _find_exists_span(source: str, query_start: int) -> tuple[int, int]:
    """Derive the span of an EXISTS from its subquery's position, as Spark doesn't record one."""
    masked_sql = _mask_quotes_and_comments(source)
    *_, opening = re.finditer(r"(?i)\bexists\s*\(", masked_sql[:query_start])
    depths = accumulate(
        (char == "(") - (char == ")") for char in masked_sql[opening.end() :]
    )
    return opening.start(), opening.end() + list(depths).index(-1) + 1


def _mask_quotes_and_comments(text: str) -> str:
    """Replace quoted text and comments with spaces, preserving offsets."""
    return _QUOTED_OR_COMMENT.sub(lambda match: " " * len(match[0]), text)


def convert_quoted_identifiers(condition: str) -> str:
    """Convert standard SQL double-quoted identifiers in a condition to Spark syntax."""
    return _QUOTED_NAME.sub(
        lambda match: (
            match[0] if match[1] is None else quoted(match[1].replace('""', '"'))
        ),
        condition,
    )


def find_referenced_columns(condition: str, columns: Iterable[str]) -> tuple[str, ...]:
    """Return the columns that the condition may reference. May include false positives."""
    if "*" in _mask_quotes_and_comments(condition):
        return tuple(columns)
    patterns = {
        name: rf"(?<!\w){re.escape(name.replace('`', '``'))}(?!\w)" for name in columns
    }
    return tuple(
        name for name in patterns if re.search(patterns[name], condition, re.IGNORECASE)
    )


def iter_implied_predicates(node: Node, outcome: bool) -> Iterator[tuple[Node, bool]]:
    """Yield each sub-predicate with the value it needs for ``node`` to evaluate to ``outcome``."""
    if node.kind == "Not":
        yield from iter_implied_predicates(node.children[0], not outcome)
    elif node.kind == ("And" if outcome else "Or"):
        for child in node.children:
            yield from iter_implied_predicates(child, outcome)
    else:
        yield node, outcome


def cannot_raise(condition: str) -> bool:
    """Check whether the condition uses only null checks, type checks and string comparisons."""
    safe_kinds = "IsNull IsNotNull In EqualTo LessThan LessThanOrEqual GreaterThan GreaterThanOrEqual"

    def is_string(node: Node) -> bool:
        return (
            node.kind == "UnresolvedAttribute"
            or node.kind == "Literal"
            and node.text[:1] == "'"
        )

    def is_safe(node: Node) -> bool:
        if node.kind in ("And", "Or", "Not"):
            return all(map(is_safe, node.children))
        is_safe_operator = node.kind in safe_kinds.split() or node.name == ("is_type",)
        return is_safe_operator and all(map(is_string, node.children))

    return is_safe(parse(condition))


def safe_condition_state(condition: str) -> str:
    """Evaluate a condition to 0 if it passes, 1 if it is false and 2 if it raises an error.

    SQL has no general TRY, but ``try_to_binary`` returns null on any error in its argument.
    """
    return f"coalesce(length(try_to_binary(if(NOT (\n{condition}\n), '00', ''), 'hex')), 2)"


def raises(expr: str) -> str:
    """Check whether evaluating an expression raises an error."""
    return f"({safe_condition_state(f'xxhash64({expr}) = 0')} = 2)"


def try_or_null(expr: str) -> str:
    """Evaluate an expression, returning null if it raises an error."""
    return f"if({raises(expr)}, NULL, {expr})"
