"""Row numbering, running aggregates and sorted lists that split large groups across tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadgate.operators.joins import join_aggregates
from loadgate.sources.workspace import Workspace

# Maximum number of rows from one group in a single window partition or list.
SLICE_ROWS = 20_000

# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_ROW_BITS = 33


def _with_sort_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_place``, which increases in sort order. It is only stable once materialized."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.selectExpr("*", "monotonically_increasing_id() AS _place")


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, work: Workspace
) -> tuple[DataFrame, int]:
    """Number rows consecutively from 1 in the given order. Return the rows and their count.

    Rows are range-partitioned and numbered per partition; only partition sizes are collected.
    """
    sorted_rows = work.save(_with_sort_position(rows, order), name)
    partition_id = f"int(shiftright(_place, {_ROW_BITS}))"
    sizes = dict(sorted_rows.groupBy(expr(partition_id)).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = f"{partition_offset} + (_place & {(1 << _ROW_BITS) - 1}) AS {name}"
    return sorted_rows.selectExpr("*", row_number).drop("_place"), sum(sizes.values())


@dataclass(frozen=True)
class GroupOrder:
    """A window partitioned by ``key`` and sorted by ``order``, which must be unique within a key.

    Without ``slice_by``, each group is one window partition. With it, groups are split on that
    column, which must be non-decreasing in sort order: each slice is its own window partition,
    and one summary row per slice carries the running values across slices.
    """

    key: Sequence[str]
    order: Sequence[str]
    slice_by: str | None = None
    descending: bool = False

    def reversed(self) -> "GroupOrder":
        return replace(self, descending=not self.descending)

    def look_back(
        self,
        rows: DataFrame,
        totals: Mapping[str, str] | None = None,
        latest: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each row's group.

        ``totals`` maps output columns to expressions to sum; the sum is 0 on the first row.
        ``latest`` maps output columns to expressions whose last non-null value is returned.
        """
        totals, latest = totals or {}, latest or {}
        if self.slice_by is None:
            return rows.selectExpr(
                "*", *self._earlier(self.key, self.order, totals, latest)
            )

        slice_key = [*self.key, self.slice_by]
        last_agg = "min_by" if self.descending else "max_by"
        sort_key = f"struct({', '.join(self.order)})"
        summaries = rows.groupBy(*slice_key).agg(
            *(expr(f"sum({value}) AS {name}") for name, value in totals.items()),
            *(
                expr(
                    f"{last_agg}({value}, if(({value}) IS NULL, NULL, {sort_key})) AS {name}"
                )
                for name, value in latest.items()
            ),
        )
        carryover = summaries.selectExpr(
            *slice_key,
            *self._earlier(
                self.key,
                [self.slice_by],
                {f"_carried_{name}": name for name in totals},
                {f"_carried_{name}": name for name in latest},
            ),
        )
        within_slice = rows.selectExpr(
            "*", *self._earlier(slice_key, self.order, totals, latest)
        )
        combined = {name: expr(f"{name} + _carried_{name}") for name in totals}
        combined |= {
            name: expr(f"coalesce({name}, _carried_{name})") for name in latest
        }
        return (
            join_aggregates(within_slice, carryover, slice_key, "inner")
            .withColumns(combined)
            .drop(*(f"_carried_{name}" for name in combined))
        )

    def _earlier(
        self,
        key: Sequence[str],
        order: Sequence[str],
        totals: Mapping[str, str],
        latest: Mapping[str, str],
    ) -> list[str]:
        direction = "DESC" if self.descending else "ASC"
        window = (
            f"OVER (PARTITION BY {', '.join(key)} "
            f"ORDER BY {', '.join(f'{column} {direction}' for column in order)} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        return [
            *(
                f"coalesce(sum({value}) {window}, 0) AS {name}"
                for name, value in totals.items()
            ),
            *(
                f"last({value}, true) {window} AS {name}"
                for name, value in latest.items()
            ),
        ]


def slice_of(order_expr: str) -> str:
    """Build a ``GroupOrder`` slice id from an integer sort value that is unique within a key."""
    return f"({order_expr} DIV {SLICE_ROWS})"


def compute_over_ordered_groups(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    compute: Callable[[DataFrame, GroupOrder], DataFrame],
    work: Workspace,
    max_group_size: int | None = None,
) -> DataFrame:
    """Run an order-dependent computation on groups of any size.

    Small groups use regular windows. Groups of more than ``SLICE_ROWS`` rows are sorted across
    multiple tasks and use sliced windows. ``max_group_size`` is a known upper bound on group size;
    if it is small enough, hot key detection is skipped.
    """
    unsliced_order = GroupOrder(key, order)
    if max_group_size is not None and max_group_size <= SLICE_ROWS:
        return compute(rows, unsliced_order)
    hot_keys = work.save(
        rows.groupBy(*key).count().filter(f"count > {SLICE_ROWS}"), "hot-groups"
    )
    if hot_keys.isEmpty():
        return compute(rows, unsliced_order)

    hot_keys = hot_keys.drop("count")
    sorted_rows = _with_sort_position(
        join_aggregates(rows, hot_keys, key, "semi"), [*key, *order]
    )
    sliced = sorted_rows.selectExpr(
        "* EXCEPT (_place)", f"{slice_of('_place')} AS _slice"
    )
    sliced = work.save(sliced, "hot-rows")
    return compute(
        join_aggregates(rows, hot_keys, key, "anti"), unsliced_order
    ).unionByName(
        compute(sliced, replace(unsliced_order, slice_by="_slice")).drop("_slice")
    )


def collect_sorted_chunks(
    rows: DataFrame, key: Sequence[str], item_col: str, work: Workspace
) -> DataFrame:
    """Collect each key's non-null items into comma-separated ``items_text``, sorted by code point.

    Each output row is a chunk of at most ``SLICE_ROWS`` items, indexed from 0 by ``piece``.
    """

    def concat_items(items: DataFrame, group: GroupOrder) -> DataFrame:
        list_agg = expr(
            f"listagg({item_col}, ', ') WITHIN GROUP (ORDER BY {item_col}) AS items_text"
        )
        if group.slice_by is None:
            return items.groupBy(*key).agg(list_agg).selectExpr("*", "0 AS piece")
        index = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {group.slice_by}) - 1"
        return (
            items.groupBy(*key, group.slice_by)
            .agg(list_agg)
            .selectExpr("*", f"{index} AS piece")
        )

    items = rows.filter(f"{item_col} IS NOT NULL").select(*key, item_col)
    return compute_over_ordered_groups(items, key, [item_col], concat_items, work)


def concat_chunks(chunks: DataFrame, text: str) -> DataFrame:
    """Concatenate chunks in order, grouping by all other columns. Each text is limited to 2 GB."""
    list_agg = expr(f"listagg({text}, ', ') WITHIN GROUP (ORDER BY piece) AS {text}")
    return chunks.groupBy(*chunks.drop("piece", text).columns).agg(list_agg)
