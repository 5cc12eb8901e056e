"""Skew-resistant ordered windows.

`Window.partitionBy("symbol")` sends all of a symbol's ticks to one task. A `Series` instead
range-partitions by `(symbol, time)` into equal slices, one task each, with identical results:

* bounded frames work because adjacent slices overlap by the number of rows the frame needs;
* running aggregates work because each slice merges in the partial aggregates of earlier slices.

Either way the rows are shuffled once. Small inputs are not sliced and use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from tickflow.functions.exact import column
from tickflow.plans.cuts import (
    OWNED_COLUMN,
    SLICE_COLUMN,
    SliceBoundaries,
    choose_slice_boundaries,
)
from tickflow.plans.lookups import join_null_safe
from tickflow.plans.scratch import materialize

POSITION_COLUMN = "position"
_TIEBREAKER_COLUMN = "_tie"


class MergeableAggregate(NamedTuple):
    """An aggregate of the non-null `value`s that can be computed per slice and merged."""

    value: Column
    # Aggregates ordered rows, and also the ordered partial results of whole slices.
    aggregate: Callable[[Column], Column]
    # Computes a slice's partial result from its unordered rows, given their sort key.
    summarise: Callable[[Column, Column], Column]
    # Merges a slice's result with that of the other slices; either may be null.
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        column(value), F.sum, lambda v, _: F.sum(v), lambda a, b: coalesce(a + b, a, b)
    )


def max_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(column(value), F.max, lambda v, _: F.max(v), greatest)


def latest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        column(value),
        lambda v: last(v, ignorenulls=True),
        lambda v, key: max_by(v, when(v.isNotNull(), key)),
        coalesce,
    )


class FrameExtent(Enum):
    """The upper bound of a running aggregate's window frame."""

    PRECEDING = auto()
    CURRENT = auto()
    # Includes all rows tied with the current row in sort order, so they share one value.
    TIES = auto()


@dataclass(frozen=True)
class Series:
    """Rows grouped `by` some columns and sorted in `order` (ascending, nulls first) in each group.

    Compute window columns over `window` on `rows`, then filter to the `owned` rows. The rest are
    overlap rows, replicated from an adjacent slice only to complete the window frames.
    """

    source: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        behind: int = 0,
        ahead: int = 0,
    ) -> Self:
        """Slice `df` for window frames of up to `behind` preceding and `ahead` following rows.

        The input is counted and sampled before the shuffle, so materialize it first if expensive.
        """
        row_count = df.count()
        boundaries = choose_slice_boundaries(df, row_count, by, order, behind, ahead)
        if boundaries and boundaries.has_heavy_key:
            # Materialize the IDs so they are stable across the sample, the shuffle and retries.
            df = materialize(
                df.withColumn(_TIEBREAKER_COLUMN, monotonically_increasing_id()),
                "numbered",
            )
            boundaries = choose_slice_boundaries(
                df, row_count, by, [*order, _TIEBREAKER_COLUMN], behind, ahead
            )
        source = (
            boundaries.assign(df)
            if boundaries
            else df.selectExpr("*", f"0 {SLICE_COLUMN}", f"true {OWNED_COLUMN}")
        )
        return cls(source, tuple(by), tuple(order), boundaries)

    @property
    def splits_groups(self) -> bool:
        """Whether any group spans more than one slice."""
        return self.cuts is not None and any(self.cuts.splits)

    @property
    def _full_order(self) -> tuple[str, ...]:
        return (
            (*self.order, _TIEBREAKER_COLUMN)
            if _TIEBREAKER_COLUMN in self.source.columns
            else self.order
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, repartitioned to one partition per slice."""
        if not self.cuts:
            return self.source
        return self.source.repartitionById(self.cuts.slice_count, SLICE_COLUMN)

    @cached_property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.by, SLICE_COLUMN).orderBy(*self._full_order)

    @property
    def position(self) -> Column:
        """A sequence number that strictly increases within each group, across its slices."""
        return expr(f"shiftleft(bigint({SLICE_COLUMN}), 32)") + row_number().over(
            self.window
        )

    def in_order(self) -> DataFrame:
        """Return `rows` sorted within partitions, for ordered processing without a window."""
        partitioned_df = self.rows if self.cuts else self.rows.repartition(*self.by)
        return partitioned_df.sortWithinPartitions(*self.by, *self._full_order)

    @staticmethod
    def owned(df: DataFrame) -> DataFrame:
        """Drop replicated overlap rows, leaving each input row exactly once."""
        return df.filter(OWNED_COLUMN)

    def annotate(self, **columns: Column) -> DataFrame:
        """Return the input rows with window `columns` added."""
        return self.owned(self.rows.withColumns(columns))

    def narrowed(self, df: DataFrame, *columns: str, store: bool = False) -> Self:
        """Build a series from a subset of owned rows with a `position`, keeping their slices.

        The rows are materialized if a split group needs its partial aggregates merged, or if
        `store` is set. Otherwise they keep their current partitioning.
        """
        projected_df = df.select(
            *self.by, SLICE_COLUMN, OWNED_COLUMN, POSITION_COLUMN, *columns
        )
        if store or self.splits_groups:
            return replace(
                self,
                source=materialize(projected_df, "narrowed"),
                order=(POSITION_COLUMN,),
            )
        return replace(self, source=projected_df, order=(POSITION_COLUMN,), cuts=None)

    def running(
        self,
        reach: FrameExtent,
        extra_columns: dict[str, Column] | None = None,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Return `rows` with running `aggregates` from the start of each group, across slices.

        `extra_columns` holds regular window columns to compute in the same pass.
        """
        start = Window.unboundedPreceding
        current = Window.currentRow
        if reach is FrameExtent.TIES:
            frame = self.window.orderBy(*self.order).rangeBetween(start, current)
        else:
            frame = self.window.rowsBetween(
                start, -1 if reach is FrameExtent.PRECEDING else current
            )
        is_owned = col(OWNED_COLUMN)
        slice_aggregates = {
            name: agg.aggregate(when(is_owned, agg.value)).over(frame)
            for name, agg in aggregates.items()
        }
        df = self.rows.withColumns(slice_aggregates | (extra_columns or {}))
        if self.splits_groups:
            df = self._with_other_slices(df, aggregates, self.by, (start, -1))
            if reach is FrameExtent.TIES and self._full_order != self.order:
                following_bounds = (1, Window.unboundedFollowing)
                df = self._with_other_slices(
                    df, aggregates, self.by + self.order, following_bounds
                )
        return df

    def _with_other_slices(
        self,
        df: DataFrame,
        aggregates: dict[str, MergeableAggregate],
        group_cols: tuple[str, ...],
        bounds: tuple[int, int],
    ) -> DataFrame:
        """Merge in the group's partial aggregates from slices within `bounds` of a row's slice."""
        sort_key = struct(*self._full_order)
        partials_df = (
            self.cuts.split_groups(self.owned(self.source), group_cols)
            .groupBy(*group_cols, SLICE_COLUMN)
            .agg(
                *(
                    agg.summarise(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        slice_window = (
            Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN).rowsBetween(*bounds)
        )
        carryover_df = partials_df.select(
            *group_cols,
            SLICE_COLUMN,
            *(
                agg.aggregate(col(n)).over(slice_window).alias(f"_{n}")
                for n, agg in aggregates.items()
            ),
        )
        # Safe to broadcast: only groups at a boundary remain, so at most two rows per slice.
        joined_df = join_null_safe(
            df, broadcast(carryover_df), [*group_cols, SLICE_COLUMN], "left"
        )
        return joined_df.withColumns(
            {
                name: agg.combine(col(name), col(f"_{name}"))
                for name, agg in aggregates.items()
            }
        ).drop(*(f"_{name}" for name in aggregates))
