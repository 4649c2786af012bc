"""Ordered per-key windows that stay parallel under key skew.

A plain window sends all rows for a key to one task. Here a skewed key is split into consecutive
slices, each with its own window. A small summary links each slice to the preceding ones: their
last few rows for a lookback, or their totals for a running aggregate. Other keys are not split
and need a single shuffle, as with a plain window.

Slice boundaries come from a bounded sample and are embedded in the plan as literals. They only
affect load balancing. Results are exact for any boundaries, even when tasks are retried.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from swipewatch.functions.ordering import count_up_to, nulls_last
from swipewatch.operators.joins import union_all
from swipewatch.session import materialize, empty_dataframe

MIN_SLICE_ROWS_SETTING = "spark.swipewatch.minSliceRows"
MIN_SLICE_ROWS = 20_000
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 24

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class SequenceSpec:
    """Per-key sort order (ascending, nulls last) and slice boundaries for skewed keys.

    ``slice_number`` is null for rows of unsplit keys, and None if no key is split. ``has_pile``
    is true if the sample shows more rows tied in the sort order than fit in one slice.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column
    slice_number: Column | None = None
    has_pile: bool = False

    @classmethod
    def plan(
        cls, reference: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SequenceSpec:
        """Choose slice boundaries from a sample of ``reference``.

        ``reference`` only needs the same distribution as the rows to be processed, so a stored
        table can be sampled instead of rows that are expensive to derive from it.
        """
        return cls.plan_several(reference, keys, [order])[0]

    @classmethod
    def plan_several(
        cls, reference: DataFrame, keys: Sequence[str], orders: Sequence[Sequence[str]]
    ) -> list[SequenceSpec]:
        """Choose slice boundaries for multiple sort orders of the same keys from one sample."""
        key_hash = F.xxhash64(*keys)
        sort_keys = [
            F.struct(key_hash.alias("_key"), *nulls_last(order)) for order in orders
        ]
        sample = _sample_for_slicing(reference).select(sort_keys)
        sample_rows = sample.collect()

        def build_spec(index: int) -> SequenceSpec:
            bounds, has_many_ties = _choose_slice_boundaries(
                [row[index] for row in sample_rows]
            )
            if not bounds:
                return cls(tuple(keys), tuple(orders[index]), F.lit(False))
            encoded = F.lit(
                json.dumps([bound.asDict() for bound in bounds], default=str)
            )
            sorted_bounds = F.sort_array(
                F.from_json(encoded, ArrayType(sample.schema[index].dataType))
            )
            is_skewed = key_hash.isin(sorted({bound["_key"] for bound in bounds}))
            slice_id = F.when(
                is_skewed, count_up_to(sorted_bounds, len(bounds), sort_keys[index])
            )
            return cls(
                tuple(keys), tuple(orders[index]), is_skewed, slice_id, has_many_ties
            )

        return [build_spec(index) for index in range(len(orders))]

    def then_by(self, *columns: str) -> SequenceSpec:
        """Append tiebreaker columns, which need not exist in the sampled DataFrame."""
        return replace(self, order=(*self.order, *columns))

    def within(self, *columns: str) -> SequenceSpec:
        """Partition the sequences by additional columns."""
        return replace(self, keys=(*self.keys, *columns))

    def with_copies(self, rows: DataFrame) -> DataFrame:
        """Add ``copies``, the number of identical input rows that each output row represents.

        Identical rows cannot be split across slices, so they are pre-aggregated if the sample
        shows too many ties. Otherwise that shuffle is skipped and ``copies`` is 1.
        """
        if self.has_pile:
            return rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
        return rows.withColumn("copies", F.lit(1))

    def with_previous(
        self, rows: DataFrame, columns: Sequence[str], depth: int = 1
    ) -> DataFrame:
        """Add the preceding rows as struct columns ``previous_1`` to ``previous_<depth>``."""
        return self.look_around(
            rows, lambda window: lag_columns(window, columns, depth), depth
        )

    def look_around(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        back: int,
        ahead: int = 0,
    ) -> DataFrame:
        """Add window columns that read at most ``back`` preceding and ``ahead`` following rows."""
        if self.slice_number is None:
            return rows.withColumns(build_columns(self._window()))
        sliced = self._sliced(rows)
        overlap_rows = [
            self._rows_beside_slices(sliced.filter(self.is_cut), depth, reverse)
            for depth, reverse in ((back, False), (ahead, True))
            if depth
        ]
        return (
            union_all([sliced.withColumn("_own", F.lit(True)), *overlap_rows])
            .withColumns(build_columns(self._window("_slice")))
            .filter("_own")
            .drop("_slice", "_own")
        )

    def where_previous(
        self, rows: DataFrame, columns: Sequence[str], condition: Column, depth: int = 1
    ) -> DataFrame:
        """Return the rows of ``with_previous`` that satisfy ``condition``."""

        def with_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(lag_columns(window, columns, depth))

        return self.find(rows, with_lags, condition, depth)

    def find(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        condition: Column,
        back: int,
        ahead: int = 0,
    ) -> DataFrame:
        """Add window columns with ``transform`` and return the rows that satisfy ``condition``.

        The columns may read at most ``back`` preceding and ``ahead`` following rows. Unlike
        ``look_around``, this materializes only the matches and the rows near slice boundaries.
        The boundary rows are then re-evaluated in a window that spans the slices.
        """
        if self.slice_number is None:
            return transform(rows, self._window()).filter(condition)
        window = self._window("_slice")
        position = F.col("_place")
        margin = back + ahead

        def is_near_boundary(n_first: int, n_last: int) -> Column:
            is_last = F.lead("_slice", n_last).over(window).isNull()
            return F.isnotnull("_slice") & (
                (F.row_number().over(window) <= n_first) | is_last
            )

        helper_cols = {
            "_place": F.row_number().over(window),
            "_looks_out": is_near_boundary(back, ahead),
            "_in_sight": is_near_boundary(margin, margin),
        }
        local = transform(
            rows.withColumn("_slice", self.slice_number), window
        ).withColumns(helper_cols)
        candidates = materialize(
            local.filter(condition | F.col("_in_sight")).drop("_in_sight"), "matches"
        )

        position_spec = replace(self, order=("_slice", "_place"))
        skewed = candidates.select(
            *rows.columns, *position_spec.order, "_looks_out"
        ).filter(F.isnotnull("_slice"))
        reverse_rank = F.row_number().over(
            position_spec._window("_slice", reverse=True)
        )
        tail_rows = (
            skewed.filter(position > margin)
            .withColumn("_rank", reverse_rank)
            .filter(F.col("_rank") <= margin)
        )
        boundary_rows = skewed.filter(position <= margin).union(tail_rows.drop("_rank"))
        cross_slice = transform(boundary_rows, position_spec._window()).filter(
            "_looks_out"
        )
        combined = candidates.filter("NOT _looks_out").unionByName(cross_slice)
        return combined.filter(condition).drop("_slice", *helper_cols)

    def with_running_sums(
        self, rows: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add per-key running sums of non-null ``values``, including the current row."""
        return self._accumulate(
            rows,
            values,
            F.sum,
            Window.currentRow,
            combine=lambda local_sum, prior_sum: local_sum
            + F.coalesce(prior_sum, F.lit(0)),
        )

    def with_position(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.with_running_sums(rows, {name: F.lit(1)})

    def with_earlier_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the per-key running maximum of ``value``, excluding the current row."""
        return self._accumulate(rows, {name: value}, F.max, -1, combine=F.greatest)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` and materialize the rows so that slice summaries do not recompute them."""
        return materialize(rows.withColumn("_slice", self.slice_number), "slices")

    def _window(self, *partition_cols: str, reverse: bool = False) -> WindowSpec:
        direction = F.desc_nulls_first if reverse else F.asc_nulls_last
        return Window.partitionBy(*self.keys, *partition_cols).orderBy(
            *map(direction, self.order)
        )

    def _rows_beside_slices(
        self, sliced: DataFrame, depth: int, reverse: bool
    ) -> DataFrame:
        """Return the ``depth`` rows before each slice (after, if ``reverse``), reassigned to it.

        Spark applies the rank limit before the shuffle. That leaves ``depth`` rows per slice,
        few enough to sort per key, which also handles short or empty slices.
        """
        boundary_window = self._window("_slice", reverse=not reverse)
        key_window = self._window(reverse=reverse)
        row = F.struct(*sliced.drop("_slice").columns)
        return (
            sliced.withColumn("_rank", F.row_number().over(boundary_window))
            .filter(F.col("_rank") <= depth)
            .select(
                "_slice",
                F.lag("_slice").over(key_window).alias("_other_slice"),
                F.collect_list(row)
                .over(key_window.rowsBetween(-depth, -1))
                .alias("_beside"),
            )
            .filter(F.col("_slice") != F.col("_other_slice"))
            .select(F.inline("_beside"), "_slice")
        )

    def _accumulate(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        aggregate: Aggregate,
        frame_end: int,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Run ``aggregate`` within each slice and ``combine`` it with that of earlier slices."""

        def build_running_columns(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: aggregate(value).over(frame) for name, value in values.items()
            }

        if self.slice_number is None:
            return rows.withColumns(build_running_columns(self._window()))

        sliced = self._sliced(rows)
        # Structs compare null fields as equal, which makes the join null-safe.
        join_key = F.struct(*self.keys, "_slice")
        prior_window = Window.partitionBy(*self.keys).orderBy("_slice")
        prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
        totals = [
            aggregate(F.col(name)).over(prior_window).alias(name) for name in values
        ]
        prior_totals = (
            sliced.filter(self.is_cut)
            .groupBy(*self.keys, "_slice")
            .agg(*[aggregate(value).alias(name) for name, value in values.items()])
            .select(join_key.alias("_place"), F.struct(*totals).alias("_carried"))
        )
        # There is one row per slice of a split key, so MAX_SLICES bounds the broadcast size.
        return (
            sliced.withColumns(build_running_columns(self._window("_slice")))
            .join(F.broadcast(prior_totals), join_key == F.col("_place"), "left")
            .withColumns(
                {name: combine(F.col(name), F.col("_carried")[name]) for name in values}
            )
            .drop("_slice", "_place", "_carried")
        )


def lag_columns(
    window: WindowSpec, columns: Sequence[str], depth: int
) -> dict[str, Column]:
    """Build the lagged struct columns ``previous_1`` to ``previous_<depth>``."""
    row = F.struct(*columns)
    return {
        f"previous_{back}": F.lag(row, back).over(window)
        for back in range(1, depth + 1)
    }


def previous(column: str, back: int = 1) -> Column:
    """Return ``column`` at lag ``back``, as added by ``with_previous``; 0 is the current row."""
    return F.col(f"previous_{back}.{column}") if back else F.col(column)


def _sample_for_slicing(rows: DataFrame) -> DataFrame:
    """Sample about SAMPLES_PER_SLICE rows per planned slice, for at most MAX_SLICES slices."""
    spark = rows.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    n_rows = rows.count()
    rows_per_slice = max(
        n_rows / min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES),
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
    )
    if n_rows < 2 * rows_per_slice:
        return empty_dataframe(spark, rows.schema)
    return rows.sample(min(SAMPLES_PER_SLICE / rows_per_slice, 1.0), seed=0)


def _choose_slice_boundaries(sample: list[Row]) -> tuple[list[Row], bool]:
    """Return evenly spaced boundaries for keys filling 2+ slices, and whether ties fill a slice."""
    bounds: list[Row] = []
    has_many_ties = False
    for _, key_rows in groupby(sorted(sample), key=lambda row: row["_key"]):
        sort_keys = list(key_rows)
        starts = sort_keys[::SAMPLES_PER_SLICE]
        bounds += starts[1 : len(sort_keys) // SAMPLES_PER_SLICE]
        has_many_ties |= any(
            start == next_start for start, next_start in pairwise(starts)
        )
    return bounds, has_many_ties
