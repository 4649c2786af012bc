"""Lookback windows over sequences with late-arriving rows, evaluated for all runs at once.

A late row can land between previously adjacent rows, so a row's predecessors depend on the run.
Recomputing the window for every run would cost O(rows * runs). However, a row is settled once all
its final predecessors have arrived, and one window over the final order covers all settled rows.
Only rows near a gap (a row that has not arrived yet) are evaluated per run, and only for runs in
which their key has an unsettled row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipewatch.operators.sequences import SequenceSpec, lag_columns

# Run sets are bitmasks in a long. Later runs share this bit, which can only produce a superset.
MAX_RUN_BIT = 61


def find_matches_by_run(
    rows: DataFrame,
    spec: SequenceSpec,
    columns: Sequence[str],
    depth: int,
    condition: Column,
    n_runs: int,
) -> DataFrame:
    """Return the rows that satisfy ``condition`` in any run from 0 to ``n_runs - 1``.

    A row is visible from its ``first_run`` onwards. The condition may reference ``columns`` of
    the ``depth`` preceding visible rows, as exposed by ``SequenceSpec.with_previous``.
    A row is returned once per matching period, from ``first_run`` to ``last_run`` inclusive.
    """
    first_run = F.col("first_run")
    run = F.col("_run")
    settled_run = F.col("_settled")
    gap_end_run = F.col("_surrounded")
    is_match = F.col("_matches")

    def with_match_flag(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_cols = lag_columns(window, columns, depth)
        return (
            df.withColumns(lag_cols).withColumn("_matches", condition).drop(*lag_cols)
        )

    def with_gaps(df: DataFrame, window: WindowSpec) -> DataFrame:
        offsets = range(1, depth + 1)
        lag_runs = [F.lag(first_run, offset).over(window) for offset in offsets]
        lead_runs = [F.lead(first_run, offset).over(window) for offset in offsets]
        arrival_cols = {
            "_settled": F.greatest(first_run, *lag_runs),
            "_surrounded": F.greatest(first_run, *lag_runs, *lead_runs),
        }
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        unsettled_mask = F.bit_or(_run_range_mask(first_run, settled_run)).over(
            full_window
        )
        # The window covers only one slice of a split key, so treat it as unsettled in every run.
        unsettled_mask = F.when(spec.is_cut, -1).otherwise(unsettled_mask)
        gap_mask = _run_range_mask(first_run, gap_end_run).bitwiseAND(unsettled_mask)
        return (
            with_match_flag(df, window)
            .withColumns(arrival_cols)
            .withColumn("_gaps", gap_mask)
        )

    # An unsettled row and its predecessors in that run are all within `depth` of a missing row,
    # so only those rows are replicated per run. Settled matches pass through with a null run.
    has_gaps = F.col("_gaps") != 0
    gap_runs = F.when(has_gaps, F.sequence(first_run, gap_end_run - 1))
    settled_marker = F.when(is_match, F.array(F.lit(None).cast("int")))
    runs = F.concat(gap_runs.otherwise(F.array()), settled_marker.otherwise(F.array()))
    replicated = (
        spec.find(rows, with_gaps, has_gaps | is_match, back=depth, ahead=depth)
        .withColumn("_run", F.explode(runs))
        .filter(run.isNull() | (F.col("_gaps").bitwiseAND(_run_bit(run)) != 0))
        .select(*rows.columns, settled_run, run, (-settled_run).alias("_tie"))
    )
    # Preserve the order of tied rows, where the row that settles last sorts first.
    run_spec = spec.within("_run").then_by("_tie")
    period = {
        "first_run": F.coalesce(run, settled_run),
        "last_run": F.coalesce(run, F.lit(n_runs - 1)),
    }
    return (
        run_spec.find(
            replicated,
            with_match_flag,
            run.isNull() | ((run < settled_run) & is_match),
            back=depth,
        )
        .withColumns(period)
        .select(*rows.columns, "last_run")
    )


def _run_bit(run: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.least(run, F.lit(MAX_RUN_BIT))
    )


def _run_range_mask(start: Column, stop: Column) -> Column:
    """Return the bitmask of runs from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(start < stop, 2 * _run_bit(stop - 1) - _run_bit(start)).otherwise(0)
