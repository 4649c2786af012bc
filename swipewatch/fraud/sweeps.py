"""Run a parameter sweep for a rule in a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SweepSetting = tuple[Mapping[str, int], Column]


def count_alerts(
    df: DataFrame, settings: Sequence[SweepSetting], count_name: str
) -> DataFrame:
    """Return one row per setting with its counts of alerts and affected cards, or 0 if none.

    Each setting pairs parameter values, which become output columns, with an alert condition.
    """
    count_columns = [f"alerts_{index}" for index in range(len(settings))]
    conditions = [condition for _, condition in settings]
    card_counts = (
        df.filter(reduce(or_, conditions))
        .groupBy("card_num")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for condition, name in zip(conditions, count_columns, strict=True)
            ]
        )
    )
    summaries = [
        F.struct(
            *[F.lit(value).alias(parameter) for parameter, value in parameters.items()],
            F.coalesce(F.sum(count_column), F.lit(0)).alias(count_name),
            F.count_if(F.col(count_column) > 0).alias("n_cards"),
        )
        for (parameters, _), count_column in zip(settings, count_columns, strict=True)
    ]
    return card_counts.agg(F.array(*summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )
