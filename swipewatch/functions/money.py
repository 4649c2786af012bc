"""Column expressions for transaction results and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.schemas import MONEY_TOTAL, REJECT, SUCCESS


def is_reject() -> Column:
    """Return whether ``oper_result`` equals ``REJECT``, using null-safe equality."""
    return F.col("oper_result").eqNullSafe(REJECT)


def is_success() -> Column:
    """Return whether ``oper_result`` equals ``SUCCESS``, using null-safe equality."""
    return F.col("oper_result").eqNullSafe(SUCCESS)


def as_total(amount: Column) -> Column:
    """Cast a summed amount to the type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)
