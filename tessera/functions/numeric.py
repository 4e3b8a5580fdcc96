"""Money, rate and truncation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
# Exact type for summing measurements before an exact division.
EXACT_SUM = "decimal(38,10)"


def cents(c: Column) -> Column:
    """A dollar amount as an exact decimal with cents."""
    return c.cast(MONEY)


def rate_per_minute(amount: Column, seconds: Column) -> Column:
    """amount / (seconds / 60) as double; 0.0 when seconds is 0."""
    return F.when(seconds == 0, F.lit(0.0)).otherwise(
        amount.cast("double") / (seconds.cast("double") / F.lit(60.0))
    )


def truncated_mean2(total_col: str, n_col: str) -> Column:
    """total / n cut toward zero to two decimals, exactly, as decimal(28,2); null when n is 0.

    ``total_col`` names an exact decimal sum and ``n_col`` a count. Integral
    division of 100·total by n truncates toward zero with no floating-point
    rounding, so 14.0 stays 14.00 and -1.239 gives -1.23.
    """
    return F.expr(
        f"CASE WHEN {n_col} > 0 THEN CAST(CAST((`{total_col}` * 100) div `{n_col}` AS DECIMAL(28,0)) / 100 "
        f"AS DECIMAL(28,2)) END"
    )


def float_truncate2(m: Column) -> Column:
    """m - (m mod 0.01) in double precision: the legacy cut, which can lose a hundredth."""
    return m - (m % F.lit(0.01))
