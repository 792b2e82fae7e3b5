"""Scoring expressions of the normalized-deviation baseline.

Notation: ``m`` is a user's mean rating, ``d`` an item's mean normalized
deviation, ``g`` the global mean and ``n`` an item's rating count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the rating scale.
LOW = 1.0
HIGH = 5.0

# Scores are compared after rounding to this many decimals, so that the
# summation order of a parallel average cannot decide a tie.
TIE_DECIMALS = 9


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def scale(x: Column | str, m: Column | str, lo: float = LOW, hi: float = HIGH) -> Column:
    """Room between ``m`` and the scale end that ``x`` lies towards.

    ``hi - m`` when ``x > m``, ``m - lo`` when ``x < m`` and ``1`` when they
    are equal, which keeps users who always give the same rating from
    dividing by zero.
    """
    x, m = _col(x), _col(m)
    return (
        F.when(x > m, F.lit(hi) - m)
        .when(x < m, m - F.lit(lo))
        .otherwise(F.lit(1.0))
    )


def deviation(r: Column | str, m: Column | str, lo: float = LOW, hi: float = HIGH) -> Column:
    """Normalized deviation ``(r - m) / scale(r, m)``; in [-1, 1] for ratings in range.

    A rating outside the scale can make the divisor zero; under ANSI mode the
    division then fails the job instead of producing an infinity.
    """
    r, m = _col(r), _col(m)
    return (r - m) / scale(r, m, lo, hi)


def baseline_score(m: Column | str, d: Column | str, lo: float = LOW, hi: float = HIGH) -> Column:
    """Baseline prediction ``m + d * scale(m + d, m)``."""
    m, d = _col(m), _col(d)
    return m + d * scale(m + d, m, lo, hi)


def popularity_score(
    score: Column | str,
    n: Column | str,
    max_n: Column | str,
    exponent: float | Column = 0.0625,
    floor: float = LOW,
) -> Column:
    """Shrink a score by relative popularity: ``max(floor, score * (n / max_n) ^ exponent)``."""
    score, n, max_n = _col(score), _col(n), _col(max_n)
    e = exponent if isinstance(exponent, Column) else F.lit(float(exponent))
    return F.greatest(F.lit(floor), score * F.pow(n.cast("double") / max_n.cast("double"), e))


def tie_key(score: Column | str, decimals: int = TIE_DECIMALS) -> Column:
    """Ordering key for scores: equal after rounding means tied."""
    return F.round(_col(score), decimals)
