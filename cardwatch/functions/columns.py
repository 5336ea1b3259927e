"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
HOUR_US = 3_600 * 1_000_000
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US

# Floor applied to every bin or category share before a PSI term is taken.
SHARE_FLOOR = 1e-6

# The seven merchant categories the card feed should carry.
CANONICAL_CATEGORIES = ["grocery", "fuel", "restaurant", "retail", "travel", "electronics", "online"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp (session zone UTC)."""
    return F.unix_micros(col_(ts).cast("timestamp"))


def is_night(ts: str | Column) -> Column:
    """1 for hours 0-5, else 0; null time gives null."""
    return (F.hour(col_(ts)) < 6).cast("int")


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 of the week holding ``ts``, as a date."""
    return F.to_date(F.date_trunc("week", col_(ts)))


def week_number(ts: str | Column, first_ts: str | Column) -> Column:
    """Whole Monday-based weeks from the week of ``first_ts`` to the week of ``ts``.

    Counting days between Mondays keeps weeks consecutive across a year end.
    """
    return F.floor(F.datediff(week_start(ts), week_start(first_ts)) / F.lit(7)).cast("int")


def week_label(ts: str | Column, first_ts: str | Column) -> Column:
    """``week_NN``: the week number zero-padded to at least two digits."""
    return F.format_string("week_%02d", week_number(ts, first_ts))


def floored_share(count: str | Column, total: str | Column) -> Column:
    """``count / total`` raised to at least ``SHARE_FLOOR`` (not renormalised)."""
    return F.greatest(col_(count) / col_(total), F.lit(SHARE_FLOOR))


def psi_term(current_share: str | Column, baseline_share: str | Column) -> Column:
    """One bin's contribution ``(c - r) * ln(c / r)`` to the population stability index."""
    c, r = col_(current_share), col_(baseline_share)
    return (c - r) * F.log(c / r)


def ks_pvalue(d: str | Column, n: str | Column, m: str | Column, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov-Smirnov p-value for statistic ``d`` and sample sizes n, m.

    ``lam = d * sqrt(n m / (n + m))``; p = 1 below lam 0.2, else
    ``2 * sum_{k=1..terms} (-1)^(k-1) exp(-2 k^2 lam^2)`` clamped to [0, 1].
    """
    n_, m_ = col_(n).cast("double"), col_(m).cast("double")
    lam = col_(d) * F.sqrt(n_ * m_ / (n_ + m_))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def unicode_trim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, including U+00A0."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def canonical_category(c: str | Column) -> Column:
    """The canonical category a raw value most likely means, or null."""
    folded = F.lower(unicode_trim(c))
    return F.when(folded.isin(CANONICAL_CATEGORIES), folded)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
