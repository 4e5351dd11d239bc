"""Column expressions shared by every scoring step.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip01(c: Column | str) -> Column:
    """Clamp to [0, 1]; a null stays null.

    Written with CASE WHEN rather than least/greatest, which would turn a null
    into a bound.
    """
    x = col_or_name(c)
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x.cast("double"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals the way NumPy does.

    The value is scaled by 10^digits as a double, rounded half to even with
    ``rint`` and scaled back. Adding 0.0 turns a negative zero into zero.
    ``F.round`` (half up on the decimal value) and ``F.bround`` (half even on
    the decimal value) both disagree with this on binary ties.
    """
    scale = float(10**digits)
    x = col_or_name(c).cast("double")
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r1(c: Column | str) -> Column:
    return round_half_even(c, 1)


def r2(c: Column | str) -> Column:
    return round_half_even(c, 2)


def r3(c: Column | str) -> Column:
    return round_half_even(c, 3)


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator when the denominator is positive, else 0.0.

    ANSI mode throws on a division by zero, so the guard comes first.
    """
    n = col_or_name(numerator)
    d = col_or_name(denominator)
    return F.when(d > 0, n.cast("double") / d).otherwise(F.lit(0.0))


def normalized_text(c: Column | str) -> Column:
    """Lower-cased text without surrounding white space, for lenient matching."""
    return F.lower(F.regexp_replace(col_or_name(c), r"^\s+|\s+$", ""))


def logistic(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation, null when either side is constant.

    Built from covar_pop and stddev_pop with try_divide, because ``corr`` can
    raise under ANSI mode when a column has no variance.
    """
    xc = col_or_name(x).cast("double")
    yc = col_or_name(y).cast("double")
    denom = F.stddev_pop(xc) * F.stddev_pop(yc)
    # Rounding can leave a constant column a tiny deviation, so its bounds decide.
    varies = (F.min(xc) < F.max(xc)) & (F.min(yc) < F.max(yc)) & (denom > 0)
    return F.when(varies, F.try_divide(F.covar_pop(xc, yc), denom))


def rows(names: tuple[str, ...], *values: tuple) -> Column:
    """``inline`` of literal-shaped rows: one output row per tuple of columns.

    Used to turn the columns of a one-row aggregate into a few named rows
    (an unpivot) without another pass over the data.
    """
    structs = []
    for row in values:
        cells = [v if isinstance(v, Column) else F.lit(v) for v in row]
        structs.append(F.struct(*[c.alias(n) for c, n in zip(cells, names)]))
    return F.inline(F.array(*structs))
