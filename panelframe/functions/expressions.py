"""Scalar column functions with explicit null rules.

Every function returns a ``Column`` and stays inside Spark's JVM expression
engine, so whole-stage code generation covers it.  The null behaviour of each
helper is part of its definition: several look alike (three kinds of row sum,
two kinds of extremes) but differ exactly in how missing values propagate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal number, optionally signed, optionally with an exponent.
# Text that does not match is not a number ("1,0", "x", "k.A.", "1d", "NaN").
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: ColumnOrName) -> Column:
    """Text read as a double after trimming spaces; anything else is null."""
    # regexp_extract yields "" for non-numbers and try_cast turns "" into null;
    # the cell is referenced once, which keeps derived expressions small.
    return F.regexp_extract(F.trim(_col(c).cast("string")), NUMBER_PATTERN, 0).try_cast("double")


def trunc_int(c: ColumnOrName) -> Column:
    """Truncate toward zero to an integer; out-of-range values become null."""
    return _col(c).cast("double").try_cast("int")


def lenient_cast(c: ColumnOrName, kind: str = "int") -> Column:
    """Cast that never fails: text is parsed as a number first, integers are
    truncated toward zero, and failures give null."""
    x = _col(c)
    if kind in ("int", "integer", "long", "bigint"):
        # Whole numbers are read digit by digit: a double holds only 53 bits.
        kind = "long" if kind in ("long", "bigint") else "int"
        return F.coalesce(F.trim(x.cast("string")).try_cast(kind), parse_number(x).try_cast(kind))
    if kind in ("double", "float", "numeric"):
        return parse_number(x)
    if kind in ("string", "character"):
        return x.cast("string")
    raise ValueError(f"unsupported kind {kind!r}")


def if_else(p: Column, a: ColumnOrName, b: ColumnOrName) -> Column:
    """Three-valued conditional: a null test gives null, never the else branch."""
    return F.when(p, _col(a) if isinstance(a, str) else a).when(~p, _col(b) if isinstance(b, str) else b)


def replace_null(c: ColumnOrName, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def null_if(c: ColumnOrName, value) -> Column:
    return F.nullif(_col(c), F.lit(value))


def row_max(*cols: ColumnOrName) -> Column:
    """Greatest non-null value of the row; null only if all are null."""
    cs = [_col(c) for c in cols]
    return cs[0] if len(cs) == 1 else F.greatest(*cs)


def row_null_count(cols: Iterable[ColumnOrName]) -> Column:
    """Number of nulls among the given columns of a row."""
    return sum((_col(c).isNull().cast("int") for c in cols), F.lit(0))


def row_sum(cols: Sequence[ColumnOrName], nulls: str = "skip") -> Column:
    """Row-wise total.

    ``propagate``: any null gives null.  ``zero``: nulls are skipped and an
    all-null row gives 0.  ``skip``: nulls are skipped and an all-null row
    gives null.
    """
    cs = [_col(c) for c in cols]
    if nulls == "propagate":
        total = cs[0]
        for c in cs[1:]:
            total = total + c
        return total
    zero_filled = cs[0] if len(cs) == 0 else F.coalesce(cs[0], F.lit(0))
    for c in cs[1:]:
        zero_filled = zero_filled + F.coalesce(c, F.lit(0))
    if nulls == "zero":
        return zero_filled
    if nulls == "skip":
        any_present = F.lit(False)
        for c in cs:
            any_present = any_present | c.isNotNull()
        return F.when(any_present, zero_filled)
    raise ValueError(f"unknown null mode {nulls!r}")


def binarize(c: ColumnOrName, mode: str = "flag") -> Column:
    """Null-preserving 0/1 coding.

    ``flag``: above 0 -> 1, else 0.  ``cap_positive``: above 0 -> 1, else the
    value.  ``cap_one``: above 1 -> 1, else the value.
    """
    x = _col(c)
    if mode == "flag":
        return F.when(x > 0, F.lit(1)).when(x <= 0, F.lit(0))
    if mode == "cap_positive":
        return F.when(x > 0, F.lit(1)).otherwise(x)
    if mode == "cap_one":
        return F.when(x > 1, F.lit(1)).otherwise(x)
    raise ValueError(f"unknown binarize mode {mode!r}")


def composite_key(cols: Sequence[ColumnOrName], sep: str = "::") -> Column:
    """Concatenation in which a null part prints as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def replace_first(c: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` (Java regex)."""
    return F.regexp_replace(_col(c), f"^(.*?){pattern}", f"$1{replacement}")


def month_date(year: ColumnOrName, month: ColumnOrName) -> Column:
    """First day of the month; an invalid year or month gives null."""
    text = F.concat_ws("-", _col(year).cast("string"), _col(month).cast("string"), F.lit("1"))
    return F.try_to_date(text, "y-M-d")


def percent_label(c: ColumnOrName, digits: int = 3) -> Column:
    """Round to ``digits`` decimals, drop trailing zeros, append `` %``."""
    rounded = F.round(_col(c).cast("double"), digits).cast(f"decimal(38,{digits})").cast("string")
    trimmed = F.regexp_replace(rounded, r"\.?0+$", "") if digits > 0 else rounded
    trimmed = F.when(trimmed == "", F.lit("0")).when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
    return F.concat(trimmed, F.lit(" %"))


def is_null_or_zero(c: ColumnOrName, dtype: str) -> Column:
    """Null, or equal to zero; for text columns the text ``0`` counts as zero."""
    x = _col(c)
    if dtype in ("string",):
        return x.isNull() | (x == F.lit("0"))
    if dtype in ("boolean",):
        return x.isNull() | (~x)
    if dtype.startswith(("int", "bigint", "smallint", "tinyint", "double", "float", "decimal")):
        return x.isNull() | (x == F.lit(0))
    return x.isNull()
