"""Column selection, renaming and derivation, resolved on the schema.

All of these build one projection from names known on the driver; none
touches the data.  Names may hold dots, ``µ``, ``#`` or a leading digit, so
every reference is quoted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NumericType

from panelframe.operators.reshape import q


def _resolve(df: DataFrame, spec) -> list[str]:
    """Names chosen by a spec: a name, a list of names, a positional range
    ``("first", "last")`` given as a slice object, or a regex ``re.Pattern``
    (unanchored, case-insensitive as written by the caller)."""
    cols = df.columns
    if isinstance(spec, str):
        return [spec]
    if isinstance(spec, slice):
        i, j = cols.index(spec.start), cols.index(spec.stop)
        return cols[i : j + 1]
    if isinstance(spec, re.Pattern):
        return [c for c in cols if spec.search(c)]
    out = []
    for item in spec:
        out += _resolve(df, item)
    return out


def select_columns(df: DataFrame, include=None, exclude=None, rest: bool = False) -> DataFrame:
    """Pick columns by name, list, positional range or regex; drop those in
    ``exclude``; with ``rest`` the remaining columns follow.  The first
    mention of a column fixes its position."""
    chosen: list[str] = []
    for c in _resolve(df, include) if include is not None else list(df.columns):
        if c not in chosen:
            chosen.append(c)
    if rest:
        chosen += [c for c in df.columns if c not in chosen]
    dropped = set(_resolve(df, exclude)) if exclude is not None else set()
    return df.select(*[q(c) for c in chosen if c not in dropped])


def select_by_type(df: DataFrame, kind: type = NumericType, keep: Sequence[str] = ()) -> DataFrame:
    """Columns of a Spark type family (numeric by default), plus ``keep``."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, kind) or f.name in keep]
    return df.select(*[q(c) for c in names])


def rename_columns(df: DataFrame, mapping: Mapping[str | int, str]) -> DataFrame:
    """Rename by name or by 0-based position."""
    names = list(df.columns)
    for key, new in mapping.items():
        idx = key if isinstance(key, int) else names.index(key)
        names[idx] = new
    return df.toDF(*names)


def rewrite_names(df: DataFrame, rules: Sequence[tuple[str, str]], first_only: bool = False) -> DataFrame:
    """Apply ordered regex rewrites to every header (all matches, or the
    first match of each rule with ``first_only``)."""
    names = []
    for name in df.columns:
        for pattern, repl in rules:
            name = re.sub(pattern, repl, name, count=1 if first_only else 0)
        names.append(name)
    return df.toDF(*names)


def affix_names(df: DataFrame, cols: Iterable[str], prefix: str = "", suffix: str = "") -> DataFrame:
    """Add a prefix and/or suffix to the named columns."""
    chosen = set(cols)
    return df.toDF(*[f"{prefix}{c}{suffix}" if c in chosen else c for c in df.columns])


def clean_name(name: str) -> str:
    """ASCII snake_case: camel case split, other characters to ``_``, an ``x``
    before a leading digit."""
    s = name.encode("ascii", "ignore").decode()
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return f"x{s}" if s[:1].isdigit() else (s or "x")


def clean_names(df: DataFrame) -> DataFrame:
    """Unique ASCII snake_case headers (repeats get ``_2``, ``_3`` ...)."""
    out: list[str] = []
    for c in df.columns:
        name, n = clean_name(c), 1
        while name in out:
            n += 1
            name = f"{clean_name(c)}_{n}"
        out.append(name)
    return df.toDF(*out)


def order_columns(df: DataFrame, first: Sequence[str], patterns: Sequence[str] = ()) -> DataFrame:
    """Sort names case-insensitively, then move ``first`` and each pattern
    group (regex in any case, in order) to the front."""
    rest = sorted([c for c in df.columns if c not in first], key=lambda c: (c.casefold(), c))
    ordered = list(first)
    for pattern in patterns:
        ordered += [c for c in rest if re.search(pattern, c, re.IGNORECASE) and c not in ordered]
    ordered += [c for c in rest if c not in ordered]
    return df.select(*[q(c) for c in ordered])


def derive(df: DataFrame, exprs: Mapping[str, Column | Callable[[DataFrame], Column]], keep: bool = True) -> DataFrame:
    """Add computed or constant columns in order (later ones see earlier
    ones); with ``keep=False`` only the new columns remain."""
    out = df
    for name, e in exprs.items():
        out = out.withColumn(name, e(out) if callable(e) else e)
    return out if keep else out.select(*[q(n) for n in exprs])


def map_columns(df: DataFrame, cols, fn: Callable[[Column], Column]) -> DataFrame:
    """One transform over the columns chosen by a spec (see ``select_columns``)
    or by a predicate on the field."""
    if callable(cols) and not isinstance(cols, (str, slice, re.Pattern)):
        names = [f.name for f in df.schema.fields if cols(f)]
    else:
        names = _resolve(df, cols)
    return df.withColumns({c: fn(q(c)) for c in names})
