"""Reshaping between wide records and long panels.

Wide-to-long is a narrow operation (``inline`` of an array of structs built
per row), so it never shuffles and keeps the input's partitioning.  Long-to-
wide is one grouped aggregate of conditional values, with the levels given up
front so the output schema does not depend on the data.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column reference that tolerates dots and other special characters."""
    return F.col(f"`{name}`")


def pivot_longer(
    df: DataFrame,
    ids: Sequence[str],
    cols: Sequence[str],
    names_to: str = "name",
    values_to: str = "value",
    value_type: str | None = None,
) -> DataFrame:
    """Columns to (name, value) rows; null values are kept."""
    if value_type is None:
        types = {df.schema[c].dataType.simpleString() for c in cols}
        value_type = types.pop() if len(types) == 1 else "string"
    prepared = df.select(*[q(i) for i in ids], *[q(c).cast(value_type).alias(c) for c in cols])
    return prepared.unpivot(list(ids), list(cols), names_to, values_to)


def pivot_wider(
    df: DataFrame,
    ids: Sequence[str],
    names_from: str,
    values_from: str | Sequence[str],
    levels: Sequence,
    prefix: str = "",
    name_format: str = "{value}_{prefix}{level}",
) -> DataFrame:
    """Spread values by the levels of one key.  Absent cells are null.

    With a single value column the names are ``{prefix}{level}``; with several
    they follow ``name_format``.  Two rows for the same cell are an error.
    """
    values = [values_from] if isinstance(values_from, str) else list(values_from)
    key = q(names_from)
    exprs = []
    for v in values:
        for lvl in levels:
            if len(values) == 1 and isinstance(values_from, str):
                name = f"{prefix}{lvl}"
            else:
                name = name_format.format(value=v, prefix=prefix, level=lvl)
            here = key == F.lit(lvl)
            repeated = F.raise_error(F.lit(f"more than one row for {name}"))
            exprs.append(F.when(F.count_if(here) > 1, repeated).otherwise(F.max(F.when(here, q(v)))).alias(name))
    return df.groupBy(*[q(i) for i in ids]).agg(*exprs)


def separate(df: DataFrame, col: str, into: Sequence[str], sep: str = "[^A-Za-z0-9]+") -> DataFrame:
    """Split text into columns; missing pieces are null, extra pieces dropped."""
    parts = F.split(q(col), sep)
    pieces = [F.get(parts, i).alias(name) for i, name in enumerate(into)]
    return df.select(*[q(c) for c in df.columns if c != col and c not in into], *pieces)


def explode_records(
    df: DataFrame,
    keep: Sequence[str | Column],
    records: Sequence[Mapping[str, Column]],
) -> DataFrame:
    """One output row per record of every input row.

    ``records`` lists, for each output row, the value expression of every
    output column (literals for keys such as day and slot).  All records must
    give the same column names; values are cast to the type of the first.
    """
    names = list(records[0].keys())
    structs = [F.struct(*[rec[n].alias(n) for n in names]) for rec in records]
    kept = [q(k) if isinstance(k, str) else k for k in keep]
    return df.select(*kept, F.inline(F.array(*structs)))


def rewrite_header(name: str, rules: Sequence[tuple[str, str]]) -> str:
    """Apply ordered regex rewrites to one header."""
    for pattern, repl in rules:
        name = re.sub(pattern, repl, name)
    return name
