"""Column-expression helpers shared by the operators.

All of them return `Column`s built from `pyspark.sql.functions`, so they stay
inside whole-stage code generation and work on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, digits: int) -> Column:
    """Round half to even on the double value, as pandas `round` does."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, including infinities, pass."""
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def is_finite(c: str | Column) -> Column:
    """True for a value that is not null, NaN or infinite."""
    x = col_of(c).cast("double")
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def finite_or_zero(c: str | Column) -> Column:
    """The value as a double, with null, NaN and infinities replaced by 0."""
    x = col_of(c).cast("double")
    return F.when(is_finite(x), x).otherwise(F.lit(0.0))


def clip(c: str | Column, lower: float | None, upper: float | None) -> Column:
    """Clip to [lower, upper]; a null stays null (greatest/least would skip it)."""
    x = col_of(c)
    out = x
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(upper)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def null_skipping_sum(cols: Iterable[str | Column]) -> Column:
    """Row-wise sum that treats null as 0, so the result is never null."""
    terms = [F.coalesce(col_of(c), F.lit(0)) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def count_positive(cols: Iterable[str | Column]) -> Column:
    """Row-wise count of columns holding a value above 0 (nulls do not count)."""
    terms = [F.when(col_of(c) > 0, F.lit(1)).otherwise(F.lit(0)) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out.cast("bigint")


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (a null condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def recode(c: str | Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Exact, case-sensitive lookup; unmatched values and nulls take the default."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), col_of(c))
    if default is None:
        return looked_up
    return F.coalesce(looked_up, F.lit(default))


def int_map(mapping: Mapping[int, str]) -> Column:
    """A literal map<int,string> column."""
    pairs = []
    for k, v in sorted(mapping.items()):
        pairs += [F.lit(int(k)).cast("int"), F.lit(v)]
    if not pairs:
        return F.create_map().cast("map<int,string>")
    return F.create_map(*pairs)


def require_columns(df_columns: Iterable[str], needed: Iterable[str], what: str) -> None:
    """Raise one error naming every missing column."""
    have = set(df_columns)
    missing = [c for c in needed if c not in have]
    if missing:
        raise KeyError(f"{what}: missing columns {missing}")
