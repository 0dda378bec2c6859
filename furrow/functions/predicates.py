"""Boolean building blocks. Each returns TRUE or FALSE, never NULL, unless noted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions._col import ColumnOrName, as_col


def has_illegal_chars(c: ColumnOrName, pattern: str) -> Column:
    """TRUE if any character of the text matches ``pattern`` (unanchored);
    FALSE for NULL text."""
    return F.coalesce(as_col(c).rlike(pattern), F.lit(False))


def any_missing(*cols: ColumnOrName) -> Column:
    """TRUE if any of the columns is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | as_col(c).isNull()
    return out


def out_of_order(*cols: ColumnOrName) -> Column:
    """TRUE if a value is strictly before its predecessor; NULL pairs are FALSE."""
    out = F.lit(False)
    for earlier, later in zip(cols, cols[1:]):
        out = out | F.coalesce(as_col(later) < as_col(earlier), F.lit(False))
    return out


def in_list(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Membership of the lower-cased text; FALSE for NULL."""
    return F.coalesce(F.lower(as_col(c)).isin(list(values)), F.lit(False))


def contains_text(c: ColumnOrName, text: str) -> Column:
    """Substring test on the lower-cased text; FALSE for NULL."""
    return F.coalesce(F.lower(as_col(c)).contains(text), F.lit(False))


def first_match(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """CASE WHEN: the first TRUE condition wins; NULL conditions fall through."""
    if not branches:
        return F.lit(default)
    cond, value = branches[0]
    out = F.when(cond, value)
    for cond, value in branches[1:]:
        out = out.when(cond, value)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))
