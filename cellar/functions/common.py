"""Small shared helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    """Return ``c`` as a Column, accepting a column name."""
    return F.col(c) if isinstance(c, str) else c


def any_not_null(*cols: ColumnOrName) -> Column:
    """True when at least one of the columns holds a value ('' counts)."""
    out = None
    for c in cols:
        cond = col(c).isNotNull()
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)


def null_as_text(c: ColumnOrName, text: str = "null") -> Column:
    """Render a NULL cell as ``text`` and keep every other value byte for byte."""
    return F.coalesce(col(c), F.lit(text))


def all_of(*conditions: Column) -> Column:
    """The conjunction of boolean columns (True for none)."""
    out = None
    for c in conditions:
        out = c if out is None else (out & c)
    return out if out is not None else F.lit(True)


def all_not_null(*cols: ColumnOrName) -> Column:
    """True when every one of the columns holds a value."""
    return all_of(*[col(c).isNotNull() for c in cols])
