"""Text layouts of the store: delimited fields, joined lines, call listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellar.functions.common import ColumnOrName, col, null_as_text


def split_fields(value: ColumnOrName) -> Column:
    """Split a line at every comma and drop trailing empty fields.

    No quoting, trimming or normalisation.  An empty line is one empty field; a
    line of only commas has none; ``'a,,b'`` gives ``a, '', b``.  The end of the
    line is the absolute end, so a trailing carriage return is a field of its own.
    """
    v = col(value)
    stripped = F.regexp_replace(v, r",+\z", "")
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def join_fields(*cells: ColumnOrName, sep: str = ",") -> Column:
    """Join cells with ``sep``; an absent cell prints as ``null`` and nothing is quoted."""
    parts = []
    for i, c in enumerate(cells):
        if i:
            parts.append(F.lit(sep))
        parts.append(null_as_text(c))
    return F.concat(*parts)


def call_detail_line(dnum: ColumnOrName, date: ColumnOrName, length: ColumnOrName,
                     type_: ColumnOrName) -> Column:
    """``dnum :D<TAB>date :T<TAB>length :L<TAB>type :Y`` with NULL printed as ``null``."""
    return F.concat(
        F.lit("dnum :"), null_as_text(dnum), F.lit("\t"),
        F.lit("date :"), null_as_text(date), F.lit("\t"),
        F.lit("length :"), null_as_text(length), F.lit("\t"),
        F.lit("type :"), null_as_text(type_),
    )


def call_short_line(dnum: ColumnOrName, date: ColumnOrName, length: ColumnOrName,
                    type_: ColumnOrName) -> Column:
    """``D - T - Y - L`` (type before length) with NULL printed as ``null``."""
    return join_fields(dnum, date, type_, length, sep=" - ")


def padded_number(prefix: str, n: ColumnOrName, width: int = 8) -> Column:
    """``prefix`` followed by ``n mod 10**width`` as exactly ``width`` zero-padded digits."""
    rest = F.pmod(col(n).cast("bigint"), F.lit(10 ** width))
    return F.concat(F.lit(prefix), F.lpad(rest.cast("string"), width, "0"))


def utf8_bytes(c: ColumnOrName) -> Column:
    """The UTF-8 bytes of a text cell; NULL stays NULL and '' becomes empty bytes."""
    return F.encode(col(c), "UTF-8")


def utf8_text(c: ColumnOrName) -> Column:
    """Decode UTF-8 bytes back into text."""
    return F.decode(col(c), "UTF-8")
