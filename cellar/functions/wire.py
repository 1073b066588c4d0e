"""The day-bundle wire format.

A day bundle is a protocol-buffer message whose repeated field 1 holds one
call each.  A call is a message of four required string fields: dnum = 1,
date = 2, length = 3, type = 4.  On the wire every field is a varint key
``number << 3 | wire_type`` followed by its value; strings and nested messages
use wire type 2: a varint byte length, then the bytes.  Varints are base-128,
low group first, the high bit of each byte marking that another follows.

Encoding runs inside the JVM as column expressions (hex text assembled with
``concat``/``array_join`` and turned into bytes once with ``unhex``), so packing
bundles needs no Python.  Decoding walks the bytes with a small parser that the
bundle operators run in executors through ``mapInArrow``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.common import ColumnOrName, col

# Field order of a call and the wire key byte of each field (field number << 3 | 2).
CALL_FIELDS = ("dnum", "date", "length", "type")
CALL_FIELD_KEYS = ("0A", "12", "1A", "22")
# Key byte of the bundle's repeated call field (field 1, wire type 2).
BUNDLE_CALL_KEY = "0A"

VALID = "valid"
CORRUPT = "corrupt"
INVALID = "invalid"


# --------------------------------------------------------------------------
# Encoding, as column expressions
# --------------------------------------------------------------------------

def varint_hex(n: ColumnOrName, max_bytes: int = 5) -> Column:
    """Upper-case hex of the base-128 varint of a non-negative integer below ``2**(7*max_bytes)``."""
    n = col(n).cast("bigint")
    parts = []
    for i in range(max_bytes):
        group = F.shiftright(n, 7 * i).bitwiseAND(F.lit(127))
        more = n >= F.lit(1 << (7 * (i + 1)))
        byte = F.when(more, group.bitwiseOR(F.lit(128))).otherwise(group)
        hex_byte = F.lpad(F.hex(byte), 2, "0")
        parts.append(hex_byte if i == 0 else F.when(n >= F.lit(1 << (7 * i)), hex_byte).otherwise(F.lit("")))
    return F.concat(*parts)


def _hex_length(h: Column) -> Column:
    # Hex text is ASCII, so its byte length is its character count; halve it for the bytes it encodes.
    return F.shiftright(F.octet_length(h), 1)


def length_delimited_hex(key_hex: str, payload_hex: Column) -> Column:
    """Hex of one wire-type-2 field: key byte, varint byte length, payload."""
    return F.concat(F.lit(key_hex), varint_hex(_hex_length(payload_hex)), payload_hex)


def with_call_hex(df: DataFrame, fields=CALL_FIELDS, out: str = "call_hex") -> DataFrame:
    """Add ``out``: hex of the length-delimited call entry of each row; NULL if a field is NULL.

    Built in stages (field bytes, call body, entry) so each intermediate is
    computed once per row in generated code, rather than repeated inside the
    varint expressions that measure it.
    """
    tmp = [f"__hex_{i}" for i in range(len(fields))]
    for t, f in zip(tmp, fields):
        df = df.withColumn(t, F.hex(F.encode(col(f), "UTF-8")))
    body = F.concat(*[length_delimited_hex(k, F.col(t)) for k, t in zip(CALL_FIELD_KEYS, tmp)])
    df = df.withColumn("__body", body)
    df = df.withColumn(out, length_delimited_hex(BUNDLE_CALL_KEY, F.col("__body")))
    return df.drop(*tmp, "__body")


def bundle_from_hex(entries: ColumnOrName) -> Column:
    """Bundle bytes from an ordered array of call-entry hex strings; NULL if any entry is NULL."""
    entries = col(entries)
    return F.when(~F.exists(entries, lambda e: e.isNull()), F.unhex(F.array_join(entries, "")))


def encode_calls(calls: ColumnOrName) -> Column:
    """Bundle bytes of an ``array<struct<dnum,date,length,type>>`` column, in list order.

    NULL when the list is NULL or any call has a NULL field; ``''`` fields and an
    empty list are fine.  Field bytes, call bodies and entries are each a list of
    their own: a payload is named several times where it is measured, and would be
    built anew each time if it weren't finished before.  Jobs that have calls as
    rows use :func:`with_call_hex` before grouping instead.
    """
    calls = col(calls)
    fields = F.transform(calls, lambda c: F.struct(*[F.hex(F.encode(c[f], "UTF-8")).alias(f) for f in CALL_FIELDS]))
    bodies = F.transform(fields, lambda h: F.concat(*[length_delimited_hex(k, h[f]) for k, f in zip(CALL_FIELD_KEYS, CALL_FIELDS)]))
    entries = F.transform(bodies, lambda body: length_delimited_hex(BUNDLE_CALL_KEY, body))
    has_null = F.exists(
        calls, lambda c: c["dnum"].isNull() | c["date"].isNull() | c["length"].isNull() | c["type"].isNull()
    )
    return F.when(~has_null, F.unhex(F.array_join(entries, "")))


# --------------------------------------------------------------------------
# Decoding, as a small per-value parser
# --------------------------------------------------------------------------

class Corrupt(Exception):
    """The bytes are not a well-formed run of fields."""


def _varint(buf: bytes, i: int, end: int) -> tuple[int, int]:
    value = 0
    shift = 0
    while True:
        if i >= end or shift > 63:
            raise Corrupt
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        if b < 0x80:
            return value, i
        shift += 7


def _fields(buf: bytes, start: int, end: int):
    """Yield ``(number, wire_type, value_start, value_end)`` for each field in ``buf[start:end]``."""
    i = start
    while i < end:
        key, i = _varint(buf, i, end)
        number, wire_type = key >> 3, key & 7
        if number == 0:
            raise Corrupt
        if wire_type == 0:
            _, j = _varint(buf, i, end)
            yield number, 0, i, j
        elif wire_type == 1:
            j = i + 8
            if j > end:
                raise Corrupt
            yield number, 1, i, j
        elif wire_type == 2:
            size, i = _varint(buf, i, end)
            j = i + size
            if j > end:
                raise Corrupt
            yield number, 2, i, j
        elif wire_type == 5:
            j = i + 4
            if j > end:
                raise Corrupt
            yield number, 5, i, j
        else:
            raise Corrupt
        i = j


def parse_bundle(buf: bytes) -> tuple[str, list[tuple[bytes | None, ...]] | None]:
    """Return ``(status, calls)`` for bundle bytes.

    ``status`` is ``'corrupt'`` when the bytes are not a run of fields to the end,
    when a call field (1) or a call's field 1 to 4 is not length-delimited, or
    when a call body is itself not such a run; ``'invalid'`` when they parse but
    a call lacks one of its four fields; else ``'valid'``.  For a valid bundle,
    ``calls`` lists ``(dnum, date, length, type)`` as raw bytes in list order;
    unknown fields are skipped and a repeated field keeps its last value.
    """
    calls: list[list[bytes | None]] = []
    try:
        for number, wire_type, a, b in _fields(buf, 0, len(buf)):
            if number != 1:
                continue
            if wire_type != 2:
                raise Corrupt
            call: list[bytes | None] = [None, None, None, None]
            for inner, inner_type, c, d in _fields(buf, a, b):
                if 1 <= inner <= 4:
                    if inner_type != 2:
                        raise Corrupt
                    call[inner - 1] = buf[c:d]
            calls.append(call)
    except Corrupt:
        return CORRUPT, None
    if any(v is None for call in calls for v in call):
        return INVALID, None
    return VALID, [tuple(c) for c in calls]


def _field(key: int, payload: bytes) -> bytes:
    """One wire-type-2 field with a one-byte key and the shortest length."""
    size, n = bytearray(), len(payload)
    while n >= 0x80:
        size.append((n & 0x7F) | 0x80)
        n >>= 7
    size.append(n)
    return bytes([key]) + bytes(size) + payload


def _is_whole(body: bytes) -> bool:
    """Whether a call body is well-formed to its end and holds fields 1 to 4, all of them length-delimited."""
    held = set()
    try:
        for number, wire_type, _, _ in _fields(body, 0, len(body)):
            if 1 <= number <= 4:
                if wire_type != 2:
                    return False
                held.add(number)
    except Corrupt:
        return False
    return len(held) == 4


def whole_calls(buf: bytes) -> tuple[bytes, int]:
    """A valid bundle of the calls in ``buf`` that are still whole, and how many they are.

    Fields are read up to the first one that is malformed or cut off.  Calls keep their order and their bodies, byte for
    byte; everything else is dropped.
    """
    kept = []
    try:
        for number, wire_type, a, b in _fields(buf, 0, len(buf)):
            if number == 1 and wire_type == 2 and _is_whole(buf[a:b]):
                kept.append(_field(int(BUNDLE_CALL_KEY, 16), buf[a:b]))
    except Corrupt:
        pass  # What follows a fault has no known beginning.
    return b"".join(kept), len(kept)


def encode_bundle(calls) -> bytes:
    """Bundle bytes of ``(dnum, date, length, type)`` text tuples; the plain-Python counterpart of
    :func:`encode_calls`, used to check round trips."""

    out = bytearray()
    for call in calls:
        body = b"".join(_field(int(k, 16), v.encode("utf-8")) for k, v in zip(CALL_FIELD_KEYS, call))
        out += _field(int(BUNDLE_CALL_KEY, 16), body)
    return bytes(out)
