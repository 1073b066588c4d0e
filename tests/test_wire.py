"""The bundle parser: statuses for well-formed, corrupt and incomplete bytes, and round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cellar.functions.wire import CORRUPT, INVALID, VALID, encode_bundle, parse_bundle, whole_calls

G = bytes.fromhex("0a240a0b3137373030303030303031120e32303137313231343038333030301a023432220131")
CALL = (b"17700000001", b"20171214083000", b"42", b"1")


def test_valid_shapes():
    assert parse_bundle(G) == (VALID, [CALL])
    assert parse_bundle(G + G) == (VALID, [CALL, CALL])
    assert parse_bundle(b"") == (VALID, [])


def test_unknown_fields_are_ignored():
    assert parse_bundle(G + bytes.fromhex("1001")) == (VALID, [CALL])
    # An unknown length-delimited field inside a call, and a fixed-width one after the calls.
    inner = bytes.fromhex("2a0178") + G[2:]
    body = bytes([0x0A, len(inner)]) + inner
    assert parse_bundle(body + bytes.fromhex("1d01020304")) == (VALID, [CALL])


def test_repeated_field_keeps_last_value():
    inner = G[2:] + bytes.fromhex("0a0139")
    assert parse_bundle(bytes([0x0A, len(inner)]) + inner) == (VALID, [(b"9",) + CALL[1:]])


def test_corrupt_bytes():
    assert parse_bundle(G[:-3])[0] == CORRUPT
    assert parse_bundle(bytes.fromhex("08"))[0] == CORRUPT  # varint key with no value
    assert parse_bundle(bytes.fromhex("0801"))[0] == CORRUPT  # field 1 as a varint
    assert parse_bundle(bytes.fromhex("0001"))[0] == CORRUPT  # field number 0
    assert parse_bundle(bytes.fromhex("0b"))[0] == CORRUPT  # group wire type
    assert parse_bundle(bytes.fromhex("0a020801"))[0] == CORRUPT  # call field 1 as a varint
    assert parse_bundle(bytes.fromhex("0a020aff"))[0] == CORRUPT  # call body runs past its end
    assert parse_bundle(bytes.fromhex("ffffffffffffffffffffff"))[0] == CORRUPT


def test_missing_required_field_is_invalid():
    assert parse_bundle(bytes.fromhex("0a030a0131")) == (INVALID, None)
    # Corruption anywhere wins over a missing field elsewhere.
    assert parse_bundle(bytes.fromhex("0a030a0131") + G[:-3])[0] == CORRUPT


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(text, text, text, text), max_size=20))
def test_round_trip(calls):
    status, parsed = parse_bundle(encode_bundle(calls))
    assert status == VALID
    assert [tuple(v.decode("utf-8") for v in c) for c in parsed] == calls


def test_parser_cuts_batches_into_slices():
    import pyarrow as pa

    from cellar.operators.bundles import _parser

    blobs = [G, bytes.fromhex("0a030a0131"), G + G, b"", G[:-3]]
    batch = pa.RecordBatch.from_arrays([pa.array(["a", "b", "c", "d", "e"]), pa.array(blobs, type=pa.binary())],
                                       names=["rowkey", "dayPhone"])
    out = list(_parser(["rowkey"], "dayPhone", slice_rows=2)([batch]))
    assert [b.num_rows for b in out] == [2, 2, 1]
    table = pa.Table.from_batches(out).to_pydict()
    assert table["status"] == ["valid", "invalid", "valid", "valid", "corrupt"]
    assert table["n_calls"] == [1, None, 2, 0, None]
    assert [len(c) if c is not None else None for c in table["calls"]] == [1, None, 2, 0, None]


def test_repair_keeps_whole_calls_before_a_fault():
    assert whole_calls(G + G) == (G + G, 2)
    assert whole_calls(G + G[:-3]) == (G, 1)  # cut off
    assert whole_calls(G + b"\x0b" + G) == (G, 1)  # nothing after a fault can be told apart
    assert whole_calls(b"") == whole_calls(b"\xff") == whole_calls(G[:1]) == (b"", 0)


def test_repair_drops_calls_that_are_not_whole():
    without_type = bytes([0x0A, len(G) - 5]) + G[2:-3]
    number_as_varint = bytes([0x0A, len(G)]) + G[2:] + bytes.fromhex("0801")
    broken_body = bytes([0x0A, len(G) - 1]) + G[2:] + b"\xff"
    unknown = bytes.fromhex("1001") + bytes.fromhex("1a0178") + bytes.fromhex("0801")
    assert whole_calls(without_type + G + number_as_varint + broken_body + unknown + G) == (G + G, 2)


def test_repair_keeps_bodies_and_shortens_lengths():
    body = G[2:] + bytes.fromhex("2a0178") + bytes.fromhex("0a0139")  # an unknown field and a repeated one
    stretched = bytes([0x0A, 0x80 | len(body), 0x80, 0x00]) + body
    assert whole_calls(stretched) == (bytes([0x0A, len(body)]) + body, 1)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(*[st.text(max_size=70)] * 4), max_size=4), st.integers(0, 400), st.binary(max_size=6))
def test_repaired_bundles_are_valid(calls, cut, noise):
    blob = encode_bundle(calls)
    assert whole_calls(blob) == (blob, len(calls))
    repaired, n = whole_calls(blob[:cut] + noise)
    status, kept = parse_bundle(repaired)
    assert status == VALID and len(kept) == n
    whole = [c for i, c in enumerate(parse_bundle(blob)[1]) if len(encode_bundle(calls[:i + 1])) <= cut]
    assert kept[:len(whole)] == whole
