"""Encoding against the tokenizers library, and exact round trips."""

import os
import random

from tokenizers import Tokenizer as Library

from cellar.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(1)
    alphabets = ["ab", "aeiounrst", " \n\tab", "a1 .'", "éüñ漢字🙂 ", "ABCdef '’s  \u0085", "=-_*# "]
    texts = ["", " ", "\n\n", "don't we'll I'D", "a<|endoftext|>b <|endoftext|>", "<|endoftext|", "x" * 9000, "\x00\x7f�"]
    texts += ["".join(rng.choices(a, k=rng.choice([1, 5, 40, 300, 30_000]))) for a in alphabets for _ in range(12)]
    texts += ["".join(rng.choices("etaoinshrdlucmfwypvbgk", weights=range(22, 0, -1), k=60_000)), "word " * 40_000, " " * 50_001]
    return texts + ["".join(chr(rng.choice([rng.randrange(32, 0xD800), rng.randrange(0xE000, 0x20000)])) for _ in range(500))]


def test_encoding_equals_the_library():
    own, library = bpe.Tokenizer(FILE), Library.from_file(FILE)
    for text in odd_texts():
        ids = own.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_windows_equal_whole_pieces(monkeypatch):
    own, rng = bpe.Tokenizer(FILE), random.Random(2)
    for letters in ("ab", "etaoinshr", "the and ing"):
        piece = "".join(rng.choices(letters, k=5 * max(4096, 4 * own.lookahead))).encode()
        assert list(own.piece_tokens(piece)) == own._merged(piece)


def test_broken_characters_are_decoded_as_the_library_does():
    own, library, rng = bpe.Tokenizer(FILE), Library.from_file(FILE), random.Random(3)
    for _ in range(200):
        ids = [rng.randrange(256) for _ in range(rng.randrange(12))]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents(spark):
    rows = [(1, None, 5), (2, "", 6), (3, "A text.\n" * 500, 7), (3, "A text.", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded int")
    out = bpe.decode_documents(bpe.encode_documents(docs)).collect()
    assert [(r.doc_id, r.decoded) for r in out] == [(d, t or "") for d, t, _ in rows]
    assert bpe.encode_documents(docs.limit(0)).collect() == []
