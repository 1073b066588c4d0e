"""Byte-level BPE encoding and decoding in bounded memory.

A text is read piece by piece, as the tokenizer's split pattern cuts it.  A long piece goes through a window: merges
further right can change tokens only up to a distance that follows from the merge list (``lookahead``), so tokens that
end before it are final and leave the window.  Decoding keeps no more than an unfinished character.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level tokenizers split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""

#: Characters that are split at a time, pieces whose tokens are remembered, and tokens that are decoded at a time.
BLOCK, REMEMBERED, RUN = 1 << 16, 700_000, 1 << 14

#: Rank of a pair that no merge joins.
_NONE = 1 << 30

#: Where a piece ends whatever surrounds it: before a single space between words.
CUT = regex.compile(r"(?<=\S) (?=\S)")


def _printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it prints, else the next from U+0100."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes to the right of a token that can have a say in it, from the merges in their order.

    Whether a token is there, and still unmerged, hangs on its right neighbour where a merge with that one came first, and on
    what the neighbour itself hangs on by then.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        beyond, own = reach.get(right, 0), reach.get(left, 0)
        both = left + right
        reach[both] = max(reach.get(both, 0), beyond, own - len(right))
        reach[left] = max(own, len(right) + beyond)
    return max(reach.values(), default=0)


class _Remembered(dict):
    """Tokens of short pieces, made when first asked for; it starts anew when full."""

    def __init__(self, tokens_of: Callable[[bytes], Iterator[int]]) -> None:
        super().__init__()
        self.tokens_of = tokens_of

    def __missing__(self, piece: str) -> tuple[int, ...]:
        tokens = tuple(self.tokens_of(piece.encode()))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 64:
            self[piece] = tokens
        return tokens


class Tokenizer:
    """A byte-level BPE tokenizer from a ``tokenizer.json`` file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = _printed_bytes()
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(raw(a), raw(b)) for a, b in merges]
        self.bytes_of = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        self.single = [vocabulary[bytes([b])] for b in range(256)]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.joined = [vocabulary[a + b] for a, b in merges]
        self.lookahead = lookahead(merges)
        self.pattern = regex.compile(PATTERN)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known = _Remembered(self.piece_tokens)

    def _merged(self, piece: bytes) -> list[int]:
        """Tokens of a piece: the earliest merge first, of equal ones the leftmost."""
        ids = [self.single[b] for b in piece]
        rank, joined = self.ranks.get, self.joined
        if len(ids) < 100:
            ranks = [rank(pair, _NONE) for pair in zip(ids, ids[1:])]
            while ranks and (least := min(ranks)) != _NONE:
                i = ranks.index(least)
                ids[i] = token = joined[least]
                del ids[i + 1], ranks[i]
                if i < len(ranks):
                    ranks[i] = rank((token, ids[i + 1]), _NONE)
                if i:
                    ranks[i - 1] = rank((ids[i - 1], token), _NONE)
            return ids
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            least, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = joined[least], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                pair = (ids[left], ids[right])
                if left >= 0 and right >= 0 and pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left, pair))
        return [i for i in ids if i >= 0]

    def piece_tokens(self, piece: bytes) -> Iterator[int]:
        """Tokens of one piece; of a long one only a window is in work at a time."""
        size, start = max(4096, 4 * self.lookahead), 0
        while len(piece) - start > size:
            stable = size - self.lookahead
            used = 0
            for token in self._merged(piece[start:start + size]):
                used += len(self.bytes_of[token])
                if used > stable:
                    used -= len(self.bytes_of[token])
                    break
                yield token
            start += used
        yield from self._merged(piece[start:])

    def _blocks(self, text: str) -> Iterator[str]:
        """The text in blocks that end where a piece ends whatever follows: before a single space between words."""
        start = 0
        while len(text) - start > BLOCK:
            cut = CUT.search(text, start + BLOCK)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; a special token's text is that token."""
        out: list[int] = []
        known, find = self.known.__getitem__, self.pattern.findall
        for part in self.parts.split(text) if self.parts else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            for block in self._blocks(part):
                out.extend(chain.from_iterable(map(known, find(block))))
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that are no UTF-8 become U+FFFD."""
        machine, get = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes_of.__getitem__
        parts = [machine.decode(b"".join(map(get, ids[i:i + RUN]))) for i in range(0, len(ids), RUN)]
        return "".join(parts) + machine.decode(b"", True)


def tokenizer_file(path: str | None) -> str:
    """``path``, or byte_bpe_50k.json in $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.lru_cache(maxsize=1)
def shared_tokenizer(file: str) -> Tokenizer:
    """The tokenizer of a file, one per Python process: later tasks find it loaded, and the pieces of earlier ones remembered."""
    return Tokenizer(file)


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` of ``text``; a NULL text is empty.  A column of that name is replaced.

    ``path`` names a tokenizer.json file that every executor has, by default byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    docs = docs.drop("token_ids")
    names, at = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_file(path))
        for batch in batches:
            for part in _slices(batch):
                ids = [tokenizer.encode(t or "") for t in part.column(at).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "token_ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``token_ids``; NULL ids give an empty text.  A column of that name is replaced."""
    docs = docs.drop("decoded")
    names, at = docs.columns, docs.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_file(path))
        for batch in batches:
            for part in _slices(batch):
                lists = part.column(at).fill_null([])
                ends, ids = lists.offsets.to_pylist(), lists.values.to_numpy()
                texts = [tokenizer.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("decoded", T.StringType())]))
