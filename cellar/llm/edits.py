"""Token counts of documents that are edited, without encoding them anew.

A text is cut into segments where tokens can't cross, and a tree holds the sums of their counts.  An edit encodes only the
segments that it touches, and a neighbour if the cut beside it no longer is one.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cellar.llm.bpe import CUT, Tokenizer, shared_tokenizer, tokenizer_file

#: Characters after which a segment ends at the next cut.
SEGMENT = 200

#: Personal data: IPv4 addresses and numbers of nine digits or more, and before them mail addresses (tried only where a word begins).
NUMBERS = regex.compile(r"\b(?:\d{1,3}\.){3}\d{1,3}\b|\b\d(?:[ -]?\d){8,}\b")
PERSONAL = regex.compile(r"(?:(?<![\w.+-])|\G)[\w.+-]++@[\w-]+(?:\.[\w-]+)+|" + NUMBERS.pattern)


class CountedText:
    """A text as segments with their token counts and a tree of sums."""

    def __init__(self, text: str, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.encoded = tokenizer, 0
        self.segments: list[str] = []
        start = 0
        while cut := CUT.search(text, start + SEGMENT):
            self.segments.append(text[start:cut.start()])
            start = cut.start()
        self.segments.append(text[start:])
        self.size = 1 << (len(self.segments) - 1).bit_length()
        self.counts = [0] * (2 * self.size)
        self.counts[self.size:self.size + len(self.segments)] = [len(tokenizer.encode(s)) for s in self.segments]
        for i in range(self.size - 1, 0, -1):
            self.counts[i] = self.counts[2 * i] + self.counts[2 * i + 1]
        self.starts = [0]
        for s in self.segments[:-1]:
            self.starts.append(self.starts[-1] + len(s))

    @property
    def tokens(self) -> int:
        """Tokens of the whole text."""
        return self.counts[1]

    def _is_cut(self, left: int, right: int) -> bool:
        """Whether no token can cross from one segment to the next."""
        a, b = self.segments[left], self.segments[right]
        return bool(CUT.match(a[-1:] + b[:2], 1)) if a and b else False

    def _store(self, at: int, text: str) -> None:
        self.segments[at] = text
        self.encoded += len(text)
        node = self.size + at
        change = len(self.tokenizer.encode(text)) - self.counts[node]
        while node:
            self.counts[node] += change
            node //= 2

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace the spans (start, end, text) of the text as it was built; they must not overlap."""
        for start, end, new in sorted(edits, reverse=True):  # so that what lies left of an edit is as it was built
            first = bisect.bisect_right(self.starts, start) - 1
            last = max(first, bisect.bisect_left(self.starts, end) - 1)
            text, at = "".join(self.segments[first:last + 1]), start - self.starts[first]
            for i in range(first + 1, last + 1):
                self._store(i, "")
            self.segments[first] = text[:at] + new + text[at + end - start:]
            right = last + 1
            while right < len(self.segments) and not self._is_cut(first, right):
                self.segments[first] += self.segments[right]
                self._store(right, "")
                right += 1
            left = first - 1
            while left > 0 and not self.segments[left]:
                left -= 1
            if left >= 0 and not self._is_cut(left, first):
                self.segments[left] += self.segments[first]
                self._store(first, "")
                first = left
            self._store(first, self.segments[first])


def personal_data(text: str) -> list[tuple[int, int, str]]:
    """Edits that replace personal data by a mark."""
    pattern = PERSONAL if "@" in text else NUMBERS  # without that sign there is no mail address to look for
    return [(m.start(), m.end(), "[removed]") for m in pattern.finditer(text)]


def edited_token_counts(docs: DataFrame, edits: Callable[[str], list[tuple[int, int, str]]] = personal_data,
                        path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens_before, n_tokens, n_edits, n_chars_encoded) per row of ``docs`` (doc_id, text).

    ``edits`` gives the spans to replace in a text; ``n_chars_encoded`` is what had to be encoded again for them.  NULL is an
    empty text.  Every row gets its counts, also repeated ones; no rows give none.  ``path`` is as for encoding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_file(path))
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                counted = CountedText(text or "", tokenizer)
                before, changes = counted.tokens, edits(text or "")
                counted.replace(changes)
                out.append((before, counted.tokens, len(changes), counted.encoded))
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*out))] if out else
                                  [batch.column(0)] * 5, ["doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_chars_encoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens_before long, n_tokens long, n_edits long, n_chars_encoded long")
