"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut at two random places and written as prefix, suffix, middle or as
suffix, prefix, middle, each part behind its marker. Some documents stay plain.
The cuts depend on the document's id alone, so every run makes the same ones.

Places are counted in characters, but texts are UTF-8 bytes. To find a place
without decoding each text, a rolling hash of the last 16 bytes cuts texts into
chunks wherever the content says so; passages that many documents share thus
fall into the same chunks. Each task keeps a bounded cache from a chunk's bytes
to its summary: the characters that begin in it, whether it holds a marker, and
the bytes at its two ends, which tell whether a marker lies across a border.
Running sums of the counts lead to the chunk that holds a cut, and only that
chunk is read closely. A chunk is looked up by all of its bytes, so two chunks
with equal hashes never share a summary.

Defined cases: a missing text counts as empty and stays plain, as does a text
that holds a marker; a missing ``doc_id`` counts as an empty one; repeated rows
give equal results; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.text import mixed, slices, strings, whole_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Chunk lengths in bytes: never below LEAST unless the text ends, never above MOST.
LEAST, MOST = 64, 4096
# A chunk ends where these bits of the rolling hash are zero: every 512 bytes or so.
END_BITS = np.uint32(511)
# Chunk bytes that a task remembers.
CACHE_BYTES = 32 << 20

_BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_WITHIN_CHARACTER = bytes(range(0x80, 0xC0))


class Summary(NamedTuple):
    """What a text's cuts need to know of one chunk."""

    chars: int
    marked: bool
    head: bytes
    tail: bytes


class ChunkCache:
    """Summaries of the chunks met lately, found by their whole content."""

    def __init__(self, size: int = CACHE_BYTES):
        self.size = size
        self.used = 0
        self.known: dict[bytes, Summary] = {}

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            chars = len(chunk.translate(None, _WITHIN_CHARACTER))
            found = Summary(chars, any(m in chunk for m in MARKERS), chunk[:2], chunk[-2:])
            self.known[chunk] = found
            self.used += len(chunk)
            while self.used > self.size:
                oldest = next(iter(self.known))
                del self.known[oldest]
                self.used -= len(oldest)
        return found


def chunk_ends(raw: np.ndarray) -> list[int]:
    """Positions after which the content allows a chunk to end."""
    rolling = _BYTE_HASHES[raw]
    for width in (1, 2, 4, 8):
        earlier = rolling[:-width]
        turned = (earlier << np.uint32(width)) | (earlier >> np.uint32(32 - width))
        rolling = np.concatenate([rolling[:width], rolling[width:] ^ turned])
    return (np.flatnonzero((rolling & END_BITS) == 0) + 1).tolist()


def borders(ends: list[int], start: int, stop: int) -> list[int]:
    """The chunk borders of the text from ``start`` to ``stop``, both included."""
    cuts = [start]
    while stop - cuts[-1] > LEAST:
        following = bisect_left(ends, cuts[-1] + LEAST)
        cut = min(ends[following] if following < len(ends) else stop, cuts[-1] + MOST)
        if cut >= stop:
            break
        cuts.append(cut)
    return cuts + [stop] if stop > start else cuts


class Chunked:
    """One text as summarised chunks."""

    def __init__(self, data: bytes, cuts: list[int], cache: ChunkCache):
        self.data, self.cuts = data, cuts
        self.parts = [cache.summary(data[a:b]) for a, b in pairwise(cuts)]
        self.before = [0, *accumulate(p.chars for p in self.parts)]

    @property
    def chars(self) -> int:
        return self.before[-1]

    @property
    def marked(self) -> bool:
        across = (a.tail + b.head for a, b in pairwise(self.parts))
        return any(p.marked for p in self.parts) or any(m in ends for ends in across for m in MARKERS)

    def place(self, char: int) -> int:
        """Where in the data the given character begins, or where the text ends."""
        if char >= self.chars:
            return self.cuts[-1]
        part = bisect_right(self.before, char) - 1
        start, stop = self.cuts[part], self.cuts[part + 1]
        within = char - self.before[part]
        if self.parts[part].chars == stop - start:
            return start + within
        chunk = np.frombuffer(self.data, np.uint8, stop - start, start)
        return start + int(np.flatnonzero((chunk & 0xC0) != 0x80)[within])


def fill_in_middle(
    docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20
) -> DataFrame:
    """Rearranged texts: doc_id, n, form, prefix_chars, middle_chars, output.

    ``rearranged`` percent of the documents are rearranged, and of these
    ``suffix_first`` percent begin with the suffix. ``n`` counts the text's
    characters; the two lengths are NULL for plain documents.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        for batch in slices(batches):
            raw, offsets = strings(batch["text"])
            ends, data = chunk_ends(raw), raw.tobytes()
            rows = []
            for doc_id, start, stop in zip(
                batch["doc_id"].cast(pa.string()).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()
            ):
                text = Chunked(data, borders(ends, start, stop), cache)
                digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest()
                one, other, chance, order = struct.unpack(">4I", digest[:16])
                n = text.chars
                if not n or chance % 100 >= rearranged or text.marked:
                    rows.append((n, PLAIN, None, None, data[start:stop]))
                    continue
                first, second = sorted((one % (n + 1), other % (n + 1)))
                a, b = text.place(first), text.place(second)
                prefix, middle, suffix = (
                    MARKERS[0] + data[start:a],
                    MARKERS[2] + data[a:b],
                    MARKERS[1] + data[b:stop],
                )
                if order % 100 < suffix_first:
                    rows.append((n, SUFFIX_FIRST, first, second - first, suffix + prefix + middle))
                else:
                    rows.append((n, PREFIX_FIRST, first, second - first, prefix + suffix + middle))
            columns = zip(*rows)
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return whole_texts(docs, "doc_id").mapInArrow(rearrange, schema)


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that a rearranged one was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # No text that was cut holds a marker, so each marker stands exactly once.
    inner = F.substr(output, F.lit(len(PREFIX) + 1))
    last = F.substring_index(inner, MIDDLE, -1)
    body = F.substring_index(inner, MIDDLE, 1)

    def joined(marker: str, prefix: int, suffix: int) -> Column:
        return F.concat(
            F.substring_index(body, marker, prefix), last, F.substring_index(body, marker, suffix)
        )

    return (
        F.when(form == PREFIX_FIRST, joined(SUFFIX, 1, -1))
        .when(form == SUFFIX_FIRST, joined(PREFIX, -1, 1))
        .otherwise(output)
    )
