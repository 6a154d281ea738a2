"""Removing passages that already stand earlier in the corpus.

A byte is removed when a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or before in the same one. All
strings are judged on the texts as given.

Sorting every suffix of a corpus is out of reach, so a difference cover picks
some: for any two places there is a shift below ``PERIOD`` that takes both to a
picked place. Two equal strings therefore share a picked window of
``length - PERIOD + 1`` bytes. The work has three steps over packed chunks of
documents:

1. Name the picked windows and find which of them stand twice. Name also the
   segments between places that the text itself marks: where a whole segment
   stands earlier, so does every string in it, and copies end here.
2. Name the strings that hold a repeated window, outside settled segments, sort
   the names and compare neighbours by place. A string's first place is never in
   a settled segment, so it is always among these.
3. Remove the bytes of all strings that stand earlier.

A chunk sends each name once, with its first place, so a line that stands in
every document is no heavier than others, and gets one bit back for each name.

Two different strings share a 64-bit name about once in ten to the nineteenth
pairs. Defined cases: a missing text is empty; rows without ``doc_id`` come
last; rows that repeat a ``doc_id`` stand in the order of their texts' hashes;
an empty table gives no rows.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.text import map_texts, mixed, stored, strings

LENGTH = 100
PERIOD = 57
# Differences of these give every remainder modulo PERIOD.
COVER = [0, 1, 3, 13, 32, 36, 43, 52]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LAST = (1 << 63) - 1
# One place in so many starts a segment.
SEGMENT = 128
# Text bytes of a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20
# Text bytes behind each bucket of names, at most.
BUCKET_BYTES = 32 << 20

WINDOWS, SEGMENTS, STRINGS = range(3)
SENT = "chunk long, step int, bucket long, names binary, owners binary, places binary"
ANSWERED = "chunk long, step int, bucket long, bits binary"


class Chunk:
    """The documents of a chunk in their order, as one run of bytes."""

    def __init__(self, packed: pa.Table, length: int, buckets: int):
        self.number = packed["chunk"][0].as_py()
        self.docs = pa.ipc.open_stream(packed["docs"][0].as_buffer()).read_all()
        self.length = length
        self.buckets = buckets
        self.raw, self.offsets = strings(self.docs["text"].combine_chunks())
        self.owner = np.repeat(np.arange(len(self.docs), dtype=np.int32), np.diff(self.offsets))
        place = np.arange(len(self.raw), dtype=np.int32)
        self.left = self.offsets[1:].astype(np.int32)[self.owner] - place
        self.within = place - self.offsets[:-1].astype(np.int32)[self.owner]
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(len(self.raw), BASE, np.uint64)) * np.uint64(INVERSE)
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum((self.raw + np.uint64(1)) * powers)])
            self.inverses = np.cumprod(np.full(len(self.raw), INVERSE, np.uint64)) * np.uint64(BASE)

    def names(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """A 64-bit name for the string of ``length`` bytes at each start."""
        with np.errstate(over="ignore"):
            return mixed((self.sums[starts + length] - self.sums[starts]) * self.inverses[starts])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and names of the windows that the difference cover picks."""
        covered = np.isin(np.arange(PERIOD), COVER)
        starts = np.flatnonzero(covered[self.within % PERIOD] & (self.left > self.length - PERIOD))
        return starts, self.names(starts, self.length - PERIOD + 1)

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and names of segments: runs of strings between marked places."""
        mark = np.zeros(len(self.raw), np.uint32)
        for i in range(4):
            mark[: len(self.raw) - i] += self.raw[i:].astype(np.uint32) << np.uint32(8 * i)
        mark = (mark * np.uint32(0x9E3779B1)) >> np.uint32(16)
        starts = np.flatnonzero(((mark % SEGMENT == 0) | (self.within == 0)) & (self.left >= self.length))
        ends = np.minimum(np.append(starts[1:], len(self.raw)), starts + self.left[starts] - self.length + 1)
        return starts, ends, self.names(starts, ends - starts + self.length - 1)

    def near(self, windows: np.ndarray) -> np.ndarray:
        """Which places start a whole string that holds one of the windows given."""
        first = np.maximum(windows - PERIOD + 1, self.offsets[:-1][self.owner[windows]])
        return self.covered(first, windows + 1) & (self.left >= self.length)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which places lie in one of the ranges given."""
        size = len(self.raw) + 1
        change = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(change)[:-1] > 0

    def send(self, step: int, names: np.ndarray, starts: np.ndarray) -> pa.Table:
        """Each distinct name once, with the document it first stands in, in lists by bucket.

        Windows need no place, and half a name: a false match costs only work.
        """
        own, first, _, _ = _distinct(names)
        cuts = _bucket_cuts(own, self.buckets)
        used = np.flatnonzero(np.diff(cuts)).tolist()
        owner = self.owner[starts[first]]
        keys = np.stack([self.docs[c].to_numpy() for c in ("place", "tie")], axis=1)
        rows = []
        for bucket in used:
            part = slice(cuts[bucket], cuts[bucket + 1])
            if step == WINDOWS:
                rows.append((own[part].astype(np.uint32).tobytes(), b"", b""))
            else:
                holders, at = np.unique(owner[part], return_inverse=True)
                rows.append((own[part].tobytes(), at.astype(np.uint16).tobytes(), keys[holders].tobytes()))
        return pa.table(
            {
                "chunk": pa.array([self.number] * len(used), pa.int64()),
                "step": pa.array([step] * len(used), pa.int32()),
                "bucket": pa.array(used, pa.int64()),
                **{c: pa.array([r[i] for r in rows], pa.binary()) for i, c in enumerate(("names", "owners", "places"))},
            }
        )

    def known(self, step: int, names: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Which strings stand twice (windows) or stand earlier (others)."""
        own, first, order, times = _distinct(names)
        cuts = _bucket_cuts(own, self.buckets)
        bits = np.zeros(len(own), bool)
        answers = answers.filter(pc.equal(answers["step"], step))
        for bucket, data in zip(answers["bucket"].to_pylist(), answers["bits"].to_pylist()):
            start, end = cuts[bucket : bucket + 2]
            bits[start:end] = np.unpackbits(np.frombuffer(data, np.uint8), count=end - start)
        known = np.ones(len(names), bool)
        if step == WINDOWS:
            known[order] = np.repeat(bits | (times > 1), times)
        else:
            known[first] = bits
        return known

    def open_strings(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places whose strings stand earlier by their segment; starts and names of those still open."""
        starts, names = self.windows()
        near = self.near(starts[self.known(WINDOWS, names, answers)])
        starts, ends, names = self.segments()
        earlier = self.known(SEGMENTS, names, answers)
        settled = self.covered(starts[earlier], ends[earlier])
        still = np.flatnonzero(near & ~settled)
        return settled, still, self.names(still, self.length)


def _distinct(names: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct names in order, where each stands first, the order of all, and times of each."""
    order = np.argsort(names)
    ranked = names[order]
    begins = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]))
    first = np.minimum.reduceat(order, begins) if len(names) else order
    return ranked[begins], first, order, np.diff(begins, append=len(names))


def _bucket_cuts(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted names: buckets are equal ranges of names."""
    bucket = (names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def _answers(lists: pa.Table) -> pa.Table:
    """For each name sent: whether another chunk has it too (windows) or has it earlier."""
    windows = lists["step"][0].as_py() == WINDOWS
    parts = [np.frombuffer(x, np.uint32 if windows else np.uint64) for x in lists["names"].to_pylist()]
    _, _, order, times = _distinct(np.concatenate(parts))
    if windows:
        known = np.repeat(times > 1, times)
    else:
        # Rank the documents, then compare each name's with the lowest of its equals.
        places = [np.frombuffer(x, np.int64).reshape(-1, 2) for x in lists["places"].to_pylist()]
        sizes = [len(x) for x in places]
        place, tie = np.concatenate(places).T
        rank = np.empty(len(place), np.int64)
        rank[np.lexsort((np.repeat(lists["chunk"].to_numpy(), sizes), tie, place))] = np.arange(len(place))
        before = np.cumsum(sizes) - sizes
        owners = [np.frombuffer(x, np.uint16) + b for x, b in zip(lists["owners"].to_pylist(), before)]
        ranks = rank[np.concatenate(owners)][order]
        known = ranks > np.repeat(np.minimum.reduceat(ranks, np.cumsum(times) - times), times)
    bits = np.empty(len(order), bool)
    bits[order] = known
    split = np.split(bits, np.cumsum([len(p) for p in parts])[:-1])
    data = pa.array([np.packbits(x).tobytes() for x in split], pa.binary())
    return pa.table({"chunk": lists["chunk"], "step": lists["step"], "bucket": lists["bucket"], "bits": data})


def _packed(docs: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of documents as one compressed value, in the order of their places."""
    rows = pa.Table.from_batches([docs]).sort_by([("place", "ascending"), ("tie", "ascending")])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows.combine_chunks())
    number = pa.array([uuid.uuid4().int >> 65], pa.int64())
    return pa.record_batch({"chunk": number, "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def remove_repeats(docs: DataFrame, length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row for each row of ``docs``, with what is left of its text.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept
    (the remaining bytes). ``length`` must exceed PERIOD.
    """
    if length <= PERIOD:
        raise ValueError(f"length must exceed {PERIOD}")
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, 1 + total // BUCKET_BYTES)
    placed = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("place"),
        F.xxhash64(text).alias("tie"),
        text.alias("text"),
    )
    # Stored, so that a chunk keeps its number and its documents in every step.
    chunks = stored(map_texts(placed, _packed, "chunk long, docs binary", chunk_bytes), "repeats")

    def send_first(packed: pa.RecordBatch) -> list[pa.RecordBatch]:
        chunk = Chunk(pa.Table.from_batches([packed]), length, buckets)
        starts, names = chunk.windows()
        first, _, whole = chunk.segments()
        return chunk.send(WINDOWS, names, starts).to_batches() + chunk.send(SEGMENTS, whole, first).to_batches()

    def send_strings(packed: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(packed, length, buckets)
        _, starts, names = chunk.open_strings(answers)
        return chunk.send(STRINGS, names, starts)

    def remove(packed: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(packed, length, buckets)
        earlier, starts, names = chunk.open_strings(answers)
        earlier[starts[chunk.known(STRINGS, names, answers)]] = True
        repeated = np.flatnonzero(earlier)
        gone = chunk.covered(repeated, repeated + length)
        begins = gone & (np.concatenate([[False], ~gone[:-1]])[: len(gone)] | (chunk.within == 0))
        count = len(chunk.docs)
        pieces = [
            chunk.raw[a:b][~gone[a:b]].tobytes() for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())
        ]
        return pa.table(
            {
                "doc_id": chunk.docs["doc_id"],
                "n_bytes": np.diff(chunk.offsets),
                "n_removed": np.bincount(chunk.owner[gone], minlength=count),
                "n_spans": np.bincount(chunk.owner[begins], minlength=count),
                "kept": pa.array(pieces, pa.binary()),
            }
        )

    def each(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield from send_first(batch.slice(row, 1))

    def ask(lists: DataFrame) -> DataFrame:
        return stored(lists.groupBy("step", "bucket").applyInArrow(_answers, ANSWERED), "repeats")

    first = ask(chunks.mapInArrow(each, SENT))
    by_chunk = chunks.groupBy("chunk")
    second = ask(by_chunk.cogroup(first.groupBy("chunk")).applyInArrow(send_strings, SENT))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_chunk.cogroup(first.unionByName(second).groupBy("chunk")).applyInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
