"""Packing documents into token sequences of one length.

All documents are laid end to end, each followed by an end token, and the
whole is cut into windows of ``length`` tokens, so only the last window has
padding. Two passes find where a document lies: the first tokenises every
partition and notes how many tokens came before each document there; prefix
sums over the partitions' totals (one row per partition) then give every
document its place in the whole, and the second pass cuts it at the window
borders. No text or token is shuffled.

A byte-level vocabulary is applied once per distinct word of a batch. Its
split rule starts a new piece at every single space before a visible
character, so texts cut there give the same ids as whole ones; texts with
other white space after a space, or with special strings, are encoded whole.

Defined cases: a missing or empty text is one end token; repeated rows are
packed as often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnmart.llm.text import coded, slices, spans_of, stored, whole_texts

# How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before other white space or at the end: no place to cut.
UNCUT = r" (?:[\s\v\x1c-\x1f\x{85}]|\p{Z}|$)"


def byte_vocabulary(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding stated by a byte-level BPE file of the ``tokenizers`` library."""
    spec = json.loads(tokenizer_json)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of many texts at once."""

    def __init__(self, tokenizer_json: str):
        self.encoding = byte_vocabulary(tokenizer_json)
        self.whole = "|".join([UNCUT, *map(re.escape, self.encoding.special_tokens_set)])
        self.ids = lru_cache(1 << 18)(self.encoding.encode_ordinary)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        whole = pc.match_substring_regex(texts, self.whole)
        cut = self._encode_words(texts.filter(pc.invert(whole)))
        return [
            np.array(self.encoding.encode(t.as_py(), allowed_special="all"), np.uint32) if w else next(cut)
            for t, w in zip(texts, whole.to_numpy(zero_copy_only=False))
        ]

    def _encode_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        spaced = np.ones(ends[-1] if len(ends) else 0, bool)
        spaced[np.concatenate([[0], ends[:-1]])[: len(ends)].astype(int)] = False
        words = pc.binary_join_element_wise(pc.if_else(pa.array(spaced), " ", ""), lists.flatten(), "")
        codes, distinct = coded(words)
        pieces = [self.ids(word) for word in distinct.to_pylist()]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter(chain.from_iterable(pieces), np.uint32, int(sizes.sum()))
        tokens = flat[spans_of((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
        upto = np.concatenate([[0], np.cumsum(sizes[codes])])[np.concatenate([[0], ends])]
        return (tokens[a:b] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist()))


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int = 0) -> DataFrame:
    """Documents as token ids, with their place inside their partition.

    Columns: doc_id, part, before (tokens earlier in the partition), n_tokens,
    ids (unsigned little-endian 32-bit integers, ``end_id`` last).
    """
    end = np.array([end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = Encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [np.concatenate([x, end]) for x in encoder.encode(batch["text"])]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(before),
                    pa.array(sizes),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                ],
                ["doc_id", "part", "before", "n_tokens", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, part int, before long, n_tokens long, ids binary"
    return whole_texts(docs, "doc_id").mapInArrow(encode, schema)


def pack(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents by sequence: each token lies in exactly one piece.

    Columns: doc_id, start (tokens of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence), ids.
    """
    tokens = stored(tokenized(docs, tokenizer_json, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row per partition: a bounded table, safe to broadcast.
    placed = tokens.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("place"), "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, sizes, totals, places, ids = [], [], [], [], [], []
            for row, (place, data) in enumerate(zip(batch["place"].to_pylist(), batch["ids"])):
                view = data.as_buffer()
                total, start = view.size // 4, 0
                while start < total:
                    size = min(length - (place + start) % length, total - start)
                    rows.append(row)
                    starts.append(start)
                    sizes.append(size)
                    totals.append(total)
                    places.append(place + start)
                    ids.append(view.slice(4 * start, 4 * size).to_pybytes())
                    start += size
            place = np.array(places, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array(place // length),
                    pa.array(place % length),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.mapInArrow(cut, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences (sequence_id, ids), put together from their pieces.

    A sequence has at most as many pieces as tokens, so a group stays small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids")
    )
