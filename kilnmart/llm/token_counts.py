"""Counting the tokens of documents without producing token ids.

For tokenizers that drop white space, a text's tokens are those of its words
(runs between white space), so a word's tokens are counted once for all
documents. Batches of documents list their distinct words with the rows and
times each occurs; the lists are dealt out by word, a task counts each of
its distinct words once, and sums per document come back.

Words that occur in many documents of a batch are counted where they stand:
their lists of rows would otherwise all meet in one task.

Defined cases: a missing, empty or blank text has no tokens; repeated rows
are counted each; an empty table gives no rows. Give a stored table, whose
rows come in the same order when a task is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kilnmart.llm.text import coded, hashes_of, holders_of, slices, spans_of, whole_texts, words_of

# A word in more than this share of a batch's documents is counted in place.
COMMON_SHARE = 1 / 64
LISTS = "chunk long, bucket int, words binary, holders binary, holder binary, times binary, sums binary"


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_json: str) -> Tokenizer:
    """A tokenizer whose tokens never cross or contain white space.

    Kept for all tasks of a process: dropped ones do not give back their memory.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apart = [tokenizer.encode(w, add_special_tokens=False).ids for w in ("word", "another")]
    if tokenizer.encode(" word \n another ", add_special_tokens=False).ids != sum(apart, []):
        raise ValueError("token counts by word need a tokenizer that drops white space")
    return tokenizer


def sizes_of(tokenizer: Tokenizer, words: list[str]) -> np.ndarray:
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return np.fromiter(map(len, encoded), np.int64, len(words))


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens): one row for each row of ``docs``."""
    word_tokenizer(tokenizer_json)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = f", doc_ids array<{kind}>, n_bytes array<long>"
    lists = whole_texts(docs, "doc_id").mapInArrow(
        lambda batches: _word_lists(batches, tokenizer_json, buckets), LISTS + own
    )
    sums = lists.repartition(buckets, "bucket").mapInArrow(
        lambda batches: _sums(batches, tokenizer_json),
        "chunk long, holder binary, sums binary" + own,
    )
    return sums.groupBy("chunk").applyInArrow(_by_document, f"doc_id {kind}, n_bytes long, n_tokens long")


def _word_lists(batches: Iterator[pa.RecordBatch], tokenizer_json: str, buckets: int):
    tokenizer, part = word_tokenizer(tokenizer_json), TaskContext.get().partitionId()
    for number, batch in enumerate(slices(batches)):
        count = batch.num_rows
        chunk = (part << 32) + number
        words, rows = words_of(batch["text"])
        codes, distinct = coded(words)
        holder, times, code, holders = holders_of(codes, rows, count, len(distinct))
        common = holders > max(1, count * COMMON_SHARE)
        sizes = np.zeros(len(distinct), np.int64)
        sizes[common] = sizes_of(tokenizer, distinct.filter(pa.array(common)).to_pylist())
        local = np.bincount(holder, weights=times * sizes[code], minlength=count).astype(np.int64)
        documents = (chunk, chunk % buckets, b"", b"", b"", b"", local.tobytes())
        bucket = (hashes_of(distinct) % np.uint64(buckets)).astype(np.int64)
        rare = np.flatnonzero(~common)
        order = rare[np.argsort(bucket[rare], kind="stable")]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        first = np.cumsum(holders) - holders
        out = [documents]
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[b] : cuts[b + 1]]
            places = spans_of(first[own], holders[own])
            names = "\n".join(distinct.take(pa.array(own)).to_pylist()).encode()
            lists = (holders[own], np.uint16), (holder[places], np.uint16), (times[places], np.int32)
            out.append((chunk, b, names, *(x.astype(t).tobytes() for x, t in lists), b""))
        rest = [None] * (len(out) - 1)
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
        columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
        columns.append(pa.array([batch["doc_id"].to_pylist(), *rest], pa.list_(batch["doc_id"].type)))
        columns.append(pa.array([pc.binary_length(batch["text"]).to_pylist(), *rest], pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays(
            columns,
            ["chunk", "bucket", "words", "holders", "holder", "times", "sums", "doc_ids", "n_bytes"],
        )


def _sums(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """Tokens per document from the words of one bucket, each word counted once."""
    tokenizer, known = word_tokenizer(tokenizer_json), {}
    for batch in batches:
        holder, sums = [], []
        for row in batch.select(["words", "holders", "holder", "times", "sums"]).to_pylist():
            if not row["words"]:  # the documents themselves, with sums counted in place
                holder.append(b"")
                sums.append(row["sums"])
                continue
            words = row["words"].decode().split("\n")
            new = [w for w in words if w not in known]
            known.update(zip(new, sizes_of(tokenizer, new).tolist()))
            size = np.repeat([known[w] for w in words], np.frombuffer(row["holders"], np.uint16))
            rows = np.frombuffer(row["holder"], np.uint16)
            total = np.bincount(rows, weights=size * np.frombuffer(row["times"], np.int32))
            holder.append((some := np.flatnonzero(total)).astype(np.uint16).tobytes())
            sums.append(total[some].astype(np.int64).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["chunk"], pa.array(holder, pa.binary()), pa.array(sums, pa.binary()), batch["doc_ids"], batch["n_bytes"]],
            ["chunk", "holder", "sums", "doc_ids", "n_bytes"],
        )


def _by_document(chunk: pa.Table) -> pa.Table:
    """Add up the sums of one batch of documents."""
    own = chunk.filter(pc.is_valid(chunk["doc_ids"]))
    doc_ids, n_bytes = (own[c].combine_chunks().flatten() for c in ("doc_ids", "n_bytes"))
    total = np.zeros(len(doc_ids), np.int64)
    for holder, sums in zip(chunk["holder"].to_pylist(), chunk["sums"].to_pylist()):
        rows = np.frombuffer(holder, np.uint16) if holder else slice(None)
        total[rows] += np.frombuffer(sums, np.int64)
    return pa.table({"doc_id": doc_ids, "n_bytes": n_bytes, "n_tokens": total})
