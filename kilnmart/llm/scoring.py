"""Scores of whole documents: a suffix tree beside a table of word counts.

Every document gets the log10 probability of its text under a suffix tree
learned from the documents that are not held out, and, to compare, under word
frequencies of the same documents. Both see the same tokens: lower-cased words
and one end.

Word counts are exact although no task holds the whole vocabulary: batches
of documents list the hashes of their distinct words, the lists are added up
by hash, and each list gets the counts of its own words back. Frequent words
are in each list once, so no list or task is larger than others.

Defined cases: a missing, empty or blank text is one end; rows without
``doc_id`` are scored and trained on; repeated rows are scored each; an empty
table gives no rows. Give a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.suffix_tree import fit
from kilnmart.llm.text import coded, hashes_of, holders_of, slices, spans_of, stored, words_of

# A batch's documents are kept in one list; its words in one list per bucket.
LISTS = (
    "chunk long, bucket int, words binary, trained binary, holders binary, holder binary, times binary, "
    "held_out array<boolean>, n_tokens array<long>, score array<double>"
)
NAMES = [c.split()[0] for c in LISTS.split(", ")]


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row for each row of ``docs``; those with ``held_out`` true teach nothing.

    Columns: doc_id, held_out, n_tokens, n_known (seen in training),
    train_tokens, base_score (by word counts), score (by the suffix tree).
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    tree = spark.sparkContext.broadcast(fit(texts.where("NOT held_out")))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches)):
            yield _lists(batch, (part << 32) + number, buckets, tree.value.score(batch["text"]))

    lists = stored(texts.mapInArrow(score, f"{LISTS}, doc_ids array<{kind}>"), "scores")
    words = lists.where("bucket >= 0").select("chunk", "bucket", "words", "trained")
    counts = stored(
        words.groupBy("bucket").applyInArrow(_counts, "chunk long, bucket int, counts binary, known long"), "counts"
    )
    known = counts.agg(F.sum("known")).first()[0] or 0
    trained = F.explode(F.arrays_zip("held_out", "n_tokens")).alias("d")
    ends, tokens = (
        lists.where("bucket < 0").select(trained).where("NOT d.held_out").agg(F.count("d"), F.sum("d.n_tokens")).first()
    )
    tokens = tokens or 0
    scale = float(np.log10(tokens + 0.5 * (known + (ends > 0) + 1)))
    end = float(np.log10(ends + 0.5))

    def by_document(chunk: pa.Table) -> pa.Table:
        own = chunk.filter(pc.is_valid(chunk["doc_ids"]))
        doc_ids, out, sizes, score = (own[c].combine_chunks().flatten() for c in ("doc_ids", "held_out", "n_tokens", "score"))
        logs, seen = np.full(len(doc_ids), end), np.full(len(doc_ids), int(ends > 0))
        for row in chunk.select(["counts", "holders", "holder", "times"]).to_pylist():
            if row["counts"] is None:
                continue
            count = np.repeat(np.frombuffer(row["counts"], np.int64), np.frombuffer(row["holders"], np.uint16))
            rows, times = np.frombuffer(row["holder"], np.uint16), np.frombuffer(row["times"], np.int32)
            logs += np.bincount(rows, weights=times * np.log10(count + 0.5), minlength=len(logs))
            seen += np.bincount(rows, weights=times * (count > 0), minlength=len(logs)).astype(np.int64)
        return pa.table(
            {
                "doc_id": doc_ids,
                "held_out": out,
                "n_tokens": sizes,
                "n_known": seen,
                "train_tokens": np.full(len(logs), tokens),
                "base_score": logs - scale * sizes.to_numpy(),
                "score": score,
            }
        )

    answered = lists.join(counts.drop("known"), ["chunk", "bucket"], "left").drop("words", "trained")
    return answered.groupBy("chunk").applyInArrow(
        by_document,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _lists(batch: pa.RecordBatch, chunk: int, buckets: int, score: np.ndarray) -> pa.RecordBatch:
    """The documents of a batch, and its distinct words by bucket with their holders."""
    count = batch.num_rows
    words, rows = words_of(pc.ascii_lower(batch["text"]))
    codes, distinct = coded(words)
    holder, times, code, holders = holders_of(codes, rows, count, len(distinct))
    teaches = ~batch["held_out"].to_numpy(zero_copy_only=False)
    trained = np.bincount(code, weights=times * teaches[holder], minlength=len(distinct)).astype(np.int64)
    hashes = hashes_of(distinct)
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    first = np.cumsum(holders) - holders
    out = [(chunk, -1, *[None] * 5)]
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[b] : cuts[b + 1]]
        places = spans_of(first[own], holders[own])
        lists = (trained, np.int32), (holders, np.uint16)
        entries = (holder, np.uint16), (times, np.int32)
        data = [x[own].astype(t) for x, t in lists] + [x[places].astype(t) for x, t in entries]
        out.append((chunk, b, hashes[own].tobytes(), *(x.tobytes() for x in data)))
    types = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
    columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
    sizes = np.bincount(rows, minlength=count) + 1
    for own in (batch["held_out"], pa.array(sizes), pa.array(score), batch["doc_id"]):
        columns.append(pa.array([own.to_pylist(), *[None] * (len(out) - 1)], pa.list_(own.type)))
    return pa.RecordBatch.from_arrays(columns, [*NAMES, "doc_ids"])


def _counts(bucket: pa.Table) -> pa.Table:
    """Training counts of one bucket's words, in the order of each list."""
    lists = [np.frombuffer(x, np.uint64) for x in bucket["words"].to_pylist()]
    trained = np.concatenate([np.frombuffer(x, np.int32) for x in bucket["trained"].to_pylist()])
    distinct, owner = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(owner, weights=trained, minlength=len(distinct)).astype(np.int64)
    answers = np.split(total[owner], np.cumsum([len(x) for x in lists])[:-1])
    known = np.zeros(len(lists), np.int64)
    known[0] = np.count_nonzero(total)
    return pa.table(
        {
            "chunk": bucket["chunk"],
            "bucket": bucket["bucket"],
            "counts": pa.array([x.tobytes() for x in answers], pa.binary()),
            "known": known,
        }
    )
