"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint takes, bit by bit, the majority of the hashes of
its word shingles. Two fingerprints link when they differ in at most
``max_bits`` bits, and linked documents form groups.

Links are found without comparing all pairs. Of the two 32-bit halves of two
linked fingerprints, one differs in at most two bits, so the balls of radius
one around that half meet. Every distinct fingerprint is listed in a table
under each value in its two balls; fingerprints that share an entry are
compared in full. Equal fingerprints are merged before, so a document copied
a million times costs one entry.

Each table entry answers with a spanning forest of its links, never with all
pairs. An entry with more than ``entry_limit`` fingerprints, which only a huge
family of near copies can fill, is not compared pair by pair: its members are
listed under every value that differs from them in at most two bits, and all
that share such a value differ in at most four and link to the smallest one.
Both ways find exactly the same groups.

Defined cases: a missing or wordless text has fingerprint zero and links like
any other; repeated rows are one group; rows without ``doc_id`` keep their
row and take the group of their fingerprint; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.text import bounds, map_texts, strings, whole_texts, words_of
from kilnmart.operators.components import connected_components
from kilnmart.sources.store import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints under one table entry that are compared with each other.
ENTRY_LIMIT = 4096


def fingerprints_of(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit fingerprint for each text."""
    words, rows = words_of(pc.ascii_lower(texts))
    result = np.zeros(len(texts), np.uint64)
    if not len(words):
        return result
    # One buffer with a space after each word: a shingle is a slice of it.
    raw, offsets = strings(pc.binary_join_element_wise(words, "", " "))
    buffer = raw.tobytes()
    first = bounds(rows, len(texts))
    size = np.diff(first)
    shingles = np.where(size > 0, np.maximum(size - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    start = np.repeat(first[:-1], shingles) + np.arange(len(owner)) - np.repeat(
        np.cumsum(shingles) - shingles, shingles
    )
    last = np.minimum(start + shingle, first[1:][owner])
    digest = xxhash.xxh64_intdigest
    ends = (offsets[last] - 1).tolist()
    hashes = np.fromiter(
        (digest(buffer[a:b], HASH_SEED) for a, b in zip(offsets[start].tolist(), ends)),
        np.uint64,
        len(owner),
    )
    filled = np.flatnonzero(shingles)
    begins = (np.cumsum(shingles) - shingles)[filled]
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), begins)
        majority = (2 * ones > shingles[filled].astype(np.uint64)).astype(np.uint64)
        result[filled] |= majority << np.uint64(bit)
    return result


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint): one row for each row of ``docs``, the fingerprint as a signed long."""

    def fingerprint(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = fingerprints_of(batch["text"], shingle).view(np.int64)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(whole_texts(docs, "doc_id"), fingerprint, f"doc_id {kind}, fingerprint long")


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS, entry_limit: int = ENTRY_LIMIT) -> DataFrame:
    """(fingerprint, root) for every fingerprint that links to a different one.

    ``root`` is the same for all fingerprints of a group. ``max_bits`` may be
    at most 5: up to there one half differs in at most two bits.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5")
    distinct = prints.select("fingerprint").distinct()
    balls = [0, *(1 << bit for bit in range(32))]
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    entries = distinct.select(
        "fingerprint",
        F.explode(
            F.concat(
                F.array(*(low.bitwiseXOR(F.lit(m)) for m in balls)),
                # The sign bit keeps the entries of the two halves apart.
                F.array(*(high.bitwiseXOR(F.lit(m)).bitwiseOR(F.lit(-(1 << 63))) for m in balls)),
            )
        ).alias("entry"),
    )
    found = cut_lineage(
        entries.repartition("entry")
        .sortWithinPartitions("entry", "fingerprint")
        .mapInArrow(lambda batches: _links(batches, max_bits, entry_limit), "a long, b long")
    )
    crowded = found.where("b IS NULL").select(F.col("a").alias("fingerprint")).distinct()
    links = found.where("b IS NOT NULL").unionByName(_links_by_centre(crowded, max_bits))
    return connected_components(links).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root")
    )


def _links(batches: Iterator[pa.RecordBatch], max_bits: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints under the same entry, from rows sorted by entry."""
    entry, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The last two entries found to hold more than ``limit`` fingerprints: a batch
    # may begin with the rest of one and end in the next.
    crowded: list[int] = []
    for batch in batches:
        entry = np.concatenate([entry, batch["entry"].to_numpy()])
        prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
        # The last entry may go on in the next batch.
        whole = int(np.searchsorted(entry, entry[-1])) if len(entry) else 0
        if len(entry) - whole > limit:
            crowded, whole = [*(c for c in crowded[-1:] if c != entry[-1]), int(entry[-1])], len(entry)
        yield _links_within(entry[:whole], prints[:whole], max_bits, limit, crowded)
        entry, prints = entry[whole:], prints[whole:]
    yield _links_within(entry, prints, max_bits, limit, crowded)


def _links_within(entry, prints, max_bits: int, limit: int, crowded: list[int]) -> pa.RecordBatch:
    last = np.searchsorted(entry, entry, side="right")
    size = last - np.searchsorted(entry, entry)
    many = (size > limit) | np.isin(entry, np.array(crowded, np.int64))
    position = np.flatnonzero((size > 1) & ~many)
    parent: dict[int, int] = {}
    links: list[tuple[int, int | None]] = [(int(x), None) for x in np.unique(prints[many])]
    step = 1
    while len(position := position[position + step < last[position]]):
        bits = np.bitwise_count((prints[position] ^ prints[position + step]).view(np.uint64))
        near = position[bits <= max_bits]
        for a, b in zip(prints[near].tolist(), prints[near + step].tolist()):
            if (x := _root(parent, a)) != (y := _root(parent, b)):
                parent[x] = y
                links.append((a, b))
        step += 1
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _root(parent: dict[int, int], node: int) -> int:
    while (up := parent.get(node, node)) != node:
        parent[node] = node = parent.get(up, up)
    return node


def _links_by_centre(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints through the values that lie within half of ``max_bits`` of both.

    An odd ``max_bits`` uses the ball below for one side, so that no link is too long.
    """
    def ball(radius: int):
        return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]

    def listed(radius: int, name: str) -> DataFrame:
        masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in ball(radius)))
        centres = F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint"))))
        return prints.select(F.col("fingerprint").alias(name), centres.alias("centre"))

    wide, narrow = listed((max_bits + 1) // 2, "a"), listed(max_bits // 2, "b")
    least = narrow.groupBy("centre").agg(F.min("b").alias("b"))
    return wide.join(least, "centre").where("a <> b").select("a", "b").distinct()


def duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    entry_limit: int = ENTRY_LIMIT,
) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents that can be
    reached over links, the document itself included.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle))
    sizes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = sizes.join(near_groups(prints, max_bits, entry_limit), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    roots = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(roots, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each near-duplicate group.

    Rows without ``doc_id`` stay. Of rows that repeat the kept ``doc_id``
    itself one stays.
    """
    groups = duplicate_groups(docs, shingle, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    unnamed = docs.where("doc_id IS NULL")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(unnamed)
