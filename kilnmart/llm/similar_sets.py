"""Joining documents whose word n-grams overlap, found through partition signatures.

A document stands for its set of distinct word n-grams, and two documents link
when their sets share at least ``percent`` percent of their union. Sets are put
into size bands so that linked sets lie in the same band or in neighbouring ones.
Within a band the threshold bounds by how many n-grams linked sets can differ.
The n-grams are dealt over so many partitions that some partition has at most one
difference, and over two cells inside each partition; that difference then leaves
one of the two cells equal. Each cell's content is one signature, so linked sets
share a signature. Cells that are empty say nothing: a set with so many of them
that a link could rest on them alone also gives signatures by a new deal, and by
the last deal empty cells count as well. No link is lost.

Sets that share a signature are only candidates. Each is first compared with the
one set, of all that it shares a signature with, that shares most signatures: in a
family of edited copies that is their common source. Where sets of one signature
then still lie in different groups, those are compared with each other: few sets
pair by pair, each pair once however many signatures it shares, and many sets in
blocks of bounded size, which return links, never pairs that fail. Signatures with
the same sets count once.

Defined cases: a missing or wordless text has no n-grams and links with nothing;
copies of one text are one set; rows without ``doc_id`` keep their row and take
the group of their text's other rows; a ``doc_id`` that stands for several texts
may join their groups; an empty table gives no rows. N-grams are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.text import bounds, coded, hashes_of, map_texts, mixed, stored, whole_texts, words_of
from kilnmart.operators.components import connected_components
from kilnmart.sources.store import cut_lineage

WORDS = 4
PERCENT = 85
# Ways to deal n-grams over partitions; each set needs a further one in at most a quarter of cases.
DEALS = 8
# Sets of one signature up to which they are compared pair by pair.
FEW_SETS = 32
# N-grams of one signature's sets that are compared in one piece beyond that.
BLOCK_GRAMS = 1 << 20


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as hashes, one text after the other, and their counts."""
    found, rows = words_of(pc.ascii_lower(texts))
    if not len(found):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    codes, distinct = coded(found)
    word = hashes_of(distinct)[codes]
    first = bounds(rows, len(texts))
    size = np.diff(first)
    count = np.where(size > 0, np.maximum(size - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
    stop = first[owner + 1]
    grams = np.zeros(len(owner), np.uint64)
    for place in range(words):
        # A text of fewer words is one n-gram, which differs from any longer one.
        at = start + place
        grams = mixed(grams + np.where(at < stop, word[np.minimum(at, len(word) - 1)], np.uint64(place)))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(texts))


def set_keys(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return mixed(upto[ends] - upto[ends - counts] + counts.astype(np.uint64))


class Bands:
    """Size bands, and how n-grams are dealt for the sets of a band and the next one."""

    def __init__(self, percent: int, largest: int):
        lows = [1]
        while lows[-1] <= largest:
            lows.append(lows[-1] * 100 // percent + 1)
        self.lows = np.array(lows, np.int64)
        # The most n-grams in which a set of the band can differ from a linked one of its size or more.
        differences = (np.array([*lows[1:], lows[-1] * 100 // percent + 1]) - 1) * (100 - percent) // percent
        spoilt = differences // 2
        self.linked = differences > 0
        self.partitions = spoilt + 1 + spoilt // 16
        # Partitions that hold at most one difference.
        self.sound = self.partitions - spoilt

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, counts, side="right") - 1


def signatures(
    grams: np.ndarray, counts: np.ndarray, percent: int = PERCENT, deals: int = DEALS
) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the set that each belongs to."""
    bands = Bands(percent, int(counts.max(initial=1)))
    own = bands.of(counts)
    starts = np.cumsum(counts) - counts
    result: list[tuple[np.ndarray, np.ndarray]] = []
    for band in (own, own - 1):
        sets = np.flatnonzero((counts > 0) & (band >= 0))
        sets = sets[bands.linked[band[sets]]]
        for deal in range(deals):
            if not len(sets):
                break
            size, parts = counts[sets], bands.partitions[band[sets]]
            holder = np.repeat(np.arange(len(sets)), size)
            gram = grams[np.repeat(starts[sets] - (np.cumsum(size) - size), size) + np.arange(len(holder))]
            dealt = mixed(gram ^ mixed(np.array([deal + 1], np.uint64)))
            part = ((dealt >> np.uint64(33)) % parts[holder].astype(np.uint64)).astype(np.int64)
            base = np.cumsum(2 * parts) - 2 * parts
            cell = base[holder] + 2 * part + (dealt & np.uint64(1)).astype(np.int64)
            total = int(2 * parts.sum())
            content = np.zeros(total, np.uint64)
            np.add.at(content, cell, mixed(dealt))
            filled = np.bincount(cell, minlength=total) > 0
            owner = np.repeat(np.arange(len(sets)), 2 * parts)
            place = np.arange(total) - base[owner]
            where = (band[sets][owner] * deals + deal).astype(np.uint64) << np.uint64(40)
            signature = mixed(content ^ mixed(where + place.astype(np.uint64)))
            kept = filled | (deal == deals - 1)
            result.append((signature[kept], sets[owner[kept]]))
            hollow = np.bincount(owner[::2], ~(filled[::2] & filled[1::2]), minlength=len(sets))
            sets = sets[hollow >= bands.sound[band[sets]]]
    if not result:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found, holders = zip(*result)
    return np.concatenate(found), np.concatenate(holders)


def with_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_key) of every row."""

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, counts = shingle_sets(batch["text"], words)
        keys = set_keys(grams, counts).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts), pa.array(keys)], ["doc_id", "n_shingles", "set_key"]
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(whole_texts(docs, "doc_id"), describe, f"doc_id {kind}, n_shingles long, set_key long")


def shared_signatures(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(signature, set_key) for signatures that two or more different sets have."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, counts = shingle_sets(batch["text"], words)
        keys = set_keys(grams, counts)
        found, holder = signatures(grams, counts, percent)
        # Copies within the batch sign once.
        once = np.zeros(len(keys), bool)
        once[np.unique(keys, return_index=True)[1]] = True
        kept = once[holder]
        return pa.RecordBatch.from_arrays(
            [pa.array(found[kept].view(np.int64)), pa.array(keys[holder[kept]].view(np.int64))],
            ["signature", "set_key"],
        )

    signed = map_texts(whole_texts(docs), sign, "signature long, set_key long")
    return (
        signed.repartition("signature")
        .sortWithinPartitions("signature", "set_key")
        .mapInArrow(_shared, "signature long, set_key long")
    )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, the distinct ones whose signature another set has too."""
    signature, keys, joined = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in chain(batches, [None]):
        if batch is not None:
            signature = np.concatenate([signature, batch["signature"].to_numpy()])
            keys = np.concatenate([keys, batch["set_key"].to_numpy()])
        if not len(keys):
            continue
        same = signature[1:] == signature[:-1]
        new = np.concatenate([[True], ~same | (keys[1:] != keys[:-1])])
        signature, keys = signature[new], keys[new]
        same = signature[1:] == signature[:-1]
        kept = np.concatenate([[joined], same]) | np.concatenate([same, [False]])
        # The last row waits for the next batch, which may go on with its signature.
        stop = len(keys) if batch is None else len(keys) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(signature[:stop][kept[:stop]]), pa.array(keys[:stop][kept[:stop]])],
            ["signature", "set_key"],
        )
        joined = bool(kept[-1])
        signature, keys = signature[stop:], keys[stop:]


def gram_lists(docs: DataFrame, needed: DataFrame, words: int = WORDS) -> DataFrame:
    """(node, grams): the n-grams of the documents whose ids are in ``needed`` (node)."""

    def list_grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, counts = shingle_sets(batch["text"], words)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(grams.view(np.int64)))
        return pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["node", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = needed.select(F.col("node").alias("doc_id")).distinct()
    texts = whole_texts(docs, "doc_id").join(wanted, "doc_id", "left_semi")
    return map_texts(texts, list_grams, f"node {kind}, grams array<long>")


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` percent of their union."""
    both = pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def best_centres(members: DataFrame) -> DataFrame:
    """(a, b): each document b with the best one, a, that it shares a signature with."""
    centres = members.groupBy("signature").agg(F.min("place").alias("centre"))
    return (
        members.join(centres, "signature")
        .where("place > centre")
        .groupBy(F.col("place.node").alias("b"))
        .agg(F.min("centre").alias("centre"))
        .select(F.col("centre.node").alias("a"), "b")
    )


def open_pairs(members: DataFrame, percent: int = PERCENT) -> DataFrame:
    """All pairs (a, b) of a signature's members that lie in different components."""
    return (
        members.alias("x")
        .join(members.alias("y"), "signature")
        .where(
            "x.node < y.node AND x.component <> y.component"
            f" AND 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
        )
        .selectExpr("x.node AS a", "y.node AS b")
        .distinct()
    )


def links_in_blocks(
    members: DataFrame, sets: DataFrame, percent: int = PERCENT, block_grams: int = BLOCK_GRAMS
) -> DataFrame:
    """Links (a, b) that join the components of each signature's members.

    ``members`` has signature, node, component and size. Large signatures are cut
    into blocks, and every two blocks meet once.
    """

    def compare(table: pa.Table) -> pa.Table:
        first, second = _joining_links(table, percent)
        a, b = (table["node"].take(pa.array(rows, pa.int64())) for rows in (first, second))
        return pa.table({"a": a, "b": b})

    blocks = members.groupBy("signature").agg(F.ceil(F.sum("size") / block_grams).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    meetings = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1)),
        lambda other: F.struct(F.least(other, "own").alias("a"), F.greatest(other, "own").alias("b")),
    )
    placed = members.join(blocks, "signature").withColumn("own", own)
    met = placed.select("signature", "node", "component", F.explode(meetings).alias("meeting"))
    kind = members.schema["node"].dataType.simpleString()
    return met.join(sets, "node").groupBy("signature", "meeting").applyInArrow(compare, f"a {kind}, b {kind}").distinct()


def _joining_links(table: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Rows that link across components, one link for each two components joined."""
    lists = table["grams"].combine_chunks()
    _, grams = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    size = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size) - size
    group, _ = coded(table["component"].combine_chunks())
    group = group.copy()
    held = np.zeros(len(grams), np.uint8)
    first, second = [], []
    for row in range(len(size) - 1):
        later = slice(row + 1, None)
        if (group[later] == group[row]).all():
            continue
        own = grams[start[row] : start[row] + size[row]]
        held[own] = 1
        common = np.add.reduceat(held[grams[start[row + 1] :]], start[later] - start[row + 1], dtype=np.int64)
        held[own] = 0
        near = 100 * common >= percent * (size[row] + size[later] - common)
        for other in (np.flatnonzero(near & (group[later] != group[row])) + row + 1).tolist():
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
                first.append(row)
                second.append(other)
    return first, second


def linked_documents(
    docs: DataFrame,
    nodes: DataFrame,
    words: int = WORDS,
    percent: int = PERCENT,
    few_sets: int = FEW_SETS,
    block_grams: int = BLOCK_GRAMS,
) -> DataFrame:
    """(node, component) for documents that link to one with a different set.

    ``nodes`` (set_key, node, size) names one document for each distinct set.
    """
    shared = stored(shared_signatures(docs, words, percent), "shared-signatures")
    weights = shared.groupBy("set_key").agg((-F.count(F.lit(1))).alias("weight"))
    # One signature stands for all that have the same sets.
    contents = shared.groupBy("signature").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("sum")
    )
    kept = contents.groupBy("n", "sum").agg(F.min("signature").alias("signature")).select("signature")
    members = stored(
        shared.join(kept, "signature", "left_semi")
        .join(nodes.join(weights, "set_key"), "set_key")
        # Sets sort by ``place``: those that share most signatures come first.
        .select("signature", F.struct("weight", "node").alias("place"), "size"),
        "signature-members",
    )
    sets = stored(gram_lists(docs, members.select("place.node"), words), "candidate-sets")
    links = cut_lineage(linked_pairs(best_centres(members), sets, percent))
    groups = cut_lineage(connected_components(links))
    grouped = members.select("signature", "place.node", "size").join(groups, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    undecided = grouped.groupBy("signature").agg(
        F.min("component").alias("least"), F.max("component").alias("greatest"), F.count(F.lit(1)).alias("n")
    )
    undecided = undecided.where("least <> greatest").select("signature", "n")
    left = cut_lineage(grouped.join(undecided, "signature"))
    few, many = left.where(F.col("n") <= few_sets).drop("n"), left.where(F.col("n") > few_sets).drop("n")
    more = cut_lineage(
        linked_pairs(open_pairs(few, percent), sets, percent).unionByName(
            links_in_blocks(many, sets, percent, block_grams)
        )
    )
    return groups if more.isEmpty() else connected_components(links.unionByName(more))


def similar_groups(
    docs: DataFrame,
    words: int = WORDS,
    percent: int = PERCENT,
    few_sets: int = FEW_SETS,
    block_grams: int = BLOCK_GRAMS,
) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document itself included.
    """
    sets = stored(with_sets(docs, words), "shingle-sets")
    nodes = (
        sets.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"))
    )
    groups = linked_documents(docs, nodes, words, percent, few_sets, block_grams)
    components = nodes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return sets.join(components, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )
