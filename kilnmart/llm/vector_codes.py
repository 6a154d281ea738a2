"""Compressing vectors to one short code for each of their parts.

Vectors become integers and are cut into equal parts. For every part position
a codebook is learned by rounds of assigning each part to its nearest entry and
moving each entry to the mean of its parts. All arithmetic is in integers, so
the codebooks do not depend on how the table is partitioned.

Blocks of neighbouring vectors are put into cover trees once, one for each part
position, and stored. In a cover tree every point lies within a known radius of
the points above it, and the tree is laid out so that everything below a point
is one range. A round walks the trees from the top: when one entry is nearest
to a point by more than twice the radius below it, the triangle inequality gives
the whole range to that entry, and its sum comes from running sums; only other
points are taken apart and compared one by one. Each task returns at most one
sum for each entry, and only these sums reach the driver.

Defined cases: rows whose vector is missing or holds a missing, infinite or
not-a-number component are dropped, as are vectors of another length than that
of the smallest ``vec_id``. Repeated rows count as often as they occur. With
fewer vectors than entries the codebooks are shorter; an empty table gives no
rows. Components beyond 2**24 in scaled size raise an error, because squared
distances would leave the range of a long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.text import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Vectors in one set of trees.
BLOCK = 1024
# Beyond these sizes squared distances no longer fit a double or a long.
EXACT_DOUBLE, EXACT_LONG = 1 << 20, 1 << 24


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is whole: no missing, infinite or not-a-number component."""
    spoilt = F.exists(
        column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    return vectors.where(F.col(column).isNotNull() & ~spoilt)


def integers(vectors: pa.Array, scale: int = SCALE) -> np.ndarray:
    """One row of scaled components, rounded down, for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(flat * scale)
    if len(scaled) and np.abs(scaled).max() > EXACT_LONG:
        raise ValueError(f"a component exceeds {EXACT_LONG // scale}")
    return scaled.astype(np.int64).reshape(len(vectors), -1)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all points and all entries, as integers."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if largest <= EXACT_DOUBLE:
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(1)[:, None] + (e * e).sum(1) - 2 * (p @ e.T)).astype(np.int64)
    # One entry at a time keeps the differences small in memory.
    return np.stack([((points - e) ** 2).sum(1) for e in entries], axis=1)


class CoverTree:
    """Points laid out so that everything below a point follows it.

    ``order`` gives each place's row in the block, ``end`` where the points
    below it end, and ``radius`` how far the farthest of them is away.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, end: np.ndarray, radius: np.ndarray):
        self.points, self.order, self.end, self.radius = points, order, end, radius
        self.upto = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Cover all points by balls of halving radius, each ball's centre below a larger ball's."""
        count = len(points)
        apart = np.sqrt(squared_distances(points, points).astype(np.float64))
        parent = np.full(count, -1)
        chosen = np.zeros(count, bool)
        chosen[0] = True
        # The nearest chosen point: the one a new centre, or a copy, hangs below.
        nearest, gap = np.zeros(count, np.int64), apart[0].copy()
        ball = gap.max()
        while gap.max() > 0:
            ball /= 2
            while len(outside := np.flatnonzero(gap > ball)):
                new = outside[0]
                parent[new], chosen[new] = nearest[new], True
                closer = apart[new] < gap
                nearest[closer] = new
                gap = np.where(closer, apart[new], gap)
        parent[~chosen] = nearest[~chosen]
        return cls._laid_out(points, parent, apart)

    @classmethod
    def _laid_out(cls, points: np.ndarray, parent: np.ndarray, apart: np.ndarray) -> CoverTree:
        count = len(points)
        radius, size = np.zeros(count), np.ones(count, np.int64)
        rows, above = np.arange(count), parent
        while len(rows := rows[above >= 0]):
            above = above[above >= 0]
            np.maximum.at(radius, above, apart[above, rows])
            np.add.at(size, above, 1)
            above = parent[above]
        below: list[list[int]] = [[] for _ in range(count)]
        for row, up in enumerate(parent.tolist()):
            if up >= 0:
                below[up].append(row)
        order, waiting = [], [0]
        while waiting:
            row = waiting.pop()
            order.append(row)
            waiting.extend(below[row])
        laid = np.array(order)
        return cls(points[laid], laid, np.arange(count) + size[laid], radius[laid])

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every place, and the sum and count of each entry's points."""
        codes = np.zeros(len(self.points), np.int64)
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        places = np.zeros(1, np.int64)
        while len(places):
            distance = squared_distances(self.points[places], entries)
            best = distance.argmin(1)
            rows = np.arange(len(places))
            nearest = np.sqrt(distance[rows, best].astype(np.float64))
            distance[rows, best] = np.iinfo(np.int64).max
            second = np.sqrt(distance.min(1).astype(np.float64))
            end = self.end[places]
            # The margin covers the rounding of square roots.
            whole = (nearest + 2 * self.radius[places]) * (1 + 1e-9) + 1e-6 < second
            stop = np.where(whole, end, places + 1)
            np.add.at(sums, best, self.upto[stop] - self.upto[places])
            np.add.at(counts, best, stop - places)
            for place, until, code in zip(places[whole].tolist(), end[whole].tolist(), best[whole].tolist()):
                codes[place:until] = code
            codes[places[~whole]] = best[~whole]
            places = self._below(places[~whole])
        return codes, sums, counts

    def _below(self, places: np.ndarray) -> np.ndarray:
        """The points directly below the given ones."""
        found, child, stop = [], places + 1, self.end[places]
        while len(child := child[left := child < stop]):
            stop = stop[left]
            found.append(child)
            child = self.end[child]
        return np.concatenate(found) if found else places[:0]


def _forest(batch: pa.RecordBatch) -> Iterator[list[CoverTree]]:
    """The trees of each stored block, one for each part position."""
    for row in range(batch.num_rows):
        trees = []
        for tree in batch["trees"][row].values:
            points = np.frombuffer(tree["points"].as_buffer(), np.int32).astype(np.int64)
            order = np.frombuffer(tree["places"].as_buffer(), np.int32)
            end = np.frombuffer(tree["ends"].as_buffer(), np.int32)
            radius = np.frombuffer(tree["radii"].as_buffer(), np.float64)
            trees.append(CoverTree(points.reshape(len(order), -1), order, end, radius))
        yield trees


def cover_trees(vectors: DataFrame, width: int, parts: int = PARTS, block: int = BLOCK) -> DataFrame:
    """Blocks of vectors (vec_id, label, vector of ``width`` components) as trees."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                piece = batch.slice(start, block)
                trees = []
                for points in np.split(integers(piece["vector"]), parts, axis=1):
                    tree = CoverTree.build(points)
                    trees.append(
                        {
                            "points": tree.points.astype(np.int32).tobytes(),
                            "places": tree.order.astype(np.int32).tobytes(),
                            "ends": tree.end.astype(np.int32).tobytes(),
                            "radii": tree.radius.tobytes(),
                        }
                    )
                rows = [0, piece.num_rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(rows, piece["vec_id"]),
                        pa.ListArray.from_arrays(rows, piece["label"]),
                        pa.array([trees], pa.list_(pa.struct([(n, pa.binary()) for n in trees[0]]))),
                    ],
                    ["vec_id", "label", "trees"],
                )

    id_kind, label_kind = (vectors.schema[n].dataType.simpleString() for n in ("vec_id", "label"))
    tree_kind = "struct<points: binary, places: binary, ends: binary, radii: binary>"
    schema = f"vec_id array<{id_kind}>, label array<{label_kind}>, trees array<{tree_kind}>"
    same_width = vectors.where(F.size("vector") == width)
    return same_width.select("vec_id", "label", "vector").mapInArrow(plant, schema)


def moved(forest: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks after one round: each entry at the mean of its parts, rounded down."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per entry: the sum of each component, then the number of parts.
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            for trees in _forest(batch):
                for tree, book, whole in zip(trees, codebooks, totals):
                    _, sums, counts = tree.assign(book)
                    whole += np.column_stack([sums, counts])
        flat = np.concatenate([t.ravel() for t in totals])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "amount"])

    # One row for each component of each entry: as small as the codebooks.
    sums = forest.mapInArrow(total, "place long, amount long").groupBy("place")
    flat = np.zeros(sum(b.shape[0] * (b.shape[1] + 1) for b in codebooks), np.int64)
    for row in sums.agg(F.sum("amount").alias("amount")).collect():
        flat[row["place"]] = row["amount"]
    result, start = [], 0
    for book in codebooks:
        size = book.shape[0] * (book.shape[1] + 1)
        table = flat[start : start + size].reshape(book.shape[0], -1)
        counts = table[:, -1:]
        result.append(np.where(counts > 0, table[:, :-1] // np.maximum(counts, 1), book))
        start += size
    return result


def learned_codebooks(
    first: np.ndarray, forest: DataFrame, parts: int = PARTS, rounds: int = ROUNDS
) -> list[np.ndarray]:
    """One codebook for each part position, starting from the given vectors."""
    codebooks = np.split(first, parts, axis=1)
    for _ in range(rounds):
        codebooks = moved(forest, codebooks)
    return codebooks


def encoded(forest: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """(vec_id, label, codes, error): each part's entry, and the squared distance to all of them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, trees in enumerate(_forest(batch)):
                count = len(trees[0].points)
                codes, error = np.zeros((count, len(trees)), np.int64), np.zeros(count, np.int64)
                for part, (tree, book) in enumerate(zip(trees, codebooks)):
                    places, _, _ = tree.assign(book)
                    codes[tree.order, part] = places
                    error[tree.order] += ((tree.points - book[places]) ** 2).sum(1)
                rows = np.arange(count + 1, dtype=np.int32) * len(trees)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"][row].values,
                        batch["label"][row].values,
                        pa.ListArray.from_arrays(rows, codes.ravel()),
                        pa.array(error),
                    ],
                    ["vec_id", "label", "codes", "error"],
                )

    id_kind, label_kind = (forest.schema[n].dataType.elementType.simpleString() for n in ("vec_id", "label"))
    schema = f"vec_id {id_kind}, label {label_kind}, codes array<long>, error long"
    return forest.mapInArrow(encode, schema)


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as comma-joined decimals."""
    numbers = (str(x) for book in codebooks for x in book.ravel().tolist())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress(
    vectors: DataFrame,
    column: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, list[np.ndarray]]:
    """(vec_id, label, codes, error) of every usable vector, and the codebooks.

    The codebooks start as the parts of the ``entries`` smallest ``vec_id``.
    """
    kept = usable(vectors, column).select("vec_id", "label", F.col(column).alias("vector"))
    # Equal ids are put in the order of their vectors, so that the start is fixed.
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector")
    first = start.toArrow()["vector"].combine_chunks()
    if not len(first) or not len(first[0]):
        empty = kept.limit(0).select("vec_id", "label", F.array().cast("array<long>").alias("codes"))
        return empty.withColumn("error", F.lit(0).cast("long")), []
    width = len(first[0])
    if width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} equal parts")
    same = first.filter(pc.equal(pc.list_value_length(first), width))
    forest = stored(cover_trees(kept, width, parts), "cover-trees")
    codebooks = learned_codebooks(integers(same), forest, parts, rounds)
    return encoded(forest, codebooks), codebooks
