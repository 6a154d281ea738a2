"""Language-model scores from a probabilistic suffix tree.

The tree predicts a text byte by byte: lower-cased words with one space
between them, then an end symbol. What comes next depends on the longest
suffix of the text so far that the tree holds as a state. A context becomes a
state when it is frequent enough and its next symbols diverge from those of
the context one symbol shorter. Each state's distribution is smoothed with
that of the next shorter state, which weighs as many symbols as have been seen
next.

The least count of a context grows with the square root of the corpus
(``least_count``). So a larger corpus gives a larger tree, with rarer and
longer contexts, and yet a tree that every scoring task can hold: at most
``DEPTH * sqrt(positions) / LEAST_FACTOR`` states.

All training texts are counted; tasks add up their own counts first, and only
the states reach the driver, which sends them to the scoring tasks.

Defined cases: a missing, empty or blank text is just the end symbol; without
training texts every symbol is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.text import mixed, slices, strings
from kilnmart.sources.store import cut_lineage

# Longest context; at most 7, so that it fits into 64 bits with its next symbol.
DEPTH = 5
LEAST_FACTOR = 0.02
# Least divergence (Kullback-Leibler, in nats) from the next shorter context,
# beyond what chance gives: one for each next symbol, over the context's count.
DIVERGENCE = 0.01
SYMBOLS = 256
END = 10  # a line feed, which never occurs inside or between words
CACHE_BITS = 21
# Distinct contexts that a counting task holds before it passes them on.
HELD_GRAMS = 1 << 21


def least_count(positions: int) -> float:
    """Times a context must occur among so many positions to become a state."""
    return LEAST_FACTOR * positions**0.5


def _mask(symbols: int) -> int:
    """The bits of the last ``symbols`` symbols, as a signed 64-bit number."""
    return (1 << 8 * symbols) - 1 if symbols < 8 else -1


def symbols_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each position's last DEPTH + 1 symbols as one number, and where each text starts."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    raw, offsets = strings(pc.binary_join_element_wise(pc.binary_join(words, " "), "", "\n"))
    # The end symbols of the text before, and of texts before that, start every text.
    recent = np.concatenate([np.full(DEPTH, END, np.uint8), raw]).astype(np.uint64)
    grams = np.zeros(len(raw), np.uint64)
    for i in range(DEPTH + 1):
        grams = (grams << np.uint64(8)) | recent[i : i + len(raw)]
    # Nothing of the text before may show behind its end symbol.
    for i in range(DEPTH):
        at = offsets[:-1] + i
        at = at[at < offsets[1:]]
        own = np.uint64((1 << 8 * (i + 1)) - 1)
        start = np.uint64(sum(END << 8 * j for j in range(i + 1, DEPTH + 1)))
        grams[at] = (grams[at] & own) | start
    return grams, offsets


class SuffixTree:
    """States and their smoothed next-symbol distributions, as sorted arrays."""

    def __init__(self, counts: dict[int, tuple[np.ndarray, np.ndarray]], frequent: np.ndarray):
        """``counts``: by depth, (context and next symbol, times) of all states."""
        self.keys, self.logs, self.states, self.leaves = {}, {}, {}, {}
        root = np.full(SYMBOLS, 0.5)
        if 0 in counts:
            root[counts[0][0].astype(np.int64)] += counts[0][1]
        self.root = np.log10(root / root.sum())
        for depth in sorted(set(counts) - {0}):
            keys, times = counts[depth]
            order = np.argsort(keys)
            keys, times = keys[order], times[order]
            states, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            weight = np.bincount(owner).astype(np.float64)
            total = np.bincount(owner, weights=times) + weight
            shorter = 10 ** self.look_up(keys, depth - 1)
            self.keys[depth], self.states[depth] = keys, states
            self.logs[depth] = np.log10((times + weight[owner] * shorter) / total[owner])
            self.leaves[depth] = np.log10(weight / total)
        # Frequent grams are answered from a table with one place per hash.
        self.cached = np.full(1 << CACHE_BITS, np.uint64(2**64 - 1))
        self.answers = np.zeros(1 << CACHE_BITS)
        place = self._place(frequent)
        self.cached[place] = frequent
        known = self.cached[self.cached != np.uint64(2**64 - 1)]
        self.answers[self._place(known)] = self.look_up(known, DEPTH)

    @staticmethod
    def _place(grams: np.ndarray) -> np.ndarray:
        return (mixed(grams) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)

    def look_up(self, grams: np.ndarray, depth: int) -> np.ndarray:
        """Log10 probability of each gram's last symbol after the symbols before it."""
        result, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for d in range(depth, 0, -1):
            if d not in self.keys or not len(open_):
                continue
            key = grams[open_] & np.uint64((1 << 8 * (d + 1)) - 1)
            at = np.minimum(np.searchsorted(self.keys[d], key), len(self.keys[d]) - 1)
            found = self.keys[d][at] == key
            result[open_[found]] += self.logs[d][at[found]]
            open_, context = open_[~found], key[~found] >> np.uint64(8)
            at = np.minimum(np.searchsorted(self.states[d], context), len(self.states[d]) - 1)
            state = self.states[d][at] == context
            result[open_[state]] += self.leaves[d][at[state]]
        result[open_] += self.root[(grams[open_] & np.uint64(255)).astype(np.int64)]
        return result

    def score(self, texts: pa.Array) -> np.ndarray:
        """Log10 probability of each text."""
        grams, offsets = symbols_of(texts)
        place = self._place(grams)
        logs = self.answers[place]
        missed = np.flatnonzero(self.cached[place] != grams)
        logs[missed] = self.look_up(grams[missed], DEPTH)
        return np.add.reduceat(logs, offsets[:-1]) if len(texts) else np.zeros(0)


def fit(texts: DataFrame) -> SuffixTree:
    """Build the tree from the column ``text`` (no missing values)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches):
            new, n = np.unique(symbols_of(batch["text"])[0], return_counts=True)
            grams, owner = np.unique(np.concatenate([grams, new]), return_inverse=True)
            times = np.bincount(owner, weights=np.concatenate([times, n])).astype(np.int64)
            if len(grams) > HELD_GRAMS:
                yield listed(grams, times)
                grams, times = grams[:0], times[:0]
        yield listed(grams, times)

    def listed(grams: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(times)], ["gram", "n"])

    grams = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = cut_lineage(grams)
    total = grams.agg(F.sum("n")).first()[0] or 0
    least = least_count(total)
    masks = F.array(*(F.struct(F.lit(d).alias("depth"), F.lit(_mask(d + 1)).cast("long").alias("mask")) for d in range(DEPTH + 1)))
    followed = (
        grams.select("gram", "n", F.inline(masks))
        .groupBy("depth", F.col("gram").bitwiseAND(F.col("mask")).alias("gram"))
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftrightunsigned("gram", 8))
    )
    contexts = followed.groupBy("depth", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
    followed = cut_lineage(followed.join(contexts, ["depth", "context"]))
    # The same next symbol after the context that is one symbol shorter.
    keep = F.element_at(F.array(*(F.lit(_mask(d)).cast("long") for d in range(1, DEPTH + 1))), F.greatest("depth", F.lit(1)))
    shorter = followed.select(
        (F.col("depth") + 1).alias("depth"), F.col("gram").alias("short"), (F.col("n") / F.col("total")).alias("q")
    )
    p = F.col("n") / F.col("total")
    states = (
        followed.where("depth > 0")
        .withColumn("short", F.col("gram").bitwiseAND(keep))
        .join(shorter, ["depth", "short"])
        .groupBy("depth", "context")
        .agg((F.sum(p * F.log(p / F.col("q"))) - F.count("n") / F.first("total")).alias("divergence"))
        .where(F.col("divergence") >= DIVERGENCE)
    )
    kept = followed.join(states, ["depth", "context"], "left_semi").unionByName(followed.where("depth = 0"))
    # At most SYMBOLS rows for each state, and sqrt(total) / LEAST_FACTOR frequent grams.
    rows = kept.select("depth", "gram", "n").toArrow()
    depth, gram, n = (rows[c].to_numpy() for c in ("depth", "gram", "n"))
    counts = {int(d): (gram[depth == d].astype(np.uint64), n[depth == d]) for d in np.unique(depth)}
    frequent = grams.where(F.col("n") >= least).select("gram").toArrow()["gram"].to_numpy()
    return SuffixTree(counts, frequent.astype(np.uint64))
