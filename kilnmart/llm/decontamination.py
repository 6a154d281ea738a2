"""Benchmark passages in a corpus, also reworded ones, by latent semantic search.

Benchmark items are cut into passages and documents into overlapping windows
of words. Both become TF-IDF vectors over the benchmark's terms and are
compared in a latent space: the leading singular directions of all corpus
windows together with the benchmark's passages, found by a randomised singular
value decomposition whose products are summed over all partitions. What counts
is the part of the passage's vector that the window holds, so the words around
a copied passage cannot hide it, however short it is. A window that holds
enough is then read closely: most of the passage must stand around it in the
same order (longest common subsequence), and so must most of its answer words,
its numbers and longest words.

The benchmark is the stated query set. It is held in every task and handled in
blocks of ``BLOCK`` passages; documents are never shuffled, and every window of
every document is compared.

Items of fewer than ``LEAST_WORDS`` words are too short to be told when
reworded. They are found where all their words stand in a row. In scripts
written without spaces every character counts as a word.

Defined cases: missing and empty texts hold nothing, and neither do items
without words; repeated rows are found each; an empty table or benchmark gives
no findings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.text import slices, strings, whole_texts, words_of

LEAST_WORDS = 8
PASSAGE_WORDS = 64
STEP = 8  # windows are WINDOW_STEPS steps long and start every second step
WINDOW_STEPS = 4
BLOCK = 448
EXTRA_DIMENSIONS = 32
# Terms in more than this share of all windows are left out of the vectors,
# but for the rarest terms of each passage.
COMMON_SHARE = 0.002
RAREST_TERMS = 8
# Least part of a passage's vector that a window must hold to be read closely.
LEAST_HELD = 0.25
LEAST_SHARED = 0.8
ANSWER_WORDS = 3

# Lower-case letters, digits and all beyond ASCII stay; anything else parts words.
FOLDED = np.full(256, ord(" "), np.uint8)
FOLDED[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = [
    *range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)
]
FOLDED[0x41:0x5B] = range(0x61, 0x7B)

# Characters of scripts without spaces between words, and the bytes they start with.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
UNSPACED_STARTS = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])


class Passage(NamedTuple):
    item_id: object
    words: list[str]


class Space(NamedTuple):
    """What a task needs to search for one block of passages."""

    passages: list[Passage]
    terms: pa.Array
    weights: np.ndarray  # inverse document frequency by term, and 0 for all other words
    places: np.ndarray  # row of the basis by term, -1 for common terms and all other words
    basis: np.ndarray  # weighted terms in latent dimensions
    queries: np.ndarray  # passages as unit vectors there
    lengths: np.ndarray  # their lengths before
    answers: list[set[str]]


class ShortItems(NamedTuple):
    """Items of a few words as a tree, whose nodes are numbered by depth."""

    passages: list[Passage]
    terms: pa.Array
    edges: list[np.ndarray]  # by depth, sorted: node above * number of terms + word
    ends: list[dict[int, list[int]]]  # by depth: the passages that end in a node


def folded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words in lower case without punctuation, and the row of each."""
    raw, offsets = strings(texts)
    if UNSPACED_STARTS[raw].any():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
        raw, offsets = strings(texts)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(FOLDED[raw])]
    return words_of(pa.Array.from_buffers(pa.string(), len(texts), buffers))


def passages_of(benchmark: DataFrame) -> list[Passage]:
    """The benchmark's items, long ones cut into passages of about equal length."""
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct().toArrow()
    words, owner = folded_words(rows["text"].combine_chunks().cast(pa.string()))
    words, cuts = np.array(words.to_pylist(), object), np.searchsorted(owner, np.arange(rows.num_rows + 1))
    result = []
    for item_id, a, b in zip(rows["item_id"].to_pylist(), cuts, cuts[1:]):
        if b > a:
            parts = np.array_split(words[a:b], -(-(b - a) // PASSAGE_WORDS))
            result += [Passage(item_id, part.tolist()) for part in parts]
    return sorted(result, key=str)


def steps_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step each word lies in, counted over all rows, and the row of each step."""
    start = np.searchsorted(rows, rows)
    fresh = (np.arange(len(rows)) - start) % STEP == 0
    return np.cumsum(fresh) - 1, rows[fresh]


def summed_rows(table: np.ndarray, codes: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of ``table`` named by ``codes`` for each owner; owners are sorted.

    Every round adds one row to each owner that has one left.
    """
    sums = np.zeros((count, table.shape[1]), table.dtype)
    rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
    order = np.argsort(rank, kind="stable")
    for part in np.split(order, np.cumsum(np.bincount(rank))[:-1]) if len(rank) else []:
        sums[owners[part]] += table[codes[part]]
    return sums


def _summed(docs: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, pa.Array], None]) -> np.ndarray:
    """Let ``add`` change a matrix for all texts, and sum the tasks' matrices by row."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape)
        for batch in slices(batches):
            add(matrix, batch["text"])
        used = np.flatnonzero(matrix.any(axis=1))
        values = pa.FixedSizeListArray.from_arrays(pa.array(matrix[used].ravel()), shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), values], ["row", "values"])

    def add_up(rows: pa.Table) -> pa.Table:
        values = rows["values"].combine_chunks().flatten().to_numpy().reshape(-1, shape[1])
        own, at = np.unique(rows["row"].to_numpy(), return_inverse=True)
        sums = np.zeros((len(own), shape[1]))
        np.add.at(sums, at, values)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), shape[1]).cast(pa.list_(pa.float64()))
        return pa.table({"part": np.zeros(len(own), np.int64), "row": own, "values": lists})

    parts = docs.mapInArrow(total, "row long, values array<double>").withColumn("part", F.col("row") % 16)
    sums = parts.groupBy("part").applyInArrow(add_up, "part long, row long, values array<double>")
    matrix = np.zeros(shape)
    for row in sums.toArrow().to_pylist():  # the matrix itself, whose size the benchmark sets
        matrix[row["row"]] = row["values"]
    return matrix


def _term_codes(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """The number of each word among the terms; their count for any other word."""
    return pc.fill_null(pc.index_in(words, value_set=terms), len(terms)).to_numpy(zero_copy_only=False)


def latent_space(docs: DataFrame, passages: list[Passage]) -> Space:
    """Weigh the terms of some passages over all documents and decompose."""
    vocabulary = pa.array(sorted({w for p in passages for w in p.words}), pa.string())
    size = len(vocabulary)

    def frequencies(total: np.ndarray, texts: pa.Array) -> None:
        words, rows = folded_words(texts)
        step, owner = steps_of(rows)
        codes = _term_codes(words, vocabulary)
        known = codes < size
        pairs = np.unique((step[known] // WINDOW_STEPS).astype(np.int64) * size + codes[known])
        total[:size, 0] += np.bincount(pairs % size, minlength=size)
        total[size, 0] += len(owner) / WINDOW_STEPS

    counts = _summed(docs, (size + 1, 1), frequencies)[:, 0]
    windows = max(counts[size], 1.0)
    weight = dict(zip(vocabulary.to_pylist(), np.log(1 + windows / (1 + counts[:size]))))
    used = {w for w, n in zip(vocabulary.to_pylist(), counts) if n <= COMMON_SHARE * windows}
    for passage in passages:
        used |= set(sorted(set(passage.words), key=lambda w: (-weight[w], w))[:RAREST_TERMS])
    terms = pa.array(sorted(used), pa.string())
    weights = np.array([weight[w] for w in terms.to_pylist()])

    matrix = np.zeros((len(passages), len(terms)))
    for i, passage in enumerate(passages):
        codes = _term_codes(pa.array(passage.words, pa.string()), terms)
        np.add.at(matrix[i], codes[codes < len(terms)], 1)
    matrix *= weights

    dimensions = min(len(terms), len(passages) + EXTRA_DIMENSIONS)
    random = np.random.default_rng(0).standard_normal((len(terms), dimensions))
    weighted = (random * weights[:, None]).astype(np.float32)

    def products(total: np.ndarray, texts: pa.Array) -> None:
        words, rows = folded_words(texts)
        window = steps_of(rows)[0] // WINDOW_STEPS
        codes = _term_codes(words, terms)
        known = codes < len(terms)
        codes, window = codes[known], window[known]
        if not len(codes):
            return
        owner = np.cumsum(np.diff(window, prepend=window[0]) > 0)
        sums = summed_rows(weighted, codes, owner, owner[-1] + 1)
        for i, values in enumerate(np.ascontiguousarray(sums.T)):
            total[:, i] += weights * np.bincount(codes, weights=values[owner], minlength=len(weights))

    # The passages are rows of the matrix like the corpus windows, weighted up
    # so that a passage the corpus hardly holds keeps a direction of its own.
    product = _summed(docs, random.shape, products) / windows + matrix.T @ (matrix @ random)
    values, vectors = np.linalg.eigh((random.T @ product + product.T @ random) / 2)
    real = values > 1e-9 * max(values.max(initial=0), 1e-9)
    directions = np.linalg.svd(product @ (vectors[:, real] / np.sqrt(values[real])), full_matrices=False)[0]

    queries = matrix @ directions
    lengths = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
    queries /= lengths[:, None]
    answers = [set(sorted(set(p.words), key=_tells)[:ANSWER_WORDS]) for p in passages]
    basis = (directions * weights[:, None]).astype(np.float32)
    every = np.array([*weight.values(), 0.0])
    places = np.append(_term_codes(vocabulary, terms), len(terms))
    places[places == len(terms)] = -1
    return Space(passages, vocabulary, every, places, basis, queries.T.astype(np.float32), lengths.astype(np.float32), answers)


def _tells(word: str) -> tuple:
    """Sorts numbers first, then long words: what a question's answer mostly hangs on."""
    return not word.isdigit(), -len(word), word


def common_words(passage: list[str], words: list[str]) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``passage``."""
    places: dict[str, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    free = full
    for word in words:
        met = free & places.get(word, 0)
        free = ((free + met) | (free - met)) & full
    return len(passage) - free.bit_count()


def search(space: Space, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float]]:
    """By row and passage number: cosine and shared part of every passage found."""
    words, rows = folded_words(texts)
    found: dict[tuple[int, int], tuple[float, float]] = {}
    codes = _term_codes(words, space.terms)
    places = space.places[codes]
    known = np.flatnonzero(places >= 0)
    if not len(known):
        return found
    step, owner = steps_of(rows)
    sums = summed_rows(space.basis, places[known], step[known], len(owner) + WINDOW_STEPS)
    norms = np.zeros(len(owner) + WINDOW_STEPS)
    norms[: len(owner)] = np.bincount(step, weights=space.weights[codes] ** 2, minlength=len(owner))
    owners = np.append(owner, np.full(WINDOW_STEPS, -1))
    first = np.searchsorted(owner, owner)
    begin = np.flatnonzero((np.arange(len(owner)) - first) % 2 == 0)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    for block in np.array_split(begin, -(-len(begin) // 8192)):
        vectors, norm = np.zeros((len(block), sums.shape[1]), np.float32), np.zeros(len(block))
        for i in range(WINDOW_STEPS):
            same = owners[block + i] == owners[block]
            vectors[same] += sums[block[same] + i]
            norm[same] += norms[block[same] + i]
        # No window holds more of a passage than its own length.
        near = np.einsum("ij,ij->i", vectors, vectors) >= (LEAST_HELD * space.lengths.min()) ** 2
        block, vectors, norm = block[near], vectors[near], norm[near]
        products = vectors @ space.queries
        for w, p in zip(*np.nonzero(products >= LEAST_HELD * space.lengths)):
            row, passage = int(owner[block[w]]), space.passages[p].words
            if (row, int(p)) in found:
                continue
            at = bounds[row] + (block[w] - first[block[w]]) * STEP
            a, b = max(bounds[row], at - len(passage)), min(bounds[row + 1], at + WINDOW_STEPS * STEP + len(passage))
            around = words.slice(int(a), int(b - a)).to_pylist()
            shared = common_words(passage, around) / len(passage)
            if shared >= LEAST_SHARED and len(space.answers[p] & set(around)) > len(space.answers[p]) / 2:
                found[row, int(p)] = float(products[w, p] / np.sqrt(norm[w])), shared
    return found


def short_items(passages: list[Passage]) -> ShortItems:
    """The tree of some passages; those that begin alike share nodes."""
    terms = sorted({w for p in passages for w in p.words})
    number = {w: i for i, w in enumerate(terms)}
    above, edges, ends = {(): 0}, [], []
    for depth in range(max(len(p.words) for p in passages)):
        keys = {
            tuple(p.words[: depth + 1]): above[tuple(p.words[:depth])] * len(terms) + number[p.words[depth]]
            for p in passages
            if len(p.words) > depth
        }
        edges.append(np.array(sorted(keys.values()), np.int64))
        above = {words: int(np.searchsorted(edges[-1], key)) for words, key in keys.items()}
        ends.append({})
        for i, p in enumerate(passages):
            if len(p.words) == depth + 1:
                ends[-1].setdefault(above[tuple(p.words)], []).append(i)
    return ShortItems(passages, pa.array(terms, pa.string()), edges, ends)


def search_short(items: ShortItems, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float]]:
    """By row and passage number: cosine and shared part, both 1, of every item that stands in a text."""
    words, rows = folded_words(texts)
    codes = _term_codes(words, items.terms).astype(np.int64)
    found: dict[tuple[int, int], tuple[float, float]] = {}
    start = np.arange(len(codes))
    node = np.zeros(len(codes), np.int64)
    for depth, (edges, ends) in enumerate(zip(items.edges, items.ends)):
        inside = start + depth < len(codes)
        start, node = start[inside], node[inside]
        own = (rows[start + depth] == rows[start]) & (codes[start + depth] < len(items.terms))
        start, node = start[own], node[own]
        key = node * len(items.terms) + codes[start + depth]
        node = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
        met = edges[node] == key
        start, node = start[met], node[met]
        last = np.isin(node, list(ends))
        for pair in np.unique(rows[start[last]] * len(edges) + node[last]).tolist():
            row, end = divmod(pair, len(edges))
            found |= {(row, i): (1.0, 1.0) for i in ends[end]}
    return found


def _searches(docs: DataFrame, benchmark: DataFrame) -> list[tuple[Callable, Broadcast]]:
    """Functions that search texts, each with what it needs, for all passages together."""
    texts, passages, send = whole_texts(docs), passages_of(benchmark), docs.sparkSession.sparkContext.broadcast
    long = [p for p in passages if len(p.words) >= LEAST_WORDS]
    short = [p for p in passages if len(p.words) < LEAST_WORDS]
    blocks = [long[i : i + BLOCK] for i in range(0, len(long), BLOCK)]
    searches = [(search, send(latent_space(texts, block))) for block in blocks]
    return searches + ([(search_short, send(short_items(short)))] if short else [])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, shared): one row for each document and item found in it.

    ``shared`` is the part of the item's best passage that the document holds in order.
    """
    searches = _searches(docs, benchmark)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            best: dict[tuple, tuple[float, float]] = {}
            for look, space in searches:
                for (row, p), (cosine, shared) in look(space.value, batch["text"]).items():
                    key = row, space.value.passages[p].item_id
                    best[key] = max(best.get(key, (0.0, 0.0)), (shared, cosine))
            found = [(row, item, cosine, shared) for (row, item), (shared, cosine) in best.items()]
            rows, items, cosines, shares = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(rows, pa.int64())),
                    pa.array(items, item_type),
                    pa.array(cosines, pa.float64()),
                    pa.array(shares, pa.float64()),
                ],
                ["doc_id", "item_id", "cosine", "shared"],
            )

    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, shared double"
    return whole_texts(docs, "doc_id").mapInArrow(find, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    searches = _searches(docs, benchmark)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = np.ones(batch.num_rows, bool)
            for look, space in searches:
                keep[[row for row, _ in look(space.value, batch["text"])]] = False
            yield batch.select(["document"]).filter(pa.array(keep))

    whole = docs.select("text", F.struct("*").alias("document"))
    texts = whole_texts(whole, "document")
    return texts.mapInArrow(clean, texts.select("document").schema).select("document.*")
