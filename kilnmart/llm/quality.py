"""Quality rules: which documents read like trusted ones.

Two multinomials over hashed byte n-grams are counted, one from documents
that labels call good (the target), one from the whole corpus. A document's
score is the log-likelihood ratio of its n-grams between the two, divided by
their number, so long and short texts compare. A document is rejected when it
scores lower than nearly all target documents of its language do, or when it
fails the plain rules (too short, or mostly repeated word windows). The same
texts always get the same verdict.

Languages hold different shares of the target and of the corpus, which moves
the scores of a whole language up or down. So each language has its own least
score, taken from its target documents. Each of them is scored with its own
n-grams taken out of the target, as if it had not been chosen.

Counts and least scores cover every trusted document. The tables of counts
have a fixed size, and so has the table of trusted scores, which are counted
to the nearest ``SCORE_STEP``.

Defined cases: a missing or empty text has no words and fails the plain
rules; without any trusted document the score is 0; in a language without
trusted documents the plain rules alone decide; documents without ``lang``
count as one language; repeated rows are judged alike; an empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.llm.text import coded, map_texts, mixed, slices, strings, whole_texts, words_of

GRAM_BYTES = 3
TABLE_SIZE = 1 << 16
SCORE_STEP = 1e-5
# Weight of the corpus in the target's multinomial, in n-grams.
PRIOR_GRAMS = 1000
# Part of a language's trusted documents that may score below its least score.
REJECTED_SHARE = 0.02
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
RULES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, score double, kept boolean"
)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()


def judge(
    docs: DataFrame, trusted: DataFrame, carry: str = "doc_id", rejected_share: float = REJECTED_SHARE
) -> DataFrame:
    """One row for each row of ``docs``: the column ``carry`` and the results named in RULES.

    ``trusted`` holds the ids of the target documents, as trusted_ids gives them.
    """
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    docs = docs.withColumn("_language", language)
    counts = gram_counts(docs, trusted)
    ratios, least = log_ratios(counts), least_scores(docs, trusted, counts, rejected_share)

    def rules(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        columns = plain_rules(texts)
        score = scores(texts, ratios)
        limits = np.array([least.get(language, -np.inf) for language in batch["_language"].to_pylist()])
        failed = fails(columns)
        kept = ~failed & (score >= limits)
        names = [carry, *(c.split()[0] for c in RULES.split(", "))]
        return pa.RecordBatch.from_arrays(
            [batch[carry], *(pa.array(c) for c in (*columns, failed, score, kept))], names
        )

    kind = docs.schema[carry].dataType.simpleString()
    return map_texts(whole_texts(docs, carry, "_language"), rules, f"{carry} {kind}, {RULES}")


def fails(columns: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which texts the plain rules reject, from what plain_rules gives."""
    n_words, repeated = columns[0], columns[-1]
    return (n_words < MIN_WORDS) | (repeated > MAX_REPEATED_SHARE * n_words)


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    language = [c for c in docs.columns if c == "lang"]
    whole = docs.select("doc_id", "text", *language, F.struct("*").alias("document"))
    return judge(whole, trusted, "document").where("kept").select("document.*")


def gram_counts(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """How often each slot of the n-gram table occurs in the corpus and in the target."""
    marked = trusted.select("doc_id", F.lit(True).alias("trusted"))
    texts = whole_texts(docs, "doc_id").join(marked, "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, TABLE_SIZE), np.int64)
        for batch in slices(batches):
            slots, owner = grams(batch["text"])
            target = pc.fill_null(batch["trusted"], False).to_numpy(zero_copy_only=False)
            total[0] += np.bincount(slots, minlength=TABLE_SIZE)
            total[1] += np.bincount(slots[target[owner]], minlength=TABLE_SIZE)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])],
            ["slot", "corpus", "target"],
        )

    counts = texts.mapInArrow(count, "slot long, corpus long, target long")
    summed = counts.groupBy("slot").agg(F.sum("corpus"), F.sum("target")).collect()
    table = np.zeros((2, TABLE_SIZE))
    for slot, corpus, target in summed:  # at most TABLE_SIZE rows
        table[:, slot] = corpus, target
    return table


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of target over corpus probability for every slot of the n-gram table."""
    slots = np.flatnonzero(counts[0])
    ratios = np.zeros(TABLE_SIZE)
    ratios[slots] = _ratios(counts, slots, counts[1][slots], counts[1].sum())
    return ratios


def _ratios(counts: np.ndarray, slots: np.ndarray, target: np.ndarray, size: np.ndarray | float) -> np.ndarray:
    """Log ratios of slots that occur ``target`` times in a target of ``size`` n-grams."""
    corpus = counts[0][slots] / counts[0].sum()
    # A little of the corpus is mixed in, so few trusted texts judge mildly.
    return np.log((target + PRIOR_GRAMS * corpus) / (size + PRIOR_GRAMS)) - np.log(corpus)


def left_out_scores(texts: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The score of each target text, had it not been in the target.

    Other texts get a score without meaning.
    """
    slots, owner = grams(texts)
    entries, times = np.unique(owner * TABLE_SIZE + slots, return_counts=True)
    row, slot = np.divmod(entries, TABLE_SIZE)
    own = np.bincount(owner, minlength=len(texts))
    others = np.maximum(counts[1][slot] - times, 0)
    ratios = _ratios(counts, slot, others, np.maximum(counts[1].sum() - own[row], 0))
    return np.bincount(row, weights=times * ratios, minlength=len(texts)) / np.maximum(own, 1)


def least_scores(docs: DataFrame, trusted: DataFrame, counts: np.ndarray, share: float) -> dict[str | None, float]:
    """By language: the score that all but ``share`` of its trusted documents reach."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        sound = pa.array(~fails(plain_rules(texts)))
        steps = np.rint(left_out_scores(texts, counts) / SCORE_STEP).astype(np.int64)
        columns = [batch["doc_id"], batch["_language"], pa.array(steps)]
        return pa.RecordBatch.from_arrays([c.filter(sound) for c in columns], ["doc_id", "language", "step"])

    # All texts are scored where they lie, so that only ids and scores move to the trusted ids.
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_texts(whole_texts(docs, "doc_id", "_language"), score, f"doc_id {kind}, language string, step long")
    found = scored.join(trusted, "doc_id", "left_semi").groupBy("language", "step").agg(F.count(F.lit(1)))
    by_language: dict[str | None, list[tuple[int, int]]] = {}
    for language, step, times in found.collect():  # one row for each distinct step
        by_language.setdefault(language, []).append((step, times))
    tables = {language: np.array(sorted(rows)).T for language, rows in by_language.items()}
    centres = {language: quantile(steps * SCORE_STEP, times, 0.5) for language, (steps, times) in tables.items()}
    below = {language: (steps * SCORE_STEP - centres[language], times) for language, (steps, times) in tables.items()}

    def lowest(distances: np.ndarray, times: np.ndarray) -> float:
        # Too few to show how far down a share of this size lies: twice as far as the last one.
        return quantile(distances, times, share) if share * times.sum() >= 1 else 2 * float(distances.min())

    common = lowest(*np.concatenate(list(below.values()), axis=1)) if below else 0.0
    return {
        language: centres[language] + (lowest(*own) if share * own[1].sum() >= 1 else min(lowest(*own), common))
        for language, own in below.items()
    }


def quantile(values: np.ndarray, times: np.ndarray, share: float) -> float:
    """The interpolated quantile of values that occur ``times`` times each."""
    order = np.argsort(values, kind="stable")
    last = np.cumsum(times[order])
    place = share * (last[-1] - 1)
    low, high = values[order][np.searchsorted(last, [np.floor(place), np.ceil(place)], side="right")]
    return float(low + (high - low) * (place - np.floor(place)))


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The table slot of every byte n-gram and the row it lies in."""
    raw, offsets = strings(texts)
    whole = max(len(raw) - GRAM_BYTES + 1, 0)
    key = np.zeros(whole, np.uint64)
    for i in range(GRAM_BYTES):
        key = (key << np.uint64(8)) | raw[i : i + whole]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = owner[:whole] == owner[GRAM_BYTES - 1 :]
    return (mixed(key[inside]) % np.uint64(TABLE_SIZE)).astype(np.int64), owner[:whole][inside]


def scores(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    slots, owner = grams(texts)
    total = np.bincount(owner, weights=ratios[slots], minlength=len(texts))
    return total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)


def plain_rules(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Per text: words, their characters, symbols, repeated lines, words in repeated windows."""
    count = len(texts)
    words, rows = words_of(texts)
    characters = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    raw, offsets = strings(texts)
    symbols = np.concatenate([[0], np.cumsum(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)))])[offsets]
    lists = pc.split_pattern(texts, "\n")
    lines, distinct = coded(lists.flatten())
    line_rows = np.repeat(np.arange(count), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(distinct)), 0)
    real = worded.to_numpy(zero_copy_only=False)[lines]
    pairs = line_rows[real] * np.int64(len(distinct) + 1) + lines[real]
    lengths = np.bincount(line_rows[real], minlength=count)
    own = np.bincount(np.unique(pairs) // (len(distinct) + 1), minlength=count)
    return (
        np.bincount(rows, minlength=count),
        np.bincount(rows, weights=characters, minlength=count).astype(np.int64),
        np.diff(symbols),
        lengths - own,
        np.bincount(rows[in_repeated_windows(words, rows)], minlength=count),
    )


def in_repeated_windows(words: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Which words lie in a window of three that occurs again in the same text."""
    repeated = np.zeros(len(words), bool)
    codes, distinct = coded(words)
    start = np.flatnonzero(rows[:-2] == rows[2:]) if len(rows) > 2 else np.zeros(0, np.int64)
    first, second, third = (codes[start + i].astype(np.int64) for i in range(3))
    if len(distinct) >= 1 << 21:  # three codes would not fit into one number
        first = np.unique(first << 32 | second, return_inverse=True)[1]
        key = first << 32 | third
    else:
        key = first << 42 | second << 21 | third
    order = np.argsort(key, kind="stable")
    same = (key[order][1:] == key[order][:-1]) & (rows[start[order][1:]] == rows[start[order][:-1]])
    again = start[order[np.concatenate([np.flatnonzero(same), np.flatnonzero(same) + 1])]]
    for i in range(3):
        repeated[again + i] = True
    return repeated
