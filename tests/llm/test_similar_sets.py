import random

import numpy as np
import pyarrow as pa
import pytest

from kilnmart.llm.similar_sets import _shared, shingle_sets, signatures, similar_groups

SCHEMA = "doc_id long, text string, component long"


def grams(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return {" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def linked(a, b, percent=85):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def plain_way(rows):
    """Groups by comparing all pairs."""
    sets, group = [grams(t) for _, t, _ in rows], [i for i, _, _ in rows]
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(len(rows)):
                if group[j] < group[i] and linked(sets[i], sets[j]):
                    group[i], changed = group[j], True
    return sorted((i, len(s), g) for (i, _, _), s, g in zip(rows, sets, group))


def made_up_corpus(seed):
    """Families of edited copies around the threshold, chains, short texts and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=4)) for _ in range(400)]
    texts = []
    for length in (9, 12, 30, 80, 250, 600):
        source = rng.choices(vocabulary, k=length)
        for _ in range(12):
            copy = list(source)
            for _ in range(rng.randint(0, max(1, length // 40))):
                copy[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        for _ in range(6):  # each edited from the one before
            source[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append("  ".join(source))
    texts += ["", None, " \t\n", "One", "one", "a b c", "A\x0bB c", "a b c d", "x " * 500, texts[40], texts[40].upper()]
    return [(i, t, 0) for i, t in zip(rng.sample(range(10_000), len(texts)), texts)]


@pytest.mark.parametrize("seed,few_sets,block_grams", [(1, 4, 1 << 20), (2, 0, 900)])
def test_groups_equal_comparing_all_pairs(spark, seed, few_sets, block_grams):
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = similar_groups(docs, few_sets=few_sets, block_grams=block_grams).collect()
    assert sorted(tuple(r) for r in got) == plain_way(rows)


@pytest.mark.parametrize("deals", [1, 2, 8])
def test_linked_sets_share_a_signature(deals):
    rng = random.Random(7)
    texts = []
    for _ in range(1500):
        length = rng.choice([6, 7, 8, 9, 12, 20, 45, 150, 700])
        words = [str(rng.random()) for _ in range(length + 3)]
        other = list(words)
        for _ in range(rng.randint(1, 1 + length // 40)):
            place = rng.choice([0, length + 2, rng.randrange(length + 3)])
            other[place : place + 1] = rng.choice([[], ["new"], ["new", "word"]])
        texts += [" ".join(words), " ".join(other)]
    found, holder = signatures(*shingle_sets(pa.array(texts)), deals=deals)
    signed = [set() for _ in texts]
    for signature, row in zip(found.tolist(), holder.tolist()):
        signed[row].add(signature)
    pairs = [(i, i + 1) for i in range(0, len(texts), 2) if linked(grams(texts[i]), grams(texts[i + 1]))]
    assert len(pairs) > 300
    assert all(signed[a] & signed[b] for a, b in pairs if grams(texts[a]) != grams(texts[b]))


@pytest.mark.parametrize("size", range(1, 9))
def test_shared_signatures_across_batches(size):
    rows = pa.table({"signature": [1, 2, 2, 2, 3, 3, 4, 5, 5, 5, 5], "set_key": [1, 1, 1, 2, 4, 4, 5, 6, 6, 7, 8]})
    found = pa.Table.from_batches(_shared(iter(rows.to_batches(max_chunksize=size)))).to_pylist()
    assert [(r["signature"], r["set_key"]) for r in found] == [(2, 1), (2, 2), (5, 6), (5, 7), (5, 8)]


def test_repeated_and_unnamed_rows(spark):
    text = " ".join(map(str, range(40)))
    rows = [(5, text, 1), (5, text, 1), (None, text, 1), (None, "alone here", 1), (3, text + " more", 1), (5, "other", 1)]
    got = similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [(3, 38, 3), (5, 1, 3), (5, 37, 3), (5, 37, 3), (None, 1, None), (None, 37, 3)]
    assert sorted((tuple(r) for r in got), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert np.array_equal(shingle_sets(pa.array([], pa.string()))[1], [])
