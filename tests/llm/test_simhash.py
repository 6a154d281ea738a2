import random

import pyarrow as pa
import pytest
import xxhash

from kilnmart.llm.simhash import _links, duplicate_groups, keep_one_per_group
from kilnmart.operators.components import connected_components

SCHEMA = "doc_id long, text string"


def fingerprint(text, shingle=4):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows, max_bits=4):
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], prints[i], least[group[i]]) for i in range(len(rows)))


def corpus():
    """Made-up texts: copies, chains of small edits, odd white space, empty ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    rows = []
    for family in range(12):
        words = rng.choices(vocabulary, k=260)
        for _ in range(14):
            rows.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows += ["", None, " \t\n", "One", "one", "a b", "A\x0bB ", "x " * 500, rows[0], rows[0].upper()]
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("entry_limit", [4096, 2])
def test_groups_equal_brute_force(spark, entry_limit):
    rows = corpus()
    got = duplicate_groups(spark.createDataFrame(rows, SCHEMA), entry_limit=entry_limit).collect()
    assert sorted((r[0], r[1] % 2**64, r[2]) for r in got) == brute_groups(rows)


@pytest.mark.parametrize("size", range(1, 12))
def test_crowded_neighbours_are_whole_in_small_batches(size):
    entries = [1] * 7 + [2] * 6 + [3] * 8 + [4] * 2
    rows = pa.table({"entry": entries, "fingerprint": [1 << i for i in range(len(entries))]})
    found = pa.Table.from_batches(_links(iter(rows.to_batches(max_chunksize=size)), 4, 3)).to_pylist()
    assert {r["a"] for r in found if r["b"] is None} == {1 << i for i in range(21)}
    assert [(r["a"], r["b"]) for r in found if r["b"] is not None] == [(1 << 21, 1 << 22)]


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e", "x"), (1, "A b  c d e", "y"), (1, "A b  c d e", "y"), (None, "z", "z")], SCHEMA + ", component_id string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == [(1, "A b  c d e", "y"), (None, "z", "z")]


def test_no_documents(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(3000).selectExpr("id * 7919 % 3001 AS a", "(id + 1) * 7919 % 3001 AS b")
    assert connected_components(edges).select("component").distinct().count() == 1
