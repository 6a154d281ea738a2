import random

from kilnmart.llm.repeats import COVER, PERIOD, remove_repeats


def brute(rows, length):
    """Look for every string among all that start earlier."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            part = raw[i : i + length]
            if part in seen:
                gone[i : i + length] = [True] * length
            seen.add(part)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        result[doc_id] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return result


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removals_equal_brute_force(spark, odd_texts):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdefgh é", k=rng.randint(80, 400))) for _ in range(12)]
    texts = ["".join(rng.choice([p, p[rng.randint(0, 60) :], rng.choice("xyz") * 3]) for p in rng.sample(passages, 4)) for _ in range(50)]
    texts += odd_texts + ["a" * 99, "a" * 100, "a" * 101, "ab" * 300, texts[0], texts[0]]
    ids = rng.sample(range(500), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, place string")
    for chunk_bytes in (1 << 20, 6000):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, chunk_bytes=chunk_bytes).collect()}
        assert got == brute(rows, 100)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_and_unnamed_rows(spark):
    text = "0123456789" * 11 + "end"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    removed = sorted(r.n_removed == r.n_bytes for r in remove_repeats(docs).collect())
    assert removed == [False, True, True]
