import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kilnmart.llm.scoring import score_documents
from kilnmart.llm.suffix_tree import DEPTH, SYMBOLS, fit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_base_equals_brute_force_and_the_tree_beats_it(spark, odd_texts):
    rng = random.Random(2)
    syllables = ["ka", "mo", "ri", "tun", "sel", "é"]
    texts = odd_texts + [
        " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(120)).capitalize() for _ in range(80)
    ]
    rows = [(i if i else None, t, i % 5 == 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, test boolean, score string")
    got = {r.doc_id: r for r in score_documents(docs, F.col("test")).collect()}
    counts = Counter(w for _, t, test, _ in rows if not test for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for doc_id, text, test, _ in rows:
        r, words = got[doc_id], tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (test, len(words), n)
        assert r.n_known == sum(counts[w] > 0 for w in words) and math.isclose(r.base_score, base, abs_tol=1e-6)
    held_out = [got[d] for d, _, test, _ in rows if test and d > len(odd_texts)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_documents(docs.limit(0), F.col("test")).count() == 0


def test_probabilities_of_next_symbols_add_up(spark):
    texts = ["the cat sat on the mat", "the dog sat", "", "a cat and a dog"] * 5
    tree = fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert tree.keys
    for context in (b"\n" * DEPTH, b"\n\nthe c", b"cat sat", b"zzzzzzz", b"zxx a d", "aé é é".encode()[-DEPTH:]):
        context = context[-DEPTH:].rjust(DEPTH, b"\n")
        grams = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(SYMBOLS)], np.uint64)
        assert math.isclose((10 ** tree.look_up(grams, DEPTH)).sum(), 1, abs_tol=1e-9)
    alone = [tree.score(pa.array([t]))[0] for t in texts[:4]]
    assert np.allclose(tree.score(pa.array(texts[:4])), alone)
    short = ["".join(p) for k in range(3) for p in product("ab", repeat=k)]
    assert (10 ** tree.score(pa.array(short))).sum() < 1


def test_more_text_gives_more_states_and_better_scores(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioustrnlé", k=rng.randint(2, 9))) for _ in range(5000)]
    ranks = [1 / (i + 1) for i in range(5000)]
    texts = [" ".join(rng.choices(words, ranks, k=300)) for _ in range(160)]
    sizes, scores = [], []
    for count in (15, 150):
        tree = fit(spark.createDataFrame([(t,) for t in texts[:count]], "text string"))
        sizes.append(sum(len(s) for s in tree.states.values()))
        scores.append(tree.score(pa.array(texts[150:])).sum())
        assert max(tree.states) == DEPTH
    assert sizes[1] > sizes[0] and scores[1] > scores[0]
