import random
import re
from collections import Counter

import numpy as np

from kilnmart.llm.quality import judge, keep_good, quantile, trusted_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The plain rules word by word."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_plain_rules_equal_brute_force(spark, odd_texts):
    texts = odd_texts + ["a b c\na b c\n \n \nx", "a a a a", "a b c d a b c", "é# b é# b é# b", "one two\n" * 40]
    texts += [" ".join(f"w{i * i % k}" for i in range(90)) for k in (7, 50, 97)]
    rows = [(i % 9, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    none = spark.createDataFrame([], "doc_id long")
    got = judge(docs, none).drop("score").collect()
    assert sorted(map(tuple, got)) == sorted((i, *plain(t), not plain(t)[-1]) for i, t, _ in rows)


def test_texts_unlike_the_trusted_ones_go(spark):
    good = [" ".join(f"{a}{b}" for a in ("ka", "mo", "ri", "tu", s) for b in "aeiouylmnrst") for s in "bdfghjklmnp"]
    junk = [" ".join(f"{a}%{i}$#" for i in range(60)) for a in "xyz"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(good + junk)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(5)] + [(None, 1, 0), (12, 0, 0)], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, trusted_ids(labels))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(good)))
    assert keep_good(docs.limit(0), trusted_ids(labels)).count() == 0


def test_clean_languages_stay_though_few_of_their_texts_are_trusted(spark):
    rng = random.Random(4)

    def prose(consonants):
        """Made-up words of one language."""
        return " ".join("".join(rng.choice(consonants) + rng.choice("aeiou") for _ in range(3)) for _ in range(150))

    rows = [("one", prose("bdfgk")) for _ in range(60)] + [("two", prose("lmnrs")) for _ in range(40)]
    rows += [("three", prose("ptvwz")) for _ in range(10)]
    rows += [(lang, " ".join(f"{a}%{i}$#" for i in range(60))) for lang, a in (("one", "x"), ("two", "y"))]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    trusted = spark.createDataFrame([(i,) for i in [*range(50), *range(60, 64)]], "doc_id long")
    assert sorted(r.doc_id for r in keep_good(docs, trusted).collect()) == list(range(110))


def test_every_good_document_is_trusted(spark):
    labels = spark.range(50_000).selectExpr("id AS doc_id", "1 AS quality", "CAST(id % 2 AS int) AS toxic")
    assert trusted_ids(labels.union(labels)).count() == 25_000


def test_quantiles_of_counted_values():
    rng = np.random.default_rng(3)
    values, times = rng.normal(size=40), rng.integers(1, 9, 40)
    for share in (0, 0.02, 0.5, 0.77, 1):
        assert np.isclose(quantile(values, times, share), np.quantile(np.repeat(values, times), share))
