import random

from kilnmart.llm.decontamination import common_words, drop_leaks, find_leaks

RNG = random.Random(8)
COMMON = ["the", "of", "and", "to", "in"]


def prose(n):
    """Made-up sentences: common words among rare ones."""
    return [RNG.choice(COMMON) if RNG.random() < 0.4 else "".join(RNG.choices("aeiklmnorst", k=7)) for _ in range(n)]


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_words_equal_brute_force():
    for _ in range(200):
        a, b = ([RNG.choice("abcde") for _ in range(RNG.randint(0, 30))] for _ in range(2))
        assert common_words(a, b) == longest(a, b)


def test_leaks_are_found_and_others_left_alone(spark, odd_texts):
    items = [prose(n) for n in (9, 15, 30, 60, 150)]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, "too short"), (91, None), (92, "")]
    docs, expected = [], set()
    for n, item in enumerate(items):
        for k in range(4):
            words = list(item)
            if k == 1:  # reworded here and there
                words[3 :: 9] = ["other"] * len(words[3::9])
            if k == 2:  # other case and punctuation
                words = [w.upper() + "," for w in words]
            if k == 3:  # half of it only, in other order
                words = words[: len(words) // 2][::-1]
            docs.append(" ".join(prose(RNG.randint(0, 300)) + words + prose(50)))
            expected |= {(len(docs) - 1, n)} if k < 3 else set()
    docs += [" ".join(prose(200)) for _ in range(60)] + odd_texts
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, item_id string")
    queries = spark.createDataFrame(benchmark, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, queries).collect()} == expected
    clean = drop_leaks(table, queries)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - {d for d, _ in expected}
    assert find_leaks(table.limit(0), queries).count() == 0
    assert find_leaks(table, queries.limit(0)).count() == 0


def test_short_items_of_common_words_are_found_among_rare_ones(spark):
    rng = random.Random(3)
    known = ["".join(rng.choices("aeiklmnorst", k=5)) for _ in range(150)]
    items = [rng.sample(known, 10) for _ in range(12)]
    # Made-up texts: every known word stands in many of them.
    docs = [" ".join(rng.choice(known) if rng.random() < 0.3 else w for w in prose(200)) for _ in range(400)]
    for item in items:
        around = ["".join(rng.choices("bcdfghjpqvwxyz", k=8)) for _ in range(80)]
        docs.append(" ".join(around[:37] + item + around[37:]))
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    queries = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table, queries).collect()}
    assert found == {(400 + i, i) for i in range(len(items))}


def test_items_of_few_words_and_without_spaces_are_found(spark):
    items = ["Where is Paris?", "Where is", "日本の首都はどこですか", "ประเทศไทย", "?!"]
    docs = [
        ("They ask: where is\nPARIS, again", {0, 1}),
        ("Paris is where", set()),
        ("where", set()),
        ("is Paris there", set()),
        ("質問。日本の首都はどこですか。東京", {2}),
        ("首都は日本のどこですか", set()),
        ("ใน ประเทศไทยมี", {3}),
    ]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(docs)], "doc_id long, text string").coalesce(1)
    queries = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table, queries).collect()}
    assert found == {(i, item) for i, (_, held) in enumerate(docs) for item in held}
    assert {r.doc_id for r in drop_leaks(table, queries).collect()} == {i for i, (_, held) in enumerate(docs) if not held}
