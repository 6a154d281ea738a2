import numpy as np
import pytest

from kilnmart.llm.vector_codes import CoverTree, compress, digest

SCHEMA = "vec_id long, label int, embedding array<float>, error string"


def plain_way(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by comparing every part with every entry."""
    kept = sorted((i, v) for i, _, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    points = np.floor(np.array([v for _, v in kept], np.float32) * 1024).astype(np.int64)
    books, codes, errors = [], [], 0
    for part in np.split(points, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            distance = ((part[:, None] - book[None]) ** 2).sum(-1)
            code = distance.argmin(1)
            if not last:
                book = np.array([part[code == e].sum(0) // max((code == e).sum(), 1) if (code == e).any() else book[e] for e in range(len(book))])
        books.append(book)
        codes.append(code)
        errors = errors + distance.min(1)
    return sorted(zip([i for i, _ in kept], np.array(codes).T.tolist(), errors.tolist())), books


def made_up_vectors(count, width=8):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (12, width))
    vectors = (centres[rng.integers(0, 12, count)] + rng.normal(0, 0.05, (count, width))).astype(np.float32)
    vectors[count // 2 :: 3] = vectors[0]  # a third of the later rows are copies of one vector
    return vectors.tolist()


@pytest.mark.parametrize("count,entries", [(1500, 16), (700, 256), (40, 256), (1, 256)])
def test_codes_equal_exhaustive_comparison(spark, count, entries):
    rows = [(i * 37 % 100_003, i % 3, v, "clash") for i, v in enumerate(made_up_vectors(count))]
    rows += [(-1, 1, None, ""), (-2, 1, [None] * 8, ""), (-3, 1, [float("nan")] * 8, ""), (-4, None, [float("-inf")] * 8, "")]
    codes, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=entries)
    expected, expected_books = plain_way(rows, entries=entries)
    assert sorted((r.vec_id, r.codes, r.error) for r in codes.collect()) == expected
    assert digest(books) == digest(expected_books)


def test_whole_balls_go_to_one_entry():
    points = np.array(made_up_vectors(900)) * 1024 // 1
    tree = CoverTree.build(points.astype(np.int64))
    assert (np.sort(tree.order) == np.arange(900)).all()
    entries = points[[0, 7, 23, 0]].astype(np.int64)
    codes, sums, counts = tree.assign(entries)
    exact = ((tree.points[:, None] - entries[None]) ** 2).sum(-1).argmin(1)
    assert (codes == exact).all() and counts[3] == 0
    assert (sums == [tree.points[exact == e].sum(0) for e in range(4)]).all()
    for place in range(900):
        below = tree.points[place : tree.end[place]]
        assert np.sqrt(((below - tree.points[place]) ** 2).sum(1)).max() <= tree.radius[place] + 1e-6


def test_large_components_stay_exact_or_are_refused(spark):
    rows = [(i, 0, [float(x + i) for x in (10_000, 5, -10_000, 7)], "") for i in range(9)]
    codes, _ = compress(spark.createDataFrame(rows, SCHEMA), entries=2)
    assert sorted((r.vec_id, r.codes, r.error) for r in codes.collect()) == plain_way(rows, entries=2)[0]
    with pytest.raises(Exception, match="exceeds"):
        compress(spark.createDataFrame([(1, 0, [1e30] * 4, "")], SCHEMA))


def test_no_vectors_and_other_lengths(spark):
    assert compress(spark.createDataFrame([(1, 1, None, "")], SCHEMA))[0].count() == 0
    rows = [(1, 1, [0.5] * 4, ""), (2, 1, [0.5] * 8, ""), (1, 1, [0.5] * 4, "")]
    codes, _ = compress(spark.createDataFrame(rows, SCHEMA))
    assert [r.vec_id for r in codes.collect()] == [1, 1]
