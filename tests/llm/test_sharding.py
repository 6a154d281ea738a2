from collections import Counter

from kilnmart.llm.sharding import shuffle_into_shards, write_shards

SCHEMA = "doc_id long, text string, shard string"


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [(i % 50 or None, "copy" if i % 3 else None, "old") for i in range(1003)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sharded = shuffle_into_shards(docs, 8, bucket_bytes=2000)
    got = sharded.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    counts = Counter(r.shard for r in got)
    assert sorted(counts) == list(range(8)) and max(counts.values()) - min(counts.values()) == 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert sorted(sharded.collect(), key=str) == sorted(got, key=str)
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_order_is_shuffled(spark):
    rows = shuffle_into_shards(spark.range(2000).selectExpr("id AS doc_id", "'x' AS text"), 1, seed=3).collect()
    order = [r.doc_id for r in sorted(rows, key=lambda r: r.slot)]
    follows = sum(b == a + 1 for a, b in zip(order, order[1:]))
    assert follows < 20 and sum(order[:1000]) != sum(range(1000))


def test_fewer_rows_than_shards_and_none(spark):
    few = spark.createDataFrame([(1, "a", ""), (2, None, "")], SCHEMA)
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(few, 5).collect()) == [(0, 0), (1, 0)]
    assert shuffle_into_shards(few.limit(0), 5).count() == 0
