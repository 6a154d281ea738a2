"""Corpus jobs over a folder of tables: each takes (spark, folder).

They run an operator over the whole ``documents`` table and return one row
per document or per piece, with digests in place of texts. Tokenizer files are
found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnmart.llm import (
    decontamination,
    licenses,
    middles,
    packing,
    personal_data,
    quality,
    repeats,
    scoring,
    sharding,
    simhash,
    similar_sets,
    token_counts,
    vector_codes,
)
from kilnmart.llm.text import stored

MODEL_TOKENIZER = "byte_bpe_50k.json"
CAPTION_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SHARDS = 24


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file's text, read once and sent to the tasks with their code."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    pieces = packing.pack(documents(spark, folder), tokenizer(MODEL_TOKENIZER))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.duplicate_groups(documents(spark, folder))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    counts = token_counts.token_counts(documents(spark, folder), tokenizer(CAPTION_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a shuffled corpus of 24 shards."""
    sharded = sharding.shuffle_into_shards(documents(spark, folder).select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document: counts, and places as kind:start:end."""
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text"))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in personal_data.BASE_KINDS),
        F.sha2(places("base_spans"), 256).alias("base_sha256"),
        places("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return scoring.score_documents(documents(spark, folder), held_out)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' figures and verdict for every document."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.judge(documents(spark, folder), quality.trusted_ids(labels))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.find_leaks(
        documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 100 bytes that stand earlier are removed."""
    cleaned = repeats.remove_repeats(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, and that this can be undone."""
    rearranged = middles.fill_in_middle(documents(spark, folder))
    return rearranged.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middles.restored(), 256).alias("restored_sha256"),
    )


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of documents that share 85% of their four-word shingles."""
    return similar_sets.similar_groups(documents(spark, folder))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code of four bytes, its error, and the error of all vectors of its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    codes, codebooks = vector_codes.compress(vectors)
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"),
    )
