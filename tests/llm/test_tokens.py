"""Token counts and packed sequences against the tokenizer itself."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from kilnmart.llm.packing import pack, sequences
from kilnmart.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, n_tokens string, ids string"


def table(spark, texts):
    rows = [(i // 2 if i else None, t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_counts_equal_whole_texts(spark, tokenizer_file, odd_texts):
    spec = tokenizer_file("word_bpe_49k.json")
    reference = Tokenizer.from_str(spec)
    texts = odd_texts * 12
    docs = table(spark, texts)
    expected = sorted(
        (str(r.doc_id), len((r.text or "").encode()), len(reference.encode(r.text or "", add_special_tokens=False)))
        for r in docs.collect()
    )
    got = sorted((str(a), b, c) for a, b, c in token_counts(docs, spec).collect())
    assert got == expected


def test_pieces_give_back_every_token(spark, tokenizer_file, odd_texts):
    spec = tokenizer_file("byte_bpe_50k.json")
    reference = Tokenizer.from_str(spec)
    rows = list(enumerate(odd_texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = pack(docs, spec, length=64)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces.collect():
        ids = np.frombuffer(p.ids, np.uint32).tolist()
        assert len(ids) == p.length
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, ids))
    for doc_id, text in rows:
        tokens = [t for _, ids, _ in sorted(by_doc[doc_id]) for t in ids]
        assert tokens == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert by_doc[doc_id][0][2] == len(tokens)
    sizes = []
    for number in sorted(by_sequence):
        at = 0
        for offset, ids in sorted(by_sequence[number]):
            assert offset == at
            at += len(ids)
        sizes.append(at)
    assert set(sizes[:-1]) == {64} and sizes[-1] <= 64
    whole = {r.sequence_id: len(r.ids) // 4 for r in sequences(pieces).collect()}
    assert [whole[k] for k in sorted(whole)] == sizes


def test_no_documents(spark, tokenizer_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert token_counts(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
