import hashlib

import numpy as np
import pytest

from kilnmart.llm import middles
from kilnmart.llm.middles import Chunked, ChunkCache, borders, chunk_ends, fill_in_middle, restored


def plain_way(doc_id, text):
    """The rearranged text by counting characters of the decoded text."""
    text, n = text or "", len(text or "")
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chance, order = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or chance % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), other % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts(odd_texts):
    shared = "".join(f"passage {i} é日🙂 " for i in range(300))
    marks = ["<P", "P><", "<<S>", "a<M>b", "<M", "<p><s>", "<" * 900 + "P>", "P>" * 500 + "<"]
    across = [f"{'x' * i}<S>{shared[:200]}" for i in range(2000, 2100)]
    return [*odd_texts, *marks, *across, shared, shared + "end", "start" + shared, "日" * 9000, "a" * 9000]


def test_texts_are_cut_as_by_decoded_characters(spark, odd_texts):
    rows = [(i, t, "clash") for i, t in enumerate(made_up_texts(odd_texts) * 3)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_in_middle(docs).withColumn("back", restored()).collect()
    assert len(got) == len(rows)
    assert {tuple(r)[:-1] for r in got} == {(i, *plain_way(i, t)) for i, t, _ in rows}
    assert {(r.doc_id, r.back) for r in got} == {(i, t or "") for i, t, _ in rows}
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("size", [0, 10_000, 1 << 25])
def test_any_cache_size_gives_the_same_places(size):
    text = "".join(f"{i} é日🙂 " for i in range(4000))
    data = text.encode()
    cuts = borders(chunk_ends(np.frombuffer(data, np.uint8)), 0, len(data))
    assert len(cuts) > 20 and max(np.diff(cuts)) <= middles.MOST
    cache = ChunkCache(size)
    for _ in range(2):
        chunked = Chunked(data, cuts, cache)
        assert chunked.chars == len(text)
        for char in range(0, len(text) + 1, 97):
            assert data[: chunked.place(char)].decode() == text[:char]
    assert cache.used <= size


def test_shared_passages_fall_into_shared_chunks():
    passage = "".join(f"{i * 7919 % 1000} words " for i in range(2000)).encode()
    chunks = []
    for lead in (b"", b"another beginning "):
        data = lead + passage
        cuts = borders(chunk_ends(np.frombuffer(data, np.uint8)), 0, len(data))
        chunks.append({data[a:b] for a, b in zip(cuts, cuts[1:])})
    assert len(chunks[0] & chunks[1]) > 0.8 * len(chunks[0])


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
