"""Working on many texts at once inside Arrow batches.

The operators read documents as Arrow record batches and treat all texts of
a batch together with vectorised kernels. A missing text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.sources.store import work_folder

# Text bytes handled at once; a longer single text is handled alone.
BATCH_BYTES = 3 << 20
# Rows handled at once, so that a row's number fits into two bytes.
BATCH_ROWS = (1 << 16) - 1


def whole_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns and ``text``, with missing texts as empty ones."""
    return docs.select(*columns, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts stay near ``size`` bytes, never cutting a text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        crowd = np.arange(batch.num_rows) // BATCH_ROWS
        cuts = np.flatnonzero(np.diff(group) | np.diff(crowd)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``fn`` to batches of documents of bounded size."""
    return docs.mapInArrow(lambda batches: map(fn, slices(batches, size)), schema)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (runs of anything but ASCII white space) in order, and the row of each."""
    lists = pc.ascii_split_whitespace(texts)
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), rows[real.to_numpy(zero_copy_only=False)]


def coded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code for each value, and the distinct values by code."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def bounds(rows: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` rows starts in a sorted array of row numbers, and the end."""
    return np.searchsorted(rows, np.arange(count + 1))


def spans_of(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def strings(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each value, with the end."""
    offsets = np.frombuffer(array.buffers()[1], np.int32)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Compressed columns take far less room than a checkpoint of rows, and a
    lost executor costs only a new read.
    """
    path = work_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashes_of(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty string, the same in every task."""
    raw, offsets = strings(values)
    if not len(values):
        return np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        place = np.arange(len(raw)) - np.repeat(offsets[:-1], lengths)
        return mixed(np.add.reduceat((raw + np.uint64(1)) * powers[place], offsets[:-1]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def holders_of(codes: np.ndarray, rows: np.ndarray, count: int, distinct: int) -> tuple[np.ndarray, ...]:
    """Which of ``count`` rows hold each code, sorted by code.

    Returns the holding rows, the times each holds it, its code, and how many
    rows hold each of the ``distinct`` codes.
    """
    entries, times = np.unique(codes.astype(np.int64) * count + rows, return_counts=True)
    code = entries // count
    return entries % count, times, code, np.bincount(code, minlength=distinct)
