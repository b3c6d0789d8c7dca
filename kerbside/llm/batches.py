"""Vectorised helpers for the Arrow batches of text that Spark passes to Python tasks."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are many times larger than the input text, so texts are processed in small chunks.
_SLICE_BYTES = 1 << 19
_COUNTERS_PER_ROW = 1 << 13


class Ragged(NamedTuple):
    """A ragged array with one list of numbers per text. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split values into lists of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list array that contains no nulls."""
        return cls.of_lengths(
            pc.list_flatten(list_array).to_numpy(),
            pc.list_value_length(list_array).to_numpy(),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the parent list for each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def lists(self) -> Iterator[np.ndarray]:
        """Iterate over the lists."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous chunks of roughly ``target_size`` each. Items are never split."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over the texts as Python strings, treating null as empty and replacing invalid UTF-8."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def apply_to_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to small chunks of a text column and any extra columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in _chunk_texts(columns[0])
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)(text.cast("string"), *extra_columns)


def build_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_integers(values: np.ndarray) -> bytes:
    """Encode non-negative integers as zstd-compressed varints, with the 7-bit digits grouped by position."""
    compressor = zstandard.ZstdCompressor(1).compressobj()
    chunks = [len(values).to_bytes(8, "little")]
    while len(values):
        has_more = values > 127
        digits = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        chunks += [
            compressor.compress(digits),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
        values = values.compress(has_more) >> 7
    return b"".join([*chunks, compressor.flush()])


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode integers encoded by ``pack_integers``."""

    def decode_varints(digits: np.ndarray, count: int) -> np.ndarray:
        values = (digits[:count] & 127).astype(np.int64)
        continued_indices = np.flatnonzero(digits[:count] > 127)
        if len(continued_indices):
            values[continued_indices] += (
                decode_varints(digits[count:], len(continued_indices)) << 7
            )
        return values

    decompressed = zstandard.ZstdDecompressor().decompressobj().decompress(packed[8:])
    return decode_varints(
        np.frombuffer(decompressed, np.uint8), int.from_bytes(packed[:8], "little")
    )


def count_buckets(
    df: DataFrame, get_buckets: Callable[[pa.RecordBatch], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``get_buckets`` returns each bucket index across all rows. ``df`` must have a ``text`` column.

    Each partition is counted locally. The partial counts are then summed in parallel by bucket range.
    """
    schema = "first long, counts binary"

    def pack_counts(
        ranges: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        if rows := [
            {"first": start, "counts": pack_integers(counts)}
            for start, counts in ranges
            if counts.any()
        ]:
            yield pa.RecordBatch.from_pylist(rows)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in _chunk_texts(batch["text"]):
                np.add.at(counts, get_buckets(batch[chunk]), 1)
        starts = range(0, n_buckets, _COUNTERS_PER_ROW)
        yield from pack_counts(
            (start, counts[start : start + _COUNTERS_PER_ROW]) for start in starts
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["first"]] += unpack_integers(row["counts"])
        yield from pack_counts(sums.items())

    totals = np.zeros(n_buckets, np.int64)
    for start, counts in (
        df.mapInArrow(count_partition, schema)
        .repartition("first")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        totals[start : start + _COUNTERS_PER_ROW] = unpack_integers(counts)
    return totals
