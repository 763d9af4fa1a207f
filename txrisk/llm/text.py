"""Flat array representations of texts and words, and helpers to compute columns from them in Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.arrays import parent_indices, concat_ranges, batch_slices

# Words are delimited by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

SLICE_BYTES = 2**20
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

Columns = Mapping[str, np.ndarray | pa.Array | list]


def word_count(text: Column | str) -> Column:
    """Count words in the JVM, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(f"{NOT_SPACE}+")), lit(0)).cast("long")


@dataclass(frozen=True)
class TextBatch:
    """Byte strings stored in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of an Arrow string or binary column. Nulls become empty strings."""
        if isinstance(column, pa.ChunkedArray):
            column = (
                column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
            )
        array = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, part: slice) -> TextBatch:
        offsets = self.offsets[part.start : part.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return TextBatch(
            self.data + is_upper * np.uint8(ord("a") - ord("A")), self.offsets
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def is_first(self) -> np.ndarray:
        """Return a mask of the first byte of each text."""
        mask = np.zeros(len(self.data) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]


@dataclass(frozen=True)
class HashedWords:
    """64-bit word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> HashedWords:
        is_space = texts.is_space()
        in_word = ~is_space
        is_word_start = in_word & (np.roll(is_space, 1) | texts.is_first())
        word_bytes = texts.data[in_word]
        words = (
            TextBatch(
                word_bytes,
                np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
            )
            .to_arrow()
            .dictionary_encode()
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )
        return cls(
            hashes[words.indices.to_numpy()],
            np.searchsorted(np.flatnonzero(is_word_start), texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every n-gram of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        hashes = self.hashes.copy()
        for step in range(1, width):
            hashes *= HASH_BASE
            hashes[:-step] += self.hashes[step:]
        return parent_indices(counts), starts, hashes[starts]


def with_text_columns(
    df: DataFrame,
    compute: Callable[[TextBatch], Columns | Iterator[Columns]],
    output_schema: StructType,
    input_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``input_col``, with one value per text.

    Only ``input_col`` is sent to Python. ``compute`` receives whole texts in slices of about ``slice_bytes``, which
    bounds memory use regardless of Spark's batch size. It may yield a large result in consecutive chunks.
    """
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(
                pc.binary_length(batch).fill_null(0).to_numpy(), slice_bytes
            ):
                result = compute(TextBatch.of(batch[batch_slice]))
                for columns in [result] if isinstance(result, Mapping) else result:
                    yield pa.RecordBatch.from_pydict(
                        columns, arrow_schema
                    ).to_struct_array()
            release_memory()

    result_struct = arrow_udf(process_batches, output_schema)(
        col(input_col).cast("binary")
    )
    return df.withColumns({name: result_struct[name] for name in output_schema.names})


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
