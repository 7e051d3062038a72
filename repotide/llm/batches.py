"""Vectorized tokenization and shingling for operators that process Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.plans.shipping import ships_with_tasks

SLICE_BYTES = 4 << 20

Columns = Mapping[str, object]


@ships_with_tasks
def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `work` to each Arrow batch slice of `rows`. The `text` column must not be null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.RecordBatch.from_pydict(work(batch), schema=arrow_schema)
        _release_unused_memory()

    return rows.mapInArrow(run, spark_schema)


def map_text_column(
    text: Column, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> Column:
    """Like `map_texts`, but return a struct column. Columns other than `text` stay in the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(texts: pa.Array) -> pa.Array:
        results = map(work, slice_batches([pa.record_batch({"text": texts})]))
        batches = [
            pa.RecordBatch.from_pydict(result, schema=arrow_schema)
            for result in results
        ]
        _release_unused_memory()
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return F.arrow_udf(run, spark_schema)(text)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `slice_bytes` of `column` (or one larger row) to bound memory."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop_at_limit = (
                int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1
            )
            stop = max(stop_at_limit, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert `sizes` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one list per input array. `arrays` must not be empty."""
    offsets = sizes_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The tokens of text `n` are `ids[offsets[n]:offsets[n + 1]]`.

    IDs index into `vocabulary`, so string operations run once per distinct token in the batch.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> TokenizedTexts:
        """Tokenize `texts` on ASCII whitespace (spaces, tabs, line breaks and form feeds)."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def folded(self, strip_pattern: str) -> TokenizedTexts:
        """Lowercase tokens, remove matches of `strip_pattern`, and drop any tokens left empty."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), strip_pattern, ""
        )
        encoded = normalized.dictionary_encode()
        ids = encoded.indices.to_numpy()[self.ids]
        return TokenizedTexts(encoded.dictionary, ids, self.offsets)._without_empty()

    def spans(self) -> Iterator[tuple[int, int]]:
        """Return the (start, stop) token offsets of each text."""
        return pairwise(self.offsets.tolist())

    def sums(self, values: pa.Array) -> np.ndarray:
        """Sum `values` over each text's tokens. `values` has one entry per vocabulary token."""
        return np.diff(sizes_to_offsets(values.to_numpy()[self.ids])[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return the hashes of each text's `width`-token shingles, in order."""
        hashes = hash_ngrams(self.hashes(), width)
        return [
            hashes[start : max(start, stop - width + 1)] for start, stop in self.spans()
        ]

    def _without_empty(self) -> TokenizedTexts:
        empty_positions = np.flatnonzero(
            self.ids == pc.index(self.vocabulary, "").as_py()
        )
        offsets = self.offsets - np.searchsorted(empty_positions, self.offsets)
        return TokenizedTexts(
            self.vocabulary, np.delete(self.ids, empty_positions), offsets
        )


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `width` consecutive `values`."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _release_unused_memory() -> None:
    """Release Arrow's freed pages, which reused workers would otherwise hold in later stages."""
    pa.default_memory_pool().release_unused()
