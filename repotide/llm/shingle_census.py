"""Document shingle sets and exact document frequencies for each shingle.

Nearly all shingles occur once, and there are too many to store one per row. They are shuffled as
packed arrays of short codes and aggregated to a single count per document. Duplicate codes are
found by sorting, since a hash table would use many times more memory, none of it managed by Spark.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.batches import (
    Columns,
    TokenizedTexts,
    map_texts,
    hash_ngrams,
    slice_batches,
)
from repotide.llm.scratch import write_scratch_table
from repotide.plans.shipping import ships_with_tasks

# Number of shingles that one task counts at a time.
BUCKET_SHINGLES = 2_000_000
# Bytes of a bucket's codes to unpack at a time, along with their document ids and counts.
_PART_BYTES = 256 << 10


@ships_with_tasks
def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct shingle hashes per text. Texts under `width` words are one shingle."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, width)

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
        hashes = np.sort(ngram_hashes[start : stop - width + 1])
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    return [get_distinct_shingles(*span).view(np.int64) for span in words.spans()]


def shingle_code(shingle: str, buckets: int) -> Column:
    """Encode a shingle as its bucket plus 32 bits. Collisions can only overestimate frequency."""
    return F.pmod(shingle, F.lit(buckets << 32))


def count_shingle_frequencies(
    texts: DataFrame, width: int, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return (`doc_id`, `n_unique`) for unique shingles and (`code`, `frequency`) for shared ones.

    A shingle is unique if only one document contains it. Each batch emits a code once, so a shingle
    found in every document does not become a hot key. Each batch also emits per-document counts of
    shingles that are unique within the batch, and buckets only subtract those that turn out to be
    shared. A bucket therefore emits no rows for most documents.
    """
    packed = map_texts(
        texts,
        partial(_pack_batch, width=width, buckets=buckets),
        "bucket long, codes binary, owners binary, counts binary, alone binary",
    )
    aggregated = packed.groupBy("bucket").applyInArrow(
        _aggregate_counts, "shared boolean, key long, count long"
    )
    counts = write_scratch_table(aggregated)
    unique_counts = (
        counts.filter(~F.col("shared"))
        .groupBy("key")
        .sum("count")
        .toDF("doc_id", "n_unique")
    )
    return unique_counts, counts.filter("shared").select("key", "count").toDF(
        "code", "frequency"
    )


def _pack_batch(batch: pa.RecordBatch, width: int, buckets: int) -> Columns:
    doc_shingles = shingle_sets(batch["text"], width)
    codes = np.concatenate(doc_shingles) % (buckets << 32)
    counts = _count_occurrences(codes)
    doc_ids = np.repeat(
        batch["doc_id"].to_numpy(), [len(shingles) for shingles in doc_shingles]
    )
    codes, doc_ids, counts = (values[counts > 0] for values in (codes, doc_ids, counts))

    bucket_ids = (codes >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    columns = {"codes": codes.astype(np.uint32), "owners": doc_ids, "counts": counts}
    unique_counts = np.column_stack(np.unique(doc_ids[counts == 1], return_counts=True))
    count_chunks = [
        unique_counts[row :: len(nonempty_buckets)].tobytes()
        for row in range(len(nonempty_buckets))
    ]
    return {"bucket": nonempty_buckets, "alone": count_chunks} | {
        name: [part.tobytes() for part in np.split(values[order], starts)[1:]]
        for name, values in columns.items()
    }


def _count_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return each code's occurrence count at one of its positions, and 0 at the others."""
    order = np.argsort(codes)
    starts = np.flatnonzero(_first_occurrence_mask(codes[order]))
    counts = np.zeros(len(codes), np.uint32)
    counts[order[starts]] = np.diff(starts, append=len(codes))
    return counts


def _aggregate_counts(packed: pa.Table) -> pa.Table:
    batches = list(slice_batches(packed.to_batches(), _PART_BYTES, "codes"))
    shared_codes = _find_shared_codes(batches)
    frequencies = np.zeros(len(shared_codes), np.int64)
    results = []
    for batch in batches:
        codes = _unpack_column(batch["codes"], np.uint32)
        counts = _unpack_column(batch["counts"], np.uint32)
        indices = shared_codes.searchsorted(codes)
        is_shared = indices < len(shared_codes)
        is_shared[is_shared] = shared_codes[indices[is_shared]] == codes[is_shared]
        np.add.at(frequencies, indices[is_shared], counts[is_shared].astype(np.int64))
        overcounted_ids = _unpack_column(batch["owners"], np.int64)[
            is_shared & (counts == 1)
        ]
        ids_to_adjust, n_shared = np.unique(overcounted_ids, return_counts=True)
        doc_ids, n_unique = _unpack_column(batch["alone"], np.int64).reshape(-1, 2).T
        results.append(
            _rows(
                False, np.append(doc_ids, ids_to_adjust), np.append(n_unique, -n_shared)
            )
        )
    results.append(
        _rows(
            True,
            shared_codes + np.int64(packed["bucket"][0].as_py() << 32),
            frequencies,
        )
    )
    return pa.Table.from_batches(results)


def _find_shared_codes(batches: list[pa.RecordBatch]) -> np.ndarray:
    """Return the sorted codes that occur more than once, within or across text batches."""

    def expand_codes(batch: pa.RecordBatch) -> np.ndarray:
        codes = _unpack_column(batch["codes"], np.uint32)
        return np.append(codes, codes[_unpack_column(batch["counts"], np.uint32) > 1])

    all_codes = np.concatenate([expand_codes(batch) for batch in batches])
    all_codes.sort()
    duplicates = all_codes[~_first_occurrence_mask(all_codes)]
    return duplicates[_first_occurrence_mask(duplicates)]


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _unpack_column(column: pa.Array, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(value.as_buffer(), dtype) for value in column])


def _rows(shared: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"shared": np.full(len(keys), shared), "key": keys, "count": counts}
    )
