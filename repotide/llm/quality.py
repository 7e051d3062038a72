"""Quality filters based on word statistics and compression ratio bands.

The compression ratio of prose depends mostly on its length. Spam and looping generated text
compress far better, encoded blobs far worse. The ratio is computed over the whole text, to detect
long-range repetition, and over fixed-size chunks, to detect local junk that would be averaged out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.batches import Columns, TokenizedTexts, map_text_column
from repotide.llm.corpus import sanitize_text
from repotide.plans.shipping import ships_with_tasks

MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, ratio double, lowest_ratio double, highest_ratio double,
    repetitive_share double, incompressible_share double"""


@dataclass(frozen=True)
class CompressionBands:
    """Accepted compression ratio ranges by text length.

    `limits` holds (bytes, min ratio, max ratio) entries for zstandard at `level`, interpolated
    linearly in log length. The defaults allow for scripts with two or three bytes per character,
    and reject Base64 from about 1 KB upward. At most `max_outlying_share` of a text's chunks may
    fall outside the band for `chunk_bytes`.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.50, 1.30),
        (256, 0.36, 1.05),
        (1_024, 0.24, 0.78),
        (4_096, 0.18, 0.70),
        (65_536, 0.12, 0.66),
    )
    chunk_bytes: int = 2_048
    max_outlying_share: float = 0.3
    level: int = 3

    def at(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted ratios for texts of `sizes` bytes."""
        lengths, min_ratios, max_ratios = zip(*self.limits)
        log_sizes = np.log(np.maximum(sizes, 1))
        knots = np.log(lengths)
        return np.interp(log_sizes, knots, min_ratios), np.interp(
            log_sizes, knots, max_ratios
        )


def assess_quality(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return each document's quality metrics, a `kept` flag and the rejection `reason`, if any.

    `base_failed` flags texts that are `too_short` or have too many `repeated_words`; the bands
    reject others as `repetitive` or `incompressible`. Values exactly at a threshold pass.

    Each row is evaluated independently on its full text, in one pass without a shuffle, so
    duplicate rows and null ids each produce an output row. Null and empty texts are `too_short`,
    with ratio 1. Other columns are ignored, and empty input returns an empty result.
    """
    return _apply_quality_rules(
        documents, F.col("doc_id").cast("long").alias("doc_id"), bands
    )


def drop_low_quality(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all input columns regardless of name.

    Rows are filtered within their partitions, without a shuffle. Null and empty texts are dropped,
    duplicate rows are all kept or all dropped, and empty input returns an empty result.
    """
    return (
        _apply_quality_rules(documents, F.struct("*").alias("row"), bands)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    documents: DataFrame, passthrough: Column, bands: CompressionBands
) -> DataFrame:
    """Return the `passthrough` column followed by each text's metrics and filter result."""
    metrics_col = map_text_column(
        sanitize_text(), partial(_compute_metrics, bands=bands), _METRICS_SCHEMA
    )
    df = documents.select(passthrough, metrics_col.alias("measures"))
    metrics = df.select(df.columns[0], "measures.*")
    too_short = F.col("n_words") < MIN_WORDS
    too_many_repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    reason = F.when(too_short, "too_short").when(too_many_repeats, "repeated_words")
    reason = reason.otherwise(_check_compression_bands(bands))
    return metrics.select(
        *metrics.columns[:6],
        (too_short | too_many_repeats).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        *metrics.columns[6:],
    )


def _check_compression_bands(bands: CompressionBands) -> Column:
    """Return `repetitive` or `incompressible` for a text outside the bands, otherwise null."""
    share_below = F.col("repetitive_share")
    share_above = F.col("incompressible_share")
    chunk_reason = F.when(share_below >= share_above, "repetitive").otherwise(
        "incompressible"
    )
    return (
        F.when(F.col("ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("highest_ratio"), "incompressible")
        .when(share_below + share_above > bands.max_outlying_share, chunk_reason)
    )


@ships_with_tasks
def _compute_metrics(batch: pa.RecordBatch, bands: CompressionBands) -> Columns:
    words = TokenizedTexts.of(batch["text"])
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    compressor = zstandard.ZstdCompressor(level=bands.level, write_content_size=False)
    min_chunk_ratio, max_chunk_ratio = map(float, bands.at(bands.chunk_bytes))

    def compute_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data) if data else 1.0

    def compute_outlier_shares(text: bytes) -> tuple[float, float]:
        ratios = [
            compute_ratio(chunk)
            for chunk in _split_into_chunks(text, bands.chunk_bytes)
        ]
        n_below = sum(ratio < min_chunk_ratio for ratio in ratios)
        n_above = sum(ratio > max_chunk_ratio for ratio in ratios)
        return n_below / max(len(ratios), 1), n_above / max(len(ratios), 1)

    min_ratios, max_ratios = bands.at(pc.binary_length(batch["text"]).to_numpy())
    repetitive_shares, incompressible_shares = zip(*map(compute_outlier_shares, texts))
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.sums(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.sums(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": [
            _count_repeated_words(shingles)
            for shingles in words.shingles(REPEAT_WINDOW_WORDS)
        ],
        "ratio": [compute_ratio(text) for text in texts],
        "lowest_ratio": min_ratios,
        "highest_ratio": max_ratios,
        "repetitive_share": repetitive_shares,
        "incompressible_share": incompressible_shares,
    }


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split `text` into chunks of exactly `size` bytes; the last may overlap the previous one.

    Returns no chunks if `text` is at most `size` bytes long.
    """
    if len(text) <= size:
        return []
    starts = [*range(0, len(text) - size, size), len(text) - size]
    return [text[start : start + size] for start in starts]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(shingles: np.ndarray) -> int:
    """Count the words covered by shingles that occur more than once."""
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(shingles, duplicates))
    return (
        int(np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )
