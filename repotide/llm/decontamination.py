"""Detect benchmark contamination in training documents, so that evaluation stays meaningful.

A document window of an item's length matches the item if their shingles have a high count-weighted
Jaccard similarity. A shingle index finds candidate start positions with no false negatives. Every
window in a candidate document gets a SimHash, and a Hamming index returns near-duplicates,
including all exact matches. If there is no exact match, shingle overlap is counted for every
candidate window. The result is identical to a brute-force comparison of all windows and items.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.batches import (
    Columns,
    TokenizedTexts,
    map_texts,
    sizes_to_offsets,
    hash_ngrams,
)
from repotide.llm.corpus import select_text_columns, sanitize_text
from repotide.llm.shingle_index import ShingleIndex, find_best_window_start
from repotide.llm.simhash import (
    MAX_WINDOW,
    HammingIndex,
    simhash,
    compute_window_simhashes,
)
from repotide.operators.grouping import first_per_key, union_all
from repotide.plans.lineage import materialize
from repotide.plans.shipping import ships_with_tasks

_PUNCTUATION = r"[^\pL\pM\pN]+"
# Matches a character from a script written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# Number of windows fingerprinted per batch, sized so that their counters fit in the CPU cache.
_WINDOW_BATCH_SIZE = 16_384
# Appended to each text so that a window can extend past its end. Its SimHash bit votes cancel out.
_PADDING = np.resize(np.array([0, -1]).view(np.uint64), MAX_WINDOW)

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, similarity double, first_word long, n_words long"
)
# A window's (similarity, -start, word count), so that `max` picks the best, earliest match.
_Match = tuple[float, int, int]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    Item lines with at least `line_words` words are also matched individually, since cleaning may
    have removed the surrounding lines. Windows within Hamming distance `radius` (out of 64 bits)
    are verified first; `radius` does not affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    line_words: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the most similar window for each matching (`doc_id`, `item_id`) pair.

    Case, punctuation and whitespace are ignored, and `first_word` is zero-based; ties go to the
    earliest window. Every item is matched in full. Items with more than 63 shingles are also split
    into overlapping passages of that size, and a match on any passage counts as a leak. Items
    shorter than a shingle are treated as a single shingle. For items in a script without spaces,
    each character of that script counts as a word. Documents are read in full without a shuffle.
    The benchmark is sent to tasks in blocks of about `block_bytes`, with one scan of the documents
    per block.

    Null texts, and texts or items without a letter or digit, never match. Rows with the same ID,
    including null, are grouped together. Other columns are ignored. The result is empty if either
    input is empty.
    """
    texts = select_text_columns(documents)
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    ) // block_bytes + 1

    def find_block_leaks(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        return materialize(
            map_texts(texts, _BenchmarkMatcher(block.toArrow(), config), _LEAKS_SCHEMA)
        )

    leaks = union_all(map(find_block_leaks, range(num_blocks)))
    return first_per_key(
        leaks, ["doc_id", "item_id"], [-F.col("similarity"), "first_word"]
    )


def weighted_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the weighted (multiset) Jaccard similarity of two shingle arrays."""
    overlap = (Counter(left.tolist()) & Counter(right.tolist())).total()
    return overlap / (len(left) + len(right) - overlap)


class _Passage(NamedTuple):
    item_id: int | None
    shingles: np.ndarray


class _ShingleMode(NamedTuple):
    """Shingling settings applied to both an item and the documents it is matched against."""

    by_letter: bool
    width: int


@ships_with_tasks
class _BenchmarkMatcher:
    """Callable that matches document batches against one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self._matching = config
        passages: dict[_ShingleMode, list[_Passage]] = defaultdict(list)
        for item_id, mode, shingles in _shingle_items_and_lines(items, config):
            passages[mode].append(_Passage(item_id, shingles))
            last_start = len(shingles) - MAX_WINDOW
            for start in (
                [*range(0, last_start, MAX_WINDOW // 2), last_start]
                if last_start > 0
                else []
            ):
                passages[mode].append(
                    _Passage(item_id, shingles[start : start + MAX_WINDOW])
                )
        self._indexes = {
            key: _PassageIndex(group, config) for key, group in passages.items()
        }

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        by_letter_flags = {mode.by_letter for mode in self._indexes}
        tokens = {
            by_letter: _tokenize(batch["text"], by_letter)
            for by_letter in by_letter_flags
        }
        best_matches: dict[tuple[int, int | None], _Match] = {}
        for (by_letter, width), index in self._indexes.items():
            for row, item_id, match in index.matches(tokens[by_letter], width):
                if match[0] >= self._matching.min_similarity:
                    best_matches[row, item_id] = max(
                        match, best_matches.get((row, item_id), match)
                    )
        return {
            "doc_id": [batch["doc_id"][row].as_py() for row, _ in best_matches],
            "item_id": [item_id for _, item_id in best_matches],
            "similarity": [similarity for similarity, _, _ in best_matches.values()],
            "first_word": [-neg_start for _, neg_start, _ in best_matches.values()],
            "n_words": [n_words for _, _, n_words in best_matches.values()],
        }


def _tokenize(texts: pa.Array, by_letter: bool) -> TokenizedTexts:
    if by_letter:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return TokenizedTexts.of(texts).folded(_PUNCTUATION)


def _shingle_items_and_lines(
    items: pa.Table, config: MatchConfig
) -> Iterator[tuple[int | None, _ShingleMode, np.ndarray]]:
    """Yield shingles for each item that has tokens, and for lines that are matched individually."""
    ids = items["item_id"].combine_chunks()
    item_texts = items["text"].combine_chunks()
    item_lines = pc.split_pattern(item_texts, "\n")
    lines = item_lines.flatten()
    parent_indices = item_lines.value_parent_indices().to_numpy()
    item_lengths, line_lengths = (
        np.diff(_tokenize(array, False).offsets) for array in (item_texts, lines)
    )
    line_mask = (config.line_words <= line_lengths) & (
        line_lengths < item_lengths[parent_indices]
    )
    ids = pa.concat_arrays([ids, ids.take(parent_indices[line_mask])])
    texts = pa.concat_arrays([item_texts, lines.filter(line_mask)])
    has_unspaced_script = pc.match_substring_regex(texts, _UNSPACED_SCRIPTS)
    for by_letter in (False, True):
        mask = pc.equal(has_unspaced_script, by_letter)
        tokens = _tokenize(texts.filter(mask), by_letter)
        hashes = tokens.hashes()
        for item_id, (start, stop) in zip(ids.filter(mask).to_pylist(), tokens.spans()):
            if width := min(stop - start, config.shingle_words):
                yield item_id, _ShingleMode(by_letter, width), hash_ngrams(
                    hashes[start:stop], width
                )


class _PassageIndex:
    """Indexes passages by shingle, and those up to `MAX_WINDOW` long also by size and SimHash."""

    def __init__(self, passages: list[_Passage], config: MatchConfig) -> None:
        self._passages, self._matching = passages, config
        passage_shingles = [passage.shingles for passage in self._passages]
        self._shingle_index = ShingleIndex(passage_shingles, config.min_similarity)
        self._by_size: dict[int, list[int]] = defaultdict(list)
        for passage_id, shingles in enumerate(passage_shingles):
            if len(shingles) <= MAX_WINDOW:
                self._by_size[len(shingles)].append(passage_id)
        self._indexes = {
            size: HammingIndex(
                np.array([simhash(passage_shingles[i]) for i in passage_ids]),
                config.radius,
            )
            for size, passage_ids in self._by_size.items()
        }

    def matches(
        self, tokens: TokenizedTexts, width: int
    ) -> Iterator[tuple[int, int | None, _Match]]:
        """Yield (row, item ID, match) for scored windows, including the best one for every leak."""
        texts = tokens.shingles(width)

        def score_window(
            row: int, start: int, passage_id: int
        ) -> tuple[int, int | None, _Match]:
            item_id, shingles = self._passages[passage_id]
            window = texts[row][start : start + len(shingles)]
            n_words = len(window) + width - 1
            return (
                row,
                item_id,
                (weighted_similarity(window, shingles), -start, n_words),
            )

        candidate_rows = [
            row for row, text in enumerate(texts) if self._shingle_index.search(text)
        ]
        exact_matches = set()
        for candidate_idx, start, passage_id in self._near(
            [texts[row] for row in candidate_rows]
        ):
            row, item_id, match = score_window(
                candidate_rows[candidate_idx], start, passage_id
            )
            yield row, item_id, match
            if match[0] == 1:
                exact_matches.add((row, passage_id))
        for row in candidate_rows:
            for passage_id, start_ranges in self._shingle_index.search(
                texts[row]
            ).items():
                for starts in (
                    () if (row, passage_id) in exact_matches else start_ranges
                ):
                    start = find_best_window_start(
                        texts[row], self._passages[passage_id].shingles, starts
                    )
                    yield score_window(row, start, passage_id)

    def _near(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, passage ID) for windows within a passage's Hamming radius."""
        # A window that extends beyond this much padding cannot reach the similarity threshold.
        gap = _PADDING[: int(MAX_WINDOW * (1 - self._matching.min_similarity)) + 1]
        offsets = sizes_to_offsets([len(shingles) + len(gap) for shingles in texts])
        features = np.concatenate(
            [*(part for text in texts for part in (text, gap)), _PADDING]
        )
        max_size = max(self._indexes, default=0)
        for base in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
            num_windows = min(_WINDOW_BATCH_SIZE, offsets[-1] - base)
            for size, fingerprints in compute_window_simhashes(
                features[base:], num_windows, max_size
            ):
                index = self._indexes.get(size)
                for position, entry_idx in index.search(fingerprints) if index else ():
                    row = int(offsets.searchsorted(base + position, "right")) - 1
                    yield row, base + position - int(offsets[row]), self._by_size[size][
                        entry_idx
                    ]
