"""Exact token counts for every prefix of a text, and expressions to query them.

Truncating a text changes how its last word is encoded, so prefix token counts cannot be derived
from the full text's token offsets. `count_prefix_tokens` precomputes the count for every length;
token budgets and truncation then become plain SQL lookups that need no tokenizer.
"""

from __future__ import annotations

import os
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.batches import Columns, to_list_array, map_texts
from repotide.llm.corpus import select_text_columns
from repotide.llm.prefix_bpe import PrefixCounter, read_definition
from repotide.plans.shipping import ships_with_tasks

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_WORD_CACHE_SIZE = 400_000
_ZERO_DELTA = array("h", [0]).tobytes()


def count_prefix_tokens(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute `n_bytes`, `n_tokens` and `prefix_tokens` for each document.

    `prefix_tokens[n]` is the token count of the first `n` code points, encoded on their own.
    Special tokens in the text count as one token each, and none are added. The tokenizer is a BPE
    file with end-of-word markers, by default `DEFAULT_TOKENIZER` under `TOKENIZER_DIR`. It is
    broadcast, so executors need no local copy.

    Each row is processed independently and in full, without a shuffle, so duplicate rows and null
    ids each produce a row. Null and empty texts have the counts `[0]`. Other columns are ignored,
    and empty input gives an empty result.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    schema = "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>"
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": read_definition(path)}
    )
    count_batch = partial(_count_prefixes, shared=tokenizer_broadcast)
    return map_texts(
        select_text_columns(documents), count_batch, schema, slice_bytes=1 << 20
    )


def get_prefix_token_count(
    num_chars: Column | int, counts_col: str = "prefix_tokens"
) -> Column:
    """Return the token count of the first `num_chars` code points, or the whole text if shorter."""
    return F.get(
        counts_col, F.least(F.lit(num_chars), F.size(counts_col) - 1).cast("int")
    )


def longest_prefix_within(
    budget: Column | int, counts_col: str = "prefix_tokens"
) -> Column:
    """Return the length in code points of the longest prefix that fits in `budget` tokens.

    Counts can decrease when a word is completed, so this finds the last prefix within budget rather
    than stopping at the first that exceeds it. A negative budget gives null.
    """
    within_budget = F.transform(F.reverse(counts_col), lambda count: count <= budget)
    position_from_end = F.when(F.element_at(counts_col, -1) <= budget, 1).otherwise(
        F.array_position(within_budget, True)
    )
    return F.when(F.lit(budget) >= 0, F.size(counts_col) - position_from_end)


class _TokenDeltaCache(dict):
    """Bounded cache of per-character token count deltas, keyed by word."""

    def __init__(self, counter: PrefixCounter) -> None:
        self._counter = counter

    def __missing__(self, word: str) -> bytes:
        deltas = array("h", self._counter.steps(word)).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= 64:
            self[word] = deltas
        return deltas


@ships_with_tasks
def _count_prefixes(batch: pa.RecordBatch, shared: Broadcast) -> Columns:
    """Accumulate each word's token deltas. No token spans whitespace, so words are independent."""
    # Workers reuse broadcast values across tasks, so a cache stored in one is reused too.
    if "steps" not in shared.value:
        shared.value["steps"] = _TokenDeltaCache(
            PrefixCounter(shared.value["definition"])
        )
    get_deltas = shared.value["steps"].__getitem__

    def compute_prefix_counts(text: str) -> np.ndarray:
        deltas = _ZERO_DELTA + _ZERO_DELTA.join(
            map(get_deltas, text.replace("\n", " ").split(" "))
        )
        return np.cumsum(np.frombuffer(deltas, np.int16), dtype=np.int32)

    counts = [compute_prefix_counts(text) for text in batch["text"].to_pylist()]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "n_tokens": [int(prefix_counts[-1]) for prefix_counts in counts],
        "prefix_tokens": to_list_array(counts),
    }
