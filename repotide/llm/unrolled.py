"""Unrolled element-wise arithmetic for arrays that are usually short.

Spark interprets lambdas and boxes their values, but generates code for plain expressions. These
functions therefore unroll the first `UNROLL_LIMIT` elements and use a lambda only for the tail.
Arrays are passed by column name. A `template` is SQL with `{0}` and `{1}` as element placeholders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNROLL_LIMIT = 128
# Elements are processed in blocks; blocks past the end of an array are skipped.
_BLOCK_SIZE = 16
_BLOCK_STARTS = range(0, UNROLL_LIMIT, _BLOCK_SIZE)


def unrolled_zip_with(template: str, left: str, right: str) -> Column:
    """Apply `template` element-wise to two arrays of equal length."""
    blocks = [
        f"array({', '.join(_unroll_block(template, [left, right], start))})"
        for start in _BLOCK_STARTS
    ]
    tail = f"zip_with({_slice_tail(left)}, {_slice_tail(right)}, (a, b) -> {template.format('a', 'b')})"
    padded = ", ".join(_guard_by_size(left, [*blocks, tail], "array()"))
    return F.expr(f"slice(concat({padded}), 1, size({left}))")


def unrolled_xor(template: str, array: str) -> Column:
    """XOR `template` over all elements. It must evaluate to a long, and to null for null input."""
    template = f"coalesce({template}, 0L)"
    blocks = [
        " ^ ".join(_unroll_block(template, [array], start)) for start in _BLOCK_STARTS
    ]
    tail = f"aggregate({_slice_tail(array)}, 0L, (so_far, a) -> so_far ^ {template.format('a')})"
    return F.expr(" ^ ".join(_guard_by_size(array, [*blocks, tail], "0L")))


def _guard_by_size(array: str, blocks: Sequence[str], default: str) -> list[str]:
    return [
        f"if(size({array}) > {n * _BLOCK_SIZE}, {block}, {default})"
        for n, block in enumerate(blocks)
    ]


def _unroll_block(template: str, arrays: Sequence[str], start: int) -> list[str]:
    positions = range(start, start + _BLOCK_SIZE)
    return [
        template.format(*[f"get({array}, {n})" for array in arrays]) for n in positions
    ]


def _slice_tail(array: str) -> str:
    return f"slice({array}, {UNROLL_LIMIT + 1}, size({array}))"
