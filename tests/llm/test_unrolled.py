from __future__ import annotations

from functools import reduce
from operator import xor

from repotide.llm.unrolled import UNROLL_LIMIT, unrolled_xor, unrolled_zip_with


def test_processes_all_elements_below_and_above_unroll_limit(spark):
    arrays = [[n * n + size for n in range(size)] for size in range(2 * UNROLL_LIMIT)]
    df = spark.createDataFrame(
        [(a, a[::-1]) for a in arrays], "a array<long>, b array<long>"
    )
    result = df.select(
        unrolled_zip_with("{0} - {1}", "a", "b"), unrolled_xor("{0} * 3", "a")
    ).collect()
    assert [tuple(row) for row in result] == [
        ([x - y for x, y in zip(a, a[::-1])], reduce(xor, [3 * x for x in a], 0))
        for a in arrays
    ]
