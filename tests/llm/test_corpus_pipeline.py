from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_df,
    generate_text,
    make_arrow_table,
)
from tests.support.compare import collect_sorted_rows

pytestmark = pytest.mark.filterwarnings(
    "ignore::repotide.llm.mixing.UnreachableTargets"
)

ITEM = generate_text(1, 30)
TEXT = generate_text(2, 200)
FOOTER = generate_text(3, 12)
# Same words with different line breaks, so only shingle matching detects the duplicate.
REWRAPPED = TEXT.replace("a b", "a\nb")

ROWS = [
    (None, generate_text(4, 50), "en", "web", 0),
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, f"{TEXT}\n{FOOTER}", "en", "web", 0),
    (4, REWRAPPED, "en", None, 0),
    *[(5, f"{generate_text(5, 40)}\n{FOOTER}", None, "web", 0)] * 2,
    (6, f"{generate_text(6, 50_000)} {ITEM}", "en", "web", 0),
    (7, "spam " * 50, "en", "web", 0),
]
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [None, 3, 4, 5, 5, 6],
    "line_dedup": [None, 3, 4, 5, 5, 6, 7],
    "ngram_jaccard_join": [None, 1, 2, 3, 5, 6, 7],
    "benchmark_decontamination": [None, 1, 2, 3, 4, 5, 5, 7],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (n, generate_text(n, 80), "en", f"site{n % 3}", 0) for n in range(100, 400)
    ]
    pq.write_table(
        make_arrow_table(ROWS + clean_rows, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table([(1, ITEM)], BENCHMARK_SCHEMA), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stage_results(request, side_by_side, tables):
    def run_stage(spark, name, rows):
        input_df = make_df(spark, rows)
        output_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, tables)
        return input_df.dtypes, output_df.dtypes, output_df.toArrow()

    return side_by_side(request, run_stage)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_schema_and_keeps_expected_documents(
    request, stage_results, name, rows
):
    input_dtypes, output_dtypes, output_table = stage_results[
        request.node.name
    ].result()
    assert output_dtypes == input_dtypes
    ids = [doc_id for (doc_id,) in collect_sorted_rows(output_table, "doc_id")]
    assert set(ids) <= {row[0] for row in rows}
    if rows and name in EXPECTED_IDS_BY_STAGE:
        assert ids == EXPECTED_IDS_BY_STAGE[name]


def test_pipeline_applies_all_stages(spark, tables, monkeypatch):
    original_store_result = corpus_pipeline.store_result
    outputs = []

    def store_result_spy(*args):
        outputs.append(original_store_result(*args))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store_result", store_result_spy)
    sampled = collect_sorted_rows(corpus_pipeline.run(spark, tables))
    cleaned = collect_sorted_rows(outputs[-2])
    assert [row[0] for row in cleaned] == [None, 3, 5, *range(100, 400)]
    assert cleaned[2] == (
        5,
        generate_text(5, 40),
        None,
        "web",
        len(generate_text(5, 40)),
    )
    assert set(sampled) < set(cleaned) and 0.4 < len(sampled) / len(cleaned) < 0.6
