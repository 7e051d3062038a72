"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from repotide.llm import queries
from repotide.llm.corpus import read_corpus
from repotide.llm.secret_scan import (
    DEFAULT_RULES,
    Rule,
    find_candidate_documents,
    find_secrets,
    build_trigram_index,
)
from repotide.llm.trigram_query import ANY_TEXT, AllOf, build_trigram_query
from repotide.plans.lineage import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, make_df, generate_text, make_arrow_table
from tests.support.compare import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def brute_force_secret_scan(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(PLAIN_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(label for *_, label in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def satisfies(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        satisfies(text, p) for p in query.parts
    )


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)

    def generate_pattern(depth: int) -> str:
        atoms = [
            "a",
            "b",
            "C",
            "ab",
            "abC",
            "é",
            "[ab]",
            "[^a]",
            ".",
            r"\w",
            "(?:(?=a))",
            "(?i:c)",
        ]
        if depth:
            atoms += [
                f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})",
                f"({generate_pattern(depth - 1)})",
            ] * 2
        quantifiers = ["", "", "", "", "?", "*", "+", "{2}", "{4}", "{1,2}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )

    texts = [
        "".join(rng.choices(["a", "b", "C", "ab", "é"], k=n % 8)) for n in range(200)
    ]
    n_excluded = 0
    for pattern in (generate_pattern(1) for _ in range(400)):
        query, compiled = build_trigram_query(pattern), re.compile(pattern)
        excluded = [text for text in texts if not satisfies(text, query)]
        assert not any(map(compiled.search, excluded)), pattern
        n_excluded += len(excluded)
    assert n_excluded > 10_000


def test_only_hex_rule_requires_full_scan():
    assert [
        r.kind for r in DEFAULT_RULES if build_trigram_query(r.pattern) == ANY_TEXT
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))


def test_materialized_index_supports_new_rules(spark):
    documents_df = make_df(
        spark, [(-65, "a PIN-1234"), (-1, "pin in-"), (63, "pin"), (64, "épin-9")]
    )
    index = materialize(build_trigram_index(documents_df))
    rule = Rule("pin", r"(?i)pin-\d+")
    candidates_df = find_candidate_documents(
        index, {"pin": build_trigram_query(rule.pattern)}
    )
    assert collect_sorted_rows(candidates_df, "slot") == [(-65,), (-1,), (64,)]
    matches_df = find_secrets(documents_df, [rule], index)
    assert collect_sorted_rows(matches_df) == [(-65, "pin", 2, 10), (64, "pin", 1, 6)]
    assert not re.search(
        "Python|Arrow", matches_df._jdf.queryExecution().executedPlan().toString()
    )


def test_additional_rules_detect_their_secret_formats(spark):
    examples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "forge_token": "ghp_" + "X" * 36,
        "chat_token": "xoxb-" + "X" * 10,
        "payment_key": "sk_live_" + "X" * 20,
        "cloud_key": "AIza" + "X" * 35,
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_password": "://user:madeup@",
    }
    documents_df = make_df(
        spark, [(n, f"é {text} ") for n, text in enumerate(examples.values())]
    )
    assert collect_sorted_rows(find_secrets(documents_df)) == [
        (n, kind, 2, 2 + len(text)) for n, (kind, text) in enumerate(examples.items())
    ]


def test_query_matches_brute_force_scan(spark, sample_tables, tmp_path):
    rng = random.Random(2)
    fragments = "TOKEN token= secret: api_Key apikey passwd ' \" = : AKIA AKIAXXXXXXX 😀 İ".split()
    fragments += ["0123abcd", "XXXXXX", " ", "\n", "to\N{KELVIN SIGN}en="]
    texts = [
        None,
        "",
        "ab",
        *("".join(rng.choices(fragments, k=20)) for _ in range(600)),
    ]
    texts += [
        generate_text(1, 200_000) + " password = " + "f" * 16,
        ("0" * 16 + " é ") * 20_000,
    ]
    texts += [
        text
        for (text,) in collect_sorted_rows(read_corpus(spark, sample_tables), "text")
    ]
    duplicate_row = (len(texts), "secret=" + "a" * 20)
    rows = [(None, "AKIA" + "X" * 14), *enumerate(texts), duplicate_row, duplicate_row]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert collect_sorted_rows(queries.secret_scan(spark, str(tmp_path))) == [
        brute_force_secret_scan(*row) for row in rows
    ]


def test_empty_table(spark):
    assert find_secrets(make_df(spark, [])).count() == 0


def test_rejects_duplicate_rule_kinds(spark):
    with pytest.raises(ValueError, match="kind"):
        find_secrets(make_df(spark, []), [Rule("a", "one"), Rule("a", "two")])
