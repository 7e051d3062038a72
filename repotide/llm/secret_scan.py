"""Finding credentials in text through a trigram index, with built-in functions only.

The index tells which documents hold each trigram. A rule's pattern becomes a Boolean query over
trigrams, and is run only on the documents that satisfy it. Rules without one scan everything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.llm.corpus import select_text_columns
from repotide.llm.trigram_query import (
    ANY_TEXT,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from repotide.operators.grouping import union_all
from repotide.plans.lineage import materialize

_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS


@dataclass(frozen=True)
class Rule:
    """A `kind` of secret: matches of `pattern` whose `group` has `min_length` characters or more.

    The pattern must mean the same to Python and Java, and must not match the empty text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# The base rules, and the published formats of other widespread credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("forge_token", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", "[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("cloud_key", "AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{6,128}@"),
)


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """For each `trigram` and `block` of 64 consecutive ids, a bitmap of the `members` with it.

    Trigrams are in lower case, with `?` for any character beyond ASCII. A posting list is cut
    into blocks, so even a trigram of every document is no hot key. The index does not depend on
    rules: store it to try new ones without reading all texts again.
    """
    folded = F.lower(F.regexp_replace("text", r"[^\x00-\x7F]", "?"))
    # Unlike a string, bytes can be cut at a position without counting up to it.
    texts = select_text_columns(documents).select(
        _document_slot().alias("slot"), folded.cast("binary").alias("data")
    )
    starts = F.when(F.length("data") >= 3, F.sequence(F.lit(1), F.length("data") - 2))
    occurrences = texts.select("slot", "data", F.explode(starts).alias("start")).select(
        F.substring("data", F.col("start"), 3).cast("string").alias("trigram"),
        F.shiftright("slot", _BLOCK_BITS).alias("block"),
        F.expr(f"shiftleft(1L, int(slot & {_BLOCK_SIZE - 1}))").alias("member"),
    )
    return occurrences.groupBy("trigram", "block").agg(
        F.bit_or("member").alias("members")
    )


def find_candidate_documents(
    index: DataFrame, queries: Mapping[str, Query]
) -> DataFrame:
    """The id (`slot`) of each document that satisfies any of `queries`, and the `kinds` it does."""
    trigrams = sorted(set().union(*map(trigrams_in, queries.values())))

    def members(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.col("postings")[query], F.lit(0))
        if isinstance(query, AllOf):
            return reduce(lambda a, b: a.bitwiseAND(b), map(members, query.parts))
        return reduce(lambda a, b: a.bitwiseOR(b), map(members, query.parts))

    blocks = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "members"))).alias(
                "postings"
            )
        )
        .select("block", F.array(*map(members, queries.values())).alias("hits"))
        .filter(F.exists("hits", lambda bitmap: bitmap != 0))
    )
    kinds = F.filter(
        F.lit(list(queries)), lambda _, n: F.getbit(F.get("hits", n), "bit") == 1
    )
    return (
        blocks.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_SIZE - 1)))
        )
        .select((F.shiftleft("block", _BLOCK_BITS) + F.col("bit")), kinds)
        .toDF("slot", "kinds")
        .filter(F.size("kinds") > 0)
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """One row per secret: `doc_id`, `kind`, and the `start` and `end` of the whole match.

    Positions count code points from 0, the end excluded. Per kind, matches are leftmost and do not
    overlap; one that is too short is dropped but still uses up its text. Without a stored `index`
    of these documents, the postings that the rules ask for are built on the way.

    Texts of any length are searched whole; null and empty ones hold nothing. Rows that share an
    id, or have none, report their spans under it once. Other columns are ignored, and an empty
    table gives an empty result.
    """
    texts = select_text_columns(documents)
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    indexed = {kind: query for kind, query in queries.items() if query != ANY_TEXT}
    unindexed = [kind for kind in queries if kind not in indexed]

    work = []
    if indexed:
        index = build_trigram_index(documents) if index is None else index
        candidates = materialize(find_candidate_documents(index, indexed))
        work.append(
            texts.join(candidates, _document_slot() == F.col("slot")).drop("slot")
        )
    if unindexed:
        work.append(texts.withColumn("kinds", F.lit(unindexed)))
    return _verify_candidates(union_all(work), rules)


def _document_slot() -> Column:
    """Documents without an id share the postings of id 0, which only adds candidates."""
    return F.coalesce("doc_id", F.lit(0))


def _verify_candidates(work: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run on each text the rules in its `kinds`, and add up lengths to positions."""
    found = F.array(
        *[
            F.when(F.array_contains("kinds", r.kind), _find_rule_matches(r))
            for r in rules
        ]
    )
    match_lists = (
        work.select("doc_id", F.explode(found).alias("found"))
        .filter(F.col("found").isNotNull())
        .select("doc_id", "found.*", F.xxhash64("found").alias("version"))
        .dropDuplicates(["doc_id", "kind", "version"])
    )
    matches = match_lists.select(
        "doc_id", "kind", "version", F.posexplode("matches").alias("number", "match")
    )
    so_far = Window.partitionBy("doc_id", "kind", "version").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(so_far)
    return (
        matches.withColumn("end", end)
        .filter("match.long_enough")
        .select(
            "doc_id",
            "kind",
            (F.col("end") - F.col("match.length")).alias("start"),
            "end",
        )
        .distinct()
    )


def _find_rule_matches(rule: Rule) -> Column:
    """The `length` of each match of `rule` in the text and of the `gap` before it, if any."""

    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    pattern = F.lit(rule.pattern)
    secrets = lengths(F.regexp_extract_all("text", pattern, rule.group))
    matches = F.arrays_zip(
        lengths(F.split("text", rule.pattern)).alias("gap"),
        lengths(F.regexp_extract_all("text", pattern, 0)).alias("length"),
        F.transform(secrets, lambda length: length >= rule.min_length).alias(
            "long_enough"
        ),
    )
    found = F.struct(F.lit(rule.kind).alias("kind"), matches.alias("matches"))
    return F.when(F.regexp_like("text", pattern), found)
