"""Remove near-duplicates of earlier lines using an exact set-similarity join.

Each line is treated as a set of lowercase words. When all sets are sorted by ascending word
frequency, similar sets share a word in their prefixes (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). Only the prefixes are joined. Length, positional and bitmap filters
prune nearly all false positives, and the remaining candidates are verified on the actual words.

Identical sets are deduplicated first, and near-duplicate clusters are resolved with one comparison
per member, so neither needs a self-join. Only built-in functions are used. Each text is tokenized
and hashed once; the hashes (8 bytes per word) persist on executor disks until prefixes are built.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.scratch import (
    BLOOM_FILTER_CONF,
    HASH_JOIN_CONF,
    NO_DICTIONARY_CONF,
    held,
    write_scratch_table,
)
from repotide.llm.unrolled import unrolled_xor, unrolled_zip_with
from repotide.operators.grouping import first_per_key, union_all
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import highest, with_running_aggregates
from repotide.session import overridden

# Count words in a fixed number of hash buckets to bound the data sent to each task.
# Collisions overestimate frequencies, but any consistent ordering gives the same result.
_BUCKET_BITS = 19
FREQUENCY_BUCKETS = 1 << _BUCKET_BITS
_AGGREGATION_CONF = {
    # Fit all buckets in the compact, vectorized hash map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_BUCKET_BITS),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    # Each task stores and shuffles at most one count per bucket, regardless of partition size.
    "spark.sql.files.maxPartitionBytes": "256MB",
}
# Spark rejects subqueries in lambdas in case they reference the lambda variable.
# The frequency table subquery does not.
_SUBQUERY_IN_LAMBDA_CONF = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}
# Run the prefix join in this many sequential passes to reduce peak shuffle space.
_JOIN_PARTS = 2
# The prefix length and required overlap each grow by one token per this many words in a line.
_WORDS_PER_EXTRA_TOKEN = 100
# Lines with at least this many words use a 128-bit bitmap instead of a 64-bit one.
_LONG_LINE_WORDS = 64
# Minimum number of lines matching at the end of their prefixes to form a near-duplicate cluster.
_MIN_CLUSTER_SIZE = 3
# Number of earlier candidates sampled per prefix token for each cluster member.
_DRAWS = 4

_DOCUMENT_KEY = ["doc", "text_hash"]
_LINE_KEY = ["doc", "place"]
_SET_KEY = ["digest", "bits"]
_LINE_NUMBER_MASK = (1 << 32) - 1
# The prefix join packs sizes into 15 bits. Larger sizes are clamped to this value in its filters.
_MAX_PACKED_SIZE = (1 << 15) - 1
_NULL_ID_SENTINEL = (1 << 63) - 1


def remove_duplicate_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Remove lines whose Jaccard similarity to an earlier line is at least `percent`.

    Lines are ordered by `doc_id`, then line number. Any earlier line in any document can match,
    even if it is itself removed. Blank lines are kept, and long lines are compared in full.

    Every row is returned with updated `text` plus `n_lines` and `n_removed`, overwriting existing
    columns with those names; other columns are unchanged. Null texts stay null and have no lines.
    Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by hash, and null ids sort last. Empty input returns no rows.
    """
    if not 2 <= percent <= 100:
        raise ValueError("percent must be between 2 and 100")
    texts = documents.select(*_document_key(), F.col("text").cast("string"))
    with overridden(documents.sparkSession, _AGGREGATION_CONF), held(
        _hash_texts(texts)
    ) as hashed_texts:
        word_sets = _build_word_sets(hashed_texts)
        frequency_table = _build_frequency_table(texts)
        signatures = write_scratch_table(
            _build_signatures(word_sets, frequency_table, percent), NO_DICTIONARY_CONF
        )
    members = _find_cluster_members(signatures)
    cluster_matches = _verified(_pairs_in_crowds(members, percent), texts, percent)
    lines = _flag_duplicates(
        signatures, members.join(cluster_matches, _LINE_KEY, "semi")
    )
    prefix_matches = _verified(
        _prefix_join(lines.filter(~F.col("copy")), percent), texts, percent
    )
    known_duplicates = lines.filter(F.col("copy") | F.col("settled")).select(
        prefix_matches.columns
    )
    return _drop_lines(documents, known_duplicates.union(prefix_matches))


def _document_key() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [
        doc_id.alias("doc"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ]


def _normalize_text(text: Column) -> Column:
    """Lowercase `text` and replace ASCII whitespace other than line feeds with spaces."""
    control_chars = "\t\v\f\r"
    replaced = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), control_chars, text
    )
    # Check first: `contains` is several times faster than `replace`, and few texts match.
    has_control_chars = F.greatest(*[text.contains(char) for char in control_chars])
    return F.lower(F.when(has_control_chars, replaced).otherwise(text))


def _version(column: str) -> Column:
    """Extract the upper 32 bits, which a `text_hash` shares with every `place` in that text."""
    return F.shiftright(column, 32)


def _place() -> Column:
    return F.shiftleft(_version("text_hash"), 32) + F.col("number")


def _collect_line_numbers(lines: DataFrame, *keys: Column | str) -> DataFrame:
    line_number = F.col("place").bitwiseAND(_LINE_NUMBER_MASK).cast("int")
    return lines.groupBy(*keys).agg(F.collect_set(line_number).alias("numbers"))


def _token_bucket(token: Column) -> Column:
    return token.bitwiseAND(FREQUENCY_BUCKETS - 1).cast("int")


def _hash_word(word: str) -> Column:
    return F.xxhash64(F.lit(word))


def _hash_texts(texts: DataFrame) -> DataFrame:
    """Compute each text's word `hashes`, terminating every line with the hash of a line feed."""
    padded_text = F.replace(_normalize_text(F.col("text")), F.lit("\n"), F.lit(" \n "))
    terminated_texts = texts.withColumn("text", F.concat(padded_text, F.lit(" \n")))
    hashes = F.expr("transform(split(text, ' '), word -> xxhash64(word))")
    # A generator always runs in tasks; a projection over a local relation would run at plan time.
    return terminated_texts.select(
        *_DOCUMENT_KEY, F.explode(F.array(hashes)).alias("hashes")
    )


def _build_word_sets(hashed_texts: DataFrame) -> DataFrame:
    """Return the distinct `tokens` of each non-blank line. `doc` and `place` define line order."""
    line_feed_hash = _hash_word("\n")
    positions = F.sequence(F.lit(0), F.size("hashes") - 1)

    # Bind the hashes in an outer lambda so they are read from the row only once.
    def find_line_ends(hashes: Column) -> Column:
        return F.filter(
            positions, lambda position: F.get(hashes, position) == line_feed_hash
        )

    texts = hashed_texts.withColumn(
        "ends", F.transform(F.array("hashes"), find_line_ends)[0]
    )
    # With a non-outer generator, Spark would infer a filter that recomputes the line ends.
    lines = texts.select("*", F.posexplode_outer("ends").alias("number", "end"))
    start = F.coalesce(F.get("ends", F.col("number") - 1) + 1, F.lit(0))
    words = F.slice("hashes", start + 1, F.col("end") - start)
    tokens = F.array_remove(F.array_distinct(words), _hash_word(""))
    # This generator blocks filter pushdown, so the tokens are also computed only once.
    word_sets = lines.select(
        *_DOCUMENT_KEY,
        _place().alias("place"),
        F.explode(F.array(tokens)).alias("tokens"),
    )
    return word_sets.filter(F.size("tokens") > 0)


def _build_frequency_table(texts: DataFrame) -> Column:
    """Build a lookup array of log-scaled corpus word counts, indexed by hash bucket.

    While the hashes of `texts` are persisted, Spark reuses them instead of tokenizing again.
    """
    tokens = _hash_texts(texts).select(F.explode_outer("hashes").alias("token"))
    counts = tokens.groupBy(_token_bucket(F.col("token")).alias("cell")).count()
    entry = F.col("cell") * 128 + F.least(F.floor(3 * F.log2("count")), F.lit(127))
    table = [0] * FREQUENCY_BUCKETS
    chunks = counts.groupBy(F.col("cell") % 256).agg(F.collect_list(entry)).collect()
    for _, entries in chunks:
        for packed in entries:
            table[packed // 128] = packed % 128
    # A scalar subquery result is sent to tasks as raw bytes, which fit in the CPU cache.
    # A literal would need one object reference per bucket.
    arrow_table = pa.table({"rarity": pa.array([table], pa.list_(pa.int8()))})
    return texts.sparkSession.createDataFrame(arrow_table).scalar()


def _build_signatures(word_sets: DataFrame, rarity: Column, percent: int) -> DataFrame:
    """Assign each line a unique `serial` and compute the signature used by the join filters.

    Each word toggles one bit in `bits`. Long lines would saturate that bitmap, so they also get
    `half`, a bitmap over half of their words. `margins` holds hashes of the words at the end of
    the `prefix` and of the words immediately after it.
    """
    with overridden(word_sets.sparkSession, _SUBQUERY_IN_LAMBDA_CONF):
        ranks = F.transform("tokens", lambda token: F.get(rarity, _token_bucket(token)))
        ranked_sets = word_sets.withColumn("ranks", ranks)
    # Making the value non-nullable lets Spark sort primitive longs.
    sort_key_template = (
        "coalesce(shiftleft(bigint({0}), 56) | shiftrightunsigned({1}, 8), 0L)"
    )

    def build_bitmap(bit_expr: str) -> Column:
        return unrolled_xor(
            f"shiftleft({bit_expr}, int(shiftright({{0}}, 58)))", "tokens"
        )

    sorted_sets = ranked_sets.select(
        *_DOCUMENT_KEY,
        "place",
        F.size("tokens").cast("long").alias("size"),
        F.sort_array(unrolled_zip_with(sort_key_template, "ranks", "tokens")).alias(
            "ordered"
        ),
        build_bitmap("1L").alias("bits"),
        F.when(F.size("tokens") >= _LONG_LINE_WORDS, build_bitmap("{0} & 1L")).alias(
            "half"
        ),
    )
    size = F.col("size")
    prefix_length = (
        F.floor(size * (100 - percent) / 100) + 1 + _extra_token_count(size)
    ).cast("int")
    return sorted_sets.select(
        *_DOCUMENT_KEY,
        "place",
        F.monotonically_increasing_id().alias("serial"),
        "size",
        "bits",
        "half",
        F.xxhash64("ordered").alias("digest"),
        F.transform(
            F.slice("ordered", 1, prefix_length), lambda token: F.hash(token)
        ).alias("prefix"),
        F.array(
            *[F.xxhash64(F.slice("ordered", prefix_length + n, 2)) for n in (0, 2)]
        ).alias("margins"),
    )


def _flag_duplicates(signatures: DataFrame, cluster_matches: DataFrame) -> DataFrame:
    """Flag lines whose word set repeats an earlier one (`copy`) or has a cluster match (`settled`).

    For a line that is not a copy, duplicate input rows collapse to a single signature.
    """
    first_occurrences = signatures.groupBy(_SET_KEY).agg(
        F.min(F.struct(*_LINE_KEY, "serial")).alias("first"),
        F.count("*").alias("count"),
    )
    duplicate_sets = first_occurrences.filter(F.col("count") > 1).drop("count")
    flags = write_scratch_table(
        duplicate_sets.join(
            cluster_matches.select(*_SET_KEY, F.lit(True).alias("settled")),
            _SET_KEY,
            "full",
        )
    )
    is_first = F.col("first").isNull() | (F.col("first.serial") == F.col("serial"))
    is_copy = ~is_first & (F.struct("first.doc", "first.place") != F.struct(*_LINE_KEY))
    lines = lookup_join(signatures, flags, _SET_KEY).filter(is_first | is_copy)
    flag_cols = is_copy.alias("copy"), F.col("settled").isNotNull().alias("settled")
    return write_scratch_table(
        lines.select(
            *_DOCUMENT_KEY, "place", "size", "bits", "half", "prefix", *flag_cols
        ),
        {**HASH_JOIN_CONF, **NO_DICTIONARY_CONF},
    )


def _extra_token_count(size: Column) -> Column:
    return F.floor(size / _WORDS_PER_EXTRA_TOKEN)


def _hamming_distance() -> Column:
    bits_diff = F.expr("one.bits ^ other.bits")
    half_diff = F.expr("one.half ^ other.half")
    return F.coalesce(
        F.bit_count(half_diff) + F.bit_count(bits_diff.bitwiseXOR(half_diff)),
        F.bit_count(bits_diff),
    )


def _passes_length_filter(percent: int) -> Column:
    sizes = "one.size", "other.size"
    return F.least(*sizes) * 100 >= F.greatest(*sizes) * percent


def _passes_bitmap_filter(total_size: Column, percent: int) -> Column:
    """Build the bitmap filter predicate: each differing bit implies a word in only one set."""
    return _hamming_distance() * (100 + percent) <= total_size * (100 - percent)


def _line_key(side: str) -> Column:
    return F.struct(f"{side}.doc", f"{side}.place")


def _build_prefix_postings(lines: DataFrame) -> DataFrame:
    """Explode each prefix into one row per `token`, with its `position`."""
    return lines.select("*", F.posexplode("prefix").alias("position", "token"))


def _find_cluster_members(signatures: DataFrame) -> DataFrame:
    """Return the earliest line of each word set that belongs to a near-duplicate cluster.

    The words that distinguish near-duplicates are rare and sort first, so their `margins` match.
    """
    margins = signatures.withColumn("margin", F.explode("margins")).drop("margins")
    # Exact duplicates set the same bit, so they are counted once.
    variant_count = F.expr("bit_count(bit_or(shiftleft(1L, int(digest & 63))))").alias(
        "variants"
    )
    clusters = write_scratch_table(
        margins.groupBy("margin")
        .agg(variant_count)
        .filter(F.col("variants") >= _MIN_CLUSTER_SIZE)
    )
    # This always-true predicate makes Spark apply a Bloom filter to the lines before the shuffle.
    members = margins.join(clusters.filter(F.col("variants") > 0), "margin", "semi")
    members = members.select(*_SET_KEY, *_LINE_KEY, "size", "half", "prefix")
    return write_scratch_table(
        first_per_key(members, _SET_KEY, _LINE_KEY), BLOOM_FILTER_CONF
    )


def _pairs_in_crowds(members: DataFrame, percent: int) -> DataFrame:
    """Pair each cluster member with its best earlier candidate.

    Sample a few earlier lines per token, then pick the one with the lowest bitmap Hamming distance.
    """
    postings = _build_prefix_postings(members).select(
        "token", F.struct(*_LINE_KEY, "size", "bits", "half")
    )
    sample_aggs = {
        f"draw_{n}": highest(
            F.struct(F.xxhash64("token", "one", F.lit(n)).alias("lot"), "one")
        )
        for n in range(_DRAWS)
    }
    order_cols = ["one.doc", "one.place"]
    samples = with_running_aggregates(
        postings.toDF("token", "one"),
        ["token"],
        order_cols,
        sample_aggs,
        include_current=False,
    )
    pairs = samples.select(
        "one", F.explode(F.array(*sample_aggs)["one"]).alias("other")
    )
    total_size = F.col("one.size") + F.col("other.size")
    candidates = pairs.filter(
        _passes_length_filter(percent) & _passes_bitmap_filter(total_size, percent)
    )
    candidate = F.struct(_line_key("other").alias("earlier"), total_size.alias("sizes"))
    best_candidate = F.min_by(candidate, _hamming_distance()).alias("best")
    return (
        candidates.groupBy(_line_key("one").alias("later"))
        .agg(best_candidate)
        .select("later", "best.*")
    )


def _size_band(size: Column) -> Column:
    """Return the band for `size`, where band n covers the range [2 ** (n - 1), 2 ** n)."""
    return F.length(F.bin(size))


def _build_probes_and_index(
    lines: DataFrame, percent: int, part: int
) -> tuple[DataFrame, DataFrame]:
    """Build the probe and index sides of the prefix join.

    `_join_key`, `_size`, `_max_match_size` and `_is_settled` are packed into one long. Each line
    probes its own size band and is indexed in every band that could contain a match, so lines of
    very different lengths are never compared.
    """
    size, band = F.col("size"), F.col("band")
    max_overlap = F.least(size, size - F.col("position") + _extra_token_count(size))
    max_match_size = F.floor(max_overlap * (100 + percent) / percent) - size
    fields = [
        F.shiftleft(F.col("token").bitwiseXOR(band).cast("long"), 32),
        F.shiftleft(F.least(size, F.lit(_MAX_PACKED_SIZE)), 16),
        F.shiftleft(F.least(max_match_size, F.lit(_MAX_PACKED_SIZE)), 1),
        F.col("settled").cast("long"),
    ]
    columns = (
        reduce(lambda a, b: a.bitwiseOR(b), fields).alias("packed"),
        *_LINE_KEY,
        "bits",
        "half",
    )
    in_part = F.pmod("token", F.lit(_JOIN_PARTS)) == part
    probes = _build_prefix_postings(
        lines.filter(~F.col("settled")).withColumn("band", _size_band(size))
    )

    # The smaller set of a pair matches earlier in its prefix. Lines flagged `settled` do not
    # probe, so they must also be indexed as the larger set.
    min_match_size = F.when(F.col("settled"), F.ceil(size * percent / 100)).otherwise(
        size
    )
    bands = F.sequence(
        _size_band(min_match_size), _size_band(F.floor(size * 100 / percent))
    )
    index = _build_prefix_postings(lines.withColumn("band", F.explode(bands)))
    can_match_band = max_match_size >= F.greatest(
        min_match_size, F.expr("shiftleft(1L, band - 1)")
    )
    index = index.filter(in_part & can_match_band)
    return probes.filter(in_part).select(*columns), index.select(*columns)


def _join_key(side: str) -> Column:
    """Unpack the join key, a hash of the token and size band."""
    return F.shiftrightunsigned(f"{side}.packed", 32)


def _size(side: str) -> Column:
    return F.shiftright(f"{side}.packed", 16).bitwiseAND(_MAX_PACKED_SIZE)


def _max_match_size(side: str) -> Column:
    """Unpack the largest set size that can still match if this is the first shared token."""
    return F.shiftright(f"{side}.packed", 1).bitwiseAND(_MAX_PACKED_SIZE)


def _is_settled(side: str) -> Column:
    return F.col(f"{side}.packed").bitwiseAND(1) == 1


def _prefix_join(lines: DataFrame, percent: int) -> DataFrame:
    """Return all candidate (`later`, `earlier`) pairs where `later` is not flagged `settled`."""
    probe_line = _line_key("one")
    index_line = _line_key("other")
    sizes = _size("one"), _size("other")
    join_conditions = [
        _join_key("one") == _join_key("other"),
        # The bitmap filter prunes nearly all false positives; the next condition drops self-pairs.
        _passes_bitmap_filter(sizes[0] + sizes[1], percent),
        F.expr("one.place != other.place OR one.doc != other.doc"),
        sizes[0] <= _max_match_size("other"),
        sizes[1] <= _max_match_size("one"),
        ~_is_settled("other") | (index_line < probe_line),
    ]
    pair_cols = [
        probe_line.alias("a"),
        index_line.alias("b"),
        F.when(F.greatest(*sizes) < _MAX_PACKED_SIZE, sizes[0] + sizes[1]).alias(
            "sizes"
        ),
        (_extra_token_count(F.least(*sizes)) + 1).alias("needed"),
    ]

    def count_shared_tokens(part: int) -> DataFrame:
        probes, index = _build_probes_and_index(lines, percent, part)
        return write_scratch_table(
            probes.alias("one")
            .join(index.alias("other"), join_conditions)
            .groupBy(pair_cols)
            .count()
        )

    return (
        union_all(map(count_shared_tokens, range(_JOIN_PARTS)))
        .groupBy("a", "b", "sizes", "needed")
        .agg(F.sum("count").alias("shared"))
        .filter(F.col("shared") >= F.col("needed"))
        .select(
            F.greatest("a", "b").alias("later"),
            F.least("a", "b").alias("earlier"),
            "sizes",
        )
    )


def _verified(candidates: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Verify `candidates` by exact Jaccard similarity and return the matching `later` lines.

    `sizes` is the sum of both set sizes, or null if unknown. It allows the intersection size to
    be derived from the union size.
    """
    pairs = write_scratch_table(candidates.distinct())
    line_keys = pairs.select(F.inline(F.array("later", "earlier")))
    required_lines = write_scratch_table(
        _collect_line_numbers(line_keys, "doc", _version("place").alias("version"))
    )
    # The always-true predicate makes Spark apply a Bloom filter to the texts before the shuffle.
    lines = write_scratch_table(
        texts.withColumn("version", _version("text_hash"))
        .join(required_lines.filter(F.size("numbers") > 0), ["doc", "version"])
        .select(
            *_DOCUMENT_KEY,
            F.inline(_select_lines(F.split("text", "\n"), F.col("numbers"))),
        )
        .select(
            F.struct("doc", _place().alias("place")).alias("id"), "text_hash", "line"
        )
        .withColumn("line", _normalize_text(F.col("line")))
        .distinct(),
        BLOOM_FILTER_CONF,
    )
    for side in ("earlier", "later"):
        pairs = pairs.join(lines.toDF(side, f"{side}_hash", f"{side}_line"), side)
    later = F.col("later_line")
    earlier = F.col("earlier_line")
    total_size = F.coalesce(
        "sizes", _count_distinct_words(later) + _count_distinct_words(earlier)
    )
    union_size = _count_distinct_words(F.concat_ws(" ", later, earlier))
    matches = pairs.filter(total_size * 100 >= union_size * (100 + percent))
    return write_scratch_table(
        matches.select("later.*", F.col("later_hash").alias("text_hash")).distinct()
    )


def _count_distinct_words(line: Column) -> Column:
    return F.size(F.array_remove(F.array_distinct(F.split(line, " ")), "")).cast("long")


def _select_lines(lines: Column, line_numbers: Column) -> Column:
    """Return a (`number`, `line`) struct for each of `line_numbers`.

    The outer lambda ensures `lines` is evaluated only once.
    """

    def build_entries(all_lines: Column) -> Column:
        def build_entry(number: Column) -> Column:
            return F.struct(
                number.alias("number"), F.get(all_lines, number).alias("line")
            )

        return F.transform(line_numbers, build_entry)

    return F.transform(F.array(lines), build_entries)[0]


def _drop_lines(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """Drop the lines listed in `removed` from `documents`."""
    rows = documents.select(*_document_key(), F.struct("*").alias("row"))
    joined = rows.join(
        _collect_line_numbers(removed, *_DOCUMENT_KEY), _DOCUMENT_KEY, "left"
    )
    lines = F.split(F.col("row.text").cast("string"), "\n")
    all_numbers = F.sequence(F.lit(0), F.array_size("lines") - 1)
    retained_numbers = F.array_except(all_numbers, F.coalesce("numbers", F.array()))
    retained_lines = F.transform("numbers", lambda number: F.get("lines", number))
    n_lines, n_retained = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "numbers")
    )
    updated_row = (
        F.col("row")
        .withField("text", F.array_join(retained_lines, "\n"))
        .withField("n_lines", n_lines.cast("long"))
        .withField("n_removed", (n_lines - n_retained).cast("long"))
    )
    with_lines = joined.withColumn("lines", lines).withColumn(
        "numbers", retained_numbers
    )
    # The generator blocks pushdown of downstream filters, which would split the text once per line.
    return with_lines.select(F.explode(F.array(updated_row)).alias("row")).select(
        "row.*"
    )
