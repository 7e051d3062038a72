"""Named queries on commits and pushes. Each takes a SparkSession and the input table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.enrichment import (
    catch_up,
    enriched,
    listings,
    live,
    renames,
    repair,
    reports,
)
from repotide.enrichment.matching import (
    JoinWindow,
    match_commits,
    minimize_commit,
    minimize_push,
)
from repotide.plans.lineage import new_work_dir
from repotide.sources.tables import read_tables, get_table_path
from repotide.streaming.runner import RUN_TO_COMPLETION, create_scratch_locations

_TABLES = ("commits", "push_events")


def enrich_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill enrichment over the full history, with an unbounded join window.

    Returns one row per commit delivery, with its push and the rule that matched it. This is the
    most complete result, since pushes are eligible regardless of arrival time.
    """
    output = new_work_dir(spark, "enrichment-backfill")
    enriched.run_enrichment_backfill(
        spark, *_get_input_paths(data_dir), output, batch="history"
    )
    return enriched.read_published_matches(spark, output)


def enrich_commits_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay live enrichment with no push TTL.

    Returns one row per commit delivery. A commit can match any push received up to its own
    arrival, so missed matches are caused by arrival order rather than push expiry.
    """
    window = JoinWindow.live(lifetime=None)
    return enriched.build_match_report(
        match_commits(*_read_minimal_inputs(spark, data_dir), window)
    )


def enrich_commits_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay live enrichment in one batch, with a one-hour push TTL.

    Returns one row per commit delivery, identical to the streaming job's output. Use it to validate
    or rebuild that output without running a stream.
    """
    return enriched.build_match_report(
        match_commits(*_read_minimal_inputs(spark, data_dir), JoinWindow.live())
    )


def job_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the commit stream from the push stream, and report each commit's push.

    Returns one row per commit delivery, read from the enriched and quarantine datasets. A commit is
    matched against pushes from the hour up to its arrival, and is never updated.
    """
    output, checkpoint = create_scratch_locations(spark, "enrichment")
    live.run_enrichment(
        spark, *_get_input_paths(data_dir), output, checkpoint, RUN_TO_COMPLETION
    )
    return enriched.read_published_matches(spark, output)


def job_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the commit and push backlog in weekly steps of arrival time, and report each step.

    Returns one row per week with any input: its input counts, and the cumulative numbers of commits
    published, quarantined and matched to a push.
    """
    output, checkpoint = create_scratch_locations(spark, "catch-up")
    catch_up.run_catch_up(spark, *_get_input_paths(data_dir), output, checkpoint)
    steps = catch_up.progress_table(spark, output).read()
    return steps.drop("published", "quarantined", "with_push")


def stream_enrich_with_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live commits to the push that lists them, waiting up to an hour for it.

    Returns one row per commit delivery, with its wait time in seconds. This adds latency in order
    to match commits that arrive before their push. Only SHA matches count.
    """
    output, checkpoint = create_scratch_locations(spark, "waiting-enrichment")
    live.run_waiting_enrichment(
        spark, *_get_input_paths(data_dir), output, checkpoint, RUN_TO_COMPLETION
    )
    commits = live.awaited_dataset(spark, output).read()
    return commits.select(
        "record_id", "sha", "repo_name", "push_id", "push_date", "waited_seconds"
    )


def stream_push_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming totals per file extension and push hour.

    Commit dates come from the committer's clock and may be days old, whereas push timestamps are
    set by the site. Commits with no SHA match in the preceding hour are excluded.
    """
    output, checkpoint = create_scratch_locations(spark, "push-hour-stats")
    live.run_push_hour_stats(
        spark, *_get_input_paths(data_dir), output, checkpoint, RUN_TO_COMPLETION
    )
    return live.push_hour_table(spark, output).read()


def enrichment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and cumulative counts of matched and unmatched commits in live enrichment.

    Returns one row per hour in which commits arrived. A rising unmatched rate indicates a problem
    with the push topic.
    """
    return reports.compute_hourly_counters(
        match_commits(*_read_minimal_inputs(spark, data_dir), JoinWindow.live())
    )


def enrichment_ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the push TTL affects enrichment results.

    Returns one row per TTL from five minutes to a day, with the number of commits each rule would
    match. This shows the benefit of a longer TTL, which requires more state.
    """
    return reports.sweep_push_ttls(*_read_minimal_inputs(spark, data_dir))


def enrichment_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the live results of commits whose push arrived late or had expired.

    Returns one row per commit delivery whose rule or push changes with an unbounded join window,
    with both results. The corrections are upserted into a table of the live results.
    """
    commits, pushes = _read_minimal_inputs(spark, data_dir)
    table = repair.match_table(spark, new_work_dir(spark, "enrichment-repair"))
    table.upsert(
        enriched.build_match_report(match_commits(commits, pushes, JoinWindow.live()))
    )
    return repair.repair_matches(table, commits, pushes)


def match_push_by_sha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first push that lists each commit, and count the pushes and branches containing it.

    Returns one row per commit delivery, with nulls and zeros if no push in its repository lists it.
    No heuristics are applied, so all matches are exact.
    """
    return listings.count_pushes_per_commit(*read_tables(spark, data_dir, *_TABLES))


def match_large_push_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first-arrived and the closest later large push for commits with no SHA match.

    Enrichment uses the first-arrived push. That heuristic is less reliable when the two differ or
    the gap to the closest push is long.
    """
    return reports.compare_large_push_candidates(*_read_minimal_inputs(spark, data_dir))


def match_push_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pushes for commits left unmatched by a repository rename.

    Returns one row per commit delivery listed only under another name of the same repository, given
    as `pushed_as`. After a rename, pushes and commit URLs temporarily use different names.
    """
    return renames.find_matches_across_renames(*read_tables(spark, data_dir, *_TABLES))


def push_change_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each push's mirrored commits and the files and lines they change.

    Returns one row per push. A push is `complete` if the number of commits found matches its size;
    otherwise its totals are lower bounds.
    """
    return listings.compute_change_totals(*read_tables(spark, data_dir, *_TABLES))


def commit_to_push_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commit-to-push latency per repository.

    Returns exact percentiles of the seconds from the committer date to the earliest push that lists
    the commit. Negative latencies come from clock skew and are only counted.
    """
    return listings.compute_push_latency(*read_tables(spark, data_dir, *_TABLES))


def _get_input_paths(data_dir: str) -> list[str]:
    return [get_table_path(data_dir, table) for table in _TABLES]


def _read_minimal_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    commits, pushes = read_tables(spark, data_dir, *_TABLES)
    return minimize_commit(commits), minimize_push(pushes)
