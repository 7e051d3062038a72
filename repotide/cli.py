"""Run a job, or a named query on a directory of tables."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from repotide.activity import deployments, pull_requests, sessions, trending
from repotide.analytics.job import run_analytics
from repotide.enrichment import live as live_enrichment
from repotide.enrichment.catch_up import run_catch_up
from repotide.enrichment.enriched import run_enrichment_backfill
from repotide.enrichment.repair import run_enrichment_repair
from repotide.feed.archive import run_feed_archive, verify_feed_archive
from repotide.feed.catalog import run_repo_catalog
from repotide.feed.deduplication import run_feed_deduplication
from repotide.feed.flattening import run_topic_flattening
from repotide.feed.mirror import run_mirror
from repotide.feed.repair import run_dead_letter_replay, run_watch_backfill
from repotide.indexing.documents import run_commit_export
from repotide.indexing.failures import run_failure_policy
from repotide.integrity.archive import run_commit_archive
from repotide.plans.catalog import get_named_queries
from repotide.plans.lineage import temporary_tables
from repotide.session import build_session
from repotide.sinks.counters import print_counters
from repotide.sketches.authors import run_author_sketches
from repotide.stats import live as live_stats
from repotide.stats.collectors import run_document_upsert
from repotide.stats.hourly import run_hour_backfill
from repotide.streaming.kafka import run_publishing

# Each job's parameters, except the Spark session, become its command-line options.
JOBS: dict[str, Callable] = {
    "mirror": run_mirror,
    "flatten-topics": run_topic_flattening,
    "analytics": run_analytics,
    "dedup-feed": run_feed_deduplication,
    "archive-feed": run_feed_archive,
    "repo-catalog": run_repo_catalog,
    "catch-up": run_catch_up,
    "enrich": live_enrichment.run_enrichment,
    "enrich-with-wait": live_enrichment.run_waiting_enrichment,
    "push-hour-stats": live_enrichment.run_push_hour_stats,
    "commit-stats": live_stats.run_commit_stats,
    "commit-stats-upsert": live_stats.run_commit_stats_upsert,
    "commit-stats-dedup": live_stats.run_distinct_commit_stats,
    "commit-stats-cutoff": live_stats.run_closing_commit_stats,
    "upsert-documents": run_document_upsert,
    "pull-request-state": pull_requests.run_pull_request_state,
    "trending-repos": trending.run_trending_repos,
    "push-sessions": sessions.run_push_sessions,
    "deployment-outcomes": deployments.run_deployment_outcomes,
    "publish": run_publishing,
    "replay-dead-letters": run_dead_letter_replay,
    "verify-feed-archive": verify_feed_archive,
    "backfill-watch": run_watch_backfill,
    "backfill-enrichment": run_enrichment_backfill,
    "repair-enrichment": run_enrichment_repair,
    "backfill-hours": run_hour_backfill,
    "archive-commits": run_commit_archive,
    "export-commits": run_commit_export,
    "failure-policy": run_failure_policy,
    "sketch-authors": run_author_sketches,
    "counters": print_counters,
}

_HELP = {
    "data_dir": "folder of the input tables",
    "feed": "Parquet file or folder of the raw feed, or kafka://HOST:PORT/TOPIC",
    "mirror": "output folder of the mirror",
    "topic": "kafka://HOST:PORT/TOPIC",
    "output": "folder of the job's datasets and tables",
    "checkpoint": "folder of the job's progress and state; use it again to resume",
    "batch": "name of this load; a name that the output has already adds nothing",
    "mode": "continuous, catch-up (stop when caught up) or finish (also release what waits)",
    "interval": "how often to look for new input, like 30s, 5m, 1h or 2d",
    "files_per_batch": "most input files per micro-batch",
    "step_rows": "about the most commits that are joined to their pushes in one step",
    "step": "how much arrival time one step covers",
    "lag": "how far the push topic may trail the commit topic",
    "quarantine": "folder for unusable records; else one in the shared scratch folder",
    "restarts": "how often to start again after a failure",
    "restart_delay": "pause before starting again",
    "lifetime": "how long a push is remembered",
    "wait": "how long a commit waits for its push",
    "emit_every": "how often changed hours are written",
    "grace": "how long after its end an hour stays open",
    "gap": "the longest pause within a session",
    "timeout": "how long a deployment may go without a result",
    "places": "length of each ranking",
    "loads_per_merge": "how many days to merge at once",
    "site_name": "committer name of commits made on the hosting site",
    "site_email": "committer address of commits made on the hosting site",
    "cutoff": "learn from before this instant, in UTC unless it has an offset",
}

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("repotide").setLevel(logging.INFO)
    args = vars(build_parser().parse_args(argv))
    with temporary_tables():
        result = args["function"](
            build_session(), **_build_kwargs(args["function"], args)
        )
        if args["command"] == "query":
            _output_result(result, args["output"], args["explain"])


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and, under `query`, one per named query."""
    parser = argparse.ArgumentParser("repotide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers.add_parser, name, job)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in get_named_queries().items():
        subparser = _add_command(query_subparsers.add_parser, name, query)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--output", help="new folder for the result; else show a few rows"
        )
        output_group.add_argument(
            "--explain", action="store_true", help="show the last step's plan"
        )
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as `90s`, `5m`, `1h` or `2d`."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a time span like 90s, 5m, 1h or 2d"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    subparser = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(function=function)
    _add_options(subparser, function)
    return subparser


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, prefix: str = ""
) -> None:
    converters = {
        timedelta: duration,
        datetime: instant,
        int | None: int,
        str | None: str,
    }
    for parameter in _get_cli_parameters(function):
        param_type = parameter.annotation
        name = prefix + parameter.name
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type, _get_option_prefix(parameter))
            continue
        required = parameter.default is parameter.empty
        help_text = _HELP.get(name, f"Parquet file or folder of the {name}")
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=converters.get(param_type, param_type),
            required=required,
            default=None if required else parameter.default,
            help=help_text if required else f"{help_text} (default: %(default)s)",
        )


def _build_kwargs(
    function: Callable, args: Mapping[str, Any], prefix: str = ""
) -> dict[str, Any]:
    """Build the keyword arguments for `function` from the parsed command-line `args`."""

    def resolve_value(parameter: inspect.Parameter) -> Any:
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(
                **_build_kwargs(param_type, args, _get_option_prefix(parameter))
            )
        return args[prefix + parameter.name]

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(function)
    }


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters
    return [parameter for name, parameter in parameters.items() if name != "spark"]


def _get_option_prefix(parameter: inspect.Parameter) -> str:
    return "" if parameter.name == "options" else f"{parameter.name}_"


def _output_result(result: DataFrame, output: str | None, explain: bool) -> None:
    if explain:
        result.explain("formatted")
    elif output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
