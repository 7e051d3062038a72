"""Incremental join of the commit and push streams, in bounded steps of arrival time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.enrichment.matching import JoinWindow, with_listing_push
from repotide.functions.commits import repo_key
from repotide.functions.events import MAX_LISTED_COMMITS
from repotide.functions.times import DAY, HOUR, to_micros
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset
from repotide.streaming.arrival_log import (
    BEGINNING,
    END,
    ArrivalLog,
    LoggedBatch,
    ArrivalPeriods,
    arrival,
)
from repotide.streaming.runner import Step

# Fixed-length steps are aligned to Monday, 5 January 1970.
_FIRST_MONDAY_OFFSET = 4 * DAY


@dataclass(frozen=True)
class StepPolicy:
    """Watermark and step size settings for the join.

    `lag` is how far the push topic may trail the commit topic. Push progress is the latest push
    arrival, or the latest commit arrival minus `lag` while the push topic is idle. With None, all
    ingested rows are published immediately. A step is limited to roughly `rows` commits, or covers
    one `period` if that is set.
    """

    lag: timedelta | None = HOUR
    rows: int = 50_000_000
    period: timedelta | None = None


class StepBatch(NamedTuple):
    """One step's input: its `commits`, the `pushes` in their join window, and newly arrived pushes.

    `without_repo` is the subset of commits whose URL has no repository.
    """

    batch: str
    commits: DataFrame
    pushes: DataFrame
    new_pushes: DataFrame
    without_repo: DataFrame


class _StepOffset(NamedTuple):
    """The end offset of a step: an arrival time and the last batch ID included from each log."""

    number: int = -1
    until: int = BEGINNING
    commit_batch: int = -1
    push_batch: int = -1
    early_until: int = BEGINNING

    @property
    def name(self) -> str:
        return "_".join([f"{self.number:010d}", *map(str, self[1:])])


def step_start(period: timedelta) -> Column:
    """Return the start of the step of length `period` in which a row arrived, in microseconds."""
    return arrival() - F.pmod(
        arrival() - to_micros(_FIRST_MONDAY_OFFSET), F.lit(to_micros(period))
    )


class PushJoin:
    """Emits each commit to `publish` once, as soon as its match is final.

    The `intake` queries log both streams under `state`, each row once, regardless of file order.
    `advance` then splits the logged rows into steps by arrival time. A commit is emitted once the
    push stream passes the end of its join window, or earlier if a push already lists it. Each step
    is recorded before it runs, so a restart replays at most one step, with identical rows. Late
    rows that belong to a finished step go into the next one and are counted in `counters`.

    Spark's stream-stream join would drop late commits and never emit the last ones, and state
    keyed by repository would put a hot key on a single core. `publish` must be idempotent: it must
    ignore batch names it has already processed.

    With `rare_apart`, commits without a repository and large pushes are logged to separate files.
    A `publish` that filters for these rare rows then skips all other files, by directory for the
    commits and by Parquet statistics on `commit_size` for the pushes.
    """

    def __init__(
        self,
        commits: DataFrame,
        minimal_pushes: DataFrame,
        window: JoinWindow,
        publish: Callable[[StepBatch], None],
        state: str,
        counters: Counters,
        policy: StepPolicy = StepPolicy(),
        rare_apart: bool = False,
    ) -> None:
        if window.after is None:
            raise ValueError("a live commit cannot wait for pushes without a limit")
        self._seen = window
        self._publish = publish
        self._counters = counters
        self._pace = policy
        self._lifetime = END if window.before is None else to_micros(window.before)
        periods = (
            ArrivalPeriods(to_micros(_FIRST_MONDAY_OFFSET), to_micros(policy.period))
            if policy.period
            else None
        )
        has_no_repo = repo_key().isNull() if rare_apart else None
        is_large = F.col("commit_size") > MAX_LISTED_COMMITS if rare_apart else None
        self._commits = ArrivalLog(commits, f"{state}/commit_log", periods, has_no_repo)
        self._pushes = ArrivalLog(
            minimal_pushes, f"{state}/push_log", periods, is_large
        )
        # Each planned step stores the IDs of the commits it emits early.
        self._planned = Dataset(
            commits.sparkSession, f"{state}/planned", "record_id bigint"
        )
        self._finished = Dataset(
            commits.sparkSession, f"{state}/finished", "record_id bigint"
        )
        self.intake = [
            Step("commits", commits, self._commits.append),
            Step("pushes", minimal_pushes, self._pushes.append),
        ]

    def advance(self, input_ended: bool) -> None:
        """Publish the commits that are ready, or all remaining commits if `input_ended`."""
        offsets = [
            _StepOffset(),
            *(
                _StepOffset(*map(int, name.split("_")))
                for name in self._planned.batches()
            ),
        ]
        commits = self._commits.parts()
        pushes = self._pushes.parts()
        if len(offsets) > 1 and not self._finished.has(offsets[-1].name):
            self._run(offsets, commits, pushes)

        watermark = max(offsets[-1].until, self._horizon(commits, pushes, input_ended))
        last_batch_ids = [
            parts[-1].batch if parts else -1 for parts in (commits, pushes)
        ]
        if [watermark, *last_batch_ids] == [
            offsets[-1].until,
            offsets[-1].commit_batch,
            offsets[-1].push_batch,
        ]:
            return
        for until in [*self._cuts(offsets[-1], watermark, commits, pushes), watermark]:
            offset = _StepOffset(offsets[-1].number + 1, until, *last_batch_ids)
            offsets.append(
                self._plan(offset, commits if until == watermark else [], pushes)
            )
            self._run(offsets, commits, pushes)
        self._commits.discard(commits, watermark)

    def _horizon(
        self, commits: list[LoggedBatch], pushes: list[LoggedBatch], input_ended: bool
    ) -> int:
        """Return the commit watermark, allowing for more pushes with the latest timestamp."""
        if input_ended or self._pace.lag is None:
            return _newest([*commits, *pushes])
        push_progress = max(
            _newest(pushes), _newest(commits) - to_micros(self._pace.lag)
        )
        return push_progress - to_micros(self._seen.after) - 1

    def _cuts(
        self,
        previous: _StepOffset,
        watermark: int,
        commits: list[LoggedBatch],
        pushes: list[LoggedBatch],
    ) -> list[int]:
        """Return the step boundaries between `previous` and `watermark`, as arrival times."""
        pending = _read_pending_rows(
            self._commits, commits, previous.commit_batch, previous.until, watermark
        )
        if period := self._pace.period:
            period_ends = [
                self._commits.period_ends(part)
                for part in commits
                if part.last > previous.until
            ]
            period_ends += [
                self._pushes.period_ends(part)
                for part in pushes
                if part.last > previous.until
            ]
            if None in period_ends:
                new_pushes = _read_pending_rows(
                    self._pushes, pushes, previous.push_batch, previous.until, watermark
                )
                arrivals = pending.select("arrived_at").union(
                    new_pushes.select("arrived_at")
                )
                period_ends = (
                    arrivals.select(step_start(period) + to_micros(period) - 1)
                    .distinct()
                    .collect()
                )
            boundaries = list(chain.from_iterable(period_ends))
        else:
            row_count = sum(part.rows for part in commits if part.last > previous.until)
            quantiles = [
                n / row_count
                for n in range(self._pace.rows, row_count, self._pace.rows)
            ]
            boundaries = (
                quantiles
                and pending.agg(F.percentile_approx(arrival(), quantiles)).first()[0]
            )
        return sorted(
            {
                boundary
                for boundary in boundaries or ()
                if previous.until < boundary < watermark
            }
        )

    def _plan(
        self, offset: _StepOffset, commits: list[LoggedBatch], pushes: list[LoggedBatch]
    ) -> _StepOffset:
        """Record a step, along with any later `commits` that already match a push by SHA."""
        early_until = min(_newest(commits), _newest(pushes) + self._lifetime)
        if early_until <= offset.until:
            self._planned.mark(offset.name)
            return offset
        pending = self._commits.read(commits, offset.until, early_until)
        commit_keys = pending.select(
            "record_id", "arrived_at", "sha", repo_key().alias("repo_name")
        )
        candidate_pushes = self._pushes.read(
            pushes, max(BEGINNING, offset.until - self._lifetime)
        )
        matched = with_listing_push(commit_keys, candidate_pushes, self._seen).filter(
            F.col("listing").isNotNull()
        )
        offset = offset._replace(early_until=early_until)
        self._planned.append(matched, offset.name)
        return offset

    def _run(
        self,
        offsets: list[_StepOffset],
        commits: list[LoggedBatch],
        pushes: list[LoggedBatch],
    ) -> None:
        """Publish the last step in `offsets`, using only the batches logged when it was planned."""
        previous, current = offsets[-2:]
        commits = [part for part in commits if part.batch <= current.commit_batch]
        pushes = [part for part in pushes if part.batch <= current.push_batch]
        ready = self._ready(offsets, commits)
        without_repo = self._ready(offsets, commits, skip_common=True).filter(
            repo_key().isNull()
        )

        new_parts = [part for part in commits if part.batch > previous.commit_batch]
        min_arrival = min([previous.until + 1, *(part.first for part in new_parts)])
        window_end = max(current.until, current.early_until) + to_micros(
            self._seen.after
        )
        candidate_pushes = self._pushes.read(
            pushes, max(BEGINNING, min_arrival - self._lifetime), window_end
        )
        new_pushes = _read_pending_rows(
            self._pushes, pushes, previous.push_batch, previous.until, current.until
        )
        batch_name = f"{current.number:010d}"
        self._publish(
            StepBatch(
                batch_name,
                ready,
                candidate_pushes.dropna(subset="repo_name"),
                new_pushes,
                without_repo,
            )
        )

        late_commits = _count_late_rows(
            self._commits, commits, previous.commit_batch, previous.until
        )
        late_pushes = _count_late_rows(
            self._pushes, pushes, previous.push_batch, previous.until
        )
        if late_commits or late_pushes:
            late_counts = {
                "commits_behind_progress": late_commits,
                "pushes_behind_progress": late_pushes,
            }
            self._counters.add("progress", batch_name, late_counts)
        self._finished.mark(current.name)

    def _ready(
        self,
        offsets: list[_StepOffset],
        parts: list[LoggedBatch],
        skip_common: bool = False,
    ) -> DataFrame:
        """Return the commits in `parts` to emit for the last step in `offsets`."""
        previous, current = offsets[-2:]
        log = self._commits
        ready = _read_pending_rows(
            log,
            parts,
            previous.commit_batch,
            previous.until,
            current.until,
            skip_common,
        )
        if current.early_until > current.until:
            pending = log.read(parts, current.until, current.early_until, skip_common)
            ready = ready.unionByName(
                pending.join(self._early([current]), "record_id", "semi")
            )
        if overlapping := [
            offset for offset in offsets[:-1] if offset.early_until > previous.until
        ]:
            ready = ready.join(self._early(overlapping), "record_id", "anti")
        return ready

    def _early(self, offsets: list[_StepOffset]) -> DataFrame:
        return self._planned.read([offset.name for offset in offsets])


def _newest(parts: list[LoggedBatch]) -> int:
    return max((part.last for part in parts), default=BEGINNING)


def _read_pending_rows(
    log: ArrivalLog,
    parts: list[LoggedBatch],
    last_batch_id: int,
    after: int,
    until: int,
    skip_common: bool = False,
) -> DataFrame:
    """Read the rows up to `until` still unprocessed at the offset (`last_batch_id`, `after`)."""
    backlog = log.read(
        [part for part in parts if part.batch <= last_batch_id],
        after,
        until,
        skip_common,
    )
    new_rows = log.read(
        [part for part in parts if part.batch > last_batch_id],
        BEGINNING,
        until,
        skip_common,
    )
    return backlog.union(new_rows)


def _count_late_rows(
    log: ArrivalLog, parts: list[LoggedBatch], last_batch_id: int, until: int
) -> int:
    """Count the rows logged after `last_batch_id` with an arrival time at or before `until`."""
    late_parts = [
        part for part in parts if part.batch > last_batch_id and part.first <= until
    ]
    return log.read(late_parts, until=until).count() if late_parts else 0
