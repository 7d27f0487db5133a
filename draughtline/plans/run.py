"""One run of the voyage job, stage by stage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce, wraps
from operator import attrgetter
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.functions.text import DISCHARGE, LOAD
from draughtline.functions.times import moment
from draughtline.operators.joins import (
    cluster_key,
    clustered_by,
    fits_broadcast,
    filter_not_null,
    join_on,
)
from draughtline.operators.timeline import (
    HOT_KEY_ROWS_SETTING,
    DEFAULT_HOT_KEY_ROWS,
    BusyKeys,
)
from draughtline.plans.workings import LOOKUP_TABLES, STAGES, Workings
from draughtline.session import run_concurrently
from draughtline.settings import Settings
from draughtline.sources.buckets import Buckets
from draughtline.sources.scratch import materialize, scratch_path
from draughtline.sources.store import Version
from draughtline.sources.tables import Tables
from draughtline.voyages import calls, cleanup, discharges, loadings, outputs, reports
from draughtline.voyages.catalog import filter_by_commodity
from draughtline.voyages.history import CallHistory
from draughtline.voyages.layout import TRACK_COLUMN, ByShip, Layout
from draughtline.voyages.links import OPEN_NOTE, union_links
from draughtline.voyages.manual import build_manual_links
from draughtline.voyages.rules import (
    DISCHARGE_RULES,
    LOADING_RULES,
    select_highest_priority_anchors,
    exclude_matched_reports,
)

# The calls and reports in one bucket of ordinary ships: few enough for a task to match them in memory.
ROWS_PER_BUCKET = 600_000
_MIN_BUCKET_ROWS = 20_000
# Joins within a bucket compare each report with the other rows of its ship, so a ship with more counts as busy.
MAX_SHIP_REPORTS = 2_000

_SHIP_TABLES = ("vessels", "vessel_tonnage", "voyage_overrides")
# No report goes into these stages, and each of their rows comes from calls with the same time of arrival.
_CALL_STAGES = ("tracked_calls", "unloading_visits", "loading_calls")

# What matching needs to know of a report. The free text about the parties, often long, stays behind.
_MATCHING_COLUMNS = (
    "rec_id",
    "vessel",
    "imo",
    "operation_date",
    "quantity",
    "grade",
    "direction",
    "side",
    "port",
    "port_country",
    "poi",
    "date_arrive",
    "date_depart",
    "declared_name",
)


def _stage(build: Callable[[VoyageRun], Any]) -> property:
    """A property that is built once per run, even if several threads ask for it at the same time."""

    @wraps(build)
    def built(run: VoyageRun) -> Any:
        name = build.__name__
        with run._locks[name]:
            if name not in run._stages:
                with clustered_by(run._buckets and run._buckets.column):
                    run._stages[name] = build(run)
            return run._stages[name]

    return property(built)


def _union_parts(
    parts: Sequence[VoyageRun], step: Callable[[VoyageRun], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            parts[0].tables.spark, *(partial(step, part) for part in parts)
        ),
    )


def _ship_stage(build: Callable[[VoyageRun], DataFrame]) -> property:
    """A stage in which no ship's rows depend on another's, so that each part of a run can build its own."""

    @wraps(build)
    def combined(run: VoyageRun) -> DataFrame:
        return (
            _union_parts(run._parts, attrgetter(build.__name__))
            if run._parts
            else build(run)
        )

    return _stage(combined)


def _stored_stage(build: Callable[[VoyageRun], DataFrame]) -> property:
    """A stage that is written as a table: among the run's workings if it keeps them, else to the checkpoint folder."""

    @wraps(build)
    def stored(run: VoyageRun) -> DataFrame:
        if run._workings:
            return run._workings.table(build.__name__, partial(build, run))
        return run.store(build(run), build.__name__)

    return _ship_stage(stored)


class VoyageRun:
    """The stages of the job for one commodity and run time, as DataFrames.

    Asking for a stage builds only what it needs. Stages that several others read are written to the checkpoint
    folder once, so the five results, and any analysis on top of them, share all the work. ``numbered`` replaces the
    stage of that name, to match reports that were corrected after they got their ids. With a ``history``, the calls
    are taken from there, and go from their buckets to their visits without a shuffle or an intermediate table. With
    ``workings``, the shared stages are kept there instead, and those that are there already aren't built again.

    A run for its ``results_only`` moves and stores just the ``telling_calls``. Its five results are the same, but its
    calls serve no analysis and no other run time.

    With too many calls to broadcast, a run has two parts. The calls and reports of ordinary ships are dealt into
    buckets by ship once, and stay there through all stages. Only busy and unknown ships are shuffled step by step.
    """

    _ships = "true"
    _buckets: Buckets | None = None
    _narrowed_from: datetime | None = None

    def __init__(
        self,
        tables: Tables,
        settings: Settings = Settings(),
        numbered: DataFrame | None = None,
        history: CallHistory | None = None,
        workings: Workings | None = None,
        results_only: bool = False,
    ) -> None:
        if workings and numbered is not None:
            raise ValueError(
                "workings stand for the input files, so they can't hold stages of corrected reports"
            )
        if workings and results_only:
            raise ValueError(
                "workings serve analyses and other run times, so they must hold all calls"
            )
        self.tables = (
            tables.replace(port_calls=history.port_calls) if history else tables
        )
        self.settings = settings
        self.layout = history.layout if history else Layout()
        self._corrected = numbered
        self._history = history
        self._workings = workings
        self._results_only = results_only
        self._stages: dict[str, Any] = (
            {} if numbered is None else {"numbered": numbered}
        )
        self._locks: dict[str, Lock] = defaultdict(Lock)

    @classmethod
    def over(cls, spark: SparkSession, folder: str) -> VoyageRun:
        """The run over the tables in a folder, with the session's settings."""
        return cls(Tables(spark, folder), Settings.of(spark))

    @classmethod
    def behind(cls, publication: Version) -> VoyageRun:
        """The run that made a publication, with its own settings and lookups. It reads no input and matches nothing."""
        if not (record := publication.properties.get("workings")):
            raise LookupError(
                f"no run that kept its workings is published at {publication.location}"
            )
        workings = Workings(publication.spark, publication.location, record["digests"])
        lookups = Tables(
            publication.spark, **{name: workings.read(name) for name in LOOKUP_TABLES}
        )
        run = cls(lookups, Settings.from_description(record["settings"]))
        busy = BusyKeys(
            ("imo",), None if record["busy"] is None else tuple(record["busy"])
        )
        parts = [
            replace(workings, digests=digests) for digests in record.get("parts", ())
        ] or [workings]
        stages = {
            name: reduce(DataFrame.unionByName, (part.read(name) for part in parts))
            for name in STAGES
        }
        run._stages.update(stages, busy=busy, _parts=())
        return run

    def finish_workings(self) -> dict[str, Any] | None:
        """Keep whatever ``behind`` needs and isn't kept yet, and return the record by which it finds all of that."""
        if not self._workings:
            return None
        jobs = [
            partial(self._workings.table, name, partial(getattr, self.tables, name))
            for name in LOOKUP_TABLES
        ]
        for run in self._parts or [self]:
            jobs += [
                partial(run._workings.table, name, partial(getattr, run, name))
                for name in STAGES
            ]
        run_concurrently(self.tables.spark, *jobs)
        return {
            "digests": self._workings.digests,
            "parts": [part._workings.digests for part in self._parts],
            "settings": self.settings.described(),
            "busy": self.busy.hashes,
        }

    def build(self, *stages: str) -> None:
        """Build the named stages side by side, which is faster than asking for one after the other."""
        run_concurrently(
            self.tables.spark,
            *(
                partial(getattr, self, name)
                for name in stages
                if name not in self._stages
            ),
        )

    def as_of(self, time: datetime) -> VoyageRun:
        """The run at ``time``, on the input known before then, from this run's classified calls and numbered reports.

        Its reports keep their ids, which have the same order as in a run of its own, but gaps. It also takes over any
        visits that this run has built.
        """
        if self._results_only and time != self.settings.run_time:
            raise ValueError(
                "a run for its results only lacks the departures that another run time needs"
            )
        if self._narrowed_from and time < self._narrowed_from:
            raise ValueError(
                "a narrowed run lacks the departures that an earlier run time needs"
            )
        parts = tuple(part.as_of(time) for part in self._parts)
        self.build("numbered", "tracked_calls")
        earlier = self._with_stages(
            numbered=self.numbered.where(F.col("archive_time") < moment(time)),
            **{
                name: rows.where(F.col("date_arrive") < moment(time))
                for name, rows in self._call_stages().items()
            },
            _parts=parts,
        )
        earlier.tables, earlier.settings = self.tables.known_before(time), replace(
            self.settings, run_time=time
        )
        return earlier

    def for_commodity(self, commodity: str, time: datetime) -> VoyageRun:
        """The run of any commodity on the input known before ``time``, from this run's calls and in its buckets."""
        if self._results_only or self._narrowed_from or self._corrected is not None:
            raise ValueError(
                "another commodity needs all calls, and the reports as they were written"
            )
        if parts := tuple(part.for_commodity(commodity, time) for part in self._parts):
            other = self._with_stages(_parts=parts)
            for part in parts:
                part._whole = other
        else:
            begun = self._calls_for(commodity).where(
                F.col("date_arrive") < moment(time)
            )
            other = self._with_stages(tracked_calls=begun, _parts=())
        other.tables = self.tables.known_before(time)
        other.settings = replace(self.settings, commodity=commodity, run_time=time)
        return other

    def narrowed(self, earliest: datetime, *revisions: VoyageRun) -> VoyageRun:
        """This run with its visits built and only the ``consulted_calls`` left, which makes repeated matching cheaper.

        Its results are the same, also ``as_of`` any time from the ``earliest`` on. Its calls serve no analysis, and no
        other reports than those of the ``revisions``, which are runs ``revised`` from this one.
        """

        def consulted(part: VoyageRun) -> DataFrame:
            since = replace(
                part.settings, run_time=min(earliest, part.settings.run_time)
            ).open_since
            numbered = reduce(
                DataFrame.union,
                (
                    r.numbered.select(*reports.REPORT_COLUMNS)
                    for r in (part, *revisions)
                ),
            )
            return reports.filter_supplementary_calls(
                numbered, part.tracked_calls, part.tables.voyage_overrides, since
            )

        alike = zip(
            self._parts, *(revision._parts for revision in revisions), strict=True
        )
        if jobs := [
            partial(part.narrowed, earliest, *revised) for part, *revised in alike
        ]:
            run = self._with_stages(
                _parts=tuple(run_concurrently(self.tables.spark, *jobs))
            )
        else:
            self.build("numbered", *_CALL_STAGES)
            fewer = self.store(self.by_ship(consulted), "consulted")
            run = self._with_stages(**{**self._stages, "tracked_calls": fewer})
        run._narrowed_from = max(earliest, self._narrowed_from or earliest)
        return run

    def on_calls_of(self, narrowed: VoyageRun) -> VoyageRun:
        """This run on the calls and visits of one that was ``narrowed`` with it among the revisions."""
        if parts := tuple(map(VoyageRun.on_calls_of, self._parts, narrowed._parts)):
            return narrowed._with_stages(_parts=parts)
        return narrowed._with_stages(
            numbered=self.numbered, **narrowed._call_stages(), _parts=()
        )

    def replayed(self, time: datetime) -> VoyageRun:
        """The run ``as_of`` that time with ids without gaps, so that all its results are those of a run of its own."""
        if self._workings:
            # Among the workings, the visits serve this run and those for any other time.
            self.build(*_CALL_STAGES)
        earlier = self.as_of(time)

        def renumber(part: VoyageRun) -> DataFrame:
            ids = earlier._report_ids.where(part._ships)
            return reports.reassign_report_ids(
                part.numbered, part._buckets.dealt(ids) if part._buckets else ids
            )

        return earlier.revised(renumber)

    def with_reports(self, numbered: DataFrame) -> VoyageRun:
        """The run of reports that were corrected in any way. It shares this run's calls unless a ship becomes busy."""
        if self._narrowed_from or not self.busy.cover(self._busy_with(numbered)):
            return VoyageRun(self.tables, self.settings, numbered, self._history)
        return self.revised(lambda part: numbered.where(part._ships))

    def revised(self, step: Callable[[VoyageRun], DataFrame]) -> VoyageRun:
        """The run, on the same calls, of the numbered reports that ``step`` gives each part for its own ships."""
        if jobs := [partial(part.revised, step) for part in self._parts]:
            return self._with_stages(
                _parts=tuple(run_concurrently(self.tables.spark, *jobs))
            )
        numbered = self.store(self.by_ship(step), "revised")
        self.build("tracked_calls")
        return self._with_stages(numbered=numbered, **self._call_stages(), _parts=())

    def _with_stages(self, **stages: Any) -> VoyageRun:
        run = copy(self)
        run._stages, run._locks, run._workings = (
            {"busy": self.busy, **stages},
            defaultdict(Lock),
            None,
        )
        return run

    def _busy_with(self, numbered: DataFrame) -> BusyKeys:
        """The ships that would be busy with these reports. Calls are counted as stored, with their ship."""
        sources = (self.tracked_calls, numbered, self.tables.voyage_overrides)
        busy = BusyKeys.measure(
            reduce(DataFrame.union, (rows.select("imo") for rows in sources)), ["imo"]
        )
        if self._history is None and self._divisible:
            busy |= BusyKeys.measure(numbered, ["imo"], limit=MAX_SHIP_REPORTS)
        return busy

    def _call_stages(self) -> dict[str, DataFrame]:
        return {
            name: self._stages[name] for name in _CALL_STAGES if name in self._stages
        }

    def _calls_for(self, commodity: str) -> DataFrame:
        if commodity == self.settings.commodity:
            return self.tracked_calls
        handled = calls.with_handling(
            self.tracked_calls.drop("loads", "unloads"),
            self.tables.place_cargo,
            commodity,
        )
        # Without a broadcast, this lookup would take the calls out of their buckets each time that they are read.
        return (
            handled
            if fits_broadcast(self.tables.place_cargo)
            else self.store(handled, "calls")
        )

    def by_ship(self, step: Callable[[VoyageRun], DataFrame]) -> DataFrame:
        """The rows of a ``step`` that looks no further than one ship, taken in each part of the run where it lies."""
        if self._parts:
            return _union_parts(self._parts, lambda part: part.by_ship(step))
        with clustered_by(self._buckets and self._buckets.column):
            return step(self)

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table that has the column ``imo``, in the buckets of the run if it has any."""
        if self._buckets:
            return self._buckets.write(rows, scratch_path(self.tables.spark, name))
        return materialize(rows, name)

    @_stage
    def _divisible(self) -> bool:
        if self._history is None:
            return not fits_broadcast(self.tables.port_calls)
        # Stored calls are taken where they lie, so every ship that is spread over their buckets must count as busy.
        return (
            not self._workings
            and isinstance(self.layout, ByShip)
            and self.busy.cover(self.layout.busy)
        )

    @_stage
    def _parts(self) -> tuple[VoyageRun, ...]:
        if not self._divisible or self.busy.hashes is None:
            return ()
        ordinary = f"imo IS NOT NULL AND NOT ({self.busy.condition()})"
        buckets = Buckets("imo", self._bucket_count(), ("rec_id", "date_arrive"))
        return _RunPart(self, f"NOT ({ordinary})"), _RunPart(self, ordinary, buckets)

    def _bucket_count(self) -> int:
        if self._history:
            return self._history.version.properties["buckets"]
        cores = self.tables.spark.sparkContext.defaultParallelism
        rows = self._figure(
            "input_rows",
            lambda: self.tables.port_calls.count() + self.tables.agent_reports.count(),
        )
        return min(
            cores * (1 + rows // (cores * ROWS_PER_BUCKET)),
            2 + rows // _MIN_BUCKET_ROWS,
        )

    def _figure(self, name: str, measure: Callable[[], Any], *limits: int) -> Any:
        return (
            self._workings.figure(name, measure, *limits)
            if self._workings
            else measure()
        )

    @_stage
    def numbered(self) -> DataFrame:
        """The reports of the commodity as written, with their ids."""
        # Numbering needs no calls, so it is no reason to divide a run that isn't divided yet.
        if parts := self._stages.get("_parts"):
            return _union_parts(parts, attrgetter("numbered"))
        number = partial(reports.number_reports, self.tables, self.settings)
        return self._workings.table("numbered", number) if self._workings else number()

    @_stage
    def _report_ids(self) -> DataFrame:
        return reports.generate_report_ids(self.tables, self.settings)

    @_ship_stage
    def prepared(self) -> DataFrame:
        """The reports with repaired quantity and direction, and their side."""
        self.build("numbered", "tracked_calls")
        tonnage = self.tables.vessel_tonnage
        return reports.prepare(
            self.numbered, self.tracked_calls, tonnage, self.settings, self.layout
        )

    @_stored_stage
    def briefs(self) -> DataFrame:
        """The prepared reports, cut down to what matching needs."""
        return reports.with_declared_name(self.prepared).select(*_MATCHING_COLUMNS)

    @_ship_stage
    def declared(self) -> DataFrame:
        """The briefs that have a side, once for each place that their declared port may mean."""
        return reports.resolve_declared(self.briefs, self.tables)

    @_stage
    def tracked_calls(self) -> DataFrame:
        """The classified calls of all ships whose number is known. No other stage reads the input's calls in full."""
        if self._history is None:
            if self._parts:
                return _union_parts(self._parts, attrgetter("tracked_calls"))
            tables = self.tables
            if self._results_only:
                tables = tables.replace(
                    port_calls=calls.filter_relevant_calls(tables, self.settings)
                )
            track = partial(calls.cargo_calls, tables, self.settings)
            return (
                self._workings.table("tracked_calls", track)
                if self._workings
                else self.store(track(), "calls")
            )
        sized = self.layout.with_tonnage(
            filter_not_null(self._history.rows, "imo"), self.tables.vessel_tonnage
        )
        return calls.with_cargo_flags(sized, self.tables.place_cargo, self.settings)

    @_stored_stage
    def unloading_visits(self) -> DataFrame:
        """The visits at which a ship may have discharged the commodity."""
        return calls.unloading_visits(self.tracked_calls, self.tables, self.layout)

    @_stored_stage
    def loading_calls(self) -> DataFrame:
        """The calls at which a ship may have loaded the commodity."""
        return calls.loading_calls(self.tracked_calls, self.tables, self.layout)

    @_stage
    def busy(self) -> BusyKeys:
        """The ships whose history must be spread over many tasks."""
        reported = (
            self.tables.agent_reports if self._corrected is None else self._corrected
        )

        def in_input() -> tuple[int, ...] | None:
            much_reported = BusyKeys.measure(reported, ["imo"], limit=MAX_SHIP_REPORTS)
            return (
                calls.find_skewed_vessels(
                    self.tables, reported, self.tables.voyage_overrides
                )
                | much_reported
            ).hashes

        if self._history is None and self._divisible:
            most_rows = int(
                self.tables.spark.conf.get(
                    HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)
                )
            )
            hashes = self._figure("busy", in_input, most_rows, MAX_SHIP_REPORTS)
            return BusyKeys(("imo",), None if hashes is None else tuple(hashes))
        tracked = self._history.rows if self._history else self.tracked_calls
        sources = (tracked, reported, self.tables.voyage_overrides)
        return BusyKeys.measure(
            reduce(DataFrame.union, (rows.select("imo") for rows in sources)), ["imo"]
        )

    @_stored_stage
    def manual(self) -> DataFrame:
        """The links entered by hand."""
        return build_manual_links(self.briefs, self.tables.voyage_overrides)

    @_ship_stage
    def discharge_anchors(self) -> DataFrame:
        """The first call that each discharge rule finds for each loading."""
        self.build("declared", "unloading_visits", "busy")
        return discharges.discharge_anchors(
            self.declared, self.unloading_visits, self.busy, self.settings
        )

    @_ship_stage
    def loading_anchors(self) -> DataFrame:
        """The last call that each loading rule finds for each discharge."""
        self.build("declared", "loading_calls", "busy")
        return loadings.loading_anchors(
            self.declared, self.loading_calls, self.busy, self.settings
        )

    @_stored_stage
    def best_discharge_anchors(self) -> DataFrame:
        """The anchors of the strictest rule that finds a discharge, whatever was entered by hand."""
        return select_highest_priority_anchors(self.discharge_anchors)

    @_ship_stage
    def first_discharges(self) -> DataFrame:
        """The best anchors that stand. Next to a manual link only the strictest rule counts."""
        self.build("best_discharge_anchors", "manual")
        return exclude_matched_reports(
            self.best_discharge_anchors, self.manual, DISCHARGE_RULES[0]
        )

    @_ship_stage
    def matched_discharges(self) -> DataFrame:
        """The links that the discharge rules add to the manual ones."""
        return discharges.build_discharge_links(
            self.first_discharges, self.unloading_visits, self.settings
        )

    @_ship_stage
    def intermediate(self) -> DataFrame:
        """The links to discharges on the way to each report's first arrival."""
        arrivals = union_links(
            self.first_discharges, self.manual, also=("port_country",)
        )
        return discharges.build_intermediate_links(
            arrivals, self.unloading_visits, self.busy
        )

    @_stored_stage
    def screened(self) -> DataFrame:
        """The manual, matched and intermediate links, with the false discharges marked."""
        links = union_links(self.matched_discharges, self.intermediate, self.manual)
        visits = discharges.get_arrival_visits(
            self.unloading_visits, self.manual, self.tracked_calls, self.layout
        )
        return discharges.mark_false_discharges(links, visits, self.busy)

    @_ship_stage
    def forward(self) -> DataFrame:
        """The screened links without the false discharges."""
        return self.screened.where(F.col("false_calls") == 0).drop("false_calls")

    @_stored_stage
    def matched_loadings(self) -> DataFrame:
        """The links of the strictest rule that finds a loading, whatever was entered by hand."""
        anchors = self.store(
            select_highest_priority_anchors(self.loading_anchors), "loading-anchors"
        )
        return loadings.build_loading_links(anchors, self.loading_calls, self.settings)

    @_ship_stage
    def backward(self) -> DataFrame:
        """The links that the loading rules add. Next to a forward link only the strictest rule counts."""
        self.build("forward", "matched_loadings")
        return exclude_matched_reports(
            self.matched_loadings, self.forward, LOADING_RULES[0]
        )

    @_stored_stage
    def marked(self) -> DataFrame:
        """The forward and backward links, with the duplicates marked and each report's rows counted."""
        links = cleanup.mark_duplicates(
            union_links(self.backward, self.forward), self.briefs
        )
        return cleanup.with_report_stats(links, self.busy)

    @_ship_stage
    def originals(self) -> DataFrame:
        """The marked links without the duplicates."""
        return self.marked.where(~F.col("duplicate"))

    @_ship_stage
    def under_way(self) -> DataFrame:
        """The links of recent loadings whose ship is still at sea."""
        return cleanup.build_open_links(
            self.originals, self.briefs, self.tracked_calls, self.settings
        )

    @_ship_stage
    def trimmed(self) -> DataFrame:
        """All links that stand, after shuttles' next voyages are cut off."""
        closed = cleanup.trim_shuttles(
            self.originals, self.tracked_calls, self.busy, self.settings
        )
        return union_links(closed, self.under_way)

    @_stored_stage
    def shared(self) -> DataFrame:
        """The final links, each with its share of the report's quantity."""
        return cleanup.share_quantity(self.trimmed, self.briefs, self.busy)

    @_ship_stage
    def open_cargoes(self) -> DataFrame:
        """The final links that are open voyages."""
        return self.shared.where(F.col("note") == OPEN_NOTE)

    @_ship_stage
    def discarded(self) -> DataFrame:
        """The links thrown out as duplicates or false discharges."""
        return outputs.get_discarded_links(self.marked, self.screened)

    @_ship_stage
    def outcomes(self) -> DataFrame:
        """The briefs with what became of each."""
        return outputs.compute_report_outcomes(self.shared, self.discarded, self.briefs)

    @_stored_stage
    def set_aside(self) -> DataFrame:
        """The reports that aren't published or lost a link, in full. Their long columns are fetched once for all."""
        briefs = self.outcomes.where(~F.col("published") | F.col("discarded"))
        key = cluster_key("rec_id")
        repaired = briefs.select(
            *key, "quantity", "direction", "side", "published", "duplicate"
        )
        return join_on(self.numbered.drop("quantity", "direction"), repaired, key)

    @_ship_stage
    def voyages(self) -> DataFrame:
        """The voyage table."""
        return outputs.build_voyage_table(
            self.shared, self.numbered, self.tables, self.settings.run_time
        )

    @_ship_stage
    def discards(self) -> DataFrame:
        """The voyage rows thrown out as false discharges or duplicates."""
        return outputs.build_discard_table(
            self.discarded, self.set_aside, self.tables, self.settings.run_time
        )

    @_ship_stage
    def unmatched_loads(self) -> DataFrame:
        """The loading reports for which no voyage was found."""
        return outputs.build_unmatched_table(self.set_aside, self.tables, LOAD)

    @_ship_stage
    def unmatched_discharges(self) -> DataFrame:
        """The discharge reports for which no loading was found."""
        return outputs.build_unmatched_table(self.set_aside, self.tables, DISCHARGE)

    @_stage
    def coverage(self) -> DataFrame:
        """This run's entry for the coverage log."""
        return outputs.build_coverage_summary(
            self.set_aside, self.briefs, self.settings.run_time
        )


class _RunPart(VoyageRun):
    """The run of the ships that meet a condition on ``imo``. Their reports keep the ids of the whole run.

    Only known ships that aren't busy may be given ``buckets``.
    """

    _divisible = False

    def __init__(
        self, whole: VoyageRun, ships: str, buckets: Buckets | None = None
    ) -> None:
        own = {name: getattr(whole.tables, name).where(ships) for name in _SHIP_TABLES}
        if not buckets:
            # Once stored, these few rows have a size by which Spark broadcasts them.
            own = {name: materialize(rows, name) for name, rows in own.items()}
        workings = whole._workings and whole._workings.of_part(ships, buckets)
        if history := whole._history:
            rows = filter_not_null(history.rows, "imo").where(ships)
            # The track of an ordinary ship is its number.
            rows = (
                rows.withColumn("imo", F.col(TRACK_COLUMN))
                if buckets
                else materialize(rows, "calls")
            )
            history = replace(history, rows=rows.drop(TRACK_COLUMN), layout=Layout())
        tables = whole.tables.replace(**own)
        super().__init__(
            tables,
            whole.settings,
            history=history,
            workings=workings,
            results_only=whole._results_only,
        )
        self._whole = whole
        self._ships = ships
        self._buckets = buckets
        self._stages["busy"] = BusyKeys() if buckets else whole.busy

    @_stored_stage
    def numbered(self) -> DataFrame:
        """The numbered reports of these ships."""
        if self._whole._corrected is not None:
            return self._whole._corrected.where(self._ships)
        own = filter_by_commodity(
            self.tables.agent_reports.where(self._ships),
            self.tables,
            self.settings.commodity,
        )
        ids = self._whole._report_ids.where(self._ships)
        if self._buckets:
            own = self._buckets.dealt(own)
            ids = self._buckets.dealt(ids)
        return reports.with_report_ids(own, ids)
