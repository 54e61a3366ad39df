"""Co-occurrence detection by place and time, without enumerating every pair of actors.

Two actors co-occur if they have events at the same place within a time tolerance. Time is bucketed into slots as long
as the tolerance: all actors within a slot co-occur, and no encounter extends beyond the adjacent slots.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.clock import MICROSECOND, slot, to_local_micros
from tallybook.functions.expressions import Sql, to_aliased_columns
from tallybook.operators.skew import salted_join, compute_time_slices
from tallybook.operators.timeline import with_running_totals
from tallybook.session import materialise

ENCOUNTER_KEY = ["place", "slot"]

# Salt buckets are small here because each row of a skewed key may fan out to many rows in the join.
VISITS_PER_BUCKET = 1000

# The sweep line has no join fan-out, so its buckets hold this many times as many rows as a join bucket.
MARKS_PER_VISIT = 20


class Encounters:
    """Finds co-occurring actors in ``events``, which has the columns ``actor``, ``place`` and ``moment``."""

    def __init__(
        self,
        events: DataFrame,
        tolerance: timedelta,
        rows_per_part: int = VISITS_PER_BUCKET,
    ):
        self._reach = tolerance // MICROSECOND
        self._rows_per_part = rows_per_part
        # Only an actor's first and last events in each slot affect the result.
        visits = events.groupBy(
            "place", *to_aliased_columns({"slot": slot("moment", tolerance)}), "actor"
        )
        self._visits = materialise(
            visits.agg(
                *to_aliased_columns(
                    {
                        "first": to_local_micros("min(moment)"),
                        "last": to_local_micros("max(moment)"),
                    }
                )
            )
        )

    def spanning_edges(self) -> DataFrame:
        """Return about one edge ``(a, b)`` per visit, with the same connectivity as the full encounter graph.

        Each actor is linked to the minimum actor of its slot. That actor is linked to the minimum actor of the next
        slot if the two slots have events within the tolerance.
        """
        slot_aggs = {"b": "min(actor)", "first": "min(first)", "last": "max(last)"}
        slots = self._visits.groupBy(*ENCOUNTER_KEY).agg(*to_aliased_columns(slot_aggs))
        intra_slot_edges = self._join(
            self._visits.selectExpr(*ENCOUNTER_KEY, "actor AS a"),
            slots,
            ENCOUNTER_KEY,
            ["a"],
        )
        next_slots = slots.selectExpr(
            "place", "slot - 1 AS slot", "b AS a", "first AS next_first"
        )
        cross_slot_edges = slots.join(next_slots, ENCOUNTER_KEY).filter(
            f"next_first - last <= {self._reach}"
        )
        return (
            intra_slot_edges.select("a", "b")
            .union(cross_slot_edges.select("a", "b"))
            .filter("a <> b")
        )

    def partner_counts(self) -> DataFrame:
        """Return the exact number of distinct ``partners`` for each actor that has at least one.

        Events are sessionised per actor and place, with a maximum gap of twice the tolerance. Two actors co-occur if
        their sessions overlap within the tolerance. A sweep line counts the sessions overlapping each session without
        enumerating them. That count is used for an actor's peak session (``home``), the one with the most overlaps.
        Partners are enumerated only for the other sessions, to find those absent from the peak. A burst at one place
        therefore takes time linear in its size, however many events each actor has.

        Two sessions with the same sweep counts overlap the same sessions, regardless of their own bounds. Actors that
        match in this way across all their encounters, such as the followers of one tipster, are deduplicated to one
        representative whose ``weight`` is the size of the group.
        """
        sessions = materialise(
            self._crowds(materialise(self._stays())).filter("crowd > 1")
        )
        fingerprints = {
            f"print_{seed}": f"bit_xor(xxhash64({seed}, place, begun, crowd))"
            for seed in (1, 2)
        }
        actors = materialise(
            sessions.groupBy("actor").agg(*to_aliased_columns(fingerprints))
        )
        actor_groups = materialise(
            actors.groupBy(*fingerprints).agg(
                *to_aliased_columns({"model": "min(actor)", "weight": "count(*)"})
            )
        )
        counts = self._company(
            materialise(
                sessions.join(
                    actor_groups.selectExpr("model AS actor", "weight"), "actor"
                )
            )
        )
        group_counts = actor_groups.join(
            counts.toDF("model", "company").filter("company > 1"), "model"
        )
        return actors.join(group_counts, list(fingerprints)).selectExpr(
            "actor", "company - 1 AS partners"
        )

    def _stays(self) -> DataFrame:
        """Return each session's ``first`` and ``last`` time and the previous one's end (``left``), in microseconds."""
        window = "OVER (PARTITION BY actor, place ORDER BY first)"
        return (
            self._visits.selectExpr("*", f"lag(last) {window} AS left")
            .selectExpr(
                "*", f"count_if(first - left > {2 * self._reach}) {window} AS stay"
            )
            .groupBy("actor", "place", "stay")
            .agg(
                *to_aliased_columns(
                    {
                        "left": "min_by(left, first)",
                        "first": "min(first)",
                        "last": "max(last)",
                    }
                )
            )
            .drop("stay")
        )

    def _crowds(self, sessions: DataFrame) -> DataFrame:
        """Add ``crowd``, the number of sessions within the tolerance of each session, including itself.

        This is the number started by the end of that window (``begun``) minus the number ended before its start.
        """
        deltas = sessions.selectExpr(
            "place", "stack(2, first, 1, 0, last, 0, 1) AS (_at, begun, ended)"
        )
        summed_deltas = deltas.groupBy("place", "_at").agg(
            *to_aliased_columns({"begun": "sum(begun)", "ended": "sum(ended)"})
        )
        bounds_expr = f"stack(2, true, last + {self._reach}, false, first - {self._reach} - 1) AS (is_end, _at)"
        query_points = sessions.selectExpr("*", bounds_expr)
        key_times = deltas.select("place", "_at").union(
            query_points.select("place", "_at")
        )
        slices = compute_time_slices(
            key_times,
            ["place"],
            "_at",
            f"count(*) / {MARKS_PER_VISIT * self._rows_per_part}",
        )
        sweep_events = summed_deltas.unionByName(query_points, allowMissingColumns=True)
        running_totals = with_running_totals(
            sweep_events,
            ["place"],
            ["begun", "ended"],
            slices,
            salt="if(is_end IS NULL, 0, hash(actor))",
        )
        overlap_aggs = {
            "begun": "max(running_begun)",
            "crowd": "sum(if(is_end, running_begun, -running_ended))",
        }
        return (
            running_totals.filter("is_end IS NOT NULL")
            .groupBy(*sessions.columns)
            .agg(*to_aliased_columns(overlap_aggs))
        )

    def _company(self, sessions: DataFrame) -> DataFrame:
        """Sum the weights of the distinct actors that co-occur with each actor, including the actor itself."""
        peaks = materialise(
            sessions.groupBy("actor").agg(
                *to_aliased_columns({"home": "max(struct(crowd, place, first, last))"})
            )
        )
        partners = sessions.selectExpr(
            "actor AS partner", "weight", "place", "left", "first", "last"
        )

        # ``crowd`` counts a partner once per session, so repeat sessions that overlap the same peak are subtracted.
        peak_slots = self._by_slot(peaks.filter("home.first < home.last"), "home")
        earliest_starts = peak_slots.groupBy(*ENCOUNTER_KEY).agg(
            *to_aliased_columns({"earliest": f"min(home.first) - {self._reach}"})
        )
        repeat_sessions = partners.filter("left IS NOT NULL").selectExpr(
            "*", f"{self._slot('first')} AS slot"
        )
        candidates = self._join(
            repeat_sessions, earliest_starts, ENCOUNTER_KEY, ["partner"]
        ).filter("left >= earliest")
        double_counted = self._join(
            peak_slots, candidates, ENCOUNTER_KEY, ["actor"]
        ).filter(self._is_near("home", "first", "left"))

        actor_sessions = sessions.selectExpr(
            "actor", "struct(crowd, place, first, last) AS own"
        ).filter("crowd > weight")
        non_peak_slots = self._by_slot(
            actor_sessions.join(peaks, "actor").filter("own <> home"), "own"
        )
        partner_slots = partners.selectExpr(
            "*",
            f"explode(sequence({self._slot('first')}, {self._slot('last')})) AS slot",
        )
        overlaps = self._join(
            partner_slots, non_peak_slots, ENCOUNTER_KEY, ["partner"]
        ).filter(self._is_near("own", "first", "last"))
        distinct_pairs = overlaps.selectExpr(
            "actor", "partner AS met", "weight AS company", "home"
        ).distinct()
        overlaps_peak = f"met = partner AND home.place = place AND {self._is_near('home', 'first', 'last')}"
        non_peak_partners = distinct_pairs.join(
            partners, F.expr(overlaps_peak), "left_anti"
        ).select("actor", "company")

        partial_counts = non_peak_partners.union(
            peaks.selectExpr("actor", "home.crowd")
        ).union(double_counted.selectExpr("actor", "-weight"))
        return partial_counts.groupBy("actor").sum("company")

    def _is_near(self, session_col: str, first: Sql, last: Sql) -> Sql:
        return f"{first} <= {session_col}.last + {self._reach} AND {last} >= {session_col}.first - {self._reach}"

    def _by_slot(self, df: DataFrame, session_col: str) -> DataFrame:
        """Explode each row into one row per slot within the tolerance of the session in ``session_col``."""
        first_slot = self._slot(f"{session_col}.first - {self._reach}")
        last_slot = self._slot(f"{session_col}.last + {self._reach}")
        return df.selectExpr(
            "*",
            f"{session_col}.place",
            f"explode(sequence({first_slot}, {last_slot})) AS slot",
        )

    def _slot(self, micros: Sql) -> Sql:
        return f"({micros}) div {self._reach}"

    def _join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        keys: list[str],
        spread_by: list[str],
    ) -> DataFrame:
        return salted_join(
            left_df, right_df, keys, spread_by, rows_per_part=self._rows_per_part
        )
