"""How likely an edit is to be replaced within a day, judged when it is saved.

Pages keep their pace: an edit to a page that changes every few hours will
soon be replaced. The model is a table of replacement rates by the page's mean
time between edits so far, in half powers of two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlife.functions import epoch_seconds
from revlife.operators.revisions import explode_revisions, filter_namespace
from revlife.operators.timeline import place_in_page
from revlife.schemas import DEFAULT_SNAPSHOT_S
from revlife.session import materialize

DAY_S = 86_400

# Edits at the overall rate that each pace is taken to have seen, so rare paces stay near it.
PRIOR_EDITS = 10


@dataclass(frozen=True)
class ReplacementModel:
    """Share of edits replaced within a day: overall, and by pace of the page."""

    overall: float
    rates: dict[int, float]

    def probability(self, pace: Column) -> Column:
        if not self.rates:
            return F.lit(self.overall)
        table = F.create_map(*[F.lit(x) for pair in self.rates.items() for x in pair])
        return F.coalesce(F.try_element_at(table, pace), F.lit(self.overall))


def edit_paces(pages: DataFrame) -> DataFrame:
    """Article edits (page_id, revision_id, start_s, next_s, pace), each once at its earliest time.

    ``pace`` rests on the edit and earlier ones only; a page's first edit has -1.
    """
    flat = explode_revisions(filter_namespace(pages)).where("revision_id IS NOT NULL AND ts IS NOT NULL")
    edits = materialize(flat.groupBy("page_id", "revision_id").agg(F.min(epoch_seconds("ts")).alias("start_s")), "timed-edits")
    placed = place_in_page(edits, "start_s", DAY_S, ["start_s", "revision_id"])
    gap = (F.col("start_s") - F.col("first_time")) / F.col("position")
    pace = F.when(F.col("position") == 0, -1).otherwise(F.floor(2 * F.log2(1 + gap))).cast("int")
    return placed.select("page_id", "revision_id", "start_s", F.col("next_time").alias("next_s"), pace.alias("pace"))


def _replaced(known_until_s: int) -> Column:
    """Whether an edit was replaced within a day; NULL if its day was not over by then."""
    soon = F.coalesce(F.col("next_s") - F.col("start_s") <= DAY_S, F.lit(False))
    return F.when(soon, True).when(F.col("start_s") + DAY_S <= known_until_s, False)


def fit_replacement(paces: DataFrame, until_s: int) -> ReplacementModel:
    """Learn from the edits whose day was over before ``until_s``.

    The collected table has a row per pace, about 60 for any input.
    """
    past = paces.where(F.col("start_s") + DAY_S < until_s)
    counts = past.groupBy("pace").agg(F.count("*").alias("n"), F.sum(_replaced(until_s).cast("long")).alias("k")).collect()
    total = sum(row["n"] for row in counts)
    overall = sum(row["k"] for row in counts) / total if total else 0.5
    rates = {row["pace"]: (row["k"] + PRIOR_EDITS * overall) / (row["n"] + PRIOR_EDITS) for row in counts}
    return ReplacementModel(overall, rates)


def predict_short_lived(pages: DataFrame, since_s: int, snapshot_s: int = DEFAULT_SNAPSHOT_S) -> DataFrame:
    """Probability ``p`` that each article edit from ``since_s`` on is replaced within a day.

    Only earlier edits are learned from. ``short_lived`` is what happened, or
    NULL if the snapshot was taken before the day was over.
    """
    paces = materialize(edit_paces(pages), "edit-paces")
    model = fit_replacement(paces, since_s)
    return paces.where(F.col("start_s") >= since_s).select(
        "page_id", "revision_id", "start_s", _replaced(snapshot_s).alias("short_lived"), model.probability(F.col("pace")).alias("p")
    )
