"""Population reports: caseload, coverage periods, residence status transitions and household networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    lit,
    when,
)

from almoner.entities import HOUSEHOLD_NO, MEMBERSHIP, PERSON_NO
from almoner.operators.daily import period_deltas, compute_running_totals
from almoner.operators.frames import label_matches, union_all
from almoner.operators.graph import connected_components
from almoner.operators.joins import join_aggregate
from almoner.operators.periods import merge_periods
from almoner.plans.models import COVERAGE, PERMITS, Models
from almoner.plans.silver import END, START
from almoner.storage.scratch import ScratchFolder


def caseload(models: Models) -> DataFrame:
    """Count distinct persons by coverage type, and distinct households, for each calendar day.

    Running counts of each holder's open periods identify the days on which the holder enters or leaves a
    population. Only those changes are summed, so overlapping periods are not double-counted.
    """
    is_membership = col("source_couverture") == MEMBERSHIP.name
    is_person = col("kind") == "person"
    measures = {
        "memberships": is_membership.cast("int"),
        "permits": (~is_membership).cast("int"),
    }
    holder = when(is_person, col(PERSON_NO)).otherwise(col("reference_couverture"))
    daily_deltas = (
        models[COVERAGE]
        .where(col(PERSON_NO).isNotNull() & (col(START) <= col(END)))
        .transform(
            label_matches, {"person": lit(True), "household": is_membership}, "kind"
        )
        .select(
            "kind",
            holder.alias("holder"),
            period_deltas(col(START), col(END), measures),
        )
        .dropna(subset=["holder"])
        .groupBy("kind", "holder", "day")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    holder_window = Window.partitionBy("kind", "holder").orderBy("day")
    running_counts = daily_deltas.withColumns(
        {f"open_{name}": F.sum(name).over(holder_window) for name in measures}
    )
    after = _population_conditions(
        is_person, *[col(f"open_{name}") > 0 for name in measures]
    )
    before = _population_conditions(
        is_person, *[col(f"open_{name}") > col(name) for name in measures]
    )
    population_deltas = running_counts.select(
        "day",
        *[
            (after[name].cast("int") - before[name].cast("int")).alias(name)
            for name in after
        ],
    )
    return compute_running_totals(
        population_deltas, *models.calendar_span
    ).withColumnRenamed("day", "date_jour")


def _population_conditions(
    is_person: Column, has_membership: Column, has_permit: Column
) -> dict[str, Column]:
    return {
        "n_covered": is_person & (has_membership | has_permit),
        "n_membership_only": is_person & has_membership & ~has_permit,
        "n_permit_only": is_person & ~has_membership & has_permit,
        "n_both": is_person & has_membership & has_permit,
        "n_households": ~is_person & has_membership,
    }


def spells_of_cover(models: Models) -> DataFrame:
    """Merge each person's coverage into continuous periods and report the gaps between them."""
    return merge_periods(models[COVERAGE], PERSON_NO, START, END)


def status_transitions(models: Models) -> DataFrame:
    """Count transitions between valid permit codes, by whether the permits overlap, are contiguous or have a gap.

    A person has at most one current permit per start date and code, which bounds the window partition size.
    """
    person_window = Window.partitionBy(PERSON_NO).orderBy(START, "permis")
    gap = col("gap")
    return (
        models[PERMITS]
        .where("is_permis_valide")
        .dropna(subset=[PERSON_NO, START])
        .withColumn("from_permis", lag("permis").over(person_window))
        .withColumn("gap", datediff(START, lag(END).over(person_window)) - 1)
        .dropna(subset=["from_permis"])
        .groupBy("from_permis", col("permis").alias("to_permis"))
        .agg(
            count("*").alias("n_transitions"),
            count_distinct(PERSON_NO).alias("n_persons"),
            count_if(gap < 0).alias("n_overlapping"),
            count_if(gap == 0).alias("n_seamless"),
            count_if(gap > 0).alias("n_with_gap"),
            F.sum(greatest(gap, lit(0))).alias("gap_days"),
        )
    )


def _get_historical_members(models: Models) -> DataFrame:
    """Return all historical household-person pairs. Both are business key columns, so versions need no deduplication."""
    return (
        models[MEMBERSHIP.name]
        .select(HOUSEHOLD_NO, PERSON_NO)
        .dropna(subset=[HOUSEHOLD_NO])
    )


def largest_households(models: Models, top: int = 1) -> DataFrame:
    """Return the households with the most distinct historical members, breaking ties by lowest household number."""
    member_counts = (
        _get_historical_members(models)
        .groupBy(HOUSEHOLD_NO)
        .agg(count_distinct(PERSON_NO).alias("nb_membres"))
    )
    return member_counts.orderBy(desc("nb_membres"), HOUSEHOLD_NO).limit(top)


def household_networks(models: Models) -> DataFrame:
    """Group households into connected components, linked by shared members.

    Each person's households are linked only to their lowest-numbered one, where the person is also counted.
    This keeps the edge count linear in the number of memberships and makes network sizes simple sums.
    """
    scratch = ScratchFolder(models.spark)
    members = _get_historical_members(models).dropna()
    min_households = members.groupBy(PERSON_NO).agg(F.min(HOUSEHOLD_NO).alias("home"))
    edges = join_aggregate(members, min_households, [PERSON_NO]).select(
        col(HOUSEHOLD_NO).alias("src"), col("home").alias("dst")
    )
    components = connected_components(edges, scratch).withColumnRenamed(
        "node", HOUSEHOLD_NO
    )
    person_assignments = min_households.select(
        col("home").alias(HOUSEHOLD_NO), PERSON_NO
    )
    households = scratch.materialise(
        union_all([members.select(HOUSEHOLD_NO), person_assignments])
        .groupBy(HOUSEHOLD_NO)
        .agg(count(PERSON_NO).alias("residents"))
        .join(components, HOUSEHOLD_NO, "left")
        .select(
            HOUSEHOLD_NO,
            coalesce("component", HOUSEHOLD_NO).alias("network_id"),
            "residents",
        )
    )
    network_sizes = households.groupBy("network_id").agg(
        count("*").alias("n_households"), F.sum("residents").alias("n_persons")
    )
    return join_aggregate(households, network_sizes, ["network_id"]).select(
        HOUSEHOLD_NO, "network_id", "n_households", "n_persons"
    )
