"""Cross-row data quality queries: overlapping periods, duplicates, orphan keys, shared IDs and row loss."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from almoner.entities import ENTITIES, HOUSEHOLD_NO, PERSON, PERSON_NO, Entity
from almoner.functions.values import (
    life_dates_error,
    in_domain,
    null_to_false,
    matches_format,
)
from almoner.operators.frames import union_with_labels, union_all
from almoner.operators.joins import join_aggregate, find_orphan_keys
from almoner.operators.periods import find_overlapping_pairs
from almoner.operators.sieve import KeyFilter, is_large
from almoner.plans.models import MEMBERSHIPS, PAYMENTS, PERMITS, Models
from almoner.plans.silver import END, START, get_current_rows


def overlapping_memberships(models: Models) -> DataFrame:
    """Return pairs (a, b) of a person's memberships where b starts later than a, while a is still active."""
    return _find_overlaps(models[MEMBERSHIPS], HOUSEHOLD_NO, shown_as="dossier")


def overlapping_permits(models: Models) -> DataFrame:
    """Return pairs of a person's permits, valid or not, where one starts while an earlier one is still active."""
    return _find_overlaps(models[PERMITS], "permis", shown_as="permis")


def _find_overlaps(periods: DataFrame, label_column: str, shown_as: str) -> DataFrame:
    pairs = find_overlapping_pairs(
        periods.select(PERSON_NO, label_column, START, END), PERSON_NO, START, END
    )
    columns = {}
    for side in "ab":
        columns[f"{shown_as}_{side}"] = col(side)[label_column]
        columns[f"periode_{side}_debut"] = col(side)[START]
        columns[f"periode_{side}_fin"] = col(side)[END]
    return pairs.withColumns(columns).drop("a", "b")


def find_simultaneous_starts(periods: DataFrame) -> DataFrame:
    """Find start dates shared by multiple periods of a person. The overlap rule does not detect these overlaps."""
    valid_periods = periods.where(col(PERSON_NO).isNotNull() & (col(START) <= col(END)))
    return (
        valid_periods.groupBy(PERSON_NO, START)
        .agg(count("*").alias("n_periods"))
        .where(col("n_periods") > 1)
    )


def orphan_payees(models: Models) -> DataFrame:
    """Return payees missing from the person register. Any record version is a match, so bronze is sufficient."""
    payment_count = F.sum("nb_versements").alias("nb_prestations_orphelines")
    return find_orphan_keys(
        models.payee_tallies(), models[PERSON.name], PERSON_NO, payment_count
    )


def repeated_allowances(models: Models) -> DataFrame:
    """Return payee-months with multiple maintenance allowances. Large inputs are prefiltered to likely duplicates."""
    keys = [PERSON_NO, "mois"]
    allowance_count = col("nb_forfaits")
    payee_counts = models.payee_tallies().where(allowance_count > 0)
    if is_large(payee_counts):
        # Emit rows with multiple allowances twice so that the filter detects their keys as duplicates.
        copies = explode(when(allowance_count > 1, lit([1, 2])).otherwise(lit([1])))
        payee_counts = KeyFilter.of_repeats(
            payee_counts.select(*keys, copies), keys
        ).candidates(payee_counts)
    return (
        payee_counts.groupBy(*keys)
        .agg(F.sum(allowance_count).alias("nb_forfaits"))
        .where(allowance_count > 1)
    )


def reconcile_counts(
    bronze: DataFrame, gold: DataFrame, tolerance: Decimal, symmetric: bool = False
) -> DataFrame:
    """Compare row counts in one row. Status is ``error`` if the loss (or gain, if ``symmetric``) exceeds tolerance."""
    row_markers = union_all(
        [bronze.select(lit(1).alias("bronze")), gold.select(lit(1).alias("gold"))]
    )
    counts = row_markers.agg(
        count("bronze").alias("nb_bronze"), count("gold").alias("nb_gold")
    )
    row_loss = col("nb_bronze") - col("nb_gold")
    exceeds_tolerance = (F.abs(row_loss) if symmetric else row_loss) > col(
        "nb_bronze"
    ) * lit(tolerance)
    return counts.withColumns(
        {
            "lignes_perdues": row_loss,
            "loss_ratio": try_divide(row_loss, col("nb_bronze")),
            "status": when(exceeds_tolerance, "error").otherwise("pass"),
        }
    )


def delivery_breakdown(models: Models) -> DataFrame:
    """Break down each table's bronze-to-silver row count difference, to debug a failed reconciliation.

    Each row is a duplicate within a batch, a redelivery of known values, a superseded version, or current.
    """
    return union_with_labels(
        {
            name: _count_breakdown(models[name], entity)
            for name, entity in ENTITIES.items()
        },
        "table_name",
    )


def _count_breakdown(bronze: DataFrame, entity: Entity) -> DataFrame:
    n_rows, n_deliveries, n_versions = (
        zeroifnull(F.sum(name)) for name in ("rows", "deliveries", "versions")
    )
    return (
        bronze.groupBy(*entity.columns, "_batch_id")
        .agg(count("*").alias("rows"))
        .groupBy(*entity.columns)
        .agg(n_rows.alias("rows"), count("*").alias("deliveries"))
        .groupBy(*entity.business_key)
        .agg(
            n_rows.alias("rows"),
            n_deliveries.alias("deliveries"),
            count("*").alias("versions"),
        )
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - n_deliveries).alias("n_copies"),
            (n_deliveries - n_versions).alias("n_redelivered"),
            (n_versions - count("*")).alias("n_superseded"),
            count("*").alias("n_current"),
        )
    )


def find_out_of_domain_values(models: Models) -> DataFrame:
    """Return one row per permit with an unknown code and per payment with an unknown type."""
    domain_rules = (
        ("RG_09", PERMITS, "permis", models.contract.permit_codes),
        ("RG_10", PAYMENTS, "type_prestation", models.contract.payment_types),
    )
    return union_all(
        models[table]
        .where(~in_domain(col(column), domain))
        .select(
            lit(rule).alias("regle"),
            col("id").cast("string"),
            PERSON_NO,
            col(column).alias("valeur_hors_domaine"),
        )
        for rule, table, column, domain in domain_rules
    )


def identity_faults(models: Models) -> DataFrame:
    """Return persons with invalid birth or death dates or an invalid national ID, with the reason but no PII."""
    contract = models.contract
    national_id = col("navs")
    is_well_formed = matches_format(national_id, contract.national_id_pattern)
    reasons = {
        "RG_06": life_dates_error(
            col("date_naissance"),
            col("date_deces"),
            contract.earliest_birth,
            models.as_of,
        ),
        "RG_28": when(national_id.isNull(), "missing").when(
            ~is_well_formed, "malformed"
        ),
    }
    rule_results = [
        struct(lit(rule).alias("regle"), reason.alias("reason"))
        for rule, reason in reasons.items()
    ]
    persons = get_current_rows(models[PERSON.name], PERSON)
    return persons.select(PERSON_NO, "id", inline(array(*rule_results))).dropna(
        subset=["reason"]
    )


def shared_national_ids(models: Models) -> DataFrame:
    """Return persons sharing a well-formed national ID. Groups are keyed by their lowest person number, not the ID."""
    persons = (
        get_current_rows(models[PERSON.name].dropna(subset=[PERSON_NO]), PERSON)
        .where(matches_format(col("navs"), models.contract.national_id_pattern))
        .select(PERSON_NO, "navs", "date_naissance")
    )
    birth_date = col("date_naissance")
    id_groups = persons.groupBy("navs").agg(
        F.min(PERSON_NO).alias("group_first"),
        count("*").alias("group_size"),
        null_to_false(
            every(birth_date.isNotNull()) & (F.min(birth_date) == F.max(birth_date))
        ).alias("same_birth"),
    )
    duplicate_ids = id_groups.where(col("group_size") > 1)
    return join_aggregate(persons, duplicate_ids, ["navs"]).select(
        PERSON_NO, "group_first", "group_size", "same_birth"
    )
