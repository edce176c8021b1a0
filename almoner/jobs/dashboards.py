"""Management dashboard jobs: spending, the beneficiary population and the impact of proposed contract changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs.context import open_models
from almoner.reports import estimates, population, proposals, spending
from almoner.sources.dataset import Dataset
from almoner.storage.warehouse import Warehouse


def kpi_by_type_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, payee count and total amount per month and payment type."""
    return spending.totals_by_type(open_models(spark, data_dir))


def coverage_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's payments covered by a membership or a valid permit."""
    return spending.coverage_rate(open_models(spark, data_dir))


def person_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per person, zero-filling missing months between payments."""
    return spending.heat_map(open_models(spark, data_dir))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the totals by month, quarter, year and overall, per type and for all types."""
    return Warehouse.temporary(spark).store(
        "gold", "spend_rollup", spending.rollup(open_models(spark, data_dir))
    )


def daily_accrued_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accrued cost per calendar day, prorating each payment over the days it covers."""
    return spending.accrued_cost(open_models(spark, data_dir))


def payment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with the payments made on each day."""
    return spending.payment_calendar(open_models(spark, data_dir))


def approx_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly payee sketches and use them to estimate the distinct payee count for every period."""
    sketches = estimates.build_monthly_payee_sketches(open_models(spark, data_dir))
    return estimates.estimate_distinct_payees(
        Warehouse.temporary(spark).store("gold", "payee_sketches", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of payment amounts per type and year."""
    return estimates.amount_quantiles(open_models(spark, data_dir))


def daily_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of covered persons and households per calendar day."""
    return population.caseload(open_models(spark, data_dir))


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's continuous coverage periods and the gaps between them."""
    return population.spells_of_cover(open_models(spark, data_dir))


def permit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions between residence statuses, with the resulting gaps and overlaps."""
    return population.status_transitions(open_models(spark, data_dir))


def largest_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household with the most members."""
    return population.largest_households(open_models(spark, data_dir))


def household_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group households into connected components linked by shared members."""
    return population.household_networks(open_models(spark, data_dir))


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the impact of each proposed contract version on existing payments."""
    return proposals.assess_contract_impact(
        open_models(spark, data_dir), Dataset(spark, data_dir).read("contract_types")
    )


def contract_driven_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly pivot table for each contract version and profile its amount columns."""
    versions = Dataset(spark, data_dir).read("contract_types")
    return proposals.write_pivots(
        open_models(spark, data_dir), versions, Warehouse.temporary(spark)
    )
