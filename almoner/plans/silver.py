"""Silver layer: one current row per business key, with a surrogate key and validity flags. Invalid rows are
flagged rather than dropped, so that they can be counted and corrected at the source.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from almoner.contract import Contract
from almoner.entities import (
    HOUSEHOLD_NO,
    MEMBERSHIP,
    PAYMENT,
    PERMIT,
    PERSON,
    PERSON_NO,
    INGESTION_METADATA,
    TIE_BREAK,
    Entity,
    to_ddl,
)
from almoner.functions.dates import fill_open_end, completed_years, is_active
from almoner.functions.keys import surrogate_key
from almoner.functions.values import (
    life_dates_error,
    in_domain,
    lookup,
    matches_format,
    exceeds_cap,
)
from almoner.operators.dedup import deduplicate_sparse
from almoner.operators.frames import get_projection_sql, create_small_df

# Start and end columns of a membership, permit or coverage period, with open end dates filled in.
START, END = "date_debut", "date_fin_normalisee"


def get_current_rows(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate by business key, keeping the entire latest row."""
    *leading_columns, last_column = entity.version_order
    tie_break = [TIE_BREAK] if TIE_BREAK in bronze_df.columns else []
    return deduplicate_sparse(
        bronze_df, entity.business_key, [*leading_columns, *tie_break, last_column]
    )


@dataclass(frozen=True)
class View:
    """A silver view that projects ``columns`` from an entity's current rows, as a DataFrame or as SQL."""

    entity: Entity
    columns: Mapping[str, Column]

    @classmethod
    def standard(
        cls,
        entity: Entity,
        derived_columns: Mapping[str, Column],
        without: Collection[str] = (),
    ) -> View:
        """Build a view with a surrogate key, the source columns, ``derived_columns`` and ingestion metadata."""
        source_columns = {
            name: col(name) for name in entity.columns if name not in without
        }
        metadata_columns = {name: col(name) for name in INGESTION_METADATA}
        return cls(
            entity,
            {
                "sk_id": surrogate_key(*entity.business_key),
                **source_columns,
                **derived_columns,
                **metadata_columns,
            },
        )

    def over(self, bronze_df: DataFrame) -> DataFrame:
        """Apply the view to a bronze DataFrame."""
        return get_current_rows(bronze_df, self.entity).select(
            *[expr.alias(name) for name, expr in self.columns.items()]
        )

    def sql(self, spark: SparkSession, bronze_table: str) -> str:
        """Return the view as a SQL query over ``bronze_table``, so that it can be stored in a catalog."""
        select_exprs = get_projection_sql(
            self.over(create_small_df(spark, [], to_ddl(self.entity.bronze_columns)))
        )
        partition_by = ", ".join(self.entity.business_key)
        order_columns = self.entity.version_order
        order_by = ", ".join(f"{name} DESC NULLS FIRST" for name in order_columns)
        row_number = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        )
        return f"SELECT {', '.join(select_exprs)} FROM (SELECT *, {row_number} AS _place FROM {bronze_table}) WHERE _place = 1"


def mask_personal_data(
    df: DataFrame, contract: Contract, role: str | None
) -> DataFrame:
    """Mask PII columns, including null values, unless ``role`` is allowed to see them.

    The mask is a literal, so Spark prunes the original columns unless another expression needs them.
    """
    return df.withColumns(
        {
            name: mask
            for name, mask in _mask_expressions(contract, role).items()
            if name in df.columns
        }
    )


def _mask_expressions(contract: Contract, role: str | None) -> dict[str, Column]:
    masked_columns = (
        () if contract.exposes_personal_data(role) else contract.personal_columns
    )
    return dict.fromkeys(masked_columns, lit(contract.mask))


def persons_view(contract: Contract, as_of: date, role: str | None) -> View:
    """Return the view of current persons, masked for ``role``. Flags are computed from the unmasked values."""
    birth_date = col("date_naissance")
    death_date = col("date_deces")
    derived_columns = {
        "sexe_normalise": lookup(
            col("sexe"), contract.sex_labels, contract.unknown_sex_label
        ),
        "age_calcule": completed_years(birth_date, lit(as_of)),
        "is_dates_coherentes": life_dates_error(
            birth_date, death_date, contract.earliest_birth, as_of
        ).isNull(),
        "is_navs_valide": matches_format(col("navs"), contract.national_id_pattern),
    }
    unmasked_view = View.standard(PERSON, derived_columns, without=["sexe"])
    masks = _mask_expressions(contract, role)
    return View(
        PERSON,
        {name: masks.get(name, expr) for name, expr in unmasked_view.columns.items()},
    )


def _period_columns(as_of: date) -> dict[str, Column]:
    return {
        END: fill_open_end(col("date_fin")),
        "is_actif": is_active(col("date_fin"), as_of),
    }


def memberships_view(as_of: date) -> View:
    """Return the view of current household memberships."""
    return View.standard(MEMBERSHIP, _period_columns(as_of))


def permits_view(contract: Contract, as_of: date) -> View:
    """Return the view of current residence permits, including invalid ones."""
    is_valid = in_domain(col("permis"), contract.permit_codes)
    return View.standard(
        PERMIT, {**_period_columns(as_of), "is_permis_valide": is_valid}
    )


def payment_flags(contract: Contract) -> dict[str, Column]:
    """Return the flags that depend only on the payment's own columns."""
    payment_type = col("type_prestation")
    return {
        "is_type_valide": in_domain(payment_type, contract.payment_types),
        "is_montant_suspect": exceeds_cap(
            payment_type, col("montant_prestation"), contract.caps
        ),
    }


def payments_view(contract: Contract) -> View:
    """Return the view of current payments."""
    return View.standard(PAYMENT, payment_flags(contract))


def build_coverage(
    current_memberships: DataFrame, current_permits: DataFrame
) -> DataFrame:
    """Return each person's coverage periods from household memberships and valid permits. Overlaps are not merged."""

    def select_periods(df: DataFrame, entity: Entity, reference_col: str) -> DataFrame:
        source = lit(entity.name).alias("source_couverture")
        return df.select(
            PERSON_NO,
            source,
            col(reference_col).alias("reference_couverture"),
            START,
            END,
        )

    valid_permits = current_permits.where("is_permis_valide")
    return select_periods(current_memberships, MEMBERSHIP, HOUSEHOLD_NO).union(
        select_periods(valid_permits, PERMIT, "permis")
    )
