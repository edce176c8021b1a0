"""Descriptions of the models, published in the catalog together with the data."""

from __future__ import annotations

from collections.abc import Iterable

from almoner.contract import Contract
from almoner.entities import ENTITIES, HOUSEHOLD_NO, PERSON_NO, to_ddl
from almoner.plans.models import (
    CALENDAR,
    COVERAGE,
    FACTS,
    GOLD,
    MEMBERSHIPS,
    MODELS,
    MONTHLY_PAYMENTS,
    MONTHLY_RENT,
    PAYMENTS,
    PERMITS,
    PERSONS,
    Models,
)
from almoner.plans.publish import publish_table, require_no_personal_columns
from almoner.storage.catalog import (
    CATALOG_MARK,
    Database,
    TableDescription,
    sync_table_parts,
)
from almoner.storage.table import PendingVersion, Table, commit
from almoner.storage.warehouse import Warehouse

_COMMON_COLUMN_DOCS = {
    "sk_id": "Stable key: MD5 of the business key.",
    "id": "Primary key in the source.",
    PERSON_NO: "Pseudonymous number of the person.",
    "_ingested_at": "When this version reached bronze, in UTC.",
    "_source_system": "The channel that delivered it.",
    "_batch_id": "The batch, or the single change, that delivered it.",
}
_PERIOD_COLUMN_DOCS = {
    "date_debut": "First day.",
    "date_fin": "Last day; null while the period is open.",
    "date_fin_normalisee": "Last day, or 9999-12-31 while the period is open.",
    "is_actif": "The period had not ended when the view was published.",
}
_PAYMENT_COLUMN_DOCS = {
    "type_prestation": "Kind of aid, as the source spells it.",
    "montant_prestation": "Amount in francs.",
    "date_debut_prestation": "First day of the period paid for.",
    "date_fin_prestation": "Last day of the period paid for.",
    "date_prestation": "Day of payment, on which cover, permit and premium age are judged.",
    "is_type_valide": "The data contract allows the type; null if there is no type.",
    "is_montant_suspect": "The amount exceeds the cap of its type.",
}

DESCRIPTIONS = {
    PERSONS: TableDescription(
        "The latest version of each person. Personal data is masked unless the publishing role may see it.",
        {
            **_COMMON_COLUMN_DOCS,
            "nom": "Surname; personal data.",
            "prenom": "First name; personal data.",
            "email": "Mail address; personal data.",
            "navs": "National id; personal data.",
            "date_naissance": "Day of birth.",
            "date_deces": "Day of death; null for the living.",
            "sexe_normalise": "The contract's label for the source's sex code.",
            "age_calcule": "Completed years when the view was published.",
            "is_dates_coherentes": "The days of birth and death are possible.",
            "is_navs_valide": "The national id is well formed, judged before masking.",
        },
    ),
    MEMBERSHIPS: TableDescription(
        "The latest version of each membership of a person in a household.",
        {
            **_COMMON_COLUMN_DOCS,
            **_PERIOD_COLUMN_DOCS,
            HOUSEHOLD_NO: "Number of the household.",
        },
    ),
    PERMITS: TableDescription(
        "The latest version of each residence permit, valid or not.",
        {
            **_COMMON_COLUMN_DOCS,
            **_PERIOD_COLUMN_DOCS,
            "permis": "The permit's code.",
            "is_permis_valide": "The contract lists the code.",
        },
    ),
    PAYMENTS: TableDescription(
        "The latest version of each payment.",
        {**_COMMON_COLUMN_DOCS, **_PAYMENT_COLUMN_DOCS},
    ),
    COVERAGE: TableDescription(
        "The periods in which a household or a valid permit covers a person, as of the last build.",
        {
            **_COMMON_COLUMN_DOCS,
            **_PERIOD_COLUMN_DOCS,
            "source_couverture": "What gives the cover: dossier or permis.",
            "reference_couverture": "Number of the household, or code of the permit.",
        },
    ),
    FACTS: TableDescription(
        "One row per payment, with its household, its daily cost and a flag for each compliance rule.",
        {
            "pk_prestation": "Stable key: MD5 of the payment id and the payee.",
            PERSON_NO: "Pseudonymous number of the payee.",
            **_PAYMENT_COLUMN_DOCS,
            HOUSEHOLD_NO: "The payee's household on the day of payment; of several, the one joined last.",
            "montant_par_jour": "Amount per day of the period paid for, rounded to the cent.",
            "is_conforme_couverture": "The payee had a household or a valid permit on the day of payment.",
            "is_alerte_senior": "Maintenance allowance to someone who has reached pension age by the build date.",
            "is_alerte_lamal_age": "Health premium to someone outside its age band on the day of payment.",
            "is_verse_apres_deces": "Paid after the payee's death.",
            "is_migrant_sans_permis": "Aid reserved for migrants, paid without a valid permit.",
        },
    ),
    MONTHLY_PAYMENTS: TableDescription(
        "Payments per payee and month, to find totals above the monthly cap.",
        {
            PERSON_NO: "Pseudonymous number of the payee.",
            "mois": "First day of the month of payment.",
            "total_mensuel": "Sum in francs of the payments of all types, unlawful ones included.",
            "nb_versements": "Number of payments.",
            "is_plafond_mensuel_depasse": "The total exceeds the monthly cap.",
            "mnt_*": "Sum in francs of the payments of the type in the column's name.",
        },
    ),
    MONTHLY_RENT: TableDescription(
        "Rent per household and month, to find households that were paid rent more than once.",
        {
            HOUSEHOLD_NO: "Number of the household.",
            "mois": "First day of the month of payment.",
            "nb_loyers_du_mois": "Rent payments to any member in that month.",
            "total_loyer": "Their sum in francs.",
            "is_doublon_loyer": "More than one rent was paid.",
        },
    ),
    CALENDAR: TableDescription(
        "One row per day from the start of activity to the build date.",
        {
            "date_jour": "The day.",
            "annee": "Its year.",
            "trimestre": "Its quarter, from 1 to 4.",
            "mois": "Its month, from 1 to 12.",
            "nom_mois": "Name of the month in the office's language.",
            "jour_semaine_iso": "Day of the week, from 1 for Monday to 7 for Sunday.",
            "is_weekend": "The day is a Saturday or a Sunday.",
            "premier_jour_mois": "First day of the month, on which the monthly tables join.",
        },
    ),
}


def register_gold(
    warehouse: Warehouse, contract: Contract, database_name: str
) -> Database:
    """Register the current version of every published gold table in the catalog and verify it exposes no PII columns."""
    database = Database(warehouse.spark, database_name).create(
        f"{warehouse.root}/catalog"
    )
    for name in GOLD:
        if (table := warehouse.table("gold", name)).exists():
            _register_table(database, table)
            require_no_personal_columns(
                name, warehouse.spark.table(database.qualified(name)), contract
            )
    return database


def register_silver(
    models: Models, warehouse: Warehouse, database_name: str, bronze_database_name: str
) -> Database:
    """Register the four silver views, masked for the role of ``models``, and the coverage table if it exists.

    The views read the bronze tables through ``bronze_database_name``, which is synced on every later bronze commit.
    That database exposes PII, so grant access only to roles that are allowed to read bronze.
    """
    bronze_database = Database(warehouse.spark, bronze_database_name).create(
        f"{warehouse.root}/catalog"
    )
    database = Database(warehouse.spark, database_name).create(
        f"{warehouse.root}/catalog"
    )
    for name, model in MODELS.items():
        if model.view:
            source_table = _enable_catalog_sync(
                bronze_database, warehouse.table("bronze", model.inputs[0])
            )
            database.register_view(
                name,
                model.view(models).sql(warehouse.spark, source_table),
                DESCRIPTIONS[name],
            )
    if (coverage := warehouse.table("silver", COVERAGE)).exists():
        _register_table(database, coverage)
    return database


def _register_table(database: Database, table: Table) -> None:
    """Register a single-directory table directly, or a partitioned table as a view over all its directories."""
    manifest = table.manifest()
    description = DESCRIPTIONS[table.name]
    if len(manifest.parts) == 1:
        database.register(table.name, *manifest.parts, manifest.schema, description)
        return
    parts_table = f"{table.name}_parts"
    database.register_parts(
        parts_table, f"{table.path}/catalog", manifest.schema.toNullable().toDDL()
    )
    sync_table_parts(table.spark, database.qualified(parts_table), manifest.parts)
    database.register_view(
        table.name,
        f"SELECT * EXCEPT (part) FROM {database.qualified(parts_table)}",
        description,
    )


def _enable_catalog_sync(database: Database, table: Table) -> str:
    """Register a catalog table that is synced on every commit to a bronze table, and return its qualified name."""
    database.register_parts(
        table.name, f"{table.path}/catalog", to_ddl(ENTITIES[table.name].bronze_columns)
    )
    commit(
        [PendingVersion(table, table.manifest())],
        {CATALOG_MARK: database.qualified(table.name)},
    )
    return database.qualified(table.name)


def publish_and_register(
    models: Models, warehouse: Warehouse, database_name: str, table_names: Iterable[str]
) -> Database:
    """Rebuild the given gold tables in order and register them in the catalog."""
    for name in table_names:
        models = models.using({name: publish_table(models, name, warehouse)})
    return register_gold(warehouse, models.contract, database_name)
