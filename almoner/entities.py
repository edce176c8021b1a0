"""Schemas, business keys and version ordering for the four bronze entities."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

PERSON_NO = "numero_individu"
HOUSEHOLD_NO = "numero_dossier"
AMOUNT_TYPE = "decimal(12,2)"

INGESTION_METADATA = {
    "_ingested_at": "timestamp_ntz",
    "_source_system": "string",
    "_batch_id": "string",
}

# Sort columns for a source row ingested more than once; the highest values mark the latest version.
INGESTION_ORDER = ("_ingested_at", "_batch_id")

# Optional bronze column that breaks ties on ingestion time, taking precedence over the batch ID.
TIE_BREAK = "_tie_break"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Entity:
    """A source table and its append-only bronze copy, which stores a row each time a record is ingested."""

    name: str
    columns: Mapping[str, str]
    business_key: tuple[str, ...]

    @property
    def bronze_columns(self) -> dict[str, str]:
        """The source columns followed by the ingestion metadata columns."""
        return {**self.columns, **INGESTION_METADATA}

    @property
    def version_order(self) -> tuple[str, ...]:
        """Columns that define a total order within a business key. The highest values mark the current row."""
        return tuple(
            name
            for name in ("_ingested_at", "id", "_batch_id")
            if name not in self.business_key
        )

    @property
    def topic(self) -> str:
        """The change feed topic for this entity."""
        return f"src.{self.name}"


PERSON = Entity(
    "individu",
    {
        "id": "bigint",
        PERSON_NO: "string",
        "nom": "string",
        "prenom": "string",
        "email": "string",
        "navs": "string",
        "sexe": "string",
        "date_naissance": "date",
        "date_deces": "date",
    },
    business_key=(PERSON_NO,),
)

MEMBERSHIP = Entity(
    "dossier",
    {
        "id": "bigint",
        HOUSEHOLD_NO: "string",
        PERSON_NO: "string",
        "date_debut": "date",
        "date_fin": "date",
    },
    business_key=(HOUSEHOLD_NO, PERSON_NO, "date_debut"),
)

PERMIT = Entity(
    "permis",
    {
        "id": "bigint",
        PERSON_NO: "string",
        "permis": "string",
        "date_debut": "date",
        "date_fin": "date",
    },
    business_key=(PERSON_NO, "permis", "date_debut"),
)

PAYMENT = Entity(
    "prestation",
    {
        "id": "string",
        PERSON_NO: "string",
        "type_prestation": "string",
        "montant_prestation": AMOUNT_TYPE,
        "date_debut_prestation": "date",
        "date_fin_prestation": "date",
        "date_prestation": "date",
    },
    business_key=("id",),
)

ENTITIES = {entity.name: entity for entity in (PERSON, MEMBERSHIP, PERMIT, PAYMENT)}
