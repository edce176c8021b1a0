"""The data contract: accepted values, caps, age limits and thresholds, separate from the code that enforces them."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import date
from decimal import Decimal
from importlib import resources
from pathlib import Path


class ContractError(ValueError):
    """Raised when the contract is invalid or a table violates it."""


@dataclass(frozen=True)
class Contract:
    """Business rule parameters. See ``contract.toml`` for the defaults and a description of each setting."""

    permit_codes: Sequence[str]
    only_valid_permits_overlap: bool
    payment_types: Sequence[str]
    migrant_types: Sequence[str]
    allowance_type: str
    rent_type: str
    premium_type: str
    advance_type: str
    caps: Mapping[str, Decimal | int]
    monthly_cap: Decimal | int
    premium_ages: Sequence[int]
    senior_age: int
    advance_follow_up_months: int
    earliest_birth: date
    national_id_pattern: str
    sex_labels: Mapping[str, str]
    unknown_sex_label: str
    personal_columns: Sequence[str]
    authorised_roles: Sequence[str]
    default_role: str
    mask: str
    retention_years: int
    erasure_deadline_days: int
    activity_start: date
    month_names: Sequence[str]
    minimum_rows: Mapping[str, int]
    warn_after_hours: int
    error_after_hours: int
    tolerated_loss: Decimal

    def __post_init__(self) -> None:
        violations = {
            "payment_types lists a type twice": len(set(self.payment_types))
            != len(self.payment_types),
            "premium_ages must be [youngest, oldest]": (
                len(self.premium_ages) != 2
                or self.premium_ages[0] > self.premium_ages[1]
            ),
            "month_names must list twelve months": len(self.month_names) != 12,
            "warn_after_hours exceeds error_after_hours": self.warn_after_hours
            > self.error_after_hours,
            "tolerated_loss must lie between 0 and 1": not 0
            <= self.tolerated_loss
            <= 1,
        }
        if any(violations.values()):
            raise ContractError(
                "; ".join(
                    message for message, violated in violations.items() if violated
                )
            )

    @classmethod
    def load(cls, path: str | Path | None = None) -> Contract:
        """Load the default contract, overriding top-level keys with those in the TOML file at ``path``."""
        config = _parse(
            resources.files(__package__).joinpath("contract.toml").read_text("utf-8")
        )
        if path is not None:
            config |= _parse(Path(path).read_text("utf-8"))
        if unknown_keys := sorted(
            config.keys() - {field.name for field in fields(cls)}
        ):
            raise ContractError(f"unknown contract entries: {', '.join(unknown_keys)}")
        return cls(**config)

    def exposes_personal_data(self, role: str | None) -> bool:
        """Return whether ``role`` can read PII columns unmasked."""
        return role in self.authorised_roles


def _parse(text: str) -> dict:
    return tomllib.loads(text, parse_float=Decimal)
