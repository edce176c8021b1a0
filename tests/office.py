"""Two synthetic office datasets: one that passes every business rule and one that violates each of them."""

from __future__ import annotations

from tests.support import make_membership, make_payment, make_permit, make_person

ALLOWANCE = "FORFAIT_ENTRETIEN"
RENT = "LOYER"
PREMIUM = "PRIME_LAMAL"
EMERGENCY = "AIDE_URGENCE"
GOODS = "AIDE_MATERIELLE"

# Boundary cases: each row is at the limit of a rule without violating it.
VALID_TABLES = {
    "individu": [
        make_person("adult", navs="mistyped", at="2024-01-01"),
        make_person("adult"),
        make_person("partner", born=None),
        make_person("youth", born="2007-03-10"),
        make_person("senior", born="1961-10-01"),
        make_person("almost senior", born="1961-10-02"),
        make_person("deceased", born="1900-01-01", died="2025-06-10"),
        make_person("migrant"),
    ],
    "dossier": [
        make_membership("adult", "H1", "2020-01-01", "2024-06-30"),
        make_membership("adult", "H2", "2024-07-01"),
        make_membership("partner", "H2", "2024-07-01"),
        make_membership("youth", "H2", "2024-07-01"),
        make_membership("senior", "H3", "2020-01-01"),
        make_membership("almost senior", "H3", "2020-01-01"),
        make_membership("deceased", "H4", "2020-01-01"),
    ],
    "permis": [
        make_permit("migrant", "N", "2021-01-01", "2022-03-14"),
        make_permit("migrant", "F", "2022-03-15", "2025-12-31"),
        make_permit("partner", "C", "2015-01-01"),
    ],
    "prestation": [
        make_payment("allowance at cap", "adult", ALLOWANCE, 1800, "2025-01-31"),
        make_payment("allowance next day", "adult", ALLOWANCE, 900, "2025-02-01"),
        make_payment("rent at cap", "adult", RENT, 2500, "2025-01-05"),
        make_payment("month at cap", "adult", GOODS, 700, "2025-01-06"),
        make_payment("rent next month", "partner", RENT, 1200, "2025-02-05"),
        make_payment("one cent", "partner", GOODS, "0.01", "2025-02-06"),
        make_payment("premium on birthday", "youth", PREMIUM, 300, "2025-03-10"),
        make_payment("goods to senior", "senior", GOODS, 50, "2025-03-01"),
        make_payment("allowance at 64", "almost senior", ALLOWANCE, 900, "2025-03-01"),
        make_payment("day of death", "deceased", GOODS, 50, "2025-06-10"),
        make_payment("emergency", "migrant", EMERGENCY, 100, "2025-12-01"),
        make_payment("last day of permit", "migrant", EMERGENCY, 100, "2025-12-31"),
    ],
}

_INVALID_ROWS = {
    "individu": [
        make_person("unborn", born="2026-10-02"),
        make_person("bad id", navs="756.0000.0000.00\n"),
    ],
    "dossier": [make_membership("senior", "H5", "2026-01-01")],
    "permis": [
        make_permit("migrant", "Z", "2026-01-01"),
        make_permit("partner", "B", "2020-01-01"),
    ],
    "prestation": [
        make_payment("unknown type", "adult", "loyer", 10, "2025-04-01"),
        make_payment("zero", "adult", GOODS, 0, "2025-04-02"),
        make_payment("above cap", "adult", RENT, "2500.01", "2025-04-03"),
        make_payment("second allowance", "adult", ALLOWANCE, 900, "2025-02-28"),
        make_payment("second rent", "adult", RENT, 1200, "2025-02-20"),
        make_payment("month above cap", "adult", GOODS, "0.01", "2025-01-07"),
        make_payment("permit expired", "migrant", GOODS, 10, "2026-01-01"),
        make_payment("allowance to senior", "senior", ALLOWANCE, 900, "2025-03-01"),
        make_payment("unknown payee", "stranger", GOODS, 10, "2025-03-01"),
        make_payment("premium at 17", "youth", PREMIUM, 300, "2025-03-09"),
        make_payment("after death", "deceased", GOODS, 50, "2025-06-11"),
        make_payment("no permit", "youth", EMERGENCY, 50, "2025-05-01"),
    ],
}

TABLES_WITH_INVALID_ROWS = {
    table: rows + _INVALID_ROWS[table] for table, rows in VALID_TABLES.items()
}
