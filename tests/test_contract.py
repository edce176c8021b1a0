from decimal import Decimal

import pytest

from almoner import Contract, ContractError


def test_contract_file_overrides_only_specified_entries(tmp_path):
    override_path = tmp_path / "edit.toml"
    override_path.write_text("caps = { LOYER = 2800.05 }\nsenior_age = 67\n")
    contract = Contract.load(override_path)
    assert contract.caps == {"LOYER": Decimal("2800.05")}
    assert contract.senior_age == 67
    assert contract.permit_codes == Contract.load().permit_codes


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ("seniour_age = 67", "unknown contract entries: seniour_age"),
        ("premium_ages = [25, 18]", "premium_ages"),
        ("warn_after_hours = 100", "warn_after_hours"),
        ("tolerated_loss = 10", "tolerated_loss"),
        ('payment_types = ["LOYER", "LOYER"]', "twice"),
    ],
)
def test_rejects_invalid_contract(tmp_path, entry, complaint):
    override_path = tmp_path / "edit.toml"
    override_path.write_text(entry)
    with pytest.raises(ContractError, match=complaint):
        Contract.load(override_path)


@pytest.mark.parametrize(
    ("role", "exposed"), [("dpo", True), ("DPO", False), ("dpo ", False), (None, False)]
)
def test_pii_access_requires_exact_role_match(role, exposed):
    assert Contract.load().exposes_personal_data(role) is exposed
