"""Test jobs that modify stored tables: snapshots, incremental loads, rollbacks, erasure and access logging."""

from almoner import Run
from almoner.governance import access
from almoner.operators.frames import create_small_df
from almoner.plans.permit_history import history_table, take_snapshot
from almoner.sources.dataset import SCHEMAS
from tests.support import (
    CONTRACT,
    NOW,
    to_multiset,
    day,
    make_models,
)

JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")


def test_access_log_is_append_only(spark, warehouse):
    def log_events(*events):
        access.log_reported_runs(
            warehouse, create_small_df(spark, events, SCHEMAS["run_events"]), CONTRACT
        )

    node = {"node": "model.x", "status": None, "depends_on": None}
    log_events(
        ("1", NOW, "build", "dpo", [node, node, None]), ("2", NOW, "test", None, None)
    )
    log_events(("1", NOW, "build", "rewritten", []), ("3", NOW, "test", " dpo", []))
    access.read_persons(
        make_models(spark, role="auditeur"), warehouse, Run("read", NOW, id="4")
    )

    log_df = access.access_log_table(warehouse).read().drop("executed_at", "commande")
    expected = [
        ("1", "dpo", True, 3),
        ("2", None, False, 0),
        ("3", " dpo", False, 0),
        ("4", "auditeur", True, 1),
    ]
    assert to_multiset(log_df) == to_multiset(expected)
