"""Physical plans: no cartesian products, no row-at-a-time Python, filters reach the scan."""

import contextlib
import io

import pytest

from fleetledger.plans import device_api, ledger, registry, telemetry

QUERIES = [telemetry.current_capability_state, telemetry.ingest_readings, telemetry.decode_readings,
           ledger.deposits, ledger.wallet_statements, device_api.patch_devices, registry.register_discoveries,
           registry.detect_offline, registry.find_orphans, telemetry.expire_events]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_row_python(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_retention_cutoff_pushed_into_scan(spark, sf0001):
    plan = _plan(telemetry.expire_commands(spark, sf0001))
    assert "PushedFilters" in plan and "created_at" in plan


def test_latest_value_aggregates_partially(spark, sf0001):
    plan = _plan(telemetry.current_values(spark, sf0001))
    assert "partial_max_by" in plan
