"""Each query with reference SQL returns exactly what DuckDB returns for that SQL."""

import os

import pytest

from fleetledger.plans import accounts, device_api, ledger, registry, telemetry
from tests.helpers import duck, duck_rows, spark_rows

CASES = [
    ("device_catalog", telemetry.device_catalog, telemetry.DEVICE_CATALOG_SQL),
    ("capability_catalog", telemetry.capability_catalog, telemetry.CAPABILITY_CATALOG_SQL),
    ("controllable_capabilities", telemetry.controllable_capabilities, telemetry.CONTROLLABLE_CAPABILITIES_SQL),
    ("recent_events", telemetry.recent_events, telemetry.RECENT_EVENTS_SQL),
    ("list_devices", telemetry.list_devices, telemetry.LIST_DEVICES_SQL),
    ("pending_commands", telemetry.pending_commands, telemetry.PENDING_COMMANDS_SQL),
    ("expire_events", telemetry.expire_events, telemetry.EXPIRE_EVENTS_SQL),
    ("expire_commands", telemetry.expire_commands, telemetry.EXPIRE_COMMANDS_SQL),
    ("ingest_readings", telemetry.ingest_readings, telemetry.INGEST_READINGS_SQL),
    ("current_values", telemetry.current_values, telemetry.CURRENT_VALUES_SQL),
    ("device_liveness", telemetry.device_liveness, telemetry.DEVICE_LIVENESS_SQL),
    ("expire_history", telemetry.expire_history, telemetry.EXPIRE_HISTORY_SQL),
    ("wallet_balances", ledger.wallet_balances, ledger.WALLET_BALANCES_SQL),
    ("ensure_wallets", ledger.ensure_wallets, ledger.ENSURE_WALLETS_SQL),
    ("classify_auth", device_api.classify_auth, device_api.CLASSIFY_AUTH_SQL),
    ("subscription_gate", device_api.subscription_gate, device_api.SUBSCRIPTION_GATE_SQL),
    ("admin_gate", device_api.admin_gate, device_api.ADMIN_GATE_SQL),
    ("resolve_devices", device_api.resolve_devices, device_api.RESOLVE_DEVICES_SQL),
    ("conform_devices", registry.conform_devices, registry.CONFORM_DEVICES_SQL),
    ("find_orphans", registry.find_orphans, registry.FIND_ORPHANS_SQL),
    ("user_profiles", accounts.user_profiles, accounts.USER_PROFILES_SQL),
]


def _roots(data_dir):
    roots = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, query, sql):
    for root in _roots(data_dir):
        df = query(spark, root)
        con = duck(root)
        expected = duck_rows(con, sql, df.columns)
        got = spark_rows(df)
        assert len(got) == len(expected), f"{name} at {root}: {len(got)} rows, expected {len(expected)}"
        assert got == expected, f"{name} at {root} differs"
