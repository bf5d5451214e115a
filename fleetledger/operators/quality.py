"""Data-quality checks over the stored tables: foreign keys and declared constraints.

Every check is a join or a predicate over the whole table; violations come back as rows,
never as a count collected on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (child table, foreign-key column, parent table, parent key)
FOREIGN_KEYS = (
    ("device_capabilities", "device_id", "devices", "id"),
    ("device_capabilities", "capability_type_id", "capability_types", "id"),
    ("devices", "device_type_id", "device_types", "id"),
    ("system_events", "device_id", "devices", "id"),
    ("device_commands", "device_id", "devices", "id"),
    ("wallets", "user_id", "users", "id"),
    ("transactions", "wallet_id", "wallets", "id"),
)


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null foreign key matches no parent key (``left_anti`` per key)."""
    parts = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        c = tables[child].filter(F.col(fk).isNotNull()).select(F.col("id").alias("__id"), F.col(fk).alias("__fk"))
        p = tables[parent].select(F.col(pk).alias("__fk"))
        broken = c.join(p, "__fk", "left_anti")
        parts.append(broken.select(F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
                                   F.col("__id").cast("string").alias("child_id"),
                                   F.col("__fk").cast("string").alias("missing_value")))
    return reduce(DataFrame.unionByName, parts)


# Declared constraints: NOT NULL columns, maximum lengths, enum domains and unique keys.
NOT_NULL = {
    "devices": ("id", "device_id", "device_name", "device_type_code", "discovery_topic", "command_topic",
                "status_topic", "last_discovery"),
    "device_capabilities": ("id", "device_id", "capability_code", "capability_name", "state_topic"),
    "capability_types": ("id", "capability_code", "name", "value_type"),
    "device_types": ("id", "type_code", "name"),
    "system_settings": ("id", "setting_key"),
    "system_events": ("id", "event_type", "title"),
    "device_commands": ("id", "device_id", "command_name", "command_value"),
    "users": ("id", "email", "password_hash", "is_email_verified", "is_active", "role", "created_at", "updated_at"),
    "wallets": ("id", "user_id", "balance", "currency", "is_active", "created_at", "updated_at"),
    "transactions": ("id", "wallet_id", "amount", "type", "status", "created_at", "updated_at"),
}
MAX_LENGTH = {
    "devices": {"device_id": 100, "device_name": 200, "device_type_code": 50, "firmware_version": 50,
                "manufacturer": 100, "discovery_topic": 255, "command_topic": 255, "status_topic": 255},
    "device_capabilities": {"capability_code": 50, "capability_name": 100, "state_topic": 255},
    "capability_types": {"capability_code": 50, "name": 100, "unit": 20},
    "device_types": {"type_code": 50, "name": 100, "icon": 50},
    "system_settings": {"setting_key": 100},
    "system_events": {"title": 200},
    "device_commands": {"capability_code": 50, "command_name": 100, "initiated_by": 100},
    "wallets": {"currency": 10},
}
ENUMS = {
    ("capability_types", "value_type"): ("boolean", "integer", "float", "string", "color"),
    ("system_settings", "setting_type"): ("string", "integer", "boolean", "json"),
    ("system_events", "event_type"): ("discovery", "connection", "disconnection", "command", "error", "warning",
                                      "info"),
    ("system_events", "severity"): ("low", "medium", "high", "critical"),
    ("device_commands", "status"): ("pending", "sent", "acknowledged", "failed", "timeout"),
    ("users", "role"): ("USER", "ADMIN"),
    ("transactions", "type"): ("DEPOSIT", "WITHDRAWAL", "SUBSCRIPTION_PAYMENT", "TRANSFER_IN", "TRANSFER_OUT",
                               "REFUND"),
    ("transactions", "status"): ("PENDING", "COMPLETED", "FAILED", "CANCELLED"),
}
UNIQUE = {
    "devices": (("id",), ("device_id",)),
    "device_capabilities": (("id",), ("device_id", "capability_code")),
    "capability_types": (("id",), ("capability_code",)),
    "device_types": (("id",), ("type_code",)),
    "system_settings": (("id",), ("setting_key",)),
    "system_events": (("id",),),
    "device_commands": (("id",),),
    "users": (("id",), ("email",)),
    "wallets": (("id",), ("user_id",)),
    "transactions": (("id",), ("reference",)),
}


def _violation(df: DataFrame, table: str, rule: str, column: str, value) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                     value.cast("string").alias("value"))


def _row_rules(table: str):
    """(rule, column, failing condition, reported value) for the per-row checks of a table."""
    rules = [("not_null", c, F.col(c).isNull(), F.lit(None).cast("string")) for c in NOT_NULL.get(table, ())]
    rules += [("max_length", c, F.length(c) > n, F.length(c).cast("string"))
              for c, n in MAX_LENGTH.get(table, {}).items()]
    rules += [("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(*domain), F.col(c).cast("string"))
              for (t, c), domain in ENUMS.items() if t == table]
    return rules


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every NOT NULL, length, enum and uniqueness violation: table, row id, rule, column, value.

    Per-row rules are evaluated in one pass per table: each row yields an array of its
    violations, which is exploded. Uniqueness groups by the key and reports each row of a
    repeated key; NULL keys never collide. The grouping is a partial aggregate, so a hot
    key adds no skew.
    """
    parts = []
    for table in NOT_NULL:
        df = tables[table]
        checks = [F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                        value.alias("value")))
                  for rule, col, cond, value in _row_rules(table)]
        found = F.filter(F.array(*checks), lambda x: x.isNotNull())
        v = df.select(F.col("id").cast("string").alias("row_id"), F.explode(found).alias("__v"))
        parts.append(v.select(F.lit(table).alias("table_name"), "row_id", "__v.rule", "__v.column_name",
                              "__v.value"))
    for table, keys in UNIQUE.items():
        df = tables[table]
        for key in keys:
            k = list(key)
            present = df.filter(reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in k]))
            repeated = present.groupBy(*k).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
            rows = present.join(repeated.drop("__n"), k, "left_semi")
            parts.append(_violation(rows, table, "unique", ",".join(k),
                                    F.concat_ws(",", *[F.col(x).cast("string") for x in k])))
    return reduce(DataFrame.unionByName, parts)
