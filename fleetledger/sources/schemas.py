"""Declared schemas of the stored tables and feeds.

Reading with a declared schema keeps the job independent of whatever a writer inferred
and lets Spark prune columns and push filters into the Parquet scan.
"""

from pyspark.sql.types import StructType

TABLE_SCHEMAS: dict[str, str] = {
    "capability_types": (
        "id BIGINT, capability_code STRING, name STRING, description STRING, value_type STRING, "
        "unit STRING, min_value DECIMAL(15,6), max_value DECIMAL(15,6), allowed_values STRING, "
        "is_readable BOOLEAN, is_writable BOOLEAN, created_at TIMESTAMP_NTZ"),
    "device_types": (
        "id BIGINT, type_code STRING, name STRING, description STRING, icon STRING, created_at TIMESTAMP_NTZ"),
    "system_settings": (
        "id BIGINT, setting_key STRING, setting_value STRING, setting_type STRING, description STRING, "
        "is_user_configurable BOOLEAN, updated_at TIMESTAMP_NTZ"),
    "devices": (
        "id BIGINT, device_id STRING, device_name STRING, device_type_code STRING, device_type_id BIGINT, "
        "location_id BIGINT, ip_address STRING, mac_address STRING, firmware_version STRING, "
        "manufacturer STRING, discovery_topic STRING, command_topic STRING, status_topic STRING, "
        "is_online BOOLEAN, last_seen TIMESTAMP_NTZ, last_discovery TIMESTAMP_NTZ, connection_quality INT, "
        "is_enabled BOOLEAN, user_notes STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "device_capabilities": (
        "id BIGINT, device_id BIGINT, capability_code STRING, capability_name STRING, description STRING, "
        "state_topic STRING, current_value STRING, last_updated TIMESTAMP_NTZ, is_visible BOOLEAN, "
        "display_order INT, capability_type_id BIGINT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "device_messages": (
        "msg_id BIGINT, ts TIMESTAMP_NTZ, topic STRING, kind STRING, device_id STRING, capability_code STRING, "
        "value STRING, quality STRING, device_name STRING, device_type_code STRING, ip_address STRING, "
        "mac_address STRING, firmware_version STRING, capabilities STRING"),
    "system_events": (
        "id BIGINT, event_type STRING, device_id BIGINT, title STRING, description STRING, event_data STRING, "
        "severity STRING, timestamp TIMESTAMP_NTZ"),
    "device_commands": (
        "id BIGINT, device_id BIGINT, capability_code STRING, command_name STRING, command_value STRING, "
        "status STRING, sent_at TIMESTAMP_NTZ, response_received_at TIMESTAMP_NTZ, response_data STRING, "
        "error_message STRING, initiated_by STRING, source_ip STRING, created_at TIMESTAMP_NTZ"),
    "users": (
        "id STRING, email STRING, password_hash STRING, username STRING, first_name STRING, last_name STRING, "
        "phone STRING, is_email_verified BOOLEAN, is_active BOOLEAN, role STRING, last_login TIMESTAMP_NTZ, "
        "subscription_expires_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "wallets": (
        "id STRING, user_id STRING, balance DECIMAL(15,2), currency STRING, is_active BOOLEAN, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "transactions": (
        "id STRING, wallet_id STRING, amount DECIMAL(15,2), type STRING, status STRING, description STRING, "
        "reference STRING, metadata STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "api_requests": (
        "req_id BIGINT, ts TIMESTAMP_NTZ, ip STRING, method STRING, path STRING, authorization STRING, "
        "verify_error STRING, user_id STRING, content_type STRING, body STRING, password_ok BOOLEAN, "
        "new_password_hash STRING, minted ARRAY<STRUCT<kind: STRING, token: STRING>>"),
    "dump_lines": "line_no BIGINT, line STRING",
}

# Feeds that may carry redelivered copies: rows equal in this key are the same message.
COPY_KEYS: dict[str, str] = {
    "device_messages": "msg_id",
    "api_requests": "req_id",
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a stored table."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])
