"""Device addresses: MQTT topics from the device key, IP validation, MAC canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col_of

TOPIC_ROOT = "hearth"

IPV4_SHAPE = r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z"
HEX_GROUP = r"\A[0-9A-Fa-f]{1,4}\z"
# Accepted MAC spellings: colon pairs, dash pairs, dotted groups of four, twelve bare hex digits.
MAC_SHAPES = (
    r"\A[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}\z",
    r"\A[0-9A-Fa-f]{2}(-[0-9A-Fa-f]{2}){5}\z",
    r"\A[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\z",
    r"\A[0-9A-Fa-f]{12}\z",
)


def topics(key, root: str = TOPIC_ROOT) -> tuple[Column, Column, Column]:
    """(discovery, command, status) topics of a device key."""
    k = col_of(key)
    return (F.concat(F.lit(f"{root}/discovery/"), k), F.concat(F.lit(f"{root}/"), k, F.lit("/cmd")),
            F.concat(F.lit(f"{root}/"), k, F.lit("/status")))


def ipv4_valid(ip) -> Column:
    ip = col_of(ip)
    parts = F.split(ip, r"\.")
    return ip.rlike(IPV4_SHAPE) & F.forall(parts, lambda p: p.cast("int") <= 255)


def ipv6_valid(ip) -> Column:
    """Eight hex groups of 1-4 digits, or fewer with exactly one '::'; an IPv4 address may stand for the last two."""
    ip = col_of(ip)
    tail = F.regexp_extract(ip, r":([0-9]{1,3}(?:\.[0-9]{1,3}){3})\z", 1)
    ip = F.when(tail == "", ip).when(ipv4_valid(tail), F.regexp_replace(ip, r"[0-9.]+\z", "0:0")).otherwise("")
    halves = F.split(ip, "::")
    compressed = F.size(halves) == 2
    groups = F.filter(F.split(ip, ":"), lambda g: g != "")
    edges_ok = ((~ip.startswith(":") | ip.startswith("::")) & (~ip.endswith(":") | ip.endswith("::")))
    return (ip.rlike(r"\A[0-9A-Fa-f:]+\z") & ip.contains(":") & (F.size(halves) <= 2) & ~ip.contains(":::")
            & edges_ok & F.forall(groups, lambda g: g.rlike(HEX_GROUP))
            & F.when(compressed, F.size(groups) <= 7).otherwise(F.size(groups) == 8))


def ip_valid(ip) -> Column:
    """True for a valid IPv4 or IPv6 address, NULL when the address is NULL."""
    ip = col_of(ip)
    return F.when(ip.isNotNull(), F.coalesce(ipv4_valid(ip) | ipv6_valid(ip), F.lit(False)))


def canonical_mac(mac) -> Column:
    """Lower-case colon form of a MAC in any accepted spelling; NULL when NULL or invalid."""
    mac = col_of(mac)
    shaped = F.lit(False)
    for pattern in MAC_SHAPES:
        shaped = shaped | mac.rlike(pattern)
    digits = F.lower(F.regexp_replace(mac, r"[^0-9A-Fa-f]", ""))
    return F.when(shaped, F.regexp_replace(digits, r"(..)(?!$)", "$1:"))


def mac_valid(mac) -> Column:
    mac = col_of(mac)
    return F.when(mac.isNotNull(), canonical_mac(mac).isNotNull())
