"""Email normalisation used to match login and registration emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col_of

# Providers whose addresses ignore dots and '+tag' in the local part (domain folded to the first).
DOT_BLIND_DOMAINS = ("gmail.com", "googlemail.com")
# Providers whose addresses ignore a '+tag' sub-address.
SUBADDRESS_DOMAINS = ("outlook.com", "hotmail.com", "icloud.com", "yahoo.com")


def email_key(c) -> Column:
    """Trimmed, lower-cased email: the matching key against stored users."""
    return F.lower(F.trim(col_of(c)))


def normalize_email(c) -> Column:
    """Lower-case, trim, then fold provider-specific aliases of the same mailbox."""
    e = email_key(c)
    at = F.locate("@", F.reverse(e))
    has_at = at > 0
    local = F.when(has_at, F.substring(e, F.lit(1), F.length(e) - at))
    domain = F.substring_index(e, "@", -1)
    untagged = F.substring_index(local, "+", 1)
    gmail = F.concat(F.regexp_replace(untagged, r"\.", ""), F.lit("@gmail.com"))
    sub = F.concat(untagged, F.lit("@"), domain)
    return (F.when(~has_at, e)
            .when(domain.isin(*DOT_BLIND_DOMAINS), gmail)
            .when(domain.isin(*SUBADDRESS_DOMAINS), sub)
            .otherwise(e))
