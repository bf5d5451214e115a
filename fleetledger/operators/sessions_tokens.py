"""Refresh-token rotation, logout and revocation.

A refresh token exists once the request that minted it succeeded: a login, a
registration or an earlier refresh. Refreshes therefore form chains, called sessions
here, that begin with a login or a registration. Three facts keep the work small:

* Expiry and revocation only ever come later, so a token can be used by its first
  presenter alone. Every token has at most one successor.
* All tokens of a session belong to the user who opened it. Where a session begins is
  found by pointer doubling: the number of rounds is the logarithm of the longest chain.
* A password change ends a whole session. Its tokens are those minted before the first
  change after its beginning, so one lookup per session judges every link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import accounts as acc

REFRESH_PATH = f"{acc.AUTH}/refresh-token"
LOGOUT_PATH = f"{acc.AUTH}/logout"


def _moment(ts: str, req_id: str) -> Column:
    """Place of a request in the log; such structs compare by time, then by request."""
    return F.struct(F.col(ts).alias("ts"), F.col(req_id).alias("req_id"))


def root_tokens(api_requests: DataFrame, logins: DataFrame, registrations: DataFrame) -> DataFrame:
    """Refresh tokens minted by accepted logins and registrations: token, user_id, issued, expires_at."""
    login_rows = acc.auth_rows(api_requests, "POST", f"{acc.AUTH}/login").select("req_id", "ts", "minted")
    ok = logins.filter(F.col("accepted")).select(F.col("req_id").alias("__rid"), F.col("user_id").alias("uid"))
    from_logins = acc.minted_tokens(login_rows.join(ok, login_rows.req_id == ok.__rid))
    from_regs = acc.minted_tokens(registrations.filter(F.col("accepted")).withColumn("uid", F.col("user_id")))
    cols = ["token", F.col("uid").alias("user_id"), _moment("ts", "req_id").alias("issued"), "expires_at"]
    return (from_logins.filter(F.col("kind") == "REFRESH").select(*cols)
            .unionByName(from_regs.filter(F.col("kind") == "REFRESH").select(*cols)))


def presenters(api_requests: DataFrame) -> DataFrame:
    """Refresh and logout requests with the token they present and the tokens a refresh minted."""
    r = acc.auth_rows(api_requests, "POST", REFRESH_PATH).withColumn("action", F.lit("refresh"))
    lo = acc.auth_rows(api_requests, "POST", LOGOUT_PATH).withColumn("action", F.lit("logout"))
    both = r.unionByName(lo)
    minted = F.filter(F.coalesce(F.col("minted"), F.array().cast("array<struct<kind:string,token:string>>")),
                      lambda m: m["kind"] == "REFRESH")
    return both.select("req_id", "ts", "action", acc.field("refreshToken").alias("token"),
                       F.try_element_at(minted, F.lit(1))["token"].alias("new_token"))


def password_changes(resets: DataFrame, changes: DataFrame) -> DataFrame:
    """Accepted password changes and resets: user_id, ts, req_id."""
    return (resets.filter(F.col("accepted")).select("user_id", "ts", "req_id")
            .unionByName(changes.filter(F.col("accepted")).select("user_id", "ts", "req_id")))


def session_roots(links: DataFrame) -> DataFrame:
    """First token of the session of each token, from rows (token, up).

    ``up`` is the token that was traded for this one: the token itself if it opens a session, NULL if it was
    minted in exchange for nothing. Tokens that lead to no beginning are left out.

    Each round replaces ``up`` by the ``up`` of that token. Only rows that haven't arrived yet look further, and
    no two of them look at the same token, so a long session is no hot key.
    """
    links = links.select("token", "up", (F.col("up") == F.col("token")).alias("arrived")).filter("up is not null").checkpoint()
    while links.filter("not arrived").count():
        above = links.select(F.col("token").alias("up"), F.col("up").alias("further"), F.col("arrived").alias("there"))
        moved = links.filter("not arrived").join(above, "up").select("token", F.col("further").alias("up"), F.col("there").alias("arrived"))
        links = links.filter("arrived").union(moved).checkpoint()
    return links.select("token", F.col("up").alias("root"))


def first_changes(roots: DataFrame, changes: DataFrame) -> DataFrame:
    """For each token that opens a session, the first password change of its user afterwards."""
    opened = roots.select("user_id", F.col("issued").alias("at"), F.col("token").alias("root"), F.lit(None).cast("struct<ts:timestamp_ntz,req_id:bigint>").alias("change"))
    changed = changes.select("user_id", _moment("ts", "req_id").alias("at"), F.lit(None).cast("string").alias("root"), _moment("ts", "req_id").alias("change"))
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (opened.union(changed).withColumn("revoked", F.last("change", ignorenulls=True).over(latest_first))
            .filter("root is not null").select("root", "user_id", "revoked"))


def resolve_sessions(pres: DataFrame, roots: DataFrame, changes: DataFrame) -> DataFrame:
    """All refresh tokens that came to exist: token, user_id, issued, expires_at, used, revoked.

    ``issued``, ``used`` (by a refresh or logout) and ``revoked`` (by a password change) are places in the log;
    at most one of the last two is set.
    """
    traded = pres.filter((F.col("action") == "refresh") & F.col("new_token").isNotNull()).select(
        F.col("new_token").alias("token"), _moment("ts", "req_id").alias("issued"),
        (F.col("ts") + F.make_dt_interval(days=F.lit(7))).alias("expires_at"))
    minted = roots.select("token", "issued", "expires_at", F.lit(True).alias("opens")).union(traded.withColumn("opens", F.lit(False)))
    shown = pres.select("token", _moment("ts", "req_id").alias("shown"))
    first_use = (shown.join(minted.select("token", "issued"), "token").filter("shown > issued")
                 .groupBy("token").agg(F.min("shown").alias("used")))
    minted = (minted.join(first_use, "token", "left")
              .withColumn("used", F.when(F.col("used.ts") <= F.col("expires_at"), F.col("used"))).checkpoint())
    parents = minted.filter("used is not null").select(F.col("used.req_id").alias("by"), F.col("token").alias("parent"))
    links = minted.join(parents, (F.col("issued.req_id") == F.col("by")) & ~F.col("opens"), "left").select(
        "token", F.when(F.col("opens"), F.col("token")).otherwise(F.col("parent")).alias("up"))
    ended = F.coalesce(F.col("revoked") < F.col("issued"), F.lit(False))
    in_time = F.col("revoked").isNull() | (F.col("used") < F.col("revoked"))
    return (minted.join(session_roots(links), "token").join(first_changes(roots, changes), "root").filter(~ended)
            .withColumn("used", F.when(in_time, F.col("used")))
            .select("token", "user_id", "issued", "expires_at", "used", F.when(F.col("used").isNull(), F.col("revoked")).alias("revoked"))
            .checkpoint())


def rotate_sessions(pres: DataFrame, tokens: DataFrame) -> DataFrame:
    """Verdicts of refresh and logout requests: req_id, user_id, accepted, reason."""
    at = _moment("ts", "req_id")
    gone = F.coalesce(F.least("used", "revoked") <= at, F.lit(False))
    reason = (F.when((F.col("action") == "logout") | (F.col("used.req_id") == F.col("req_id")), F.lit(None).cast("string"))
              .when(~gone & (F.col("expires_at") < F.col("ts")), F.lit("expired"))
              .otherwise(F.lit("invalid_token")))
    return pres.join(tokens, "token", "left").select("req_id", "user_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def revoke_sessions(tokens: DataFrame) -> DataFrame:
    """Tokens revoked by a password change of their user before they were used."""
    return tokens.filter("revoked is not null").select("token", "user_id", F.col("revoked.ts").alias("revoked_at"))
