"""Accounts and their single-use tokens, applied to the whole request log.

Each rule that depends on order ("first use wins", "a newer code voids older ones") is a
window keyed by the token or by (user, purpose), or a join against the token's issue row.
Secrets are opaque: the password check result and new hashes arrive as columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.emails import email_key, normalize_email
from ..sources.requests import decode_bodies, field, field_falsy, has_field, last_segment, request_rows


AUTH = "/api/auth"
TOKEN_LIFETIMES = {  # lifetime of each minted token kind
    "OTP": dt.timedelta(minutes=10),
    "PASSWORD_RESET": dt.timedelta(hours=1),
    "EMAIL_VERIFICATION": dt.timedelta(hours=24),
    "REFRESH": dt.timedelta(days=7),
}
OTP_PURPOSES = ("EMAIL_VERIFICATION", "PASSWORD_RESET", "LOGIN_VERIFICATION")
LOGIN_PURPOSE = "LOGIN_VERIFICATION"
DEFAULT_BASE_URL = "https://app.hearth.example"


def _unique(prefix_col: str = "req_id") -> Column:
    return F.concat(F.lit("#"), F.col(prefix_col).cast("string"))


def user_profiles(users: DataFrame) -> DataFrame:
    """Hash-free profile of every user; empty names become NULL."""
    return users.select("id", "email", F.nullif(F.col("first_name"), F.lit("")).alias("first_name"),
                        F.nullif(F.col("last_name"), F.lit("")).alias("last_name"), "phone", "role",
                        "is_email_verified", "subscription_expires_at", "created_at")


def normalize_emails(users: DataFrame) -> DataFrame:
    """Each user's normalised email and whether another user shares it."""
    n = users.select("id", "email", normalize_email("email").alias("normalized"))
    counts = n.groupBy("normalized").agg(F.count(F.lit(1)).alias("__n"))
    return n.join(counts, "normalized", "left").select(
        "id", "email", "normalized", F.coalesce(F.col("__n") > 1, F.lit(False)).alias("clash"))


def users_by_email(users: DataFrame) -> DataFrame:
    """One user per trimmed, lower-cased email (the earliest by (created_at, id) if several)."""
    return (users.select(email_key("email").alias("ekey"), "id", "created_at")
            .groupBy("ekey").agg(F.min_by("id", F.struct("created_at", "id")).alias("matched_user")))


def auth_rows(api_requests: DataFrame, method: str, path: str, *, prefix: bool = False) -> DataFrame:
    """Decoded requests of one account route, with the body email's matching key."""
    cond = (F.col("method") == method) & (F.col("path").startswith(path) if prefix else F.col("path") == path)
    r = request_rows(api_requests.filter(cond), "req_id", "ts", "ip", "path", "user_id", "content_type", "body",
                     "password_ok", "new_password_hash", "minted")
    return decode_bodies(r).withColumn("ekey", email_key(field("email")))


def with_email_user(rows: DataFrame, users: DataFrame) -> DataFrame:
    u = users_by_email(users).withColumnRenamed("ekey", "__ekey")
    return rows.join(u, rows.ekey == u.__ekey, "left").drop("__ekey")


def minted_tokens(rows: DataFrame) -> DataFrame:
    """One row per token minted by a request: request columns plus kind, token, issued_at, expires_at."""
    x = rows.filter(F.col("minted").isNotNull()).select("*", F.explode("minted").alias("__m"))
    life = F.create_map(*[v for k, d in TOKEN_LIFETIMES.items()
                          for v in (F.lit(k), F.lit(int(d.total_seconds())))])
    expires = F.col("ts") + F.make_dt_interval(secs=life[F.col("__m.kind")])
    return x.select("*", F.col("__m.kind").alias("kind"), F.col("__m.token").alias("token"),
                    F.col("ts").alias("issued_at"), expires.alias("expires_at")).drop("__m")


def issue_tokens(api_requests: DataFrame) -> DataFrame:
    """Every minted token with its expiry and the time a later reissue superseded it."""
    r = request_rows(api_requests.filter(F.col("minted").isNotNull() & (F.size("minted") > 0)),
                     "req_id", "ts", "path", "content_type", "body", "minted")
    t = minted_tokens(decode_bodies(r).withColumn("ekey", email_key(field("email"))))
    purpose = F.when(F.col("kind") == "OTP", field("purpose"))
    voidable = F.col("kind").isin("OTP", "PASSWORD_RESET") & F.col("ekey").isNotNull()
    key = F.when(voidable, F.concat_ws("\u0001", F.col("kind"), F.col("ekey"), F.coalesce(purpose, F.lit(""))))
    key = F.coalesce(key, F.concat(F.lit("#"), F.col("req_id").cast("string"), F.col("kind")))
    w = Window.partitionBy(key).orderBy("ts", "req_id")
    return t.select("req_id", "kind", "token", "issued_at", "expires_at",
                    F.when(voidable, F.lead("ts").over(w)).alias("superseded_at"))


def issued_by_known_email(api_requests: DataFrame, users: DataFrame, path: str, kind: str) -> DataFrame:
    """Tokens of one kind minted by a route for a known email, with the user and voiding time.

    A newer token of the same kind for the same user (and purpose) voids the older one:
    ``voided_ts`` / ``voided_req`` are the next issue's (ts, req_id).
    """
    rows = with_email_user(auth_rows(api_requests, "POST", path), users).filter(F.col("matched_user").isNotNull())
    t = minted_tokens(rows).filter(F.col("kind") == kind)
    t = t.withColumn("purpose", field("purpose") if kind == "OTP" else F.lit(None).cast("string"))
    w = Window.partitionBy("matched_user", F.coalesce(F.col("purpose"), F.lit(""))).orderBy("ts", "req_id")
    return t.select(F.col("matched_user").alias("user_id"), "purpose", "token", "issued_at", "expires_at",
                    F.col("req_id").alias("issue_req"), F.col("ts").alias("issue_ts"),
                    F.lead("ts").over(w).alias("voided_ts"), F.lead("req_id").over(w).alias("voided_req"),
                    "ekey", "req_id")


def _before(ts_a: Column, req_a: Column, ts_b: Column, req_b: Column) -> Column:
    return (ts_a < ts_b) | ((ts_a == ts_b) & (req_a < req_b))


def login_rows(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Login requests with the matched user and the verdict of everything but the code."""
    rows = with_email_user(auth_rows(api_requests, "POST", f"{AUTH}/login"), users)
    u = users.select(F.col("id").alias("__uid"), F.col("is_active").alias("__active"))
    j = rows.join(u, rows.matched_user == u.__uid, "left")
    pre = (F.when(F.col("matched_user").isNull(), F.lit("unknown_user"))
           .when(~F.coalesce(F.col("__active"), F.lit(False)), F.lit("inactive"))
           .when(~F.coalesce(F.col("password_ok"), F.lit(False)), F.lit("wrong_password")))
    return j.withColumn("pre_reason", pre).withColumn("otp_given", ~field_falsy("otp")) \
        .withColumn("otp", field("otp")).drop("__uid", "__active")


def otp_attempts(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every attempt to use a one-time code: verify-otp requests and logins that passed the password."""
    v = with_email_user(auth_rows(api_requests, "POST", f"{AUTH}/verify-otp"), users)
    verify = v.select("req_id", "ts", F.col("matched_user").alias("user_id"), field("code").alias("code"),
                      field("purpose").alias("purpose"), F.lit("verify").alias("source"))
    logins = login_rows(api_requests, users).filter(F.col("pre_reason").isNull() & F.col("otp_given"))
    login = logins.select("req_id", "ts", F.col("matched_user").alias("user_id"), F.col("otp").alias("code"),
                          F.lit(LOGIN_PURPOSE).alias("purpose"), F.lit("login").alias("source"))
    return verify.unionByName(login)


def redeem_otps(attempts: DataFrame, codes: DataFrame) -> DataFrame:
    """Verdicts of code attempts: unknown_user, invalid_code, expired or accepted.

    The code live for (user, purpose) at an attempt is the latest one issued before it: an
    as-of lookup done with ``last(..., ignorenulls)`` over the union of issues and attempts,
    ordered by (ts, req_id) within (user, purpose). The first live matching attempt uses the
    code up; wrong guesses do not.
    """
    issues = codes.select("user_id", "purpose", F.col("issue_ts").alias("ts"), F.col("issue_req").alias("req_id"),
                          F.struct(F.col("token").alias("code"), F.col("issue_req").alias("id"),
                                   "expires_at").alias("__code"),
                          F.lit(None).cast("string").alias("given"), F.lit(None).cast("string").alias("source"))
    tries = attempts.filter(F.col("user_id").isNotNull()).select(
        "user_id", "purpose", "ts", "req_id",
        F.lit(None).cast("struct<code:string,id:bigint,expires_at:timestamp_ntz>").alias("__code"),
        F.col("code").alias("given"), "source")
    both = issues.unionByName(tries)
    w = (Window.partitionBy("user_id", F.coalesce(F.col("purpose"), F.lit("")))
         .orderBy("ts", "req_id").rowsBetween(Window.unboundedPreceding, 0))
    cur = both.withColumn("__cur", F.last("__code", ignorenulls=True).over(w)).filter(F.col("source").isNotNull())
    match = F.coalesce(F.col("__cur.code") == F.col("given"), F.lit(False))
    live = match & (F.col("ts") < F.col("__cur.expires_at"))
    cur = cur.withColumn("__match", match).withColumn("__live", live)
    inst = F.when(F.col("__match"), F.col("__cur.id").cast("string")).otherwise(_unique())
    first = Window.partitionBy(F.col("__live"), inst).orderBy("ts", "req_id")
    used = Window.partitionBy(inst)
    cur = cur.withColumn("__rn", F.row_number().over(first)) \
        .withColumn("__any_live", F.max(F.col("__live").cast("int")).over(used))
    reason = (F.when(~F.col("__match"), F.lit("invalid_code"))
              .when(F.col("__live") & (F.col("__rn") == 1), F.lit(None).cast("string"))
              .when(F.col("__live"), F.lit("invalid_code"))
              .when(F.col("__any_live") == 1, F.lit("invalid_code"))
              .otherwise(F.lit("expired")))
    judged = cur.select("req_id", "ts", "user_id", "source", reason.alias("reason"), F.col("__cur.id").alias("issue_req"))
    unknown = attempts.filter(F.col("user_id").isNull()).select(
        "req_id", "ts", "user_id", "source", F.lit("unknown_user").alias("reason"), F.lit(None).cast("long").alias("issue_req"))
    return judged.unionByName(unknown).withColumn("accepted", F.col("reason").isNull())


def apply_logins(logins: DataFrame, otp_verdicts: DataFrame) -> DataFrame:
    """Login verdicts: unknown_user, inactive, wrong_password, then bad_otp when a code was given."""
    o = otp_verdicts.filter(F.col("source") == "login").select(F.col("req_id").alias("__rid"),
                                                               F.col("accepted").alias("__otp_ok"))
    j = logins.join(o, logins.req_id == o.__rid, "left")
    reason = F.coalesce(F.col("pre_reason"),
                        F.when(F.col("otp_given") & ~F.coalesce(F.col("__otp_ok"), F.lit(False)), F.lit("bad_otp")))
    return j.select("req_id", "ts", F.col("matched_user").alias("user_id"), reason.isNull().alias("accepted"),
                    reason.alias("reason"))


def last_logins(users: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Users with last_login set to their latest accepted login."""
    latest = verdicts.filter(F.col("accepted")).groupBy(F.col("user_id").alias("__uid")) \
        .agg(F.max("ts").alias("__last"))
    j = users.join(latest, users.id == latest.__uid, "left")
    return j.select(*[F.coalesce(F.col("__last"), F.col("last_login")).alias(c) if c == "last_login" else F.col(c)
                      for c in users.columns])


def redeem_resets(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Password reset verdicts: invalid_token, used (or voided), expired, else accepted."""
    tokens = issued_by_known_email(api_requests, users, f"{AUTH}/forgot-password", "PASSWORD_RESET")
    t = tokens.select(F.col("token").alias("__tok"), F.col("user_id").alias("token_user"), "expires_at",
                      "issue_ts", "issue_req", "voided_ts", "voided_req")
    a = auth_rows(api_requests, "POST", f"{AUTH}/reset-password").select(
        "req_id", "ts", "new_password_hash", field("token").alias("token"))
    issued = _before(t.issue_ts, t.issue_req, a.ts, a.req_id)
    j = a.join(t, (a.token == t.__tok) & issued, "left")
    known = F.col("__tok").isNotNull()
    voided = known & F.coalesce(_before(F.col("voided_ts"), F.col("voided_req"), F.col("ts"), F.col("req_id")),
                                F.lit(False))
    expired = known & (F.col("expires_at") < F.col("ts"))
    live = known & ~voided & ~expired
    j = j.withColumn("__live", live)
    key = F.when(F.col("__live"), F.col("token")).otherwise(_unique())
    j = j.withColumn("__rn", F.row_number().over(Window.partitionBy(F.col("__live"), key).orderBy("ts", "req_id")))
    tok_key = F.when(known, F.col("token")).otherwise(_unique())
    j = j.withColumn("__any_live", F.max(F.col("__live").cast("int")).over(Window.partitionBy(tok_key)))
    reason = (F.when(~known, F.lit("invalid_token"))
              .when(voided, F.lit("used"))
              .when(F.col("__live") & (F.col("__rn") == 1), F.lit(None).cast("string"))
              .when(F.col("__live"), F.lit("used"))
              .when(F.col("__any_live") == 1, F.lit("used"))
              .otherwise(F.lit("expired")))
    return j.select("req_id", "ts", F.col("token_user").alias("user_id"), reason.isNull().alias("accepted"),
                    reason.alias("reason"), "new_password_hash", "issue_req")


def change_passwords(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Password change verdicts: unauthenticated, unknown_user, wrong_password, else accepted."""
    r = auth_rows(api_requests, "PATCH", f"{AUTH}/password")
    u = users.select(F.col("id").alias("__uid"))
    j = r.join(u, r.user_id == u.__uid, "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("unauthenticated"))
              .when(F.col("__uid").isNull(), F.lit("unknown_user"))
              .when(~F.coalesce(F.col("password_ok"), F.lit(False)), F.lit("wrong_password")))
    return j.select("req_id", "ts", "user_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                    "new_password_hash")


def apply_new_hashes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Users with the hash of their latest accepted password change or reset."""
    latest = (changes.filter(F.col("accepted") & F.col("user_id").isNotNull())
              .groupBy(F.col("user_id").alias("__uid"))
              .agg(F.max_by("new_password_hash", F.struct("ts", "req_id")).alias("__hash"),
                   F.max("ts").alias("__ts")))
    j = users.join(latest, users.id == latest.__uid, "left")
    out = []
    for c in users.columns:
        if c == "password_hash":
            out.append(F.when(F.col("__uid").isNotNull(), F.col("__hash")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("__ts"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


PROFILE_FIELDS = {"firstName": "first_name", "lastName": "last_name", "phone": "phone"}


def patch_profiles(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Partial profile updates: per user and field the latest request carrying the key sets it."""
    r = auth_rows(api_requests, "PATCH", f"{AUTH}/profile").filter(F.col("doc").isNotNull())
    r = r.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    order = F.struct("ts", "req_id")
    aggs = [F.max("ts").alias("__updated_at")]
    for key, col in PROFILE_FIELDS.items():
        aggs.append(F.max_by(F.when(has_field(key), F.struct(field(key).alias("v"))),
                             F.when(has_field(key), order)).alias(f"__{col}"))
    latest = r.groupBy(F.col("user_id").alias("__uid")).agg(*aggs)
    j = users.join(latest, users.id == latest.__uid)
    return j.select("id", *[F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.v")).otherwise(F.col(c)).alias(c)
                            for c in PROFILE_FIELDS.values()], F.col("__updated_at").alias("updated_at"))


def erase_accounts(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Account deletion verdicts; the first request with the right password erases the user."""
    r = auth_rows(api_requests, "DELETE", f"{AUTH}/account")
    u = users.select(F.col("id").alias("__uid"))
    j = r.join(u, r.user_id == u.__uid, "left")
    ok = F.col("__uid").isNotNull() & F.coalesce(F.col("password_ok"), F.lit(False))
    erase = j.filter(ok).groupBy(F.col("user_id").alias("__eu")).agg(F.min(F.struct("ts", "req_id")).alias("__e"))
    j = j.join(erase, j.user_id == erase.__eu, "left")
    erased_before = F.col("__e").isNotNull() & _before(F.col("__e.ts"), F.col("__e.req_id"), F.col("ts"),
                                                      F.col("req_id"))
    reason = (F.when(F.col("user_id").isNull(), F.lit("unauthenticated"))
              .when(F.col("__uid").isNull() | erased_before, F.lit("unknown_user"))
              .when(~F.coalesce(F.col("password_ok"), F.lit(False)), F.lit("wrong_password")))
    return j.select("req_id", "ts", "user_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def cascade_erase(erased: DataFrame, users: DataFrame, wallets: DataFrame,
                  transactions: DataFrame) -> dict[str, DataFrame]:
    """Users, wallets and transactions without erased users and everything under them."""
    gone = erased.filter(F.col("accepted")).select(F.col("user_id").alias("__gone")).distinct()
    u = users.join(gone, users.id == gone.__gone, "left_anti")
    w = wallets.join(gone, wallets.user_id == gone.__gone, "left_anti")
    t = transactions.join(w.select(F.col("id").alias("wallet_id")), "wallet_id", "left_semi")
    return {"users": u, "wallets": w, "transactions": t}


# Validation rule sets per account route (method, path) -> kind.
RULE_KINDS = {
    ("POST", f"{AUTH}/register"): "register",
    ("POST", f"{AUTH}/login"): "login",
    ("POST", f"{AUTH}/forgot-password"): "forgot_password",
    ("POST", f"{AUTH}/reset-password"): "reset_password",
    ("POST", f"{AUTH}/refresh-token"): "refresh",
    ("POST", f"{AUTH}/generate-otp"): "generate_otp",
    ("POST", f"{AUTH}/verify-otp"): "verify_otp",
    ("PATCH", f"{AUTH}/profile"): "update_profile",
    ("PATCH", f"{AUTH}/password"): "change_password",
    ("DELETE", f"{AUTH}/account"): "delete_account",
}
EMAIL_SHAPE = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"


def _strong(c: Column) -> Column:
    return (F.length(c) >= 8) & c.rlike("[a-z]") & c.rlike("[A-Z]") & c.rlike("[0-9]")


def _len_between(c: Column, lo: int, hi: int) -> Column:
    return (F.length(c) >= lo) & (F.length(c) <= hi)


def validate_requests(api_requests: DataFrame) -> DataFrame:
    """Every failed validation rule of each account request, all failures listed."""
    kinds = F.create_map(*[x for (m, p), k in RULE_KINDS.items() for x in (F.lit(f"{m} {p}"), F.lit(k))])
    r = request_rows(api_requests.filter(F.col("path").startswith(AUTH)), "req_id", "method", "path",
                     "content_type", "body")
    d = decode_bodies(r).withColumn("kind", kinds[F.concat_ws(" ", "method", "path")]).filter(F.col("kind").isNotNull())
    k = F.col("kind")

    def given(key):
        return field(key).isNotNull() & (field(key) != "")

    def rule(applies, ok, name):
        return F.when(applies & ~F.coalesce(ok, F.lit(False)), F.lit(name))

    email_ok = F.trim(field("email")).rlike(EMAIL_SHAPE)
    checks = [
        rule(k.isin("register", "login", "forgot_password", "generate_otp", "verify_otp"), email_ok, "email"),
        rule(k == "register", _strong(field("password")), "password_strength"),
        rule((k == "register") & has_field("firstName"), _len_between(field("firstName"), 2, 50), "first_name_length"),
        rule((k == "register") & has_field("lastName"), _len_between(field("lastName"), 2, 50), "last_name_length"),
        rule((k == "register") & has_field("phone"), _len_between(field("phone"), 9, 20), "phone_length"),
        rule(k == "login", given("password"), "password_required"),
        rule((k == "login") & has_field("otp"), F.length(field("otp")) == 6, "otp_length"),
        rule(k == "reset_password", given("token"), "token_required"),
        rule(k == "reset_password", _strong(field("newPassword")), "new_password_strength"),
        rule(k == "refresh", given("refreshToken"), "refresh_token_required"),
        rule(k.isin("generate_otp", "verify_otp"), field("purpose").isin(*OTP_PURPOSES), "purpose"),
        rule(k == "verify_otp", F.length(field("code")) == 6, "code_length"),
        rule((k == "update_profile") & has_field("firstName"), _len_between(field("firstName"), 1, 50),
             "first_name_length"),
        rule((k == "update_profile") & has_field("lastName"), _len_between(field("lastName"), 1, 50),
             "last_name_length"),
        rule((k == "update_profile") & has_field("phone"), _len_between(field("phone"), 10, 20), "phone_length"),
        rule(k == "change_password", given("currentPassword"), "current_password_required"),
        rule(k == "change_password", _strong(field("newPassword")), "new_password_strength"),
        rule(k == "delete_account", given("password"), "password_required"),
    ]
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return d.select("req_id", "kind", "body_ok", failures.alias("failures"),
                    (F.col("body_ok") & (F.size(failures) == 0)).alias("valid"))


def register_users(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Registration verdicts: invalid, email_taken, duplicate (a first request won), else accepted.

    Accepted rows carry the new user's id, derived from the normalised email so reruns give
    the same id, and the tokens minted for it.
    """
    valid = validate_requests(api_requests).filter(F.col("kind") == "register").select(
        F.col("req_id").alias("__rid"), "valid")
    r = auth_rows(api_requests, "POST", f"{AUTH}/register")
    r = r.join(valid, r.req_id == valid.__rid, "left").withColumn("normalized", normalize_email(field("email")))
    taken = users.select(normalize_email("email").alias("__taken")).distinct()
    r = r.join(taken, r.normalized == taken.__taken, "left")
    ok = F.coalesce(F.col("valid"), F.lit(False)) & F.col("__taken").isNull()
    key = F.when(ok, F.col("normalized")).otherwise(_unique())
    r = r.withColumn("__rn", F.row_number().over(Window.partitionBy(ok, key).orderBy("ts", "req_id")))
    reason = (F.when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("invalid"))
              .when(F.col("__taken").isNotNull(), F.lit("email_taken"))
              .when(F.col("__rn") > 1, F.lit("duplicate")))
    new_id = F.concat(F.lit("c"), F.substring(F.sha2(F.concat(F.lit("user:"), F.col("normalized")), 256), 1, 24))
    return r.select("req_id", "ts", "normalized", reason.isNull().alias("accepted"), reason.alias("reason"),
                    F.when(reason.isNull(), new_id).alias("user_id"), field("firstName").alias("first_name"),
                    field("lastName").alias("last_name"), field("phone").alias("phone"), "minted")


def new_users(registrations: DataFrame) -> DataFrame:
    """User rows created by accepted registrations (no password or hash is carried)."""
    a = registrations.filter(F.col("accepted"))
    return a.select(F.col("user_id").alias("id"), F.col("normalized").alias("email"),
                    F.lit(None).cast("string").alias("password_hash"), F.lit(None).cast("string").alias("username"),
                    F.nullif("first_name", F.lit("")).alias("first_name"),
                    F.nullif("last_name", F.lit("")).alias("last_name"),
                    F.nullif("phone", F.lit("")).alias("phone"), F.lit(False).alias("is_email_verified"),
                    F.lit(True).alias("is_active"), F.lit("USER").alias("role"),
                    F.lit(None).cast("timestamp_ntz").alias("last_login"),
                    F.lit(None).cast("timestamp_ntz").alias("subscription_expires_at"),
                    F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def verify_emails(api_requests: DataFrame, registrations: DataFrame) -> DataFrame:
    """Email verification verdicts: invalid_token (unknown or consumed), expired, else accepted."""
    tokens = minted_tokens(registrations.filter(F.col("accepted"))).filter(F.col("kind") == "EMAIL_VERIFICATION")
    t = tokens.select(F.col("token").alias("__tok"), F.col("user_id").alias("token_user"), "expires_at",
                      F.col("ts").alias("issue_ts"), F.col("req_id").alias("issue_req"))
    a = request_rows(api_requests.filter((F.col("method") == "GET")
                                         & F.col("path").startswith(f"{AUTH}/verify-email/")),
                     "req_id", "ts", "path").withColumn("token", last_segment(F.col("path")))
    issued = _before(t.issue_ts, t.issue_req, a.ts, a.req_id)
    j = a.join(t, (a.token == t.__tok) & issued, "left")
    known = F.col("__tok").isNotNull()
    live = known & (F.col("expires_at") >= F.col("ts"))
    j = j.withColumn("__live", live)
    key = F.when(F.col("__live"), F.col("token")).otherwise(_unique())
    j = j.withColumn("__rn", F.row_number().over(Window.partitionBy(F.col("__live"), key).orderBy("ts", "req_id")))
    tok_key = F.when(known, F.col("token")).otherwise(_unique())
    j = j.withColumn("__any_live", F.max(F.col("__live").cast("int")).over(Window.partitionBy(tok_key)))
    reason = (F.when(~known, F.lit("invalid_token"))
              .when(F.col("__live") & (F.col("__rn") == 1), F.lit(None).cast("string"))
              .when(F.col("__live") | (F.col("__any_live") == 1), F.lit("invalid_token"))
              .otherwise(F.lit("expired")))
    return j.select("req_id", "ts", F.col("token_user").alias("user_id"), reason.isNull().alias("accepted"),
                    reason.alias("reason"), "issue_req")


def token_states(tokens: DataFrame, issued: DataFrame, ends: DataFrame, end_of_log: DataFrame) -> DataFrame:
    """State of every minted token when the log ends.

    ``issued`` names the tokens that came to exist and ``ends`` those that were used or revoked, both by the request
    that minted them (``issue_req``) and ``kind``; ``ends`` also has ``end`` and ``at``. All others are voided by a
    newer one, expired, or live; tokens of refused requests are ``not_issued``.
    """
    by_request = [F.col("issue_req").alias("req_id"), "kind"]
    exists = issued.select(*by_request, F.lit(True).alias("exists")).distinct()
    first = ends.groupBy("issue_req", "kind").agg(F.min(F.struct("at", "end")).alias("first")).select(*by_request, "first")
    rows = tokens.join(exists, ["req_id", "kind"], "left").join(first, ["req_id", "kind"], "left").join(F.broadcast(end_of_log))
    status = (F.when(F.col("exists").isNull(), "not_issued").when(F.col("first").isNotNull(), F.col("first.end"))
              .when(F.col("superseded_at") < F.col("expires_at"), "voided")
              .when(F.col("expires_at") < F.col("end_of_log"), "expired").otherwise("live"))
    return rows.select("req_id", "kind", "token", "issued_at", "expires_at", status.alias("status"),
                       F.when(status == "used", F.col("first.at")).alias("used_at"))


def notification_outbox(api_requests: DataFrame, users: DataFrame, registrations: DataFrame,
                        base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One message per verification link, reset link and one-time code; written, never sent."""
    reg = minted_tokens(registrations.filter(F.col("accepted"))).filter(F.col("kind") == "EMAIL_VERIFICATION")
    reg = reg.select("req_id", F.lit("EMAIL_VERIFICATION").alias("kind"), F.col("normalized").alias("recipient"),
                     F.concat(F.lit(base_url + "/verify-email/"), F.col("token")).alias("link"),
                     F.lit(None).cast("string").alias("code"), "expires_at")
    emails = users.select(F.col("id").alias("__uid"), F.col("email").alias("recipient"))
    resets = issued_by_known_email(api_requests, users, f"{AUTH}/forgot-password", "PASSWORD_RESET")
    resets = resets.join(emails, resets.user_id == emails.__uid).select(
        "req_id", F.lit("PASSWORD_RESET").alias("kind"), "recipient",
        F.concat(F.lit(base_url + "/reset-password?token="), F.col("token")).alias("link"),
        F.lit(None).cast("string").alias("code"), "expires_at")
    codes = issued_by_known_email(api_requests, users, f"{AUTH}/generate-otp", "OTP")
    codes = codes.join(emails, codes.user_id == emails.__uid).select(
        "req_id", F.lit("OTP").alias("kind"), "recipient", F.lit(None).cast("string").alias("link"),
        F.col("token").alias("code"), "expires_at")
    return reg.unionByName(resets).unionByName(codes)
