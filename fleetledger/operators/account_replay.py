"""All account requests applied in order: who exists afterwards, and with what data.

Each request sees the state that earlier ones left. An address can be registered, erased and
registered again, and every other request means whoever holds the account at that moment. All requests
that can meet belong to one address: by the address in the body, by the user who sends them, or by a
token that was issued to the address. So requests are brought together by address and sorted by time,
and one pass keeps the accounts of the present address only. Its memory doesn't grow with the number of
requests. Users without requests take no part in it.

New users get the id of their registration request, as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.emails import email_key
from ..functions.times import from_micros, micros
from ..sources.requests import decode_bodies, field, field_falsy, has_field, last_segment, request_rows
from .accounts import AUTH, LOGIN_PURPOSE, PROFILE_FIELDS, TOKEN_LIFETIMES
from .ledger import DEFAULT_CURRENCY, MONEY

ROUTES = {
    ("POST", f"{AUTH}/register"): "register",
    ("POST", f"{AUTH}/login"): "login",
    ("POST", f"{AUTH}/generate-otp"): "issue_code",
    ("POST", f"{AUTH}/verify-otp"): "use_code",
    ("POST", f"{AUTH}/forgot-password"): "issue_reset",
    ("POST", f"{AUTH}/reset-password"): "use_reset",
    ("PATCH", f"{AUTH}/profile"): "profile",
    ("PATCH", f"{AUTH}/password"): "password",
    ("DELETE", f"{AUTH}/account"): "erase",
}
VERIFY_PREFIX = f"{AUTH}/verify-email/"
LIFETIMES = {kind: int(life.total_seconds() * 1_000_000) for kind, life in TOKEN_LIFETIMES.items()}


def _registration_ok() -> Column:
    """One @ between non-empty parts, a strong password, and names and phone of a sensible length if given."""
    password = field("password")
    rules = [email_key(field("email")).rlike(r"\A[^@]+@[^@]+\z"), F.length(password) >= 8,
             *[password.rlike(kind) for kind in ("[a-z]", "[A-Z]", "[0-9]")]]
    for key, low, high in (("firstName", 2, 50), ("lastName", 2, 50), ("phone", 9, 20)):
        rules.append(~has_field(key) | F.length(field(key)).between(low, high))
    ok = F.lit(True)
    for rule in rules:
        ok = ok & F.coalesce(rule, F.lit(False))
    return ok


def _decoded(api_requests: DataFrame) -> DataFrame:
    kinds = F.create_map(*[F.lit(x) for (method, path), kind in ROUTES.items() for x in (f"{method} {path}", kind)])
    verify = (F.col("method") == "GET") & F.col("path").startswith(VERIFY_PREFIX)
    rows = request_rows(api_requests.filter(F.col("path").startswith(AUTH)), "req_id", "ts", "method", "path", "user_id",
                        "content_type", "body", "password_ok", "new_password_hash", "minted")
    kind = F.when(verify, "verify").otherwise(kinds[F.concat_ws(" ", "method", "path")])
    rows = decode_bodies(rows.withColumn("kind", kind).filter("kind is not null"))
    is_kind = lambda *names: F.col("kind").isin(*names)
    given = (F.when(is_kind("verify"), last_segment(F.col("path"))).when(is_kind("use_reset"), field("token"))
             .when(is_kind("use_code"), field("code")).when(is_kind("login") & ~field_falsy("otp"), field("otp")))
    changes = [F.when(has_field(key), F.struct(F.lit(column), field(key))) for key, column in PROFILE_FIELDS.items()]
    return rows.filter(~is_kind("profile") | F.col("doc").isNotNull()).select(
        "req_id", micros(F.col("ts")).alias("at"), "kind",
        F.when(is_kind("register", "login", "issue_code", "use_code", "issue_reset"), email_key(field("email"))).alias("address"),
        F.when(is_kind("profile", "password", "erase"), F.col("user_id")).alias("user"), given.alias("given"),
        field("purpose").alias("purpose"),
        F.when(is_kind("register"), _registration_ok()).otherwise(F.coalesce("password_ok", F.lit(False))).alias("ok"),
        F.col("new_password_hash").alias("hash"), F.map_from_entries(F.array_compact(F.array(*changes))).alias("changes"), "minted")


def account_events(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Account requests with the ``address`` whose state they read or change, and the stored users of these addresses.

    Requests of users who never existed or with tokens that were never issued change nothing and are left out.
    """
    events = _decoded(api_requests).checkpoint()
    joined = events.filter("kind = 'register' and ok").select(F.col("req_id").cast("string").alias("user"), "address", F.lit(1).alias("new"))
    stored = users.select(F.col("id").alias("user"), email_key("email").alias("address"), F.lit(0).alias("new"))
    owners = stored.union(joined).groupBy("user").agg(F.min_by("address", "new").alias("address"))
    issued = (events.filter("kind in ('register', 'issue_reset') and address is not null")
              .select("address", F.explode("minted").alias("minted")).select(F.col("minted.token").alias("given"), "address").distinct())
    routed = (events.filter("address is not null")
              .unionByName(events.filter("user is not null").drop("address").join(owners, "user"))
              .unionByName(events.filter("kind in ('verify', 'use_reset')").drop("address").join(issued, "given")))
    present = (users.withColumn("address", email_key("email")).join(routed.select("address").distinct(), "address", "left_semi")
               .select("address", F.lit("stored").alias("kind"), F.col("id").alias("user"), F.coalesce("is_active", F.lit(False)).alias("ok")))
    return routed.unionByName(present, allowMissingColumns=True)


class Account:
    """What requests changed about one user."""

    def __init__(self, user: str, active: bool = True, created: int | None = None):
        self.user, self.active, self.created, self.erased = user, active, created, False
        self.verified = self.last_login = self.password_req_id = self.hash = self.updated = None
        self.changes: dict[str, str | None] = {}
        self.codes: dict[str | None, tuple[str, int]] = {}  # the newest code of each purpose
        self.reset: tuple[str, int] | None = None
        self.tokens: dict[str, tuple[str, int]] = {}  # of new users

    def use_code(self, purpose: str | None, code: str | None, at: int) -> bool:
        known, expires = self.codes.get(purpose, (None, 0))
        if code is None or known != code or at >= expires:
            return False
        del self.codes[purpose]
        return True

    def set_password(self, request: dict) -> None:
        self.hash, self.password_req_id, self.updated = request["hash"], request["req_id"], request["at"]
        self.tokens = {token: kept for token, kept in self.tokens.items() if kept[0] != "REFRESH"}

    def keep_tokens(self, request: dict) -> None:
        self.tokens.update((m["token"], (m["kind"], request["at"] + LIFETIMES[m["kind"]])) for m in request["minted"] or ()
                           if m["kind"] in ("EMAIL_VERIFICATION", "REFRESH"))


def apply_request(accounts: dict[str, Account], request: dict) -> Account | None:
    """Apply one request to the living ``accounts`` of an address; returns a stored user who was erased by it."""
    kind, at, given = request["kind"], request["at"], request["given"]
    holder = accounts[min(accounts)] if accounts else None
    sender = accounts.get(request["user"])
    if kind == "stored":
        accounts[request["user"]] = Account(request["user"], request["ok"])
    elif kind == "register":
        if request["ok"] and not accounts:
            new = accounts[str(request["req_id"])] = Account(str(request["req_id"]), created=at)
            new.set_password(request)
            new.changes = dict(request["changes"])
            new.keep_tokens(request)
    elif kind == "login":
        if holder and holder.active and request["ok"] and (given is None or holder.use_code(LOGIN_PURPOSE, given, at)):
            holder.last_login = holder.updated = at
            if holder.created is not None:
                holder.keep_tokens(request)
    elif kind in ("issue_code", "issue_reset"):
        for minted in request["minted"] or () if holder else ():
            valid = minted["token"], at + LIFETIMES[minted["kind"]]
            if kind == "issue_code" and minted["kind"] == "OTP":
                holder.codes[request["purpose"]] = valid
            elif kind == "issue_reset" and minted["kind"] == "PASSWORD_RESET":
                holder.reset = valid
    elif kind == "use_code":
        if holder:
            holder.use_code(request["purpose"], given, at)
    elif kind == "use_reset":
        for account in accounts.values():
            if account.reset and account.reset[0] == given and at <= account.reset[1]:
                account.reset = None
                account.set_password(request)
    elif kind == "verify":
        for account in accounts.values():
            if account.tokens.get(given, ("", 0))[0] == "EMAIL_VERIFICATION" and at <= account.tokens[given][1]:
                del account.tokens[given]
                account.verified, account.updated = True, at
    elif sender and kind == "profile":
        sender.changes.update(request["changes"])
        sender.updated = at
    elif sender and request["ok"] and kind == "password":
        sender.set_password(request)
    elif sender and request["ok"] and kind == "erase":
        del accounts[sender.user]
        sender.erased = True
        return sender if sender.created is None else None
    return None


OUTCOMES = pa.schema([
    ("user", pa.string()), ("address", pa.string()), ("erased", pa.bool_()), ("verified", pa.bool_()), ("last_login", pa.int64()),
    ("password_req_id", pa.int64()), ("hash", pa.string()), ("changes", pa.map_(pa.string(), pa.string())), ("created", pa.int64()),
    ("updated", pa.int64()), ("tokens", pa.list_(pa.struct([("token", pa.string()), ("kind", pa.string()), ("expires", pa.int64())])))])
OUTCOME_COLUMNS = ("user string, address string, erased boolean, verified boolean, last_login long, password_req_id long, hash string, "
                   "changes map<string,string>, created long, updated long, tokens array<struct<token:string,kind:string,expires:long>>")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    address, accounts, erased = None, {}, []

    def outcomes() -> list[dict]:
        touched = erased + [account for account in accounts.values() if account.updated is not None]
        return [{**{name: getattr(account, name, None) for name in OUTCOMES.names}, "address": address,
                 "changes": list(account.changes.items()),
                 "tokens": [{"token": token, "kind": kind, "expires": expires} for token, (kind, expires) in account.tokens.items()]}
                for account in touched]

    for batch in batches:
        rows = []
        for request in batch.to_pylist():
            if request["address"] != address:
                rows += outcomes()
                address, accounts, erased = request["address"], {}, []
            if gone := apply_request(accounts, request):
                erased.append(gone)
        yield pa.RecordBatch.from_pylist(rows, OUTCOMES)
    yield pa.RecordBatch.from_pylist(outcomes(), OUTCOMES)


def replay_accounts(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """What the requests changed: one row per user who is new, changed or erased. New users have ``created``."""
    spark = users.sparkSession
    events = account_events(api_requests, users)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored users have no time and come first.
    ordered = events.repartition(partitions, "address").sortWithinPartitions("address", F.asc_nulls_first("at"), "req_id")
    return ordered.mapInArrow(_replay, OUTCOME_COLUMNS)


def users_afterwards(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Users who remain or are new, with ``is_new`` and ``password_req_id`` (NULL for a stored password)."""
    known = outcomes.filter("created is null").drop("address", "created", "tokens")
    names = PROFILE_FIELDS.values()
    value = {name: F.when(F.map_contains_key("changes", F.lit(name)), F.col("changes")[name]).otherwise(F.col(name)) for name in names}
    value |= {"is_email_verified": F.coalesce("verified", "is_email_verified"),
              "last_login": F.coalesce(from_micros(F.col("changed_login")), F.col("last_login")),
              "password_hash": F.when(F.col("password_req_id").isNotNull(), F.col("hash")).otherwise(F.col("password_hash")),
              "updated_at": F.coalesce(from_micros(F.col("updated")), F.col("updated_at"))}
    joined = users.join(known.withColumnRenamed("last_login", "changed_login"), users.id == known.user, "left").filter("erased is null or not erased")
    stored = joined.select(*[value.get(name, F.col(name)).alias(name) for name in users.columns], F.lit(False).alias("is_new"), "password_req_id")
    created = from_micros(F.col("created"))
    new = outcomes.filter("created is not null").select(
        F.col("user").alias("id"), F.col("address").alias("email"), F.col("hash").alias("password_hash"),
        *[F.col("changes")[name].alias(name) for name in names], F.coalesce("verified", F.lit(False)).alias("is_email_verified"),
        F.lit(True).alias("is_active"), F.lit("USER").alias("role"), from_micros(F.col("last_login")).alias("last_login"),
        created.alias("created_at"), from_micros(F.col("updated")).alias("updated_at"), F.lit(True).alias("is_new"), "password_req_id")
    return stored.unionByName(new, allowMissingColumns=True)


def wallets_afterwards(wallets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Wallets without those of erased users, and an empty one for each new user."""
    erased = outcomes.filter("erased").select(F.col("user").alias("user_id"))
    created = from_micros(F.col("created"))
    new = outcomes.filter("created is not null").select(
        F.concat(F.lit("wallet-"), "user").alias("id"), F.col("user").alias("user_id"), F.lit(0).cast(MONEY).alias("balance"),
        F.lit(DEFAULT_CURRENCY).alias("currency"), F.lit(True).alias("is_active"), created.alias("created_at"), created.alias("updated_at"))
    return wallets.join(erased, "user_id", "left_anti").select(wallets.columns).unionByName(new)


def transactions_afterwards(transactions: DataFrame, wallets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Transactions without those of erased users' wallets."""
    erased = outcomes.filter("erased").select(F.col("user").alias("user_id"))
    gone = wallets.join(erased, "user_id", "left_semi").select(F.col("id").alias("wallet_id"))
    return transactions.join(gone, "wallet_id", "left_anti").select(transactions.columns)


def tokens_afterwards(outcomes: DataFrame) -> DataFrame:
    """Unused verification and refresh tokens of new users; those of erased users are gone with them."""
    return (outcomes.filter("created is not null").select("user", F.explode("tokens").alias("t"))
            .select("t.token", "t.kind", F.col("user").alias("user_id"), from_micros(F.col("t.expires")).alias("expires_at")))
