"""Queries of the account API applied to the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import account_replay
from ..operators import accounts as acc
from ..operators import sessions_tokens
from ..sources.runs import run_folder, write_table
from ..sources.snapshots import write_snapshot
from ..session import checkpoint_dir
from ..sources.tables import Tables


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Hash-free user profiles."""
    return acc.user_profiles(Tables(spark, root).users)


def normalize_emails(spark: SparkSession, root: str) -> DataFrame:
    """Normalised email of every user and clashes between users."""
    return acc.normalize_emails(Tables(spark, root).users)


def issue_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every minted token with expiry and supersession."""
    return acc.issue_tokens(Tables(spark, root).api_requests)


def _otp_verdicts(t: Tables) -> DataFrame:
    codes = acc.issued_by_known_email(t.api_requests, t.users, f"{acc.AUTH}/generate-otp", "OTP")
    return acc.redeem_otps(acc.otp_attempts(t.api_requests, t.users), codes)


def redeem_otps(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of verify-otp requests."""
    v = _otp_verdicts(Tables(spark, root)).filter(F.col("source") == "verify")
    return v.select("req_id", "user_id", "accepted", "reason")


def apply_logins(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Login verdicts.

    Writes ``users`` with their last login below ``out`` (a new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "apply-logins")
    verdicts = write_table(acc.apply_logins(acc.login_rows(t.api_requests, t.users), _otp_verdicts(t)), out, "verdicts")
    write_snapshot(spark, {"users": acc.last_logins(t.users, verdicts)}, out)
    return verdicts.select("req_id", "user_id", "accepted", "reason")


def redeem_resets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Password reset verdicts.

    Writes ``users`` with their new password hashes below ``out`` (a new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "redeem-resets")
    verdicts = write_table(acc.redeem_resets(t.api_requests, t.users), out, "verdicts")
    write_snapshot(spark, {"users": acc.apply_new_hashes(t.users, verdicts)}, out)
    return verdicts.select("req_id", "user_id", "accepted", "reason")


def change_passwords(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Password change verdicts.

    Writes ``users`` with their new password hashes below ``out`` (a new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "change-passwords")
    verdicts = write_table(acc.change_passwords(t.api_requests, t.users), out, "verdicts")
    write_snapshot(spark, {"users": acc.apply_new_hashes(t.users, verdicts)}, out)
    return verdicts.select("req_id", "user_id", "accepted", "reason")


def patch_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Users touched by profile updates with the resulting names and phone."""
    t = Tables(spark, root)
    return acc.patch_profiles(t.api_requests, t.users)


def erase_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Account deletion verdicts.

    Writes ``users``, ``wallets`` and ``transactions`` without those of erased users below ``out`` (a new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "erase-accounts")
    verdicts = write_table(acc.erase_accounts(t.api_requests, t.users), out, "verdicts")
    write_snapshot(spark, acc.cascade_erase(verdicts, t.users, t.wallets, t.transactions), out)
    return verdicts.select("req_id", "user_id", "accepted", "reason")


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Registration verdicts with the created user ids."""
    t = Tables(spark, root)
    return acc.register_users(t.api_requests, t.users).select("req_id", "normalized", "accepted", "reason", "user_id")


def verify_emails(spark: SparkSession, root: str) -> DataFrame:
    """Email verification verdicts."""
    t = Tables(spark, root)
    regs = acc.register_users(t.api_requests, t.users)
    return acc.verify_emails(t.api_requests, regs).select("req_id", "user_id", "accepted", "reason")


def notification_outbox(spark: SparkSession, root: str, base_url: str = acc.DEFAULT_BASE_URL) -> DataFrame:
    """Outgoing verification links, reset links and codes."""
    t = Tables(spark, root)
    regs = acc.register_users(t.api_requests, t.users)
    return acc.notification_outbox(t.api_requests, t.users, regs, base_url)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """All validation failures of each account request."""
    return acc.validate_requests(Tables(spark, root).api_requests)


# Reference SQL (DuckDB dialect) for the profile projection; the tests compare with it.
USER_PROFILES_SQL = """
SELECT id, email, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, phone, role,
       is_email_verified, subscription_expires_at, created_at
FROM users
"""


def _refresh_tokens(t: Tables, otps: DataFrame | None = None, regs: DataFrame | None = None,
                    resets: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The requests that present refresh tokens, and all refresh tokens that came to exist."""
    logins = acc.apply_logins(acc.login_rows(t.api_requests, t.users), otps or _otp_verdicts(t))
    roots = sessions_tokens.root_tokens(t.api_requests, logins, regs or acc.register_users(t.api_requests, t.users)).checkpoint()
    changes = sessions_tokens.password_changes(resets or acc.redeem_resets(t.api_requests, t.users), acc.change_passwords(t.api_requests, t.users))
    presented = sessions_tokens.presenters(t.api_requests).checkpoint()
    return presented, sessions_tokens.resolve_sessions(presented, roots, changes)


def token_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle of every minted token at the end of the log.

    status: 'used', 'revoked' (a refresh token whose user changed the password), 'voided' (replaced by a newer one
    before use), 'expired', 'live', or 'not_issued' (the request that minted it was refused, so it never existed).
    """
    t = Tables(spark, root)
    checkpoint_dir(spark)
    otps, resets = _otp_verdicts(t).checkpoint(), acc.redeem_resets(t.api_requests, t.users).checkpoint()
    regs = acc.register_users(t.api_requests, t.users).checkpoint()
    _, tokens = _refresh_tokens(t, otps, regs, resets)
    asked = lambda path, kind: acc.issued_by_known_email(t.api_requests, t.users, f"{acc.AUTH}/{path}", kind).select(
        "issue_req", F.lit(kind).alias("kind"))
    joined = regs.filter("accepted").select(F.col("req_id").alias("issue_req"), F.lit("EMAIL_VERIFICATION").alias("kind"))
    issued = (asked("generate-otp", "OTP").union(asked("forgot-password", "PASSWORD_RESET")).union(joined)
              .union(tokens.select("issued.req_id", F.lit("REFRESH"))))
    used = lambda verdicts, kind: verdicts.filter("accepted").select("issue_req", F.lit(kind).alias("kind"), F.lit("used").alias("end"), F.col("ts").alias("at"))
    refresh_end = lambda end: tokens.filter(F.col(end).isNotNull()).select("issued.req_id", F.lit("REFRESH"), F.lit(end), f"{end}.ts")
    ends = (used(otps, "OTP").union(used(resets, "PASSWORD_RESET")).union(used(acc.verify_emails(t.api_requests, regs), "EMAIL_VERIFICATION"))
            .union(refresh_end("used")).union(refresh_end("revoked")))
    end_of_log = t.api_requests.agg(F.max("ts").alias("end_of_log"))
    return acc.token_states(acc.issue_tokens(t.api_requests), issued, ends, end_of_log)


def rotate_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Refresh and logout verdicts over resolved refresh-token chains."""
    t = Tables(spark, root)
    checkpoint_dir(spark)
    return sessions_tokens.rotate_sessions(*_refresh_tokens(t))


def revoke_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Refresh tokens killed by a password change or reset of their user."""
    t = Tables(spark, root)
    checkpoint_dir(spark)
    return sessions_tokens.revoke_sessions(_refresh_tokens(t)[1])


def replay_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All users after every account request of the log was applied in order.

    Writes ``users``, ``wallets``, ``transactions`` and the ``tokens`` of new users as one version below ``out`` (a
    new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "replay-accounts")
    checkpoint_dir(spark)
    outcomes = write_table(account_replay.replay_accounts(t.api_requests, t.users), out, "outcomes")
    users = account_replay.users_afterwards(t.users, outcomes)
    write_snapshot(spark, {
        "users": users.select(t.users.columns),
        "wallets": account_replay.wallets_afterwards(t.wallets, outcomes),
        "transactions": account_replay.transactions_afterwards(t.transactions, t.wallets, outcomes),
        "tokens": account_replay.tokens_afterwards(outcomes)}, out)
    return users.select("id", "email", "first_name", "last_name", "phone", "is_email_verified", "last_login", "is_new", "password_req_id")
