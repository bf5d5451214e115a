"""Queries of the wallet ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger
from ..sources.requests import decode_requests as decode
from ..sources.requests import undecodable
from ..sources.runs import run_folder, write_table
from ..sources.snapshots import write_snapshot
from ..sources.tables import Tables


def _spent(t: Tables) -> DataFrame:
    wreq = ledger.wallet_requests(t.api_requests)
    pre = ledger.prechecked(wreq, t.users, t.wallets)
    return ledger.spend_references(pre, t.transactions)


def _replay(t: Tables) -> DataFrame:
    return ledger.replay(_spent(t))


def _verdict_columns(v: DataFrame) -> DataFrame:
    return v.select("req_id", "wallet_id", "accepted", "reason", "amount", "balance_after")


def replay_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every wallet request applied in order: one verdict with the balance after it."""
    return _verdict_columns(_replay(Tables(spark, root)))


def settle_wallets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Close a batch of wallet requests: what each wallet took in and paid out, and its new balance.

    Writes to ``out`` (a new folder; by default one for this run) the ``verdicts`` of all requests and,
    derived from them, the new ``transactions``, and ``wallets`` and ``users`` as they are afterwards.
    """
    t, out = Tables(spark, root), out or run_folder(spark, "settle-wallets")
    verdicts = write_table(_replay(t), out, "verdicts")
    write_table(ledger.new_transactions(verdicts, ledger.wallet_requests(t.api_requests)), out, "transactions")
    write_table(ledger.closing_balances(t.wallets, verdicts), out, "wallets")
    write_table(ledger.renewed_users(t.users, verdicts), out, "users")
    return ledger.settlements(t.wallets, verdicts)


def withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Withdrawal verdicts against running balances."""
    return _verdict_columns(_replay(Tables(spark, root)).filter(F.col("op") == "withdraw"))


def subscription_payments(spark: SparkSession, root: str) -> DataFrame:
    """Subscription payment verdicts with the new expiry of accepted ones."""
    v = _replay(Tables(spark, root)).filter(F.col("op") == "pay")
    return v.select("req_id", "wallet_id", "accepted", "reason", "amount", "balance_after", "new_expiry")


def subscription_periods(spark: SparkSession, root: str) -> DataFrame:
    """Final subscription expiry per paying user."""
    return ledger.subscription_periods(_replay(Tables(spark, root)))


def deposits(spark: SparkSession, root: str) -> DataFrame:
    """Card or manual deposit verdicts (no balance needed, so no fold)."""
    f = _spent(Tables(spark, root)).filter(F.col("op") == "deposit")
    return f.select("req_id", "wallet_id", F.col("reason").isNull().alias("accepted"), "reason", "amount",
                    "reference")


def mobile_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Mobile-money webhook verdicts (no balance needed, so no fold)."""
    f = _spent(Tables(spark, root)).filter(F.col("op") == "webhook")
    return f.select("req_id", "wallet_id", F.col("reason").isNull().alias("accepted"), "reason", "amount",
                    "reference", F.concat(F.lit("Mobile Money Deposit ("), F.col("reference"), F.lit(")"))
                    .alias("description"))


def dedupe_references(spark: SparkSession, root: str) -> DataFrame:
    """Which otherwise-valid deposit spends each payment reference."""
    return ledger.reference_verdicts(_spent(Tables(spark, root)))


def resolve_payers(spark: SparkSession, root: str) -> DataFrame:
    """Webhook phones resolved to a user and wallet."""
    t = Tables(spark, root)
    return ledger.resolve_payers(ledger.wallet_requests(t.api_requests), t.users, t.wallets)


def coerce_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amounts of wallet request bodies parsed to cents."""
    return ledger.coerce_amounts(ledger.wallet_requests(Tables(spark, root).api_requests))


def wallet_balances(spark: SparkSession, root: str) -> DataFrame:
    """Implied versus stored balance per wallet."""
    t = Tables(spark, root)
    return ledger.wallet_balances(t.wallets, t.transactions)


def wallet_statements(spark: SparkSession, root: str, n: int = ledger.STATEMENT_SIZE) -> DataFrame:
    """Each wallet with its newest transactions."""
    t = Tables(spark, root)
    return ledger.wallet_statements(t.wallets, t.transactions, n)


def ensure_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Default wallets for users who opened the wallet page without one."""
    t = Tables(spark, root)
    return ledger.ensure_wallets(t.api_requests, t.users, t.wallets)


def decode_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every logged request with its route and decoded body fields.

    Writes requests with unreadable bodies to ``undecodable_requests`` below ``out`` (a new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "decode-requests")
    write_snapshot(spark, {"undecodable_requests": undecodable(t.api_requests)}, out)
    return decode(t.api_requests)


# Reference SQL (DuckDB dialect) for the balance audit; the tests compare the query with it.
WALLET_BALANCES_SQL = """
SELECT w.id AS wallet_id, w.balance AS stored,
       CAST(coalesce(s.implied, 0) AS DECIMAL(15,2)) AS implied,
       CAST(w.balance - coalesce(s.implied, 0) AS DECIMAL(15,2)) AS difference
FROM wallets w LEFT JOIN (
  SELECT wallet_id, sum(CASE WHEN type IN ('DEPOSIT', 'WITHDRAWAL') THEN amount
                             WHEN type = 'SUBSCRIPTION_PAYMENT' THEN -amount ELSE 0 END) AS implied
  FROM transactions WHERE status = 'COMPLETED' GROUP BY wallet_id) s ON s.wallet_id = w.id
"""

ENSURE_WALLETS_SQL = """
SELECT r.user_id, CAST(0 AS DECIMAL(15,2)) AS balance, 'Ar' AS currency, true AS is_active,
       min(r.ts) AS created_at
FROM (SELECT DISTINCT req_id, ts, method, path, user_id FROM api_requests) r
WHERE r.method = 'GET' AND r.path = '/api/wallet' AND r.user_id IS NOT NULL
  AND r.user_id IN (SELECT id FROM users) AND r.user_id NOT IN (SELECT user_id FROM wallets)
GROUP BY r.user_id
"""
