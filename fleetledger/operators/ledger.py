"""Prepaid wallet ledger: deposits, withdrawals, subscription payments and mobile-money webhooks.

Plan of the replay:

1. Decode every wallet request and settle the checks that do not depend on a balance
   (authentication, amount, wallet lookup, payer lookup). These are joins and column
   expressions over the whole log, fully parallel.
2. Spend payment references: a reference already stored is spent; otherwise the first
   otherwise-valid deposit or webhook spends it. A window per reference (references are
   nearly unique, so no partition is hot) plus an anti-join with stored transactions.
3. Fold each wallet's requests in (ts, req_id) order. A refused debit changes every later
   verdict, so this is a true sequential dependency per wallet: the rows are hash
   partitioned by wallet, sorted within partitions, and streamed through ``mapInPandas``
   carrying only (wallet, balance, expiry) between rows and Arrow batches. Memory stays
   constant however many requests one wallet has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, from_cents, parse_amount, to_cents
from ..functions.times import MICROS_PER_DAY, from_micros, micros
from ..sources.requests import decode_bodies, field, field_falsy, request_rows

# Wallet routes (POST) and the operation each performs.
WALLET_ROUTES = {
    "/api/wallet/deposit": "deposit",
    "/api/wallet/withdraw": "withdraw",
    "/api/wallet/pay-subscription": "pay",
    "/api/wallet/webhook/mobile-money": "webhook",
}
WEBHOOK_REQUIRED = ("phone", "amount", "reference")
SUBSCRIPTION_DAYS = 30
DEFAULT_CURRENCY = "Ar"
STATEMENT_SIZE = 10


def wallet_requests(api_requests: DataFrame) -> DataFrame:
    """Decoded wallet requests: req_id, ts, op, user_id, phone, reference, raw_amount, amount, missing."""
    route_map = F.create_map(*[x for kv in WALLET_ROUTES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    r = request_rows(api_requests.filter((F.col("method") == "POST") & F.col("path").isin(*WALLET_ROUTES)),
                     "req_id", "ts", "path", "user_id", "content_type", "body")
    d = decode_bodies(r).withColumn("op", route_map[F.col("path")])
    missing = F.filter(F.array(*[F.when(field_falsy(k), F.lit(k)) for k in WEBHOOK_REQUIRED]),
                       lambda x: x.isNotNull())
    return d.select(
        "req_id", "ts", "op", "user_id", "body_ok", "present",
        field("phone").alias("phone"), field("reference").alias("reference"),
        field("amount").alias("raw_amount"), parse_amount(field("amount")).alias("amount"),
        F.when(F.col("op") == "webhook", missing).alias("missing"))


def coerce_amounts(wreq: DataFrame) -> DataFrame:
    """Wallet request bodies that carry an amount key: raw text, parsed amount, ok."""
    return (wreq.filter(F.array_contains("present", "amount"))
            .select("req_id", F.col("raw_amount").alias("raw"), "amount", F.col("amount").isNotNull().alias("ok")))


def payers_by_phone(users: DataFrame) -> DataFrame:
    """One user per phone: the earliest by (created_at, id); ambiguous when several share it."""
    return (users.filter(F.col("phone").isNotNull())
            .groupBy("phone")
            .agg(F.min_by("id", F.struct("created_at", "id")).alias("payer_id"),
                 (F.count(F.lit(1)) > 1).alias("ambiguous")))


def _wallet_lookup(wallets: DataFrame, prefix: str) -> DataFrame:
    """The wallet that serves each user: the one with the smallest id if there are several."""
    first = wallets.groupBy(F.col("user_id").alias(f"{prefix}user")).agg(F.min(F.struct("id", "is_active", "balance")).alias("w"))
    return first.select(f"{prefix}user", F.col("w.id").alias(f"{prefix}wallet_id"), F.col("w.is_active").alias(f"{prefix}active"),
                        F.col("w.balance").alias(f"{prefix}balance"))


def _attach_payer(df: DataFrame, users: DataFrame, wallets: DataFrame) -> DataFrame:
    payers = payers_by_phone(users).withColumnRenamed("phone", "__phone")
    w = _wallet_lookup(wallets, "p_")
    j = df.join(payers, df.phone == payers.__phone, "left")
    j = j.join(w, j.payer_id == w.p_user, "left")
    reason = (F.when(F.col("payer_id").isNull(), F.lit("unknown_phone"))
              .when(F.col("p_wallet_id").isNull(), F.lit("no_wallet"))
              .when(~F.coalesce(F.col("p_active"), F.lit(False)), F.lit("inactive_wallet")))
    return j.withColumn("payer_reason", reason)


def resolve_payers(wreq: DataFrame, users: DataFrame, wallets: DataFrame) -> DataFrame:
    """Webhook requests with a phone: payer user, wallet, ambiguity and the first failing reason."""
    hooks = wreq.filter((F.col("op") == "webhook") & F.col("phone").isNotNull())
    return _attach_payer(hooks, users, wallets).select(
        "req_id", F.col("payer_id").alias("user_id"), F.col("p_wallet_id").alias("wallet_id"),
        F.coalesce(F.col("ambiguous"), F.lit(False)).alias("ambiguous"), F.col("payer_reason").alias("reason"))


def prechecked(wreq: DataFrame, users: DataFrame, wallets: DataFrame) -> DataFrame:
    """Settle every balance-free check except reference reuse.

    Adds wallet_id, owner (the paying user), pre_reason, user_known, start_balance and the
    owner's stored subscription expiry.
    """
    w = _wallet_lookup(wallets, "o_")
    with_payer = _attach_payer(wreq, users, wallets)
    j = with_payer.join(w, with_payer.user_id == w.o_user, "left")
    is_hook = F.col("op") == "webhook"
    j = j.withColumn("owner", F.when(is_hook, F.col("payer_id")).otherwise(F.col("user_id")))
    known = users.select(F.col("id").alias("__known_id"), "subscription_expires_at")
    j = j.join(known, j.owner == known.__known_id, "left")
    wallet_id = F.when(is_hook, F.col("p_wallet_id")).otherwise(F.col("o_wallet_id"))
    start = F.when(is_hook, F.col("p_balance")).otherwise(F.col("o_balance"))
    bad_amount = F.col("amount").isNull()
    non_hook = (F.when(F.col("user_id").isNull(), F.lit("unauthenticated"))
                .when(bad_amount, F.lit("bad_amount"))
                .when(F.col("amount") <= 0, F.lit("not_positive"))
                .when(F.col("o_wallet_id").isNull(), F.lit("no_wallet")))
    hook = (F.when(F.size("missing") > 0, F.lit("missing_fields"))
            .when(bad_amount, F.lit("bad_amount"))
            .otherwise(F.col("payer_reason")))
    return j.select(
        "req_id", "ts", "op", "user_id", "owner", "phone", "reference", "amount",
        wallet_id.alias("wallet_id"), start.alias("start_balance"),
        F.col("__known_id").isNotNull().alias("user_known"), "subscription_expires_at",
        F.when(is_hook, hook).otherwise(non_hook).alias("pre_reason"))


def spend_references(pre: DataFrame, transactions: DataFrame) -> DataFrame:
    """Decide reference reuse for every request.

    A deposit or webhook that passes every other check and carries a reference is a
    candidate. A reference already stored is spent; otherwise the first candidate by
    (ts, req_id) spends it. Adds candidate, first, stored and reason (the final balance-free
    reason). The window is keyed by reference for candidates and by request id for all
    other rows, so the many requests without a reference do not share one partition.
    """
    stored = (transactions.filter(F.col("reference").isNotNull())
              .select(F.col("reference").alias("__ref")).distinct())
    j = pre.join(stored, pre.reference == stored.__ref, "left")
    cand = (F.col("op").isin("deposit", "webhook") & F.col("pre_reason").isNull()
            & F.col("reference").isNotNull())
    j = j.withColumn("candidate", cand)
    key = F.when(F.col("candidate"), F.col("reference")).otherwise(F.concat(F.lit("#"), F.col("req_id").cast("string")))
    order = Window.partitionBy(F.col("candidate"), key).orderBy("ts", "req_id")
    is_stored = F.col("__ref").isNotNull()
    first = F.col("candidate") & ~is_stored & (F.row_number().over(order) == 1)
    j = j.select("*", first.alias("first"), (F.col("candidate") & is_stored).alias("stored")).drop("__ref")
    reason = F.coalesce(F.col("pre_reason"),
                        F.when(F.col("candidate") & ~F.col("first"), F.lit("duplicate_reference")))
    return j.withColumn("reason", reason)


def reference_verdicts(spent: DataFrame) -> DataFrame:
    """req_id, reference, first, stored for candidate deposits and webhooks."""
    return spent.filter(F.col("candidate")).select("req_id", "reference", "first", "stored")


FOLD_SCHEMA = ("req_id long, ts_us long, op string, owner string, wallet_id string, accepted boolean, "
               "reason string, amount_c long, balance_after_c long, new_expiry_us long")


def settle(op: str, amount: int, known: bool, ts: int, balance: int, expiry: int | None) -> tuple[str | None, int, int | None]:
    """Apply one request to a wallet: why it is refused, the balance after it, and the expiry that it pays for."""
    if op in ("deposit", "webhook"):
        return None, balance + amount, None
    if balance < amount:
        return "insufficient_funds", balance, None
    if op != "pay":
        return None, balance - amount, None
    if not known:
        return "unknown_user", balance, None
    start = expiry if expiry is not None and expiry > ts else ts
    return None, balance - amount, start + SUBSCRIPTION_DAYS * MICROS_PER_DAY


def fold_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply one sorted partition of wallet requests in order, carrying state across batches."""
    current = None
    balance = 0
    expiry = None
    for pdf in batches:
        n = len(pdf)
        accepted = [False] * n
        reasons = [None] * n
        after = [None] * n
        expiries = [None] * n
        wallets = pdf["wallet_id"].tolist()
        ops = pdf["op"].tolist()
        amounts = pdf["amount_c"].tolist()
        starts = pdf["start_c"].tolist()
        pre = pdf["reason"].tolist()
        known = pdf["user_known"].tolist()
        ts = pdf["ts_us"].tolist()
        exp0 = pdf["expiry_us"].tolist()
        for i in range(n):
            wallet = wallets[i]
            reason = pre[i]
            if wallet is None:
                # Requests without a wallet were refused by a balance-free check.
                accepted[i] = False
                reasons[i] = reason
                continue
            if wallet != current:
                current = wallet
                balance = int(starts[i]) if starts[i] == starts[i] else 0
                e0 = exp0[i]
                expiry = int(e0) if e0 is not None and e0 == e0 else None
            if reason is None:
                reason, balance, expiries[i] = settle(ops[i], int(amounts[i]), known[i], int(ts[i]), balance, expiry)
                expiry = expiry if expiries[i] is None else expiries[i]
            accepted[i] = reason is None
            reasons[i] = reason
            after[i] = balance
        signed = pdf["amount_c"].where(pdf["op"] != "withdraw", -pdf["amount_c"])
        yield pd.DataFrame({
            "req_id": pdf["req_id"], "ts_us": pdf["ts_us"], "op": pdf["op"], "owner": pdf["owner"],
            "wallet_id": pdf["wallet_id"], "accepted": accepted, "reason": reasons,
            "amount_c": pd.array(signed, dtype="Int64"),
            "balance_after_c": pd.array(after, dtype="Int64"),
            "new_expiry_us": pd.array(expiries, dtype="Int64")})


def fold_input(judged: DataFrame, *more: str) -> DataFrame:
    """The columns that ``fold_requests`` reads, with money in cents and times in microseconds."""
    return judged.select(
        "req_id", "wallet_id", "op", "owner", "user_known", "reason",
        to_cents("amount").alias("amount_c"), to_cents("start_balance").alias("start_c"),
        micros(F.col("ts")).alias("ts_us"), micros(F.col("subscription_expires_at")).alias("expiry_us"), *more)


def fold_output(folded: DataFrame, *more: str) -> DataFrame:
    """Verdicts as the fold returns them, with amounts and times as the tables store them."""
    return folded.select(
        "req_id", from_micros(F.col("ts_us")).alias("ts"), "op", "owner", "wallet_id", "accepted", "reason",
        from_cents("amount_c").alias("amount"), from_cents("balance_after_c").alias("balance_after"),
        from_micros(F.col("new_expiry_us")).alias("new_expiry"), *more)


def replay(spent: DataFrame) -> DataFrame:
    """Verdicts of all wallet requests, folded per wallet in (ts, req_id) order.

    Columns: req_id, ts, op, owner, wallet_id, accepted, reason, amount (signed as stored),
    balance_after, new_expiry. Every row passes through the fold once (rows without a
    wallet are spread by request id), so the upstream plan runs a single time.
    """
    n = int(spent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.coalesce(F.col("wallet_id"), F.concat(F.lit("#"), F.col("req_id").cast("string")))
    ordered = (fold_input(spent).repartition(n, spread)
               .sortWithinPartitions(F.col("wallet_id").asc_nulls_first(), "ts_us", "req_id"))
    return fold_output(ordered.mapInPandas(fold_requests, FOLD_SCHEMA))


def subscription_periods(verdicts: DataFrame) -> DataFrame:
    """Per user with accepted subscription payments: payment count and final expiry."""
    paid = verdicts.filter((F.col("op") == "pay") & F.col("accepted"))
    return paid.groupBy(F.col("owner").alias("user_id")).agg(
        F.count(F.lit(1)).alias("payments"), F.max("new_expiry").alias("final_expiry"))


def new_transactions(verdicts: DataFrame, wreq: DataFrame) -> DataFrame:
    """One COMPLETED transaction per accepted request, as the ledger stores it."""
    kinds = F.create_map(F.lit("deposit"), F.lit("DEPOSIT"), F.lit("webhook"), F.lit("DEPOSIT"),
                         F.lit("withdraw"), F.lit("WITHDRAWAL"), F.lit("pay"), F.lit("SUBSCRIPTION_PAYMENT"))
    refs = wreq.select(F.col("req_id").alias("__rid"), "reference")
    acc = verdicts.filter(F.col("accepted"))
    j = acc.join(refs, acc.req_id == refs.__rid, "left")
    description = (F.when(F.col("op") == "webhook", F.concat(F.lit("Mobile Money Deposit ("), F.col("reference"),
                                                              F.lit(")")))
                   .when(F.col("op") == "pay", F.concat(F.lit("Subscription payment until "),
                                                        F.date_format("new_expiry", "yyyy-MM-dd")))
                   .when(F.col("op") == "withdraw", F.lit("Withdrawal"))
                   .otherwise(F.lit("Deposit")))
    return j.select(
        F.concat(F.lit("txn-"), F.col("req_id").cast("string")).alias("id"), "wallet_id", "amount",
        kinds[F.col("op")].alias("type"), F.lit("COMPLETED").alias("status"), description.alias("description"),
        F.when(F.col("op").isin("deposit", "webhook"), F.col("reference")).alias("reference"),
        F.lit(None).cast("string").alias("metadata"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def closing_balances(wallets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Wallets with the balance after the last accepted request of each."""
    last = (verdicts.filter("accepted")
            .groupBy(F.col("wallet_id").alias("__wid"))
            .agg(F.max_by("balance_after", F.struct("ts", "req_id")).alias("__bal"),
                 F.max("ts").alias("__ts")))
    j = wallets.join(last, wallets.id == last.__wid, "left")
    out = []
    for c in wallets.columns:
        if c == "balance":
            out.append(F.coalesce(F.col("__bal"), F.col("balance")).alias("balance"))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("__ts"), F.col("updated_at")).alias("updated_at"))
        else:
            out.append(F.col(c))
    return j.select(*out)


def settlements(wallets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per wallet: opening balance, money in and out by accepted requests, closing balance."""
    total = lambda *ops: F.sum(F.when(F.col("op").isin(*ops), F.col("amount")))
    sums = verdicts.filter("accepted").groupBy("wallet_id").agg(
        total("deposit", "webhook").alias("deposited"), (-total("withdraw")).alias("withdrawn"),
        total("pay").alias("subscriptions"), F.count("*").alias("accepted"))
    money = {c: F.coalesce(c, F.lit(0)).cast("decimal(25,2)") for c in ("deposited", "withdrawn", "subscriptions")}
    settled = (wallets.select(F.col("id").alias("wallet_id"), F.col("balance").alias("opening")).join(sums, "wallet_id", "left")
               .withColumns({**money, "accepted": F.coalesce("accepted", F.lit(0))}))
    closing = F.col("opening") + F.col("deposited") - F.col("withdrawn") - F.col("subscriptions")
    return settled.select("wallet_id", "opening", *money, closing.cast(MONEY).alias("closing"), "accepted")


def renewed_users(users: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Users with the subscription expiry that their accepted payments lead to."""
    periods = subscription_periods(verdicts).select(F.col("user_id").alias("id"), "final_expiry")
    expiry = F.coalesce("final_expiry", "subscription_expires_at")
    return users.join(periods, "id", "left").withColumn("subscription_expires_at", expiry).select(users.columns)


def wallet_balances(wallets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Balance implied by completed transactions and its difference from the stored balance.

    Deposits and withdrawals are stored with their sign; subscription payments are stored
    positive and debit the wallet. The sum is partially aggregated before the shuffle, so
    a wallet with a large share of the ledger costs no more than any other.
    """
    sign = (F.when(F.col("type") == "DEPOSIT", 1).when(F.col("type") == "WITHDRAWAL", 1)
            .when(F.col("type") == "SUBSCRIPTION_PAYMENT", -1).otherwise(0))
    t = transactions.filter(F.col("status") == "COMPLETED")
    implied = t.groupBy(F.col("wallet_id").alias("__wid")).agg(F.sum(F.col("amount") * sign).alias("__sum"))
    j = wallets.join(implied, wallets.id == implied.__wid, "left")
    imp = F.coalesce(F.col("__sum"), F.lit(0)).cast(MONEY)
    return j.select(F.col("id").alias("wallet_id"), F.col("balance").alias("stored"), imp.alias("implied"),
                    (F.col("balance") - imp).cast(MONEY).alias("difference"))


def wallet_statements(wallets: DataFrame, transactions: DataFrame, n: int = STATEMENT_SIZE) -> DataFrame:
    """Each wallet with its ``n`` newest transactions (by created_at, id), newest first.

    ``row_number() <= n`` plans as a WindowGroupLimit, which keeps only n rows per wallet
    in each partition before the shuffle, so the nested list never holds more than n
    elements however many transactions a wallet has.
    """
    newest = Window.partitionBy("wallet_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    top = (transactions.select("wallet_id", "id", "amount", "type", "status", "created_at")
           .withColumn("__rn", F.row_number().over(newest)).filter(F.col("__rn") <= n))
    nested = top.groupBy(F.col("wallet_id").alias("__wid")).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("__rn"), F.struct("id", "amount", "type", "status", "created_at").alias("t")))).alias("__l"))
    j = wallets.join(nested, wallets.id == nested.__wid, "left")
    empty = F.array().cast("array<struct<id:string,amount:decimal(15,2),type:string,status:string,"
                           "created_at:timestamp_ntz>>")
    recent = F.coalesce(F.transform(F.col("__l"), lambda x: x["t"]), empty)
    return j.select(F.col("id").alias("wallet_id"), "user_id", "balance", recent.alias("recent"))


def ensure_wallets(requests: DataFrame, users: DataFrame, wallets: DataFrame) -> DataFrame:
    """A default wallet for each existing user that opened the wallet page and has none."""
    views = requests.filter((F.col("method") == "GET") & (F.col("path") == "/api/wallet")
                            & F.col("user_id").isNotNull())
    first = views.groupBy("user_id").agg(F.min("ts").alias("created_at"))
    first = first.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    first = first.join(wallets.select("user_id"), "user_id", "left_anti")
    return first.select("user_id", F.lit(0).cast(MONEY).alias("balance"), F.lit(DEFAULT_CURRENCY).alias("currency"),
                        F.lit(True).alias("is_active"), "created_at")
