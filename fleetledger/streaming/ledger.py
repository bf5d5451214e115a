"""Continuous wallet ledger: verdicts as requests arrive, state carried between batches.

The request log is read as a stream; repeated request ids are dropped by a stateful
``distinct``. Two keyed states follow. The first knows every reference ever spent (they stay
unique forever, so nothing expires); stored transactions fill it before the first batch. The
second holds the balance and subscription expiry of every wallet that had a request, and
applies new requests by the rule of the batch job.

A batch touches only the wallets and the buckets of references that occur in it, and writes its verdicts and
transactions to folders of its own; a repeated batch replaces them with the same content. All
requests of one wallet in one batch are in memory together: ``files_per_batch`` bounds them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators import ledger
from ..sources.tables import Tables
from .common import feed, keep_state_on_disk, new_run_dir, read_written, write_changes

VERDICT_COLUMNS = ("req_id", "wallet_id", "accepted", "reason", "amount", "balance_after")
JUDGED = ("req_id long, wallet_id string, op string, owner string, user_known boolean, reason string, amount_c long, "
          "start_c long, ts_us long, expiry_us long, reference string")
NAMES = [column.split()[0] for column in JUDGED.split(", ")]
SPREAD = 64  # groups for the requests that spend no reference
BUCKETS = 1 << 14  # references share a state entry each, so that the calls for state don't grow with their number


def _in_order(rows: Iterator[Row]) -> list[dict]:
    """All requests of one key by time."""
    return sorted((dict(zip(NAMES, row)) for row in rows), key=lambda request: (request["ts_us"], request["req_id"]))


class SpentReferences(StatefulProcessor):
    """Lets the first request with a reference pass and refuses the others; a key is a bucket of references."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spent = handle.getValueState("spent", "references array<string>")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.spent.update((list(initialState["stored"]),))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if not key[0]:
            yield from (Row(**dict(zip(NAMES, row))) for row in rows)
            return
        known = self.spent.get()
        spent = set(known[0]) if known else set()
        before = len(spent)
        for request in _in_order(rows):
            if request["reference"] in spent:
                request["reason"] = "duplicate_reference"
            spent.add(request["reference"])
            yield Row(**request)
        if len(spent) > before:
            self.spent.update((list(spent),))

    def close(self) -> None:
        pass


class WalletBalances(StatefulProcessor):
    """Applies the requests of one wallet to its balance and its owner's subscription."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.wallet = handle.getValueState("wallet", "balance long, expiry long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        requests = _in_order(rows)
        owned = requests[0]["wallet_id"] is not None
        balance, expiry = (owned and self.wallet.get()) or (requests[0]["start_c"] or 0, requests[0]["expiry_us"])
        for r in requests:
            reason, amount, paid_until = r["reason"], r["amount_c"], None
            if owned and reason is None:
                reason, balance, paid_until = ledger.settle(r["op"], amount, r["user_known"], r["ts_us"], balance, expiry)
                expiry = expiry if paid_until is None else paid_until
            yield Row(req_id=r["req_id"], ts_us=r["ts_us"], op=r["op"], owner=r["owner"], wallet_id=r["wallet_id"],
                      accepted=owned and reason is None, reason=reason,
                      amount_c=-amount if amount is not None and r["op"] == "withdraw" else amount,
                      balance_after_c=balance if owned else None, new_expiry_us=paid_until, reference=r["reference"])
        if owned:
            self.wallet.update((balance, expiry))

    def close(self) -> None:
        pass


def verdicts(t: Tables, api_requests: DataFrame) -> DataFrame:
    """Verdicts of a stream of requests, with their references."""
    pre = ledger.prechecked(ledger.wallet_requests(api_requests), t.users, t.wallets).withColumnRenamed("pre_reason", "reason")
    spends = F.col("op").isin("deposit", "webhook") & F.col("reason").isNull() & F.col("reference").isNotNull()
    bucket = F.pmod(F.xxhash64("reference"), F.lit(BUCKETS))
    group = F.when(spends, bucket).otherwise(F.pmod(F.xxhash64("req_id"), F.lit(SPREAD)))
    requests = ledger.fold_input(pre, "reference", spends.alias("spends"), group.alias("group"))
    stored = (t.transactions.filter("reference is not null").groupBy(F.lit(True).alias("spends"), bucket.alias("group"))
              .agg(F.collect_set("reference").alias("stored")))
    judged = requests.groupBy("spends", "group").transformWithState(
        SpentReferences(), JUDGED, "append", "None", initialState=stored.groupBy("spends", "group"))
    wallet = F.coalesce("wallet_id", F.concat(F.lit("#"), F.pmod(F.xxhash64("req_id"), F.lit(SPREAD)).cast("string")))
    return ledger.fold_output(judged.withColumn("wallet", wallet).groupBy("wallet").transformWithState(
        WalletBalances(), f"{ledger.FOLD_SCHEMA}, reference string", "append", "None"), "reference")


def run(spark: SparkSession, root: str, base: str, files_per_batch: int | None = None) -> None:
    """Take in all requests that have arrived since the last run with the same ``base``."""
    keep_state_on_disk(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_changes(f"{base}/verdicts")(batch.drop("reference"), batch_id)
        write_changes(f"{base}/transactions")(ledger.new_transactions(batch.drop("reference"), batch), batch_id)
        batch.unpersist()

    (verdicts(Tables(spark, root), feed(spark, root, "api_requests", files_per_batch)).writeStream.foreachBatch(write)
     .option("checkpointLocation", f"{base}/_checkpoints/ledger").trigger(availableNow=True).start().awaitTermination())


def stream_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of every wallet request, produced batch by batch from the request stream."""
    base = new_run_dir(spark, "stream-ledger")
    run(spark, root, base)
    out = read_written(spark, f"{base}/verdicts")
    if out is None:
        return spark.createDataFrame([], "req_id bigint, wallet_id string, accepted boolean, reason string, "
                                         "amount decimal(15,2), balance_after decimal(15,2)")
    return out.select(*VERDICT_COLUMNS)
