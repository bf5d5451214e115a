"""Hand-built rows for the order-dependent rules and the text parsers.

All names, phones, references and tokens below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetledger.functions.addresses import canonical_mac, ip_valid
from fleetledger.functions.emails import normalize_email
from fleetledger.functions.money import parse_amount
from fleetledger.operators import ledger, ratelimit, sessions

REQ_SCHEMA = ("req_id bigint, ts timestamp_ntz, ip string, method string, path string, authorization string, "
              "verify_error string, user_id string, content_type string, body string, password_ok boolean, "
              "new_password_hash string, minted array<struct<kind:string,token:string>>")
USERS = ("id string, email string, password_hash string, username string, first_name string, last_name string, "
         "phone string, is_email_verified boolean, is_active boolean, role string, last_login timestamp_ntz, "
         "subscription_expires_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz")
WALLETS = ("id string, user_id string, balance decimal(15,2), currency string, is_active boolean, "
           "created_at timestamp_ntz, updated_at timestamp_ntz")
TXNS = ("id string, wallet_id string, amount decimal(15,2), type string, status string, description string, "
        "reference string, metadata string, created_at timestamp_ntz, updated_at timestamp_ntz")

T0 = dt.datetime(2024, 1, 1)


def _req(i, minutes, path, body, user="u1"):
    return (i, T0 + dt.timedelta(minutes=minutes), "10.0.0.1", "POST", path, None, None, user,
            "application/json", body, None, None, None)


def _user(uid, phone=None, expiry=None, created=T0):
    return (uid, f"{uid}@example.test", "h", None, None, None, phone, False, True, "USER", None, expiry,
            created, created)


def _replay(spark, requests, users, wallets, txns=()):
    req = spark.createDataFrame(requests, REQ_SCHEMA)
    u = spark.createDataFrame(users, USERS)
    w = spark.createDataFrame(wallets, WALLETS)
    t = spark.createDataFrame(list(txns), TXNS)
    pre = ledger.prechecked(ledger.wallet_requests(req), u, w)
    v = ledger.replay(ledger.spend_references(pre, t))
    return {r.req_id: r for r in v.collect()}


def test_overdraft_refusal_changes_later_verdicts(spark):
    wallets = [("w1", "u1", Decimal("0.00"), "Ar", True, T0, T0)]
    reqs = [_req(1, 1, "/api/wallet/deposit", '{"amount": 100}'),
            _req(2, 2, "/api/wallet/withdraw", '{"amount": 150}'),
            _req(3, 3, "/api/wallet/withdraw", '{"amount": "60"}'),
            _req(4, 4, "/api/wallet/pay-subscription", '{"amount": 40}')]
    v = _replay(spark, reqs, [_user("u1")], wallets)
    assert [v[i].accepted for i in (1, 2, 3, 4)] == [True, False, True, True]
    assert v[2].reason == "insufficient_funds"
    assert [v[i].balance_after for i in (1, 2, 3, 4)] == [Decimal("100.00"), Decimal("100.00"),
                                                         Decimal("40.00"), Decimal("0.00")]
    assert [v[i].amount for i in (1, 3, 4)] == [Decimal("100.00"), Decimal("-60.00"), Decimal("40.00")]


def test_reference_spent_once_across_wallets_and_nulls_exempt(spark):
    wallets = [("w1", "u1", Decimal("0"), "Ar", True, T0, T0), ("w2", "u2", Decimal("0"), "Ar", True, T0, T0)]
    reqs = [_req(1, 1, "/api/wallet/deposit", '{"amount": 5, "reference": "R1"}', "u1"),
            _req(2, 2, "/api/wallet/deposit", '{"amount": 5, "reference": "R1"}', "u2"),
            _req(3, 3, "/api/wallet/deposit", '{"amount": 5}', "u1"),
            _req(4, 4, "/api/wallet/deposit", '{"amount": 5}', "u2"),
            _req(5, 5, "/api/wallet/deposit", '{"amount": -5, "reference": "R2"}', "u1"),
            _req(6, 6, "/api/wallet/deposit", '{"amount": 5, "reference": "R2"}', "u2")]
    v = _replay(spark, reqs, [_user("u1"), _user("u2")], wallets)
    assert v[1].accepted and not v[2].accepted and v[2].reason == "duplicate_reference"
    assert v[3].accepted and v[4].accepted
    assert v[5].reason == "not_positive" and v[6].accepted


def test_webhook_sign_unchecked_and_inactive_wallet(spark):
    users = [_user("u1", phone="0340000001"), _user("u2", phone="0340000002")]
    wallets = [("w1", "u1", Decimal("0"), "Ar", True, T0, T0), ("w2", "u2", Decimal("0"), "Ar", False, T0, T0)]
    hook = "/api/wallet/webhook/mobile-money"
    reqs = [_req(1, 1, hook, '{"phone": "0340000001", "amount": -5, "reference": "M1"}', None),
            _req(2, 2, hook, '{"phone": "0340000002", "amount": 5, "reference": "M2"}', None),
            _req(3, 3, "/api/wallet/deposit", '{"amount": 5}', "u2"),
            _req(4, 4, hook, '{"phone": "0340000009", "amount": 5, "reference": "M3"}', None),
            _req(5, 5, hook, '{"phone": "0340000001", "amount": 5}', None)]
    v = _replay(spark, reqs, users, wallets)
    assert v[1].accepted and v[1].balance_after == Decimal("-5.00")
    assert v[2].reason == "inactive_wallet" and v[3].accepted
    assert v[4].reason == "unknown_phone" and v[5].reason == "missing_fields"


def test_subscription_periods_stack(spark):
    wallets = [("w1", "u1", Decimal("100"), "Ar", True, T0, T0)]
    pay = "/api/wallet/pay-subscription"
    reqs = [(1, dt.datetime(2024, 1, 1), "ip", "POST", pay, None, None, "u1", None, '{"amount": 1}', None, None, None),
            (2, dt.datetime(2024, 1, 10), "ip", "POST", pay, None, None, "u1", None, '{"amount": 1}', None, None, None),
            (3, dt.datetime(2024, 6, 1), "ip", "POST", pay, None, None, "u1", None, '{"amount": 1}', None, None, None)]
    v = _replay(spark, reqs, [_user("u1")], wallets)
    assert [v[i].new_expiry for i in (1, 2, 3)] == [dt.datetime(2024, 1, 31), dt.datetime(2024, 3, 1),
                                                   dt.datetime(2024, 7, 1)]


def test_rate_limit_window_anchored_at_first_hit(spark):
    rows = [(i, T0 + dt.timedelta(minutes=m), "10.0.0.7", "POST", "/api/auth/login")
            for i, m in enumerate([14, 16, 17, 29], start=1)]
    req = spark.createDataFrame(rows, "req_id bigint, ts timestamp_ntz, ip string, method string, path string")
    hits = req.withColumn("limiter", F.lit("strict")).select("req_id", "ts", "ip", "limiter")
    out = {r.req_id: r for r in ratelimit.rate_limit(hits, {"strict": 2, "general": 100}).collect()}
    assert [out[i].refused for i in (1, 2, 3, 4)] == [False, False, True, False]
    assert out[4].hit_no == 1 and out[4].window_start == T0 + dt.timedelta(minutes=29)


def test_sessions_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows, t, mid = [], T0, 0
    for dev in ("d1", "d2", "d3"):
        t = T0
        for _ in range(300):
            t += dt.timedelta(seconds=rnd.choice([5, 60, 119, 120, 121, 3600, 4000]))
            mid += 1
            rows.append((mid, dev, t))
    act = spark.createDataFrame(rows, "msg_id bigint, device_id string, ts timestamp_ntz")
    got = sorted((r.device_id, r.session_start, r.session_end, r.messages)
                 for r in sessions.sessions(act, 120).collect())
    expected = []
    for dev in ("d1", "d2", "d3"):
        ts = sorted(r[2] for r in rows if r[1] == dev)
        start, prev, n = ts[0], ts[0], 1
        for x in ts[1:]:
            if (x - prev).total_seconds() > 120:
                expected.append((dev, start, prev, n))
                start, n = x, 0
            prev = x
            n += 1
        expected.append((dev, start, prev, n))
    assert got == sorted(expected)


def test_text_parsers(spark):
    df = spark.createDataFrame(
        [(" 426000.005 ", "A.B+x@GoogleMail.com", "00-36-E0-04-FC-EF", "10.0.0.256"),
         ("NaN", "me+tag@outlook.com", "0036.e004.fcef", "fe80::1"),
         ("1,5", "  Plain@Example.org ", "0036e004fcef", "::"),
         ("12345678901234", "x@y", "00:36:e0:04:fc", "1.2.3.4")],
        "a string, e string, m string, ip string")
    out = df.select(parse_amount("a").alias("a"), normalize_email("e").alias("e"),
                    canonical_mac("m").alias("m"), ip_valid("ip").alias("ip")).collect()
    assert [r.a for r in out] == [Decimal("426000.01"), None, None, None]
    assert [r.e for r in out] == ["ab@gmail.com", "me@outlook.com", "plain@example.org", "x@y"]
    assert [r.m for r in out] == ["00:36:e0:04:fc:ef"] * 3 + [None]
    assert [r.ip for r in out] == [False, True, True, True]
