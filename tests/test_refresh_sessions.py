"""Sessions of refresh tokens against a plain loop over the log. All tokens and users are made up for the tests."""

import datetime as dt
import random

from fleetledger.operators import sessions_tokens

T0 = dt.datetime(2025, 4, 1)
WEEK = dt.timedelta(days=7)


def _random_log(rng):
    """Requests in order: logins, refreshes that mostly present a recent token, logouts and password changes."""
    log, tokens, at = [], ["never minted", None], T0
    for req_id in range(3000):
        at += dt.timedelta(minutes=rng.choice([0, 5, 60, 60 * 24 * 3 * (rng.random() < 0.02)]))
        kind = rng.choices(["login", "refresh", "logout", "change"], [4, 90, 2, 1])[0]
        shown = rng.choice(tokens[-3:] if rng.random() < 0.9 else tokens)
        log.append((req_id, at, kind, rng.choice("abc"), shown, f"t{req_id}"))
        if kind in ("login", "refresh"):
            tokens.append(f"t{req_id}")
    return log


def _replay(log):
    held, verdicts, revoked = {}, {}, {}
    for req_id, at, kind, user, shown, new in log:
        if kind == "login":
            held[new] = [user, at + WEEK, "live"]
        elif kind == "change":
            for token, entry in held.items():
                if entry[0] == user and entry[2] == "live":
                    entry[2], revoked[token] = "gone", (user, at)
        else:
            entry = held.get(shown)
            reason = "invalid_token" if entry is None or entry[2] == "gone" else "expired" if entry[1] < at else None
            if reason is None:
                entry[2] = "gone"
                if kind == "refresh":
                    held[new] = [entry[0], at + WEEK, "live"]
            verdicts[req_id] = (entry and entry[0], None if kind == "logout" else reason)
    return verdicts, revoked


def test_random_logs_equal_a_plain_loop(spark):
    log = _random_log(random.Random(7))
    roots = [(new, user, (at, req_id), at + WEEK) for req_id, at, kind, user, _, new in log if kind == "login"]
    shown = [(req_id, at, kind, token, new if kind == "refresh" else None) for req_id, at, kind, _, token, new in log if kind in ("refresh", "logout")]
    changes = [(user, at, req_id) for req_id, at, kind, user, _, _ in log if kind == "change"]
    pres = spark.createDataFrame(shown, "req_id long, ts timestamp_ntz, action string, token string, new_token string")
    tokens = sessions_tokens.resolve_sessions(
        pres, spark.createDataFrame(roots, "token string, user_id string, issued struct<ts:timestamp_ntz,req_id:bigint>, expires_at timestamp_ntz"),
        spark.createDataFrame(changes, "user_id string, ts timestamp_ntz, req_id long"))
    verdicts, revoked = _replay(log)
    found = sessions_tokens.rotate_sessions(pres, tokens).collect()
    assert {r.req_id: (r.user_id, r.reason) for r in found} == verdicts and len(found) == len(verdicts)
    assert {r.token: (r.user_id, r.revoked_at) for r in sessions_tokens.revoke_sessions(tokens).collect()} == revoked
    assert {reason for _, reason in verdicts.values()} == {None, "expired", "invalid_token"} and revoked


def test_a_long_session_takes_few_rounds(spark):
    links = spark.range(1, 1001).selectExpr("cast(id as string) token", "cast(greatest(1, id - 1) as string) up")
    lost = spark.createDataFrame([("x", None), ("y", "x")], "token string, up string")
    assert {tuple(r) for r in sessions_tokens.session_roots(links.union(lost)).collect()} == {(str(k), "1") for k in range(1, 1001)}
