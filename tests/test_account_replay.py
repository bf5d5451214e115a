"""All account requests in order, against a plain loop. Addresses, tokens and hashes are made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal

from fleetledger.plans.accounts import replay_accounts
from fleetledger.sources.schemas import schema_of
from fleetledger.sources.snapshots import read_snapshot, write_snapshot
from helpers import spark_rows

T0 = dt.datetime(2025, 4, 1, 8)
ADDRESSES = ["a@x.test", "b@x.test", "c@x.test", "Twice@x.test", "twice@x.test", "new@x.test"]
MINUTE = dt.timedelta(minutes=1)


def _log(rng, count):
    """Requests (as dictionaries) that use tokens and ids of earlier ones, right ones and wrong ones."""
    log, at = [], T0
    tokens = {kind: ["wrong"] for kind in ("OTP", "PASSWORD_RESET", "EMAIL_VERIFICATION")}
    users = [f"u{k}" for k in range(5)] + [None, "ghost"]
    for req_id in range(count):
        at += rng.choice([MINUTE * 0, MINUTE, 9 * MINUTE, 40 * MINUTE, 700 * MINUTE])
        kind = rng.choice(["register"] * 3 + ["login"] * 2 + ["generate-otp", "verify-otp", "forgot-password", "reset-password", "verify-email",
                                              "profile", "password", "account", "account"])
        email = rng.choice([" {} ", "{}"]).format(rng.choice([str.upper, str.lower])(rng.choice(ADDRESSES)))
        purpose = rng.choice(["LOGIN_VERIFICATION", "LOGIN_VERIFICATION", "PASSWORD_RESET"])
        minted = {"register": "EMAIL_VERIFICATION", "generate-otp": "OTP", "forgot-password": "PASSWORD_RESET"}.get(kind)
        body = {
            "register": {"email": email, "password": rng.choice(["made-Up-1", "made-Up-1", "weak"]), **rng.choice([{}, {"firstName": "Bo"}, {"firstName": "B"}])},
            "login": {"email": email, **rng.choice([{}, {}, {"otp": rng.choice(tokens["OTP"][-2:])}])},
            "generate-otp": {"email": email, "purpose": purpose},
            "verify-otp": {"email": email, "purpose": purpose, "code": rng.choice(tokens["OTP"][-2:])},
            "forgot-password": {"email": email}, "reset-password": {"token": rng.choice(tokens["PASSWORD_RESET"][-3:])},
            "profile": rng.choice([{"firstName": f"F{req_id}"}, {"phone": None}, {"lastName": ""}, {}]),
        }.get(kind, {})
        path = f"verify-email/{rng.choice(tokens['EMAIL_VERIFICATION'][-3:])}" if kind == "verify-email" else kind
        method = {"verify-email": "GET", "profile": "PATCH", "password": "PATCH", "account": "DELETE"}.get(kind, "POST")
        if kind == "register":
            users.append(str(req_id))
        token = f"token-{req_id}"
        if minted:
            tokens[minted].append(token)
        log.append({"req_id": req_id, "ts": at, "method": method, "path": f"/api/auth/{path}", "kind": kind, "body": body, "user": rng.choice(users[-4:] + users[:5]),
                    "ok": rng.choice([True, True, True, False, None]), "token": token if minted else None, "minted": minted})
    return log


def plain_replay(log):
    """One dictionary of users, one request after another."""
    users = {f"u{k}": {"email": email, "first": f"N{k}", "last": None, "phone": "1", "verified": False, "login": None, "new": False, "set_by": None,
                       "active": k != 2} for k, email in enumerate(ADDRESSES[:5])}
    codes, resets, checks = {}, {}, {}

    def use_code(user, purpose, code, at):
        known = codes.get((user, purpose))
        if known and known[0] == code and at < known[1]:
            del codes[user, purpose]
            return True
        return False

    for r in log:
        body, at = r["body"], r["ts"]
        email = body.get("email", "").strip().lower()
        holder = min((i for i, u in users.items() if u["email"].lower() == email), default=None)
        sender = users.get(r["user"])
        if r["kind"] == "register" and not holder and body["password"] != "weak" and body.get("firstName") != "B":
            users[str(r["req_id"])] = {"email": email, "first": body.get("firstName"), "last": None, "phone": None, "verified": False, "login": None,
                                       "new": True, "set_by": r["req_id"], "active": True}
            checks[r["token"]] = (str(r["req_id"]), at + dt.timedelta(hours=24))
        elif r["kind"] == "login" and holder and users[holder]["active"] and r["ok"]:
            if "otp" not in body or use_code(holder, "LOGIN_VERIFICATION", body["otp"], at):
                users[holder]["login"] = at
        elif r["kind"] == "generate-otp" and holder:
            codes[holder, body["purpose"]] = (r["token"], at + dt.timedelta(minutes=10))
        elif r["kind"] == "verify-otp" and holder:
            use_code(holder, body["purpose"], body["code"], at)
        elif r["kind"] == "forgot-password" and holder:
            resets[holder] = (r["token"], at + dt.timedelta(hours=1))
        elif r["kind"] == "reset-password":
            for user, (token, expires) in list(resets.items()):
                if token == body["token"] and at <= expires and user in users:
                    users[user]["set_by"] = r["req_id"]
                    del resets[user]
        elif r["kind"] == "verify-email":
            user, expires = checks.get(r["path"].split("/")[-1], (None, at))
            if user in users and at <= expires:
                users[user]["verified"] = True
                del checks[r["path"].split("/")[-1]]
        elif r["kind"] == "profile" and sender:
            for key, name in (("firstName", "first"), ("lastName", "last"), ("phone", "phone")):
                sender[name] = body.get(key, sender[name])
        elif r["kind"] == "password" and sender and r["ok"]:
            sender["set_by"] = r["req_id"]
        elif r["kind"] == "account" and sender and r["ok"]:
            del users[r["user"]]
    return users


def _tables(spark, root, log):
    requests = [(r["req_id"], r["ts"], "10.0.0.1", r["method"], r["path"], None, None, r["user"], "application/json", json.dumps(r["body"]), r["ok"],
                 f"hash-{r['req_id']}", [(r["minted"], r["token"])] if r["minted"] else None) for r in log]
    users = [(f"u{k}", email, f"hash-u{k}", None, f"N{k}", None, "1", False, k != 2, "USER", None, None, T0, T0) for k, email in enumerate(ADDRESSES[:5])]
    wallets = [(f"w{k}", f"u{k}", Decimal(5), "Ar", True, T0, T0) for k in range(5)]
    transactions = [(f"t{k}", f"w{k % 6}", Decimal(1), "DEPOSIT", "COMPLETED", None, None, None, T0, T0) for k in range(12)]
    for name, rows in (("api_requests", requests + requests[:5]), ("users", users), ("wallets", wallets), ("transactions", transactions)):
        spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{root}/{name}.parquet")


def test_random_requests_equal_a_plain_loop(spark, scratch):
    erased = created = 0
    for seed in range(3):
        log = _log(random.Random(seed), 500)
        root, out = f"{scratch}/{seed}", f"{scratch}/{seed}/out"
        _tables(spark, root, log)
        found = {r.id: r for r in replay_accounts(spark, root, out).collect()}
        wanted = plain_replay(log)
        assert {i: (r.email, r.first_name, r.last_name, r.phone, r.is_email_verified, r.last_login, r.is_new, r.password_req_id) for i, r in found.items()} == {
            i: tuple(u[k] for k in ("email", "first", "last", "phone", "verified", "login", "new", "set_by")) for i, u in wanted.items()}
        written = read_snapshot(spark, out)
        hashes = {r.id: r.password_hash for r in written["users"].collect()}
        assert hashes == {i: f"hash-{i if u['set_by'] is None else u['set_by']}" for i, u in wanted.items()}
        wallets = {r.user_id: r for r in written["wallets"].collect()}
        assert wallets.keys() == wanted.keys()
        assert all((r.balance, r.currency) == (0, "Ar") for user, r in wallets.items() if wanted[user]["new"])
        gone = {f"w{k}" for k in range(5) if f"u{k}" not in wanted}
        assert {r.wallet_id for r in written["transactions"].collect()} == {f"w{k}" for k in range(6)} - gone
        assert {r.user_id for r in written["tokens"].collect()} <= {i for i, u in wanted.items() if u["new"]}
        erased, created = erased + len(gone), created + sum(u["new"] for u in wanted.values())
    assert erased > 3 and created > 3


def test_a_version_counts_only_when_all_its_tables_are_written(spark, scratch):
    table = lambda n: spark.range(n)
    write_snapshot(spark, {"a": table(1), "b": table(1)}, scratch)
    broken = table(2).selectExpr("raise_error('stopped between two tables') as id")
    try:
        write_snapshot(spark, {"a": table(2), "b": broken}, scratch)
    except Exception as error:
        assert "stopped between two tables" in str(error)
    old = read_snapshot(spark, scratch)
    assert (old["a"].count(), old["b"].count()) == (1, 1)
    write_snapshot(spark, {name: df.union(df) for name, df in old.items()}, scratch)
    assert spark_rows(read_snapshot(spark, scratch)["b"]) == [(0,), (0,)]
