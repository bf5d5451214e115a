"""States of minted tokens and wallets of one user. All addresses and tokens are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from fleetledger.plans import accounts, ledger
from fleetledger.sources.schemas import schema_of

T0 = dt.datetime(2025, 4, 1, 8)


def _write(spark, root, name, rows):
    """Rows with the given fields; all others are NULL."""
    schema = schema_of(name)
    spark.createDataFrame([tuple(row.get(column) for column in schema.names) for row in rows], schema).write.parquet(f"{root}/{name}.parquet")


def _request(req_id, minute, path, body, method="POST", minted=None, **fields):
    return {"req_id": req_id, "ts": T0 + dt.timedelta(minutes=minute), "ip": "10.0.0.1", "method": method, "path": f"/api/{path}",
            "body": json.dumps(body), "minted": [minted] if minted else None, **fields}


def test_every_end_of_a_token(spark, scratch):
    mail, code = {"email": "a@x.test"}, {"email": "a@x.test", "purpose": "LOGIN_VERIFICATION"}
    rows = [
        _request(1, 0, "auth/login", mail, minted=("REFRESH", "r1"), password_ok=True),
        _request(2, 1, "auth/refresh-token", {"refreshToken": "r1"}, minted=("REFRESH", "r2")),
        _request(3, 2, "auth/login", mail, minted=("REFRESH", "r3"), password_ok=False),
        _request(4, 3, "auth/generate-otp", code, minted=("OTP", "111111")),
        _request(5, 4, "auth/login", {**mail, "otp": "111111"}, minted=("REFRESH", "r4"), password_ok=True),
        _request(6, 5, "auth/password", {}, "PATCH", user_id="u", password_ok=True, new_password_hash="h2"),
        _request(7, 6, "auth/login", mail, minted=("REFRESH", "r5"), password_ok=True),
        _request(8, 7, "auth/generate-otp", code, minted=("OTP", "222222")),
        _request(9, 8, "auth/generate-otp", code, minted=("OTP", "111111")),
        _request(10, 9, "auth/forgot-password", mail, minted=("PASSWORD_RESET", "p1")),
        _request(11, 100, "auth/generate-otp", code, minted=("OTP", "333333")),
        _request(12, 101, "auth/generate-otp", {**code, "email": "nobody@x.test"}, minted=("OTP", "444444")),
    ]
    _write(spark, scratch, "api_requests", rows + rows[:3])
    _write(spark, scratch, "users", [{"id": "u", "email": "A@x.test", "is_active": True, "created_at": T0}])
    found = {r.req_id: (r.status, r.used_at) for r in accounts.token_audit(spark, scratch).collect()}
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    assert found == {1: ("used", at(1)), 2: ("revoked", None), 3: ("not_issued", None), 4: ("used", at(4)), 5: ("revoked", None), 7: ("live", None),
                     8: ("voided", None), 9: ("expired", None), 10: ("expired", None), 11: ("live", None), 12: ("not_issued", None)}


def test_the_first_wallet_of_a_user_takes_the_deposit(spark, scratch):
    _write(spark, scratch, "api_requests", [_request(1, 0, "wallet/deposit", {"amount": 50}, user_id="u")])
    _write(spark, scratch, "users", [{"id": "u", "email": "a@x.test"}])
    _write(spark, scratch, "wallets", [{"id": name, "user_id": "u", "balance": Decimal(10), "is_active": True} for name in ("w2", "w1", "w3")])
    _write(spark, scratch, "transactions", [])
    found = {r.wallet_id: (r.closing, r.accepted) for r in ledger.settle_wallets(spark, scratch).collect()}
    assert found == {"w1": (60, 1), "w2": (10, 0), "w3": (10, 0)}
