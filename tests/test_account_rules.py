"""Account rules on hand-built requests. All addresses, tokens and hashes are made up for the tests."""

import datetime as dt
import json

from fleetledger.operators import accounts
from fleetledger.sources.schemas import schema_of

T0 = dt.datetime(2025, 4, 1, 8)
AUTH = "/api/auth"


def _requests(spark, rows):
    """``rows``: minute, method, path below the account routes, body, and the minted token as (kind, token)."""
    return spark.createDataFrame(
        [(k, T0 + dt.timedelta(minutes=minute), "10.0.0.1", method, f"{AUTH}/{path}", None, None, None, "application/json",
          json.dumps(body), None, f"hash-{k}", [minted] if minted else None)
         for k, (minute, method, path, body, minted) in enumerate(rows)], schema_of("api_requests"))


def _users(spark, *emails):
    rows = [(f"u{k}", email, "h", None, None, None, None, True, True, "USER", None, None, T0, T0) for k, email in enumerate(emails)]
    return spark.createDataFrame(rows, schema_of("users"))


def _reasons(verdicts):
    return {r.req_id: (r.reason, r.user_id) for r in verdicts.collect()}


def test_reset_tokens(spark):
    ask = lambda minute, email, token: (minute, "POST", "forgot-password", {"email": email}, ("PASSWORD_RESET", token))
    use = lambda minute, token: (minute, "POST", "reset-password", {"token": token, "newPassword": "made-Up-1"}, None)
    rows = [ask(10, "a@example.test", "first"), ask(200, "a@example.test", "second"), ask(10, "b@example.test", "other"),
            ask(10, "nobody@example.test", "lost"),
            use(5, "first"), use(20, "first"), use(30, "first"), use(210, "first"), use(260, "second"), use(261, "other"),
            use(20, "lost"), use(20, "unknown")]
    found = _reasons(accounts.redeem_resets(_requests(spark, rows), _users(spark, "a@example.test", "b@example.test")))
    assert found == {4: ("invalid_token", None), 5: (None, "u0"), 6: ("used", "u0"), 7: ("used", "u0"), 8: (None, "u0"),
                     9: ("expired", "u1"), 10: ("invalid_token", None), 11: ("invalid_token", None)}


def test_verification_tokens_of_new_users(spark):
    join = lambda minute, email, token: (minute, "POST", "register", {"email": email, "password": "made-Up-1"},
                                         ("EMAIL_VERIFICATION", token))
    use = lambda minute, token: (minute, "GET", f"verify-email/{token}", {}, None)
    rows = [join(10, " New@example.test", "one"), join(11, "new@example.test", "again"), join(12, "old@example.test", "taken"),
            join(13, "late@example.test", "late"),
            use(5, "one"), use(20, "one"), use(21, "one"), use(20, "again"), use(20, "taken"), use(13 + 1440, "late"), use(5000, "late")]
    requests = _requests(spark, rows)
    registered = accounts.register_users(requests, _users(spark, "Old@example.test"))
    assert {k: r for k, (r, _) in _reasons(registered).items()} == {0: None, 1: "duplicate", 2: "email_taken", 3: None}
    found = {k: r for k, (r, _) in _reasons(accounts.verify_emails(requests, registered)).items()}
    assert found == {4: "invalid_token", 5: None, 6: "invalid_token", 7: "invalid_token", 8: "invalid_token", 9: None, 10: "invalid_token"}


def test_empty_optional_fields_are_checked(spark):
    body = {"email": "a@example.test", "password": "made-Up-1"}
    rows = [(0, "POST", "register", body, None), (1, "POST", "register", body | {"firstName": "", "phone": ""}, None)]
    found = {r.req_id: r.failures for r in accounts.validate_requests(_requests(spark, rows)).collect()}
    assert found == {0: [], 1: ["first_name_length", "phone_length"]}
