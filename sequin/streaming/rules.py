"""The login and payment detectors as rules for the stateful stream matcher.

Each rule mirrors the batch detector of the same name in ``sequin.plans`` -- same
predicates, contiguity, repetition and bound -- so a stream yields exactly the batch
result over the rows it does not treat as late.
"""

from __future__ import annotations

import numpy as np

from sequin.plans import login, payments
from sequin.streaming.state import StreamRule


def _equals(col: str, value: str):
    return lambda rows: np.asarray(rows[col] == value, dtype=bool)


def _starts_with(col: str, prefix: str):
    return lambda rows: np.array([isinstance(v, str) and v.startswith(prefix) for v in rows[col].tolist()], dtype=bool)


def _above(threshold: float):
    def pred(rows):
        a = np.array([np.nan if v is None else float(v) for v in rows["amount"].tolist()], dtype=float)
        with np.errstate(invalid="ignore"):
            return a > threshold

    return pred


def _at(col: str, which: str):
    def pick(rows, a, b, members):
        v = rows[col][a if which == "first" else b]
        return None if v is None else str(v)

    return pick


FAIL = _equals("status", login.FAIL)
SUCCESS = _equals("status", login.SUCCESS)
INTERNAL = _starts_with("ip", login.INTERNAL_PREFIX)


def _differ(row) -> bool:
    return row["first_ip"] is not None and row["last_ip"] is not None and row["first_ip"] != row["last_ip"]


LOGIN_RULES = [
    StreamRule("consecutive_failures", "user_id", login.CONSECUTIVE_BOUND, (("begin", FAIL), ("strict", FAIL), ("strict", FAIL)), batch=login.consecutive_failures),
    StreamRule(
        "suspicious_activity",
        "user_id",
        login.SUSPICIOUS_BOUND,
        (("begin", SUCCESS), ("relaxed", INTERNAL)),
        extra=(("ip", _at("ip", "last")),),
        batch=login.suspicious_activity,
    ),
    StreamRule("brute_force", "user_id", login.BRUTE_FORCE_BOUND, (("begin", FAIL),), repeat=login.BRUTE_FORCE_MIN, batch=login.brute_force),
    StreamRule(
        "brute_force_by_ip",
        "ip",
        login.BRUTE_FORCE_BOUND,
        (("begin", FAIL),),
        repeat=login.BRUTE_FORCE_MIN,
        distinct="user_id",
        min_distinct=login.MIN_ACCOUNTS,
        batch=login.brute_force_by_ip,
    ),
    StreamRule(
        "account_sharing",
        "user_id",
        login.SHARING_BOUND,
        (("begin", SUCCESS), ("relaxed", SUCCESS)),
        extra=(("first_ip", _at("ip", "first")), ("last_ip", _at("ip", "last"))),
        batch=login.account_sharing,
    ),
    StreamRule(
        "account_sharing_distinct_ip",
        "user_id",
        login.SHARING_BOUND,
        (("begin", SUCCESS), ("relaxed", SUCCESS)),
        extra=(("first_ip", _at("ip", "first")), ("last_ip", _at("ip", "last"))),
        accept=_differ,
        batch=login.account_sharing_distinct_ip,
    ),
    StreamRule(
        "failures_then_success",
        "user_id",
        login.TAKEOVER_BOUND,
        (("begin", FAIL), ("strict", FAIL), ("relaxed", SUCCESS)),
        extra=(("ip", _at("ip", "last")),),
        batch=login.failures_then_success,
    ),
]

PAYMENT_RULES = [
    StreamRule(
        "large_transactions",
        "user_id",
        payments.LARGE_BOUND,
        tuple([("begin", _above(payments.LARGE_AMOUNT))] + [("relaxed", _above(payments.LARGE_AMOUNT))] * (payments.LARGE_COUNT - 1)),
        sum_col="amount",
        batch=payments.large_transactions,
    ),
    StreamRule(
        "quick_transactions",
        "user_id",
        payments.QUICK_BOUND,
        (("begin", _above(payments.QUICK_AMOUNT)), ("relaxed", _above(payments.QUICK_AMOUNT))),
        batch=payments.quick_transactions,
    ),
    StreamRule(
        "high_frequency",
        "user_id",
        payments.FREQUENT_BOUND,
        (("begin", _above(payments.FREQUENT_AMOUNT)),),
        repeat=payments.FREQUENT_MIN,
        batch=payments.high_frequency,
    ),
]


def rules_named(rules: list, names) -> list:
    names = set(names)
    return [r for r in rules if r.name in names]
