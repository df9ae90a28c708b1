"""Builders of small made-up log messages for tests (invented users, times and payloads)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

BASE = datetime(2026, 3, 2, 10, 0, 0)

SERVER = {
    "Login": "Login", "Logout": "Login", "Catalog": "Catalog", "Card": "Card", "Order": "Card", "Payment": "Card",
}


def record(action: str, user: int, request: int, at: float, data=None, server: str = "Login",
           wrapped: bool = False, time_text: str | None = None) -> str:
    when = time_text if time_text is not None else (BASE + timedelta(seconds=at)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    uid = {"userId": user} if wrapped else user
    rid = {"requestId": request} if wrapped else request
    return json.dumps({
        "action": action,
        "commonData": {"logLevel": "Info", "serverName": server, "time": when, "userId": uid, "requestId": rid},
        "data": [] if data is None else data,
    })


def messages(spark, values: list[str | None]):
    """A log_messages DataFrame with offsets 10, 20, ... in list order."""
    rows = [(10 * (i + 1), BASE, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic_offset long, ingest_ts timestamp, value string")


def login(user: int, request: int, at: float, ok: bool = True) -> list[str]:
    return [
        record("LoginReq", user, request, at, {"passwordHash": "made-up"}),
        record("LoginDbReq", user, request, at, {"query": "q"}),
        record("LoginRep", user, request, at, {"status": "Valid" if ok else "Invalid"}),
    ]


def logout(user: int, request: int, at: float) -> list[str]:
    return [
        record("LogoutReq", user, request, at),
        record("LogoutDbReq", user, request, at, {"query": "q"}),
        record("LogoutRep", user, request, at, {"status": "Valid"}),
    ]


def order(user: int, request: int, at: float, order_id: int, kind: str, ok: bool = True) -> list[str]:
    return [
        record("OrderActionReq", user, request, at, {"orderId": order_id, "actionType": kind}, "Card"),
        record("OrderActionDbReq", user, request, at, {"query": "q"}, "Card"),
        record("OrderActionDbRep", user, request, at, {"status": "Valid" if ok else "Invalid"}, "Card"),
    ]


def payment(user: int, request: int, at: float, order_id: int, ok: bool = True, amount: int = 100) -> list[str]:
    return [
        record("PaymentReq", user, request, at, {"orderId": order_id, "provider": "Visa", "amount": amount}, "Card"),
        record("PaymentCredentialsReq", user, request, at, {"address": "made-up", "password": "made-up"}, "Card"),
        record("PaymentCredentialsRep", user, request, at, {"status": "Valid" if ok else "Invalid"}, "Card"),
    ]


def cart(user: int, request: int, at: float, product: int, kind: str) -> list[str]:
    return [
        record("CardActionReq", user, request, at, {"action": kind, "productId": product}, "Card"),
        record("CardActionRedisReq", user, request, at, {"query": "q"}, "Card"),
        record("CardActionRedisRep", user, request, at, {"status": "Valid"}, "Card"),
    ]
