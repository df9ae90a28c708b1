"""Hand-built scenarios: each checks one rule of the operators on a few made-up records."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import approx, logins, orders
from shoplens.operators.parse import dead_letters, parse_logs
from tests.logrows import cart, login, logout, messages, order, payment, record


def log_of(spark, values):
    return parse_logs(messages(spark, values))


def test_both_id_dialects_give_the_same_columns(spark):
    flat = record("CatalogReq", 7, 3, 1.5, server="Catalog")
    wrapped = record("CatalogReq", 7, 3, 1.5, server="Catalog", wrapped=True)
    rows = log_of(spark, [flat, wrapped]).drop("seq").collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert rows[0].user_id == 7 and rows[0].request_id == 3 and rows[0].flow == "catalog" and rows[0].data == "[]"


def test_every_message_is_parsed_or_quarantined(spark):
    values = [
        None, "   ", "{not json", "42", "[]", "null", '"LoginReq"', "{}",
        '{"action":"LoginReq","commonData":{"time":"2026-03-02T10:00:00Z","uid":1,"requestId":2}}',
        '{"action":"LoginReq","commonData":{"time":"2026-03-02T10:00:00Z","userId":"1","requestId":2}}',
        '{"action":"LoginReq","commonData":{"time":"2026-03-02 10:00:00","userId":1,"requestId":2}}',
        '{"action":"LoginReq","commonData":{"time":"2026-02-30T10:00:00Z","userId":1,"requestId":2}}',
        '{"action":"LoginReq","commonData":{"time":"1741000000","userId":1,"requestId":2}}',
        '{"action":"LoginReq","commonData":{"time":null,"userId":1,"requestId":2}}',
        record("LoginReq", 1, 2, 0) + "\n" + record("LoginRep", 1, 2, 0),
        record("HealthProbe", 1, 2, 0),
        record("LoginReq", 1, 2, 0, time_text="2026-03-02T13:00:00+03:00"),
    ]
    msgs = messages(spark, values)
    dead = {r.seq: r.reason for r in dead_letters(msgs).collect()}
    ok = {r.seq: r for r in parse_logs(msgs).collect()}
    assert set(dead) | set(ok) == {10 * (i + 1) for i in range(len(values))}
    assert not set(dead) & set(ok)
    reasons = [dead.get(10 * (i + 1)) for i in range(len(values))]
    assert reasons[:8] == ["blank", "blank", "malformed", "malformed", "malformed", "malformed", "malformed",
                           "missing_field"]
    assert reasons[8:15] == ["missing_field", "missing_field", "bad_time", "bad_time", "bad_time", "missing_field",
                             "malformed"]
    probe = ok[160]
    assert probe.action == "HealthProbe" and probe.flow is None and probe.step is None
    assert str(ok[170].ts) == "2026-03-02 10:00:00"


def test_bursts_need_more_than_three_failures(spark):
    three = [login(1, i, 5 * i, ok=False)[2] for i in range(3)]
    assert logins.failed_login_bursts(log_of(spark, three)).count() == 0
    four = three + [login(1, 9, 12, ok=False)[2]]
    rows = logins.failed_login_bursts(log_of(spark, four)).collect()
    assert rows and all(r.failures == 4 for r in rows)


def test_one_login_two_logouts(spark):
    log = log_of(spark, login(1, 1, 0) + logout(1, 2, 10) + logout(1, 3, 20))
    assert logins.users_spend_time_online(log).count() == 2
    assert logins.session_durations(log).count() == 1


def test_whole_and_fractional_seconds(spark):
    log = log_of(spark, login(1, 1, 0.9) + logout(1, 2, 2.1))
    assert [r.spent for r in logins.users_spend_time_online(log).collect()] == [2]
    assert abs(logins.session_durations(log).first().duration - 1.2) < 1e-9


def test_login_state_needs_the_whole_triple_in_order(spark):
    good = login(1, 1, 0)
    swapped = [good[1], good[0], good[2]]
    log = log_of(spark, good + [r.replace('"userId": 1', '"userId": 2') for r in swapped])
    state = {r.user_id: r.online for r in logins.login_state(log).where(F.col("login_step") == 2).collect()}
    assert state == {1: True, 2: False}
    assert logins.count_online_users(log).first().online_users == 1


def test_cart_floor_and_reserve(spark):
    steps = cart(1, 1, 0, 5, "Remove") + cart(1, 2, 1, 5, "Add") + cart(1, 3, 2, 5, "Add") + cart(1, 4, 3, 5, "Remove")
    log = log_of(spark, steps)
    assert [(r.product_id, r.quantity) for r in orders.cart_contents(orders.requests(log)).collect()] == [(5, 1)]
    log = log_of(spark, steps + order(1, 5, 4, 77, "Reserve"))
    assert orders.cart_contents(orders.requests(log)).count() == 0


def test_cart_floor_over_hours(spark):
    kinds = ["Add", "Remove", "Remove", "Remove", "Add", "Add", "Remove", "Add", "Add", "Remove", "Remove", "Remove", "Remove", "Add"]
    steps, held = [], 0
    for n, kind in enumerate(kinds):
        steps += cart(1, n + 1, n * 1700, 5, kind)
        held = max(0, held + (1 if kind == "Add" else -1))
    rows = orders.cart_contents(orders.requests(log_of(spark, steps))).collect()
    assert [(r.product_id, r.quantity) for r in rows] == [(5, held)]


def test_viewers_are_exact_in_small_windows_and_close_in_large_ones(spark):
    users = spark.range(60_000).selectExpr(
        "id AS user_id", "IF(id < 100, timestamp'2026-03-02 10:00:00', timestamp'2026-03-02 11:00:00') AS ts",
        "'CatalogReq' AS action", "id AS seq", "'catalog' AS flow", "0 AS step")
    got = [r.viewers for r in approx.approx_active_viewers(users.union(users)).orderBy("window_start").collect()]
    assert got[0] == 100 and abs(got[1] - 59_900) < 0.05 * 59_900


def test_paid_after_refund(spark):
    log = log_of(spark, order(1, 1, 0, 9, "Reserve") + order(1, 2, 1, 9, "Refund") + order(1, 3, 2, 9, "Paid"))
    reasons = sorted(r.reason for r in orders.order_sequence_alerts(orders.requests(log)).collect())
    assert reasons == ["paid_after_refund", "paid_without_payment"]


def test_reservation_deadline_is_inclusive(spark):
    on_time = order(1, 1, 0, 9, "Reserve") + order(1, 2, 900, 9, "Paid") + payment(1, 3, 5000, 9)
    late = order(2, 1, 0, 9, "Reserve") + order(2, 2, 901, 9, "Paid")
    log = log_of(spark, on_time + [r.replace('"userId": 1', '"userId": 2') for r in late])
    got = orders.expired_reservations(orders.requests(log), "15 minutes", log=log).collect()
    assert [(r.user_id, r.request_id) for r in got] == [(2, 1)]


def test_repeated_payment_failures(spark):
    log = log_of(spark, payment(1, 1, 0, 4, ok=False) + payment(1, 2, 5, 4, ok=False) + payment(1, 3, 9, 5, ok=False))
    reqs = orders.requests(log)
    assert orders.payment_failures(reqs).count() == 3
    rows = orders.repeated_payment_failures(orders.payment_failures(reqs)).collect()
    assert [(r.order_id, r.failures) for r in rows] == [(4, 2)]
    apart = log_of(spark, payment(1, 1, 0, 4, ok=False) + payment(1, 2, 7000, 4, ok=False) + payment(1, 3, 7100, 4, ok=False))
    rows = orders.repeated_payment_failures(orders.payment_failures(orders.requests(apart)), size="1 hour").collect()
    assert [(r.order_id, r.failures) for r in rows] == [(4, 2)]
