"""Logins, logouts and sessions: the live session table, the strict login state machine,
online counts, failed-login bursts and activity outside a login session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.flows import SESSION_FLOWS
from shoplens.functions.scan import DEFAULT_BUCKET_SECONDS, previous_rows, prior_nonnull
from shoplens.functions.times import to_second, utc_literal, whole_seconds

ORDER = ["ts", "seq"]

# Login-service action -> (state name, login step). Any other action is unknownCommand, 4.
LOGIN_STATES = {
    "LoginReq": ("initialRequest", 0),
    "LoginDbReq": ("dbRequest", 1),
    "LoginRep": ("dbResponse", 2),
    "LogoutReq": ("logoutRequest", 3),
}
UNKNOWN_LOGIN_STATE = ("unknownCommand", 4)


def login_steps(log: DataFrame) -> DataFrame:
    """Login-service records tagged with ``state``, ``login_step`` and ``ok``."""
    action = F.col("action")
    state = F.lit(UNKNOWN_LOGIN_STATE[0])
    step = F.lit(UNKNOWN_LOGIN_STATE[1])
    for name, (s, n) in reversed(list(LOGIN_STATES.items())):
        state = F.when(action == name, F.lit(s)).otherwise(state)
        step = F.when(action == name, F.lit(n)).otherwise(step)
    ok = (
        F.when(action == "LoginRep", F.coalesce(F.col("status") == "Valid", F.lit(False)))
        .when(action.isin(*LOGIN_STATES), F.lit(True))
        .otherwise(F.lit(False))
    )
    return log.where(F.col("server_name") == "Login").select(
        "seq", "user_id", "ts", "action",
        state.alias("state"), step.cast("int").alias("login_step"), ok.alias("ok"),
    )


def login_state(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Replay each user's login state machine: ``online`` after each Login-service row.

    A row makes the user online when it is a successful LoginRep whose two preceding
    Login-service rows are a LoginDbReq and, before it, a LoginReq; every other row ends it.
    """
    steps = login_steps(log).withColumn("_s", F.struct(F.col("login_step").alias("s")))
    with_prev = previous_rows(steps, ["user_id"], ORDER, "_s", depth=2, bucket_seconds=bucket_seconds)
    online = (
        (F.col("action") == "LoginRep") & F.col("ok")
        & F.coalesce(F.col("prev1.s") == 1, F.lit(False))
        & F.coalesce(F.col("prev2.s") == 0, F.lit(False))
    )
    return with_prev.select("seq", "user_id", "ts", "login_step", online.alias("online"))


def count_online_users(log: DataFrame, as_of: dt.datetime | None = None,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS, times: DataFrame | None = None) -> DataFrame:
    """Users online at ``as_of`` (default: the latest time in the log) under the strict machine.

    Each user's latest state comes from a partial aggregation, and the default ``as_of``
    from the same global aggregation, so no join and no driver round trip are needed.
    ``times`` is the whole log when ``log`` holds only Login-service rows.
    """
    states = login_state(log, bucket_seconds)
    if as_of is not None:
        limit = utc_literal(as_of)
        latest = states.where(F.col("ts") <= limit).groupBy("user_id").agg(
            F.max(F.struct("ts", "seq", "online")).alias("_l")
        )
        return latest.agg(
            F.count_if(F.col("_l.online")).cast("long").alias("online_users")
        ).select(limit.alias("as_of"), "online_users")
    latest = states.groupBy("user_id").agg(F.max(F.struct("ts", "seq", "online")).alias("_l"))
    merged = latest.select(
        F.col("_l.online").alias("online"), F.lit(None).cast("timestamp").alias("ts")
    ).unionByName((times if times is not None else log).select(F.lit(None).cast("boolean").alias("online"), "ts"))
    return merged.agg(
        F.max("ts").alias("as_of"),
        F.count_if(F.coalesce(F.col("online"), F.lit(False))).cast("long").alias("online_users"),
    )


def users_spend_time_online(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each LogoutReq matched to the user's latest earlier LoginReq (an as-of join), with the
    difference of their whole-second times. Unmatched logouts give no row; a login can
    match several logouts."""
    rows = log.where(F.col("action").isin("LoginReq", "LogoutReq")).select(
        "user_id", "ts", "seq", "action",
        F.when(F.col("action") == "LoginReq", whole_seconds(F.col("ts"))).alias("_login_s"),
    )
    matched = prior_nonnull(rows, ["user_id"], ORDER, "_login_s", "_prior_login", bucket_seconds=bucket_seconds)
    return matched.where((F.col("action") == "LogoutReq") & F.col("_prior_login").isNotNull()).select(
        "user_id",
        to_second(F.col("ts")).alias("time"),
        (whole_seconds(F.col("ts")) - F.col("_prior_login")).cast("long").alias("spent"),
    )


def time_on_site(spend_time: DataFrame) -> DataFrame:
    """Per user, the number of sessions and the total seconds of the live session table."""
    return spend_time.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("spent").cast("long").alias("total_spent")
    )


def session_durations(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Strict sessions: a Valid LoginRep followed directly (among Valid LoginReps and
    LogoutReqs of the user) by a LogoutReq, with the duration in fractional seconds."""
    is_login = (F.col("action") == "LoginRep") & (F.col("status") == "Valid")
    rows = log.where(is_login | (F.col("action") == "LogoutReq")).select(
        "user_id", "ts", "seq",
        F.struct(is_login.alias("login"), F.col("ts").alias("ts"), F.col("seq").alias("seq")).alias("_r"),
    )
    with_prev = previous_rows(rows, ["user_id"], ORDER, "_r", depth=1, bucket_seconds=bucket_seconds)
    return with_prev.where(~F.col("_r.login") & F.col("prev1.login")).select(
        "user_id",
        F.col("prev1.seq").alias("login_seq"),
        F.col("seq").alias("logout_seq"),
        F.col("prev1.ts").alias("login_ts"),
        F.col("ts").alias("logout_ts"),
        ((F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev1.ts"))) / F.lit(1_000_000.0)).alias("duration"),
    )


def failed_logins(log: DataFrame) -> DataFrame:
    """LoginRep rows with status exactly Invalid."""
    return log.where((F.col("action") == "LoginRep") & (F.col("status") == "Invalid"))


def failed_login_bursts(log: DataFrame, size: str = "30 seconds", slide: str = "1 second",
                        more_than: int = 3) -> DataFrame:
    """Users with more than ``more_than`` failed logins in a sliding window ``[start, start + size)``.

    Failures are filtered before windowing, since each row lands in size/slide windows.
    """
    return (
        failed_logins(log)
        .groupBy("user_id", F.window("ts", size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") > more_than)
        .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures")
    )


def unauthenticated_activity(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Step-0 catalog, cart, order and payment rows made while the user's access was closed.

    A Valid LoginRep opens access, a Valid LogoutRep closes it, and every user starts closed.
    """
    opens = (F.col("action") == "LoginRep") & (F.col("status") == "Valid")
    closes = (F.col("action") == "LogoutRep") & (F.col("status") == "Valid")
    is_request = (F.col("step") == 0) & F.col("flow").isin(*SESSION_FLOWS)
    rows = log.where(opens | closes | is_request).select(
        "user_id", "ts", "seq", "request_id", "flow", "action", is_request.alias("_req"),
        F.when(opens, F.lit(True)).when(closes, F.lit(False)).alias("_access"),
    )
    scanned = prior_nonnull(rows, ["user_id"], ORDER, "_access", "_open", bucket_seconds=bucket_seconds)
    return scanned.where(F.col("_req") & ~F.coalesce(F.col("_open"), F.lit(False))).select(
        "user_id", "seq", "ts", "request_id", "flow", "action"
    )


# Reference SQL (DuckDB) over the canonical log CTE ``log`` (see ``parse.over_log``).
LOGIN_STEPS_SQL = """
SELECT seq, user_id, ts, action,
       CASE action WHEN 'LoginReq' THEN 'initialRequest' WHEN 'LoginDbReq' THEN 'dbRequest'
                   WHEN 'LoginRep' THEN 'dbResponse' WHEN 'LogoutReq' THEN 'logoutRequest'
                   ELSE 'unknownCommand' END AS state,
       CASE action WHEN 'LoginReq' THEN 0 WHEN 'LoginDbReq' THEN 1 WHEN 'LoginRep' THEN 2
                   WHEN 'LogoutReq' THEN 3 ELSE 4 END AS login_step,
       CASE WHEN action = 'LoginRep' THEN coalesce(status = 'Valid', false)
            WHEN action IN ('LoginReq', 'LoginDbReq', 'LogoutReq') THEN true ELSE false END AS ok
FROM log WHERE server_name = 'Login'
"""

LOGIN_STATE_SQL = f"""
SELECT seq, user_id, ts, login_step,
       coalesce(action = 'LoginRep' AND ok
                AND lag(login_step, 1) OVER w = 1 AND lag(login_step, 2) OVER w = 0, false) AS online
FROM ({LOGIN_STEPS_SQL})
WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
"""

COUNT_ONLINE_USERS_SQL = f"""
SELECT (SELECT max(ts) FROM log) AS as_of,
       count(*) FILTER (WHERE last_online) AS online_users
FROM (SELECT user_id, arg_max(online, (ts, seq)) AS last_online
      FROM ({LOGIN_STATE_SQL}) WHERE ts <= (SELECT max(ts) FROM log) GROUP BY user_id)
"""

USERS_SPEND_TIME_ONLINE_SQL = """
SELECT user_id, date_trunc('second', ts) AS time,
       (epoch(date_trunc('second', ts)) - epoch(date_trunc('second', login_ts)))::BIGINT AS spent
FROM (
    SELECT user_id, ts, action,
           last_value(CASE WHEN action = 'LoginReq' THEN ts END IGNORE NULLS) OVER (
               PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS login_ts
    FROM log WHERE action IN ('LoginReq', 'LogoutReq')
)
WHERE action = 'LogoutReq' AND login_ts IS NOT NULL
"""

TIME_ON_SITE_SQL = f"""
SELECT user_id, count(*) AS sessions, sum(spent)::BIGINT AS total_spent
FROM ({USERS_SPEND_TIME_ONLINE_SQL}) GROUP BY user_id
"""

SESSION_DURATIONS_SQL = """
SELECT user_id, prev_seq AS login_seq, seq AS logout_seq, prev_ts AS login_ts, ts AS logout_ts,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS duration
FROM (
    SELECT user_id, seq, ts, is_login,
           lag(is_login) OVER w AS prev_login, lag(seq) OVER w AS prev_seq, lag(ts) OVER w AS prev_ts
    FROM (SELECT user_id, seq, ts, action = 'LoginRep' AS is_login FROM log
          WHERE (action = 'LoginRep' AND status = 'Valid') OR action = 'LogoutReq')
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
WHERE NOT is_login AND prev_login
"""

FAILED_LOGIN_BURSTS_SQL = """
SELECT user_id, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 30) AS window_end,
       count(*) AS failures
FROM (
    SELECT user_id, floor(epoch_us(ts) / 1e6)::BIGINT - k AS start_s
    FROM log, range(0, 30) r(k)
    WHERE action = 'LoginRep' AND status = 'Invalid'
)
GROUP BY user_id, start_s HAVING count(*) > 3
"""

UNAUTHENTICATED_ACTIVITY_SQL = """
SELECT user_id, seq, ts, request_id, flow, action
FROM (
    SELECT *, last_value(access IGNORE NULLS) OVER (
               PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS open_access
    FROM (SELECT user_id, seq, ts, request_id, flow, action, step,
                 CASE WHEN action = 'LoginRep' AND status = 'Valid' THEN true
                      WHEN action = 'LogoutRep' AND status = 'Valid' THEN false END AS access
          FROM log)
)
WHERE step = 0 AND flow IN ('catalog', 'product', 'cart_action', 'cart_list', 'order', 'payment')
  AND NOT coalesce(open_access, false)
"""

# Net change of the online count per second, summed up over all seconds so far.
ONLINE_COUNT_SQL = f"""
SELECT second, (sum(sum(delta)) OVER (ORDER BY second))::BIGINT AS online_users
FROM (SELECT date_trunc('second', ts) AS second, online::INTEGER - coalesce(lag(online) OVER w, false)::INTEGER AS delta
      FROM ({LOGIN_STATE_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
WHERE delta <> 0 GROUP BY second
"""
