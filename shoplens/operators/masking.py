"""The log without secrets, for people who may read it but not the users' credentials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json_fields as J

SECRET_MEMBERS = ("passwordHash", "address", "password")
"""Payload members that are secrets in every record."""

QUERY = "query"
"""The database query of a login repeats the password hash; unknown actions may be login queries too."""

MASK = "***"


def masked_log(log: DataFrame) -> DataFrame:
    """The log with the values of secret payload members replaced by ``***``; masking twice changes nothing.

    Only an object payload has members. Member names are matched exactly, whatever their values hold;
    everything else in ``data`` keeps its value.
    """
    members = F.try_variant_get(J.parse(F.col("data")), "$", "map<string,variant>")
    hides_query = F.coalesce(F.col("action") == "LoginDbReq", F.lit(False)) | F.col("flow").isNull()
    masked = F.to_json(F.transform_values(members, lambda name, value: F.when(
        name.isin(*SECRET_MEMBERS) | (hides_query & (name == QUERY)), F.parse_json(F.lit(f'"{MASK}"'))).otherwise(value)))
    mentioned = [F.col("data").contains(name) for name in (*SECRET_MEMBERS, QUERY, "\\u")]
    may_hide = J.is_object(F.col("data"))
    found = mentioned[0]
    for test in mentioned[1:]:
        found = found | test
    return log.withColumn("data", F.when(may_hide & found, masked).otherwise(F.col("data")))


# Reference SQL (DuckDB) over the canonical log CTE ``log``: the secret members are patched over.
_PATCHES = " || ',' || ".join(
    f"""CASE WHEN json_exists(data, '$.{name}') AND {applies} THEN '"{name}":"{MASK}"' ELSE '"":null' END"""
    for name, applies in [*((name, "true") for name in SECRET_MEMBERS), (QUERY, "(action = 'LoginDbReq' OR flow IS NULL)")]
)
MASKED_LOG_SQL = f"""
SELECT * REPLACE (CASE WHEN json_type(data) = 'OBJECT'
                       THEN json_merge_patch(data, '{{' || {_PATCHES} || '}}')::VARCHAR ELSE data END AS data) FROM log
"""
