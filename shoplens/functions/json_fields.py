"""Typed access to JSON text through Spark's VARIANT type.

Messages are parsed once with ``try_parse_json``; fields are then read by path. Reading a
variant with a target type casts (the string "7" would become 7), so fields whose JSON type
matters are checked with ``schema_of_variant`` on the small sub-value first.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of JSON text; null when the text does not start with a valid JSON value.

    Spark's parser stops after the first complete value and ignores what follows; use
    ``parse_object`` where the whole text must be exactly one object.
    """
    return F.try_parse_json(text)


# Path of the record inside the wrapping array of ``parse_wrapped``.
RECORD = "$[0]"

# Stands behind the record; drawn anew in each process, so that no message can hold it.
_MARK = secrets.randbelow(1 << 62)

REPEATED_MEMBERS = "spark.sql.variant.allowDuplicateKeys"
"""Session setting under which an object may name a member twice, as JSON allows; the last one counts."""


def parse_wrapped(text: Column) -> Column:
    """VARIANT of ``[text, mark]``: an array whose first element is the record.

    Spark's parser stops after the first complete value and ignores what follows, so a bare
    parse would accept ``{...} junk`` or two concatenated objects. The mark behind the record
    proves that the text is exactly one value: text that closes the array early loses it, and
    text of several values moves it. Stage this column in its own projection and read fields
    at ``RECORD + ".field"``, so the text is parsed once.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{_MARK}]")))


def is_single_object(text: Column, wrapped: Column) -> Column:
    """Whether ``text`` is exactly one JSON object, given ``wrapped = parse_wrapped(text)``."""
    return (
        wrapped.isNotNull()
        & F.coalesce(F.try_variant_get(wrapped, "$[1]", "long") == _MARK, F.lit(False))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & text.rlike(r"^\s*\{")
    )


def parse_object(text: Column) -> Column:
    """VARIANT of text that is exactly one JSON object, else null (for one-off use; in hot
    paths stage ``parse_wrapped`` and read ``RECORD`` paths instead)."""
    wrapped = parse_wrapped(text)
    return F.when(is_single_object(text, wrapped), F.try_variant_get(wrapped, RECORD, "variant"))


def node(v: Column, path: str) -> Column:
    """Sub-value at a JSONPath such as ``$.commonData.userId``; null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """JSON type of a variant as Spark names it: BIGINT, STRING, OBJECT<...>, ARRAY<...>, VOID."""
    return F.schema_of_variant(v)


def is_object(text: Column) -> Column:
    """True when valid JSON text is an object (its first non-blank character is a brace)."""
    return text.rlike(r"^\s*\{")


def json_string(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else null."""
    n = node(v, path)
    return F.when(json_type(n) == "STRING", F.try_variant_get(n, "$", "string"))


def json_long(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON integer that fits in 64 bits, else null."""
    n = node(v, path)
    return F.when(json_type(n) == "BIGINT", F.try_variant_get(n, "$", "bigint"))


def json_id(v: Column, path: str, wrapper: str) -> Column:
    """An id written bare (``7``) or wrapped (``{"userId": 7}``); null otherwise."""
    return F.coalesce(json_long(v, path), json_long(v, f"{path}.{wrapper}"))


def json_text(v: Column, path: str) -> Column:
    """Sub-value at ``path`` serialized back to JSON text; null when absent."""
    return F.to_json(node(v, path))
