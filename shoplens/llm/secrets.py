"""Secret scan with ownership: which found credentials are one owner's own, and which are copied examples.

Patterns find candidates and their places in whole texts. The value of each candidate is then
counted over the corpus: a value that several owners have is an example that was copied around; one
that a single owner has looks live. Unlabelled random-looking strings are reported only if live.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

# Kind, pattern, group with the secret, least length of that group; in reporting order.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
    ("opaque", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24),
)
BASE_KINDS = ("assign", "access", "hex")
EXAMPLE_OWNERS = 3

_MATCHES = "array<struct<kind_no:int,nth:int,gap:int,length:int,size:int,value:long>>"


def _may_hold(text: Column, kind: str) -> Column:
    """A test that is cheap on the many texts without a secret and true for every text with one."""
    if kind == "assign":
        return reduce(or_, [F.lower(text).contains(word) for word in ("password", "passwd", "secret", "token", "apikey", "api_key")])
    if kind == "access":
        return text.contains("AKIA")
    if kind == "hex":
        return text.rlike("[0-9a-f]{24}")
    mixed = "(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
    return text.rlike(f"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{{24}}){mixed}")


def _matches(text: Column, number: int) -> Column:
    """The matches of one kind in order: how far each begins behind the last one, its length, its value's length and hash."""
    kind, pattern, group, _ = PATTERNS[number]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What lies between matches gives their places: regular expressions here return no offsets.
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.char_length), 1, F.size(whole))
    matches = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")), lambda match, nth: F.struct(
        F.lit(number).alias("kind_no"), nth.alias("nth"), match["gap"].alias("gap"), F.char_length(match["whole"]).alias("length"),
        F.char_length(match["value"]).alias("size"), F.xxhash64(match["value"]).alias("value")))
    return F.when(_may_hold(text, kind), matches).otherwise(F.array().cast(_MATCHES))


def _placed(matches: DataFrame) -> DataFrame:
    """`(row, owner, span)` from the matches of each text, by running sums; an opaque string that meets another kind is left out."""
    in_order = Window.partitionBy("row", "kind_no").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy("row").orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, 0)
    kinds, least = (F.array(*[F.lit(pattern[n]) for pattern in PATTERNS]) for n in (0, 3))
    opaque = F.col("kind_no") == len(PATTERNS) - 1
    spans = (
        matches.select("row", "owner", F.explode("matches").alias("match")).select("row", "owner", "match.*").repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order).cast("int"))
        .withColumn("start", F.col("end") - F.col("length")).where(F.col("size") >= least[F.col("kind_no")])
    )
    apart = (
        spans.withColumn("last_end", F.max(F.when(~opaque, F.col("end"))).over(before))
        .withColumn("next_start", F.min(F.when(~opaque, F.col("start"))).over(behind))
        .where(~opaque | ((F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", "end") >= F.col("end"))))
    )
    return apart.select("row", "owner", F.struct("start", "kind_no", "end", kinds[F.col("kind_no")].alias("kind"), "value").alias("span"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(documents: DataFrame, owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets in each document: `(doc_id, spans, n_live, n_example)`, one row per input row.

    `spans` is an array of `(start, kind_no, end, kind, value, owners)` in order of place: code points,
    end exclusive, and the hash of the value instead of the value. Kinds `assign`, `access` and `hex`
    are always listed. `opaque`, a mixed random-looking string outside of them, is listed only if
    fewer than `example_owners` owners have it. `n_example` counts spans whose value that many owners
    have, `n_live` the others.

    A null or empty text has no spans. Rows without an owner count as one owner. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = saved(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[_matches(text, n) for n in range(len(PATTERNS))]).alias("matches"),
    ), "secrets")
    spans = saved(_placed(found), "spans")
    owners = spans.select(F.col("span.value").alias("value"), "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
    listed = (F.col("span.kind") != "opaque") | (F.col("owners") < example_owners)
    of_text = (
        spans.withColumn("value", F.col("span.value")).join(owners, "value").where(listed)
        .groupBy("row").agg(F.array_sort(F.collect_list(F.col("span").withField("owners", F.col("owners")))).alias("spans"))
    )
    none = F.array().cast(of_text.schema["spans"].dataType)
    return found.select("row", "doc_id").join(of_text, "row", "left").withColumn("spans", F.coalesce("spans", none)).select(
        "doc_id", "spans",
        F.size(F.filter("spans", lambda s: s["owners"] < example_owners)).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: s["owners"] >= example_owners)).cast("long").alias("n_example"),
    )


def secret_report(documents: DataFrame) -> DataFrame:
    """`secret_spans` in brief: counts by kind, a digest of the pattern spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return secret_spans(documents).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), "n_live", "n_example"
    )
