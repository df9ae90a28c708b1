"""Personal data replaced by surrogates that keep their kind and form.

Each distinct entity of the corpus gets one keyed surrogate, however its mentions are written, so
mentions of one person or address still agree across documents: a card is known by its digits, an
address by its small letters, a person by the family name. Names are found by the title before them;
the same document's other mentions of these names are replaced too. A surrogate that two entities share, or that is itself an entity of
the corpus, is drawn again until all differ. Only texts with entities are shuffled.
"""

from __future__ import annotations

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

MAX_DRAWS = 25

NAME_PARTS = 12
"""Words of the longest name; more capitalised words in a row are a heading."""

# Forms of address before a name, by gender and script.
TITLES = {
    ("male", "latin"): "Mr Herr Monsieur Señor",
    ("female", "latin"): "Mrs Ms Frau Madame Señora",
    ("male", "cyrillic"): "Господин господин",
    ("female", "cyrillic"): "Госпожа госпожа",
}

# First names for surrogates, by gender and script.
FIRST_NAMES = {
    ("male", "latin"): "Adam Bruno David Emil Felix Hugo Ivan Jonas Leon Martin Oscar Paul Simon Tomas Victor Walter",
    ("female", "latin"): "Ada Bianca Clara Diana Elena Flora Greta Helena Ines Julia Laura Maria Nora Olivia Paula Vera",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим Никита Олег Павел Роман Степан Фёдор",
    ("female", "cyrillic"): "Алина Вера Галина Дарья Елена Жанна Зоя Инна Клара Лидия Мария Нина Ольга Полина Раиса Софья",
}

# Syllables of surrogate family names, by script.
SYLLABLES = {
    "latin": "ba do fe ga hu jo ka li mo ne pa ri so ta ve wi",
    "cyrillic": "ба до фе га ху жо ка ли мо не па ри со та ве ви",
}

_ALL_TITLES = "|".join(t for titles in TITLES.values() for t in titles.split())
# Repeated groups are possessive (*+, ++): others take a stack frame for each repetition, which long texts exhaust.
_TITLE = rf"(?:{_ALL_TITLES})\.?(?: (?:Dr|Prof)\b\.?)*+"
_PARTICLES = "van|von|der|den|de|la|le|di|da|del|dos|du|zu|zur|bin|ibn|al|el|ter|ten"
_NAME_WORD = r"(?:[dl]['’])?\p{Lu}\p{L}*+(?:-\p{L}++|['’]\p{Lu}\p{L}*+)*+"
_COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Codes of countries whose numbers all have as many digits; there a number ends after its last digit, whatever follows.
_FIXED_LENGTHS = r"(?:(?:1|7|44)(?: ?\(0\))?(?:[ .()-]{0,2}[0-9]){10}|(?:33|34)(?: ?\(0\))?(?:[ .()-]{0,2}[0-9]){9})(?![0-9A-Za-z])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
    "phone": rf"(?<![0-9A-Za-z+])(?:\+{_FIXED_LENGTHS}"
             r"|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?!\.?[0-9])"
             r"|(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4})(?![0-9A-Za-z])",
    "name": rf"(?<!\p{{L}}){_TITLE}(?:(?: (?:{_PARTICLES}))*+ (?:(?:\p{{Lu}}\.)++|{_NAME_WORD})(?!\p{{L}})){{1,{NAME_PARTS}}}+",
}
ANY = "|".join(PATTERNS.values())
ANY_OR_WORD = "|".join([*(pattern for kind, pattern in PATTERNS.items() if kind != "name"), rf"(?<!\p{{L}}){_NAME_WORD}(?!\p{{L}})"])


def _may_hold_any(text: Column) -> Column:
    """A test that is cheap on the many texts without personal data and true for every text with some."""
    titled = [text.contains(title) for title in _ALL_TITLES.split("|")]
    return reduce(or_, titled, text.contains("@") | text.rlike("[0-9][0-9 ().-]{5}"))


def kind_of(entity: Column) -> Column:
    kind = F.when(entity.contains("@"), "email").when(entity.rlike(rf"^{PATTERNS['ip']}$"), "ip")
    return kind.when(entity.rlike(rf"^{PATTERNS['card']}$"), "card").when(entity.rlike("[0-9]{2}"), "phone").otherwise("name")


def _pick(words: str, stream: Column, place: int) -> Column:
    """One of 16 words, chosen by a hexadecimal digit of the stream."""
    digit = F.conv(F.substring(stream, place, 1), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, words.split())), digit + 1)


def surrogate(entity: Column, draw: Column, key: str) -> Column:
    """The `draw`-th surrogate of an entity as `_mentions` writes it: equal kind, length of numbers, country and script."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), draw.cast("string"), entity), 512)
    digits = F.translate(stream, "abcdef", "729405")
    letters = F.translate(stream, "0123456789", "ghkmnprstv")

    def spell(text: Column, kept: Column) -> Column:
        """Other digits and letters in the places of the old ones, after the first `kept` characters."""
        at = lambda letter_stream, i: F.substr(letter_stream, F.pmod(i, F.lit(128)) + 1, F.lit(1))
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: (
            F.when(i < kept, c).when(c.rlike("[0-9]"), at(digits, i)).when(c.rlike(r"\p{L}"), at(letters, i)).otherwise(c))), "")

    more = F.when(draw > 0, F.substr(letters, F.lit(1), draw * 3)).otherwise("")
    email = F.concat(spell(F.substring_index(entity, "@", 1), F.lit(0)), more, F.lit("@example."), F.substring_index(entity, ".", -1))
    octets = [(F.conv(F.substring(stream, 1 + 4 * n, 4), 16, 10).cast("int") % 254 + 1).cast("string") for n in range(4)]
    family = {script: F.concat(*[_pick(words, stream, n) for n in range(2, 8)]) for script, words in SYLLABLES.items()}
    names = F.when(entity.rlike(r"\p{IsCyrillic}"), family["cyrillic"]).otherwise(family["latin"])
    country = F.char_length(F.regexp_extract(entity, _COUNTRY, 0))
    kind = kind_of(entity)
    return (
        F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "card", spell(entity, F.lit(1))).when(kind == "phone", spell(entity, country)).otherwise(names)
    )


def _first_name(title: Column, word: Column, key: str) -> Column:
    """A first name of the title's gender and script, the same for each mention of `word`."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lower(word)), 256)
    found = F.lit(None).cast("string")
    for kind, titles in TITLES.items():
        found = F.when(title.rlike(rf"^(?:{'|'.join(titles.split())})(?!\p{{L}})"), _pick(FIRST_NAMES[kind], stream, 1)).otherwise(found)
    return found


def _mentions(found: DataFrame, key: str) -> DataFrame:
    """`(text_hash, mention, entity, first_name)`: a row for each address, number and word of a name.

    `entity` is the same for all ways to write it. The last word of a name is the family name; words
    before it have no entity but a `first_name` to put in their place.
    """
    mention, kind = F.col("mention"), kind_of(F.col("mention"))
    number = F.concat(F.when(mention.startswith("+"), "+").otherwise(""), F.regexp_replace(mention, "[^0-9]", ""))
    others = found.where(kind != "name").select(
        "text_hash", "mention", F.when(kind.isin("card", "phone"), number).otherwise(F.lower(mention)).alias("entity"),
        F.lit(None).cast("string").alias("first_name"))
    words = F.filter(F.regexp_extract_all(F.regexp_replace(mention, rf"^{_TITLE}", ""), F.lit(_NAME_WORD), F.lit(0)), lambda w: F.char_length(w) > 1)
    names = found.where(kind == "name").select("text_hash", mention.alias("title"), words.alias("words"))
    names = names.select("text_hash", "title", F.size("words").alias("count"), F.posexplode("words").alias("place", "mention"))
    family = F.col("place") == F.col("count") - 1
    return others.unionByName(names.select(
        "text_hash", "mention", F.when(family, F.lower("mention")).alias("entity"),
        F.when(~family, _first_name(F.col("title"), F.col("mention"), key)).alias("first_name")))


def _written_like(mention: Column, surrogate: Column) -> Column:
    """The surrogate of an entity with the punctuation and grouping of one mention."""
    digits, kind = F.regexp_replace(surrogate, "[^0-9]", ""), kind_of(mention)
    rank = lambda i: F.char_length(F.regexp_replace(F.substr(mention, F.lit(1), i + 1), "[^0-9]", ""))
    number = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(digits, rank(i), F.lit(1))).otherwise(c)), "")
    return F.when(kind.isin("card", "phone"), number).when(kind == "name", F.initcap(surrogate)).otherwise(surrogate)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """`(entity, surrogate)` for each distinct entity, all surrogates distinct and none of them an entity."""
    spark = entities.sparkSession
    entities = saved(entities.select("entity").distinct(), "entities")
    settled = None
    waiting = entities
    for draw in range(MAX_DRAWS):
        drawn = saved(waiting.select("entity", surrogate(F.col("entity"), F.lit(draw), key).alias("surrogate")), "draws")
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity"))
        free = first.join(entities.select(F.col("entity").alias("surrogate")), "surrogate", "left_anti")
        if settled is not None:
            free = free.join(settled.select("surrogate"), "surrogate", "left_anti")
        free = saved(free.select("entity", "surrogate"), "surrogates")
        settled = free if settled is None else settled.unionByName(free)
        waiting = saved(drawn.select("entity").join(free, "entity", "left_anti"), "waiting")
        if waiting.isEmpty():
            return settled
    raise ValueError(f"no distinct surrogates for all entities within {MAX_DRAWS} draws on {spark.sparkContext.appName}")


def without_personal_data(documents: DataFrame, key: str | None = None) -> DataFrame:
    """`documents` with surrogates in `text` for e-mail and IP addresses, card and phone numbers and titled names.

    One `key` always gives the same surrogates, so keep it secret and reuse it to let separate runs
    agree; without one a new key is drawn. All rows and columns stay, `n_chars`, if there is one,
    follows the new text, and a text without entities, an empty or a null one stays as it is.
    """
    key = key or secrets.token_hex(32)
    text = F.col("text")
    has_any = F.coalesce(_may_hold_any(text) & text.rlike(ANY), F.lit(False))
    with_entities = documents.where(has_any)
    found = with_entities.select(F.sha2(text, 256).alias("text_hash"), F.explode(F.array_distinct(
        F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))).alias("mention")).distinct()
    mentions = saved(_mentions(saved(found, "found"), key), "mentions")
    surrogates = assign_surrogates(mentions.where("entity is not null"), key)
    by_entity = mentions.where("entity is not null").join(surrogates, "entity").select(
        "text_hash", "mention", _written_like(F.col("mention"), F.col("surrogate")).alias("new"), F.lit(0).alias("rank"))
    first_names = mentions.where("entity is null").select("text_hash", "mention", F.col("first_name").alias("new"), F.lit(1).alias("rank"))
    # A word that is a family name in one place and a first name in another is replaced as a family name.
    replaced = by_entity.unionByName(first_names).groupBy("text_hash").agg(
        F.array_sort(F.collect_set(F.struct(F.lower("mention").alias("mention"), "rank", "new"))).alias("surrogates"))

    def with_surrogates(pattern: str) -> Column:
        new = lambda old: F.get(F.filter("surrogates", lambda s: s["mention"] == F.lower(old)), F.lit(0))["new"]
        return F.concat(F.array_join(F.zip_with(
            F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda gap, old: F.concat(gap, F.coalesce(new(old), old, F.lit("")))), ""))

    new_text = F.when(text.rlike(PATTERNS["name"]), with_surrogates(ANY_OR_WORD)).otherwise(with_surrogates(ANY))
    # The row travels as one value, so that none of its columns can clash with those used here.
    rows = with_entities.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"), text.alias("text"), F.sha2(text, 256).alias("text_hash"))
    changed = rows.join(replaced, "text_hash", "left").select("row", new_text.alias("text"))
    values = {name: F.col("row").getField(name) for name in documents.columns} | {"text": F.col("text")}
    if "n_chars" in documents.columns:
        values["n_chars"] = F.char_length("text").cast(documents.schema["n_chars"].dataType)
    return documents.where(~has_any).unionByName(changed.select(*[value.alias(name) for name, value in values.items()]))
