"""Personal data and secrets replaced by surrogates of the same kind and form.

A surrogate follows from a key and the entity, so an entity reads the same in
every text, and nobody without the key can work back from it.  Digits stay
digits, letters keep their case, titles keep their gender and names their
script.  Before use, surrogates are compared over the whole corpus: two
entities never share one, and none equals a real entity.  DataFrame functions
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

# A name may hold an apostrophe after its first letter, and hyphens.
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}*+(?:-\p{Lu}\p{L}++)*+"
_NAMES = f"{_NAME}(?: {_NAME})?"
_DEGREE = r"(?:(?:Dr|Prof)\b\.? )*+"

# What is looked for: a lead that stays and a value that is replaced.  No groups are captured.
KINDS = {
    "email": ("", r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "secret": (r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s?[=:]\s?[\"']?", r"[^\s\"',;]{8,}"),
    "cloud_key": (r"(?<![A-Za-z0-9])(?:AKIA|ASIA)", r"[A-Z0-9]{16}(?![A-Za-z0-9])"),
    "ip": ("", r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"),
    "bank_account": (r"(?<![A-Za-z0-9])[A-Z]{2}(?=\d\d)",
                     r"\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "card": ("", r"(?<![\w.-])\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})(?![\w-])"),
    "phone": (r"(?<![\w+])\+\d{1,3}[ .-]?", r"(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"),
    "local_phone": ("", r"(?<![\w+-])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\w-])"),
    "social_security": ("", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "man": (r"\b(?:Mr|Herr|Monsieur|Señor|Sr|господин)\b\.? " + _DEGREE, _NAMES),
    "woman": (r"\b(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа)\b\.? " + _DEGREE, _NAMES),
    "anyone": (r"\b(?:(?:Dr|Prof|Doctor|Professor|доктор|профессор)\b\.? )++", _NAMES),
}
_ANY = "|".join(lead + value for lead, value in KINDS.values())
_PERSONS = ("man", "woman", "anyone")

# These are compared without their spaces and signs.
_SPACED = ("phone", "local_phone", "card", "bank_account")

# A name by itself, as a person is called once known.
_MENTION = rf"(?<![\p{{L}}'’-]){_NAME}"

# First names that surrogates use, by gender and script.
FIRST_NAMES = {
    ("man", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karl",
                       "Leon", "Martin", "Nils", "Oscar", "Paul"],
    ("woman", "latin"): ["Anna", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena", "Irene", "Julia",
                         "Klara", "Laura", "Maria", "Nina", "Olga", "Paula"],
    ("anyone", "latin"): ["Alex", "Andrea", "Charlie", "Chris", "Dominique", "Eden", "Jamie", "Jordan", "Kim", "Luca",
                          "Noa", "Robin", "Sam", "Sascha", "Taylor", "Toni"],
    ("man", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Лариса", "Мария"],
    ("anyone", "cyrillic"): ["Валя", "Женя", "Паша", "Саша", "Слава", "Шура"],
}
SYLLABLES = {"latin": "ba co da fe go ha ki lu mo na pe ri so ta vu we".split(),
             "cyrillic": "ба ве го да жи ка лу мо на пе ри со та фу че ши".split()}


def _number(digest: Column, place: int | Column) -> Column:
    """A number from 0 to 65535 out of a hex digest."""
    start = F.lit(place) * 3 % 60 + 1
    return F.conv(F.substr(digest, start, F.lit(4)), 16, 10).cast("int")


def _pick(words: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, words)), (number % len(words) + 1).cast("int"))


def _same_form(text: Column, digest: Column) -> Column:
    """Digits for digits and letters for letters of the same case; all else stays.

    Text of hexadecimal digits stays hexadecimal.
    """
    letters = F.when(text.rlike("^[0-9a-f]+$"), 6).otherwise(26)

    def change(character: Column, place: Column, whole: Column) -> Column:
        number = _number(whole.digest, place)
        return (F.when(character.rlike("[0-9]"), (number % 10).cast("string"))
                .when(character.rlike("[a-z]"), F.char(97 + number % whole.letters))
                .when(character.rlike("[A-Z]"), F.char(65 + number % whole.letters)).otherwise(character))

    # The list of one makes what holds for the whole text known before its characters, not for each of them.
    whole = F.array(F.struct(digest.alias("digest"), letters.alias("letters"), F.split(text, "").alias("characters")))
    return F.element_at(F.transform(whole, lambda w: F.array_join(
        F.transform(w.characters, lambda character, place: change(character, place, w)), "")), 1)


def _made_name(name: Column, digest: Column) -> Column:
    made = {script: F.initcap(F.concat(*[_pick(syllables, _number(digest, k)) for k in range(5)]))
            for script, syllables in SYLLABLES.items()}
    return F.when(name.rlike(r"\p{IsCyrillic}"), made["cyrillic"]).otherwise(made["latin"])


def _first_name(kind: Column, name: Column, digest: Column) -> Column:
    """A name of the list of its kind; those that find none free in two attempts get one made of syllables."""
    choice = F.lit(None).cast("string")
    for group, names in FIRST_NAMES.items():
        choice = F.when(kind == " ".join(group), _pick(names, _number(digest, 7))).otherwise(choice)
    return F.when(F.col("attempt") < 2, choice).otherwise(_made_name(name, digest))


def _surrogate(key: str) -> Column:
    """Surrogate of the columns ``kind`` and ``entity`` at the given ``attempt``."""
    kind, entity = F.col("kind"), F.col("entity")
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", "attempt"), 256)
    form = _same_form(entity, digest)
    # Private addresses, and reserved ones where those meet too often.
    network = F.when(F.col("attempt") < 2, 10).otherwise(240 + _number(digest, 6) % 15).cast("string")
    return (F.when(kind == "email", F.concat(_same_form(F.substring_index(entity, "@", 1), digest), F.lit("@"),
                                             _same_form(F.lit("aaaaaa"), F.reverse(digest)), F.lit(".example")))
            .when(kind == "ip", F.concat_ws(".", network, *[_number(digest, k) % 256 for k in (0, 2, 4)]))
            .when(kind == "family", _made_name(entity, digest))
            .when(kind.isin(*map(" ".join, FIRST_NAMES)), _first_name(kind, entity, digest)).otherwise(form))


def _entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))


def _parsed(found: DataFrame) -> DataFrame:
    """Split found strings into ``kind``, ``lead`` (stays) and ``entity`` in one spelling."""
    kind = F.lit(None).cast("string")
    lead = value = F.lit("")
    for name, parts in reversed(KINDS.items()):
        pattern = "({})({})".format(*parts)
        hit = F.col("found").rlike(f"^{pattern}$")
        kind = F.when(hit, name).otherwise(kind)
        lead = F.when(hit, F.regexp_extract("found", pattern, 1)).otherwise(lead)
        value = F.when(hit, F.regexp_extract("found", pattern, 2)).otherwise(value)
    return found.select("found", kind.alias("kind"), lead.alias("lead"), value.alias("value"))


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each (kind, entity) a surrogate that no other has and that is no entity itself.

    Entities that meet on one surrogate try again, all but the first, until
    none do; each round handles only a small part of the one before.
    """
    settled = None
    waiting = entities.withColumn("attempt", F.lit(0))
    while True:
        tried = waiting.withColumn("surrogate", _surrogate(key))
        everyone = tried.withColumn("settled", F.lit(False))
        if settled is not None:
            everyone = everyone.unionByName(settled.withColumn("settled", F.lit(True)))
        first = F.expr("row_number() over (partition by kind, surrogate order by settled desc, entity)")
        real = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        checked = saved(everyone.withColumn("place", first).join(real, ["kind", "surrogate"], "left").withColumn(
            "good", F.col("settled") | ((F.col("place") == 1) & F.col("real").isNull())), "surrogates")
        columns = ["kind", "entity", "attempt", "surrogate"]
        settled = checked.where("good").select(*columns)
        waiting = checked.where("not good").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return settled.select("kind", "entity", "surrogate")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Texts with every entity replaced by its surrogate.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``text`` and ``n_entities``, the number of replacements.  Texts
    without entities stay as they are; null stays null with 0 entities.
    Repeated rows are replaced alike.  Other columns are ignored.

    An e-mail address counts as the same in any case, a phone, card or account
    number however it is spaced, and a person by family name, with or without a
    first name.  A person is found by title; from then on the names alone are
    replaced too, anywhere in the same text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    lists = saved(texts.select("version", F.array_distinct(_entities(F.col("text"))).alias("all"))
                  .where(F.size("all") > 0).distinct(), "entities")
    each = lists.select("version", F.explode("all").alias("found"))
    parsed = _parsed(each.select("found").distinct())
    person = F.col("kind").isin(*_PERSONS)
    parsed = saved(parsed.withColumns({
        "person": F.when(person, F.col("kind")),
        "first": F.when(person & F.contains("value", F.lit(" ")), F.substring_index("value", " ", 1)),
        "kind": F.when(person, "family").otherwise(F.col("kind")),
        "entity": F.when(person, F.substring_index("value", " ", -1)).when(F.col("kind") == "email", F.lower("value"))
                   .when(F.col("kind").isin(*_SPACED), F.regexp_replace("value", "[^0-9A-Z]", "")).otherwise(F.col("value")),
    }), "parsed")
    # First names are entities of their own, by gender and script.
    script = F.when(F.col("first").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    firsts = parsed.where("first is not null").select(
        "found", F.concat_ws(" ", "person", script).alias("kind"), F.col("first").alias("entity"))
    chosen = _distinct_surrogates(parsed.select("kind", "entity").union(firsts.select("kind", "entity")).distinct(), key)
    firsts = firsts.join(chosen, ["kind", "entity"]).select("found", F.col("surrogate").alias("first_surrogate"))

    # Numbers were compared without spaces and signs; put them back into the form they had.
    spread = F.array_join(F.transform(
        F.split("value", ""), lambda c, i: F.when(c.rlike("[0-9A-Z]"), F.substr(
            "surrogate", F.length(F.regexp_replace(F.substr("value", F.lit(1), i + 1), "[^0-9A-Z]", "")), F.lit(1)))
        .otherwise(c)), "")
    written = F.when(F.col("kind").isin(*_SPACED), spread).otherwise(F.concat_ws(" ", "first_surrogate", "surrogate"))
    pairs = saved(parsed.join(chosen, ["kind", "entity"]).join(firsts, "found", "left").select(
        "found", F.concat("lead", written).alias("written"), F.when(F.col("kind") == "family", F.array_compact(F.array(
            F.struct(F.col("entity").alias("name"), F.col("surrogate").alias("new")),
            F.when(F.col("first").isNotNull(), F.struct(F.col("first").alias("name"), F.col("first_surrogate").alias("new")))
        ))).alias("names")), "pairs")
    changes = each.join(pairs, "found")
    maps = changes.groupBy("version").agg(
        F.map_from_entries(F.collect_set(F.struct("found", "written"))).alias("changes"))
    # Two persons of a text may share a first name; then one surrogate stands for both where it is by itself.
    names = (changes.select("version", F.explode("names").alias("at")).groupBy("version", "at.name").agg(F.min("at.new").alias("new"))
             .groupBy("version").agg(F.map_from_entries(F.collect_list(F.struct("name", "new"))).alias("names")))

    def mentions(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(_MENTION), F.lit(0))

    def renamed(part: Column) -> Column:
        return F.array_join(F.zip_with(F.split(part, _MENTION, -1), mentions(part), lambda between, name: F.concat(
            between, F.coalesce(F.try_element_at("names", F.coalesce(name, F.lit(""))), name, F.lit("")))), "")

    parts, found = F.split("text", _ANY, -1), _entities(F.col("text"))
    known = F.col("names").isNotNull()
    changed = F.array_join(F.zip_with(F.when(known, F.transform(parts, renamed)).otherwise(parts), found, lambda part, entity:
                                      F.concat(part, F.coalesce(F.try_element_at("changes", F.coalesce(entity, F.lit(""))), F.lit("")))), "")
    again = F.when(known, F.size(F.filter(F.flatten(F.transform(parts, mentions)), lambda name: F.map_contains_key("names", name))))
    return texts.join(maps.join(names, "version", "left"), "version", "left").select(
        "doc_id", F.when(F.col("changes").isNull(), F.col("text")).otherwise(changed).alias("text"),
        F.when(F.col("changes").isNull(), 0).otherwise(F.size(found) + F.coalesce(again, F.lit(0))).cast("long").alias("n_entities"))
