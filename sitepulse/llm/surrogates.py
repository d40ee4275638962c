"""Surrogates for personal data: every detected entity is replaced by a made-up one of its kind.

The same entity gets the same surrogate in all documents and different entities get
different ones, so texts stay coherent.  A surrogate follows from the entity and a secret
key; it keeps length, case, script and punctuation, and a given name keeps its gender.  Only
DataFrame functions are used.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.given_names import GIVEN_NAMES
from sitepulse.llm.tables import read_table, staged


def one_of(words: Iterable[str]) -> str:
    """A pattern for any of the words that shares their beginnings, so a text is compared letter by letter."""
    groups: dict[str, list[str]] = {}
    for word in sorted(words):
        groups.setdefault(word[:1], []).append(word[1:])
    ends = groups.pop("", None) is not None
    branches = "|".join(first + (one_of(rest) if any(rest) else "") for first, rest in groups.items())
    return f"(?:{branches})" + "?" * ends


_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN = one_of(_NAMES)
_PARTICLES = r"(?:(?:van|von|de|del|della|da|di|du|la|le|der|den|ten|ter|bin|ibn|al|el|dos|das|zu) ){0,3}"
#: Words that are no surname though they stand in capitals after a word like "Will" or "May".
_ORDINARY = r"(?!(?:You|He|She|We|They|It|The|This|That|There|Day|Your|His|Her|My|Our)(?!\p{L}))"
_SURNAME = _ORDINARY + r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}*(?:[-'’](?!s(?!\p{L}))\p{L}+)*"
#: A given name, perhaps more of them or initials, and a surname, which two people may share as in "Anna and Thomas Weber".
FULL_NAME = rf"(?<![\p{{L}}\p{{N}}]){_GIVEN}(?:(?: (?:and|&|und|et|y|и))? {_GIVEN}| \p{{Lu}}\.)* {_PARTICLES}{_SURNAME}"
#: Verbs that are given names too, where they begin a sentence as in "Mark the date".
IMPERATIVE = r"(?<=^|\n|[.!?;:] )(?:Bill|Chase|Grant|Mark|Pat|Rob|Sue) (?:the|a|an|this|that|these|those|your|my|our)(?!\p{L})"
#: What is replaced besides names, by kind; a text position belongs to the first kind that matches.
ENTITIES = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"[2-6](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![\p{L}\p{N}])",
    "ip": r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?![\p{L}\p{N}])",
    # After a country code, countries group the digits in their own ways.  Digits that are merely
    # grouped are a phone number only after a word that says so.
    "phone": r"\+[0-9](?:\)?[ .-]?\(?[0-9]){7,16}(?![\p{L}\p{N}])"
    r"|\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![\p{L}\p{N}])"
    r"|(?<![0-9][ .-])[0-9]{3}-[0-9]{3}-[0-9]{4}(?![-.]?[\p{L}\p{N}])"
    r"|(?<=(?i:phone|mobile|cell|call|tel|fax|at)[.:]{0,1} {0,2})[0-9]{2,5}(?:[ .-][0-9]{2,4}){2,4}(?![-.]?[\p{L}\p{N}])",
    "person_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}])",
}
#: Stand around the names of a document once they are found; no text has these code points.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
ENTITY_PATTERN = rf"{OPEN}[^{CLOSE}]*+{CLOSE}|(?<![\p{{L}}\p{{N}}])(?:" + "|".join(ENTITIES.values()) + ")"
#: Only texts with one of these can hold an entity other than a name.
HINT_PATTERN = "[0-9@]"
#: Made-up surnames are put together from a beginning, middles and an ending.
SURNAME_PARTS = {
    "[А-Яа-яЁё]": (
        "Бел Вол Гор Дем Жар Зим Кал Лаз Мор Нов Орл Пол Род Сал Тих Уш Фад Хар Чер Шул".split(), "ан ен ик ар ил ав ух ем".split(), "ов ев ин".split(),
    ),
    "[A-Za-z]": (
        "Al Bar Cal Dan El Far Gar Hal Kel Lan Mar Nor Pel Ral Sel Tal Ul Var Wel Yar".split(), "en er in ol ar ed is am".split(), "ton ley man ford sen well berg son by ham wick mont".split(),
    ),
}
#: Endings of surnames that women bear, and what stands for them in the family name.
FEMININE = r"(?<=(?:[оеё]в|[иы]н))а$|(?<=ск)ая$"
LETTERS = {
    "[0-9]": "0123456789",
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "[а-яё]": "абвгдежзиклмнопрстуфхцчшэюя",
    "[А-ЯЁ]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"\p{Lu}": "ÀÁÂÄÇÈÉÊËÌÍÎÏÑÒÓÔÖÙÚÛÜ",
    r"\p{L}": "àáâäçèéêëìíîïñòóôöùúûü",
}
SAME_LENGTH_ATTEMPTS = 3
MAX_ATTEMPTS = 50


def kind_of(entity: Column) -> Column:
    """The kind of a detected entity; null for a number that only looks like a card number."""
    kinds = [F.when(entity.rlike(rf"^(?:{pattern})$"), kind) for kind, pattern in ENTITIES.items() if kind not in ("card", "phone")]
    digits = F.regexp_replace(entity, "[ -]", "")
    card = entity.rlike(rf"^(?:{ENTITIES['card']})$")
    return (
        F.when(entity.isin(*_NAMES), "given_name")
        .when(entity.rlike(r"^\p{Lu}[\p{L}'’-]*$"), "surname")
        .when(card, F.when(F.call_function("luhn_check", digits), "card"))
        .otherwise(F.coalesce(*kinds, F.lit("phone")))
    )


def permuted_names(key: str) -> dict[str, str]:
    """Another name of the same script and gender for every given name; no two share one."""
    found = {}
    for names in GIVEN_NAMES.values():
        drawn = sorted(names, key=lambda name: hashlib.sha256(f"{key}\x1f{name}".encode()).digest())
        found |= zip(drawn, [*drawn[1:], drawn[0]])
    return found


def surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """What stands for an entity; each attempt gives another value.

    Short entities can have fewer free values than there are entities; later attempts add digits.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, F.lit(str(attempt))), 256)
    # Each place draws from its own part of the digest, which is run through again for long entities.
    draw = lambda i: F.conv(F.substring(F.sha2(F.concat(digest, i.cast("string")), 256), 1, 8), 16, 10).cast("long")
    pick = lambda letters, i: F.substring(F.lit(letters), (draw(i) % len(letters) + 1).cast("int"), F.lit(1))

    def letter(old: Column, i: Column) -> Column:
        return F.coalesce(*(F.when(old.rlike(sort), pick(letters, i)) for sort, letters in LETTERS.items()), old)

    spelled = lambda text: F.array_join(F.transform(F.split(text, ""), letter), "")
    others = permuted_names(key)
    names = F.element_at(F.map_from_arrays(F.lit([*others]), F.lit([*others.values()])), entity)

    def family(start: int, script: str) -> Column:
        first, middle, last = SURNAME_PARTS[script]
        of = lambda words, i: F.element_at(F.lit(words), (draw(F.lit(start + i)) % len(words) + 1).cast("int"))
        # Later attempts have more middles, so there is no end of names.
        return F.concat(of(first, 0), *(of(middle, 1 + i) for i in range(1 + attempt // 2)), of(last, 9))

    double = entity.contains("-")
    surname = F.coalesce(
        *(F.when(entity.rlike(f"^{script}"), F.concat(family(20, script), F.when(double, F.concat(F.lit("-"), family(40, script))).otherwise(""))) for script in SURNAME_PARTS),
        spelled(entity),
    )
    octet = lambda i: (draw(F.lit(i)) % 254 + 1).cast("string")
    hexadecimal = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]"), pick("0123456789", i)).when(c.rlike("[a-f]"), pick("abcdef", i)).otherwise(pick("ABCDEF", i))), "")
    domain = F.when(entity == F.upper(entity), F.upper(F.substring(digest, 1, 8))).otherwise(F.substring(digest, 1, 8))
    ending = F.when(entity == F.upper(entity), ".EXAMPLE").otherwise(".example")
    more = F.translate(F.substring(digest, 9, max(0, attempt - SAME_LENGTH_ATTEMPTS)), "abcdef", "012345")
    value = (
        F.when(kind == "given_name", names)
        .when(kind == "surname", surname)
        .when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
        .when(kind == "secret", hexadecimal)
        .when(kind == "email", F.concat(spelled(F.substring_index(entity, "@", 1)), F.lit("@"), domain, ending))
        .when(kind == "phone", F.concat(F.regexp_extract(entity, r"^(\+[0-9]{1,2})?", 1), spelled(F.regexp_replace(entity, r"^\+[0-9]{1,2}", ""))))
        .otherwise(spelled(entity))
    )
    return F.when(kind == "surname", value).otherwise(F.concat(value, more))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct entity, unlike all others and unlike every real entity.

    Where entities draw the same value, the first in order keeps it and the others draw again.
    """
    given = entities.where("kind = 'given_name'").withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), key, 0))
    done, pending = [given], entities.where("kind <> 'given_name'")
    for attempt in range(MAX_ATTEMPTS):
        drawn = pending.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), key, attempt))
        used = reduce(DataFrame.union, [entities.select("entity"), *(d.select("surrogate") for d in done[1:])])
        free = drawn.join(used.toDF("surrogate"), "surrogate", "left_anti")
        first = free.groupBy("surrogate").agg(F.min(F.struct("entity", "kind")).alias("owner"))
        kept = staged(first.select("owner.kind", "owner.entity", "surrogate"), "surrogates")
        done.append(kept)
        pending = staged(pending.join(kept, "entity", "left_anti"), "entities_left")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, done)
    raise RuntimeError(f"entities still share surrogates after {MAX_ATTEMPTS} attempts")


def names_in(text: Column) -> Column:
    """The names of all people whom a text calls by given name and surname.

    A word that the text also has in lower case, as in "Will You", is no name.
    """
    words = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(FULL_NAME), F.lit(0)), lambda name: F.split(name, " "))))
    ordinary = lambda word: F.rlike(text, F.concat(F.lit(r"(?<!\p{L})"), F.lower(word), F.lit(r"(?!\p{L})")))
    names = F.filter(words, lambda word: word.rlike(r"^\p{Lu}['’\p{L}-]*\p{Ll}") & ~ordinary(word))
    # Longer names first, so that "Smith-Jones" is not taken for "Smith".
    return F.reverse(F.array_sort(names))


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """The documents with a surrogate in place of every entity in the column text.

    People are known by a full name somewhere in the document; all other places with one of its
    parts are replaced too.  A given name that never stands with a surname stays.  Texts without
    entities, null and empty ones among them, stay as they are, and so do all other columns and
    repeated rows.  An empty table stays empty.
    """
    # Detection costs more than all else here, so its results are written once, beside the documents.
    text = F.col("text")
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    other = F.coalesce(text.rlike(HINT_PATTERN) & text.rlike(ENTITY_PATTERN), F.lit(False))
    detected = documents.select(F.monotonically_increasing_id().alias("row"), whole.alias("document"), names_in(text).alias("names"), other.alias("other"))
    detected = staged(detected, "detected_names")
    found = F.col("other") | F.coalesce(F.size("names") > 0, F.lit(False))
    anyone = F.concat(F.lit(rf"(?<![\p{{L}}\p{{N}}@_%+])(?!{IMPERATIVE})("), F.array_join("names", "|"), F.lit(r")(?![\p{L}\p{N}@_%+])"))
    marked = F.when(F.size("names") > 0, F.regexp_replace("document.text", anyone, F.lit(f"{OPEN}$1{CLOSE}"))).otherwise(F.col("document.text"))
    private = detected.where(found).select("row", "document", marked.alias("marked"))

    entity = F.translate("entity", OPEN + CLOSE, "")
    entities = private.select("row", F.posexplode(F.regexp_extract_all("marked", F.lit(ENTITY_PATTERN), F.lit(0))).alias("place", "entity"))
    # Women and men of one family share the masculine form as their key.
    family = F.regexp_replace(F.regexp_replace(entity, FEMININE, "\x1f"), "ск\x1f", "ский")
    base = F.when(F.col("entity").startswith(OPEN) & ~entity.isin(*_NAMES), F.regexp_replace(family, "\x1f", "")).otherwise(entity)
    entities = staged(entities.select("row", "place", entity.alias("found"), base.alias("entity")), "detected_entities")
    kinds = entities.select("entity").distinct().select(kind_of(F.col("entity")).alias("kind"), "entity")
    surrogates = assign_surrogates(staged(kinds.where("kind IS NOT NULL"), "entities"), key)

    # Only the entities meet their surrogates; then each text is put together from its pieces where it is.
    ending = F.when(F.col("found") != F.col("entity"), "а").otherwise("")
    named = entities.join(surrogates.drop("kind"), "entity", "left")
    value = F.coalesce(F.concat("surrogate", ending), F.col("found"))
    values = named.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", value.alias("value")))).alias("values"))
    pieces = F.split("marked", ENTITY_PATTERN)
    joined = F.zip_with(pieces, F.col("values.value"), lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))))
    replaced = private.join(values, "row").select(*(F.array_join(joined, "").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns))
    return detected.where(~found).select("document.*").unionByName(replaced)


KEY_SETTING = "spark.sitepulse.surrogates.key"


def secret_key(spark: SparkSession) -> str:
    """The key that the session names, or a new random one, with which surrogates differ from run to run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def protect_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document, with surrogates in place of personal data."""
    return replace_entities(read_table(spark, path, "documents"), secret_key(spark))
