"""Replace personal data by consistent surrogates.

Every entity found gets a replacement of its own type: letters stay letters of the same
script and case, digits stay digits, first names keep their gender, card
numbers keep their check digit. Replacement is a keyed one-to-one mapping that leaves no
entity as it is, so equal entities get equal surrogates everywhere and different ones never
meet, without a table of all entities. A person introduced with a title is also
replaced where the same text names them without it. Only Spark's own functions are used.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа)\.?"
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "phone": r"(?:(?<![\d+])\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<!\d)\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)",
    "ssn": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    "name": rf"(?<!\p{{L}}){_TITLE} \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
# First names by script and gender; a name is replaced by another of its own list.
FIRST_NAMES = (
    ("Adam", "Carlos", "David", "Hans", "James", "Jean", "John", "Karl", "Luis", "Michael", "Paul",
     "Peter", "Pierre", "Robert", "Thomas", "William"),
    ("Anna", "Carmen", "Claire", "Elena", "Emma", "Julia", "Laura", "Linda", "Maria", "Marie",
     "Mary", "Sarah", "Sophie", "Susan", "Teresa", "Ursula"),
    ("Алексей", "Борис", "Дмитрий", "Иван", "Михаил", "Николай", "Пётр", "Сергей"),
    ("Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
)
# Characters that may stand for each other: (first, number of characters).
_RANGES = (("0", 10), ("a", 26), ("A", 26), ("à", 16), ("À", 16), ("ð", 7), ("Ð", 7), ("ø", 7), ("Ø", 7),
           ("α", 17), ("Α", 17), ("σ", 7), ("Σ", 7), ("ѐ", 16), ("Ѐ", 16), ("а", 32), ("А", 32))
_EXTENDED = "".join(map(chr, range(0x100, 0x180)))
_ALPHABETS = (*("".join(chr(ord(first) + i) for i in range(size)) for first, size in _RANGES),
              "".join(filter(str.islower, _EXTENDED)), "".join(filter(str.isupper, _EXTENDED)))


def _any_kind() -> str:
    groups = 0
    patterns = []
    for pattern in KINDS.values():  # back references count groups from the start of the whole
        patterns.append(pattern.replace(r"\1", rf"\{groups + 1}"))
        groups += pattern.replace(r"\(", "").replace("(?", "").count("(")
    return "|".join(patterns)


ENTITY = _any_kind()


def _shifted(character: Column, shift: Column) -> Column:
    """Move a character along its alphabet; others stay."""
    result = character
    for alphabet in _ALPHABETS:
        at = F.instr(F.lit(alphabet), character)
        moved = F.substring(F.lit(alphabet), F.pmod(at - 1 + shift, F.lit(len(alphabet))).cast("int") + 1,
                            F.lit(1))
        result = F.when(at > 0, moved).otherwise(result)
    return result


def _turned(character: Column, number: Column) -> Column:
    """Move a character along its alphabet by a step, chosen by number, that never leaves it in place.

    Steps of letters share no divisor with the alphabet's size, so repeated ones reach every letter.
    """
    result = character
    for alphabet in _ALPHABETS:
        size = len(alphabet)
        steps = F.array(*(F.lit(i) for i in range(1, size) if size == 10 or gcd(i, size) == 1))
        at = F.instr(F.lit(alphabet), character)
        step = F.get(steps, F.pmod(number, F.size(steps)).cast("int"))
        moved = F.substring(F.lit(alphabet), F.pmod(at - 1 + step, F.lit(size)).cast("int") + 1, F.lit(1))
        result = F.when(at > 0, moved).otherwise(result)
    return result


def _scrambled(value: Column, key: str) -> Column:
    """Map a text one-to-one to another of the same form, never to itself.

    Each character moves by a keyed hash of all before it. Then the first one moves by a hash
    of all others, and the first step is undone from there, so every character depends on all.
    """
    def passed(text: Column, back: bool) -> Column:
        start = F.struct(F.lit("").alias("out"), F.lit("").alias("seen"))
        return F.aggregate(F.split(text, ""), start, _next_character(key, back), lambda state: state["out"])

    def turned(text: Column) -> Column:
        place = F.length(F.regexp_extract(text, f"^[^{''.join(_ALPHABETS)}]*", 0)) + 1
        rest = F.substring(text, place + 1, F.length(text))
        number = F.xxhash64(F.lit(key), F.lit("first"), F.lower(F.regexp_replace(rest, r"[^\p{L}\d]", "")))
        return F.concat(F.substring(text, F.lit(1), place - 1), _turned(F.substring(text, place, F.lit(1)), number), rest)

    # A one-element array binds a result to a variable, so that it is made once.
    return passed(F.get(F.transform(F.array(passed(value, False)), turned), F.lit(0)), True)


def _next_character(key: str, back: bool):
    def step(state: Column, character: Column) -> Column:
        shift = F.pmod(F.xxhash64(F.lit(key), F.lower(state["seen"])), F.lit(1_000_003))
        moved = _shifted(character, -shift if back else shift)
        return F.struct(F.concat(state["out"], moved).alias("out"),
                        # signs don't count, so a number keeps its surrogate in any spacing
                        F.concat(state["seen"], F.regexp_replace(moved if back else character, r"[^\p{L}\d]", ""))
                        .alias("seen"))
    return step


def _address(value: Column, key: str) -> Column:
    """Map the four numbers of an IP address one-to-one to others from 0 to 255, as texts are scrambled."""
    def passed(numbers: Column, back: bool) -> Column:
        start = F.struct(F.array().cast("array<string>").alias("out"), F.lit("").alias("seen"))
        return F.aggregate(numbers, start, _next_number(key, back), lambda state: state["out"])

    def turned(numbers: Column) -> Column:
        rest = F.slice(numbers, 2, 3)
        step = F.pmod(F.xxhash64(F.lit(key), F.lit("first"), F.array_join(rest, ".")), F.lit(255)) + 1
        return F.concat(F.array(F.pmod(F.get(numbers, F.lit(0)).cast("long") + step, F.lit(256)).cast("string")), rest)

    first = passed(F.split(value, r"\."), False)
    return F.array_join(passed(F.get(F.transform(F.array(first), turned), F.lit(0)), True), ".")


def _next_number(key: str, back: bool):
    def step(state: Column, number: Column) -> Column:
        shift = F.pmod(F.xxhash64(F.lit(key), state["seen"]), F.lit(256))
        moved = F.pmod(number.cast("long") + (-shift if back else shift), F.lit(256)).cast("string")
        return F.struct(F.concat(state["out"], F.array(moved)).alias("out"),
                        F.concat(state["seen"], F.lit("."), moved if back else number).alias("seen"))
    return step


def _check_sum(number: Column) -> Column:
    """Luhn sum of a 16-digit number's digits."""
    digits = F.transform(F.split(F.regexp_replace(number, r"\D", ""), ""), lambda d: d.cast("int"))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, F.when(d > 4, 2 * d - 9).otherwise(
        2 * d)).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d)


def _card(value: Column, key: str) -> Column:
    """Scramble all digits but the last, which keeps the check sum as it was."""
    head = _scrambled(F.substring(value, F.lit(1), F.length(value) - 1), key)
    last = F.pmod(_check_sum(value) - _check_sum(F.concat(head, F.lit("0"))), F.lit(10))
    return F.concat(head, last.cast("string"))


def _name(value: Column, key: str) -> Column:
    """Replace first names within their list and other names by unlisted ones; the title stays."""
    every = F.array(*(F.lit(name) for names in FIRST_NAMES for name in names))
    # Scrambling on from a listed name gets to an unlisted one before any other name gets there.
    steps = F.sequence(F.lit(1), F.size(every))

    def part(word: Column, place: Column) -> Column:
        result = F.aggregate(steps, _scrambled(word, key), lambda name, _: F.when(
            F.array_contains(every, name), _scrambled(name, key)).otherwise(name))
        for names in FIRST_NAMES:
            listed = F.array(*map(F.lit, names))
            at = F.array_position(listed, word)
            moved = F.pmod(at - 1 + 1 + F.pmod(F.xxhash64(F.lit(key)), F.lit(len(names) - 1)), F.lit(len(names)))
            result = F.when(at > 0, F.get(listed, moved.cast("int"))).otherwise(result)
        return F.when((place == 0) & word.rlike(f"^{_TITLE}$"), word).otherwise(result)

    return F.array_join(F.transform(F.split(value, " "), part), " ")


def kind_of(entity: Column) -> Column:
    """Name the kind of a found entity."""
    result = F.lit("name")
    for kind in reversed(list(KINDS)[:-1]):
        result = F.when(entity.rlike(f"^(?:{KINDS[kind]})$"), F.lit(kind)).otherwise(result)
    return result


def surrogate(entity: Column, key: str) -> Column:
    """Return the replacement of a found entity under a secret ``key``."""
    kind = kind_of(entity)
    at = F.instr(entity, "@")
    domain = F.substring(entity, at + 1, F.length(entity))
    ending = F.regexp_extract(domain, r"\.[A-Za-z]+$", 0)
    email = F.concat(_scrambled(F.substring(entity, F.lit(1), at - 1), key), F.lit("@"), _scrambled(
        F.substring(domain, F.lit(1), F.length(domain) - F.length(ending)), key), ending)
    country = F.regexp_extract(entity, r"^(\+\d{1,3}[ .-]?)?", 0)
    phone = F.concat(country, _scrambled(F.substring(entity, F.length(country) + 1, F.length(entity)), key))
    return (F.when(kind == "email", email).when(kind == "ip", _address(entity, key))
            .when(kind == "card", _card(entity, key)).when(kind == "name", _name(entity, key))
            .when(kind == "phone", phone).otherwise(_scrambled(entity, key)))


def find_entities(documents: DataFrame) -> DataFrame:
    """Add the entities of every text in reading order, and the pattern that finds them.

    Names found with a title are also found without it, in whole or in part. The new columns
    are _found and _pattern; null texts have no entities.
    """
    def names(entity: Column) -> Column:
        return F.slice(F.split(entity, " "), 2, 2)

    text = F.coalesce(F.col("text"), F.lit(""))
    titled = F.filter("_titled", lambda entity: entity.rlike(f"^{KINDS['name']}$"))
    known = F.array_join(F.array_distinct(F.flatten(F.transform(titled, names))), "|")
    name = F.concat(F.lit("(?:"), F.col("_names"), F.lit(")"))
    pattern = F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})"), name, F.lit("(?: "), name, F.lit(r")*+(?!\p{L})"))
    return (documents.withColumn("_titled", F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
            .withColumn("_names", known)
            .withColumn("_pattern", F.when(F.col("_names") != "", pattern).otherwise(F.lit(ENTITY)))
            .withColumn("_found", F.when(F.col("_names") != "", F.regexp_extract_all(
                text, F.col("_pattern"), F.lit(0))).otherwise(F.col("_titled")))
            .drop("_titled", "_names"))


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in every text; all other columns and rows stay.

    Adds n_entities, the number of replacements. A null text stays null.
    """
    found = find_entities(documents)
    between = F.split("text", F.col("_pattern"), -1)
    surrogates = F.transform("_found", lambda entity: surrogate(entity, key))
    # A one-element array binds the surrogates to a variable, so that each is made once.
    joined = F.transform(F.array(surrogates), lambda made: F.array_join(F.transform(
        between, lambda piece, i: F.concat(piece, F.coalesce(F.get(made, i), F.lit("")))), ""))
    return (found.withColumn("text", F.when(F.size("_found") > 0, F.get(joined, F.lit(0)))
                             .otherwise(F.col("text")))
            .withColumn("n_entities", F.size("_found")).drop("_found", "_pattern"))


def surrogate_collisions(documents: DataFrame, key: str) -> DataFrame:
    """Check a corpus: list surrogates shared by different entities, or equal to their own.

    Returns surrogate and n_entities. Distinct entities are reduced before any surrogate is
    made. The mapping is one-to-one and changes every entity, so there should be no rows.
    """
    entities = find_entities(documents.select("text")).select(F.explode("_found").alias("entity")).distinct()
    made = entities.withColumn("surrogate", surrogate(F.col("entity"), key))
    return (made.groupBy("surrogate").agg(F.count("*").alias("n_entities"),
                                          F.max(F.col("entity") == F.col("surrogate")).alias("same"))
            .where("n_entities > 1 or same").drop("same"))
