"""Personal data replaced by keyed stand-ins of the same type and format.

The same entity gets the same stand-in everywhere (coreference), different
entities get different ones (distinctness), and nobody without the key can tell
which belongs to which. Numbers go through a keyed permutation of their digits,
so two of them cannot meet; mail addresses and names are drawn from a space too
large to expect it, and a check over all entities confirms that none did.

A name is recognised by the title before it; within the same text its other
mentions are then replaced too, whole or by any of its words. A shorter titled name
in a text ("Mr Smith") is taken for the longest one that ends with it ("Mr John
Smith") unless their titles tell a man from a woman. Not detected:
- people whom a text never mentions with a title of `HONORIFICS`, titles in capitals,
  words of a name after its eighth, and inflected forms of a name;
- phone numbers of fewer than eight digits, and those with neither a country code,
  a leading 0 nor a grouping like 386-555-3733 or 495 123-45-67;
- postal addresses, dates of birth, account names and identity numbers other than
  those in `PATTERNS`.
A capitalised common word that is also part of a name found in the text is replaced
as well. Null texts stay null, and an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Honorifics by language of the name's script and gender; n is for those that tell no gender.
HONORIFICS = {
    ("latin", "f"): ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra"),
    ("latin", "m"): ("Mr", "Herr", "Monsieur", "M.", "Señor", "Sr"),
    ("latin", "n"): ("Dr", "Prof", "Professor"),
    ("cyrillic", "f"): ("Госпожа", "госпожа"),
    ("cyrillic", "m"): ("Господин", "господин"),
    ("cyrillic", "n"): ("Доктор", "доктор", "Профессор", "профессор"),
}
#: Given names that stand in, by script and gender.
GIVEN = {
    ("latin", "f"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("latin", "m"): ("Adam", "Daniel", "Felix", "Leon", "Martin", "Oscar", "Paul", "Victor"),
    ("latin", "n"): ("Alex", "Charlie", "Dominique", "Jamie", "Kim", "Robin", "Sascha", "Toni"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Иван", "Лев", "Олег", "Павел", "Юрий"),
    ("cyrillic", "n"): ("Валя", "Женя", "Саша", "Слава", "Шура"),
}
#: Sixteen consonants and four vowels for the syllables of the family names that stand in.
LETTERS = {"latin": ("bdfghklmnprstvwz", "aeio"), "cyrillic": ("бвгджзклмнпрстфх", "аеио")}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_TITLES = "|".join(t.replace(".", r"\.") for titles in HONORIFICS.values() for t in titles)
#: One or more titles, as in "Prof. Dr. ".
_TITLED = rf"(?:(?:{_TITLES})\.?\x20){{1,4}}"
#: What joins parts of a word, but not the 's of a possessive.
_JOINT = r"['’-](?![sS](?!\p{L}))(?=\p{L})"
#: A capitalised word of two letters or more. Groups repeat a bounded number of times, as each time takes up stack.
_WORD = rf"\p{{Lu}}(?=\p{{L}}|{_JOINT})\p{{L}}*(?:{_JOINT}\p{{L}}+){{0,5}}"
_INITIALS = r"(?:\p{Lu}\.){1,4}"
_PARTICLES = "da|de|del|della|den|der|di|du|la|le|van|von|zu"
_NAME = rf"(?:(?:{_INITIALS}|{_PARTICLES})\x20){{0,4}}{_WORD}"
_GAP = r"[\x20\u00a0\u202f./\u2011\u2013-]"
_GAPS = r"[\x20\u00a0\u202f./\u2011\u2013()-]{0,2}"
#: Digits after + or 00. Where a country's numbers have one length, what follows them is left alone.
_ABROAD = "|".join(
    (
        rf"[17](?:{_GAPS}\d){{10}}",
        rf"(?:44|52|90|91)(?:{_GAPS}\(0\))?(?:{_GAPS}\d){{10}}",
        rf"(?:3[134]|4[18]|61|351|380)(?:{_GAPS}\(0\))?(?:{_GAPS}\d){{9}}",
        rf"[1-9](?:{_GAPS}\d){{8,14}}",
    )
)
#: The 0 before an area code, which neither follows a decimal point nor stands in a number like 1 012 345 678.
_TRUNK = r"(?<!\d[.,])(?!(?<=\d\x20)\d{3}\x20\d{3}(?!\d))0(?=[1-9])"
#: Groupings of numbers without a country code.
_AT_HOME = "|".join(
    (
        rf"(?:[18]{_GAP}?)?(?:\(\d{{2,4}}\)|\d{{2,4}}){_GAP}?\d{{3}}{_GAP}?\d{{4}}",  # (386) 555-3733
        rf"(?:8{_GAP}?)?(?:\(\d{{3}}\)|\d{{3}}){_GAP}?\d{{3}}-\d{{2}}-\d{{2}}",  # 495 123-45-67
        rf"{_TRUNK}\d(?:{_GAP}\d{{2}}){{4}}",  # 01 23 45 67 89
        rf"{_TRUNK}\d{{2,3}}{_GAP}\d{{2,3}}(?:{_GAP}\d{{2}}){{2,3}}",  # 044 668 18 00
        rf"(?:\((?=0[1-9])\d{{2,5}}\){_GAP}?|{_TRUNK}\d{{1,4}}{_GAP}{{1,3}})\d{{3,4}}{_GAP}?\d{{3,4}}",  # 020 7946 0958
    )
)
#: One pattern for each kind; at one place the first that matches wins.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,126}",
    "name": rf"(?<!\p{{L}}){_TITLED}{_NAME}(?:\x20{_NAME}){{0,7}}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "card": r"(?<![\d+])(?:\d{4}(?:[\x20-]\d{4}){3}|\d{13,19})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\d+])(?:(?:\+|(?<!\d[.,])00){_GAPS}(?:{_ABROAD})|{_AT_HOME})(?!\d)",
}
ANY = "|".join(PATTERNS.values())
TITLE = rf"^{_TITLED}"


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts, F.lit(key)), 256)


def _draw(key: str, *parts: Column) -> Column:
    """60 keyed pseudo-random bits for the given values."""
    return F.conv(F.substring(_digest(key, *parts), 1, 15), 16, 10).cast("bigint")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _permuted(left: Column, right: Column, sizes: tuple[int, int], key: str, use: Callable[[Column, Column], Column]) -> Column:
    """`use` of a keyed permutation of all pairs of a number below sizes[0] and one below sizes[1]."""

    def turn(pair: Column, step: Column) -> Column:
        moved = lambda one, other, size: F.pmod(pair[one] + _draw(key, step, pair[other].cast("string")), F.lit(size))
        return F.when(
            step.isin("0", "2"), F.struct(moved("left", "right", sizes[0]).alias("left"), pair["right"].alias("right"))
        ).otherwise(F.struct(pair["left"].alias("left"), moved("right", "left", sizes[1]).alias("right")))

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.array(*map(F.lit, "0123")), start, turn, lambda pair: use(pair["left"], pair["right"]))


def _tail_permuted(digits: Column, tail: int, key: str) -> Column:
    """`digits` with its last `tail` digits permuted."""
    half = tail // 2
    head = F.substr(digits, F.lit(1), F.length(digits) - tail)
    padded = lambda number, width: F.lpad(number.cast("string"), width, "0")
    return _permuted(
        F.substr(digits, F.length(digits) - (tail - 1), F.lit(half)),
        F.right(digits, F.lit(tail - half)),
        (10**half, 10 ** (tail - half)),
        key,
        lambda left, right: F.concat(head, padded(left, half), padded(right, tail - half)),
    )


def _in_layout(layout: Column, digits: Column) -> Column:
    """`layout` with its digits replaced in order, and all else as it was."""
    return F.aggregate(
        F.split(layout, ""),
        F.struct(F.lit("").alias("out"), digits.alias("rest")),
        lambda done, c: F.when(
            c.rlike("[0-9]"),
            F.struct(
                F.concat(done["out"], F.left(done["rest"], F.lit(1))).alias("out"),
                F.substr(done["rest"], F.lit(2)).alias("rest"),
            ),
        ).otherwise(F.struct(F.concat(done["out"], c).alias("out"), done["rest"].alias("rest"))),
        lambda done: done["out"],
    )


def _check_digit(digits: Column) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(digits, d.cast("string")))
    )[0]


def _card(digits: Column, key: str) -> Column:
    """A number with a valid check digit gets one with a valid check digit."""
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    off = F.right(digits, F.lit(1)).cast("int") - _once(body, _check_digit)
    return _once(
        _tail_permuted(body, 11, key),
        lambda stand_in: F.concat(stand_in, F.pmod(_check_digit(stand_in) + off, F.lit(10)).cast("string")),
    )


def _email(address: Column, key: str) -> Column:
    """Two words of letters with the separator of the original, at a reserved domain."""
    letters = F.translate(_digest(key, F.lower(address)), "0123456789abcdef", "bcdfghklmnprstvz")
    separator = F.regexp_extract(F.split_part(address, F.lit("@"), F.lit(1)), "[._+-]", 0)
    return _once(
        letters,
        lambda word: F.concat(F.substring(word, 1, 10), separator, F.substring(word, 11, 10), F.lit("@example.com")),
    )


def _family(bits: Column, consonants: str, vowels: str) -> Column:
    """A double name of ten syllables, one for each six bits."""
    letter = lambda text, at: F.substr(F.lit(text), at.cast("int") + 1, F.lit(1))
    parts = [
        F.concat(letter(consonants, F.shiftright(bits, 6 * i) % 16), letter(vowels, F.shiftright(bits, 6 * i + 4) % 4))
        for i in range(10)
    ]
    return F.concat(F.initcap(F.concat(*parts[:5])), F.lit("-"), F.initcap(F.concat(*parts[5:])))


def _has_title(whole: Column, titles: tuple[str, ...]) -> Column:
    """Whether the first title is one of those given."""
    return F.split_part(whole, F.lit(" "), F.lit(1)).isin(*titles, *(f"{t}." for t in titles))


def _name(whole: Column, key: str) -> Column:
    """The title stays; the name that follows is replaced by one of its gender and script.

    It gets as many words: initials for initials, particles as they were, and a
    family name, drawn for the whole name, at the end.
    """
    title = F.regexp_extract(whole, TITLE, 0)
    name = F.substr(whole, F.length(title) + 1)
    words = F.split(name, " ")

    def stand_in(bits: Column) -> Column:
        family = {script: _family(bits, *letters) for script, letters in LETTERS.items()}
        out = F.lit(None).cast("array<string>")
        for (script, gender), titles in HONORIFICS.items():
            names = F.array(*map(F.lit, GIVEN[script, gender]))
            given = lambda at: F.element_at(names, ((bits + at) % F.size(names)).cast("int") + 1)
            word = lambda old, at: (
                F.when(at == F.size(words) - 1, family[script])
                .when(old.rlike(rf"^{_INITIALS}$"), F.concat(F.left(given(at), F.lit(1)), F.lit(".")))
                .when(old.rlike(rf"^(?:{_PARTICLES})$"), old)
                .otherwise(given(at))
            )
            out = F.when(_has_title(whole, titles), F.transform(words, word)).otherwise(out)
        return F.array_join(out, " ")

    return F.concat(title, _once(_draw(key, F.lower(name)), stand_in))


def kind_of(entity: Column) -> Column:
    """Kind of a whole match: the first pattern that covers it."""
    kind = F.lit("phone")
    for name, pattern in reversed([*PATTERNS.items()][:-1]):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def surrogate(entity: Column, key: str) -> Column:
    """The stand-in of one matched entity."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    octets = F.transform(F.split(entity, r"\."), lambda x: x.cast("bigint"))
    address = lambda low, rest: F.concat_ws(".", octets[0], low, F.floor(rest / 256), rest % 256)
    return _once(
        kind_of(entity),
        lambda kind: F.when(kind == "email", _email(entity, key))
        .when(kind == "name", _name(entity, key))
        .when(kind == "ip", _permuted(octets[1], octets[2] * 256 + octets[3], (256, 65536), key + "ip", address))
        .when(kind == "card", _in_layout(entity, _card(digits, key)))
        .otherwise(_in_layout(entity, _tail_permuted(digits, 8, key))),
    )


def canonical(entity: Column) -> Column:
    """What two mentions of one entity have in common."""
    return F.lower(entity)


def entities(text: Column) -> Column:
    """All matches in a text, in order; none for null.

    Most texts have neither a digit, an @ nor an honorific, which is quick to see.
    """
    candidate = text.rlike("[0-9@]")
    for title in {t for titles in HONORIFICS.values() for t in titles}:
        candidate |= text.contains(title)
    return F.when(candidate, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _people(found: Column, key: str) -> Column:
    """All that the titled names among `found` may be called in their text, each with its stand-in.

    Names with their title come first, then whole names, family names and the other
    words, so the first that fits a mention is the closest.
    """
    pair = lambda name, stand_in: F.struct(name.alias("name"), stand_in.alias("stand_in"))
    women, men = (tuple(t for (_, g), titles in HONORIFICS.items() if g == gender for t in titles) for gender in "fm")

    def person(mention: Column) -> Column:
        title = F.regexp_extract(mention, TITLE, 0)
        gender = F.when(_has_title(mention, women), 1).when(_has_title(mention, men), -1).otherwise(0)
        name = F.substr(mention, F.length(title) + 1)
        new = F.substr(_name(mention, key), F.length(title) + 1)
        return F.struct(title.alias("title"), name.alias("name"), F.lower(name).alias("lower"), gender.alias("gender"), new.alias("new"))

    def resolved(people: Column) -> Column:
        def closest(one: Column) -> Column:
            may_be = lambda other: (other["gender"] * one["gender"] >= 0) & F.endswith(
                F.concat(F.lit(" "), other["lower"]), F.concat(F.lit(" "), one["lower"])
            )
            longest = F.array_max(
                F.transform(F.filter(people, may_be), lambda x: F.struct(F.length(x["lower"]), x["lower"], x["new"].alias("new")))
            )
            # As many words of the longer name's stand-in as the shorter name has.
            new = F.array_join(F.slice(F.split(longest["new"], " "), -F.size(F.split(one["name"], " ")), F.size(F.split(one["name"], " "))), " ")
            return F.struct(one["title"].alias("title"), one["name"].alias("name"), new.alias("new"))

        return F.transform(people, closest)

    def called(people: Column) -> Column:
        words = F.transform(
            people,
            lambda x: F.filter(
                F.arrays_zip(F.split(x["name"], " ").alias("name"), F.split(x["new"], " ").alias("stand_in")),
                lambda word: word["name"].rlike(rf"^{_WORD}$"),
            ),
        )
        return F.array_distinct(
            F.concat(
                F.transform(people, lambda x: pair(F.concat(x["title"], x["name"]), F.concat(x["title"], x["new"]))),
                F.transform(people, lambda x: pair(x["name"], x["new"])),
                F.transform(words, lambda parts: F.element_at(parts, -1)),
                F.flatten(words),
            )
        )

    titled = F.array_distinct(F.filter(found, lambda e: e.rlike(TITLE)))
    return _once(_once(F.transform(titled, person), resolved), called)


def _any_or(names: Column) -> Column:
    """The pattern of all entities and of the given names, also in capitals or with only the first letter so."""
    spelled = F.flatten(F.transform(names, lambda n: F.array(n, F.upper(n), F.initcap(n))))
    spelled = F.transform(spelled, lambda n: F.replace(n, F.lit("."), F.lit(r"\.")))
    return F.concat(
        F.lit(rf"{ANY}|(?<!\p{{L}})(?=\p{{Lu}})(?:"), F.array_join(F.array_distinct(spelled), "|"), F.lit(r")(?!\p{L})")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str, key: str, text_column: str = "text"
) -> DataFrame:
    """`docs` with the text rewritten, and `n_entities`, the number of replacements.

    `folder` is a shared location for the table of distinct entities. Should two
    of them get the same stand-in, the whole corpus takes the next derived key.
    Null texts stay null with no entities; other columns pass through, but for one
    called n_entities, which is replaced.
    """
    path = f"{folder}/entities-{uuid.uuid4().hex}"
    text = F.col(text_column)
    found = docs.select(F.explode(entities(text)).alias("entity"))
    # Mentions that differ in capitals share a stand-in, so one of them speaks for all.
    found.groupBy(canonical(F.col("entity"))).agg(F.min("entity").alias("entity")).select("entity").write.parquet(path)
    version = 0
    # The table is small for the work that its rows take, so they are dealt out to all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        derived = f"{key}/{version}"
        drawn = spark.read.parquet(path).repartition(tasks).select(surrogate(F.col("entity"), derived).alias("stand_in"))
        if drawn.groupBy("stand_in").count().filter("count > 1").isEmpty():
            break
        version += 1
    # The row is kept as one column, so that no name of ours clashes with one of its own.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), text.alias("text"), entities(text).alias("titled"))
    rows = rows.withColumn("people", F.when(F.exists("titled", lambda e: e.rlike(TITLE)), _people(F.col("titled"), derived)))
    rows = rows.withColumn("pattern", F.when(F.col("people").isNotNull(), _any_or(F.col("people.name"))).otherwise(ANY))
    rows = rows.withColumn(
        "found", F.when(F.col("people").isNotNull(), F.regexp_extract_all("text", "pattern", F.lit(0))).otherwise(F.col("titled"))
    ).withColumn("names", F.transform("people", lambda x: F.lower(x["name"])))
    known = lambda e: F.array_position("names", F.lower(e))
    stand_in = lambda e: F.when(known(e) > 0, F.col("people")[(known(e) - 1).cast("int")]["stand_in"]).otherwise(surrogate(e, derived))
    parts = F.arrays_zip(
        F.split("text", F.col("pattern"), -1).alias("between"), F.transform("found", stand_in).alias("stand_in")
    )
    rewritten = F.array_join(F.flatten(F.transform(parts, lambda x: F.array(x["between"], x["stand_in"]))), "")
    new_text = F.when(F.size("found") > 0, rewritten).otherwise(F.col("text"))
    others = [c for c in docs.columns if c != "n_entities"]
    return rows.select(
        *(new_text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in others),
        F.size("found").alias("n_entities"),
    )
