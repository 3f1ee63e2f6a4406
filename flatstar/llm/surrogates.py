"""Replace personal data by keyed surrogates of the same type and format.

A surrogate follows from the value and a key alone, so a value gets the same
one wherever it stands, without a table of values. Each character moves within
its own alphabet (digits, and the lower and upper case of a script) by a keyed
amount that depends on the characters before it; then the same is done from
the other end. Both steps can be undone, so two values never share a surrogate
by design, and punctuation, case, script and length stay. The parts of an
address (IPv4) move within 0 to 255 in the same way. A payment card's number keeps
its brand and gets a right check digit. A name becomes another one of the same
gender and script if the lists below have it, else one with vowels and
consonants in the same places.

Surrogates come from the value without its spelling (the case of an e-mail
address, the grouping of a number), which is put back afterwards. So one card,
phone number or address keeps one surrogate however it is written.

`collisions` checks distinctness over a whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.spans import between, matches
from flatstar.session import materialize
from flatstar.sources.tables import read_table

ALPHABETS = (
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
VOWELS = "aeiou", "àáâãäåèéêëìíîïòóôõöùúûü", "аеёиоуыэюя", "αεηιουω"
CONSONANTS = "bcdfghjklmnpqrstvwxyz", "бвгджзйклмнпрстфхцчшщ", "βγδζθκλμνξπρστφχψ"
NAME_ALPHABETS = (*VOWELS, *CONSONANTS, *map(str.upper, VOWELS + CONSONANTS))

#: Given names by gender and script.
GIVEN_NAMES = (
    """Alice Amélie Ana Andrea Anna Beatriz Camille Carmen Catarina Charlotte Claire Elena Elizabeth Emily Emma Hannah Helen Inês Ingrid
    Isabel Jennifer Joana Julia Karen Katharina Laura Léa Linda Lucia Maria Marta Mary Nora Olivia Patricia Ruth Sarah Sofia Susan Teresa""".split(),
    """Andreas António Carlos Charles Christopher Daniel David Diego Felix François Henry Hugo James João John José Juan Klaus Lucas Luis
    Manuel Martin Matthew Michael Miguel Oscar Paul Pedro Peter Pierre Richard Robert Rui Simon Stefan Thomas Tiago Victor William""".split(),
    "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Пётр Сергей Юрий".split(),
)
#: Family names by script and, where it shows, gender.
FAMILY_NAMES = (
    """Almeida Anderson Bauer Bernard Brown Carvalho Conceição Costa Davis Dubois Fernandes Ferreira Fischer García Gomes Hoffmann Johnson
    Jones Lopez Martins Meyer Miller Moreau Müller Oliveira Pereira Rodrigues Santos Schmidt Schneider Silva Smith Sousa Taylor Weber Wilson""".split(),
    "Иванова Кузнецова Морозова Новикова Петрова Попова Смирнова Соколова".split(),
    "Иванов Кузнецов Морозов Новиков Петров Попов Смирнов Соколов".split(),
)
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Г-н Г-жа".split()

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d.]*\d)"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
#: One or two names after a title, or a listed given name with the name after it.
NAME = (
    rf"(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? )\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
    rf"|(?<!\p{{L}})(?=\p{{Lu}})(?:{'|'.join(name for names in GIVEN_NAMES for name in names)}) \p{{Lu}}\p{{Ll}}+(?!\p{{L}})"
)
#: A plus sign and a country's calling code: 1, 7, or the codes of two digits; all others have three.
CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: 13 to 19 digits in the groups that payment cards have; `_passes` tells cards from other numbers.
CARD = (
    r"(?<![\p{L}\d]|\d\.)(?:\d{16}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}|3[0689]\d{2}[ -]?\d{6}[ -]?\d{4}"
    r"|4\d{12}|(?:4|5[0678]|6)\d{15,17}\d)(?![\p{L}\d]|\.\d)"
)
NAME_PART = r"(?<!\p{L})\p{Lu}\p{Ll}+(?!\p{L})"
KINDS = {"email": EMAIL, "address": ADDRESS, "phone": PHONE, "card": CARD, "name": NAME}
ANY = "|".join(KINDS.values())


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _moved(value: Column, key: str, alphabets: tuple[str, ...]) -> Column:
    """Each character moved within its alphabet by a keyed hash of those before it."""

    def move(character: Column, i: Column) -> Column:
        by = F.xxhash64(F.lit(key), F.substring(value, F.lit(1), i))
        out = character
        for alphabet in alphabets:
            at = F.instr(F.lit(alphabet), character)
            out = F.when(at > 0, F.substring(F.lit(alphabet), (F.pmod(at - 1 + F.pmod(by, F.lit(len(alphabet))), F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.filter(F.split(value, ""), lambda c: c != ""), move), "")


def disguised(value: Column, key: str, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """A string of the same format; different strings give different ones."""
    return F.reverse(_once(F.reverse(_moved(value, key, alphabets)), lambda half: _moved(half, key + "<", alphabets)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _grouped_as(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced, in order, by those of `digits`."""
    return _once(digits, lambda new: F.array_join(F.transform(between(value, r"\d"), lambda gap, i: F.concat(gap, F.substring(new, i + 1, F.lit(1)))), ""))


def _cased_as(value: Column, lower: Column) -> Column:
    """`lower` with capitals where `value` has them."""

    def cased(new: Column) -> Column:
        letter = lambda i: F.substring(new, i + 1, F.lit(1))
        each = F.transform(F.split(value, ""), lambda old, i: F.when(old != F.lower(old), F.upper(letter(i))).otherwise(letter(i)))
        return F.array_join(each, "")

    return _once(lower, cased)


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    return F.array_join(F.transform(parts, lambda x, i: F.pmod(x + F.pmod(F.xxhash64(F.lit(key), F.slice(parts, 1, i)), F.lit(256)), F.lit(256)).cast("string")), ".")


def _name(name: Column, key: str) -> Column:
    """Another name of the same list, or a disguised one that no list has."""
    listed = [x for names in GIVEN_NAMES + FAMILY_NAMES for x in names]
    out = _once(disguised(name, key, NAME_ALPHABETS), lambda x: F.when(x.isin(listed), F.concat(x, F.lower(F.substring(x, 1, 1)))).otherwise(x))
    for names in GIVEN_NAMES + FAMILY_NAMES:
        at = F.array_position(F.array(*map(F.lit, names)), name)
        turn = F.pmod(F.xxhash64(F.lit(key), F.lit(names[0])), F.lit(len(names) - 1)) + 1
        out = F.when(at > 0, F.get(F.array(*map(F.lit, names)), F.pmod(at - 1 + turn, F.lit(len(names))).cast("int"))).otherwise(out)
    return out


def _weight(number: Column, first: int) -> Column:
    """Luhn sum of the digits from the right; those at odd places count double, where the last is at place `first`."""
    digits = F.filter(F.split(F.reverse(_digits(number)), ""), lambda d: d != "")
    counted = F.transform(digits.cast("array<int>"), lambda d, i: F.when((i + first) % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(counted, F.lit(0), lambda total, d: total + d)


def _passes(number: Column) -> Column:
    return _weight(number, 0) % 10 == 0


def _card(value: Column, key: str) -> Column:
    """Another number of the same card brand (its first two digits) and grouping, with a right check digit."""
    def new(digits: Column) -> Column:
        middle = disguised(F.substring(digits, F.lit(3), F.length(digits) - 3), key)
        return _once(F.concat(F.substring(digits, 1, 2), middle), lambda x: F.concat(x, F.pmod(-_weight(x, 1), F.lit(10)).cast("string")))

    return _grouped_as(value, _once(_digits(value), new))


def surrogate(value: Column, key: str) -> Column:
    """(kind, value, surrogate) of one match of `ANY`; a number that is no card has no kind and stays."""
    at, dot = F.instr(value, F.lit("@")), F.length(F.substring_index(value, ".", -1)) + 1
    hidden = lambda part: _once(part, lambda x: disguised(x, key))
    mailbox = F.substring(value, F.lit(1), F.length(value) - dot)
    email = F.concat(_cased_as(mailbox, hidden(F.lower(mailbox))), F.right(value, dot))
    country = F.regexp_extract(value, CALLING_CODE, 0)
    national = F.substring(value, F.length(country) + 1, F.length(value))
    phone = F.concat(country, _grouped_as(national, hidden(_digits(national))))
    name = F.array_join(F.transform(F.split(value, " "), lambda part: _name(part, key)), " ")
    kind = F.when(at > 0, "email").when(value.rlike(r"^\d+(\.\d+){3}$"), "address").when(value.rlike(r"^[+(]"), "phone").when(~value.rlike(r"^\d"), "name").when(_passes(value), "card")
    new = F.when(kind == "email", email).when(kind == "address", _address(value, key)).when(kind == "phone", phone).when(kind == "card", _card(value, key)).when(kind == "name", name).otherwise(value)
    return F.struct(kind.alias("kind"), value.alias("value"), new.alias("surrogate"))


def _mentions_replaced(piece: Column, names: Column) -> Column:
    """`piece` with the surrogate of each word that the map `names` has."""
    words = matches(piece, NAME_PART)
    new = F.transform(words, lambda word: F.coalesce(F.try_element_at(names, word), word))
    return _once(new, lambda new: F.array_join(F.transform(between(piece, NAME_PART), lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), ""))


def pseudonymized(documents: DataFrame, key: str) -> DataFrame:
    """`documents` with surrogates in `text` and a column `entities`: kind, value and surrogate of each match.

    The parts of a name that stands after a title, or that begins with a listed
    given name, are replaced wherever else the same text has them; `entities` lists the former only.
    A text without personal data stays as it is; null stays null. Rows are
    treated one by one, so repeated rows and null ids don't matter; only an
    existing column `entities` is replaced.
    """
    found = F.transform(matches(F.col("text"), ANY), lambda value: surrogate(value, key))
    none = F.array().cast("array<struct<kind:string,value:string,surrogate:string>>")
    parts = lambda e: F.arrays_zip(F.split(e.value, " ").alias("old"), F.split(e.surrogate, " ").alias("new"))
    titled = F.filter("entities", lambda e: e.kind == "name")
    around = between(F.col("text"), ANY)
    names = F.map_from_entries(F.array_distinct(F.flatten(F.transform(titled, parts))))
    clear = F.when(F.size(titled) > 0, _once(names, lambda names: F.transform(around, lambda piece: _mentions_replaced(piece, names)))).otherwise(around)
    pieces = F.transform(clear, lambda piece, i: F.concat(piece, F.coalesce(F.get(F.col("entities.surrogate"), i), F.lit(""))))
    return documents.withColumn("entities", F.when(F.col("text").rlike(ANY), found).otherwise(none)).withColumns({
        "text": F.when(F.size("entities") > 0, F.array_join(pieces, "")).otherwise(F.col("text")),
        "entities": F.filter("entities", lambda e: e.kind.isNotNull()),
    })


def collisions(entities: DataFrame) -> DataFrame:
    """Surrogates that different values share, from rows (kind, value, surrogate); there should be none."""
    ends = entities.groupBy("kind", "surrogate").agg(F.min("value").alias("value"), F.max("value").alias("other"))
    return ends.filter("value <> other")


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with surrogates for its personal data, after a check that no two values share one."""
    done = materialize(pseudonymized(read_table(spark, data_dir, "documents").select("doc_id", "text"), key))
    shared = collisions(done.select(F.inline("entities"))).head(1)
    if shared:
        raise ValueError(f"two values of kind {shared[0].kind} share a surrogate")
    count = lambda kind: F.size(F.filter("entities", lambda e: e.kind == kind)).cast("long").alias(f"n_{kind}")
    return done.select("doc_id", "text", *map(count, KINDS))
