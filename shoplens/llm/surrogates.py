"""Pseudonymised personal data: every detected value gets a keyed, realistic stand-in.

The same value always gets the same stand-in, and different values get
different ones, so texts stay coherent without the detected originals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settle

#: Titles that names follow.
TITLES = (r"(?:Mrs?|Ms|Mx|Miss|Madam|Sir|Dra?|Doctora?|Prof|Professor|Herr|Frau|Madame|Monsieur|Mme|Mlle|Mademoiselle|Señora?|Señorita|Sra?|Srta"
          r"|Господин|Госпожа|Доктор|Профессор)")
#: Small words inside surnames.
PARTICLES = "(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|af|av|ter|ten|bin|ibn|al|el) "
#: A word of a name, with inner capitals, hyphens and apostrophes, or an initial before another word.
NAME_WORD = r"(?:\p{Lu}\.(?= \p{Lu})|\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+)"
#: What is detected, by kind.  Each pattern starts where no word or number goes on, so that a scan stays linear.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|AKIA)[-_]?[A-Za-z0-9]{16,})(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{N}]|\.\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\p{L}\p{N}.-])\d{3}[.-]\d{3}[.-]\d{4}(?!\d)",
    "number": r"(?<![\p{L}\p{N}.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?!\d)",
    "name": rf"(?<!\p{{L}})(?:{TITLES}\.? )++(?:{PARTICLES})*+{NAME_WORD}(?: (?:{PARTICLES})*+{NAME_WORD})*+",
}
#: Titles that tell the gender of their bearer; all others are neutral.
FEMALE_TITLE = r"(?:^| )(?:Mrs|Ms|Miss|Madam|Dra|Doctora|Frau|Madame|Mme|Mlle|Mademoiselle|Señora|Señorita|Sra|Srta|Госпожа)[. ]"
MALE_TITLE = r"(?:^| )(?:Mr|Sir|Herr|Monsieur|Señor|Sr|Господин)[. ]"
#: Given names by script and gender.
GIVEN = {
    ("latin", "female"): ["Ada", "Clara", "Dora", "Elena", "Greta", "Helena", "Ida", "Julia", "Lena", "Marta", "Nina", "Olga", "Paula", "Rosa", "Sofia", "Vera"],
    ("latin", "male"): ["Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("cyrillic", "female"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Раиса", "Софья", "Тамара", "Ульяна", "Юлия", "Яна", "Зоя"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Семён", "Юрий"],
}
#: Syllables of made-up surnames, one for each hexadecimal digit.
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va wen lor han".split(), "cyrillic": "ба де фи го ка ле ми но па ре си то ва вен лор хан".split()}
#: Endings of made-up given names.
ENDINGS = {("latin", "female"): "na", ("latin", "male"): "n", ("cyrillic", "female"): "на", ("cyrillic", "male"): "н"}
ALPHABETS = {"latin": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"}
#: What a phone number keeps: its country code and the zero before an area code.
_PHONE_START = r"^(?:\+(?:[17](?=\d{10}$)|\d{1,3}(?=[ .(-])))?[ .(-]*0?"
#: Parts of a name that are replaced one by one.
_PIECE = "[^ -]+"
#: Draws after which a stand-in stays, though another value has it: all numbers of its form are taken.
MOST_DRAWS = 40
#: A text with more than one in so many of the rows to change is frequent, so there are fewer such texts than this.
FREQUENT = 1000
#: Tasks that share the copies of a frequent text.
SALTS = 64
_ANY = "|".join(PATTERNS.values())


def _digit(code: Column, at: Column | int) -> Column:
    """The hexadecimal digit at a place of a hash, as a number; places beyond the end start again."""
    place = F.pmod(F.lit(at) if isinstance(at, int) else at, F.lit(128))
    return F.conv(F.substring(code, place + 1, F.lit(1)), 16, 10).cast("int")


def _two(code: Column, at: Column | int) -> Column:
    return _digit(code, at) * 16 + _digit(code, at + 1)


def _same_shape(value: Column, code: Column, hexadecimal: bool = False) -> Column:
    """``value`` with other digits and letters of the same case; all else stays."""
    def other(char: Column, at: Column) -> Column:
        drawn = _two(code, at * 2)
        letters = 6 if hexadecimal else 26
        return F.when(char.between("0", "9"), F.substring(F.lit("0123456789"), drawn % 10 + 1, F.lit(1))).when(
            char.between("a", "z"), F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), drawn % letters + 1, F.lit(1))).when(
            char.between("A", "Z"), F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), drawn % letters + 1, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _kind(value: Column) -> Column:
    return reduce(lambda found, k: found.when(value.rlike("^(?:" + PATTERNS[k] + ")$"), k), list(PATTERNS)[1:],
                  F.when(value.contains("@"), "email"))


def _untitled(value: Column) -> Column:
    """A name without the titles before it."""
    return F.regexp_replace(value, rf"^(?:{TITLES}\.? )+", "")


def _by_script(value: Column, made: Callable[[str], Column]) -> Column:
    return F.when(value.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10: 0 for valid card numbers."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    single = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0))
    return F.aggregate(F.transform(single, lambda d, i: F.when(i % 2 == 1, F.element_at(doubled, d.cast("int") + 1)).otherwise(d.cast("int"))),
                       F.lit(0), lambda a, b: a + b) % 10


def _item(value: Column, kind: Column) -> Column:
    """What a value stands for, however it is written: numbers are their digits, e-mail addresses have no case."""
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")
    return (F.when(kind == "email", F.lower(value)).when(kind == "phone", digits(F.regexp_replace(value, _PHONE_START, "")))
            .when(kind == "number", digits(value)).otherwise(value))


def _stand_in(kind: Column, item: Column, key: str, attempt: Column) -> Column:
    """The stand-in of an item at a given attempt, in lower case for names and addresses."""
    code = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), item), 512)
    octets = F.concat_ws(".", *[(_two(code, 2 * i) % 254 + 1).cast("string") for i in range(4)])
    local = F.translate(F.substring(code, 1, 12), "0123456789", "ghijkmnpqr")
    email = F.concat(local, F.lit("@example."), F.element_at(F.array(*map(F.lit, ("com", "org", "net"))), _digit(code, 20) % 3 + 1))
    digits = F.array_join(F.transform(F.sequence(F.lit(1), F.length(item)), lambda i: (_two(code, i * 2) % 10).cast("string")), "")
    body = F.substring(digits, F.lit(1), F.length(item) - 1)
    card = F.when(_luhn(item) == 0, F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))).otherwise(digits)

    def syllables(script: str, n: Column) -> Column:
        every = F.array(*map(F.lit, SYLLABLES[script]))
        return F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: F.element_at(every, _digit(code, i) + 1)), "")

    def given(gender: str) -> Column:
        # the first draw is a common name; later ones are made up and get longer, so that there are always enough
        return _by_script(item, lambda script: F.when(attempt == 0, F.lower(F.element_at(F.array(*map(F.lit, GIVEN[script, gender])), _digit(code, 0) + 1)))
                          .otherwise(F.concat(syllables(script, attempt + 1), F.lit(ENDINGS[script, gender]))))

    return (F.when(kind == "email", email).when(kind == "ip", octets).when(kind == "phone", digits).when(kind == "number", card)
            .when(kind == "surname", _by_script(item, lambda script: syllables(script, attempt + 4)))
            .when(kind == "female", given("female")).when(kind == "male", given("male"))
            .otherwise(_same_shape(item, code, hexadecimal=True)))


def _spelled(value: Column, digits: Column) -> Column:
    """``value`` with its digits exchanged for the given ones, in their order."""
    before = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^0-9]", ""))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substring(digits, before(i) + 1, F.lit(1))).otherwise(c)), "")


def _name_pieces(names: DataFrame) -> DataFrame:
    """The parts of each name with its titles: value, at, piece, kind (surname, female, male, or null for what is not looked up) and item.

    A given name's gender is that of the title, else of the same person or
    given name under other titles, else what its last letter suggests.
    """
    full = _untitled(F.col("value"))
    pieces = F.regexp_extract_all(full, F.lit(_PIECE), F.lit(0))
    surnames = F.size(F.split(F.element_at(F.split(full, " "), -1), "-"))
    rows = names.select("value", F.lower(full).alias("full"), pieces.alias("pieces"), (F.size(pieces) - surnames).alias("given"),
                        F.when(F.col("value").rlike(FEMALE_TITLE), "female").when(F.col("value").rlike(MALE_TITLE), "male").alias("own"))
    rows = rows.withColumn("first", F.when(F.col("given") > 0, F.lower(F.element_at("pieces", 1))))
    told = rows.where("own is not null")
    people = told.groupBy("full").agg(F.max("own").alias("person"))
    usual = told.where("first is not null").groupBy("first").agg(
        F.when(F.avg((F.col("own") == "female").cast("int")) >= 0.5, "female").otherwise("male").alias("usual"))
    gender = F.coalesce("own", "person", "usual", F.when(F.col("first").rlike("[aая]$"), "female").otherwise("male"))
    at, piece = F.col("at"), F.col("piece")
    kind = F.when(piece.rlike(r"^\p{Lu}(?!\.)"), F.when(at >= F.col("given"), "surname").otherwise(F.col("gender")))
    return rows.join(people, "full", "left").join(usual, "first", "left").select(
        "value", "given", gender.alias("gender"), F.posexplode("pieces").alias("at", "piece")).select(
        "value", "at", "piece", kind.alias("kind"), F.lower("piece").alias("item"))


def _draw(items: DataFrame, key: str) -> DataFrame:
    """Distinct stand-ins for distinct items: kind, item, stand_in.

    Stand-ins that two items share, or that are themselves an item in the
    corpus, are drawn again until none is left; of two items that share one,
    the item that sorts first keeps it.  Real given names may serve as stand-ins.
    """
    def drawn(rows: DataFrame) -> DataFrame:
        return rows.withColumn("stand_in", _stand_in(F.col("kind"), F.col("item"), key, F.col("attempt")))

    now = settle(drawn(items.withColumn("attempt", F.lit(0))), "stand-ins")
    for _ in range(MOST_DRAWS):
        kept = now.groupBy("kind", "stand_in").agg(F.min("item").alias("keeper"), F.max("item").alias("other"))
        taken = now.where("kind not in ('female', 'male')").select("kind", F.col("item").alias("stand_in"), F.lit(True).alias("real"))
        clashes = settle(kept.join(taken, ["kind", "stand_in"], "left").where("keeper != other or real"), "clashes")
        if clashes.isEmpty():
            break
        again = F.coalesce(F.col("real") | (F.col("item") != F.col("keeper")), F.lit(False))
        now = settle(drawn(now.join(clashes, ["kind", "stand_in"], "left").select(
            "kind", "item", (F.col("attempt") + again.cast("int")).alias("attempt"))), "stand-ins")
    return now.select("kind", "item", "stand_in")


def build_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Map distinct values (column ``value``) to their stand-ins: value, kind, surrogate.

    Spellings of one number or address share a stand-in, each in its own form,
    and a word of a name gets the same one in every name.  Different things get different stand-ins.
    """
    known = settle(values.select("value", _kind(F.col("value")).alias("kind")), "personal-values")
    value, kind, new = F.col("value"), F.col("kind"), F.col("stand_in")
    plain = known.where("kind != 'name'").withColumn("item", _item(value, kind))
    pieces = settle(_name_pieces(known.where("kind = 'name'").select("value")), "name-parts")
    drawn = _draw(plain.select("kind", "item").union(pieces.where("kind is not null").select("kind", "item")).distinct(), key)
    start = F.when(kind == "phone", F.regexp_extract(value, _PHONE_START, 0)).otherwise("")
    rest = F.substring(value, F.length(start) + 1, F.length(value))
    written = (F.when(kind.isin("phone", "number"), F.concat(start, _spelled(rest, new)))
               .when((kind == "email") & (value == F.upper(value)), F.upper(new)).otherwise(new))
    piece = F.col("piece")
    initial = lambda script: F.concat(F.substring(F.lit(ALPHABETS[script]), _two(F.sha2(F.concat_ws("|", F.lit(key), piece), 512), 0) % len(ALPHABETS[script]) + 1, F.lit(1)), F.lit("."))
    word = (F.when(piece.rlike(r"^\p{Lu}\.$"), _by_script(piece, initial)).when(new.isNull(), piece)
            .when((F.length(piece) > 1) & (piece == F.upper(piece)), F.upper(new)).otherwise(F.initcap(new)))
    words = pieces.join(drawn, ["kind", "item"], "left").groupBy("value").agg(F.array_sort(F.collect_list(F.struct("at", word.alias("word")))).alias("words"))
    name = F.concat(F.regexp_extract(value, rf"^(?:{TITLES}\.? )+", 0), _with_stand_ins(_untitled(value), _PIECE, F.transform("words", lambda x: x["word"])))
    return plain.join(drawn, ["kind", "item"]).select("value", "kind", written.alias("surrogate")).union(
        words.select("value", F.lit("name"), name))


def _with_stand_ins(text: Column, pattern: Column | str, stand_ins: Column) -> Column:
    """``text`` with the places that the pattern finds replaced, in their order."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), stand_ins, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _name_parts(names: Column) -> Column:
    """(real, stand_in) of each full name, and of each of its capitalised words, in a list of detected names with titles."""
    def parts(x: Column) -> Column:
        real, stand_in = _untitled(x["value"]), _untitled(x["surrogate"])
        words = F.zip_with(F.split(real, " "), F.split(stand_in, " "), lambda a, b: F.struct(a.alias("real"), b.alias("stand_in")))
        return F.concat(F.array(F.struct(real.alias("real"), stand_in.alias("stand_in"))), F.filter(words, lambda w: w["real"].rlike(r"^\p{Lu}[^.]")))

    # full names first, so that they are found before their parts
    return F.array_sort(F.flatten(F.transform(names, parts)), lambda a, b: F.length(b["real"]) - F.length(a["real"]))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected value in ``text`` replaced by its stand-in, and ``n_replaced`` int.

    Detects e-mail and IP addresses, phone numbers, card and account numbers,
    keys, and names after a title; other mentions of such a name in the same
    text, in full or in part, get the matching part of its stand-in.  Names that
    no title precedes anywhere in the text stay.  Null texts stay null; all other columns
    are kept (an existing column n_replaced is replaced).  Equal texts are looked
    up once, and only texts with findings are shuffled.
    """
    names = [c for c in docs.columns if c != "n_replaced"]
    held = {c: f"c{i}" for i, c in enumerate(names)}
    body = F.col(held[text])
    scanned = settle(docs.select(*[F.col(f"`{c}`").alias(own) for c, own in held.items()]).withColumn(
        "found", F.regexp_extract_all(body, F.lit(_ANY), F.lit(0))), "personal-data")
    has_any = F.coalesce(F.size("found") > 0, F.lit(False))
    marked = scanned.where(has_any).withColumn("same", F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.reverse(body)).alias("b")))
    lists = settle(marked.groupBy("same").agg(F.first("found").alias("found"), F.count("*").alias("copies")), "found-lists")
    places = lists.select("same", F.posexplode("found").alias("at", "value"))
    mapping = build_surrogates(places.select("value").distinct(), key)
    by_text = places.join(mapping, "value").groupBy("same").agg(F.array_sort(F.collect_list(F.struct("at", "value", "kind", "surrogate"))).alias("found"))
    stand_ins = by_text.select("same", F.transform("found", lambda x: x["surrogate"]).alias("stand_ins"),
                               _name_parts(F.filter("found", lambda x: x["kind"] == "name")).alias("parts")).select(
        "same", "stand_ins", F.transform("parts", lambda x: x["real"]).alias("real"), F.transform("parts", lambda x: x["stand_in"]).alias("part"))
    # copies of a frequent text are dealt to several tasks, each with its own row of stand-ins
    rows = lists.agg(F.sum("copies")).first()[0] or 0
    frequent = F.broadcast(lists.where(F.col("copies") * FREQUENT > rows).select("same", F.lit(SALTS).alias("salts")))
    spread = stand_ins.join(frequent, "same", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))).drop("salts")
    dealt = marked.drop("found").join(frequent, "same", "left").withColumn(
        "salt", F.pmod(F.monotonically_increasing_id(), F.coalesce("salts", F.lit(1))).cast("int")).drop("salts")
    mention = F.concat(F.lit(r"(?<!\p{L})(?:"), F.replace(F.array_join(F.array_distinct("real"), "|"), F.lit("."), F.lit("[.]")), F.lit(r")(?!\p{L})"))

    def renamed(between: Column) -> Column:
        found = F.regexp_extract_all(between, mention, F.lit(0))
        parts = F.transform(found, lambda x: F.element_at("part", F.array_position("real", x).cast("int")))
        return F.struct(_with_stand_ins(between, mention, parts).alias("text"), F.size(found).alias("n"))

    between = F.split(body, _ANY, -1)
    pieces = F.when(F.size("real") > 0, F.transform(between, renamed)).otherwise(
        F.transform(between, lambda x: F.struct(x.alias("text"), F.lit(0).alias("n"))))
    rebuilt = F.array_join(F.zip_with("pieces", "stand_ins", lambda a, b: F.concat(a["text"], F.coalesce(b, F.lit("")))), "")
    changed = dealt.join(spread, ["same", "salt"]).withColumn("pieces", pieces).select(
        *[(rebuilt if c == text else F.col(own)).alias(c) for c, own in held.items()],
        (F.size("stand_ins") + F.aggregate("pieces", F.lit(0), lambda n, x: n + x["n"])).alias("n_replaced"))
    return scanned.where(~has_any).select(*[F.col(own).alias(c) for c, own in held.items()], F.lit(0).alias("n_replaced")).union(changed)
