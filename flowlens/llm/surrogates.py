"""Replace personal data by keyed surrogates of the same type, script and format.

An entity is known by its type and plain form (digits without spacing, letters
without case), so that all its spellings get one surrogate. Surrogates come from a
keyed digest. One that another entity got too, or that occurs in the corpus itself,
is drawn again until all are distinct. Who has the key can repeat the replacement;
nobody else can link surrogates of different runs to the people behind them.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import materialize

#: Forms of address that tell the gender of the name that follows, and those that don't.
MALE = r"Mr|Mister|Sir|Lord|Herrn?|Monsieur|(?<!\p{L}\.)M(?=\.)|Señor|Sr|Don|Господин|Г-н|г-н|Κύριος|Κύριο|Κος"
FEMALE = r"Mrs|Ms|Miss|Lady|Dame|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doña|Dra|Госпожа|Г-жа|г-жа|Κυρία|Κα"
OTHER = r"Dr|Doctor|Doktor|Docteur|Doctora|Prof|Professor|Professorin|Professeur|Profesora?|Доктор|Профессор|Δρ|Καθηγητής|Καθηγήτρια"
GIVEN_NAMES = {
    "latin m": "Adam Bruno Carl David Emil Felix Hugo Jonas Leo Marco Noah Oscar Paul Simon Tomas Victor",
    "latin f": "Alma Bella Clara Diana Elena Flora Hanna Irene Julia Laura Maria Nora Olivia Paula Sara Vera",
    "cyrillic m": "Антон Борис Виктор Глеб Денис Иван Максим Павел",
    "cyrillic f": "Алина Вера Галина Дарья Елена Ирина Мария Ольга",
    "greek m": "Αλέξης Γιάννης Δημήτρης Κώστας Μάρκος Νίκος Πέτρος Σπύρος",
    "greek f": "Άννα Δάφνη Ελένη Ειρήνη Κατερίνα Μαρία Σοφία Χριστίνα",
}
SYLLABLES = {
    "latin": "ba den fo gar hol kin lam mor nev per ris sel tan ver wil zan",
    "cyrillic": "ба вен гор дан зел кин лав мор нев пер рис сол тан фед хар чер",
    "greek": "βα γεν δορ ζαν κιν λαμ μορ νεβ περ ρισ σελ ταν φιλ χαρ ψαν θελ",
}
ALPHABETS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}

TITLES = rf"(?:(?:{MALE}|{FEMALE}|{OTHER})\.? (?:(?:{OTHER})\.? )*)"
#: What may stand before a family name: initials, names and the small words between them.
INITIALS = r"(?:\p{Lu}\.(?:-?\p{Lu}\.)* ?|\p{Lu} )"
SMALL = r"(?:(?:von|vom|van|der|den|zu|zum|zur|de|del|della|di|da|dos|du|des|la|las|le|los|y|e|bin|ibn|al|el|ter|ten) )"
WORD = r"\p{Lu}[\p{L}'’-]+"
_NAME = rf"(?:{INITIALS}|{WORD} |{SMALL})*{WORD}"
#: Each type's pattern, by order of preference. None begins within a word or number.
TYPES = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?:AKIA[0-9A-Z]{16}|(?i:password|passwd|pwd|token|api_key|secret)(?: ?[=:] ?)\"?[\p{L}\p{N}+/_-]{8,})(?![\p{L}\p{N}])",
    "ip": r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{N}]|\.\p{N})",
    "card": r"(?:\d{16}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}))(?!\p{N})",
    "phone": r"(?:\+\d(?:[ ./()-]{0,3}\d){7,14}|(?:\(\d{3}\)[ .-]?|\(?\d{3}\)?[ .-])\d{3}[ .-]\d{4})(?!\p{N})",
    "name": rf"{TITLES}{_NAME}",
}
#: Where words of a text begin with a capital or end, a possessive s left apart.
NAME_EDGES = r"(?<![\p{L}'’-])(?=\p{Lu})|(?<=\p{L})(?![\p{L}'’-])|(?<=\p{L})(?=['’]s(?!\p{L}))"
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(TYPES.values())})"


def _either(cases: list[tuple[Column, Column]], other: Column) -> Column:
    chosen = F.when(*cases[0])
    for condition, value in cases[1:]:
        chosen = chosen.when(condition, value)
    return chosen.otherwise(other)


def _script(text: Column) -> Column:
    return F.when(text.rlike(r"\p{IsCyrillic}"), "cyrillic").when(text.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def describe(found: DataFrame) -> DataFrame:
    """Add family (type), script and plain form to distinct entities as they are written (surface); a name's is the last word."""
    surface = F.col("surface")
    kind = _either([(surface.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in TYPES.items()], F.lit("phone"))
    found = found.withColumn("family", kind).withColumn("script", _script(surface))
    digits = F.regexp_replace(surface, r"[^\d]", "")
    last_name = F.lower(F.regexp_extract(surface, r"([\p{L}'’-]+)$", 1))
    by_type = [
        (F.col("family") == "email", F.lower(surface)),
        (F.col("family") == "secret", F.regexp_extract(surface, r"([^\s=:\"]+)$", 1)),
        (F.col("family") == "ip", surface),
        (F.col("family") == "name", last_name),
    ]
    return found.withColumn("plain", _either(by_type, digits))


def _title() -> Column:
    return F.regexp_extract("surface", f"^{TITLES}", 0)


def _words_before_last() -> Column:
    """The initials, names and small words between title and family name, each with the space after it."""
    return F.regexp_extract_all(F.substr("surface", F.length(_title()) + 1), F.lit(f"({INITIALS}|{WORD} |{SMALL})"), F.lit(1))


def _other_initials(key: str) -> tuple[str, str]:
    """Capital letters, and for each the one that replaces it: the next of its alphabet in an order drawn by the key."""
    alphabets = defaultdict(list)
    for letter in map(chr, range(0x41, 0x530)):
        if unicodedata.category(letter) == "Lu":
            alphabets[unicodedata.name(letter).split()[0], ord(letter) >> 7].append(letter)
    drawn = [sorted(letters, key=lambda x: hashlib.sha256(f"{key}\x1f{x}".encode()).digest()) for letters in alphabets.values()]
    return "".join(map("".join, drawn)), "".join("".join(letters[1:] + letters[:1]) for letters in drawn)


def given_names(found: DataFrame) -> DataFrame:
    """The given names in described entities: (surface, family, script, plain), where family tells the gender.

    After a title for both, it is that of the same name elsewhere in the corpus, or else male.
    """
    names = found.filter("family = 'name'").select("surface", F.explode(_words_before_last()).alias("word")).filter(F.col("word").rlike(f"^{WORD} $"))
    male, female = (_title().rlike(rf"(?:^| )(?:{titles})\.? ") for titles in (MALE, FEMALE))
    names = names.withColumn("family", F.when(male, "given m").when(female, "given f")).withColumn("plain", F.lower(F.trim("word")))
    elsewhere = names.groupBy("plain").agg(F.max("family").alias("elsewhere"))
    family = F.coalesce("family", "elsewhere", F.lit("given m")).alias("family")
    return names.join(elsewhere, "plain").select("surface", family, _script(F.col("word")).alias("script"), "plain")


def _draw(key: str, turn: int) -> Column:
    """A surrogate for each (family, script, plain), drawn by the key."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "family", "plain", F.lit(str(turn))), 256)
    more = F.concat(digest, F.sha2(digest, 256))
    frame = F.struct(more.alias("digest"), F.col("plain").alias("plain"), F.col("family").alias("family"), F.col("script").alias("script"))

    def number(i: Column) -> Column:
        return F.conv(F.substr(frame["digest"], (i * 3) % 124 + 1, F.lit(4)), 16, 10).cast("int")

    def pick(letters: str, i: Column) -> Column:
        return F.substr(F.lit(letters), number(i) % len(letters) + 1, F.lit(1))

    hexadecimal = F.col("plain").rlike(r"^[0-9a-f]+$")

    def like(c: Column, i: Column) -> Column:
        lower = _either([(F.col("script") == s, pick(a, i)) for s, a in ALPHABETS.items()], pick(ALPHABETS["latin"], i))
        return (
            F.when(c.rlike(r"\d"), pick("0123456789", i))
            .when(hexadecimal, pick("abcdef", i))
            .when(c.rlike(r"\p{Lu}"), F.upper(lower))
            .when(c.rlike(r"\p{L}"), lower)
            .otherwise(c)
        )

    kept = (
        F.when(F.col("family") == "email", F.regexp_extract("plain", r"(\.[^.]+)$", 1))
        .when((F.col("family") == "secret") & F.col("plain").startswith("AKIA"), "AKIA")
        .when(F.col("family").isin("phone", "card"), F.substr("plain", F.lit(1), F.lit(1)))
        .otherwise("")
    )
    head = F.when(F.col("family") == "email", "").otherwise(kept)
    tail = F.when(F.col("family") == "email", kept).otherwise("")
    middle = F.substr("plain", F.length(head) + 1, F.length("plain") - F.length(kept))
    spelled = F.concat(head, F.array_join(F.transform(F.split(middle, ""), like), ""), tail)
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (number(i) % 223 + 1).cast("string"))

    def spoken(syllables: int) -> Column:
        def word(parts: str) -> Column:
            each = F.sequence(F.lit(1), F.lit(syllables))
            return F.array_join(F.transform(each, lambda i: F.element_at(F.split(F.lit(parts), " "), number(i - 1) % 16 + 1)), "")

        return _either([(F.col("script") == s, word(parts)) for s, parts in SYLLABLES.items()], word(SYLLABLES["latin"]))

    def known(names: str) -> Column:
        return F.element_at(F.split(F.lit(names.lower()), " "), number(F.lit(40)) % len(names.split()) + 1)

    given = _either([(F.concat("script", F.substr("family", F.lit(6))) == k, known(names)) for k, names in GIVEN_NAMES.items()], F.lit(""))
    # Later turns take longer names, so that names never run out.
    name, given = spoken(3 + turn // 2), F.concat(given, spoken(turn)) if turn else given
    by_family = F.when(F.col("family") == "ip", F.array_join(octets, ".")).when(F.col("family") == "name", name)
    return by_family.when(F.col("family").startswith("given"), given).otherwise(spelled)


def assign(found: DataFrame, key: str, most_turns: int = 60) -> DataFrame:
    """A distinct surrogate for each entity: (family, plain, surrogate). None is an entity of the corpus.

    Fails if an entity is still without one after `most_turns`, as when a type has
    more entities than forms.
    """
    real = materialize(found.groupBy("family", "plain").agg(F.min("script").alias("script")))
    taken, left = None, real
    for turn in range(most_turns):
        drawn = left.withColumn("surrogate", _draw(key, turn))
        used = real.select("family", F.col("plain").alias("surrogate"))
        used = used if taken is None else used.union(taken.select("family", "surrogate"))
        free = drawn.join(used, ["family", "surrogate"], "left_anti")
        first = free.groupBy("family", "surrogate").agg(F.min("plain").alias("plain")).select("family", "plain", "surrogate")
        taken = materialize(first if taken is None else taken.union(first))
        left = materialize(left.join(taken, ["family", "plain"], "left_anti"))
        if left.isEmpty():
            return taken
    raise ValueError(f"{left.count()} entities have no surrogate after {most_turns} turns")


def _written(key: str) -> Column:
    """The surrogate in the form in which the entity is written."""
    surface, surrogate = F.col("surface"), F.col("surrogate")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    filled = F.aggregate(
        F.split(surface, ""),
        start,
        lambda s, c: F.when(
            c.rlike(r"\d"), F.struct(F.concat(s["text"], F.substr(surrogate, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))),
    )["text"]
    letters, others = _other_initials(key)

    def before_last(word: Column) -> Column:
        name = F.concat(F.initcap(F.element_at("given", F.lower(F.trim(word)))), F.lit(" "))
        return F.when(word.rlike(f"^{WORD} $"), name).otherwise(F.translate(word, letters, others))

    person = F.concat(_title(), F.array_join(F.transform(_words_before_last(), before_last), ""), F.initcap(surrogate))
    secret = F.concat(F.substr(surface, F.lit(1), F.length(surface) - F.length("plain")), surrogate)
    email = F.when(surface == F.upper(surface), F.upper(surrogate)).otherwise(surrogate)
    return (
        F.when(F.col("family") == "email", email)
        .when(F.col("family") == "secret", secret)
        .when(F.col("family") == "ip", surrogate)
        .when(F.col("family") == "name", person)
        .otherwise(filled)
    )


def _names_again(used: DataFrame, new: DataFrame) -> DataFrame:
    """For each text, the names after forms of address, word by word, with those that replace them: (text_key, names)."""
    first = F.length(_title()) + 1
    old, other = (F.regexp_extract_all(F.substr(c, first), F.lit(f"({WORD})"), F.lit(1)) for c in ("surface", "written"))
    words = new.filter("family = 'name'").select("surface", F.explode(F.arrays_zip(old.alias("old"), other.alias("new"))).alias("word"))
    words = used.join(words, "surface").groupBy("text_key", "word.old").agg(F.min("word.new").alias("new"))
    return words.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("old", "new"))).alias("names"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with every entity in `text` replaced; all other text, rows and columns stay as they are.

    Emails, phone numbers, card numbers, IP addresses, keys and passwords, and names
    after a form of address are entities; in the same text, their words are replaced
    without one too. One entity has one surrogate in all documents, two have different
    ones. Null and empty texts stay.
    """
    hits = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    used = docs.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(hits)).alias("surface"))
    used = materialize(used.distinct())
    found = materialize(describe(used.select("surface").distinct()))
    given, entity = materialize(given_names(found)), ["family", "script", "plain"]
    assigned = assign(found.select(*entity).union(given.select(*entity)), key)
    given = given.distinct().join(assigned, ["family", "plain"]).groupBy("surface")
    given = given.agg(F.map_from_entries(F.collect_list(F.struct("plain", "surrogate"))).alias("given"))
    new = found.join(assigned, ["family", "plain"]).join(given, "surface", "left").select("surface", "family", _written(key).alias("written"))
    new = materialize(new)
    by_text = used.join(new, "surface").groupBy("text_key")
    by_text = by_text.agg(F.map_from_entries(F.collect_list(F.struct("surface", "written"))).alias("new"))
    by_text = by_text.join(_names_again(used, new), "text_key", "left")

    rows = docs.select(F.struct("*").alias("document"), "text", F.coalesce(F.col("text").rlike(ENTITY), F.lit(False)).alias("has"))
    def renamed(gap: Column) -> Column:
        words = F.transform(F.split(gap, NAME_EDGES), lambda word: F.coalesce(F.element_at("names", word), word))
        return F.when(F.col("names").isNull(), gap).otherwise(F.array_join(words, ""))

    between = F.split("text", ENTITY, -1)
    pieces = F.transform(
        F.arrays_zip(between.alias("gap"), hits.alias("hit")),
        lambda x: F.concat(renamed(x["gap"]), F.coalesce(F.element_at("new", x["hit"]), F.lit(""))),
    )
    changed = rows.filter("has").withColumn("text_key", F.xxhash64("text")).join(by_text, "text_key")
    changed = changed.withColumn("document", F.col("document").withField("text", F.array_join(pieces, "")))
    return changed.select("document.*").union(rows.filter("not has").select("document.*"))


def private_documents(spark: SparkSession, folder: str, key: str = "surrogates of the corpus") -> DataFrame:
    """All documents with surrogates for personal data; a run over real data takes a secret key."""
    return replace_entities(spark.read.parquet(f"{folder}/documents.parquet"), key)
