"""Replacement of personal data by keyed surrogates of the same kind and format.

E-mail addresses, phone and card numbers, IPv4 addresses and names after a title are replaced
letter by letter and digit by digit: vowels stay vowels, capitals stay capitals, each script keeps
its own alphabet, given names end as names of the title's gender do, card numbers pass their
checksum. A value gets the same surrogate wherever and however it is written, and different values
never share one: collisions are looked for over the whole corpus and drawn again.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.storage import written
from loglens.sources.tables import read_table

_NAME = r"\p{Lu}[\p{L}'’-]++"
_TITLES = {
    "female": "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа|г-жа",
    "male": "Mr|Sir|Herr|Monsieur|Señor|Sr|Signor|Господин|г-н",
    "any": "Dr|Prof|Professor|Doctor",
}
_TITLE = "|".join(_TITLES.values())
PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-]++(?:\.[\w+-]++)*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\d]|\.\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w+])\(\d{3}\)[ ]?\d{3}-\d{4}(?!\d)"
    # Without a country code only in the usual groups: 743-555-3824, 0171 1234567.
    r"|(?<![\w+.,/-])\d{3}-\d{3}-\d{4}(?![\w-])|(?<![\w+.,/-])0\d{2,4}[ /-]\d{5,8}(?![\w-])",
    "name": rf"(?<!\p{{L}})(?:{_TITLE})\.?\x20{_NAME}(?:\x20{_NAME})?+",
}
ANY = "|".join(PATTERNS.values())

# Characters are replaced within their own line, in alphabetical order.
ALPHABETS = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöùúûü", "çñß",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
# Last letters of given names by script and gender.
_ENDINGS = {"female": {"latin": "a", "cyrillic": "а", "greek": "α"}, "male": {"latin": "o", "cyrillic": "н", "greek": "ς"}}
_SCRIPTS = {"latin": r"[a-zà-ÿ]", "cyrillic": r"[а-я]", "greek": r"[α-ω]"}
_DRAWS = 8


def _kind(mention: Column) -> Column:
    kind = F.when(mention.contains("@"), "email").when(mention.rlike(rf"^(?:{PATTERNS['ip']})$"), "ip")
    kind = kind.when(mention.rlike(rf"^(?:{PATTERNS['card']})$"), "card").when(mention.rlike(r"^[+(\d]"), "phone")
    return kind.otherwise("name")


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _draw(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a value in canonical form: each letter or digit replaced within its alphabet."""
    # One keyed digest serves 16 characters.
    digest = lambda at: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string"), F.floor(at / 16).cast("string")), 256), (at % 16) * 4 + 1, 4), 16, 10).cast("int")

    def replaced(c: Column, at: Column) -> Column:
        out = F.when(F.lit(False), c)
        for letters in ALPHABETS:
            out = out.when(F.lit(letters).contains(c), F.substring(F.lit(letters), digest(at) % len(letters) + 1, 1))
        return out.otherwise(c)

    # Each part of an address is two hexadecimal digits of the digest.
    keyed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256)
    parts = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(keyed, i * 2 + 1, F.lit(2)), 16, 10))
    return F.when(kind == "ip", F.array_join(parts, ".")).otherwise(F.array_join(F.transform(_characters(value), replaced), ""))


def _checksum(digits: Column) -> Column:
    """``digits`` with the last one changed so that the number passes the Luhn check."""
    n = F.length(digits)
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    total = F.aggregate(
        F.transform(_characters(F.substring(digits, 1, 15)), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int"))),
        F.lit(0),
        lambda t, x: t + x,
    )
    return F.when(n == 16, F.concat(F.substring(digits, 1, 15), ((10 - total % 10) % 10).cast("string"))).otherwise(digits)


def _shaped(kind: Column, gender: Column, original: Column, drawn: Column) -> Column:
    """Rules of the kind that letters alone do not keep."""
    # The top-level domain says what kind of address it is.
    email = F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - F.length(F.substring_index(original, ".", -1))), F.substring_index(original, ".", -1))
    name = drawn
    for side, endings in _ENDINGS.items():
        for script, letter in endings.items():
            fits = (gender == side) & original.rlike(_SCRIPTS[script] + "$") & (F.length(drawn) > 1)
            name = F.when(fits, F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1), F.lit(letter))).otherwise(name)
    return F.when(kind == "card", _checksum(drawn)).when(kind == "email", email).when(kind == "name", name).otherwise(drawn)


def _surrogates(values: DataFrame, key: str) -> DataFrame:
    """``values (kind, gender, value)`` with ``surrogate``, distinct within a kind and never a value itself."""
    attempt = F.col("attempt")
    current = values.withColumn("attempt", F.lit(0))
    chosen = None
    while True:
        # Later draws are one character longer, so even short values do not run out of surrogates.
        source = F.concat(F.repeat(F.substring("value", 1, 1), F.greatest(attempt - _DRAWS, F.lit(0)).cast("int")), "value")
        drawn = current.withColumn("surrogate", _shaped(F.col("kind"), F.col("gender"), F.col("value"), _draw(F.col("kind"), source, attempt, key)))
        drawn = written(drawn, "surrogates")
        settled = drawn if chosen is None else chosen.unionByName(drawn)
        taken = settled.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value", "gender")).alias("owner"), F.count("*").alias("n"))
        real = values.select("kind", F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        judged = written(
            drawn.join(taken, ["kind", "surrogate"])
            .join(real, ["kind", "surrogate"], "left")
            .withColumn("free", (F.struct("attempt", "value", "gender") == F.col("owner")) & F.col("real").isNull()),
            "surrogates-judged",
        )
        free = judged.where("free").select(*drawn.columns)
        chosen = free if chosen is None else chosen.unionByName(free)
        current = judged.where("not free").select(*values.columns, (attempt + 1).alias("attempt"))
        if current.isEmpty():
            return chosen.drop("attempt")


def _poured(original: Column, surrogate: Column) -> Column:
    """``surrogate`` written the way ``original`` is: its punctuation, spacing and capitals."""
    letters = F.regexp_replace(surrogate, r"[^\p{L}\p{N}]", "")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def step(done: Column, c: Column) -> Column:
        letter = F.substring(letters, done["at"], F.lit(1))
        letter = F.when(c != F.lower(c), F.upper(letter)).otherwise(letter)
        counts = c.rlike(r"[\p{L}\p{N}]")
        return F.struct(
            F.concat(done["text"], F.when(counts, letter).otherwise(c)).alias("text"), (done["at"] + counts.cast("int")).alias("at")
        )

    return F.aggregate(_characters(original), start, step, lambda done: done["text"])


def replacements(mentions: DataFrame, key: str) -> DataFrame:
    """``(mention, replacement, names)`` for every distinct ``mention`` of personal data.

    Numbers are compared by their digits, the rest without case. A name is replaced word by word, and
    a word always by the same one, whatever title stands before it: so ``Mr. John Smith``, ``Dr. John
    Smith`` and ``Mr. Smith`` still agree. A given name gets the gender that its titles agree on.
    ``names`` lists the words of a name with their replacements.
    """
    is_name = F.col("kind") == "name"
    title = F.regexp_extract("mention", rf"^(?:{_TITLE})\.?\x20", 0)
    gender = F.when(title.rlike(rf"^(?:{_TITLES['female']})\b"), "female").when(title.rlike(rf"^(?:{_TITLES['male']})\b"), "male")
    found = mentions.select("mention").distinct().withColumn("kind", _kind(F.col("mention"))).withColumn("title", F.when(is_name, title).otherwise(""))
    words = F.when(is_name, F.split(F.expr("substring(mention, length(title) + 1)"), " ")).otherwise(F.array("mention"))
    pieces = found.select("mention", "kind", "title", gender.alias("gender"), F.size(words).alias("n"), F.posexplode(words).alias("at", "piece"))
    given = is_name & (F.col("n") > 1) & (F.col("at") == 0)
    digits = F.regexp_replace("piece", r"\D", "")
    pieces = written(
        pieces.withColumn("gender", F.when(given, F.col("gender"))).withColumn(
            "value", F.when(F.col("kind").isin("phone", "card"), digits).otherwise(F.lower("piece"))
        ),
        "mentions",
    )
    agreed = F.when(F.min("gender") == F.max("gender"), F.min("gender")).otherwise("any")
    chosen = _surrogates(pieces.groupBy("kind", "value").agg(agreed.alias("gender")), key)
    surrogate = F.col("surrogate")
    pours = (F.length(surrogate) == F.length("value")) & (F.col("kind") != "ip")
    new = F.when(pours, _poured(F.col("piece"), surrogate)).otherwise(surrogate)
    return (
        pieces.drop("gender")
        .join(chosen, ["kind", "value"])
        .groupBy("mention", "title", "kind")
        .agg(F.array_sort(F.collect_list(F.struct("at", "piece", new.alias("new")))).alias("new"))
        .select(
            "mention",
            F.concat("title", F.array_join(F.col("new.new"), " ")).alias("replacement"),
            F.when(is_name, F.transform("new", lambda x: F.struct(x["piece"].alias("piece"), x["new"].alias("new")))).alias("names"),
        )
    )


def with_surrogates(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``replaced`` (long), the number of places.

    All rows and columns stay. Null and empty texts stay as they are with 0 places. The same key
    and corpus give the same surrogates; another key gives others. Repeated rows are treated alike.
    An existing ``replaced`` column is overwritten. A person named with a title is also replaced where
    the same text repeats the name, or a part of it, without one.

    The texts are written once with what was found in them. Those without personal data go straight
    to the result; only the others are joined to their replacements.
    """
    text = F.col(text_column)
    found = F.coalesce(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    docs = docs.drop("replaced")
    searched = written(docs.withColumn("__found", found), "searched-texts")
    private = searched.where(F.size("__found") > 0).withColumn("__content", F.md5(text))
    mentions = written(private.select("__content", F.explode("__found").alias("mention")).distinct(), "personal-data")
    known = mentions.join(written(replacements(mentions, key), "replacements"), "mention")
    per_text = known.groupBy("__content").agg(
        F.map_from_entries(F.collect_list(F.struct("mention", "replacement"))).alias("__new"),
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("__names"),
    )
    alone = lambda name: F.concat(F.lit(r"(?<![\p{L}'’-])"), name["piece"], F.lit(r"(?![\p{L}-])"))
    between = F.transform(
        F.split(text, ANY, -1), lambda part: F.aggregate("__names", part, lambda t, name: F.regexp_replace(t, alone(name), name["new"]))
    )
    outside = F.array_join(F.split(text, ANY, -1), "\n")
    repeated = F.aggregate("__names", F.lit(0), lambda n, name: n + F.regexp_count(outside, alone(name)))
    new = F.transform("__found", lambda m: F.element_at("__new", m))
    rebuilt = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    # Counted before the text is replaced.
    counted = private.join(per_text, "__content").withColumn("replaced", (F.size("__found") + repeated).cast("long"))
    changed = counted.select(*(rebuilt.alias(c) if c == text_column else F.col(c) for c in docs.columns), "replaced")
    clean = searched.where(F.size("__found") == 0)
    return clean.select(*docs.columns, F.lit(0).cast("long").alias("replaced")).unionByName(changed)


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = "surrogate-key") -> DataFrame:
    """All documents with personal data replaced."""
    return with_surrogates(read_table(spark, folder, "documents"), key)
