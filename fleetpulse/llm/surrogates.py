"""Replace personal data in texts by keyed surrogates of the same kind and form.

Column expressions only. A surrogate follows from the secret and the entity in
its plain form, so one entity has one surrogate in the whole corpus, however it
is written, and two entities never share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import stored

#: Common given names by script and gender; a name is replaced by another of its own list.
GIVEN_NAMES = {
    ("latin", "female"): "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen "
    "Margaret Claudia Ursula Françoise Brigitte Carmen Dolores Guadalupe",
    ("latin", "male"): "James Robert John Michael William David Richard Thomas Charles Joseph "
    "Wolfgang Jürgen Helmut François Jacques Javier Carlos Fernando",
    ("cyrillic", "female"): "Мария Анна Елена Ольга Наталья Екатерина Татьяна Ирина Светлана Юлия",
    ("cyrillic", "male"): "Иван Александр Сергей Дмитрий Алексей Андрей Михаил Николай Владимир Павел",
}
#: Syllables of made-up family names, by script.
SYLLABLES = {
    "latin": "ba be bo da do fa fe ga go ha he ka ke la le lo ma me mo na no pa po ra re ro sa so ta to va wo",
    "cyrillic": "ба бе бо ва во га го да до за зо ка ко ла ле ло ма ме мо на но па по ра ре ро са со та то фа хо",
}
_NAMES = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
#: Kinds of entities in the order in which they are looked for.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{3,4}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}})(?:{_NAMES}) \p{{Lu}}\p{{Ll}}+(?!\p{{L}})",
}
_NUMBERS = "|".join(PATTERNS[kind] for kind in ("ip", "card", "phone"))
#: Any of them, in that order. Each test of a place's next character spares the patterns that cannot begin there;
#: none begins within a word or with a space.
ENTITY = (
    rf"(?<!\p{{L}})(?=\S)(?:{PATTERNS['email']}|{PATTERNS['secret']}"
    rf"|(?=[0-9+(])(?:{_NUMBERS})|(?=\p{{Lu}}){PATTERNS['name']})"
)


def _kind(entity: Column) -> Column:
    """Which pattern an entity has; each has a mark that no other can have."""
    digits = F.char_length(F.regexp_replace(entity, "[^0-9]", ""))
    return (
        F.when(F.contains(entity, F.lit("@")), "email")
        .when(entity.rlike(r"^\p{Lu}\p{Ll}"), "name")
        .when(entity.rlike("^[0-9a-fA-F]{32,}$"), "secret")
        .when(entity.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"), "ip")
        .when(~F.startswith(entity, F.lit("+")) & (digits >= 15), "card")
        .otherwise("phone")
    )


def _plain(entity: Column, kind: Column) -> Column:
    """The form that all ways to write an entity have in common.

    Digits for a card, the last ten for a phone number, the family name without
    its Slavic feminine ending for a name, and lower case for the rest.
    """
    digits = F.regexp_replace(entity, "[^0-9]", "")
    family = F.lower(F.substring_index(entity, " ", -1))
    return (
        F.when(kind == "card", digits)
        .when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind == "name", F.regexp_replace(family, "(?<=[вн])а$", ""))
        .otherwise(F.lower(entity))
    )


def _numbers(secret: str, *parts: Column, count: Column) -> Column:
    """At least ``count`` numbers from 0 to 65,535 that follow from the secret and ``parts``."""
    text = F.concat_ws("\x1f", F.lit(secret), *parts)
    blocks = F.sequence(F.lit(0), F.floor(count / 16).cast("int"))
    digests = F.transform(blocks, lambda i: F.sha2(F.concat_ws("\x1f", text, i.cast("string")), 256))
    stream = F.array_join(digests, "")
    at = F.sequence(F.lit(0), count.cast("int"))
    return F.transform(at, lambda i: F.conv(F.substring(stream, i * 4 + 1, F.lit(4)), 16, 10).cast("int"))


def _spoken(numbers: Column, syllables: str) -> Column:
    listed = F.split(F.lit(syllables), " ")
    n = len(syllables.split())
    return F.array_join(F.transform(numbers, lambda x: F.element_at(listed, x % n + 1)), "")


def _alias(secret: str, kind: Column, plain: Column, attempt: int) -> Column:
    """A surrogate in plain form: digits for digits, letters for letters, the same length.

    Later attempts at a name or an address are longer, so that short ones cannot run out.
    """
    count = F.char_length(plain) + 16 + attempt
    numbers = _numbers(secret, kind, plain, F.lit(str(attempt)), count=count)
    letters = F.lit("abcdefghijklmnopqrstuvwxyz")
    local = F.char_length(plain) - F.char_length(F.substring_index(plain, ".", -1))

    def char(c: Column, i: Column) -> Column:
        n = F.get(numbers, i)
        digit = (n % 10).cast("string")
        letter = F.substring(letters, n % 26 + 1, F.lit(1))
        return (
            F.when((kind == "email") & (i >= local), c)  # the top-level domain stays
            .when(kind == "secret", F.lower(F.hex(n % 16)).substr(-1, 1))
            .when(c.rlike("[0-9]"), digit)
            .when(c.rlike(r"\p{L}"), letter)
            .otherwise(c)
        )

    same_form = F.array_join(F.transform(F.split(plain, ""), char), "")
    octets = F.array_join(F.transform(F.slice(numbers, 1, 4), lambda n: (n % 254 + 1).cast("string")), ".")
    names = {script: _spoken(F.slice(numbers, 1, 3 + attempt), x) for script, x in SYLLABLES.items()}
    more = _spoken(F.slice(numbers, 1, attempt // 4), SYLLABLES["latin"])
    ending = F.when(plain.rlike("(?:ов|ев|ин)$"), F.right(plain, F.lit(2))).otherwise("")
    stem = F.when(ending == "", names["cyrillic"]).otherwise(
        F.regexp_replace(names["cyrillic"], ".$", "")
    )
    name = F.when(plain.rlike(r"\p{IsCyrillic}"), F.concat(stem, ending)).otherwise(names["latin"])
    return (
        F.when(kind == "ip", octets)
        .when(kind == "name", name)
        .when(kind == "email", F.concat(more, same_form))
        .otherwise(same_form)
    )


def _given(secret: str, name: Column) -> Column:
    """Another given name of the same script and gender, each in its list exactly once."""
    out = name
    for group, names in GIVEN_NAMES.items():
        listed = F.split(F.lit(names), " ")
        n = len(names.split())
        step = F.pmod(F.xxhash64(F.lit(secret), F.lit(" ".join(group))), F.lit(n - 1)) + 1
        at = F.array_position(listed, name)
        other = F.element_at(listed, (F.pmod(at - 1 + step, F.lit(n)) + 1).cast("int"))
        out = F.when(at > 0, other).otherwise(out)
    return out


def _written(secret: str, entity: Column, kind: Column, alias: Column) -> Column:
    """The surrogate in the way in which the entity was written."""
    digits = F.char_length(F.regexp_replace(entity, "[^0-9]", ""))
    before = digits - F.char_length(alias)  # a country code stays

    def fill(done: Column, c: Column) -> Column:
        is_digit = c.rlike("[0-9]")
        new = F.when(is_digit & (done.n >= before), F.substring(alias, done.n - before + 1, F.lit(1)))
        return F.struct(
            F.concat(done.text, F.coalesce(new, c)).alias("text"), (done.n + is_digit.cast("int")).alias("n")
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))
    numbered = F.aggregate(F.split(entity, ""), start, fill, lambda done: done.text)
    feminine = F.when(entity.rlike("[вн]а$"), "а").otherwise("")
    named = F.concat(_given(secret, F.substring_index(entity, " ", 1)), F.lit(" "), F.initcap(alias), feminine)
    loud = (entity == F.upper(entity)) & (entity != F.lower(entity))
    return (
        F.when(kind.isin("card", "phone"), numbered)
        .when(kind == "name", named)
        .when(loud, F.upper(alias))
        .otherwise(alias)
    )


def surrogate_table(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, plain, alias) for distinct (kind, plain), with an alias for each of its own.

    An alias that another entity has, or that is itself an entity of the
    corpus, is drawn again, until none is left to redraw.
    """
    known = stored(entities.distinct(), "entities")
    done, open_, attempt = None, known, 0
    while True:
        drawn = open_.withColumn("alias", _alias(secret, F.col("kind"), F.col("plain"), attempt))
        taken = known.select("kind", F.col("plain").alias("alias"))
        if done is not None:
            taken = taken.union(done.select("kind", "alias"))
        first = drawn.groupBy("kind", "alias").agg(F.min("plain").alias("plain"))
        fresh = first.join(taken, ["kind", "alias"], "left_anti").select("kind", "plain", "alias")
        fresh = fresh if done is None else done.union(fresh)
        done = stored(fresh, "surrogates")
        open_ = known.join(done, ["kind", "plain"], "left_anti")
        attempt += 1
        if open_.isEmpty():
            return done


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` (doc_id, text) with surrogates in the text, and ``n_replaced``.

    Found are e-mail addresses, hexadecimal credentials, IPv4 addresses, card
    and phone numbers, and a known given name with a family name. A surrogate
    keeps length, punctuation and letter case; a phone number its country code; an
    address its top-level domain; a name its script and gender, and one family
    name stays one. A text without entities, null or empty is left as it is.
    Keep ``secret`` secret: who has it can test a guess.

    Only texts with entities are stored and joined to their surrogates; all
    others are passed on from ``docs``, which is read twice.
    """
    clean = F.coalesce(~F.col("text").rlike(ENTITY), F.lit(False))
    entities = F.regexp_extract_all("text", F.lit(f"({ENTITY})"), 1)
    private = stored(docs.where(~clean).select("doc_id", "text", entities.alias("entities")), "private-texts")
    found = private.select("doc_id", F.explode(F.array_distinct("entities")).alias("entity"))
    kind = _kind(F.col("entity"))
    found = stored(
        found.distinct().withColumn("kind", kind).withColumn("plain", _plain(F.col("entity"), F.col("kind"))),
        "entities-by-document",
    )
    table = surrogate_table(found.select("kind", "plain"), secret)
    written = _written(secret, F.col("entity"), F.col("kind"), F.col("alias"))
    pairs = found.join(table, ["kind", "plain"]).select("doc_id", "entity", written.alias("written"))
    by_document = pairs.groupBy(F.col("doc_id").alias("_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "written"))).alias("_written")
    )
    marked = private.join(by_document, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    between = F.split("text", ENTITY, -1)
    pieces = F.zip_with(
        between,
        F.transform("entities", lambda entity: F.element_at("_written", entity)),
        lambda text, written: F.concat(text, F.coalesce(written, F.lit(""))),
    )
    any_ = F.col("_written").isNotNull()
    replaced = marked.select(
        "doc_id",
        F.when(any_, F.size("entities")).otherwise(0).alias("n_replaced"),
        F.when(any_, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"),
    )
    return replaced.union(docs.where(clean).select("doc_id", F.lit(0).alias("n_replaced"), "text"))
