"""Surrogates for personal data and secrets.

Every detected entity is replaced by an invented one of the same type and format. A name is found
after a title, and from then on wherever its words stand in the same text. Surrogates come
from a keyed hash of the entity alone, so one person's address reads the same in every document,
and a check over all entities makes sure that no two share a surrogate and that no surrogate is
somebody's real value.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumkit.session import reliable_checkpoint

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Mme", "Mlle", "Madame", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Señor", "Monsieur", "Господин")
#: Name parts by script and gender. Invented names join syllables and end as the gender does.
SYLLABLES = {"latin": "ba be da do el fa ga ha jo ka la le lo ma mi na no ra ri ro sa ta ve vi".split(),
             "cyrillic": "ба бе да до ел фа га ка ла ле ло ма ми на но ра ри ро са та ве ви зо лу".split()}
ENDINGS = {("latin", "f"): ("na", "la", "ria", "sa"), ("latin", "m"): ("n", "r", "rd", "s"),
           ("cyrillic", "f"): ("на", "ла", "рия", "са"), ("cyrillic", "m"): ("н", "р", "рд", "с")}

#: What stands before and after a secret and stays: a password's or key's label, the frame of a private
#: key and the first letters of a signed token.
LABEL = (r"(?=[PpAaSsCc])(?i:password|passwd|passphrase|pwd|api[_-]?key|secret[_-]?key|access[_-]?key|access[_-]?token"
         r"|auth[_-]?token|client[_-]?secret)[\"']?\s?[=:]\s?[\"']?")
KEY_BEGIN, KEY_END = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", r"-----END [A-Z ]{0,20}PRIVATE KEY-----"
SECRET_BEGIN, SECRET_END = rf"^(?:{LABEL}|{KEY_BEGIN}|eyJ)", rf"{KEY_END}$"

#: Patterns by type, tried in this order at every place of a text. None has a capturing group, and no group
#: repeats without bound, as each further time would take a place on the matcher's stack.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,127}\p{L}{2,}",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|(?:AKIA|ASIA)[0-9A-Z]{16}"
              r"|eyJ[A-Za-z0-9]{6}[\w-]*+\.[\w-]{8,}+\.[\w-]{8,}+"
              # A labelled value counts if it has a letter and a digit.
              rf"|{LABEL}(?=[^\s\"'<>&,;]*\d)(?=[^\s\"'<>&,;]*[A-Za-z])[^\s\"'<>&,;]{{6,}}+)(?![\p{{L}}\p{{N}}])"
              rf"|{KEY_BEGIN}[\\\s]*+[A-Za-z0-9]{{6}}[\w+/=\\\s]{{30,}}+{KEY_END}",
    "iban": r"(?<![\p{L}\p{N}])(?:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3}|[A-Z]{1,3})?"
            r"|NO\d{2} ?\d{4} ?\d{4} ?\d{3})(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\(\d{1,5}\))?(?:[ .-]?\d{2,5}){2,5}(?!\.?\d)"
             r"|(?<![\p{L}\p{N}])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
             # National numbers: in pairs, after an area code, in one piece, and with dots.
             r"|(?<![\p{L}\p{N}.,+-])(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|[ -]\d{8})"
             r"|(?=\(?0(?:[ /)-]{0,2}\d){8,11}(?![ /-]?\d))(?:0[1-9]\d{1,3}[ /-]|\(0[1-9]\d{0,3}\) ?)\d{3,8}(?:[ -]\d{2,5}){0,3}"
             r"|0[1-9]\d{8,9}|\d{3}\.\d{3}\.\d{4})(?![\p{L}\p{N}]|[.,-]\d)",
    "number": r"(?<![\p{L}\p{N}])(?:\d(?:[ -]?\d){12,18}|\d{3}-\d{2}-\d{4}|\d{3}-\d{3}-\d{4})(?![\p{L}\p{N}])",
    "name": r"(?<![\p{L}\p{N}])(?:" + "|".join(FEMALE_TITLES + MALE_TITLES)
            + r")\.? \p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}",
}
ENTITY = "|".join(PATTERNS.values())
#: What every text with an entity holds. It tells most clean texts at a fraction of the cost.
HINT = (rf"@|\d[ .-]?\d|[0-9A-F]{{16}}|[0-9a-f]{{16}}|eyJ|{KEY_BEGIN}|{LABEL}" r"|(?=[MHFSГ])(?:" + "|".join(FEMALE_TITLES + MALE_TITLES)
        + r")\.? \p{Lu}")
TITLE = "^(?:" + "|".join(FEMALE_TITLES + MALE_TITLES) + r")\.? "
FEMALE = "^(?:" + "|".join(FEMALE_TITLES) + r")\.? "


def _kind(entity: Column) -> Column:
    found = F.lit(None).cast("string")
    for kind in reversed(PATTERNS):
        found = F.when(entity.rlike("^(?:" + PATTERNS[kind] + ")$"), kind).otherwise(found)
    return found


def _core(entity: Column, kind: Column) -> Column:
    """What stays the same when an entity is written another way: a number's digits without
    spacing, an address in lower case."""
    return (F.when(kind.isin("phone", "number"), F.regexp_replace(entity, r"\D", ""))
            .when(kind == "email", F.lower(entity))
            .when(kind == "iban", F.replace(entity, F.lit(" "), F.lit("")))
            .when(kind == "secret", F.regexp_replace(F.regexp_replace(entity, SECRET_BEGIN, ""), SECRET_END, ""))
            .otherwise(entity))


def _titled_names(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0))


def _entity_pattern(names: Column) -> Column:
    """The pattern of all entities of a text, which include the words of its titled names."""
    words = F.array_distinct(F.flatten(F.transform(
        names, lambda name: F.split(F.regexp_replace(name, TITLE, ""), "[ -]"))))
    word = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(names) > 0, F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])"), word, F.lit("(?:[ -]"), word, F.lit(")*+"))
                  ).otherwise(F.lit(ENTITY))


def _name_parts(entity: Column, names: Column) -> Column:
    """The words of a name: what stands before each, and the word after its gender. A name without a
    title has the gender of the text's first titled name with that word."""
    def part(piece: Column, i: Column) -> Column:
        word = F.regexp_replace(piece, "^[ -]", "")
        titled = F.when(entity.rlike(TITLE), entity).otherwise(F.get(F.filter(
            names, lambda name: F.array_contains(F.split(name, "[ -]"), word)), F.lit(0)))
        return F.struct(F.when(i == 0, F.regexp_extract(entity, TITLE, 0)).otherwise(F.substring(piece, 1, 1)).alias("before"),
                        F.concat(F.when(titled.rlike(FEMALE), "f").otherwise("m"), word).alias("core"))

    return F.transform(F.split(F.regexp_replace(entity, TITLE, ""), "(?=[ -])"), part)


def _number_at(digest: Column, place: Column | int, below: int) -> Column:
    """A number below ``below`` from two places of a hexadecimal digest, which repeats."""
    start = F.pmod(F.lit(place) * 2 if isinstance(place, int) else place * 2, F.lit(124)) + 1
    return F.pmod(F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("long"), F.lit(below))


def _pick(digest: Column, place: Column | int, choices) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in choices]),
                        (_number_at(digest, place, len(choices)) + 1).cast("int"))


def _same_characters(text: Column, digest: Column) -> Column:
    """Each digit becomes a digit and each letter a letter of its case; the rest stays."""
    def other(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), _number_at(digest, i, 10).cast("string"))
                .when(c.rlike("[A-Z]"), F.chr(_number_at(digest, i, 26) + 65))
                .when(c.rlike(r"\p{L}"), F.chr(_number_at(digest, i, 26) + 97)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _passes_check(digits: Column) -> Column:
    """The checksum of payment cards: every second digit from the right counts double."""
    def value(d: Column, i: Column) -> Column:
        n = d.cast("int") * (F.pmod(i, F.lit(2)) + 1)
        return F.when(n > 9, n - 9).otherwise(n)

    return F.pmod(F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0),
                              lambda a, b: a + b), F.lit(10)) == 0


def _card_number(core: Column, digest: Column) -> Column:
    """Digits of the same count and first digit, which pass the card checksum if the original's do."""
    body = F.concat(F.substring(core, 1, 1), F.substring(
        _same_characters(core, digest), F.lit(2), F.length(core) - 2))
    valid = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                     _passes_check)
    return F.when(_passes_check(core), F.element_at(valid, 1)).otherwise(
        F.concat(body, _number_at(digest, 60, 10).cast("string")))


def _invented_name(core: Column, digest: Column, attempt: Column) -> Column:
    """As many invented names as the original has, of its gender and script. Every further
    attempt adds a syllable, so names never run out."""
    def name(script: str, gender: str) -> Column:
        def word(_, i: Column) -> Column:
            parts = F.transform(F.sequence(F.lit(0), attempt + 1),
                                lambda j: _pick(digest, i * 9 + j * 2, SYLLABLES[script]))
            return F.initcap(F.concat(F.array_join(parts, ""), _pick(digest, i + 40, ENDINGS[script, gender])))

        return F.array_join(F.transform(F.split(F.substring(core, F.lit(2), F.length(core)), "[ -]"), word), " ")

    female, cyrillic = core.startswith("f"), core.rlike(r"\p{IsCyrillic}")
    return F.concat(F.substring(core, 1, 1),
                    F.when(cyrillic & female, name("cyrillic", "f")).when(cyrillic, name("cyrillic", "m"))
                    .when(female, name("latin", "f")).otherwise(name("latin", "m")))


def _surrogate_core(kind: Column, core: Column, key: str, attempt: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), core), 512)
    local = F.regexp_replace(core, "@.*$", "")
    return (F.when(kind == "email", F.concat(
                _same_characters(local, digest), F.when(attempt > 0, attempt.cast("string")).otherwise(""), F.lit("@"),
                F.substring(digest, 100, 6), F.lit(".example."), F.regexp_extract(core, r"([^.]+)$", 1)))
            .when(kind == "ip", F.concat_ws(".", *[_number_at(digest, 3 * i, 254) + 1 for i in range(4)]))
            .when(kind == "name", _invented_name(core, digest, attempt))
            .when(kind == "number", _card_number(core, digest))
            .when(kind == "phone", F.concat(F.substring(core, 1, 1), F.substring(
                _same_characters(core, digest), F.lit(2), F.length(core))))
            .when(core.rlike("^[0-9a-f]+$"), F.substring(F.repeat(digest, 1000), F.lit(1), F.length(core)))
            .when(kind == "iban", F.concat(F.substring(core, 1, 2), F.substring(
                _same_characters(core, digest), F.lit(3), F.length(core))))
            # A short password has few values of its form, so late attempts are longer.
            .otherwise(F.concat(_same_characters(core, digest), F.when(attempt >= 20, attempt.cast("string")).otherwise(""))))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct (kind, core): kind, core, surrogate.

    Rows whose surrogate is taken or is a real value of their kind try again with the next
    attempt until none is left; of rows that want the same one, the smallest core has it.
    """
    spark = entities.sparkSession
    real = reliable_checkpoint(spark, entities.select("kind", "core").distinct())
    values = real.select("kind", F.col("core").alias("surrogate"))
    open_, given, attempt = real, [], 0
    while attempt == 0 or not open_.isEmpty():
        tried = reliable_checkpoint(spark, open_.withColumn("surrogate", _surrogate_core(
            F.col("kind"), F.col("core"), key, F.lit(attempt))))
        free = tried.join(values, ["kind", "surrogate"], "left_anti")
        for earlier in given:
            free = free.join(earlier, ["kind", "surrogate"], "left_anti")
        won = reliable_checkpoint(spark, free.groupBy("kind", "surrogate").agg(F.min("core").alias("core")))
        given.append(won)
        open_, attempt = open_.join(won, ["kind", "core"], "left_anti"), attempt + 1
    return reduce(DataFrame.unionByName, given)


def _written_like(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the entity: its spacing or brackets."""
    def digit(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(surrogate, before + 1, F.lit(1))).otherwise(c)

    return (F.when(kind.isin("phone", "number"), F.array_join(F.transform(F.split(entity, ""), digit), ""))
            .when(kind == "name", F.substring(surrogate, F.lit(2), F.length(surrogate)))
            .when(kind == "secret", F.concat(F.regexp_extract(entity, SECRET_BEGIN, 0), surrogate,
                                             F.regexp_extract(entity, SECRET_END, 0)))
            .when((kind == "iban") & entity.contains(" "),
                  F.trim(F.regexp_replace(surrogate, "(.{4})", "$1 "))).otherwise(surrogate))


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Every document with its personal data replaced.

    The result has the columns of ``documents`` in ``doc`` and besides it text, the new text,
    and n_replaced. Texts without entities, empty and null texts stay as they are. Entities are
    looked up once for each distinct text that has any; repeated rows share the outcome. Keep
    ``key`` secret, as it links surrogates to entities. Further columns stay inside ``doc``.
    """
    spark = documents.sparkSession
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    doc = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc")
    entity, kind = F.col("entity"), F.col("kind")
    whole = F.array(F.struct(F.lit("").alias("before"), _core(entity, kind).alias("core")))
    found = reliable_checkpoint(spark, documents.where(hinted).select(
        F.md5("text").alias("text_id"), "text", _titled_names(F.col("text")).alias("names"))
        .select("text_id", "names", F.regexp_extract_all("text", _entity_pattern(F.col("names")), F.lit(0)).alias("found"))
        .groupBy("text_id").agg(F.first(F.struct("names", "found")).alias("first"))
        .select("text_id", "first.names", F.posexplode("first.found").alias("place", "entity"))
        .withColumn("kind", F.coalesce(_kind(entity), F.lit("name")))
        .select("text_id", "place", "entity", "kind", F.posexplode(
            F.when(kind == "name", _name_parts(entity, F.col("names"))).otherwise(whole)).alias("part", "piece"))
        .select("text_id", "place", "entity", "kind", "part", "piece.*"))
    named = (found.join(surrogates(found, key), ["kind", "core"])
             .select("text_id", "place", "part", F.concat("before", _written_like(
                 entity, kind, F.col("surrogate"))).alias("new"))
             .groupBy("text_id", "place").agg(F.array_sort(F.collect_list(F.struct("part", "new"))).alias("new"))
             .groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct(
                 "place", F.array_join("new.new", "").alias("new")))).alias("new"))
             .select("text_id", F.col("new.new").alias("new")))
    # Only texts that may hold entities meet the table of replacements.
    clean = documents.where(~hinted).select(doc, "text", F.lit(0).alias("n_replaced"))
    text = F.col("doc.text")
    changed = F.array_join(F.flatten(F.zip_with(
        F.split(text, _entity_pattern(_titled_names(text)), -1), "new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return clean.unionByName(
        documents.where(hinted).select(doc, F.md5("text").alias("text_id")).join(named, "text_id", "left")
        .select("doc", F.when(F.col("new").isNull(), text).otherwise(changed).alias("text"),
                F.when(F.col("new").isNull(), 0).otherwise(F.size("new")).alias("n_replaced")))
