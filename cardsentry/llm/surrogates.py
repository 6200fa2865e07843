"""Personal data replaced by keyed surrogates that keep type, gender, script and format."""

from __future__ import annotations

from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.columns import let
from cardsentry.llm.given_names import GIVEN_NAMES, any_of
from cardsentry.llm.storage import store

#: Given names in groups of one gender and script; a name's surrogate comes from its own group.
Names = tuple[tuple[str, ...], ...]

TITLES = ("Mr", "Mrs", "Ms", "Miss", "Mister", "Sir", "Dr", "Prof", "Professor", "Doctor", "Doktor", "Herr", "Herrn", "Frau",
          "Monsieur", "Madame", "Mme", "Mlle", "Señor", "Señora", "Sr", "Sra", "Dra", "Doña", "господин", "госпожа", "Господин",
          "Госпожа")
#: Words inside a name that are no names themselves.
PARTICLES = ("de la", "de los", "de las", "van der", "van den", "van de", "von der", "de", "del", "della", "di", "da", "dos", "du",
             "van", "von", "zu", "ter", "bin", "ibn")
#: Words that end a name even when they are capitalised, as in headings.
NO_NAMES = ("The", "And", "Of", "In", "On", "At", "To", "For", "With", "From", "Is", "Was", "Has", "Or", "But", "He", "She", "It",
            "Der", "Die", "Das", "Und", "Ist", "Im", "Am", "Mit", "Von", "Zu", "Für", "Er", "Sie", "De", "Del", "Du", "Da", "Di",
            "La", "Le", "Les", "Et", "En", "El", "Los", "Las", "Van", "И", "В", "На",
            # Offices, places and things that are named like people.
            "President", "Minister", "Chairman", "Speaker", "Period", "Station", "Street", "Road", "Park", "Bridge", "Square",
            "University", "College", "School", "Hospital", "Church", "Airport", "County", "City", "Island", "Lake", "River",
            "Hotel", "Museum", "Bank", "Company")

#: Letters and digits that may stand for each other: by script, vowels apart from consonants.
POOLS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäéèêëíîïóôöúùûü", "аеиоуыэюя", "бвгджзклмнпрстфхцчш",
         "αεηιουω", "βγδζθκλμνξπρστφχψ")
HEX = ("0123456789", "abcdef")

#: Between two digits of a phone number.
_GAP = r"[ .()/-]{0,3}"
_DATE = r"(?:\d{4}-\d\d-\d\d|\d\d[./-]\d\d[./-](?:\d{4}(?!\d)|\d\d(?![./-]?\d)))"
_YEAR = r"(?:19|20)\d\d"
_CALLING_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PHONES = (
    rf"(?:\+|00)(?:1(?:{_GAP}\d){{10}}|[2-9](?:{_GAP}\d){{7,14}})",  # international, by its number of digits
    rf"(?!{_DATE})\(?0[1-9](?:{_GAP}\d){{7,9}}",  # with a trunk zero
    rf"(?!{_DATE})(?=\d(?:[ .-]?\d){{8,11}}(?![ .-]?\d))\d{{2,4}}(?:[ .-]\d{{2,4}}){{2,5}}",
    r"(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]?\d{3,4}",
)
_KEY_PREFIX = r"(?:(?:sk|pk|rk|gh[opusr]|github_pat|glpat|xox[a-z]|hf|npm|SG)[-_.]|AKIA|ASIA|AIza|ya29\.|eyJ)"
_SECRETS = (
    r"(?<!\w)(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,}(?!\w)",
    rf"(?<!\w)(?={_KEY_PREFIX})(?=[\w.-]*\d)[\w.-]{{15,}}[\w-]",
    # Long and mixed: both cases, and digits among letters, unlike names in program code.
    r"(?<![\w./@%+-])(?=[A-Za-z0-9][\w+/-]{19})(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])"
    r"(?=[\w+/-]*(?:[A-Za-z]\d+[A-Za-z]|\d[A-Za-z]+\d))(?:(?=[\w+/-]*\d[\w+/-]*\d)|(?![\w+/-]*[a-z]{5}))"
    r"[\w+/-]++={0,2}",
    # Shorter or plainer, but named as a secret.
    r"""(?<=[ :="'])(?=[\w+/-]{12})(?=[\w+/-]*\d)(?=[\w+/-]*[A-Za-z])"""
    r"""(?<=(?i:key|token|secret|password)["']?[ ]?[:=][ ]?["']?)[\w+/-]++={0,2}""",
)
#: Each kind's pattern; where two fit, the first counts. People's names differ by document. Java
#: matches a repeated group by recursion, so groups have a highest number of repeats.
KINDS = {
    "email": r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "identity": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": rf"(?=[+(\d])(?!{_YEAR}(?:[ .-]{_YEAR}){{1,5}}(?!\d))(?<![\w+]|\d[.,])(?:{'|'.join(_PHONES)})(?!\w)",
    "secret": "|".join(_SECRETS),
}
ENTITY = "|".join(KINDS.values())
DIGITS_ONLY = ("card", "identity", "phone")

_SPACE = "[  ]"
_LETTER = r"[\p{L}\p{M}]"
#: One word of a name, such as Brown or O'Brien, without a genitive's 's.
_WORD = (rf"(?!(?:{'|'.join(NO_NAMES)})(?!{_LETTER}))\p{{Lu}}(?:{_LETTER}+|(?=['’]\p{{Lu}}))(?:['’](?!s(?!{_LETTER})){_LETTER}+){{0,5}}")


def _people(given: Names) -> str:
    """Pattern of whole names: all capitalised parts after a title, or a given name and at least one more part."""
    part, particle, title = f"{_WORD}(?:-{_WORD}){{0,5}}", f"(?i:{'|'.join(PARTICLES)})", f"(?:{'|'.join(TITLES)})"
    more = rf"(?:{_SPACE}(?:{particle}|(?:\p{{Lu}}\.){{1,5}})){{0,5}}{_SPACE}{part}"
    after_title = (rf"(?<=(?<!{_LETTER}){title}\.?{_SPACE}(?:{particle}{_SPACE})?)(?!{title}(?!{_LETTER}))"
                   rf"(?:\p{{Lu}}\.{_SPACE}?){{0,5}}{part}(?:{more}){{0,4}}")
    first = any_of([name for names in given for name in names])
    return rf"(?=\p{{Lu}})(?<!{_LETTER})(?:{first}(?:-{part})?(?:{more}){{1,4}}|{after_title})"


def _entities(text: Column, given: Names) -> Column:
    """The pattern of all that is replaced in a text: ENTITY, and wherever they stand, the names of people named in full."""
    runs = F.regexp_extract_all(text, F.lit(_people(given)), F.lit(0))
    words = F.array_distinct(F.flatten(F.transform(runs, lambda run: F.regexp_extract_all(run, F.lit(_WORD), F.lit(0)))))

    def pattern(words: Column) -> Column:
        either = F.array_join(F.array_union(words, F.transform(words, F.upper)), "|")
        known = F.concat(F.lit(rf"{ENTITY}|(?=\p{{Lu}})(?<!{_LETTER})(?:"), either, F.lit(rf")(?!{_LETTER})"))
        return F.when(F.size(words) > 0, known).otherwise(ENTITY)

    return let(words, pattern)


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def _kind(entity: Column, given: Names) -> Column:
    """The kind of an entity by its form alone, without the text around it."""
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    return (F.when(F.contains(entity, F.lit("@")), "email").when(entity.rlike(r"^\d+(\.\d+){3}$"), "address")
            .when(entity.rlike(r"^(?=.*\d).*[A-Za-z]|^\d{20,}$"), "secret").when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "identity")
            .when(entity.rlike(r"^\p{Lu}"), F.when(F.lower(entity).isin(*_moves("", given)), "given").otherwise("surname"))
            .when((digits >= 13) & ~entity.rlike(r"^(\+|00)"), "card").otherwise("phone"))


def _name(entity: Column, given: Names) -> Column:
    """What an entity is called however it is written, with its kind in front."""
    kind = _kind(entity, given)
    digits = F.regexp_replace(entity, r"(?!^\+)\D", "")
    return F.concat(kind, F.lit(":"), F.when(kind.isin(*DIGITS_ONLY), digits).otherwise(F.lower(entity)))


def _moves(key: str, given: Names) -> dict[str, str]:
    """Every given name with another one of its gender and script, each used once."""
    moved = {}
    for names in given:
        if len(names) > 1:
            step = 1 + crc32(f"{key}|{names[0]}".encode()) % (len(names) - 1)
            moved |= {old.lower(): new.lower() for old, new in zip(names, names[step:] + names[:step])}
    return moved


def surrogate_name(name: Column, attempt: Column, key: str, given: Names = GIVEN_NAMES) -> Column:
    """The surrogate's name: each letter and digit gives way to one of its pool, chosen by a keyed digest.

    Top-level domains, country codes, a key's prefix and a card's first digit
    stay, as they say what an entity is. Given names move along their own
    list. Later attempts give other surrogates, and from the eighth on longer
    ones, so that one is free in the end.
    """
    kind, plain = F.substring_index(name, ":", 1), F.regexp_replace(name, "^[a-z]+:", "")
    digest = F.sha2(F.concat_ws("|", F.lit(key), name, attempt.cast("string")), 512)
    number = lambda digest, at, size: F.conv(F.substring(digest, at, F.lit(size)), 16, 10).cast("int")

    def pick(digest: Column, c: Column, i: Column, pools: tuple[str, ...]) -> Column:
        chosen = number(digest, i % 63 * 2 + 1, 4)
        one = lambda pool: F.substring(F.lit(pool), chosen % len(pool) + 1, F.lit(1))
        return reduce(lambda rest, pool: F.when(F.contains(F.lit(pool), c), one(pool)).otherwise(rest), pools, c)

    size = F.length(plain)
    kept = (F.when(kind == "phone", F.regexp_extract(plain, rf"^(?:(?:\+|00){_CALLING_CODE}|0|[178](?=\d{{10}}$))", 0))
            .when(kind == "secret", F.regexp_extract(plain, f"^(?i:{_KEY_PREFIX})", 0)).otherwise(""))
    begin = F.when(kind == "card", 1).otherwise(F.length(kept))
    end = F.when(kind == "email", size - F.length(F.substring_index(plain, ".", -1))).otherwise(size)
    how = F.struct(digest.alias("digest"), begin.alias("begin"), end.alias("end"), plain.rlike("^[0-9a-f]{32,}$").alias("hex"))
    changed = let(how, lambda x: F.array_join(F.transform(_characters(plain), lambda c, i: F.when(
        (i < x["begin"]) | (i >= x["end"]), c).when(x["hex"], pick(x["digest"], c, i, HEX)).otherwise(
        pick(x["digest"], c, i, POOLS))), ""))
    octets = [number(digest, F.lit(1 + 2 * i), 2) for i in range(4)]
    moved = _moves(key, given)
    others = F.map_from_arrays(*[F.split(F.lit(" ".join(names)), " ") for names in (moved.keys(), moved.values())])
    address = F.concat_ws(".", octets[0] % 223 + 1, octets[1], octets[2], octets[3] % 254 + 1)
    longer = F.when((attempt >= 8) & ~kind.isin(*DIGITS_ONLY), F.translate(attempt.cast("string"), "0123456789", "aeioubdgkl"))
    return F.concat(kind, F.lit(":"), F.when(kind == "address", address)
                    .when(kind == "given", F.element_at(others, plain))
                    .otherwise(F.concat(F.coalesce(longer, F.lit("")), changed)))


def _written_like(entity: Column, surrogate: Column) -> Column:
    """Write a surrogate's name with the separators and capitals of the entity that it replaces."""
    kind, plain = F.substring_index(surrogate, ":", 1), F.regexp_replace(surrogate, r"^[a-z]+:\+?", "")
    spaced = F.zip_with(F.split(entity, "[0-9]"), _characters(plain), lambda gap, c: F.concat(gap, F.coalesce(c, F.lit(""))))
    extra = F.length(plain) - F.length(entity)
    cased = F.zip_with(_characters(F.substring(plain, extra + 1, F.length(plain))), _characters(entity), lambda new, old: F.when(
        old != F.lower(old), F.upper(F.coalesce(new, F.lit("")))).otherwise(F.coalesce(new, F.lit(""))))
    return (F.when(kind.isin(*DIGITS_ONLY), F.array_join(spaced, "")).when(kind == "given", F.when(entity == F.upper(entity), F.upper(plain)).otherwise(F.initcap(plain)))
            .when(kind == "address", plain)
            .otherwise(F.concat(F.substring(plain, F.lit(1), extra), F.array_join(cased, ""))))


def settle(names: DataFrame, key: str) -> DataFrame:
    """Number of attempts that each name needs for a surrogate of its own: name, attempt.

    No two names may share a surrogate, and no surrogate may be a name that
    occurs. Of several claims the one with the fewest attempts stands, so each
    turn settles more names.
    """
    names = store(names.where("name not like 'given:%'").distinct().withColumn("attempt", F.lit(0)), "surrogates")
    while True:
        claims = names.withColumn("surrogate", surrogate_name(F.col("name"), F.col("attempt"), key))
        real = names.select(F.col("name").alias("surrogate"), F.lit(-1).alias("attempt"), F.lit("").alias("name"))
        owners = (claims.select("surrogate", "attempt", "name").union(real).groupBy("surrogate")
                  .agg(F.min(F.struct("attempt", "name"))["name"].alias("owner"), F.count("*").alias("n")).where("n > 1"))
        losers = store(claims.join(owners, "surrogate").where("name <> owner").select("name", F.lit(1).alias("more")), "claims")
        if losers.isEmpty():
            return names
        names = store(names.join(losers, "name", "left").select(
            "name", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")), "surrogates")


def replace_personal_data(docs: DataFrame, key: str, given: Names = GIVEN_NAMES,
                          counted: str | None = "n_replaced") -> DataFrame:
    """Replace the personal data in every text; all columns stay.

    A column named by `counted` is added with the number of pieces replaced; None adds none.

    Finds e-mail and network addresses, card, identity and phone numbers,
    secret keys, and people's names. A person is found by a title or a given
    name with all capitalised parts that follow; each part is then replaced
    wherever it stands in the document. Initials stay, and so do given names
    of people whom the document never names in full. An entity has one surrogate in all documents, however it is
    written; different entities have different ones. Only who has `key` can
    compute them again.

    Surrogates are computed where the text is. The few names whose first
    surrogate is taken are looked up by document. Null texts stay null,
    repeated rows are changed alike, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    searched = docs.withColumn("_entities", _entities(text, given))
    found = F.regexp_extract_all(text, F.col("_entities"), F.lit(0))
    mentions = store(searched.select("doc_id", F.explode(found).alias("entity"))
                     .select("doc_id", _name(F.col("entity"), given).alias("name")), "mentions")
    retried = settle(mentions.select("name"), key).where("attempt > 0")
    retries = store(mentions.distinct().join(retried, "name").groupBy(F.col("doc_id").alias("_doc")).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "attempt"))).alias("_attempts")), "retries")

    def replaced(entity: Column, attempts: Column) -> Column:
        return let(_name(entity, given), lambda name: let(
            surrogate_name(name, F.coalesce(F.element_at(attempts, name), F.lit(0)), key, given), lambda s: _written_like(entity, s)))

    marked = searched.withColumn("_found", found).join(retries, searched["doc_id"].eqNullSafe(retries["_doc"]), "left")
    pieces = F.zip_with(F.split("text", F.col("_entities")), F.transform("_found", lambda e: replaced(e, F.col("_attempts"))),
                        lambda between, new: F.concat(between, F.coalesce(new, F.lit(""))))
    text = F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    count = [F.size("_found").cast("bigint").alias(counted)] if counted else []
    return marked.select(*[text.alias(c) if c == "text" else searched[c] for c in docs.columns], *count)
