"""Quality rules: repeated text, and character and word histograms unlike those of any known language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.columns import WHITE_SPACE, fill, let, parts
from cardsentry.llm.storage import store

WINDOW = 5
#: Classes of characters, besides all others.
CLASSES = ("[a-z]", "[A-Z]", "[0-9]", r"[.,\n]", r"[!-+\-/:-@\[-`{-~]", r"[\x20\x09\x0B-\x0D]")
#: A language tag's code, such as pt in pt-BR; so there are at most 26 ** 2 + 26 ** 3 codes.
LANGUAGE_CODE = "^([A-Za-z]{2,3})(?![A-Za-z])"
#: Frequent function words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with"),
    "de": ("der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "nicht"),
    "fr": ("de", "la", "le", "les", "et", "des", "en", "un", "que", "pour"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "las", "una"),
}
WORDS = tuple(sorted({w for words in COMMON_WORDS.values() for w in words}))


def repeated_words(words: Column) -> Column:
    """Number of words inside WINDOW-word windows that occur twice or more in the text."""
    hashes = F.when(F.size(words) < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))

    def covered(starts: Column) -> Column:
        """Words under windows with ascending starts: each adds the words up to the next start."""
        following = F.concat(F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), fill([1 << 30]))
        return F.aggregate(F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(WINDOW))),
                           F.lit(0).cast("bigint"), lambda total, n: total + n)

    def twice(ordered: Column) -> Column:
        same = lambda e, k: F.coalesce(F.get(ordered, k)["h"] == e["h"], F.lit(False))
        hits = F.filter(ordered, lambda e, k: F.when(k > 0, same(e, k - 1)).otherwise(False) | same(e, k + 1))
        return let(F.array_sort(F.transform(hits, lambda e: e["i"])), covered)

    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint"))
               .otherwise(let(placed(h), twice)))


def _word_counts(words: Column) -> Column:
    """How often each of WORDS occurs, and all other words."""
    known = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(*WORDS)), "  "), F.lit(" "))
    count = lambda text, w: (F.length(text) - F.length(F.replace(text, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
    counts = let(known, lambda text: F.array(*[count(text, w) for w in WORDS]))
    return let(counts, lambda c: F.concat(c, F.array(F.size(words) - F.aggregate(c, F.lit(0.0), lambda a, b: a + b))))


def measure(docs: DataFrame) -> DataFrame:
    """Counts that the rules judge, for every document's whole text: one row per row of docs."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)
    measured = (docs.select("doc_id", F.lower(F.regexp_extract(F.col("lang").cast("string"), LANGUAGE_CODE, 1)).alias("lang"), text.alias("text"))
                .withColumn("words", parts(F.col("text"), WHITE_SPACE + "+"))
                .select("doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
                        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                        repeated_words(F.col("words")).alias("n_repeat_words"),
                        F.array(*[F.regexp_count("text", F.lit(c)).cast("double") for c in CLASSES],
                                F.length("text").cast("double")).alias("characters"),
                        _word_counts(F.col("words")).alias("common")))
    others = F.aggregate(F.slice("characters", 1, len(CLASSES)), F.element_at("characters", -1), lambda a, b: a - b)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("characters", F.concat(F.slice("characters", 1, len(CLASSES)), F.array(others)))
            .withColumn("base_failed", failed))


def language_references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """The summed histograms of documents that pass the plain rules, for each language with a list of common words."""
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"{name}{i}")
            for name, size in (("characters", len(CLASSES) + 1), ("common", len(WORDS) + 1)) for i in range(size)]
    rows = measured.where(~F.col("base_failed") & F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(*sums).collect()
    return [(list(row[1:len(CLASSES) + 2]), list(row[len(CLASSES) + 2:])) for row in rows]


def other_references(measured: DataFrame) -> DataFrame:
    """lang and `shares`: the character histogram of each language without a list of common words."""
    usable = ~F.col("base_failed") & F.col("lang").rlike("^[a-z]") & ~F.col("lang").isin(*COMMON_WORDS)
    sums = F.array(*[F.sum(F.get("characters", F.lit(i))) for i in range(len(CLASSES) + 1)])
    whole = F.aggregate("sums", F.lit(0.0), lambda a, b: a + b)
    return measured.where(usable).groupBy("lang").agg(sums.alias("sums")).select(
        "lang", let(whole, lambda n: F.transform("sums", lambda c: c / n)).alias("shares"))


def distance_from_shares(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance of a histogram from shares that sum to 1; null if those are."""
    total = F.greatest(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), F.lit(1.0))

    def term(p: Column, q: Column) -> Column:
        one = lambda a: F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(0.0)
        return one(p) + one(q)

    terms = let(total, lambda t: F.zip_with(counts, shares, lambda c, q: term(c / t, q)))
    summed = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.when(summed.isNotNull(), F.sqrt(F.greatest(summed / 2, F.lit(0.0))))


def distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of two histograms: 0 for equal shares, 1 for nothing in common."""
    whole = sum(reference) or 1.0
    return distance_from_shares(counts, fill([r / whole for r in reference]))


def _with_distances(measured: DataFrame, references: list[tuple[list[float], list[float]]], others: DataFrame) -> DataFrame:
    """Add the distances from the most similar of `references`, and from the text's own language in `others`.

    A distance is null where there is nothing to compare with.
    """
    nearest = [F.least(*[distance(F.col(name), r[at]) for r in references], F.lit(1.0)) if references
               else F.lit(None).cast("double") for at, name in enumerate(("characters", "common"))]
    return (measured.join(F.broadcast(others), "lang", "left")  # one row for each language code
            .withColumns({"known_distance": nearest[0], "word_distance": nearest[1],
                          "own_distance": distance_from_shares(F.col("characters"), F.col("shares"))}).drop("shares"))


def judge_quality(docs: DataFrame, max_characters: float = 0.16, max_words: float = 0.5, min_words: int = 50) -> DataFrame:
    """Judge every document by plain counts, then by its distance from known languages.

    docs: doc_id, text, lang; other columns are ignored. A text fails the plain
    rules (`base_failed`) with fewer than 10 words or with over a fifth of its
    words in repeated windows. Others are kept if they resemble the reference
    of some language with a list of common words in both histograms, or that of
    the language in `lang` in their characters, if it has no such list. The
    references are summed over the documents themselves, and then again over
    those that resemble the first sums. Word histograms of texts under
    `min_words` words say little and aren't judged.

    Null and empty texts have no words and fail, a null or unknown language
    only keeps a text out of the references, repeated rows are judged each for
    themselves, and without any reference every text that passes the plain
    rules is kept. The distances of such texts are 0.
    """
    measured = store(measure(docs), "text-measures")
    found = _with_distances(measured, language_references(measured), other_references(measured))
    known = language_references(found.where(F.col("known_distance") <= max_characters))
    judged = _with_distances(measured, known, other_references(found.where(F.col("own_distance") <= max_characters)))
    in_known = (F.col("known_distance") <= max_characters) & (
        (F.col("n_words") < min_words) | (F.col("word_distance") <= max_words))
    nearest = F.least("known_distance", "own_distance")
    alike = nearest.isNull() | F.coalesce(in_known, F.lit(False)) | F.coalesce(
        F.col("own_distance") <= max_characters, F.lit(False))
    return (judged.withColumn("kept", ~F.col("base_failed") & alike)
            .withColumn("character_distance", F.coalesce(nearest, F.lit(0.0)))
            .withColumn("word_distance", F.coalesce("word_distance", F.lit(0.0)))
            .drop("characters", "common", "lang", "known_distance", "own_distance"))
