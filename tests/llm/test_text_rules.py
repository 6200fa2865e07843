import re
from math import log2, sqrt

from pyspark.sql import functions as F

from cardsentry.llm import text_rules


def plain_measures(text):
    """Word, symbol and repetition counts of one text."""
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    places = {}
    for at in range(len(words) - 4):
        places.setdefault(tuple(words[at:at + 5]), []).append(at)
    repeated = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_plain_counts(frame, spark, odd_texts, sf001):
    more = [(100, "a b c d e f a b c d e g\na b c d e\n \na b c d e"), (101, "x " * 12), (102, "#a |b| <c>\n\n#a |b| <c>"),
            (103, "a b c d a b c d a"), (104, "one\ntwo\r\none\n\x0b\n")]
    docs = frame(odd_texts + more).withColumn("lang", F.lit(None))
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    for table in (docs, given):
        texts = {r.doc_id: r.text for r in table.collect()}
        judged = text_rules.judge_quality(table).collect()
        assert {r.doc_id: tuple(r[1:6]) for r in judged} == {d: plain_measures(t) for d, t in texts.items()}
        for r in judged:
            assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
            assert not (r.kept and r.base_failed)


def test_distance_is_jensen_shannon(spark):
    counts, reference = [3.0, 0.0, 1.0], [1.0, 1.0, 2.0]
    p, q = [x / 4 for x in counts], [x / 4 for x in reference]
    half = lambda a, b: sum(x * log2(2 * x / (x + y)) for x, y in zip(a, b) if x)
    table = spark.createDataFrame([(counts,), ([0.0] * 3,), ([1.0, 1.0, 2.0],)], "counts array<double>")
    found = [r[0] for r in table.select(text_rules.distance(F.col("counts"), reference)).collect()]
    assert abs(found[0] - sqrt((half(p, q) + half(q, p)) / 2)) < 1e-9 and found[2] < 1e-6


def test_good_prose_stays_and_junk_goes(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = text_rules.judge_quality(spark.read.parquet(f"{sf01}/documents.parquet")).where("not base_failed")
    kept = judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    shares = {r.quality: r.kept for r in kept}
    assert shares[1] > 0.97 and shares[0] < 0.5


def test_languages_without_a_word_list(spark):
    """Plain Russian prose stays beside English; strings of symbols labelled as Russian go. All texts are made up."""
    russian = "старый мост стоит над тихой рекой, и утром по нему идут люди из соседней деревни на рынок."
    english = "the old bridge stands over the river, and in the morning people from the village walk to the market."
    junk = "## || 12 $$ %% 99 {{ }} ~~ 77 ^^ @@ && 31 !! ;; 55 == ++"
    rows = [(i, f"Глава {i}. {russian}", "ru-RU") for i in range(20)] + [(50, junk, "ru"), (51, junk, None)]
    rows += [(100 + i, f"Chapter {i}. {english}", "en") for i in range(20)]
    for chosen in (rows, [r for r in rows if r[2] != "en"]):
        judged = text_rules.judge_quality(spark.createDataFrame(chosen, "doc_id bigint, text string, lang string"))
        kept = {r.doc_id for r in judged.where("kept").collect()}
        assert {r[0] for r in chosen if r[0] not in (50, 51)} <= kept and 50 not in kept


def test_empty_table(frame):
    assert text_rules.judge_quality(frame([]).withColumn("lang", F.lit("en"))).count() == 0
