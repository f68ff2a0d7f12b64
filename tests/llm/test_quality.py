"""Quality rules against plain Python counts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
              len(covered))
    return (*counts, len(words) < 50 or 100 * len(covered) > 50 * len(words))


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    rows = quality.quality(docs).collect()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                r["base_failed"]) == plain_counts(texts[r["doc_id"]]), r
        assert not (r["base_failed"] and r["kept"])
    return rows


def test_counts_of_stored_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_counts_of_odd_documents(odd_documents, no_documents):
    assert len(check(odd_documents)) == odd_documents.count()
    assert check(no_documents) == []


def test_verdict_follows_labels(spark, sf001):
    """Documents labelled good that pass the plain rules are kept, and most bad ones are not."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality.quality(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id")
    kept = {r["quality"]: r["share"] for r in judged.filter("NOT base_failed").groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99
    assert kept[0] < 0.3


def test_copied_junk_does_not_become_the_usual_text(spark, sf001):
    """Good documents stay when copies of one made-up junk text hold a third of the rows."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang = 'en'").select("doc_id", "text", "lang")
    good = docs.join(spark.read.parquet(f"{sf001}/labels.parquet").filter("quality = 1"), "doc_id").select(docs.columns)
    junk = " ".join(f"WORD{i} SHOUTED{i}!!" for i in range(200))
    copies = spark.range(docs.count() // 2).select((-1 - F.col("id")).alias("doc_id"), F.lit(junk).alias("text"),
                                                   F.lit("en").alias("lang"))
    judged = quality.quality(docs.unionByName(copies)).filter("NOT base_failed").cache()
    assert judged.filter("doc_id < 0 AND kept").count() == 0
    kept = judged.join(good, "doc_id").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert kept > 0.99


def test_texts_without_common_words_are_dropped(spark, sf001):
    """Made-up gibberish in plain letters fails in every language, also in a rare one."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    rare = docs.filter("lang = 'es'").limit(40).select(
        (F.col("doc_id") + 1_000_000).alias("doc_id"), F.translate("text", "aeiou", "àèìòù").alias("text"),
        F.lit("rare").alias("lang"))
    draw = random.Random(5)
    text = " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(4, 9))) for _ in range(300))
    made = spark.createDataFrame([(-1 - i, text, lang) for i, lang in enumerate(("en", "fr", "de", "es", "rare"))],
                                 docs.schema)
    judged = quality.quality(docs.unionByName(rare).unionByName(made))
    assert judged.filter("doc_id < 0 AND kept").count() == 0


def test_very_long_text(spark):
    """A made-up text of two million words of which one window comes again, and nothing else."""
    text = " ".join(map(str, range(2_000_000))) + " 5 6 7"
    row = quality.word_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(
        "n_words", "n_repeat_words").first()
    assert tuple(row) == (2_000_003, 6)


def plain_distance(p, q):
    """Jensen-Shannon distance of two histograms."""
    def share(a, b):
        return a * math.log2(2 * a / (a + b)) if a else 0

    return math.sqrt(max(sum(share(a, b) + share(b, a) for a, b in zip(p, q)) / 2, 0))


def test_distances_and_verdicts(spark, sf001):
    """Recompute distances to the language's average, and the verdict, in plain Python."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang = 'en'")
    rows, texts = quality.quality(docs).collect(), {r["doc_id"]: r["text"] for r in docs.collect()}
    passed = {texts[r["doc_id"]] for r in rows if not r["base_failed"]}
    holding = Counter(w for t in set(texts.values()) if len(words := re.findall(r"[^ \t-\r]+", t)) >= 100
                      for w in set(words) if all(c.isalpha() for c in w))
    common = [w for w, _ in sorted(holding.items(), key=lambda x: (-x[1], x[0]))[:64]]

    def histograms(text):
        words = re.findall(r"[^ \t-\r]+", text)
        counts = Counter(words)
        marks = sum(not re.search(r"[^\W_]", w) for w in words)
        known = [counts[w] for w in common]
        chars = "".join(words)
        classes = [len("".join(re.findall(c, chars))) for c in (r"[#*$%&|<>]", *quality.CLASSES)]
        both = [*classes, max(len(chars) - sum(classes), 0)], [len(words) - marks - sum(known), marks, *known]
        return [[n / max(sum(h), 1) for n in h] for h in both]

    usual = [[sum(column) / len(passed) for column in zip(*h)] for h in zip(*map(histograms, passed))]
    none = [1.0] + [0.0] * 65
    for r in rows:
        distances = [plain_distance(*pair) for pair in zip(histograms(texts[r["doc_id"]]), usual)]
        assert math.isclose(r["class_distance"], distances[0], abs_tol=1e-6)
        assert math.isclose(r["word_distance"], distances[1], abs_tol=1e-6)
        strays = (r["n_words"] >= 50 and distances[0] > 0.3) or (
            r["n_words"] >= 100 and distances[1] > 0.9 * plain_distance(none, usual[1]))
        assert r["kept"] == (not r["base_failed"] and not strays)


def test_js_distance(spark):
    row = spark.range(1).select(quality.js_distance(
        F.array(F.lit(0.5), F.lit(0.5), F.lit(0.0)), F.array(F.lit(0.5), F.lit(0.0), F.lit(0.5))).alias("d")).first()
    assert math.isclose(row["d"], math.sqrt(0.5))
