"""Quality rules: plain counts, and divergence from the usual text of a language.

A document fails the plain rules when it is short or repeats itself.  The others
are compared with their language: the histogram of their character classes and
that of the language's most common words are held against the average histogram
of the language, by Jensen-Shannon distance (0: equal, 1: disjoint).  The average
is over documents that pass the plain rules, each distinct text counted once.
Each comparison has a least number of words, since histograms of short texts
stray by chance.  Common words are those of letters only that most documents hold.  How far a text without any of
them lies from the average depends on the language, so the limit is a share of
that distance.

Texts are read three times, to count their copies, to find the common words, and
to measure them; they are never shuffled or stored, only counts are.  Languages
held by less than one document in 10,000 are compared as one.

Everything runs in Spark SQL functions.  Null and blank texts have no words and
fail; documents without a language are compared with each other.  Distances are
null in a language where no document passes the plain rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, let, stored

SYMBOLS = r"[#*$%&|<>]+"
#: Character classes of the histogram, besides symbols; the rest of the words' characters, plain
#: lower-case letters for the most part, is the last class.
CLASSES = ("[A-Z]+", "[0-9]+", r"[^\x00-\x7F]+", r"""[.,;:!?'"()-]+""")

#: A word without letters and digits, such as the bars of a table.
MARK = r"(?<![^\x20\x09-\x0D])[^\p{L}\p{M}\p{N}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"
#: Texts and languages with more than this share of the documents are told apart; there are few of them.
SHARE = 1e-4


def _chars_of(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def words_of(text: Column) -> Column:
    """The words of a text that is not null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def with_repeated_windows(df: DataFrame, words: str, name: str, window: int = 3) -> DataFrame:
    """Count the words inside windows of ``window`` words that occur twice or more in the text.

    The windows' hashes are sorted beside their positions, so equal ones are
    neighbours.
    """
    hashed = let(F.col(words), lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.struct(
        F.xxhash64(*[F.get(w, i + k) for k in range(window)]).alias("hash"), i.alias("at"))))
    none = F.array().cast("array<struct<hash:bigint,at:int>>")
    sorted_windows = df.withColumn("_windows", F.sort_array(F.when(F.size(words) > window, hashed).otherwise(none)))
    equal = F.array_compact(F.zip_with("_windows", F.slice("_windows", F.lit(2), F.size("_windows")),
                                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))))
    starts = F.sort_array(F.array_distinct(F.flatten(equal)))
    covered = let(starts, lambda s: F.aggregate(
        F.transform(s, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - p, F.lit(window)))),
        F.lit(0), lambda a, b: a + b))
    return sorted_windows.withColumn(name, covered.cast("long")).drop("_windows")


def word_rules(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Add ``words`` and the plain counts; ``base_failed`` marks short and repetitive texts."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD)))
    counted = (docs.withColumn(text, F.coalesce(text, F.lit("")))
                   .withColumn("words", words_of(F.col(text)))
                   .withColumns({
                       "n_words": F.size("words").cast("long"),
                       "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
                       "n_symbols": _chars_of(F.col(text), SYMBOLS).cast("long"),
                       "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")}))
    return with_repeated_windows(counted, "words", "n_repeat_words").withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))


def reference_rows(measured: DataFrame) -> DataFrame:
    """``_row`` of the documents that show a language's usual text.

    They pass the plain rules, and copies of one text count once, so that a text
    copied very often does not become the usual one.
    """
    return (measured.filter("NOT base_failed").groupBy("_language", "_text_hash")
                    .agg(F.min("_row").alias("_row")).select("_row"))


def frequent(values: DataFrame, share: float = SHARE) -> DataFrame:
    """Values (one column) with more than ``share`` of all rows, fewer than one over ``share``, and their ``count``."""
    total = values.agg((F.count("*") * share).alias("_least"))  # One row.
    return (values.groupBy(*values.columns).count().crossJoin(F.broadcast(total))
                  .filter("count > _least").drop("_least"))


def common_words(docs: DataFrame, text: str, min_words: int, count: int = 64) -> dict[str, list[str]]:
    """The ``count`` words of letters that most texts of each ``_language`` hold, most common first.

    Texts of fewer than ``min_words`` words are left out.  A text that many
    documents copy counts once.
    """
    hashed = docs.withColumn("_text_hash", F.xxhash64(text))
    copied = frequent(hashed.select("_text_hash")).filter("count > 1")
    words = words_of(F.coalesce(text, F.lit("")))
    held = (hashed.join(F.broadcast(copied), "_text_hash", "left")
                  .select("_language", (1 / F.coalesce("count", F.lit(1))).alias("_weight"), words.alias("_words"))
                  .filter(F.size("_words") >= min_words)
                  .select("_language", "_weight", F.explode(F.array_distinct("_words")).alias("word")))
    # Rounded, since sums of fractions depend on their order.
    counted = (held.groupBy("_language", "word").agg(F.round(F.sum("_weight"), 3).alias("texts"))
                   .filter(F.col("word").rlike(r"^[\p{L}\p{M}]+$")))
    order = Window.partitionBy("_language").orderBy(F.desc("texts"), "word")
    top: dict[str, list[str]] = {}
    for row in counted.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count).orderBy(
            "_language", "place").collect():
        top.setdefault(row["_language"], []).append(row["word"])
    return top


def _shares(counts: Column) -> Column:
    return let(F.aggregate(counts, F.lit(0), lambda a, b: a + b),
               lambda total: F.transform(counts, lambda n: n / F.greatest(total, F.lit(1))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares."""
    def part(x: Column, both: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / both)).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: part(a, a + b) + part(b, a + b))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def quality(docs: DataFrame, text: str = "text", language: str = "lang", keep: tuple[str, ...] = ("doc_id",),
            max_class_distance: float = 0.3, min_class_words: int = 50,
            max_word_share: float = 0.9, min_word_words: int = 100) -> DataFrame:
    """One row per document: ``keep``, the plain counts, both distances and ``kept``.

    ``max_word_share`` times the distance of a text without common words is the
    limit of ``word_distance``.  The columns of ``keep`` are stored once with the
    counts, and never shuffled.
    """
    named = docs.select(*keep, text, F.coalesce(language, F.lit("")).alias("_language"))
    languages = [r["_language"] for r in frequent(named.select("_language")).collect()]
    named = named.withColumn("_language", F.when(F.col("_language").isin(languages), F.col("_language")).otherwise(""))
    common = common_words(named, text, min_word_words)
    every = sorted({word for words in common.values() for word in words})
    # One row for each of the frequent languages.
    lists = docs.sparkSession.createDataFrame(list(common.items()), "_language string, _common array<string>")

    def word_counts(words: Column) -> Column:
        """Other words, words without letters and digits, then each common word of the language."""
        known = F.filter(words, lambda w: w.isin(every)) if every else F.slice(words, 1, 0)
        each = let(known, lambda k: F.transform(
            F.coalesce("_common", F.array().cast("array<string>")), lambda w: F.size(k) - F.size(F.array_remove(k, w))))
        marks = F.regexp_count(text, F.lit(MARK))
        return let(marks, lambda m: let(each, lambda e: F.concat(
            F.array(F.col("n_words").cast("int") - m - F.aggregate(e, F.lit(0), lambda a, b: a + b), m), e)))

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    measured = stored(
        word_rules(named.join(F.broadcast(lists), "_language", "left"), text)
        .select(*keep, F.monotonically_increasing_id().alias("_row"), "_language", *counts,
                F.xxhash64(text).alias("_text_hash"),
                F.array(F.col("n_symbols").cast("int"), *[_chars_of(F.col(text), c) for c in CLASSES]).alias("_classes"),
                word_counts(F.col("words")).alias("_words")), "quality")
    reference = stored(reference_rows(measured), "quality-reference")
    left = F.col("word_chars").cast("int") - F.aggregate("_classes", F.lit(0), lambda a, b: a + b)
    shares = measured.select(*keep, "_row", "_language", *counts,
                             _shares(F.concat("_classes", F.array(F.greatest(left, F.lit(0))))).alias("_classes"),
                             _shares(F.col("_words")).alias("_words"))
    sizes = {"_classes": len(CLASSES) + 2, "_words": max(map(len, common.values()), default=0) + 2}
    usual = (shares.join(reference, "_row", "left_semi").groupBy("_language").agg(*[
        F.array(*[F.coalesce(F.avg(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)]).alias(f"_usual{name}")
        for name, size in sizes.items()]))
    no_common = F.transform("_usual_words", lambda _, i: F.when(i == 0, 1.0).otherwise(0.0))
    usual = usual.withColumn("_word_limit", max_word_share * js_distance(no_common, F.col("_usual_words")))
    judged = shares.join(F.broadcast(usual), "_language", "left").withColumns({
        "class_distance": js_distance(F.col("_classes"), F.col("_usual_classes")),
        "word_distance": js_distance(F.col("_words"), F.col("_usual_words"))})
    strays = (((F.col("n_words") >= min_class_words) & (F.col("class_distance") > max_class_distance))
              | ((F.col("n_words") >= min_word_words) & (F.col("word_distance") > F.col("_word_limit"))))
    return judged.select(*keep, *counts, "class_distance", "word_distance",
                         (~F.col("base_failed") & ~F.coalesce(strays, F.lit(False))).alias("kept"))
