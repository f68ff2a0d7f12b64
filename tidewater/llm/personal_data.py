"""Personal data in texts: fixed patterns, extended by contexts learned from the corpus.

E-mail addresses, IPv4 addresses, payment card numbers and international phone
numbers are found by their form.  These finds are the seeds of a bootstrap.
The last one, two and three words before an identifier are its lexical patterns;
patterns and the identifiers seen behind them form a bipartite graph.  Spark
scores the graph in rounds:

* a pattern's score is the believed share of its uses, that is of all places
  where the phrase stands in the texts, with identifiers or without;
* an identifier without a fixed form (a national phone number, a card number
  that fails its check digit, an address without a domain suffix) is believed
  once a pattern of high score introduces it.

Identifiers believed in one round count for the patterns of the next, so the
search spreads to phrases that no seed follows; it ends with the first round
that adds no identifier.

Identifiers believed at the end are personal data too, wherever they occur.
Everything runs in Spark SQL functions.  Nulls count as empty texts; texts
without finds keep a row with zeros; repeated rows are reported each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, stored
from tidewater.llm.spans import digest_text, find, labelled

KINDS = ("email", "ip", "card", "phone")

# Possessive runs that start only where a run starts keep the search linear on
# long runs; \G lets a match begin right behind the previous one.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Identifier-like strings without a fixed form: long digit groups, and
#: addresses without a domain suffix.
NUMBER = r"(?<![A-Za-z0-9+.-])[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![A-Za-z0-9])"
ADDRESS = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?![A-Za-z0-9@-]|\.[A-Za-z0-9-])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fixed_form(text: Column) -> Column:
    """Spans of the four kinds found by their form, by kind and then position."""
    cards = F.filter(find(text, CARD, r"[0-9](?:[\x20-]?[0-9]){15}"), lambda s: (
        F.length(_digits(s["value"])).between(16, 19) & F.call_function("luhn_check", _digits(s["value"]))))
    phones = F.filter(find(text, PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15))
    ips = F.filter(find(text, IP), lambda s: F.regexp_like(s["value"], F.lit(IP_PARTS)))
    found = (find(text, EMAIL, "@"), ips, cards, phones)
    return F.concat(*[labelled(spans, i, kind) for i, (kind, spans) in enumerate(zip(KINDS, found))])


def loose_form(text: Column) -> Column:
    """Identifier-like strings that only their context can confirm."""
    numbers = find(text, NUMBER)
    long = F.filter(numbers, lambda s: (F.length(_digits(s["value"])) >= 16) & ~(
        F.regexp_like(s["value"], F.lit(rf"^{CARD}$")) & F.call_function("luhn_check", _digits(s["value"]))))
    short = F.filter(numbers, lambda s: F.length(_digits(s["value"])) <= 15)
    return F.concat(labelled(find(text, ADDRESS, "@"), 0, "email"), labelled(long, 2, "card"),
                    labelled(short, 3, "phone"))


def _mentions(df: DataFrame, column: str) -> DataFrame:
    """One row per span with the identifier's bare form and the words before it."""
    span = F.col("_s")
    return df.select("_row", F.explode(column).alias("_s")).select(
        "_row", span.alias("span"), span["kind"].alias("kind"),
        F.regexp_extract_all(F.lower(span["before"]), F.lit(WORD), F.lit(0)).alias("words"),
        F.lower(F.regexp_replace(span["value"], r"[^\p{L}\p{N}@]", "")).alias("identifier"))


def _phrases(last: Column, second: Column, third: Column) -> Column:
    """The phrases of one, two and three words that end with ``last``; null where words are missing."""
    space = F.lit(" ")
    return F.array(last, F.concat(second, space, last), F.concat(third, space, second, space, last))


def _introductions(found: DataFrame) -> DataFrame:
    """How often each pattern introduces each identifier: the edges of the graph."""
    def edges(column: str, seed: bool) -> DataFrame:
        last = [F.get("words", F.size("words") - i) for i in (1, 2, 3)]
        return (_mentions(found, column).select("kind", "identifier", F.explode(_phrases(*last)).alias("pattern"))
                .filter("pattern IS NOT NULL").groupBy("kind", "pattern", "identifier")
                .agg(F.count("*").alias("n")).withColumn("seed", F.lit(seed)))

    return edges("fixed", True).unionByName(edges("loose", False))


def _uses(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of ``patterns`` stands in ``texts``, the column ``_text``."""
    listed = F.regexp_extract_all(F.lower("_text"), F.lit(WORD), F.lit(0))
    # One small row per word, so a long text never becomes one large row of phrases.
    words = texts.select(listed.alias("words")).select(F.explode(F.transform("words", lambda word, i: F.struct(
        word.alias("a"), F.get("words", i - 1).alias("b"), F.get("words", i - 2).alias("c")))).alias("w"))
    ending = patterns.select("pattern", F.substring_index("pattern", " ", -1).alias("last"))
    # Few words end a pattern; only these are compared as phrases.
    return (words.select("w.*").join(ending, F.col("a") == F.col("last"))
                 .filter(F.array_contains(_phrases(F.col("a"), F.col("b"), F.col("c")), F.col("pattern")))
                 .groupBy("pattern").agg(F.count("*").alias("uses")))


def learned_identifiers(found: DataFrame, texts: DataFrame, min_support: int = 3, min_score: float = 0.5) -> DataFrame:
    """Identifiers ``(kind, identifier)`` confirmed by the phrases they share with seeds or with one another.

    A pattern is trusted once ``min_support`` different identifiers behind it are
    believed and make up ``min_score`` of its uses; what it introduces is believed then.
    """
    edges = stored(_introductions(found), "identifier-graph")
    # Patterns with fewer identifiers can never count, which leaves out nearly all phrases.
    common = edges.groupBy("kind", "pattern").agg(
        F.count_distinct("identifier").alias("support"), F.sum("n").alias("introduced")).filter(
        F.col("support") >= min_support)
    common = stored(common.drop("support"), "identifier-patterns")
    uses = _uses(texts, common.select("pattern").distinct())
    # A phrase glued to its identifier, as in "tel:030", is no run of words of its own.
    weighed = common.join(uses, "pattern", "left").select(
        "kind", "pattern", F.greatest("introduced", "uses").alias("uses"))
    graph = stored(edges.join(weighed, ["kind", "pattern"]), "identifier-links")

    known, before = graph.select("kind", "identifier").limit(0), 0
    while True:
        believed = graph.join(known.withColumn("known", F.lit(True)), ["kind", "identifier"], "left").withColumn(
            "believed", F.col("seed") | F.col("known").isNotNull())
        trusted = (believed.groupBy("kind", "pattern")
                           .agg(F.count_distinct(F.when(F.col("believed"), F.col("identifier"))).alias("support"),
                                (F.sum(F.when(F.col("believed"), F.col("n"))) / F.max("uses")).alias("score"))
                           .filter((F.col("support") >= min_support) & (F.col("score") >= min_score)))
        known = stored(graph.filter("NOT seed").join(trusted, ["kind", "pattern"], "left_semi")
                            .select("kind", "identifier").distinct(), "identifiers-believed")
        count = known.count()
        if count <= before:
            return known
        before = count


def personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``keep``, ``fixed`` spans by form and ``learned`` spans by context.

    Both are arrays of ``(order, kind, start, end, value, before)``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(*keep, body.alias("_text"))
    found = stored(texts.select(
        *keep, F.monotonically_increasing_id().alias("_row"),
        fixed_form(F.col("_text")).alias("fixed"), loose_form(F.col("_text")).alias("loose")), "identifiers")
    known = learned_identifiers(found, texts)
    learned = (_mentions(found, "loose").join(known, ["kind", "identifier"], "left_semi")
               .groupBy("_row").agg(F.collect_list("span").alias("learned")))
    # A span that overlaps one found by its form adds nothing.
    new = F.filter(F.col("learned"), lambda s: ~F.exists(
        F.col("fixed"), lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    none = F.slice(F.col("fixed"), 1, 0)
    return found.drop("loose").join(learned, "_row", "left").select(
        *keep, "fixed", F.when(F.col("learned").isNull(), none).otherwise(new).alias("learned"))


def report(found: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and digests of the spans of :func:`personal_data`."""
    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.concat("fixed", "learned"))
    return found.select(*keep, *[count(kind) for kind in KINDS],
                        F.sha2(digest_text(F.col("fixed")), 256).alias("base_sha256"),
                        digest_text(every).alias("spans"),
                        F.size("learned").cast("long").alias("n_learned"))
