"""Credentials in texts, told apart by who else uses them.

Assignments to secret-like names, cloud access keys and long hexadecimal
strings are found by their form.  Long random-looking strings are candidates
besides: their hashes are counted over the whole corpus by distinct repository
and distinct owner, copies of one text once.  A string that many owners and many
repositories hold is a copied example; any other looks live and is reported as
well, since a live key may reach a few places with the text around it.

Everything runs in Spark SQL functions.  Nulls count as empty texts; a null
owner or repository counts as one of its own; texts without finds keep a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.llm.spans import digest_text, find, labelled

KINDS = ("assign", "access", "hex")

NAME = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGN = f"{NAME}({VALUE}+)"
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Random-looking strings: 24 characters or more with digits and both cases.
OPAQUE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])"
          r"[A-Za-z0-9+/_=-]{24,}+")

MASK = "[secret]"


def fixed_form(text: Column) -> Column:
    """Spans of the three kinds found by their form, by position and then kind."""
    assigned = F.filter(find(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    found = (assigned, find(text, ACCESS), find(text, HEX))
    spans = F.concat(*[labelled(s, i, kind) for i, (kind, s) in enumerate(zip(KINDS, found))])
    return by_position(spans)


def by_position(spans: Column) -> Column:
    """Order spans by start, then by the order of their kinds."""
    moved = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("at"), s["order"].alias("then"),
                                                               s.alias("span"))))
    return F.transform(moved, lambda m: m["span"])


def credentials(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "source",
                keep: tuple[str, ...] = ("doc_id",), min_owners: int = 5, min_repositories: int = 10) -> DataFrame:
    """One row per document: ``keep``, ``fixed`` spans, and ``live`` and copied (``examples``) random-looking strings.

    A value is copied when at least ``min_owners`` and ``min_repositories`` use it;
    ``n_copied`` of the fixed spans hold such a value.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spans = docs.select(*keep, F.col(owner).alias("_owner"), F.col(repository).alias("_repo"),
                        body.alias("_text")).select(
        *keep, F.monotonically_increasing_id().alias("_row"), "_owner", "_repo", F.xxhash64("_text").alias("_text_hash"),
        fixed_form(F.col("_text")).alias("fixed"), labelled(find(F.col("_text"), OPAQUE), 3, "opaque").alias("loose"))
    found = stored(spans, "credentials")
    span = F.col("_s")
    value = F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 1)).otherwise(span["value"])
    mentions = (found.select("_row", "_owner", "_repo", "_text_hash", F.explode(F.concat("fixed", "loose")).alias("_s"))
                     .select("_row", "_owner", "_repo", "_text_hash", span.alias("span"), F.xxhash64(value).alias("hash")))
    # Copies of a text meet before the shuffle and count for one of their owners.
    uses = (mentions.groupBy("hash", "_text_hash").agg(F.min(F.struct("_owner", "_repo")).alias("_use"))
                    .groupBy("hash").agg(F.count_distinct(F.struct("_use._owner")).alias("owners"),
                                         F.count_distinct("_use").alias("repositories")))
    judged = mentions.join(stored(uses, "credential-owners"), "hash").select(
        "_row", "span", ((F.col("owners") >= min_owners) & (F.col("repositories") >= min_repositories)).alias("copied"))
    opaque = F.col("span")["kind"] == "opaque"
    per_text = judged.groupBy("_row").agg(
        F.collect_list(F.when(opaque & ~F.col("copied"), F.col("span"))).alias("live"),
        F.collect_list(F.when(opaque & F.col("copied"), F.col("span"))).alias("examples"),
        F.sum(F.when(~opaque & F.col("copied"), 1).otherwise(0)).alias("n_copied"))
    # A random-looking string inside a span found by its form is that span's.
    none = F.slice(F.col("fixed"), 1, 0)

    def apart(spans: str) -> Column:
        return F.coalesce(F.filter(spans, lambda s: ~F.exists(
            F.col("fixed"), lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))), none)

    return found.join(per_text, "_row", "left").select(
        *keep, "fixed", apart("live").alias("live"), apart("examples").alias("examples"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def report(found: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and digests of the spans of :func:`credentials`."""
    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(*keep, *[count(kind) for kind in KINDS],
                        F.sha2(digest_text(F.col("fixed")), 256).alias("base_sha256"),
                        digest_text(by_position(F.concat("fixed", "live"))).alias("spans"),
                        F.size("live").cast("long").alias("n_live"),
                        F.size("examples").cast("long").alias("n_examples"), "n_copied")


def masked(text: Column, live: Column) -> Column:
    """The text with values found by their form, and the ``live`` strings, replaced by a mask."""
    plain = F.regexp_replace(text, F.lit(f"({NAME}){VALUE}{{6,}}+"), F.lit(f"$1{MASK}"))
    plain = F.regexp_replace(F.regexp_replace(plain, ACCESS, MASK), HEX, MASK)
    return F.aggregate(live, plain, lambda t, s: F.replace(t, s["value"], F.lit(MASK)))
