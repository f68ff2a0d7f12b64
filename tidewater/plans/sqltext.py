"""Shared pieces of the SQL (DuckDB dialect) that states what some jobs return.

The SQL is an independent statement of a job's result, used to check the
Spark job on small tables; it is not how the job runs.
"""

from __future__ import annotations

from tidewater.functions.text import WHITESPACE_CLASS, WORD_CLASS

# Full lowercase mapping: DuckDB maps U+0130 to a plain 'i', while Unicode's
# full mapping (which Spark and Python apply) gives 'i' plus U+0307.
def lower(expr: str) -> str:
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def words(expr: str) -> str:
    """List of words of the lowercased text."""
    return f"regexp_extract_all({lower(expr)}, '[{WORD_CLASS}]+')"


def ws_tokens(expr: str) -> str:
    return f"regexp_extract_all({expr}, '[^{WHITESPACE_CLASS}]+')"


def n_words(expr: str) -> str:
    return f"coalesce(len({words(expr)}), 0)"


def term_mentions(expr: str, regex: str) -> str:
    """Whole-word matches of ``regex``: matches are replaced by a marker word and the
    marker is counted among the words, so a match glued to a word char does not count."""
    marked = f"regexp_replace({lower(expr)}, '{regex}', 'qqzzmatchzzqq', 'g')"
    return (f"coalesce(len(list_filter(regexp_extract_all({marked}, '[{WORD_CLASS}]+'), "
            f"lambda w: w = 'qqzzmatchzzqq')), 0)")


def published(expr: str = "date") -> str:
    """The UTC instant of an article date string, as a naive UTC timestamp."""
    s = f"trim({expr})"
    s = rf"regexp_replace({s}, '^(\d{{4}}-\d{{2}}-\d{{2}})[ ]+(\d)', '\1T\2')"
    s = rf"regexp_replace({s}, '\s*CEST$', '+02:00')"
    s = rf"regexp_replace({s}, '\s*CET$', '+01:00')"
    s = rf"regexp_replace({s}, '[zZ]$', '+00:00')"
    s = rf"regexp_replace({s}, '(T[0-9:.]+[+-]\d{{2}})(\d{{2}})$', '\1:\2')"
    s = rf"regexp_replace({s}, '(T\d{{2}}:\d{{2}})([+-]\d{{2}}:\d{{2}})?$', '\1:00\2')"
    s = rf"CASE WHEN regexp_matches({s}, '[+-]\d{{2}}:\d{{2}}$') THEN {s} ELSE {s} || '+00:00' END"
    return (f"(try_strptime({s}, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) "
            f"AT TIME ZONE 'UTC')")


PARSED_ARTICLES = f"parsed AS (SELECT *, {published('date')} AS published FROM articles)"
DEDUP_ARTICLES = ("dedup AS (SELECT * FROM articles "
                  "QUALIFY row_number() OVER (PARTITION BY title ORDER BY article_id) = 1)")
PARSED_DEDUP = f"parsed_dedup AS (SELECT *, {published('date')} AS published FROM dedup)"
