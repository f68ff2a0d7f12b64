"""Column functions for words, tokens and term matches.

All of them are native Spark expressions (regular expressions run in the JVM
inside whole-stage code generation); none needs a Python worker.

Three tokenizations are used across the library:

* ``words``: maximal runs of Unicode letters, digits and underscore in the
  lowercased text (``don't`` gives ``don`` and ``t``; ``m²``, ``a_b`` and
  accented words stay whole).
* ``ws_tokens``: pieces between white space, keeping case and punctuation;
  white space is every character with the Unicode White_Space property plus the
  information separators U+001C to U+001F.
* ``ascii_words``: lowercase, delete all but ASCII letters and ASCII white
  space, split on white space (``don't`` gives ``dont``, ``über`` gives ``ber``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a word.
WORD_CLASS = r"\p{L}\p{N}_"
WORD_RE = rf"[{WORD_CLASS}]+"
NON_WORD_RE = rf"[^{WORD_CLASS}]"

# Unicode White_Space characters, plus U+001C..U+001F (file, group, record and
# unit separators), written with \x{...} escapes that Java and RE2 both accept.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS_TOKEN_RE = rf"[^{WHITESPACE_CLASS}]+"

# The same characters as a literal string, for character mapping and trimming,
# which are much cheaper than a regular expression with a large class.
WHITESPACE_CODEPOINTS = [*range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680,
                         *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# ASCII white space as Java's \s defines it: space, \t, \n, \x0B, \f, \r.
ASCII_SPACE_CLASS = r"\x{09}-\x{0D}\x{20}"

# The 41 initial letters counted by the letter statistics: a to z and the
# accented letters of the Czech alphabet, precomposed.
CZECH_INITIALS = list("abcdefghijklmnopqrstuvwxyz") + list("áčďéěíňóřšťúůýž")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c: Column | str) -> Column:
    """Array of words of the lowercased text; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_RE), 0)


def word_count(c: Column | str) -> Column:
    """Number of words; 0 for NULL or empty text."""
    return F.coalesce(F.regexp_count(F.lower(_col(c)), F.lit(WORD_RE)), F.lit(0)).cast("long")


def word_char_count(c: Column | str) -> Column:
    """Total length, in code points, of all words of the lowercased text.

    Words are maximal runs of word characters, so this is simply the number of
    word characters, with no need to split the text.
    """
    return F.coalesce(
        F.length(F.regexp_replace(F.lower(_col(c)), NON_WORD_RE, "")), F.lit(0)
    ).cast("long")


def long_word_re(min_len: int) -> str:
    """Pattern of words with at least ``min_len`` characters.

    Matching is leftmost and greedy, so a match always spans a whole run of word
    characters, and runs shorter than ``min_len`` never match.
    """
    return rf"[{WORD_CLASS}]{{{int(min_len)},}}"


def long_words(c: Column | str, min_len: int) -> Column:
    """Words of at least ``min_len`` code points."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(long_word_re(min_len)), 0)


def long_word_count(c: Column | str, min_len: int) -> Column:
    """Number of words of at least ``min_len`` code points; 0 for NULL text."""
    return F.coalesce(F.regexp_count(F.lower(_col(c)), F.lit(long_word_re(min_len))), F.lit(0)).cast("long")


def long_word_chars(c: Column | str, min_len: int) -> Column:
    """Total length of the words of at least ``min_len`` code points; 0 for NULL text."""
    return F.coalesce(F.length(F.array_join(long_words(c, min_len), "")), F.lit(0)).cast("long")


def spaces_only(c: Column | str) -> Column:
    """Every white-space character mapped to a plain space."""
    return F.translate(_col(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))


def trim_ws(c: Column | str) -> Column:
    """Remove white space (as defined above) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def ws_tokens(c: Column | str) -> Column:
    """Array of white-space separated tokens, case and punctuation kept; NULL for NULL."""
    return F.array_remove(F.split(spaces_only(c), " "), "")


def ws_token_count(c: Column | str) -> Column:
    """Number of white-space separated tokens; 0 for NULL text."""
    return F.when(_col(c).isNull(), F.lit(0)).otherwise(F.size(ws_tokens(c))).cast("long")


def ascii_words(c: Column | str) -> Column:
    """Lowercase, keep only ASCII letters and white space, split, drop empties."""
    kept = F.regexp_replace(F.lower(_col(c)), rf"[^a-z{ASCII_SPACE_CLASS}]+", "")
    return F.array_remove(F.split(kept, rf"[{ASCII_SPACE_CLASS}]+"), "")


def term_pattern(term: str, regex: bool = False) -> str:
    """Whole-word pattern for ``term``: no word character just before or after."""
    body = term if regex else re.escape(term)
    return rf"(?<![{WORD_CLASS}])(?:{body})(?![{WORD_CLASS}])"


def term_count(c: Column | str, term: str, regex: bool = False) -> Column:
    """Non-overlapping whole-word matches of ``term`` in the lowercased text."""
    return F.coalesce(
        F.regexp_count(F.lower(_col(c)), F.lit(term_pattern(term, regex))), F.lit(0)
    ).cast("long")


def initial_letters(c: Column | str, alphabet: list[str] | None = None) -> Column:
    """First letters of the words of the lowercased text that are in ``alphabet``.

    A word's first character is a word character with no word character before
    it, so one pattern finds the initials without splitting the text into words.
    """
    letters = "".join(alphabet or CZECH_INITIALS)
    pattern = rf"(?<![{WORD_CLASS}])[{letters}]"
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0)


def initial(word: Column | str, alphabet: list[str] | None = None) -> Column:
    """The first character of a word when it is in ``alphabet``, else NULL."""
    first = F.substring(_col(word), 1, 1)
    return F.when(first.isin(alphabet or CZECH_INITIALS), first)


def strip_non_ascii(c: Column | str) -> Column:
    """Remove every character outside ASCII."""
    return F.regexp_replace(_col(c), r"[^\x{00}-\x{7F}]", "")
