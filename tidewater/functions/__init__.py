"""Column functions: tokenizers, term matching and date parsing."""

from tidewater.functions.dates import parse_article_date
from tidewater.functions.text import (
    CZECH_INITIALS,
    ascii_words,
    initial,
    initial_letters,
    long_words,
    strip_non_ascii,
    term_count,
    term_pattern,
    word_char_count,
    word_count,
    words,
    ws_token_count,
    ws_tokens,
)

__all__ = [
    "CZECH_INITIALS",
    "ascii_words",
    "initial",
    "initial_letters",
    "long_words",
    "parse_article_date",
    "strip_non_ascii",
    "term_count",
    "term_pattern",
    "word_char_count",
    "word_count",
    "words",
    "ws_token_count",
    "ws_tokens",
]
