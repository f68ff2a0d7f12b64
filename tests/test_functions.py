"""Tokenizers, term matching, initials and date parsing on hand-made strings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (ascii_words, initial_letters, parse_article_date, term_count, word_char_count,
                                 word_count, words, ws_token_count, ws_tokens)


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr("t").alias("r")).first()["r"]


def test_words_keep_letters_digits_underscore(spark):
    got = one(spark, "Ahoj Světe don't m² a_b 3d über", words)
    assert got == ["ahoj", "světe", "don", "t", "m²", "a_b", "3d", "über"]


def test_combining_accent_splits_a_word(spark):
    # 'e' followed by U+0301 (a combining mark is not a letter)
    assert one(spark, "café x", words) == ["cafe", "x"]


def test_word_count_and_chars(spark):
    assert one(spark, "Abc, de! f", word_count) == 3
    assert one(spark, "Abc, de! f", word_char_count) == 6
    assert one(spark, None, word_count) == 0
    assert one(spark, "", word_count) == 0


def test_ws_tokens_unicode_space(spark):
    text = "Word word, a b\tc d\u001ce  "
    assert one(spark, text, ws_tokens) == ["Word", "word,", "a", "b", "c", "d", "e"]
    assert one(spark, text, ws_token_count) == 7
    assert one(spark, None, ws_token_count) == 0


def test_ascii_words_delete_other_characters(spark):
    assert one(spark, "Don't über  M² 3d\tok", ascii_words) == ["dont", "ber", "m", "d", "ok"]


@pytest.mark.parametrize("text,expected", [
    ("covid19 Covid-19 (covid-19)", 3),
    ("covid-190 xcovid19 covid19x", 0),
    ("covid19covid19", 0),
    (None, 0),
])
def test_term_count_whole_words(spark, text, expected):
    assert one(spark, text, lambda c: term_count(c, "covid-?19", regex=True)) == expected


def test_term_count_escapes_plain_terms(spark):
    assert one(spark, "vakcína vakcínami Vakcína.", lambda c: term_count(c, "vakcína")) == 2


def test_initials(spark):
    got = one(spark, "Ahoj čau 3d über ſ ı Ďas žena x_y", initial_letters)
    assert got == ["a", "č", "ď", "ž", "x"]


@pytest.mark.parametrize("text,expected", [
    ("2020-04-09T08:38:27+02:00", dt.datetime(2020, 4, 9, 6, 38, 27)),
    ("2021-03-04T10:11:12+01", dt.datetime(2021, 3, 4, 9, 11, 12)),
    ("2019-04-09T13:44:30Z", dt.datetime(2019, 4, 9, 13, 44, 30)),
    ("2021-11-21T18:25CET", dt.datetime(2021, 11, 21, 17, 25)),
    ("2021-07-21T18:25CEST", dt.datetime(2021, 7, 21, 16, 25)),
    ("2023-01-05 14:43:48", dt.datetime(2023, 1, 5, 14, 43, 48)),
    ("2022-01-01T00:30:00+01:00", dt.datetime(2021, 12, 31, 23, 30)),
    ("NULL", None),
    (None, None),
    ("yesterday", None),
])
def test_parse_article_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string").select(
        F.date_format(parse_article_date("d"), "yyyy-MM-dd HH:mm:ss").alias("r"))
    got = df.first()["r"]
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None)


def test_first_rows_by_unique_order(spark):
    from tidewater.operators.articles import first_rows
    df = spark.createDataFrame([(i, f"t{i}") for i in [5, 3, 9, 1, 7]], "article_id long, title string")
    assert sorted(r["article_id"] for r in first_rows(df, "article_id", 3).collect()) == [1, 3, 5]
    assert first_rows(df, "article_id", 10).count() == 5


@pytest.mark.parametrize("text,expected", [
    ("2022-03-01T10:00:00-0500", "2022-03-01 15:00:00"),
    ("2022-03-01T10:00+0100", "2022-03-01 09:00:00"),
    ("2022-03-01T10:00:00.5", "2022-03-01 10:00:00"),
    ("  2022-03-01 10:00:00Z ", "2022-03-01 10:00:00"),
])
def test_parse_more_offsets(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string").select(
        F.date_format(parse_article_date("d"), "yyyy-MM-dd HH:mm:ss").alias("r"))
    assert df.first()["r"] == expected
