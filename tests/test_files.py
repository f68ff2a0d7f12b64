"""Round trips of the file writers: corpus export, JSON articles and count lines."""

import glob
import os

from tidewater.operators import articles as art
from tidewater.sources import export_corpus, read_articles_json, write_articles_json, write_counts

ROWS = [
    (3, "Třetí", "text tři\n", 1, ["Sport"], "2022-01-01T00:30:00+01:00", 5, "https://x.test/3"),
    (1, "První \"titul\"", "řádek\n\nodstavec\n", 0, [], "NULL", None, "https://x.test/1"),
    (2, "Druhý", "", 2, ["A", "A"], None, 100, "https://x.test/2"),
]
SCHEMA = ("article_id long, title string, text string, img_count int, categories array<string>, "
          "date string, comments_num int, link string")


def test_corpus_export_concatenates_in_order(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    out = os.path.join(scratch, "corpus")
    export_corpus(art.corpus_records(df), out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    written = "".join(open(p, encoding="utf-8").read() for p in parts)
    expected = "".join(f'"{r[1]}"\n{r[2]}\n\n\n' for r in sorted(ROWS))
    assert written == expected


def test_json_articles_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = os.path.join(scratch, "json")
    write_articles_json(df, out)
    back = read_articles_json(spark, out, schema=SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    raw = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(out, "part-*")))
    assert "Třetí" in raw


def test_count_lines(spark, scratch):
    df = spark.createDataFrame([("a", 3), ("č", 1)], "initial string, n long")
    out = os.path.join(scratch, "counts")
    write_counts(df, out, "initial")
    got = sorted(r["value"] for r in spark.read.text(out).collect())
    assert got == ["a: 3", "č: 1"]


def test_delimited_and_csv_readers_strip_a_byte_order_mark(spark, scratch):
    from tidewater.sources import read_csv, read_delimited
    with open(os.path.join(scratch, "items.txt"), "w", encoding="utf-8-sig") as f:
        f.write("1|Tïtle, with comma|x\n2|B|y\n")
    with open(os.path.join(scratch, "h.csv"), "w", encoding="utf-8-sig") as f:
        f.write("No,Name,Price\n1,A,2.5\n")
    rows = read_delimited(spark, os.path.join(scratch, "items.txt"), "movie_id int, title string", "|").collect()
    assert [tuple(r) for r in rows] == [(1, "Tïtle, with comma"), (2, "B")]
    df = read_csv(spark, os.path.join(scratch, "h.csv"))
    assert df.columns == ["No", "Name", "Price"] and tuple(df.first()) == (1, "A", 2.5)
