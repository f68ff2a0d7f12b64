"""The corpus pipeline's stages on stored and odd documents."""

import re

import corpus_pipeline


def stages(spark, docs, base_dir):
    out = [docs]
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, out[-1], base_dir)
        out.append(result.cache())
    return out


def test_stages_act_on_stored_documents(spark, sf001):
    docs, good, distinct, masked, mixed, tokens = stages(spark, spark.read.parquet(f"{sf001}/documents.parquet"), sf001)
    assert good.columns == distinct.columns == masked.columns == mixed.columns == docs.columns
    sizes = [x.count() for x in (docs, good, distinct, masked, mixed, tokens)]
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] < sizes[4] == sizes[5]
    assert distinct.filter("text RLIKE 'token = .[0-9a-f]{24}'").count() > 0
    assert masked.filter("text RLIKE '(?<![0-9a-f])[0-9a-f]{24}'").count() == 0
    assert mixed.join(masked, masked.columns, "left_anti").count() == 0


def test_stages_take_odd_documents(spark, sf001, odd_documents, no_documents):
    assert stages(spark, no_documents, sf001)[-1].count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_documents, sf001).columns == odd_documents.columns
    assert corpus_pipeline.encode_texts(spark, odd_documents, sf001).count() == odd_documents.count()


def test_missing_and_repeated_ids(spark, sf001):
    """Rows are told apart by contents.  The texts, keys included, are made up."""
    stored = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").join(
        spark.read.parquet(f"{sf001}/labels.parquet").filter("quality = 1 AND toxic = 0"), "doc_id")
        .filter("lang = 'en' AND n_chars > 900").orderBy("doc_id").limit(40).collect()]
    good, other, copied = stored[0], stored[1], stored[2]
    short, key = "too short", stored[3] + " token = 0123456789abcdef01234567"
    rows = [(5, good), (5, other), (3, copied), (5, copied), (None, copied), (7, good), (7, good), (None, short),
            (8, short), (8, stored[4]), (None, key), (None, None)]
    rows += [(100 + i, text) for i, text in enumerate(stored[5:])]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")

    def texts(df):
        return [r["text"] for r in df.collect()]

    left = texts(corpus_pipeline.keep_good_text(spark, docs, sf001))
    assert short not in left and None not in left and {good, other, copied, stored[4], key} <= {*left}
    distinct = texts(corpus_pipeline.drop_near_duplicates(spark, docs, sf001))
    assert all(distinct.count(t) == 1 for t in (good, other, copied, short, stored[4], key))
    hidden = texts(corpus_pipeline.mask_credentials(spark, docs, sf001))
    assert len(hidden) == len(rows) and not any("0123456789abcdef" in (t or "") for t in hidden)
    mixed = texts(corpus_pipeline.mix_sources(spark, docs, sf001))
    assert {t for _, t in rows if t} == {*mixed}


def test_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 0


def test_quality_moves_no_documents(spark, sf001, capsys):
    """However many documents are dropped, only numbers are shuffled to find them."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        good = corpus_pipeline.keep_good_text(spark, spark.read.parquet(f"{sf001}/documents.parquet"), sf001)
        good.explain(mode="formatted")
    finally:
        spark.conf.set(name, before)
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any(re.search(r"\b(_document|_key|text)#", columns) for columns in shuffled)
