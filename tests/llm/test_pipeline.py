import random

import corpus_pipeline

WORDS = {  # documents are made of these in random order
    "en": "the old harbour lies behind hills and few ships call there in winter number came last year with wool salt iron for people who wait on shore".split(),
    "de": "der alte hafen liegt hinter den hügeln und im winter legen dort nur wenige schiffe an letzten jahr kam wolle salz eisen für leute am ufer".split(),
}


def test_stages_keep_clean_documents(spark, workdir):
    quiz = "which river flows past the old harbour and turns the mill wheels of the three villages below"
    rng = random.Random(3)
    long = lambda lang: " ".join(rng.choice(WORDS[lang]) for _ in range(120))
    rows = [(k, long(("en", "de")[k % 2]), ("en", "de")[k % 2]) for k in range(40)]
    rows += [(100, None, "en"), (101, "", None), (102, "12 34 + 5", "en"), (103, rows[0][1].upper(), "en"), (104, "a page that asks " + quiz, "en")]
    folder = f"{workdir}/tables"
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, quiz)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) <= set(range(40)) and len(found) >= 39
    assert all(found[i].text == t for i, t, _ in rows if i in found)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).collect() == []
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, folder).collect()} == {r[0] for r in rows} - {104}
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()} == {r[0] for r in rows} - {100, 101, 102}


def test_line_stage_keeps_rows_without_id(spark, workdir):
    text = "a line that is long enough to be cut"
    rows = [(1, text, len(text)), (2, text, len(text)), (None, text, len(text)), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    kept = [tuple(r) for r in corpus_pipeline.cut_repeated_lines(spark, docs, workdir).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[2:]], key=str)
