"""Stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_only_similar_texts_are_dropped(spark):
    """Ids that are null or repeated don't make documents duplicates."""
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(1000)}" for _ in range(50)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (None, texts[4]), (9, texts[4]),
            (8, texts[4]), (1, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (8, texts[4]), (1, texts[5])]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, wanted))


def made_up_documents(spark, folder: str) -> list[tuple]:
    """Documents in two made-up languages, with null and repeated ids and columns that stages use inside; and their labels."""
    rng = random.Random(9)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet", "sit"], "fil": ["xyzzy", "qwrtz", "vbnnm", "pfkkl", "zzyx"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) + str(rng.randrange(90)) * (rng.random() < 0.3) for _ in range(60))
    rows = [(None if i % 4 == 0 else i // 3, text(lang), lang, f"s{i % 5}", None, "kept", i)
            for i in range(200) for lang in [("aa", "fil")[i % 2]]]
    rows.append((None, 'password = "Zk8vQ2mX9pL4" ' + text("aa"), "aa", "only", None, "kept", 200))  # an invented credential
    columns = "doc_id long, text string, lang string, source string, n_chars long, language string, live_spans long"
    spark.createDataFrame(rows, columns).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows


def test_stages_tell_documents_apart_without_their_ids(spark, tmp_path):
    rows = {r[-1]: r for r in made_up_documents(spark, str(tmp_path))}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert len(found) > (50 if name == "quality" else 150) and len({r.live_spans for r in found}) == len(found), name
        for r in found:
            own = rows[r.live_spans]
            assert (r.doc_id, r.lang, r.source, r.language) == (own[0], own[2], own[3], "kept"), name
            assert r.text == own[1] if name != "secrets" or r.live_spans != 200 else "Zk8vQ2mX9pL4" not in r.text
        if name == "secrets":
            assert 200 in {r.live_spans for r in found}


def test_whole_run(spark, tmp_path):
    made_up_documents(spark, str(tmp_path))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    places = sorted((p.sequence_id * 2048 + p.offset, p.length) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_report_counts_what_each_stage_drops(spark, tmp_path, monkeypatch):
    """With simple stages in place of some: one drops texts by a word, one renames the languages."""
    rows = made_up_documents(spark, str(tmp_path))
    stages = dict(corpus_pipeline.STAGES)
    stages["quality"] = lambda spark, docs, folder: docs.where("text not like '%dolor5%'")
    stages["language"] = lambda spark, docs, folder: docs.withColumn("lang", F.lit("xx"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
    report = corpus_pipeline.corpus_report(spark, str(tmp_path)).collect()
    wanted = {}
    for _, text, lang, source, *_ in rows:
        total = wanted.setdefault((source, lang), [0, 0])
        total[0] += 1
        total[1] += "dolor5" in text
    assert len(report) == 5 * len(wanted) and sum(n for _, n in wanted.values()) > 0
    for r in report:
        total, dropped = wanted[r.source, r.lang]
        assert (r.documents, r.dropped, r.remaining) == (total, dropped * (r.stage == "quality"), total - dropped), r
    assert [r.stage for r in report[:5]] == ["quality", "language", "near_duplicates", "secrets", "packing"]
