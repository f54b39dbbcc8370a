"""The corpus pipeline keeps clean documents and removes the others, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_and_drop_only_what_they_look_for(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert 0.5 * before < kept.count() < before, name
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.where("size(input_ids) = 0").count() <= 1
    assert 0.6 * before < tokens.count() < before


def write_tables(spark, root, texts, toxic, items):
    """Tables of made-up documents, of which those in ``toxic`` carry that label and the others do not."""
    docs = [(i, text, "en", "made up", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts if i < 1000], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_each_stage_removes_exactly_its_planted_documents(spark, scratch):
    rand = random.Random(9)
    words = [a + b + c for a in "bcdfghklmn" for b in ("ado", "eli", "imu", "oka", "uro") for c in ("", "s", "ra", "ti")]
    prose = lambda n: rand.choices(words, k=n)
    texts = {i: prose(80) for i in range(240)}
    for i in range(0, 240, 4):
        texts[i][5] = texts[i][40] = "zork"  # an invented toxic word
    passage, long = prose(14), prose(2000)
    texts |= {1000: [*prose(30), "zork", *prose(20), "zork"], 1001: texts[1], 1002: [*prose(30), *passage, *prose(30)],
              1003: long, 1004: [*long, "other"], 1005: prose(50), 1006: [*prose(30), *passage[:9], *prose(30)]}
    texts = {i: " ".join(t) for i, t in texts.items()} | {1007: "  ".join(texts[2]), 1008: None, 1009: ""}
    write_tables(spark, scratch, texts, set(range(0, 240, 4)), [(1, " ".join(passage)), (2, None)])
    docs, gone = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch).checkpoint()
        ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}
        gone[name], docs = ids(docs) - ids(kept), kept
    assert gone == {"toxicity": {*range(0, 240, 4), 1000}, "exact_dedup": {1001, 2, 1009}, "near_dedup": {1004},
                    "decontamination": {1002}}


def test_empty_tables_pass_through(spark, scratch):
    write_tables(spark, scratch, {}, set(), [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
