import random

import corpus_pipeline

# Columns named like the results of some stage.
CLASHES = {"score": "concat('s', doc_id)", "size": "doc_id + 1", "n_words": "'many'", "Kept": "doc_id % 3 = 0", "target": "-doc_id", "times": "cast(null as int)"}


def test_pipeline_keeps_columns_and_encodes_every_row_kept(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("*", *(f"{value} AS {name}" for name, value in CLASHES.items())).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small).cache()
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= 3 * docs.count()
        assert kept.exceptAll(docs.crossJoin(spark.range(3)).select(docs.columns)).isEmpty()  # every value as it came
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).count() == docs.count()


def test_stages_drop_planted_copies_and_passages(spark, tmp_path):
    prose = lambda seed: " ".join(f"w{n}" for n in random.Random(seed).choices(range(400), k=60))
    passage = "the quick answer to this made up question is forty two of course"
    rows = [(i, prose(i), "s") for i in range(20)] + [(100 + i, prose(i).upper(), "s") for i in range(5)] + [(3, prose(3), "s"), (None, prose(30), None)]
    docs = spark.createDataFrame([*rows, (200, f"{prose(9)} {passage} {prose(4)}", "s"), (201, None, "s"), (202, "", "s")], "doc_id long, text string, source string")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert ids == [-1, *range(20), 200, 201]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in clean.collect()) == [i for i in ids if i != 200]
