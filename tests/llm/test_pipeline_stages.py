"""What each filtering stage of the corpus pipeline keeps.  All texts are made up for these tests."""

import random

import corpus_pipeline


def test_stages_drop_copies_and_leaks_only(spark, tmp_path):
    rng = random.Random(3)

    def prose(n):
        return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]

    first, second, item = prose(120), prose(80), prose(20)
    texts = {
        1: " ".join(first), 2: " ".join(second), 3: " ".join(first), 4: " ".join([*first[:-1], "changed"]),
        5: " ".join([*prose(30), *item, *prose(30)]), 6: None, 7: "", 8: "short text", 9: " ".join(prose(60)),
    }
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], "doc_id bigint, text string, lang string, source string")

    def kept(stage, rows):
        found = stage(spark, rows, str(tmp_path))
        assert found.columns == docs.columns
        return {r.doc_id for r in found.collect()}

    assert kept(corpus_pipeline.drop_copies, docs) == {2, 3, 4, 5, 7, 8, 9}
    assert kept(corpus_pipeline.drop_near_copies, docs) == {1, 2, 5, 6, 7, 8, 9}
    assert kept(corpus_pipeline.drop_benchmark_leaks, docs) == {1, 2, 3, 4, 6, 7, 8, 9}
    assert kept(corpus_pipeline.drop_copies, docs.limit(0)) == set()


def test_texts_are_encoded_in_small_batches(spark):
    docs = spark.createDataFrame([(1, "made up text"), (2, None)], "doc_id bigint, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")  # written already, so no later reader sets the size of its batches
    assert {r.doc_id: r.n_tokens for r in encoded.collect()} == {1: 3, 2: 0}
    assert "MapInArrow" not in encoded._jdf.queryExecution().toString()
