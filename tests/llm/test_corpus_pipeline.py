"""Pipeline stages on small documents made up here."""

import corpus_pipeline


def test_unlike_documents_stay_whatever_their_ids(spark):
    likes = ["the same words in every copy of this text", "an entirely different story about ships and harbours",
             "numbers rise while prices fall across northern markets", "seven violins were tuned before the evening concert began"]
    rows = [(None, likes[1]), (5, likes[2]), (5, likes[3]), (None, likes[0]), (9, likes[0]), (7, likes[0]), (7, likes[0])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {(None, likes[1]), (5, likes[2]), (5, likes[3]), (7, likes[0])}
    assert kept.count() == 4
