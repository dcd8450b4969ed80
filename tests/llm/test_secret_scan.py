"""Random keys are found behind a name or prefix."""

from __future__ import annotations

from pyspark.sql import functions as F

from thermocast.llm.secret_scan import listed, secret_spans


def test_prefix_does_not_hide_a_random_key(spark):
    # all keys here are made up for the test
    texts = ["key-q7x2m9vk4tz8b1nw5rj3hc6yd0pgf2sa", "KEY=9F3A07C2E8B14D6A5F0C7E29B3D8164AF27C05BE",
             "aB3/xK9+Qz7LmW2/pT5vRn8Y/cJ4hGd6S", "docs/internationalization2/words-in-a-path",
             "id-123e4567-e89b-12d3-a456-426614174000", "some_long_function_name_v2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["s"] for r in secret_spans(docs).select("doc_id", listed(F.col("spans")).alias("s")).collect()}
    assert [got[i] for i in range(6)] == [*[f"entropy:0:{len(t)}" for t in texts[:3]], "", "", ""]
