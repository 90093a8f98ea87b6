"""Documents without any text, as whole tables and as single batches; all rows are made up for the test."""

from __future__ import annotations

import pytest

from atelier.llm import quality_rules

LABELS = [(i, i % 2) for i in range(20)]


@pytest.mark.parametrize("texts", [[None] * 4, [""] * 4, [None, "", None, " "]])
def test_blank_texts_are_judged(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int")
    judged = quality_rules.judge_documents(documents, labels).collect()
    assert len(judged) == 4 and all(r["n_words"] == r["n_dup_lines"] == 0 and r["base_failed"] and not r["kept"] for r in judged)
    assert quality_rules.keep_good_documents(documents, labels).count() == 0
