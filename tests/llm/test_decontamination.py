"""Documents with benchmark items are removed row by row."""

from __future__ import annotations

from scorehouse.llm.decontamination import remove_leaks


def test_rows_without_or_with_equal_ids_are_judged_by_their_text(spark):
    # Made-up item and documents.
    item = "which of these four rivers flows through the largest number of countries"
    rows = [(None, f"before {item} after", "a"), (None, "nothing of the kind here", "b"), (5, item, "c"), (5, "the clean row with the same id", "d"), (6, None, "e"), (7, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.item_id for r in remove_leaks(docs, items).collect()) == ["b", "d", "e", "f"]
    assert remove_leaks(docs.limit(0), items).count() == 0
