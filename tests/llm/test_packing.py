"""Texts that are compressed for a shuffle come back unchanged."""

from __future__ import annotations

from marketlake.llm.texts import _MOST_GROWTH, packed, unpacked


def test_packed_texts_come_back_and_grow_by_a_bounded_factor(spark):
    texts = ["", "a", "çay ☕ \0\n", "one two three " * 20, "a" * 1_000_000]  # made up for the test
    rows = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    small = rows.select("text", packed(rows.text.cast("binary")).alias("small"))
    found = small.select("text", "small", unpacked("small").alias("back")).collect()
    assert {row.back for row in found} == set(texts)
    assert all(row.back == (row.text or "") and len(row.small) * _MOST_GROWTH >= len(row.back.encode()) for row in found)
