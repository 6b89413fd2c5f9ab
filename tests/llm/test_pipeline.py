"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_decode_back(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    columns = spark.read.parquet(f"{tables}/documents.parquet").columns
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
    result = corpus_pipeline.run(spark, tables)
    assert result.count() > 0 and result.filter("not decodes_back").count() == 0


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, count: int, kind: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(kind) for _ in range(draw.randrange(3, 9))) for _ in range(count))


def test_a_repeated_passage_stays_in_its_first_place(spark, tmp_path):
    passage = _words(1, 60)
    rows = [(number, f"{_words(number + 10, 40)} {passage} {_words(number + 50, 40)}", "en", "a", 1) for number in range(5, 0, -1)]
    rows += [(9, passage, "en", "a", 1), (7, None, "en", "a", 1), (8, "clean words stay", None, None, 1)]
    found = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, DOCUMENTS), str(tmp_path)).collect()}
    assert [doc for doc, text in sorted(found.items()) if passage in text] == [1]
    assert sorted(found) == [1, 2, 3, 4, 5, 8] and found[8] == "clean words stay"
    assert all(_words(number + 10, 40) in found[number] for number in range(1, 6))


def test_better_texts_are_taken_more_often(spark, tmp_path):
    # Made-up texts: good ones of plain words, bad ones full of symbols; two sources of equal size, so that one is cut.
    rows = [(number, _words(number, 50) if number % 2 else _words(number, 50, "#$%!XYZ"), "en", "ab"[number // 200], 1) for number in range(400)]
    rows += [(900, None, "en", "a", 1)]
    spark.createDataFrame([(number, number % 2) for number in range(0, 400, 3)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("score", F.lit("kept"))
    mixed = corpus_pipeline.mix_by_source(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.filter("score = 'kept'").count() == mixed.count()
    taken = Counter(row.doc_id % 2 for row in mixed.filter("source = 'b'").collect())
    assert taken[1] > 1.5 * taken[0]


def test_stages_take_odd_rows_and_empty_tables(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    odd = [(1, None, None, None, None), (1, None, None, None, None), (None, "", "en", "a", 0), (None, _words(1, 80), "en", "a", 1), (2, _words(2, 80), None, None, None), (2, _words(2, 80), None, None, None)]
    for rows in ([], odd):
        docs = spark.createDataFrame(rows, DOCUMENTS)
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, tables).count() <= 3 * len(rows)
