"""The repeat and similarity operators against direct versions on small rows made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.block_dedup import remove_repeats
from marketlake.llm.components import connected_components
from marketlake.llm.passage_dedup import crowded_anchors, remove_passages
from marketlake.llm.shingle_join import join_similar
from marketlake.llm.suffix_array import repeated_windows, sorted_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, size string, found string"


def made_up_texts(seed: int, count: int = 60) -> list[tuple]:
    """Random texts that copy stretches of each other, with nulls, empty texts, copies and odd white space."""
    draw = random.Random(seed)
    words = ["ab", "Cd", "é", "漢字", "x", "yy", "#", "zebra", " ", "q1"]
    texts: list[str | None] = [None, "", " \t\n", "one", "one two three", "ONE two three"]
    while len(texts) < count:
        text = [draw.choice(words) + str(draw.randrange(40)) for _ in range(draw.randrange(1, 80))]
        source = (draw.choice(texts) or "").split(" ")
        start = draw.randrange(len(source))
        text[len(text) // 2 :] = source[start : start + draw.randrange(60)]
        if draw.random() < 0.3:
            text = [*source]
            text[draw.randrange(len(text))] = "edit"
        texts.append(draw.choice([" ", " ", "\n"]).join(text))
    return [(number * 3 - 20, text, "kept", None) for number, text in enumerate(texts)]


@pytest.mark.parametrize("width", [3, 13])
def test_words_of_earlier_documents_are_removed(spark, width):
    rows = made_up_texts(width)
    cut = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in rows}
    first: dict[tuple, int] = {}
    for doc_id in sorted(cut):
        for start in range(len(cut[doc_id]) - width + 1):
            first.setdefault(tuple(cut[doc_id][start : start + width]), doc_id)
    expected = {}
    for doc_id, words in cut.items():
        gone = {place for start in range(len(words) - width + 1) if first[tuple(words[start : start + width])] < doc_id for place in range(start, start + width)}
        expected[doc_id] = (len(words), len(gone), " ".join(word for place, word in enumerate(words) if place not in gone))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), width).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in found} == expected
    assert any(removed for _, removed, _ in expected.values())


@pytest.mark.parametrize("sort_bytes", [1000, 2 << 20])
def test_repeated_passages_are_removed_everywhere(spark, sort_bytes):
    width, rows = 64, made_up_texts(5)
    rows.append((999, "z" * 200, "kept", None))  # repeats itself
    # One phrase with other text around it in every document.
    draw = random.Random(8)
    other = lambda: "".join(draw.choice("abcdefgh") for _ in range(90))
    rows += [(2000 + number, other() + " a phrase of some forty bytes that all hold " + other(), "kept", None) for number in range(40)]
    data = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    count = Counter(text[start : start + width] for text in data.values() for start in range(len(text) - width + 1))
    expected = {}
    for doc_id, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - width + 1):
            if count[text[start : start + width]] > 1:
                gone[start : start + width] = True
        expected[doc_id] = (len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), bytes(b for b, g in zip(text, gone) if not g))
    found = remove_passages(spark.createDataFrame(rows, SCHEMA), width, sort_bytes=sort_bytes)
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in found.collect()} == expected
    assert found.filter("size = 'kept'").count() == len(rows)
    assert any(removed for _, removed, _, _ in expected.values())
    whole = remove_passages(spark.createDataFrame(rows, SCHEMA), width, whole_characters=True)
    assert all(bytes(row.kept).decode() is not None for row in whole.collect())


def test_anchors_with_many_stretches_are_crowded(spark):
    rows = [(1, b"a" * 80), (1, b"b" * 80), (2, b"c" * 100), (2, b"c" * 100), (3, b"d" * 100)]
    assert [row.anchor for row in crowded_anchors(spark.createDataFrame(rows, "anchor long, stretch binary"), 120).collect()] == [1]


@pytest.mark.parametrize("entries", [40, 500_000])
def test_linked_documents_form_components(spark, entries):
    rows = made_up_texts(9) + [(1000 + number, "copy of a text with some more words", None, None) for number in range(20)]
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[start : start + 4]) for start in range(max(1, len(words) - 3))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    for one in sets:
        for other in sets:
            both = len(sets[one] & sets[other])
            if both and 100 * both >= 85 * len(sets[one] | sets[other]):
                low, high = sorted((component[one], component[other]))
                component = {doc_id: low if held == high else held for doc_id, held in component.items()}
    found = join_similar(spark.createDataFrame(rows, SCHEMA), entries=entries).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {d: (len(sets[d]), component[d]) for d in sets}
    assert len(set(component.values())) < len(component) - 20


def test_shingles_of_a_very_long_text_are_all_counted(spark):
    words = 1_000_000
    docs = spark.createDataFrame([(1,)], "doc_id long").withColumn("text", F.expr(f"array_join(sequence(1, {words}), ' ')"))
    assert join_similar(docs).first().n_shingles == words - 3


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "word " * 200, None, None), (None, "word " * 200, None, None), (1, "word " * 200, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((row.doc_id is None, row.n_removed) for row in remove_repeats(docs).collect()) == [(False, 0), (True, 0), (True, 0)]
    assert sorted((row.doc_id is None, row.component_id) for row in join_similar(docs).collect() if row.doc_id) == [(False, 1)]
    assert [row.n_removed for row in remove_passages(docs).filter("doc_id is null").collect()] == [0, 0]
    for operator in (remove_repeats, join_similar, remove_passages):
        assert operator(docs.limit(0)).count() == 0


def test_suffixes_are_sorted():
    draw = random.Random(3)
    for _ in range(300):
        width, letters = draw.choice([1, 2, 5]), draw.choice([b"a", b"ab", bytes([0, 255, 7])])
        texts = [bytes(draw.choice(letters) for _ in range(draw.randrange(15))) for _ in range(draw.randrange(6))]
        joined, (order, _) = b"".join(texts), sorted_windows(texts, width)
        windows = [joined[start : start + width] for start in order]
        assert windows == sorted(text[start : start + width] for text in texts for start in range(len(text) - width + 1))
        count = Counter(windows)
        marked = repeated_windows(texts, np.ones(len(texts), np.int64), width)
        assert marked.tolist() == [len(text) - start >= width and count[text[start : start + width]] > 1 for text in texts for start in range(len(text))]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {row.node: row.component for row in found.collect()} == {n: 0 for n in range(31)} | {n: 100 for n in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
