"""Mined phrases against a direct count, on texts made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm.collocations import count_phrases, mine_collocations, plain_text, score_cuts, window_prints

SCHEMA = "doc_id long, lang string, text string, phrase string, slice string"


def direct_phrases(rows, longest: int, least: int, best: int) -> set[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) by counting every run of words."""
    counts, totals = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[at : at + width])) for width in range(1, longest + 1) for at in range(len(words) - width + 1))
    found = []
    for (lang, words), a in counts.items():
        around = [times for (other, longer), times in counts.items() if other == lang and times >= max(a, least) and len(longer) > len(words)
                  and any(longer[at : at + len(words)] == words for at in range(len(longer)))]
        if len(words) < 2 or a < least or around:
            continue
        score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    rank, out = Counter(), set()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            out.add((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up_texts() -> list[tuple]:
    draw = random.Random(11)
    words = ["New", "york", "CITY", "é", "漢字", "of", "the", "\x01", "q"]
    texts = [(None, None), ("en", None), ("en", ""), ("", " \t\n.,"), ("en", "a"), (None, "the the the the the the")]
    for _ in range(250):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", " ;"]) for _ in range(draw.randrange(60)))
        texts.append((draw.choice(["en", "en", "de", None]), text + "and so it goes on" * draw.randrange(2)))
    return [(number, lang, text, "kept", None) for number, (lang, text) in enumerate(texts * 2)]  # every row twice


@pytest.mark.parametrize("longest, least, best", [(5, 20, 2000), (3, 40, 7)])
def test_phrases_equal_a_direct_count(spark, longest, least, best):
    rows = made_up_texts()
    found = mine_collocations(spark.createDataFrame(rows, SCHEMA), longest, least, best)
    assert {tuple(row) for row in found.collect()} == direct_phrases(rows, longest, least, best)
    assert found.count() > 10


def test_scores_are_exact_beyond_64_bits(spark):
    many = 9_007_199_254_740_993
    rows = [("en", None, None, many * 900), ("en", "a", 1, many), ("en", "b", 1, many + 2), ("en", "a b", 2, many - 4)]
    found = score_cuts(spark.createDataFrame(rows, "lang string, phrase string, words int, times long")).first()
    assert found.score == 1000 * (many - 4) * many * 900 // (many * (many + 2))


def test_a_very_long_text_is_counted_whole(spark):
    text = "to be or not " * 250_000
    counts = {row.phrase: row.times for row in count_phrases(spark.createDataFrame([(1, "en", text, None, None)], SCHEMA), 2).collect()}
    assert counts == {None: 1_000_000, **dict.fromkeys(["to", "be", "or", "not", "to be", "be or", "or not"], 250_000), "not to": 249_999}


def test_no_texts_give_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_runs_have_equal_fingerprints_wherever_they_stand():
    values = np.tile(np.arange(1, 8, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), 50)
    starts = np.arange(300)
    prints = window_prints(values, starts, starts + 3)
    assert len(set(prints.tolist())) == 7 and (prints[:7] == prints[7:14]).all()


def test_plain_text_keeps_one_space_between_words():
    assert plain_text(b"  A\t b  ,c\r\n\x01 D ") == b" a b\n" + b"c\n\n\x01 d\n"
