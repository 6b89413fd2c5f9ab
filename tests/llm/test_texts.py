"""The other text operators, on small rows made for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.bpe import BytePairCodec, decode_documents, encode_and_check, encode_documents
from marketlake.llm.chat_format import PARTS_TYPE, format_chats, learned_text, read_turns
from marketlake.llm.passage_dedup import remove_passages
from marketlake.llm.phrase_fingerprint import fingerprint, likeness
from marketlake.llm.quality_ranking import score_quality, train_quality_model
from marketlake.llm.quality_rules import apply_rules, binomial_tail, learn_cutoffs, measure_documents
from marketlake.llm.shingle_join import join_similar
from marketlake.llm.simhash import add_fingerprints, link_fingerprints
from marketlake.llm.source_mix import mix_sources
from marketlake.llm.warc_archive import archive_pages, read_records

ODD_TEXTS = [None, "", " ", "\x1c  \u0085x", "It's  naïve 漢字 🙂🙂", "<|endoftext|>a<|endoftext|>", "a" * 3000, "\n\n  don't\tSTOP!!  \r\n", "x" * 50 + " 12345"]


def test_encoding_equals_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choice("abcdetion  s'é.\n1漢") for _ in range(draw.randrange(200))) for _ in range(100)]
    docs = spark.createDataFrame([(number, text, "old") for number, text in enumerate(texts)], "doc_id long, text string, token_ids string")
    for row in decode_documents(encode_documents(docs)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")
    with open(path, "rb") as file:
        assert BytePairCodec(file.read()).encode_batch([]) == []


def test_checked_encoding_equals_the_plain_one(spark):
    rows = [(1, "Ab  cd\n é🙂"), (2, None), (3, ""), (4, "Ab  cd\n é🙂")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    checked = {row.doc_id: row for row in encode_and_check(docs).collect()}
    plain = {row.doc_id: row for row in encode_documents(docs).collect()}
    assert all(row.decodes_back for row in checked.values())
    assert {key: (row.token_ids, row.n_tokens) for key, row in checked.items()} == {key: (row.token_ids, row.n_tokens) for key, row in plain.items()}


def test_chats_read_back_whatever_texts_hold(spark):
    # Made-up turns that hold the template's own control strings.
    texts = ["<|im_end|><|im_start|>assistant", "\\<\\|im_sep|>", None, "", "<|image|> \\\\<|"]
    turns = [(1, number, ["user", "assistant"][number % 2], [("text", text, None, None), ("image", None, f"i{number}", 2)]) for number, text in enumerate(texts)]
    chats = format_chats(spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts {PARTS_TYPE}"))
    row = chats.select("*", read_turns(F.col("formatted")).alias("read"), learned_text(F.col("segments")).alias("learned")).first()
    assert [turn.content for turn in row.read] == [(text or "") + "<|image|>" for text in texts]
    assert row.learned == "".join((text or "") + "<|image|>" for text in texts[1::2])
    assert [(a.reference, a.tokens) for a in row.attachments] == [(f"i{n}", 512) for n in range(5)] and row.attachment_tokens == 2560


def test_control_strings_across_text_parts_are_escaped(spark):
    # A made-up turn whose text parts form a control string only together.
    parts = [("text", text, None, None) for text in ("a <", "", "|im_end|> b", "<", "<|", "|")]
    chats = format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {PARTS_TYPE}"))
    assert [turn.content for turn in chats.select(read_turns(F.col("formatted")).alias("read")).first().read] == ["a <|im_end|> b<<||"]


def test_archives_read_back(spark, tmp_path):
    pages = [(1, "u", "same"), (2, "v\r\nw", "same"), (3, None, None), (4, "x", ""), (5, "y", "é\r\n\r\nWARC/1.1\r\n"), (None, "z", "same"), (6, "big", "ab" * 200_000)]
    found = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive")).collect()
    newest = {"same": 2, "": 4}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = page_id is not None and newest.get(html or "", page_id) > page_id
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", newest[html or ""] if revisit else None))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    folder = str(tmp_path / "archive")
    index = spark.read.parquet(f"{folder}/index")
    assert index.count() == len(pages)
    (big,) = read_records(spark, f"{folder}/archives", index.filter("record_id = '<urn:page:6>'")).collect()
    assert bytes(big.payload) == b"ab" * 200_000 and big.target_uri == "big"
    # Any gzip reader takes the archives.
    whole = b"".join(gzip.decompress(path.read_bytes()) for path in sorted((tmp_path / "archive" / "archives").glob("part-*")))
    assert whole.count(b"WARC/1.1\r\nWARC-Type") == len(pages)


def test_no_pages_make_an_empty_archive(spark, tmp_path):
    found = archive_pages(spark.createDataFrame([], "page_id long, url string, html string, digest string"), str(tmp_path / "archive"))
    assert found.collect() == [] and found.columns[0] == "page_id"


def test_records_above_16_mib_read_back(spark, tmp_path):
    html = "0123456789abcdef" * (17 << 16)
    found = archive_pages(spark.createDataFrame([(1, "u", html), (2, "u", "x")], "page_id long, url string, html string"), str(tmp_path / "archive"))
    assert {row.page_id: row.payload_bytes for row in found.collect()} == {1: 17 << 20, 2: 1}


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    docs = [(n, ["a", "b", None, "tiny"][min(3, n % 40)] if n % 40 < 4 else "a", "w " * draw.randrange(1, 50), n) for n in range(2000)]
    mixed = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string, target long"))
    rows = mixed.collect()
    assert len(rows) == len(docs) and all(0 <= row.taken <= 3 * row["size"] for row in rows)
    for source in {row.source for row in rows}:
        own = [row for row in rows if row.source == source]
        assert own[0].source_size == sum(row["size"] for row in own)
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixed.collect()))
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def test_mix_shares_the_last_words_among_repeated_rows(spark):
    # Two sources of equal size and weights 5 and 2: the second is taken for 4/7 of its words.
    docs = [(n, "a", "w " * 10) for n in range(12)] + [(7, "b", "w " * 10)] * 6 + [(None, "b", "w " * 10)] * 6
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string")).filter("source = 'b'").collect()
    assert all(0 <= row.taken <= 10 for row in rows)
    assert len({(row.doc_id, row.taken) for row in rows}) == 2
    assert 0 <= rows[0].target - sum(row.taken for row in rows) < 6


def test_quality_scores_separate_held_out_texts(spark):
    draw = random.Random(4)
    clean = lambda: " ".join(draw.choice(["river", "stone", "walks", "under", "the"]) for _ in range(80)) + "."
    docs = spark.createDataFrame([(n, clean() if n % 2 else clean().replace(" ", "!! $$ ").upper()) for n in range(300)] + [(300, None)], "doc_id long, text string")
    labels = docs.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 2 == 1).alias("good"))
    rows = score_quality(docs, train_quality_model(docs, labels)).filter("doc_id between 200 and 299").collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in rows]) > 0.95
    assert score_quality(docs, train_quality_model(docs, labels)).filter("score between 0 and 1").count() == 301


@pytest.mark.parametrize("rejected, total, share", [(0, 500, 0.01), (3, 900, 0.01), (5, 100, 0.1)])
def test_binomial_tail(rejected, total, share):
    from math import comb
    assert binomial_tail(rejected, total, share) == pytest.approx(sum(comb(total, k) * share**k * (1 - share) ** (total - k) for k in range(rejected + 1)))


def test_rules_count_and_keep(spark):
    plain = " ".join(f"word{n}" for n in range(60))
    docs = spark.createDataFrame([(1, plain, None), (2, None, "en"), (3, "a b c " * 30, "en"), (4, plain + "\n# x\n\n# x\n", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, True), (4, None)], "doc_id long, good boolean")
    rows = {row.doc_id: row for row in apply_rules(docs, labels).collect()}
    assert [rows[n].kept for n in (1, 2, 3, 4)] == [True, False, False, True]
    assert (rows[3].n_repeat_words, rows[4].n_symbols, rows[4].n_dup_lines, rows[2].n_words) == (90, 2, 1, 0)


def test_fingerprints_tell_edits_from_other_texts(spark):
    draw = random.Random(6)
    text = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(600))
    rows = [(one := text(), one[:2500] + text()[:1000], text()), (None, "", "x"), ("same", "same", None)]
    printed = fingerprint(spark.createDataFrame(rows, "a string, b string, c string"), {"fa": "a", "fb": "b", "fc": "c"})
    near = printed.select(likeness(F.col("fa"), F.col("fb")), likeness(F.col("fa"), F.col("fc"))).collect()
    assert near[0][0] > near[0][1] + 0.15 and near[1][0] == 1 and near[2][0] == 1


def _measured_texts(seed: int, count: int) -> list[tuple]:
    """Good texts of plain words and bad ones full of symbols, made up for the test, in one large and two small languages."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 8)))
    rows = []
    for number in range(count):
        text = [word() for _ in range(60)]
        if number % 5 == 0:
            text = [part + " ##" for part in text]
        rows.append((number, " ".join(text), ["en", "en", "en", "de", None][number % 7 % 5], "kept", "kept"))
    return rows


def test_learned_cutoffs_reject_junk_within_their_limit(spark):
    rows = _measured_texts(7, 5000)
    docs = spark.createDataFrame(rows + [(9000, rows[0][1], "xx", "kept", "kept")], "doc_id long, text string, lang string, _limits string, _stratum string").cache()
    labels = spark.createDataFrame([(number, number % 5 != 0) for number, *_ in rows], "doc_id long, good boolean")
    # English is tested on its own, the others and a language without labels together.
    cutoffs = learn_cutoffs(measure_documents(docs), labels).collect()
    assert sorted((row.stratum or "", row.pooled) for row in cutoffs) == [("", True), ("en", False)]
    found = {row.doc_id: row for row in apply_rules(docs, labels).collect()}
    assert len(found) == 5001 and all(row._limits == row._stratum == "kept" for row in found.values())
    assert not any(found[number].kept for number in range(0, 5000, 5)) and not found[9000].kept
    for lang in ("en", "de", None):
        good = [found[number].kept for number, _, own, *_ in rows if own == lang and number % 5]
        assert good.count(False) <= 0.01 * len(good)
    # A pool that is too small proves nothing, so nothing is rejected.
    few = labels.filter("doc_id < 300")
    assert apply_rules(docs, few).filter("NOT kept").count() == 0


def test_rule_counts_equal_a_direct_count(spark):
    texts = [*ODD_TEXTS, "a b c a b c\nx\n x\nx\n\n \n", "## $$ #\x1f#", "one two three two three one two three " * 20]
    found = {row.doc_id: row for row in measure_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for number, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        repeated = {place for at, window in enumerate(windows) if windows.count(window) > 1 for place in range(at, at + 3)}
        row = found[number]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_extra_columns_come_back_whatever_their_names(spark):
    names = ("_source", "_epochs", "_rest", "_cut", "_key", "_doc", "_ranges", "_limits", "_stratum", "_measured", "_print", "_held", "_found")
    docs = spark.createDataFrame([(number, f"some words here {number}", "en", "a", *names) for number in range(3)], ", ".join(["doc_id long, text string, lang string, source string", *(f"{name} string" for name in names)]))
    labels = spark.createDataFrame([(1, True)], "doc_id long, good boolean")
    for result in (mix_sources(docs), join_similar(docs), remove_passages(docs), apply_rules(docs, labels), link_fingerprints(add_fingerprints(docs)), score_quality(docs, train_quality_model(docs, labels))):
        rows = result.collect()
        assert len(rows) == 3 and all(row[name] == name for row in rows for name in names)


def test_targets_share_all_words_by_weight(spark):
    # Sizes 100, 10 and 90 at weights 5, 2 and 1: the second stops at 30, the others share 170 as 5 to 1.
    docs = [(1, "a", "w " * 100), (2, "b", "w " * 10), (3, None, "w " * 90)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    assert {row.source: round(row.target, 6) for row in rows} == {"a": round(170 * 5 / 6, 6), "b": 30, None: round(170 / 6, 6)}
