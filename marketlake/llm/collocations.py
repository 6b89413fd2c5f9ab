"""Mining collocations: phrases that occur far more often than their parts would by chance.

Nearly all of the runs of up to five words in a corpus are rare, and there are
several times as many runs as words. So runs are counted by fingerprint first:

1. Texts are kept in slices of one language. Prefix polynomials (the sum of
   word hash times base to the power of the position) give the fingerprint of
   every run of words in a slice by one subtraction and one product.
2. Each slice sends its distinct fingerprints, cut to as many bits as the
   corpus needs, with their counts and the number of the slice as a pointer to
   where they occur. What comes back is one bit for each: frequent or not.
3. Only runs with a frequent fingerprint are cut out of the text and counted as
   what they are, which also tells apart phrases whose fingerprints agree.

The phrases then are a small table, and everything else is joins on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.stages import bound_batches, lookup, stored
from marketlake.llm.texts import scramble

# Words of a phrase, and how often it must occur.
LONGEST_PHRASE = 5
LEAST_COUNT = 100

# Phrases reported per language.
BEST_PHRASES = 2_000

# Language of texts that name none.
NO_LANGUAGE = "und"

# Bytes of text per slice, and bytes that a task holds in unfinished slices.
SLICE_BYTES = 1 << 20
_HELD_BYTES = 16 << 20

# Bytes of text whose fingerprints one range of them takes in, about.
_RANGE_BYTES = 16 << 20

# Words whose bytes are hashed at a time.
_STEP = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_SPACE, _BREAK = 32, 10

# Lower case for A to Z, a space for a tab, a line feed for whatever ends a piece.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def plain_text(text: bytes) -> bytes:
    """``text`` in lower case with one space between the words of a piece and a line feed after each piece."""
    data = np.frombuffer(text.translate(_PLAIN) + b"\n", np.uint8)
    # Of the spaces before a word the last one stays.
    before_word = np.r_[(data[1:] != _SPACE) & (data[1:] != _BREAK), False]
    return data[(data != _SPACE) | before_word].tobytes()


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of one language joined to slices of about ``SLICE_BYTES``."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()

    def slice_of(lang: str) -> pd.DataFrame:
        del sizes[lang]
        return pd.DataFrame({"lang": [lang], "text": [b"".join(held.pop(lang))]})

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, []).append(plain_text(text))
            sizes[lang] += len(held[lang][-1])
            if sizes[lang] >= SLICE_BYTES:
                yield slice_of(lang)
            elif sizes.total() >= _HELD_BYTES:
                yield slice_of(sizes.most_common(1)[0][0])
    for lang in list(held):
        yield slice_of(lang)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(count - 1, 0), base, np.uint64)], dtype=np.uint64)[:count]


def window_prints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """The fingerprint of ``values[start:end]`` for every pair of limits, from one prefix polynomial modulo 2^64."""
    prefix = np.r_[np.uint64(0), np.cumsum(values * _powers(base, len(values)), dtype=np.uint64)]
    back = _powers(pow(base, -1, 1 << 64), len(values) + 1)
    return scramble((prefix[ends] - prefix[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def runs_of_words(lang: str, text: bytes, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(start, end, fingerprint) in bytes of every run of up to ``longest`` words of a plain text, and the number of words."""
    data = np.frombuffer(text, np.uint8)
    edge = np.diff(np.r_[False, (data != _SPACE) & (data != _BREAK), False].astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # Bytes count as spread-out numbers, so that short words differ in all bits.
    spread = scramble(np.arange(1, 257, dtype=np.uint64))
    words = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), _STEP):
        first, last = starts[at : at + _STEP], ends[at : at + _STEP]
        words[at : at + _STEP] = window_prints(spread[data[first[0] : last[-1]]], first - first[0], last - first[0])
    words ^= np.frombuffer(lang.encode().ljust(8)[:8], np.uint64)
    piece = np.searchsorted(np.flatnonzero(data == _BREAK), starts)
    begin, end, prints = [], [], []
    for width in range(1, min(longest, len(starts)) + 1):
        first = np.flatnonzero(piece[width - 1 :] == piece[: len(piece) - width + 1])
        begin.append(starts[first])
        end.append(ends[first + width - 1])
        prints.append(window_prints(words, first, first + width))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(begin + none), np.concatenate(end + none), np.concatenate(prints + [np.zeros(0, np.uint64)]), len(starts)


def _range_limits(bits: int, ranges: int) -> np.ndarray:
    """The smallest fingerprint of each range."""
    return np.array([-(-(number << bits) // ranges) for number in range(ranges)], np.uint64)


def _counted(longest: int, bits: int, ranges: int):
    """For each slice and range of fingerprints the distinct ones, as distances, and their counts."""
    limits = _range_limits(bits, ranges)

    def count(batches):
        for batch in batches:
            for number, lang, text in zip(batch["slice"], batch["lang"], batch["text"]):
                keys, counts = np.unique(runs_of_words(lang, text, longest)[2] >> np.uint64(64 - bits), return_counts=True)
                cuts = np.r_[np.searchsorted(keys, limits), len(keys)]
                rows = []
                for place in np.flatnonzero(cuts[1:] > cuts[:-1]):
                    here = slice(cuts[place], cuts[place + 1])
                    steps = np.diff(keys[here], prepend=limits[place])
                    packed = [np.ascontiguousarray(held.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for held in (steps, counts[here])]
                    rows.append((place, number, *packed))
                yield pd.DataFrame(rows, columns=["place", "slice", "steps", "counts"]).astype({"place": np.int32, "slice": np.int64})

    return count


def _unpacked(held: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _frequent(least: int, cells: int):
    """One bit for each fingerprint that a slice has sent: whether all slices together hold it often enough."""

    counter = np.min_scalar_type(2 * least)

    def answer(batches):
        held: dict[int, list[tuple[int, bytes]]] = {}
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, number, steps, counts in zip(batch["place"], batch["slice"], batch["steps"], batch["counts"]):
                if place not in totals:
                    totals[place], held[place] = np.zeros(cells, counter), []
                at = np.cumsum(_unpacked(steps), dtype=np.int64)
                # Counts stop at the limit, so that they never overflow.
                totals[place][at] = np.minimum(totals[place][at] + np.minimum(_unpacked(counts), least).astype(counter), least)
                held[place].append((number, steps))
        for place, sent in held.items():
            rows = []
            for number, steps in sent:
                often = totals[place][np.cumsum(_unpacked(steps), dtype=np.int64)] >= least
                rows.append((number, place, len(often), np.packbits(often).tobytes()))
            yield pd.DataFrame(rows, columns=["slice", "place", "size", "often"])

    return answer


def _phrases(longest: int, bits: int, ranges: int):
    """For each slice and range the phrases with frequent fingerprints, a line each, and their counts.

    In range 0 an empty phrase counts all words of the slice.
    """
    limits = _range_limits(bits, ranges)

    def cut_out(batches):
        for batch in batches:
            for lang, text, answers in zip(batch["lang"], batch["text"], batch["answers"]):
                starts, ends, prints, words = runs_of_words(lang, text, longest)
                keys, key = np.unique(prints >> np.uint64(64 - bits), return_inverse=True)
                in_order = sorted(answers if answers is not None else [], key=lambda row: row["place"])
                often = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(row["often"], np.uint8), count=row["size"]).astype(bool) for row in in_order)])
                open_ = np.flatnonzero(often[key])
                place = (np.searchsorted(limits, keys, side="right") - 1)[key[open_]]
                order = np.argsort(place, kind="stable")
                open_, place = open_[order], place[order]
                rows = [(0, lang, b"", np.array([words], "<u4").tobytes())]
                for part in np.split(np.arange(len(open_)), np.flatnonzero(np.diff(place)) + 1):
                    found = Counter(text[a:b] for a, b in zip(starts[open_[part]].tolist(), ends[open_[part]].tolist()))
                    if found:
                        rows.append((place[part[0]], lang, b"\n".join(found), np.fromiter(found.values(), "<u4").tobytes()))
                yield pd.DataFrame(rows, columns=["place", "lang", "phrases", "times"]).astype({"place": np.int32})

    return cut_out


def _summed(least: int):
    """Phrases that all slices together hold often enough, and the words of each language (phrase null)."""

    def total(batches):
        totals: Counter[tuple[str, bytes]] = Counter()
        for batch in batches:
            for lang, phrases, times in zip(batch["lang"], batch["phrases"], batch["times"]):
                for phrase, count in zip(phrases.split(b"\n"), np.frombuffer(times, "<u4").tolist()):
                    totals[lang, phrase] += count
        rows = [(lang, phrase.decode() or None, count) for (lang, phrase), count in totals.items() if count >= least or not phrase]
        yield pd.DataFrame(rows, columns=["lang", "phrase", "times"])

    return total


def count_phrases(docs: DataFrame, longest: int = LONGEST_PHRASE, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences in their language: lang, phrase, words, times.

    ``docs`` has text and lang. A row with null phrase tells how many words a
    language has. A phrase never crosses one of ``.,;:!?`` or a line end; A to Z
    count as lower case, and words are joined by one space. Texts without a
    language count as ``und``, null texts as empty.
    """
    session = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    cut = bound_batches(texts).mapInPandas(_slices, "lang string, text binary")
    slices = stored(cut.withColumn("slice", F.monotonically_increasing_id()))
    size = slices.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    # About twice as many fingerprints as there are runs of words.
    bits = max(16, size.bit_length())
    ranges = max(int(session.conf.get("spark.sql.shuffle.partitions")), -(-size // _RANGE_BYTES))
    counted = slices.mapInPandas(_counted(longest, bits, ranges), "place int, slice long, steps binary, counts binary")
    answers = counted.repartitionById(ranges, "place").mapInPandas(_frequent(least, -(-(1 << bits) // ranges) + 1), "slice long, place int, size long, often binary")
    of_slice = answers.groupBy("slice").agg(F.collect_list(F.struct("place", "size", "often")).alias("answers"))
    found = slices.join(of_slice, "slice", "left").select("lang", "text", "answers").mapInPandas(_phrases(longest, bits, ranges), "place int, lang string, phrases binary, times binary")
    totals = found.repartitionById(ranges, "place").mapInPandas(_summed(least), "lang string, phrase string, times long")
    return totals.select("lang", "phrase", (F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1).alias("words"), "times")


def score_cuts(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with the counts of the two parts that explain them best: lang, phrase, words, a, l, r, n, score.

    The score of a cut is 1000 a n / (l r), rounded down, where a, l and r count
    the phrase and its parts and n all words: 1000 if the parts met by chance.
    The lowest score counts, and of equal ones that with the shortest first part.
    """
    phrases = counts.filter(F.col("phrase").isNotNull())
    totals = counts.filter(F.col("phrase").isNull()).select("lang", F.col("times").alias("n"))
    part = lambda start, length: F.concat_ws(" ", F.slice("cut", start, length))
    cuts = (
        phrases.filter("words > 1")
        .select("lang", "phrase", "words", F.col("times").alias("a"), F.split("phrase", " ").alias("cut"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .select("lang", "phrase", "words", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    )
    counted = lambda name, side: phrases.select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
    joined = cuts.join(counted("l", "left"), ["lang", "left"]).join(counted("r", "right"), ["lang", "right"]).join(lookup(stored(totals)), "lang")
    exact = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"(1000BD * ({exact('a')} * {exact('n')})) DIV ({exact('l')} * {exact('r')})")
    lowest = joined.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "words", "a", "l", "r", "n")).alias("best"))
    return lowest.select("lang", "phrase", "best.words", "best.a", "best.l", "best.r", "best.n", "best.score")


def without_fragments(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` without those that occur nowhere but inside one longer phrase.

    Counts never grow with the length, so a phrase that is one word longer tells as much as any longer one.
    """
    longer = counts.filter("words > 2").select("lang", F.split("phrase", " ").alias("cut"), "words", F.col("times").alias("a"))
    inner = longer.withColumn("start", F.explode(F.array(F.lit(1), F.lit(2))))
    fragments = inner.select("lang", F.concat_ws(" ", F.slice("cut", F.col("start"), F.col("words") - 1)).alias("phrase"), "a")
    return phrases.join(fragments, ["lang", "phrase", "a"], "left_anti")


def mine_collocations(docs: DataFrame, longest: int = LONGEST_PHRASE, least: int = LEAST_COUNT, best: int = BEST_PHRASES) -> DataFrame:
    """The ``best`` collocations of every language: lang, rank, phrase, a, l, r, n and score (see :func:`score_cuts`).

    They are ranked by score, then by their count, then by code point. Phrases
    that only occur inside a longer one are left out.
    """
    counts = stored(count_phrases(docs, longest, least))
    kept = without_fragments(score_cuts(counts), counts)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
