"""Rule-based quality filter whose cutoffs come with a guarantee.

Each rule compares one ratio of a text with a cutoff. Cutoffs are learned per
stratum (language) from labelled holdout documents in two parts. One third of
the good documents proposes sets of cutoffs, from lenient to strict: each rule
takes the strictest cutoff that rejects no more than some share of them. The
other two thirds test the sets as a whole: one is accepted while an exact
binomial test shows that all rules together reject at most
``MAX_FALSE_REJECTION`` of the good documents. The sets are tested in order and
the first failure ends the test, which needs no correction; the error level is
divided by the number of strata (Bonferroni). So with probability ``1 -
ERROR_LEVEL`` no stratum loses more good documents than allowed.

Strata with too few labels for such a proof are pooled and tested together, and
the guarantee then holds for the pool. So do strata without any labels.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.llm.stages import bound_batches, lookup, stored, unused_name
from marketlake.llm.texts import slices, window_hashes, windows_within, word_hashes, words_of

# Share of the good documents of a stratum that the learned rules may reject together.
MAX_FALSE_REJECTION = 0.01

# Probability that some stratum exceeds that share.
ERROR_LEVEL = 0.05

# Good documents that a stratum needs to be tested on its own.
MIN_GOOD_LABELS = 1_000

# Shares of the proposing documents that each rule may reject, one for each set of cutoffs.
PROPOSED_SHARES = (0.0, 0.0005, 0.001, 0.002, 0.003, 0.005)

# Fixed base rules.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios that get a learned cutoff, with the cutoffs to try from lenient to strict.
RULES = {
    "symbols_per_word": (3.0, 2.5, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05, 0.02),
    "dup_lines_per_100_words": (20.0, 15.0, 10.0, 8.0, 6.0, 5.0, 4.0, 3.0, 2.5, 2.0, 1.5, 1.0, 0.5),
    "repeated_word_share": (0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05),
    "mean_word_chars": (40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 11.0, 10.0, 9.0, 8.0),
    "upper_share": (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1),
}

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
# White space, and the bytes that continue a UTF-8 character.
_NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those inside a three-word window that the text holds twice or more."""
    words, counts = words_of(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    windows = window_hashes(word_hashes(words), 3)
    inside = np.flatnonzero(windows_within(counts, 3))
    keys = windows[inside] ^ (owner[inside] * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words) + 2, bool)
    for offset in range(3):
        covered[inside[repeated] + offset] = True
    return counts, np.bincount(owner[covered[: len(words)]].astype(np.int64), minlength=len(texts))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in _MEASURES]))
def measure_text(texts: pd.Series) -> pd.DataFrame:
    """Counts of a text given as UTF-8 bytes; null counts as empty."""
    parts = []
    for _, held in slices(texts):
        counts, repeats = _repeated_words(held)
        parts.append(
            np.column_stack([
                counts,
                [len(t.translate(None, _NOT_COUNTED)) for t in held],
                [len(t) - len(t.translate(None, _SYMBOLS)) for t in held],
                [_repeated_lines(t) for t in held],
                repeats,
                [len(t) - len(t.translate(None, _UPPER)) for t in held],
            ])
        )
    return pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, len(_MEASURES)), np.int64), columns=list(_MEASURES))


def measure_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_upper.

    Columns of the same names are replaced.
    """
    held = unused_name(docs, "measured")
    # Declared nondeterministic, the function is not run a second time for filters on its results.
    measured = bound_batches(docs).drop(*_MEASURES).withColumn(held, measure_text.asNondeterministic()(F.col("text").cast("binary")))
    return measured.select("*", f"{held}.*").drop(held)


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_100_words": 100 * F.col("n_dup_lines") / words,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
        "upper_share": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


def base_failure() -> Column:
    """True for texts with too few words or with too many repeated ones."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(rejected: int, total: int, share: float) -> float:
    """P(X <= rejected) for X ~ Binomial(total, share), exact up to rounding.

    Small values show that the true share is below ``share``. Terms are summed
    down from the largest one and stop when they no longer count.
    """
    if total <= 0 or rejected >= total:
        return 1.0
    if rejected > total * share:
        return 1.0  # no evidence; the exact value would be above a half
    log_term = (
        math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
        + rejected * math.log(share) + (total - rejected) * math.log1p(-share)
    )
    term, total_sum = 1.0, 1.0
    for k in range(rejected, 0, -1):
        term *= k / (total - k + 1) * (1 - share) / share
        total_sum += term
        if term < 1e-17 * total_sum:
            break
    return min(1.0, math.exp(log_term) * total_sum)


_CUTOFFS = ", ".join(f"{rule} double" for rule in RULES)


def _propose(batches):
    """Sets of cutoffs of each stratum, numbered from lenient to strict, from the counts of rejected documents."""
    for batch in batches:
        rows = []
        for row in batch.to_dict("records"):
            for step, share in enumerate(PROPOSED_SHARES):
                fitting = lambda rule: [cutoff for number, cutoff in enumerate(RULES[rule]) if row[f"{rule}_{number}"] <= share * row["total"]]
                rows.append((row["pool"], step, *(min(fitting(rule), default=None) for rule in RULES)))
        yield pd.DataFrame(rows, columns=["pool", "step", *RULES]).astype(dict.fromkeys(RULES, "float64"))


def _accept(batches):
    """The strictest accepted set of each stratum, from the tests of all its sets."""
    for batch in batches:
        rows = []
        for pool, tests, pools in zip(batch["pool"], batch["tests"], batch["pools"]):
            last = None
            for test in sorted(tests, key=lambda test: test["step"]):
                if binomial_tail(int(test["rejected"]), int(test["total"]), MAX_FALSE_REJECTION) > ERROR_LEVEL / pools:
                    break
                last = test["step"]
            if last is not None:
                rows.append((pool, last))
        yield pd.DataFrame(rows, columns=["pool", "step"]).astype({"step": "int32"})


def _breaks(limits: Column) -> Column:
    """Whether a document exceeds one of the cutoffs of a struct; a null cutoff or struct rejects nothing."""
    over = F.lit(False)
    for rule, ratio in _ratios().items():
        over = over | F.coalesce(ratio > limits[rule], F.lit(False))
    return over


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", min_good: int = MIN_GOOD_LABELS) -> DataFrame:
    """Accepted cutoffs: stratum, pooled (one row is for all strata not listed) and a column per rule (null: no cutoff).

    ``labels`` holds doc_id and good (boolean). Only documents that pass the
    base rules count, as only they meet the learned ones. Spark counts the
    rejected good documents per stratum, rule and cutoff, so what the tests
    read has few rows per stratum whatever the number of labels.
    """
    good = labels.filter("good").select("doc_id").distinct()
    held_out = stored(
        measured.filter(~base_failure()).join(good, "doc_id", "left_semi")
        .select(F.col(stratum).alias("stratum"), *_MEASURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("proposes"))
    )
    # Strata of their own; whatever is not among them belongs to the pool, whose number is 0.
    own = stored(
        held_out.groupBy("stratum").agg(F.count("*").alias("good")).filter(F.col("good") >= min_good)
        .select(F.col("stratum").alias("own"), (F.monotonically_increasing_id() + 1).alias("number"))
    )
    pooled = held_out.join(lookup(own), F.col("stratum").eqNullSafe(F.col("own")), "left").withColumn("pool", F.coalesce("number", F.lit(0).cast("long")))
    rejected = [F.count_if(ratio > cutoff).alias(f"{rule}_{number}") for rule, ratio in _ratios().items() for number, cutoff in enumerate(RULES[rule])]
    proposed = pooled.filter("proposes").groupBy("pool").agg(F.count("*").alias("total"), *rejected)
    sets = stored(proposed.mapInPandas(_propose, f"pool long, step int, {_CUTOFFS}"))
    limits = sets.groupBy("pool").agg(F.collect_list(F.struct("step", *RULES)).alias("sets"))
    # Every testing document meets the few sets of its own stratum.
    tested = pooled.filter("NOT proposes").join(lookup(stored(limits)), "pool").withColumn("set", F.explode("sets"))
    results = tested.groupBy("pool", F.col("set.step").alias("step")).agg(F.count("*").alias("total"), F.count_if(_breaks(F.col("set"))).alias("rejected"))
    tests = stored(results.groupBy("pool").agg(F.collect_list(F.struct("step", "total", "rejected")).alias("tests")))
    pools = tests.agg(F.count("*").alias("pools"))
    accepted = tests.crossJoin(F.broadcast(pools)).mapInPandas(_accept, "pool long, step int")
    found = sets.join(accepted, ["pool", "step"])
    # A stratum of its own keeps its row even if none of its sets is accepted, so that it does not take those of the pool.
    numbered = own.select("own", "number").union(own.sparkSession.range(1).select(F.lit(None).cast(own.schema["own"].dataType), F.lit(0).cast("long")))
    return numbered.join(found.withColumnRenamed("pool", "number"), "number", "left").select(F.col("own").alias("stratum"), (F.col("number") == 0).alias("pooled"), *RULES)


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", min_good: int = MIN_GOOD_LABELS) -> DataFrame:
    """``docs`` with the counts of :func:`measure_documents`, base_failed and kept.

    ``kept`` is false when a base rule fails or a learned cutoff of the
    document's stratum is exceeded. Every row is kept in the result, repeated
    ones too; null texts count as empty and null strata form one stratum.
    Columns of the same names are replaced.
    """
    measured = measure_documents(docs)
    cutoffs = stored(learn_cutoffs(measured, labels, stratum, min_good))
    names = {name: unused_name(measured, name) for name in ("stratum", "listed", "limits", "pool")}
    listed = lookup(cutoffs.filter("NOT pooled")).select(F.col("stratum").alias(names["stratum"]), F.lit(True).alias(names["listed"]), F.struct(*RULES).alias(names["limits"]))
    pool = cutoffs.filter("pooled").select(F.struct(*RULES).alias(names["pool"]))  # one row
    judged = measured.join(listed, F.col(stratum).eqNullSafe(F.col(names["stratum"])), "left").crossJoin(F.broadcast(pool))
    breaks = F.when(F.col(names["listed"]), _breaks(F.col(names["limits"]))).otherwise(_breaks(F.col(names["pool"])))
    failed = base_failure()
    kept = [name for name in measured.columns if name.lower() not in ("base_failed", "kept")]
    return judged.select(*kept, failed.alias("base_failed"), (~failed & ~breaks).alias("kept"))
