"""Byte-level BPE encoding and decoding by a walk over a trie of distinct words.

The encoding of a string's prefix is fixed by its last token alone: cutting
that token off leaves a shorter prefix with an encoding of its own. So the
distinct words of a batch are walked as a trie, depth first, and every node
holds one last token. Words that share a prefix share its nodes, which are
computed once. Walking the words in sorted order visits the trie in that order
without building it: the stack keeps the nodes that a word shares with the
one before.

The last token of a node is the one that may stand next to the last token in
front of it, that is, no merge would cross their border. There is exactly one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from os.path import commonprefix
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stages import bound_batches, frugal, unused_name

# Split pattern of the byte-level vocabulary. White space is spelled out, as
# regular-expression libraries differ on the control characters 1C to 1F.
_SPACE = r"\t-\r\x20\x85\xa0  -     　"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

# New words after which a worker forgets the encodings that it has not used since as many before.
KEPT_WORDS = 100_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, mapped back to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + place): byte for place, byte in enumerate(rest)}


def token_spellings(spec: dict) -> dict[int, bytes]:
    """The bytes of every token id of a parsed tokenizer file, without its special tokens."""
    to_byte = _byte_characters()
    return {number: bytes(to_byte[c] for c in token) for token, number in spec["model"]["vocab"].items()}


class BytePairCodec:
    """Encodes texts with the vocabulary and merges of a tokenizer file (JSON)."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        ids = spec["model"]["vocab"]
        self.token_id = {token: number for number, token in token_spellings(spec).items()}
        self._beginnings = {token[:end] for token in self.token_id for end in range(len(token) + 1)}
        self._grown: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}
        # merge of two ids -> order; token -> (order, left, right) of the merge that makes it
        self.merge_order: dict[tuple[int, int], int] = {}
        self.made_by: dict[int, tuple[int, int, int]] = {}
        for order, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merge_order[ids[left], ids[right]] = order
            self.made_by.setdefault(ids[left + right], (order, ids[left], ids[right]))
        self.special = {token["content"]: token["id"] for token in spec.get("added_tokens", ())}
        self._special_cut = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self._words = regex.compile(SPLIT_PATTERN)
        self._edges: tuple[dict, dict] = ({}, {})
        self._apart: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens at the left (1) or right (2) edge of ``token`` while it is being built, each with the order of the merge that ends it."""
        held = self._edges[side - 1]
        if token not in held:
            chain, ends, inner = [], float("inf"), token
            while inner in self.made_by:
                chain.append((inner, ends))
                ends, inner = self.made_by[inner][0], self.made_by[inner][side]
            held[token] = [*reversed([*chain, (inner, ends)])]
        return held[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border of two tokens while both are built from their bytes."""
        pair = (left, right)
        if pair not in self._apart:
            ahead, behind, i, j, apart = self._edge(left, 2), self._edge(right, 1), 0, 0, True
            while True:
                (a, a_ends), (b, b_ends) = ahead[i], behind[j]
                order = self.merge_order.get((a, b), float("inf"))
                # Equal merges go from left to right: the one inside the left token comes first.
                if order < a_ends and order <= b_ends and order != float("inf"):
                    apart = False
                    break
                if a_ends == b_ends == float("inf"):
                    break
                if a_ends <= b_ends:
                    i += 1
                if b_ends <= a_ends:
                    j += 1
            self._apart[pair] = apart
        return self._apart[pair]

    def _grow(self, tail: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """What matters of a prefix that ends in ``tail`` for longer ones, and the tokens that it ends in, longest first.

        A token that ends further on starts in the longest end of the prefix with which any token begins.
        """
        kept = tail
        while kept not in self._beginnings:
            kept = kept[1:]
        ends = [(len(kept) - start, token) for start in range(len(kept)) if (token := self.token_id.get(kept[start:])) is not None]
        self._grown[tail] = kept, ends
        return kept, ends

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each distinct word as little-endian 32-bit integers."""
        grown, apart = self._grown, self._apart
        spelled = sorted((word.encode(), word) for word in words)
        out: dict[str, bytes] = {}
        before = b""
        # For each prefix of the current word: its last token, that token's length, and the end that later tokens can start in.
        last, size, tails = [-1], [0], [b""]
        for text, word in spelled:
            shared = len(commonprefix((before, text)))
            del last[shared + 1 :], size[shared + 1 :], tails[shared + 1 :]
            tail = tails[-1]
            for end in range(shared + 1, len(text) + 1):
                tail += text[end - 1 : end]
                tail, ends = grown.get(tail) or self._grow(tail)
                for length, token in ends:
                    if length < end:
                        pair = last[end - length], token
                        fits = apart.get(pair)
                        if not (self.stay_apart(*pair) if fits is None else fits):
                            continue
                    last.append(token)
                    size.append(length)
                    tails.append(tail)
                    break
            ids, end = [], len(text)
            while end:
                ids.append(last[end])
                end -= size[end]
            out[word] = pack(f"<{len(ids)}I", *ids[::-1])
            before = text
        return out

    def _cut(self, text: str) -> list[str]:
        """Words of a text; special tokens are words of their own."""
        if self._special_cut is None or not self._special_cut.search(text):
            return self._words.findall(text)
        words = []
        for number, piece in enumerate(self._special_cut.split(text)):
            words += [piece] if number % 2 else self._words.findall(piece)
        return words

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        cut = [self._cut(text) for text in texts]
        if len(self._known) > KEPT_WORDS:
            self._older, self._known = self._known, {}
        if len(self._apart) > 4 * KEPT_WORDS:
            self._apart.clear()
        if len(self._grown) > 4 * KEPT_WORDS:
            self._grown.clear()
        known, older, new = self._known, self._older, []
        for word in set().union(*cut).difference(known):
            if word in older:
                known[word] = older[word]
            elif word in self.special:
                known[word] = np.array([self.special[word]], "<u4").tobytes()
            else:
                new.append(word)
        known |= self.encode_words(new)
        return [b"".join(map(known.__getitem__, words)) for words in cut]


class TokenDecoder:
    """Turns ids back into text with the vocabulary of a tokenizer file (JSON)."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        self.spelling = token_spellings(spec) | {token["id"]: token["content"].encode() for token in spec.get("added_tokens", ())}

    def decode(self, ids: bytes) -> str:
        """Text of ids; bytes that are no UTF-8 become replacement characters, unknown ids nothing."""
        spelling = self.spelling
        return b"".join([spelling.get(number, b"") for number in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def _share(docs: DataFrame, tokenizer_file: str | None):
    """The tokenizer file as a broadcast value. Tasks build what they need of it and drop it when they end."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _by_size(values: pd.Series, limit: int = 1 << 20):
    """Slices of a series whose values hold about ``limit`` characters."""
    start, size = 0, 0
    for position, value in enumerate(values):
        size += len(value) if value is not None else 0
        if size >= limit:
            yield values[start : position + 1]
            start, size = position + 1, 0
    if start < len(values):
        yield values[start:]


def _encoded(definition: bytes, batches: Iterator[pd.Series]) -> Iterator[tuple[pd.Series, list[bytes]]]:
    """Each batch of texts with their ids."""
    codec = BytePairCodec(definition)
    for texts in batches:
        out = []
        for held in _by_size(texts):
            out += codec.encode_batch([text or "" for text in held])
        yield texts, out


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with token_ids (little-endian unsigned 32-bit integers, as binary) and n_tokens.

    ``tokenizer_file`` is read on the driver and defaults to the 50k byte-level
    vocabulary in ``TOKENIZER_DIR``; as a vocabulary has a fixed size, it is
    broadcast. A null text gives no tokens. Columns of the same names are replaced.
    """
    shared = _share(docs, tokenizer_file)

    @F.pandas_udf("binary")
    @frugal
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, ids in _encoded(shared.value, batches):
            yield pd.Series(ids, dtype=object)

    encoded = bound_batches(docs).withColumn("token_ids", encode(F.col("text")))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def encode_and_check(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Like :func:`encode_documents`, with decodes_back: whether the ids decode to the text (null: empty).

    One worker does both, which takes less memory than a second pass that decodes.
    """
    shared = _share(docs, tokenizer_file)

    @F.pandas_udf("token_ids binary, decodes_back boolean")
    @frugal
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        decoder = TokenDecoder(shared.value)
        for texts, ids in _encoded(shared.value, batches):
            same = [decoder.decode(one) == (text or "") for one, text in zip(ids, texts)]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "decodes_back": pd.Series(same, dtype=bool)})

    docs = bound_batches(docs).drop("token_ids", "decodes_back")
    held = unused_name(docs, "encoded")
    encoded = docs.withColumn(held, encode(F.col("text"))).select("*", f"{held}.*").drop(held)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` with decoded_text, the text of its token_ids; null ids give the empty text."""
    shared = _share(encoded, tokenizer_file)

    @F.pandas_udf("string")
    @frugal
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = TokenDecoder(shared.value)
        for ids in batches:
            yield pd.Series([decoder.decode(one or b"") for one in ids], dtype=object)

    return bound_batches(encoded).withColumn("decoded_text", decode(F.col("token_ids")))
