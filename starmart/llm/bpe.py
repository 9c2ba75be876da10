"""BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of a word ends in exactly one token for each of the word's prefixes.
An automaton over the vocabulary finds the tokens that end at each position; the
one that belongs there is the one that no merge would join to the last token of
the prefix before it.  Following these last tokens back from the end of the word
gives the ids that applying the merges in order would give, in time linear in the
length of the word.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tokens
from starmart.llm.batches import bounded

#: Pairs of tokens whose compatibility a worker remembers.
PAIRS_KEPT = 60_000
_WORD_END = "\0"


class PrefixEncoder:
    """Encodes with the vocabulary and merges of a tokenizer's definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        unsupported = [k for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or unsupported or config["decoder"] or config["post_processor"]:
            raise ValueError(f"only plain BPE is supported, not {unsupported or 'this model, decoder or post-processor'}")
        added = {t["content"]: t["id"] for t in config["added_tokens"]}
        if any(t[k] for t in config["added_tokens"] for k in ("normalized", "lstrip", "rstrip", "single_word")):
            raise ValueError("added tokens that are normalised or take in their surroundings are not supported")
        self._tokenizer = tokens.plain_tokenizer(definition)
        self._added = added
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._end = model.get("end_of_word_suffix") or ""
        self._load(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self._apart_kept = functools.lru_cache(PAIRS_KEPT)(self._apart)

    def _load(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        self._merge: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._rank = dict.fromkeys(vocab.values(), -1)
        for rank, (left, right) in enumerate(merges):
            token, pair = vocab[left + right], (vocab[left], vocab[right])
            if token in self._halves:
                raise ValueError(f"two merges make the token {left + right!r}")
            self._merge[pair], self._halves[token], self._rank[token] = rank, pair, rank
        # A token that earlier merges would have cut differently never appears.
        reached = {t for t in vocab.values() if t not in self._halves}
        for token, (left, right) in self._halves.items():
            if left in reached and right in reached and self._apart(left, right, 2 * self._rank[token]):
                reached.add(token)
        self._matches = ahocorasick.Automaton()
        for text, token in vocab.items():
            if token in reached:
                key = text.removesuffix(self._end) + _WORD_END if self._end and text.endswith(self._end) else text
                self._matches.add_word(key, (token, len(key)))
        self._matches.make_automaton()

    def _apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether two neighbouring tokens stay apart while all merges are applied.

        This goes back in time through the pieces that met at the border, the later
        one first.  ``limit`` is twice the rank of the merge that ended a pair of
        pieces, plus one if an equal merge further left would have come first.
        """
        while True:
            merge = self._merge.get((left, right))
            if merge is not None and 2 * merge < limit:
                return False
            before, after = self._rank[left], self._rank[right]
            if before == after == -1:
                return True
            if before > after:
                limit, left = 2 * before, self._halves[left][1]
            else:
                limit, right = 2 * after + 1, self._halves[right][0]

    def _encode_piece(self, piece: str) -> list[int]:
        word = piece + _WORD_END if self._end else piece
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for end, (token, length) in self._matches.iter(word):
            start = end + 1 - length
            if last[end + 1] is None and (start == 0 or last[start] and self._apart_kept(last[start][0], token)):
                last[end + 1] = token, length
        ids, at = [], len(word)
        while at:
            if last[at] is None:
                raise ValueError(f"the vocabulary can't spell {piece[:50]!r}")
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; strings of added tokens get their own ids."""
        ids: list[int] = []
        for part in self._split.split(text) if self._split else [text]:
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                plain = self._tokenizer.normalizer.normalize_str(part) if self._tokenizer.normalizer else part
                for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self._encode_piece(piece)
        return ids

    def encode_words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the ``distinct`` words, and how many each has; words of letters alone are normalised together."""
        words = distinct.to_pylist()
        plain = [word for word in words if word.isalpha()]
        text = " ".join(plain)
        text = self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text
        pieces = [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        found = dict(zip(plain, pieces, strict=True)) if len(pieces) == len(plain) else {}
        ids = (self._encode_piece(found[word]) if word in found else self.encode(word) for word in words)
        return tokens.lay_out([np.array(i, "<u4") for i in ids])


@functools.lru_cache(2)
def _text_encoder(definition: str) -> tokens.TextEncoder:
    return tokens.TextEncoder(PrefixEncoder(definition).encode_words)


@functools.lru_cache(2)
def _token_texts(definition: str) -> dict[int, str]:
    config = json.loads(definition)
    return {i: t for t, i in config["model"]["vocab"].items()} | {t["id"]: t["content"] for t in config["added_tokens"]}


def decode(ids: bytes, texts: dict[int, str]) -> str:
    """The tokens of ``ids`` with spaces between them, as a tokenizer without a decoder joins them."""
    return " ".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ``ids`` (little-endian unsigned 32-bit integers) of every whole text; null is empty."""
    definition = tokens.read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", tokens.LOOKED_UP):
            ids = _text_encoder(definition)(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that the ids of ``encoded`` (doc_id, ids) stand for."""
    definition = tokens.read_tokenizer(tokenizer_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "ids"):
            texts = [decode(ids.as_py(), _token_texts(definition)) for ids in batch["ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, decoded string")
