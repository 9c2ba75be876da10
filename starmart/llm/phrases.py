"""Phrases of two and three words that occur together more often than their parts suggest.

Counting goes in steps, each over the whole texts.  Words are counted; phrases of frequent
words are counted by hashes, which may add candidates but can't lose one; the candidates
become double-array tries.  In each task all places of a text go down a trie together, word
by word, and the states they reach are counted.  What tasks broadcast has a fixed size:
filters of ``FILTER_BITS`` and tries of at most ``TRIE_PHRASES`` phrases, one after another.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import bounded
from starmart.llm.staging import staged

FILTER_BITS, TRIE_PHRASES = 26, 3 << 18
#: Upper bits of a hash by which hashes are dealt into groups, each counted by one task.
GROUP_BITS = 10
#: Bits of a digit; three digits must hold the number of any word of a trie.
DIGIT_BITS = 8
_DIGIT = (1 << DIGIT_BITS) - 1
#: Bytes of text whose words are handled together, and states reached that are counted together.
BLOCK_BYTES, COUNTED = 2 << 20, 1 << 23
_ENDS = bytes(46 if chr(i) in ",;:!?\n\v\f\r" else i for i in range(256)).lower()
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of texts in one language: ``places`` point into ``distinct``, where a full stop ends each piece."""

    def __init__(self, lang: str, texts: list[bytes | None]):
        joined = b".".join(text.translate(_ENDS) for text in texts if text)
        coded = pa.array(joined.replace(b".", b" . ").split() + [b"."], pa.binary()).dictionary_encode()
        self.lang, self.distinct, self.places = lang, coded.dictionary, coded.indices.to_numpy()

    def is_word(self) -> np.ndarray:
        return pc.not_equal(self.distinct, b".").to_numpy(zero_copy_only=False)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Of each place: the word's checksum, and the hash of the language and the word."""
        sums = np.array([zlib.crc32(word) for word in self.distinct.to_pylist()], np.uint64)[self.places]
        return sums, _mix(np.uint64(zlib.crc32(self.lang.encode())), sums)


def _mix(before: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    return ((before ^ word) + np.uint64(1)) * _FACTOR ^ (before >> np.uint64(29))


def _over_words(docs: DataFrame, emit: Callable[[Words], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``emit`` for the words of each block of texts and language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", BLOCK_BYTES):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary())
                if (rows := emit(Words(lang, texts.to_pylist()))) is not None:
                    yield rows

    return docs.mapInArrow(run, schema)


def _filter(hashes: DataFrame) -> Broadcast:
    """A bit for each upper part of a hash; the rows that reach the driver are bounded by ``FILTER_BITS``."""
    part = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    longs = hashes.groupBy(F.shiftright(part, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    held = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    held[longs["at"].to_numpy()] = longs["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(held)


def _passes(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    part = hashes >> np.uint64(64 - FILTER_BITS)
    return (held[(part >> np.uint64(6)).astype(np.int64)] >> (part & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrase_hashes(words: Words, frequent: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """First places and hashes of the phrases of two and of three words that pass the filter ``frequent``."""
    sums, hashes = words.hashes()
    good = _passes(frequent, hashes) & words.is_word()[words.places]
    found = []
    starts = np.flatnonzero(good)
    for length in (2, 3):
        starts = starts[starts + length - 1 < len(sums)]
        starts = starts[good[starts + length - 1]]
        mixed = hashes[starts]
        for i in range(1, length):
            mixed = _mix(mixed, sums[starts + i])
        found.append((starts, mixed))
    return found


def _grouped(hashes: np.ndarray) -> pa.RecordBatch:
    """Sorted hashes as a row for each group that has any: a shuffle moves a few long rows instead of one for each hash."""
    firsts = np.searchsorted(hashes, np.arange(1 << GROUP_BITS, dtype=np.uint64) << np.uint64(64 - GROUP_BITS))
    held = np.flatnonzero(np.diff(firsts, append=len(hashes)))
    ends = (np.append(firsts[held], len(hashes)) * hashes.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(ends), pa.py_buffer(hashes)])
    return pa.record_batch({"part": pa.array(held, pa.int32()), "hashes": packed})


class PhraseTrie:
    """A double-array trie over languages and words.

    Each is a number written with three digits, and each digit leads one state further: to
    ``base[state] + digit``, if ``check`` names the state there.
    """

    def __init__(self, langs: pa.Array, phrases: pa.Array):
        words = pc.split_pattern(phrases, " ")
        lengths = pc.list_value_length(words).to_numpy()
        coded = pa.concat_arrays([langs, words.flatten()]).cast(pa.binary()).dictionary_encode()
        self.symbols, codes = coded.dictionary, coded.indices.to_numpy()
        path = np.full((len(langs), 4), -1, np.int64)
        path[:, 0] = codes[:len(langs)]
        row = np.repeat(np.arange(len(langs)), lengths)
        path[row, 1 + np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = codes[len(langs):]

        # Numbers of nodes: of each phrase's last one, and of each node's parent with the digit between them.
        node, parents, digits, count = np.zeros(len(langs), np.int64), [], [], 1
        for column, shift in itertools.product(range(4), (2 * DIGIT_BITS, DIGIT_BITS, 0)):
            rows = path[:, column] >= 0
            edges, place = np.unique(node[rows] << DIGIT_BITS | path[rows, column] >> shift & _DIGIT, return_inverse=True)
            parents.append(edges >> DIGIT_BITS)
            digits.append(edges & _DIGIT)
            node[rows] = count + place
            count += len(edges)
        parent, digit = np.concatenate(parents), np.concatenate(digits)
        firsts = np.flatnonzero(np.diff(parent, prepend=-1))
        base = self._lay_out(digit, firsts, np.diff(np.append(firsts, len(parent))))
        state = np.append(0, np.repeat(base, np.diff(np.append(firsts, len(parent)))) + digit)
        size = int(state.max()) + 1 + (1 << DIGIT_BITS)
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[state[parent[firsts]]] = base
        self.check[state[1:]] = state[parent]
        self.states = state[node]

    @staticmethod
    def _lay_out(digit: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A base for each group of siblings, so that no two nodes meet: large groups one after another, others between them."""
        base = np.zeros(len(firsts), np.int64)
        large = np.flatnonzero(sizes > 16)
        base[large] = 1 + (np.arange(len(large)) << DIGIT_BITS)
        room = (len(large) << DIGIT_BITS) + 4 * len(digit) + 2
        taken = np.zeros(room + (1 << DIGIT_BITS), bool)
        taken[0] = True
        group = np.repeat(np.arange(len(firsts)), sizes)
        taken[(base[group] + digit)[sizes[group] > 16]] = True
        open_groups, draw = sizes <= 16, np.random.default_rng(0)
        while open_groups.any():
            base[open_groups] = draw.integers(1, room, int(open_groups.sum()))
            members = np.flatnonzero(open_groups[group])
            places = base[group[members]] + digit[members]
            owner = np.zeros(len(taken), np.int32)
            owner[places] = group[members]
            refused = np.zeros(len(firsts), bool)
            refused[group[members][taken[places] | (owner[places] != group[members])]] = True
            taken[places[~refused[group[members]]]] = True
            open_groups &= refused
        return base

    def reached(self, words: Words) -> list[np.ndarray]:
        """The states reached at the ends of words, from all places of ``words`` together: after one, two and three words."""
        symbols = pc.fill_null(pc.index_in(words.distinct, self.symbols), -1).to_numpy()
        symbols = np.where(words.is_word(), symbols, -1)[words.places]
        lang = pc.index_in(pa.scalar(words.lang.encode(), pa.binary()), self.symbols).as_py()
        starts = np.arange(0 if lang is None else len(symbols))
        starts, states = self._down(starts, np.zeros(len(starts), np.int32), np.full(len(starts), lang or 0))
        levels = []
        for depth in range(3):
            inside = starts + depth < len(symbols)
            starts, states = starts[inside], states[inside]
            starts, states = self._down(starts, states, symbols[starts + depth])
            levels.append(states.astype(np.int32))
        return levels

    def _down(self, starts: np.ndarray, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts whose state has a way down by its symbol, and the states there."""
        known = symbols >= 0
        starts, states, symbols = starts[known], states[known], symbols[known]
        for shift in (2 * DIGIT_BITS, DIGIT_BITS, 0):
            below = self.base[states] + (symbols >> shift & _DIGIT)
            there = self.check[below] == states
            starts, states, symbols = starts[there], below[there], symbols[there]
        return starts, states


def _count_phrases(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """How often each candidate (lang, phrase) of a bounded number occurs: lang, phrase, a."""
    table = candidates.select("lang", "phrase").toArrow()
    langs, phrases = (pa.concat_arrays([pa.array([], pa.string()), *(chunk.cast(pa.string()) for chunk in table[name].chunks)]) for name in ("lang", "phrase"))
    sent = docs.sparkSession.sparkContext.broadcast((PhraseTrie(langs, phrases), langs, phrases))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, langs, phrases = sent.value
        counts, waiting = np.zeros(len(trie.check), np.int64), []
        for batch in bounded(batches, "text", BLOCK_BYTES):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary())
                waiting += trie.reached(Words(lang, texts.to_pylist()))[1:]
            if sum(map(len, waiting)) > COUNTED:
                counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                waiting.clear()
        counts += np.bincount(np.concatenate([np.zeros(0, np.int32), *waiting]), minlength=len(counts))
        reached = counts[trie.states]
        held = pa.array(np.flatnonzero(reached))
        yield pa.record_batch({"lang": langs.take(held), "phrase": phrases.take(held), "a": pa.array(reached[reached > 0])})

    return docs.mapInArrow(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def find_phrases(docs: DataFrame, least: int = 10, listed: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``listed`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the lowest score, ``n``
    all words of the language.  The score is a million times a²/(l·r), rounded down.  Phrases
    that occur fewer than ``least`` times don't count, nor do those that a longer one holds
    in at least ``absorbed`` percent of their places.  A null text is empty, a null language
    ``und``; repeated rows count each time; other columns aren't read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def count_words(words: Words) -> pa.RecordBatch:
        counts = np.bincount(words.places, minlength=len(words.distinct))
        kept = words.is_word()
        distinct = words.distinct.filter(pa.array(kept))
        return pa.record_batch({"lang": pa.array([words.lang] * len(distinct), pa.string()), "phrase": distinct.cast(pa.string()), "a": counts[kept]})

    counted = staged(_over_words(docs, count_words, "lang string, phrase string, a long")
                     .groupBy("lang", "phrase").agg(F.sum("a").alias("a")), "words")
    totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = counted.where(F.col("a") >= least)

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.array([zlib.crc32(text.encode()) for text in batch[name].to_pylist()], np.uint64) for name in ("lang", "phrase")]
            yield pa.record_batch({"hash": _mix(*sums).view(np.int64)})

    words_held = _filter(frequent.select("lang", "phrase").mapInArrow(hash_words, "hash long"))

    def hash_phrases(words: Words) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate([mixed for _, mixed in _phrase_hashes(words, words_held.value)]), return_counts=True)
        return _grouped(np.repeat(hashes, np.minimum(counts, least)))

    def often(group: pa.Table) -> pa.Table:
        hashes, counts = np.unique(np.frombuffer(b"".join(group["hashes"].to_pylist()), np.uint64), return_counts=True)
        return pa.table({"hash": hashes[counts >= least].view(np.int64)})

    hot = staged(_over_words(docs, hash_phrases, "part int, hashes binary").groupBy("part").applyInArrow(often, "hash long"), "phrase-hashes")
    phrases_held = _filter(hot)

    def spell_phrases(words: Words) -> pa.RecordBatch:
        texts, hashes = [], []
        for length, (starts, mixed) in enumerate(_phrase_hashes(words, words_held.value), 2):
            kept = _passes(phrases_held.value, mixed)
            spelled = pc.binary_join_element_wise(
                *[words.distinct.take(pa.array(words.places[starts[kept] + i])) for i in range(length)], b" ").dictionary_encode()
            first = np.zeros(len(spelled.dictionary), np.int64)
            first[spelled.indices.to_numpy()] = np.arange(len(spelled))
            texts.append(spelled.dictionary)
            hashes.append(mixed[kept][first])
        spelled = pa.concat_arrays(texts).cast(pa.string())
        return pa.record_batch({"lang": pa.array([words.lang] * len(spelled), pa.string()), "phrase": spelled, "hash": np.concatenate(hashes).view(np.int64)})

    candidates = staged(_over_words(docs, spell_phrases, "lang string, phrase string, hash long").distinct()
                        .join(hot, "hash", "left_semi"), "phrase-candidates")
    tries = -(-candidates.count() // TRIE_PHRASES)
    counts = counted.limit(0)
    for i in range(tries):
        counts = counts.unionByName(_count_phrases(docs, candidates.where(F.crc32(F.col("phrase").cast("binary")) % tries == i)))
    return rank_phrases(staged(counts.where(F.col("a") >= least), "phrases"), frequent, totals, listed, absorbed)


def rank_phrases(phrases: DataFrame, words: DataFrame, totals: DataFrame, listed: int, absorbed: int) -> DataFrame:
    """Score counted phrases by their lowest cut, drop those that longer ones absorb, and list the best."""
    spelled = phrases.withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = spelled.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"), "words").select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    known = phrases.unionByName(words)
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(
        known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr("(1000000BD * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = spelled.where(F.size("words") == 3).select("lang", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"), F.col("a").alias("held"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    kept = lowest.join(longest, ["lang", "phrase"], "left").where(F.col("held").isNull() | (100 * F.col("held") < absorbed * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.col("phrase"))
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
