"""Byte-level BPE, ranked search and phrases against plain versions, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from starmart.llm import bytebpe, phrases, ranked

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(7)
    words = ["the", "The", "of", "re-do", "été", "İx", "naïve\tor", "12a", "don't", "中文字", "😀"] + [f"w{i}" for i in range(12)]
    ends = [" ", " ", " ", "  ", ", ", ".\n", "\x85", "\xa0", "-"]
    made = ["".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(60))) for _ in range(150)]
    return [None, "", " ", "...", made[0], made[0], "long " * 30_000, *made]


def test_byte_ids_equal_the_library_s(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bytebpe.PATTERN, mergeable_ranks=bytebpe.read_ranks(path), special_tokens={})
    odd = [*texts, "a" * 3000, "x" + " " * 900, "".join(map(chr, range(0x20, 0x600))), "՘࢏ is new", "qzjx" * 60]
    docs = spark.createDataFrame([(i, text, "kept out") for i, text in enumerate(odd)], "doc_id int, text string, ids string").repartition(3)
    found = bytebpe.decode_ids(bytebpe.encode_texts(docs, path), path).collect()
    assert len(found) == len(odd)
    for row in found:
        text = odd[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bytebpe.encode_texts(docs.limit(0), path).count() == 0


def test_search_equals_scoring_every_document(spark, texts, monkeypatch):
    monkeypatch.setattr(ranked, "OPENED", 3)
    terms = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = [(1, "the w1 w2 of été"), (2, "w3 w3 w4 naïve"), (3, None), (4, "..."), (5, "unknown"), (6, "don't 12a long"), (7, texts[9])]
    held = [Counter(terms(text)) for text in texts]
    n_docs, n_terms = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    expected = set()
    for item, text in items:
        scores = Counter()
        for term in set(terms(text)):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in h for h in held) + 1)))
            for doc, h in enumerate(held):
                size = 10 + 90 * sum(h.values()) * n_docs // n_terms
                scores[doc] += weight * (1_000_000_000 * h[term] // (1000 * h[term] + 8 * size)) if term in h else 0
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:10]
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(row) for row in ranked.search_documents(docs, asked).collect()} == expected
    assert ranked.search_documents(docs.limit(0), asked).count() == 0 == ranked.search_documents(docs, asked.limit(0)).count()


def test_phrases_equal_counting_all(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 50)
    langs = [None, "en", "de", "und"]
    draw = random.Random(2)
    dense = [" ".join(draw.choices(["a", "B", "c,", "dé", "e.", "f", "G"], [5, 4, 3, 3, 2, 1, 1], k=60)) for _ in range(60)]
    rows = [(langs[i % 4], text, i) for i, text in enumerate([*texts, *dense])]
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    expected = set()
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= 10}
        absorbed = {part for p, a in kept.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * kept[part]}
        scored = []
        for p in kept.keys() - absorbed:
            score, k = min((10**6 * kept[p]**2 // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -kept[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        expected |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                     for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:20], 1)}
    docs = spark.createDataFrame(rows, "lang string, text string, a int").repartition(3)
    assert len(expected) > 20
    assert {tuple(row) for row in phrases.find_phrases(docs, listed=20).collect()} == expected
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_hashes_travel_in_few_rows():
    hashes = np.sort(np.random.default_rng(0).integers(0, 1 << 64, 50_000, np.uint64).repeat(2))
    groups = phrases._grouped(hashes).to_pydict()
    assert len(groups["part"]) == 1 << phrases.GROUP_BITS
    held = [np.frombuffer(packed, np.uint64) for packed in groups["hashes"]]
    assert np.array_equal(np.concatenate(held), hashes)
    assert all((part == rows >> np.uint64(64 - phrases.GROUP_BITS)).all() for part, rows in zip(groups["part"], held, strict=True))
    assert phrases._grouped(hashes[:0]).num_rows == 0
