"""Corpus operators against plain versions of what they compute, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import bpe, fingerprints, licenses, neighbours, packing, quality, repeats, sharding, simhash, tokens, wavelet
from starmart.llm.queries import tokenizer_path

PASSAGE = "a passage of well over fifty bytes that several of these documents share, é included. "
# Made-up texts: null, empty, repeated, long without spaces, and strings of special tokens.
TEXTS = [None, "", "", PASSAGE + "one", PASSAGE + "one", "Two. " + PASSAGE, "x" * 9000, "it's <|endoftext|> 12,5 中文 é\t!!",
         "the plain text of one more document with its own words"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "s", "en") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, source string, lang string")


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_encoding_matches_the_library(docs, ids):
    found = by_id(bpe.decode_ids(bpe.encode_texts(docs, tokenizer_path()), tokenizer_path()))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids(text)
        assert found[i].decoded == tokenizer.decode(ids(text), skip_special_tokens=False)


def test_letters_of_all_scripts_match_the_library(ids):
    letters = [chr(c) for c in (*range(0x80, 0x3400), *range(0xAB00, 0xAC80)) if chr(c).isalpha()]
    accented = [letter + chr(accent) for letter in "aEi" for accent in range(0x300, 0x370)]
    texts = [word + end for word in [*letters, *accented, "<|endoftext|>\u0338"] for end in ("", ",", "b;")] + [None]
    encode = tokens.text_encoder(tokens.read_tokenizer(tokenizer_path()))
    assert [np.frombuffer(found, "<u4").tolist() for found in encode(pa.array(texts))] == [ids(text) for text in texts]


def test_packing_is_gapless_and_whole(docs, ids):
    rows = packing.pack_pieces(packing.cut_documents(docs, tokenizer_path(), 1, 64), 64).toPandas()
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *np.cumsum(group.length)[:-1]]
        assert group.length.sum() <= 64
    for i, text in enumerate(TEXTS):
        mine = rows[rows.doc_id == i].sort_values("piece")
        whole = np.array([*ids(text), 1], "<u4")
        assert [zlib.crc32(whole[s:s + n].tobytes()) for s, n in zip(mine.start, mine.length, strict=True)] == mine.ids_crc32.tolist()


def test_exchanges_empty_a_bin():
    lengths = [6, 6, 4, 4, 5, 5]
    assert len(packing.improve([[0], [1], [2, 3], [4, 5]], lengths, 10)) == 3


def test_packing_searches_all_sequences_with_room():
    lengths = [2058, 1044, 1034, 1004, 1004] * 400
    packed = packing.improve(packing.best_fit(lengths, 4096), lengths, 4096)
    assert sorted(i for members in packed for i in members) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in members) for members in packed) <= 4096
    assert len(packed) == 600  # two of three sequences hold three pieces each, and best fit alone makes over 700


def test_shards_read_back(docs, ids):
    found = by_id(wavelet.read_documents(wavelet.write_shards(docs, tokenizer_path(), 2)))
    start = found[None].n_tokens
    for i, text in enumerate(TEXTS):
        whole = np.array([*ids(text), 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(whole), zlib.crc32(whole.tobytes()))
        start += len(whole)


def test_shard_access_count_and_select():
    ids = np.random.default_rng(1).integers(0, 300, 2000).astype("<u4")
    shard = wavelet.Shard(wavelet.write_shard([5, None], [100, 2000], ids))
    assert shard.access(1777) == ids[1777]
    places = np.flatnonzero(ids == 7).tolist()
    assert [shard.select(7, k) for k in range(shard.count(7))] == places


def test_near_duplicates_share_a_component(docs):
    found = by_id(simhash.near_duplicates(docs, 3, 2))
    assert [found[i].component_id for i in range(5)] == [0, 0, 0, 3, 3]
    assert found[0].fingerprint == "0" * 16


@pytest.mark.parametrize("paired", [50, 2])
def test_linked_fingerprints_match_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = np.random.default_rng(0)
    prints = sorted({int(12345 << 20) ^ sum(1 << int(b) for b in set(rng.integers(0, 63, 3))) for _ in range(60)})
    label = {p: p for p in prints}
    for _ in prints:
        label = {p: min(label[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    found = dict(simhash.connected_components(links).collect())
    assert {p: found.get(p, p) for p in prints} == label


@pytest.mark.parametrize("block_bytes", [2 << 20, 100])
def test_repeats_match_brute_force(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    found = by_id(repeats.remove_repeats(docs.where("doc_id is not null")))
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        windows = [body[p:p + 50] for p in range(len(body) - 49)]
        for p, window in enumerate(windows):
            gone[p:p + 50] |= window in seen
        seen.update(windows)
        assert found[i].removal.kept == np.frombuffer(body, np.uint8)[~gone].tobytes()
        assert found[i].size == "clash"
        assert (found[i].text is None) == (text is None)


def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "cast(id % 7 as string) as text")
    rows = sharding.assign_shards(docs, [1.0, 1.0, 2.0], [1.0, 1.0, 2.0, 1.0]).toPandas()
    for _, group in rows.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))
    assert set(rows.grown_shard[rows.grown_shard != rows["shard"]]) == {3}
    assert 0.45 < (rows["shard"] == 2).mean() < 0.55


def test_edited_copies_and_equal_fingerprints(docs):
    found = by_id(fingerprints.compare_edited(docs.where("doc_id is not null")))
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[i - 1][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[3].fingerprint == found[4].fingerprint
    assert found[4].near_next == 1


def test_quality_keeps_prose_and_drops_junk(spark):
    # Made-up prose and junk.
    rows = [(i, ("good words in a row of prose number " if i % 2 else "$$$ ### !!! ") * (1 + i % 5), f"s{i % 3}", "en") for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    found = by_id(quality.judge(docs, labels))
    assert all(found[i].keep == bool(i % 2) for i in range(100, 200))
    assert 500 in found


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8)).astype("f4")
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 5).toPandas()
    for query, group in found.sort_values("rank").groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        want = [i for i in np.lexsort((np.arange(300), -scores.round(9))) if i != query][:5]
        assert group.vec_id.tolist() == want


def test_insults_are_toxic_whatever_the_quality(spark):
    # Made-up prose, every fourth text with an insult.
    rows = [(i, f"good words in a row of prose number {i}" + ", you Moron!" * (i % 4 == 0), "s", "en") for i in range(200)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").selectExpr("*", "'clash' AS toxic")
    found = by_id(quality.judge(docs, labels))
    assert all(found[i].keep and found[i].toxic == (i % 4 == 0) for i in range(100, 200))


def test_queries_of_a_list_are_split_and_meet_all_its_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 100)
    rows = lambda count, key: spark.range(count).selectExpr("0 list", f"id {key}", "array(1.0D) embedding")
    posted, asked = neighbours._dealt(rows(250, "key"), rows(1000, "query_id"))
    group = ["list", "part", "query_part"]
    assert asked.groupBy(*group).count().agg({"count": "max"}).first()[0] < 200
    pairs = asked.drop("embedding").join(posted.drop("embedding"), group).select("query_id", "key")
    assert pairs.count() == pairs.distinct().count() == 250_000


@pytest.mark.parametrize("third", range(3))
def test_searches_leave_and_enter_a_tight_group(third):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(21_000, 8))
    vectors[third * 7000:(third + 1) * 7000] = 3 + rng.normal(size=(7000, 8)) / 100
    centroids = neighbours.Centroids(neighbours._lift(vectors, np.linalg.norm(vectors, axis=1).max()), 10)
    for query in np.hstack([vectors[::50], np.zeros((420, 1))]):
        assert np.linalg.norm(centroids.centres - query, axis=1).argmin() in centroids.search(query)


def test_license_families_and_unknown(spark):
    texts = ["words\nLicensed under the Apache License, Version 2.0.", "Released under the MIT License.", "He got a driving licence", None, ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.paragraph, r.family) for r in found.collect()} == {0: (1, "apache"), 1: (0, "mit"), 2: (0, "unknown")}


def test_reserved_rights_are_a_notice(spark):
    texts = ["words\nAll rights reserved.", "They reserved a table.", "Under CC BY 4.0"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.paragraph, r.family) for r in found.collect()} == {0: (1, "proprietary"), 2: (0, "cc-by")}


def test_wrapped_notices_are_found_once(spark):
    gpl = ("/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as\n"
           " * published by the Free Software Foundation. */")
    bsd = ("# Copyright the authors.\n#\n# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are\n# met:")
    mpl = "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0."
    mit = "Permission is hereby granted, free of\ncharge, to any person\nobtaining a copy\nof this software"
    texts = [gpl, bsd, mpl, mit, "Licensed under the MIT License\nLicensed under the BSD License", "Licensed under the\n\nMIT"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("family != 'unknown'")
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [
        (0, 0, "gpl"), (1, 2, "bsd"), (2, 0, "mpl"), (3, 0, "mit"), (4, 0, "mit"), (4, 1, "bsd")]
