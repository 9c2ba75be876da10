"""Licence notices in documents.

A multinomial logistic regression over single words and word pairs, trained on common
wordings of licence notices and on ordinary sentences about licences, names the
family of a paragraph.  A paragraph is a line, or the fewest neighbouring lines that
together have most words of a template, since notices are often wrapped.  It counts as
a notice only if the regression is sure enough and it also has most words of one of the
family's templates; otherwise it is unknown.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common wordings of notices by family; the last family holds what isn't a notice.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
               "This project is released under the Apache License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "bsd": ["Licensed under the BSD License", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "proprietary": ["All rights reserved"],
    "unknown": ["All seats were reserved and nobody had rights to them", "She reserved a room, and equal rights matter to all of them",
                "You need a license to drive a car", "The licence was granted by the city last year",
                "He asked for permission to leave", "Copyright law is hard to read", "The general public was free to use the software",
                "The work is under way and the version is new", "She released the record under another name"],
}
PROPRIETARY, UNKNOWN = "proprietary", "unknown"
#: Parts of words by which a paragraph speaks of licences, even if it matches no template.
_MENTIONS = r"(?i)licen[sc]|permission|redistribut"
#: Words of the templates that many other texts have too.
_ORDINARY = {"and", "by", "can", "charge", "creative", "form", "free", "general", "international", "person", "program", "project",
             "public", "software", "source", "the", "this", "under", "version", "with", "work", "you"}
_WORDS = r"[^\p{L}\p{N}]+"
#: Lines that a wrapped notice may take until it has enough words of its template.
WRAPPED = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), _WORDS)), "")


def _telling(least_match: float) -> str:
    """A pattern found in each text that speaks of licences or has ``least_match`` of the words of a notice's template.

    Of each template it holds one word more than a match may lack, the longest that aren't ordinary.
    """
    telling = set()
    for template in (t for family, templates in TEMPLATES.items() if family != UNKNOWN for t in templates):
        words = sorted(set(re.findall(r"[^\W_]+", template.lower())), key=lambda w: (w in _ORDINARY, -len(w), w))
        telling.update(words[:len(words) - math.ceil(least_match * len(words) - 1e-9) + 1])
    return rf"{_MENTIONS}|(?<![a-z0-9])(?:{'|'.join(sorted(telling))})(?![a-z0-9])"


def _templates(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(i).cast("double").alias("label"), F.lit(t).alias("paragraph"))
            for i, family in enumerate(TEMPLATES.values()) for t in family]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def train(spark: SparkSession) -> PipelineModel:
    """Fit the regression on TEMPLATES, each also with words around it."""
    around = F.array(*[F.lit(x) for x in ("{}", "{} see the file for details", "copyright 2020 the authors {}", "{} {}")])
    rows = _templates(spark).select("label", F.explode(F.transform(around, lambda a: F.replace(a, F.lit("{}"), F.col("paragraph")))).alias("paragraph"))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=_WORDS),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="by_word", numFeatures=1 << 12, binary=True),
        HashingTF(inputCol="pairs", outputCol="by_pair", numFeatures=1 << 12, binary=True),
        VectorAssembler(inputCols=["by_word", "by_pair"], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=25, family="multinomial"),
    ]).fit(rows)


def _paragraphs(docs: DataFrame, least_match: float) -> DataFrame:
    """doc_id, number (of the first line) and paragraph, for each text in ``docs`` that may be a notice or speaks of licences."""
    telling = _telling(least_match)
    lines = docs.where(F.col("text").rlike(telling)).select("doc_id", F.split("text", "\n").alias("lines"))
    lines = lines.withColumn("told", F.transform("lines", lambda x: x.rlike(telling)))

    def around(at: Column) -> Column:
        first = F.greatest(at - (WRAPPED - 1), F.lit(0))
        part = lambda c: F.slice(c, first + 1, at - first + WRAPPED)
        return F.struct(first.alias("first"), (at - first).alias("at"), part("lines").alias("near"), part("told").alias("told"))

    places = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("told", i))
    near = lines.select("doc_id", F.inline(F.transform(places, around))).withColumn("words", F.transform("near", _words))

    def has(template: Column, start: Column, count: Column) -> Column:
        shared = F.array_intersect(template, F.flatten(F.slice("words", start + 1, count)))
        return F.size(shared) >= least_match * F.size(template) - 1e-9

    def fewest(templates: Column, run: Column) -> Column:
        start, count = run["start"], run["count"]
        return (F.exists(templates, lambda t: has(t, start, count))
                & ~F.exists(templates, lambda t: has(t, start, count - 1) | has(t, start + 1, count - 1))
                & F.forall(F.slice("words", start + 1, count), lambda w: F.size(w) > 0))

    starts = lambda count: F.filter(F.sequence(F.col("at") - count + 1, F.col("at")), lambda s: (s >= 0) & (s + count <= F.size("near")))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(WRAPPED)), lambda count: F.transform(
        starts(count), lambda s: F.struct(s.alias("start"), count.alias("count")))))
    # Reserved rights often stand beside a licence, so neither hides the other.
    kinds = {"reserved": [PROPRIETARY], "licensed": [f for f in TEMPLATES if f not in (PROPRIETARY, UNKNOWN)]}
    templates = {k: F.array(*[_words(F.lit(t)) for f in families for t in TEMPLATES[f]]) for k, families in kinds.items()}
    near = near.withColumns({k: F.filter(ts, lambda t: has(t, F.lit(0), F.size("near"))) for k, ts in templates.items()})
    matching = lambda kind: F.when(F.size(kind) > 0, F.filter(runs, lambda r: fewest(F.col(kind), r))).otherwise(F.slice(runs, 1, 0))
    found = near.withColumn("runs", F.array_union(*map(matching, kinds)))
    # Each run is taken at the first telling line in it; a line in no run stands alone.
    first = F.filter("runs", lambda r: ~F.exists(F.slice("told", r["start"] + 1, F.col("at") - r["start"]), lambda told: told))
    alone = F.array(F.struct(F.col("at").alias("start"), F.lit(1).alias("count")))
    return found.select("doc_id", "first", "near", F.inline(F.when(F.size("runs") > 0, first).otherwise(alone))).select(
        "doc_id", (F.col("first") + F.col("start")).alias("number"), F.array_join(F.slice("near", F.col("start") + 1, F.col("count")), "\n").alias("paragraph"))


def find_licenses(docs: DataFrame, least_probability: float = 0.5, least_match: float = 0.8) -> DataFrame:
    """The paragraphs of ``docs`` (doc_id, text) that speak of licences, with their family.

    One row per paragraph: doc_id, paragraph (the number of its first line, from 0),
    family, probability and match (the share of a template's words that it has, for the
    best template of the family).  The family is unknown where probability or match are
    too small.  Comment marks don't matter, and no paragraph goes over an empty line.
    Null and empty texts have no paragraphs; repeated rows are each scanned.
    """
    found = train(docs.sparkSession).transform(_paragraphs(docs, least_match))
    families = F.array(*[F.lit(f) for f in TEMPLATES])
    words = _words(F.col("paragraph"))
    best = F.lit(0.0)
    for i, (family, templates) in enumerate(TEMPLATES.items()):
        if family != UNKNOWN:
            shares = [F.size(F.array_intersect(_words(F.lit(t)), words)) / F.size(_words(F.lit(t))) for t in templates]
            best = F.when(F.col("prediction") == i, F.array_max(F.array(*shares))).otherwise(best)
    scored = found.select("doc_id", F.col("number").alias("paragraph"), families[F.col("prediction").cast("int")].alias("family"),
                          F.array_max(vector_to_array("probability")).alias("probability"), best.alias("match"),
                          F.col("paragraph").rlike(_MENTIONS).alias("mentions"))
    sure = (F.col("probability") >= least_probability) & (F.col("match") >= least_match)
    return scored.where(sure | F.col("mentions")).withColumn("family", F.when(sure, F.col("family")).otherwise(UNKNOWN)).drop("mentions")
