"""Licence statements in text, by a trained paragraph classifier that templates confirm.

A multinomial logistic regression on hashed one- and two-word features tells licence families from each
other and from ordinary text. Held-out paragraphs and notices set how sure it must be; likely statements below
that, or that share too few word pairs with the family's templates, are reported as ``unknown``. Lines that were only wrapped
form one paragraph. Everything runs as DataFrame and ``pyspark.ml`` expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.session import cut_lineage

#: Usual wordings of licence notices by family.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file in the project root for full license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the 3-clause BSD License.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "creative_commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
}
#: Licence statements that name no family above.
OTHER_TERMS = (
    "Licensed under the terms of the enclosed agreement.",
    "This work is licensed under a proprietary license. All rights reserved.",
    "Released under a custom license, version 1.",
    "Use of this material requires a commercial license from the publisher.",
)
#: Ordinary sentences with words that notices use.
ORDINARY = (
    "The band released its second record under a new name.",
    "She was granted permission to enter the harbour free of charge.",
    "Drivers must carry their license at all times.",
    "The company published its annual report and sold copies to any person who asked.",
    "The general public may visit the foundation on Sundays.",
    "Version 3 of the timetable was published under the terms agreed in May.",
    "The court held that the license to sell alcohol had expired.",
    "Redistribution of land was permitted under the following conditions.",
    "Copyright law changed in several countries that year.",
    "An Apache helicopter landed near the public library.",
    "Students of MIT built the machine under a research contract.",
    "The software was written for the 2.0 version of the engine.",
)
NONE, OTHER = "none", "unknown"
FEATURES = 1 << 14
SAMPLE = 2000
VARIANTS = 60
ERRORS = 0.001
LEAST_SHARED = 0.5
LEAST_KNOWN = 0.3
LEVELS = [i / 100 for i in range(50, 100, 5)]
#: A line break that only wraps a line: after 46 to 100 characters without a closing sign, before more text.
WRAPPED = r"\n(?<=(?:^|\n)[^\n]{45,99}[^\s.!?:;] ?\r?\n)(?=[^\s*#-])"
WORD = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
NOTICE = r"(?i)licen[cs]|copyright|permission|redistribut|creative commons|spdx"


@dataclass(frozen=True)
class LicenceModel:
    """Fitted classifier, its classes in order, and how sure it must be of a family."""

    model: PipelineModel
    classes: tuple[str, ...]
    least: float


def words(text: Column) -> Column:
    """Lower-case words of letters, digits, dots and hyphens inside them."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _pairs(found: str) -> Column:
    """Every two words in a row."""
    rest = F.greatest(F.size(found) - 1, F.lit(0))
    return F.zip_with(F.slice(found, 1, rest), F.slice(found, 2, rest), lambda a, b: F.concat_ws(" ", a, b))


def _terms(found: str) -> Column:
    return F.concat(F.col(found), _pairs(found))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its number from 0, blank ones included), ``words`` and ``terms`` of every paragraph with a word.

    A paragraph is a line with the lines that it was wrapped into.
    """
    joined = F.regexp_replace("text", WRAPPED, " ")
    lines = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.posexplode(F.split(joined, "\n")).alias("paragraph", "line"))
    return (
        lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).select("doc_id", "paragraph", "line", words(F.col("line")).alias("words"))
        .withColumn("terms", _terms("words"))
    )


def training_rows(docs: DataFrame) -> DataFrame:
    """Labelled paragraphs: templates with words left out, and ordinary lines of the corpus.

    At most ``SAMPLE`` documents, picked by a hash of their id, give ordinary lines: those without any word that
    notices use. Each template and each sentence of ``ORDINARY`` gives ``VARIANTS`` paragraphs, in which about one word in eight is missing.
    """
    spark = docs.sparkSession
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).distinct()
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    plain = cut_lineage(
        paragraphs(picked).where(~F.col("line").rlike(NOTICE)).select(F.lit(NONE).alias("class"), "words", F.xxhash64("doc_id", "paragraph").alias("id"))
    )
    notices = [(family, text) for family, texts in (TEMPLATES | {OTHER: OTHER_TERMS, NONE: ORDINARY}).items() for text in texts]
    base = spark.createDataFrame(notices, "class string, text string").select("class", words(F.col("text")).alias("words"), F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant"))
    kept = F.filter("words", lambda w, i: (F.col("variant") == 0) | (F.pmod(F.xxhash64(w, i, "variant"), F.lit(8)) != 0))
    varied = base.select("class", kept.alias("words"), F.xxhash64("class", "words", "variant").alias("id"))
    return plain.unionByName(varied).where(F.size("words") > 0).withColumn("terms", _terms("words"))


def fit(docs: DataFrame) -> LicenceModel:
    """Classifier for the families of ``TEMPLATES``, with ordinary text from ``docs`` (``doc_id``, ``text``).

    A family must be as likely as gives the most right families and unknown terms among held-out notices, and likelier than in all
    but ``ERRORS`` of the held-out ordinary paragraphs.
    """
    classes = (NONE, OTHER, *TEMPLATES)
    label = F.coalesce(*[F.when(F.col("class") == name, F.lit(float(i))) for i, name in enumerate(classes)])
    rows = cut_lineage(training_rows(docs).withColumn("label", label))
    held_out = F.pmod("id", F.lit(5)) == 0
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=FEATURES, binary=True), Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, probabilityCol="chances", rawPredictionCol="scores", predictionCol="place"),
    ]
    model = Pipeline(stages=stages).fit(rows.where(~held_out).coalesce(2))
    top = F.array_max(F.slice(vector_to_array("chances"), 3, len(TEMPLATES)))
    tried = model.transform(rows.where(held_out)).select("class", top.alias("top"), (F.col("place") == F.col("label")).alias("same"))
    right = lambda least: F.count_if(F.when(F.col("class") == OTHER, F.col("top") < least).otherwise(F.col("same") & (F.col("top") >= least)))
    wrong, *hits = tried.agg(
        F.percentile_approx(F.when(F.col("class") == NONE, F.col("top")), 1 - ERRORS, 10_000), *[right(level).alias(f"at_{level}") for level in LEVELS]
    ).first()
    return LicenceModel(model, classes, max(LEVELS[hits.index(max(hits))], wrong or 0.0))


def _shared(texts: tuple[str, ...]) -> Column:
    """Largest share of a template's word pairs that the paragraph has, over the templates."""
    shares = []
    for text in texts:
        found = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())
        pairs = sorted({" ".join(pair) for pair in zip(found, found[1:])})
        shares.append(F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs)))) / len(pairs))
    return F.greatest(*shares)


def licence_statements(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Every paragraph of ``docs`` (``doc_id``, ``text``; other columns are ignored) that states a licence.

    Returns ``doc_id``, ``paragraph`` (its number from 0, see ``paragraphs``), ``family`` (a family or ``unknown``), ``probability`` and
    ``shared`` (share of the closest template's word pairs, at least ``LEAST_KNOWN``). Of two equally likely families the first in
    ``TEMPLATES`` is named. Texts without such a paragraph, empty and NULL texts give no rows; repeated rows give repeated results.
    """
    chances = vector_to_array("chances")
    families = F.slice(chances, 3, len(TEMPLATES))
    scored = model.model.transform(paragraphs(docs)).select("doc_id", "paragraph", "words", chances[0].alias("none"), families.alias("families"))
    likely = scored.where("none < 0.5").select("*", F.array_max("families").alias("top"), _pairs("words").alias("pairs"))
    named = likely.withColumn("best", F.element_at(F.array(*[F.lit(c) for c in TEMPLATES]), F.array_position("families", F.col("top")).cast("int")))
    own = F.coalesce(*[F.when(F.col("best") == name, _shared(texts)) for name, texts in TEMPLATES.items()])
    shared = named.withColumn("own", own).withColumn("shared", F.greatest("own", _shared(OTHER_TERMS)))
    sure = (F.col("top") >= model.least) & (F.col("own") >= LEAST_SHARED)
    return shared.where(F.col("shared") >= LEAST_KNOWN).select(
        "doc_id", "paragraph", F.when(sure, F.col("best")).otherwise(F.lit(OTHER)).alias("family"),
        F.when(sure, F.col("top")).otherwise(1 - F.col("none")).alias("probability"), "shared",
    )
