"""Find licence notices in texts and name their licence family.

A logistic regression over word n-grams is trained on excerpts of the usual
notices and on ordinary paragraphs of the corpus.  Its features are the
n-grams of the notices that hold a licence word, so a paragraph without any
such word has no features and needs no scoring.  A paragraph gets the class
"unknown" unless the model is surer than on nearly all ordinary paragraphs it
wasn't trained on, and a notice of the predicted family must share enough
n-grams with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.session import checkpointed

UNKNOWN = "unknown"
# The usual short notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License 2.0",
        "Apache 2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
        "MIT License",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "BSD License",
        "BSD 2-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Distributed under the GPL, version 3",
        "GNU GPL v2 or later",
        "GNU General Public License",
        "GPL v3",
        "GPLv3",
        "GPLv2",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this publication may be reproduced without permission.",
    ],
}
# Words that ordinary prose has as well, and names of licences.  Every feature holds one of them.
NOTICE_WORDS = "license licensed licence licenced spdx copyright rights permission permitted redistribution redistribute".split()
PROSE_WORDS = [*NOTICE_WORDS, *"reserved commons attribution noncommercial".split()]
LICENCE_WORDS = [*PROSE_WORDS, *"apache mit bsd gnu gpl gplv2 gplv3 mozilla mpl cc".split()]
_NOTICE_WORD = r"(?i)\b(?:" + "|".join(NOTICE_WORDS) + r")\b"
# "mit" is also a common German word: without another licence word, only capitals name the licence.
_ANY_WORD = r"(?i)\b(?:" + "|".join(w for w in LICENCE_WORDS if w != "mit") + r"|(?-i:MIT))\b"
# Marks that start the lines of a comment, and breaks inside a sentence that was wrapped at a column.
_COMMENT = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)[ \t]*"
_WRAPPED = r"\n(?<=[^\n]{38}[^\n.!?]{2}\n)(?=\S)"


def find_licences(documents: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """The licence notices of each document.

    A paragraph is a line, with the lines after it that go on with its
    sentence, so notices wrapped at a column stay whole; marks of comments
    don't count.  Returns a row for each paragraph in which a licence is found
    or that has a word such as "license" or "rights": doc_id, paragraph (from
    0), family ("unknown" where the model isn't sure or no notice of the
    family resembles the paragraph), probability (of the likeliest family) and
    likeness (the share of the closest notice's n-grams that the paragraph
    has).  Null and empty texts give no rows; repeated rows are scanned each.
    Rows without an id are left out.  Other columns are ignored.  Without a
    ``model``, one is trained first.
    """
    model = model or train(documents)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = model.scan(_paragraphs(texts.where("doc_id is not null")))
    return found.where((F.col("family") != UNKNOWN) | F.col("told")).drop("told")


def _paragraphs(texts: DataFrame) -> DataFrame:
    """Paragraphs with a licence word; ``told`` where it is one that notices have."""
    whole = F.regexp_replace(F.regexp_replace("text", _COMMENT, ""), _WRAPPED, " ")
    lines = texts.where(F.col("text").rlike(_ANY_WORD)).select("doc_id", F.posexplode(F.split(whole, "\n")).alias("paragraph", "line"))
    return lines.where(F.col("line").rlike(_ANY_WORD)).withColumn("told", F.col("line").rlike(_NOTICE_WORD))


def with_ngrams(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with grams, the distinct runs of one to three words of ``text``
    that hold a licence word."""
    rows = rows.withColumn("words", F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " "))
    words, known = F.col("words"), F.array(*map(F.lit, LICENCE_WORDS))
    at = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(known, w), i + 1)), lambda i: i.isNotNull())
    around = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(n).alias("n")) for n in (1, 2, 3) for before in range(n)])
    fits = lambda i: F.filter(around, lambda r: (i > r["before"]) & (i - r["before"] + r["n"] - 1 <= F.size(words)))
    runs = F.flatten(F.transform(at, lambda i: F.transform(fits(i), lambda r: F.array_join(F.slice(words, i - r["before"], r["n"]), " "))))
    return rows.withColumn("grams", F.array_distinct(runs)).drop("words")


def notice_table(spark: SparkSession) -> DataFrame:
    """``NOTICES`` as rows of family, notice and grams."""
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("notice")) for family, texts in NOTICES.items() for text in texts]
    return with_ngrams(spark.range(1).select(F.explode(F.array(*rows)).alias("row")).select("row.*"), F.col("notice"))


class LicenceModel:
    """A trained classifier with its features, classes and least probability."""

    def __init__(self, features: CountVectorizerModel, classifier: LogisticRegressionModel, families: list[str], least: float) -> None:
        self.features, self.classifier, self.families, self.least = features, classifier, families, least

    def scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with a column grams) with the likeliest family and its probability."""
        classes = vector_to_array(F.col("odds"))
        best = F.slice(classes, 2, len(self.families))  # class 0 is the ordinary paragraph
        scored = self.classifier.transform(self.features.transform(rows)).drop("features", "raw").withColumn("best", best).drop("odds")
        return scored.select("*", F.array_max("best").alias("probability"), F.expr("array_position(best, array_max(best))").cast("int").alias("class")).drop("best")

    def scan(self, paragraphs: DataFrame) -> DataFrame:
        notices = notice_table(paragraphs.sparkSession).groupBy("family").agg(F.collect_list("grams").alias("g")).collect()
        by_family = {row.family: row.g for row in notices}
        share = lambda grams: F.size(F.array_intersect("grams", F.array(*map(F.lit, grams)))) / F.lit(len(grams))
        likeness = reduce(lambda rest, i: F.when(F.col("class") == i + 1, F.greatest(F.lit(0.0), *map(share, by_family[self.families[i]]))).otherwise(rest), range(len(self.families)), F.lit(0.0))
        name = F.element_at(F.array(*map(F.lit, self.families)), F.col("class"))
        scored = self.scored(with_ngrams(paragraphs, F.col("line"))).withColumn("likeness", likeness)
        sure = (F.col("probability") >= self.least) & (F.col("likeness") >= 0.5)
        return scored.select("doc_id", "paragraph", "told", F.when(sure, name).otherwise(F.lit(UNKNOWN)).alias("family"), "probability", "likeness")


def train(documents: DataFrame, ordinary: int = 4000, false_alarms: float = 0.001) -> LicenceModel:
    """Train on excerpts of the notices and on the ordinary paragraphs of the
    corpus, of which half have a word put in that notices use as well.

    Every paragraph without a licence word is ordinary.  Half of them are kept
    from the training: the least probability is such that at most
    ``false_alarms`` of these would get a family.  Paragraphs with the same
    features are one row with their number, so a large corpus leaves few rows.
    In training they weigh at most as much as ``ordinary / 2`` excerpts
    together, or the notices would not count beside a large corpus.
    """
    spark = documents.sparkSession
    notices = notice_table(spark)
    families = sorted(NOTICES)
    known = F.array(*map(F.lit, families))
    # Excerpts: each notice whole and without its first or last words.
    cut = F.explode(F.transform(F.sequence(F.lit(0), F.lit(8)), lambda i: F.struct((i % 3).alias("front"), F.floor(i / 3).cast("int").alias("back"))))
    words = F.split("notice", " ")
    excerpt = F.array_join(F.slice(words, F.col("cut.front") + 1, F.greatest(F.size(words) - F.col("cut.front") - F.col("cut.back"), F.lit(2))), " ")
    good = with_ngrams(notices.withColumn("cut", cut), excerpt).select(F.array_position(known, F.col("family")).cast("double").alias("label"), "grams").where("size(grams) > 0")
    # Ordinary prose may hold such a word too, but not a notice's phrases.
    lines = documents.select(F.explode(F.split(F.col("text").cast("string"), "\n")).alias("line")).where(~F.col("line").rlike(_ANY_WORD))
    dealt = F.pmod(F.xxhash64("line"), F.lit(4 * len(PROSE_WORDS)))
    word = F.element_at(F.array(*map(F.lit, PROSE_WORDS)), F.floor(dealt / 4).cast("int") + 1)
    half = F.floor(F.length("line") / 2).cast("int")
    # Without a word put in, a line has no n-grams to look for.
    mixed = F.when(dealt % 2 == 0, F.lit("")).otherwise(F.concat_ws(" ", F.substring("line", F.lit(1), half), word, F.substring("line", half + 1, F.length("line"))))
    vocabulary = sorted(row[0] for row in notices.select(F.explode("grams")).distinct().collect())
    features = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    features.setBinary(True)
    plain = features.transform(with_ngrams(lines.withColumn("held", dealt % 4 >= 2), mixed).select("grams", "held"))
    counted = checkpointed(plain.groupBy("held", "features").agg(F.count("*").alias("n"), F.min("grams").alias("grams")))
    trained_on = counted.where("not held").agg(F.sum("n")).first()[0] or 0
    weight = F.col("n") * min(1.0, ordinary / 2 / max(trained_on, 1))
    rows = features.transform(good).withColumn("weight", F.lit(1.0)).unionByName(counted.where("not held").select(F.lit(0.0).alias("label"), "grams", "features", weight.alias("weight")))
    classifier = LogisticRegression(family="multinomial", regParam=0.001, maxIter=40, weightCol="weight", probabilityCol="odds", rawPredictionCol="raw", predictionCol="guess").fit(checkpointed(rows.coalesce(1)))
    model = LicenceModel(features, classifier, families, 0.0)
    least = model.scored(counted.where("held").drop("features")).agg(F.percentile("probability", 1 - false_alarms, F.col("n"))).first()[0]
    model.least = max(0.5, least or 0.0)
    return model


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
