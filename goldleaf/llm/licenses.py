"""Finding licence notices: a trained paragraph classifier, confirmed by templates."""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import written

#: Usual wordings of the notices of licence families.
TEMPLATES = {
    "apache": [
        "Apache License", "Apache licensed",
        "Licensed under the Apache License, Version 2.0", "unter der Apache License",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ],
    "bsd": [
        "BSD License", "BSD licensed",
        "Licensed under the BSD License", "unter der BSD License",
        "Released under the 3-clause BSD license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "creative-commons": [
        "Creative Commons", "CC BY", "CC license",
        "Licensed under CC BY 4.0", "unter der Creative Commons License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 3.0",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "epl": [
        "EPL License", "Eclipse License",
        "Licensed under the Eclipse Public License, version 2.0",
        "Released under the Eclipse Public License",
        "SPDX-License-Identifier: EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
    ],
    "gpl": [
        "GPL License", "GPL licensed", "GNU GPL", "unter der GPL License",
        "This work is licensed under the GNU General Public License, version 3",
        "Released under the GNU General Public License, version 2",
        "Licensed under the GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "ISC License", "ISC licensed",
        "Released under the ISC License",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "mit": [
        "MIT License", "MIT licensed",
        "Released under the MIT License",
        "Licensed under the MIT License", "unter der MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": [
        "MPL License", "Mozilla License",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "public-domain": [
        "CC0", "Public domain", "Dedicated to the public domain",
        "This work is in the public domain",
        "Released into the public domain",
        "SPDX-License-Identifier: CC0-1.0",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
}
FAMILIES = ["unknown", *TEMPLATES]
#: Sentences about licences that grant none: the classifier must tell them from notices.
OTHERS = [
    "All rights reserved.", "All rights reserved by the authors of this page.", "The driver must show a valid license and registration",
    "See the license terms before use", "Copyright of the photographs remains with their owners", "Terms of service and privacy policy",
    "The software is provided to customers under a separate agreement", "Her fishing license was issued in version 2 of the form",
    "Public parks in the domain of the town", "The domain name of a public school",
]
WORDS = r"[^a-z0-9]+"
#: Words of the templates that other texts use as well.
COMMON = (
    "0 1 2 3 4 a accompanying agreed all an and any applicable are as associated author available basis be by can code complaint compliance "
    "conditions copy dedicated der distribute distributed documentation except extent fee file files following for form found free general has in "
    "international into is it law made materials may met modify not obtaining of on or person possible program provided purpose related released "
    "required rights s source style subject terms that the this to under unless unter use v version with without work writing you"
).split()
PARTICULAR = sorted({w for texts in TEMPLATES.values() for t in texts for w in re.split(WORDS, t.lower())} - {"", *COMMON})
#: Paragraphs of the corpus that stand for the unknown class in training; about as many set the threshold.
UNKNOWN = 1000
FEATURES = 1 << 12
#: How many words of a notice must lie in one of its family's templates, or of a template in the notice.  Texts of two
#: words agree only with each other.
ALIKE = 0.8


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, line, paragraph) for each line with a word; lines are counted from 1."""
    lines = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.posexplode(F.split(docs["text"].cast("string"), "\n")).alias("line", "paragraph"))
    return lines.where(F.col("paragraph").rlike("[A-Za-z0-9]")).withColumn("line", F.col("line") + 1)


def in_english(text: Column) -> Column:
    """The text with the German compounds that name a licence in English."""
    return F.regexp_replace(text, r"-Lizenz\b", " License")


def words(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(in_english(text)), WORDS), ""))


def particular() -> Column:
    """Whether a paragraph has a word that is PARTICULAR to notices."""
    return F.arrays_overlap(F.split(F.lower("paragraph"), WORDS), F.array(*map(F.lit, PARTICULAR)))


def alike(own: str, template: Column) -> Column:
    """The share of the shorter one's words that the other has, where two words count as three beside a longer text."""
    least, most = F.least(F.size(own), F.size(template)), F.greatest(F.size(own), F.size(template))
    return F.size(F.array_intersect(own, template)) / F.greatest(least, F.least(most, F.lit(3)))


def others(found: DataFrame) -> DataFrame:
    """2 * UNKNOWN paragraphs at most that are no notices, by a seeded choice.

    Of 4 * UNKNOWN paragraphs with PARTICULAR words, the hardest to
    tell from notices, those that agree with no template come first.  Others that agree with none fill up the number.
    """
    rows = found.where(F.length("paragraph") < 2000).select("paragraph", F.xxhash64("doc_id", "line", "paragraph").alias("nth"), particular().alias("near"))
    first = [rows.where(kind).orderBy("nth", "paragraph").limit(4 * UNKNOWN) for kind in ("near", "NOT near")]
    drawn = written(first[0].unionByName(first[1]), "drawn-paragraphs")
    templates = F.array(*[words(F.lit(t)) for texts in TEMPLATES.values() for t in texts])
    unlike = drawn.withColumn("own", words(F.col("paragraph"))).where(~F.exists(templates, lambda t: alike("own", t) >= ALIKE))
    return unlike.orderBy(F.desc("near"), "nth", "paragraph").limit(2 * UNKNOWN).select("paragraph")


def train(spark: SparkSession, unknown: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the probability above which it names a family.

    ``unknown`` has paragraphs (column paragraph) without notices, 2 * UNKNOWN at
    most.  Half of them are trained on.  The threshold lies above what the model
    gives any family on the other half, and at one half at least.
    """
    # Long wordings are trained on without their ends as well; short ones would lose the family's name.
    notices = [(t[: len(t) * part // 3], float(FAMILIES.index(f)), 1.0) for f, texts in TEMPLATES.items() for t in texts for part in (2, 3) if part == 3 or len(t) > 60]
    rows = spark.createDataFrame(notices + [(t, 0.0, 1.0) for t in OTHERS], "paragraph string, label double, weight double")
    unknown = unknown.select("paragraph", F.lit(0.0).alias("label"), F.lit(0.1).alias("weight"), (F.abs(F.xxhash64("paragraph")) % 2 == 0).alias("held"))
    rows = rows.unionByName(unknown.where("NOT held").drop("held")).coalesce(1)
    steps = [
        RegexTokenizer(inputCol="paragraph", outputCol="l_words", pattern=WORDS), NGram(n=2, inputCol="l_words", outputCol="l_pairs"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="l_words", outputCol="l_ones"), HashingTF(numFeatures=FEATURES, binary=True, inputCol="l_pairs", outputCol="l_twos"),
        VectorAssembler(inputCols=["l_ones", "l_twos"], outputCol="features"),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=0.002, elasticNetParam=0.1, maxIter=40, standardization=False),
    ]
    model = Pipeline(stages=steps).fit(rows)
    highest = family_of(model.transform(unknown.where("held"))).agg(F.max(F.when(F.col("family") != "unknown", F.col("probability")))).first()[0]
    return model, max(0.5, min(highest or 0.0, 0.9))


def family_of(scored: DataFrame) -> DataFrame:
    """The scored rows with the likeliest ``family`` and its ``probability``."""
    name = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
    return scored.withColumn("family", name).withColumn("probability", F.array_max(vector_to_array("probability")))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, line, family, probability, template_likeness, paragraph) for every licence notice.

    Each line is a paragraph, and every one is classified.  The classifier, a logistic regression over single
    words and pairs, names its family or calls it unknown.  A named one counts if
    it also agrees with a template of the family: ALIKE of the shorter one's words
    are in the other.  Null and empty texts have no notices; repeated rows have
    theirs repeatedly; other columns are ignored.
    """
    spark = docs.sparkSession
    found = paragraphs(docs)
    unknown = written(others(found), "other-paragraphs")
    model, least = train(spark, unknown)
    likely = family_of(model.transform(found)).where((F.col("family") != "unknown") & (F.col("probability") >= least))
    templates = F.create_map(*[x for f, texts in TEMPLATES.items() for x in (F.lit(f), F.array(*[words(F.lit(t)) for t in texts]))])
    likeness = F.array_max(F.transform(F.element_at(templates, F.col("family")), lambda t: alike("own", t)))
    out = likely.withColumn("own", words(F.col("paragraph"))).withColumn("template_likeness", likeness)
    return out.where(F.col("template_likeness") >= ALIKE).select("doc_id", "line", "family", "probability", "template_likeness", "paragraph")
