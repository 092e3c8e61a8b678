"""Find licence notices in texts: MinHash bands over overlapping windows, then exact containment.

Only runs of five words that occur in some template matter for containment,
so each window is reduced to those.  A window that has any gets one minimum
per band; a template with the same minimum in a band is a candidate, and
stays if enough of its runs of words lie in the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read

WORDS = 5
#: One-row bands.  A template that makes up a quarter of a window's known runs is missed once in 10,000 windows.
BANDS = 32

_GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
# Public notices and texts by licence identifier; a second one of the same licence has a word after it.
NOTICES = {
    "AGPL-3.0 header": _GNU.format("Affero General Public License", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-4.0 text": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-SA-4.0 text": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "GPL-2.0 header": _GNU.format("General Public License", "2"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": _GNU.format("General Public License", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1 header": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0 header": _GNU.format("Lesser General Public License", "3"),
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                 "binary, for any purpose, commercial or non-commercial, and by any means.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
            "liable for any damages arising from the use of this software.",
}


def word_runs(text: Column) -> Column:
    """Hashes of all runs of five words, letters and digits only, lower-cased; a shorter text is one run."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Bound to a variable, so that the text is cut into words once and not for every run.
    return F.flatten(F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0))), lambda k: F.xxhash64(*[F.get(w, k + i) for i in range(WORDS)]))))


def bands(runs: Column) -> Column:
    """One minimum per band, with the band's number."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda b: F.struct(
        b.alias("band"), F.array_min(F.transform(runs, lambda r: F.xxhash64(r, b))).alias("least")))


def find_licenses(docs: DataFrame, notices: dict[str, str], least: float = 0.8) -> DataFrame:
    """The notices that each text contains: ``doc_id, license, containment``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A notice
    is found when at least ``least`` of its runs of five words lie in one
    window; windows overlap by half and are at least twice as long as the notice,
    with lengths of their own for short and long notices.  Texts without one, null and empty ones give no row; repeated
    rows give one.  Notices need five words or more.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(list(notices.items()), "license string, notice string").select(
        "license", F.array_distinct(word_runs(F.col("notice"))).alias("template"))
    # Half a window's length, a power of two, by notice.
    templates = templates.withColumn("half", F.greatest(F.lit(8), F.pow(F.lit(2), F.ceil(F.log2(F.size("template")))).cast("int")))
    known: dict[int, set[int]] = {}
    for r in templates.collect():
        known.setdefault(r["half"], set()).update(r["template"])
    listed = lambda runs: F.array(*[F.lit(x) for x in sorted(runs)])

    def cut(half: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size("runs"), F.lit(half)), lambda start: F.struct(
            F.lit(half).alias("half"), F.array_intersect(F.slice("runs", start, 2 * half), listed(known[half])).alias("window")))

    windows = (docs.select("doc_id", word_runs(F.col("text")).alias("runs"))
               .filter(F.arrays_overlap("runs", listed(set().union(*known.values()))))
               .select("doc_id", F.inline(F.concat(*map(cut, sorted(known)))))
               .filter(F.size("window") > 0).distinct())
    found = (windows.select("doc_id", "half", "window", F.inline(bands(F.col("window"))))
             .join(templates.select("license", "half", "template", F.inline(bands(F.col("template")))), ["half", "band", "least"])
             .withColumn("containment", F.size(F.array_intersect("window", "template")) / F.size("template")))
    return found.filter(F.col("containment") >= least).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read(spark, data_dir, "documents", "doc_id", "text"), NOTICES)
