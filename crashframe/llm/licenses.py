"""License scan of source files: notices matched to templates, then inherited by directory.

A license that a file's licence wording names is taken at its word, with its
version. Wording without a name is compared with known notices by the cosine of
sparse TF-IDF vectors. Files without licence wording of their own take the license
of the nearest directory above them that has a license file. Joins and built-in
expressions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import named_back, once, set_apart
from crashframe.sources.tables import written
from crashframe.sources.workspace import new_work_dir

MIN_SIMILARITY = 0.6
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)(\.\w+)?$"
COMMON_WORDS = "the of and to in is that for it on with as by be at this are or an a not from all any you may".split()

_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met")
_TWO_CLAUSES = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_THIRD_CLAUSE = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
_DISCLAIMER = (
    " This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, "
    "special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, "
    "whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of "
    "this software, even if advised of the possibility of such damage.")
_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to "
    "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")

#: Notices as they stand in source files and license files, several forms for some licenses. Short forms that only
#: name a license are left to ``NAMES``: they would resemble the short form of any other license.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", _GRANT),
    ("MIT", _GRANT + ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
                     "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software. The software is provided \"as is\", without warranty of any kind, express or "
                     "implied, including but not limited to the warranties of merchantability, fitness for a particular purpose "
                     "and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages "
                     "or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in "
                     "connection with the software or the use or other dealings in the software."),
    ("BSD-3-Clause", _CONDITIONS),
    ("BSD-3-Clause", _CONDITIONS + _TWO_CLAUSES + _THIRD_CLAUSE + _DISCLAIMER),
    ("BSD-2-Clause", _CONDITIONS + _TWO_CLAUSES + _DISCLAIMER),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
)

_L = "licen[sc]e"
_BARE = f"(?<=under |under the |identifier |{_L} )"
#: Licenses by name, as patterns over lower-case words with single blanks between; the first that fits counts.
#: A version that the wording gives is added to those marked True.
NAMES = (
    ("AGPL", f"(?:gnu )?affero general public {_L}|agpl", True),
    ("LGPL", f"(?:gnu )?(?:lesser|library) general public {_L}|(?:gnu )?lgpl", True),
    ("GPL", f"(?:gnu )?general public {_L}|(?:gnu )?gpl", True),
    ("Apache", f"apache (?:software |public )?{_L}|apache(?= ?v?[12]\\b| version)", True),
    ("MPL", f"mozilla public {_L}|mpl", True),
    ("EPL", f"eclipse public {_L}|epl", True),
    ("BSD-3-Clause", "bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd", False),
    ("BSD-2-Clause", f"bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) {_L}|simplified bsd", False),
    ("BSD", f"bsd(?: style)? {_L}|{_BARE}bsd", False),
    ("MIT", f"(?:mit|expat)(?: style)? {_L}|{_BARE}mit", False),
    ("ISC", f"isc {_L}|{_BARE}isc", False),
    ("Zlib", f"zlib {_L}|{_BARE}zlib", False),
    ("Unlicense", "unlicense", False),
    ("CC0-1.0", "cc0|(?:cc|creative commons) zero|creativecommons org publicdomain zero", False),
    ("CC", "(?:cc|creative commons|creativecommons org licenses)"
           "(?: (?:by|attribution|nc|non ?commercial|sa|share ?alike|nd|no ?deriv[a-z]*))+", True),
)
_CC_PARTS = (("-BY", "by|attribution"), ("-NC", "nc|non ?commercial"), ("-SA", "sa|share ?alike"), ("-ND", "nd|no ?deriv[a-z]*"))
_NUMBER = r"(\d)(?: (\d))?(?![0-9a-z])"
_END = r"(?!(?!v?\d)[a-z0-9])"  # a version may follow without a blank
_VERSION_AHEAD = r"(?:version |v)\d(?: \d)? of the "
_VERSION_BEHIND = (f"(?:(?: (?:{_L}|[al]?gpl|mpl|epl|universal|as published by the free software foundation|either))*"
                   r"(?: version| ver| v)? ?v?\d(?: \d)?(?![0-9a-z]))")
#: A name counts at the start of the wording, as in a title, or a few words after one that grants or declares.
_NAMED = (rf"(?:^(?:the )?|\b(?:under|terms|identifier|{_L}d?)(?: [a-z0-9]+){{0,8}}? )"
          rf"\b((?:{_VERSION_AHEAD})?(?:{'|'.join(p for _, p, _ in NAMES)}){_END}{_VERSION_BEHIND}?)")

#: Words of names that the templates lack.
NAME_WORDS = "mit bsd isc gpl lgpl agpl gnu lesser affero mpl eclipse clause creative commons attribution cc spdx identifier".split()
#: What only a file's own licence statement says, known license or not.
WORDING = (r"(?i)\blicen[sc]ed\s+(?:under|to|for|by|as)\b|\b(?:released|distributed|published|available|provided|covered)\s+under\b"
           r".*\b(?:licen[sc]e|mit|bsd)\b|\bunder\s+(?:the\s+)?(?:gnu\s+)?(?:[al]?gpl|cc[ -]by)|"
           r"\bunder\s+(?:the\s+terms|the\s+conditions|version\s+\S+)\s+of\b.*\blicen[sc]e|\bspdx-licen[sc]e-identifier\b|"
           r"\blicen[sc]e\s+agreement\b|\ball\s+rights\s+reserved\b|\bpermission\s+(?:is\s+hereby\s+granted|to\s+use,?\s+copy)\b|"
           r"\bredistribution\s+and\s+use\b|\b(?:in|into|to)\s+the\s+public\s+domain\b")
#: Wording that sends the reader to the license file, which then decides.
REFERS = rf"\b(?:{_L}|copying)(?: txt| md| rst)? file\b|\bfile (?:{_L}|copying)\b"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def notice(text: Column, templates=TEMPLATES) -> Column:
    """A text's licence wording: lines that state a license, or of which half the words, and at least two, are telling.

    Telling are the words of templates and license names. The whole text is
    searched. NULL when there is no such line.
    """
    told = sorted({w for _, t in templates for w in "".join(c if c.isalnum() else " " for c in t.lower()).split()}
                  .union(NAME_WORDS) - set(COMMON_WORDS))

    def telling(line: Column) -> Column:
        return once(_terms(line), lambda ws: once(
            F.size(F.filter(ws, lambda w: w.isin(told))), lambda n: (n >= 2) & (2 * n >= F.size(ws))))

    lines = F.array_join(F.filter(F.split(text, "\n"), lambda line: telling(line) | line.rlike(WORDING)), "\n")
    return F.when(lines != "", lines)


def named_license(notice: Column) -> Column:
    """The first license that a notice names, such as ``GPL-3.0`` or ``CC-BY-NC-4.0``; NULL without one.

    A name without a version stands alone: ``GPL``.
    """
    def identifier(name: Column) -> Column:
        number = F.regexp_extract(name, r"(?:^|[ a-z])" + _NUMBER, 1)
        minor = F.regexp_extract(name, r"(?:^|[ a-z])" + _NUMBER, 2)
        version = F.when(number == "", "").otherwise(F.concat(F.lit("-"), number, F.lit("."), F.when(minor == "", "0").otherwise(minor)))
        parts = F.concat(*[F.when(name.rlike(rf" (?:{p})\b"), part).otherwise("") for part, p in _CC_PARTS])
        found = [F.when(name.rlike(rf"\b(?:{pattern}){_END}"), F.concat(
            F.lit(license), parts if license == "CC" else F.lit(""), version if versioned else F.lit("")))
            for license, pattern, versioned in NAMES]
        return F.coalesce(*found)

    return once(F.regexp_extract(F.array_join(_terms(notice), " "), _NAMED, 1), identifier)


def match_notices(notices: DataFrame, templates=TEMPLATES) -> DataFrame:
    """The license of each distinct notice: ``notice, license, similarity``.

    A license named in the notice counts with similarity 1, otherwise the most
    similar template does. Document frequencies cover all distinct notices without
    a name and the templates. Notices under ``MIN_SIMILARITY`` to every template are
    left out; ties go to the first license by name.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(templates)], "form int, license string, notice string")
    distinct = notices.where("notice is not null").select("notice").distinct().withColumn("license", named_license(F.col("notice")))
    named = distinct.where("license is not null").withColumn("similarity", F.lit(1.0))
    texts = distinct.where("license is null").select("notice")

    def frequencies(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(*keys, "term").agg(
            F.count("*").alias("tf"))

    own = frequencies(texts.withColumn("id", F.col("notice")), "id")
    forms = frequencies(known, "form", "license")
    both = own.select("term").unionByName(forms.select("term"))
    total = texts.count() + len(templates)
    idf = both.groupBy("term").agg(F.log(1 + F.lit(total) / F.count("*")).alias("idf"))

    def weighted(df: DataFrame, *keys: str) -> DataFrame:
        w = df.join(idf, "term").select(*keys, "term", (F.col("tf") * F.col("idf")).alias("weight"))
        norm = w.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
        return w.join(norm, list(keys)).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))

    a, b = weighted(own, "id"), weighted(forms, "form", "license").withColumnRenamed("weight", "w")
    cosine = a.join(F.broadcast(b), "term").groupBy("id", "form", "license").agg(
        F.sum(F.col("weight") * F.col("w")).alias("similarity")).where(F.col("similarity") >= MIN_SIMILARITY)
    best = F.min(F.struct((-F.round("similarity", 9)).alias("far"), "license")).alias("best")
    return named.unionByName(cosine.groupBy(F.col("id").alias("notice")).agg(best).select(
        "notice", "best.license", (-F.col("best.far")).alias("similarity")))


def scan_licenses(files: DataFrame, templates=TEMPLATES) -> DataFrame:
    """``files(path, text, ...)`` with ``license, similarity, inherited_from``.

    A file's own notice decides; ``license`` is NULL when it states a license that
    isn't known, or reserves all rights. Without a statement of its own, or with one
    that points to the license file, the nearest directory at or above the file that
    has a license file does, and ``inherited_from`` names it (the empty string is the
    root). Below a license file that states an unknown license, ``license`` is NULL
    too. Of several license files in a directory the most similar known one
    counts, then the first license by name. A NULL path inherits
    nothing; NULL and empty texts have no notice; without either way ``license``
    is NULL. Repeated rows get equal results. The text itself isn't returned, and
    columns of ``files`` with the new names are replaced.
    """
    spark = files.sparkSession
    files, names = set_apart(files, "path", "text")
    own = [c for c in files.columns if c != "text"]
    directory = F.regexp_replace(F.regexp_extract("path", r"^((?:.*/)?)[^/]*$", 1), "/$", "")
    marked = files.select(*own, notice(F.col("text"), templates).alias("_notice"), directory.alias("_dir"))
    marked = written(spark, marked, new_work_dir(spark, "licenses"))  # texts are read once
    matched = match_notices(marked.select(F.col("_notice").alias("notice")), templates)
    # Most files have no notice; a key by path, which equals no notice, spreads them over all tasks.
    key = F.coalesce(marked["_notice"], F.xxhash64("path").cast("string"))
    refers = F.array_join(_terms(marked["_notice"]), " ").rlike(REFERS)
    states = F.coalesce(marked["_notice"].rlike(WORDING) & ~refers, F.lit(False))
    found = marked.join(matched, key == matched["notice"], "left").withColumn(
        "_states", F.col("license").isNotNull() | states).drop("notice", "_notice")

    declared = found.where(F.col("path").rlike(LICENSE_FILE) & F.col("_states")).groupBy("_dir").agg(
        F.min(F.struct((-F.coalesce("similarity", F.lit(0.0))).alias("far"), "license")).alias("best")).select(
        F.col("_dir").alias("above"), F.col("best.license").alias("_inherited"))
    # Each distinct directory looks upwards once, however many files it holds.
    parts = F.split("_dir", "/")
    ups = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = marked.where("_dir is not null").select("_dir").distinct().select(
        "_dir", F.explode(F.array_distinct(ups)).alias("above")).join(declared, "above").groupBy("_dir").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "_inherited")).alias("_near"))
    joined = found.join(nearest, "_dir", "left")
    return joined.select(
        *named_back(names, "text", "license", "similarity", "inherited_from"), F.when(F.col("_states"), F.col("license")).otherwise(F.col("_near._inherited")).alias("license"), "similarity",
        F.when(~F.col("_states"), F.col("_near.above")).alias("inherited_from"))
