"""Licence texts in documents, by digests of their canonical form.

The canonical form of a text is lower case, has one space for every run of
punctuation and white space, no copyright lines, and one spelling for words
that licences spell in several ways. Whole texts, paragraphs and lines are
compared with the known licences by the digest of that form. A licence inside
a longer document is found by its own paragraphs, when all of them are there.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence texts and notices, by SPDX identifier; LICENSE_TEXTS has more of them.
KNOWN_LICENSES = [
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under the CC0 1.0 license."),
]
# One object a line: whole licences, their terms without preamble and appendix,
# layouts that part clauses in other ways, and notices of source files.
LICENSE_TEXTS = Path(__file__).with_name("license_texts.jsonl")
# A line that starts with "copyright" and goes on like this is part of a sentence.
SENTENCE = ("holder|owner(?:ship)?|licen[cs]e|notice|law|like|line|interest|statement|permission|patent"
            "|treaty|doctrine|disclaimer|protection|resulting|those|if|on|also|and|or|in|to|is|are"
            r"|the[^\p{L}\p{N}]+(?:software|library|program|work)")
COPYRIGHT_LINE = (rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:copyright\b(?![^\p{{L}}\p{{N}}]+(?:{SENTENCE})s?\b)"
                  r"|\(c\)(?=[^\n]*\b(?:19|20)\d\d\b)|©)[^\n]*$")
# Lines without letters and digits part paragraphs, also inside comments.
BLANK_LINES = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
# Spellings that mean the same in licence texts, as patterns of whole words.
SPELLINGS = [("licen[cs]e", "license"), ("licen[cs]ed", "licensed"), ("sub ?licen[cs]e", "sublicense"),
             ("non ?infringement", "noninfringement"), ("non ?commercial", "noncommercial"),
             ("organisation", "organization"), ("programme", "program"), ("ver|v", "version"),
             ("copyright owner", "copyright holder"), ("https", "http"), ("all rights reserved", ""),
             ("neither the names? .{1,200}? nor the names", "neither the name nor the names"),
             ("provided by .{1,200}? as is", "provided by the author as is"),
             ("in no event shall .{1,200}? be liable", "in no event shall the author be liable")]
# Every known licence has one of these in lower case, and so has a text that holds it.
HINTS = ("licen", "permi", "unencumbered")
# Parts of a document that can equal a licence, the largest first.
PARTS = ("text", "paragraphs", "paragraph", "line")


def canonical(text: Column) -> Column:
    """The form in which texts of the same licence are equal."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for spelled, standard in SPELLINGS:
        text = F.regexp_replace(text, rf"\b(?:{spelled})\b", standard)
    return F.trim(F.regexp_replace(text, " +", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licences that come with the library."""
    with LICENSE_TEXTS.open(encoding="utf-8") as lines:
        more = [(row["license_id"], row["text"]) for row in map(json.loads, lines)]
    return spark.createDataFrame(KNOWN_LICENSES + more, "license_id string, text string")


def _hinted(text: Column) -> Column:
    low = F.lower(text)
    return reduce(or_, (F.contains(low, F.lit(hint)) for hint in HINTS))


def _digests(pieces: Column) -> Column:
    """Digests of the pieces that have words besides copyright lines."""
    return F.array_remove(F.transform(pieces, digest), F.sha2(F.lit(""), 256))


def _sized(part: str, pieces: Column) -> Column:
    return F.transform(_digests(pieces), lambda piece: F.struct(
        F.lit(PARTS.index(part)).alias("size"), piece.alias("digest")))


def _needed(licenses: DataFrame) -> DataFrame:
    """Digests that show a licence when a document has all ``n`` of one ``form``.

    A text has two forms: the whole, and its paragraphs.
    """
    forms = F.array(_digests(F.array("text")),
                    F.array_sort(F.array_distinct(_digests(F.split("text", BLANK_LINES)))))
    return (licenses.where(_hinted(F.col("text")))
            .select("license_id", F.explode(forms).alias("digests"))
            .select("license_id", F.sha2(F.concat_ws(" ", "digests"), 256).alias("form"),
                    F.size("digests").alias("n"), "digests").distinct()
            .select("license_id", "form", "n", F.explode("digests").alias("digest")))


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row per document and licence in it: ``doc_id``, ``license_id``, ``part``.

    ``part`` is the largest part of the document that equals the licence:
    ``text``, ``paragraphs`` (all those of the licence, in any order, each a
    paragraph or a line of the document), ``paragraph`` or ``line``. A licence
    whose paragraphs all belong to a longer licence found there, as those of
    BSD-2-Clause do to BSD-3-Clause, counts only if they occur more often.

    Whole texts are read; null and empty texts hold no licence. ``licenses``
    is a short list (it goes to every task); a null or empty text in it matches
    nothing, and each text must contain one of ``HINTS``. Repeated rows of
    either table count once.
    """
    parts = F.concat(_sized("text", F.array("text")), _sized("paragraph", F.split("text", BLANK_LINES)),
                     _sized("line", F.split("text", "\n")))
    form = ["doc_id", "license_id", "form", "n"]
    complete = (docs.select("doc_id", "text").where(_hinted(F.col("text")))
                .select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.*")
                .join(F.broadcast(_needed(licenses)), "digest")
                .groupBy(*form, "digest", "size").agg(F.count(F.lit(1)).alias("times"))
                .groupBy(*form, "digest").agg(F.max("times").alias("times"), F.min("size").alias("size"))
                .groupBy(*form).agg(F.collect_set("digest").alias("digests"),
                                    F.min("times").alias("times"), F.min("size").alias("size"))
                .where(F.size("digests") == F.col("n"))
                .withColumn("size", F.when(F.col("n") > 1, PARTS.index("paragraphs"))
                            .otherwise(F.col("size"))))
    found = complete.groupBy("doc_id").agg(F.collect_list(
        F.struct("license_id", "n", "digests", "times", "size")).alias("found"))

    def apart(one: Column) -> Column:
        return ~F.exists("found", lambda other: (other["n"] > one["n"]) & (other["times"] >= one["times"])
                         & (F.size(F.array_except(one["digests"], other["digests"])) == 0)
                         & (other["license_id"] != one["license_id"]))
    return (found.select("doc_id", F.explode(F.filter("found", apart)).alias("one"))
            .groupBy("doc_id", "one.license_id").agg(F.min("one.size").alias("size"))
            .select("doc_id", "license_id", F.element_at(
                F.array(*map(F.lit, PARTS)), F.col("size") + 1).alias("part")))
