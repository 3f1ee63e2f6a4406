"""Recognise licence texts and notices by the digest of their canonical form.

Case, punctuation, copyright lines and spellings that mean the same are evened
out; then a text has to equal a known one as a whole. A text here is a
document, one of its paragraphs or one of its lines, since notices often stand
at the head of a file. Known texts of several lines are also looked for within
documents: where a line begins like one, as many words as it has are compared,
however they are broken into lines and paragraphs. Digests are joined, so known
texts may be many.

Full texts are in `license_texts`, each in a file named by its licence; what
follows a plus sign in the name tells wordings of one licence apart.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.spans import total_length
from flatstar.sources.tables import read_table

#: Short notices and the licences they name.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "Released under the BSD 3-Clause License.": "BSD-3-Clause",
    "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
    "Licensed under CC0 1.0.": "CC0-1.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "SPDX-License-Identifier: MIT": "MIT",
    "All rights reserved.": "all rights reserved",
}
#: Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "organisation": "organization", "favour": "favor", "sublicence": "sublicense",
    "noninfringement": "non infringement", "copyright owner": "copyright holder", "per cent": "percent", "v2": "version 2", "v3": "version 3",
}
#: Not a line of a licence that happens to begin with "copyright notice" or with item (c) of a list.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:copyright\b(?!,|\s+(?:notices?|holders?|owners?|laws?|licen[cs]es?|and|or|in|on|interest|statement|disclaimer|rights?|treaty|is|to|by the)\b)"
    r"|\(c\)(?!\s+(?:you|the|under|for|any|if|an?|all|to|this|that|in)\b)|©)[^\n]*$"
)
_TEXTS = Path(__file__).parent / "license_texts"
_OPENING_WORDS = 3


def canonical(text: Column) -> Column:
    """Lower-case words and numbers of a text, one space apart, in one spelling and without copyright lines."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def full_texts() -> list[tuple[str, str]]:
    """(license_id, text) of full licences, also without what follows their terms and without the numbers of list items."""
    texts = []
    for path in sorted(_TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0]
        texts += [(path.stem.split("+")[0], x) for x in {text, terms, re.sub(r"(?m)^\s*\d\.\s", "", text)}]
    return texts


def known_texts(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the notices above and of full licences."""
    return spark.createDataFrame([(name, text) for text, name in NOTICES.items()] + full_texts(), "license_id string, text string")


def _runs(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, form) from each line that begins like a text of `known` (form): as many words as that text has."""
    words = F.split("form", " ")
    opening = F.array_join(F.slice(words, 1, _OPENING_WORDS), " ").alias("opening")
    ends = known.select(opening, F.size(words).alias("n"), F.length("form").alias("size")).groupBy("opening", "n").agg(F.max("size").alias("size"))
    first = ends.groupBy("opening").agg(F.max("size").alias("size")).collect()
    if not first:
        return known.sparkSession.createDataFrame([], documents.select("doc_id", F.col("text").alias("form")).schema)
    between = r"[^\p{L}\p{N}]+"
    begins = "|".join(between.join(re.escape(w).replace("license", "licen[cs]e") for w in r.opening.split()) for r in first)
    pattern = rf"(?im)^(?=[^\p{{L}}\p{{N}}\n]*(?:{begins})(?![\p{{L}}\p{{N}}]))"
    # Indents and comment marks make a text longer than its form, but hardly four times.
    most = F.lit(4 * max(r.size for r in first))
    pieces = documents.filter(F.col("text").rlike(pattern)).select("doc_id", "text", F.split("text", pattern).alias("pieces"))
    rest = F.transform("pieces", lambda _, i: F.substring("text", total_length(F.slice("pieces", F.lit(1), i)) + 1, most))
    forms = pieces.select("doc_id", F.explode(rest).alias("text")).select("doc_id", canonical(F.col("text")).alias("form")).select("doc_id", "form", opening)
    return forms.join(F.broadcast(ends), "opening").select("doc_id", F.array_join(F.slice(words, F.lit(1), F.col("n")), " ").alias("form"))


def licensed(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license_id, whole) for each licence of `known` (license_id, text) that a document holds.

    `whole` tells that the licence is all that the document says. Null and
    empty texts hold none. Rows of one id give one set of licences, rows with a
    null id another. Further columns are ignored.
    """
    texts = known.filter("license_id is not null").select("license_id", "text", canonical(F.col("text")).alias("form")).filter("form <> ''")
    digests = texts.select("license_id", F.sha2("form", 256).alias("digest")).distinct()
    lengths = [r[0] for r in texts.select(F.length("form")).distinct().collect()]
    parts = F.concat(
        F.array(F.struct("text", F.lit(True).alias("whole"))),
        F.transform(
            F.array_distinct(F.concat(F.split("text", r"\n[ \t\r]*\n"), F.split("text", r"\n"))),
            lambda part: F.struct(part.alias("text"), F.lit(False).alias("whole")),
        ),
    )
    units = documents.filter("text is not null").select("doc_id", F.inline(parts))
    form = units.select("doc_id", "whole", canonical(F.col("text")).alias("form")).filter("form <> ''")
    runs = _runs(documents.select("doc_id", "text"), texts.filter(F.trim("text").rlike(r"\S\s*\n\s*\S")))
    form = form.unionByName(runs.select("doc_id", F.lit(False).alias("whole"), "form"))
    found = form.filter(F.length("form").isin(lengths)).select("doc_id", "whole", F.sha2("form", 256).alias("digest")).join(digests, "digest")
    return found.groupBy("doc_id", "license_id").agg(F.max("whole").alias("whole"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a licence that it holds."""
    return licensed(read_table(spark, data_dir, "documents"), known_texts(spark))
