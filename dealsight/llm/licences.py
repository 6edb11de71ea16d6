"""Finding licence texts by the digest of their canonical form."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read
from .licence_digests import KNOWN_DIGESTS

# Spellings that count as the same: what is replaced, and by what.
EQUIVALENT = [
    ("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
    ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("behaviour", "behavior"), ("judgement", "judgment"),
    ("merchantibility", "merchantability"), ("organisation", "organization"), ("https://", "http://"), ("http://www.", "http://"),
    ("copyright owner", "copyright holder"), ("&", " and "),
]
VERSIONS = [  # regular expressions
    ("\\bversion\\s+(?=\\d)", "v"), ("\\bv\\.?\\s*(?=\\d)", "v"),
    ("(?<=\\d)\\.0\\b", ""),
]
COPYRIGHT_LINE = r"(?m)^[\s*#/;-]*(copyright\b|\(c\)|©)[^\n]*(\d{4}|\(c\)|©)[^\n]*$|^[\s*#/;-]*all rights reserved\.?\s*$"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2 = f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}"
BSD_3 = f"{BSD_CONDITIONS}\n\n{BSD_NAMES}\n\n{BSD_DISCLAIMER}"

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

# Licence names (SPDX identifiers) and texts that stand for them.
KNOWN_TEXTS = [
    ("MIT", MIT), ("MIT", "MIT License\n\n" + MIT), ("MIT", "The MIT License (MIT)\n\n" + MIT),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC), ("ISC", "ISC License\n\n" + ISC), ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", APACHE_NOTICE), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    *((name, title + (text if numbered else re.sub(r"(?m)^\d\. ", "* ", text)))
      for name, text, clauses in (("BSD-2-Clause", BSD_2, 2), ("BSD-3-Clause", BSD_3, 3))
      for title in ("", f"BSD {clauses}-Clause License\n\n") for numbered in (True, False)),
]


def canonical(text: Column) -> Column:
    """A text without what doesn't tell licences apart: case, marks, white space, copyright lines, spelling."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    for spelling, same in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(same))
    for pattern, same in VERSIONS:
        text = F.regexp_replace(text, pattern, same)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    """The digest of a text's canonical form."""
    return F.sha2(canonical(text), 256)


def telling(text: Column) -> Column:
    """Letters that a text has in lower case in every spelling: ``licen``, or else its longest unchanged word.

    A word is unchanged if it holds nothing that bringing a text to canonical form can put there. Null if
    there is none.
    """
    made = "|".join(sorted({word for _, same in EQUIVALENT for word in re.findall("[a-z]+", same)}))
    unchanged = F.filter(F.split(canonical(text), " "), lambda w: w.rlike("^[a-z]{2,}$") & ~w.rlike(made))
    longest = F.array_max(F.transform(unchanged, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    return F.when(canonical(text).contains("license"), "licen").otherwise(longest)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """license, digest and telling letters for each of ``texts``, by default ``KNOWN_TEXTS`` and ``KNOWN_DIGESTS``."""
    known = spark.createDataFrame(texts or KNOWN_TEXTS, "license string, text string")
    known = known.select("license", digest(F.col("text")).alias("digest"), telling(F.col("text")).alias("telling"))
    return known if texts else known.union(spark.createDataFrame(KNOWN_DIGESTS, known.schema))


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Every licence text in ``documents``: doc_id, license, part and place.

    A licence is found if it is a whole text (part ``text``), a whole paragraph between blank lines
    (``paragraph``) or a whole line (``line``) of a document, with place counting paragraphs or lines
    from 1. ``known`` (license, digest, telling) is a list of licences, not data that grows. Null and
    empty texts hold none, and repeated rows give repeated results. Only parts with the telling
    letters of some licence can match, so only they are brought to canonical form; all are if a licence
    has none or ``known`` lacks that column.
    """
    def named(name: str, parts: Column) -> Column:
        return F.transform(parts, lambda part, at: F.struct(
            F.lit(name).alias("part"), (at + 1).alias("place"), part.alias("words")))

    parts = F.concat(named("text", F.array("text")), named("paragraph", F.split("text", r"\n[ \t\r]*\n\s*")),
                     named("line", F.split("text", r"\r?\n")))
    letters = {r["telling"] for r in known.select("telling").distinct().collect()} if "telling" in known.columns else {None}

    def may_match(part: Column) -> Column:
        if None in letters:
            return F.lit(True)
        return reduce(lambda a, b: a | b, (F.lower(part).contains(some) for some in sorted(letters)), F.lit(False))

    found = documents.where(F.col("text").isNotNull() & may_match(F.col("text"))).select(
        "doc_id", F.explode(F.filter(parts, lambda p: may_match(p["words"]))).alias("p")).select("doc_id", "p.*")
    found = found.withColumn("digest", digest(F.col("words")))
    matched = found.join(F.broadcast(known.select("license", "digest").distinct()), "digest")
    return matched.select("doc_id", "license", "part", "place")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences in all documents: doc_id, license, whole_text and lines, the number of lines that state it.

    whole_text says that the document is the licence and nothing else.
    """
    found = find_licences(read(spark, root, "documents"), known_licences(spark))
    return found.groupBy("doc_id", "license").agg(
        F.bool_or(F.col("part") == "text").alias("whole_text"), F.count_if(F.col("part") == "line").alias("lines"))
