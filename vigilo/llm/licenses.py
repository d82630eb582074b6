"""Licence scans: texts that are known licences or notices, whatever their layout.

Texts are brought to a canonical form and looked up by digest, whole: a text
that only quotes a licence does not match. Each line is looked up as well,
which finds notices such as "Licensed under the Apache License". The usual
file headers take several lines and are found wherever they stand.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence texts without their copyright lines, and one-line notices, by SPDX identifier.
KNOWN_TEXTS = [
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

{_AS_IS}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.

{_AS_IS}"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

_GNU = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_LATER = "; either version {} of the License, or (at your option) any later version"
#: What source files say about their licence, without the parts that vary, by SPDX identifier.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0-only", _GNU.format("General Public License version 2")),
    ("GPL-2.0-only", _GNU.format("General Public License") + "; version 2 of the License"),
    ("GPL-3.0-only", _GNU.format("General Public License") + ", version 3"),
    *((f"GPL-{v}.0-or-later", _GNU.format("General Public License") + _LATER.format(v)) for v in (2, 3)),
    ("LGPL-2.0-or-later", _GNU.format("Library General Public License") + _LATER.format(2)),
    *((f"LGPL-{v}-or-later", _GNU.format("Lesser General Public License") + _LATER.format(n)) for v, n in (("2.1", "2.1"), ("3.0", "3"))),
]
_END = "END OF TERMS AND CONDITIONS"
_FSF = re.compile(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301\s+USA")
#: Addresses that older copies of the GNU licences give.
_OLD_FSF = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def full_texts() -> list[tuple[str, str]]:
    """Long licences by SPDX identifier, as their authors publish them."""
    folder = files(__package__).joinpath("license_texts")
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def _usual_forms(text: str) -> set[str]:
    """A licence text as it is often copied: without title, numbers or appendix, or with an older address."""
    forms = {text} | {_FSF.sub(address, text) for address in _OLD_FSF}
    forms |= {form[: form.index(_END) + end] for form in forms if _END in form for end in (0, len(_END))}
    title = text.partition("\n\n")[0]
    if title.endswith(" License") and title.count(" ") == 1:
        forms |= {form.replace(title, other, 1) for form in forms for other in (f"The {title}", f"The {title} ({title.split()[0]})", f"{title} ({title.split()[0]})", "")}
    if text.startswith("BSD"):
        forms |= {re.sub(r"(?m)^\d\. ", "", form) for form in forms}
        forms |= {form.split("\n\n", 1)[1] for form in forms}
        forms |= {re.sub(r"(?=Redistribution and use)", "All rights reserved. ", form) for form in forms}
    return forms


#: Spellings that count as the same word.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("organisation", "organization"), ("favour", "favor"), ("merchantibility", "merchantability"), ("https ", "http ")]
# Licence texts have lines that begin with "copyright holder" or with an item "(c)"; those stay.
_NO_OWNER = r"(are|disclaimer|doctrines|holders?|if|interest|laws?|licen[cs]es?|notices?|on|owners?|ownership|patent|permission|statement|treaty|the (software|library|program))\b"
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\p{{N}}\n]*(copyright\b(?!\W+{_NO_OWNER})|\(c\)(?!\s+(you must|under)\b)|©)[^\n]*$"
# The places where BSD licences name their owner.
_OWNER = r"(neither the name of|software is provided by|in no event shall) .{1,200}? (nor the names of (?:its|any|the)|as is and any express|be liable for any)\b"


def _canonical_lines(text: Column) -> Column:
    """Lower-case letters and digits with single spaces between them, line by line, without copyright lines."""
    clean = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    return F.regexp_replace(clean, r"[^\p{L}\p{N}\n]+", " ")


def _flat(canonical: Column) -> Column:
    """A canonical text on one line, in the usual spelling."""
    flat = F.regexp_replace(canonical, r" ?\n[ \n]*", " ")
    for spelling, usual in SPELLINGS:
        flat = F.replace(flat, F.lit(spelling), F.lit(usual))
    return F.trim(flat)


def _digest(canonical: Column) -> Column:
    """SHA-256 of a canonical text, however its lines break and whoever it names as owner; null if nothing is left of it."""

    def digest(flat: Column) -> Column:
        unnamed = F.when(flat.contains("in no event shall"), F.regexp_replace(flat, _OWNER, "$1 owner $2")).otherwise(flat)
        return F.when(flat != "", F.sha2(unnamed, 256))

    # As the element of an array, the flat text is computed once, however often it is used.
    return F.get(F.transform(F.array(_flat(canonical)), digest), F.lit(0))


def _headers(flat: Column) -> Column:
    """The canonical file headers that a text contains, as an array; ``flat`` is the text on one line, between spaces, or null."""
    headers = [_flat(_canonical_lines(F.lit(text))) for _, text in HEADERS]
    found = F.array_compact(F.array(*[F.when(flat.contains(F.concat(F.lit(" "), h, F.lit(" "))), h) for h in headers]))
    return F.when(flat.isNotNull(), found).otherwise(F.array().cast("array<string>"))


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(license, license_digest)`` of each known text: short and long licences, notices and headers if none are given."""
    if texts is None:
        texts = [*HEADERS, *((name, form) for name, text in [*KNOWN_TEXTS, *full_texts()] for form in sorted(_usual_forms(text)))]
    known = spark.createDataFrame(texts, "license string, text string")
    return known.select("license", _digest(_canonical_lines(known["text"])).alias("license_digest")).dropDuplicates(["license_digest"])


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, license, notices)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``license`` names the known text that the whole document equals in
    canonical form, else it is null. ``notices`` lists, in order and once
    each, the known texts that one of its lines equals and the ``HEADERS`` it
    contains, so a licence that ends with a sample header lists that one. Null and empty texts
    match nothing. Repeated rows keep a row each, and rows with the same id
    share their notices. ``known`` comes from ``known_licenses``.
    """
    clean = docs.select(docs["doc_id"], _canonical_lines(docs["text"]).alias("clean"))
    # A column of its own, since every header is looked for in it.
    flat = F.when(F.col("clean").contains("licen"), F.concat(F.lit(" "), _flat(F.col("clean")), F.lit(" ")))
    lines = clean.withColumn("flat", flat).select("doc_id", F.explode(F.concat(F.split("clean", "\n"), _headers(F.col("flat")))).alias("line"))
    lines = lines.select("doc_id", _digest(F.col("line")).alias("digest"))
    notices = (
        lines.join(known, F.col("digest") == F.col("license_digest"))
        .groupBy(F.col("doc_id").alias("noticed_id")).agg(F.array_sort(F.collect_set("license")).alias("notices"))
    )
    whole = clean.select("doc_id", _digest(F.col("clean")).alias("digest")).join(known, F.col("digest") == F.col("license_digest"), "left")
    return whole.join(notices, F.col("doc_id").eqNullSafe(F.col("noticed_id")), "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
