"""Licence texts in other layouts are recognised, and texts around a licence are not."""

from __future__ import annotations

import textwrap

from vigilo.llm import licenses

SCHEMA = "doc_id long, text string, license string, digest string, clean string"


def test_layout_case_and_copyright_lines_do_not_matter(spark):
    mit, isc = (next(t for name, t in licenses.KNOWN_TEXTS if name == n) for n in ("MIT", "ISC"))
    texts = {
        1: mit, 2: mit.replace("MIT License\n", "MIT LICENCE\n\nCopyright (c) 2020 Someone Else\n(C) others\n").replace(",", " ,"),
        3: mit + " And more.", 4: isc.replace("\n", " "), 5: "Prose.\n* Released under the MIT Licence\nMore.\nlicensed under CC BY-NC 4.0", 6: None, 7: "", 8: " \n",
        9: "word " * 100_000, 10: "Released under the MIT License. Not a line of its own.",
    }
    rows = [(i, t, "x", "y", "z") for i, t in texts.items()] + [(1, mit, "", "", ""), (None, "Released under the MIT License.", "", "", "")]
    got = licenses.scan(spark.createDataFrame(rows, SCHEMA), licenses.known_licenses(spark)).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id or 0, r.license) for r in got if r.license) == [(0, "MIT"), (1, "MIT"), (1, "MIT"), (2, "MIT"), (4, "ISC")]
    assert {r.doc_id: r.notices for r in got if r.notices} == {None: ["MIT"], 4: ["ISC"], 5: ["CC-BY-NC-4.0", "MIT"]}


def test_short_licenses_have_many_titles(spark):
    texts = []
    for name in ("MIT", "ISC"):
        body = next(t for known, t in licenses.KNOWN_TEXTS if known == name).partition("\n\n")[2]
        titles = ["", f"{name} License", f"The {name} License", f"The {name} License ({name})", f"{name} License ({name})"]
        texts += [(name, f"{title}\n\nCopyright (c) 2020 Someone\n\n{body}") for title in titles]
    rows = [(i, text, "", "", "") for i, (_, text) in enumerate(texts)]
    got = {r.doc_id: r.license for r in licenses.scan(spark.createDataFrame(rows, SCHEMA), licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_long_licenses_and_file_headers(spark):
    full = dict(licenses.full_texts())
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= set(full)
    texts = [(name, text) for name, text in full.items()]
    # Other line breaks; lines about owners stay lines of their own.
    for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"):
        for width in range(50, 90, 3):
            texts.append((name, "\n\n".join(textwrap.fill(p, width) for p in full[name].split("\n\n"))))
    texts.append(("Apache-2.0", full["Apache-2.0"].split("   END OF TERMS")[0]))
    texts.append(("GPL-2.0-only", full["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")))
    owned = full["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor").replace("THE COPYRIGHT HOLDER OR", "THE COPYRIGHT OWNER OR")
    texts.append(("BSD-3-Clause", owned.replace("BSD 3-Clause License\n", "Copyright (c) 2020, Example Inc.\nAll rights reserved.\n")))
    headers = {
        "Apache-2.0": '# Copyright 2020 Example\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.\n# You may obtain a copy',
        "GPL-3.0-or-later": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n",
    }
    rows = [(i, text, "", "", "") for i, (_, text) in enumerate(texts)] + [(1000 + i, f"{h}\ncode()", "", "", "") for i, h in enumerate(headers.values())]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, SCHEMA), licenses.known_licenses(spark)).collect()}
    assert [(i, name, got[i].license) for i, (name, _) in enumerate(texts) if got[i].license != name] == []
    assert [(got[1000 + i].license, got[1000 + i].notices) for i in range(len(headers))] == [(None, [name]) for name in headers]


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], SCHEMA), licenses.known_licenses(spark)).count() == 0
