"""Licence statements, and what files inherit from the directories above them."""

from __future__ import annotations

from netpulse.llm import license_texts
from netpulse.llm.licenses import scan_licenses

#: The opening of a licence file, as published.
GPL_2_TITLE = """\
                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The licenses for most software are designed to take away your
freedom to share and change it.
"""
STATEMENTS = {
    "Affero notice": (license_texts.TEMPLATES["AGPL-3.0"][-1].replace("*", ""), "AGPL-3.0"),
    "GPL 2 file": (GPL_2_TITLE, "GPL-2.0"),
    "Apache 1.1": ("This file is under the Apache Software License, Version 1.1.", "Apache-1.1"),
    "MPL 1.1": (license_texts.MOZILLA_1.replace("*", ""), "MPL-1.1"),
    "MPL 3 doesn't exist": ("Subject to the terms of the Mozilla Public License, v. 3.0", None),
    "unknown name": ("Licensed under the Walrus License, Version 2.0", None),
    "MIT, first line": ("Permission is hereby granted, free of charge, to any person obtaining a copy", "MIT"),
    "MIT file": ("MIT License\n\nCopyright (c) 2020 A. Nobody\n\n" + license_texts.MIT, "MIT"),
    "ISC file": ("Copyright 2020 A. Nobody\n\n" + license_texts.ISC, "ISC"),
    "BSD, first lines": ("Copyright (c) 2020, A. Nobody\nAll rights reserved.\n\n" + license_texts.BSD_TERMS, "BSD-2-Clause"),
    "BSD 2 file": ("\n\n".join([license_texts.BSD_TERMS, license_texts.BSD_CLAUSES, license_texts.BSD_WARRANTY]), "BSD-2-Clause"),
    "BSD 3 file": ("\n\n".join([license_texts.BSD_TERMS, license_texts.BSD_CLAUSES, license_texts.BSD_NAMES.replace("*", ""),
                                license_texts.BSD_WARRANTY]), "BSD-3-Clause"),
    "Apache header in code": ("".join(f"# {line}\n" for line in license_texts.APACHE.replace("*", "").split("\n")) + "import os\nx = 1\n",
                              "Apache-2.0"),
    "inline markup": ('<p>words</p><div>Licensed under <a href="x">CC BY 4.0</a></div><p>more', "CC-BY-4.0"),
    "comment": ("<html><!-- Released under the <b>MIT</b> License --><p>words", "MIT"),
    "German": ("<footer>Lizenz: CC BY-SA 4.0</footer>", "CC-BY-SA-4.0"),
    "older version": ("Licensed under CC BY 3.0", None),
    "identifier": ("// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
    "poetry": ("the license of birds and bees is free to the public", None),
    "open tags": ("<" * 300_000 + "\n" * 300_000 + "<p " * 100_000, None),
}


def test_statements(spark):
    rows = [(name, f"{i}.txt", text) for i, (name, (text, _)) in enumerate(STATEMENTS.items())]
    rows += [(f"{name}, filler {i}", f"{i}/f.txt", f"Ordinary words of page {i} are here to be read in the evening.") for i, name in enumerate("ab" * 100)]
    files = spark.createDataFrame(rows, "page_id string, url string, html string").repartition(4)
    got = {r.page_id: r.license for r in scan_licenses(files, "page_id", "url", "html").collect()}
    assert {name: got[name] for name in STATEMENTS} == {name: wanted for name, (_, wanted) in STATEMENTS.items()}
    assert not any(got[name] for name, *_ in rows if "filler" in name)


NOTICES = [(name, texts[k].replace("*", "")) for name, texts in license_texts.TEMPLATES.items() for k in (2, -1)]


def test_templates_and_inheritance(spark):
    rows = [(i, f"http://t.org/{i}.html", f"<p>Some text.</p><p>{notice}.</p>", name) for i, (name, notice) in enumerate(NOTICES)]
    rows += [
        (100, "a/LICENSE", "Released under the MIT License.", "MIT"),
        (101, "a/b/c/code.py", "x = 1", "MIT"),
        (102, "a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        (103, "a/b/c/d/more.py?x=/z", None, "GPL-3.0"),
        (104, "a/b/own.py", "# Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (105, "ab/other.py", "the license of birds and bees is poetic", None),
        (106, None, "no path", None), (107, "", "", None), (108, "code.py", "long text " * 50_000, None),
        (109, "https://s.org/x/", "Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        (110, "http://s.org/x/y.html#top", "words", "Apache-2.0"),
        (101, "a/b/c/code.py", "x = 1", "GPL-3.0"), (None, "a/x", "words", "MIT"),
    ]
    rows[len(NOTICES) + 1] = (101, "a/b/c/code.py", "x = 1", "GPL-3.0")
    files = spark.createDataFrame([(*r[:3], "clash") for r in rows], "page_id long, url string, html string, license string")
    got = sorted(((r.page_id, r.url, r.license) for r in scan_licenses(files, "page_id", "url", "html").collect()), key=str)
    assert got == sorted(((r[0], r[1], r[3]) for r in rows), key=str)
    assert scan_licenses(files.limit(0), "page_id", "url", "html").count() == 0
