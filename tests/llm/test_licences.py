"""Licence lookup on texts that differ from the known ones in form only, and on others."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerflow.llm.licence_texts import BSD_CONDITIONS, BSD_DISCLAIMER, ISC, MIT
from ledgerflow.llm.licences import find_licences, known_licences


def test_lookup(spark):
    docs = [
        (1, "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\nAll rights reserved.\n\n" + MIT.upper().replace('"', "“")),
        (2, "© 1999 x\r\n" + ISC.replace("\n", " \r\n ") + "\n\n"),
        (3, "Prose.\nReleased under the MIT Licence.\nMore prose.\nlicensed under CC BY-NC 4.0"),
        (4, MIT.replace("without restriction", "with restriction")),
        (5, None), (6, ""), (7, "...\n"), (8, "Not released under the MIT License."),
        (9, f"{BSD_CONDITIONS}\n{BSD_DISCLAIMER}".replace("COPYRIGHT HOLDERS", "copyright owners")),
        (10, "This work is licensed under the GNU General Public License, version 3."), (10, "Licensed under the Apache License, Version 2.0."),
        (11, "word " * 200_000), (12, "A house text."), (None, "MIT License\n" + MIT),
    ]
    known = known_licences(spark, [("House-1.0", "a HOUSE text")])
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()
    assert {r.doc_id: (r.licence, r.notices) for r in found} == {
        1: ("MIT", []), 2: ("ISC", []), 3: (None, ["CC-BY-NC-4.0", "MIT"]), 9: ("BSD-2-Clause", []),
        10: ("GPL-3.0-only", ["Apache-2.0", "GPL-3.0-only"]), 12: ("House-1.0", ["House-1.0"]), None: ("MIT", [])}


INSTALLED = Path("/usr/share/common-licenses")


@pytest.mark.skipif(not INSTALLED.exists(), reason="no licence texts are installed")
def test_long_licences(spark):
    files = {"Apache-2.0": "Apache-2.0", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
             "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0"}
    texts = {name: (INSTALLED / name).read_text() for name in files if (INSTALLED / name).exists()}
    docs = [(name, text.upper().replace("\n", "\r\n")) for name, text in texts.items()] + [("cut", texts["GPL-3"][:-400])]
    found = find_licences(spark.createDataFrame(docs, "doc_id string, text string"), known_licences(spark)).collect()
    assert {r.doc_id: r.licence for r in found if r.licence} == {name: files[name] for name in texts}
