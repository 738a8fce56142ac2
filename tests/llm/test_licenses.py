from __future__ import annotations

import re

from slotscope.llm import licenses
from tests.llm.conftest import ODD_TEXTS, prose


def plain_runs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def test_scan_equals_plain_containment(spark, table):
    docs = []
    for k, (_, notice) in enumerate(licenses.NOTICES * 4):
        docs.append((k, " ".join(prose(k, 7 * k)) + "\n# " + notice.upper() + " " + " ".join(prose(k + 500, 90))))
    docs += [(200 + k, " ".join(n.split()[:-3] + ["other"] + n.split()[-2:])) for k, (_, n) in enumerate(licenses.NOTICES)]
    docs += [(300, " ".join(prose(1, 400)))]
    want = {(i, name): max(len(plain_runs(n) & plain_runs(t)) / len(plain_runs(n)) for l, n in licenses.NOTICES if l == name)
            for i, t in docs for name in {l for l, _ in licenses.NOTICES}}
    best = {i: max(v for (j, _), v in want.items() if j == i) for i, _ in docs}
    want = {(i, name): v for (i, name), v in want.items() if v >= 0.8 and v == best[i]}  # one place in each text
    got = {(r.doc_id, r.license): r.containment for r in licenses.scan(table(docs), licenses.notices(spark)).collect()}
    assert got == want and len(got) >= 72


def test_odd_rows(spark, table):
    docs = table(list(enumerate(ODD_TEXTS)) + [(3, "released under the MIT license")] * 2)
    assert [r.license for r in licenses.scan(docs, licenses.notices(spark)).collect()] == ["MIT"]
    assert licenses.scan(table([]), licenses.notices(spark)).count() == 0
    assert licenses.scan(docs, licenses.notices(spark).limit(0)).count() == 0


def test_versions_and_relatives_get_their_own_names(spark, table):
    head = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU{} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    far = " ".join(prose(5, 300))
    docs = [(1, head.format("", 2)), (2, head.format("", 3)), (3, head.format(" Affero", 3)), (4, head.format(" Lesser", "2.1").replace("program", "library")),
            (5, f"{head.format('', 2)} {far} {head.format('', 3)}"), (6, "This work is licensed under the GNU General Public License, version 2.")]
    got = {}
    for r in licenses.scan(table(docs), licenses.notices(spark)).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    assert got == {1: {"GPL-2.0"}, 2: {"GPL-3.0"}, 3: {"AGPL-3.0"}, 4: {"LGPL-2.1"}, 5: {"GPL-2.0", "GPL-3.0"}, 6: {"GPL-2.0"}}
