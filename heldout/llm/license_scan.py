"""Find licences stated in texts by their sentences.

A text is cut into sentences, each normalised sentence is looked up among the
sentences that licences are stated with, and the row of sentence identifiers is
matched against licence rules in their order.  A licence given in full is told
by the order of its sentences, one given by reference by a single sentence.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifiers and wordings of licence sentences; case, punctuation and spacing do not count.
SENTENCES = {
    "mit-ref": ["Released under the MIT License", "Licensed under the MIT License",
                "This project is licensed under the MIT License", "Distributed under the MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "mit-as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
                  "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
                  "NONINFRINGEMENT"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies"],
    "isc-ref": ["Licensed under the ISC License", "Released under the ISC License"],
    "apache-2-ref": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0",
                     "Licensed under the Apache License, Version 2.0 (the \"License\")",
                     "This project is licensed under the Apache License, Version 2.0"],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "gpl-2-ref": ["This work is licensed under the GNU General Public License, version 2",
                  "Licensed under the GNU General Public License, version 2"],
    "gpl-3-ref": ["This work is licensed under the GNU General Public License, version 3",
                  "Licensed under the GNU General Public License, version 3"],
    "gpl-2-later": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
                    "later version"],
    "gpl-3-later": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                    "later version"],
    "lgpl-3-ref": ["Licensed under the GNU Lesser General Public License, version 3",
                   "This work is licensed under the GNU Lesser General Public License, version 3"],
    "agpl-3-ref": ["Licensed under the GNU Affero General Public License, version 3",
                   "This work is licensed under the GNU Affero General Public License, version 3"],
    "mpl-2-ref": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                  "Licensed under the Mozilla Public License, version 2.0"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                   "the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                  "promote products derived from this software without specific prior written permission"],
    "bsd-2-ref": ["Licensed under the BSD 2-Clause License"],
    "bsd-3-ref": ["Licensed under the BSD 3-Clause License"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}
CREATIVE_COMMONS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
for _kind in CREATIVE_COMMONS:
    for _version in ("3.0", "4.0"):
        SENTENCES[f"cc-{_kind}-{_version}".lower()] = [
            f"{start} CC {_kind} {_version}" for start in ("Licensed under", "Released under", "This work is licensed under")]

#: Licences and the sentence rows that state them; where two fit, the first counts.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]), ("MIT", ["mit-grant", "mit-notice"]), ("MIT", ["mit-ref"]),
    ("ISC", ["isc-grant"]), ("ISC", ["isc-ref"]),
    ("Apache-2.0", ["apache-2-ref", "apache-comply"]), ("Apache-2.0", ["apache-2-ref"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]), ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-2.0-only", ["gpl-2-ref"]), ("GPL-3.0-only", ["gpl-3-ref"]),
    ("LGPL-3.0-only", ["lgpl-3-ref"]), ("AGPL-3.0-only", ["agpl-3-ref"]), ("MPL-2.0", ["mpl-2-ref"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-2-ref"]), ("BSD-3-Clause", ["bsd-3-ref"]), ("Unlicense", ["unlicense"]),
    *((f"CC-{kind}-{version}", [f"cc-{kind}-{version}".lower()]) for kind in CREATIVE_COMMONS for version in ("3.0", "4.0")),
]

for _license in {name for name, _ in RULES}:
    SENTENCES[f"spdx-{_license}".lower()] = [f"SPDX-License-Identifier: {_license}"]
RULES += [(name, [f"spdx-{name}".lower()]) for name in dict.fromkeys(name for name, _ in RULES)]

#: Where sentences end.  Some known ones hold such a place themselves; they are rows of several pieces.
SENTENCE_END = r"(?<=[.:;!?])\s+"

#: Every known sentence holds one of these, so texts without them need not be cut up.
SIGNS = ("licen", "released under", "permi", "copyright", "warrant", "unencumbered")


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _pieces() -> tuple[dict[str, str], dict[str, list[str]]]:
    """An identifier for each normalised piece of a known sentence, and each sentence's wordings as rows of them."""
    known: dict[str, str] = {}
    rows = {}
    for name, wordings in SENTENCES.items():
        rows[name] = []
        for wording in wordings:
            pieces = [normalised(piece) for piece in re.split(SENTENCE_END, wording)]
            ids = [known.setdefault(piece, name if len(pieces) == 1 else f"{name}.{i}") for i, piece in enumerate(pieces, 1)]
            rows[name].append("".join(f"<{i}>" for i in ids))
    return known, rows


KNOWN, ROWS = _pieces()


def _identifiers(sentences: Column) -> Column:
    """The identifiers of an array of sentences, null where one is not known."""
    known = F.create_map(*[F.lit(x) for item in KNOWN.items() for x in item])
    return F.transform(sentences, lambda s: F.try_element_at(
        known, F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, sentence_ids, licenses)`` for every row of ``docs``.

    Both arrays are in text order and empty where a text, null texts included,
    states no licence; a licence stated twice is listed once, repeated rows each
    get a row.  A sentence may run over several lines or stand on a line of its
    own.
    """
    text = F.col(text_col)
    # Sentence ends first; what is then not known is tried line by line.
    sentences = F.split(text, SENTENCE_END + r"|\n[\s/*#;-]*\n")
    pairs = F.arrays_zip(sentences.alias("whole"), _identifiers(sentences).alias("id"))
    ids = F.flatten(F.transform(pairs, lambda p: F.when(p["id"].isNotNull(), F.array(p["id"]))
                                .otherwise(_identifiers(F.split(p["whole"], "\n")))))
    stated = F.when(F.lower(text).rlike("|".join(SIGNS)), F.array_compact(ids)).otherwise(F.array().cast("array<string>"))
    row = F.concat_ws("", F.transform("sentence_ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))))
    states = {"".join(row): name for name, ids in reversed(RULES) for row in product(*(ROWS[i] for i in ids))}
    names = F.create_map(*[F.lit(x) for item in states.items() for x in item])
    matches = F.regexp_extract_all(row, F.lit("|".join(map(re.escape, sorted(states, key=len, reverse=True)))), F.lit(0))
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(stated, F.array().cast("array<string>")).alias("sentence_ids"))
            .withColumn("licenses", F.array_distinct(F.transform(matches, lambda m: F.try_element_at(names, m)))))
