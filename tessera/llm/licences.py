"""Licence statements in documents, by Dice similarity of word bigrams to known templates.

A statement may stand anywhere in a text, so each template is compared with every run of as many words as it has.
Templates are left out beforehand if too few of their bigrams stand anywhere in a text to reach the similarity.  Running sums over the places of a template's bigrams bound the similarity of every run at once, and only runs
above the threshold are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table


def _named() -> dict[str, list[str]]:
    """The usual names of licences in statements, by SPDX identifier."""
    names = {
        "MIT": ["MIT License", "MIT"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
        "0BSD": ["Zero-Clause BSD License", "0BSD License"],
        "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0 License"],
        "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL"],  # a statement without version allows any
        "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU LGPL"],
    }
    for n, word in ((2, "Two"), (3, "Three"), (4, "Four")):
        names[f"BSD-{n}-Clause"] = [f"BSD {n}-Clause License", f"{n}-Clause BSD License", f"{word}-Clause BSD License"]
    names["BSD-2-Clause"].append("Simplified BSD License")
    names["BSD-3-Clause"] += ["New BSD License", "Modified BSD License"]
    for short, long, versions in (
            ("Apache", "Apache License", "1.0 1.1 2.0"), ("GPL", "GNU General Public License", "1.0 2.0 3.0"),
            ("LGPL", "GNU Lesser General Public License", "2.1 3.0"), ("LGPL", "GNU Library General Public License", "2.0"),
            ("AGPL", "GNU Affero General Public License", "3.0"), ("MPL", "Mozilla Public License", "1.0 1.1 2.0"),
            ("EPL", "Eclipse Public License", "1.0 2.0"), ("BSL", "Boost Software License", "1.0"),
            ("GFDL", "GNU Free Documentation License", "1.1 1.2 1.3"), ("Artistic", "Artistic License", "1.0 2.0")):
        for version in versions.split():
            forms = names.setdefault(f"{short}-{version}", [])
            for v in dict.fromkeys([version, version.removesuffix(".0")]):
                forms += [f"{long} version {v}", f"{long} v{v}", f"{long} {v}", f"{short} version {v}", f"{short} v{v}",
                          f"{short} {v}", f"{short}v{v}", f"{short} {v} License"]
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            long = "-".join(parts[p] for p in kind.split("-"))
            if version != "4.0":
                long = long.replace("NoDerivatives", "NoDerivs")
            scope = {"3.0": " Unported", "4.0": " International"}.get(version, " Generic")
            names[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"Creative Commons {long} {version} License",
                                             f"Creative Commons {long} {version}{scope} License"]
    return names


def _templates() -> list[tuple[str, str]]:
    found = [(name, f"{verb} under {article}{form}") for name, forms in _named().items() for form in forms
             for verb in ("Licensed", "Released", "Distributed", "Available", "Published")
             for article in ("", "the ", "a ", "the terms of the ")]
    found += [(name, f"SPDX-License-Identifier: {name}") for name in _named()]
    for name, long, version in (
            ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
            ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
        found += [(name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         f"{long} Public License as published by the Free Software Foundation, {which}")
                  for work in ("program", "library")
                  for which in (f"either version {version} of the License", f"version {version} of the License",
                                f"version {version}")]
    return found


_BSD_2 = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
          "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
          "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
          "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
          "with the distribution.")
_BSD_3 = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
          "products derived from this software without specific prior written permission.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted")

#: Standard licence statements and notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_BSD_3}"),
    ("BSD-4-Clause", f"{_BSD_2} 3. All advertising materials mentioning features or use of this software must display the "
                     f"following acknowledgement: This product includes software developed by the organization. 4. {_BSD_3}"),
    ("0BSD", _ISC),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
                "not use this file except in compliance with the License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *_templates(),
]

_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower().replace("licence", "license"))


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        return 0


class Templates:
    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.names, self.least = [name for name, _ in templates], least
        texts = [words(text) for _, text in templates]
        self.numbers = _Numbers((w, k) for k, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1))
        self.width = len(self.numbers) + 1
        self.pairs = [self.bigrams(np.array([self.numbers[w] for w in t])) for t in texts]
        self.sizes = np.array([len(p) for p in self.pairs])
        known = np.unique(np.concatenate(self.pairs))
        self.place = np.zeros(self.width**2, np.int32)  # 0 is for bigrams of no template
        self.place[known] = np.arange(1, len(known) + 1)
        self.counts = np.zeros((len(known) + 1, len(texts)), np.int16)
        for k, pairs in enumerate(self.pairs):
            np.add.at(self.counts[:, k], self.place[pairs], 1)

    def bigrams(self, ids: np.ndarray) -> np.ndarray:
        return ids[:-1] * self.width + ids[1:]

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Name, first word, words and similarity of the statements in a text.

        Where several overlap, the one with most of its bigrams there and fewest missing is taken.
        """
        found = words(text)
        pairs = self.bigrams(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
        places = self.place[pairs]
        present = np.unique(places[places > 0])
        if not len(present):
            return []
        hits = []
        within = np.minimum(self.sizes, len(pairs))
        most = np.minimum(self.counts[present].sum(axis=0), within)
        for k in np.flatnonzero(2 * most >= self.least * (self.sizes + within)).tolist():
            wanted = self.pairs[k]
            n, size = len(wanted), min(len(wanted), len(pairs))
            sums = np.concatenate([[0], np.cumsum(self.counts[places, k] > 0)])
            bound = 2 * (sums[size:] - sums[:-size]) / (n + size)
            count = Counter(wanted.tolist())
            for at in np.flatnonzero(bound >= self.least).tolist():
                shared = (Counter(pairs[at:at + size].tolist()) & count).total()
                dice = 2 * shared / (n + size)
                if dice >= self.least:
                    hits.append((2 * n - 3 * shared, at, size + 1, k, dice))
        best: list[tuple[str, int, int, float]] = []
        taken = np.zeros(len(found), bool)
        for _, at, size, k, dice in sorted(hits, key=lambda h: (h[0], -h[2], h[1])):
            if not taken[at:at + size].any():
                taken[at:at + size] = True
                best.append((self.names[k], at, size, dice))
        return sorted(best, key=lambda h: h[1])


def _scan(templates: list[tuple[str, str]], least: float):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, least)
        for part in parts:
            rows = [(i, *hit) for i, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())
                    for hit in known.scan(text)]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                                             names=["doc_id", "licence", "first_word", "n_words", "dice"])
    return run


def licence_statements(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licence statements in ``docs(doc_id, text)``: ``doc_id, licence, first_word, n_words, dice``.

    ``templates`` are pairs of a name and a text of two words or more.  Texts are compared in lower case, as words
    without punctuation.  A document has a row for each statement, and none if its text is null or has fewer than
    two words.  Other columns are ignored; repeated rows are scanned as often as they come.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(TEMPLATES if templates is None else templates, least),
        "doc_id long, licence string, first_word long, n_words long, dice double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return licence_statements(read_table(spark, data_dir, "documents"))
