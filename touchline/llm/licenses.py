"""Recognizing licences by the order of their sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# GNU licences: short name, full name and versions.
_GNU = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_LATER = ("or later", "or any later version", "or (at your option) any later version", "or newer")
_CC = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}


def _gnu_names() -> dict[str, tuple[str, ...]]:
    names = {}
    for short, full, versions in _GNU:
        for version in versions:
            numbers = {version, version.removesuffix(".0")}
            plain = [f"{name} {v}{n}" for name in (full, short, f"GNU {short}") for v in ("", "v", "version ") for n in numbers]
            plain += [f"{name}v{n}" for name in (short, f"GNU {short}") for n in numbers]
            names[f"{short}-{version}-only"] = tuple(plain)
            names[f"{short}-{version}-or-later"] = tuple(f"{name} {later}" for name in plain for later in _LATER)
    return names


def _cc_names() -> dict[str, tuple[str, ...]]:
    names = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-NC-SA", "BY-ND", "BY-NC-ND"):
        full = "Creative Commons " + "-".join(_CC[part] for part in kind.split("-"))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            spelled = {full, full.replace("NonC", "Non-C"), full.replace("NoDerivatives", "NoDerivs"), full.replace("ShareA", "Share A")}
            names[f"CC-{kind}-{version}"] = (f"CC {kind} {version}", f"Creative Commons {kind} {version}", *[f"{name} {version}" for name in sorted(spelled)])
    return names


# Names of licences by SPDX identifier, as they follow words like "licensed under the".
NAMES = {
    "MIT": ("MIT", "Expat License"),
    "Apache-2.0": ("Apache 2", "Apache 2.0", "Apache-2.0", "Apache v2", "Apache v2.0", "Apache License 2.0", "Apache License v2", "Apache License v2.0", "Apache License Version 2", "Apache License, Version 2.0", "Apache Software License 2.0", "Apache Software License, Version 2.0", "Apache Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "BSD-2", "2-Clause BSD", "two-clause BSD", "Simplified BSD", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "BSD-3", "3-Clause BSD", "three-clause BSD", "New BSD", "Modified BSD", "Revised BSD"),
    "BSD-4-Clause": ("BSD 4-Clause", "BSD-4", "4-Clause BSD", "four-clause BSD", "Original BSD"),
    "X11": ("X11",),
    "JSON": ("JSON License",),
    "Artistic-2.0": ("Artistic-2.0", "Artistic 2.0", "Artistic License 2.0", "Artistic License, Version 2.0", "Artistic License v2.0"),
    "MPL-2.0": ("MPL 2.0", "MPL v2", "MPL v2.0", "MPLv2", "MPLv2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"),
    "ISC": ("ISC",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"),
    "0BSD": ("0BSD", "Zero-Clause BSD", "BSD Zero Clause"),
    "BSL-1.0": ("BSL-1.0", "Boost Software License 1.0", "Boost Software License, Version 1.0"),
    "Zlib": ("zlib", "zlib/libpng"),
    "EPL-2.0": ("EPL-2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"),
    **_gnu_names(),
    **_cc_names(),
}

# Known licence sentences by id, as published by the licences' authors; <name> stands for a name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "json-good": "The Software shall be used for Good, not Evil.",
    "x11-names": "Except as contained in this notice, the name of <name> shall not be used in advertising or otherwise to promote the sale, use or other dealings in this Software without prior written authorization",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-advertising-uc": "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the University of California, Berkeley and its contributors.",
    "bsd-as-is": "THIS SOFTWARE IS PROVIDED BY <name> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    "apache-1.1-documentation": "The end-user documentation included with the redistribution, if any, must include the following acknowledgment:",
    "artistic-title": "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-contents": "1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\"",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "unlicense-anyone": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-purpose": "Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to a commons of creative, cultural and scientific works",
    "cc0-waiver": "To the extent possible under law, <name> has waived all copyright and related or neighboring rights to",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "epl-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "gpl-1.0-title": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "gpl-2.0-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3.0-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2.0-title": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3.0-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3.0-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "terms-end": "END OF TERMS AND CONDITIONS",
}
for _thing in ("program", "library", "software", "file"):
    SENTENCES[f"gnu-warranty-{_thing}"] = f"This {_thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."


def _gnu_grants() -> dict[str, tuple[str, ...]]:
    """The notices that GNU licences ask for in each file, by SPDX identifier."""
    grants = {}
    for short, full, versions in _GNU:
        for version in versions:
            only, later = [], []
            for number in {version, version.removesuffix(".0")}:
                for program in ("", *[f"This {thing} is free software: " for thing in ("program", "library", "software", "file")]):
                    terms = f"{program}you can redistribute it and/or modify it under the terms of the"
                    by = "as published by the Free Software Foundation"
                    for text in (f"{terms} {full} {by}, either version {number}", f"{terms} {full} {by}, version {number}", f"{terms} {full} version {number} {by}", f"{terms} {full}, version {number}, {by}"):
                        only.append(text)
                        later += [f"{text}{of} {end}" for of in ("", " of the License,") for end in _LATER]
            grants[f"{short}-{version}-only"], grants[f"{short}-{version}-or-later"] = tuple(only), tuple(later)
    return grants


GNU_GRANTS = _gnu_grants()
_WARRANTIES = [name for name in SENTENCES if name.startswith("gnu-warranty")]

# Licences by the sentences that must follow each other, most specific first. The text of a GNU licence alone
# does not allow later versions; it ends with a model notice that belongs to it.
RULES = (
    ("X11", ("mit-grant", "mit-notice", "as-is", "x11-names")),
    ("JSON", ("mit-grant", "mit-notice", "json-good", "as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("Apache-2.0", ("apache-title", "terms-end", "apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-title", "terms-end")),
    ("Apache-2.0", ("apache-title",)),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-grant",)),
    *[
        (license_id, ("bsd-grant", "bsd-source", "bsd-binary", *clauses, *end))
        for license_id, clauses in (
            ("BSD-4-Clause-UC", ("bsd-advertising-uc", "bsd-names")),
            ("BSD-4-Clause", ("bsd-advertising", "bsd-names")),
            ("BSD-4-Clause", ("bsd-advertising", "bsd-author")),
            ("Apache-1.1", ("apache-1.1-documentation",)),
            ("BSD-3-Clause", ("bsd-names",)),
            ("BSD-3-Clause", ("bsd-author",)),
            ("BSD-2-Clause", ()),
        )
        for end in (("bsd-as-is",), ())
    ],
    ("Artistic-2.0", ("artistic-title",)),
    ("MPL-2.0", ("mpl-title", "mpl-contents", "mpl-grant", "mpl-copy")),
    ("MPL-2.0", ("mpl-title", "mpl-contents")),
    ("MPL-2.0", ("mpl-grant", "mpl-copy")),
    ("MPL-2.0", ("mpl-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-grant", "unlicense-anyone")),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-title", "cc0-purpose")),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-dedication",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("EPL-2.0", ("epl-grant",)),
    *[
        (f"{short}-{version}-only", (f"{short}-{version}-title".lower(), *rest))
        for short, _, versions in _GNU
        for version in versions
        for rest in (*[("terms-end", f"{short}-{version}-or-later", warranty) for warranty in _WARRANTIES], ("terms-end",), ())
    ],
    *[(name, (name, warranty)) for name in GNU_GRANTS for warranty in _WARRANTIES],
)

# Words of a licence's own that may stand between a sentence and the next: elsewhere, just the number of a clause.
ROOM = {
    "bsd-advertising": 40,
    "as-is": 60,
    "apache-1.1-documentation": 200,
    "cc0-title": 300,
    "terms-end": 600,
    **{name: 10_000 for name in SENTENCES if name.endswith("-title") and name not in ("cc0-title", "mpl-title")},
}
NUMBER_WORDS = 3
# Up to so many other words between two sentences are a clause that someone added; more part the sentences.
CLAUSE_WORDS = 150
MODIFIED, MODIFIABLE = "LicenseRef-modified-", ("mit-grant", "bsd-grant")

# Words before the name of a licence, and lines that name licences by SPDX identifier.
_UNDER = re.compile(
    r"(?:(?:this|the|all|our)\W+(?:[\w-]+\W+){1,4}?(?:is|are)\W+)?(?:dual[\W_]+)?(?:licensed|released|distributed|published|available|made\W+available|provided)"
    r"\W+under\W+(?:the\W+terms\W+of\W+)?(?:(?:the|an?)\W+)?|licen[sc]e[\x20\t]*:\W*(?:the\W+)?",
    re.IGNORECASE,
)
_SPDX_ID = r"\(*[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[\x20\t]*({_SPDX_ID}(?:[\x20\t]+(?:AND|OR|WITH)[\x20\t]+{_SPDX_ID})*)")
_SPDX_PART = re.compile(r"(WITH\s+)?([A-Za-z0-9.-]+\+?)")
_SPDX_OTHER = {"AND", "OR", "NONE", "NOASSERTION"}

_UNDER_WORDS = set("this the all our dual licensed released distributed published available made provided license licence".split())
_IDS = {name.lower(): name for name in NAMES}


def _spdx_id(name: str) -> str:
    """The identifier in its current spelling: GPL-2.0+ is GPL-2.0-or-later, and GPL-2.0 is GPL-2.0-only."""
    low = name.lower()
    return _IDS.get(low) or _IDS.get(f"{low.removesuffix('+')}-{'or-later' if low.endswith('+') else 'only'}") or name


# A known sentence starts where a line does, or after a full stop or the like; bullets and comment marks are
# skipped. From there on only its words count, so it may be wrapped, commented or broken by empty lines.
_START = re.compile(r"(?:\A|\n|(?<=[.:;!?)])\s)[\W_]*+(?=([^\W_]+))?")
_WORD = re.compile(r"[^\W_]+")
_CLOSE = re.compile(r"[^\w\s]*+(?!\S)")
# Stands in a known sentence for a name of any length. A name ends with its sentence: at an empty line, or at
# a full stop before a capital, unless the stop follows a short word like "Inc".
NAME = "<name>"
_SENTENCE_END = re.compile(r"\n[^\w\n]*\n|(?<=[^\W\d_]{5})[.!?]\s+(?=[A-Z])")


class _Finder:
    """Finds the next match of a pattern from any place of one text, reading the text only once if places ascend."""

    def __init__(self, text: str):
        self.text = text
        self.last: dict[re.Pattern, tuple[int, int]] = {}

    def next(self, pattern: re.Pattern, start: int) -> int:
        since, found = self.last.get(pattern, (0, -1))
        if not since <= start <= found:
            match = pattern.search(self.text, start)
            found = match.start() if match else len(self.text) + 1
            self.last[pattern] = start, found
        return found


@dataclass(frozen=True)
class Match:
    """A licence found in a text, with the characters from its first to its last sentence."""

    license: str
    start: int
    end: int


class LicenseScanner:
    """Finds licences that a text quotes or names.

    A licence is quoted if the text holds the sentences of one of its ``rules`` in
    order and close to each other, and named by a phrase such as "licensed under the" with one of its
    ``names``, or by an SPDX line. Terms with a clause that no rule knows are
    reported as ``LicenseRef-modified-`` and the licence that they otherwise equal.
    """

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES, names: dict[str, tuple[str, ...]] = NAMES):
        self.words: dict = {}
        self.names: dict = {}
        self.sentences = set(sentences)
        for name, text in sentences.items():
            self._add(self.words, text, name)
        for name, texts in GNU_GRANTS.items():
            for text in texts:
                self._add(self.words, text, name)
        for name, texts in names.items():
            for text in texts:
                self._add(self.names, text, name)
                self._add(self.names, f"{text} License", name)
        self.rules: dict = {}
        for license_id, wanted in rules:
            self.rules.setdefault(wanted[0], []).append((license_id, wanted))
        self.longest = max((len(wanted) for _, wanted in rules), default=1)

    @staticmethod
    def _add(node: dict, text: str, name: str) -> None:
        """Adds a text to a tree of words; key "" holds what ends there, and ``NAME`` the words that follow a name."""
        for number, part in enumerate(text.split(NAME)):
            words = _WORD.findall(part.lower())
            if number:
                node[NAME] = re.compile(r"(?<![^\W_])" + r"[\W_]+".join(words[:3]) + r"(?![^\W_])", re.IGNORECASE)
            for word in words:
                node = node.setdefault(word, {})
        node[""] = name

    @staticmethod
    def _longest(node: dict, finder: _Finder, start: int) -> tuple[int, str] | None:
        """(end, id) of the longest text of the tree that starts here."""
        found = None
        while True:
            if NAME in node:
                after = finder.next(node[NAME], start)
                if after > finder.next(_SENTENCE_END, start):
                    return found
                start = after
            word = _WORD.search(finder.text, start)
            node = node.get(word[0].lower()) if word else None
            if node is None:
                return found
            start = word.end()
            if "" in node:
                found = start, node[""]

    def _known(self, finder: _Finder, start: int, word: str) -> tuple[int, str] | None:
        """(end, id) of the known sentence or the named licence that starts here; the longer one."""
        text = finder.text
        quoted = self._longest(self.words, finder, start) if word in self.words else None
        under = _UNDER.match(text, start) if word in _UNDER_WORDS else None
        named = self._longest(self.names, finder, under.end()) if under else None
        if named and text[named[0] : named[0] + 1] == "+":
            named = named[0] + 1, named[1].replace("-only", "-or-later")
        return max(filter(None, (quoted, named)), default=None)

    def known_sentences(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, id) of each known sentence and, with its SPDX identifier as id, of each named licence, in order."""
        found, covered, finder = [], 0, _Finder(text)
        for begin in _START.finditer(text):
            start = begin.end()
            if start >= covered and begin[1] and (known := self._known(finder, start, begin[1].lower())):
                close = _CLOSE.match(text, known[0])
                covered = close.end() if close else known[0]
                found.append((start, covered, known[1]))
        for line in _SPDX.finditer(text):
            for exception, name in _SPDX_PART.findall(line[1]):
                if not exception and name not in _SPDX_OTHER:
                    found.append((*line.span(), _spdx_id(name)))
        return sorted(found)

    def _fit(self, names: list[str], gaps: list[int]) -> tuple[str, int] | None:
        """(licence, number of sentences) of the first rule that the next known sentences fit.

        ``gaps`` counts the words between them. A licence with an added clause is a modified one.
        """
        for license_id, wanted in self.rules.get(names[0], ()):
            if tuple(names[: len(wanted)]) == wanted:
                over = [gap for name, gap in zip(wanted[:-1], gaps) if gap > ROOM.get(name, NUMBER_WORDS)]
                if not over:
                    return license_id, len(wanted)
                if max(over) <= CLAUSE_WORDS and wanted[0] in MODIFIABLE:
                    return f"{MODIFIED}{license_id}", len(wanted)
        return None

    def scan(self, text: str | None) -> list[Match]:
        """All licences of a text. A sentence serves one licence, by the first rule that fits."""
        known = self.known_sentences(text) if text else []
        names = [name for _, _, name in known]
        most = max(ROOM.values()) + 1
        gaps = [sum(1 for _ in islice(_WORD.finditer(text, a[1], max(a[1], b[0])), most)) for a, b in zip(known, known[1:])]
        found, at = [], 0
        while at < len(known):
            start, end, name = known[at]
            fit = self._fit(names[at : at + self.longest], gaps[at : at + self.longest])
            if fit:
                found.append(Match(fit[0], start, known[at + fit[1] - 1][1]))
            elif name not in self.sentences:
                found.append(Match(name, start, end))
            at += fit[1] if fit else 1
        return found


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and ``licenses`` of every document: an array of (license, start, end).

    ``license`` is an SPDX identifier; offsets are code points, end exclusive, in
    order of start. A document without a licence, a NULL or an empty text has an
    empty array. Repeated rows stay repeated, ids may be NULL, and other columns
    are ignored.
    """
    scanner = scanner or LicenseScanner()
    match = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            found = [[vars(m) for m in scanner.scan(text.as_py())] for text in table.column(1)]
            yield pa.RecordBatch.from_arrays([table.column(0), pa.array(found, pa.list_(match))], names=["doc_id", "licenses"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = "array<struct<license:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(batches, f"doc_id {dict(rows.dtypes)['doc_id']}, licenses {found}")
