from touchline.llm import licenses

MIT = " ".join(licenses.SENTENCES[name] for name in ("mit-grant", "mit-notice", "as-is"))


def names(text):
    return [(m.license, text[m.start : m.end]) for m in licenses.LicenseScanner().scan(text)]


def test_rules_need_their_sentences_in_order():
    assert names(f"Copyright someone.\n\n{MIT}\n\nCode follows.") == [("MIT", MIT)]
    wrapped = MIT.replace(" software", "\n * software").replace("Software is", "Software\nis")
    assert [n for n, _ in names(wrapped)] == ["MIT"]
    shuffled = " ".join(licenses.SENTENCES[name] for name in ("as-is", "mit-notice", "mit-grant"))
    assert names(shuffled) == []
    bsd = [licenses.SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    assert [n for n, _ in names("\n".join(bsd))] == ["BSD-3-Clause"]
    assert [n for n, _ in names("\n".join(bsd[:3]))] == ["BSD-2-Clause"]


def test_named_licenses_and_clean_text():
    line = "Released under the MIT License."
    text = f"Some words.\n{line}\nMore words. {line} This work is licensed under the GNU General Public License, version 3."
    assert [n for n, _ in names(text)] == ["MIT", "MIT", "GPL-3.0-only"]
    assert names("The MIT campus has a license office.") == []


APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""


def commented(text):
    """The text alone, on one line, and inside the comment marks of several languages."""
    lines = text.split("\n")
    return [text, " ".join(text.split()), *["\n".join(mark + line for line in lines) for mark in ("# ", "// ", " * ", ";; ")], f"/*{text}*/"]


def test_published_file_headers():
    for text in commented(APACHE_HEADER):
        ((license_id, part),) = names(text)
        assert license_id == "Apache-2.0" and part.startswith("Licensed under") and part.endswith("LICENSE-2.0")
    for text in commented(GPL_HEADER):
        ((license_id, part),) = names(text)
        assert license_id == "GPL-3.0-or-later" and part.startswith("This program is free") and part.endswith("PURPOSE.")


GNU_NOTICE = """This {thing} is free software; you can redistribute it and/or
modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation; either
version {version} of the License, or (at your option) any later version.
"""
NOTICES = {
    "GPL-2.0-or-later": GNU_NOTICE.format(thing="program", kind="General", version="2"),
    "LGPL-2.1-or-later": GNU_NOTICE.format(thing="library", kind="Lesser General", version="2.1"),
    "AGPL-3.0-or-later": GNU_NOTICE.format(thing="program", kind="Affero General", version="3"),
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.",
}


def test_notices_of_other_licenses():
    for license_id, notice in NOTICES.items():
        for text in commented(notice):
            assert [n for n, _ in names(text)] == [license_id], text


def test_full_texts():
    title = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n"
    assert [n for n, _ in names(f"{title} Terms.\n\n  END OF TERMS AND CONDITIONS\n\n How to apply.\n\n{GPL_HEADER}")] == ["GPL-3.0-only"]
    title = "                                 Apache License\n                           Version 2.0, January 2004\n"
    assert [n for n, _ in names(f"{title} Terms.\n\n   END OF TERMS AND CONDITIONS\n\n{APACHE_HEADER}")] == ["Apache-2.0"]
    bsd = [licenses.SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    assert [n for n, _ in names("\n* ".join(bsd).replace("<name>", "Example Works, Inc."))] == ["BSD-3-Clause"]


def test_short_forms_and_spdx_lines():
    for text, want in {
        "This project is licensed under the MIT License - see the LICENSE file.": ["MIT"],
        "Released under the GNU GPL v2 or later.": ["GPL-2.0-or-later"],
        "Licensed under GPLv3+.": ["GPL-3.0-or-later"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "License: BSD 3-Clause": ["BSD-3-Clause"],
        "// SPDX-License-Identifier: MPL-2.0\nint x;": ["MPL-2.0"],
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT */": ["GPL-2.0-or-later", "MIT"],
        "Licensed under the terms you agreed to.": [],
    }.items():
        assert sorted(n for n, _ in names(text)) == want, text


def quoted(*ids, between="\n"):
    return between.join(licenses.SENTENCES[name] for name in ids)


BSD = ("bsd-grant", "bsd-source", "bsd-binary")
LIABILITY = """IN NO EVENT SHALL THE X CONSORTIUM BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_close_relatives_are_told_apart():
    holder = "the Example Works"
    product = "This product includes software developed by the Example Works."
    for text, want in {
        "\n".join([quoted(*BSD, "bsd-advertising"), product, "4. " + quoted("bsd-names", "bsd-as-is")]): "BSD-4-Clause",
        quoted(*BSD, "bsd-advertising-uc", "bsd-names", "bsd-as-is"): "BSD-4-Clause-UC",
        quoted(*BSD, "bsd-names", "bsd-as-is"): "BSD-3-Clause",
        quoted(*BSD, "bsd-as-is"): "BSD-2-Clause",
        quoted(*BSD, "apache-1.1-documentation"): "Apache-1.1",
        quoted("mit-grant", "mit-notice", "json-good", "as-is"): "JSON",
        "\n".join([MIT, LIABILITY, quoted("x11-names")]): "X11",
        f"{MIT}\n{LIABILITY}": "MIT",
    }.items():
        for form in commented(text.replace("<name>", holder)):
            assert [n for n, _ in names(form)] == [want], form


def test_unknown_clauses_are_reported():
    clause = "3. You may not use this software to dig for coins on machines of other people without asking them."
    assert [n for n, _ in names("\n".join([quoted(*BSD), clause, quoted("bsd-as-is")]))] == ["LicenseRef-modified-BSD-2-Clause"]
    text = "\n".join([quoted("mit-grant", "mit-notice"), clause, quoted("as-is")])
    assert [n for n, _ in names(text)] == ["LicenseRef-modified-MIT"]


def test_sentences_far_apart_do_not_join():
    assert names(quoted(*BSD, between="\n" + "word " * 10_000 + "\n")) == []


def test_names_of_holders_may_have_any_length():
    holder = "the University of " + ", ".join(f"Town {i}" for i in range(200)) + ", Example Works Inc. and St. Mary College"
    for form in commented(quoted(*BSD, "bsd-names", "bsd-as-is").replace("<name>", holder)):
        assert [n for n, _ in names(form)] == ["BSD-3-Clause"]
    # A name does not reach into the next sentence.
    text = "Neither the name of the project matters. However, nor the names of its contributors may be used to endorse"
    assert licenses.LicenseScanner().known_sentences(text) == []


def test_older_and_rarer_licenses():
    notice = GNU_NOTICE.format(thing="library", kind="Library General", version="2")
    assert [n for n, _ in names(notice)] == ["LGPL-2.0-or-later"]
    assert [n for n, _ in names("Licensed under the Artistic License 2.0")] == ["Artistic-2.0"]


def test_table_with_odd_rows(spark):
    line = "Licensed under CC BY-NC 4.0."
    rows = [(1, line, "x"), (2, None, None), (3, "", "y"), (1, line, "x"), (None, f"é. {line}", "z"), (4, "word " * 50_000 + line, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, licenses string")).collect()
    got = sorted((r.doc_id or 0, [(m.license, m.start) for m in r.licenses]) for r in found)
    one = [("CC-BY-NC-4.0", 0)]
    assert got[:5] == [(0, [("CC-BY-NC-4.0", 3)]), (1, one), (1, one), (2, []), (3, [])]
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id int, text string")).count() == 0
