"""Licence texts and notices that the licence scan knows, by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files

_NO_WARRANTY_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_NO_WARRANTY_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": f"{_BSD_START}\n{_NO_WARRANTY_BSD}",
    "BSD-3-Clause": f"""{_BSD_START}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

{_NO_WARRANTY_BSD}""",
    "ISC": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

{_NO_WARRANTY_ISC}""",
    "0BSD": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

{_NO_WARRANTY_ISC}""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

# Full texts lie in the folder `licenses`.  Only the terms between these marks are compared, as
# copies differ in what stands around them: titles, addresses and advice on how to apply the terms.
TERMS = {
    "Apache-2.0": ("TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", "END OF TERMS AND CONDITIONS"),
    "CC-BY-SA-4.0": ("By exercising the Licensed Rights", "====="),
    "CC0-1.0": ("Statement of Purpose", None),
    "GPL-2.0": ("TERMS AND CONDITIONS FOR COPYING, DISTRIBUTION AND MODIFICATION", "END OF TERMS AND CONDITIONS"),
    "GPL-3.0": ("TERMS AND CONDITIONS", "END OF TERMS AND CONDITIONS"),
    "LGPL-2.1": ("TERMS AND CONDITIONS FOR COPYING, DISTRIBUTION AND MODIFICATION", "END OF TERMS AND CONDITIONS"),
    "LGPL-3.0": ("This version of the GNU Lesser General Public License", None),
    "MPL-2.0": ("1. Definitions", "Exhibit A - Source Code Form License Notice"),
}

# Names under which one-sentence notices refer to a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    **{f"CC-{terms}-{version}": [f"CC {terms} {version}", f"CC-{terms} {version}"]
       for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")},
}
SUBJECTS = ["", "This work is ", "This software is ", "This file is ", "This project is ", "This document is ", "The code is "]
VERBS = ["licensed under", "released under", "distributed under", "available under"]


def _notices(names: list[str]) -> list[str]:
    return [f"{subject}{verb} {the}{name}." for name in names for subject in SUBJECTS for verb in VERBS for the in ("", "the ")]


def _terms(name: str) -> str:
    """The terms of a licence from its full text."""
    start, end = TERMS[name]
    text = files("wattlake.llm").joinpath("licenses", f"{name}.txt").read_text("utf-8")
    text = text[text.index(start) :]
    return text[: text.index(end)] if end else text


def _gnu_headers(name: str, version: str) -> list[str]:
    """First paragraph of the usual source file header, which names the licence."""
    fsf = "as published by the Free Software Foundation"
    later = "or (at your option) any later version"
    terms = [
        f"{fsf}, either version {version} of the License, {later}.", f"{fsf}, either version {version}, {later}.",
        f"{fsf}, version {version} of the License.", f"{fsf}, version {version}.", f"version {version} {fsf}.",
    ]
    return [
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} {t}"
        for work in ("program", "library", "file", "software") for t in terms
    ]


def _cc_headers(terms: str, version: str) -> list[str]:
    words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
    name = f"Creative Commons {'-'.join(words[t] for t in terms.split('-'))} {version} {'International' if version == '4.0' else 'Unported'} License"
    visit = f"To view a copy of this license, visit http://creativecommons.org/licenses/{terms.lower()}/{version}/"
    ends = ["", f" {visit}.", f" {visit} or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."]
    return [f"This work is licensed under {the} {name}.{end}" for the in ("a", "the") for end in ends]


HEADERS = {
    "GPL-2.0": _gnu_headers("GNU General Public License", "2"),
    "GPL-3.0": _gnu_headers("GNU General Public License", "3"),
    "LGPL-2.1": _gnu_headers("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_headers("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_headers("GNU Affero General Public License", "3"),
    "CC0-1.0": ["""To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty.

You should have received a copy of the CC0 Public Domain Dedication along with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>."""],
    **{f"CC-{terms}-{version}": _cc_headers(terms, version)
       for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")},
}

LICENSES: dict[str, list[str]] = {
    name: [
        *([TEXTS[name]] if name in TEXTS else []), *([_terms(name)] if name in TERMS else []), *HEADERS.get(name, []), *_notices(NAMES.get(name, [])),
    ]
    for name in sorted({*TEXTS, *TERMS, *HEADERS, *NAMES})
}
LICENSES["all-rights-reserved"] = ["All rights reserved."]
