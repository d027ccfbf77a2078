"""Built-in catalogue of standard notices and short licence texts, keyed by SPDX identifier.

Long licences such as the GPL are represented only by their notices. To also match their full
texts, pass a table of them to ``detect_licenses``; ``read_catalogue`` builds one from the SPDX
licence list's files.
"""

from itertools import product

# Names used for each licence in one-line notices.
_LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache License 2.0",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}

# Phrases that precede the licence name in a notice.
_SUBJECTS = ["", "This work is", "This project is", "This software is", "This file is"]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "a", "the", "the terms of the"]

# The published wording of short licences and of standard headers, without copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:"""

_BSD_CLAUSES = [
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
]

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ZLIB_GRANT = """This software is provided 'as-is', without any express or implied warranty. In no
event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:"""

_ZLIB_CLAUSES = [
    """The origin of this software must not be misrepresented; you must not claim that you wrote
    the original software. If you use this software in a product, an acknowledgment in the product
    documentation would be appreciated but is not required.""",
    """Altered source versions must be plainly marked as such, and must not be misrepresented as
    being the original software.""",
    "This notice may not be removed or altered from any source distribution.",
]

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_HEADER_END = """http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""


def get_known_licenses() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs. A bare "All rights reserved." also counts as a notice."""
    full_texts = [
        ("MIT", _MIT),
        ("ISC", f"{_ISC_GRANT}{_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}"),
        ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}"),
        *_build_clause_variants(
            "BSD-2-Clause", _BSD_GRANT, _BSD_CLAUSES[:2], _BSD_DISCLAIMER
        ),
        *_build_clause_variants(
            "BSD-3-Clause", _BSD_GRANT, _BSD_CLAUSES, _BSD_DISCLAIMER
        ),
        *_build_clause_variants("Zlib", _ZLIB_GRANT, _ZLIB_CLAUSES),
    ]
    catalogue = [
        *full_texts,
        ("Apache-2.0", _APACHE_HEADER),
        ("Apache-2.0", f"{_APACHE_HEADER}\n\n{_APACHE_HEADER_END}"),
        ("MPL-2.0", _MPL_HEADER),
        ("GPL-2.0", _GPL_HEADER.format(2)),
        ("GPL-3.0", _GPL_HEADER.format(3)),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    for identifier, text in full_texts:
        name = _LICENSE_NAMES[identifier][0]
        titles = name, f"The {name}", f"The {name} ({identifier})"
        catalogue += [(identifier, f"{title}\n\n{text}") for title in titles]
    for identifier, names in _LICENSE_NAMES.items():
        catalogue.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        notices = map(" ".join, product(_SUBJECTS, _VERBS, _ARTICLES, names))
        # With whitespace removed, "a GPLv3" would collide with "AGPLv3".
        catalogue += [
            (identifier, notice) for notice in notices if " a GPL" not in notice
        ]
    return catalogue


def _build_clause_variants(
    identifier: str, grant: str, clauses: list[str], disclaimer: str = ""
) -> list[tuple[str, str]]:
    """Return two variants of a licence text, with numbered and unnumbered (bulleted) clauses."""
    numbered = [f"{number}. {clause}" for number, clause in enumerate(clauses, 1)]
    return [
        (identifier, "\n\n".join([grant, *variant, disclaimer]))
        for variant in (numbered, clauses)
    ]
