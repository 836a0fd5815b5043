"""Standard licence texts and notices, keyed by SPDX identifier."""

from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Categories of licence terms, from least to most restrictive.
LICENCE_TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

# SPDX identifier -> (terms, aliases used in notices).
_NAMED_LICENCES = {
    "0BSD": ("public-domain", ["Zero-Clause BSD License"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD License", "New BSD License"]),
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0 Universal"]),
    "ISC": ("permissive", []),
    "MIT": ("permissive", []),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public-domain", []),
}

# GNU licence family -> (full name, versions).
_GNU_LICENCES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}

# Creative Commons code -> (terms, full name), followed by version -> jurisdiction label.
_CC_LICENCES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no-derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non-commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non-commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non-commercial", "Attribution-NonCommercial-NoDerivatives"),
}
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# A one-line notice consists of a subject, a verb, a connector and a licence name.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Text is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")

_MIT_TEXT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEMPLATE = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """\
, provided that the above copyright notice and this permission notice appear in all copies"""

_BSD_TEMPLATE = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """\
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def get_licence_texts() -> list[tuple[str, str, list[str]]]:
    """Return each licence's identifier, its terms, and its full texts and standard headers."""
    texts = {
        "0BSD": [_ISC_TEMPLATE.format("")],
        "Apache-2.0": [_APACHE_HEADER],
        "BSD-2-Clause": [_BSD_TEMPLATE.format("")],
        "BSD-3-Clause": [_BSD_TEMPLATE.format(_BSD_THIRD_CLAUSE)],
        "ISC": [_ISC_TEMPLATE.format(_ISC_CONDITION)],
        "MIT": [_MIT_TEXT, f"The MIT License (MIT)\n\n{_MIT_TEXT}"],
        "MPL-2.0": [_MPL_HEADER],
        "Unlicense": [
            "This is free and unencumbered software released into the public domain."
        ],
    }
    licences = [
        (
            spdx_id,
            _NAMED_LICENCES[spdx_id][0],
            [*variants, f"{spdx_id} License\n\n{variants[0]}"],
        )
        for spdx_id, variants in texts.items()
    ]
    for family, (name, versions) in _GNU_LICENCES.items():
        for version in versions:
            fields = {"name": name, "version": version.removesuffix(".0")}
            headers = [
                _GNU_HEADER.format(work=work, **fields)
                for work in ("program", "library")
            ]
            licences.append((f"{family}-{version}", "copyleft", headers))
    return [*licences, (ALL_RIGHTS_RESERVED, "reserved", ["All rights reserved."])]


def get_long_licence_texts() -> list[tuple[str, str, list[str]]]:
    """Load each long licence's identifier, terms, and text with and without any appendix."""
    licences = []
    for spdx_id, terms, _ in get_licence_aliases():
        path = files(__package__) / "licence_texts" / f"{spdx_id}.txt"
        if path.is_file():
            text = path.read_text(encoding="utf-8")
            body, end_marker, _ = text.partition(_END_OF_TERMS)
            licences.append(
                (spdx_id, terms, [text, body + end_marker] if end_marker else [text])
            )
    return licences


def get_licence_aliases() -> list[tuple[str, str, list[str]]]:
    """Return each licence's identifier, its terms, and the aliases a notice may use for it."""
    licences = [
        (spdx_id, terms, aliases)
        for spdx_id, (terms, aliases) in _NAMED_LICENCES.items()
    ]
    for family, (name, versions) in _GNU_LICENCES.items():
        for version in versions:
            version_variants = {version, version.removesuffix(".0")}
            parts = product(
                [name, family, f"GNU {family}"],
                ["", "v", "version"],
                sorted(version_variants),
            )
            tags = [f"{family}-{version}-{suffix}" for suffix in ("only", "or-later")]
            licences.append(
                (f"{family}-{version}", "copyleft", [*map(" ".join, parts), *tags])
            )
    for (code, (terms, name)), (version, jurisdiction) in product(
        _CC_LICENCES.items(), _CC_VERSIONS.items()
    ):
        aliases = [
            f"Creative Commons {name} {version} {suffix} License"
            for suffix in ("", jurisdiction)
        ]
        licences.append((f"CC-{code}-{version}", terms, aliases))
    return [
        (spdx_id, terms, [spdx_id, f"{spdx_id} License", *aliases])
        for spdx_id, terms, aliases in licences
    ]


def get_notice_prefixes() -> list[str]:
    """Return the phrases that can precede the licence name in a one-line notice."""
    return [
        "SPDX-License-Identifier:",
        *map(" ".join, product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS)),
    ]
