"""Built-in licence texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
}
# Canonical-text digests of licences too long to inline, computed from Debian's copies.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
    "CC0-1.0": "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a",
    "GFDL-1.2": "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    "GFDL-1.3": "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    "GPL-1.0": "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
    "GPL-2.0": "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    "GPL-3.0": "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    "LGPL-2.0": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "6a73418c469b880b609f6c16f1c936e49c495fe907a7e1c4f270c4a290179d6d",
    "MPL-2.0": "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
}

_ALL_RIGHTS_RESERVED = "All rights reserved."
_UNVERSIONED_LICENSES = (
    "MIT",
    "ISC",
    "0BSD",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "Unlicense",
    "Zlib",
)
# The SPDX identifier prefix, full name and published versions of each licence family.
_LICENSE_FAMILIES = (
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
)
# A notice consists of one phrase from each tuple, followed by a licence name.
_NOTICE_PARTS = (
    ("", "This work is", "This software is", "This project is", "This file is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "the", "the terms of the"),
)


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license, text)`` for every known variant: full texts and one-sentence notices."""
    yield "LicenseRef-All-Rights-Reserved", _ALL_RIGHTS_RESERVED
    for spdx_id, body in FULL_TEXTS.items():
        titles = ("", f"{spdx_id} License", f"The {spdx_id} License ({spdx_id})")
        for title, rights_notice in product(titles, ("", _ALL_RIGHTS_RESERVED)):
            yield spdx_id, f"{title}\n{rights_notice}\n{body}"
    for spdx_id, aliases in _license_aliases():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for parts in product(*_NOTICE_PARTS, aliases):
            yield spdx_id, " ".join(parts)
    yield from _gnu_notices()


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """Yield notices for the ``-only`` and ``-or-later`` variants of the GNU licences."""
    for prefix, name, versions in _LICENSE_FAMILIES:
        for version in versions if name.startswith("GNU") else ():
            only_id = f"{prefix}-{version}-only"
            or_later_id = f"{prefix}-{version}-or-later"
            for spdx_id in (only_id, or_later_id):
                yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
            for work in ("program", "library", "file"):
                short_version = version.removesuffix(".0")
                yield or_later_id, _GNU_HEADER.format(
                    work=work, name=name, version=short_version
                )


def _license_aliases() -> Iterator[tuple[str, list[str]]]:
    for spdx_id in _UNVERSIONED_LICENSES:
        yield spdx_id, [spdx_id, f"{spdx_id} License"]
    for prefix, name, versions in _LICENSE_FAMILIES:
        for version in versions:
            version_forms = sorted({version, version.removesuffix(".0")})
            aliases = list(
                map(
                    " ".join,
                    product((prefix, name), ("", "v", "version"), version_forms),
                )
            )
            yield f"{prefix}-{version}", [
                *aliases,
                f"{prefix} {version} License",
                f"a {name} {version} International License",
            ]
