"""Built-in license texts and notices, keyed by SPDX identifier. Used when a scan is not given a catalog."""

from __future__ import annotations

_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.
"""

# Full text for short licenses, and the standard file header for long ones.
FULL_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Affero General Public License"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    "GPL-3.0-or-later": _GNU_HEADER.format(name="GNU General Public License"),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "LGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Lesser General Public License"),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Zlib": _ZLIB,
}

# Common names of unversioned licenses, followed by those of versioned licenses.
_LICENSE_ALIASES = {
    "0BSD": ("0BSD", "BSD Zero Clause"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "ISC": ("ISC",),
    "MIT": ("MIT", "MIT License (MIT)"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib",),
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_VERSIONED_NAMES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("1.1", "2.0")),
    "CC-BY": ("Creative Commons Attribution", _CREATIVE_COMMONS_VERSIONS),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        _CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", _CREATIVE_COMMONS_VERSIONS),
    "CC0": ("Creative Commons Zero", ("1.0",)),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This file is")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _build_license_aliases() -> dict[str, tuple[str, ...]]:
    aliases_by_id = dict(_LICENSE_ALIASES)
    for short_name, (full_name, versions) in _VERSIONED_NAMES.items():
        for version in versions:
            variants = dict.fromkeys((version, version.removesuffix(".0")))
            aliases_by_id[f"{short_name}-{version}"] = tuple(
                f"{name} {prefix}{variant}"
                for name in (short_name, full_name)
                for prefix in ("", "v")
                for variant in variants
            )
    return aliases_by_id


def known_texts() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs: full texts, their titled variants, and generated one-line notices."""
    texts = [*FULL_TEXTS.items(), (ALL_RIGHTS_RESERVED, "All rights reserved.")]
    aliases_by_id = _build_license_aliases()
    for spdx_id, aliases in aliases_by_id.items():
        titles = [
            f"{alias}{suffix}" for alias in aliases for suffix in ("", " License")
        ]
        texts.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        texts += [
            (spdx_id, f"{subject} {prefix} {title}.")
            for subject in _NOTICE_SUBJECTS
            for prefix in _NOTICE_PREFIXES
            for title in titles
        ]
        if spdx_id in _LICENSE_ALIASES and spdx_id in FULL_TEXTS:
            texts += [
                (spdx_id, f"{article}{title}\n{FULL_TEXTS[spdx_id]}")
                for article in ("", "The ")
                for title in titles
            ]
    return texts
