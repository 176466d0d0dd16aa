"""The default licence texts and notices used by the licence scanner, keyed by SPDX id."""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Standard texts of the short licences, and standard file headers of the long ones.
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

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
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

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_OLDER_GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under
the terms of the {name} as published by the Free Software Foundation; either version {version} of
the License, or (at your option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this {work}; if not, write to the Free
Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    "GPL-2.0": _OLDER_GNU_HEADER.format(
        work="program", name="GNU General Public License", version="2"
    ),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License"),
    "LGPL-2.1": _OLDER_GNU_HEADER.format(
        work="library", name="GNU Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License"),
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License"),
}

# Canonical digests of the long licences, computed from Debian's copies. Each covers the full text
# and, if an appendix follows "END OF TERMS AND CONDITIONS", the terms with and without that line.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": [
        "12d68c7dbfd9c95ac64148a70050f173",
        "a92733926be292bb2b6bce4f4932fc75",
        "d7fcc1868f7318a3cd94a46ec9f12b8d",
    ],
    "Artistic-1.0-Perl": ["bcde97a8d4acc57c4782c2884f6a7557"],
    "CC0-1.0": ["caac7c74a8d862ace98ed813041495db"],
    "GFDL-1.2": ["27945279c999f090a19751e5845847c3"],
    "GFDL-1.3": ["0d9055b650dd9320df33ad75b755d5b9"],
    "GPL-1.0": [
        "7fc72d9363e6273ec26becb898adc782",
        "32ebbd8f709c238e45c3caea91f291ad",
        "421723ad076d21c20b177c4681e1ae30",
    ],
    "GPL-2.0": [
        "2ccdc3a6c2b9943cd31fd3e5bb2406bd",
        "70bc954dea59a0f7512b1ddccb365f1e",
        "2e90b8b210823619217dfa406d059624",
    ],
    "GPL-3.0": [
        "82a9b93fad29cbb4ee3a3074c8a65e4d",
        "a2802ca62985c0f35dc8507961aef666",
        "0a829eb418185b41f4a49986ce0b4f92",
    ],
    "LGPL-2.0": [
        "da071f8af22d27206a2efe35a7d5f041",
        "6fdc25e29f194ec6586b36aff314dd79",
        "a84d068e83e9d1f80bc376f79838b5b3",
    ],
    "LGPL-2.1": [
        "09551ccec49b02ffa91e3a81ed5c5c5e",
        "ab981253273250ddd2bed221b34968c7",
        "30735f84f845215db5f831e24a53b0e4",
    ],
    "LGPL-3.0": ["028c871344016de9cef00e90bcc9b4de"],
    "MPL-1.1": ["9e5d7fb8f9426b16af33b2c1093df24c"],
    "MPL-2.0": ["f281492bb8d152743a52bdb4de52def9"],
}

# Names used for each licence in one-line notices, in addition to its SPDX id.
LICENCE_ALIASES = {
    "MIT": [],
    "ISC": [],
    "0BSD": ["BSD Zero Clause"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "Zlib": [],
    "Unlicense": [],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
)


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence, text) for each full text with its common headings and each notice variant."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for licence, text in FULL_TEXTS.items():
        name = f"{licence} License"
        titles = "", name, f"The {name}", f"The {name} ({licence})"
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield licence, f"{title}\n{rights_notice}\n{text}"
    for licence, aliases in LICENCE_ALIASES.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for parts in product(
            _NOTICE_PREFIXES, ("", "the", "a"), (licence, *aliases), ("", "License")
        ):
            yield licence, " ".join(parts)
