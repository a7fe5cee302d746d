"""Text templates for common licences, keyed by SPDX identifier.

Short licences are included in full. Long ones are represented by their title and the standard file
header recommended by their publisher.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Common formats for one-line licence notices.
_ONE_LINE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}",
)


def _build_name_templates(spdx_id: str, *names: str) -> list[str]:
    lines = [fmt.format(name) for name in names for fmt in _ONE_LINE_FORMATS]
    return [f"SPDX-License-Identifier: {spdx_id}", *lines]


def _build_gnu_templates(
    short_name: str, name: str, version: str
) -> dict[str, list[str]]:
    spdx_id = f"{short_name}-{float(version)}"
    notice = _GNU_NOTICE.format(name=name, version=version)
    return {
        spdx_id: [notice, *_build_name_templates(spdx_id, f"{name}, version {version}")]
    }


def _build_creative_commons_templates(
    short_name: str, name: str
) -> dict[str, list[str]]:
    spdx_id = f"CC-{short_name}-4.0"
    title = f"Creative Commons {name} 4.0 International License"
    return {spdx_id: _build_name_templates(spdx_id, f"CC {short_name} 4.0", title)}


TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        _MIT_GRANT,
        f"{_MIT_GRANT}\n\n{_MIT_TERMS}",
        *_build_name_templates("MIT", "MIT License"),
    ],
    "ISC": [_ISC_GRANT, *_build_name_templates("ISC", "ISC License")],
    "BSD-2-Clause": [
        f"{_BSD_CLAUSES}\n\n{_BSD_DISCLAIMER}",
        *_build_name_templates("BSD-2-Clause", "BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        f"{_BSD_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
        *_build_name_templates("BSD-3-Clause", "BSD 3-Clause License"),
    ],
    "Apache-2.0": [
        _APACHE_NOTICE,
        *_build_name_templates("Apache-2.0", "Apache License, Version 2.0"),
    ],
    "MPL-2.0": [
        _MOZILLA_NOTICE,
        *_build_name_templates("MPL-2.0", "Mozilla Public License Version 2.0"),
    ],
    **_build_gnu_templates("GPL", "GNU General Public License", "2"),
    **_build_gnu_templates("GPL", "GNU General Public License", "3"),
    **_build_gnu_templates("LGPL", "GNU Lesser General Public License", "2.1"),
    **_build_gnu_templates("LGPL", "GNU Lesser General Public License", "3"),
    **_build_gnu_templates("AGPL", "GNU Affero General Public License", "3"),
    **_build_creative_commons_templates("BY", "Attribution"),
    **_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    **_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    **_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    **_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    **_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": _build_name_templates("CC0-1.0", "CC0 1.0 Universal"),
    "Unlicense": [_UNLICENSE, *_build_name_templates("Unlicense")],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}
