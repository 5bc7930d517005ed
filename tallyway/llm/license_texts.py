"""Text templates for common public licenses and the notices that refer to them."""

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """``required`` lists any words in ``text`` that distinguish this license from similar ones, most specific first."""

    license: str
    category: str
    required: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Phrases that precede the license name in a notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

# SPDX identifier, category, required words and common name.
_NAMES = (
    ("MIT", "permissive", "MIT", "the MIT License"),
    ("ISC", "permissive", "ISC", "the ISC License"),
    ("BSD-2-Clause", "permissive", "BSD 2", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3", "the BSD 3-Clause License"),
    ("Apache-2.0", "permissive", "Apache 2", "the Apache License, Version 2.0"),
    ("MPL-2.0", "copyleft", "Mozilla 2", "the Mozilla Public License, Version 2.0"),
    ("GPL-2.0", "copyleft", "GNU 2", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "GNU 3", "the GNU General Public License, version 3"),
    (
        "LGPL-2.1",
        "copyleft",
        "Lesser 2 1",
        "the GNU Lesser General Public License, version 2.1",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "Lesser 3",
        "the GNU Lesser General Public License, version 3",
    ),
    (
        "AGPL-3.0",
        "copyleft",
        "Affero 3",
        "the GNU Affero General Public License, version 3",
    ),
    ("CC0-1.0", "public-domain", "CC0", "CC0 1.0"),
)

# Creative Commons licenses: code, category and spelled-out terms.
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no-derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non-commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non-commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non-commercial", "Attribution-NonCommercial-NoDerivatives"),
)

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""

_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
    OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution.
"""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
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

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""

_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_UNLICENSE_TERMS = f"""
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
    or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
    copyright interest in the software to the public domain. We make this dedication for the benefit of the public at
    large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
    relinquishment in perpetuity of all present and future rights to this software under copyright law.
    {_MIT_DISCLAIMER.replace("OR COPYRIGHT HOLDERS ", "")}
    For more information, please refer to <https://unlicense.org/>
"""

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of {} as published by the
    Free Software Foundation, either {} of the License, or (at your option) any later version.
"""


def _templates() -> Iterator[Template]:
    licenses = list(_NAMES)
    for code, category, terms in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{code}-{version}"
            licenses.append(
                (spdx_id, category, f"CC {code} {version}", f"CC {code} {version}")
            )
            full_name = f"Commons {terms} {version}"
            licenses.append(
                (spdx_id, category, full_name, f"a Creative {full_name} License")
            )
    for spdx_id, category, required_words, name in licenses:
        yield from (
            Template(spdx_id, category, required_words, f"{prefix} {name}")
            for prefix in _NOTICE_PREFIXES
        )
        if "GNU" in name:
            yield Template(
                spdx_id, category, required_words, _GNU_HEADER.format(*name.split(", "))
            )
    for spdx_id, category in dict.fromkeys(entry[:2] for entry in licenses):
        yield Template(
            spdx_id, category, f"SPDX {spdx_id}", f"SPDX-License-Identifier: {spdx_id}"
        )
    yield Template("MIT", "permissive", "", _MIT + _MIT_DISCLAIMER)
    yield Template("BSD-2-Clause", "permissive", "", _BSD + _BSD_DISCLAIMER)
    yield Template(
        "BSD-3-Clause",
        "permissive",
        "endorse",
        _BSD + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    )
    yield Template("Unlicense", "public-domain", "", _UNLICENSE + _UNLICENSE_TERMS)
    # Notices often quote only a license's opening. If the full text is present, its template matches more words.
    yield Template("MIT", "permissive", "", _MIT)
    yield Template("BSD-2-Clause", "permissive", "", _BSD)
    yield Template("BSD-3-Clause", "permissive", "endorse", _BSD + _BSD_THIRD_CLAUSE)
    yield Template("Apache-2.0", "permissive", "Apache 2", _APACHE_HEADER)
    yield Template("MPL-2.0", "copyleft", "Mozilla 2", _MOZILLA_HEADER)
    yield Template("Unlicense", "public-domain", "unencumbered", _UNLICENSE)
    yield Template(
        "All-Rights-Reserved", "proprietary", "reserved", "All rights reserved."
    )


TEMPLATES = tuple(_templates())
