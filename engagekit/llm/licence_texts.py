"""Usual notices and texts of common licences, by SPDX identifier.

Short licences are here in full. Of long ones there are the notices for source
files and the opening lines, by which a file with the whole licence is known.
"""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction"""
_MIT_TEXT = f"""{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not
be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in
the product documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must
not be misrepresented as being the original software. 3. This notice may not be removed or altered from any source distribution."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""


def _gnu(kind: str, version: str, opening: str) -> list[str]:
    """Notices of a GNU licence, for one version and for later ones too, and the opening of its text."""
    name = f"GNU {kind}General Public License"
    grant = f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
    return [
        f"This work is licensed under the {name}, version {version}.",
        *(
            f"This {work} is free software: {grant}, {versions}."
            for work in ("program", "library")
            for versions in (f"either version {version} of the License, or (at your option) any later version", f"version {version} of the License")
        ),
        f"{name} Version {version}, {opening} Free Software Foundation, Inc.",
    ]


def _creative_commons() -> dict[str, list[str]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = {}
    for code in ("BY-NC", "BY", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[part] for part in code.split("-"))
        for version, kind in (("4.0", "International"), ("3.0", "Unported")):
            found[f"CC-{code}-{version}"] = [
                f"Licensed under CC {code} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {kind} License.",
                f"Creative Commons {name} {version} {kind} Public License",
            ]
    return found


TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "GPL-3.0": _gnu("", "3", "29 June 2007 Copyright (C) 2007"),
    "GPL-2.0": _gnu("", "2", "June 1991 Copyright (C) 1989, 1991"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0": _gnu("Lesser ", "3", "29 June 2007 Copyright (C) 2007"),
    "AGPL-3.0": _gnu("Affero ", "3", "19 November 2007 Copyright (C) 2007"),
    "MIT": ["Released under the MIT License.", f"{_MIT}.", _MIT_TEXT],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", f"{_BSD_TERMS} {_BSD_WARRANTY}"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_WARRANTY}"],
    "ISC": [
        "Released under the ISC License.",
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_WARRANTY}",
    ],
    "0BSD": ["Released under the BSD Zero Clause License.", f"{_ISC_GRANT}. {_ISC_WARRANTY}"],
    "Zlib": ["Released under the zlib License.", _ZLIB],
    "Unlicense": ["Released under the Unlicense.", _UNLICENSE],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software',
    ],
    "EPL-2.0": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0/",
        "Eclipse Public License - v 2.0 The accompanying program is provided under the terms of this Eclipse Public License",
    ],
    "CC0-1.0": ["Released under CC0 1.0.", "Creative Commons CC0 1.0 Universal Public Domain Dedication", "Creative Commons Legal Code CC0 1.0 Universal"],
    **_creative_commons(),
}
