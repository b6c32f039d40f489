"""Texts that state a licence, by SPDX identifier.

Each text is one template.  A statement must have the starred words of a
template, which are names and versions, to be taken for its licence.
"""

from __future__ import annotations

#: Public texts of short licences; blank lines part paragraphs.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD_TERMS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""
BSD_CLAUSES = """\
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """\
3. *Neither the name of the copyright holder nor the names of its contributors may be used to *endorse or promote
products derived from this software without specific prior written permission."""
BSD_WARRANTY = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
UNLICENSE = """\
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""
APACHE = """\
Licensed under the *Apache License, Version *2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
GNU = """\
This program is free software; you can redistribute it and/or modify it under the terms of the {} as published by the
Free Software Foundation; either version *{} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} for more details."""
MOZILLA_2 = """\
This Source Code Form is subject to the terms of the *Mozilla Public License, v. *2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
MOZILLA_1 = """\
The contents of this file are subject to the *Mozilla Public License Version *1.1 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"""


def named(*names: str) -> list[str]:
    """How a licence is stated by name."""
    return [form.format(name) for name in names for form in ("{}", "License: {}", "Licensed under the {}", "Released under the {} license",
                                                             "This work is licensed under the terms of the {}")]


def gnu(name: str, short: str, version: str) -> list[str]:
    title = f"*GNU {name} *Public License"
    return [*named(f"{title}, version *{version}", f"*{short} *{version}"), GNU.format(title, version, title)]


def creative_commons(short: str, *parts: str) -> list[str]:
    name = " ".join(f"*{part}" for part in parts)
    return named(f"Creative Commons {name} *4.0 International", f"Creative Commons {name}, *CC {short} *4.0", f"*CC {short} *4.0")


TEMPLATES = {
    "AGPL-3.0": gnu("*Affero General", "AGPL", "3"),
    "Apache-1.1": named("*Apache Software License, Version *1.1"),
    "Apache-2.0": [*named("*Apache License, Version *2.0", "*Apache *2.0"), APACHE],
    "BSD-2-Clause": [*named("*BSD *2 Clause", "*Simplified *BSD"), BSD_TERMS, f"{BSD_TERMS} {BSD_CLAUSES} {BSD_WARRANTY}"],
    "BSD-3-Clause": [*named("*BSD *3 Clause", "*New *BSD"), f"{BSD_TERMS} {BSD_CLAUSES} {BSD_NAMES} {BSD_WARRANTY}"],
    "CC-BY-4.0": creative_commons("*BY", "Attribution"),
    "CC-BY-NC-4.0": creative_commons("*BY *NC", "Attribution", "NonCommercial"),
    "CC-BY-NC-ND-4.0": creative_commons("*BY *NC *ND", "Attribution", "NonCommercial", "NoDerivatives"),
    "CC-BY-NC-SA-4.0": creative_commons("*BY *NC *SA", "Attribution", "NonCommercial", "ShareAlike"),
    "CC-BY-ND-4.0": creative_commons("*BY *ND", "Attribution", "NoDerivatives"),
    "CC-BY-SA-4.0": creative_commons("*BY *SA", "Attribution", "ShareAlike"),
    "CC0-1.0": named("*CC *0 *1.0 Universal", "*CC *0 *1.0 Universal Public Domain Dedication"),
    "GPL-2.0": gnu("*General", "GPL", "2"),
    "GPL-3.0": gnu("*General", "GPL", "3"),
    "ISC": [*named("*ISC"), ISC.split("\n\n")[0], ISC],
    "LGPL-2.1": gnu("*Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": gnu("*Lesser General", "LGPL", "3"),
    "MIT": [*named("*MIT"), MIT.split(", to deal")[0], MIT.split("\n\n")[0], MIT],
    "MPL-1.1": [*named("*Mozilla Public License *1.1", "*MPL *1.1"), MOZILLA_1],
    "MPL-2.0": [*named("*Mozilla Public License *2.0", "*MPL *2.0"), MOZILLA_2],
    "Unlicense": [*named("*Unlicense"), UNLICENSE.split("\n\n")[0], UNLICENSE],
}
