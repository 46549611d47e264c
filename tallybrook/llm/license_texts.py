"""Text of common licenses and license notices, by label, in the ``templates`` markup."""

from __future__ import annotations


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


HOLDER_VAR = '<<var;name="holder";match=".{0,60}">>'
BULLET_VAR = '<<var;name="bullet";match=".{0,2}">>'
SCHEME_VAR = _one_of("http", "https")
LICENSE_VAR = _one_of("License", "Licence")
WORK_VAR = _one_of(
    "work", "program", "library", "software", "file", "project", "code", "document"
)
LICENSED_UNDER = f"""{_optional(f"This {WORK_VAR} is")}
    {_one_of("licensed", "released", "distributed", "published", "available")} under
    {_optional("the terms of")} {_optional(_one_of("the", "a", "an"))}"""

# Phrases that count as a license mention anywhere in a text, even if no license is granted.
LICENSE_MENTIONS = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice {_optional("(including the next paragraph)")} shall be included in
    all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
    WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    {_optional("THE AUTHORS OR COPYRIGHT HOLDERS")} {HOLDER_VAR} BE LIABLE FOR ANY CLAIM, DAMAGES OR
    OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {HOLDER_VAR} DISCLAIMS
    ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS. IN NO EVENT SHALL {HOLDER_VAR} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
    CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
    CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: {BULLET_VAR}
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. {BULLET_VAR} Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

BSD_ENDORSEMENT = f"""{BULLET_VAR} Neither the name of {HOLDER_VAR} nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission."""

BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {HOLDER_VAR} "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {HOLDER_VAR} BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
    TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_TERMS = f"""(the "License"); you may not use this file except in compliance with the License.
    You may obtain a copy of the License at {SCHEME_VAR}://www.apache.org/licenses/LICENSE-2.0 Unless
    required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
    implied. See the License for the specific language governing permissions and limitations under
    the License."""

APACHE = f"{LICENSED_UNDER} Apache {LICENSE_VAR}, {_optional('Version')} 2.0 {_optional(APACHE_TERMS)}"

MOZILLA = f"""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    If a copy of the MPL was not distributed with this file, You can obtain one at
    {SCHEME_VAR}://mozilla.org/MPL/2.0/."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
    free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
    code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means."""

# Maps each GNU license label to its variant (the word before "General Public License") and version.
GNU_LICENSES = {
    "gpl-2.0": ("", "2"),
    "gpl-3.0": ("", "3"),
    "lgpl-2.1": ("Lesser", "2.1"),
    "lgpl-3.0": ("Lesser", "3"),
    "agpl-3.0": ("Affero", "3"),
}

# Maps each Creative Commons license's short name to its full name.
CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_notice(variant: str, version: str) -> str:
    return f"""{_optional("you can redistribute it and/or modify it")} under
        {_optional("the terms of")} the GNU {variant} General Public {LICENSE_VAR}
        {_optional("as published by the Free Software Foundation")}, {_optional("either")}
        version {version} {_optional("of the License, or (at your option) any later version")}"""


def _build_creative_commons_notice(short_name: str, full_name: str) -> str:
    name = _one_of(
        f"CC {short_name}",
        f"Creative Commons {short_name}",
        f"Creative Commons {full_name}",
    )
    return f"{LICENSED_UNDER} {name} 4.0 {_optional('International')} {_optional(LICENSE_VAR)}"


LICENSES = (
    ("mit", MIT),
    ("mit", f"{LICENSED_UNDER} MIT {LICENSE_VAR}"),
    ("isc", ISC),
    ("bsd-2-clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{BSD_CONDITIONS} {BSD_ENDORSEMENT} {BSD_DISCLAIMER}"),
    ("apache-2.0", APACHE),
    ("mpl-2.0", MOZILLA),
    ("unlicense", UNLICENSE),
    (
        "cc0-1.0",
        f"{LICENSED_UNDER} {_one_of('CC0', 'Creative Commons Zero')} {_optional('1.0 Universal')}",
    ),
    ("all-rights-reserved", "All rights reserved"),
    *(
        (label, _build_gnu_notice(*name_parts))
        for label, name_parts in GNU_LICENSES.items()
    ),
    *(
        (f"cc-{names[0]}-4.0", _build_creative_commons_notice(*names))
        for names in CREATIVE_COMMONS_LICENSES.items()
    ),
)
