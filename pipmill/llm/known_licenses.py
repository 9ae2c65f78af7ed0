"""Built-in license catalog: short license texts, headers, notices, and digests of long licenses."""

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# License texts and standard file headers, as published by the license stewards.
_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = """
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
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version.
"""
_LICENSE_TEXTS = {
    "0BSD": [_ISC_GRANT + _ISC_DISCLAIMER],
    "AGPL-3.0": [_GNU_HEADER.format("Affero General", 3)],
    "Apache-2.0": [_APACHE_GRANT, _APACHE_GRANT + _APACHE_DISCLAIMER],
    "BSD-2-Clause": [_BSD_TERMS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_TERMS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER],
    "GPL-2.0": [_GNU_HEADER.format("General", 2)],
    "GPL-3.0": [_GNU_HEADER.format("General", 3)],
    "ISC": [_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER],
    "LGPL-3.0": [_GNU_HEADER.format("Lesser General", 3)],
    "MIT": [_MIT],
    "MPL-2.0": [_MPL_HEADER],
}

# Each license's SPDX identifier, category, and the aliases used in notices.
_LICENSES = (
    ("0BSD", "permissive", ["BSD Zero Clause License"]),
    (
        "AGPL-3.0",
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
    ("Apache-2.0", "permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    ("Artistic-1.0-Perl", "copyleft", []),
    ("BSD-2-Clause", "permissive", ["BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", ["BSD 3-Clause License"]),
    (
        "CC-BY-4.0",
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    ("CC-BY-NC-4.0", "restricted", []),
    ("CC-BY-NC-ND-4.0", "restricted", []),
    ("CC-BY-NC-SA-4.0", "restricted", []),
    ("CC-BY-ND-4.0", "restricted", []),
    ("CC-BY-SA-4.0", "copyleft", []),
    ("CC0-1.0", "permissive", ["CC0"]),
    ("GFDL-1.2", "copyleft", []),
    ("GFDL-1.3", "copyleft", []),
    ("GPL-1.0", "copyleft", []),
    ("GPL-2.0", "copyleft", ["GNU General Public License, version 2", "GPLv2"]),
    ("GPL-3.0", "copyleft", ["GNU General Public License, version 3", "GPLv3"]),
    ("ISC", "permissive", ["ISC License"]),
    ("LGPL-2.0", "copyleft", []),
    ("LGPL-2.1", "copyleft", []),
    (
        "LGPL-3.0",
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    ("MIT", "permissive", ["MIT License", "MIT License (MIT)"]),
    ("MPL-1.1", "copyleft", []),
    ("MPL-2.0", "copyleft", ["Mozilla Public License 2.0"]),
)

# Digests of the published texts of long licenses, from ``licenses.build_catalog_entries``. Keyed by
# identifier and text prefix, with the length and SHA-256 of the full text and, if it has an
# appendix, of the terms before the appendix.
_LICENSE_DIGESTS = {
    ("Apache-2.0", "apache license version 2 0 janua"): {
        9860: "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
        8816: "d4660dd61c430428a5a8a94b10068fbbbf015ab69577e38e518d54f2a6b291c6",
    },
    ("Artistic-1.0-Perl", "the artistic license preamble th"): {
        5796: "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    },
    ("CC0-1.0", "creative commons legal code cc0 "): {
        6671: "888ab175b43ed137ae3c3f8f32a1f0e1677fe31f7a9f09890c39b11b1934ad6c",
    },
    ("GFDL-1.2", "gnu free documentation license v"): {
        19530: "7bd3a9b625b0b9c72d575e34948a31aa1d9a92600e54323c0abd84a9844ce82d",
        18333: "6e3dcf0a9df58b4aba1321dbbaab4f7c8e66a8b3fec9d4d894754144d919612f",
    },
    ("GFDL-1.3", "gnu free documentation license v"): {
        21960: "3e03599855be6f5154c1bba1c4189768a3518f5863527559438fa78fa2262af5",
        20763: "5b2b15c38f39851abc0a07da330bcd6ea11f87c9a862bf373f503ca2027d015c",
    },
    ("GPL-1.0", "gnu general public license versi"): {
        11726: "ac910954c3184907f3947de0193b0169b8c69656ff2de7f3330438f6ba4fb746",
        9348: "e865a0dda2da3969652b87fd53fdbacbc9c971447325f465df48971826e5f97c",
    },
    ("GPL-2.0", "gnu general public license versi"): {
        17074: "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee",
        14412: "724499132592c4e4c95c8d0a0a79e0045822f797839536a7338312694e3341bc",
    },
    ("GPL-3.0", "gnu general public license versi"): {
        33328: "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64",
        30862: "a7d16b580457c566303df373fd362c5bfbfbc013734bed4e4cf732a569a5598e",
    },
    ("LGPL-2.0", "gnu library general public licen"): {
        24069: "4a1b1cb15d45262f049457ae26945909d0e5af93e2e3fb5de82c9f72ac6bebe2",
        22188: "9445838f80c534db1f71155f4c93f1464bf680d2a091792f3f2146f5cefef806",
    },
    ("LGPL-2.1", "gnu lesser general public licens"): {
        25154: "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98",
        23274: "70a277553f5f0e974016dfc6aed9adda07c554792c5f1f3d75acb63053de3f89",
    },
    ("LGPL-3.0", "gnu lesser general public licens"): {
        7064: "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    },
    ("MPL-1.1", "mozilla public license version 1"): {
        22401: "7fcaac32312210767b01934480f2c1afc84c501aec47c0afcabc349bf87e5f05",
    },
    ("MPL-2.0", "mozilla public license version 2"): {
        14298: "8dce888cb942d93cebeb8e0fea8afac43e084f54254ac4d9b99cfde68a62468b",
    },
}

# Common prefixes of one-line license notices.
_DECLARATION_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This work is licensed under",
)


def get_known_texts() -> list[tuple[str, str, str]]:
    """Return (identifier, category, text) for every text variant, with and without a title."""
    entries = [(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved.")]
    for identifier, category, aliases in _LICENSES:
        titles = [
            f"{article}{name}"
            for name in (identifier, *aliases)
            for article in ("", "the ")
        ]
        texts = [
            f"SPDX-License-Identifier: {identifier}",
            *(
                f"{prefix} {title}"
                for prefix in _DECLARATION_PREFIXES
                for title in titles
            ),
            *(
                f"{title}\n{body}"
                for body in _LICENSE_TEXTS.get(identifier, [])
                for title in ("", *titles)
            ),
        ]
        entries += [(identifier, category, text) for text in texts]
    return entries


def get_known_digests() -> list[tuple[str, str, str, int, str]]:
    """Return (identifier, category, prefix, length, digest) for each variant of a long license."""
    categories = {identifier: category for identifier, category, _ in _LICENSES}
    return [
        (identifier, categories[identifier], prefix, length, digest)
        for (identifier, prefix), variants in _LICENSE_DIGESTS.items()
        for length, digest in variants.items()
    ]
