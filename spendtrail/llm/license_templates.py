"""Standard license notices, as their stewards ask for them to be written.

Licenses of one family share most of their wording, so notices run as far as the
words that set them apart.
"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
    (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met:"""
_BSD_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BSD_BINARY = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
    the documentation and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following acknowledgement: This product
    includes software developed by the organization."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
    this software without specific prior written permission."""
_BSD = {
    "BSD-2-Clause": [_BSD_SOURCE, _BSD_BINARY],
    "BSD-3-Clause": [_BSD_SOURCE, _BSD_BINARY, _BSD_NAMES],
    "BSD-4-Clause": [_BSD_SOURCE, _BSD_BINARY, _BSD_ADVERTISING, _BSD_NAMES],
}

_GNU = [
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
]

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _bsd(conditions: list[str], numbered: bool) -> str:
    listed = [f"{i}. {text}" if numbered else text for i, text in enumerate(conditions, 1)]
    return " ".join([_BSD_OPENING, *listed, "THIS SOFTWARE IS PROVIDED BY"])


def _gnu(name: str, kind: str, version: str) -> list[tuple[str, str]]:
    terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    published = "as published by the Free Software Foundation"
    return [
        (f"{name}-or-later", f"{terms} {published}, either version {version} of the License, or (at your option) any later version."),
        (name, f"{terms} {published}, version {version} of the License."),
        (name, f"{terms} version {version} {published}."),
        (name, f"This work is licensed under the GNU {kind} Public License, version {version}."),
    ]


LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT),
    ("MIT", f"""{_MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software."""),
    ("MIT-0", f'{_MIT}. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND'),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    *[notice for license in _GNU for notice in _gnu(*license)],
    *[(name, _bsd(conditions, numbered)) for name, conditions in _BSD.items() for numbered in (True, False)],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies."""),
    *[(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code in _CREATIVE_COMMONS],
    *[(f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in _CREATIVE_COMMONS.items()],
]
