"""Default patterns for the licence scan. Matching ignores case and punctuation."""

# Key phrases mapped to labels. Every occurrence is reported.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common licence names mapped to labels. A name must match in full.
LICENCE_NAMES = {
    "GNU Affero General Public License": "agpl",
    "Apache License, Version 2.0": "apache-2.0",
    "Apache License 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "BSD 2-Clause": "bsd-2-clause",
    "BSD 3-Clause": "bsd-3-clause",
    "Creative Commons Attribution": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-NC-ND": "cc-by-nc-nd",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "CC BY-NC-SA": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0": "cc0",
    "GNU Free Documentation License": "gfdl",
    "SPDX-License-Identifier: GPL": "gpl",
    "ISC License": "isc",
    "GNU Lesser General Public License": "lgpl",
    "MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Mozilla Public License": "mpl",
}

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version. This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the {name} for more details."""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. 2.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Standard notices and grants found in files under these licences, keyed by label. Disclaimers
# shared by many licences are excluded.
LICENCE_TEMPLATES = {
    "agpl": _GNU_NOTICE.format(name="GNU Affero General Public License"),
    "apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    "gpl": _GNU_NOTICE.format(name="GNU General Public License"),
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "lgpl": _GNU_NOTICE.format(name="GNU Lesser General Public License"),
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    "zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented; you must not claim
        that you wrote the original software.""",
}
