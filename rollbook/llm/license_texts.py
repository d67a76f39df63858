"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. A match must include all `key_words` that occur in `text`."""

    license: str
    text: str
    key_words: str = ""


# SPDX identifier, name used in notices, and keywords that distinguish it from similar licenses.
_LICENSE_NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    ("ISC", "the ISC License", "ISC"),
    ("MIT", "the MIT License", "MIT"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
]
# SPDX identifier, name and version of the GNU licenses.
_GNU_LICENSES = [
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
]
# Creative Commons license abbreviations, full names and widely used versions.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# Standard file headers and full texts of the short licenses, as published by the license stewards.
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""


def common_templates() -> list[Template]:
    """Return templates for common license notices, headers and texts, and "All rights reserved"."""
    templates = [
        Template("All-Rights-Reserved", "All rights reserved", "All rights reserved"),
        Template("Apache-2.0", _APACHE_HEADER, "Apache"),
        Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
        Template("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE, "endorse"),
        Template("ISC", _ISC_GRANT),
        Template("MIT", _MIT),
        Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    ]
    names = list(_LICENSE_NAMES)
    for spdx_id, name, version in _GNU_LICENSES:
        header = _GNU_HEADER.format(name=name, version=version)
        templates.append(Template(spdx_id, header, f"{name} {version}"))
        names.append((spdx_id, f"the {name}, version {version}", f"{name} {version}"))
    for short_name, full_name in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            for name in (
                f"CC {short_name} {version}",
                f"Creative Commons {full_name} {version}",
            ):
                names.append((f"CC-{short_name}-{version}", name, name))
    return templates + [
        Template(spdx_id, f"Licensed under {name}", keywords)
        for spdx_id, name, keywords in names
    ]
