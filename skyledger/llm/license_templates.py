"""Default license templates: one-line notices and the standard grant paragraphs."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text to match. ``marks`` are required phrases that distinguish it from similar licenses."""

    license: str
    text: str
    marks: tuple[str, ...] = ()


# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

# SPDX identifiers mapped to the license names used in notices.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "GPL-2.0": (
        "the GNU General Public License, version 2",
        "the GNU General Public License v2",
        "the GPLv2",
    ),
    "GPL-3.0": (
        "the GNU General Public License, version 3",
        "the GNU General Public License v3",
        "the GPLv3",
    ),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

# Grant paragraphs, taken from the official license texts.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
_GNU_NOTICE_TEMPLATE = """is free software: you can redistribute it and/or modify it under the terms of the {name} Public License as
published by the Free Software Foundation, either {version} of the License, or (at your option) any later version."""
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General", "version 2"),
    "GPL-3.0": ("GNU General", "version 3"),
    "LGPL-2.1": ("GNU Lesser General", "version 2.1"),
    "LGPL-3.0": ("GNU Lesser General", "version 3"),
    "AGPL-3.0": ("GNU Affero General", "version 3"),
}

DEFAULT_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("Apache-2.0", _APACHE, ("Apache",)),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", ("endorse or promote",)
    ),
    LicenseTemplate("Unlicense", _UNLICENSE),
    *(
        LicenseTemplate(
            spdx_id,
            _GNU_NOTICE_TEMPLATE.format(name=phrases[0], version=phrases[1]),
            phrases,
        )
        for spdx_id, phrases in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", (spdx_id,))
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(
            spdx_id, f"{prefix} {name}", (name.removeprefix("the ").removeprefix("a "),)
        )
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
