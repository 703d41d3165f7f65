"""Standard text templates for common licenses and license notices."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive for use as training data.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseTemplate(NamedTuple):
    """Reference text for a ``license``. A match must include all of its ``required`` words."""

    license: str
    category: str
    text: str
    required: str = ""


# Creative Commons licenses: (code, full name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# GNU licenses: (SPDX id, variant, version).
_GNU = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# License names as written after "licensed under": (SPDX id, category, name, required words).
_LICENSE_NAMES = (
    ("MIT", "permissive", "the MIT License", "MIT"),
    ("ISC", "permissive", "the ISC License", "ISC"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "permissive", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("CC0-1.0", "public_domain", "CC0 1.0", "CC0"),
    *(
        (
            license_id,
            "copyleft",
            f"the GNU {variant} General Public License, version {version}",
            f"GNU {variant} {version}",
        )
        for license_id, variant, version in _GNU
    ),
    *(
        (f"CC-{code}-{version}.0", category, f"{name} {version}.0", f"{name} {version}")
        for code, full_name, category in _CREATIVE_COMMONS
        for name in (f"CC {code}", f"Creative Commons {full_name}")
        for version in (3, 4)
    ),
)

# License grant clauses and the standard file headers prescribed by the license authors.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

STANDARD_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA, "Mozilla"),
    LicenseTemplate("Unlicense", "public_domain", _UNLICENSE),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
    ),
    *(
        LicenseTemplate(
            license_id,
            "copyleft",
            _GNU_HEADER.format(kind=variant, version=version),
            f"GNU {variant} {version}",
        )
        for license_id, variant, version in _GNU
    ),
    *(
        LicenseTemplate(license_id, category, f"{verb} under {name}", required)
        for license_id, category, name, required in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    *(
        LicenseTemplate(
            license_id, category, f"SPDX-License-Identifier: {license_id}", license_id
        )
        for license_id, category in dict.fromkeys(entry[:2] for entry in _LICENSE_NAMES)
    ),
)
