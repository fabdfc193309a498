"""The default catalogue of license notices."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """Text that identifies a license. Licenses with nearly identical notices share a ``family``."""

    license: str
    family: str
    text: str


# Standard notices and distinctive phrases of common licenses, keyed by (SPDX identifier, family).
_NOTICE_TEXTS = {
    ("Apache-2.0", "Apache"): [
        "Apache License, Version 2.0",
        "licensed under the Apache License",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    ("MIT", "MIT"): [
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    ("BSD-2-Clause", "BSD"): [
        "BSD 2-Clause License",
        "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED",
    ],
    ("BSD-3-Clause", "BSD"): [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission",
    ],
    ("ISC", "ISC"): [
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ],
    ("MPL-2.0", "MPL"): [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    ("EPL-2.0", "EPL"): [
        "Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0",
    ],
    ("Unlicense", "Unlicense"): [
        "This is free and unencumbered software released into the public domain"
    ],
    ("CC0-1.0", "CC0"): [
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
    ("LicenseRef-AllRightsReserved", "Reserved"): ["All rights reserved"],
}

# GNU licenses: abbreviation -> (full name, versions).
_GNU = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_NOTICE_TEXTS |= {
    (f"{abbreviation}-{float(version)}", "GNU"): [
        f"{name}, version {version}",
        f"{name} as published by the Free Software Foundation, either version {version}",
    ]
    for abbreviation, (name, versions) in _GNU.items()
    for version in versions
}

# Creative Commons licenses: code -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NOTICE_TEXTS |= {
    (f"CC-{code}-{version}", "CC"): [
        f"CC {code} {version}",
        f"Creative Commons {name} {version}",
        f"creativecommons.org/licenses/{code}/{version}",
    ]
    for code, name in _CREATIVE_COMMONS.items()
    for version in ("3.0", "4.0")
}

NOTICES = tuple(
    Notice(spdx_id, family, text)
    for (spdx_id, family), texts in _NOTICE_TEXTS.items()
    for text in (*texts, f"License-Identifier: {spdx_id}")
)
