"""Text templates for detecting common licenses."""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. Matching is fuzzy, but the `essential` phrase is required."""

    license: str
    text: str
    essential: str = ""


# Conditions common to the BSD licenses.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Short notices and excerpts from each license's standard header or text, keyed by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge",
    ],
    "BSD-2-Clause": [BSD_CONDITIONS, "BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}

# Templates that closely resemble other licenses, each with a required phrase to disambiguate it.
VARIANT_TEMPLATES = (
    LicenseTemplate(
        "BSD-3-Clause",
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        "be used to endorse or promote",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "v. 2.0",
    ),
)

# MPL and LGPL passages that mention other licenses without granting them. Their templates suppress
# false positives on those mentions and are never reported themselves.
NO_LICENSE = ""
NON_LICENSE_MENTIONS = (
    '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser '
    "General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0",
    "refer to the ordinary GNU General Public License, version 2, instead of to this License",
)

# GNU licenses keyed by identifier, and Creative Commons license elements keyed by abbreviation.
GNU_LICENSES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Text that can appear between a GNU license name and its version.
GNU_ATTRIBUTION_CLAUSES = (
    ",",
    " as published by the Free Software Foundation,",
    " as published by the Free Software Foundation, either",
)


def _build_standard_templates() -> tuple[LicenseTemplate, ...]:
    templates = [
        LicenseTemplate(license_id, text)
        for license_id, texts in NOTICES.items()
        for text in texts
    ]
    templates += VARIANT_TEMPLATES
    # Add unnumbered variants, since conditions are often listed with bullets instead.
    templates += [
        template._replace(text=re.sub(r" \d\. ", " ", template.text))
        for template in templates
    ]
    for (license_id, (variant, version)), clause in product(
        GNU_LICENSES.items(), GNU_ATTRIBUTION_CLAUSES
    ):
        notice = f"GNU {variant} Public License{clause} version {version}"
        templates.append(LicenseTemplate(license_id, notice, essential=notice))
    for (abbreviation, full_name), version in product(
        CREATIVE_COMMONS.items(), ("3.0", "4.0")
    ):
        for title in (f"CC {abbreviation}", f"Creative Commons {full_name}"):
            templates.append(
                LicenseTemplate(f"CC-{abbreviation}-{version}", f"{title} {version}")
            )
    for license_id, *_ in templates.copy():
        templates.append(
            LicenseTemplate(
                license_id,
                f"SPDX-License-Identifier: {license_id}",
                essential=license_id,
            )
        )
    templates += [LicenseTemplate(NO_LICENSE, text) for text in NON_LICENSE_MENTIONS]
    return tuple(dict.fromkeys(templates))


STANDARD_TEMPLATES = _build_standard_templates()
