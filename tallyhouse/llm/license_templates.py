"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. Matching ignores case, punctuation and whitespace."""

    license: str
    terms: str
    text: str


# License categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "reserved")

_GNU_NAMES = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}

_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# Maps each SPDX identifier to its license category and common names.
_LICENSE_NAMES = {
    "CC0-1.0": ("public_domain", ["CC0 1.0", "CC0 Public Domain Dedication"]),
    "MIT": ("permissive", ["MIT License"]),
    "ISC": ("permissive", ["ISC License"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    ),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    ),
}

# License grant clauses, as they typically appear in source files.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License"
)
_GRANT_TEMPLATES = [
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        _BSD
        + " Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
]


def common_templates() -> list[LicenseTemplate]:
    """Return the grant clauses, plus the SPDX tag and "under ..." notices for each named license."""
    templates = list(_GRANT_TEMPLATES)
    license_names = dict(_LICENSE_NAMES)
    for abbrev, (name, versions) in _GNU_NAMES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"GNU {name}, version {short_version}",
                f"GNU {name} v{short_version}",
            ]
            license_names[f"{abbrev}-{version}"] = (
                "copyleft",
                [*aliases, f"GNU {abbrev} v{short_version}"],
            )
            grant = _GNU.format(name=name, version=short_version)
            templates.append(LicenseTemplate(f"{abbrev}-{version}", "copyleft", grant))
    for abbrev, terms in _CC_TERMS.items():
        name = "-".join(_CC_ELEMENTS[element] for element in abbrev.split("-"))
        for version in ("3.0", "4.0"):
            aliases = [f"CC {abbrev} {version}", f"Creative Commons {name} {version}"]
            license_names[f"CC-{abbrev}-{version}"] = (terms, aliases)
    for spdx_id, (terms, aliases) in license_names.items():
        notices = [
            f"{prefix} {name}" for name in aliases for prefix in ("under", "under the")
        ]
        for text in [*notices, f"SPDX-License-Identifier: {spdx_id}"]:
            templates.append(LicenseTemplate(spdx_id, terms, text))
    return templates
