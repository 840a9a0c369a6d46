"""Built-in licence definitions, used when no custom catalogue is provided."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# SPDX identifier -> (licence category, version, names used in licence notices).
LICENCES = {
    "MIT": ("permissive", "", ["MIT License", "MIT License (MIT)"]),
    "ISC": ("permissive", "", ["ISC License"]),
    "BSD-2-Clause": (
        "permissive",
        "",
        ["BSD 2-Clause License", "2-Clause BSD License"],
    ),
    "BSD-3-Clause": (
        "permissive",
        "",
        ["BSD 3-Clause License", "3-Clause BSD License"],
    ),
    "Apache-2.0": ("permissive", "2.0", ["Apache License", "Apache"]),
    "MPL-2.0": ("copyleft", "2.0", ["Mozilla Public License", "MPL"]),
    "GPL-2.0": ("copyleft", "2.0", ["GNU General Public License", "GNU GPL", "GPL"]),
    "GPL-3.0": ("copyleft", "3.0", ["GNU General Public License", "GNU GPL", "GPL"]),
    "LGPL-2.1": ("copyleft", "2.1", ["GNU Lesser General Public License", "LGPL"]),
    "LGPL-3.0": ("copyleft", "3.0", ["GNU Lesser General Public License", "LGPL"]),
    "AGPL-3.0": ("copyleft", "3.0", ["GNU Affero General Public License", "AGPL"]),
    "GFDL-1.3": ("copyleft", "1.3", ["GNU Free Documentation License"]),
    "CC0-1.0": ("public_domain", "1.0", ["CC0", "Creative Commons Zero"]),
    "CC-BY-4.0": ("permissive", "4.0", ["CC BY", "Creative Commons Attribution"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        "4.0",
        ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "4.0",
        ["Creative Commons Attribution-NonCommercial"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "4.0",
        ["Creative Commons Attribution-NoDerivatives"],
    ),
    "LicenseRef-All-Rights-Reserved": ("restricted", "", []),
}

# Precomputed digests of the long licences, taken from their normalised official texts.
DIGESTS = {
    "Apache-2.0": "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
    "MPL-2.0": "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
    "GPL-2.0": "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    "GPL-3.0": "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "GFDL-1.3": "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    "CC0-1.0": "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a",
}

# Standard source file headers, by SPDX identifier.
_HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    **{
        f"GPL-{version}.0": (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version."
        )
        for version in (2, 3)
    },
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

_SUBJECTS = ("work", "project", "software", "file", "content")
_VERBS = ("licensed", "released", "distributed", "available")


def _name_variants(spdx_id: str) -> set[str]:
    _, version, names = LICENCES[spdx_id]
    versions = {version, version.removesuffix(".0")}
    version_prefixes = ("", "v", "version") if version else ("",)
    base_names = {
        spdx_id,
        *[" ".join(parts) for parts in product(names, version_prefixes, versions)],
    }
    suffixes = (
        "",
        "License",
        "International License" if spdx_id.startswith("CC-") else "",
    )
    return {" ".join(parts) for parts in product(("", "the"), base_names, suffixes)}


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for headers, notices and each title variant of the short licences."""
    yield from _HEADERS.items()
    for file in files(__package__).joinpath("licence_texts").iterdir():
        spdx_id, body = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        titles = [
            "",
            *[" ".join(title) for title in product(("", "The"), LICENCES[spdx_id][2])],
        ]
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield spdx_id, f"{title}\n{rights_notice}\n{body}"
    prefixes = ["", *[f"This {subject} is" for subject in _SUBJECTS]]
    for spdx_id in LICENCES:
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for prefix, verb, licence_name in product(
            prefixes, _VERBS, sorted(_name_variants(spdx_id))
        ):
            yield spdx_id, f"{prefix} {verb} under {licence_name}."
