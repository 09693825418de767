"""Standard text of common license notices, labeled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    license_id: str
    text: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _get_name_variants(license_id: str) -> list[str]:
    """Return the license name plus any Creative Commons long form or GNU abbreviations."""
    name, (family, *parts) = _LICENSE_NAMES[license_id], license_id.split("-")
    if family == "CC":
        terms = "-".join(map(_CREATIVE_COMMONS_TERMS.get, parts[:-1]))
        return [name, f"a Creative Commons {terms} {parts[-1]} International License"]
    if family.endswith("GPL"):
        short_name = f"{family}v{parts[-1].removesuffix('.0')}"
        return [name, short_name, f"the {short_name}", f"the GNU {short_name}"]
    return [name]


_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Each license's standard header or permission grant paragraph.
_GRANTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        Template(license_id, f"{verb} under {name}.")
        for license_id in _LICENSE_NAMES
        for name in _get_name_variants(license_id)
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *(
        Template(license_id, " ".join(text.split()))
        for license_id, text in _GRANTS.items()
    ),
    *(
        Template(name, f"SPDX-License-Identifier: {name}")
        for name in _LICENSE_NAMES | _GRANTS
    ),
)

# Words that negate a notice.
NEGATIONS = frozenset({"never", "no", "non", "not"})

# Keywords that distinguish one license from another.
LICENSE_WORDS = frozenset(
    """affero alike apache attribution bsd cc cc0 endorse gnu isc lesser mit mozilla nc nd
    noderivatives noderivs noncommercial sa sharealike""".split()
)
