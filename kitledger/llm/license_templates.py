"""Text templates for detecting common licenses, labeled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Phrases that license notices use to refer to each license.
LICENSE_NAME_PHRASES = {
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
    ],
    "MIT": ["under the MIT License", "terms of the MIT License"],
    "ISC": ["under the ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
}
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses of licenses that are usually copied without the license name.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def _build_standard_templates() -> tuple[Template, ...]:
    phrases_by_id = {
        spdx_id: list(phrases) for spdx_id, phrases in LICENSE_NAME_PHRASES.items()
    }
    for spdx_id, (name, version) in GNU_LICENSES.items():
        fsf_notice = f"{name} as published by the Free Software Foundation, either version {version} of the License"
        phrases_by_id[spdx_id] = [f"{name}, version {version}", fsf_notice]
    for terms, name in CREATIVE_COMMONS_TERMS.items():
        for version in ("3.0", "4.0"):
            phrases_by_id[f"CC-{terms}-{version}"] = [
                f"CC {terms} {version}",
                f"Creative Commons {name} {version}",
            ]
    return (
        *(
            Template(spdx_id, phrase)
            for spdx_id, phrases in phrases_by_id.items()
            for phrase in phrases
        ),
        *(
            Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in phrases_by_id
        ),
        Template("MIT", MIT_GRANT),
        Template("ISC", ISC_GRANT),
        Template("BSD-2-Clause", BSD_GRANT),
        Template("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}"),
        Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    )


STANDARD_TEMPLATES = _build_standard_templates()
