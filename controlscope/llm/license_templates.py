"""Default notice templates for the license scan.

Braces mark required phrases that distinguish similar licenses; a match must contain all of them.
"""

# The GNU licenses, as (SPDX identifier, name, version).
GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
# Standard notice templates shared by the GNU licenses, keyed by notice type.
GNU_NOTICES = {
    "line": "Licensed under the {{{name}, version {version}}}.",
    "header": "is free software: you can redistribute it and/or modify it under the terms of the "
    "{{{name}}} as published by the Free Software Foundation, {{either version {version} of}} the "
    "License, or (at your option) any later version.",
}

# The Creative Commons 4.0 licenses, as (abbreviation, name).
COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-SA", "Attribution-ShareAlike"),
)
COMMONS_NOTICES = {
    "line": "Licensed under {{CC {short} 4.0}}.",
    "name": "Creative {{Commons {name} 4.0}} International",
}

# Standard notices for other common licenses, as (SPDX identifier, notice type, text).
OTHER_NOTICES = (
    ("Apache-2.0", "line", "Licensed under the {Apache License, Version 2.0}."),
    (
        "Apache-2.0",
        "header",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    (
        "BSD-2-Clause",
        "grant",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ),
    ("CC0-1.0", "name", "CC0 1.0 Universal"),
    ("LicenseRef-Proprietary", "line", "All rights reserved."),
    ("MIT", "line", "Released under the MIT License."),
    ("MIT", "other line", "Licensed under the MIT License."),
    (
        "MIT",
        "grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    (
        "Unlicense",
        "line",
        "This is free and unencumbered software released into the public domain.",
    ),
)
# Licenses detected only by their SPDX tag.
TAGGED_ONLY = (
    "0BSD",
    "BSL-1.0",
    "EPL-2.0",
    "EUPL-1.2",
    "ISC",
    "MIT-0",
    "MPL-1.1",
    "Zlib",
)

NOTICES = (
    *(
        (spdx_id, notice_type, template.format(name=name, version=version))
        for spdx_id, name, version in GNU_LICENSES
        for notice_type, template in GNU_NOTICES.items()
    ),
    *(
        (f"CC-{short}-4.0", notice_type, template.format(short=short, name=name))
        for short, name in COMMONS_LICENSES
        for notice_type, template in COMMONS_NOTICES.items()
    ),
    *OTHER_NOTICES,
)
IDENTIFIERS = sorted({*TAGGED_ONLY, *(spdx_id for spdx_id, _, _ in NOTICES)})
TAGS = [
    (spdx_id, "tag", f"{{SPDX-License-Identifier: {spdx_id}}}")
    for spdx_id in IDENTIFIERS
]
TEMPLATES = (*NOTICES, *TAGS)
