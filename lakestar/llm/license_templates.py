"""License names, characteristic passages and notice templates used to train the license classifier.

Matching ignores case and punctuation. Identifiers follow SPDX; unversioned ones cover notices that omit the version.
"""

from typing import NamedTuple


class License(NamedTuple):
    """A license definition with the ``names`` used in notices and ``passages`` from its text or standard header."""

    identifier: str
    family: str
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _expand_versions(base: License, *versions: str, passage: str = "") -> list[License]:
    """Return the unversioned license plus one entry per version, covering common spellings of the version number."""
    licenses = [base]
    for version in versions:
        short_version = version.removesuffix(".0")
        suffixes = sorted(
            {
                f"{prefix}{number}"
                for prefix in (" ", " v", " version ")
                for number in (version, short_version)
            }
        )
        names = [f"{name}{suffix}" for name in base.names for suffix in suffixes]
        compact_names = [
            f"{name}v{short_version}" for name in base.names if name.isalpha()
        ]
        passages = (passage.format(short_version),) if passage else ()
        licenses.append(
            License(
                f"{base.identifier}-{version}",
                base.family,
                (*names, *compact_names),
                passages,
            )
        )
    return licenses


def _build_gnu_licenses(acronym: str, title: str, *versions: str) -> list[License]:
    base = License(
        acronym,
        acronym,
        (title, acronym),
        (f"You should have received a copy of the {title} along with this",),
    )
    header = f"under the terms of the {title} as published by the Free Software Foundation, either version {{}} of the"
    return _expand_versions(
        base,
        *versions,
        passage=f"you can redistribute it and/or modify it {header} License",
    )


def _build_cc_licenses(identifier: str, terms: str, family: str) -> list[License]:
    return _expand_versions(
        License(identifier, family, (identifier, f"Creative Commons {terms}")),
        "3.0",
        "4.0",
    )


LICENSES = (
    License(
        "MIT",
        "MIT",
        ("MIT License", "MIT Licence", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    License(
        "ISC",
        "ISC",
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    License(
        "BSD",
        "BSD",
        ("BSD License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions",
        ),
    ),
    License(
        "BSD-2-Clause",
        "BSD",
        ("BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"),
    ),
    License(
        "BSD-3-Clause",
        "BSD",
        ("BSD 3-Clause", "3-Clause BSD License", "New BSD License"),
        (
            "nor the names of its contributors may be used to endorse or promote products derived from this software",
        ),
    ),
    *_expand_versions(
        License(
            "Apache",
            "Apache",
            ("Apache License", "Apache Licence", "Apache"),
            ("you may not use this file except in compliance with the License",),
        ),
        "2.0",
    ),
    *_expand_versions(
        License(
            "MPL",
            "MPL",
            ("Mozilla Public License", "MPL"),
            (
                "If a copy of the MPL was not distributed with this file, You can obtain one",
            ),
        ),
        "1.1",
        "2.0",
        passage="This Source Code Form is subject to the terms of the Mozilla Public License, v. {}",
    ),
    *_expand_versions(
        License("EPL", "EPL", ("Eclipse Public License", "EPL")), "1.0", "2.0"
    ),
    *_build_gnu_licenses("GPL", "GNU General Public License", "2.0", "3.0"),
    *_build_gnu_licenses("LGPL", "GNU Lesser General Public License", "2.1", "3.0"),
    *_build_gnu_licenses("AGPL", "GNU Affero General Public License", "3.0"),
    *_build_cc_licenses("CC-BY", "Attribution", "CC-BY"),
    *_build_cc_licenses("CC-BY-SA", "Attribution-ShareAlike", "CC-BY-SA"),
    *_build_cc_licenses("CC-BY-ND", "Attribution-NoDerivatives", "CC-BY-ND"),
    *_build_cc_licenses("CC-BY-NC", "Attribution-NonCommercial", "CC-BY-NC"),
    *_build_cc_licenses(
        "CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "CC-BY-NC"
    ),
    *_build_cc_licenses(
        "CC-BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "CC-BY-NC"
    ),
    License(
        "CC0-1.0",
        "public-domain",
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero"),
        ("has waived all copyright and related or neighboring rights to this work",),
    ),
    License(
        "Unlicense",
        "public-domain",
        ("Unlicense",),
        ("This is free and unencumbered software released into the public domain",),
    ),
    License(
        "LicenseRef-Proprietary",
        "proprietary",
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Todos los derechos reservados",
            "Tous droits réservés",
            "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        ),
    ),
)

# Common notice phrasings; the placeholder is the license name.
NOTICE_TEMPLATES = (
    "Available under {}",
    "Content is made available under a {} unless otherwise noted",
    "Distributed under the terms of the {}",
    "License: {}",
    "Licensed under the {}",
    "Licensed under {}",
    "Published under {}",
    "Released under the {}",
    "SPDX-License-Identifier: {}",
    "This project is covered by the {}; see the LICENSE file for details",
    "This work is licensed under a {} International License",
    "This work is licensed under the {}",
    "Use of this source code is governed by the {} that can be found in the LICENSE file",
)

# Name templates for licenses outside the known families, used to train the unknown class.
OTHER_LICENSE_TEMPLATES = (
    "{} Community License",
    "{} License",
    "{} License Agreement",
    "{} Public License version 1.0",
    "{} 2.0",
)

# Synthetic sentences that share vocabulary with notices but do not grant a license.
HARD_NEGATIVES = (
    "A licensed electrician must do this work",
    "All of the seats were reserved",
    "He lost his driving license last year",
    "Human rights are protected under the law",
    "Members of the general public may attend",
    "Please cc me by email",
    "She studied physics at MIT",
    "The Apache web server was upgraded to version 2",
    "The album was released under a new title",
    "The gnu lives on the plains",
    "The prisoner was released under the terms of the treaty",
    "This work is creative and free",
    "Version 3.0 of the software was published in 2020",
)
