"""Default notice templates for licence scanning."""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseTemplate(NamedTuple):
    """A licence notice template. A match must contain all ``required`` words; the first is the search keyword."""

    license: str
    terms: str
    text: str
    required: str


# Standard short notices and the opening grant clauses of public licences, labelled with their SPDX identifiers.
_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "MIT", "permissive", "Released under the MIT License.", "license mit"
    ),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "hereby restriction",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0.",
        "apache 2",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "redistribution permitted",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "hereby fee",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "mozilla 2",
    ),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered domain",
    ),
    LicenseTemplate(
        "CC0-1.0", "public_domain", "CC0 1.0 Universal Public Domain Dedication", "cc0"
    ),
    LicenseTemplate(
        "LicenseRef-Proprietary",
        "proprietary",
        "All rights reserved.",
        "reserved all rights",
    ),
)

_GNU_FAMILIES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_GNU_WORDINGS = (
    "licensed under the GNU {family} Public License, version {version}",
    "under the terms of the GNU {family} Public License as published by the Free Software Foundation, either version "
    "{version}",
)
_GNU_TEMPLATES = tuple(
    LicenseTemplate(
        f"{name}-{version}",
        "copyleft",
        wording.format(family=_GNU_FAMILIES[name], version=version),
        f"gnu {_GNU_FAMILIES[name]} {version}",
    )
    for name, version in _GNU_VERSIONS
    for wording in _GNU_WORDINGS
)

_CC_VARIANTS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_CC_TEMPLATES = tuple(
    LicenseTemplate(
        f"CC-{code}-{version}",
        terms,
        f"Licensed under {name} {version}",
        f"{name} {version}",
    )
    for code, full_name, terms in _CC_VARIANTS
    for version in ("3.0", "4.0")
    for name in (f"CC {code}", f"Creative Commons {full_name}")
)

TEMPLATES = _NOTICE_TEMPLATES + _GNU_TEMPLATES + _CC_TEMPLATES
