"""Licence notice templates: public licence names and standard wording, grouped by family."""

from __future__ import annotations

from typing import NamedTuple

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Tokens that negate a notice. The last two are the final tokens of "no longer" and "isn't".
NEGATIONS = ["not", "never", "neither", "nor", "cannot", "longer", "t"]

# Common phrasings of a licence declaration.
NOTICE_PATTERNS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}.",
)

# Commonly cited licence names for each family.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL v3"),
    "Apache": ("the Apache License, Version 2.0", "Apache 2.0"),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-SA": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike License"),
    "GPL": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL v3"),
    "MIT": ("the MIT License", "the Expat License"),
    "MPL": ("the Mozilla Public License 2.0", "the MPL 2.0"),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# SPDX identifiers.
SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Opening text of each licence's standard notice.
NOTICE_TEXTS = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
    ),
}

# Negative examples, labelled unknown: fictional licence names and sentences with notice vocabulary.
UNLISTED_NAMES = (
    "the Harbor Community License",
    "the Tern Public License, Version 2.0",
    "a separate commercial agreement",
    "the Orchard Research License 4.0",
    "the supervision of the city council",
    "a custom license, version 3",
)
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "Wir fahren mit dem Zug und mit der Fähre.",
    "The Apache web server was upgraded to version 2.4 last night.",
    "A gnu is a large antelope that the general public rarely sees.",
    "You may not drive without a valid license in this state.",
    "All seats are reserved, and all guests have the same rights.",
    "The creative writing class meets in the commons by the library.",
    "Entry is free of charge to any person under the age of twelve.",
    "The domain name is public, but the source code is not.",
    "The following conditions are met by any binary tree.",
    "This work was published by the foundation in 2004.",
    "Permission to copy the files was granted in a written note.",
)


class Template(NamedTuple):
    """A notice text labelled with its licence family."""

    family: str
    text: str


def build_default_templates() -> list[Template]:
    """Build templates from all name/pattern pairs, SPDX tags, standard notices and negatives."""
    name_templates = [
        Template(family, pattern.format(name))
        for family, names in {**LICENSE_NAMES, UNKNOWN: UNLISTED_NAMES}.items()
        for name in names
        for pattern in NOTICE_PATTERNS
    ]
    spdx_templates = [
        Template(family, f"SPDX-License-Identifier: {identifier}")
        for family, identifiers in SPDX_IDENTIFIERS.items()
        for identifier in identifiers
    ]
    notice_templates = [
        Template(family, text)
        for family, texts in {**NOTICE_TEXTS, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    return name_templates + spdx_templates + notice_templates
