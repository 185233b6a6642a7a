"""Licence declaration templates and hard negatives for licence classification."""

UNKNOWN_FAMILY = "unknown"

# Common licence names, by family.
LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
    ),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License"),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License 2.0", "MPL 2.0"),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL"),
    "GFDL": ("GNU Free Documentation License",),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License"),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0 1.0 Universal", "Unlicense"),
}

# Phrases that declare a licence; the placeholder is the licence name.
DECLARATION_TEMPLATES = (
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "Available under the {}",
)

# The SPDX tag used in source files, and the SPDX identifiers of each family.
SPDX_TAG = "SPDX-License-Identifier: {}"
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "GFDL": ("GFDL-1.3",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Words that are capitalised in licence text but do not distinguish between licences.
GENERIC_WORDS = (
    "license",
    "licence",
    "version",
    "international",
    "universal",
    "identifier",
)
GENERIC_WORDS += ("free", "software", "foundation", "source", "code", "form")

# Words that negate a declaration.
NEGATIONS = ("not", "never", "no longer", "isn't", "aren't", "cannot be")

# Licences outside the known families, used as training examples for the unknown class.
OTHER_LICENCE_NAMES = (
    "Academic Free License 3.0",
    "Boost Software License, Version 1.0",
    "Common Public License 1.0",
    "Open Software License 3.0",
    "Server Side Public License, version 1",
    "SIL Open Font License",
)

# The opening words of each family's standard notices.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0; you may not use this file except in "
        "compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Synthetic sentences that use licence vocabulary without declaring a licence.
HARD_NEGATIVES = (
    "You need a driving license to rent a car",
    "Researchers at MIT released a study of public transport",
    "The Apache web server is available in version 2.0",
    "The general public has the right to free information",
    "The album was released under a new label",
    "The restaurant is licensed to serve wine",
    "All seats are reserved under the name of the foundation",
    "Human rights are universal",
    "The GNU project publishes free software and documentation",
    "Copy the source files to any domain without modification",
    "Permission was granted under the terms of the international treaty",
    "The creative commons of the town are open to all",
    "Mozilla distributed version 3.0 of the program",
    "The doctor is licensed under state law",
    "BSD is a family of operating systems",
    "Put the library in cc and use this file for any purpose",
)


def build_standard_templates() -> list[tuple[str, str]]:
    """Return every named declaration, SPDX tag and standard notice as ``(family, text)`` pairs."""
    templates = [
        (family, declaration.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for declaration in DECLARATION_TEMPLATES
    ]
    templates += [
        (family, SPDX_TAG.format(spdx_id))
        for family, ids in SPDX_IDS.items()
        for spdx_id in ids
    ]
    return templates + [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ]
