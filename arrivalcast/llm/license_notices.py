"""Training text and reference templates for the licence classifier."""

from collections.abc import Sequence
from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family, defined by its aliases and sentences from its standard notice."""

    names: Sequence[str]
    sentences: Sequence[str] = ()


# Names and sentences are taken from the published licence texts.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ["the MIT License", "the MIT Licence", "the Expat License"],
        [
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
        ],
    ),
    "Apache": LicenseFamily(
        [
            "the Apache License",
            "the Apache License, Version 2.0",
            "the Apache Software License",
            "Apache-2.0",
        ],
        [
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
        ],
    ),
    "BSD": LicenseFamily(
        [
            "the BSD License",
            "the BSD 3-Clause License",
            "a BSD-style license",
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"
        ],
    ),
    "GPL": LicenseFamily(
        [
            "the GNU General Public License",
            "the GNU General Public License, version 2",
            "the GNU General Public License, version 3",
            "the GNU GPL",
            "GPL-2.0-only",
            "GPL-3.0-or-later",
        ]
    ),
    "LGPL": LicenseFamily(
        [
            "the GNU Lesser General Public License",
            "the GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0-or-later",
        ]
    ),
    "AGPL": LicenseFamily(
        ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0-only"]
    ),
    "MPL": LicenseFamily(
        ["the Mozilla Public License", "the Mozilla Public License, v. 2.0", "MPL-2.0"],
        [
            "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"
        ],
    ),
    "CC-BY": LicenseFamily(
        [
            "CC BY 3.0",
            "CC BY 4.0",
            "a Creative Commons Attribution 4.0 International License",
        ]
    ),
    "CC-BY-SA": LicenseFamily(
        [
            "CC BY-SA",
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 License",
        ]
    ),
    "CC-BY-ND": LicenseFamily(
        [
            "CC BY-ND",
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 License",
        ]
    ),
    "CC-BY-NC": LicenseFamily(
        [
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ]
    ),
    "public-domain": LicenseFamily(
        ["CC0", "CC0 1.0 Universal", "the Unlicense"],
        [
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
        ],
    ),
    "proprietary": LicenseFamily(
        [],
        [
            "All rights reserved",
            "Copyright (c) the authors. All rights reserved",
            "Proprietary and confidential",
            "No part of this publication may be reproduced without prior written permission",
        ],
    ),
}

# Common notice phrasings, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Text is available under {}; additional terms may apply.",
    "Distributed under the terms of {}.",
    "Use of this source code is governed by {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}.",
    "SPDX-License-Identifier: {}",
)

# Licences outside the known families, used to train and calibrate the "unknown" class.
OTHER_LICENSES = (
    "the Eclipse Public License 2.0",
    "the Artistic License",
    "the Boost Software License, Version 1.0",
    "the European Union Public Licence",
    "the Open Font License",
    "the Open Government Licence v3.0",
    "the Open Database License",
    "the Academic Free License, version 3",
    "the GNU Free Documentation License",
    "the LaTeX Project Public License",
    "the zlib License",
    "ISC",
)

# Sentences that share vocabulary with licence notices but are not notices.
HARD_NEGATIVES = (
    "She passed the test and got her driving license.",
    "The bar is licensed to sell wine.",
    "The album was released under a different name.",
    "He studied at MIT and later taught there.",
    "Wir fahren mit dem Zug.",
    "Apache helicopters landed in the valley.",
    "The general public may visit on Sundays.",
    "All seats are reserved for members.",
    "Human rights belong to all people.",
    "Version 2.0 of the program is free of charge.",
    "The House of Commons praised their creative work.",
    "This file is part of the source code and its documentation.",
)
