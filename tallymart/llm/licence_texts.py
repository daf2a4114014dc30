"""Default text templates for licence detection."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """Licence text and the label it maps to. ``base`` phrases are also counted per occurrence."""

    label: str
    text: str
    base: bool = False


# Phrases that flag a document wherever they occur in it.
BASE_PHRASES = (
    LicenceTemplate("cc-by", "CC BY", base=True),
    LicenceTemplate("gpl", "General Public License", base=True),
    LicenceTemplate("reserved", "All rights reserved", base=True),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "License as published by the Free Software Foundation, either version 3 of the License, or "
    "(at your option) any later version."
)

# Names of common licences and their standard file header notices.
NOTICES = (
    LicenceTemplate("agpl", "GNU Affero General Public License"),
    LicenceTemplate("agpl", _GNU_NOTICE.format("Affero General Public")),
    LicenceTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenceTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenceTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    LicenceTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenceTemplate("cc0", "CC0 1.0 Universal"),
    LicenceTemplate("gpl", _GNU_NOTICE.format("General Public")),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenceTemplate("lgpl", "GNU Lesser General Public License"),
    LicenceTemplate("lgpl", _GNU_NOTICE.format("Lesser General Public")),
    LicenceTemplate("mit", "the MIT License"),
    LicenceTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenceTemplate(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
