"""Default templates for the license scan: short notices, standard headers, opening terms and full texts."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.reshape import literal_table

# Maps each SPDX identifier to the license names used in notices.
NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "CC-BY-4.0": (
        "the Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "the Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-ND-4.0": (
        "the Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "the Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("the CC0 1.0 Universal Public Domain Dedication", "CC0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "MPL 2.0"),
    "Unlicense": ("the Unlicense",),
}
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

# Excerpts from the published license texts.
LICENSE_SNIPPETS = (
    ("AGPL-3.0", GNU_HEADER.format("Affero General", 3)),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("BSD-2-Clause", BSD_TERMS),
    (
        "BSD-3-Clause",
        f"{BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    ("GPL-2.0", GNU_HEADER.format("General", 2)),
    ("GPL-3.0", GNU_HEADER.format("General", 3)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General", 2.1)),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General", 3)),
    ("LicenseRef-Proprietary", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# "All rights reserved" often precedes a license grant, so it only applies when no other license matches.
FALLBACK_LICENSE = "LicenseRef-Proprietary"
# Every template above contains one of these keywords (case-insensitive).
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "released under",
    "public domain",
)


def load_license_texts() -> dict[str, str]:
    """Load the full license texts from ``license_texts``, keyed by SPDX identifier."""
    paths = files("tenorline.llm").joinpath("license_texts").iterdir()
    return {
        path.name.removesuffix(".txt"): path.read_text(encoding="utf-8")
        for path in paths
    }


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the default templates as ``license`` and ``text`` columns, with several rows per license."""
    notices = [
        (spdx, notice.format(name))
        for spdx, names in NAMES.items()
        for name in names
        for notice in NOTICE_TEMPLATES
    ]
    tags = [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES]
    return literal_table(
        spark, [*notices, *tags, *LICENSE_SNIPPETS], "license string, text string"
    )
