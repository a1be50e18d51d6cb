"""Templates and phrases used to detect licenses."""

from __future__ import annotations

import re
from typing import NamedTuple

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Template(NamedTuple):
    """A passage that identifies the license `label`. Matching ignores case and punctuation."""

    label: str
    text: str


def split_into_templates(
    label: str, text: str, window_size: int = 32
) -> list[Template]:
    """Split a license text of any length into templates of `window_size` words that overlap by half.

    Any excerpt of 1.5 times the window size contains a complete template. A text shorter than the window
    produces a single template.
    """
    words = _WORD.findall(text)
    last_start = max(len(words) - window_size, 0)
    starts = [*range(0, last_start, max(window_size // 2, 1)), last_start]
    return list(
        dict.fromkeys(
            Template(label, " ".join(words[start : start + window_size]))
            for start in starts
        )
    )


# License names that assign a label wherever they match word for word.
PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Common short notices for each label, plus distinctive sentences from the license text or its standard header.
_PASSAGES = {
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache",
        "www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "BSD License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "cc-by": [
        "CC BY 2.0",
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Commons Attribution 4.0",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ],
    "cc0": ["CC0 1.0", "creativecommons.org/publicdomain/zero"],
    "gpl": [
        "under the GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "the terms of the GNU General Public License",
    ],
    "isc": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "mpl": [
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
TEMPLATES = tuple(
    Template(label, text) for label, texts in _PASSAGES.items() for text in texts
)
