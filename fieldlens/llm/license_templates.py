"""License notice templates used by the license scanner."""

from __future__ import annotations

import re
from dataclasses import dataclass

# A word is a run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """The standard notice text for the license ``label``, with key phrases enclosed in braces."""

    label: str
    wording: str

    def words(self) -> list[dict]:
        """Return each ``word`` with its ``offset`` from the first keyword and a ``key`` flag."""
        parts = re.split("[{}]", self.wording.encode().lower().decode())
        tokens = [
            (w, i % 2 == 1)
            for i, part in enumerate(parts)
            for w in re.findall(WORD_PATTERN, part)
        ]
        first_key_pos = next(
            (pos for pos, (_, is_key) in enumerate(tokens) if is_key), None
        )
        if first_key_pos is None:
            raise ValueError(f"the template for {self.label} has no key phrase")
        return [
            {"word": word, "offset": pos - first_key_pos, "key": is_key}
            for pos, (word, is_key) in enumerate(tokens)
        ]


# Short phrases that explicitly name a license.
PHRASES = (
    Template("mit", "{under the MIT License}"),
    Template("apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc", "{CC BY-NC}"),
)

# Sentences from the standard notices of public licenses, and their SPDX tags.
NOTICES = (
    Template("agpl", "under the terms of the {GNU Affero General Public License}"),
    Template("all-rights-reserved", "{All rights reserved}"),
    Template("apache-2", "http://www.{apache.org/licenses/LICENSE-2.0}"),
    Template("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification",
    ),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template("cc-by", "under {CC BY 4.0}"),
    Template("cc-by", "{Creative Commons Attribution 4.0} International License"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial} 4.0"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike} 4.0"),
    Template("cc0", "{CC0 1.0} Universal"),
    Template(
        "gpl",
        "under the terms of the {GNU General Public License} as published by the {Free Software}",
    ),
    Template("gpl-2", "licensed under the {GNU General Public License, version 2}"),
    Template("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    Template("gpl-3", "licensed under the {GNU General Public License, version 3}"),
    Template("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    Template(
        "isc",
        "distribute this software {for any purpose with or without fee} is hereby",
    ),
    Template("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    Template(
        "mit", "{Permission is hereby granted, free of charge}, to any person obtaining"
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template("mpl", "of the {Mozilla Public License}"),
    Template(
        "unlicense",
        "{free and unencumbered software} released into the {public domain}",
    ),
)

TEMPLATES = PHRASES + NOTICES
