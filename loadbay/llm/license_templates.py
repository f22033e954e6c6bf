"""Phrases and standard notices used to detect license declarations in documents."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a license `label`.

    A `base` phrase must match word for word. Other templates allow fuzzy matches, but their `key_words` are
    required because they distinguish the notice from those of other licenses.
    """

    label: str
    text: str
    key_words: str = ""
    base: bool = False


BASE_PHRASES = (
    Template("mit", "MIT License", base=True),
    Template("apache", "Apache License", base=True),
    Template("gpl", "General Public License", base=True),
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {} Public
    License as published by the Free Software Foundation"""
_GNU_LICENSES = {
    "gpl": "GNU General",
    "lgpl": "GNU Lesser General",
    "agpl": "GNU Affero General",
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Each license's official notice or opening text.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        "Mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    *(
        Template(label, _GNU_NOTICE.format(name), name)
        for label, name in _GNU_LICENSES.items()
    ),
    *(
        Template(f"cc-{code.lower()}", text, text)
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ),
    Template("cc0", "CC0 1.0 Universal", "CC0"),
    Template("proprietary", "All rights reserved."),
    *(
        Template(name.lower(), f"SPDX-License-Identifier: {name}", name)
        for name in (
            "MIT",
            "Apache",
            "BSD",
            "ISC",
            "MPL",
            "Unlicense",
            "GPL",
            "LGPL",
            "AGPL",
            "CC0",
        )
    ),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
