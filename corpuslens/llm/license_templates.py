"""Text templates for the license scan, each labelled with the license it identifies."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license name or notice of at least two words. Short templates must match word for word.

    Attributes:
        is_base: Whether its matches are always counted and labelled, even if others overlap them.
    """

    label: str
    text: str
    is_base: bool = False


BASE_PHRASES = (
    Template("mit", "MIT License", is_base=True),
    Template("apache", "Apache License", is_base=True),
    Template("gpl", "General Public License", is_base=True),
)

# Common names and abbreviations of other licenses.
NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc-sa", "CC BY-NC-SA"),
    Template("cc-by-nc-nd", "CC BY-NC-ND"),
    Template("all-rights-reserved", "All rights reserved"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_CC_NOTICE = (
    "This work is licensed under a Creative Commons {} 4.0 International License."
)

# Standard grants and notices, as published by the license stewards for inclusion in a work.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template("gpl", _GNU_NOTICE.format("General Public License")),
    Template("lgpl", _GNU_NOTICE.format("Lesser General Public License")),
    Template("agpl", _GNU_NOTICE.format("Affero General Public License")),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc-by", _CC_NOTICE.format("Attribution")),
    Template("cc-by-sa", _CC_NOTICE.format("Attribution-ShareAlike")),
    Template("cc-by-nd", _CC_NOTICE.format("Attribution-NoDerivatives")),
    Template("cc-by-nc", _CC_NOTICE.format("Attribution-NonCommercial")),
    Template("cc-by-nc-sa", _CC_NOTICE.format("Attribution-NonCommercial-ShareAlike")),
    Template(
        "cc-by-nc-nd", _CC_NOTICE.format("Attribution-NonCommercial-NoDerivatives")
    ),
)

TEMPLATES = BASE_PHRASES + NAMES + NOTICES
