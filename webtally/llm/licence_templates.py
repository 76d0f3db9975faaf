"""Text templates for well-known licences and licence notices, labelled by SPDX identifier."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenceTemplate(NamedTuple):
    """One text variant of a licence. `terms` is the licence category: permissive, copyleft or restricted."""

    licence: str
    terms: str
    text: str


# Maps each SPDX identifier to its licence category, followed by the names used for it in notices.
_LICENCE_NAMES = {
    "MIT": (PERMISSIVE, "the MIT License"),
    "ISC": (PERMISSIVE, "the ISC License"),
    "BSD-2-Clause": (PERMISSIVE, "the BSD 2-Clause License"),
    "BSD-3-Clause": (PERMISSIVE, "the BSD 3-Clause License"),
    "Apache-2.0": (
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": (COPYLEFT, "the Mozilla Public License, version 2.0"),
    "GPL-2.0": (
        COPYLEFT,
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    "GPL-3.0": (
        COPYLEFT,
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "LGPL-2.1": (COPYLEFT, "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (COPYLEFT, "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": (COPYLEFT, "the GNU Affero General Public License, version 3"),
    "CC0-1.0": (PERMISSIVE, "CC0 1.0", "a Creative Commons Zero 1.0 Universal License"),
    "CC-BY-4.0": (PERMISSIVE, "CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        RESTRICTED,
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        RESTRICTED,
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version."""

# Grant clauses for short licences and standard file headers for long ones.
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
}


def _build_template_texts(licence: str, names: list[str]) -> list[str]:
    notices = [
        f"{prefix} {name}"
        for name in names
        for prefix in ("Licensed under", "Licensed under the terms of")
    ]
    return [
        *notices,
        f"SPDX-License-Identifier: {licence}",
        *([_GRANTS[licence]] if licence in _GRANTS else []),
    ]


TEMPLATES = (
    *(
        LicenceTemplate(name, terms, text)
        for name, (terms, *aliases) in _LICENCE_NAMES.items()
        for text in _build_template_texts(name, aliases)
    ),
    LicenceTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenceTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    ),
)
