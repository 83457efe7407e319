"""Templates for common licenses: the officially published notices and their usual one-line forms."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """A license notice template. A match must contain the ``required`` words, which rule out similar licenses."""

    license: str
    terms: str
    text: str
    required: str = ""


# Maps an SPDX ID to the license's terms and the names used in one-line notices.
_LICENSE_NAMES = {
    "MIT": (PERMISSIVE, ["MIT License"]),
    "ISC": (PERMISSIVE, ["ISC License"]),
    "Apache-2.0": (PERMISSIVE, ["Apache License, Version 2.0", "Apache 2.0 License"]),
    "BSD-2-Clause": (PERMISSIVE, ["BSD 2-Clause License"]),
    "BSD-3-Clause": (PERMISSIVE, ["BSD 3-Clause License"]),
    "MPL-2.0": (COPYLEFT, ["Mozilla Public License, Version 2.0"]),
    "GPL-2.0": (COPYLEFT, ["GNU General Public License, version 2"]),
    "GPL-3.0": (COPYLEFT, ["GNU General Public License, version 3"]),
    "LGPL-3.0": (COPYLEFT, ["GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": (COPYLEFT, ["GNU Affero General Public License, version 3"]),
}
# Maps a Creative Commons license code to its terms and full name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": (PERMISSIVE, "Attribution"),
    "BY-SA": (COPYLEFT, "Attribution-ShareAlike"),
    "BY-ND": (RESTRICTED, "Attribution-NoDerivatives"),
    "BY-NC": (RESTRICTED, "Attribution-NonCommercial"),
    "BY-NC-SA": (RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
}
# Maps a GNU license's SPDX ID to the prefix before "General Public License" and the version.
_GNU_VARIANTS = {
    "GPL-2.0": ("GNU", 2),
    "GPL-3.0": ("GNU", 3),
    "LGPL-3.0": ("GNU Lesser", 3),
    "AGPL-3.0": ("GNU Affero", 3),
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_MPL_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at"
)
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

LICENSE_TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, _MIT_GRANT),
    LicenseTemplate("ISC", PERMISSIVE, _ISC_GRANT),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE_NOTICE, "Apache 2"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}",
        "endorse promote",
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MPL_NOTICE, "Mozilla 2"),
    LicenseTemplate("Unlicense", PERMISSIVE, _UNLICENSE_NOTICE, "unencumbered"),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved."),
    *(
        LicenseTemplate(
            spdx, COPYLEFT, _GNU_NOTICE.format(family, version), f"{family} {version}"
        )
        for spdx, (family, version) in _GNU_VARIANTS.items()
    ),
    *(
        LicenseTemplate(
            spdx,
            terms,
            f"under the {name}",
            name.lower().replace("version", "").replace(".0", ""),
        )
        for spdx, (terms, names) in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx, terms, f"SPDX-License-Identifier: {spdx}", spdx)
        for spdx, (terms, _) in _LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", terms, name, name)
        for code, (terms, full_name) in _CREATIVE_COMMONS_VARIANTS.items()
        for name in (f"CC {code} 4.0", f"Creative Commons {full_name} 4.0")
    ),
)
