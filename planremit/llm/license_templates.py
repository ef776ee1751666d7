"""Standard notice texts for common licenses, paired with their SPDX identifiers."""

from __future__ import annotations

_GNU = {
    "AGPL": ("Affero General Public License", ("3",)),
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# License titles as they appear after "licensed under", "released under" or "distributed under".
_TITLES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0"),
    ("ISC", "the ISC License"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0 International License")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(
        (f"{code}-{float(version)}", f"the GNU {name}, version {version}")
        for code, (name, versions) in _GNU.items()
        for version in versions
    ),
]

_NOTICES = (
    *(
        (license_id, f"{verb} under {title}")
        for license_id, title in _TITLES
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *(
        (
            f"{code}-{float(version)}",
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {name} as published by the Free Software Foundation, either version {version} of "
            "the License, or (at your option) any later version.",
        )
        for code, (name, versions) in _GNU.items()
        for version in versions
    ),
    ("BSD-2-Clause", _BSD),
    (
        "BSD-3-Clause",
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Source files often declare their license with only an SPDX tag.
TEMPLATES: tuple[tuple[str, str], ...] = (
    *_NOTICES,
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in sorted(dict(_NOTICES))
        if not license_id.startswith("LicenseRef-")
    ),
)
