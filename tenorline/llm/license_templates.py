"""Standard notice templates for common licenses, paired with their SPDX identifiers."""

_TEXT_NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("GPL-2.0-only", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-or-later", "GNU General Public License, version 2 or later"),
    ("GPL-3.0-or-later", "GNU General Public License, version 3 or later"),
    (
        "GPL-2.0-or-later",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version",
    ),
    (
        "GPL-3.0-or-later",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version",
    ),
    (
        "LGPL-2.1-or-later",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version",
    ),
    (
        "LGPL-3.0-or-later",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version",
    ),
    (
        "AGPL-3.0-or-later",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
_SPDX_NOTICES = tuple(
    (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id in dict(_TEXT_NOTICES)
    if "LicenseRef" not in spdx_id
)

NOTICES = _SPDX_NOTICES + _TEXT_NOTICES
