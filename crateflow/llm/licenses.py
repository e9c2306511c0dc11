"""Names and wordings of common licenses."""

#: Notices: how a text says which license it is under. {} is the license's name.
NOTICE_FORMS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "This file is licensed under {}.",
    "This software is released under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

#: SPDX identifiers, with the names that notices use.
LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "the MIT license (MIT)", "MIT"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"),
    "0BSD": ("the Zero-Clause BSD License", "0BSD"),
    "ISC": ("the ISC License", "ISC"),
    "Zlib": ("the zlib License", "Zlib"),
    "BSL-1.0": ("the Boost Software License, Version 1.0", "the Boost Software License 1.0", "BSL-1.0"),
    "Unlicense": ("the Unlicense", "Unlicense"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"),
    "EPL-2.0": ("the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0", "EPL-2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2", "the GPLv2", "GPL v2", "GPL-2.0-only", "GPL-2.0-or-later"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3", "the GPLv3", "GPL v3", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the LGPLv2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "CC0-1.0": ("CC0 1.0", "the Creative Commons Zero 1.0 Universal dedication", "CC0", "CC0-1.0"),
    "CC-BY-3.0": ("CC BY 3.0", "a Creative Commons Attribution 3.0 Unported License", "CC-BY-3.0"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    "CC-BY-SA-3.0": ("CC BY-SA 3.0", "a Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License", "CC-BY-ND-4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC-BY-NC-SA-4.0"),
}

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

#: Longer wordings that files carry.
LICENSE_TEXTS = {
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (_BSD_START,),
    "BSD-3-Clause": (
        _BSD_START + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
