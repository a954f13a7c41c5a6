"""Names, standard notices and operative clauses of common licenses, keyed by SPDX identifier."""

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {0} Public License as published by the Free Software Foundation, either version {1} "
    "of the License, or (at your option) any later version."
)

_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors as is and any express or "
    "implied warranties, including, but not limited to, the implied warranties of merchantability "
    "and fitness for a particular purpose are disclaimed. In no event shall the copyright holder "
    "or contributors be liable for any direct, indirect, incidental, special, exemplary, or "
    "consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the "
    "possibility of such damage."
)


def _build_gnu_templates(
    short_name: str, variant: str, version: str
) -> tuple[str, ...]:
    full_name = f"GNU {variant} Public License, version {version}"
    return f"{short_name} {version}", full_name, _GNU_NOTICE.format(variant, version)


TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _build_gnu_templates("AGPL", "Affero General", "3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    ),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": (
        "CC0 1.0",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ),
    "GPL-2.0": _build_gnu_templates("GPL", "General", "2"),
    "GPL-3.0": _build_gnu_templates("GPL", "General", "3"),
    "ISC": (
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-2.1": _build_gnu_templates("LGPL", "Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_templates("LGPL", "Lesser General", "3"),
    "LicenseRef-Proprietary": ("All rights reserved.",),
    "MIT": (
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "MPL 2.0",
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "The Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
}
