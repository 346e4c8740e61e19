"""Text templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies the licence `label`. `key_phrases` must match word for word and default to the full text."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Licences mentioned by name.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Short forms, standard notices and opening sentences of common licences.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public",),
    ),
    LicenseTemplate("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc-nd", "CC BY-NC-ND"),
    LicenseTemplate(
        "cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("cc-by-nc-sa", "CC BY-NC-SA"),
    LicenseTemplate(
        "cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("Eclipse Public License",),
    ),
    LicenseTemplate(
        "gfdl",
        "under the terms of the GNU Free Documentation License",
        ("Free Documentation License",),
    ),
    LicenseTemplate("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public",),
    ),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate("mpl-2.0", "SPDX-License-Identifier: MPL-2.0"),
    LicenseTemplate("rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
