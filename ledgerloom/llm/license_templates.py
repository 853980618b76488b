"""Default notice templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a license notice. Labels in a `family` have near-identical wording, so only the best match counts."""

    label: str
    family: str
    text: str


# Phrases that determine a label whenever their words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard short notices for common licenses, and the opening sentences of their full texts.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("apache-2", "apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("apache-2", "apache", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "gpl-2", "gnu", "licensed under the GNU General Public License, version 2"
    ),
    LicenseTemplate(
        "gpl-3", "gnu", "licensed under the GNU General Public License, version 3"
    ),
    *(
        LicenseTemplate(
            label,
            "gnu",
            f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by"
            f" the Free Software Foundation, either version {version} of the License",
        )
        for label, name, version in (
            ("gpl-2", "General", "2"),
            ("gpl-3", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3", "Lesser General", "3"),
            ("agpl-3", "Affero General", "3"),
        )
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("cc-by", "cc", "Licensed under CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "cc", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate("cc-by-nd", "cc", "Licensed under CC BY-ND 4.0"),
    LicenseTemplate("cc-by-nc", "cc", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate(
        "cc-by",
        "cc",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-sa",
        "cc",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-nd",
        "cc",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "cc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
