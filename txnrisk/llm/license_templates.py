"""Text templates matched by the licence scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence label and its template text. Phrases in braces must match word for word."""

    label: str
    wording: str


# Phrases that match anywhere in a document, regardless of context.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "{CC BY}"),
    LicenseTemplate("gpl", "{General Public License}"),
    LicenseTemplate("reserved", "{All rights reserved}"),
)

# Standard notices and opening sentences of common licences, with labels based on SPDX identifiers.
NOTICES = (
    LicenseTemplate("agpl", "{GNU Affero General Public License}"),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by-4.0", "{Creative Commons Attribution 4.0} International License"
    ),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0-1.0", "{CC0 1.0} Universal"),
    LicenseTemplate("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    LicenseTemplate("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("mit", "under the {MIT License}"),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
