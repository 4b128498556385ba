"""Common license notice templates and phrases used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class NoticeTemplate(NamedTuple):
    """A license notice template.

    Templates in a `family` have similar wording, so only the best match's label is assigned.
    """

    label: str
    family: str
    wording: str


# Phrases that unambiguously identify a license, mapped to its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# One-line license declarations and the opening text of standard license notices.
NOTICES = (
    NoticeTemplate("mit", "mit", "Released under the MIT License"),
    NoticeTemplate("mit", "mit", "Licensed under the MIT License"),
    NoticeTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
    ),
    NoticeTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    NoticeTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    NoticeTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    NoticeTemplate(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    NoticeTemplate(
        "gpl-2", "gnu", "Licensed under the GNU General Public License, version 2"
    ),
    NoticeTemplate(
        "gpl-3", "gnu", "Licensed under the GNU General Public License, version 3"
    ),
    *(
        NoticeTemplate(
            label,
            "gnu",
            f"You can redistribute it and/or modify it under the terms of the GNU {name} Public"
            f" License as published by the Free Software Foundation, either version {version}",
        )
        for label, name, version in (
            ("gpl-2", "General", "2"),
            ("gpl-3", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3", "Lesser General", "3"),
            ("agpl-3", "Affero General", "3"),
        )
    ),
    *(
        NoticeTemplate(f"cc-{terms.lower()}", "creative-commons", wording)
        for terms, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
        )
        for wording in (
            f"Licensed under CC {terms} 4.0",
            f"Licensed under a Creative Commons {name} 4.0 International License",
        )
    ),
    NoticeTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    NoticeTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
