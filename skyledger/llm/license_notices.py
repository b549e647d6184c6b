"""Common notice texts for public licenses, with their SPDX identifiers."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class Notice(NamedTuple):
    """One variant of a license notice. Licenses whose notices differ by only a word or two share a ``family``."""

    license: str
    family: str
    terms: str
    text: str


def _build_gnu_notices(spdx_id: str, name: str, version: str) -> list[Notice]:
    texts = (
        f"licensed under the GNU {name}, version {version}",
        f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
        f"Software Foundation, either version {version} of the License, or (at your option) any later version",
    )
    return [Notice(spdx_id, "GPL", COPYLEFT, text) for text in texts]


def _build_creative_commons_notices(code: str, name: str, terms: str) -> list[Notice]:
    return [
        Notice(f"CC-{code}-{version}", "CC", terms, text)
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ]


_MIT = (
    "under the MIT License",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_THIRD_CLAUSE = (
    "nor the names of its contributors may be used to endorse or promote products derived from this software without "
    "specific prior written permission"
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies"
)

NOTICES = (
    *(Notice("MIT", "MIT", PERMISSIVE, text) for text in _MIT),
    Notice("Apache-2.0", "Apache", PERMISSIVE, "under the Apache License, Version 2.0"),
    Notice("BSD-2-Clause", "BSD-2", PERMISSIVE, _BSD),
    Notice("BSD-3-Clause", "BSD-3", PERMISSIVE, _BSD_THIRD_CLAUSE),
    Notice("ISC", "ISC", PERMISSIVE, _ISC),
    Notice(
        "Unlicense",
        "Unlicense",
        PERMISSIVE,
        "free and unencumbered software released into the public domain",
    ),
    Notice(
        "MPL-2.0",
        "MPL",
        COPYLEFT,
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *_build_gnu_notices("GPL-2.0", "General Public License", "2"),
    *_build_gnu_notices("GPL-3.0", "General Public License", "3"),
    *_build_gnu_notices("LGPL-3.0", "Lesser General Public License", "3"),
    *_build_gnu_notices("AGPL-3.0", "Affero General Public License", "3"),
    Notice("CC0-1.0", "CC", PERMISSIVE, "CC0 1.0 Universal"),
    *_build_creative_commons_notices("BY", "Attribution", PERMISSIVE),
    *_build_creative_commons_notices("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    *_build_creative_commons_notices("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    *_build_creative_commons_notices("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    *_build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED
    ),
    *_build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED
    ),
    Notice(
        "LicenseRef-All-Rights-Reserved", "Reserved", RESTRICTED, "All rights reserved"
    ),
)
