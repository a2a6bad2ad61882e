"""Catalogue of licence sentence patterns and the rules that map sentence sequences to licences."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Ordered from least to most restrictive. A document gets the strictest category among its licences.
CATEGORIES = (PERMISSIVE, COPYLEFT, RESTRICTED)

# A sentence containing a keyword counts as legal text even if no pattern below matches it.
KEYWORDS = (
    "licen[cs]|copyright|©|rights reserved|permission|redistribut|warrant|public domain"
    "|creative commons|gpl|cc by|cc0|acknowledg|misrepresent|source distribution"
)

_GRANT_PATTERN = (
    "(?:under|subject to|governed by|license(?: is)?)(?: the terms of)?(?: the| an?)?"
)

# A sentence containing a hint counts as legal text only if a pattern matches it, which avoids false
# positives such as "under MIT professors". Every pattern below implies a keyword or a hint.
HINTS = f"{_GRANT_PATTERN} (?:mit|apache|mpl|(?:[23] clause |simplified |new |modified )?bsd)|cc attribution"


class LicenseRule(NamedTuple):
    """An ordered sequence of sentence IDs that identifies a licence. ``?`` marks an optional ID."""

    license: str
    category: str
    sentences: str


def _build_grant_pattern(name_pattern: str, spdx_tag: str) -> str:
    """Build a regex that matches a licence grant by licence name or SPDX tag."""
    # Start the match at the tag itself, since one line may list several tags.
    spdx_pattern = (
        rf"\b(?={spdx_tag})(?<=spdx license identifier .{{0,80}})(?:{spdx_tag})"
    )
    return rf"(?:{_GRANT_PATTERN} (?:{name_pattern})|{spdx_pattern})\b"


def _build_gnu_pattern(title_prefix: str, short_name: str, version: str) -> str:
    name_pattern = f"(?:gnu )?(?:{title_prefix}general public license(?: {short_name})?|{short_name})"
    publisher_pattern = "(?: as published by the free software foundation)?"
    version_pattern = (
        rf"{publisher_pattern}(?: either)?(?: version| ?v)? ?{version}"
        if version
        else ""
    )
    return _build_grant_pattern(
        name_pattern + version_pattern, f"{short_name} {version}".strip()
    )


def _build_creative_commons_pattern(short_name: str, long_name: str) -> str:
    return _build_grant_pattern(
        f"cc {short_name}|creative commons (?:{long_name}|{short_name})",
        f"cc {short_name}",
    )


# Patterns match normalised sentences: lowercase, with each run of punctuation replaced by a space.
# The wording comes from the public licence texts and their standard notices.
SENTENCE_PATTERNS = {
    "copyright": r"(?:copyright|©)(?: c| ©)? [0-9]{4}",
    "all_rights_reserved": "all rights reserved",
    "mit_name": _build_grant_pattern("mit(?: style)? license|mit$", "mit"),
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_name": _build_grant_pattern("isc license", "isc"),
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "as_is": "software is provided (?:by .{1,80} )?as is .{0,80}warrant",
    "bsd_2_name": _build_grant_pattern(
        "bsd 2 clause|2 clause bsd|simplified bsd", "bsd 2 clause"
    ),
    "bsd_3_name": _build_grant_pattern(
        "bsd 3 clause|3 clause bsd|(?:new|modified) bsd", "bsd 3 clause"
    ),
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "advertising materials mentioning .{1,80} the following acknowledge?ment",
    "bsd_endorsement": "to endorse or promote products derived from .{1,80} permission",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked .{1,40} misrepresented",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "apache_2_name": _build_grant_pattern(
        "apache(?: software)?(?: license)?(?: version| v)? ?2", "apache 2"
    ),
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "boost_name": _build_grant_pattern("boost software license", "bsl 1"),
    "mpl_2_name": _build_grant_pattern(
        "(?:mozilla public license|mpl)(?: version| v)? ?2", "mpl 2"
    ),
    "epl_name": _build_grant_pattern("eclipse public license", "epl"),
    "agpl_3_name": _build_gnu_pattern("affero ", "agpl", "3"),
    "lgpl_3_name": _build_gnu_pattern("lesser ", "lgpl", "3"),
    "lgpl_2_name": _build_gnu_pattern("lesser ", "lgpl", "2 1"),
    "gpl_3_name": _build_gnu_pattern("", "gpl", "3"),
    "gpl_2_name": _build_gnu_pattern("", "gpl", "2"),
    "gpl_name": _build_gnu_pattern("", "gpl", ""),
    "or_later": r"\bor(?: at your option)?(?: any)? later(?<=(?:license|gpl).{0,120})",
    "cc_by_nc_nd_name": _build_creative_commons_pattern(
        "by nc nd", "attribution non ?commercial no ?deriv[a-z]*"
    ),
    "cc_by_nc_sa_name": _build_creative_commons_pattern(
        "by nc sa", "attribution non ?commercial share ?alike"
    ),
    "cc_by_nc_name": _build_creative_commons_pattern(
        "by nc", "attribution non ?commercial"
    ),
    "cc_by_nd_name": _build_creative_commons_pattern(
        "by nd", "attribution no ?deriv[a-z]*"
    ),
    "cc_by_sa_name": _build_creative_commons_pattern(
        "by sa", "attribution share ?alike"
    ),
    "cc_by_name": _build_creative_commons_pattern("by", "attribution"),
    "cc_version_4": r"(?<=cc|creative commons) (?:by|attribution)[a-z ]{0,40} 4 0\b",
    "cc_version_3": r"(?<=cc|creative commons) (?:by|attribution)[a-z ]{0,40} 3 0\b",
    "cc0_name": _build_grant_pattern("cc0|creative commons (?:zero|cc0)", "cc0"),
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "public_domain": "(?:released into|dedicated to|placed in|is in) the public domain",
}

_BSD_CLAUSES = "bsd_grant bsd_source bsd_binary"
_GNU_LICENSES = {
    "AGPL-3.0": "agpl_3",
    "LGPL-3.0": "lgpl_3",
    "LGPL-2.1": "lgpl_2",
    "GPL-3.0": "gpl_3",
    "GPL-2.0": "gpl_2",
}
_CREATIVE_COMMONS_CATEGORIES = {
    "CC-BY-NC-ND": RESTRICTED,
    "CC-BY-NC-SA": RESTRICTED,
    "CC-BY-NC": RESTRICTED,
    "CC-BY-ND": RESTRICTED,
    "CC-BY-SA": COPYLEFT,
    "CC-BY": PERMISSIVE,
}

# Rules are applied in order, and each consumes the sentences it matches. A longer licence must
# therefore precede any licence it contains. The "all rights reserved" in a BSD notice header is
# consumed before the last rule could classify it as restricted.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, f"{_BSD_CLAUSES} bsd_endorsement as_is?"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{_BSD_CLAUSES} as_is"),
    LicenseRule("BSD-3-Clause", PERMISSIVE, "bsd_3_name"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_2_name"),
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_notice as_is?"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_grant as_is"),
    LicenseRule("MIT", PERMISSIVE, "mit_name"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant as_is"),
    LicenseRule("ISC", PERMISSIVE, "isc_name"),
    LicenseRule(
        "Zlib", PERMISSIVE, "as_is? zlib_grant zlib_origin zlib_altered zlib_notice"
    ),
    LicenseRule(
        "Apache-2.0", PERMISSIVE, "apache_2_name apache_compliance? apache_copy?"
    ),
    LicenseRule("BSL-1.0", PERMISSIVE, "boost_name"),
    LicenseRule("MPL-2.0", COPYLEFT, "mpl_2_name"),
    LicenseRule("EPL", COPYLEFT, "epl_name"),
    *(
        LicenseRule(name + suffix, COPYLEFT, f"{id_prefix}_name{extra_ids}")
        for name, id_prefix in _GNU_LICENSES.items()
        for suffix, extra_ids in (("-or-later", " or_later"), ("-only", ""))
    ),
    LicenseRule("GPL", COPYLEFT, "gpl_name"),
    *(
        LicenseRule(
            name + suffix, category, f"{name.lower().replace('-', '_')}_name{extra_ids}"
        )
        for name, category in _CREATIVE_COMMONS_CATEGORIES.items()
        for suffix, extra_ids in (
            ("-4.0", " cc_version_4"),
            ("-3.0", " cc_version_3"),
            ("", ""),
        )
    ),
    LicenseRule("CC0-1.0", PERMISSIVE, "cc0_name"),
    LicenseRule("Unlicense", PERMISSIVE, "unlicense_grant public_domain"),
    LicenseRule("Public-Domain", PERMISSIVE, "public_domain"),
    LicenseRule("All-Rights-Reserved", RESTRICTED, "all_rights_reserved"),
)
