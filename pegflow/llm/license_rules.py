"""License detection rules: sentence patterns from public license texts and notices, and their expected order.

Patterns match normalized sentences: lowercased, "licence" spelled "license", other characters collapsed to one space.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)


@dataclass(frozen=True)
class SentencePattern:
    """A named sentence regex. ``cue`` is a lowercase word fragment present in every match, used as a fast prefilter."""

    name: str
    cue: str
    pattern: str


@dataclass(frozen=True)
class LicenseRule:
    """Identifies a license when ``sentences`` occur in order, at most ``max_gap`` sentences apart."""

    license: str
    category: str
    sentences: tuple[str, ...]
    max_gap: int = 3


def _make_license_notice(name: str, license_pattern: str) -> SentencePattern:
    """Build a pattern for notices such as "licensed under ...", excluding negated forms."""
    verbs = "licensed|released|distributed|published|available|provided|modify it"
    prefix = "(?:the terms (?:and conditions )?of )?(?:the |an? )?"
    return SentencePattern(
        name,
        "under",
        f"(?<!not )(?<!longer )(?:{verbs}) under {prefix}(?:{license_pattern})",
    )


_GNU_VERSION_PATTERN = (
    "(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_CREATIVE_COMMONS_PATTERN = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_SA = " (?:sa|share ?alike)"
_GPL_PATTERN = "(?:gnu )?(?:general public license|gpl)"

SENTENCES = (
    _make_license_notice("mit", "mit license"),
    _make_license_notice(
        "apache_2", "apache(?: software)?(?: license)? (?:version |v ?)?2(?: 0)?"
    ),
    _make_license_notice("bsd_2", "bsd 2 clause|2 clause bsd|simplified bsd"),
    _make_license_notice("bsd_3", "bsd 3 clause|3 clause bsd|new bsd"),
    _make_license_notice("isc", "isc license"),
    _make_license_notice("gpl_2", f"{_GPL_PATTERN}{_GNU_VERSION_PATTERN}2"),
    _make_license_notice("gpl_3", f"{_GPL_PATTERN}{_GNU_VERSION_PATTERN}3"),
    _make_license_notice("gpl", f"{_GPL_PATTERN}(?!{_GNU_VERSION_PATTERN}[23])"),
    _make_license_notice(
        "lgpl_2_1",
        f"(?:gnu )?(?:lesser general public license|lgpl){_GNU_VERSION_PATTERN}2 1",
    ),
    _make_license_notice(
        "lgpl_3",
        f"(?:gnu )?(?:lesser general public license|lgpl){_GNU_VERSION_PATTERN}3",
    ),
    _make_license_notice(
        "agpl_3",
        f"(?:gnu )?(?:affero general public license|agpl){_GNU_VERSION_PATTERN}3",
    ),
    _make_license_notice("cc0", "cc0|creative commons zero"),
    _make_license_notice("cc_by_4", f"{_CREATIVE_COMMONS_PATTERN} 4 0"),
    _make_license_notice("cc_by_sa_4", f"{_CREATIVE_COMMONS_PATTERN}{_SA} 4 0"),
    _make_license_notice("cc_by_nd_4", f"{_CREATIVE_COMMONS_PATTERN}{_ND} 4 0"),
    _make_license_notice("cc_by_nc_4", f"{_CREATIVE_COMMONS_PATTERN}{_NC} 4 0"),
    _make_license_notice("cc_by_nc_sa_4", f"{_CREATIVE_COMMONS_PATTERN}{_NC}{_SA} 4 0"),
    _make_license_notice("cc_by_nc_nd_4", f"{_CREATIVE_COMMONS_PATTERN}{_NC}{_ND} 4 0"),
    SentencePattern(
        "mpl_2",
        "mozilla",
        "(?:terms of|under) the mozilla public license (?:version |v ?)?2 0",
    ),
    SentencePattern(
        "or_later",
        "later",
        "or (?:at your option )?any later version|(?<=[0-9] )or later",
    ),
    SentencePattern(
        "mit_grant",
        "permi",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    SentencePattern(
        "mit_condition",
        "permi",
        "copyright notice and this permission notice shall be included in all",
    ),
    SentencePattern(
        "isc_grant",
        "permi",
        "permission to use copy modify and(?: or)? distribute this software for any",
    ),
    SentencePattern(
        "bsd_grant",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    SentencePattern(
        "bsd_source", "redistribution", "redistributions of source code must retain"
    ),
    SentencePattern(
        "bsd_binary", "redistribution", "redistributions in binary form must reproduce"
    ),
    SentencePattern(
        "no_endorsement",
        "software",
        "be used to endorse or promote products derived from this software",
    ),
    SentencePattern(
        "as_is",
        "software",
        "(?:the|this) software is provided (?:by(?: [a-z]+){1,8} )?as is",
    ),
    SentencePattern(
        "unencumbered",
        "software",
        "free and unencumbered software released into the public domain",
    ),
    SentencePattern(
        "anyone_is_free",
        "software",
        "anyone is free to copy modify publish use compile sell or distribute",
    ),
    SentencePattern(
        "rights_reserved", "reserved", "(?<!not )all rights (?:are )?reserved"
    ),
    SentencePattern("rights_reserved", "vorbehalten", "alle rechte vorbehalten"),
    SentencePattern("rights_reserved", "droits", "tous droits réservés"),
    SentencePattern("rights_reserved", "derechos", "todos los derechos reservados"),
)

_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")

# A rule consumes the sentences it matches, so longer rules must precede the shorter rules they contain.
RULES = (
    LicenseRule(
        "BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "no_endorsement", "as_is")
    ),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_CLAUSES, "as_is")),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_condition", "as_is")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is"), max_gap=0),
    LicenseRule("ISC", "permissive", ("isc_grant", "as_is")),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "anyone_is_free")),
    LicenseRule("GPL-2.0-or-later", "copyleft", ("gpl_2", "or_later"), max_gap=0),
    LicenseRule("GPL-3.0-or-later", "copyleft", ("gpl_3", "or_later"), max_gap=0),
    LicenseRule("LGPL-2.1-or-later", "copyleft", ("lgpl_2_1", "or_later"), max_gap=0),
    LicenseRule("LGPL-3.0-or-later", "copyleft", ("lgpl_3", "or_later"), max_gap=0),
    LicenseRule("AGPL-3.0-or-later", "copyleft", ("agpl_3", "or_later"), max_gap=0),
    LicenseRule("GPL-2.0-only", "copyleft", ("gpl_2",)),
    LicenseRule("GPL-3.0-only", "copyleft", ("gpl_3",)),
    LicenseRule("GPL-1.0-or-later", "copyleft", ("gpl",)),
    LicenseRule("LGPL-2.1-only", "copyleft", ("lgpl_2_1",)),
    LicenseRule("LGPL-3.0-only", "copyleft", ("lgpl_3",)),
    LicenseRule("AGPL-3.0-only", "copyleft", ("agpl_3",)),
    LicenseRule("MPL-2.0", "copyleft", ("mpl_2",)),
    LicenseRule("Apache-2.0", "permissive", ("apache_2",)),
    LicenseRule("MIT", "permissive", ("mit",)),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd_2",)),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd_3",)),
    LicenseRule("ISC", "permissive", ("isc",)),
    LicenseRule("CC0-1.0", "public_domain", ("cc0",)),
    LicenseRule("CC-BY-4.0", "permissive", ("cc_by_4",)),
    LicenseRule("CC-BY-SA-4.0", "copyleft", ("cc_by_sa_4",)),
    LicenseRule("CC-BY-ND-4.0", "no_derivatives", ("cc_by_nd_4",)),
    LicenseRule("CC-BY-NC-4.0", "noncommercial", ("cc_by_nc_4",)),
    LicenseRule("CC-BY-NC-SA-4.0", "noncommercial", ("cc_by_nc_sa_4",)),
    LicenseRule("CC-BY-NC-ND-4.0", "noncommercial", ("cc_by_nc_nd_4",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)

# Copyright lines often end with this boilerplate. Directly before a grant, it is part of that license's notice.
PREAMBLE = "rights_reserved"
