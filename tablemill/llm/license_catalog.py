"""Synonyms, clause patterns and matching rules for the licence scanner.

Patterns are regular expressions over normalised sentences: lower-case words and version numbers, separated by
single spaces, with ``MARKER_REPLACEMENTS`` and ``SYNONYM_REPLACEMENTS`` applied.
"""

from typing import NamedTuple

# Prefilter: every known clause contains one of these before normalisation, so texts without any can be skipped.
# No keyword spans multiple words, since line breaks and comment markers may appear between words.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "distribut",
    "permission",
    "warrant",
    "liab",
    "domain",
    "misrepresent",
    "acknowledg",
    "released",
    "published",
    "available",
    "subject",
    "modify",
    "conditions",
    "gpl",
    "gfdl",
    "unencumbered",
    "safest",
    "recipient",
    "covered",
    "governed",
    "commercial",
    "personal",
    "academic",
    "educational",
    "research",
)

# Terms that classify a sentence as legal text. Such a sentence is reported as unknown if it matches no known clause.
LEGAL_TERMS_PATTERN = r"licensed?|redistribut\w+|warrant(?:y|ies)|liable|liability"

# (pattern, replacement) pairs that spell out meaningful punctuation: a "License:" label and the plus in "GPL-2+".
MARKER_REPLACEMENTS = (
    (r"(?m)^[^\p{L}\n]{0,8}licen[cs]e ?:", " licensed under "),
    (r"(?<=\d)\+", " or later "),
)

# (pattern, replacement) pairs that map synonyms to the canonical form used by the patterns. Applied in order.
SYNONYM_REPLACEMENTS = (
    (r"licenc", "licens"),
    (r"acknowledgment", "acknowledgement"),
    (r"general public license(?: [al]?gpl\b)?", "gpl"),
    (r"(?:lesser|library) gpl", "lgpl"),
    (r"affero gpl", "agpl"),
    (r"free documentation license(?: g?fdl\b)?", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"common development and distribution license(?: cddl\b)?", "cddl"),
    (r"european union public license(?: eupl\b)?", "eupl"),
    (r"eclipse public license", "epl"),
    (r"apache (?:software )?license", "apache"),
    (
        r" as published by the free software foundation| either(?= version)| dated \p{L}+ \d{4}\b",
        "",
    ),
    (
        r" version (\d(?:\.\d)?(?: or later)?) of the (?:gnu )?([al]?gpl|gfdl)\b",
        " gnu $2 $1",
    ),
    (r"(?: version | v ?|(?<=gpl)v)(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?:of the license )?or (?:at your option )?any later version", "or later"),
    (r"creative commons(?: cc\b)?|creativecommons org (?:licenses|publicdomain)", "cc"),
    (r"cc attribution", "cc by"),
    (r"non commercial", "noncommercial"),
    (r"noncommercial(?! use | purposes )", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:s|atives|ative works)", "nd"),
)

# Phrases that place a work under a licence named later in the same sentence.
GRANT_PATTERN = (
    r"(?:licensed|released|distributed|published|available) under"
    r"|licenses this file to you under|modify (?:it|this document) under|spdx license identifier"
    r"|is subject to the terms of|contents of this file are subject to|bound by the terms and conditions of this"
    r"|(?:covered|governed) by"
)

# A grant must match the full sentence: GRANT_PREFIX_PATTERN, GRANT_PATTERN, licence names mixed with FILLER_PATTERN
# words, and an optional GRANT_SUFFIX_PATTERN. The subject in the prefix and the free text in the suffix accept any
# words except qualifiers, which negate, restrict or merely report a grant.
_QUALIFIER_PATTERN = (
    "not|no|never|nothing|none|neither|nor|t|cannot|without|if|unless|whether|until|except|but|only|provided|was|were"
    "|formerly|previously|once|will|would|could|might|should|must|uses|includes|contains|(?:non)?commercial(?:ly)?"
)
_NON_QUALIFIER_PATTERN = rf"(?:(?!(?:{_QUALIFIER_PATTERN}) )\S++ )"
GRANT_PREFIX_PATTERN = (
    rf"(?:(?:copyright|c) {_NON_QUALIFIER_PATTERN}{{0,20}}?)??"
    rf"(?:(?!(?:is|are|be|been|which|that|who) ){_NON_QUALIFIER_PATTERN}){{0,12}}?"
    r"(?:(?:is|are|has been|have been|may be|can be) "
    r"(?:(?:hereby|now|currently|also|freely|made|dual|free|open|source|software|and) )*+)?"
    r"(?:(?:you (?:can|may)|granted to) (?:(?:use|copy|redistribute|distribute|it|and|or) )*+)?"
)
FILLER_PATTERN = (
    "the|a|an|either|of|and|or|at|your|option|choice|terms|conditions|licenses?|gnu|public|open|source|software"
    "|international|unported|generic|universal|only|https?|www"
)
GRANT_SUFFIX_PATTERN = (
    r"(?:you may not use this file except in compliance with the license "
    r"|not (?:under )?(?:the )?(?:gnu )?(?:[al]?gpl|mpl|epl|mit|bsd|apache) (?:[\d.]++ )?(?:license )?"
    rf"|(?:see|(?:which|that) can be found|(?:as )?found|a copy of which) {_NON_QUALIFIER_PATTERN}*+)"
)

_LIMITED_USES = ("noncommercial", "personal", "educational", "academic", "research")

# Phrases that restrict the use of a work, regardless of any licence named elsewhere.
RESTRICTION_PATTERN = (
    r"not (?:be )?(?:used? |for |sold )(?:\S++ ){0,3}?commercial(?:ly)?"
    r"|commercial (?:\S++ ){1,4}?(?:prohibited|forbidden|not allowed|not permitted)"
    + "".join(f"|{kind} (?:use|purposes) only" for kind in _LIMITED_USES)
)

# A sentence without legal text is prose, unless it is part of a copyright notice or short enough to be just a name.
# These patterns apply to the raw sentence, before normalisation.
ATTRIBUTION_PATTERN = r"(?i)copyright|\(c\)|©|@|contributed|written by|derived from"
PROSE_PATTERN = r"\A\P{L}*+(?:\p{L}++\P{L}++){5}\p{L}"

# Short names are ambiguous, so they match only before the word "license" or where a licence name is expected.
_SHORT_NAME_TEMPLATE = "{0} license|(?:under|under the|identifier|or) {0}"

_GNU_VERSIONS = {
    "GPL": ("1.0", "2.0", "3.0"),
    "LGPL": ("2.0", "2.1", "3.0"),
    "AGPL": ("3.0",),
    "GFDL": ("1.1", "1.2", "1.3"),
}
_OTHER_COPYLEFT_VERSIONS = {
    "CDDL": ("1.0", "1.1"),
    "EPL": ("1.0", "2.0"),
    "EUPL": ("1.1", "1.2"),
    "MPL": ("1.1", "2.0"),
}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_license_names() -> dict[str, tuple[str, str]]:
    names = {
        **{
            name: (_SHORT_NAME_TEMPLATE.format(name.lower()), "permissive")
            for name in ("MIT", "ISC", "Zlib")
        },
        "Apache-2.0": ("apache 2", "permissive"),
        "BSD-2-Clause": ("bsd 2 clause|2 clause bsd|simplified bsd", "permissive"),
        "BSD-3-Clause": (
            "bsd 3 clause|3 clause bsd|(?:new|modified) bsd",
            "permissive",
        ),
        "0BSD": ("0bsd|zero clause bsd|bsd zero clause", "permissive"),
        "BSL-1.0": ("boost software license|bsl 1", "permissive"),
        "PSF-2.0": ("(?:python software foundation|psf) (?:license )?2", "permissive"),
        "OGL-UK-3.0": ("open government license 3|ogl uk 3", "permissive"),
        "Artistic-2.0": ("artistic (?:license )?2", "copyleft"),
        "ODbL-1.0": ("open database license|odbl", "copyleft"),
        "OFL-1.1": ("(?:open font license|ofl) 1.1", "copyleft"),
        "BUSL-1.1": ("(?:business source license|busl) 1.1", "restricted"),
        "Elastic-2.0": ("elastic (?:license )?2", "restricted"),
        "SSPL-1.0": ("server side public license|sspl", "restricted"),
        "CC0-1.0": ("cc0|cc zero", "public_domain"),
        "Unlicense": ("unlicense", "public_domain"),
    }
    for family, versions in _OTHER_COPYLEFT_VERSIONS.items():
        for version in versions:
            names[f"{family}-{version}"] = (
                f"{family.lower()} {version.removesuffix('.0')}",
                "copyleft",
            )
    for family, versions in _GNU_VERSIONS.items():
        names[f"LicenseRef-{family}"] = (rf"{family.lower()}(?! \d)", "copyleft")
        for version in versions:
            name = f"{family.lower()} {version.removesuffix('.0')}"
            names[f"{family}-{version}-only"] = (f"{name}(?! or later)", "copyleft")
            names[f"{family}-{version}-or-later"] = (f"{name} or later", "copyleft")
    for terms, category in _CC_TERMS.items():
        name = f"cc {terms.lower().replace('-', ' ')}"
        names[f"LicenseRef-CC-{terms}"] = (rf"{name}(?! \d| nc | nd | sa )", category)
        for version in _CC_VERSIONS:
            names[f"CC-{terms}-{version}"] = (
                f"{name} {version.removesuffix('.0')}",
                category,
            )
    return names


# SPDX identifier -> (licence name pattern, category). A matching grant has the clause id "grant:<identifier>".
LICENSE_NAMES = _build_license_names()

# Clause id -> pattern. An id starting with "#" marks the start of a long licence.
CLAUSES = {
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc_permission": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee "
        "is hereby granted provided that the above copyright notice"
    ),
    "0bsd_permission": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee "
        "is hereby granted(?= $)"
    ),
    "hpnd_permission": (
        "permission to use copy modify and distribute this software and its documentation for any purpose "
        "and without fee is hereby granted provided that the above copyright notice appears? in all copies"
    ),
    "boost_permission": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement including the above license grant",
    "fsf_all_permissive": (
        "copying and distribution of this file with or without modification are permitted in any medium without royalty"
    ),
    "fsf_unlimited": "gives unlimited permission to copy and or distribute it .{0,40}as this notice is preserved",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning .{0,60}must display the following acknowledgement",
    "bsd_endorsement": "to endorse or promote products derived from this software without .{0,30}permission",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_alteration": "altered source versions must be plainly marked as such and must not be misrepresented",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "as_is": "software is provided .{0,120}as is .{0,80}warrant(?:y|ies)",
    "no_liability": "in no event (?:shall|will) .{0,120}be (?:held )?liable",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "apache_language": "see the license for the specific language governing permissions",
    "gnu_no_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_details": "see the gnu [al]?gpl for more details",
    "gnu_copy": "you should have received a copy of the gnu [al]?gpl",
    "unencumbered": "this is free and unencumbered software",
    "public_domain": "(?<!not )(?:released into|dedicated to|placed in|work is in) the public domain",
    "cc0_waiver": "to the extent possible under law .{0,80}all copyright and related (?:and|or) neighboring rights",
    "rights_reserved": "all rights reserved",
    "restriction": RESTRICTION_PATTERN,
    "#apache_2": "license shall mean the terms and conditions for use reproduction and distribution as defined by",
    "apache_indemnity": "by reason of your accepting any such warranty or additional liability",
    "#gpl_1": "gnu gpl 1 february 1989",
    "#gpl_2": "gnu gpl 2 june 1991",
    "#gpl_3": "gnu gpl 3 29 june 2007",
    "#agpl_3": "gnu agpl 3 19 november 2007",
    "#lgpl_2": "gnu lgpl 2 june 1991",
    "#lgpl_2.1": "gnu lgpl 2.1 february 1999",
    "#lgpl_3": "gnu lgpl 3 29 june 2007",
    "gnu_no_liability": "in no event unless required by applicable law or agreed to in writing will any copyright",
    "gnu_how_to_apply": "it is safest to attach them to the start of each source file",
    "lgpl_proxy": "a proxy can decide whether future versions of the gnu lgpl shall apply",
    "#gfdl_1.2": "gnu gfdl 1.2 november 2002",
    "#gfdl_1.3": "gnu gfdl 1.3 3 november 2008",
    "gfdl_any_version": "if the document does not specify a version number of this license",
    "gfdl_examples": "we recommend releasing these examples in parallel under your choice of free software license",
    "#mpl_1.1": "commercial use means distribution or otherwise making the covered code available to a third party",
    "mpl_multiple": "multiple licensed means that the initial developer permits you to utilize portions",
    "mpl_alternative": "a recipient may use your version of this file under either the mpl or the",
    "#mpl_2": "incompatible with secondary licenses means",
    "mpl_secondary": "the notice described in exhibit b of this license must be attached",
    "#artistic_1": "the intent of this document is to state the conditions under which a package may be copied",
    "artistic_as_is": "this package is provided as is and without any express or implied warranties",
    "#psf_2": "this license agreement is between the python software foundation",
    "psf_acceptance": "licensee agrees to be bound by the terms and conditions of this license agreement",
    "cnri_parties": "this license agreement is between the corporation for national research initiatives",
}

# In a rule, GAP is a wildcard for any run of unconsumed sentences that do not start a long licence. USED is the
# placeholder for sentences consumed by an earlier rule.
GAP, USED = "...", "#used"

# Fallback ids, respectively for a legal sentence that is not in the catalogue, for such a sentence that also names
# a licence (and so may negate or modify it), and for ordinary prose.
UNKNOWN = "unknown"
UNKNOWN_TERMS = "unknown:terms"
ORDINARY = "prose"


class LicenseRule(NamedTuple):
    """A rule that assigns ``license`` when ``sentences`` appear in order, with no other legal sentence between them.

    If ``adjacent`` is set, no prose may appear between them either. A rule without a licence and category only
    consumes its sentences, which prevents false matches by later rules.
    """

    license: str | None
    category: str | None
    sentences: tuple[str, ...]
    adjacent: bool = False


def _build_long_license_rules(
    name: str, category: str, terms: tuple[str, ...], appendix: tuple[str, ...] = ()
) -> list[LicenseRule]:
    """Build rules that match a long licence by its anchor clauses.

    The rules also consume the licence's sample notice and its mentions of other licences.
    """
    variants = [terms + appendix, terms] if appendix else [terms]
    sequences = [
        tuple(part for anchor in anchors for part in (GAP, anchor))[1:]
        for anchors in variants
    ]
    return [LicenseRule(name, category, sentences) for sentences in sequences]


_GNU_APPENDIX = ("gnu_how_to_apply", "gnu_copy")
_LONG_LICENSES = (
    ("Apache-2.0", "permissive", ("#apache_2", "apache_indemnity")),
    (
        "Python-2.0",
        "permissive",
        ("#psf_2", "cnri_parties", "psf_acceptance", "hpnd_permission"),
    ),
    ("PSF-2.0", "permissive", ("#psf_2", "psf_acceptance")),
    ("GPL-1.0-only", "copyleft", ("#gpl_1", "gnu_no_liability"), _GNU_APPENDIX),
    ("GPL-2.0-only", "copyleft", ("#gpl_2", "gnu_no_liability"), _GNU_APPENDIX),
    ("GPL-3.0-only", "copyleft", ("#gpl_3", "gnu_no_liability"), _GNU_APPENDIX),
    ("AGPL-3.0-only", "copyleft", ("#agpl_3", "gnu_no_liability"), _GNU_APPENDIX),
    ("LGPL-2.0-only", "copyleft", ("#lgpl_2", "gnu_no_liability"), _GNU_APPENDIX),
    ("LGPL-2.1-only", "copyleft", ("#lgpl_2.1", "gnu_no_liability"), _GNU_APPENDIX),
    ("LGPL-3.0-only", "copyleft", ("#lgpl_3", "lgpl_proxy")),
    (
        "GFDL-1.2-only",
        "copyleft",
        ("#gfdl_1.2", "gfdl_any_version"),
        ("gfdl_examples",),
    ),
    (
        "GFDL-1.3-only",
        "copyleft",
        ("#gfdl_1.3", "gfdl_any_version"),
        ("gfdl_examples",),
    ),
    ("MPL-1.1", "copyleft", ("#mpl_1.1", "mpl_multiple"), ("mpl_alternative",)),
    ("MPL-2.0", "copyleft", ("#mpl_2", "mpl_secondary")),
    ("Artistic-1.0", "copyleft", ("#artistic_1", "artistic_as_is")),
)

_BSD_CLAUSES = ("bsd_permission", "bsd_source", "bsd_binary")
_DISCLAIMER_CLAUSES = ("as_is", "no_liability")
_SHORT_LICENSES = {
    "BSD-4-Clause": (
        *_BSD_CLAUSES,
        "bsd_advertising",
        "bsd_endorsement",
        *_DISCLAIMER_CLAUSES,
    ),
    "BSD-3-Clause": (*_BSD_CLAUSES, "bsd_endorsement", *_DISCLAIMER_CLAUSES),
    "BSD-2-Clause": (*_BSD_CLAUSES, *_DISCLAIMER_CLAUSES),
    "0BSD": ("0bsd_permission", *_DISCLAIMER_CLAUSES),
    "MIT": ("mit_permission", "mit_notice", *_DISCLAIMER_CLAUSES),
    "MIT-0": ("mit_permission", *_DISCLAIMER_CLAUSES),
    "ISC": ("isc_permission", *_DISCLAIMER_CLAUSES),
    "BSL-1.0": ("boost_permission", "boost_notice", *_DISCLAIMER_CLAUSES),
    "Zlib": (
        *_DISCLAIMER_CLAUSES,
        "zlib_permission",
        "zlib_origin",
        "zlib_alteration",
        "zlib_notice",
    ),
    "HPND": ("hpnd_permission",),
    "FSFAP": ("fsf_all_permissive",),
    "FSFULLR": ("fsf_unlimited",),
}
_PERMISSION_CLAUSES = [name for name in CLAUSES if name.endswith("_permission")]

# Rules are applied in order and consume the sentences they match. "All rights reserved" directly before a licence or
# other permission is part of the copyright line, so it implies proprietary only if no earlier rule has consumed it.
RULES = (
    *(rule for spec in _LONG_LICENSES for rule in _build_long_license_rules(*spec)),
    *(
        LicenseRule(name, "permissive", sentences)
        for name, sentences in _SHORT_LICENSES.items()
    ),
    *(
        LicenseRule(name, category, (f"grant:{name}",))
        for name, (_, category) in LICENSE_NAMES.items()
    ),
    LicenseRule("CC0-1.0", "public_domain", ("cc0_waiver",)),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "public_domain")),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public_domain",)),
    *(
        LicenseRule(None, None, ("rights_reserved", next_id), adjacent=True)
        for next_id in (USED, *_PERMISSION_CLAUSES)
    ),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", ("rights_reserved",)),
    LicenseRule("LicenseRef-Restricted-Use", "restricted", ("restriction",)),
    LicenseRule(None, "unrecognised", (UNKNOWN_TERMS,)),
)

# Ordered from least to most restrictive. Unrecognised terms are unreviewed, so they rank above any open licence.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unrecognised",
    "restricted",
    "proprietary",
)
