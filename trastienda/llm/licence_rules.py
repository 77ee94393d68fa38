"""Sentence patterns for common licence notices, and rules that identify a licence from a sequence of them."""

from typing import NamedTuple

# Opening phrases of licence notices. Each starts a new sentence even without a preceding full stop.
SENTENCE_OPENERS = (
    "Licen[sc]ed under",
    "Released under",
    "Distributed under",
    "This (?:work|file|program|library|software|project) is",
    "All [Rr]ights [Rr]eserved",
    "Permission is hereby",
    "Permission to use",
    "Redistributions? (?:and|of|in)",
    "SPDX-License-Identifier",
)

# Keywords that mark a sentence as legal text. Every sentence matched by the patterns below contains one.
LEGAL_KEYWORDS = (
    "licen",
    "right",
    "warrant",
    "permission",
    "distribut",
    "released",
    "liab",
    "public domain",
)

_SUBJECT = r"(?:(?:this|the|all) (?:(?!not )\w+ ){1,5}?(?:is|are) )?"
_GRANT = rf"(?:{_SUBJECT}(?:licensed|released|distributed) under (?:the terms of )?(?:the |an? )?|license )"
_LICENCE_PREFIX = rf"(?:{_GRANT}|spdx license identifier )"
_FREE_SOFTWARE = r"\w+ (?:\w+ )?is free software you can redistribute it and or modify it under the terms of the "
_GNU = rf"(?:{_LICENCE_PREFIX}|{_FREE_SOFTWARE})(?:gnu )?"
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_GPL = rf"{_GNU}(?:general public license|gpl)"
_CREATIVE_COMMONS = rf"{_LICENCE_PREFIX}(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"

# Maps each sentence id to a regex for the start of the normalised sentence. The first match takes precedence.
SENTENCE_PATTERNS = {
    "agpl": rf"{_GNU}(?:affero general public license|agpl(?:v3)?)",
    "lgpl": rf"{_GNU}(?:(?:lesser|library) general public license|lgpl(?:v\d)?)",
    "gpl_3": rf"{_GPL}{_VERSION}3",
    "gpl_2": rf"{_GPL}{_VERSION}2",
    "gpl": _GPL,
    "gnu_no_warranty": r"\w+ (?:\w+ )?is distributed in the hope that it will be useful but without any warranty",
    "gnu_details": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "apache_2": rf"{_LICENCE_PREFIX}apache(?: software)?(?: license)?{_VERSION}2",
    "apache_copy": "you may obtain a copy of the license",
    "apache_as_is": "unless required by applicable law or agreed to in writing software distributed under the license",
    "apache_details": "see the license for the specific language governing permissions",
    "mpl_2": rf"(?:{_LICENCE_PREFIX}|{_SUBJECT}subject to the terms of the )(?:mozilla public license|mpl){_VERSION}2",
    "mit": rf"{_LICENCE_PREFIX}mit",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc": rf"{_LICENCE_PREFIX}isc",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "bsd_3": rf"{_LICENCE_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_2": rf"{_LICENCE_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_permission": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorsement": r"neither the names? of .* may be used to endorse or promote products .* permission",
    "as_is": r"(?:the|this) software is provided (?:by (?:\w+ ){1,12}?)?as is .*warrant\w+",
    "no_liability": r"in no event shall .* be liable",
    "cc_by_nc_sa": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "cc_by_nc_nd": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "cc_by_nc": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}",
    "cc_by_sa": f"{_CREATIVE_COMMONS} {_SHARE_ALIKE}",
    "cc_by_nd": f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}",
    "cc_by": _CREATIVE_COMMONS,
    "cc_zero": f"{_LICENCE_PREFIX}(?:cc0|creative commons zero)",
    "public_domain": rf"(?:{_SUBJECT}|.* unencumbered software )(?:released into|dedicated to) the public domain",
    "rights_reserved": r"(?:copyright .*)?all rights reserved",
    "copyright": r"copyright (?:c|\d{4})",
}


class LicenceRule(NamedTuple):
    """A licence detection rule. `sentences` lists consecutive sentence ids; a `?` suffix marks one as optional."""

    licence: str
    category: str
    sentences: str


# Rules are applied in order, and each consumes the sentences it matches. A longer notice must therefore precede
# any notice it contains. "All rights reserved" comes last because most open licences begin with it.
RULES = (
    LicenceRule("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa"),
    LicenceRule("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd"),
    LicenceRule("CC-BY-NC", "non_commercial", "cc_by_nc"),
    LicenceRule("CC-BY-ND", "no_derivatives", "cc_by_nd"),
    LicenceRule("AGPL", "copyleft", "agpl gnu_no_warranty? gnu_details? gnu_copy?"),
    LicenceRule("GPL-3.0", "copyleft", "gpl_3 gnu_no_warranty? gnu_details? gnu_copy?"),
    LicenceRule("GPL-2.0", "copyleft", "gpl_2 gnu_no_warranty? gnu_details? gnu_copy?"),
    LicenceRule("GPL", "copyleft", "gpl gnu_no_warranty? gnu_details? gnu_copy?"),
    LicenceRule("LGPL", "copyleft", "lgpl gnu_no_warranty? gnu_details? gnu_copy?"),
    LicenceRule("MPL-2.0", "copyleft", "mpl_2"),
    LicenceRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        "apache_2 apache_copy? apache_as_is? apache_details?",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "rights_reserved? bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenceRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenceRule(
        "BSD-2-Clause",
        "permissive",
        "rights_reserved? bsd_permission bsd_source bsd_binary",
    ),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenceRule(
        "MIT",
        "permissive",
        "rights_reserved? mit_permission mit_notice as_is? no_liability?",
    ),
    LicenceRule("MIT", "permissive", "mit"),
    LicenceRule(
        "MIT-0", "permissive", "rights_reserved? mit_permission as_is no_liability?"
    ),
    LicenceRule("ISC", "permissive", "isc_permission as_is no_liability?"),
    LicenceRule("ISC", "permissive", "isc"),
    LicenceRule("CC-BY", "permissive", "cc_by"),
    LicenceRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "copyright? rights_reserved"),
)
