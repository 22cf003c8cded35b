"""Recognise licences in texts by their sentences.

A text that speaks of a licence is cut into sentences, and each sentence that is
known gets its identifiers. The sequence of identifiers is then matched against
ordered rules; a rule takes the sentences it matches, so that the three sentences
of one notice are one licence and a longer rule goes before a shorter.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The words before the name of a licence that applies; other licences may stand between.
UNDER = r"\b(licensed|released|distributed|available) under\b.*\b"
# A label before a name, as in ``License: MIT``.
LABEL = r"^L (is )?(the )?"
PUBLISHED = r"\bunder the terms of the gnu {} public L as published by the free software foundation$"
# Words that deny the licences after them, up to a "but" that names another.
DENIED = r"\b(not|never|no longer|isn t|aren t) (be |been )?(licensed|released|distributed|available) under\b.*"
INSTEAD = DENIED + r"? but (licensed |released |distributed |available )?under\b"
NC, ND, SA = r"[ -]?non-?commercial", r"[ -]?no-?deriv", r"[ -]?share-?alike"

# Known sentences: identifier, and a pattern found in the sentence in lower case with single spaces and without other signs
# than . + - where the noun licence is L, so that [^L]* looks for a version no further than the next licence.
SENTENCES = [
    ("ApacheNotice", UNDER + r"apache[ -](software )?(L )?(version |v)?2|" + LABEL + r"apache[ -](L )?(version |v)?2"),
    ("ApacheComply", r"you may not use this file except in compliance with the L"),
    ("ApacheCopy", r"you may obtain a copy of the L at"),
    ("ApacheAsIs", r"distributed under the L is distributed on an as is basis"),
    ("MitReference", LABEL + r"(mit|expat)\b|\b(mit|expat)[ -]licen[cs]ed\b|" + UNDER + r"(mit|expat) L|\blicensed under (.*(\b(or|and)|[0-9]) )?((either|both) )?(of )?(the )?(mit|expat)\b"),
    ("MitGrant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("MitInclude", r"above copyright notice and this permission notice shall be included"),
    ("MitAsIs", r"the software is provided as is without warranty of any kind"),
    ("IscGrant", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("BsdReference3", r"\bunder\b.*\b((3-clause|new|revised|modified) bsd|bsd 3-clause) L"),
    ("BsdReference2", r"\bunder\b.*\b((2-clause|simplified) bsd|bsd 2-clause) L"),
    ("BsdGrant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("BsdSource", r"redistributions of source code must retain the above copyright notice"),
    ("BsdBinary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("BsdEndorse", r"neither the names? of .* may be used to endorse or promote products"),
    # The usual notice names the licence first and its version after a semicolon.
    ("AgplNamed", PUBLISHED.format("affero general")),
    ("LgplNamed", PUBLISHED.format("(lesser|library) general")),
    ("GplNamed", PUBLISHED.format("general")),
    ("Version2", r"^(either )?version 2(\.[01])? of the L"),
    ("Version3", r"^(either )?version 3(\.0)? of the L"),
    ("ZlibGrant", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("ZlibReference", UNDER + r"zlib( libpng)? L|" + LABEL + r"zlib\b"),
    ("BoostGrant", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("BoostReference", r"\bboost software L"),
    ("Agpl3", r"gnu affero general public L[^L]*\b(version|v) ?3|\bagpl[ -]?(version |v)?3"),
    ("Lgpl3", r"gnu lesser general public L[^L]*\b(version|v) ?3|\blgpl[ -]?(version |v)?3"),
    ("Lgpl21", r"gnu (lesser|library) general public L[^L]*\b(version|v) ?2|\blgpl[ -]?(version |v)?2"),
    ("Gpl3", r"\bversion 3 of the gnu general public L|gnu general public L[^L]*\b(version|v) ?3|\bgpl[ -]*(version |v)?3"),
    ("Gpl2", r"\bversion 2 of the gnu general public L|gnu general public L[^L]*\b(version|v) ?2|\bgpl[ -]*(version |v)?2"),
    ("Mpl2", r"mozilla public L[^L]*\b(version|v)\.? ?2"),
    ("Epl2", r"eclipse public L[^L]*\b(version|v)\.? ?2"),
    ("CcByNcNd", rf"\bcc[ -]by[ -]nc[ -]nd\b|creative commons attribution{NC}{ND}"),
    ("CcByNcSa", rf"\bcc[ -]by[ -]nc[ -]sa\b|creative commons attribution{NC}{SA}"),
    ("CcByNc", rf"\bcc[ -]by[ -]nc\b(?![ -](nd|sa)\b)|creative commons attribution{NC}(?!{ND}|{SA})"),
    ("CcByNd", rf"\bcc[ -]by[ -]nd\b|creative commons attribution{ND}"),
    ("CcBySa", rf"\bcc[ -]by[ -]sa\b|creative commons attribution{SA}"),
    ("CcBy", rf"\bcc[ -]by\b(?![ -](nc|nd|sa)\b)|creative commons attribution(?!{NC}|{ND}|{SA})"),
    ("Cc0", r"\bcc0\b|creative commons zero"),
    ("PublicDomain", r"(released into|dedicated to|is in) the public domain"),
]
# A sentence that states a licence, but none of the above.
UNLISTED = ("Unlisted", r"\b(licensed|released|distributed|available) under\b.*L\b|\blicensed under\b")

# Rules in order: the licence, and the sentences that state it, in sequence.
RULES = [
    ("Apache-2.0", ["ApacheNotice", "ApacheComply", "ApacheCopy", "ApacheAsIs"]),
    ("Apache-2.0", ["ApacheNotice"]),
    ("MIT", ["MitReference", "MitGrant", "MitInclude", "MitAsIs"]),
    ("MIT", ["MitGrant", "MitInclude", "MitAsIs"]),
    ("MIT", ["MitReference"]),
    ("ISC", ["IscGrant"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("BSD-3-Clause", ["BsdReference3"]),
    ("BSD-2-Clause", ["BsdReference2"]),
    ("AGPL-3.0", ["AgplNamed", "Version3"]),
    ("LGPL-3.0", ["LgplNamed", "Version3"]),
    ("LGPL-2.1", ["LgplNamed", "Version2"]),
    ("GPL-3.0", ["GplNamed", "Version3"]),
    ("GPL-2.0", ["GplNamed", "Version2"]),
    ("Zlib", ["ZlibGrant"]),
    ("Zlib", ["ZlibReference"]),
    ("BSL-1.0", ["BoostGrant"]),
    ("BSL-1.0", ["BoostReference"]),
    ("AGPL-3.0", ["Agpl3"]),
    ("LGPL-3.0", ["Lgpl3"]),
    ("LGPL-2.1", ["Lgpl21"]),
    ("GPL-3.0", ["Gpl3"]),
    ("GPL-2.0", ["Gpl2"]),
    ("MPL-2.0", ["Mpl2"]),
    ("EPL-2.0", ["Epl2"]),
    ("CC-BY-NC-ND", ["CcByNcNd"]),
    ("CC-BY-NC-SA", ["CcByNcSa"]),
    ("CC-BY-NC", ["CcByNc"]),
    ("CC-BY-ND", ["CcByNd"]),
    ("CC-BY-SA", ["CcBySa"]),
    ("CC-BY", ["CcBy"]),
    ("CC0-1.0", ["Cc0"]),
    ("public-domain", ["PublicDomain"]),
    ("unlisted", ["AgplNamed"]),
    ("unlisted", ["LgplNamed"]),
    ("unlisted", ["GplNamed"]),
    ("unlisted", ["Unlisted"]),
]

# A tag with an expression of licence names, as in ``SPDX-License-Identifier: MIT OR Apache-2.0``.
TAG = r"(?i)\bspdx-licen[cs]e-identifier:[ \t]*([(\w][\w.+()-]*(?:[ \t]+(?:and|or|with)[ \t]+[\w.+()-]+){0,99})"

# Every known sentence holds one of these once it is in plain form.
HINTS = ["licen", "permission", "redistribution", "warranty", "endorse", "public domain", "creative commons", "cc0", "cc by", "cc-by", "gpl", "bsd"]
SENTENCE_END = r"(?:(?<!\b[vV])[.!?;]|(?<!\b(?i:licen[cs]e)):)[.!?;:]*[\"')\]]*(?:\s+|$)|\n\s*\n|\n(?=[ \t]*(?i:licen[cs]e):)"


def _plain(text: Column) -> Column:
    """Lower case with single spaces and without other signs than . + -"""
    return F.trim(F.regexp_replace(F.lower(text), r"[^a-z0-9.+-]+", " "))


def _hinted(plain: Column) -> Column:
    return reduce(lambda a, b: a | b, [plain.contains(h) for h in HINTS])


def _identify(plain: Column) -> Column:
    """Identifiers of all known sentences that a sentence in plain form holds."""
    stated = F.regexp_replace(F.regexp_replace(plain, INSTEAD, "licensed under"), DENIED, "")
    noun = F.array(F.regexp_replace(stated, r"\blicen[cs]es?\b", "L"))
    known = lambda x: F.array_compact(F.array(*[F.when(x.rlike(pattern), F.lit(name)) for name, pattern in SENTENCES]))
    other = lambda x: F.when(x.rlike(UNLISTED[1]), F.array(F.lit(UNLISTED[0]))).otherwise(F.array().cast("array<string>"))
    found = F.flatten(F.transform(noun, known))
    return F.when(_hinted(plain), F.when(F.size(found) > 0, found).otherwise(F.flatten(F.transform(noun, other)))).otherwise(F.array().cast("array<string>"))


def _tagged(text: Column) -> Column:
    """Licences that tags name; a name that the rules don't have is ``unlisted``."""
    expressions = F.regexp_extract_all(text, F.lit(TAG), 1)
    # An exception, after WITH, is no licence.
    names = F.flatten(F.transform(expressions, lambda e: F.split(F.regexp_replace(F.regexp_replace(F.lower(e), r"\s+with\s+[^\s()]+", ""), "[()]", ""), r"\s+(?:and|or)\s+")))
    listed = dict.fromkeys(licence for licence, _ in RULES)
    bare = lambda name: F.regexp_replace(name, r"\.+$|(-only|-or-later|\+)\.*$", "")
    pick = lambda name: reduce(lambda other, x: F.when(name.rlike(f"^{re.escape(x.lower())}(-[0-9.]+)?$"), F.lit(x)).otherwise(other), listed, F.lit("unlisted"))
    return F.transform(F.transform(names, bare), pick)


def find_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each row's whole text states.

    Returns the id, sentences (identifiers of the known sentences, in order)
    and licences (distinct names, sorted; ``unlisted`` for a sentence or tag
whose licence the rules don't name). A sentence can state several; one that
    denies a licence doesn't state it.. A sentence can state several. Null and
    empty texts and texts without a known sentence or tag have neither.
    """
    text = F.col(text_col)
    none = F.array().cast("array<string>")
    hinted = _hinted(_plain(text))
    untagged = F.regexp_replace(text, TAG, "\n\n")
    found = F.when(hinted, F.flatten(F.transform(F.transform(F.split(untagged, SENTENCE_END), _plain), _identify))).otherwise(none)
    tagged = F.when(F.lower(text).contains("-identifier:"), _tagged(text)).otherwise(none)
    rows = documents.select(F.col(id_col), found.alias("sentences"), tagged.alias("tagged"))
    stated = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    for licence, sequence in RULES:
        stated = F.regexp_replace(stated, f" {'  '.join(sequence)} ", f" #{licence} ")
    names = F.regexp_extract_all(stated, F.lit(r"#(\S+)"), 1)
    return rows.select(id_col, "sentences", F.array_sort(F.array_distinct(F.concat(names, "tagged"))).alias("licences"))
