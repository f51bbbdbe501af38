"""Signatures of licence statements, as regular expressions over lower-case words with single spaces.

The order matters: of the signatures that match at a place, the first one counts. Each begins with a plain
word, by which a place is tested only against the signatures that can start there.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """``pattern`` matches the words from a place on; ``score`` tells how sure a match is."""

    label: str
    pattern: str
    score: float

    @property
    def first_word(self) -> str:
        return re.match("[a-z0-9]+", self.pattern)[0]


# Sentences that stand in the licences themselves or in the notices they ask for.
NOTICES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"),
    ("hpnd", r"permission to use copy modify and distribute this software and its documentation for any purpose"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse"),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("gpl-3.0-or-later", r"this program is free software you can redistribute it .{1,120}? either version 3"),
    ("gpl-2.0-or-later", r"this program is free software you can redistribute it .{1,120}? either version 2"),
    ("gpl", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general"),
    ("lgpl", r"this library is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("cddl-1.0", r"the contents of this file are subject to the terms of the common development and distribution"),
    ("epl-2.0", r"this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("epl-1.0", r"this program and the accompanying materials are made available under the terms of the eclipse public license v1"),
    ("apache-2.0", r"licensed under the apache license version 2 0 the license you may not use this file"),
    ("apache-2.0", r"licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("ofl-1.1", r"this font software is licensed under the sil open font license version 1 1"),
    ("wtfpl", r"everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it"),
    ("ncsa", r"developed by .{1,80}? permission is hereby granted free of charge to any person"),
]

# Licences with versions: label, full name, short name (empty if it has none) and versions.
VERSIONED = [
    ("agpl", r"gnu affero general public licen[sc]e", "agpl", "3.0 1.0"),
    ("lgpl", r"gnu (?:lesser|library) general public licen[sc]e", "lgpl", "3.0 2.1 2.0"),
    ("gfdl", r"gnu free documentation licen[sc]e", "gfdl", "1.3 1.2 1.1"),
    ("gpl", r"gnu (?:general public licen[sc]e|gpl)", "gpl", "3.0 2.0 1.0"),
    ("apache", r"apache (?:software )?licen[sc]e", "apache", "2.0 1.1 1.0"),
    ("mpl", r"mozilla public licen[sc]e", "mpl", "2.0 1.1 1.0"),
    ("epl", r"eclipse public licen[sc]e", "epl", "2.0 1.0"),
    ("eupl", r"european union public licen[sc]e", "eupl", "1.2 1.1 1.0"),
    ("cddl", r"common development and distribution licen[sc]e", "cddl", "1.1 1.0"),
    ("cpal", r"common public attribution licen[sc]e", "cpal", "1.0"),
    ("cpl", r"common public licen[sc]e", "cpl", "1.0"),
    ("osl", r"open software licen[sc]e", "osl", "3.0 2.1 2.0 1.1 1.0"),
    ("afl", r"academic free licen[sc]e", "afl", "3.0 2.1 2.0 1.2 1.1"),
    ("ofl", r"sil open font licen[sc]e", "ofl", "1.1 1.0"),
    ("odbl", r"open database licen[sc]e", "odbl", "1.0"),
    ("pddl", r"public domain dedication and licen[sc]e", "pddl", "1.0"),
    ("ogl-uk", r"open government licen[sc]e", "ogl", "3.0 2.0 1.0"),
    ("artistic", r"artistic licen[sc]e", "", "2.0 1.0"),
    ("lppl", r"latex project public licen[sc]e", "lppl", "1.3 1.2 1.1 1.0"),
    ("zpl", r"zope public licen[sc]e", "zpl", "2.1 2.0 1.1"),
    ("qpl", r"q public licen[sc]e", "qpl", "1.0"),
    ("rpl", r"reciprocal public licen[sc]e", "rpl", "1.5 1.1"),
    ("apsl", r"apple public source licen[sc]e", "apsl", "2.0 1.2 1.1 1.0"),
    ("ecl", r"educational community licen[sc]e", "ecl", "2.0 1.0"),
    ("efl", r"eiffel forum licen[sc]e", "efl", "2.0 1.0"),
    ("npl", r"netscape public licen[sc]e", "npl", "1.1 1.0"),
    ("spl", r"sun public licen[sc]e", "", "1.0"),
    ("ipl", r"ibm public licen[sc]e", "", "1.0"),
    ("lpl", r"lucent public licen[sc]e", "", "1.02 1.0"),
    ("boost", r"boost software licen[sc]e", "", "1.0"),
    ("php", r"php licen[sc]e", "", "3.01 3.0"),
    ("psf", r"python software foundation licen[sc]e", "", "2.0"),
    ("w3c", r"w3c software (?:notice and )?licen[sc]e", "", "2.0 1.0"),
    ("cecill", r"cecill free software licen[sc]e", "cecill", "2.1 2.0 1.1 1.0"),
    ("sspl", r"server side public licen[sc]e", "sspl", "1.0"),
    ("busl", r"business source licen[sc]e", "busl", "1.1"),
    ("elastic", r"elastic licen[sc]e", "", "2.0"),
    ("ms-pl", r"microsoft public licen[sc]e", "", "1.0"),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", "", "1.0"),
    ("nosa", r"nasa open source agreement", "nosa", "1.3"),
    ("oclc", r"oclc research public licen[sc]e", "", "2.0"),
    ("upl", r"universal permissive licen[sc]e", "upl", "1.0"),
]
# Families whose notices often allow later versions too.
LATER_VERSIONS = {"agpl", "lgpl", "gfdl", "gpl"}

# Terms of the Creative Commons licences, as short codes and in full.
TERMS = [
    ("by-nc-sa", r"by nc sa", r"attribution non ?commercial share ?alike"),
    ("by-nc-nd", r"by nc nd", r"attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("by-nc", r"by nc", r"attribution non ?commercial"),
    ("by-sa", r"by sa", r"attribution share ?alike"),
    ("by-nd", r"by nd", r"attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("by", r"by", r"attribution"),
]
TERM_VERSIONS = "4.0 3.0 2.5 2.0 1.0".split()

# Licences without versions.
NAMED = [
    ("cc0-1.0", r"cc0(?: 1 0)?"),
    ("cc0-1.0", r"creative commons (?:cc0|zero)(?: 1 0)?"),
    ("cc", r"creative commons licen[sc]es?"),
    ("mit-0", r"mit no attribution"),
    ("mit-0", r"mit 0 licen[sc]e"),
    ("mit", r"mit licen[sc]e"),
    ("mit", r"mit x11 licen[sc]e"),
    ("mit", r"mit expat licen[sc]e"),
    ("mit", r"x11 licen[sc]e"),
    ("mit", r"expat licen[sc]e"),
    ("bsd-4-clause", r"bsd (?:4|four) clause(?: licen[sc]e)?"),
    ("bsd-3-clause", r"bsd (?:3|three) clause(?: licen[sc]e)?"),
    ("bsd-2-clause", r"bsd (?:2|two) clause(?: licen[sc]e)?"),
    ("0bsd", r"bsd zero clause(?: licen[sc]e)?"),
    ("bsd", r"bsd (?:style )?licen[sc]e"),
    ("bsd-3-clause", r"new bsd licen[sc]e"),
    ("bsd-3-clause", r"modified bsd licen[sc]e"),
    ("bsd-2-clause", r"simplified bsd licen[sc]e"),
    ("bsd-2-clause", r"freebsd licen[sc]e"),
    ("isc", r"isc licen[sc]e"),
    ("zlib", r"zlib (?:libpng )?licen[sc]e"),
    ("libpng", r"libpng licen[sc]e"),
    ("openssl", r"openssl licen[sc]e"),
    ("ncsa", r"ncsa open source licen[sc]e"),
    ("postgresql", r"postgresql licen[sc]e"),
    ("ruby", r"ruby licen[sc]e"),
    ("vim", r"vim licen[sc]e"),
    ("beerware", r"beerware licen[sc]e"),
    ("unlicense", r"the unlicense"),
    ("wtfpl", r"wtfpl(?: licen[sc]e)?"),
]


def _number(version: str) -> str:
    """A version as it stands between words: the last zero may be missing."""
    words = version.replace(".", " ")
    return words[:-2] + "(?: 0)?" if words.endswith(" 0") else words


def _versioned() -> list[Signature]:
    out = []
    for label, name, short, versions in VERSIONED:
        for version in versions.split():
            number = _number(version)
            endings = [("", "", "(?: only)?")]
            if label in LATER_VERSIONS:
                later = r"(?: of the licen[sc]e)?(?: or(?: at your option)?(?: any)? later| and later| plus)(?: versions?)?"
                endings.insert(0, ("-or-later", later, ""))
            for suffix, ending, only in endings:
                forms = [rf"{name} (?:version |v ?)?{number}"]
                if short:
                    forms += [rf"{short} (?:version |v ?)?{number}", rf"{short}v{number}", rf"{short}{number}"]
                out += [Signature(f"{label}-{version}{suffix}", form + ending + only, 0.95) for form in forms]
        out.append(Signature(label, name, 0.8))
    return out


def _creative_commons() -> list[Signature]:
    out = []
    for label, code, words in TERMS:
        forms = [rf"cc {code}", rf"creative commons {code}", rf"creative commons {words}"]
        for version in TERM_VERSIONS:
            ending = rf"(?: (?:\w+ )?licen[sc]e)?(?: version| v)? {_number(version)}"
            out += [Signature(f"cc-{label}-{version}", form + ending, 0.95) for form in forms]
        out += [Signature(f"cc-{label}", form, 0.8) for form in forms]
    return out


def signatures() -> list[Signature]:
    """All signatures, the surest first."""
    notices = [Signature(label, pattern, 1.0) for label, pattern in NOTICES]
    return [*notices, *_creative_commons(), *_versioned(), *(Signature(label, pattern, 0.8) for label, pattern in NAMED)]
