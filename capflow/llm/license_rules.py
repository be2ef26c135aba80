"""Signature rules for licenses, as patterns over lower-case words with one space between them.

`#` stands for an optional "v" or "version" before a number. The groups are
ordered from the surest to the vaguest; each has the confidence of its matches.
"""

from __future__ import annotations

import re
from typing import NamedTuple

VERSION = r" ?(?:v|ver|version)? ?"

#: Sentences of license texts and notices.
NOTICES = {
    "agpl-3.0": ["gnu affero general public license as published by the free software foundation either version 3",
                 "remote network interaction use with the gnu general public license"],
    "apache-2.0": ["you may not use this file except in compliance with the license",
                   "apache license version 2 0 january 2004"],
    "apache-1.1": ["the names apache and apache software foundation must not be used to endorse"],
    "bsd-3-clause": ["neither the name of (?:the )?(?:[^ ]+ ){1,8}nor the names of its contributors may be used to endorse"],
    "bsd-4-clause": ["all advertising materials mentioning features or use of this software must display"],
    "bsl-1.0": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"],
    "gpl-2.0": ["gnu general public license as published by the free software foundation(?: either)? version 2"],
    "gpl-3.0": ["gnu general public license as published by the free software foundation(?: either)? version 3"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl-2.1": ["gnu lesser general public license as published by the free software foundation(?: either)? version 2 1"],
    "lgpl-3.0": ["gnu lesser general public license as published by the free software foundation(?: either)? version 3"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mpl-1.1": ["the contents of this file are subject to the mozilla public license version 1 1"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "ofl-1.1": ["this font software is licensed under the sil open font license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "zlib": ["altered source versions must be plainly marked as such and must not be misrepresented as being the original software"],
}

#: Names that a license is called by, with its version where it has several.
NAMES = {
    "afl-3.0": ["academic free license#3(?: 0)?"],
    "agpl-3.0": ["affero general public license#3(?: 0)?", "agpl#3(?: 0)?"],
    "apache-1.1": ["apache software license#1 1", "apache license#1 1"],
    "apache-2.0": ["apache software license#2(?: 0)?", "apache license#2(?: 0)?", "apache(?: v| version)? 2 0(?! [0-9])", "asl#2 0"],
    "artistic-1.0": ["artistic license#1(?: 0)?"],
    "artistic-2.0": ["artistic license#2(?: 0)?"],
    "bsd-2-clause": ["simplified bsd", "freebsd license", "bsd 2 clause", "2 clause bsd", "two clause bsd"],
    "bsd-3-clause": ["new bsd", "modified bsd", "revised bsd", "bsd 3 clause", "3 clause bsd", "three clause bsd"],
    "bsd-4-clause": ["original bsd", "bsd 4 clause", "4 clause bsd", "four clause bsd"],
    "0bsd": ["0bsd", "zero clause bsd", "bsd zero clause"],
    "bsl-1.0": ["boost software license#(?:1 0)?", "bsl 1 0"],
    "bsl-1.1": ["business source license#(?:1 1)?", "busl 1 1", "bsl 1 1"],
    "cc0-1.0": ["cc0(?:#1 0)?", "creative commons zero(?:#1 0)?", "cc zero"],
    "cddl-1.0": ["common development and distribution license(?:#1 0)?", "cddl(?:#1 0)?"],
    "cddl-1.1": ["common development and distribution license#1 1", "cddl#1 1"],
    "cecill-2.1": ["cecill(?: free software)?(?: license)?#2 1"],
    "cecill-b": ["cecill b"],
    "cecill-c": ["cecill c"],
    "cpal-1.0": ["common public attribution license(?:#1 0)?", "cpal(?:#1 0)?"],
    "cpl-1.0": ["common public license(?:#1 0)?", "cpl#1 0"],
    "ecl-2.0": ["educational community license(?:#2 0)?", "ecl#2 0"],
    "epl-1.0": ["eclipse public license#1(?: 0)?", "epl (?:v|version) ?1(?: 0)?"],
    "epl-2.0": ["eclipse public license#2(?: 0)?", "epl (?:v|version) ?2(?: 0)?"],
    "eupl-1.1": ["european union public licen[cs]e#1 1", "eupl#1 1"],
    "eupl-1.2": ["european union public licen[cs]e#1 2", "eupl#1 2"],
    "gfdl-1.2": ["gnu free documentation license#1 2", "gfdl#1 2", "gnu fdl#1 2"],
    "gfdl-1.3": ["gnu free documentation license#1 3", "gfdl#1 3", "gnu fdl#1 3"],
    "gpl-1.0": ["general public license#1(?: 0)?", "gpl#1(?: 0)?"],
    "gpl-2.0": ["general public license#2(?: 0)?", "gpl#2(?: 0)?"],
    "gpl-3.0": ["general public license#3(?: 0)?", "gpl#3(?: 0)?"],
    "isc": ["isc license", "isc licence"],
    "lgpl-2.0": ["library general public license#2(?: 0)?", "lgpl#2(?: 0)?"],
    "lgpl-2.1": ["lesser general public license#2 1", "lgpl#2 1"],
    "lgpl-3.0": ["lesser general public license#3(?: 0)?", "lgpl#3(?: 0)?"],
    "lppl-1.3c": ["latex project public license(?:#1 3c)?", "lppl(?:#1 3c)?"],
    "mit": ["mit licen[cs]e", "mit licensed", "expat license", "x11 license"],
    "mit-0": ["mit no attribution"],
    "mpl-1.0": ["mozilla public license#1(?: 0)?", "mpl#1(?: 0)?"],
    "mpl-1.1": ["mozilla public license#1 1", "mpl#1 1"],
    "mpl-2.0": ["mozilla public license#2(?: 0)?", "mpl#2(?: 0)?"],
    "ms-pl": ["microsoft public license", "ms pl"],
    "ms-rl": ["microsoft reciprocal license", "ms rl"],
    "mulan-psl-2.0": ["mulan permissive software license#2", "mulanpsl#2(?: 0)?"],
    "ncsa": ["ncsa open source license", "ncsa license"],
    "odbl-1.0": ["open database license(?:#1 0)?", "odbl(?:#1 0)?"],
    "odc-by-1.0": ["open data commons attribution license(?:#1 0)?", "odc by(?: 1 0)?"],
    "ofl-1.1": ["sil open font license(?:#1 1)?", "sil ofl(?:#1 1)?"],
    "openssl": ["openssl license"],
    "osl-3.0": ["open software license#3(?: 0)?"],
    "pddl-1.0": ["public domain dedication and license(?:#1 0)?", "pddl(?:#1 0)?"],
    "php-3.01": ["php license(?:#3 01)?"],
    "postgresql": ["postgresql licen[cs]e"],
    "psf-2.0": ["python software foundation license(?:#2)?", "psf license"],
    "ruby": ["ruby license"],
    "sspl-1.0": ["server side public license(?:#1)?", "sspl(?:#1)?"],
    "unlicense": ["the unlicense", "unlicense license"],
    "upl-1.0": ["universal permissive license(?:#1 0)?", "upl 1 0"],
    "vim": ["vim license"],
    "w3c": ["w3c software notice and license", "w3c license"],
    "wtfpl": ["do what the fuck you want to public license", "wtfpl"],
    "zlib": ["zlib license", "zlib libpng license"],
    "zpl-2.1": ["zope public license(?:#2 1)?"],
}

#: Families, for mentions without a version.
FAMILIES = {
    "agpl": ["affero general public license", "agpl"],
    "apache": ["apache license", "apache software license"],
    "artistic": ["artistic license"],
    "bsd": ["bsd licen[cs]e", "bsd licensed", "bsd style license"],
    "cecill": ["cecill"],
    "epl": ["eclipse public license"],
    "eupl": ["european union public licen[cs]e", "eupl"],
    "gfdl": ["gnu free documentation license", "gfdl"],
    "gpl": ["general public license", "gpl"],
    "lgpl": ["lesser general public license", "library general public license", "lgpl"],
    "mpl": ["mozilla public license"],
}

#: Phrases that show terms without naming a license.
TERMS = {
    "all-rights-reserved": ["all rights reserved"],
    "as-is": ["provided as is", "provided by the copyright holders and contributors as is"],
    "permission-grant": ["permission is hereby granted"],
    "proprietary": ["proprietary and confidential", "confidential and proprietary"],
    "public-domain": ["released into the public domain", "dedicated to the public domain"],
    "redistribution": ["redistribution and use in source and binary forms"],
}

#: The conditions that Creative Commons licenses combine: abbreviation and pattern of the name.
CONDITIONS = {"nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
COMBINED = ("", "nc", "nd", "sa", "nc nd", "nc sa")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Most keywords hold one of these. A text without it is not searched for them.
STEMS = ("licen", "creative commons", "cc by", "bsd", "cecill", "gpl", "public domain", "hereby", "software")


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: str
    pattern: str
    confidence: float


def creative_commons() -> dict[str, list[str]]:
    """The patterns of each combination of conditions, in each version and without one."""
    found = {}
    for parts in COMBINED:
        long = "".join(f" {CONDITIONS[part]}" for part in parts.split())
        for version in ("", *CC_VERSIONS):
            end = f"#{version.replace('.', ' ')}" if version else ""
            label = "-".join(filter(None, ["cc-by", *parts.split(), version]))
            found[label] = [f"cc {' '.join(['by', *parts.split()])}{end}",
                            f"creative commons attribution{long}(?: international| unported)?(?: public)?(?: license)?{end}"]
    return found


def keyword(pattern: str) -> str:
    """The longest piece of a pattern that every match holds: what is in no group, set or option."""
    fixed = pattern.replace("#", "\n")
    while (inner := re.sub(r"\([^()]*\)(?:[?*+]|\{[^}]*\})?", "\n", fixed)) != fixed:
        fixed = inner
    fixed = re.sub(r"\[[^\]]*\][?*+]?|.[?*]", "\n", fixed)
    return max((piece.strip() for piece in fixed.split("\n")), key=len)


def rules() -> list[Rule]:
    """All rules, the surest first. Labels of named licenses are also found as SPDX identifiers and in addresses."""
    named = NAMES | creative_commons()
    words = {label: label.replace("-", " ").replace(".", " ") for label in named}
    groups = (
        (1.0, {label: [f"spdx license identifier {text}(?: only| or later)?"] for label, text in words.items()}),
        (0.95, NOTICES),
        (0.9, {label: [f"org licenses {text}"] for label, text in words.items()}),
        (0.8, named),
        (0.6, FAMILIES),
        (0.4, TERMS),
    )
    return [Rule(priority, label, keyword(pattern), pattern.replace("#", VERSION), confidence)
            for priority, (confidence, group) in enumerate(groups) for label, patterns in group.items() for pattern in patterns]


def gates(found: list[Rule]) -> dict[str, list[Rule]]:
    """The rules by a piece of their keyword: where a text lacks the piece, none of its rules can match."""
    by_gate = {}
    for rule in found:
        by_gate.setdefault(next((stem for stem in STEMS if stem in rule.keyword), rule.keyword), []).append(rule)
    return by_gate
