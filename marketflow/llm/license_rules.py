"""Signature rules for licences: how texts name them and what their own wording says.

Rules read texts as lower-case words with one space between them, so "CC BY-NC 4.0" is
``cc by nc 4 0``. Every rule needs certain words in the text, and is tried only if all are there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A pattern for whole words. Rules of lower level win over those of higher level."""

    label: str
    kind: str
    pattern: re.Pattern[bytes]
    words: frozenset[str]  #: that a text needs for the rule to match; "license" stands for both spellings
    level: int
    weight: float  #: how sure a match is, from 0 to 1
    fixed: bool = False  #: stays even inside a match of another rule


#: Labels, and the names of each licence. A name's first word must be in every text that matches.
NAMES = {
    "mit-0": r"mit (?:0|no attribution)",
    "mit": r"mit|expat",
    "apache-1": r"apache(?: software)?(?: license)?(?: version)? 1(?: [01])?",
    "apache-2": r"apache(?: software)?(?: license)?(?: version| v)? ?v?2(?: 0)?",
    "bsd-0": r"0bsd|bsd (?:0|zero) clause",
    "bsd-2": r"bsd (?:2|two) clause|simplified bsd|freebsd",
    "bsd-3": r"bsd (?:3|three) clause|new bsd|revised bsd|modified bsd",
    "bsd-4": r"bsd (?:4|four) clause|original bsd",
    "isc": r"isc",
    "zlib": r"zlib",
    "unlicense": r"unlicense",
    "wtfpl": r"wtfpl|do what the fuck you want to public",
    "boost-1": r"boost software|bsl 1 0",
    "agpl-3": r"agpl(?: version| v)? ?v?3(?: 0)?|gnu affero general public license(?: version| v)? ?v?3(?: 0)?",
    "lgpl-2": r"lgpl(?: version| v)? ?v?2(?: [01])?|gnu (?:lesser|library) general public license(?: version| v)? ?v?2(?: [01])?",
    "lgpl-3": r"lgpl(?: version| v)? ?v?3(?: 0)?|gnu lesser general public license(?: version| v)? ?v?3(?: 0)?",
    "gpl-2": r"gpl(?: version| v)? ?v?2(?: 0)?|gnu general public license(?: version| v)? ?v?2(?: 0)?",
    "gpl-3": r"gpl(?: version| v)? ?v?3(?: 0)?|gnu general public license(?: version| v)? ?v?3(?: 0)?",
    "gfdl": r"gfdl|gnu free documentation",
    "mpl-1": r"mpl 1 [01]|mozilla public license(?: version)? 1 [01]",
    "mpl-2": r"mpl 2 0|mozilla public license(?: version)? 2(?: 0)?",
    "epl-1": r"epl 1 0|eclipse public license(?: version)? 1(?: 0)?",
    "epl-2": r"epl 2 0|eclipse public license(?: version)? 2(?: 0)?",
    "cddl-1": r"cddl(?: 1 [01])?|common development and distribution",
    "eupl-1": r"eupl(?: 1 [012])?|european union public",
    "cecill": r"cecill",
    "artistic-1": r"artistic license 1(?: 0)?|artistic 1 0",
    "artistic-2": r"artistic license 2(?: 0)?|artistic 2 0",
    "postgresql": r"postgresql",
    "python-2": r"python software foundation|psf",
    "ruby": r"ruby",
    "php-3": r"php(?: 3 0[01])?",
    "openssl": r"openssl",
    "ms-pl": r"ms pl|microsoft public",
    "ms-rl": r"ms rl|microsoft reciprocal",
    "ofl-1": r"ofl(?: 1 [01])?|sil open font",
    "osl-3": r"osl 3 0|open software license 3 0",
    "afl-3": r"afl 3 0|academic free license 3 0",
    "upl-1": r"upl 1 0|universal permissive",
    "sspl-1": r"sspl(?: 1 0)?|server side public",
    "elastic-2": r"elastic(?: license)? 2 0",
    "busl-1": r"busl 1 1|business source",
    "mulan-2": r"mulan psl|mulan permissive",
    "blueoak-1": r"blueoak 1 0 0|blue oak model",
    "odbl-1": r"odbl|open database",
    "odc-by-1": r"odc by|open data commons attribution",
    "pddl-1": r"pddl|public domain dedication and",
    "openrail": r"openrail|bigscience openrail",
    "cc0": r"cc0(?: 1 0)?|cc zero|creative commons zero",
    "cc-by-nc-nd": r"(?:cc by|creative commons attribution) (?:nc|noncommercial|non commercial) (?:nd|noderivatives|no derivatives)(?: [1-4] [05])?",
    "cc-by-nc-sa": r"(?:cc by|creative commons attribution) (?:nc|noncommercial|non commercial) (?:sa|sharealike|share alike)(?: [1-4] [05])?",
    "cc-by-nc": r"(?:cc by|creative commons attribution) (?:nc|noncommercial|non commercial)(?: [1-4] [05])?",
    "cc-by-nd": r"(?:cc by|creative commons attribution) (?:nd|noderivatives|no derivatives)(?: [1-4] [05])?",
    "cc-by-sa": r"(?:cc by|creative commons attribution) (?:sa|sharealike|share alike)(?: [1-4] [05])?",
    "cc-by": r"(?:cc by|creative commons attribution)(?: [1-4] [05])?",
}

#: How texts state a licence: kind, pattern around its name, words that it needs, and how sure it is.
FORMS = [
    ("tag", r"spdx license identifier {}", "spdx license", 1.0),
    ("notice", r"(?:licensed|relicensed|released|distributed|redistributed|published|shared|available|provided|covered|free)(?: to you)? under (?:the )?(?:terms of (?:the )?)?(?:{})(?: license)?", "under", 0.95),
    ("grant", r"under (?:the )?(?:terms of (?:the )?)?(?:{}) license", "under license", 0.9),
    ("subject", r"(?:subject to|governed by|pursuant to|permitted by) (?:the )?(?:terms of (?:the )?)?(?:{})(?: license)?", "the", 0.85),
    ("field", r"license(?: is| type| name)? (?:the )?(?:{})", "license", 0.8),
    ("name", r"(?:{}) license", "license", 0.6),
]

#: Sentences from the licences themselves, as their texts have them.
WORDINGS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3", "neither the name of the copyright holder nor the names of its contributors may be used"),
    ("bsd-2", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("boost-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("gpl-3", "either version 3 of the license or at your option any later version"),
    ("gpl-2", "either version 2 of the license or at your option any later version"),
    ("ofl-1", "this font software is licensed under the sil open font license"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
]

#: Phrases that always count where they stand, with just these words.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<= )(?:{pattern})(?= )".encode())


def signature_rules() -> list[Rule]:
    """All rules: fixed phrases, then licence wordings, then every name in every form, by level."""
    rules = [Rule(label, "phrase", _whole_words(phrase), frozenset(phrase.split()), 0, 1.0, True) for phrase, label in PHRASES.items()]
    rules += [Rule(label, "wording", _whole_words(text.replace("license", "licen[cs]e")), frozenset(text.split()), 1, 1.0) for label, text in WORDINGS]
    for level, (kind, form, words, weight) in enumerate(FORMS, 2):
        for label, names in NAMES.items():
            for name in _alternatives(names):
                first = re.match(r"\(\?:([a-z0-9]+)|([a-z0-9]+)", name)
                needed = frozenset(words.split()) | ({first[2]} if first[2] else set())
                rules.append(Rule(label, kind, _whole_words(form.replace("{}", name).replace("license", "licen[cs]e")), needed, level, weight))
    return rules


def _alternatives(names: str) -> list[str]:
    """The parts of a pattern between bars that are in no brackets."""
    parts, depth = [""], 0
    for letter in names:
        depth += {"(": 1, ")": -1}.get(letter, 0)
        if letter == "|" and not depth:
            parts.append("")
        else:
            parts[-1] += letter
    return parts
