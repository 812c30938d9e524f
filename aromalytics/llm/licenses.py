"""License statements in whole texts, by ordered signature rules.

Every license family has hand-written patterns for its name and its short identifier;
each is set into the forms in which licenses are stated (an SPDX tag, a grant such as
"released under ...", a link, the bare title), which gives some hundreds of expressions.
Signatures are added that one license has to itself: its address and the opening words of
its text. Expressions run only on texts that hold a fixed part of them, which is read off
the expression. Rules are ordered by priority: a finding that lies within a finding of an earlier rule is dropped, so that
"GNU Lesser General Public License" is not reported as the GPL as well.

Texts are compared as words: runs of digits, lower-cased A-Z letters and all characters
beyond ASCII, so that punctuation and line breaks inside a statement do not matter. The
time for a text grows with its length, however many statements it holds.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .text_batches import map_texts

# Fixed phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, identifier and name; a family comes before those its names contain.
FAMILIES = (
    ("cc-by-nc-sa", r"cc by nc sa(?: \d 0)?", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", r"cc by nc nd(?: \d 0)?", r"creative commons attribution non ?commercial no ?deriv\w*"),
    ("cc-by-nc", r"cc by nc(?: \d 0)?", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", r"cc by sa(?: \d 0)?", r"creative commons attribution share ?alike"),
    ("cc-by-nd", r"cc by nd(?: \d 0)?", r"creative commons attribution no ?deriv\w*"),
    ("cc-by", r"cc by(?: \d 0)?", r"creative commons attribution"),
    ("cc0", r"cc0(?: 1 0)?", r"cc0 (?:public domain|universal)\w*"),
    ("agpl-3", r"(?:gnu )?agpl ?(?:v ?|version )?3(?: 0)?(?: only| or later)?", r"(?:gnu )?affero general public license"),
    ("lgpl-2", r"(?:gnu )?lgpl ?(?:v ?|version )?2(?: [01])?(?: only| or later)?", r"(?:gnu )?(?:lesser|library) general public license(?: \w+)? 2"),
    ("lgpl-3", r"(?:gnu )?lgpl ?(?:v ?|version )?3(?: 0)?(?: only| or later)?", r"(?:gnu )?lesser general public license(?: version| v)? 3"),
    ("lgpl", r"(?:gnu )?lgpl", r"(?:gnu )?(?:lesser|library) general public license"),
    ("gpl-2", r"(?:gnu )?gpl ?(?:v ?|version )?2(?: 0)?(?: only| or later)?", r"(?:gnu )?general public license(?: version| v)? 2"),
    ("gpl-3", r"(?:gnu )?gpl ?(?:v ?|version )?3(?: 0)?(?: only| or later)?", r"(?:gnu )?general public license(?: version| v)? 3"),
    ("gpl", r"(?:gnu )?gpl", r"(?:gnu )?general public license"),
    ("gfdl", r"gfdl(?: 1 \d)?", r"(?:gnu )?free documentation license"),
    ("apache-2", r"apache 2(?: 0)?", r"apache (?:software )?license(?: version)? 2(?: 0)?"),
    ("apache-1", r"apache 1(?: \d)?", r"apache (?:software )?license(?: version)? 1(?: \d)?"),
    ("mit-0", r"mit 0", r"mit no attribution(?: license)?"),
    ("mit", r"mit", r"(?:mit|expat) (?:style )?licen[sc]e"),
    ("bsd-2", r"bsd 2 clause", r"(?:simplified|freebsd|2 clause|two clause) bsd licen[sc]e"),
    ("bsd-3", r"bsd 3 clause", r"(?:new|revised|modified|3 clause|three clause) bsd licen[sc]e"),
    ("bsd-4", r"bsd 4 clause", r"(?:original|4 clause|four clause) bsd licen[sc]e"),
    ("bsd", r"0?bsd", r"bsd (?:style )?licen[sc]e"),
    ("mpl-2", r"mpl 2(?: 0)?", r"mozilla public license(?: version| v)? 2(?: 0)?"),
    ("mpl", r"mpl(?: 1 [01])?", r"mozilla public license"),
    ("epl-2", r"epl 2(?: 0)?", r"eclipse public license(?: version| v)? 2(?: 0)?"),
    ("epl", r"epl(?: 1 0)?", r"eclipse public license"),
    ("cddl", r"cddl(?: 1 \d)?", r"common development and distribution license"),
    ("eupl", r"eupl(?: 1 \d)?", r"european union public licen[sc]e"),
    ("isc", r"isc", r"isc licen[sc]e"),
    ("zlib", r"zlib", r"zlib (?:libpng )?licen[sc]e"),
    ("bsl-1", r"bsl 1(?: 0)?", r"boost software license"),
    ("artistic-2", r"artistic 2(?: 0)?", r"artistic license(?: version| v)? 2(?: 0)?"),
    ("artistic", r"artistic(?: 1 0)?", r"artistic license"),
    ("unlicense", r"unlicense", r"the unlicense"),
    ("wtfpl", r"wtfpl", r"do what the fuck you want to public license"),
    ("ofl-1", r"ofl 1(?: 1)?", r"(?:sil )?open font license"),
    ("odbl", r"odbl(?: 1 0)?", r"open (?:data commons )?(?:open )?database license"),
    ("pddl", r"pddl(?: 1 0)?", r"public domain dedication and license"),
    ("psf-2", r"psf 2(?: 0)?", r"python software foundation license"),
    ("ms-pl", r"ms pl", r"microsoft public license"),
    ("postgresql", r"postgresql", r"postgresql licen[sc]e"),
    ("public-domain", r"public domain", r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    ("proprietary", r"proprietary", r"all rights (?:are )?reserved"),
)

# Form of statement, expression around identifier or name, and how sure it is.
FORMS = (
    ("tag", r"spdx license identifier {id}", 1.0),
    ("grant", r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of the )?(?:{name}|{id})", 0.95),
    ("link", r"(?:opensource org|creativecommons org|gnu org|spdx org) licenses {id}", 0.9),
    ("field", r"licen[sc]e (?:is )?(?:{name}|{id})", 0.8),
    ("title", r"{name}", 0.6),
)

# Families whose identifier means the license wherever it stands.
TELLING = {"cc-by-nc-sa", "cc-by-nc-nd", "cc-by-nc", "cc-by-sa", "cc-by-nd", "cc0", "agpl-3", "lgpl-2", "lgpl-3", "lgpl",
           "gpl-2", "gpl-3", "bsd-2", "bsd-3", "bsd-4", "mpl-2", "epl-2", "cddl", "eupl", "odbl"}

# What only one license has: its address, its versioned short name, the opening words of its text.
SIGNATURES = (
    ("cc-by-nc-sa", r"creativecommons org licenses by nc sa(?: \d \d)?", 0.9),
    ("cc-by-nc-nd", r"creativecommons org licenses by nc nd(?: \d \d)?", 0.9),
    ("cc-by-nc", r"creativecommons org licenses by nc(?: \d \d)?", 0.9),
    ("cc-by-sa", r"creativecommons org licenses by sa(?: \d \d)?", 0.9),
    ("cc-by-nd", r"creativecommons org licenses by nd(?: \d \d)?", 0.9),
    ("cc-by", r"creativecommons org licenses by(?: \d \d)?", 0.9),
    ("cc-by", r"cc by [1-4] [05]", 0.6),
    ("cc0", r"creativecommons org publicdomain zero(?: 1 0)?", 0.9),
    ("apache-2", r"apache org licenses license 2 0", 0.9),
    ("apache-2", r"apache 2 0", 0.6),
    ("mpl-2", r"mozilla org mpl 2 0", 0.9),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated", 0.9),
    ("bsl-1", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software", 0.9),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted", 0.9),
    ("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee", 0.9),
    ("unlicense", r"this is free and unencumbered software released into the public domain", 0.9),
)


class Finding(NamedTuple):
    """A license statement: words from ``start`` up to ``end`` (exclusive)."""

    start: int
    end: int
    label: str
    sureness: float


# Every character outside words becomes a space, letters A-Z become lower-case.
WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


# Parts of an expression that differ between its matches: groups, sets, classes, optional characters.
VARIABLE = re.compile(r"\([^()]*\)\??|\[[^]]*\]|\\w\*|.\?")


def fixed_part(expression: str) -> bytes:
    """The longest string that every match of an expression of words holds."""
    return max(VARIABLE.split(expression), key=len).encode()


class LicenseScanner:
    """The compiled rules, in order of priority."""

    def __init__(self, families=FAMILIES, forms=FORMS, signatures=SIGNATURES, phrases=PHRASES):
        whole = lambda body: re.compile(f" {body}(?= )".encode())
        self.phrases = [(whole(phrase), label) for phrase, label in phrases.items()]
        self.families = []
        for label, ident, name in families:
            own = [*forms, ("identifier", "{id}", 0.6)] if label in TELLING else forms
            self.families.append((fixed_part(name), fixed_part(f" {ident} "), re.compile(f" {ident} ".encode()),
                                  [(whole(form.format(id=ident, name=name)), label, sure) for _, form, sure in own]))
        self.signatures = [(fixed_part(body), (whole(body), label, sure)) for label, body, sure in signatures]

    @staticmethod
    def words(text: str) -> list[bytes]:
        return text.encode("utf-8", "surrogatepass").translate(WORDS_ONLY).split()

    @staticmethod
    def places(pattern: re.Pattern, line: bytes):
        """(first word, end word) of every match in a line of words that begins and ends with a space."""
        start = at = 0
        for m in pattern.finditer(line):
            start += line.count(b" ", at, m.start())
            at = m.start()
            yield start, start + m[0].count(b" ")

    def phrase_findings(self, line: bytes) -> list[Finding]:
        return [Finding(a, b, label, 1.0) for pattern, label in self.phrases for a, b in self.places(pattern, line)]

    def rules(self, line: bytes):
        """The rules that can match in ``line``, in order of priority."""
        for name_part, ident_part, ident, rules in self.families:
            if name_part in line or ident_part in line and ident.search(line):
                yield from rules
        yield from (rule for part, rule in self.signatures if part in line)

    def findings(self, line: bytes) -> list[Finding]:
        """Findings of all rules; one inside an earlier rule's finding is suppressed."""
        kept: list[Finding] = []
        starts: list[int] = []
        reach: list[int] = []  # how far the findings up to each start extend
        for pattern, label, sure in self.rules(line):
            fresh = []
            for a, b in self.places(pattern, line):
                before = bisect_right(starts, a)
                if not before or reach[before - 1] < b:
                    fresh.append(Finding(a, b, label, sure))
            if fresh:
                kept = sorted(kept + fresh)
                starts = [f.start for f in kept]
                reach = list(accumulate((f.end for f in kept), max))
        return kept


def license_scan(documents: DataFrame) -> DataFrame:
    """Per document: its words, the places of the fixed phrases, and the licenses it states.

    ``labels`` are those of phrases and rules, ``score`` the sureness of the surest finding
    (0 without one). A NULL or empty text has no words and no labels, repeated rows are
    scanned alike, an empty table gives no rows, and other columns are ignored.
    """
    def make():
        scanner = LicenseScanner()

        def scan(text: str) -> tuple:
            words = scanner.words(text)
            line = b" " + b" ".join(words) + b" "
            base, found = scanner.phrase_findings(line), scanner.findings(line)
            starts = [f.start for f in base]
            labels = {f.label for f in base}
            return (len(words), len(base), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(labels)), ",".join(sorted(labels | {f.label for f in found})),
                    max((f.sureness for f in base + found), default=0.0))

        return scan

    schema = (T.StructType().add("n_words", T.LongType()).add("n_base", T.LongType()).add("first_word", T.LongType())
              .add("last_word", T.LongType()).add("base_labels", T.StringType()).add("labels", T.StringType())
              .add("score", T.DoubleType()))
    return map_texts(documents, make, schema)
