"""License statements in text, found by ordered signature rules.

Texts are scanned as words: letters and digits in lower case, anything else
only separates them. A document is scanned only if it holds words that some rule
needs, and a rule runs only where its own keyword stands. Each match covers a range
of words; a match that lies within one of a higher-ranked rule is dropped, so
that "cc by nc" is not also reported as "cc by".

All steps are built-in column functions; positions come from numbering the
words of a scanned text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.llm.text import bound

#: One word of a text: letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Signature:
    """``pattern``: regular expressions of consecutive words, separated by
    spaces. ``weight``: how certain a match is, 0 to 1. ``signs``: every match
    holds one of these; by default, the keyword."""
    label: str
    pattern: str
    weight: float
    name: str = ""
    signs: tuple[str, ...] = ()

    @property
    def keyword(self) -> str:
        """The longest piece of the name that every match holds as it is."""
        fixed = re.split(r"\([^)]*\)\??|.\?|\[[^]]*\]", self.name or self.pattern)
        return max((x.strip() for x in fixed), key=len)


#: The phrases that are always reported.
BASE = (
    Signature("mit", "under the mit license", 1.0),
    Signature("apache-2", "apache license version 2", 1.0),
    Signature("cc-by-nc", "cc by nc", 1.0),
)

#: Licenses by label: the ways their names are written.
NAMES = {
    "mit": ("mit", "x11", "expat"),
    "mit-0": ("mit 0", "mit no attribution"),
    "apache-1": ("apache software( license)? version 1( [01])?", "apache 1( [01])?"),
    "apache-2": ("apache( software)? license v?2( 0)?", "apache v?2( 0)?", "apache license version 2( 0)?"),
    "bsd-2": ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"),
    "bsd-3": ("bsd 3 clause", "3 clause bsd", "(new|modified|revised) bsd"),
    "bsd-4": ("bsd 4 clause", "4 clause bsd", "original bsd"),
    "0bsd": ("0bsd", "zero clause bsd"),
    "gpl-2": ("gnu general public license v(ersion)? ?2( 0)?", "gnu general public license version 2( 0)?",
              "gpl ?v?2( 0)?", "gpl version 2"),
    "gpl-3": ("gnu general public license version 3( 0)?", "gnu general public license v3", "gplv?3( 0)?",
              "gpl v?3( 0)?", "gpl version 3"),
    "lgpl-2": ("gnu (lesser|library) general public license v(ersion)? ?2( [01])?",
               "gnu (lesser|library) general public license version 2( [01])?", "lgplv?2( [01])?", "lgpl v?2( [01])?"),
    "lgpl-3": ("gnu lesser general public license version 3( 0)?", "lgplv?3( 0)?", "lgpl v?3( 0)?"),
    "agpl-3": ("gnu affero general public license version 3( 0)?", "agplv?3( 0)?", "agpl v?3( 0)?"),
    "gfdl": ("gnu free documentation license( version 1 [123])?",),
    "mpl-1": ("mozilla public license version 1( [01])?",),
    "mpl-2": ("mozilla public license v(ersion)? ?2( 0)?", "mozilla public license version 2( 0)?", "mpl 2( 0)?"),
    "epl-1": ("eclipse public license( v| version)? ?1( 0)?",),
    "epl-2": ("eclipse public license v(ersion)? ?2( 0)?", "eclipse public license version 2( 0)?"),
    "edl-1": ("eclipse distribution license( version 1( 0)?)?",),
    "cddl": ("common development and distribution license( version 1 [01])?",),
    "cpl": ("common public license( version 1 0)?",),
    "eupl": ("european union public licen[cs]e( version 1 [012])?",),
    "isc": ("isc",),
    "zlib": ("zlib", "zlib libpng"),
    "libpng": ("libpng( version 2)?",),
    "unlicense": ("unlicense",),
    "wtfpl": ("do what the fuck you want to public license", "wtfpl"),
    "boost": ("boost software license( version 1 0)?", "boost software"),
    "artistic-1": ("artistic license 1( 0)?", "perl artistic"),
    "artistic-2": ("artistic license( version)? 2( 0)?", "artistic 2( 0)?"),
    "postgresql": ("postgresql",),
    "python": ("python software foundation( license version 2)?", "psf"),
    "ruby": ("ruby",),
    "php": ("php( license)?( version)? 3( 0[01])?",),
    "openssl": ("openssl",),
    "ofl": ("sil open font( license)?( version)?( 1 [01])?", "open font"),
    "odbl": ("open database( license)?( version 1 0)?",),
    "pddl": ("public domain dedication and license",),
    "odc-by": ("open data commons attribution( license)?",),
    "afl": ("academic free( license)?( version)?( [123] [012])?",),
    "osl": ("open software license( version)? [123] [01]",),
    "ms-pl": ("microsoft public( license)?",),
    "ms-rl": ("microsoft reciprocal( license)?",),
    "ncsa": ("ncsa( open source)?", "university of illinois ncsa( open source)?"),
    "upl": ("universal permissive( license)?( version 1 0)?",),
    "vim": ("vim",),
    "bsl": ("business source( license)?( 1 1)?",),
    "sspl": ("server side public( license)?( version 1)?",),
    "elastic-2": ("elastic license( version)? 2( 0)?",),
    "openrail": ("(creativeml )?open ?rail( m)?", "bigscience( open)? rail"),
    "cc0": ("cc0( 1 0)?( universal)?", "creative commons zero", "cc zero"),
    "gpl": ("gnu general public", "gnu gpl", "gpl"),
    "lgpl": ("gnu (lesser|library) general public", "lgpl"),
    "agpl": ("gnu affero general public", "agpl"),
    "bsd": ("bsd( style)?",),
    "apache": ("apache( software)?",),
    "mpl": ("mozilla public", "mpl"),
    "epl": ("eclipse public",),
    "creative-commons": ("creative commons",),
}

#: Creative Commons licenses: short form after "cc", and in words.
COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(ative)?s?( works)?",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(ative)?s?( works)?",
}

#: What is said of a work that is under a license, besides "licensed".
GIVEN = ("released", "distributed", "available", "published", "provided")
#: Ways a license is declared, ``{}`` standing for its name, with their signs.
DECLARED = (
    (f"(licen[cs]ed|{'|'.join(GIVEN)}) under( the)?( terms of)?( the)? {{}}( licen[cs]e)?", 0.95,
     ("licen", *(f"{given} under" for given in GIVEN))),
    ("{} licen[cs]ed?", 0.8, ("licen",)),
    ("(spdx )?licen[cs]e( identifier)? {}", 0.8, ("licen",)),
)

#: Sentences from the license texts themselves.
SENTENCES = (
    Signature("mit", "permission is hereby granted free of charge to any person obtaining a copy", 0.9),
    Signature("isc", "permission to use copy modify and or distribute this software for any purpose", 0.9),
    Signature("bsd", "redistribution and use in source and binary forms with or without modification", 0.9),
    Signature("gpl", "this program is free software you can redistribute it and or modify", 0.9),
    Signature("zlib", "this software is provided as is without any express or implied warranty", 0.7),
    Signature("unlicense", "this is free and unencumbered software released into the public domain", 0.95),
    Signature("public-domain", "(dedicated to|released into|in) the public domain", 0.7),
    Signature("all-rights-reserved", "all rights reserved", 0.5),
    Signature("copyright", "copyright( c)? (19|20)[0-9][0-9]", 0.4),
)


def signatures() -> list[Signature]:
    """All rules in order of rank: base phrases, then versioned names before
    the families that contain them, each in every way it is declared, then
    sentences."""
    commons = {f"cc-{short.replace(' ', '-')}": (f"cc {short}( [1234] [05])?",
                                                 f"creative commons {long}( [1234] [05])?( international)?")
               for short, long in sorted(COMMONS.items(), key=lambda x: -len(x[0]))}
    declared = [Signature(label, form.format(f"({name})"), weight, name, signs)
                for label, names in (commons | NAMES).items() for name in names for form, weight, signs in DECLARED]
    short = [Signature(label, names[0], 0.7) for label, names in commons.items()]
    return [*BASE, *declared, *short, *SENTENCES]


def may_match(text: Column, rules: list[Signature]) -> Column:
    """Whether words separated by single spaces hold a sign of any rule."""
    signs = {sign for rule in rules for sign in rule.signs or (rule.keyword,)}
    found = F.lit(False)
    for sign in sorted(signs):
        if not any(other in sign for other in signs - {sign}):
            found = found | F.contains(text, F.lit(sign))
    return found


def numbered_pattern(pattern: str) -> str:
    """``pattern`` for a text whose words carry their number, such as
    ``" 4:under 5:the "``; the first group is the first word's number."""
    spaced = re.sub(r"\( ", "(?: ", pattern.replace(" ?", r"(?: \d+:)?"))
    spaced = re.sub(r"\((?!\?)", "(?:", spaced)
    return r" (\d+):" + re.sub(r" (?!\\d)", r" \\d+:", spaced) + "(?= )"


def scan(words: Column, rules: list[Signature]) -> Column:
    """Matches of every rule in an array of words:
    ``array<struct<rank, label, weight, start, stop>>``."""
    table = F.array(*(F.struct(F.lit(k).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.weight).alias("weight"),
                               F.lit(r.keyword).alias("keyword"), F.lit(numbered_pattern(r.pattern)).alias("pattern"))
                      for k, r in enumerate(rules)))
    plain = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    numbered = F.concat(F.lit(" "), F.array_join(
        F.transform(words, lambda w, i: F.concat(i.cast("string"), F.lit(":"), w)), " "), F.lit(" "))

    def matches(texts: Column) -> Column:
        def of_rule(rule: Column) -> Column:
            found = F.regexp_extract_all(texts["numbered"], rule["pattern"], F.lit(0))
            return F.transform(found, lambda m: F.struct(
                rule["rank"], rule["label"], rule["weight"],
                F.regexp_extract(m, r"^ (\d+):", 1).cast("int").alias("start"),
                (F.regexp_extract(m, r" (\d+):[^ ]*$", 1).cast("int") + 1).alias("stop")))
        gated = F.filter(table, lambda r: F.contains(texts["plain"], r["keyword"]))
        return F.flatten(F.transform(gated, of_rule))

    return bound(F.struct(plain.alias("plain"), numbered.alias("numbered")), matches)


def resolve(found: Column) -> Column:
    """``struct<stop, labels, score>`` of the matches that lie within no
    other; of matches of the same words, the first in rank counts.

    From left to right, the longest first, a match lies within an earlier one
    if the furthest end so far reaches its own.
    """
    ordered = F.array_sort(found, lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).when(
        a["stop"] != b["stop"], b["stop"] - a["stop"]).otherwise(a["rank"] - b["rank"]))
    nothing = F.struct(F.lit(0).alias("stop"), F.array().cast("array<string>").alias("labels"),
                       F.lit(0.0).alias("score"))
    return F.aggregate(ordered, nothing, lambda kept, m: F.when(m["stop"] > kept["stop"], F.struct(
        m["stop"].alias("stop"), F.array_union(kept["labels"], F.array(m["label"])).alias("labels"),
        F.greatest(kept["score"], m["weight"]).alias("score"))).otherwise(kept))


def detect(documents: DataFrame, rules: list[Signature] | None = None) -> DataFrame:
    """Add ``n_words``, ``matches`` (every rule's, with ranges of words) and
    ``found`` (see :func:`resolve`) to documents with a ``text``.

    ``rules`` are in order of rank. Null, empty and unmatched texts have no
    matches and a score of 0.
    """
    lower = F.lower(F.coalesce("text", F.lit("")))
    rules = rules or signatures()
    words = F.regexp_extract_all(lower, F.lit(f"({WORD})"), F.lit(1))
    none = F.array().cast("array<struct<rank:int,label:string,weight:double,start:int,stop:int>>")
    scanned = bound(F.regexp_replace(lower, F.lit(BETWEEN), F.lit(" ")), lambda text: may_match(text, rules))
    matches = F.when(scanned, bound(words, lambda w: scan(w, rules))).otherwise(none)
    return (documents.withColumn("n_words", F.regexp_count(lower, F.lit(WORD)).cast("long"))
            .withColumn("matches", matches).withColumn("found", resolve(F.col("matches"))))
