"""Recognising licences by their sentences.

A text is cut into sentences, each is normalised (lower case, only letters and digits,
single spaces) and searched for known licence sentences. It may hold several, as in a list
after a colon; each counts once, where it first stands. The
sequence of identifiers is then matched against ordered rules, the most specific first; what
a rule has matched is used up. Sentences of known kinds that no rule uses are reported too.
SPDX tags name their licences themselves; every identifier of a tag's expression counts.

Everything is built from column functions. Null and empty texts, and texts without a known
sentence, get empty lists. Rows are independent, so repeated rows get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every text that fits one of the patterns below holds one of these in lower case.
HINT = r"license|warranty|redistribution|permission|provided|reserved|endorse|domain|creative|cc0|cc[^a-z0-9]+by"

#: Known licence sentences: identifier and pattern in the normalised sentence; of those that fit at one place the first counts.
SENTENCES = (
    ("spdx-apache-2", r"spdx license identifier apache 2 0"),
    ("spdx-mit", r"spdx license identifier mit\b"),
    ("spdx-gpl-later", r"spdx license identifier gpl [23] 0 or later"),
    ("spdx-gpl-3", r"spdx license identifier gpl 3 0"),
    ("spdx-gpl-2", r"spdx license identifier gpl 2 0"),
    ("spdx-other", r"spdx license identifier [a-z0-9]+"),
    ("apache-2", r"licensed under the apache license,? version 2"),
    ("apache-2-use", r"you may not use this (file|work) except in compliance with the license"),
    ("apache-2-copy", r"you may obtain a copy of the license at"),
    ("apache-2-asis", r"distributed under the license is distributed on an as is basis"),
    ("cc-by-nc-sa-4", r"\bcc by nc sa 4 0|creative commons attribution noncommercial sharealike 4 0"),
    ("cc-by-nc-4", r"\bcc by nc 4 0|creative commons attribution noncommercial 4 0"),
    ("cc-by-sa-4", r"\bcc by sa 4 0|creative commons attribution sharealike 4 0"),
    ("cc-by-nd-4", r"\bcc by nd 4 0|creative commons attribution noderiv(ative)?s 4 0"),
    ("cc-by-4", r"\bcc by 4 0|creative commons attribution 4 0"),
    ("unlicense", r"free and unencumbered software released into the public domain"),
    ("cc0", r"\bcc0 1 0|dedicated to the public domain|released into the public domain"),
    ("lgpl-2.1-later", r"gnu (lesser|library) general public license.*version 2 1 .*any later version"),
    ("lgpl-3-later", r"gnu lesser general public license.*version 3 .*any later version"),
    ("lgpl-2.1", r"gnu lesser general public license (version|v) ?2 1"),
    ("lgpl-3", r"gnu lesser general public license (version|v) ?3"),
    ("lgpl", r"gnu (lesser|library) general public license"),
    ("agpl-3", r"gnu affero general public license"),
    ("gpl-later", r"gnu general public license.*(version [23]|either version).*(or at your option )?any later version"),
    ("gpl-3", r"gnu general public license,? (version|v) ?3"),
    ("gpl-2", r"gnu general public license,? (version|v) ?2"),
    ("gpl-any", r"gnu general public license"),
    ("mpl-2", r"mozilla public license,? (version|v) ?2"),
    ("epl-2", r"eclipse public license ((version|v) ?)?2"),
    ("epl-1", r"eclipse public license ((version|v) ?)?1"),
    ("boost-1", r"boost software license ((version|v) ?)?1"),
    ("artistic-2", r"artistic license ((version|v) ?)?2"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("mit-named", r"(under|of) the mit license"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-notice", r"above copyright notice and this permission notice shall be included"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-names", r"neither the name .* may be used to endorse or promote products"),
    ("no-warranty", r"(without warranty of any kind|without any warranty|provided .*as is)"),
    ("all-rights", r"all rights reserved"),
)

#: Licence rules, tried in this order: licence and the sentences it needs, one after the other.
RULES = (
    ("Apache-2.0", ("apache-2", "apache-2-use", "apache-2-copy", "apache-2-asis")),
    ("Apache-2.0", ("apache-2",)),
    ("Apache-2.0", ("spdx-apache-2",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "no-warranty")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "no-warranty")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "no-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-named",)),
    ("MIT", ("spdx-mit",)),
    ("ISC", ("isc-grant", "no-warranty")),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense", "no-warranty")),
    ("Unlicense", ("unlicense",)),
    ("AGPL-3.0", ("agpl-3",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-later", "no-warranty", "lgpl", "lgpl")),
    ("LGPL-2.1-or-later", ("lgpl-2.1-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later", "no-warranty", "lgpl", "lgpl")),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("LGPL-2.1", ("lgpl-2.1",)),
    ("LGPL-3.0", ("lgpl-3",)),
    ("LGPL", ("lgpl",)),
    ("GPL-or-later", ("gpl-later", "no-warranty", "gpl-any", "gpl-any")),
    ("GPL-or-later", ("gpl-later", "no-warranty", "gpl-any")),
    ("GPL-or-later", ("gpl-later",)),
    ("GPL-or-later", ("spdx-gpl-later",)),
    ("GPL-3.0", ("gpl-3",)),
    ("GPL-3.0", ("spdx-gpl-3",)),
    ("GPL-2.0", ("gpl-2",)),
    ("GPL-2.0", ("spdx-gpl-2",)),
    ("GPL", ("gpl-any",)),
    ("MPL-2.0", ("mpl-2",)),
    ("EPL-2.0", ("epl-2",)),
    ("EPL-1.0", ("epl-1",)),
    ("BSL-1.0", ("boost-1",)),
    ("Artistic-2.0", ("artistic-2",)),
    ("Zlib", ("zlib-grant",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC0-1.0", ("cc0",)),
)

#: An SPDX tag and its expression: identifiers joined by words in capitals, perhaps in brackets.
TAG = r"(?i:SPDX-License-Identifier):?[\x20\t(]*([A-Za-z0-9.+-]+(?:[\x20()]+(?:AND|OR|WITH)[\x20()]+[A-Za-z0-9.+-]+)*)"


def tagged(text: Column) -> Column:
    """The licences that SPDX tags name, without the exceptions to them."""
    plain = F.regexp_replace(F.array_join(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), " OR "), r"[\x20()]+WITH[\x20()]+[A-Za-z0-9.+-]+", "")
    names = F.transform(F.split(plain, r"[\x20()]+(?:AND|OR)[\x20()]+"), lambda n: F.regexp_replace(n, r"^(GPL-[23]\.0)-only$|\.$", "$1"))
    names = F.transform(names, lambda n: F.regexp_replace(n, r"^GPL-[23]\.0(\+|-or-later)$", "GPL-or-later"))
    return F.filter(names, lambda n: n != "")


def recognise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``licenses`` (distinct, in the order of the rules, then others from tags), ``license_sentences`` (the
    identifiers found, in order of the text) and ``unmatched_sentences`` (those no rule used)."""
    # A full stop ends a sentence only before white space or the end, so "2.0" stays whole,
    # and not after the "v." of a version.
    # A line break ends one after a mark; elsewhere it is the wrap of a longer sentence.
    # Colons and semicolons end none: tags and the usual headers go on after them.
    sentences = F.filter(F.split(text_col, r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n\s*\n"), lambda s: F.length(s) > 0)
    lower = lambda s: F.replace(F.lower(s), F.lit(".0+"), F.lit(".0 or later"))
    plain = F.transform(sentences, lambda s: F.trim(F.regexp_replace(lower(s), r"[^a-z0-9]+", " ")))
    anything = F.lit("|".join(f"(?:{pattern})" for _, pattern in SENTENCES))

    def known(sentence):
        return F.coalesce(*[F.when(F.regexp_like(sentence, F.lit(pattern)), F.lit(identifier))
                            for identifier, pattern in SENTENCES])

    found = F.flatten(F.transform(plain, lambda s: F.array_distinct(F.transform(F.regexp_extract_all(s, anything, F.lit(0)), known))))
    none = F.array().cast("array<string>")
    rows = docs.withColumn("license_sentences", F.when(F.regexp_like(F.lower(text_col), F.lit(HINT)), found).otherwise(none))
    rows = rows.withColumn("license_sentences", F.coalesce("license_sentences", none))

    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in needs)).alias("needs"))
                      for name, needs in RULES])
    sequence = F.array_join(F.transform("license_sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")

    def apply(state, rule):
        fits = F.contains(state["left"], rule["needs"])
        names = F.when(fits, F.array_union(state["names"], F.array(rule["name"]))).otherwise(state["names"])
        return F.struct(F.replace(state["left"], rule["needs"], F.lit("|")).alias("left"), names.alias("names"))

    state = F.aggregate(rules, F.struct(sequence.alias("left"), none.alias("names")), apply)
    rows = rows.withColumn("_matched", F.when(F.size("license_sentences") > 0, state))
    left = F.regexp_extract_all(F.col("_matched.left"), F.lit("<([^>]*)>"), F.lit(1))
    has_tag = F.exists("license_sentences", lambda s: F.startswith(s, F.lit("spdx")))
    names = F.when(has_tag, F.array_union("_matched.names", tagged(F.col(text_col)))).otherwise(F.col("_matched.names"))
    return rows.withColumns({"licenses": F.coalesce(names, none),
                             "unmatched_sentences": F.coalesce(F.array_remove(left, "spdx-other"), none)}).drop("_matched")
