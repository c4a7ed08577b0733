"""Software and content licences named or quoted in texts, by their sentences.

Texts are split into sentences, sentences are normalised (case, punctuation,
comment marks and spelling), and each known one becomes an identifier.  Ordered
rules then read the sequence of identifiers: a rule that finds its sequence
names a licence and uses it up, so a long licence is named once and not again
by a rule for one of its parts.  DataFrame functions only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names under which a licence is granted or tagged, as they read when normalised.
NAMES = {
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0", "apache 2.0 license"],
    "MIT": ["mit license", "mit", "expat license"],
    "BSD-2-Clause": ["bsd 2 clause license", "bsd 2 clause", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "bsd 3 clause", "new bsd license", "modified bsd license"],
    "ISC": ["isc license", "isc"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl version 2", "gpl version 2", "gpl 2.0", "gplv2",
                "gpl 2.0 only", "gpl 2.0 or later"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl version 3", "gpl version 3", "gpl 3.0", "gplv3",
                "gpl 3.0 only", "gpl 3.0 or later"],
    "LGPL-2.1": ["gnu lesser general public license version 2.1", "lgpl 2.1", "lgpl 2.1 only", "lgpl 2.1 or later"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl 3.0", "lgpl 3.0 only", "lgpl 3.0 or later"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl 3.0", "agpl 3.0 only", "agpl 3.0 or later"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license 2.0", "mpl 2.0"],
    "CC0-1.0": ["cc0 1.0", "cc0 1.0 universal", "creative commons zero 1.0"],
    "CC-BY-4.0": ["cc by 4.0", "creative commons attribution 4.0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4.0", "creative commons attribution sharealike 4.0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4.0", "creative commons attribution noncommercial 4.0 international license"],
    "Unlicense": ["unlicense"],
}

# Sentences of licence texts and notices, normalised, with their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and/or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-notice",
    "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-names",
    "you may not use this file except in compliance with the license": "apache-comply",
    "this program is free software you can redistribute it and/or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 2 of the license or at your option any "
    "later version": "gpl2-notice",
    "this program is free software you can redistribute it and/or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 3 of the license or at your option any "
    "later version": "gpl3-notice",
    # With semicolons, as the GPL prints it for version 2, the notice is three sentences.
    "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the "
    "free software foundation": "gpl-terms",
    "either version 2 of the license or at your option any later version": "version-2-or-later",
    "either version 3 of the license or at your option any later version": "version-3-or-later",
    "this program is free software you can redistribute it and/or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation either version 3 of the license or at your option any "
    "later version": "lgpl3-notice",
    "this program is free software you can redistribute it and/or modify it under the terms of the gnu affero general "
    "public license as published by the free software foundation either version 3 of the license or at your option any "
    "later version": "agpl3-notice",
    "you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by "
    "the free software foundation": "lgpl-terms",
    "either version 2.1 of the license or at your option any later version": "version-2.1-or-later",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-terms",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl-copy",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "all rights reserved": "rights-reserved",
} | {f"granted under {name}": f"grant:{license}" for license, names in NAMES.items() for name in names}

# Rules in the order in which they are tried: licence and sequence of identifiers.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["grant:Apache-2.0", "apache-comply"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("GPL-2.0-or-later", ["gpl2-notice"]),
    ("GPL-3.0-or-later", ["gpl3-notice"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version-2-or-later"]),
    ("GPL-3.0-or-later", ["gpl-terms", "version-3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-notice"]),
    ("AGPL-3.0-or-later", ["agpl3-notice"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "version-2.1-or-later"]),
    ("MPL-2.0", ["mpl-terms", "mpl-copy"]),
    ("Unlicense", ["unlicense-grant"]),
    *[(license, [f"grant:{license}"]) for license in NAMES],
    ("Proprietary", ["rights-reserved"]),
]

# Any text that holds a known sentence holds one of these: "under" or "identifier" if it
# grants a licence by name (see _GRANT), or else the sentence's longest word.
_HINT = "(?iu)" + "|".join(sorted({"under", "identifier"} | {
    max(re.findall("[a-z]+", sentence), key=len).replace("license", "licen[sc]e")
    for sentence in SENTENCES if not sentence.startswith("granted under ")}))

# Ways to say that something is under a licence.
_GRANT = (r"^(((this|the) )?(\w+ ){0,2}(is |are )?(licensed|released|distributed|published|available|provided)"
          r"( to you)? under( the)?( terms of)?( the)?( a)?|spdx license identifier) ")

# Known sentences with a gap, where every notice has words of its own: how they read, and what SENTENCES has there.
_GAPS = [
    (r"^neither the names? of .{1,200}? nor the names of (its|their|any) contributors ",
     "neither the name of the copyright holder nor the names of its contributors "),
    (r"^.{1,80}? is free software you can ", "this program is free software you can "),
    (r"^(if a copy of the mpl .{1,80} you can obtain one at) .*", "$1"),
    # A licence's name ends before the first word that cannot belong to it.
    (f"^(granted under ({'|'.join(re.escape(name) for name in sorted(sum(NAMES.values(), []), key=len, reverse=True))}))"
     " (see|as|which|and|or|with|in|for|unless|you|copyright|the|at) .*", "$1"),
]


def _normalised(sentence: Column) -> Column:
    text = F.regexp_replace(F.lower(sentence), "licence", "license")
    # A notice may add a short name for the licence: Apache License, Version 2.0 (the "License").
    text = F.regexp_replace(text, r"\(the \W*license\W*\)\W*$", "")
    text = F.regexp_replace(text, r"[^a-z0-9./]+|\.(?!\d)|(?<!\w)/|/(?!\w)", " ")
    text = F.regexp_replace(F.trim(F.regexp_replace(text, " +", " ")), r"^\d\.? (?=redist|neither)", "")
    text = F.regexp_replace(text, _GRANT, "granted under ")
    for pattern, known in _GAPS:
        text = F.regexp_replace(text, pattern, known)
    return text


def _identifiers(text: Column) -> Column:
    """Known sentences of a text, in order; lines and sentence ends part sentences."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    # Licence texts are wrapped: a long line without an end goes on in the next, unless that starts a notice.
    joined = F.regexp_replace(
        text, r"(?<=[^\n]{50}[\w,])[ \t]*\r?\n[ \t/*#;]*(?=[\w(\"])(?!This|Licensed|Released|Distributed|SPDX|All rights)", " ")
    # A choice of two licences is two grants.
    joined = F.regexp_replace(joined, r"(?i)\bunder either (?:of )?(?:the )?([^\n;]{3,60}?),? or (?:the )?",
                              "under $1\nLicensed under ")
    sentences = F.split(joined, r"[\r\n]+|(?<=[.!?;])\s+|(?<=(?:conditions|met):)\s+")
    return F.filter(F.transform(sentences, lambda s: F.try_element_at(known, _normalised(s))), lambda s: s.isNotNull())


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences of every text that holds a known licence sentence.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``sentences``
    (identifiers in the order of the text) and ``licenses`` (names in the order
    of the rules, each once; empty if no rule reads the sequence).  Texts that
    are null or empty or hold no known sentence give no row; repeated rows give
    a row each; other columns are ignored.
    """
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f"|{'|'.join(ids)}|").alias("ids"))
                      for name, ids in RULES])
    # Every identifier stands between bars of its own, so sequences can be found and cut out as text.
    start = F.struct(F.concat(F.lit("|"), F.array_join("sentences", "|"), F.lit("|")).alias("rest"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["ids"])
        return F.struct(
            F.when(hit, F.replace(state["rest"], rule["ids"], F.lit("|"))).otherwise(state["rest"]).alias("rest"),
            F.when(hit, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"))

    found = (docs.where(F.col("text").rlike(_HINT))
             .select(F.col("doc_id").cast("long").alias("doc_id"), _identifiers(F.col("text")).alias("sentences"))
             .where(F.size("sentences") > 0))
    return found.select("doc_id", "sentences", F.array_distinct(
        F.aggregate(rules, start, apply, lambda state: state["found"])).alias("licenses"))
