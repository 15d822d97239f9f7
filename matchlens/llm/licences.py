"""Licence recognition by sentence rules.

Known sentences are looked for in normalised texts, however their lines are wrapped or marked as comments.  Known sentences become identifiers, and ordered rules over the sequence
of a document's identifiers name its licences.  Everything runs on built-in functions; only documents with a word that
every known sentence has one of are searched at all.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.staging import whole_text
from matchlens.tables import read_table

# Licences by the names under which texts declare them, normalised and without a leading "the".
LICENCE_NAMES = {
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"),
    "MIT": ("mit license", "mit licence", "mit"),
    "ISC": ("isc license", "isc"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "bsd 3 clause"),
    "GPL-2.0": (
        "gnu general public license version 2",
        "gnu general public license v2 0",
        "gnu gpl version 2",
        "gpl 2 0",
        "gpl 2 0 only",
        "gpl 2 0 or later",
        "gplv2",
    ),
    "GPL-3.0": (
        "gnu general public license version 3",
        "gnu general public license v3 0",
        "gnu gpl version 3",
        "gpl 3 0",
        "gpl 3 0 only",
        "gpl 3 0 or later",
        "gplv3",
    ),
    "LGPL-2.1": ("gnu lesser general public license version 2 1", "lgpl 2 1", "lgpl 2 1 only", "lgpl 2 1 or later"),
    "LGPL-3.0": ("gnu lesser general public license version 3", "lgpl 3 0", "lgpl 3 0 only", "lgpl 3 0 or later"),
    "AGPL-3.0": ("gnu affero general public license version 3", "agpl 3 0", "agpl 3 0 only", "agpl 3 0 or later"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "CC0-1.0": ("cc0 1 0", "cc0", "creative commons zero v1 0 universal"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international license"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"),
    "CC-BY-ND-4.0": ("cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"),
    "CC-BY-NC-SA-4.0": ("cc by nc sa 4 0", "creative commons attribution noncommercial sharealike 4 0 international license"),
    "CC-BY-NC-ND-4.0": ("cc by nc nd 4 0", "creative commons attribution noncommercial noderivatives 4 0 international license"),
}

# Sentences of licence texts and notices, as published.
LICENCE_SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
}

# Which identifiers, in this order, make which licence.  Earlier rules take their sentences first.
LICENCE_RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-grant",)),
    ("ISC", ("isc-grant",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("MPL-2.0", ("mpl-subject",)),
    ("Unlicense", ("public-domain",)),
    *((licence, (f"declares-{licence}",)) for licence in LICENCE_NAMES),
]

# Every known sentence has one of these.
MARKERS = r"(?i)licen[sc]e|permi(?:ssion|tted)|redistribut|public\s+domain"
# In a searched text, END stands between sentences, and LINE before a line that may go on with a sentence or open one.
END, LINE = "\x02", "\x03"
OPENING = (
    r"(?:(?:this|the|all) (?:\w+ ){1,3}(?:is|are) )?(?:dual )?(?:licensed|released|distributed|published|(?:made )?available)"
    r" under (?:the |an? )?(?:terms of )?(?:the |an? )?"
)
DECLARATION = rf"^{OPENING}|^.*spdx license identifier "


def normalised(sentence: Column) -> Column:
    """Lower case, only letters and digits between single spaces; the usual openings of a declaration as one."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    plain = F.regexp_replace(plain, "^neither the name of .* nor the names", "neither the name of nor the names")
    return F.regexp_replace(plain, DECLARATION, "under ")


def searchable(text: Column) -> Column:
    """Lower case, only letters and digits between single spaces, ``END`` and ``LINE``."""
    text = F.regexp_replace(F.translate(text, END + LINE, "  "), r"(?<=[.!?])\s+", END)
    text = F.regexp_replace(text, r"\n(?=\s*[^a-z\s])", LINE)
    return F.regexp_replace(F.lower(text), f"[^a-z0-9{END}{LINE}]+", " ")


def sentence_pattern() -> str:
    """Finds the known sentences in a searchable text, the longest that fits first."""
    texts = [re.sub("[^a-z0-9]+", " ", text.lower()).strip() for text in LICENCE_SENTENCES.values()]
    texts = [re.sub("^neither the name of .* nor the names", f"neither the name of [^{END}]* nor the names", t) for t in texts]
    names = "|".join(sorted((name for names in LICENCE_NAMES.values() for name in names), key=len, reverse=True))
    known = "|".join([*sorted(texts, key=len, reverse=True), f"(?:{OPENING}|[^{END}{LINE}]*spdx license identifier )(?:{names})"])
    known = known.replace(" ", f"[ {LINE}]+")
    return f"(?<![^{END}{LINE}]) ?(?:{known})(?= ?(?:[{END}{LINE}]|$))"


def known_sentences(spark: SparkSession) -> DataFrame:
    """``sentence`` (normalised) and ``sentence_id``: a fixed list."""
    texts = [(name, text) for name, text in LICENCE_SENTENCES.items()]
    declared = [(f"declares-{licence}", f"licensed under {name}") for licence, names in LICENCE_NAMES.items() for name in names]
    rows = spark.createDataFrame(texts + declared, "sentence_id string, text string")
    return rows.select(normalised(F.col("text")).alias("sentence"), "sentence_id")


def _apply_rule(state: tuple[Column, Column], rule: tuple[str, tuple[str, ...]]) -> tuple[Column, Column]:
    """Take the rule's sequence out of the identifiers that are left, and note its licence."""
    left, found = state
    licence, ids = rule
    sequence = "".join(f"<{i}>" for i in ids)
    return F.replace(left, F.lit(sequence), F.lit("|")), F.when(left.contains(sequence), F.array_append(found, F.lit(licence))).otherwise(found)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that documents name or contain.

    One row per document with a known licence sentence: ``id_col``, ``licences`` (distinct, in the order of the rules),
    ``sentence_ids`` (in text order) and ``complete`` (whether the rules used all of them).  Unknown sentences between
    two known ones do not matter.  Documents without one, null or empty texts among them, have no row.  Rows that
    repeat an id are read as one document.
    """
    text = whole_text(text_col)
    marked = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")).filter(F.col("text").rlike(MARKERS))
    matches = F.regexp_extract_all(searchable(F.col("text")), F.lit(sentence_pattern()), F.lit(0))
    sentences = marked.select("id", F.posexplode(matches).alias("place", "text"))
    sentences = sentences.select("id", "place", normalised(F.col("text")).alias("sentence"))
    known = sentences.join(F.broadcast(known_sentences(docs.sparkSession)), "sentence")
    places = known.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "sentence_id"))).alias("found"))
    ids = F.col("found.sentence_id")
    marks = F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    rows = places.select("id", ids.alias("sentence_ids"), marks.alias("marks"))
    # One column per step keeps the expressions flat.
    none = F.array().cast("array<string>")
    rows = reduce(
        lambda rows, rule: rows.withColumns(dict(zip(("marks", "licences"), _apply_rule((F.col("marks"), F.col("licences")), rule), strict=True))),
        LICENCE_RULES,
        rows.withColumn("licences", none),
    )
    return rows.select(F.col("id").alias(id_col), F.array_distinct("licences").alias("licences"), "sentence_ids", (~F.col("marks").contains("<")).alias("complete"))


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The licences of all documents that name or contain one."""
    return scan_licences(read_table(spark, base, "documents"))
