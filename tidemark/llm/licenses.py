"""Licence notices in documents, by Dice similarity of word pairs to known notices.

A notice may stand anywhere in a text, run over line breaks and differ a little
from its template.  So windows of words as long as the template are compared with
it, starting wherever one of its word pairs occurs.  Sizes bound the work: a
window similar enough lacks at most so many of the template's words, so texts
that lack more can't hold the notice.
"""

from __future__ import annotations

import re

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

# Common licence notices: SPDX identifier and wording.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
            "this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
            "\"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
            "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
            "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
)


TEMPLATE = "id int, license string, n_words int, pairs array<string>"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _templates(notices: tuple[tuple[str, str], ...], least: float) -> list[tuple[int, str, int, list[str], set[str], int]]:
    """Number, licence, number of words, distinct word pairs, distinct words, and how many of these a similar window has at least."""
    out = []
    for i, (name, notice) in enumerate(notices):
        words = re.findall(r"[^\W_]+", notice.lower())
        pairs = list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))
        # A window with n of the template's p pairs has n pairs or more, so its similarity is at most 2 n / (n + p).
        missing = int(len(pairs) * (1 - least / (2 - least)) + 1e-9)
        if pairs:
            # Each missing word but the first also lacks the pair that it ends.
            out.append((i, name, len(words), pairs, set(words), len(set(words)) - missing - 1))
    return out


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.8) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``license``, ``dice`` (at least ``least``) and ``line``,
    one row for each document and licence with its best match.  ``line`` counts
    from 0 and is where the notice starts.  Of several licences that fit one line,
    the best counts.  Null and empty texts have none; equal rows count once.
    ``notices`` is a fixed list and small enough to send to every task.
    """
    known = _templates(notices, least)
    every = F.array(*map(F.lit, sorted(set().union(*(t[4] for t in known))))).cast("array<string>")

    def possible(present: Column) -> Column:
        enough = [F.when(F.size(F.array_intersect(present, F.array(*map(F.lit, sorted(t[4]))))) >= t[5], F.lit(t[0])) for t in known]
        return F.array_compact(F.array(*enough)).cast("array<int>")

    present = F.array_intersect(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), every)
    table = F.broadcast(docs.sparkSession.createDataFrame([t[:4] for t in known], TEMPLATE))
    # A lambda's argument is computed once, however often it is used.
    few = docs.select("doc_id", "text", F.explode(F.flatten(F.transform(F.array(present), possible))).alias("id"))

    def matches(words: Column) -> Column:
        """The best window of each line where one starts; the words come with their lines."""
        last = F.size(words) - 2
        pair = lambda i: F.concat(words[i]["w"], F.lit(" "), words[i + 1]["w"])

        def window(i: Column) -> Column:
            own = F.array_distinct(F.transform(F.sequence(i, F.least(i + F.col("n_words") - 2, last)), pair))
            return F.struct((2 * F.size(F.array_intersect(own, "pairs")) / (F.size(own) + F.size("pairs"))).alias("dice"), words[i]["line"].alias("line"))

        starts = F.filter(F.sequence(F.lit(0), last), lambda i: F.array_contains("pairs", pair(i)))
        return F.when(last >= 0, F.filter(F.transform(starts, window), lambda m: m["dice"] >= least))

    lined = F.flatten(F.transform(F.split("text", "\n"), lambda t, n: F.transform(_words(t), lambda w: F.struct(w.alias("w"), n.alias("line")))))
    found = (few.join(table, "id").select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "license",
                                          F.explode(F.flatten(F.transform(F.array(lined), matches))).alias("m"))
             .select("doc_id", "row", "license", "m.dice", "m.line"))
    best = found.groupBy("doc_id", "row", "line").agg(F.max_by("license", F.struct("dice", "license")).alias("license"), F.max("dice").alias("dice"))
    top = F.max(F.struct("dice", (-F.col("line")).alias("above"))).alias("top")
    return best.groupBy("doc_id", "row", "license").agg(top).select("doc_id", "license", "top.dice", (-F.col("top.above")).alias("line"))
