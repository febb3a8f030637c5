"""Licence texts and notices in documents, by likeness to templates.

Texts are compared in lower case and without punctuation. The measure is Dice's coefficient over
distinct word pairs: twice the shared pairs, divided by the pairs of both. A passage may start and end at
any word, so a notice is found within a line as well as over several paragraphs.

Dice's coefficient reaches a threshold t if the shared pairs, less t/2 for every pair of the passage, come to
t/2 for every pair of the template. This sum grows pair by pair, so one pass over a document finds the
passages where it is highest. Only documents that hold enough of a template's pairs need that pass.

Everything is column expressions over one scan: no shuffle, no Python on executors."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""

# SPDX name of a licence and a text by which works state it; names repeat where several texts are usual
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. """ + _DISCLAIMER),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details."""),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]
_PUNCTUATION = r"[^\p{L}\p{N}]+"
_PIECE = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"
_FOUND = "array<struct<shared:int,dice:double,licence:string,start:int,end:int>>"


def _pairs_of(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _words(text: str) -> Column:
    return F.split(F.trim(F.lower(F.regexp_replace(text, _PUNCTUATION, " "))), " ")


def _pairs(words: str) -> Column:
    """Pairs of neighbouring words; the last word has no partner."""
    after = F.slice(words, F.lit(2), F.size(words))
    return F.filter(F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b)), F.isnotnull)


def _passages(licence: str, template: list[str], threshold: float) -> Column:
    """Passages of `pairs` that are like a template: `shared` pairs, `dice`, `licence`, first and last pair (from 0).

    A passage ends where nothing is gained by going on, or where the template starts anew."""
    known, cost = sorted(set(template)), threshold / 2
    listed = lambda pairs: F.split(F.lit("|".join(pairs)), "[|]")
    single = listed([p for p, n in Counter(template).items() if n == 1])
    enough = cost * len(known) - 1e-9
    spans = "array<struct<start:int,end:int>>"
    hits = F.filter(F.transform("pairs", lambda p, i: F.struct(i.alias("at"), p.alias("pair"))), lambda h: h["pair"].isin(known))

    def closed(a: Column) -> Column:
        span = F.array(F.struct(a["start"].alias("start"), a["end"].alias("end")))
        return F.when(a["best"] >= enough, F.concat(a["found"], span)).otherwise(a["found"])

    def state(start: Column, last: Column, total: Column, seen: Column, best: Column, end: Column, found: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), last.cast("int").alias("last"), total.cast("double").alias("total"),
                        seen.cast("array<string>").alias("seen"), best.cast("double").alias("best"),
                        end.cast("int").alias("end"), found.cast(spans).alias("found"))

    def step(a: Column, h: Column) -> Column:
        left = a["total"] - cost * (h["at"] - a["last"] - 1)
        again = F.array_contains(a["seen"], h["pair"])
        more = left + 1 - cost
        anew = (left <= 0) | ((a["best"] >= enough) & again & F.array_contains(single, h["pair"]))
        go_on = lambda total, seen, best, end: state(a["start"], h["at"], total, seen, best, end, a["found"])
        return (F.when(anew, state(h["at"], h["at"], F.lit(1 - cost), F.array(h["pair"]), F.lit(1 - cost), h["at"], closed(a)))
                .when(again, go_on(left, a["seen"], a["best"], F.when(left >= a["best"], h["at"]).otherwise(a["end"])))
                .when(more > a["best"], go_on(more, F.array_append(a["seen"], h["pair"]), more, h["at"]))
                .otherwise(go_on(more, F.array_append(a["seen"], h["pair"]), a["best"], a["end"])))

    none = F.lit(0)
    found = F.aggregate(hits, state(none, none, none, F.array(), none, none, F.array()), step, closed)

    def measured(span: Column) -> Column:
        part = F.array_distinct(F.slice("pairs", span["start"] + 1, span["end"] - span["start"] + 1))
        shared = F.size(F.array_intersect(part, listed(known)))
        return F.struct(shared.alias("shared"), (2 * shared / (F.size(part) + len(known))).alias("dice"),
                        F.lit(licence).alias("licence"), span["start"].alias("start"), span["end"].alias("end"))

    held = F.size(F.array_intersect("known", listed(known)))
    return F.when(held >= threshold / (2 - threshold) * len(known) - 1e-9, F.transform(found, measured)).otherwise(F.array().cast(_FOUND))


def scan_licences(docs: DataFrame, threshold: float = 0.8,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per distinct passage of a document that is like a template: `doc_id`, `licence`, `dice`, `passage`.

    Of passages that overlap, the one that shares most pairs with its template counts; of equal ones, the
    better likeness, then the name that sorts last. A null or empty text has no passages. Repeated rows give
    repeated results. Columns beyond `doc_id` and `text` are not read."""
    known = [(name, _pairs_of(text)) for name, text in (templates or TEMPLATES)]
    fewest = threshold / (2 - threshold) * min(len(set(p)) for _, p in known)
    every = sorted({p for _, pairs in known for p in pairs})

    # each step is a generator of one row, since Spark would otherwise put the step's expression in place
    # of each use of its column and compute it many times over
    once = lambda value: F.explode(F.array(value))
    rows = (docs.select("doc_id", "text", once(_words("text")).alias("words"))
            .select("doc_id", "text", once(_pairs("words")).alias("pairs"))
            .select("doc_id", "text", "pairs", once(F.array_distinct(F.filter("pairs", lambda p: p.isin(every)))).alias("known"))
            .where(F.size("known") >= fewest - 1e-9))
    found = F.concat(*(_passages(name, pairs, threshold) for name, pairs in known))
    apart = lambda kept, w: ~F.exists(kept, lambda k: (k["start"] <= w["end"]) & (w["start"] <= k["end"]))
    best = F.aggregate(F.sort_array("found", asc=False), F.array().cast(_FOUND),
                       lambda kept, w: F.when(apart(kept, w), F.array_append(kept, w)).otherwise(kept))
    passage = lambda w: F.regexp_replace(F.array_join(F.slice("pieces", w["start"] + 1, w["end"] - w["start"] + 2), ""), r"\s+$", "")
    return (rows.select("doc_id", "text", once(found).alias("found")).where(F.size("found") > 0)
            .select("doc_id", once(best).alias("best"), F.regexp_extract_all("text", F.lit(_PIECE), F.lit(0)).alias("pieces"))
            .select("doc_id", F.explode(F.array_distinct(F.transform("best", lambda w: F.struct(
                w["licence"].alias("licence"), w["dice"].alias("dice"), passage(w).alias("passage"))))).alias("row"))
            .select("doc_id", "row.*"))
