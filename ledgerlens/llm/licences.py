"""Licence of every file: notices compared with templates, then inherited down the folders.

Every file that speaks of a licence is compared as a whole, by its paragraphs and by its lines, each
as one sparse TF-IDF vector, with the full licence texts, their standard headers and short notices.
The widest part that matches closely names the licence.  A file without a notice takes that of the licence
file in its nearest ancestor folder.
"""

from __future__ import annotations

import pkgutil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

MIN_COSINE = 0.5
# From this cosine on a match covers its whole part of the file, so wider parts count first.
WHOLE_COSINE = 0.8
# Words of which a licence notice holds at least one.
NOTICE = r"(?i)licen[cs]|copyright|public domain|copying|spdx|permission is hereby granted|redistribution and use"
# Names of files that state the licence of their folder.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([-.].*)?$"
# Licences whose full text stands in ``licence_texts``.
FULL_TEXTS = [
    "AGPL-3.0", "Apache-2.0", "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0",
    "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense",
]
_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the "
    "GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
)
# SPDX identifier and the wording of its standard headers and usual notices.
TEMPLATES = [
    *((name, text.format(*words)) for name, *words in [
        ("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"),
        ("LGPL-2.0", "library", "Library General Public License", "2"), ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "library", "Lesser General Public License", "3"), ("AGPL-3.0", "program", "Affero General Public License", "3"),
    ] for text in (_GNU, _GNU + _GNU_REST)),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + (
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."
    )),
    ("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    )),
    ("MIT", (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the '
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject "
        "to the following conditions:"
    )),
    ("ISC", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
    )),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause Simplified License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def templates() -> list[tuple[str, str]]:
    """SPDX identifier and wording of every full text, standard header and usual notice."""
    full = [(name, pkgutil.get_data(__package__, f"licence_texts/{name}.txt").decode()) for name in FULL_TEXTS]
    return full + TEMPLATES


def _terms(text):
    """Lower-case terms; names such as by-nc and 2.0 stay whole."""
    words = F.regexp_replace(F.lower(text), r"(?<![a-z0-9])[.+-]+|[.-]+(?![a-z0-9])", " ")
    return F.filter(F.split(words, r"[^a-z0-9.+-]+"), lambda t: t != "")


def match_notices(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Licence per file that has a notice: ``path, licence, cosine``.

    A close match of the whole file counts before one of a paragraph, and that before one of a line;
    without a close match the highest cosine counts.  Term weights count over all these notices in
    ``files`` together with the templates.
    """
    spark = files.sparkSession
    wanted = spark.createDataFrame([(i, *t) for i, t in enumerate(templates())], "template int, licence string, text string")

    def parts(pattern: str, width: int):
        split = F.filter(F.split("text", pattern), lambda t: t.rlike(NOTICE))
        return F.transform(split, lambda t: F.struct(F.lit(width).alias("width"), F.trim(t).alias("text")))

    notices = materialize(
        files.where(F.col("path").isNotNull() & F.col("text").rlike(NOTICE))
        .select("path", F.inline(F.concat(F.array(F.struct(F.lit(3).alias("width"), F.trim("text").alias("text"))), parts(r"\n[ \t\r]*\n", 2), parts(r"\r?\n", 1))))
        .groupBy("path", "text").agg(F.max("width").alias("width")).withColumn("wording", F.md5("text")),
        "licence-notices",
    )
    # Files repeat their notices, so each distinct wording is compared once.
    wordings = notices.groupBy("wording").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    terms = materialize(
        wordings.select("wording", "copies", F.explode(_terms(F.col("text"))).alias("term")).groupBy("wording", "copies", "term").agg(F.count(F.lit(1)).alias("n")),
        "licence-terms",
    )
    sides = wanted.select("template", "licence", F.explode(_terms(F.col("text"))).alias("term")).groupBy("template", "licence", "term").agg(F.count(F.lit(1)).alias("n"))
    uses = terms.select("term", "copies").unionByName(sides.select("term", F.lit(1).cast("long").alias("copies")))
    total = notices.count() + wanted.count()
    weights = uses.groupBy("term").agg((1 + F.log(F.lit(total) / F.sum("copies"))).alias("weight"))
    w = ((1 + F.log("n")) * F.col("weight")).alias("w")
    weighted = terms.join(weights, "term").select("wording", "term", w)
    norms = weighted.groupBy("wording").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    sides = sides.join(weights, "term").select("template", "licence", "term", w.alias("side"))
    lengths = sides.groupBy("template").agg(F.sqrt(F.sum(F.col("side") ** 2)).alias("length"))
    sides = F.broadcast(sides.join(lengths, "template").select("template", "licence", "term", (F.col("side") / F.col("length")).alias("side")))
    scored = (
        weighted.join(sides, "term").groupBy("wording", "template", "licence").agg(F.sum(F.col("w") * F.col("side")).alias("dot"))
        .join(norms, "wording").select("wording", "licence", (F.col("dot") / F.col("norm")).alias("cosine"))
    )
    best = scored.groupBy("wording").agg(F.max(F.struct("cosine", "licence")).alias("best")).where(F.col("best.cosine") >= min_cosine)
    width = F.when(F.col("best.cosine") >= WHOLE_COSINE, F.col("width")).otherwise(0).alias("width")
    return (
        notices.join(best, "wording").groupBy("path").agg(F.max(F.struct(width, "best")).alias("found"))
        .select("path", F.col("found.best.licence").alias("licence"), F.col("found.best.cosine").alias("cosine"))
    )


def scan_licences(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per distinct path: ``path, licence, cosine, found_in``.

    ``files`` has ``path`` (folders separated by slashes) and ``text``; other columns are ignored.
    ``found_in`` is the path whose notice counts: the file itself, or the licence file of its
    nearest ancestor folder that has one; all three are null where neither exists.  Rows that share
    a path count as one file, null paths are left out, and null or empty texts have no notice.
    """
    files = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    own = match_notices(files, min_cosine)
    parts = F.split("path", "/")
    depth = F.size(parts) - 1
    folder = F.concat_ws("/", F.slice(parts, 1, depth))
    stated = (
        own.where(F.element_at(parts, -1).rlike(LICENCE_FILE)).groupBy(folder.alias("folder"))
        .agg(F.min(F.struct("path", "licence", "cosine")).alias("stated"))
    )
    paths = files.select("path").where("path is not null").distinct()
    folders = paths.select(folder.alias("home")).distinct()
    home = F.split("home", "/")
    above = folders.select("home", F.explode(F.sequence(F.lit(0), F.size(home))).alias("level")).select(
        "home", "level", F.concat_ws("/", F.expr("slice(split(home, '/'), 1, level)")).alias("folder")
    )
    nearest = above.join(stated, "folder").groupBy("home").agg(F.max_by("stated", "level").alias("stated"))
    return (
        paths.join(own, "path", "left").withColumn("home", folder).join(nearest, "home", "left")
        .select(
            "path", F.coalesce("licence", "stated.licence").alias("licence"), F.coalesce("cosine", "stated.cosine").alias("cosine"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("stated.path")).alias("found_in"),
        )
    )
