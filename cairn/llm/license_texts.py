"""Licence notices inside documents, found by compression with known wordings and confirmed word by word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import load

#: Wordings of licence notices and texts, several for some licences.
WORDINGS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
        version."""),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any
        later version."""),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version."""),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version."""),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at"""),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    *(("BSD-2-Clause", f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: {first} Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. {second} Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES""") for first, second in (("1.", "2."), ("*", "*"))),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
        purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions:"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
        transmit the Software"""),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

#: Words that a line of a licence notice holds.
CLUE = re.compile(r"licen[cs]e|creative commons|permission|software|copyright|redistribut|disclaimer|warrant", re.IGNORECASE)

#: Share of a wording's words that must stand in the block in order; words that name licences must all be there.
LEAST_COVERED = 0.9
NAMING = frozenset("""mit apache gnu lesser library affero bsd isc mozilla eclipse cc cc0 by sa nc nd attribution sharealike
    noncommercial noderivatives noderivs endorse 1 2 3 4 0 clause""".split())


def plain(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def candidate_blocks(text: str) -> Iterator[tuple[int, str]]:
    """Lines with a clue, joined with the next ones if at most two lines lie between, and the two lines after; and their first line."""
    lines = text.split("\n")
    clues = [i for i, line in enumerate(lines) if CLUE.search(line)]
    while clues:
        size = next((k for k in range(1, len(clues)) if clues[k] - clues[k - 1] > 3), len(clues))
        yield clues[0], "\n".join(lines[clues[0]:clues[size - 1] + 3])
        clues = clues[size:]


class Wordings:
    """Known wordings, each as a compressor that has the wording as its dictionary."""

    def __init__(self, wordings: tuple[tuple[str, str], ...]) -> None:
        self.known = [(name, plain(wording)) for name, wording in wordings]
        self.bare = zstandard.ZstdCompressor(level=3)
        self.primed = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            " ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for _, words in self.known]

    def found(self, block: str) -> Iterator[dict[str, object]]:
        """Licences of a block: every wording whose words are there, those that save most bytes first, confirmed by its differences."""
        words = plain(block)
        held = Counter(words)
        data = " ".join(words).encode()
        size = len(self.bare.compress(data))
        saved = [size - len(primed.compress(data)) for primed in self.primed]
        best: dict[str, dict[str, object]] = {}
        for i in sorted(range(len(saved)), key=saved.__getitem__, reverse=True):
            name, wording = self.known[i]
            if (Counter(wording) & held).total() < LEAST_COVERED * len(wording):
                continue
            steps = SequenceMatcher(None, wording, words, autojunk=False).get_opcodes()
            missing = [w for kind, a, b, _, _ in steps if kind in ("replace", "delete") for w in wording[a:b]]
            inside = [s for s in steps if s[0] == "equal"]
            added = [w for kind, _, _, a, b in steps if kind in ("replace", "insert") and inside
                     and inside[0][3] < a < inside[-1][4] for w in words[a:b]]
            covered = 1 - len(missing) / len(wording)
            if covered >= LEAST_COVERED and NAMING.isdisjoint([*missing, *added]) and (
                    name not in best or covered > best[name]["covered"]):
                best[name] = {"license": name, "covered": covered, "missing": missing, "added": added}
        yield from best.values()


FOUND = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("covered", pa.float64()),
                            ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))


def license_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wordings = Wordings(WORDINGS)
    for batch in batches:
        rows = [[{**licence, "line": line} for line, block in candidate_blocks(text or "") for licence in wordings.found(block)]
                for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, FOUND)], ["id", "licenses"])


def licensed(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with the licence notices in its text.

    ``licenses`` lists each notice: the licence, its first line (from 0), the share of the known wording
    that is there, and the words missing from or added to it. It is empty for null texts and texts
    without a notice. Repeated rows are scanned one by one; other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    found = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        license_batches, f"id {kind}, licenses array<struct<license:string,line:int,covered:double,missing:array<string>,added:array<string>>>")
    return found.withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document: how many, which licences, and where they start."""
    found = licensed(load(spark, sf_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("bigint").alias("n_notices"),
                        F.array_sort(F.array_distinct("licenses.license")).alias("licenses"), F.col("licenses.line").alias("lines"))
