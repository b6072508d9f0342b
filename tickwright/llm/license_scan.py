"""License scan: MinHash bands over overlapping windows, then exact shingle containment.

Every text is covered by overlapping windows about as long as each license notice. A
window and a notice whose smallest hashes agree under any of BANDS hash functions are
compared exactly: a notice is found where at least 80 % of its shingles stand together.
Punctuation and comment signs count as blanks, so notices are found in any comment style.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwright.llm.common import load
from tickwright.llm.hashing import mix, shingle_hashes, text_slices, word_hashes

# License notices as commonly printed in files, short licenses as a whole, and of long licenses
# a passage that no other license holds.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "all-rights-reserved": "All rights reserved.",
    "MIT-file": "This file is licensed under the MIT license.",
    "LGPL-notice": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "Apache-2.0-text": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    "GPL-2.0-text": "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this General Public License.",
    "GPL-3.0-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "LGPL-2.1-text": "This License Agreement applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party saying it may be distributed",
    "LGPL-3.0-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "MPL-2.0-text": "\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice in Exhibit A",
    "CC0-1.0-text": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights",
}
# Licenses whose one-line identifiers are found, as the SPDX list names them.
SPDX_IDENTIFIERS = [
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later",
    "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0",
]
TEMPLATES |= {f"SPDX-{name}": f"SPDX-License-Identifier: {name}" for name in SPDX_IDENTIFIERS}
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# A window of up to twice a notice's length that holds 80 % of it has a Jaccard similarity
# of 0.4 or more with it; 16 bands of one row then miss it with a chance of 0.6**16 < 0.0003.
BANDS = 16
# Multiplying by an odd number reorders shingle hashes, which are random already.
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)

# ASCII signs other than letters and digits are read as blanks.
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], dtype=np.uint8)


def template_index(templates: dict[str, str]) -> dict[tuple[int, int], list[tuple[str, np.ndarray]]]:
    """Templates by (words per shingle, window length), each with its shingle hashes."""
    index = defaultdict(list)
    for name, text in templates.items():
        for _, data, offsets in text_slices(pa.array([text])):
            words, ranges = word_hashes(_PLAIN[data], offsets)
            size = min(SHINGLE_WORDS, len(words))
            shingles = np.unique(shingle_hashes(words, ranges, size)[0])
            index[size, 1 << int(len(shingles) - 1).bit_length()].append((name, shingles))
    return dict(index)


def scan_slice(data: np.ndarray, offsets: np.ndarray, index: dict) -> list[tuple[int, str, float, int]]:
    """(text number, license, containment, first shingle) of all notices in one slice of texts."""
    words, word_ranges = word_hashes(_PLAIN[data], offsets)
    best: dict[tuple[int, str], tuple[float, int]] = {}
    for size in {s for s, _ in index}:
        shingles, ranges = shingle_hashes(words, word_ranges, size)
        if not len(shingles):
            continue
        lengths = {n: templates for (s, n), templates in index.items() if s == size}
        tried = set()
        # A window of one shingle has the same smallest shingle in every band.
        for band, factor in enumerate(_FACTORS if max(lengths) > 1 else _FACTORS[:1]):
            minima, covered = shingles * factor, 1
            for length in sorted(lengths):
                while covered < length:  # windows at the end of the slice stay shorter
                    minima[:-covered] = np.minimum(minima[:-covered], minima[covered:])
                    covered *= 2
                if length == 1 and band:
                    continue
                wanted = np.array([(template * factor).min() for _, template in lengths[length]])
                flags = np.zeros(1 << 16, dtype=bool)
                flags[(wanted >> np.uint64(48)).view(np.int64)] = True
                for at in np.flatnonzero(flags[(minima >> np.uint64(48)).view(np.int64)]).tolist():
                    for k in np.flatnonzero(wanted == minima[at]).tolist():
                        tried.add((at, length, k))
        for at, length, k in sorted(tried):
            name, template = lengths[length][k]
            text = int(np.searchsorted(ranges, at, side="right")) - 1
            span = shingles[max(ranges[text], at - length // 2) : min(ranges[text + 1], at + length + length // 2)]
            share = float(np.isin(template, span).mean())
            if share >= MIN_CONTAINMENT and share > best.get((text, name), (0.0, 0))[0]:
                best[text, name] = share, int(at - ranges[text])
    return [(text, name, share, at) for (text, name), (share, at) in best.items()]


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """License notices in every text: doc_id, license, containment and about which word they start at.

    Documents without a notice, and null or empty texts, give no row; repeated rows each give theirs.
    """
    index = template_index(templates or TEMPLATES)

    def apply(batches):
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for first, data, offsets in text_slices(batch.column("text")):
                rows += [(ids[first + text], *hit) for text, *hit in scan_slice(data, offsets, index)]
            frame = pd.DataFrame(rows, columns=["doc_id", "license", "containment", "word"])
            yield pa.RecordBatch.from_pandas(frame, schema=_SCHEMA, preserve_index=False)

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, license string, containment double, word long")


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()), ("word", pa.int64())])


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(load(spark, data_dir, "documents"))
