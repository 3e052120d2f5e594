"""Licences in documents, by canonical digests of entire texts.

A text is reduced to its words: case and punctuation go, copyright lines go (also
"All rights reserved" on a line of its own), and equivalent spellings become one.
The digest of what is left is looked up among the digests of known licences,
reduced the same way.  The lookup is made for the whole document and for each of
its lines, as a line can be an entire notice.  AGPL-3.0, CC-BY-4.0 and
CC-BY-NC-4.0 are known by their notices only, the others also by their full text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.words import Words, slices, split_words, window

#: Names under which notices refer to a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0"],
}
NOTICES = ["{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
           "This work is licensed under {}", "This work is licensed under the {}", "SPDX-License-Identifier: {}"]
#: Spellings that mean the same, with the one that is kept.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
             "authorised": "authorized", "organisation": "organization", "favour": "favor", "honour": "honor",
             "acknowledgement": "acknowledgment", "fulfil": "fulfill"}


def _hash(word: str) -> np.uint64:
    return split_words(pa.array([word])).hashes[0]


_FROM = np.array([_hash(w) for w in SPELLINGS])
_TO = np.array([_hash(w) for w in SPELLINGS.values()])[np.argsort(_FROM)]
_FROM = np.sort(_FROM)
_COPYRIGHT, _SIGN, _C = _hash("copyright"), _hash("©"), _hash("c")
_ALL, _RIGHTS, _RESERVED = _hash("all"), _hash("rights"), _hash("reserved")
#: The word where licence texts show a copyright line: before a sign, a year or a gap to fill in.
_TEMPLATE = re.compile(r"copyright(?=\s*(?:\(c\)|©|[<\[]|\d))", re.IGNORECASE)


def _spelt(words: Words) -> np.ndarray:
    """Hashes of the words, equivalent spellings as one."""
    at = np.minimum(np.searchsorted(_FROM, words.hashes), len(_FROM) - 1)
    return np.where(_FROM[at] == words.hashes, _TO[at], words.hashes)


def _following(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for the two words after each place."""
    after = np.append(hashes, np.zeros(2, np.uint64))
    return after[at + 1] * np.uint64(3) + after[at + 2]


def _sentences(texts: list[str]) -> np.ndarray:
    """What follows "copyright" inside the sentences of licences.

    A line break can put that word first in a line, which makes it no copyright line.
    """
    hashes = _spelt(split_words(pa.array([_TEMPLATE.sub("", t) for t in texts], pa.string())))
    return np.unique(_following(hashes, np.flatnonzero(hashes == _COPYRIGHT)))


def _digests(words: Words, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest of each whole text, and digest and text of each line that has words."""
    hashes = _spelt(words)
    breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == 10))
    first = np.unique(np.concatenate([words.first[:-1], breaks]))
    first = first[first < len(hashes)]
    second = np.append(hashes, np.zeros(2, np.uint64))[first + 1]
    size = np.diff(np.append(first, len(hashes)))
    wording = np.isin(_following(hashes, first), sentences)
    third = np.append(hashes, np.zeros(3, np.uint64))[first + 2]
    reserved = (hashes[first] == _ALL) & (second == _RIGHTS) & (third == _RESERVED) & (size == 3)
    notice = reserved | ((hashes[first] == _COPYRIGHT) & ~wording) | (hashes[first] == _SIGN) | ((hashes[first] == _C) & (second == _COPYRIGHT) & (size > 1))
    kept = ~np.repeat(notice, size)
    place = np.concatenate([[0], np.cumsum(kept)])
    plain = Words(words.data, words.offsets, place[words.first], words.starts[kept], words.ends[kept], hashes[kept])
    line = place[first[~notice]]
    owner = np.searchsorted(plain.first, line, "right") - 1
    sums = plain.sums()
    return window(sums, plain.first[:-1], plain.first[1:]), window(sums, line, np.append(line[1:], len(plain.hashes))), owner


def _variants(text: str) -> list[str]:
    """A licence text with and without its title paragraphs, and without what follows its terms."""
    texts = [text]
    for _ in range(2):
        title, _, rest = texts[-1].strip().partition("\n\n")
        if len(title.split()) > 12 or title.startswith(("Copyright", "1.")):
            break
        texts.append(rest)
    end = "END OF TERMS AND CONDITIONS"
    return texts + [t[: t.index(end)] + tail for t in texts if end in t for tail in ("", end)]


def known_texts() -> list[tuple[str, str]]:
    """Names and texts of the licences that the library knows: notices and whole licences."""
    notices = [(name, notice.format(spelt)) for name, all_ in NAMES.items() for spelt in all_ for notice in NOTICES]
    paths = sorted((Path(__file__).parent / "licences").glob("*.txt"))
    return notices + [(path.stem, text) for path in paths for text in reversed(_variants(path.read_text(encoding="utf-8")))]


def find_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``licence`` and ``notices``.

    ``licence`` is the licence that the entire text is (null: none), ``notices`` the
    sorted licences that single lines state.  Among licences of equal text the first
    name wins.  Null and empty texts have neither; repeated rows and null ids keep
    their rows.  ``known`` is a list of (name, text) of bounded size.
    """
    known = sorted(known_texts() if known is None else known)
    texts = [text for _, text in known]
    sentences = _sentences(texts)
    whole, _, _ = _digests(split_words(pa.array(texts, pa.string())), sentences)
    names = {int(d): name for d, (name, _) in reversed(list(zip(whole, known)))}
    shared = docs.sparkSession.sparkContext.broadcast((names, np.array(sorted(names), np.uint64), sentences))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, digests, sentences = shared.value
        for whole_batch in batches:
            for batch in slices(whole_batch, 1):
                words = split_words(batch.column(1))
                texts, lines, owner = _digests(words, sentences)
                licence = [names.get(int(d)) if n else None for d, n in zip(texts, words.counts)]
                notices: list[set[str]] = [set() for _ in licence]
                for i in np.flatnonzero(np.isin(lines, digests)):
                    notices[owner[i]].add(names[int(lines[i])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(licence, pa.string()), pa.array([sorted(n) for n in notices], pa.list_(pa.string()))],
                    ["id", "licence", "notices"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(look_up, f"id {id_type}, licence string, notices array<string>").withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences and licence notices in the ``documents`` table."""
    return find_licences(spark.read.parquet(f"{tables}/documents.parquet"))
