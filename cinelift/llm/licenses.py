"""License notices in running text, found in spite of small misspellings.

A notice of n characters that may have k errors is cut into k + 1 seeds. At least one seed is free
of errors in every match, so plain string search for the seeds finds all places worth a look. The
regex library's bounded-error matching then decides and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.sources.tables import read_table


class Notice(NamedTuple):
    label: str
    phrase: str  # lower-case words with single spaces
    errors: int  # edits allowed


#: Notices that count only where their words stand exactly.
EXACT_NOTICES = (
    Notice("cc-by", "cc by", 0),
    Notice("gpl", "general public license", 0),
    Notice("reserved", "all rights reserved", 0),
)
FUZZY_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("reserved", "all rights reserved", 2),
    Notice("apache", "under the apache license", 2),
    Notice("mozilla", "mozilla public license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "under the mit license", 1),  # two edits would take in the MPL and SIL licenses
    Notice("mit", "mit license", 0),  # one edit would take in "it license" and "omit license"
    Notice("mit", "mit licence", 0),
    Notice("mit", "mit licensed", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("public-domain", "released into the public domain", 3),
)
#: Lower-cases ASCII letters and turns every other ASCII character that is no digit into a space.
_CLEAN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32 for c in range(256)
)
FOUND = (
    "doc_id bigint, n_words bigint, "
    "notices array<struct<label:string,exact:boolean,first_word:bigint,last_word:bigint,errors:bigint,text:string>>"
)


class NoticeSearch:
    """Looks for one notice in text of words with single spaces around each."""

    def __init__(self, notice: Notice):
        self.notice, phrase = notice, notice.phrase.encode()
        cuts = [len(phrase) * k // (notice.errors + 1) for k in range(notice.errors + 2)]
        self.seeds = [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])] if notice.errors else [(0, b" " + phrase + b" ")]
        self.size = len(phrase)
        self.pattern = regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(phrase), notice.errors))

    def spans(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of the matches, in order. Exact notices may overlap."""
        errors = self.notice.errors
        if not errors:
            at = text.find(self.seeds[0][1])
            while at >= 0:
                yield at + 1, at + 1 + self.size, 0
                at = text.find(self.seeds[0][1], at + 1)
            return
        places = set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                places.add(at - offset)
                at = text.find(seed, at + 1)
        done = 0
        for place in sorted(places):
            if place + self.size + errors < done:
                continue
            found = self.pattern.search(text, max(done, place - errors - 1), place + self.size + 2 * errors + 1)
            if found and found.end() > found.start():
                yield found.start(), found.end(), sum(found.fuzzy_counts)
                done = found.end()


def find_notices(docs: DataFrame, exact=EXACT_NOTICES, fuzzy=FUZZY_NOTICES) -> DataFrame:
    """One row per row of docs: doc_id, n_words, and its notices with their span in words (the
    first and last word, counted from 0), the number of edits and the text found.

    Words are runs of digits, ASCII letters in either case and non-ASCII characters. Null and empty
    texts have no words and no notices. Repeated rows stay repeated, an empty table gives an empty
    result, other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [(k < len(exact), NoticeSearch(n)) for k, n in enumerate((*exact, *fuzzy))]
        kind = pa.list_(pa.struct([
            ("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()),
            ("last_word", pa.int64()), ("errors", pa.int64()), ("text", pa.string()),
        ]))
        for b in batches:
            sizes, found = [], []
            for text in b.column(1).cast(pa.binary()).to_pylist():
                own = (text or b"").translate(_CLEAN).split(b" ")
                own = [w for w in own if w]
                line = b" " + b" ".join(own) + b" "
                sizes.append(len(own))
                spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
                word = lambda place: int(np.searchsorted(spaces, place)) - 1
                found.append([
                    {"label": s.notice.label, "exact": is_exact, "first_word": word(i),
                     "last_word": word(j), "errors": e,
                     "text": line[i:j].decode("utf-8", "replace")}
                    for is_exact, s in searches for i, j, e in s.spans(line)
                ])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, kind)],
                ["doc_id", "n_words", "notices"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document. score is 1 for an exact notice, less for each edit."""
    found = find_notices(read_table(spark, tables, "documents"))
    exact = F.filter("notices", lambda n: n.exact)
    joined = lambda some: F.array_join(F.array_sort(F.array_distinct(some["label"])), ",")
    share = F.transform("notices", lambda n: 1 - n.errors / F.greatest(F.length(n.text), F.lit(1)))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"),
        F.array_max(exact["first_word"]).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(share), F.lit(0.0)).alias("score"),
        "notices",
    )
