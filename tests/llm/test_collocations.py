"""Phrases compared with counting every phrase of every text."""

import random
import re
from collections import Counter

from cinelift.llm import collocations as C
from tests.llm.rows import SCHEMA, odd_documents

COLUMNS = "doc_id bigint, lang string, text string"


def every_phrase(rows, min_count, per_lang):
    """The same result by counting all phrases of one to six words."""
    counts, totals = Counter(), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {}
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < min_count:
            continue
        longer = [q for (other, q), f in counts.items() if other == lang and len(q) > len(p) and f >= a
                  and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
        if not longer:
            n = totals[lang]
            cuts = [(1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], n))
    return {
        (lang, rank, p.decode(), -a, l, r, n, -score)
        for lang, some in found.items()
        for rank, (score, a, p, l, r, n) in enumerate(sorted(some)[:per_lang], 1)
    }


def texts(seed):
    r = random.Random(seed)
    words = ["a", "B", "c", "new", "York", "City", "été", "É", "中", "x\x1fy", "z\xa0z"]
    part = lambda: r.choice(["New York City hall of", "a a a a a a a", "c b a"]) if r.random() < 0.3 else r.choice(words)
    return [(i, r.choice(["en", "de", None, ""]), "".join(part() + r.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(40)))
            for i in range(120)]


def test_equals_counting_every_phrase(spark):
    for seed, least, per_lang in ((1, 5, 1000), (2, 12, 20)):
        rows = [*texts(seed), (None, "en", None), (None, None, ""), (7, "en", " . , ")]
        got = C.collocations(spark.createDataFrame(rows, COLUMNS), least, per_lang).collect()
        want = every_phrase(rows, least, per_lang)
        assert len(got) == len(want) > 30
        assert {tuple(r) for r in got} == want


def test_crowded_slots_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(texts(3), COLUMNS)
    want = {tuple(r) for r in C.collocations(docs, 5).collect()}
    everything = C.np.full(1 << C.SLOT_BITS - 3, 255, C.np.uint8)
    monkeypatch.setattr(C, "frequent_neighbours", lambda *_: everything)
    assert {tuple(r) for r in C.collocations(docs, 5).collect()} == want


def test_products_beyond_64_bits_stay_exact(spark):
    grams = spark.createDataFrame([("en", "x y", 3_000_000_001), ("en", "y", 5), ("en", "x", 7), ("en", "z", 10**13)], "lang string, gram string, n bigint")
    counts = {r.phrase: r.f for r in C.phrase_counts(grams, 1).collect()}
    assert counts == {"x y": 3_000_000_001, "x": 3_000_000_008, "y": 5, "z": 10**13}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert {r.lang for r in C.collocations(docs).collect()} <= {"en"}
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
