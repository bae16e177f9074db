"""The audit compared with applying the filters one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from cinelift.llm import filter_audit as A
from tests.llm.rows import SCHEMA, odd_documents, prose

COLUMNS = "doc_id bigint, lang string, text string"
LABELS = "doc_id bigint, quality int, toxic int"


def one_after_the_other(docs, labels):
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any(t == text and i is not None and doc_id is not None and i < doc_id for i, _, t in docs)
        return {name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier,
        }.items() if failed}

    docs = [(i, lang or "", text or "") for i, lang, text in docs]
    marked = lambda k: {r[0] for r in labels if r[k] == 1}
    good, toxic = marked(1), marked(2)
    judged = [(i, part, fails(i, text)) for i, part, text in docs]
    out, removed_by = {}, Counter()
    for part in {p for _, p, _ in judged}:
        own = [(i, f) for i, p, f in judged if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                failing = sum(name in f for _, f in own)
                left = [(i, f) for i, f in left if name not in f]
                removed_by[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {(*key, *v, removed_by[key[0], key[1][key[2] - 1]]) for key, v in out.items()}


def test_equals_filtering_step_by_step(spark):
    r = random.Random(3)
    base = [prose(k, r.choice([5, 150, 199, 200, 260])) for k in range(40)]
    base += ["one " * 300, "Aa bB " * 150, "", None, "A" * 3 + "b" * 97, "# " + prose(50, 300), "\x1f ".join("ab" * 250)]
    rows = [(i, r.choice(["en", "de", None, ""]), r.choice(base) if i % 3 else prose(100 + i, 230)) for i in range(300)]
    rows += [(5, "en", base[0]), (5, "en", base[0]), (None, "de", base[0])]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 300, 2)] + [(4, 1, 1), (None, 1, 1), (9999, 1, 1)]
    got = A.audit(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(labels, LABELS)).collect()
    want = one_after_the_other(rows, [x for x in labels if x[0] is not None])
    assert len(got) == len(want) == 3 * 120 * 5
    assert {tuple(x) for x in got} == want


def test_positional_counts():
    r = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000, 4097):
        words = r.integers(0, 1 << 32, n, dtype=np.uint32)
        assert A.positional_counts(words).tolist() == [int((words >> np.uint32(b) & np.uint32(1)).sum()) for b in range(32)]


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0)], LABELS)
    got = A.audit(odd_documents(spark), labels)
    assert got.count() == 2 * 600
    assert A.audit(spark.createDataFrame([], SCHEMA), labels).count() == 0
    assert A.audit(odd_documents(spark), spark.createDataFrame([], LABELS)).agg({"good_lost": "sum"}).first()[0] == 0
