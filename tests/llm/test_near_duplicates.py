import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelift.llm import simhash
from cinelift.llm.components import connected
from tests.llm.rows import documents, prose


def slow_fingerprint(text):
    words = text.lower().split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(codes, max_bits):
    root = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= max_bits:
                    root[j] = min(root[i], root[j])
    return root


def test_documents_equal_brute_force(spark):
    base = [prose(k, 60) for k in range(12)]
    near = [t + " kelo" * (k % 3) for k, t in enumerate(base)]
    texts = [*base, *near, *base[:3], "", "one", "one two"]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    codes = [slow_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [rows[i].component_id for i in range(len(texts))] == slow_components(codes, 2)
    kept = simhash.keep_one_of_each(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(slow_components(codes, 2))


def test_ids_do_not_decide_what_is_dropped(spark):
    a, b, c, d = (prose(k, 60) for k in range(4))
    rows = [(7, a), (7, b), (7, b), (None, c), (None, c), (None, d), (9, d), (3, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, a), (7, b), (None, c), (9, d)], key=str)


def test_frequent_and_rare_fingerprints_give_one_result(spark, monkeypatch):
    texts = [prose(0, 30)] * 30 + [prose(k % 20, 30) for k in range(40)]
    docs = documents(spark, texts)
    together = sorted(simhash.near_duplicates(docs).collect())
    monkeypatch.setattr(simhash, "FREQUENT", 3)  # only the first text is frequent
    assert sorted(simhash.near_duplicates(docs).collect()) == together and len(together) == 70


def test_links_of_dense_groups_equal_brute_force(spark):
    r = np.random.default_rng(5)
    centres = r.integers(0, 1 << 63, 6)
    codes = {int(c) ^ sum(1 << int(b) for b in r.integers(0, 63, r.integers(0, 5))) for c in centres for _ in range(60)}
    codes = sorted(codes)
    fps = spark.createDataFrame([(c,) for c in codes], "fp bigint")
    roots = {x.node: x.root for x in connected(simhash.links(fps, 2)).collect()}
    assert [roots.get(c, c) for c in codes] == [codes[k] for k in slow_components(codes, 2)]


@settings(deadline=None, max_examples=60)
@given(st.sets(st.integers(0, 255), min_size=1, max_size=60), st.integers(0, 3))
def test_index_finds_every_pair(low, max_bits):
    codes = np.array(sorted(low), np.uint64) << np.uint64(20)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    found = {(int(i), int(j)) for a, b in simhash.linked_pairs(codes, 10, max_bits) for i, j in zip(a, b)}
    every = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
             if (int(codes[i]) ^ int(codes[j])).bit_count() <= max_bits}
    assert found == every


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (901, 900)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected(chain).collect()}
    assert roots == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}
