"""Texts with very many matches take time in proportion, and large tables still give a sample. All
addresses and credentials are made up for the tests."""

import time

import pytest

from cinelift.llm import decontamination, licenses, pii, secrets
from cinelift.llm.sampling import chosen
from tests.llm.rows import documents, prose


def test_tiny_shares_are_never_rounded_to_nothing(spark):
    ids = spark.range(20_000_000)
    assert 0 < ids.where(chosen(1e-6, "id")).count() < 60
    assert spark.range(1000).where(chosen(1.0, "id")).count() == 1000


TEXTS = {
    "addresses": (lambda n: " ".join(f"a{i}@b.cd" for i in range(n)), pii.find_personal_data, 8_000),
    "notices": (lambda n: "all rights reserved x " * n, licenses.find_notices, 8_000),
    "credentials": (lambda n: " ".join(f"password=abc{i:04d}x identifier_number_{i}" for i in range(n)),
                    lambda d: secrets.find_secrets(d, secrets.train(d)), 8_000),
}


@pytest.mark.parametrize("kind", TEXTS)
def test_time_grows_with_the_matches(spark, kind):
    text, find, n = TEXTS[kind]

    def took(size: int) -> float:
        docs = documents(spark, [text(size)])
        start = time.time()
        find(docs).collect()
        return time.time() - start

    took(100)
    assert took(4 * n) < 8 * max(took(n), 1)


def test_covered_text_is_left_out_of_the_identifiers():
    text = "alpha password=hunter22 secret=password=topsecret9 beta " + prose(1, 5)
    words, known = secrets.labelled_tokens(text)
    assert {"alpha", "beta"} <= set(words) and "hunter22" in known
    assert not {"hunter22", "topsecret9", "password"} & set(words)


def test_items_are_found_across_the_parts_of_a_long_text(monkeypatch):
    item = " ".join(f"q{i}" for i in range(50)) + ". The answer is forty two."
    index = decontamination.ItemIndex([(1, item), (2, "Something else entirely. Not here.")])
    texts = [" ".join(["filler"] * before) + " " + item + " filler" * 500 for before in range(0, 200, 7)]
    monkeypatch.setattr(decontamination, "PART_ROWS", 1)
    found = list(index.leaks(texts, 0.6, 0.8))
    assert [(t, i) for t, i, *_ in found] == [(t, 1) for t in range(len(texts))]
