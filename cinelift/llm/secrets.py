"""Secrets in running text: known forms by pattern, unknown ones by how random they look.

Two character Markov models are trained, one on secrets and one on ordinary identifiers. A long
token is reported if the first model explains it much better than the second, by log-likelihood
ratio.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.llm.sampling import chosen
from cinelift.sources.tables import read_table

#: Kind, pattern, the group that holds the secret. Shorter candidates don't match.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
_FORMS = [(kind, re.compile(p, re.ASCII), least) for kind, p, least in FORMS]
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_WORD = re.compile(r"[A-Za-z][A-Za-z0-9]+")
#: Nats by which a token must look more like a secret than like an identifier.
MIN_RATIO = 10.0
#: Documents whose labelled tokens train the models.
MAX_TRAINING_DOCS = 20_000
#: Characters that random strings are drawn from, and how many draws of each the prior stands for.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
PRIOR = 2.0
SPANS = "array<struct<kind:string,start:bigint,end:bigint,ratio:double>>"


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of text in a known form, per kind from left to right."""
    return [
        (kind, m.start(), m.end(), m[1])
        for kind, pattern, least in _FORMS
        for m in pattern.finditer(text)
        if len(m[1]) >= least
    ]


def _merged(found: list[tuple[str, int, int, str]]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover, from left to right."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s, e) for _, s, e, _ in found):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _pairs(tokens: list[str]) -> np.ndarray:
    """Counts of neighbouring characters as a 128 x 128 table."""
    codes = np.frombuffer(" ".join(tokens).encode("ascii", "replace"), np.uint8).astype(np.int64)
    return np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128)


def labelled_tokens(text: str) -> tuple[list[str], list[str]]:
    """(identifiers, secrets) in text: the values of known forms are secrets; words, and pairs of
    words written as identifiers usually are, are not."""
    found = known_secrets(text)
    taken = _merged(found)
    rest = [text[a:b] for a, b in zip([0, *(e for _, e in taken)], [*(s for s, _ in taken), len(text)])]
    words = _WORD.findall(" ".join(rest))
    joined = [f"{a}_{b}" if len(a) % 2 else a + b.capitalize() for a, b in zip(words[::2], words[1::2])]
    return words + joined, [value for *_, value in found]


def train(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> np.ndarray:
    """Log-likelihood ratio, secret against identifier, for each pair of ASCII characters.

    Trained on the labelled tokens of about max_docs documents, chosen by hash.
    Counts are summed by Spark; only 2 x 128 x 128 numbers come back.
    """
    share = min(1.0, max_docs / max(1, docs.count()))
    sample = docs.where(chosen(share, "doc_id", "text")).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 128 * 128), np.int64)
        for b in batches:
            for text in b.column(0).to_pylist():
                for label, tokens in enumerate(labelled_tokens(text or "")):
                    if tokens:
                        total[label] += _pairs(tokens)
        label, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(total[label, pair])], ["label", "pair", "n"])

    counts = sample.mapInArrow(count, "label bigint, pair bigint, n bigint").groupBy("label", "pair").agg(F.sum("n"))
    table = np.zeros((2, 128, 128))
    for label, pair, n in counts.collect():
        table[label, pair // 128, pair % 128] = n
    codes = [ord(c) for c in ALPHABET]
    own = table[:, codes][:, :, codes] + PRIOR
    own[1] += 20 * PRIOR  # random strings use all pairs alike
    chance = np.log(own / own.sum(axis=2, keepdims=True))
    ratio = np.zeros((128, 128))
    ratio[np.ix_(codes, codes)] = chance[1] - chance[0]
    return ratio


def token_ratio(ratio: np.ndarray, token: str) -> float:
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    return float(ratio[codes[:-1], codes[1:]].sum())


def find_secrets(docs: DataFrame, ratio: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per row of docs: doc_id and its secrets as spans in characters (end exclusive), in
    order of start, then assign, access, hex, random.

    A `random` span is a token of 16 or more characters outside all other spans. Null and empty
    texts have no spans. Repeated rows stay repeated, an empty table gives an empty result, other
    columns are ignored.
    """
    order = {kind: k for k, (kind, *_) in enumerate(FORMS)} | {"random": len(FORMS)}

    def spans(text: str) -> list[dict]:
        found = known_secrets(text)
        out = [(s, order[kind], e, kind, None) for kind, s, e, _ in found]
        taken, at = _merged(found), 0
        for m in _TOKEN.finditer(text):
            s, e = m.span()
            while at < len(taken) and taken[at][1] <= s:
                at += 1
            free = at == len(taken) or e <= taken[at][0]
            if free and (r := token_ratio(ratio, m[0])) >= min_ratio:
                out.append((s, order["random"], e, "random", r))
        return [{"kind": kind, "start": s, "end": e, "ratio": r} for s, _, e, kind, r in sorted(out, key=lambda x: x[:3])]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("ratio", pa.float64())]))
        for b in batches:
            found = pa.array([spans(t or "") for t in b.column(1).to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([b.column(0).cast(pa.int64()), found], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id bigint, spans {SPANS}")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document, with a digest of those in known forms."""
    docs = read_table(spark, tables, "documents")
    found = find_secrets(docs, train(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint")
    joined = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, *_ in FORMS),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
