"""Chat conversations as training windows of bounded length.

Running sums of turn tokens choose how many whole turns fit a window. Every window starts with the
conversation's system turn and repeats a few earlier turns as context. The loss mask covers new
assistant texts only, so each is learnt once, whatever is repeated.

The template marks turns with control strings. Where a text holds such a string itself, it is
escaped, and unescaping gives back exactly the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens per window, and tokens of earlier turns repeated in it at most.
BUDGET, HISTORY = 1024, 256
#: Marks of a turn, and other control strings that chat models react to.
OPEN, CLOSE = "<|turn|>", "<|end|>\n"
_CONTROL = r"(<)(\\*)(\||/?s>|</?SYS>>)|(\[)(\\*)(/?INST\])"
_PLAIN, _ESCAPED = re.compile(_CONTROL), re.compile(_CONTROL.replace(r"\\*", r"\\+"))
_PIECE = re.compile(r"\w{1,6}|[^\w\s]")
_TURN = re.compile(re.escape(OPEN) + r"(.*?)\n(.*?)" + re.escape(CLOSE), re.DOTALL)
WINDOW = (
    "conv_id bigint, window bigint, text string, repeated bigint, tokens bigint, "
    "loss array<struct<start:bigint,end:bigint>>"
)


def escape(text: str) -> str:
    """Put a backslash into every control string, behind any that are there already."""
    return _PLAIN.sub(lambda m: f"{m[1] or m[4]}{m[2] or m[5] or ''}\\{m[3] or m[6]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"{m[1] or m[4]}{(m[2] or m[5])[1:]}{m[3] or m[6]}", text)


def count_tokens(text: str) -> int:
    """Word pieces of six characters at most, and punctuation marks."""
    return sum(1 for _ in _PIECE.finditer(text))


def windows(turns: Iterable[tuple[str, str]], budget: int, history: int, count=count_tokens) -> Iterator[dict]:
    """Windows over the (role, text) turns of one conversation; only one window's turns are held.

    A turn that is longer than the budget by itself gets a window of its own and stays whole.
    """
    system: list[tuple[str, str, int]] = []
    own: list[tuple[str, str, int]] = []  # turns of this window after the system turn
    old = used = 0  # repeated turns in own; tokens

    def window() -> dict:
        lead = system if own[:1] != system else []
        repeated = len(lead) + old
        parts, loss, at = [], [], 0
        for k, (role, text, _) in enumerate(lead + own):
            head, body = f"{OPEN}{escape(role)}\n", escape(text)
            if role == "assistant" and k >= repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += head, body, CLOSE
            at += len(head) + len(body) + len(CLOSE)
        return {"text": "".join(parts), "repeated": repeated, "tokens": used, "loss": loss}

    for role, text in turns:
        turn = (role, text, count(text) + 2)
        if own[old:] and used + turn[2] > budget:
            yield window()
            room = min(history, budget - turn[2] - sum(t[2] for t in system))
            kept: list[tuple[str, str, int]] = []
            for earlier in reversed(own):
                room -= earlier[2]
                if room < 0 or earlier is (system or [None])[0]:
                    break
                kept.insert(0, earlier)
            own, old = kept, len(kept)
            used = sum(t[2] for t in system + own)
        if role == "system" and not system:
            system = [turn]
        own.append(turn)
        used += turn[2]
    if own:
        yield window()


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    return groupby(rows, key=lambda row: row[0])


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of all conversations: conv_id, window (from 0), text, the number of leading turns
    that earlier windows had, tokens, and the loss mask as character spans of text.

    turns: conv_id, turn, role, text. Rows are put in order of turn, then role, then text; repeated
    rows stay repeated. Null role and text count as empty; rows without conv_id form one
    conversation. An empty table gives an empty result, other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()),
            ("tokens", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ])
        out, size = [], 0
        for conv_id, own in _by_conversation(batches):
            for k, w in enumerate(windows(((r[2], r[3]) for r in own), budget, history)):
                out.append({"conv_id": conv_id, "window": k, **w})
                size += len(w["text"])
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(build, WINDOW)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of the turns in a window's text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def read_back(found: DataFrame) -> DataFrame:
    """One row per conversation, read from its windows as chat_windows returns them: the number of
    turns, digests of all turns and of the text under the loss mask, and the length."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, own in _by_conversation(batches):
            turns, learnt = hashlib.sha256(), hashlib.sha256()
            n = loss = size = 0
            for _, _, text, repeated, _, spans in own:
                for role, body in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{body}\n".encode())
                    n += 1
                for span in spans:
                    body = unescape(text[span["start"] : span["end"]])
                    learnt.update(body.encode())
                    loss += len(body)
                size += len(text)
            out.append((conv_id, n, turns.hexdigest(), loss, learnt.hexdigest(), size))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out), [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return found.mapInArrow(
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
