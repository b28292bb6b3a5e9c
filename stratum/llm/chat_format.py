"""Format conversations for training, with a loss mask over the assistant's tokens.

A conversation is rendered as one text and encoded once.  Each turn reads
``<|turn|>role<|text|>text<|end|>``; the three markers are special tokens, so no token
mixes a marker with a turn's text.  Inside a role or text a backslash goes before every
backslash and every ``|`` that follows ``<``, which :func:`parse` undoes.  The loss mask marks the tokens
that overlap an assistant's text; they are found by binary search over the tokens'
sorted offsets.

A null role or text counts as empty.  Turns are ordered by turn number (null first),
rows with the same number by role and text; rows with a null conversation id form one
conversation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
ASSISTANT = "assistant"
VOCABULARY = "byte_bpe_50k.json"

_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
_CONTROL = re.compile(r"\\|(?<=<)\|")
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns, and where each turn's escaped text lies in it."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        out += [head, body, END]
        spans.append((at + len(head), at + len(head) + len(body)))
        at = spans[-1][1] + len(END)
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, as they were before escaping."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """A tokenizer from its JSON definition, with the markers added and offsets that cover white space.

    Building one takes longer than many tasks do, so a worker keeps it for its next tasks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in MARKERS])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """1 for every token that overlaps one of the sorted spans; ``offsets`` holds (start, stop) per token."""
    mask = np.zeros(len(offsets), dtype=np.int8)
    for start, stop in spans:
        if stop > start:
            mask[np.searchsorted(offsets[:, 1], start, "right") : np.searchsorted(offsets[:, 0], stop, "left")] = 1
    return mask


def loss_text(tokenizer, token_ids: list[int], mask: list[int]) -> str:
    """The text that the masked tokens spell, unescaped."""
    return unescape(tokenizer.decode([t for t, m in zip(token_ids, mask) if m], skip_special_tokens=False))


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, token_ids and loss_mask (one entry per token).

    ``conversations`` holds a row per turn: conv_id, turn, role and text.
    """
    definition = conversations.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    def encode(batches):
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rendered, spoken = [], []
                for turns in part["turns"].to_pylist():
                    text, spans = render((t["role"], t["text"]) for t in turns)
                    rendered.append(text)
                    spoken.append([s for t, s in zip(turns, spans) if t["role"] == ASSISTANT])
                tokens = tokenizer.encode_batch(rendered, add_special_tokens=False)
                masks = [loss_mask(np.array(t.offsets, dtype=np.int64).reshape(-1, 2), s) for t, s in zip(tokens, spoken)]
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], pa.array([len(t) for t in part["turns"]], pa.int64()), pa.array(rendered),
                     pa.array([t.ids for t in tokens], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8()))],
                    ["conv_id", "n_turns", "formatted", "token_ids", "loss_mask"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(
        encode, f"conv_id {kind}, n_turns long, formatted string, token_ids array<int>, loss_mask array<tinyint>")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_back(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Check values of formatted conversations, read from the formatted text and from the masked tokens alone.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text that carries loss.
    """
    definition = formatted.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())

    def digest(batches):
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for conv, text, ids, mask in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "token_ids", "loss_mask"))):
                turns, loss = parse(text), loss_text(tokenizer, ids, mask)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv, len(turns), sha256(told.encode()).hexdigest(), len(loss),
                             sha256(loss.encode()).hexdigest(), len(text)))
            types = (batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
