"""Formats conversations for training, with a loss mask over the assistant's words."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is TURN role TEXT text END. The three are control tokens of the tokenizer.
TURN, TEXT, END = CONTROLS = ["<|turn|>", "<|text|>", "<|end|>"]

RECORD_SCHEMA = ("conv_id long, formatted string, input_ids array<int>, token_starts array<int>, "
                 "token_ends array<int>, loss_mask array<boolean>")


def escape(text: str) -> str:
    """The text without control strings: each ``<|`` gets a backslash inside, and one more if it had some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, list[tuple[int, int]]]:
    """A whole conversation as text, and the spans of the trained role's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == trained_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``render`` was given."""
    turns = formatted.split(TURN)[1:]
    return [tuple(map(unescape, turn.removesuffix(END).split(TEXT))) for turn in turns]


def format_conversations(rows: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """One training record per conversation of ``rows(conv_id, turn, role, text, ...)``.

    Turns lie in the order of ``turn``, equal ones in that of role and text; a null
    role or text is empty, and repeated rows are repeated turns. Rows without a
    ``conv_id`` form one conversation of their own. The whole conversation is
    rendered and encoded once. Control tokens stand around every text, so no
    token reaches over its border; binary search finds the tokens of each
    trained span. An empty table gives no records.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.add_special_tokens(CONTROLS)
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1), strict=True):
                text, spans = render([(t["role"], t["text"]) for t in turns.as_py()], trained_role)
                encoded = tokenizer.encode(text, add_special_tokens=False)
                starts, ends = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
                mask = np.zeros(len(starts), bool)
                for begin, end in zip(*(np.searchsorted(starts, side) for side in np.array(spans, np.int32).reshape(-1, 2).T), strict=True):
                    mask[begin:end] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id.as_py()], pa.int64()), pa.array([text]), *(pa.array([a], pa.list_(t)) for a, t in (
                        (encoded.ids, pa.int32()), (starts, pa.int32()), (ends, pa.int32()), (mask, pa.bool_())))],
                    names=["conv_id", "formatted", "input_ids", "token_starts", "token_ends", "loss_mask"])

    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(records, RECORD_SCHEMA)


def check_records(records: DataFrame) -> DataFrame:
    """What stored training records say, for comparison with the conversations they were made from.

    Returns per record: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break,
    text, line break of each turn), ``loss_chars`` and ``loss_sha256`` (all text under
    the loss mask, unescaped) and ``formatted_chars``.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                mask = np.array([False, *row["loss_mask"], False], bool)
                edges = np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2)
                loss = "".join(unescape(row["formatted"][row["token_starts"][a]:row["token_ends"][b - 1]]) for a, b in edges)
                out.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                    "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return (records.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask")
            .mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
