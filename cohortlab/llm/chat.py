"""Conversations as token ids for training, with a mask of what the model is to learn.

Every turn is assembled from separately encoded segments: reserved ids that no text can produce mark
the turn, its text and its end. Control strings inside a text (this template's markers and those of
other common ones) are escaped, so the rendered text cannot be read as turns that nobody took.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.byte_bpe import load
from cohortlab.llm.tasks import kept_by_worker, tokenizer_file
from cohortlab.session import ship_code

TOKENIZER = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: strings that a chat template may read as control; in a text they get a backslash after the first character
CONTROL = (TURN, TEXT, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLES = ("assistant",)
#: a control string's first character and the backslashes after it
_PATTERN = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """One more backslash after the first character of each control string, escaped or not."""
    return _PATTERN.sub(lambda m: m.group() + "\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _PATTERN.sub(lambda m: m.group()[0] + m.group()[2:], text)


def format_turns(turns: DataFrame, tokenizer_dir: str | None = None, learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """(conv_id, turn, ids, learned): token ids of every turn and which of them count towards the loss.

    ``turns`` has conv_id, turn, role and text; other columns are left out. The result keeps each
    conversation in one partition, its turns in order (ties by role and text), so that reading on
    gives the whole conversation; no task holds more than a batch of it. Null roles and texts are empty.
    """
    path = tokenizer_file(tokenizer_dir, TOKENIZER)
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = kept_by_worker(("chat", path), lambda: load(path))
        mark = encoding.n_vocab
        for batch in batches:
            ids, sizes, flags = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                name, body = encoding.encode_ordinary(escape(role or "")), encoding.encode_ordinary(escape(text or ""))
                ids += [mark, *name, mark + 1, *body, mark + 2]
                sizes += [len(name) + 2, len(body), 1]
                flags += [False, role in learned_roles, False]
            ends = np.cumsum(sizes)  # of segments; each third one ends a turn
            learned = np.zeros(len(ids) + 1, np.int64)
            chosen = np.flatnonzero(flags)
            np.add.at(learned, ends[chosen - 1], 1)
            np.add.at(learned, ends[chosen], -1)
            offsets = pa.array(np.concatenate(([0], ends[2::3])), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(learned[:-1]) > 0))],
                ["conv_id", "turn", "ids", "learned"],
            )

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, turn long, ids array<int>, learned array<boolean>")


def conversation_digests(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Read formatted turns back: turns, digests of all text and of the learned text, rendered length.

    ``formatted`` comes straight from :func:`format_turns`, whose order it relies on. Digests run
    on from turn to turn, so a conversation of any length takes constant memory.
    """
    path = tokenizer_file(tokenizer_dir, TOKENIZER)
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = kept_by_worker(("chat", path), lambda: load(path))
        mark = encoding.n_vocab
        state: list = []
        done: list[tuple] = []

        def close() -> None:
            if state:
                conv, turns, every, chars, learned, formatted_chars = state
                done.append((conv, turns, every.hexdigest(), chars, learned.hexdigest(), formatted_chars))
                state.clear()

        def flush() -> pa.RecordBatch:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*done)) or [()] * 6
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for conv, ids, flags in zip(batch.column("conv_id").to_pylist(), batch.column("ids").to_pylist(), batch.column("learned").to_pylist()):
                if not state or state[0] != conv:
                    close()
                    state += [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                body = ids.index(mark + 1)
                role, text = encoding.decode(ids[1:body]), encoding.decode(ids[body + 1 : -1])
                learned = unescape(encoding.decode([i for i, f in zip(ids, flags) if f]))
                state[1] += 1
                state[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(TURN) + len(role) + len(TEXT) + len(text) + len(END)
            yield flush()
        close()
        yield flush()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(run, schema)
