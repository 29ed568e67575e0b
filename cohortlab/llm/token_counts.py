"""Token counts of whole texts by a finite-state transducer compiled from a BPE vocabulary.

Reading a character changes the number of tokens so far by an amount that depends on little more than the last
few characters and the tokens that end within them. That is the transducer's state; its transitions carry
the change in the count, and are compiled when a text first needs them. No token runs on from a
visible character into white space, so a text falls into chunks that all start in the same state, and
their counts add up. A long chunk without white space is cut into parts that run side by side; the
parts' maps from state to state and count compose in a parallel prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tasks import kept_by_worker, map_arrow, tokenizer_file
from cohortlab.llm.words import blocks, span_hashes

TOKENIZER = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in the vocabulary
START = (("", None, 0),)  # the state before the first character
CODE_BITS = 21  # of a code point
TOKEN_LIMIT = 4096
#: compiled transitions of a worker, after which it starts anew
MAX_TRANSITIONS = 1 << 18
WINDOW = 1 << 17  # characters between two looks at that bound
PART = 512  # characters that run in one go
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio, for multiplicative hashing


class TransitionTable:
    """Hash table from a state and a character to the next state and the change in the count.

    It holds only compiled transitions, so its size follows their number, not states times characters.
    """

    def __init__(self, bits: int = 16):
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, -1, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free slot that ends the search for it."""
        slots = ((keys.view(np.uint64) * SPREAD) >> np.uint64(64 - self.bits)).view(np.int64)
        there = self.keys[slots]
        search = np.flatnonzero((there != keys) & (there >= 0))
        while len(search):
            slots[search] = (slots[search] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[search]]
            search = search[(there != keys[search]) & (there >= 0)]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key, -1 where it has none."""
        return self.values[self._slots(keys)]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are not in the table yet."""
        self.used += len(keys)
        if self.used * 2 > len(self.keys):
            full = np.flatnonzero(self.keys >= 0)
            keys, values = np.concatenate((self.keys[full], keys)), np.concatenate((self.values[full], values))
            self.__init__(int(2 * len(keys)).bit_length() + 1)
            self.used = len(keys)
        while len(keys):  # of keys that want the same slot one gets it, the others look on
            slots = self._slots(keys)
            self.keys[slots] = keys
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]


class Transducer:
    """Lazily compiled transitions; state 0 is that before the first character."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in normal}
        self.begins = {piece[:k] for piece in self.score for k in range(1, len(piece))}
        self.clear()

    def clear(self) -> None:
        self.fits: dict[tuple[str | None, str], bool] = {}
        self.states: dict[tuple, int] = {}
        self.described: list[tuple] = []
        self.table = TransitionTable()
        self._state(START)

    def _state(self, description: tuple) -> int:
        at = self.states.setdefault(description, len(self.described))
        if at == len(self.described):
            self.described.append(description)
        return at

    def _merged(self, text: str) -> list[str]:
        """BPE of a short text: join the best-scored neighbours, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, before: str | None, token: str) -> bool:
        """Whether BPE keeps ``token`` whole and apart from the token before it."""
        key = (before, token)
        if key not in self.fits:
            self.fits[key] = self._merged((before or "") + token) == ([before, token] if before else [token])
        return self.fits[key]

    def _compiled(self, state: int, char: str) -> tuple[int, int]:
        """Next state and change in the count.

        A state lists the starts from which a token may still end later: the text since then,
        the token that ended there, and the tokens counted since.
        """
        if char not in self.score:  # written as its bytes
            return 0, len(char.encode("utf-8"))
        starts = self.described[state]
        since, before, count = next(s for s in starts if s[0] + char in self.score and self._follows(s[1], s[0] + char))
        change = 1 - count
        live = [(s + char, b, n + change) for s, b, n in starts if s + char in self.begins]
        return self._state((*live, ("", since + char, 0))), change

    def _step(self, state: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes in the counts after one character each."""
        keys = state << CODE_BITS | codes
        values = self.table.get(keys)
        if (values < 0).any():
            new = np.unique(keys[values < 0])
            compiled = [self._compiled(k >> CODE_BITS, chr(k & (1 << CODE_BITS) - 1)) for k in new.tolist()]
            self.table.put(new, np.array([following << 8 | change + 128 for following, change in compiled], np.int64))
            values = self.table.get(keys)
        return values >> 8, (values & 255) - 128

    def _run(self, codes: np.ndarray, start: np.ndarray, length: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last states and counts of parts that run side by side, one character a step."""
        order = np.argsort(-length, kind="stable")
        start, state, left = start[order], state[order], length[order]
        count = np.zeros(len(start), np.int64)
        for step in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -step, side="left"))
            state[:n], change = self._step(state[:n], codes[start[:n] + step])
            count[:n] += change
        back = np.argsort(order)
        return state[back], count[back]

    def _scan(self, codes: np.ndarray, start: np.ndarray, size: np.ndarray, opens: np.ndarray, entry: int) -> tuple[np.ndarray, int]:
        """Counts of the chunks (or ends of chunks) whose parts are given, and the state after the last part.

        Each part has a map from the state before it to the state after it and its count. It is worked out for
        state 0 and for every state in which the part before it can end. The maps of a chunk then compose in a
        prefix scan that doubles its reach with every step.
        """
        last = np.append(opens[1:], True)  # parts that end a chunk, or the window
        part, state = np.arange(len(start)), np.zeros(len(start), np.int64)
        state[0] = entry
        known = leaves = count = np.zeros(0, np.int64)
        while len(part):
            ends, counted = self._run(codes, start[part], size[part], state.copy())
            known = np.concatenate((known, part << 32 | state))
            order = np.argsort(known)
            known, leaves, count = known[order], np.concatenate((leaves, ends))[order], np.concatenate((count, counted))[order]
            goes_on = ~last[part]
            wanted = np.setdiff1d((part[goes_on] + 1) << 32 | ends[goes_on], known)
            part, state = wanted >> 32, wanted & 0xFFFFFFFF
        at = known >> 32
        stop = len(known)  # stands for the end of a chunk
        after = np.append(np.where(last[at], stop, np.searchsorted(known, np.minimum(at + 1, len(start) - 1) << 32 | leaves)), stop)
        final, total = np.append(leaves, 0), np.append(count, 0)
        while (after < stop).any():
            final = np.where(after < stop, final[after], final)
            total, after = total + total[after], after[after]
        first = np.flatnonzero(np.append(True, opens[1:]))
        heads = np.searchsorted(known, first << 32 | np.where(first == 0, entry, 0))
        return total[heads], int(final[heads[-1]])

    def counts(self, text: str, length: np.ndarray) -> np.ndarray:
        """Tokens of chunks that stand end to end in ``text``, ``length`` characters each."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[codes == 32] = ord(SPACE)
        parts = np.maximum(-(-length // PART), 1)
        owner = np.repeat(np.arange(len(length)), parts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = (np.cumsum(length) - length)[owner] + number * PART
        size = np.minimum(length[owner] - number * PART, PART)
        tokens = np.zeros(len(length), np.int64)
        edges = np.flatnonzero(np.diff(start // WINDOW, prepend=-1, append=-1))
        reached = START
        for low, high in zip(edges, edges[1:]):
            if self.table.used > MAX_TRANSITIONS:
                self.clear()
            opens = number[low:high] == 0
            found, state = self._scan(codes, start[low:high], size[low:high], opens, 0 if opens[0] else self._state(reached))
            tokens[owner[low:high][np.append(True, opens[1:])]] += found
            reached = self.described[state]
        return tokens


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with n_bytes (UTF-8) and n_tokens of text; columns of those names are replaced.

    Counts are those of the sentencepiece library without begin and end tokens; special tokens'
    strings in a text count as text. Null and empty texts have 0 of both.
    """
    docs = docs.drop("n_bytes", "n_tokens")
    path = tokenizer_file(tokenizer_dir, TOKENIZER)

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        transducer = kept_by_worker(("transducer", path), lambda: Transducer(path))
        for row, data, offsets in blocks(batch.column("text").cast(pa.string()), 2 << 20):
            part = batch.slice(row, len(offsets) - 1)
            size = np.diff(offsets)
            # a space before every text, as the library adds one
            data, edges = np.insert(data, offsets[:-1][size > 0], 32), np.concatenate(([0], np.cumsum(size + (size > 0))))
            opens = data == 32
            opens[1:] &= data[:-1] != 32
            opens[3:] &= (data[2:-1] != 0x81) | (data[1:-2] != 0x96) | (data[:-3] != 0xE2)  # after the space's stand-in
            opens[edges[:-1][size > 0]] = True
            start = np.flatnonzero(opens)
            end = np.append(start[1:], len(data))
            hashes, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
            start, length = start[first], (end - start)[first]
            text = data[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))]
            leads = np.concatenate(([0], np.cumsum(text & 0xC0 != 0x80)))
            chars = np.diff(leads[np.concatenate(([0], np.cumsum(length)))])
            counts = transducer.counts(text.tobytes().decode("utf-8"), chars)[which]
            before = np.concatenate(([0], np.cumsum(counts)))
            tokens = np.diff(before[np.searchsorted(np.flatnonzero(opens), edges)])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(size), pa.array(tokens)], [*part.schema.names, "n_bytes", "n_tokens"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_arrow(docs, kernel, f"{fields}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
