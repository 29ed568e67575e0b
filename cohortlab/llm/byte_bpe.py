"""Token ids of whole texts under a byte-level BPE vocabulary, with repeated words encoded once.

The vocabulary is read from a ``tokenizers`` JSON file and run by tiktoken. No token spans the
border between a visible character and a single space before another visible character, so a text
is cut there and each distinct piece is encoded once per worker; the ids are those of the whole text.
"""

from __future__ import annotations

import json

import numpy as np

from cohortlab.llm.tasks import kept_by_worker
from cohortlab.llm.words import span_hashes

#: the split pattern of the vocabulary's pre-tokenizer
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: distinct pieces that a worker remembers before it starts afresh
MAX_PIECES = 500_000


def byte_of_char() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte, inverted.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load(path: str):
    """A tiktoken encoding with the vocabulary and special tokens of a ``tokenizers`` JSON file."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    back = byte_of_char()
    ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a text may be cut without changing its tokens, rows' starts included."""
    space = (data <= 32) & ((data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31)))
    cut = data == 32
    # white space beyond ASCII starts with one of these bytes; its neighbours are never cut
    wide_lead = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    cut[:-1] &= ~(space | wide_lead)[1:]
    cut[-1:] = False
    cut[1:] &= ~space[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= ~wide_lead[:-3]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceCache:
    """Ids of distinct pieces by their hash, as sorted arrays over one pool of ids."""

    def __init__(self, path: str):
        self.encoding = load(path)
        n = self.encoding.n_vocab
        self.token_bytes = np.array([len(self.encoding.decode_single_token_bytes(i)) for i in range(n)], np.int64)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block's rows end to end, and each row's offsets into them."""
        start = piece_starts(data, offsets)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        length = np.diff(np.append(start, len(data)))
        h = span_hashes(data, start, start + length)
        distinct, first, which = np.unique(h, return_index=True, return_inverse=True)
        if len(self.hashes) > MAX_PIECES:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == distinct
        if not known.all():
            self._learn(data, distinct[~known], start[first[~known]], length[first[~known]])
            at = np.searchsorted(self.hashes, distinct)
        begin, count = self.start[at][which], self.count[at][which]
        ends = np.cumsum(count)
        ids = self.pool[np.repeat(begin - (ends - count), count) + np.arange(ends[-1])]
        return ids, np.concatenate(([0], ends))[np.searchsorted(start, offsets)]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        joins = data[start] == 32  # may follow any piece; the others start a row and go one by one
        joins[joins] = (data[start[joins] + np.minimum(length[joins] - 1, 1)] > 32) & (data[start[joins] + length[joins] - 1] > 32)
        wide = joins & ((data[start + np.minimum(length - 1, 1)] >= 128) | (data[start + length - 1] >= 128))
        joins[wide] = ~self._spaced(data, start[wide], length[wide])
        order = np.concatenate((np.flatnonzero(joins), np.flatnonzero(~joins)))
        hashes, start, length = hashes[order], start[order], length[order]
        n = int(joins.sum())
        within = np.arange(int(length[:n].sum())) - np.repeat(np.cumsum(length[:n]) - length[:n], length[:n])
        text = data[np.repeat(start[:n], length[:n]) + within].tobytes()
        flat = np.array(self._ids(text), np.uint32)
        ends = np.searchsorted(np.cumsum(self.token_bytes[flat]), np.cumsum(length[:n])) + 1 if n else np.zeros(0, np.int64)
        count = np.diff(ends, prepend=0)
        rest = [self._ids(data[a : a + k].tobytes()) for a, k in zip(start[n:].tolist(), length[n:].tolist())]
        count = np.concatenate((count, np.array([len(x) for x in rest], np.int64)))
        flat = np.concatenate((flat, np.fromiter((i for x in rest for i in x), np.uint32)))
        begin = len(self.pool) + np.cumsum(count) - count
        self.pool = np.concatenate((self.pool, flat))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.start = np.insert(self.start, at, begin[order])
        self.count = np.insert(self.count, at, count[order])

    @staticmethod
    def _spaced(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether a piece's first visible or last character may be white space beyond ASCII."""
        after, end = data[start + 1], start + length
        lead = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)
        last_two, last_three = data[np.maximum(end - 2, start)], data[np.maximum(end - 3, start)]
        return np.isin(after, lead) | (last_two == 0xC2) | np.isin(last_three, lead)

    def _ids(self, text: bytes) -> list[int]:
        if any(x.encode() in text for x in self.encoding.special_tokens_set):
            return self.encoding.encode(text.decode("utf-8"), allowed_special="all")
        return self.encoding.encode_ordinary(text.decode("utf-8"))


def piece_cache(path: str) -> PieceCache:
    """This worker's cache for the vocabulary at ``path``."""
    return kept_by_worker(("byte_bpe", path), lambda: PieceCache(path))
