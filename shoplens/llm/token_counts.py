"""Token counts of whole texts under a byte-level BPE tokenizer, by finite-state transducers.

Two deterministic machines are compiled from the tokenizer's file:

* the *boundary transducer* reads characters by class and marks where the tokenizer's split
  rule starts a new piece. It has eight states, so a text is cut into chunks, each chunk is run
  from all eight states at once into a map "state before -> state after", and the maps are
  composed by a parallel prefix scan; every chunk then knows the state that it begins in.
* the *count transducer* reads a piece's bytes. Each transition carries the change in the
  number of tokens that the bytes so far encode to, so a piece's count is the sum along its
  path. States are compiled when a text first needs them.

The count transducer rests on a property of BPE: a sequence of tokens is an encoding if and only
if each neighbouring pair is the encoding of its own bytes. A state therefore only holds, for
each place where a token may still be growing, the token before it and how many were emitted.

Counts equal those of the ``tokenizers`` library without added begin or end tokens. Strings of
special tokens inside a text count as one token each, which is the library's default. NULL and
empty texts have 0 tokens.
"""

from __future__ import annotations

import hashlib
import json
import sys
import types
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import slices

# Character symbols that the boundary transducer reads. Blanks and other white space are told
# apart by what follows: the last one before a non-space is split from the run before it.
LETTER, DIGIT, OTHER, SHORT, LONG, BLANK_LAST, SPACE_LAST, SPACE, END = range(9)
# Its states: no open piece; in a run of letters, digits, others or white space; after a blank
# that the next character joins; one or two characters before the end of 's, 't, 're, 've ...
CLOSED, LETTERS, DIGITS, OTHERS, SPACES, JOIN, LAST, LAST_TWO = range(8)
CONTRACTIONS = {1: "stmd", 2: ("re", "ve", "ll")}
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

CHUNK = 64
MOST_STATES = 240_000
SLICE_CHARS = 1 << 19


def _boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """The boundary transducer: next state, and whether a piece starts, by state and symbol."""
    after = np.empty((8, 9), np.uint8)
    starts = np.ones((8, 9), bool)
    after[:] = [LETTERS, DIGITS, OTHERS, LAST, LAST_TWO, JOIN, CLOSED, SPACES, CLOSED]
    for state, symbols in ((LETTERS, [LETTER]), (DIGITS, [DIGIT]), (SPACES, [SPACE]), (OTHERS, [OTHER, SHORT, LONG]), (JOIN, [LETTER, DIGIT, OTHER, SHORT, LONG])):
        starts[state, symbols] = False
    for state in (OTHERS, JOIN):
        after[state, [SHORT, LONG]] = OTHERS
    for state, following in ((LAST, CLOSED), (LAST_TWO, LAST)):
        after[state, :END] = following
        starts[state, :END] = False
    starts[:, END] = False
    return after, starts


def character_classes() -> np.ndarray:
    """LETTER, DIGIT, SPACE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _symbols(codes: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The boundary transducer's input for joined texts; ``ends`` holds the places between them."""
    kind = classes[codes]
    kind[ends] = END
    following = np.concatenate([kind[1:], [END]])
    last = (kind == SPACE) & (following != SPACE) & (following != END)
    kind[last] = np.where(codes[last] == 0x20, BLANK_LAST, SPACE_LAST)
    marks = np.flatnonzero(codes == ord("'"))
    if len(marks):
        padded = np.concatenate([codes, [0, 0]])
        one, two = padded[marks + 1], padded[marks + 2]
        kind[marks[np.isin(one, [ord(c) for c in CONTRACTIONS[1]])]] = SHORT
        for pair in CONTRACTIONS[2]:
            kind[marks[(one == ord(pair[0])) & (two == ord(pair[1]))]] = LONG
    kind[ends] = END
    return kind


def piece_starts(symbols: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether a piece starts at each symbol, by chunk maps and their prefix scan."""
    after, starts = tables
    n = len(symbols)
    chunks = -(-n // CHUNK)
    grid = np.full(chunks * CHUNK, END, np.uint8)
    grid[:n] = symbols
    columns = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    flat = after.ravel()
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, 1)
    for symbol in columns:
        maps = flat[maps * np.uint8(9) + symbol]
    step = 1
    while step < chunks:  # afterwards maps[:, i] leads from before the first chunk to after chunk i
        maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step].copy(), 0)
        step *= 2
    state = np.concatenate([[CLOSED], maps[CLOSED, :-1]]).astype(np.uint8)
    found = np.empty((CHUNK, chunks), bool)
    emits = starts.ravel()
    for k, symbol in enumerate(columns):
        at = state * np.uint8(9) + symbol
        found[k] = emits[at]
        state = flat[at]
    return found.T.ravel()[:n]


class CountTransducer:
    """Counts a piece's tokens by walking its bytes; see the module's text."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {a + b: (a, b) for a, b in self.ranks}
        self.tokens = {bytes([b]) for b in range(256)} | self.made.keys()
        self.growing = {token[:i] for token in self.tokens for i in range(1, len(token) + 1)}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        first = ((b"", b"", 0),)
        self.states, self.numbers = [first], {first: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stood at a token's left (0) or right (1) edge while it was merged,
        each with the rank of the merge that took it in."""
        parts = self.edges.get((token, side))
        if parts is None:
            parts, part, until = [], token, float("inf")
            while part in self.made:
                parts.append((part, until))
                pair = self.made[part]
                part, until = pair[side], self.ranks[pair]
            parts.append((part, until))
            self.edges[token, side] = parts
        return parts

    def fit(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves two neighbouring tokens alone: no merge across their border comes
        before the merges that take in its two sides (of equal merges the leftmost is first).
        An empty ``left`` is a piece's start: then only ``right`` itself must be reachable."""
        known = self.fits.get((left, right))
        if known is None:
            if left:
                known = not any(
                    (rank := self.ranks.get((a, b))) is not None and rank < a_until and rank <= b_until
                    for a, a_until in self.edge(left, 1) for b, b_until in self.edge(right, 0)
                )
            else:
                known = right not in self.made or self.reachable(right)
            self.fits[left, right] = known
        return known

    def reachable(self, token: bytes) -> bool:
        """Whether a token is the encoding of its own bytes."""
        (a, b), limit = self.made[token], self.ranks[self.made[token]]
        return self.fit(b"", a) and self.fit(b"", b) and not any(
            (rank := self.ranks.get((x, y), limit)) < limit and rank < min(x_until, limit) and rank <= min(y_until, limit)
            for x, x_until in self.edge(a, 1) for y, y_until in self.edge(b, 0)
        )

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from a state on a byte: next state and change of the token count."""
        last = bytes([byte])
        grown = [(run + last, left, back) for run, left, back in self.states[state] if run + last in self.growing]
        token, change = next((run, back + 1) for run, left, back in grown if run in self.tokens and self.fit(left, run))
        following = (*[(run, left, back - change) for run, left, back in grown], (b"", token, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        self.moves[state << 8 | byte] = move = number, change
        return move

    def count(self, piece: bytes) -> int:
        state = total = 0
        moves = self.moves
        for byte in piece:
            move = moves.get(state << 8 | byte) or self.compile(state, byte)
            state = move[0]
            total += move[1]
        return total


class PieceCounts(dict):
    """Token counts of pieces met so far. This and the compiled states are emptied when they
    get too many, which only costs time."""

    def __init__(self, merges: list[tuple[bytes, bytes]], limit: int = 250_000):
        super().__init__()
        self.merges, self.limit = merges, limit
        self.transducer = CountTransducer(merges)

    def __missing__(self, piece: str) -> int:
        if len(self.transducer.states) > MOST_STATES:
            self.transducer = CountTransducer(self.merges)
        count = self.transducer.count(piece.encode())
        if len(piece) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = count
        return count


def kept_counts(key: str, merges: list[tuple[bytes, bytes]]) -> PieceCounts:
    """The worker process's counts for a tokenizer, so that later tasks find states compiled.

    This package reaches workers by value, so its own globals start afresh with each task.
    """
    store = sys.modules.setdefault("shoplens_kept_counts", types.ModuleType("shoplens_kept_counts")).__dict__
    if key not in store:
        store[key] = PieceCounts(merges)
    return store[key]


def read_tokenizer(content: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Merges as bytes, and the special tokens' strings, from a byte-level BPE ``.json`` file."""
    spec = json.loads(content)
    split, model = spec["pre_tokenizer"], spec["model"]
    if spec["normalizer"] or model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("only byte-level BPE files with the standard split rule are supported")
    if any(x[k] for x in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError("special tokens that take in their surroundings are not supported")
    # The file writes each byte as a printable character: itself where it has a visible one in
    # Latin-1, else the next free one from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    return [tuple(bytes(byte_of[c] for c in side) for side in pair) for pair in pairs], [x["content"] for x in spec["added_tokens"]]


def count_texts(texts: list[str], counts: PieceCounts, specials: list[str], classes: np.ndarray) -> np.ndarray:
    """The number of tokens of each text."""
    tables = _boundary_tables()
    totals = np.zeros(len(texts), np.int64)
    parts = []  # texts between special tokens, with their owners
    for i, text in enumerate(texts):
        held = [text]
        for special in specials:
            held = [y for x in held for y in x.split(special)]
        totals[i] = len(held) - 1
        parts += [(i, x) for x in held if x]
    at = 0
    while at < len(parts):
        size, stop = 0, at
        while stop < len(parts) and (stop == at or size + len(parts[stop][1]) < SLICE_CHARS):
            size += len(parts[stop][1]) + 1
            stop += 1
        joined = "\n".join(x for _, x in parts[at:stop]) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(x) + 1 for _, x in parts[at:stop]]) - 1
        symbols = _symbols(codes, ends, classes)
        begins = piece_starts(symbols, tables)
        begins[ends] = True  # each separator is a piece by itself, which counts nothing
        mark = next(c for c in range(0x10FFFF, 0, -1) if not (codes == c).any())
        cut = np.full(len(codes) + int(begins.sum()), mark, np.uint32)
        cut[np.arange(len(codes)) + np.cumsum(begins)] = codes
        pieces = cut.tobytes().decode("utf-32-le").split(chr(mark))[1:]
        found = np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces))
        closing = np.cumsum(begins)[ends] - 1
        found[closing] = 0
        sums = np.add.reduceat(found, np.concatenate([[0], closing[:-1] + 1]))
        np.add.at(totals, [owner for owner, _ in parts[at:stop]], sums)
        at = stop
    return totals


def count_tokens(df: DataFrame, tokenizer_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``: the number of tokens of each row's whole text (BIGINT, 0 for NULL).

    ``tokenizer_path`` is a byte-level BPE ``.json`` file that the caller can read; its content
    is sent to the tasks. Other columns are kept; one already called ``name`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    merges, specials = read_tokenizer(content)
    key = hashlib.sha256(content.encode()).hexdigest()
    classes = character_classes()

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = kept_counts(key, merges)
        for batch in batches:
            texts = batch.fill_null("")
            parts = (count_texts(texts.slice(a, b - a).to_pylist(), counts, specials, classes) for a, b in slices(texts))
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return df.withColumn(name, counted(F.col(text)))
