"""Encode texts into the ids of a sentencepiece BPE model, and decode ids into texts.

The merges run on flat arrays that hold the symbols of many words at once."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, kept_by_worker, slices, texts

SPACE_MARK = "▁"
# No piece joins a character to a later space or touches a line end, so these parts merge on their own.
PART = re.compile(r"\n| +[^ \n]*|[^ \n]+")
KNOWN = 300_000     # parts whose ids a worker keeps; others are merged again when they return
AT_ONCE = 1_000_000  # characters or ids that are worked on at once
CUT = re.compile(r"(?<=[^ ])(?= )|(?<=\n)|(?=\n)")
NEVER = np.iinfo(np.int64).max

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Vocabulary:
    """Pieces, merge ranks and bytes of a sentencepiece BPE model."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model)
        if sp.normalize("  Å\t x ") != f"{SPACE_MARK * 3}Å\t{SPACE_MARK}x{SPACE_MARK}":
            raise ValueError("the model changes texts before it encodes them")
        pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        plain = {p: i for i, p in enumerate(pieces)
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        crossing = [p for p in plain if SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p]
        if crossing or any(c not in plain for p in plain for c in p):
            raise ValueError(f"pieces that can't be merged part by part: {crossing[:3]}")
        self.size, self.end_id = len(pieces), sp.eos_id()
        # Characters without a piece get numbers behind all pieces.
        self.char_ids = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in plain.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        pairs = sorted((plain[p[:k]] << 32 | plain[p[k:]], i) for p, i in plain.items()
                       for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain)
        self.pair_keys, self.pair_ids = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        # Higher scores merge first; equal ones share a rank.
        self.ranks = np.unique([-sp.get_score(i) for i in range(self.size)], return_inverse=True)[1]
        surface = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i)
                   else bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                   for i, p in enumerate(pieces)]
        self.lengths = np.array([len(s) for s in surface])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.marked = np.array([p.startswith(SPACE_MARK) for p in pieces])
        self.known: dict[str, bytes] = {}

    def merged(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; pairs that make no piece or aren't ``joined`` never merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        piece = self.pair_ids[at]
        return np.where(joined & (self.pair_keys[at] == key), self.ranks[piece], NEVER), piece

    def merge(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of each part.

        Every round merges the pairs of lowest rank in all parts at once, from the
        left.  Where a new pair would come before the others of that rank, those
        behind it in the part wait."""
        codes = np.frombuffer("".join(parts).replace(" ", SPACE_MARK).encode("utf-32-le"), np.uint32)
        symbol, part = self.char_ids[codes], np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        rank, piece = self.merged(symbol, np.roll(symbol, -1), np.diff(part, append=-1) == 0)
        done = [(part[:0], symbol[:0])]
        while len(symbol):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(part)))
            over = least == NEVER
            if over.any():
                done.append((part[over], symbol[over]))
                symbol, part, rank, piece = (x[~over] for x in (symbol, part, rank, piece))
                continue
            at = np.flatnonzero(rank == least)
            # Of pairs that overlap in a row, every other one merges.
            leads = np.diff(at, prepend=-2) != 1
            at = at[(at - at[leads][np.cumsum(leads) - 1]) % 2 == 0]
            new, own = piece[at], part[at]
            after, alive = symbol.copy(), np.ones(len(symbol), bool)
            after[at], alive[at + 1] = new, False
            left = np.maximum(at - 1, 0)
            left = np.where(alive[left], left, left - 1)
            right = np.minimum(at + 2, len(symbol) - 1)
            to_left, to_right = (at > 0) & (part[left] == own), (at + 2 < len(symbol)) & (part[right] == own)
            left_rank, left_piece = self.merged(after[left], new, to_left)
            right_rank, right_piece = self.merged(new, symbol[right], to_right)
            early = np.minimum(left_rank, right_rank) <= least[at]
            if early.any():
                before, heads = np.cumsum(early) - early, np.diff(own, prepend=-1) != 0
                keep = before == before[heads][np.cumsum(heads) - 1]
                at, new, left, to_left, left_rank, left_piece, right_rank, right_piece = (
                    x[keep] for x in (at, new, left, to_left, left_rank, left_piece, right_rank, right_piece))
                alive[:] = True
                alive[at + 1] = False
            symbol[at], rank[at], piece[at] = new, right_rank, right_piece
            rank[left[to_left]], piece[left[to_left]] = left_rank[to_left], left_piece[to_left]
            symbol, part, rank, piece = (x[alive] for x in (symbol, part, rank, piece))
        part, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(part, kind="stable")
        part, symbol = self._with_bytes(part[order], symbol[order])
        return np.split(symbol.astype(np.int32), np.searchsorted(part, np.arange(1, len(parts))))

    def _with_bytes(self, part: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbol >= self.size)
        if not len(unknown):
            return part, symbol
        spelled = [chr(c).encode() for c in (symbol[unknown] - self.size).tolist()]
        times = np.ones(len(symbol), np.int64)
        times[unknown] = [len(s) for s in spelled]
        spread = np.repeat(symbol, times)
        spread[spread >= self.size] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return np.repeat(part, times), spread

    def _encode_some(self, bodies: list[str]) -> list[bytes]:
        found = [PART.findall(b) for b in bodies]
        new = list(set().union(*found).difference(self.known))
        ids = dict(zip(new, (x.tobytes() for x in self.merge(new)), strict=True)) if new else {}
        out = [b"".join([ids[p] if p in ids else self.known[p] for p in parts]) for parts in found]
        if len(self.known) < KNOWN:
            self.known |= ids
        return out

    def encode(self, bodies: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers; parts that texts share are merged once."""
        out: list[list[bytes]] = [[] for _ in bodies]
        rows, some, size = [], [], 0

        def flush() -> None:
            nonlocal rows, some, size
            for row, ids in zip(rows, self._encode_some(some), strict=True):
                out[row].append(ids)
            rows, some, size = [], [], 0

        for row, body in enumerate(bodies):
            whole = " " + body.replace(SPACE_MARK, " ") if body else ""
            start = 0
            while start < len(whole):
                cut = CUT.search(whole, start + AT_ONCE)
                end = cut.start() if cut else len(whole)
                rows.append(row)
                some.append(whole[start:end])
                size += end - start
                start = end
                if size >= AT_ONCE:
                    flush()
        flush()
        return [b"".join(x) for x in out]

    def _surface_of(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        skip = np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths)
        return self.surface[skip + np.arange(len(skip))].tobytes()

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of runs of ids, each of which stops before one of ``ends``."""
        lengths = self.lengths[ids]
        spelled = b"".join(self._surface_of(ids[i:i + AT_ONCE // 8]) for i in range(0, len(ids), AT_ONCE // 8))
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
        bodies = []
        for first, last, start, stop in zip(np.concatenate([[0], ends[:-1]]), ends, bounds[:-1], bounds[1:], strict=True):
            shown = first
            while shown < last and not lengths[shown]:
                shown += 1
            start += shown < last and self.marked[ids[shown]]  # the space that encoding puts first
            bodies.append(spelled[start:stop].decode("utf-8", "each_byte"))
        return bodies


def _vocabulary(model: str) -> Vocabulary:
    return kept_by_worker(("subwords", model), lambda: Vocabulary(model))


@carries_other_columns
def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Put the ids of each whole text, with an end id behind them, in place of the text.

    ``model`` is the path of a sentencepiece BPE model with byte pieces that every worker
    can read.  The ids equal those of the sentencepiece library without sampling.
    A null or empty text has the end id alone; repeated rows are encoded alike."""
    kept = [c for c in docs.columns if c != text and c.lower() != ids.lower()]
    source = docs.select(*kept, F.col(text).alias(ids))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(model)
        end = np.int32(words.end_id).tobytes()
        for batch in slices(batches, ids, AT_ONCE):
            found = [x + end for x in words.encode([t.decode() for t in texts(batch, ids)])]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, column], names=[*kept, ids])

    return source.mapInArrow(encode, docs.select(*kept, F.array().cast("array<int>").alias(ids)).schema)


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that each row's ``ids`` stand for; null ids give an empty text."""
    kept = [c for c in encoded.columns if c.lower() != text.lower()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(model)
        for whole in batches:
            sizes = np.array(whole.column(ids).value_lengths().fill_null(0))
            start = 0
            while start < whole.num_rows:
                ends = np.cumsum(sizes[start:])
                batch = whole.slice(start, max(1, int(np.searchsorted(ends, AT_ONCE, "right"))))
                start += batch.num_rows
                bodies = words.decode(np.asarray(batch.column(ids).flatten()), ends[:batch.num_rows])
                yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(bodies, pa.string())], names=[*kept, text])

    return encoded.mapInArrow(decode, encoded.select(*kept, F.lit("").alias(text)).schema)
