"""SentencePiece BPE in numpy: all new words of a batch are merged together, round by round.

The symbols of all words lie in one flat array. Each round finds the best-ranked pair of every
word at once (a segmented minimum, leftmost on ties), merges it, and closes the gaps; words
without a known pair leave. Merges never cross a word's leading blank, because no piece does, so
a word's ids hold wherever it occurs and workers remember them.

Where a merge could only make pairs of a worse rank, all its occurrences in a word merge in one
round; otherwise only the leftmost does. Both give exactly what merging one pair at a time gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from daylake.llm.blocks import read_table
from daylake.llm.parts import PartTable, blank_led_parts

BLANK = "▁"
#: Words merged together.
GROUP_WORDS = 50_000

_NONE = np.int64(1 << 62)
# Words part at spaces and line feeds; pieces may hold other blanks.
_BREAKS = np.isin(np.arange(256), [0x20, 0x0A])
_loaded: dict[str, PieceModel] = {}


class PieceModel:
    """A BPE model with byte fallback, a leading blank and no other normalisation."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(count)]
        if any(BLANK in name.lstrip(BLANK) or len(name) > 1 and set(name) & set(" \n") for name in names):
            raise ValueError("pieces that span words aren't supported")
        if model.encode("  ﬁ ", out_type=str)[0][0] != BLANK or model.decode(model.encode(" ﬁ ")) != " ﬁ ":
            raise ValueError("models that normalise text aren't supported")
        self._begin, self._end = np.array([model.bos_id()], np.uint32), np.array([model.eos_id()], np.uint32)
        self._bytes = np.zeros(256, np.int64)
        text: list[bytes] = []
        normal: dict[str, int] = {}
        for i, name in enumerate(names):
            if model.is_byte(i):
                self._bytes[int(name[3:5], 16)] = i
                text.append(bytes([int(name[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                text.append(b" \xe2\x81\x87 " if model.is_unknown(i) else b"")
            else:
                normal[name] = i
                text.append(name.replace(BLANK, " ").encode())
        self._text = np.frombuffer(b"".join(text), np.uint8)
        self._sizes = np.array([len(x) for x in text])
        self._places = np.cumsum(self._sizes) - self._sizes
        self._count = count
        self._learn(normal, np.array([model.get_score(i) for i in range(count)]))
        self._table = PartTable(self._merge_all, partial(blank_led_parts, blank=_BREAKS))

    @classmethod
    def of(cls, path: str) -> PieceModel:
        """The model of a file, loaded once per worker."""
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def _learn(self, normal: dict[str, int], scores: np.ndarray) -> None:
        """Tables of symbols by character and of merges by pair of symbols."""
        symbols = dict(normal)
        for letter in sorted(set(chain.from_iterable(normal))):
            symbols.setdefault(letter, len(symbols) + self._count)  # only ever part of longer pieces
        self._symbol = np.full(0x110000, -1, np.int64)
        for name, i in symbols.items():
            if len(name) == 1:
                self._symbol[ord(name)] = i
        _, ranks = np.unique(-scores, return_inverse=True)
        pairs = {(symbols[name[:at]] << 32) | symbols[name[at:]]: i for name, i in normal.items()
                 for at in range(1, len(name)) if name[:at] in symbols and name[at:] in symbols}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)
        self._ranks = ranks[self._merged]
        # Pieces that can go on at once into a piece of no worse rank merge one at a time.
        self._single = np.zeros(len(symbols) + self._count + 1, bool)
        for part in (self._pairs >> 32, self._pairs & 0xFFFFFFFF):
            inner = part < self._count
            self._single[part[inner][self._ranks[inner] <= ranks[part[inner]]]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; _NONE where they don't merge."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        known = (self._pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(known, self._ranks[at], _NONE), self._merged[at]

    def _merge_all(self, words: list[str]) -> list[bytes]:
        return [ids for at in range(0, len(words), GROUP_WORDS) for ids in self.merge(words[at : at + GROUP_WORDS])]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each (non-empty) word as little-endian unsigned 32-bit integers."""
        letters = np.frombuffer("".join(words).replace(" ", BLANK).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbol, word, letter = self._symbol[letters], np.repeat(np.arange(len(words)), sizes), letters
        last = np.zeros(len(symbol), bool)
        last[np.cumsum(sizes) - 1] = True
        rank, piece = self._rank(symbol, np.append(symbol[1:], -1))
        rank[last] = _NONE
        done = []
        while len(symbol):
            starts = np.append(0, np.flatnonzero(last)[:-1] + 1)
            length = np.diff(np.append(starts, len(symbol)))
            least = np.minimum.reduceat(rank, starts)
            if (least == _NONE).any():
                out = np.repeat(least == _NONE, length)
                done.append((word[out], symbol[out], letter[out]))
                symbol, word, letter, last, rank, piece = (x[~out] for x in (symbol, word, letter, last, rank, piece))
                continue
            best = rank == np.repeat(least, length)
            at = np.flatnonzero(best)
            # One merge a word where another could overtake the rest; else every other pair of each run of pairs.
            first = np.ones(len(at), bool)
            first[1:] = word[at[1:]] != word[at[:-1]]
            begins = first.copy()
            begins[1:] |= at[1:] != at[:-1] + 1
            place = np.arange(len(at))
            run = place - np.maximum.accumulate(np.where(begins, place, 0))
            alone = np.maximum.reduceat(self._single[piece[at]], np.flatnonzero(first))[np.cumsum(first) - 1]
            at = at[np.where(alone, first, run % 2 == 0)]
            symbol[at] = piece[at]
            last[at] = last[at + 1]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            now = at - np.arange(len(at))
            symbol, word, letter, last, rank, piece = (x[keep] for x in (symbol, word, letter, last, rank, piece))
            changed = np.unique(np.concatenate([now, now[now > 0] - 1]))
            rank[changed], piece[changed] = self._rank(symbol[changed], np.append(symbol, -1)[changed + 1])
            rank[last] = _NONE
        return self._ids(len(words), *(np.concatenate(x) for x in zip(*done)))

    def _ids(self, count: int, word: np.ndarray, symbol: np.ndarray, letter: np.ndarray) -> list[bytes]:
        """Put the words in order, with the bytes of characters that no piece holds."""
        order = np.argsort(word, kind="stable")
        word, symbol, letter = word[order], symbol[order], letter[order]
        foreign = np.flatnonzero((symbol < 0) | (symbol >= self._count))
        sizes = np.ones(len(word), np.int64)
        spelled = [chr(c).encode("utf-8", "surrogatepass") for c in letter[foreign].tolist()]
        sizes[foreign] = [len(x) for x in spelled]
        ids = np.repeat(symbol, sizes)
        if len(foreign):
            ids[np.repeat((symbol < 0) | (symbol >= self._count), sizes)] = self._bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        ends = 4 * np.cumsum(np.bincount(word, sizes, count)).astype(np.int64)
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text with begin and end, as little-endian unsigned 32-bit integers; null is the empty text."""
        # The library's sign for a blank counts as one in a text too.
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), BLANK, " ")
        led = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        for ids in self._table.encode(pc.if_else(pc.equal(texts, ""), texts, led)):
            yield np.concatenate([self._begin, ids, self._end]).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian unsigned 32-bit integers."""
        ids = np.frombuffer(ids, "<u4").astype(np.int64)
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        data = self._text[np.repeat(self._places[ids] - (ends - sizes), sizes) + np.arange(total)].tobytes()
        spoken = ids[sizes > 0]
        leading = len(spoken) and data[:1] == b" " and not (self._bytes == spoken[0]).any()
        return data[1 if leading else 0 :].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of each document with begin and end, and the text they decode to.

    `docs` has a long `doc_id` and a `text`; other columns are ignored and repeated rows are kept.
    Null text is empty: only the begin and end ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.of(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = list(model.encode(some.column(1)))
                yield pa.record_batch({"doc_id": some.column(0), "ids": pa.array(ids, pa.binary()),
                                       "decoded": pa.array([model.decode(x) for x in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of the ids and of the text they decode to."""
    return encode_documents(read_table(spark, sf_dir, "documents"), piece_model_file()).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
