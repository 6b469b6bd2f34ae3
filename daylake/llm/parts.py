"""Token ids of whole texts from a table of the parts they are made of.

Tokenizers treat the text on either side of a blank apart, so a text's ids are those of its parts
put together. Parts repeat far more often than texts do. Each worker keeps the ids of the parts it
has met in a hash table of bounded size, looks all parts of a block up at once, and has only new
ones encoded. What it finds is compared with the part's own bytes, so equal hashes do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from daylake.llm.blocks import BLANK, Block, SpanHash, text_blocks, word_spans

#: Slots of the hash table; it starts anew when half of them are taken.
SLOTS = 1 << 21


def blank_led_parts(block: Block, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the blanks before it; blanks that end a document stand alone.

    White space beyond ASCII isn't a boundary. Where it stands before blanks, the rules of a
    tokenizer could reach across, and the document stays in one part.
    """
    starts, ends = word_spans(block, blank)
    doc = block.documents_of(starts)
    first = np.ones(len(starts), bool)
    first[1:] = doc[1:] != doc[:-1]
    starts = np.where(first, block.bounds[doc], np.append(0, ends[:-1]))
    reached = block.bounds[:-1].copy()
    reached[doc] = ends  # the last word of each document, as later ones overwrite earlier ones
    rest = np.flatnonzero(reached < block.bounds[1:])
    starts, ends = np.append(starts, reached[rest]), np.append(ends, block.bounds[rest + 1])

    cut = starts[starts > 2]
    one, two, three = (block.data[cut - back] for back in (1, 2, 3))
    wide = (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (three >= 0xE1) & (three <= 0xE3) & np.isin(two, [0x80, 0x81, 0x9A])
    if len(rest) or wide.any():
        whole = np.unique(block.documents_of(cut[wide]))
        kept = ~np.isin(block.documents_of(starts), whole)
        starts, ends = np.append(starts[kept], block.bounds[whole]), np.append(ends[kept], block.bounds[whole + 1])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
    return starts, ends


class PartTable:
    """Encodes texts with `encode`, which gives the ids of each new part as little-endian 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], spans: Callable[[Block], tuple] = blank_led_parts,
                 fold_case: bool = False, slots: int = SLOTS):
        self._encode, self._spans, self._slots = encode, spans, slots
        self._fold = np.arange(256, dtype=np.uint8)
        if fold_case:
            self._fold[ord("A") : ord("Z") + 1] += 32
        self._clear()

    def _clear(self) -> None:
        self._keys, self._values = np.zeros(self._slots, np.uint64), np.zeros(self._slots, np.int32)
        self._count, self._used = 0, 0
        self._places, self._sizes, self._ids = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(4096, np.uint32)
        self._ends, self._text = np.zeros(1024, np.int64), np.zeros(4096, np.uint8)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each part, or -1."""
        found, mask = np.full(len(hashes), -1, np.int64), np.uint64(self._slots - 1)
        slot, rest = hashes & mask, np.arange(len(hashes))
        while len(rest):
            key = self._keys[slot]
            hit = key == hashes[rest]
            found[rest[hit]] = self._values[slot[hit]]
            on = ~hit & (key != 0)
            rest, slot = rest[on], (slot[on] + np.uint64(1)) & mask
        return found

    def _add(self, parts: list[bytes]) -> np.ndarray:
        """Keep the ids and bytes of new parts; returns their numbers."""
        encoded = self._encode([part.decode() for part in parts])
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), "<u4")
        numbers = self._count + np.arange(len(parts))
        self._places, self._sizes = (_grown(x, numbers[-1] + 1) for x in (self._places, self._sizes))
        self._ids = _grown(self._ids, self._used + len(ids))
        self._places[numbers], self._sizes[numbers] = self._used + np.cumsum(sizes) - sizes, sizes
        self._ids[self._used : self._used + len(ids)] = ids
        before, text = int(self._ends[self._count - 1]) if self._count else 0, np.frombuffer(b"".join(parts), np.uint8)
        self._ends, self._text = _grown(self._ends, numbers[-1] + 1), _grown(self._text, before + len(text))
        self._ends[numbers] = before + np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        self._text[before : before + len(text)] = text
        self._count, self._used = self._count + len(parts), self._used + len(ids)
        return numbers

    def _others(self, found: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The parts that aren't what was found for their hash."""
        sizes = ends - starts
        kept = self._ends[found] - np.where(found > 0, self._ends[found - 1], 0)
        same = np.flatnonzero(kept == sizes)
        total = np.append(0, np.cumsum(sizes[same]))
        step = np.arange(total[-1])
        differs = data[np.repeat(starts[same] - total[:-1], sizes[same]) + step] != self._text[
            np.repeat(self._ends[found[same]] - sizes[same] - total[:-1], sizes[same]) + step]
        wrong = kept != sizes
        wrong[same[np.searchsorted(total, np.flatnonzero(differs), "right") - 1]] = True
        return np.flatnonzero(wrong)

    def _learn(self, hashes: np.ndarray, parts: list[bytes]) -> None:
        """Add distinct new parts; of those that want one slot, one gets it and the others go on."""
        numbers = self._add(parts)
        mask = np.uint64(self._slots - 1)
        slot = hashes & mask
        while len(hashes):
            free = self._keys[slot] == 0
            self._keys[slot[free]] = hashes[free]
            own = self._keys[slot] == hashes
            self._values[slot[own]] = numbers[own]
            hashes, numbers, slot = hashes[~own], numbers[~own], (slot[~own] + np.uint64(1)) & mask

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null is the empty text."""
        for block in text_blocks(texts):
            starts, ends = self._spans(block)
            data = self._fold[block.data]
            hashes = SpanHash(data).of(starts, ends) | np.uint64(1)
            found = self._find(hashes)
            new = np.flatnonzero(found < 0)
            if len(new):
                distinct, first = np.unique(hashes[new], return_index=True)
                if self._count + len(distinct) > self._slots // 2 and self._count:
                    self._clear()
                    new = np.arange(len(hashes))
                    distinct, first = np.unique(hashes, return_index=True)
                if self._count + len(distinct) > self._slots // 2:
                    self._slots *= 2
                    self._clear()
                at, raw = new[first], data.tobytes()
                self._learn(distinct, [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
                found = self._find(hashes)
            others = self._others(found, data, starts, ends)
            if len(others):
                found[others] = self._add([data[a:b].tobytes() for a, b in zip(starts[others].tolist(), ends[others].tolist())])
            sizes = self._sizes[found]
            total = np.append(0, np.cumsum(sizes))
            ids = self._ids[np.repeat(self._places[found] - total[:-1], sizes) + np.arange(total[-1])]
            edges = total[np.searchsorted(starts, block.bounds)]
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                yield ids[a:b]


def _grown(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    out = np.zeros(max(size, 2 * len(values)), values.dtype)
    out[: len(values)] = values
    return out
