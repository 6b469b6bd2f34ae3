"""Whole texts to token ids with a file of the `tokenizers` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from daylake.llm.blocks import word_spans
from daylake.llm.parts import PartTable, blank_led_parts

# A plain word, and one with marks after it; an apostrophe can belong to what follows.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f" ?[{_LETTERS}]+")
_MARKED = re.compile(rf"( ?[{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]+)")

_loaded: dict[str, SubwordEncoder] = {}


class SubwordEncoder:
    """Encodes exactly like `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker a core
        self.tokenizer = Tokenizer.from_file(path)
        # Texts that hold a special token's name go through the library whole, as such a name isn't a word.
        self._special = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        folds_case = self._ids("A") == self._ids("a")
        drops_blanks = self._ids("a b") == self._ids("a\nb")
        self._table = PartTable(self._encode_parts, word_spans if drops_blanks else blank_led_parts, folds_case)
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(256) if _WORD.fullmatch(f"{chr(c)}a")]
        self._spelling = {ord(c): spell.pre_tokenize_str(c)[0][0] for c in letters}
        # For plain words the model alone is faster than the whole tokenizer, which only spells them out.
        self._plain = re.compile(" ?[a-zß-öø-ÿ]+") if folds_case else _WORD
        probe = ["thing", "été", "größer", "über"]
        self._by_model = all(self._model_ids(p) == array("I", self._ids(p)).tobytes() for p in probe)

    @classmethod
    def of(cls, path: str) -> SubwordEncoder:
        """The encoder of a file, loaded once per worker."""
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column; null is the empty text."""
        texts = texts.cast(pa.large_string())
        special = pc.fill_null(pc.match_substring_regex(texts, self._special, ignore_case=True), False) if self._special else None
        if special is None or not pc.any(special).as_py():
            yield from self._table.encode(texts)
            return
        for row, ids in enumerate(self._table.encode(pc.if_else(special, "", texts))):
            yield np.array(self._ids(texts[row].as_py()), np.uint32) if special[row].as_py() else ids

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word.translate(self._spelling))]).tobytes()

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encode new parts; words that differ in the marks after them are encoded once."""
        known: dict[str, bytes] = {}

        def ids(part: str) -> bytes:
            if part not in known:
                plain = self._by_model and self._plain.fullmatch(part)
                known[part] = self._model_ids(part) if plain else array("I", self._ids(part)).tobytes()
            return known[part]

        return [ids(m[1]) + ids(m[2]) if (m := _MARKED.fullmatch(part)) else ids(part) for part in parts]
