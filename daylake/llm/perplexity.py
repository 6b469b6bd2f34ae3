"""Rule checks and word perplexity of whole texts.

The language model predicts each word from the one before it, by modified Kneser-Ney discounting
of the word pairs of all documents of its language. What a word's predecessor leaves open is spread
over all possible words by their spelling: a four-gram model of character classes, which also
judges words never seen before. A text's own pairs don't vouch for it, so known words in random
order are as surprising as new ones. A document is rejected when its perplexity is far above that of
its language, as then it isn't prose, or when its spelling alone is far less surprising, as then it
repeats itself. Text known from copies in other documents is no reason to reject any of them.

The spelling models are small and broadcast. Word pairs grow with the corpus, so they are never
gathered: tasks pack the pairs of a block of documents, Spark deals them by their first word into
cells of bounded size, each cell is counted and scored as sorted arrays of hashes, and what it
knows of each document is added up by block. The few pairs and first words that make up a
noticeable part of the corpus are counted beforehand, so none of them fills a cell.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.blocks import BLANK, Block, SpanHash, interval_sums, mix, read_table, stored, text_blocks, word_spans

#: Perplexity may be this many times the language's median, or the median of spelling this many times a text's.
BAND = 2.25
#: A text fails with fewer words, or with a larger share of words in repeated windows.
LEAST_WORDS, REPEATED_SHARE, WINDOW = 20, 0.3, 8

_CLASSES, _ORDER = 32, 4
_GRAMS = _CLASSES**_ORDER
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_FLUSH = 64

#: Words in a cell, on average.
CELL_WORDS = 1 << 21
#: Pairs and first words are common with at least one in so many of all words, and so many in all.
COMMON_SHARE, COMMON_LEAST = 4096, 1000
#: Words and documents whose pairs a task packs together, about and at most.
PACKED_WORDS, PACKED_DOCUMENTS = 1 << 21, 1 << 16
#: Parts of a nat in which gains are added up, so that sums don't depend on their order.
_STEPS = 64


def _character_classes() -> np.ndarray:
    """Letters have a class each; blanks, capitals, digits, sentence marks, other marks and non-ASCII bytes share one."""
    classes = np.full(256, 30)
    classes[128:] = 31
    classes[BLANK] = 0
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[ord("A") : ord("Z") + 1] = 27
    classes[ord("0") : ord("9") + 1] = 28
    classes[np.frombuffer(b".,;:!?'\"-()", np.uint8)] = 29
    return classes.astype(np.int32)


CHARACTER_CLASS = _character_classes()


def four_grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The packed four-gram from each byte on, and whether it lies in one document."""
    symbols = CHARACTER_CLASS[block.data]
    if len(symbols) < _ORDER:
        return np.zeros(0, np.int32), np.zeros(0, bool)
    grams = (symbols[:-3] << 15) | (symbols[1:-2] << 10) | (symbols[2:-1] << 5) | symbols[3:]
    inside = np.ones(len(grams), bool)
    for back in range(1, _ORDER):
        cut = block.bounds[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(grams))]] = False
    return grams, inside


def word_pairs(block: Block, language: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins, a 32-bit hash of the word before it and the language, and a 20-bit hash of itself."""
    starts, ends = word_spans(block)
    words = SpanHash(block.data).of(starts, ends)
    before = np.roll(words, 1)
    before[np.diff(block.documents_of(starts), prepend=-1) > 0] = 0
    return starts, mix(before + np.uint64(zlib.crc32(language.encode()))) >> np.uint64(32), words >> np.uint64(44)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, pa.Array]]:
    languages = pc.fill_null(batch.column(2), "")
    for language in pc.unique(languages).to_pylist():
        some = batch.filter(pc.equal(languages, language))
        yield language, some.column(0), some.column(1)


_COUNTED = "kind string, language string, key long, n long"


def _counts(kind: str, language: str, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"kind": pa.array([kind] * len(keys), pa.string()), "language": pa.array([language] * len(keys), pa.string()),
                            "key": keys.astype(np.int64), "n": n.astype(np.int64)})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four-grams by language, the number of words, and the first words and pairs that are common in a block."""
    counts: dict[str, np.ndarray] = {}

    def out():
        for language, count in counts.items():
            seen = np.flatnonzero(count)
            yield _counts("gram", language, seen, count[seen])

    for batch in batches:
        for language, _, texts in _by_language(batch):
            count = counts.setdefault(language, np.zeros(_GRAMS, np.int64))
            for block in text_blocks(texts, 4 << 20):
                grams, inside = four_grams(block)
                count += np.bincount(grams[inside], minlength=_GRAMS)
                starts, first, word = word_pairs(block, language)
                yield _counts("words", "", np.zeros(1), np.array([len(starts)]))
                for kind, keys in (("first", first), ("pair", first << np.uint64(20) | word)):
                    keys, n = np.unique(keys, return_counts=True)
                    common = n * COMMON_SHARE >= len(starts)
                    yield _counts(kind, "", keys[common], n[common])
        if len(counts) >= _FLUSH:
            yield from out()
            counts.clear()
    yield from out()


@dataclass(frozen=True)
class NgramModel:
    """Sorted four-grams with their log-probabilities, and what unseen ones back off to."""

    grams: np.ndarray
    logs: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    def table(self) -> np.ndarray:
        """The log-probability of every possible four-gram."""
        out = (self.backoff.reshape(_CLASSES, -1, 1) + self.lower.reshape(1, -1, _CLASSES)).ravel()
        out[self.grams] = self.logs
        return out


def _taken(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(1, int((counts == i).sum())) for i in range(1, 5))
    share = n1 / (n1 + 2 * n2)
    discount = np.clip([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0.01, [1, 0.99, 1.99, 2.99])
    return np.append(0, discount[1:])


def _discounted(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated probabilities of one order, and the weight each context leaves to the lower one."""
    taken = _taken(counts)[np.minimum(counts, 3)]
    total = np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    left = np.where(counts.any(axis=-1, keepdims=True), taken.sum(axis=-1, keepdims=True) / total, 1)
    return (counts - taken) / total + left * lower, left


def kneser_ney(counts: np.ndarray) -> NgramModel:
    """The modified Kneser-Ney model of four-gram counts; lower orders count distinct left neighbours."""
    fours = counts.reshape((_CLASSES,) * _ORDER)
    threes = (fours > 0).sum(axis=0)
    twos = (threes > 0).sum(axis=0)
    ones = (twos > 0).sum(axis=0)
    p = (ones + 1) / (ones.sum() + _CLASSES)
    p, _ = _discounted(twos, p)
    lower, _ = _discounted(threes, p)
    p, left = _discounted(fours, lower)
    seen = np.flatnonzero(counts)
    return NgramModel(seen.astype(np.int32), np.log(p.ravel()[seen]).astype(np.float32),
                      np.log(left).astype(np.float32).ravel(), np.log(lower).astype(np.float32).ravel())


@dataclass(frozen=True)
class Common:
    """Sorted hashes of common first words or pairs, and how often each occurs."""

    keys: np.ndarray
    n: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for those that aren't common."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


@dataclass(frozen=True)
class Models:
    """Spelling by language, what is common among word pairs, and the number of cells for the other pairs."""

    spelling: dict[str, NgramModel]
    first: Common
    pairs: Common
    cells: int


def language_models(docs: DataFrame) -> Models:
    """The models from all documents; null counts as a language."""
    counted = stored(docs.select("doc_id", "text", "lang").mapInArrow(_count, _COUNTED)
                     .groupBy("kind", "language", "key").agg(F.sum("n").alias("n")), "language-counts")
    words = counted.where("kind = 'words'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(COMMON_LEAST, words // COMMON_SHARE)
    kept = counted.where((F.col("kind") == "gram") | (F.col("n") >= least)).orderBy("key").toArrow().to_pandas()
    spelling = {}
    for language, rows in kept[kept["kind"] == "gram"].groupby("language"):
        counts = np.zeros(_GRAMS, np.int64)
        counts[rows["key"].to_numpy()] = rows["n"].to_numpy()
        spelling[language] = kneser_ney(counts)
    first, pairs = (Common(rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy())
                    for rows in (kept[kept["kind"] == kind] for kind in ("first", "pair")))
    return Models(spelling, first, pairs, 1 + words // CELL_WORDS)


def rule_counts(block: Block) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of each document."""
    data, hashes = block.data, SpanHash(block.data)
    starts, ends = word_spans(block)
    owner = block.documents_of(starts)
    n_words = np.bincount(owner, minlength=len(block))
    letters = ~BLANK[data] & ((data & 0xC0) != 0x80)

    cut = np.union1d(np.flatnonzero(data == 10) + 1, block.bounds)
    line, to = cut[:-1], cut[1:]
    worded = interval_sums(letters, line, to) > 0
    line, to = line[worded], to[worded]
    to = to - (data[to - 1] == 10)
    line_owner = block.documents_of(line)
    order = np.lexsort((hashes.of(line, to), line_owner))
    key, of = hashes.of(line, to)[order], line_owner[order]
    again = np.flatnonzero((key[1:] == key[:-1]) & (of[1:] == of[:-1])) + 1

    return {"n_words": n_words, "word_chars": block.totals(letters), "n_symbols": block.totals(_SYMBOL[data]),
            "n_dup_lines": np.bincount(of[again], minlength=len(block)),
            "n_repeat_words": _words_in_repeats(hashes.of(starts, ends), owner, len(block))}


def _words_in_repeats(words: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    count = len(words) - WINDOW + 1
    if count < 2:
        return np.zeros(documents, np.int64)
    window = np.zeros(count, np.uint64)
    for at in range(WINDOW):
        window = window * np.uint64(0xD6E8FEB86659FD93) + words[at : at + count]
    window = mix(window + owner[:count].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    inside = owner[:count] == owner[WINDOW - 1 :]
    ordered = np.sort(window[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(documents, np.int64)
    found = np.flatnonzero(inside & (twice[np.minimum(np.searchsorted(twice, window), len(twice) - 1)] == window))
    change = np.zeros(len(words) + 1, np.int64)
    change[found] += 1
    change[found + WINDOW] -= 1
    return np.bincount(owner[np.cumsum(change[:-1]) > 0], minlength=documents)


_SCORED = ("doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, surprise double, spelled double")
_PARTS = "block long, cell long, body binary"
_TEXTS = pa.schema([("doc_id", pa.int64()), ("language", pa.string()), *((name, pa.int64()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), ("known", pa.float64()), ("spelled", pa.float64()), ("characters", pa.int64())])
#: Nats in one step of a spelling's surprise.
_COARSE = 4


def _packed(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Keys in ascending order, as differences, and their values; bytes of equal weight go together, as these compress well."""
    pairs = np.stack([np.diff(keys, prepend=0), values]).astype("<i8")
    return zlib.compress(pairs.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(body: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    weights = np.frombuffer(zlib.decompress(body.as_buffer()), np.uint8).reshape(2, 8, -1)
    steps, values = np.ascontiguousarray(weights.transpose(0, 2, 1)).view("<i8")[..., 0]
    return np.cumsum(steps), values


def _judged(block: Block, ids: pa.Array, language: str, table: np.ndarray, models: Models) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Rule counts and surprise of the documents of a block; and the cell, code and document of its pairs that aren't common."""
    grams, inside = four_grams(block)
    surprise = np.zeros(len(block.data))
    surprise[len(block.data) - len(grams) :] = np.where(inside, -table[grams], 0)
    starts, first, word = word_pairs(block, language)
    owner = block.documents_of(starts)
    spelled = interval_sums(surprise, starts, np.minimum(np.append(starts[1:], len(block.data)), block.bounds[owner + 1])[: len(starts)])
    pair = first << np.uint64(20) | word
    known, place = models.pairs.find(pair), models.first.find(first)
    common, rest = known >= 0, known < 0
    gain = np.zeros(len(starts))
    gain[common] = spelled[common] + np.log(models.pairs.n[known[common]] / models.first.n[place[common]])

    cell = (mix(np.where(place >= 0, pair, first)) % np.uint64(models.cells)).astype(np.int64)
    # Common first words go by their place, the others by a hash beyond all places.
    number = np.where(place >= 0, place, COMMON_SHARE + (first % np.uint64((1 << 24) - COMMON_SHARE)).astype(np.int64))
    # 24 bits for the first word, 20 for the second, and 4 for how surprising its spelling is.
    code = (number << 24) | (word.astype(np.int64) << 4) | np.minimum(np.rint(spelled / _COARSE), 15).astype(np.int64)
    total = block.totals(surprise)
    counts = [pa.array(x.astype(np.int64)) for x in (*rule_counts(block).values(), np.maximum(np.diff(block.bounds) - _ORDER + 1, 0))]
    texts = pa.record_batch([ids, pa.array([language] * len(block), pa.string()), *counts[:-1],
                             pa.array(total - np.bincount(owner, gain, len(block))), pa.array(total), counts[-1]], schema=_TEXTS)
    return texts, cell[rest], code[rest], owner[rest]


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run of each row, and the length of each run, from the rows where one begins."""
    run = np.cumsum(new) - 1
    return run, np.bincount(run)


def pair_gains(first: np.ndarray, word: np.ndarray, document: np.ndarray, spelled: np.ndarray, common: np.ndarray, cells: int = 1) -> np.ndarray:
    """How much likelier (as a logarithm) each word is after its first word than by its spelling alone.

    The rows are all pairs of a cell. First words are numbers; the lowest are those of the `common` ones,
    whose counts are given as their pairs are spread over all `cells`. Pairs of the same document aren't counted for it.
    """
    order = np.lexsort((document, first << 20 | word))
    a, b, d = first[order], word[order], document[order]
    new_first = np.append(True, a[1:] != a[:-1])
    new_pair = new_first | np.append(True, b[1:] != b[:-1])
    pair, times = _runs(new_pair)
    own, own_times = _runs(new_pair | np.append(True, d[1:] != d[:-1]))
    others = times[pair] - own_times[own]
    context, total = _runs(new_first)
    taken = _taken(times)
    left = np.bincount(context[new_pair], taken[np.minimum(times, 3)])
    shared = a[new_first] < len(common)
    left[shared] *= cells
    total[shared] = np.maximum(total[shared], common[a[new_first][shared]])
    seen = (others - taken[np.minimum(others, 3)]) / total[context]
    gains = np.empty(len(order))
    gains[order] = np.log(seen * np.exp(spelled[order]) + np.minimum(left / total, 1)[context])
    return gains


def score_documents(docs: DataFrame, models: Models) -> DataFrame:
    """Rule counts and `surprise`, the mean negative log-probability of a character (null below four).

    `spelled` is the same by the spelling model alone.

    `docs` has a long `doc_id`, `text` and `lang`; other columns are ignored, repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    blank = kneser_ney(np.zeros(_GRAMS, np.int64))  # for languages with only the shortest texts

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, ids, texts in _by_language(batch):
                if language not in tables:
                    if len(tables) >= 8:
                        tables.clear()
                    tables[language] = shared.value.spelling.get(language, blank).table()
                for block in text_blocks(texts):
                    yield _judged(block, ids.slice(block.first, len(block)), language, tables[language], shared.value)

    def pack(number: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches([some[0] for some in held]).combine_chunks().to_batches()[0]
        yield pa.record_batch([pa.array([number]), pa.array([-1 - number]), pa.array([texts.serialize().to_pybytes()])], names=["block", "cell", "body"])
        firsts = np.cumsum([0] + [len(some[0]) for some in held])
        cell, code = (np.concatenate([some[i] for some in held]) for i in (1, 2))
        document = np.concatenate([some[3] + first for some, first in zip(held, firsts)])
        order = np.lexsort((code, cell))
        for some in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            if len(some):
                body = _packed(code[some], document[some])
                yield pa.record_batch([pa.array([number]), pa.array([int(cell[some[0]])]), pa.array([body])], names=["block", "cell", "body"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, words, documents = TaskContext.get().partitionId() << 32, [], 0, 0
        for some in judged(batches):
            if held and (words + len(some[1]) > PACKED_WORDS or documents + len(some[0]) > PACKED_DOCUMENTS):
                yield from pack(number, held)
                number, held, words, documents = number + 1, [], 0, 0
            held.append(some)
            words, documents = words + len(some[1]), documents + len(some[0])
        if held:
            yield from pack(number, held)

    def score(cell: pa.Table) -> pa.Table:
        if cell.column("cell")[0].as_py() < 0:
            return cell
        codes, documents = zip(*map(_unpacked, cell.column("body")))
        code, text = np.concatenate(codes), np.concatenate([some + (np.int64(i) << 16) for i, some in enumerate(documents)])
        gains = pair_gains(code >> 24, code >> 4 & 0xFFFFF, text, (code & 15) * float(_COARSE), shared.value.first.n, shared.value.cells)
        text, place = np.unique(text, return_inverse=True)
        sums = np.bincount(place, np.rint(gains * _STEPS)).astype(np.int64)
        bounds = np.searchsorted(text, np.arange(len(documents) + 1) << 16)
        sums = sums << 1 ^ sums >> 63  # the sign last, so that small numbers of either sign are short
        bodies = [_packed(text[a:b] & 0xFFFF, sums[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return cell.set_column(2, "body", pa.array(bodies, pa.binary()))

    def add(block: pa.Table) -> pa.Table:
        own = pc.less(block.column("cell"), 0)
        texts = pa.ipc.read_record_batch(block.filter(own).column("body")[0].as_buffer(), _TEXTS)
        gain = np.zeros(len(texts), np.int64)
        for body in block.filter(pc.invert(own)).column("body"):
            document, sums = _unpacked(body)
            gain[document] += sums >> 1 ^ -(sums & 1)
        count = texts.column("characters").to_numpy()
        scored = pa.Table.from_batches([texts]).select(range(7))
        for name, total in (("surprise", texts.column("known").to_numpy() - gain / _STEPS), ("spelled", texts.column("spelled").to_numpy())):
            scored = scored.append_column(name, pa.array(total / np.maximum(count, 1), mask=count == 0))
        return scored

    parts = docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(cut, _PARTS)
    return parts.groupBy("cell").applyInArrow(score, _PARTS).groupBy("block").applyInArrow(add, _SCORED)


def judge_documents(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Rule counts of every document, whether they fail it, its perplexity, and whether it is kept."""
    scored = stored(score_documents(docs, language_models(docs)), "perplexity")
    usual = scored.where("surprise is not null").groupBy("language").agg(
        F.percentile_approx("surprise", 0.5, 10000).alias("usual"), F.percentile_approx("spelled", 0.5, 10000).alias("usual_spelled"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * REPEATED_SHARE) * F.col("n_words"))
    width = float(np.log(band))
    within = (F.col("surprise") - F.col("usual") <= width) & (F.col("usual_spelled") - F.col("spelled") <= width)
    return (scored.join(F.broadcast(usual), "language", "left").withColumn("base_failed", failed)  # a row for each model
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
                    F.exp("surprise").alias("perplexity"), F.exp("usual").alias("usual_perplexity")))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality rules and perplexity verdict of every document."""
    return judge_documents(read_table(spark, sf_dir, "documents"))
