"""Encoders, packing and token files against the tokenizer libraries."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daylake.llm.packing import Limits, pack, pack_documents, pack_examples, word_tokenizer_file
from daylake.llm.parts import PartTable
from daylake.llm.pieces import PieceModel, encode_documents, piece_model_file
from daylake.llm.subwords import SubwordEncoder
from daylake.llm.tokenfiles import TokenFile, byte_tokenizer_file, read_token_files, write_token_files


# Two words whose polynomial hashes are equal modulo any power of two up to 2**64.
_WORD = "".join("ab"[i.bit_count() % 2] for i in range(2048))
_OTHER = _WORD.translate(str.maketrans("ab", "ba"))


def texts() -> list[str | None]:
    """Made-up texts full of blanks, marks and letters that tokenizers treat in their own ways."""
    rng = random.Random(11)
    some = [None, "", " ", "  ", "a\n\nb", "it's we'll don't'  x", "a\x1cb !\x1c!", "日本語 中文\t😀", "ﬁ ½ ² É́ ΑΣ İstanbul", "a\xa0  b",
            "a\xa0 \xa0b", "<|endoftext|> x", "a <|endoftext|>b<|startoftext|>  c", "<|ENDOFTEXT|>\nA", "▁x ▁", "ि▁ ", "1▁ ▁▁  ▁", _WORD + " " + _OTHER, "x;\r\n  y", "aaaaaaa" * 300, "-" * 5000, "hello\x00 w", "thethe" * 90]
    return some + ["".join(rng.choice("abTHé ß  \n,.'s12Ñ²\t\xa0▁") for _ in range(rng.randint(1, 80))) for _ in range(1500)]


@pytest.mark.parametrize("path", [word_tokenizer_file, byte_tokenizer_file])
def test_subwords_match_the_library(path):
    encoder, library = SubwordEncoder(path()), Tokenizer.from_file(path())
    for text, ids in zip(texts(), encoder.encode(pa.array(texts())), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_a_full_part_table_starts_anew():
    table = PartTable(lambda parts: [np.array([len(p)], "<u4").tobytes() for p in parts], slots=8)
    found = [ids.tolist() for ids in table.encode(pa.array(["a bb", None, "ccc dddd eeeee ffffff ggggggg", "a"]))]
    assert found == [[1, 3], [], [3, 5, 6, 7, 8], [1]]


def test_pieces_match_the_library(spark):
    library, model = SentencePieceProcessor(model_file=piece_model_file()), PieceModel(piece_model_file())
    for text, ids in zip(texts(), model.encode(pa.array(texts())), strict=True):
        wanted = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == wanted, text
        assert model.decode(ids) == library.decode(wanted)
    rows = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "a b", 6)], "doc_id long, text string, ids int")
    assert sorted((r.doc_id, len(r.ids) // 4, r.decoded) for r in encode_documents(rows, piece_model_file()).collect()) == [
        (1, 2, ""), (1, 2, ""), (2, 4, "a b")]


def test_packed_pieces_hold_every_id_once(spark):
    rng = random.Random(2)
    rows = [(i, t, "x") for i, t in enumerate([*texts()[:60], *(" ".join(["word"] * rng.randint(1, 12_000)) for _ in range(30))])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    encoder = SubwordEncoder(word_tokenizer_file())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs, word_tokenizer_file(), Limits(tokens=4096, segments=20)).collect():
        pieces[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc, text, _ in rows:
        parts = sorted(pieces[doc])
        assert [i for _, ids in parts for i in ids] == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [start for start, _ in parts] == np.cumsum([0, *(len(ids) for _, ids in parts)])[:-1].tolist()
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(size for _, size in places)])[:-1].tolist()
        assert len(places) <= 20 and sum(size for _, size in places) <= 4096
    full = sum(sum(size for _, size in s) == 4096 for s in sequences.values())
    assert full > 0.6 * len(sequences)


def test_whole_examples_keep_to_all_limits():
    rng = random.Random(4)
    examples = [(i, n := rng.randint(1, 900), rng.randint(0, n)) for i in range(5000)]
    limits, demands = Limits(tokens=2048, segments=6, loss_tokens=900), {i: (n, loss) for i, n, loss in examples}
    packed = list(pack(iter(examples), limits))
    assert sorted(name for s in packed for name, _ in s) == list(range(5000))
    for s in packed:
        assert len(s) <= 6 and sum(demands[i][0] for i, _ in s) <= 2048 and sum(demands[i][1] for i, _ in s) <= 900
    least = max(sum(n for _, n, _ in examples) / 2048, sum(loss for *_, loss in examples) / 900, 5000 / 6)
    assert len(packed) < 1.1 * least
    with pytest.raises(ValueError):
        list(pack(iter([("long", 3000, 1)]), limits))


def test_many_tiny_texts_leave_no_padding(spark):
    docs = spark.createDataFrame([(i, "a b") for i in range(20_000)], "doc_id long, text string").repartition(2)
    sizes = pack_documents(docs, word_tokenizer_file()).groupBy("sequence_id").sum("length").collect()
    assert all(size & (size - 1) == 0 for _, size in sizes) and sum(size for _, size in sizes) == 60_000


def test_examples_with_their_own_loss_counts(spark):
    rng = random.Random(5)
    rows = [(i, n := rng.randint(1, 900), rng.choice([None, 0, n])) for i in range(3000)]
    limits, examples = Limits(tokens=2048, segments=8, loss_tokens=600), {i: (n, min(loss or 0, 600)) for i, n, loss in rows}
    frame = spark.createDataFrame([(i, *examples[i], "x") for i in examples], "example_id long, tokens int, loss_tokens int, segment string").repartition(3)
    found = defaultdict(list)
    for r in pack_examples(frame, limits).collect():
        found[r.sequence_id].append(r.example_id)
    assert sorted(i for s in found.values() for i in s) == sorted(examples)
    assert all(len(s) <= 8 and all(sum(examples[i][k] for i in s) <= top for k, top in ((0, 2048), (1, 600))) for s in found.values())


def test_token_files_give_back_every_document(spark, lake_root):
    folder = lake_root.rstrip("/") if ":/" in lake_root else f"file://{lake_root.rstrip('/')}"
    rows = [(7 * i - 50, t, 1) for i, t in enumerate(texts()[:300])]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, tokens int").repartition(5)
    files = write_token_files(docs, byte_tokenizer_file(), folder, length=64)
    found = sorted(read_token_files(files, folder).collect())
    encoder, start = SubwordEncoder(byte_tokenizer_file()), 0
    for (doc, text, _), r in zip(rows, found, strict=True):
        wanted = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc, start, wanted)
        start += len(wanted)
    for f in files.collect():
        file = TokenFile(f"{folder}/{f.file}")
        assert sum(int(file.mask(i).sum()) for i in range(len(file))) == f.tokens and len(file[0]) == 64
        assert not file[0].flags.owndata  # a view of the mapped file


def test_no_documents_make_no_files(spark, lake_root):
    files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), byte_tokenizer_file(), f"file://{lake_root}")
    assert files.count() == 0 and read_token_files(files, lake_root).collect() == []
