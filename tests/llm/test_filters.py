"""Quality, perplexity, personal data, address and neighbour operators on small tables and held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daylake.llm.blocks import read_table
from daylake.llm.classifier import fit_quality, quality_score, scored_documents
from daylake.llm.neighbours import nearest
from daylake.llm.perplexity import judge_documents, kneser_ney, pair_gains
from daylake.llm.personal import base_spans, default_field, find_personal_data, luhn, mask_personal_data
from daylake.llm.urls import BLOCK_FROM, default_model, judge_addresses

ODD = "doc_id long, text string, lang string, score string, quality string"


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up odd texts beside ordinary ones, with columns whose names the operators use themselves."""
    line = "the quick brown fox jumps over the lazy dog and runs far away again\n"
    texts = [None, "", " ", "\n\n", line * 3, "a b c d e f g h " * 9, "x" * 50_000, "é#$ &|" * 40, "word " * 19 + "end", line + "more of it"]
    return spark.createDataFrame([(i, t, None if i % 3 else "en", "s", "q") for i, t in enumerate(texts)], ODD)


def test_rule_counts_match_plain_python(spark, odd_rows):
    found = {r.doc_id: r for r in judge_documents(odd_rows).collect()}
    for row in odd_rows.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        r = found[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(n - 1 for n in lines.values()), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_probabilities_sum_to_one():
    counts = np.zeros(32**4, np.int64)
    rng = np.random.default_rng(1)
    counts[rng.integers(0, 32**4, 5000)] = rng.integers(1, 9, 5000)
    assert np.allclose(np.exp(kneser_ney(counts).table().astype(float)).reshape(-1, 32).sum(axis=1), 1, atol=1e-4)


def test_perplexity_rejects_text_unlike_its_language(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    noise = spark.createDataFrame([(-1, " ".join("zqxj vkwq jxzz" for _ in range(9)) + " zq qz jj xx vv kk", "en")], "doc_id long, text string, lang string")
    judged = judge_documents(docs.select("doc_id", "text", "lang").unionByName(noise))
    assert not judged.where("doc_id = -1").first().kept
    good = judged.join(read_table(spark, sf01, "labels").where("quality = 1"), "doc_id").where("not base_failed")
    assert good.where("kept").count() >= 0.99 * good.count()


def test_perplexity_rejects_known_words_in_random_order(spark):
    # Made-up words, each followed by one of two others; one text has the words of another, shuffled.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9))) for _ in range(400)]
    after = {word: rng.sample(words, 2) for word in words}
    texts = []
    for _ in range(300):
        text = [rng.choice(words)]
        while len(text) < 80:
            text.append(rng.choice(after[text[-1]]))
        texts.append(" ".join(text))
    texts.append(" ".join(rng.sample(texts[0].split(), 80)))
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in judge_documents(docs).where("not kept").collect()] == [300]


def test_word_pairs_match_plain_counts():
    rng = random.Random(5)
    rows = [(rng.randint(1, 9), rng.randint(1, 30) ** 2 // 40, rng.randint(0, 20), 3.0) for _ in range(600)]
    first, word, document, spelled = (np.array(x) for x in zip(*rows))
    gains = pair_gains(first, word, document, spelled, np.zeros(0, np.int64))
    pairs = Counter((a, b) for a, b, _, _ in rows)
    own, total = Counter(r[:3] for r in rows), Counter(r[0] for r in rows)
    n = Counter(pairs.values())
    n1, n2, n3, n4 = (max(1, n[i]) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    taken = [0, *(min(max(x, 0.01), i + 0.99) for i, x in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)))]
    for (a, b, d, cost), gain in zip(rows, gains):
        others = pairs[a, b] - own[a, b, d]
        left = sum(taken[min(c, 3)] for (x, _), c in pairs.items() if x == a) / total[a]
        assert np.isclose(np.exp(gain - cost), (others - taken[min(others, 3)]) / total[a] + left * np.exp(-cost))


def test_quality_on_held_out_labels(spark, sf01):
    judged = scored_documents(spark, sf01).join(read_table(spark, sf01, "labels"), "doc_id").where("held_out and quality is not null")
    assert judged.where("predicted = quality").count() >= 0.97 * judged.count() > 50


def test_quality_of_odd_texts_and_without_labels(spark, odd_rows):
    labels = spark.createDataFrame([(4, 1), (7, 0), (8, None)], "doc_id long, quality int")
    scores = odd_rows.select(quality_score(spark, fit_quality(odd_rows, labels)).alias("x")).collect()
    assert len(scores) == 10 and all(0 <= r.x <= 1 for r in scores)
    assert fit_quality(odd_rows, labels.where("false")) is None


def plain_spans(text: str) -> list:
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [(m.start(), 2, m.end())] if 14 <= len(digits) <= 19 and luhn(digits) else []
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(a, b, ("email", "ip", "card", "phone")[k]) for a, k, b in sorted(found)]


def test_patterns_match_plain_regular_expressions():
    rng = random.Random(6)
    for _ in range(30_000):
        text = "".join(rng.choice("1234567890..@@ab-_ +()٣") for _ in range(rng.randint(1, 40)))
        assert base_spans(text) == plain_spans(text), text
    assert base_spans("a" * 300_000 + "@b.c") == [(0, 300_004, "email")]
    zeros = "7" + "0" * 5000 + ".1.1.1 " + "0" * 5000 + "9.1.1.1"
    assert find_personal_data(zeros, default_field()) == [(5008, 10_015, "ip")]


def test_the_field_looks_around_every_address_sign():
    # Made-up addresses, none of them in the training sentences.
    text = "an jürgen@müller.test (oder lena@größe.test), @all: user@home, 3 @ 5.50, 1²11111111111111 111.111.1.1²2222222"
    assert [text[a:b] for a, b, kind in find_personal_data(text, default_field()) if kind == "email"] == ["jürgen@müller.test", "lena@größe.test"]


def test_the_field_adds_what_patterns_miss(spark):
    # Made-up numbers; none belongs to anybody.
    text = "ring (555) 010-3344 or pay 4111 1111 1111 1111 5500 0000 0000 0004, built 2021-04-05, id 99887766"
    assert [text[a:b] for a, b, _ in find_personal_data(text, default_field())] == ["(555) 010-3344", "4111 1111 1111 1111", "5500 0000 0000 0004"]
    rows = spark.createDataFrame([(1, "at a@b.test, +1 (555) 010-3344!", 3), (2, None, 4)], "doc_id long, text string, spans int")
    assert [r.text for r in mask_personal_data(rows).orderBy("doc_id").collect()] == ["at <email>, <phone>!", None]


def test_addresses(spark):
    urls = ["http://A.com/x", "http://example.com/en/1", "http://m.example.com/en/", "https://www.example.com/en/?q", "http://b.net/es/z#t",
            "http://casino-bets.test/", "http://town-library.test/en/", None, "no address", "http://com", "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("x"))
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_addresses(pages).orderBy("page_id").collect()]
    assert found == [
        ("a.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"), ("m.example.com", "/en/", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("b.net", "/es/z", "net/es/", "block"), ("casino-bets.test", "/", None, "block"),
        ("town-library.test", "/en/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("com", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow")]


def test_the_address_model_judges_sites_it_was_not_trained_on():
    ordinary = ("www.pypi.org en.wiktionary.org www.washingtonpost.net blog.rust-lang.org docs.docker.io www.gov.uk www.berlin.de amnesty.org hbr.org "
                "weather.gov www.eff.org www.ox.ac.uk heise.de www.rtve.es liberation.fr zoo.org www.tate.org.uk sussex.ac.uk opera.no www.ifixit.org").split()
    # Made up in the manner of unwanted sites.
    unwanted = ("www.megacasino.net casino-bets.test best-poker-sites.info free-viagra.org www.sexvideos.xyz cheap-cialis.info hotporn.tv "
                "online-betting.info slots-jackpot.biz payday-loans-now.net click-ads.biz cracked-keygen.ru").split()
    for path in ("/", "/about", "/en/news", "/de/"):
        blocked = lambda hosts: sum(default_model().probability(host, path) >= BLOCK_FROM for host in hosts)
        assert blocked(ordinary) == 0 and blocked(unwanted) >= 0.75 * len(unwanted)
    assert default_model().probability("example.org", "/casino/") >= BLOCK_FROM > default_model().probability("example.org", "/fr/x")


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(4000, 16))]
    vectors[1:40] = [vectors[0]] * 39  # repeated rows tie, and the smaller id wins
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], [float("inf")] * 16]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(4)
    found: dict[int, list] = {}
    for r in sorted(nearest(frame, frame.where("vec_id % 20 = 0")).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, ids in found.items():
        near = np.round(unit @ unit[query], 12)
        near[query] = -9
        hits += len(set(ids) & set(np.lexsort((np.arange(4000), -near))[:5].tolist()))
    assert len(found) == 200 and hits >= 0.9 * 5 * 200
    assert found[0] == [1, 2, 3, 4, 5] and found[20] == [0, 1, 2, 3, 4]
    few = frame.where("vec_id in (50, 60, 4001)")
    assert [(r.query_id, r.rank, r.vec_id) for r in sorted(nearest(few, few).collect())] == [(50, 1, 60), (60, 1, 50)]
    assert nearest(few.where("false"), few).collect() == []


def test_copies_of_one_vector_leave_the_others_their_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(15_000, 64))
    vectors[3000:] = vectors[0]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    found = {(r.query_id, r.vec_id) for r in nearest(frame, frame.where("vec_id < 3000 and vec_id % 15 = 1")).collect()}
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(1, 3000, 15):
        near = np.round(unit @ unit[query], 12)
        near[query] = -9
        hits += sum((query, i) in found for i in np.lexsort((np.arange(15_000), -near))[:5].tolist())
    assert hits >= 0.9 * 5 * 200


def test_stages_keep_the_columns_and_every_clean_document(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").withColumn("kept", F.lit(1)).withColumn("component_id", F.lit(2))
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns
        left = {r.doc_id for r in out.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.8 * len(ids)
    empty = docs.where("false")
    assert all(stage(spark, empty, odd_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_stages_in_turn_keep_a_repeated_row_and_one_without_id(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    good = docs.join(read_table(spark, sf01, "labels").where("quality = 1 and toxic = 0"), "doc_id", "left_semi").where("n_chars > 1000")
    some = good.orderBy("doc_id").limit(40).collect()
    first, second, third, *others = [r.asDict() for r in some]
    rows = [first, first, second | {"doc_id": None}, third | {"doc_id": others[0]["doc_id"]}, *others]  # a copy, no id, an id of two texts
    left = spark.createDataFrame([tuple(r.values()) for r in rows], docs.schema)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        left = stage(spark, left, sf01)
    found = Counter((r.doc_id, len(r.text) > 800) for r in left.collect())
    assert found == Counter((r["doc_id"], True) for r in rows[1:])
    packed = corpus_pipeline.packed(spark, left, sf01)
    assert packed.where("doc_id is null").count() > 0
