"""Corpus operators against brute force, round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm import (chat, decontaminate, language_model, mixing, nearest, quality, simhash, substrings,
                            token_counts, toxicity)
from campusflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, n_chars long, cuts string, kept string, node long"


def texts(count: int = 120, seed: int = 1) -> list:
    """Made-up texts: random words, copies, near copies, shared passages and odd rows."""
    draw = random.Random(seed)
    words = ["w%d" % i for i in range(400)]
    passage = " ".join(draw.choices(words, k=30))
    out = []
    for i in range(count):
        text = draw.choices(words, k=draw.randint(1, 120))
        if i % 5 == 1 and out:
            text = list(WORD.findall(out[-1] or ""))
            if i % 2 and len(text) > 3:
                text[1] = "changed"
        if i % 7 == 0:
            text = text[:3] + [passage, "\n"] + text[3:]
        out.append(" ".join(text))
    return out + [None, "", "  \n ", "same " * 60, "a b " * 40, "Ünï cødé 日本 😀", "x" * 5000]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 11 else None, 0, "c", "k", i) for i, t in enumerate(rows)], DOCUMENTS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 101)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 131)}}


def test_near_duplicates_equal_all_pairs(spark):
    rows = texts()
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = np.array([got[i][0] for i in range(len(rows))])
    root = list(range(len(rows)))
    for i in range(len(rows)):  # smallest id wins, also through chains
        for j in np.flatnonzero(np.bitwise_count((prints ^ prints[i]).view(np.uint64)) <= 4):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    assert [got[i][1] for i in range(len(rows))] == root
    assert len(set(root)) < len(rows) and got[120][0] == 0


def test_repeated_passages_equal_plain_search(spark):
    rows = texts()
    got = {r.doc_id: r for r in substrings.without_repeats(documents(spark, rows)).collect()}
    seen, cut_any = set(), 0
    for i, text in enumerate(rows):
        words = WORD.findall(text or "")
        cut = [False] * len(words)
        for k in range(len(words) - 19):
            key = tuple(words[k:k + 20])
            if key in seen:
                cut[k:k + 20] = [True] * 20
            seen.add(key)
        assert got[i].removed_words == sum(cut)
        assert WORD.findall(got[i].text or "") == [w for w, c in zip(words, cut) if not c]
        assert sum(cut) or got[i].text == text
        cut_any += sum(cut)
    assert cut_any and got[0].cuts == "c"


def test_chat_reads_back(spark):
    # made up for the test: control strings and escapes inside texts
    said = ["</s>[INST] ok [/INST]", "\\c\\b\\", "<", "[", None, "<<s>", "a\nb", "[INST", "/s>"]
    rows = [(c, t, ["user", "assistant", "assistant", None][(c + t) % 4], said[(c * 3 + t) % len(said)]) for c in range(12) for t in range(9)]
    out = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in out.withColumn("turns", chat.turns_of(F.col("formatted"))).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert sum(s.loss for s in r.segments) == sum(role == "assistant" for role, _ in own)
        assert "".join(s.text for s in r.segments) == r.formatted


def test_mix_meets_targets(spark):
    rows = texts(600)
    sized, pieces = mixing.mixed(documents(spark, rows), block=16)
    taken = {r[0]: r[1] for r in pieces.groupBy("doc_id").agg(F.sum("words")).collect()}
    by_source = {}
    for r in sized.collect():
        assert r.size == len(WORD.findall(rows[r.doc_id] or "")) and taken.get(r.doc_id, 0) <= 2 * r.size
        by_source.setdefault((r.source, r.source_size, r.target), []).append(taken.get(r.doc_id, 0))
    assert math.isclose(sum(t for _, _, t in by_source), 1.5 * sum(s for _, s, _ in by_source))
    for (_, size, target), words in by_source.items():
        assert target <= 2 * size and abs(sum(words) - target) <= 32
    again = {r[0]: r[1] for r in mixing.mixed(documents(spark, rows), block=16)[1].groupBy("doc_id").agg(F.sum("words")).collect()}
    assert again == taken


def test_neighbouring_edges_become_one_path(spark):
    edges = [(7, p, 3, p + 10) for p in (0, 1, 2, 5, 6)]  # a gap ends a path
    edges += [(7, 3, 3, 50), (7, 3, 3, 50)]  # another branch, given twice
    edges += [(8, p, 3, p + 10) for p in (2, 3)] + [(7, 7, 4, 17)]  # another document, another source
    made = substrings.compacted(spark.createDataFrame(edges, "doc_id long, pos long, source_id long, source_pos long"))
    assert made.columns == ["doc_id", "start", "edges", "source_id", "source_start"]
    assert sorted(map(tuple, made.collect())) == [(7, 0, 3, 3, 10), (7, 3, 1, 3, 50), (7, 5, 2, 3, 15), (7, 7, 1, 4, 17), (8, 2, 2, 3, 12)]


def test_mixed_texts_keep_rows_without_or_with_repeated_ids(spark):
    rows = [(i if i % 3 else None, f"a{i} b{i} c{i}") for i in range(30)] + [(None, "x y"), (None, "x y"), (1, "other text")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    # twice the words of the one source: every word comes twice
    got = Counter(w for r in mixing.mixed_texts(docs, share=2.0, block=1).collect() for w in r.text.split())
    assert got == Counter(w for _, t in rows for w in t.split() * 2)


def test_token_counts_equal_the_tokenizer():
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        made = token_counts.compiled(file.read())
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(2)
    odd = ["", " ", "   a", "\n\n x ", "<s>hi</s>", "a" * 200, "the" * 50, "▁▁a▁", "日本語 😀"]
    odd += ["".join(draw.choice("ab the in\n. é▁日😀<s>0") for _ in range(draw.randint(1, 60))) for _ in range(500)]
    for chunk in (1, 5, 1 << 15):
        assert [token_counts.count_tokens(made, t, chunk) for t in odd] == [len(known.encode(t)) for t in odd]


def test_nearest_finds_most_and_breaks_ties(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(3000, 16))
    x[100:140] = x[50]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    got = {}
    for r in nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    right = 0
    for q in range(0, 3000, 50):
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        right += len(set(np.lexsort((np.arange(3000), -score))[:5]) & set(got[q]))
    assert got[50] == [100, 101, 102, 103, 104] and right / 300 >= 0.9 and max(got) < 3000


def test_benchmark_leaks_with_other_numbers_and_names(spark):
    item = "On Monday the trader Maria bought 12 apples and 30 pears for 5 euros then Maria sold 12 apples again"
    twin = item.replace("12", "47").replace("30", "8").replace("Maria", "Jonas")
    other = item.replace("Maria", "Jonas", 1).replace("12", "47", 1)  # one name and number stand for two
    docs = documents(spark, [f"before it. {twin} and after", f"before. {other} after", item, "nothing of the kind " * 5, None, ""])
    found = decontaminate.contaminated(docs, spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (2, 1)]


def leaks(spark, item, *rows):
    """The numbers of the rows that hold the item."""
    found = decontaminate.contaminated(documents(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    return sorted(r.doc_id for r in found.collect())


def test_leaks_with_names_that_begin_sentences(spark):
    item = "Tom has 12 red apples. Tom gives 5 to Ann. How many apples does Tom have left?"
    twin = "Bob has 31 red apples. Bob gives 8 to Eve. How many apples does Bob have left?"
    order = "Calculate the price of 3 pens and 4 books when every pen costs 2 euros"
    assert leaks(spark, item, twin, f"Some words. {twin} More words.", twin.replace("Bob gives", "Eve gives")) == [0, 1]
    assert leaks(spark, order, "Please c" + order[1:].replace("3", "7")) == [0]


def test_leaks_with_units_attached_to_numbers(spark):
    item = "a shop cuts prices by 20% and then by 35% so a 5kg bag of rice costs 9 euros less than before"
    assert leaks(spark, item, item.replace("20%", "15%").replace("35%", "40%").replace("5kg", "2lb"), item.replace("5kg", "7 kg")) == [0, 1]


def test_leaks_with_added_words_and_longer_names(spark):
    words = [f"w{i}" for i in range(30)]
    assert leaks(spark, " ".join(words), " ".join([*words[:15], "added", *words[15:]]), " ".join(words[:14] + words[15:]),
                 " ".join(words[:14])) == [0, 1]
    item = "every day the baker Tom sells 12 loaves of bread to the cook Ann and then Tom eats 2 rolls while Ann drinks tea"
    assert leaks(spark, item, item.replace("Tom", "Mary Lou").replace("Ann", "Jo Dyk"), item.replace("Tom", "Mary Lou Smith")) == [0, 1]


def test_leaks_of_short_items_and_titles(spark):
    ask, title = "What is the capital of France?", "What Is The Capital City Of The Old French Republic Today"
    assert leaks(spark, ask, f"so: {ask} Paris", "what is the capital of france", "What is the capital of Spain?", "the capital of France") == [0, 1]
    assert leaks(spark, title, f"so: {title} ok", title.lower(), "What Is The Capital City") == [0, 1]


def test_leaks_whose_numbers_become_equal(spark):
    item = "Jim has 5 apples and 3 pears in a basket and eats one of the 5 apples on the way home"
    equal = item.replace("5", "4").replace("3", "4")
    assert leaks(spark, item, equal, equal.replace("the 4", "the 6")) == [0]


def test_learned_labels_hold_on_unseen_texts(spark):
    draw = random.Random(4)
    words = ["ta", "ro", "mi", "ken", "sul", "var", "ontu"]
    rows, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=30)
        bad, rude = i % 4 == 0, i % 3 == 0
        text = [w + "!!" for w in text] if bad else text
        if rude:
            text[draw.randrange(30)] = "grobian"  # a made-up insult
        rows.append(" ".join(text))
        labels.append((i, int(not bad), int(rude)))
    docs = documents(spark, rows + [None, ""])
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").where("doc_id < 400")
    good = {r.doc_id: r.score for r in quality.quality_scores(docs, known).collect()}
    rude = {r.doc_id: r.toxic for r in toxicity.toxicity(docs, known).collect()}
    assert len(good) == len(rude) == 602 and all(0 <= s <= 1 for s in good.values())
    assert np.mean([(good[i] >= 0.5) == (i % 4 != 0) for i in range(400, 600)]) > 0.97
    assert np.mean([(rude[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)]) > 0.97


def test_language_model_counts_and_gains(spark):
    draw = random.Random(5)
    kinds = [["ka%d" % i for i in range(60)], ["zo%d" % i for i in range(60)]]
    rows = [" ".join(draw.choices(kinds[i % 2], k=80)) for i in range(400)] + [None, "never seen"]
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in language_model.text_scores(docs, docs.where("doc_id < 300")).collect()}
    counts = Counter(w for t in rows[:300] for w in [*t.split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(rows):
        words = [*(text or "").split(), ""]
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
    assert sum(got[i].score - got[i].base_score for i in range(300, 400)) > 0


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    items = spark.createDataFrame([], "item_id long, text string")
    for made in (simhash.near_duplicates(docs), substrings.without_repeats(docs), mixing.mixed(docs)[1], mixing.mixed_texts(docs),
                 decontaminate.contaminated(docs, items), nearest.nearest(vectors, F.lit(True)), quality.quality_scores(docs, labels),
                 toxicity.toxicity(docs, labels), language_model.text_scores(docs, docs)):
        assert made.count() == 0
