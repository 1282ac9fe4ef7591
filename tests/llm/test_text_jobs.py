"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pundi.llm import (attention, language_model, licences, lines, mixing, packing, quality, simhash, toxicity,
                       urls, vectors)
from pundi.operators.components import components

RANKS = packing.default_ranks_file()
SCHEMA = "doc_id long, text string, source string, row string, word string"
# Made-up insults and plain words stand in for real text.
PLAIN = "river stone paper window garden market bridge letter summer winter table music".split()
RUDE = ("blockhead", "nitwit")
ENDINGS = ("ish", "y", "ed", "er", "ing", "s")


def sentences(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(PLAIN) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, null, empty, very long, repeated and copied texts; other columns share names used inside the jobs."""
    texts = [sentences(k, 80) for k in range(30)] + [None, "", "word", " \n ", "x" * 200_000, sentences(99, 30_000)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end"]
    rows = [(k, text, "site" if k % 3 else None, "r", "w") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, texts[2], "site", None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_round_trip(docs, nothing):
    encoder = packing.load_encoder(RANKS)
    rows = packing.pack(docs, RANKS, capacity=512).collect()
    ids = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"], row["sequence_id"], row["piece"])):
        assert len(row["ids"]) == 4 * row["length"] <= 4 * 512
        ids.setdefault((row["doc_id"], row["piece"]), np.frombuffer(row["ids"], "<u4").tolist())
    for doc in docs.filter("doc_id is not null").collect():
        found = [token for (doc_id, _), part in sorted((k, v) for k, v in ids.items() if k[0] == doc["doc_id"]) for token in part]
        assert found == [*encoder.encode_ordinary(doc["text"] or ""), 0]
    ends = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 512
    assert packing.pack(nothing, RANKS).count() == 0


def test_full_sequences_close_first():
    bins = packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 8, 3, 3, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 8)]


def test_quality_counts_and_order(docs, nothing):
    names = ("n_words", "n_repeat_words", "n_dup_lines")
    for row in quality.judge(docs.filter("doc_id is not null").distinct(), counts=names).join(docs.distinct(), "doc_id").collect():
        words = (row["text"] or "").encode().split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        inside = {k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(inside))
    texts = [row["text"] for row in docs.select("text").collect()]
    forward, backward = quality.RULES, quality.RULES[::-1]
    for text in texts:
        measures = quality.Measures(text)
        assert (quality.first_rejection(measures, forward) is None) == (quality.first_rejection(measures, backward) is None)
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()
    assert quality.keep_good(nothing).count() == 0


def test_line_dedup_is_relative_to_the_site(spark, nothing):
    rows = [(k, f"menu\nstory {k}\n\nmenu", "a") for k in range(20)] + [(100 + k, f"menu\nnews {k}" if k < 2 else f"news {k}", "b")
                                                                       for k in range(40)] + [(200, None, "a"), (201, "menu", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row["doc_id"]: row["text"] for row in lines.drop_boilerplate(docs).collect()}
    assert found[3] == "story 3\n" and found[100] == "menu\nnews 0" and found[200] is None and found[201] == "menu"
    copies = spark.createDataFrame([(k, "one\ntwo", "a") for k in range(50)], "doc_id long, text string, source string")
    assert {row["text"] for row in lines.drop_boilerplate(copies).collect()} == {"one\ntwo"}
    assert lines.drop_boilerplate(nothing).count() == 0


def test_line_dedup_finds_boilerplate_on_few_pages(spark):
    # 7% of the pages carry the notice; 4% are near copies of one article.
    rows = [(k, f"story {k}" + "\nsubscribe now" * (k < 14), "a") for k in range(192)]
    rows += [(200 + k, f"shared opening\nshared ending\nedition {k}", "a") for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row["doc_id"]: row["text"] for row in lines.drop_boilerplate(docs).collect()}
    assert found == {k: f"story {k}" if k < 192 else text for k, text, _ in rows}


def test_gray_index_finds_every_near_code():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2 ** 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, *(codes ^ (np.uint64(1) << draw.integers(0, 64, 40).astype(np.uint64)) for _ in range(9))]))
    query, found = simhash.GrayIndex(codes).search(codes, 4)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    assert set(zip(query.tolist(), found.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_simhash_groups_match_brute_force(docs, nothing, monkeypatch):
    def brute(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    monkeypatch.setattr(simhash, "BLOCK", 3)
    for bits in (4, 20):
        rows = simhash.near_duplicates(docs, max_bits=bits).collect()
        assert len(rows) == docs.count()
        code = {row["doc_id"]: row["fingerprint"] % 2 ** 64 for row in rows if row["doc_id"] is not None}
        group = {doc: doc for doc in code}
        for _ in code:
            group = {a: min(group[b] for b in code if (code[a] ^ code[b]).bit_count() <= bits) for a in code}
        assert {row["doc_id"]: row["component_id"] for row in rows if row["doc_id"] is not None} == group
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert all(brute(text) == code[doc] for doc, text in texts.items() if doc is not None and len(text or "") < 10_000)
    kept = simhash.keep_one_of_each(docs.filter("doc_id is not null"))
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(
        {row["component_id"] for row in simhash.near_duplicates(docs.filter("doc_id is not null")).collect()})
    assert simhash.keep_one_of_each(nothing).count() == 0


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7), (200, 150)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100, 150: 150, 200: 150}


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    points = [(centre + draw.normal(size=16) * 0.08).tolist() for centre in centres for _ in range(15)] + [centres[0].tolist()] * 4
    rows = [(k, vector, k % 2) for k, vector in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, centres[0].tolist(), None), (904, [1.0], 1)]
    found = {row["vec_id"]: row for row in vectors.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    matrix = vectors.unit(np.array(points))
    near = (matrix @ matrix.T >= 0.93) & (np.arange(len(points))[:, None] % 2 == np.arange(len(points)) % 2)
    wanted = near.sum(1) - 1
    got = np.array([found[k]["n_links"] for k in range(len(points))])
    assert (got <= wanted).all() and got.sum() >= 0.9 * wanted.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k, *_ in odd)


def vectors_with_a_common_direction(size, copies):
    """Unit vectors whose usual cosine is 0.8; the last ones lie at a cosine of 0.935 to 0.99 to the first."""
    draw = np.random.default_rng(7)
    points = vectors.unit(0.8 ** 0.5 * vectors.unit(draw.normal(size=(1, 64))) + 0.2 ** 0.5 * vectors.unit(draw.normal(size=(size, 64))))
    aside = draw.normal(size=(copies, 64))
    aside = vectors.unit(aside - (aside * points[:copies]).sum(1, keepdims=True) * points[:copies])
    cosine = draw.uniform(0.935, 0.99, size=(copies, 1))
    points[-copies:] = cosine * points[:copies] + (1 - cosine ** 2) ** 0.5 * aside
    return points


def test_few_vectors_with_a_common_direction_are_candidates():
    points = vectors_with_a_common_direction(10_000, 1000)
    pivots, centre = vectors.choose_pivots(points[::50], 0.93)
    near = vectors.nearest_pivots(points - centre, pivots, 12)
    holds = np.zeros((len(points), len(pivots)), np.float32)
    np.put_along_axis(holds, near, 1, axis=1)
    shared = holds @ holds.T >= 3
    assert shared.mean() < 0.1
    assert shared[np.arange(1000), np.arange(9000, 10_000)].mean() >= 0.99


@pytest.mark.parametrize("long_list", [30, 10_000])
def test_split_lists_lose_and_repeat_no_link(spark, monkeypatch, long_list):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    monkeypatch.setattr(vectors, "LONG_LIST", long_list)
    monkeypatch.setattr(vectors, "PER_PIVOT", 20)
    points = vectors_with_a_common_direction(1500, 300)
    found = vectors.link_vectors(spark.createDataFrame(
        [(k, point.tolist(), 1) for k, point in enumerate(points)], "vec_id long, embedding array<double>, label int"))
    got = np.array([row["n_links"] for row in found.orderBy("vec_id").collect()])
    wanted = (points @ points.T >= 0.93).sum(1) - 1
    assert (got <= wanted).all() and got.sum() >= 0.99 * wanted.sum()


def test_vector_links_within_a_large_dense_group(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PER_PIVOT", 4)
    draw = np.random.default_rng(6)
    points = vectors.unit(draw.normal(size=(1800, 64)))
    points[:600] = points[0] + 0.23 * vectors.unit(draw.normal(size=(600, 64)))
    found = vectors.link_vectors(spark.createDataFrame(
        [(k, point.tolist(), 1) for k, point in enumerate(points)], "vec_id long, embedding array<double>, label int"))
    wanted = (vectors.unit(points) @ vectors.unit(points).T >= 0.93).sum() - len(points)
    rows = found.filter("vec_id < 600").collect()
    assert 0.99 * wanted <= sum(row["n_links"] for row in rows) <= wanted
    assert {row["component_id"] for row in rows} == {0}


def test_url_rules_and_run_together_names(spark):
    pages = [(k, f"http://cheap-pills{k}.example.org/en/1", "<p>cheap garden tools</p>") for k in range(20)]
    pages += [(100 + k, f"http://garden{k}.example.org/en/1", "<p>garden tools and river walks</p>") for k in range(60)]
    pages += [(200, "HTTP://WWW.Example.com/en/x?q#f", ""), (201, "http://a.example.com/en/", None), (202, None, None),
              (203, "http://cheappills.example.org/de/", ""), (204, "http://x.net/es/1", ""), (205, "no address", "")]
    rows = {row["page_id"]: row for row in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert (rows[200]["host"], rows[200]["path"], rows[200]["rule"], rows[200]["verdict"]) == (
        "www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert (rows[201]["verdict"], rows[204]["rule"]) == ("block", "net/es/")
    assert (rows[202]["host"], rows[202]["rule"], rows[202]["verdict"], rows[205]["verdict"]) == ("", None, "allow", "allow")
    assert rows[203]["verdict"] == "block" and rows[100]["verdict"] == "allow"


def test_attention_gradients():
    draw = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in attention.new_weights(np.arange(700, 0, -1), 4, 5).items()}
    inputs, targets = attention.windows(draw.integers(0, 700, 60), 700)
    slopes = attention.slopes(weights, inputs, targets)
    for name, value in weights.items():
        spot = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        losses = []
        for shift in (1e-4, -2e-4):
            value[spot] += shift
            losses.append(-attention.log_chances(weights, inputs, targets).sum() / 60)
        value[spot] += 1e-4
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(slopes[name][spot], rel=1e-2, abs=1e-6)


def test_attention_needs_two_softmaxes_at_most_and_its_chances_add_up():
    weights = attention.new_weights(np.arange(1024, 0, -1))
    inputs, _ = attention.windows(np.arange(attention.STRIDE), 1024)
    targets = np.full((1024, attention.STRIDE), -1)
    targets[:, 5] = np.arange(1024)
    chances = attention.log_chances(weights, np.repeat(inputs, 1024, axis=0), targets)
    assert np.exp(chances.astype(float)).reshape(targets.shape)[:, 5].sum() == pytest.approx(1, abs=1e-4)
    used = np.concatenate([rows for _, rows, _ in attention.choices(targets.ravel(), 1024)])
    assert np.bincount(used).max() == 2 and (targets.ravel()[used] >= 0).all()
    assert all(slope.dtype == np.float32 for slope in attention.slopes(weights, inputs, targets[:1]).values())


def test_language_scores(docs, nothing, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    held = docs.filter("doc_id is not null").distinct()
    training = held.filter("doc_id % 2 = 0")
    known = Counter(word for row in training.collect() for word in [*language_model.lower_words(row["text"]), None])
    unseen = log10(sum(known.values()) + len(known) + 1)
    texts = {row["doc_id"]: row["text"] for row in held.collect()}
    for row in language_model.score_texts(held, training, RANKS).collect():
        tokens = [*language_model.lower_words(texts[row["doc_id"]]), None]
        assert row["n_tokens"] == len(tokens) and row["n_known"] == sum(known[t] > 0 for t in tokens)
        assert row["base_score"] == pytest.approx(sum(log10(known[t] + 1) - unseen for t in tokens), abs=1e-6)
        assert row["score"] < 0
    assert language_model.score_texts(nothing, nothing, RANKS).count() == 0


def test_language_model_learns_from_long_texts(spark):
    texts = spark.createDataFrame([(k, f"{PLAIN[k]} {PLAIN[k + 1]} " * 2500) for k in range(0, 8, 2)], "doc_id long, text string")
    some = texts.withColumn("text", F.array_join(F.slice(F.split("text", " "), 1, 80), " "))
    for row in language_model.score_texts(some, texts, RANKS).collect():
        assert row["score"] > 0.3 * row["n_tokens"] * log10(1 / 8)  # frequencies alone reach 1.0


def test_mixing_meets_targets(spark, docs, nothing):
    rows = [(k, sentences(k, 60) + (" grumble" if k % 3 == 0 else ""), "a", None, None) for k in range(300)]
    texts = spark.createDataFrame(rows, SCHEMA)
    labelled = spark.createDataFrame([(k, "loud" if k % 3 == 0 else "calm") for k in range(0, 300, 2)], "doc_id long, domain string")
    targets = {"calm": 0.9, "loud": 0.1}
    facts = texts.select(mixing.document_rates(texts, labelled, targets, max_rate=3.0).alias("f")).select("f.*")
    calm, loud = facts.agg(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("posteriors")[k]) for k in (0, 1))).first()
    assert loud / (calm + loud) == pytest.approx(0.1, abs=0.01)
    mixed = mixing.mix(texts, labelled, targets)
    assert mixed.columns == texts.columns and mixed.filter("doc_id % 3 <> 0").count() == 200
    assert mixing.mix(docs, labelled.limit(0), targets).count() <= docs.count()
    assert mixing.mix(nothing, labelled, targets).count() == 0


def test_toxicity_on_held_out_forms(docs, nothing):
    train = [sentences(k, 60) + (f" {RUDE[k % 2]}{ENDINGS[k % 6]} " + sentences(k + 500, 60) if k % 4 < 2 else "")
             for k in range(300)]
    model = toxicity.train(train, [int(k % 4 < 2) for k in range(300)])
    for k in range(20):
        unseen = RUDE[k % 2] + ("ness", "ly")[k // 2 % 2]
        assert model.score(f"{sentences(k + 900, 100)} {unseen} {sentences(k, 50)}") >= 0.7
        assert model.score(sentences(k + 900, 150)) < 0.7
    assert toxicity.score_documents(docs, model).count() == docs.count()
    assert toxicity.score_documents(nothing, model).count() == 0


def test_licences(spark, docs, nothing):
    rows = [(1, "Some story.\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0. More text follows here."),
            (3, "We license nothing."), (4, None), (5, "This work is licensed under the GNU General Public License, version 3")]
    found = {row["doc_id"]: row["licence"] for row in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "MIT", 2: "CC-BY-NC-4.0", 3: None, 4: None, 5: "GPL-3.0"}
    assert licences.find_licences(docs).filter("licence is not null").count() == 0
    assert licences.find_licences(nothing).count() == 0


def test_licence_notices_as_they_stand_in_source_files(spark):
    # The opening lines of real source files, wrapped and commented.
    mit = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
#
# The above copyright notice shall be included."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice"""
    gpl = """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or
// (at your option) any later version."""
    rows = [(1, mit), (2, bsd), (3, gpl), (4, gpl.replace("version 3", "version 2")), (5, "Permission is hereby\ngranted to leave.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["licence"] for row in found} == {1: "MIT", 2: "BSD-3-Clause", 3: "GPL-3.0", 4: "GPL-2.0", 5: None}


def test_licences_equal_a_search_of_all_templates(spark):
    draw, texts = random.Random(6), [text for group in licences.TEMPLATES.values() for text in group]
    rows = []
    for k in range(60):
        words = draw.choice(texts).strip(".:").split()
        for _ in range(draw.randrange(len(words) // 3 + 1)):
            words[draw.randrange(len(words))] = "other"
        rows.append((k, " ".join(words).replace(". ", " ")))

    def dice(a, b):
        a, b = set(licences.normal_bigrams(a)), set(licences.normal_bigrams(b))
        return 2 * len(a & b) / (len(a) + len(b))

    expected = {k: min((-dice(text, template), name) for name, group in licences.TEMPLATES.items() for template in group) for k, text in rows}
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["licence"] for row in found} == {k: name if -order >= 0.8 else None for k, (order, name) in expected.items()}


def test_mixing_thins_out_the_rest_when_a_domain_is_scarce(spark):
    # Made-up texts: nine in ten are plain, and half of the mix shall be rude.
    texts = [(k, " ".join(random.Random(k).choices(PLAIN if k % 10 else [f"{RUDE[0]}{end}" for end in ENDINGS], k=40))) for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labelled = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, "rude").otherwise("plain").alias("domain"))
    facts = docs.select(mixing.document_rates(docs, labelled, {"plain": 0.5, "rude": 0.5}).alias("f")).select("f.*")
    plain, rude = facts.agg(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("posteriors")[k]) for k in (0, 1))).first()
    assert abs(rude / (plain + rude) - 0.5) < 0.01 and rude > 0.95 * 40 * 40


def test_whole_tokens_in_texts(spark, tmp_path):
    import tokenizers

    texts = ["one <|endoftext|> two", "<|endoftext|>", "plain  text \n <|endoftext|>\n  more", "<|endoftext"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in packing.pack_documents(spark, str(tmp_path)).collect():
        ids = np.array([*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 0], "<u4")
        assert (row["length"], row["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))


def test_addresses_are_judged_by_all_their_words(spark):
    # Rare unwanted words count as much as common ones, in a text with many other words.
    filler = " ".join(f"w{chr(97 + a)}{chr(97 + b)}{chr(97 + c)}" for a in range(20) for b in range(20) for c in range(10))
    pages = [(k, f"http://free-warez.site{k}.org/zyxwv/1", "zyxwv") for k in range(6)]
    pages += [(100 + k, f"http://garden.site{k}.org/walks/1", filler) for k in range(40)]
    pages += [(200, "http://freewarez.org/zyxwv", ""), (201, "http://gardenwalks.org/", ""), (202, "http://freewarez.org/zyxwv", "")]
    found = {row["page_id"]: row["verdict"] for row in urls.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules={}).collect()}
    assert {k for k, verdict in found.items() if verdict == "block"} == {0, 1, 2, 3, 4, 5, 200, 202}
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string, html string, names string, run int")).count() == 0


def test_an_id_with_two_texts_is_two_documents(spark):
    one, two = sentences(1, 60), sentences(2, 60)
    rows = [(1, one), (2, one), (2, two), (3, two), (None, one), (None, one)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, row["text"]) for row in kept) == sorted([(1, one), (2, two), (0, one)])


def test_toxicity_with_ids_of_text(spark):
    texts = [(f"d{k}", f"you {RUDE[k % 2]}{ENDINGS[k % 5]}" if k % 2 else sentences(k, 8), k % 2) for k in range(60)]
    docs = spark.createDataFrame(texts, "doc_id string, text string, toxic int")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_documents(docs, toxicity.fit(docs, docs.select("doc_id", "toxic"))).collect()}
    assert min(scores[f"d{k}"] for k in range(1, 60, 2)) > max(scores[f"d{k}"] for k in range(0, 60, 2))


def test_pipeline_keeps_columns(spark, docs):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    current = spark.read.parquet(f"{folder}/documents.parquet").withColumn("turn", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, current, folder)
        assert after.columns == current.columns
        current = after.checkpoint()
    assert corpus_pipeline.STAGES[-1][1](spark, current, folder).count() >= current.count() > 0


def test_held_out_fold(spark):
    from pundi.llm.batches import held_out

    rows = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", held_out(7, 2).alias("out")).collect()
    assert all(row["out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2) for row in rows)
