"""The text queries over a folder of small made-up tables, against plain Python over the same rows."""

import random
import re
import zlib
from collections import Counter
from math import isclose, log10

import pytest
import xxhash

from pundi.llm import language_model, lines, quality, simhash, toxicity, urls, vectors

WORD = re.compile("[^\x20\x09-\x0D]+")
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block"}


def made_up_texts() -> list[str | None]:
    """Plain, insulting, repeating, copied, null, empty and odd texts."""
    draw = random.Random(11)
    plain = [" ".join(draw.choice("river stone Paper window garden market bridge".split()) + str(draw.randrange(90))
                      for _ in range(90)) for _ in range(60)]
    rude = [text.replace("river", "blockhead") + " you blockhead" for text in plain[:20]]
    lined = [f"{text}\nread more here\n\nread more here" for text in plain[20:40]]
    odd = [None, "", " \t\n", "one", "#tag <b> 100% & more | $5", "the same words " * 40, "caf\u00e9\u00a0bar \u2028 x" * 20,
           "a\nb\na\n \n \nb", plain[0], plain[0].upper(), plain[1] + " end"]
    return plain + rude + lined + odd


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Folder of the tables that the queries read."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, text, f"site{k % 2}" if k % 7 else None) for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(k, int("blockhead" in (text or ""))) for k, text in texts.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(frame):
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_document_quality(spark, folder, texts):
    found = by_id(quality.document_quality(spark, folder))
    assert found.keys() == texts.keys()
    for k, text in texts.items():
        words = WORD.findall(text or "")
        with_words = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {j + i for j, window in enumerate(windows) if times[window] > 1 for i in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = found[k]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"],
                row["base_failed"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(with_words) - len(set(with_words)), len(repeated), failed), text
        assert not (failed and row["kept"])
    assert any(row["kept"] for row in found.values())


def test_site_line_dedup(spark, folder, texts):
    sites = {k: f"site{k % 2}" if k % 7 else None for k in texts}
    pages = {site: {text for k, text in texts.items() if sites[k] == site and text is not None} for site in set(sites.values())}
    found = by_id(lines.site_line_dedup(spark, folder))
    for k, text in texts.items():
        times = Counter(line for page in pages[sites[k]] for line in {line.strip(" ") for line in page.split("\n")})
        kept = None if text is None else "\n".join(
            line for line in text.split("\n") if not line.strip(" ") or times[line.strip(" ")] < 5
            or times[line.strip(" ")] <= 0.05 * len(pages[sites[k]]))
        assert found[k]["text"] == kept
        assert found[k]["n_removed_chars"] == len(text or "") - len(kept or "")
    assert sum(row["n_removed_chars"] for row in found.values()) > 0


def test_simhash_groups(spark, folder, texts):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 4]), 42) for j in range(max(1, len(words) - 3))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    codes = {k: fingerprint(text) for k, text in texts.items()}
    group = dict(zip(codes, codes))
    for _ in range(5):
        group = {a: min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 4) for a in codes}
    found = by_id(simhash.simhash_groups(spark, folder))
    assert {k: (row["fingerprint"], row["component_id"]) for k, row in found.items()} == {
        k: (f"{codes[k]:016x}", group[k]) for k in texts}


def test_document_scores(spark, folder, texts, monkeypatch):
    monkeypatch.setattr(language_model, "RATES", (0.01,))
    tokens = {k: [*WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")), None] for k, text in texts.items()}
    out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(token for k in texts if not out[k] for token in tokens[k])
    found = by_id(language_model.document_scores(spark, folder))
    assert found.keys() == texts.keys()
    for k, row in found.items():
        base = sum(log10((counts[token] + 1) / (counts.total() + len(counts) + 1)) for token in tokens[k])
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            out[k], len(tokens[k]), sum(counts[token] > 0 for token in tokens[k]), counts.total())
        assert isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0


def test_document_toxicity(spark, folder, texts):
    found = by_id(toxicity.document_toxicity(spark, folder))
    assert found.keys() == texts.keys()
    for k, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(k).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.7)
    held_out = [k for k, row in found.items() if row["held_out"]]
    assert sum(found[k]["predicted"] == ("blockhead" in (texts[k] or "")) for k in held_out) >= 0.9 * len(held_out)


def test_page_verdicts(spark, tmp_path):
    addresses = ["http://example.com/en/a", "HTTP://WWW.Example.com/en/a?b=/x", "https://a.www.example.com/en/", "http://b.net/es/1",
                 "http://net/fr/", "http://b.net/de/1", "http://notexample.com/en/1", "http://example.com/EN/1", "http://x.org",
                 "http://x.com?y/z", "x.com/en/", "", None, "http://x.com#a/b", "a://b://c/d", "http://example.com/en/a"]
    spark.createDataFrame([(k, url, "") for k, url in enumerate(addresses)], "page_id long, url string, html string"
                          ).write.parquet(f"{tmp_path}/pages.parquet")
    rows = {row["page_id"]: row for row in urls.page_verdicts(spark, str(tmp_path)).collect()}
    assert len(rows) == len(addresses)
    for k, url in enumerate(addresses):
        after = url.split("://", 1)[1] if url and "://" in url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", after, re.S).groups()
        host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
        fitting = [rule for rule in RULES if f".{host}".endswith("." + rule.split("/", 1)[0])
                   and path.startswith("/" + rule.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert (rows[k]["host"], rows[k]["path"], rows[k]["rule"]) == (host, path, rule), url
        assert rows[k]["verdict"] == RULES.get(rule, rows[k]["verdict"]) and rows[k]["verdict"] in ("allow", "block")


def test_embedding_links(spark, tmp_path):
    rows = [(5, [1.0, 0.0, 0.0], 1), (3, [2.0, 0.1, 0.0], 1), (4, [1.0, 0.0, 0.0], 1), (1, [1.0, 0.0, 0.0], 2), (9, [0.0, 1.0, 0.0], 1),
            (7, None, 1), (8, [0.0, 0.0, 0.0], 1), (6, [1.0, 0.0, 0.0], None), (2, [1.0, float("inf"), 0.0], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {tuple(row) for row in vectors.embedding_links(spark, str(tmp_path))
             .select("vec_id", "n_links", "component_id", "kept").collect()}
    assert found == {(3, 2, 3, True), (4, 2, 3, False), (5, 2, 3, False), *((k, 0, k, True) for k in (1, 2, 6, 7, 8, 9))}


def test_corpus_pipeline(spark, folder, texts):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {row["doc_id"] for row in rows}
    assert kept <= texts.keys() and len(kept) > 30
    assert all(len((texts[k] or "").split()) >= 50 for k in kept)
    assert len(kept & {0, len(texts) - 3, len(texts) - 2}) <= 1  # a text and its copies
    ends = Counter()
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 2048
