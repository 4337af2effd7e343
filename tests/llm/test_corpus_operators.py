"""Operators on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tally.llm import bpe, class_lm, jobs, language_id, line_dedup, mixing, ngram_join, quality, token_files
from tally.llm import topk_search, url_filter, word_classes
from tally.session import local_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "ab cde fgh ij klm nop qr stu vw xyz".split()


def _docs(spark, texts, sources=None):
    """Made-up documents; a source may be None."""
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    return _docs(spark, [None, "", " \n\t ", "one", "one", "A b", "x " * 30_000, text(500), text(500), "é ü 漢字 😀"],
                 ["a", None, "a", "b", "b", None, "a", "a", "a", "c"])


def test_mix_hits_targets_and_never_exceeds_the_repeat_limit(spark):
    rng = random.Random(2)
    sources = ["a", "b", "c", None]
    docs = _docs(spark, [" ".join(["w"] * rng.randint(0, 60)) for _ in range(800)],
                 [rng.choice(sources) for _ in range(800)])
    rows = mixing.mix_sources(docs).collect()
    total = sum(r.size for r in rows)
    size = {s: sum(r.size for r in rows if r.source == s) for s in sources}
    weights, target, capped = dict(zip(sources, (3, 1, 2, 3))), {}, set()
    while True:
        left = 1.5 * total - sum(2 * size[s] for s in capped)
        unit = left / sum(weights[s] for s in sources if s not in capped)
        more = {s for s in sources if s not in capped and unit * weights[s] > 2 * size[s]}
        if not more:
            break
        capped |= more
    for s in sources:
        target[s] = 2 * size[s] if s in capped else unit * weights[s]
        taken = sum(r.copies * r.size for r in rows if r.source == s)
        assert abs(taken - target[s]) <= 0.01 * target[s]
    assert all(r.copies <= 2 and r.target == pytest.approx(target[r.source]) for r in rows)
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)


def test_mix_takes_odd_rows(spark, odd_docs):
    assert mixing.mix_sources(odd_docs).count() == 10
    assert mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert mixing.take_mix(odd_docs.limit(0)).count() == 0


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (700, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [1, None, 1, 1, 1]), (None, [1] * 5)]
    found = topk_search.top_k_search(spark.createDataFrame(rows, "vec_id long, vector array<long>"),
                                     F.col("vec_id") % 100 == 0, k=10).collect()
    for q in range(0, 700, 100):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:10]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] \
            == [(i, score[i]) for i in best]
    assert len(found) == 70


def test_search_scores_all_when_few(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2]), (100, [3, 4])], "vec_id long, vector array<long>")
    found = topk_search.top_k_search(rows, F.col("vec_id") % 100 == 0).collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 1, 2)]


@pytest.mark.parametrize("name, load", [
    ("word_bpe_49k.json", lambda content: bpe.word_bpe(content)),
    ("byte_bpe_50k.json", lambda content: token_files.ByteBpe(content, 0))])
def test_ids_equal_the_library(name, load):
    from tokenizers import Tokenizer
    rng = random.Random(4)
    signs = ["'", "s", "re", "LL", " ", "  ", "\n", "1", "a", "é", "é", "Σ", "!", "漢", "😀", " ", "İ", "<|endoftext|>"]
    texts = ["", "it's we'll", *("".join(rng.choices(signs, k=rng.randint(1, 25))) for _ in range(1500))]
    content = jobs.tokenizer_file(name)
    library, extra = Tokenizer.from_str(content), [0] if name.startswith("byte") else []
    coder = load(content)
    for text, ids in zip(texts, coder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected + extra
        if not extra:
            assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_token_files_round_trip_and_lookup(spark, odd_docs, tmp_dir):
    path = os.path.join(tmp_dir, "tokens")
    content = jobs.tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(odd_docs, path, content)
    coder = token_files.ByteBpe(content, 0)
    rows = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    assert rows == {r.doc_id: coder.encode([r.text or ""])[0].tolist() for r in odd_docs.collect()}
    assert [r.doc_id for r in token_files.read_token_files(spark, path, [7]).collect()] == [7]
    spans = sorted(token_files.token_spans(token_files.read_token_files(spark, path)).collect())
    assert [r.start for r in spans] == np.cumsum([0] + [len(rows[i]) for i in range(9)]).tolist()


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) + "." * (i % 9 == 8) for i in range(120))
    texts = [prose() for _ in range(60)] + [prose().replace(" ", "### ") for _ in range(6)] \
        + ["BUY NOW!! " * 40 for _ in range(6)] + [None, "", "a b c\nx\na b c\na b c d"]
    rows = {r.doc_id: r for r in quality.judge_quality(_docs(spark, texts)).collect()}
    assert all(rows[i].good for i in range(60)) and not any(rows[i].good for i in range(60, 74))
    last = rows[74]
    assert (last.n_words, last.word_chars, last.n_dup_lines, last.n_repeat_words) == (11, 11, 1, 9)
    assert quality.judge_quality(_docs(spark, ["x"]).limit(0)).count() == 0


def _components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size, percent, block", [(3, 90, 1024), (5, 80, 1024), (3, 90, 16)])
def test_near_copies_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(6)
    texts = [None, "", "  ", "one", "ONE", "one two", "one two"]
    for length in (9, 11, 12, 25, 60, 150):
        base = rng.choices(range(1000), k=length)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 20))):
                copy[rng.randrange(length)] = rng.randrange(1000)
            texts.append(" ".join(f"w{x}" for x in copy))
    found = ngram_join.near_copies(_docs(spark, texts), size=size, percent=percent).collect()
    assert sorted(map(tuple, found)) == _components(texts, size, percent)


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("common_share", [0, 0.5, 0.97])
def test_long_sets_share_parts_only_if_similar(percent, common_share):
    rng = np.random.default_rng(9)
    phrases = rng.integers(0, 2**64, 20_000, np.uint64)
    common = np.sort(rng.integers(0, 2**64, 2000, np.uint64))
    for length in (700, 1500, 4000):
        sets = []
        for _ in range(40):  # unrelated texts that have some phrases in common
            own = rng.integers(0, 2**64, length, np.uint64)
            own[:length // 20] = rng.choice(phrases, length // 20)
            often = rng.choice(common, min(len(common), int(length * common_share)), replace=False)
            own[length - len(often):] = often
            kept = rng.permutation(own)[:length * percent // 100 + 1]
            sets += [np.unique(own), np.unique(kept)]  # the second is barely similar to the first
        of, part = ngram_join.part_hashes(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), common, percent)
        parts = [set(part[of == i]) for i in range(len(sets))]
        assert all(parts[i] & parts[i + 1] for i in range(0, len(sets), 2))
        if not common_share:
            assert not any(parts[i] & parts[j] for i in range(0, len(sets), 2) for j in range(i + 2, len(sets)))


def test_url_rules_and_model(spark):
    urls = ["http://A.example.org/es/1?x", "http://example.org/en/12", "https://org/", "http://x.com/fr/a#b",
            "http://x.com/de/", "http://notorg", None, "no url", "http://casino-win.sample.net/play", "http://org"]
    rows = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i].rule for i in range(10)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/",
                                                None, None, None, None, None]
    assert [rows[i].verdict for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[6].host, rows[7].path) == ("a.example.org", "/es/1", "", "")
    assert rows[8].verdict == "block"


def test_url_model_on_held_out_names():
    labelled = url_filter.labelled_urls()
    parts = labelled["url"].str.extract(r"://([^/?#]*)([^?#]*)")
    learn = labelled.index % 4 < 2  # both URLs of a name fall on the same side
    model = url_filter.UrlModel.fit(parts[0][learn], parts[1][learn], labelled["block"][learn])
    right = [(model.probability(h, p) >= 0.5) == b for h, p, b in
             zip(parts[0][~learn], parts[1][~learn], labelled["block"][~learn])]
    assert np.mean(right) >= 0.6


def test_language_on_held_out_documents(spark, sf_dir):
    rows = jobs.identify_languages(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = rows.where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97


def test_languages_are_found_once_when_rows_are_filtered_by_them(spark, odd_docs):
    named = language_id.label_languages(odd_docs, language_id.ByteTagger(["en", "fr"]))
    kept = named.where((F.col("lang_pred") != "und") & (F.col("score") >= 0.5))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_language_of_odd_texts(spark, odd_docs):
    assert {r.lang_pred for r in language_id.label_languages(odd_docs, None).collect()} == {"und"}
    model = language_id.ByteTagger(["en", "fr"])
    rows = {r.doc_id: r for r in language_id.label_languages(odd_docs.withColumn("score", F.lit("x")), model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3 and 0 < rows[6].score <= 1
    assert language_id.train_language_model(odd_docs.limit(0), F.lit(True)) is None


def test_gradients_match_differences():
    rng = np.random.default_rng(7)
    model = language_id.ByteTagger(["a", "b"], units=3)
    model.weights = {k: v.astype(np.float64) * 0.5 for k, v in model.weights.items()}
    codes, label = rng.integers(97, 100, (6, 4)).astype(np.int16), np.array([0, 1, 1, 0])

    def loss():
        p = model.probabilities(codes)
        return -np.log(p[:, label, np.arange(4)]).mean()
    grads = model._gradients(codes, label)
    for name, at in (("out", (0, 1)), ("statef", (7, 1)), ("stateb", (2, 2)), ("inf", (4, 98)), ("inb", (8, 97))):
        model.weights[name][at] += 1e-2
        up = loss()
        model.weights[name][at] -= 2e-2
        assert grads[name][at] == pytest.approx((up - loss()) / 2e-2, abs=2e-4)
        model.weights[name][at] += 1e-2


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((10, 10))
    pairs[:4, 4:8] = pairs[4:8, :4] = 50  # words 0-3 and 4-7 follow each other
    pairs[8, 0] = pairs[0, 9] = 1
    of = class_lm.exchange_classes(pairs, 2)
    assert len(set(of[:4])) == len(set(of[4:8])) == 1 and of[0] != of[4]


def test_language_model_counts_and_odd_texts(spark, odd_docs):
    counts = class_lm.count_words(odd_docs)
    words = Counter(w for r in odd_docs.collect() for w in [*(r.text or "").encode().lower().split(), None])
    assert (counts.tokens, counts.types) == (sum(words.values()), len(words))
    rows = {r.doc_id: r for r in class_lm.score_texts(odd_docs, class_lm.fit_class_model(counts), counts).collect()}
    total = np.log10(counts.tokens + counts.types + 1)
    assert rows[0].n_tokens == 1 and rows[0].base_score == pytest.approx(np.log10(11) - total)
    assert rows[3].base_score == pytest.approx(np.log10(11) + np.log10(3) - 2 * total)
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in rows.values())


def test_rare_words_take_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "SEED_WORDS", 20)
    monkeypatch.setattr(class_lm, "HEAD_WORDS", 30)
    rng = random.Random(9)
    # Made-up texts in which words of two kinds take turns; most words are rare.
    word = lambda kind: f"{kind}{rng.randrange(10) if rng.random() < 0.7 else rng.randrange(10, 400)}"
    docs = _docs(spark, [" ".join(word("ab"[i % 2]) for i in range(40)) for _ in range(300)]
                 + ["a1 b1 a399 b398 a397 b2", "a1 a399 b398 b397 a397 b2"])
    counts = class_lm.count_words(docs)
    model = class_lm.fit_class_model(counts)
    rows = {r.doc_id: r for r in class_lm.score_texts(docs, model, counts).collect()}
    assert model.table.count() == counts.types and model.table.where(f"class = {model.unseen}").count() == 0
    assert rows[300].score > rows[301].score + 2
    of = {r.word: (r["class"], r["count"]) for r in model.table.collect()}
    for r in docs.collect()[::50]:
        path = [of[int(x)] for x in class_lm.text_tokens(pa.array([r.text]))[0].view(np.int64)]
        steps = zip([class_lm.CLASSES + 1, *[c for c, _ in path]], path)
        assert rows[r.doc_id].score == pytest.approx(
            sum(model.transition[a, c] + model.emission[c] + np.log10(n + 1) for a, (c, n) in steps))


def test_large_chunks_are_read_one_at_a_time(spark):
    chunks = spark.range(24).select(F.expr("cast(repeat('w', 8) as binary)").alias("words"),
                                    F.expr("cast(repeat(uuid(), 60000) as binary)").alias("tokens"))
    kept = word_classes.spread_chunks(chunks)
    files = [pq.ParquetFile(local_path(f)).metadata for f in kept.inputFiles()]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert groups == [1] * 24 and kept.select("chunk").distinct().count() == 24


def test_blocks_of_words_are_grouped_where_they_are_stored(spark, odd_docs):
    chunks = class_lm.count_words(odd_docs.repartition(3)).chunks
    by_block = word_classes.words_by_block(chunks, np.uint64(61))
    rows = by_block.orderBy("chunk", "block").collect()
    for chunk in chunks.collect():
        assert b"".join(r.words for r in rows if r.chunk == chunk.chunk) == chunk.words
    assert all((np.frombuffer(r.words, np.uint64) >> np.uint64(61) == r.block).all() for r in rows)
    assert "Exchange" not in by_block.groupBy("block").count()._jdf.queryExecution().executedPlan().toString()


def test_only_looked_up_columns_return_to_their_texts(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(class_lm, "HEAD_WORDS", 3)
    counts = class_lm.count_words(odd_docs)
    scored = class_lm.score_texts(odd_docs, class_lm.fit_class_model(counts), counts)
    above, below = scored._jdf.queryExecution().optimizedPlan().toString().split("+- Window", 1)
    assert "LOG10" in above and "LOG10" not in below


def test_boilerplate_is_relative_to_the_site(spark):
    texts = [f"menu\nbody {i}\n\nfoot" if i < 20 else f"foot\nown {i}" for i in range(40)] + ["menu\nbody 1"] * 3 + [None, ""]
    sources = ["big"] * 20 + [f"site{i}" for i in range(20)] + ["big"] * 3 + [None, None]
    docs = _docs(spark, texts, sources).withColumn("host", F.lit("kept")).withColumn("_boilerplate", F.lit(1))
    rows = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs, max_ratio=0.5).collect()}
    assert rows[3].text == "body 3\n" and rows[25].text == texts[25] and rows[41].text == "body 1"
    assert rows[43].text is None and rows[44].text == "" and rows[3].host == "kept" and len(rows) == 45


def test_menu_goes_though_pages_say_little_else(spark):
    word = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    menu = word("menu", 80)
    rows = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(
        _docs(spark, [f"{menu}\n{word(i, 10)}" for i in range(600)])).collect()}
    assert rows == {i: word(i, 10) for i in range(600)}


def test_boilerplate_needs_more_than_four_pages_and_the_share(spark):
    """Against plain counts, on pages that all have text of their own."""
    rng = random.Random(5)
    texts, sources = [], []
    for i in range(900):
        lines = [f"common {int(rng.paretovariate(0.6))}" for _ in range(3)] + [" ".join(f"own{i}x{k}" for k in range(9))]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
        sources.append(rng.choice(["a", "b", "b", "b", None]))
    pages, stands = Counter(sources), Counter()
    for t, s in zip(texts, sources):
        stands.update({(s, line) for line in t.split("\n")})
    expected = ["\n".join(x for x in t.split("\n") if stands[s, x] <= 4 + 0.02 * pages[s]) for t, s in zip(texts, sources)]
    rows = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(_docs(spark, texts, sources), max_ratio=0.02).collect()}
    assert [rows[i] for i in range(900)] == expected and expected != texts
