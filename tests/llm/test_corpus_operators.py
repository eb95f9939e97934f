"""Every corpus operator against a plain version of it, on small rows with odd cases.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from strata.llm import (
    decontamination, disclosure, fertility, huffman, language_model, mixing, near_duplicates, quality_classifier,
    token_counts, token_files, url_filter,
)
from strata.llm.queries import tokenizer_file

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PARTS = ["a", "The ", "re", "'s", "'re", "'l", " ", "  ", "\n", "\t", "7", "23", "é", "Σ", "中", "!", "..", "the", "ing", "\x00", "<|endoftext|>", "😀"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    rng = random.Random(8)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    return list(enumerate([*made, made[0], None, "", " \n ", "long " * 30_000, "x" * 50_000]))


@pytest.fixture(scope="module")
def documents(spark, rows):
    """Documents with columns that clash with the names used inside the operators."""
    made = [(i, text, f"s{i % 3}" if i % 7 else None, None if i % 5 else "en", i) for i, text in rows]
    return spark.createDataFrame(made, "doc_id long, text string, source string, lang string, n long").withColumns(
        {name: F.lit(1) for name in ("content", "class_id", "copy", "rate", "word", "bands", "spans", "kept", "score")}
    )


def test_token_counts_equal_the_library(documents, rows):
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library = tokenizers.Tokenizer.from_str(definition)
    got = {r.doc_id: r for r in token_counts.token_counts(documents, definition).collect()}
    for i, text in rows:
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (tokens, len((text or "").encode()), tokens > 512)


def test_state_maps_compose_like_single_steps():
    maps = np.random.default_rng(1).integers(0, 11, (37, 11)).astype(np.uint8)
    state, wanted = np.arange(11), []
    for step in maps:
        state = step[state]
        wanted.append(state)
    assert (token_counts.scan_maps(maps) == np.array(wanted)).all()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "  ", "two words", "Two, words!"]
    for _ in range(25):
        base = [str(rng.randint(0, 9999)) for _ in range(rng.choice([8, 60, 200]))]
        for edits in (0, 0, 1, 3, 12):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = str(rng.random())
            texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark, df).collect()}
    profiles = near_duplicates.profiled(pa.array(texts, pa.string())).to_pylist()
    wanted = list(range(len(texts)))
    for i, a in enumerate(profiles):
        for j, b in enumerate(profiles[:i]):
            if a and b and near_duplicates.probability_jaccard(a, b) >= 0.8 and wanted[i] != wanted[j]:
                low, high = sorted((wanted[i], wanted[j]))
                wanted = [low if x == high else x for x in wanted]
    assert got == dict(enumerate(wanted))
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(spark, df.union(df)).collect()) == sorted(set(wanted))


def test_different_texts_with_one_id_are_kept(spark):
    rng = random.Random(4)
    a, b, c = (" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(3))
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (2, c), (3, c + " more"), (None, a), (4, None), (4, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, near_duplicates.drop_near_duplicates(spark, df).collect()))
    assert kept == Counter([(1, a), (2, b), (2, c), (None, a), *kept.keys() & {(4, None), (4, "")}])
    assert any(i == 4 for i, _ in kept)
    got = near_duplicates.near_duplicate_classes(spark, df).collect()
    assert Counter((r.doc_id, r.class_id) for r in got) == Counter([(1, 1), (2, 1), (2, 2), (2, 2), (2, 2), (3, 2), (None, None), (4, 4), (4, 4)])


@pytest.mark.parametrize("columns", [1, 3, 50])
def test_links_are_found_in_matrices_of_any_width(monkeypatch, columns):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(4)]
    texts = [" ".join(base[i % 4][: 60 - i // 4] + [f"x{i}"]) for i in range(16)]
    profiles = near_duplicates.profiled(pa.array(texts)).to_pylist()
    rows = [{"node": i, "component": i, "profile": x} for i, x in enumerate(profiles)]
    wanted = near_duplicates.joining_links(rows[:8], rows[8:], 0.8)
    monkeypatch.setattr(near_duplicates, "MATRIX_COLUMNS", columns)
    assert len(wanted) == 12
    assert near_duplicates.joining_links(rows[:8], rows[8:], 0.8) == wanted


def test_probability_jaccard_equals_its_definition():
    a, b = near_duplicates.profiled(pa.array(["a b c a b c a b c d e f g", "a b c a b c d e f g h"])).to_pylist()
    sets = [dict(zip(np.frombuffer(p, np.uint64, len(p) // 12).tolist(), np.frombuffer(p, np.float32, len(p) // 12, len(p) // 12 * 8).tolist())) for p in (a, b)]
    x, y = sets
    wanted = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y) for i in x.keys() & y.keys())
    assert near_duplicates.probability_jaccard(a, b) == pytest.approx(wanted)


def test_url_rules_equal_a_scan_of_all_rules(spark):
    urls = [
        None, "", "no scheme", "http://net/", "http://a.NET/x", "http://Example.net/en/1", "http://example.net/EN/", "x://example.com/de/",
        "http://m.example.com/de", "http://example.org/fr/a?b", "http://notexample.com/de/", "http://cheap-pills.example.com/", "http://org?fr/",
        "http://a.net?x", "http://spam.example.net/en/", "http://net/", "http://a.org/fr/\n",
    ]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("old"))
    for r in url_filter.judge_urls(spark, df).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fits = [x for x in url_filter.DEFAULT_RULES if re.search(x.pattern, host + path)]
        best = max(fits, key=lambda x: x.rank, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best.name, best.verdict if best else "allow")


def test_token_files_round_trip(spark, documents, rows, scratch):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library, start = tokenizers.Tokenizer.from_str(definition), 0
    token_files.write_token_files(spark, documents.repartition(5), definition, f"{scratch}/tokens")
    got = sorted(map(tuple, token_files.read_token_files(spark, f"{scratch}/tokens").collect()))
    assert len(got) == len(rows)
    for (i, text), row in zip(rows, got):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 5, 9, 12, 13, 16, 45])
    assert (counts * huffman.code_lengths(counts)).sum() == 224
    steep = huffman.code_lengths(2 ** np.arange(30), 8)
    assert steep.max() == 8 and (2.0**-steep).sum() == 1


def test_contamination_equals_a_search_for_every_window(spark, documents, rows):
    items = [("b", "the " * 12), ("a", "x y"), ("c", None), (None, "a a a"), ("a", rows[3][1]), ("d", rows[0][1])]
    got = {r.doc_id: r for r in decontamination.contamination(spark, documents, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in rows[:-2]:
        words, names = WORD.findall(lower(text)), set()
        hit = [False] * len(words)
        for name, item in items:
            item_words = WORD.findall(lower(item))
            for k in range(max(1, len(item_words) - 9) if item_words else 0):
                window = item_words[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit[at : at + len(window)] = [True] * len(window)
                        names |= {name} - {None}
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), sum(hit), sorted(names))
        assert sum(len(WORD.findall((text or "")[s.start : s.end])) for s in got[i].spans) == sum(hit)


def test_mixture_reaches_its_weights(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source"))
    mixed = mixing.mix_sources(df, {"big": 1, "small": 3}, total=40_000)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 10_000) < 500 and abs(sizes["small"] - 30_000) < 900
    times = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    expected = 2_000 * math.exp(-15) * 15**15 / math.factorial(15)
    assert abs(times[15] - expected) < 60
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_personal_data_equals_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    parts = ["a", "@", "b.c", ".", "1", "23", "+", "+1", "(", "-", " ", "255", "256", "4111111111111111", "é", "😀", "1.2.3.4", "00"]
    rng = random.Random(6)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(800)] + [None, "", "a@b.co " * 500]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def valid(kind: str, value: str) -> bool:
        digits = [int(x) for x in value if x.isdigit()]
        if kind == "ip":
            return all(int(x) < 256 for x in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    for r in disclosure.disclosures(spark, df).collect():
        wanted = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, texts[r.doc_id] or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans] == wanted


def test_terms_that_give_an_entity_away_are_masked(spark):
    noise = ["river", "stone", "cloud", "paper", "green", "table", "horse", "music"]
    rng = random.Random(2)
    filler = lambda: " ".join(rng.choice(noise) for _ in range(12))
    texts = [f"{filler()} Quillfeather the jo@made-up.test {filler()}" for _ in range(6)] + [f"the {filler()}" for _ in range(300)]
    clean = [r.text for r in disclosure.sanitise_documents(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert all("Quillfeather" not in x and "[email]" in x and " the " in x for x in clean[:6])
    assert clean[6:] == texts[6:]


def test_disclosing_terms_are_masked_in_the_whole_text(spark):
    # Names and addresses are made up for the test.
    noise = ["river", "stone", "cloud", "paper", "green", "table", "horse", "music"]
    rng = random.Random(3)
    filler = lambda: " ".join(rng.choice(noise) for _ in range(30))
    far = [f"Quillfeather {filler()} jo@made-up.test {filler()} QUILLFEATHER, {filler()}" for _ in range(6)]
    once = [f"{filler()} al@made-up.test {filler()} Bramblewick {filler()}"]
    texts = far + once + [filler() for _ in range(300)] + ["Quillfeathers and Bramblewick"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in disclosure.sanitise_documents(spark, df).orderBy("doc_id").collect()]
    for text, masked in zip(texts[:7], clean):
        assert masked == re.sub("(?i)quillfeather|bramblewick", "", re.sub(r"\w+@made-up.test", "[email]", text))
    assert clean[7:] == texts[7:]


def test_rule_measures_equal_plain_counts(spark, documents, rows):
    got = {r.doc_id: r for r in fertility.quality_rules(spark, documents, tokenizer_file("piece_bpe_32k.model")).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen, again = Counter(windows), set()
        for k, window in enumerate(windows):
            if seen[window] > 1:
                again.update(range(k, k + 8))
        lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), sum(lines.values()) - len(lines), len(again), failed)
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "") and not (r.kept and failed)


def test_rules_reject_junk_of_sparse_lengths_and_large_sources(spark):
    # The junk is made up for the test: characters outside the vocabulary, which cost a token for each byte.
    rng = random.Random(8)
    words = "the of and river stone cloud paper green table horse music people water house year work day".split()
    good = lambda n: " ".join(rng.choice(words) for _ in range(n))
    junk = lambda n: " ".join("".join(chr(0x13000 + rng.randrange(900)) for _ in range(3)) for _ in range(n))
    rows = [(good(rng.randint(70, 110)), f"s{i % 8}") for i in range(400)]
    bad = [(junk(3000), "s2")] + [(junk(rng.randint(7, 9) * 3), "hot") for _ in range(400)]
    df = spark.createDataFrame([(i, *x, "en") for i, x in enumerate(rows + bad)], "doc_id long, text string, source string, lang string")
    out = fertility.quality_rules(spark, df, tokenizer_file("piece_bpe_32k.model")).collect()
    kept = {r.doc_id for r in out if r.kept}
    assert kept == set(range(len(rows)))


def test_labels_narrow_the_bands(spark):
    rows = [(i, i % 2 == 0, False, 0.5, 0.0, 0.5 if i % 2 == 0 else 0.469) for i in range(40)]
    judged = spark.createDataFrame(rows, "id long, good boolean, base_failed boolean, chars_per_token double, byte_share double, token_entropy double")
    for name in fertility.MEASURES:
        middle = 0.0 if name == "byte_share" else 0.5
        judged = judged.withColumns({f"{name}_low": F.lit(middle), f"{name}_high": F.lit(middle)})
    widths = fertility.band_widths(judged.drop("good"), judged.select("id", "good"), 4.0)
    assert widths[:4] == [4.0] * 4 and 0 < widths[4] < 3 + 1e-9 and widths[5] == 4.0


def test_language_model_scores(spark, monkeypatch):
    rng = random.Random(5)
    tongues = [[f"{x}{i}" for i in range(40)] for x in "pqr"]
    texts = [" ".join(rng.choice(tongues[i % 3]) for _ in range(40)) + f" rare{i // 2}" for i in range(600)] + [None, "", "Never seen"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(language_model, "FREQUENT", 130)  # the rare words are joined
    out = language_model.language_model_scores(spark, df, F.col("doc_id") % 5 == 1).collect()
    tokens = {i: [*lower(text).split(), None] for i, text in enumerate(texts)}
    counts = Counter(x for i, words in tokens.items() if i % 5 != 1 for x in words)
    total = sum(counts.values())
    for r in out:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(x in counts for x in words), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in out if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)  # knows the tongue from the words before


def test_language_model_probabilities_equal_a_plain_softmax():
    rng = np.random.default_rng(2)
    network = language_model.LogBilinear(rng.integers(1, 50, 600))
    network.weights += rng.normal(0, 0.1, network.weights.shape).astype(np.float32) * (network.weights != 0)
    two, one = rng.integers(0, 600, (2, 3))
    context, target, group, near, far = (part.astype(float) for part in network.parts())
    for a, b in zip(two, one):
        state = np.append((context[b] @ near + context[a] @ far)[:-1], 1)
        softmax = lambda scores: np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum()
        of_class = softmax(group @ state)
        wanted = np.concatenate([of_class[c] * softmax(target[c * 256 : c * 256 + 256] @ state) for c in range(network.classes)])
        got = 10 ** network.log_probabilities(np.full(600, a), np.full(600, b), np.arange(600))
        assert got == pytest.approx(wanted[:600], rel=1e-3) and got.sum() == pytest.approx(1, abs=1e-3)


def test_language_model_learns_which_word_follows():
    """In a cycle of 600 words the next one is a guess before training and well known after it."""
    words = np.arange(40_000) % 600
    network = language_model.LogBilinear(np.bincount(words))
    trigrams = words[:-2], words[1:-1], words[2:]
    before = network.log_probabilities(*trigrams).mean()
    trainer = language_model.Trainer(network, 0.1, 1)
    for _ in range(20):
        trainer.learn(*trigrams)
    assert before == pytest.approx(-math.log10(600), abs=0.01)
    assert trainer.model.log_probabilities(*trigrams).mean() > -1


def test_quality_classifier_on_held_out_rows(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(60)) + "."
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(60))
    rows = [(i, good() if i % 4 else bad(), int(i % 4 > 0)) for i in range(1200)] + [(5000, None, None), (5001, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train_quality_model(df.select("doc_id", "text"), df.select("doc_id", "quality"), F.col("doc_id") % 3 != 1)
    out = df.withColumn("score", quality_classifier.quality_score(spark, F.col("text"), model)).collect()
    assert all(0 <= r.score <= 1 for r in out)
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in out if r.doc_id % 3 == 1 and r.doc_id < 5000]) > 0.98


def test_quality_sample_has_one_row_for_each_id(spark, monkeypatch):
    rows = [(i, f"text number {i}", 1) for i in range(50)] + [(7, f"other text {i}", 1) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    fitted = []
    monkeypatch.setattr(quality_classifier, "fit", lambda positive, unlabelled, prior: fitted.extend([len(positive), len(unlabelled)]))
    quality_classifier.train_quality_model(df.select("doc_id", "text"), df.select("doc_id", "quality"), F.lit(True), sample_rows=40)
    assert fitted == [40, 40]


def test_empty_tables(spark, documents, scratch):
    none = documents.limit(0)
    assert near_duplicates.near_duplicate_classes(spark, none).count() == 0
    assert url_filter.judge_urls(spark, none, id_column="doc_id", url_column="text").count() == 0
    assert disclosure.disclosures(spark, none).count() == 0
    assert fertility.quality_rules(spark, none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert language_model.language_model_scores(spark, none, F.lit(False)).count() == 0
    assert decontamination.contamination(spark, none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    token_files.write_token_files(spark, none, tokenizer_file("word_bpe_49k.json").decode(), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    model = quality_classifier.train_quality_model(none, none.select("doc_id", F.lit(1).alias("quality")), F.lit(True))
    assert 0 <= documents.select(quality_classifier.quality_score(spark, F.col("text"), model).alias("s")).first().s <= 1


def test_short_answers_drop_no_documents(spark):
    item = "a passage of the benchmark with more than ten words in it"
    benchmark = spark.createDataFrame([(1, "river"), (2, None), (3, item), (4, "Five words are quite telling")], "item_id long, text string")
    texts = ["the river is long", f"river, {item.upper()}!", None, "five words are quite telling", "five words are quite"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in decontamination.decontaminate(spark, df, benchmark).collect()} == {0, 2, 4}


def test_rows_without_an_id_draw_by_themselves(spark):
    df = spark.createDataFrame([(None, f"text {i}", "a") for i in range(1000)], "doc_id long, text string, source string").withColumn("Copy", F.lit(0))
    copies = Counter(r.text for r in mixing.mix_sources(df, {"a": 1}, total=2000).collect())
    assert 1800 < sum(copies.values()) < 2200 and len(set(copies.values())) > 4


def test_token_files_keep_a_shuffled_order(spark, scratch):
    rng = random.Random(1)
    ids = [i % 50 for i in range(200)]
    rng.shuffle(ids)
    df = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(spark, df, tokenizer_file("word_bpe_49k.json").decode(), f"{scratch}/tokens", keep_order=True)
    assert [r.doc_id for r in token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()] == ids
