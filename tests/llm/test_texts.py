"""Text operators against brute force on small invented rows, odd ones included."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from skyframes.llm import benchmark_leaks, bpe, quality_rules, repeated_passages, secrets, similar_sets
from tests.llm.rows import OTHER, PROSE, TEXTS, table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counted(rows):
    return Counter(map(tuple, rows))


def test_quality_measures(spark):
    def measures(text):
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        inside = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))

    got = quality_rules.judge(table(spark)).select("key", "quality.n_words", "quality.word_chars", "quality.n_symbols",
                                                   "quality.n_dup_lines", "quality.n_repeat_words").collect()
    assert counted(got) == Counter((k, *measures(t)) for k, t in TEXTS)


def test_quality_verdicts(spark):
    rows = [(1, PROSE), (2, "too short"), (3, "menu | " * 40), (4, None), (5, "same five words again here " * 9)]
    kept = quality_rules.judge(table(spark, rows)).where("quality.kept").collect()
    assert [r["key"] for r in kept] == [1]
    docs = table(spark, rows).withColumnRenamed("token", "quality")
    assert quality_rules.keep_good(spark, docs, "").columns == docs.columns


def test_stop_words_count_in_any_case_and_next_to_punctuation(spark):
    rows = [(1, "At noon, (the) boats: «Pas» den, FÜR... -- theatre at"), (2, PROSE.upper())]
    got = {r["key"]: r["quality"] for r in quality_rules.judge(table(spark, rows)).collect()}
    assert got[1]["n_stop_words"] == 6
    assert got[2]["kept"]


def similar(rows):
    """Key, number of shingles and smallest linked key of each text, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    smallest = defaultdict(list)
    for c, (key, _) in zip(component, rows):
        smallest[c].append(key)
    return Counter((k, len(s), min((x for x in smallest[c] if x is not None), default=None))
                   for (k, _), s, c in zip(rows, sets, component))


def test_similar_documents(spark):
    rows = TEXTS + [(100 + i, PROSE.replace("the", f"the{i}", 1)) for i in range(30)]
    assert counted(similar_sets.similar_documents(table(spark, rows)).collect()) == similar(rows)


def test_short_similar_documents(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(8 + i % 8)) for i in range(300)]
    rows = [(2 * i + more, text + " more" * more) for i, text in enumerate(texts) for more in (0, 1)]
    assert counted(similar_sets.similar_documents(table(spark, rows)).collect()) == similar(rows)


def test_one_of_each_is_kept_whatever_the_ids(spark):
    third = "Three gulls sat on the roof of the boat house until noon."
    single = {(1, PROSE): 1, (None, OTHER): 1, (4, third): 1, (None, "a text that resembles no other"): 1, (3, None): 2, (None, ""): 2}
    rows = [*Counter(single).elements(), (1, PROSE), (2, PROSE + " More"), (None, OTHER), (None, third), (5, third)]
    docs = table(spark, rows).withColumnsRenamed({"key": "doc_id", "token": "row"})
    got = similar_sets.keep_one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert counted(got.select("doc_id", "text").collect()) == single


@pytest.mark.parametrize("batches", [1, 4, 6])
def test_repeated_passages(spark, batches):
    last = repeated_passages.LAST
    rows = [(last if k is None else k, (t or "").encode()) for k, t in TEXTS]
    first = {}
    for key, raw in rows:
        for i in range(len(raw) - 99):
            first[raw[i:i + 100]] = min(first.get(raw[i:i + 100], (key, i)), (key, i))
    want = Counter()
    for (key, _), (order, raw) in zip(TEXTS, rows):
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 99):
            if first[raw[i:i + 100]] < (order, i):
                gone[i:i + 100] = True
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone[:-1]])
        want[key, kept, len(raw), len(raw) - len(kept), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())] += 1
    got = repeated_passages.remove_repeats(table(spark), batches).collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in got) == want


def test_a_shared_phrase_needs_no_row_for_each_window(spark):
    """A phrase in many different surroundings: none of the windows around it repeats."""
    draw = np.random.default_rng(2)
    noise = lambda: "".join(map(chr, draw.integers(97, 123, 120)))
    phrase = "a phrase of fifty letters that stands in every text"
    docs = spark.createDataFrame([(i, 0, noise() + phrase + noise()) for i in range(40)], "doc long, twin int, text string")
    marked = repeated_passages.mark_repeats(repeated_passages.suffix_array(docs), "suffix", "cover").where("shared")
    assert marked.agg({"windows": "sum"}).first()[0] > 40
    groups = repeated_passages._window_groups(docs, marked.select("doc", "twin", "start", "windows", "suffix"))
    assert groups.agg({"windows": "sum"}).first()[0] == marked.agg({"windows": "sum"}).first()[0]
    assert repeated_passages.mark_repeats(groups, "core", "cover").where("known or shared").count() == 0


def test_repeats_across_arrow_batches(spark):
    """Keys whose rows fill many batches of a scan, with ties, and a first key that several second keys share."""
    rng = np.random.default_rng(5)
    rows = sorted({(int(a), int(b), int(d), 0, int(p), 1, False) for a, b, d, p in zip(
        rng.integers(0, 9, 300) ** 2 % 7, rng.integers(0, 3, 300) // 2, rng.integers(0, 40, 300), rng.integers(0, 4, 300))})
    rows += [(100, 5, 1, twin, 0, 1, False) for twin in range(7)] + [(200, 1, 1, 0, 0, 1, False)]
    first = {}
    for a, b, doc, _, start, *_ in rows:
        first[a, b] = min(first.get((a, b), (doc, start)), (doc, start))
    fresh = Counter(r[0] for r in rows if first[r[:2]] == (r[2], r[4]))
    want = Counter((*r[:6], first[r[:2]] != (r[2], r[4]), first[r[:2]] == (r[2], r[4]) and fresh[r[0]] > 1) for r in rows)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        repeated_passages.ship_package(spark)
        got = repeated_passages.mark_repeats(spark.createDataFrame(rows, repeated_passages.SUFFIX), "suffix", "cover").collect()
    finally:
        spark.conf.set(setting, before)
    assert counted(got) == want


def test_benchmark_passages(spark):
    changed = PROSE.replace("rotors", "motors").upper()
    docs = table(spark, [(1, "Before. " + PROSE + " After."), (2, changed), (3, PROSE[:90]), (4, OTHER), (5, None), (6, "")])
    benchmark = spark.createDataFrame([(7, PROSE), (8, "short"), (9, None), (7, PROSE)], "item_id long, text string")
    assert counted(benchmark_leaks.find(docs, benchmark).collect()) == Counter({(1, 7, 0): 1, (2, 7, 1): 1})
    assert benchmark_leaks.find(docs, benchmark.limit(0)).count() == 0


def test_tokens_match_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    want = Counter()
    for key, text in TEXTS:
        ids = known.encode(text or "", add_special_tokens=False).ids
        want[key, tuple(ids), known.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r[0], tuple(r[1]), r[2]) for r in bpe.encode(table(spark), path).collect()) == want


def test_special_tokens_in_any_case_match_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, bpe_ = tokenizers.Tokenizer.from_file(path), bpe.WordBpe(path)
    parts = ["<|endoftext|>", "<|EndOfText|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|start", "oftext|>", "\u0301", "e\u0301", " ", "Hi", "é", "\n", "'LL", "ß"]
    draw = np.random.default_rng(5)
    texts = ["".join(draw.choice(parts, draw.integers(1, 9))) for _ in range(3000)]
    for text, (ids, decoded, _) in zip(texts, bpe_.lines(texts)):
        want = known.encode(text, add_special_tokens=False).ids
        assert (ids, decoded) == (" ".join(map(str, want)), known.decode(want, skip_special_tokens=False)), text


def test_clean_documents_stay_whatever_their_ids(spark):
    rows = [(1, PROSE), (1, OTHER), (None, PROSE), (None, OTHER), (2, None), (3, ""), (None, "a clean text")]
    benchmark = spark.createDataFrame([(7, PROSE), (8, None)], "item_id long, text string")
    got = benchmark_leaks.without_leaks(table(spark, rows), benchmark)
    assert got.columns == table(spark).columns
    assert counted(got.select("key", "text").collect()) == Counter(r for r in rows if r[1] != PROSE)
    assert benchmark_leaks.without_leaks(table(spark, rows), benchmark.limit(0)).count() == len(rows)


def test_secret_patterns():
    # Made-up values, none of them a real credential.
    text = 'password: secret: abcdefgh1 API_KEY="Zz12345678" AKIA0123456789AB ' + "0f" * 16
    assert [(k, text[a:b]) for k, a, b in secrets.patterns(text)] == [
        ("assign", 'API_KEY="Zz12345678'), ("access", "AKIA0123456789AB"), ("hex", "0f" * 16)]


def test_secret_network_finds_keys_that_no_pattern_names(spark):
    draw = np.random.default_rng(1)
    key = lambda: "".join(draw.choice(list("0123456789abcdef"), 40))
    # Made-up keys and order numbers.
    rows = [(i, f"{PROSE} token = {key()} and internationalisation") for i in range(300)]
    net = secrets.train(table(spark, rows))
    odd = f"{key()[:20]}-{key()[:19]}"
    found = secrets.find(table(spark, [(1, f"see {odd} there"), (2, PROSE), (3, None)]), net).collect()
    assert {r["key"]: len(r["spans"]) for r in found} == {1: 1, 2: 0, 3: 0}
    path = "https/static/images/internationalisation/of/the/boat/house/by/the/lake/" + odd  # the key stands after 64 characters
    assert [len(r["spans"]) for r in secrets.find(table(spark, [(1, f"see {path} there")]), net).collect()] == [1]
    assert secrets.train(table(spark, [(1, None)])) is None


@pytest.mark.parametrize("run", [
    lambda d: quality_rules.judge(d), similar_sets.similar_documents, repeated_passages.remove_repeats,
    lambda d: secrets.find(d, None)])
def test_empty_tables(spark, run):
    assert run(table(spark).limit(0)).count() == 0


def test_secret_network_learns_from_every_run(spark, monkeypatch):
    draw = np.random.default_rng(2)
    some = lambda chars: "".join(draw.choice(list(chars), 40))
    # Made-up keys and words.
    rows = [(i, f"token = {some('0123456789abcdef')} and {some('aAzZ')}") for i in range(2500)]
    used = {}
    for name in ("_fit", "_threshold"):
        monkeypatch.setattr(secrets, name, lambda examples, how, name=name, step=getattr(secrets, name): (
            used.update({(name, r["label"]): r["count"] for r in examples.groupBy("label").count().collect()}) or step(examples, how)))
    monkeypatch.setattr(secrets, "PART_ROWS", 4000)  # three tasks learn
    net = secrets.train(table(spark, rows))
    assert [used["_fit", label] + used["_threshold", label] for label in (0, 1)] == [5000, 5000]
    found = secrets.find(table(spark, [(1, "see 0a1b2c3d4e5f60718293-a4b5c6d7e8f9a0b1c2d there"), (2, PROSE)]), net).collect()
    assert {r["key"]: len(r["spans"]) for r in found} == {1: 1, 2: 0}
