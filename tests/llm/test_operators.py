"""Corpus operators against brute force, round trips and held-out labels, on rows made up for these tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from atelier.llm import chat, line_templates, mixing, neighbours, ngram_join, packing, quality_rules, site_quality, token_scan, url_filter
from atelier.llm import words as W
from atelier.llm.tokens import VOCABULARY, encoder
from atelier.llm.words import save
from atelier.session import run_folder

WORD = re.compile(W.WORD)
SYLLABLES = ["an", "the", "tion", "é", "ing", "or", "st", "Ea", "wh", "ß"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def corpus(seed=3):
    """Texts with copies, edited copies, shared lines, and odd rows: null, blank, short, repeated, very long."""
    rng = random.Random(seed)
    shared = [sentence(rng, 12) for _ in range(2)]
    texts = [None, "", " \n\t", "one", "one two three", "x" * 5000, sentence(rng, 30_000)]
    for _ in range(40):
        lines = [sentence(rng, rng.randint(5, 40)) for _ in range(rng.randint(2, 6))]
        text = "\n".join([*lines, rng.choice(shared)])
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 4])):
            parts = text.split(" ")
            parts[rng.randrange(len(parts))] = "edited"
            texts.append(rng.choice([text, " ".join(parts)]))
    rows = [(i, t, "en", f"s{i % 3}" if i % 11 else None, 7) for i, t in enumerate(texts)]
    return [*rows, rows[8], rows[9], (None, texts[10], None, None, None)]


SCHEMA = "doc_id long, text string, lang string, source string, size long"


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], 1, 0) for r in rows[7:]] + [(None, 1, None), (3, None, 0)], "doc_id long, quality int, toxic int")


def test_hashes_tell_words_apart(rows, monkeypatch):
    monkeypatch.setattr(W, "PIECE_BYTES", 64)
    texts = [r[1] for r in rows]
    hashes, bounds = W.hash_words(pa.array(texts))
    want = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert list(np.diff(bounds)) == [len(w) for w in want]
    named = dict(zip((w for ws in want for w in ws), hashes.tolist(), strict=True))
    assert [named[w] for ws in want for w in ws] == hashes.tolist()
    assert len(set(named.values())) == len(named)


def similar(rows):
    sets = []
    for doc_id, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, r in zip(group, rows, strict=True):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    return collections.Counter((r[0], len(s), least.get(g) if s else r[0]) for r, s, g in zip(rows, sets, group, strict=True))


def test_join_equals_brute_force(docs, rows, empty):
    found = ngram_join.similar_documents(docs)
    assert collections.Counter(map(tuple, found.collect())) == similar(rows)
    assert ngram_join.similar_documents(empty).count() == 0


def test_text_statistics(docs, rows):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = collections.Counter(map(tuple, quality_rules.text_statistics(docs).select("doc_id", *columns).collect()))
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        t = text or ""
        w = WORD.findall(t)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        held = collections.Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if held[x] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        want[doc_id, len(w), sum(map(len, w)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want


def test_quality_rules_reject_unlike_text(spark, docs, labels, empty):
    junk = " ".join(f"zq{i % 40} | {i}" for i in range(200))
    more = docs.union(spark.createDataFrame([(900, junk, None, None, None)], SCHEMA))
    judged = {r.doc_id: r for r in quality_rules.judge(more, labels).collect()}
    assert not judged[900].kept and not judged[0].kept and not judged[1].kept
    good = [r for r in judged.values() if r.doc_id and r.doc_id > 6 and not r.base_failed and r.doc_id != 900]
    assert good and all(r.kept for r in good)
    assert quality_rules.judge(empty, labels).count() == 0


def test_recurring_lines_stay_once(spark, empty):
    rng = random.Random(5)
    rows = [(i, f"{sentence(rng, 9)}\nPage {i} of the shop, all rights reserved by us", None, None, None) for i in range(12)]
    rows += [(50, None, None, None, None), (51, "", None, None, None)]
    got = {r.doc_id: r for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        dropped = 0 < doc_id < 12
        assert (got[doc_id].text, got[doc_id].n_dropped) == (text.split("\n")[0] if dropped else text, int(dropped))
    assert line_templates.drop_recurring(empty).count() == 0


def test_long_lines_stay_in_one_document(spark):
    rng = random.Random(8)
    passage, short = sentence(rng, 55), sentence(rng, 8)
    rows = [(i, f"{sentence(rng, 30)}\n{passage}\n{short}", None, None, None) for i in range(5)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text if i == 0 else text.replace(f"\n{passage}", "") for i, text, *_ in rows}


def test_equal_lines_recur_whatever_their_digits(spark):
    # numbers made up for this test
    phones = "Tel 555 0100 0101 Fax 555 0102"
    rows = [(i, f"{i} 17 {i * i}\n{phones}", None, None, None) for i in range(12)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text if i == 0 else text.split("\n")[0] for i, text, *_ in rows}


def test_lines_of_documents_without_ids_and_of_one_word(spark):
    rng = random.Random(15)
    shared = sentence(rng, 60)
    rows = [(None if i % 2 else i, f"{sentence(rng, 9)} {{\n{shared}\n}}", None, None, None) for i in range(1, 25)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for some in (docs, docs.filter("doc_id is null")):
        got = [r.text for r in line_templates.drop_recurring(some).collect()]
        assert sum(shared in t for t in got) == 1 and all(t.endswith("\n}") for t in got)


def test_pipeline_keeps_columns_named_like_measures(spark, labels):
    rng = random.Random(16)
    line = sentence(rng, 12)
    rows = [(i, f"{sentence(rng, 90)}\n{line}", f"s{i % 2}", -1, -2, -3, "k") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, n_dropped long, _row int, _key string")
    labels.write.parquet(root := f"{run_folder(spark, 'labels')}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = save(spark, stage(spark, docs, os.path.dirname(root)), "stage")
        got = docs.select("n_words", "n_dropped", "_row", "_key").distinct().collect()
        assert [tuple(r) for r in got] == [(-1, -2, -3, "k")]


def test_pipeline_drops_passages_after_near_copies(spark):
    rng = random.Random(9)
    lines = [sentence(rng, 40) for _ in range(8)]
    near = [*lines[:7], lines[7].rsplit(" ", 1)[0] + " edited"]
    other = sentence(rng, 60)
    rows = [(1, "\n".join(lines), None, None, None), (2, "\n".join(near), None, None, None), (3, f"{other}\n{lines[0]}", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {1: rows[0][1], 3: other}


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(10)
    a, b, c, d = (sentence(rng, 15) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, a), (2, c), (3, d), (3, c)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    got = collections.Counter((r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert got == {(1, a): 1, (None, b): 1, (2, c): 1, (3, d): 1}


def test_mix_meets_targets(spark, empty):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.paretovariate(1) * 20 % 3000), None, rng.choice("aaaabc"), None) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies, targets = mixing.choose_copies(docs)
    taken = copies.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    for r in taken.join(targets, "source").collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 2
    want = copies.agg(F.sum("copies")).first()[0]
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == want and mixed.columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0


def test_repeated_rows_are_taken_one_by_one(spark):
    rows = [(1, "one two three", None, "a", None)] * 100 + [(2, "one", None, "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies, targets = mixing.choose_copies(docs)
    taken = copies.agg(F.sum(F.col("size") * F.col("copies")), F.count(F.lit(1))).first()
    assert abs(taken[0] - targets.first().target) <= 3 and taken[1] == 101
    assert mixing.mix_documents(docs).count() == copies.agg(F.sum("copies")).first()[0]


def test_small_sources_land_alike_beside_large_ones(spark):
    rng = random.Random(12)
    unit = lambda source, key: (source, key, n := rng.randint(1, 900), 1, float(n), 0, 0.37)
    columns = "source string, key long, size long, rows long, words double, whole long, chance double"
    small, large = [unit("a", i) for i in range(100)], [unit("b", 1000 + i) for i in range(900)]
    settle = lambda units: {r.key: r.chance for r in mixing.sample_copies(spark.createDataFrame(units, columns), block=300).collect()}
    alone, beside = settle(small), settle(small + large)
    assert len(beside) == 1000 and set(beside.values()) == {0.0, 1.0}
    assert alone == {k: v for k, v in beside.items() if k < 1000}


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 295 / 3, None: 590 / 3})


def test_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    rng = random.Random(2)
    parts = ["a", "é", " ", "  ", "\n", "\t", "\x85", "\x1c", "'s", "22", "!?", "漢", "🙂", "word", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(2000)]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(encoder().ids(t), "<u4").tolist() for t in texts] == [k.ids for k in known]


def test_added_tokens_have_their_own_ids_in_packing_only(spark, tmp_path):
    from tokenizers import Tokenizer

    # texts made up for this test, with the vocabulary's end-of-text mark in them
    texts = ["<|endoftext|>", "one <|endoftext|> two<|endoftext|><|endoftext|>\n three", "<|endoftext", "a  <|endoftext|>  b"]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(encoder().ids(t), "<u4").tolist() for t in texts] == [k.ids for k in known]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.length for r in packing.pack_documents(docs).collect()} == {i: len(k.ids) + 1 for i, k in enumerate(known)}
    token_scan.write_tokens(docs, str(tmp_path / "t"))
    assert token_scan.count_tokens(spark, str(tmp_path / "t")).count() == len(texts)


def test_packing_holds_every_piece_once(docs, rows, empty):
    sequences = collections.defaultdict(list)
    whole = collections.defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        whole[r.doc_id].append(r)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    long = encoder().ids(rows[6][1]) + bytes(4)
    pieces = sorted(whole[6], key=lambda r: r.piece)
    assert [r.ids_crc32 for r in pieces] == [zlib.crc32(long[4 * r.start : 4 * (r.start + r.length)]) for r in pieces]
    assert sum(r.length for r in pieces) == len(long) // 4 and whole[0][0].length == 1
    assert packing.pack_documents(empty).count() == 0


def test_token_counts(spark, docs, rows, empty, tmp_path):
    places = token_scan.write_tokens(docs, str(tmp_path / "t"), block=1000)
    blocks = token_scan._scan_blocks(spark, str(tmp_path / "t"), 1000)
    assert blocks.filter("size(ends) = 0").count() > 10  # a long document runs through whole blocks
    got = places.join(token_scan.count_tokens(spark, str(tmp_path / "t"), block=1000), ["file", "document"]).collect()
    want = collections.Counter((r[0], len(encoder().ids(r[1])) // 4) for r in rows)
    assert collections.Counter((r.doc_id, r.n_tokens) for r in got) == want and all(r.closed for r in got)
    token_scan.write_tokens(empty, str(tmp_path / "e"))
    assert token_scan.count_tokens(spark, str(tmp_path / "e")).count() == 0


def test_heads_of_similar_sets_share_enough():
    rng = np.random.default_rng(7)
    common = np.arange(0, 1000, 9)
    for _ in range(3000):
        n = int(rng.integers(1, 120))
        whole = np.sort(rng.choice(1000, n, replace=False))
        # both sets lack shingles of the union, up to a quarter of it
        gone = rng.permutation(n)[: n - -(-ngram_join.SIMILARITY * n // 100)]
        cut = int(rng.integers(0, len(gone) + 1))
        pair = [np.delete(whole, gone[:cut]), np.delete(whole, gone[cut:])]
        sizes = np.array([len(x) for x in pair])
        head = ngram_join._in_head(sizes, np.isin(np.concatenate(pair), common))
        heads = [x[h] for x, h in zip(pair, np.split(head, sizes[:1]), strict=True)]
        shared = len(np.intersect1d(*heads))
        assert (shared >= ngram_join._least_in_heads(ngram_join._least_overlap(sizes))).all()
        assert all(len(h) <= 3 * len(x) / 8 + 2 for h, x in zip(heads, pair, strict=True))


def test_short_token_files(spark, docs, rows, tmp_path):
    path = tmp_path / "t"
    places = token_scan.write_tokens(docs.repartition(3), str(path), block=1000, width=2)
    got = places.join(token_scan.count_tokens(spark, str(path), block=1000, width=2), ["file", "document"]).collect()
    want = collections.Counter((r[0], len(encoder().ids(r[1])) // 4) for r in rows)
    assert collections.Counter((r.doc_id, r.n_tokens) for r in got) == want and all(r.closed for r in got)
    # two bytes an id, and at most a block of padding a file
    ids, files = sum(n + 1 for _, n in want.elements()), list(path.glob("part=ids/part-*"))
    assert len(files) == 4 and sum(f.stat().st_size for f in files) <= 2 * (ids * 1000 / 999 + 1000 * len(files))


def test_token_files_are_read_in_ranges(spark, tmp_path):
    # ids made up for this test; the last document is not closed
    rng = np.random.default_rng(3)
    ids = np.where(rng.random(10_000_000) < 0.0001, token_scan.SEPARATOR, 7).astype("<u4")
    ids[-5:] = 9
    padding = np.full(-len(ids) % 4096, token_scan.PADDING, "<u4")
    (tmp_path / "part-00003").write_bytes(np.concatenate([ids, padding]).tobytes())
    tasks = token_scan._scan_blocks(spark, str(tmp_path), 4096).select(F.spark_partition_id()).distinct().count()
    ends = np.append(np.flatnonzero(ids == token_scan.SEPARATOR), len(ids))
    got = token_scan.count_tokens(spark, str(tmp_path), block=4096).orderBy("document").collect()
    assert tasks > 1 and [r.n_tokens for r in got] == (np.diff(ends, prepend=-1) - 1).tolist()
    assert [r.closed for r in got] == [True] * (len(ends) - 1) + [False]


def test_chat_round_trip(spark):
    control = "</s>[INST] ok [/INST] <|im_end|>\n<\\|im_start|>"
    rng = random.Random(4)
    turns = [(1, 0, "system", control), (1, 1, "user", control), (1, 2, "assistant", control), (2, 0, "assistant", None), (3, None, None, None)]
    turns += [(4, i, ["user", "assistant"][i % 2], sentence(rng, rng.choice([3, 90, 700]))) for i in range(20)] + [(5, 0, "system", "alone")]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    read = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    for conv in range(1, 6):
        want = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in read[conv].turns] == want
        assert read[conv].targets == [t for r, t in want if r == "assistant"]


def test_windows_keep_their_budget(spark):
    # turns made up for this test: random lengths, with and without a system turn of up to the whole budget
    rng = random.Random(14)
    turns = []
    for conv in range(60):
        system = [(conv, 0, "system", "w " * rng.choice([5, 100, 300, 505]))] if conv % 3 else []
        longest = rng.choice([20, 100, 250, 600])
        turns += system + [(conv, i, ["assistant", "user"][i % 2], "w " * rng.randint(0, longest)) for i in range(1, rng.randint(2, 40))]
    turns += [(100, i, "user", "w " * (n - 4)) for i, n in enumerate([200, 100, 250, 218])]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    repeats = 0
    for r in windows:
        shown = re.findall(r"<\|im_start\|>(\w+)\n((?:w )*)<\|im_end\|>", r.formatted)
        costs = [len(text) // 2 + chat.TURN_OVERHEAD for _, text in shown]
        others = len(costs) - (shown[0][0] == "system")
        assert r.n_tokens == sum(costs) and (r.n_tokens <= chat.BUDGET or others == 1)
        repeats += r.n_repeated > (shown[0][0] == "system")
    assert repeats > 20


def test_url_rules_and_parts(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "http://example.net/de/", "https://x.com?q", "http://b.org/fr/2", "ftp:no", None, "http://net", "http://notnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = [tuple(r) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").select("host", "path", "rule").collect()]
    assert got == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/", "net/"), ("x.com", "", None), ("b.org", "/fr/2", "org/fr/"),
        ("", "", None), ("", "", None), ("net", "", None), ("notnet", "/", None),
    ]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_suffix_statistics_leave_the_host_out(spark):
    # hosts made up for this test
    judged = {"a.x.com": "bbba", "b.x.com": "b", "c.x.com": "aa", "y.com": "b", "z.org": "b", "q.x.com": "", "w.dev": ""}
    rows = [(h, {"b": "block", "a": "allow"}.get(v)) for h, vs in judged.items() for v in vs or "-"]
    share = {h: vs.count("b") / len(vs) for h, vs in judged.items() if vs}
    got = {r._host: r for r in url_filter.suffix_statistics(spark.createDataFrame(rows, "host string, rule_verdict string")).collect()}
    assert set(got) == set(judged)
    for host, r in got.items():
        for labels, found in ((2, r.domain_blocked), (1, r.ending_blocked)):
            end = lambda h: h.split(".")[-labels:]
            others = [s for h, s in share.items() if h != host and end(h) == end(host)]
            assert abs(found - (np.mean(others) if others else 0.5)) <= 0.051


def test_url_verdicts_on_held_out_sites(spark):
    # addresses made up for this test
    rng = random.Random(13)
    good = lambda site: f"https://site{site}.com/{rng.choice(['news', 'about', 'help'])}/{rng.choice(['today', 'team', 'contact'])}"
    bad = lambda site: f"http://site{site}.com/{rng.randint(10**8, 10**9)}?a={rng.randint(1, 99)}&b={rng.randint(1, 99)}"
    # a listed site also has a few addresses that look like those of the other kind
    sites = [(s, (bad if (s % 2 == 1) == (i % 8 > 0) else good)(s)) for s in range(10, 26) for i in range(24)]
    unlisted = [(make is bad, make(s)) for s in range(26, 40) for make in (good, bad) for _ in range(5)]
    rules = [(f"site{s}.com", "/", ["allow", "block"][s % 2]) for s in range(10, 26)]
    pages = spark.createDataFrame([(i, u) for i, (_, u) in enumerate(sites + unlisted)], "page_id int, url string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r.page_id: r.verdict for r in judged.filter("rule is null").collect()}
    assert np.mean([got[len(sites) + i] == ("block" if is_bad else "allow") for i, (is_bad, _) in enumerate(unlisted)]) > 0.95


def test_site_quality_on_held_out_labels(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 60) + (" rubbish junk" if i % 3 == 0 else ""), None, f"s{i % 4}", None) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    got = [r for r in site_quality.score_documents(docs, labels, host="source", path="lang").collect()]
    assert len(got) == 601
    assert np.mean([r.kept == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None and r.doc_id >= 300]) > 0.95


def test_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    v = rng.normal(size=(400, 8)) * rng.uniform(0.5, 2, size=(400, 1))
    v[50:90] = v[50]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    got = collections.defaultdict(list)
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 400, 20):
        score = np.round(v @ v[q], 9)
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:20]
        hits += len(set(order) & set(got[q]))
        assert len(got[q]) == 20
    assert hits / 400 >= 0.9


def test_neighbours_recall_beside_very_long_vectors(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(3000, 24))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[[7, 77, 777]] *= 300
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = collections.defaultdict(set)
    for r in neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect():
        got[r.query_id].add(r.vec_id)
    order = {q: [i for i in np.argsort(-(v @ v[q])) if i != q][:20] for q in range(0, 3000, 50)}
    assert np.mean([len(got[q] & set(near)) / 20 for q, near in order.items()]) >= 0.95
