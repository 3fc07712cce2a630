"""Corpus operators against brute-force versions, on small rows built here.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.llm import (decontamination, language, language_scores, mixing, near_duplicates, page_text,
                           personal_data, quality, repeated_passages, token_files)
from reelspark.llm.common import hashed_sample
from reelspark.llm.word_pieces import WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"
WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ter", "san") for b in ("n", "ra", "tel", "vo", "shi", "dor", "ke")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), prose(2, 120), prose(3, 80) + " " + base[:400], None, "", " \n\t ", "one two",
             "Écrit à a.b@mail.example.org ou +1 (555) 010-9999, 10.0.0.255, 4111 1111 1111 1111 fin 999.1.1.1",
             "x" * 5000, prose(4, 20000), "word " * 200, "menu | home | login\n" * 30]
    return [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "clash", "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_quality_counts(docs, rows):
    found = by_id(quality.quality_report(docs))
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    assert found[0]["kept"] and not found[5]["kept"] and not found[13]["kept"]
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i in found if found[i]["kept"]}


def test_failed_lines_are_taken_out(spark):
    good = prose(30, 60) + "\n\n  " + prose(31, 20) + "\t\n"
    text = "Home | News | Log in\n" + good + "Accept all cookies\n"
    frame = spark.createDataFrame([(1, text, "a"), (2, good, "b"), (3, None, "c")], "doc_id long, text string, kept string")
    assert [tuple(r) for r in quality.keep_good_documents(frame).orderBy("doc_id").collect()] == [(1, good, "a"), (2, good, "b")]
    assert {i: r["clean_text"] for i, r in by_id(quality.quality_report(frame)).items()} == {1: good, 2: good, 3: None}


def test_mix_meets_targets_and_repeats(docs):
    first, again = by_id(mixing.mix_counts(docs)), by_id(mixing.mix_counts(docs.repartition(5)))
    assert first == again
    assert all(r["taken"] <= 2 * r["size"] for r in first.values())
    total = sum(r["size"] for r in first.values())
    assert sum(r["taken"] for r in first.values()) == pytest.approx(1.5 * total, rel=0.02)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in first.values())


def test_token_files_round_trip(docs, rows):
    from tokenizers import Tokenizer
    plain, found, start = Tokenizer.from_file(tokenizer_file()), by_id(token_files.tokenized(docs)), 0
    for doc_id, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        r = found[doc_id]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(0).integers(0, 1 << 20, 3000).astype(np.uint32)
    ids[::3] %= 200
    block = dict(zip(("chunks", "goes_on", "ranks"), token_files.encode_levels(ids)))
    assert (token_files.decode_levels(block["chunks"], block["goes_on"]) == ids).all()
    assert [token_files.token_at(block, i) for i in range(len(ids))] == ids.tolist()


def test_repeated_passages(docs, rows):
    found, seen = by_id(repeated_passages.without_repeats(docs)), set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, passage in enumerate(own):
            if passage in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(own)
        r = found[doc_id]
        assert (r["n_bytes"], r["n_removed"]) == (len(data), sum(gone))
        assert r["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
        assert bytes(r["kept"]) == bytes(c for c, g in zip(data, gone) if not g)


def test_line_repeated_within_copies_is_removed_everywhere(spark):
    """The copies are long enough to be handled apart from each other."""
    line = prose(20, 40)[:119] + "\n"
    text = line * 100 + prose(21, 120_000)
    assert len(text) > repeated_passages.SLICE
    copies = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    found = by_id(repeated_passages.without_repeats(copies))
    assert [(found[i]["n_removed"], found[i]["n_spans"]) for i in range(3)] == [(0, 0), (len(text), 1), (len(text), 1)]


def test_touching_ranges_of_a_document_become_one():
    """Ranges of other documents stay apart, however close their positions are."""
    rows = [(2, 60, 110), (1, 50, 120), (2, 0, 55), (1, 0, 90), (1, 120, 170), (2, 110, 160), (3, 10, 200), (3, 20, 80), (3, 190, 240)]
    united = repeated_passages._united(*np.array(rows).T)
    assert list(zip(*map(np.ndarray.tolist, united))) == [(1, 0, 170), (2, 0, 55), (2, 60, 160), (3, 10, 240)]
    assert [len(part) for part in repeated_passages._united(*np.empty((3, 0), np.int64))] == [0, 0, 0]


def groups_of(rows: list[tuple]) -> dict:
    """The smallest id that each text reaches over pairs of at least 75% common shingles."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("paired,block", [(16, 2048), (2, 40), (0, 2048)])
def test_many_roughly_similar_texts(spark, monkeypatch, paired, block):
    """Copies of one text with more and more words changed: some linked, some only through others, some not."""
    monkeypatch.setattr(near_duplicates, "PAIRED", paired)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, words, rows = random.Random(8), prose(20, 150).split(), []
    for i in range(240):
        copy = list(words)
        for at in rng.sample(range(150), rng.randrange(0, 14)):
            copy[at] = f"changed{rng.randrange(10 ** 9)}"
        rows.append((500 - i, " ".join(copy)))
    found = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    expected = groups_of(rows)
    assert len(set(expected.values())) > 10
    assert {i: r["component_id"] for i, r in found.items()} == expected


def test_mix_comes_near_its_targets(spark):
    """Sources of very different sizes, with repeated and empty texts."""
    rows = [(i, prose(i, 90), "abc"[min(2, i % 7)]) for i in range(600)] + [(600 + i, " ", None) for i in range(5)]
    found = mixing.mix_counts(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas().sort_values("doc_id")
    assert (found["taken"] <= 2 * found["size"]).all() and len(found) == len(rows)
    found["source"] = [source or "" for _, _, source in sorted(rows)]
    by_source = found.groupby("source").agg({"target": "first", "taken": "sum"})
    assert abs(by_source["target"].sum() / found["size"].sum() - 1.5) < 1e-6
    assert (abs(by_source["taken"] - by_source["target"]) <= 2 * mixing.BLOCK_WORDS).all()


def test_near_duplicates(docs):
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert [found[i]["component_id"] for i in (0, 1, 2, 3)] == [0, 0, 0, 3]
    assert all(found[i]["component_id"] == i and found[i]["n_shingles"] == 0 for i in (5, 6, 7))
    assert found[8]["n_shingles"] == 1
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    repeated = near_duplicates.without_near_duplicates(docs.union(docs.filter("doc_id in (0, 3)")))
    assert sorted(r["doc_id"] for r in repeated.collect()) == sorted(r["doc_id"] for r in kept.collect())


def test_benchmark_passages(spark, docs):
    item = prose(50, 30)
    changed = item.split()
    changed[4] = changed[17] = "other"
    extra = spark.createDataFrame([(100, prose(51, 60) + " " + " ".join(changed).upper() + " end", None, None, "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_passages(docs.union(extra), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["at"]) for r in found] == [(100, 7, 60)]
    left = decontamination.without_contaminated(docs.union(extra), benchmark)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_parts_of_benchmark_items(spark):
    item, short = prose(60, 60).split(), prose(61, 16).split()
    texts = [item[10:50], item[:30] + ["added"] + item[30:], item[:30] + item[31:], short[:8] + ["added"] + short[8:],
             item[20:30], []]
    around = [" ".join([prose(70 + i, 50), *t, prose(80 + i, 50)]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*enumerate(around), (6, " ".join(item[20:]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["at"] for r in decontamination.find_passages(frame, benchmark).collect()}
    assert found.keys() == {(0, 1), (1, 1), (2, 1), (3, 2), (6, 1)}
    assert (found[0, 1], found[6, 1]) == (40, -20)


def test_personal_data(docs, rows):
    r = by_id(personal_data.find_personal_data(docs))
    text = rows[9][1]
    wanted = [("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
              ("phone", "+1 (555) 010-9999")]
    spans = ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in wanted)
    assert r[9]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert r[5]["spans"] == "" and r[5]["n_email"] == 0


def test_identifiers_are_found_by_the_company_they_keep(spark):
    """Made-up accounts: "pat-7x" only ever follows words that no fixed pattern's match follows."""
    handles = [f"user{k}-x" for k in range(12)]
    texts = [f"please write to m{k}@mail.example.org today" for k in range(150)]
    texts += [f"please write to {h} today" for h in handles] + [f"the login name {h} works" for h in handles]
    texts += ["the login name pat-7x works", "about room 1234 we know nothing"] * 2
    r = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert r[150]["spans"] == "email:16:23"
    assert r[174]["spans"] == r[176]["spans"] == "email:15:21"
    assert r[175]["spans"] == "" and r[174]["n_email"] == 0


def test_text_with_very_many_identifiers(spark):
    """Made-up addresses, 60,000 of them in one text."""
    text = "".join(f"write to m{k}@x.org " for k in range(60_000))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    spans = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(r"m[0-9]+@x[.]org", text))
    assert row["n_email"] == 60_000 and row["spans"] == spans


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"aa": "abcdei", "bb": "ouvwxyz"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(30)), k)
            for i, k in enumerate(["aa", "bb"] * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(frame.filter("doc_id < 80"))
    found = by_id(language.predict_languages(frame.filter("doc_id >= 80"), model))
    assert sum(found[i]["lang_pred"] == k for i, _, k in rows if i >= 80) >= 38
    odd = spark.createDataFrame([(1, None), (2, "12 34 !")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.predict_languages(odd, model).collect()} == {"und"}


def test_page_text():
    menu, body = "<nav><a href='/'>Home</a> <a>News</a></nav>", "<article><h1>A&amp;B</h1><p>One  two.<p>Three.</article>"
    pages = [f"<html><head><title>t</title></head><body>{menu}{body}<div class='comments'>Nice {k}</div></body>"
             for k in range(40)]
    weights = page_text.fit_labeller(pages)
    assert page_text.label_pages([pages[0], None, ""], weights) == ["A&B\nOne two.\nThree.", "", ""]


def attention_model():
    counts = np.ones(language_scores.VOCABULARY, np.int64)
    classes = np.arange(language_scores.VOCABULARY) % language_scores.CLASSES
    return (language_scores.AttentionModel(language_scores.input_rows(counts)), classes,
            language_scores.within_classes(counts, classes))


def test_scores_match_each_token_alone():
    """Scoring in batches equals scoring every token in a window of its own."""
    encoder = WordEncoder(tokenizer_file())
    texts = [prose(9, 60), None, prose(10, 3)]
    model, classes, within = attention_model()
    ids, starts = language_scores._pieces(encoder, texts)
    found = language_scores.attention_scores(model, classes, within, ids, starts)
    half, vectors = language_scores.WINDOW // 2, model.embedded()
    for k, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        own = np.concatenate(([language_scores.END_PIECE], ids[a:b]))
        total = within[ids[a:b]].sum()
        for i in range(b - a):
            begin, size = max(0, i // half - 1) * half, half if i < half else 2 * half
            inputs, targets = (np.resize(own[c:c + size], size) for c in (begin, begin + 1))
            total += model.log_probabilities(vectors[inputs][None], classes[targets][None])[0, i - begin]
        assert found[k] == pytest.approx(total / np.log(10), rel=1e-4)


def test_gradients_match_small_changes():
    model, classes, _ = attention_model()
    rng = np.random.default_rng(1)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    ids = rng.integers(0, 3000, (2, language_scores.WINDOW))
    targets = classes[rng.integers(0, 3000, ids.shape)]
    loss = lambda: -model.log_probabilities(model.embedded()[ids], targets).mean()
    for name, g in model.gradients(ids, targets).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        model.w[name][at] += 1e-4
        more = loss()
        model.w[name][at] -= 2e-4
        assert g[at] == pytest.approx((more - loss()) / 2e-4, rel=1e-2), name
        model.w[name][at] += 1e-4


def test_base_scores_and_learning(spark):
    rows = [(k, prose(k, 40)) for k in range(60)] + [(60, None), (61, "Unseen unseen x1"), (61, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_scores.score_documents(frame, F.col("doc_id") >= 50).collect()
    tokens = lambda text: [*re.findall(r"[^ \t-\r]+", (text or "").lower()), None]
    counts = collections.Counter(w for k, text in rows if k < 50 for w in tokens(text))
    total = sum(counts.values())
    log = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    wanted = sorted((k, len(tokens(t)), sum(w in counts for w in tokens(t)), sum(map(log, tokens(t)))) for k, t in rows)
    got = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in found)
    assert [g[:3] for g in got] == [w[:3] for w in wanted]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in wanted])
    assert {r["train_tokens"] for r in found} == {total} and all(r["score"] < 0 for r in found)


@pytest.mark.parametrize("job", [
    quality.quality_report, mixing.mix_counts, mixing.mixed_documents, token_files.tokenized,
    repeated_passages.without_repeats, near_duplicates.near_duplicate_groups, personal_data.find_personal_data])
def test_empty_table(job, empty):
    assert job(empty).count() == 0


def test_hashed_sample_is_the_rows_with_the_smallest_hashes(spark):
    rows = [(i % 50 if i % 7 else None, f"text {i}") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    every = frame.select("text", F.xxhash64("doc_id").alias("h")).orderBy("h", "text").collect()
    found = hashed_sample(frame, "doc_id", "text", 30).collect()
    assert [r["text"] for r in found] == [r["text"] for r in every[:30]]
    assert hashed_sample(frame, "doc_id", "text", 1000).count() == 200
    assert hashed_sample(frame.filter("false"), "doc_id", "text", 30).isEmpty()
