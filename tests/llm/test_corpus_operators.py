"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aromalytics.llm import (bpe, chat, contamination, licenses, near_duplicates, nearest, quality, repeats, secrets,
                             token_counts)

DOCS = "doc_id bigint, text string, lang string, spans string, n_chars bigint"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ka", "lo", "mi", "tu", "re", "son", "val"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def made_up_texts() -> list[str | None]:
    """Prose with near copies, exact copies, a common passage, a very long word, and texts without words."""
    rng = random.Random(5)
    base, common = words(rng, 200), " ".join(words(rng, 30))
    texts: list[str | None] = [None, "", "   \n", "one", "Two words", "x" * 3000, "é" * 60, "ab " * 400]
    for i in range(40):
        copy = list(base)
        for _ in range(i // 2):
            copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(10**6))
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 80)) + " " + common + " " + " ".join(words(rng, 20)) for _ in range(15)]
    return texts + texts[8:12] + ["one", None]


def frame(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "kept", None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w)} if 0 < len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_repeated_passages_match_every_window(spark):
    texts = made_up_texts()
    seen: dict[bytes, int] = {}
    expected = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if seen.setdefault(raw[at:at + 50], i) < i:
                gone[at:at + 50] = b"\x01" * 50
        expected[i] = (len(raw), sum(gone), len(re.findall(b"\x01+", bytes(gone))),
                       hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(frame(spark, texts)).collect()} == expected


def test_interval_scan_finds_nested_groups():
    common = [0, 5, 3, 3, 0, 4]
    assert sorted(repeats.prefix_intervals(common, 3)) == [(3, 0, 3), (4, 4, 5), (5, 0, 1)]


def test_secrets_match_plain_expressions(spark):
    texts = [None, "", "password = hunter2hunter2 and token: short", "Secret:token:abcdefghijklmnop", "é api_key='ABCdef123456+/='",
             "AKIA" + "Q7" * 8 + " AKIASHORT", "id " + "0a1b" * 5 + " 0a1b0a1", "plain words only"]
    plain = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
             ("access", r"(AKIA[A-Z0-9]+)", 18), ("hex", r"([0-9a-f]+)", 16)]
    got = {r.doc_id: r for r in secrets.secret_scan(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (_, p, least) in enumerate(plain)
                       for m in re.finditer(p, text or "") if len(m[m.lastindex]) >= least)
        assert got[i].base_sha256 == sha(",".join(f"{plain[k][0]}:{a}:{b}" for a, k, b in spans)), text


def test_random_strings_are_told_from_identifiers_and_masked(spark):
    docs = frame(spark, ["The quick brown fox jumps over lazy dogs; Services read CONFIG values and internationalised Names"] * 300)
    ratios = secrets.train_ratios(secrets.labelled_samples(docs))
    texts = ["use ghx_k3JdP9qXz7TbVn2LwRs8YcMfHg4A now", "internationalizationservices stay", None]
    found = secrets.find_secrets(frame(spark, texts), ratios)
    masked = [r[0] for r in found.orderBy("doc_id").select(secrets.redact(F.col("text"), F.col("spans"))).collect()]
    assert masked == ["use [secret] now", texts[1], None]


def test_substituted_benchmark_passages_are_found(spark):
    rng = random.Random(2)
    item = words(rng, 40)
    changed = list(item)
    changed[12] = changed[25] = "other"
    texts = [" ".join(words(rng, 50) + item[5:30] + words(rng, 9)), " ".join(words(rng, 20) + changed), " ".join(item).upper(),
             " ".join(words(rng, 300)), None, "", " ".join(item[:5])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id bigint, text string")
    rows = contamination.contaminated_documents(frame(spark, texts), benchmark).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2]
    assert contamination.contaminated_documents(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_short_and_evenly_substituted_benchmark_items_are_found(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (6, 9, 15, 16, 20, 27, 38, 59)]
    texts = [" ".join(items[0]), " ".join(words(rng, 20) + items[1] + words(rng, 20))]
    texts += [" ".join("other" if i % every == every - 1 else w for i, w in enumerate(item)) for item in items[2:] for every in (4, 5)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    rows = contamination.overlaps(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, i if i < 2 else i // 2 + 1) for i in range(len(texts))]


def test_common_phrases_of_short_items_are_no_passages(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of Peru?")], "item_id bigint, text string")
    texts = ["I asked them what is the capital and they left without another word", "Say what is the capital of Peru today"]
    assert [r.doc_id for r in contamination.contaminated_documents(frame(spark, texts), benchmark).collect()] == [1]


def plain_overlap(item: list[str], text: list[str]) -> int | None:
    """Best score of an accepted passage, from laying the item along the text at every place."""
    best = None
    for shift in range(-len(item), len(text)):
        agrees = [0 <= shift + i < len(text) and text[shift + i] == w for i, w in enumerate(item)]
        run = top = 0
        for same in agrees:
            run = max(0, run + (1 if same else -2))
            top = max(top, run)
        places = sum(all(agrees[i + step] for step in (0, 1, 3)) for i in range(len(item) - 3))
        most = sum(agrees) >= 0.6 * len(item) and sum(agrees) >= 8 or all(agrees)
        if top >= 10 or top >= 4 and most and places >= min(7, len(item) / 8):
            best = max(best or 0, top)
    return best


def test_overlaps_equal_a_search_of_every_place(spark):
    rng = random.Random(12)
    items = [words(rng, n) for n in (4, 7, 12, 18, 30, 60)]
    texts = []
    for _ in range(120):
        item = rng.choice(items)
        a, b = sorted(rng.sample(range(len(item) + 1), 2))
        part = ["other" if rng.random() < rng.choice([0, 0.1, 0.3]) else w for w in item[a:b]]
        texts.append(words(rng, rng.randrange(12)) + part + words(rng, rng.randrange(12)))
    expected = {(d, i): score for d, text in enumerate(texts) for i, item in enumerate(items) if (score := plain_overlap(item, text)) is not None}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = contamination.overlaps(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.overlap for r in found} == expected and len(expected) > 20


def test_short_texts_are_told_apart_by_their_words(spark):
    texts = ["a\0b", "a b", "A  b", "a\0b", "a b c"]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 0, 4: 4}


def test_different_texts_under_one_id_are_judged_apart(spark, out_dir):
    rng = random.Random(8)
    item, first, second = (" ".join(words(rng, 30)) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, first), (1, second), (1, second), (1, item), (2, first + " end")], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, out_dir)
    texts = [r.text.removesuffix(" end") for r in kept.collect()]
    assert sorted(texts) == sorted([first, second, item])
    clean = corpus_pipeline.drop_contaminated(spark, kept, out_dir).collect()
    assert sorted(r.text.removesuffix(" end") for r in clean) == sorted([first, second])


@needs_tokenizers
def test_tokenizers_give_their_libraries_ids(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    pool = "abcdeé ΣσİẞÅﬁ'sre 12٣½\t\n\r\x0b\x85 ​漢字🎉é-!<|endoftext|>_.«»…"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 40))) for _ in range(800)]
    texts += ["a<|endoftext|>b", "e" * 1000, "don't we'll", None]
    byte_file, word_file = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/word_bpe_49k.json"
    whole = [t or "" for t in texts]
    docs = frame(spark, texts)
    encoded = bpe.encode_documents(docs, byte_file)
    expected = [e.ids for e in Tokenizer.from_file(byte_file).encode_batch(whole, add_special_tokens=False)]
    assert [r.token_ids for r in encoded.orderBy("doc_id").collect()] == expected
    assert [r.text for r in bpe.decode_documents(encoded, byte_file).orderBy("doc_id").collect()] == whole
    digests = bpe.round_trip_digest(docs, byte_file).orderBy("doc_id").collect()
    assert [r.decoded_sha256 for r in digests] == [sha(t) for t in whole]
    library = Tokenizer.from_file(word_file)
    assert [r.n_tokens for r in token_counts.count_tokens(docs, word_file).orderBy("doc_id").collect()] == [
        len(e.ids) for e in library.encode_batch(whole, add_special_tokens=False)]
    prefixes = token_counts.PrefixCounter(word_file).prefixes("It's an internationally comparable text, isn't it?")
    for k in range(len(prefixes.text) + 1):
        assert prefixes.tokens(k) == len(library.encode(prefixes.text[:k], add_special_tokens=False).ids)
    assert prefixes.tokens(prefixes.fitting(5)) <= 5


def test_license_phrases_and_suppression(spark):
    texts = ["Released under\nthe MIT License. Under the mit license!", "Apache License, Version 2.0", "CC BY-NC 4.0", None, "",
             "GNU Lesser General Public License", "the mitigation licenses"]
    got = [(r.n_base, r.first_word, r.last_word, r.labels) for r in licenses.license_scan(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(2, 1, 5, "mit"), (1, 0, 0, "apache-2"), (1, 0, 0, "cc-by-nc"), (0, None, None, ""), (0, None, None, ""),
                   (0, None, None, "lgpl"), (0, None, None, "")]


def test_licenses_are_found_without_the_word_license(spark):
    expected = {"Released under GPL v3": "gpl-3", "available under MIT.": "mit", "distributed under Apache 2.0": "apache-2",
                "published under the BSD 3-Clause terms": "bsd-3", "provided under MPL-2.0": "mpl-2", "MIT No Attribution": "mit-0"}
    got = licenses.license_scan(frame(spark, list(expected))).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(expected.values())


def test_every_license_is_found_by_each_form_of_its_names():
    def example(expression: str) -> str:
        """The shortest text that an expression of a license's name matches."""
        for part, new in ((r"\(\?:[^()]*\)\?|\\w\*|.\?", ""), (r"\(\?:([^()|]*)[^()]*\)|\[(.)[^]]*\]", r"\1\2")):
            expression = re.sub(part, new, expression)
        return expression

    scanner = licenses.LicenseScanner()
    labels = lambda text: {f.label for f in scanner.findings(b" " + b" ".join(scanner.words(text)) + b" ")}
    for label, ident, name in licenses.FAMILIES:
        for text in (f"Released under {example(ident)}.", f"SPDX-License-Identifier: {example(ident)}", example(name)):
            assert labels(text) == {label}, text
    stated = {"Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa", "Expat license": "mit",
              "Licensed under a Creative Commons Attribution 4.0 license": "cc-by", "Open Data Commons Database License": "odbl",
              "GNU Library General Public License version 2": "lgpl-2", "GNU Library General Public License": "lgpl"}
    assert {text: labels(text) for text in stated} == {text: {label} for text, label in stated.items()}


def test_quality_classifier_on_held_out_texts(spark):
    rng = random.Random(9)

    def text(kind: int) -> str:
        w = words(rng, rng.randint(30, 120))
        return " ".join([w, w, w, [x + "$$$" for x in w], [x.upper() + "!!" for x in w], w[:2] * 30,
                         w[:20] + ["idiot", "moron"] + w[20:]][kind])

    kinds = [rng.choice([0] * 12 + [3, 4, 5, 6]) for _ in range(900)]
    docs = frame(spark, [text(k) for k in kinds])
    weights = quality.fit_quality(docs.where("doc_id < 600"))
    scored = {r.doc_id: r.p_reject >= quality.REJECT_FROM for r in quality.score_quality(docs.where("doc_id >= 600"), weights).collect()}
    right = [scored[i] == (kinds[i] >= 3) for i in range(600, 900)]
    assert np.mean(right) > 0.95
    assert quality.score_quality(frame(spark, [None, ""]), weights).count() == 2
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 12)).round(2)
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [float("nan")] * 12), (902, [None] * 12)]
    got = nearest.nearest_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 700, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_chat_events_fold_and_read_back(spark):
    marks = r"\<|end|>\\<|turn|>"
    log = [(1, 1, 1, "message", "user", "Hel"), (1, 2, 1, "delta", None, "lo " + marks), (1, 3, 2, "message", "assistant", "bad"),
           (1, 4, 2, "regenerate", None, "go"), (1, 5, 2, "delta", None, "od"), (1, 5, 2, "delta", None, "od"),
           (1, 6, 1, "edit", None, "Hi " + marks), (2, 1, 1, None, None, None)]
    events = spark.createDataFrame(log, "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(events))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in rendered.select("conv_id", chat.parse(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [("user", "Hi " + marks), ("assistant", "good")], 2: [("", "")]}
    digest = {r.conv_id: r for r in chat.chat_digest(events).collect()}
    assert (digest[1].loss_sha256, digest[1].loss_chars, digest[2].loss_chars) == (sha("good"), 4, 0)


def test_license_addresses_short_names_and_license_texts():
    stated = {
        "licensed under the GPL": "gpl", "GNU GPL version 3": "gpl-3", "Apache-2.0": "apache-2", "BSD-3-Clause": "bsd-3",
        "CC BY-SA 4.0": "cc-by-sa", "https://www.apache.org/licenses/LICENSE-2.0": "apache-2",
        "https://creativecommons.org/licenses/by-nc/4.0/": "cc-by-nc", "creativecommons.org/licenses/by/4.0": "cc-by",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
        "She studied at MIT and has a driving license.": "", "Please cc by Friday 2 people": "", "An Apache 2 miles away": ""}
    scanner = licenses.LicenseScanner()
    for text, label in stated.items():
        line = b" " + b" ".join(scanner.words(text)) + b" "
        assert ",".join(sorted({f.label for f in scanner.findings(line)})) == label, text


def test_suppressed_licenses_equal_a_comparison_with_every_earlier_finding():
    scanner = licenses.LicenseScanner()
    statements = ["license: MIT", "GNU Lesser General Public License v3", "released under the GPL v2", "CC BY-NC-SA 4.0",
                  "Apache License, Version 2.0", "all rights reserved", "BSD license", "plain words"]
    for seed in range(20):
        text = " ".join(random.Random(seed).choices(statements, k=60))
        line = b" " + b" ".join(scanner.words(text)) + b" "
        kept = []
        for pattern, label, sure in scanner.rules(line):
            kept += [licenses.Finding(a, b, label, sure) for a, b in scanner.places(pattern, line)
                     if not any(k.start <= a and b <= k.end for k in kept)]
        assert scanner.findings(line) == sorted(kept)


def test_license_time_grows_with_the_length():
    scanner = licenses.LicenseScanner()

    def seconds(statements: int) -> float:
        line = b" " + b" ".join(scanner.words("license: MIT\nfile\n" * statements)) + b" "
        times = []
        for _ in range(3):
            start = time.perf_counter()
            assert len(scanner.findings(line)) == statements
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(40_000) < 8 * seconds(10_000)  # in proportion it is 4, with the square 16
