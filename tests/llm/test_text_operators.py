"""Operators on single texts, against plain definitions and public libraries.

The texts are made up for the tests, some of them deliberately broken."""

import random
import zlib
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from corpus_samples import table, vocabulary
from tarmac.llm.byte_pairs import BytePairs, SPLIT, token_digests
from tarmac.llm.language_id import identify, learn_filter
from tarmac.llm.licenses import LicenseModel, notices_in, scan
from tarmac.llm.perplexity import Model, count_pairs, judge, log_perplexity
from tarmac.llm.personal_data import personal_spans, redacted_documents
from tarmac.llm.quality_rules import quality_verdicts, text_measures
from tarmac.llm.token_counts import PrefixCounter, count_tokens, longest_prefix

PARTS = ["a", "th", "e", " ", "  ", "\n", "'s", "'re", "!", "12", "é", "漢", "😀", " ", "\x1c", "́", "ll"]
ODD = [None, "", " \n ", "one", "a\tb\x0bc\r\n", "x" * 3000, "é漢😀 " * 300, "same line\n" * 30]


def mixed_texts(n, length=14, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=length)) for _ in range(n)]


def repeated_words(text):
    words = text.split()
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    return len({j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)})


def test_measures_match_their_definitions(table):
    phrase = "one two three four five six seven eight "
    texts = ODD + [phrase * 2 + "nine " + phrase, "b # | c\nd\nb # | c\n\n\nd", phrase + "x " + phrase]
    got = {r.doc_id: r for r in text_measures(table(texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split(None) if text != "é漢😀 " * 300 else ["é漢😀"] * 300
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeated_words(text or "")
    assert got[len(ODD) + 1].n_symbols == 4


def test_learned_limits_drop_the_odd_one_out(table):
    rng = random.Random(1)
    clean = [" ".join(rng.choices(["river", "stone", "walks", "along", "green", "hills"], k=40)) + "." for _ in range(60)]
    shouting = " ".join(f"W{i}!!!###" for i in range(40))
    got = {r.doc_id: r.kept for r in quality_verdicts(table([*clean, shouting, None])).collect()}
    assert all(got[i] for i in range(60)) and not got[60] and not got[61]
    assert quality_verdicts(table(["x"]).limit(0)).count() == 0


def test_byte_pairs_equal_the_library(table, vocabulary):
    own = BytePairs(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    for text in [*mixed_texts(2000), *ODD, "<|endoftext|>"]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert own.decode(ids) == (text or "").encode()
    assert token_digests(table(ODD), vocabulary("byte_bpe_multi_50k.tiktoken")).count() == len(ODD)


def test_token_counts_at_every_prefix_equal_the_library(table, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    counter, library = PrefixCounter(path), Tokenizer.from_file(path)
    for text in mixed_texts(300):
        steps = counter.prefix_steps(text)
        want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert np.cumsum(np.frombuffer(steps, np.int16)).tolist() == want
        assert longest_prefix(steps, 5) == max(i for i, n in enumerate([0, *want]) if n <= 5)
    texts = [*ODD, "a<|endoftext|>b"]
    got = {r.doc_id: r.n_tokens for r in count_tokens(table(texts), path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_language_of_unseen_texts(spark, table):
    rng = random.Random(2)
    sounds = {"x1": ["bar", "lo", "mi"], "x2": ["krz", "esz", "czy"]}
    say = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))
    taught = table([say("x1") for _ in range(40)], "x1").union(table([say("x2") for _ in range(40)], "x2"))
    found = identify(table([say("x1"), say("x2"), None, "12 !", ""]), learn_filter(taught)).select("doc_id", "found.*")
    assert {r.doc_id: r.lang for r in found.collect()} == {0: "x1", 1: "x2", 2: "und", 3: "und", 4: "und"}
    assert learn_filter(taught.limit(0)).predict("abc") == ("und", 0.0)


def test_every_labelled_language_is_learned(spark):
    """The languages are made up, each from three letters of its own."""
    rng = random.Random(12)
    say = lambda i: " ".join("".join(chr(0x4E00 + 3 * i + rng.randrange(3)) for _ in range(5)) for _ in range(40))
    taught = spark.createDataFrame([(say(i), f"x{i}") for i in range(150) for _ in range(3)], "text string, lang string")
    languages = learn_filter(taught)
    assert all(languages.predict(say(i))[0] == f"x{i}" for i in range(150))


def test_documents_in_languages_never_learned_go(spark, table):
    """All words are made up from letters of each script."""
    rng = random.Random(3)
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))
    taught = table([say("abcdeilmnors", 800) for _ in range(40)], "x1").union(
        table([say("abgkoprstuwz", 800) for _ in range(40)], "x2"))
    cyrillic, han = "".join(map(chr, range(0x430, 0x450))), "".join(map(chr, range(0x4E00, 0x5200)))
    new = [say("abcdeilmnors", n) for n in (10, 150)] + [say(s, 150) for s in (cyrillic, han) for _ in range(15)]
    docs = taught.union(table([*new, "ab", "12", None], None).withColumn("doc_id", F.col("doc_id") + 100))
    got = {r.doc_id: r.lang for r in keep_known_languages(spark, docs, "").where("doc_id >= 100").collect()}
    assert got == {100: "x1", 101: "x1"}
    assert keep_known_languages(spark, taught, "").count() == 80


def test_identifiers_and_the_names_beside_them(table):
    """All persons, addresses and numbers here are invented."""
    rng = random.Random(4)
    fill = lambda: " ".join(rng.choices(["grass", "water", "cloud", "field"], k=12))
    telling = [f"{fill()} Zedrik jo@a.example.com {fill()}" for _ in range(5)]
    texts = [*telling, "1.2.3.4 x 1.2.3.999 x +1 (555) 010-2030 x 4111 1111 1111 1111", "9" * 20000, "a" * 50000, None, fill()]
    got = {r.doc_id: r for r in personal_spans(table(texts)).collect()}
    assert all([x.value for x in got[i].extra] == ["Zedrik"] for i in range(5))
    assert [(x.kind, x.start, x.end) for x in got[5].base] == [("ip", 0, 7), ("card", 42, 61), ("phone", 22, 39)]
    assert all(not got[i].base and not got[i].extra for i in range(6, 10))
    clean = {r.doc_id: r.text for r in redacted_documents(table(texts)).collect()}
    assert "[TERM] [EMAIL]" in clean[0] and clean[8] is None and clean[9] == texts[9]


def test_names_go_wherever_they_stand(table):
    """The person and the address are invented."""
    rng = random.Random(5)
    fill = lambda n: " ".join(rng.choices(["grass", "water", "cloud", "field"], k=n))
    far = [f"Zedrik {fill(40)} jo@a.example.com {fill(12)} Zedrik." for _ in range(4)]
    got = redacted_documents(table([*far, f"{fill(9)} Zedrik", *(fill(20) for _ in range(40))])).collect()
    texts = {r.doc_id: r.text for r in got}
    assert not any("Zedrik" in t for t in texts.values())
    assert [texts[i].count("[TERM]") for i in range(6)] == [2, 2, 2, 2, 1, 0]


def test_copies_hide_no_name(table):
    """The person and the address are invented."""
    rng = random.Random(7)
    fill = lambda: " ".join(rng.choices(["grass", "water", "cloud", "field"], k=20))
    beside = [f"{fill()} Zedrik jo@a.example.com {fill()}" for _ in range(3)]
    got = personal_spans(table([*beside, *beside[:1] * 300, *(fill() for _ in range(60))])).collect()
    assert {r.doc_id: [x.value for x in r.extra] for r in got} == {i: ["Zedrik"] * (i < 303) for i in range(363)}


def test_notices_and_ordinary_lines(table):
    rng = random.Random(6)
    plain = [" ".join(rng.choices(["this", "work", "under", "the", "use", "terms", "river"], k=9)) for _ in range(300)]
    texts = ["x\nReleased under the MIT License.\ny", "Licensed under the Apache\nLicense, Version 2.0.", "the work", None,
             "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: r.licenses for r in scan(table(texts), LicenseModel(plain)).collect()}
    assert got == {0: "MIT", 1: "Apache-2.0", 2: "", 3: "", 4: "CC-BY-NC"}


def test_notices_in_other_words():
    rng = random.Random(6)
    plain = [" ".join(rng.choices(["this", "work", "under", "the", "use", "terms", "river", "mit"], k=9)) for _ in range(300)]
    model = LicenseModel(plain)
    want = {
        "Licensed under the MIT License.": "MIT", "Distributed under the MIT License.": "MIT",
        "You may use this library under the MIT license.": "MIT", "Licensed under CC BY 3.0.": "CC-BY",
        "Licensed under the GNU General Public License v3.0.": "GPL", "All files here are released under GPLv3.": "GPL",
        "Our code is available under the BSD 3-Clause License.": "BSD", "Shared under CC BY-SA 2.0": "CC-BY-SA",
        "This package is distributed under the GNU Lesser General Public License.": "LGPL",
        "Many projects prefer the MIT License to others.": "unknown", "Wir gehen mit der Gruppe under the river": "unknown",
    }
    assert {text: model.classify(text)[0] for text in want} == want


def test_notices_are_told_from_mentions_and_denials():
    """None of these sentences, made up for the test, is among those the model learns from."""
    declared = {
        "Our tool is provided under the Apache License 2.0.": "Apache-2.0", "Photos are licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND",
        "You can use these scripts under the terms of the MIT license.": "MIT", "MIT License": "MIT", "License: Apache-2.0": "Apache-2.0",
        "Copyright 2021 The Authors. Licensed under the GNU GPL.": "GPL", "SPDX-License-Identifier: LGPL-2.1": "LGPL",
        "This file is subject to the Mozilla Public License, version 2.0.": "MPL-2.0",
        "This server is released under the GNU Affero General Public License v3.0.": "AGPL",
        "Text of this wiki is available under CC BY-SA 3.0": "CC-BY-SA",
    }
    others = [
        "Not licensed under the Apache License, Version 2.0.", "This project does not use the MIT License.", "MIT is a university.",
        "I read about the MIT License yesterday.", "The module was never licensed under the GNU General Public License.",
        "Our firm no longer ships anything under the BSD License.", "These photos are not shared under CC BY-SA 4.0.",
        "He wrote an essay on the Mozilla Public License in 2004.", "Which projects chose the Apache License 2.0 last year?",
    ]
    rng = random.Random(6)
    model = LicenseModel([" ".join(rng.choices(["this", "work", "under", "the", "use", "terms", "not", "river"], k=9)) for _ in range(300)])
    assert {text: model.classify(text)[0] for text in declared} == declared
    assert {model.classify(text)[0] for text in others} == {"unknown"}


def test_notices_wrapped_over_many_lines():
    model = LicenseModel(["the river runs under the bridge", "not a word of this work"] * 50)
    grant = ("# Permission is hereby granted, free\n# of charge, to any person obtaining\n# a copy of this software and\n"
             "# associated documentation files (the \"Software\"), to\n# deal in the Software without restriction")
    found = lambda text: [family for family, _ in notices_in(text, model)]
    assert found(f"the river\n{grant}\nthe bridge\nLicensed under CC BY 4.0.") == ["MIT", "CC-BY"]
    assert found("Licensed\nunder the\nApache License,\nVersion\n2.0.") == ["Apache-2.0"]
    assert found("Not licensed\nunder the\nApache License,\nVersion\n2.0.") == []
    assert found("Licensed under the Apache\n\nof the river") == []


def test_word_pairs_are_counted_whole_however_few_a_task_may_hold(table):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "b", "c", "é", "漢"], k=rng.randrange(9))) for _ in range(60)] + [None, ""]
    number = lambda w: max(zlib.crc32(w.encode()), 3)
    want = Counter()
    for t in texts:
        words = [1, *map(number, (t or "").split()), 2]
        want.update(zip(words, words[1:], strict=False))
    for most_held in (1, 4_000_000):
        got = [((r.pair & (2**64 - 1)) >> 32, r.pair & (2**32 - 1), r.n) for r in count_pairs(table(texts), most_held).collect()]
        assert sorted(got) == sorted((a, b, n) for (a, b), n in want.items())


def test_noise_is_less_likely_than_text_like_the_trusted(table):
    rng = random.Random(8)
    say = lambda: " ".join(rng.choice(["the cat", "a dog", "sat down", "ran off", "by the sea"]) for _ in range(20))
    noise = " ".join(f"q{i}" for i in range(40))
    scored = log_perplexity(table([*(say() for _ in range(30)), noise, None]), Model(table([say() for _ in range(80)])), 20)
    got = {r.doc_id: r for r in judge(scored).collect()}
    assert all(got[i].kept for i in range(30)) and not got[30].kept and got[31].n_words == 0
