"""Term search, the source audit and word pieces, against plain definitions and
the public library. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_samples import DOCUMENT, table, vocabulary
from tarmac.llm import source_audit, term_search, word_pieces
from tarmac.llm.terms import terms

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_terms(text, pattern):
    return [w.translate(LOWER) for w in re.findall(pattern, text or "")]


def wordy(rng, words, most=40):
    return " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, most)))


def test_terms_equal_the_pattern_on_every_byte():
    text = "".join(map(chr, range(0x250))) + "A1b Éa_É,日本 ﬁ x"
    for digits, pattern in ((True, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), (False, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")):
        assert [w.decode() for w in terms(text, digits)] == plain_terms(text, pattern)
    assert terms(None) == terms("") == []


def scored(docs, items, k):
    """All documents against all items, by the formula alone."""
    find = lambda t: Counter(plain_terms(t, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    counted = [(i, find(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counted:
            m = 25 + (75 * c.total() * n_docs) // max(n_terms, 1)
            score = sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) for w, r in find(text).items() if w in c)
            if score > 0:
                found.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_search_equals_brute_force_in_any_number_of_parts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)] + ["É1", "日本"]
    docs = [(i, wordy(rng, words)) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(50)] + [(700, None), (701, ""), (702, "w3 " * 20000), (703, "--")]
    items = [(i, wordy(rng, words)) for i in range(12)] + [(20, None), (21, "nowhere"), (22, docs[7][1]), (23, "W1 w1 w1")]
    d = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score long").repartition(5)
    q = spark.createDataFrame([(i, t, 1) for i, t in items * 2], "item_id long, text string, part long")
    want = scored(docs, items, 5)
    for sizes in ({}, {"items_per_bundle": 3, "postings_per_part": 2000}):
        assert sorted(tuple(r) for r in term_search.search(d, q, 5, **sizes).collect()) == want
    assert term_search.search(d.limit(0), q).count() == term_search.search(d, q.limit(0)).count() == 0


def test_search_takes_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "c")], "item_id long, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in term_search.search(docs, items).collect()]
    assert sorted(got, key=str) == [(5, 1, 2), (None, 1, 1), (None, 2, 1)]


def test_transducer_numbers_its_words_in_order():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcé日", k=rng.randint(1, 7))).encode() for _ in range(3000)})
    built = source_audit.Transducer(words)
    others = [w + b"a" for w in words if w + b"a" not in set(words)] + [b"zz", b"a" * 500]
    assert built.places(words).tolist() == list(range(len(words)))
    assert set(built.places(others).tolist()) == {-1}
    # Endings are shared: 27 words of three letters need four states, not 40.
    cube = source_audit.Transducer(sorted(bytes([a, b, c]) for a in b"xyz" for b in b"xyz" for c in b"xyz"))
    assert len(cube.ends) == 4 and len(cube.keys) == 9


def test_shares_are_exact_where_products_outgrow_64_bits():
    part, whole = [3 * 10**15, 10**17, 7], [10**17 + 3, 10**17, 9]
    assert source_audit.per_billion(np.array(part), np.array(whole)).tolist() == [
        10**9 * a // b for a, b in zip(part, whole)]


def compared(docs, least, ranks):
    df, n, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source, found = lang or "", source or "", plain_terms(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        df[lang].update(set(found))
        n[lang, source].update(found)
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [w for w, c in df[lang].items() if c >= least]

        def shares(counts):
            whole = sum(counts[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // whole for w in kept}

        q, p = shares(sum((n[lang, s] for s in names), Counter())), {s: shares(n[lang, s]) for s in names}
        for a in names:
            pairs = sorted((-sum(abs(p[a][w] - p[b][w]) for w in kept), b.encode()) for b in names - {a})
            best = sorted((q[w] - p[a][w], w.encode()) for w in kept if n[lang, a][w] and p[a][w] > q[w])[:ranks]
            for part, found in (("pair", pairs), ("term", best)):
                out += [(lang, a, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def test_audit_equals_brute_force_in_any_number_of_blocks(spark):
    rng = random.Random(3)
    words = [a + b + c for a in "abcd" for b in ("é", "o", "日") for c in ("n", "r", "ss")]
    docs = [(wordy(rng, words), rng.choice(["de", "en", None]), rng.choice(["big"] * 5 + ["s1", "s2", None])) for _ in range(500)]
    docs += [(None, "en", "silent"), ("", None, None), ("abn " * 30000, "de", "s2"), ("rare words only", "fr", "x"), (None, "fr", "y")]
    rows = spark.createDataFrame([(i, t, lang, s, "x", "y") for i, (t, lang, s) in enumerate(docs)], DOCUMENT).repartition(4)
    want = compared(docs, 5, 4)
    for sizes in ({}, {"cells": 20, "terms_per_part": 10, "most_bytes": 1}):
        assert sorted(tuple(r) for r in source_audit.audit(rows, 5, 4, **sizes).collect()) == want
    assert source_audit.audit(rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pieces(vocabulary):
    return word_pieces.WordPieces(vocabulary("word_bpe_49k.json"))


def test_pieces_equal_the_library(pieces, vocabulary):
    from tokenizers import Tokenizer

    library, rng = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), random.Random(4)
    letters = "abcdefghinoprst'  12éÉσΣßİ日本\n<|>.!-𝔘ñ\t ABC"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(5000)]
    texts += ["", "we'll it's 'S", "a<|endoftext|>B<|startoftext|>", "x" * 3000, "\x00\x1c\x85"]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert pieces.encode(text).tolist() == want
        assert pieces.decode(pieces.encode(text)) == library.decode(want, skip_special_tokens=False)


def test_a_word_of_a_million_letters_is_encoded(pieces):
    word = "".join(random.Random(5).choices("abcdefgthe", k=1_000_000))
    assert "".join(pieces.names[i] for i in pieces.encode(word).tolist()) == word + "</w>"


def test_piece_digests_of_null_empty_and_repeated_texts(table, vocabulary):
    docs = table([None, "", "Hello there", "Hello there"])
    rows = {r.doc_id: r for r in word_pieces.piece_digests(docs, vocabulary("word_bpe_49k.json")).collect()}
    assert [rows[i].n_tokens for i in range(4)] == [0, 0, 2, 2]
    assert rows[0][1:] == rows[1][1:] and rows[2][1:] == rows[3][1:]
    assert word_pieces.piece_digests(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0
