"""Operators on texts, each against a plain version of what it computes, on rows made up here."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from goldleaf.llm import chunks, licenses, mixture, packing, pages, perplexity, queries, rules, simhash, suffixes, tokens
from goldleaf.operators.components import smallest_reachable

COMMON = ["the", "of", "and", "rené", "straße", "to", "qu", "zz", "a", "don't", "x|y", "###"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, mix string, quality string"


def texts(n, seed=3):
    """Random texts that share passages, with null and empty ones and repeated rows among them."""
    rnd = random.Random(seed)
    some = lambda k: " ".join(rnd.choice(COMMON) for _ in range(k))
    passages = [some(rnd.randint(8, 50)) for _ in range(6)]
    out = []
    for i in range(n):
        text = some(rnd.randint(0, 50))
        for _ in range(rnd.randint(0, 3)):
            passage = rnd.choice(passages)
            text += passage[rnd.randint(0, 9) : len(passage) - rnd.randint(0, 9)] + rnd.choice("\n \t") + some(rnd.randint(0, 5))
        out.append((i, text))
    return [*out, (n, None), (n + 1, ""), (n + 2, "a" * 3000), (n + 3, "a" * 2000), (n + 4, "ab" * 25), (3, out[5][1]), (3, out[5][1]), (None, out[6][1])]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", None if i is None else f"s{i % 4}", None, "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.tokenizer_file()


def without_repeats(docs, width=50):
    """(id, what is left, bytes removed, runs removed) of each text, by comparing all strings of ``width`` bytes."""
    none, first, expected = 2**63 - 1, {}, []
    data = [(none if i is None else i, (t or "").encode()) for i, t in docs]
    for i, b in data:
        for p in range(len(b) - width + 1):
            first[b[p : p + width]] = min(i, first.get(b[p : p + width], none))
    for i, b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - width + 1):
            if first[b[p : p + width]] < i:
                gone[p : p + width] = b"\1" * width
        expected.append((i, bytes(x for x, g in zip(b, gone) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    return sorted(expected)


def found_repeats(spark, docs):
    out = suffixes.remove_repeats(frame(spark, docs))
    assert "mix" in out.columns
    return sorted((2**63 - 1 if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in out.collect())


@pytest.mark.parametrize(("slice_", "shard"), [(suffixes.SLICE, suffixes.SHARD_BYTES), (501, 4000)])
def test_repeated_passages_are_cut_like_by_comparing_all_strings(spark, monkeypatch, slice_, shard):
    monkeypatch.setattr(suffixes, "SLICE", slice_)
    monkeypatch.setattr(suffixes, "SHARD_BYTES", shard)
    assert found_repeats(spark, texts(120)) == without_repeats(texts(120))


@pytest.mark.parametrize("docs", [[(1, "word " * 40)], [(i, "short") for i in range(5)], [(1, "a passage " * 9), (2, ""), (3, "a passage " * 9), (4, None)]])
def test_repeats_in_tables_with_fewer_long_texts_than_shards(spark, monkeypatch, docs):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 1)
    assert found_repeats(spark, docs) == without_repeats(docs)


def test_fingerprints_are_the_majority_of_shingle_hashes():
    for text in ("The  a B\nc d", "one", "Two Words"):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) % 2**64 == expected
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_blocks_lose_no_link(spark, distance):
    rnd = random.Random(distance)
    found = set()
    for base in [rnd.getrandbits(63) for _ in range(3)]:
        for _ in range(250):
            found.add(base ^ sum({1 << rnd.randrange(20) for _ in range(rnd.randint(0, 4))}))
    nodes = np.array(sorted(found))
    root = {int(x): int(x) for x in nodes}
    changed = True
    while changed:
        changed = False
        for x in nodes:
            near = nodes[np.bitwise_count(nodes ^ x) <= distance]
            least = min(root[int(y)] for y in near)
            for y in near:
                changed |= root[int(y)] != least
                root[int(y)] = least
    links = simhash.link_fingerprints(spark.createDataFrame([(int(x),) for x in nodes], "fingerprint long"), distance)
    got = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert {x: got.get(x, x) for x in root} == root


def test_prefix_counts_and_ids_are_those_of_the_library(tokenizer):
    rnd = random.Random(1)
    parts = ["don't", "<|endoftext|>", "'re", "!!'s", "É", "é", "İ", "Σ", "ΑΣ", " ", "漢字", "한국어", "\xa0", "\r\n", "\u3000", "\x85", "\v", "123", "<|end", "\t", "thth", "ation", "😀", "ß", " ", "\n", "x" * 40]
    made = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12))) for _ in range(200)]
    library, counter = Tokenizer.from_str(tokenizer), tokens.PrefixCounts(tokenizer)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for text, steps in zip(made, counter.texts(made), strict=True):
        composed = counter.composed(text)
        assert tokens.prefix_counts(steps).tolist() == [count(composed[:i]) for i in range(len(composed) + 1)]
    for text, ids in zip(made, tokens.WordIds(tokenizer).texts(made), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_back_every_document_without_gaps(spark, tokenizer):
    docs = texts(60)
    rows = packing.pack(frame(spark, docs), tokenizer, length=64).collect()
    library, pieces, sequences = Tokenizer.from_str(tokenizer), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    unique = [(i, t) for i, t in docs if i != 3]
    for i, text in unique:
        assert sum((ids for _, ids in sorted(pieces[i])), []) == library.encode(text or "", add_special_tokens=False).ids + [0]
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64


def test_rules_measure_like_plain_code(spark):
    docs = [*texts(60), (900, "a b c d e a b c d e a b c d e f"), (901, "l one\nl one\n \n \nl one")]
    for r in rules.judge(frame(spark, docs)).select("text", "quality.*").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\r\v\f")]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_mix_meets_its_targets(spark):
    docs = [(i, "w " * (i % 40 * (30 if i % 4 else 1))) for i in range(2000)]
    rows = mixture.mix(frame(spark, docs), queries.word_count()).select("source", "doc_id", "mix.*").collect()
    assert len(rows) == 2000 and all(r.taken <= 3 * r["size"] for r in rows)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(size.values())) < 1
    assert target["s0"] == 3 * size["s0"]  # too small for its share
    assert all(abs(taken[s] - target[s]) <= 2 * mixture.BLOCK for s in target)


def test_mix_leaves_texts_where_they_are(spark):
    docs = frame(spark, [(i, "w " * (i % 40)) for i in range(300)]).localCheckpoint()
    plan = mixture.mix(docs, queries.word_count())._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan


def test_a_round_that_ends_among_equal_rows_is_shared_by_turns(spark):
    docs = frame(spark, [(i // 10, "w " * 7) for i in range(200)])
    rows = mixture.mix(docs, queries.word_count()).select("source", "mix.*").collect()
    assert len(rows) == 200 and all(r.taken <= 21 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixture.BLOCK
        assert sum(r.taken % 7 > 0 for r in own) <= 1


def test_chunks_follow_their_content_and_measure_edits(spark):
    rnd = random.Random(2)
    text = " ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(600))
    assert chunks.containment(chunks.chunk_set(text), chunks.chunk_set("some words before " + text)) > 0.9
    assert chunks.decode(chunks.encode(chunks.chunk_set(text))).tolist() == chunks.chunk_set(text).tolist()
    docs = [(i, t) for i, t in texts(80) if i not in (None, 3)]
    got = {r.doc_id: r for r in chunks.compare_with_edits(frame(spark, docs)).collect()}
    ordered = sorted(docs, reverse=True)
    for (i, own), (_, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        own, after = own or "", after or ""
        edited = own[: len(own) - len(own) // 3] + after[: len(own) // 3]
        assert got[i].edited_fingerprint == chunks.encode(chunks.chunk_set(edited))
        assert got[i].near_next == chunks.likeness(chunks.chunk_set(own), chunks.chunk_set(after))


def test_parts_follow_the_ids_however_these_are_spread(spark, monkeypatch):
    monkeypatch.setattr(chunks, "NEIGHBOURS", 50)
    rnd = random.Random(4)
    ids = [rnd.getrandbits(64) - 2**63 for _ in range(900)] + list(range(100)) + [2**63 - 1, -(2**63)]
    docs = [(i, f"text of {i}") for i in ids]
    dealt = chunks.with_next(frame(spark, docs))
    assert dealt.groupBy("part").count().agg(F.max("count")).first()[0] < 150
    got = {r.doc_id: r for r in chunks.compare_with_edits(frame(spark, docs)).collect()}
    ordered = sorted(docs, reverse=True)
    for (i, own), (_, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        edited = own[: len(own) - len(own) // 3] + after[: len(own) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len(got) == len(docs)


PROSE = {
    "ru": "Вчера утром мы с братом пошли на рынок и купили там свежий хлеб, но не нашли того, что искали, и поэтому вернулись домой к обеду.",
    "el": "Το πρωί πήγαμε με τον αδελφό μου στην αγορά και αγοράσαμε φρέσκο ψωμί για το σπίτι, αλλά δεν βρήκαμε αυτό που θέλαμε από την αρχή.",
    "pl": "Wczoraj rano poszliśmy z bratem na rynek i kupiliśmy tam świeży chleb, ale nie znaleźliśmy tego, co było nam potrzebne do obiadu.",
    "hu": "Tegnap reggel a testvéremmel elmentünk a piacra, ahol friss kenyeret vettünk, de nem találtuk meg azt, amit valójában kerestünk.",
}


def test_prose_of_many_languages_is_kept(spark):
    docs = spark.createDataFrame([(k, v) for k, v in PROSE.items()], "lang string, text string")
    assert {r.lang: r.quality.failed for r in rules.judge(docs).collect()} == {k: [] for k in PROSE}
    unnamed = rules.judge(docs.where("lang <> 'hu'").drop("lang"))
    assert unnamed.where("quality.kept").count() == 3


def test_pages_lose_what_surrounds_the_article(spark):
    page = (
        '<body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav><div class="post-{0}"><h1>T &amp; {0}</h1><p>First   text,<br>more of it.'
        '<p>Second<script>var a = "</p>";</script><div class="ad-slot">Buy</div></div><div id="comments">I agree, at length and more</div><footer>f</footer>'
    )
    rows = [(i, f"http://h{i % 2}.example/{i}", page.format(i)) for i in range(6)] + [(6, None, None), (7, "http://h1.example/7", "")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T & {i}\nFirst text, more of it.\nSecond" for i in range(6)} | {6: "", 7: ""}


def test_pages_keep_what_stands_beside_the_largest_container(spark):
    entry = '<body><nav><a href="/">Home</a></nav><div class="post"><h1>Title</h1><p>Lead</p><div class="entry"><p>{0}</p></div></div><p><a href="/next">Next page</a></p>'
    items = '<body><div class="post"><p>Before</p><ul><li>{0}</li></ul><p>After</p></div>'
    long = "many words of the article " * 20
    rows = [(i, f"http://h{i % 2}.example/{i}", (items if i % 2 else entry).format(long)) for i in range(4)]
    got = {r.page_id: r.text.replace(long.strip(), "...") for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Before\n...\nAfter" if i % 2 else "Title\nLead\n..." for i in range(4)}


def test_pages_keep_all_sections_of_an_article(spark):
    section = '<div class="section-{0}"><p>Part {0}</p></div>'
    counts = [1, 1, 1, 3]
    rows = [(i, f"http://h.example/{i}", "<body>" + "".join(section.format(k) for k in range(n)) + "<footer>f</footer>") for i, n in enumerate(counts)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join(f"Part {k}" for k in range(n)) for i, n in enumerate(counts)}


LONG = "many words of the article " * 20
LAYOUTS = {
    "a page within one form": ('<form><nav><a href="/">Home</a></nav><div class="post"><h1>Title</h1><p>{0}</p></div><footer>f</footer></form>', "Title\n..."),
    "a form to fill in": ('<div class="post"><p>{0}</p><form><p>Your name, please</p></form></div>', "..."),
    "a title in a header": ('<header>Site</header><div class="post"><header><h1>Title</h1></header><p>{0}</p></div>', "Title\n..."),
    "formulas": ("<article><p>{0}</p><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "...\nSo x=2 holds."),
    "sections named like asides": ('<article><p>{0}</p><div class="related-work"><p>Others</p></div><div id="social-history"><p>Society</p></div></article>', "...\nOthers\nSociety"),
    "asides named like content": (
        '<article><div class="main-nav"><p>Go</p></div><p>{0}</p><div class="sidebar-content"><p>Side</p></div><button>Press</button><div class="footer-content"><p>Foot</p></div></article>', "...",
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_pages_of_many_layouts_give_their_article(layout):
    html, expected = LAYOUTS[layout]
    assert pages.Page(f"<body>{html.format(LONG)}</body>").text([]).replace(LONG.strip(), "...") == expected


def test_a_winning_path_that_holds_a_teaser_is_passed_over(spark):
    usual, other = '<body><div class="lead"><p>{0}</p></div>', '<body><div class="lead"><p>A teaser</p></div><div class="story"><p>{0}</p></div>'
    rows = [(i, "http://h.example/", (other if i == 5 else usual).format(LONG)) for i in range(6)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert LONG.strip() in got[5] and len(set(got.values())) <= 2


def test_licence_notices_are_named_and_other_texts_are_not(spark):
    other = [f"The {w} fisher showed a license to the driver of bus {w}." for w in COMMON]
    docs = [(1, "x\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."), (3, "\n".join(other)), (4, None), (5, "")]
    found = licenses.scan(frame(spark, docs)).select("doc_id", "line", "family").collect()
    assert sorted(map(tuple, found)) == [(1, 2, "mit"), (2, 1, "apache")]


def test_licence_notices_of_two_words_are_found(spark):
    short = {"MIT License": "mit", "License: MIT": "mit", "BSD License": "bsd", "Apache License": "apache", "GNU GPL": "gpl", "The license": None, "MIT students": None, "Apache pilots": None}
    found = licenses.scan(frame(spark, [(1, "\n".join(short)), *texts(60)[:60]])).select("paragraph", "family").collect()
    assert dict(map(tuple, found)) == {p: f for p, f in short.items() if f}


def test_notices_of_further_families_are_found(spark):
    notices = {
        "Released under the ISC License.": "isc", "SPDX-License-Identifier: ISC": "isc",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0": "epl",
        "Licensed under the Eclipse Public License, version 2.0.": "epl", "This work is in the public domain.": "public-domain",
        "This is free and unencumbered software released into the public domain.": "public-domain", "Veröffentlicht unter der MIT-Lizenz.": "mit",
        "The eclipse was seen by the public": None, "Public parks in the domain of the duke": None, "Er kam mit der Lizenz unter dem Arm.": None,
    }
    found = licenses.scan(frame(spark, [(1, "\n".join(notices)), *texts(60)[:60]])).select("paragraph", "family").collect()
    assert dict(map(tuple, found)) == {p: f for p, f in notices.items() if f}


def test_the_unknown_class_is_drawn_from_lines_that_only_look_like_notices(spark):
    near = [f"The public {w} of the foundation has a license" for w in COMMON]
    docs = frame(spark, [(1, "\n".join([*near, "Released under the MIT License.", "Nothing of the kind"]))])
    drawn = [r.paragraph for r in licenses.others(licenses.paragraphs(docs)).collect()]
    assert sorted(drawn) == sorted([*near, "Nothing of the kind"])


def test_perplexity_shuffles_texts_compressed(spark, monkeypatch):
    plans, write = {}, perplexity.written
    monkeypatch.setattr(perplexity, "written", lambda rows, label: plans.update({label: rows}) or write(rows, label))
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    perplexity.judge(frame(spark, texts(20)), labels)
    dealt = plans["perplexity"]._jdf.queryExecution().optimizedPlan().toString()
    union = dealt[dealt.index("RepartitionByExpression"):].split("Union")[0]
    assert "deflated" in dealt and "text#" not in union


def test_perplexity_parts_junk_from_text_it_was_not_trained_on(spark, data_dir):
    read = lambda name: spark.read.parquet(str(data_dir / "sf0.01" / f"{name}.parquet"))
    labels = read("labels")
    judged = perplexity.judge(read("documents"), labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double")).alias("share")).collect()
    share = {r.quality: r.share for r in right}
    assert share[1] > 0.95 and share[0] > 0.6


def test_no_document_may_be_worse_than_all_trusted_ones(spark):
    docs = [(i, t) for i, t in texts(60) if i != 3]
    labels = spark.createDataFrame([(i, 1) for i, _ in docs], "doc_id long, quality int")
    judged = perplexity.judge(frame(spark, docs), labels).collect()
    assert {r.threshold for r in judged} <= {r.perplexity for r in judged}


def test_probabilities_are_those_of_kneser_ney_smoothing(spark):
    trained, other = ["the rest of the other there and the", "to the tether", "then the theatre rests"], ["quite another zebra"]
    found, n = perplexity.distinct_ngrams([*trained, *other], np.array([True, True, True, False]))
    width, mask = perplexity.BITS, lambda k: (1 << perplexity.BITS * k) - 1
    asked = {int(g): int(c) for g, c in zip(found, n)}
    context = max(asked, key=asked.get) >> width << width
    asked |= {context + i: asked.get(context + i, 0) for i in range(perplexity.SYMBOLS)}

    levels = {perplexity.ORDER: {g: c for g, c in asked.items() if c}}
    for k in range(perplexity.ORDER - 1, 0, -1):
        levels[k] = defaultdict(int)
        for g in levels[k + 1]:
            levels[k][g & mask(k)] += 1

    def discount(k, c):
        of = [max(1, sum(x == i for x in levels[k].values())) for i in range(1, 5)]
        i = min(c, 3)
        return min(max(i - (i + 1) * of[0] / (of[0] + 2 * of[1]) * of[i] / of[i - 1], perplexity.LEAST_DISCOUNT), i) if c else 0

    def p(k, g):
        if not k:
            return 1 / perplexity.SYMBOLS
        after = [c for x, c in levels[k].items() if x >> width == g >> width]
        own, lower = levels[k].get(g, 0), p(k - 1, g & mask(k - 1))
        return (own - discount(k, own) + sum(discount(k, c) for c in after) * lower) / sum(after) if after else lower

    got = {r.ngram: r.p for r in perplexity.probabilities(spark.createDataFrame(list(asked.items()), "ngram int, n long")).collect()}
    assert got == pytest.approx({g: p(perplexity.ORDER, g) for g in asked})
    assert sum(got[context + i] for i in range(perplexity.SYMBOLS)) == pytest.approx(1)


def plain_symbols(text):
    """The symbols of a text without runs of blanks, word by word."""
    out, before = [], None
    for word in re.split("([ \n])", text):
        own = [perplexity.AGAIN] if word == before and word not in " \n" else [int(perplexity.SYMBOL[b]) for b in word.encode()]
        before = before if word in (" ", "\n") else word
        out += [x for x in own if x != perplexity.NONE]
    return out


def test_symbols_show_repeated_words_and_letters_of_other_scripts():
    for text in ["", "a", "the the then then the", "слово слово слова", "é è\né É x", "extraordinarily extraordinarily ordinary", " of of", "ab ab\nab abc abd"]:
        assert perplexity.symbols_of(text).tolist() == plain_symbols(text), text
    assert len(set(perplexity.symbols_of("абвгдежзийклмнопрстуфхцчшщъыьэюя").tolist())) == 32
    assert perplexity.symbols_of("ΑΩЖЯÉ").tolist() == perplexity.symbols_of("αωжяé").tolist()


def test_likelihoods_are_sums_over_each_text(monkeypatch):
    monkeypatch.setattr(perplexity, "SLICE", 7)
    made = ["", "a text of some length", "é", "", "another another"]
    known, _ = perplexity.distinct_ngrams(made, np.zeros(len(made), bool))
    log_p = np.random.default_rng(0).random(len(known)).astype(np.float32)
    of = dict(zip(known.tolist(), log_p.tolist(), strict=True))
    sums, size = perplexity.log_likelihoods(made, perplexity.lookup(known, log_p, np.zeros(perplexity.SYMBOLS ** (perplexity.ORDER - 1), np.int32)))
    for text, total, n in zip(made, sums, size, strict=True):
        symbols = [perplexity.BLANK] * (perplexity.ORDER - 1) + plain_symbols(text)
        numbers = [sum(x << perplexity.BITS * (perplexity.ORDER - 1 - k) for k, x in enumerate(symbols[i : i + perplexity.ORDER])) for i in range(len(symbols) - perplexity.ORDER + 1)]
        assert n == len(numbers) and total == pytest.approx(sum(of[g] for g in numbers))


def test_junk_in_cyrillic_letters_is_told_from_prose(spark):
    rnd = random.Random(5)
    # Made up for the test: sentences of usual words, one word over and over, and letters by chance.
    usual = "город река старый дом люди пришли вечером когда было темно они видели свет на другом берегу и молча ждали утра потом снова пошли дальше".split()
    prose = lambda: " ".join(" ".join(rnd.sample(usual, 12)) + "." for _ in range(12))
    docs = [(i, prose()) for i in range(300)]
    junk = {1000: "город " * 400, 1001: "свет " * 400, 1002: " ".join("".join(rnd.choice("абвгдежзиклмнопрстуфхцчшщыьэюя") for _ in range(6)) for _ in range(200))}
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in perplexity.judge(frame(spark, [*docs, *junk.items()]), labels).collect()}
    assert not any(kept[i] for i in junk) and sum(kept[i] for i in range(200, 300)) >= 95


def test_empty_tables_give_empty_results(spark, tokenizer):
    docs = frame(spark, [(1, "x")]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    size = queries.word_count()
    results = [
        suffixes.remove_repeats(docs), simhash.near_duplicates(docs), tokens.count_tokens(docs, tokenizer, 9), packing.pack(docs, tokenizer), rules.judge(docs),
        mixture.mix(docs, size), chunks.compare_with_edits(docs), licenses.scan(docs), perplexity.judge(docs, labels),
        pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert all(r.count() == 0 for r in results)


def test_wrapped_lines_of_a_notice_are_classified_without_its_particular_words(spark):
    from goldleaf.llm import licenses

    # Made up for the test: a notice broken into lines, one of which has none but common words.
    text = "Licensed under the Apache License, Version 2.0 (the License).\nUnless required by applicable law or agreed to in writing,\nnothing changes."
    docs = spark.createDataFrame([(1, text), (2, "The weather was fine\nand so was the soup")], "doc_id long, text string")
    found = {(r.doc_id, r.line): r.family for r in licenses.scan(docs).collect()}
    assert found.get((1, 1)) == found.get((1, 2)) == "apache" and not any(d == 2 for d, _ in found)
