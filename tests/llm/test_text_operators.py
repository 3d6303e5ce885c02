"""Text operators against brute force on small rows. All texts, urls and keys are invented for the tests."""

import os
import random
import re
import resource
import string
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rankcast.llm import (
    components, compression, contamination, lattice_lm, loads, mixing, near_duplicates, page_text, quality_model, secrets, url_rules, warc_fixity,
)

ODD = [(None, None), (901, None), (902, ""), (903, " \n\t"), (904, "one"), (905, "ü " * 3000)]


def _words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(400)}" for _ in range(n)]


def test_components_match_union_find(spark):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(1, 1), (None, 2), (5, 6), (5, 6)]
    parent = list(range(300))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        if a is not None and b is not None:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {i: root(i) for i in got} and all(i in got for a, b in links if a is not None and b is not None and a != b for i in (a, b))


def _brute_force_groups(docs):
    """Set size and smallest linked id of each document, from comparing every pair."""
    sets = {}
    for i, text in docs:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in sets}


def _found_groups(spark, docs):
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}


def test_near_duplicates_match_brute_force(spark):
    docs, draw = [], random.Random(2)
    for i in range(60):
        base = _words(draw.choice([3, 8, 60, 300]), i // 6)
        for _ in range(draw.randrange(4)):
            base[draw.randrange(len(base))] = "changed"
        docs.append((i, " ".join(base).upper() if i % 7 == 0 else "\n".join(base)))
    got = _found_groups(spark, docs + ODD)
    assert got == _brute_force_groups(docs + ODD)
    assert len({c for _, c in got.values()}) >= 10


@pytest.mark.parametrize("block", [near_duplicates._BLOCK, 3000])
def test_large_family_of_similar_documents_matches_brute_force(spark, monkeypatch, block):
    """Hundreds of versions of one text, many of them just short of the threshold, in one block and in several."""
    monkeypatch.setattr(near_duplicates, "_BLOCK", block)
    base, draw, docs = _words(130, 99), random.Random(3), []
    for i in range(240):
        words = base[: draw.randrange(110, 131)]
        for _ in range(draw.randrange(2, 7)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        docs.append((i, " ".join(words)))
    got = _found_groups(spark, docs)
    assert got == _brute_force_groups(docs)
    assert 20 < len({c for _, c in got.values()}) < 240


def test_signature_bound_in_a_block_keeps_every_link():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 2**63, 140, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[: draw.integers(100, 140)], draw.integers(0, 2**63, draw.integers(0, 30), dtype=np.uint64)])) for _ in range(90)]
    rows = [(i, len(s), i // 2, [int(x) for x in near_duplicates.signature(s)]) for i, s in enumerate(sets)]
    block = pa.table({
        "doc_id": [r[0] for r in rows], "n_shingles": [r[1] for r in rows], "component": [r[2] for r in rows],
        "bits": pa.array([r[3] for r in rows], pa.list_(pa.int64())), "smaller": [True] * 90, "larger": [True] * 90,
    })
    got = set(zip(*near_duplicates._block_pairs(block, 80).to_pydict().values()))
    linked = set()
    for i, x in enumerate(sets):
        for j, y in enumerate(sets):
            both = len(np.intersect1d(x, y))
            if i // 2 != j // 2 and (len(x), i) < (len(y), j) and 100 * both >= 80 * (len(x) + len(y) - both):
                linked.add((i, j))
    assert linked and linked <= got and len(got) < 90 * 89 // 2


def test_contamination_finds_exact_windows(spark):
    item, short = _words(20, 5), ["only", "two"]
    docs = [(1, "a b " + " ".join(item[3:17]) + " c"), (2, " ".join(item[:12])), (3, "x only, TWO y"), *ODD]
    items = [(7, " ".join(item)), (8, " ".join(short)), (9, None), (10, "")]
    out = contamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_hit, r.item_ids, r.contaminated) for r in out.collect()}
    assert got[1] == (14, ["7"], True) and got[2] == (0, [], False) and got[3] == (2, ["8"], True)
    assert all(got[i] == (0, [], False) for i, _ in ODD)


def test_compression_rules(spark):
    draw = random.Random(3)
    prose = " ".join("".join(draw.choice("etaoinshr") for _ in range(draw.randrange(2, 9))) for _ in range(800))
    noise = " ".join("".join(chr(draw.randrange(0x4E00, 0x9E00)) for _ in range(9)) for _ in range(400))
    docs = spark.createDataFrame([(1, prose), (2, "again and again " * 400), (3, noise), *ODD], "doc_id long, text string")
    got = {r.doc_id: r for r in compression.quality_rules(docs).collect()}
    assert got[1].kept and not got[2].kept and not got[3].kept and not got[3].base_failed and len(got) == 9
    assert {r.doc_id for r in compression.passing_documents(docs).collect()} == {i for i, r in got.items() if r.kept}
    assert compression.word_statistics(b"a b c d e x a b c d e\n\nq\nq") == (13, 13, 0, 1, 10)


@pytest.mark.parametrize("size", [220, 290, 350, 450, 600, 900])
def test_short_random_text_is_rejected_and_short_prose_kept(size):
    draw = random.Random(size)  # the random words are made up and stand for no key
    noise = " ".join("".join(draw.choices(string.ascii_letters + string.digits + "+/", k=draw.randrange(4, 12))) for _ in range(200))
    prose = (
        "The river rises in the hills above the town and runs south through orchards and meadows before it meets the sea. In spring the water is high, and "
        "the people who live along the banks move their boats to the upper landing. Most of the houses there were built by fishermen, whose families still own "
        "them. A narrow road leads from the market to the old bridge, where the toll was once taken from every cart that came with grain or wool. The keeper "
        "wrote each payment in a book, and these books are the best record that we have of what was traded in the valley. They show that wool brought more "
        "than grain in nearly every year, and that the trade stopped when the railway came. After that the bridge was used by walkers only, until the council "
        "repaired its arches and opened it again for small cars. Today it carries the road to the school and to the new part of the town on the other side."
    )
    assert [compression._judged([text[:size].encode()], 10, 20)[0][-1] for text in (noise, prose)] == [False, True]


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    docs = [(i, draw.choice(["a", "a", "a", "b", None]), draw.randrange(50)) for i in range(3000)] + [(1, "a", 5)] * 2
    out = mixing.mixed_copies(spark.createDataFrame(docs, "doc_id long, source string, size long")).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in out:
        size[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert r.copies <= 3
    assert len(out) == len(docs) and sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 100 and target[s] <= 3 * size[s] for s in size)
    assert mixing.mixed_copies(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_lattice_sums_over_all_segmentations():
    lattice = lattice_lm.Lattice([b" ", b"a", b"b", b" a", b"ab", b" ab"], np.log([0.1, 0.2, 0.1, 0.2, 0.3, 0.1]))
    ways = 0.1 + 0.2 * 0.1 + 0.1 * 0.3 + 0.1 * 0.2 * 0.1
    assert np.exp(lattice.words([b"ab", b"b"])) == pytest.approx([ways, 0.1 * 0.1])


def test_quality_model_learns_and_scores_odd_texts(spark):
    docs = [(i, " ".join(_words(40, i)) if i % 2 else "!!! ".join(_words(40, i))) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (7000, 0)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in quality_model.quality_scores(spark.createDataFrame(docs + ODD, "doc_id long, text string"), labels).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(200, 300)) and all(0 <= s <= 1 for s in got.values())


def test_url_rules_and_aliases(spark):
    head = '<link rel="canonical" href="https://blocked.example/x">'
    pages = [(1, "https://a.blocked.example/x/1", None), (2, "http://other.example/p", head), (3, "http://www.other.example/p/?utm_source=q", ""), (4, None, None), (5, "no url", head), (6, "https://blocked.example/x", "")]
    rules = spark.createDataFrame([("blocked.example/x", "block"), ("a.blocked.example/x/", "allow")], "rule string, action string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judged_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()}
    assert got == {1: ("a.blocked.example/x/", "allow"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"), 6: ("blocked.example/x", "block")}


def test_url_rules_reach_pages_through_addresses_that_are_no_pages(spark):
    link = lambda to: f'<link rel="canonical" href="https://{to}">'
    pages = [(1, "http://one.example/p", link("blocked.example/x")), (2, "http://two.example/p", link("blocked.example/y")), (3, "http://three.example/p", None), (4, "http://four.example/p", "")]
    rules = spark.createDataFrame([("blocked.example/", "block"), ("good.example/", "allow")], "rule string, action string")
    seen = spark.createDataFrame([("http://two.example/p", "http://good.example/"), ("http://blocked.example/z", "http://three.example/p/")], "from_url string, to_url string")
    got = {r.page_id: r.verdict for r in url_rules.judged_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules, seen).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_secrets_are_told_from_numbers_and_redacted(spark):
    draw = random.Random(6)  # the keys are random and open nothing
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    docs = [(i, f'set token = "{key()}" here' if i % 2 else f"card {draw.randrange(10**15, 10**16)} paid", "f.txt", 1) for i in range(80)] + [(i, t, None, 1) for i, t in ODD]
    docs = spark.createDataFrame(docs, "doc_id long, text string, path string, score int")
    found = secrets.secret_findings(docs)
    assert {r.doc_id: r.secret for r in found.collect()} == {i: bool(i % 2) for i in range(80)}
    clean = {r.doc_id: r.text for r in secrets.redacted(docs, found).collect()}
    assert clean[1] == 'set token = "[secret]" here' and re.fullmatch(r"card \d+ paid", clean[2]) and clean[902] == ""


@pytest.mark.parametrize("others", [0, 60])
def test_whatever_is_assigned_to_a_credential_name_is_redacted(spark, others):
    """Short values, symbols, words and names without spaces, with and without a forest. All credentials are made up and open nothing."""
    texts = {
        'password = "Tr0ub4dor&3" # x': 'password = "[secret]" # x',
        'secret = "correcthorsebatterystaple"': 'secret = "[secret]"',
        'db_password = "k9#Lm2$Qx7!Vb4@Zt"': 'db_password = "[secret]"',
        "API_KEY=3f9a0c77d1e24b5896aa0b1c2d3e4f50 end": "API_KEY=[secret] end",
        "db_password=k9#Lm2$Qx7!Vb4@Zt, next": "db_password=[secret], next",
        '{"user": "bo", "password": "two words 1", "n": 1}': '{"user": "bo", "password": "[secret]", "n": 1}',
        "see https://a.example/p?token=ab12&page=2 now": "see https://a.example/p?token=[secret]&page=2 now",
        "auth: Bearer abc.d3f then": "auth: Bearer [secret] then",
        "Its author: Ann. password =": "Its author: Ann. password =",
        'password = ""': 'password = ""',
    }
    draw = random.Random(8)
    rows = [*texts, *(f'token = "{draw.randbytes(20).hex()}"' if i % 2 else f"card {draw.randrange(10**15, 10**16)} paid" for i in range(others))]
    docs = spark.createDataFrame([(i, t, "f.txt") for i, t in enumerate(rows)], "doc_id long, text string, path string")
    clean = {r.doc_id: r.text for r in secrets.redacted(docs, secrets.secret_findings(docs)).collect()}
    assert [clean[i] for i in range(len(texts))] == list(texts.values())


def test_credentials_without_a_name_are_told_from_harmless_strings(spark):
    """Invented examples drawn with another seed than those that the forest learns from."""
    from pyspark.sql import functions as F

    forest = secrets.fit_forest(secrets.example_findings(spark))
    apart = forest.transform(secrets.example_findings(spark, 15, seed=77)).withColumn("right", (F.col("prediction") == F.col("label")).cast("int"))
    rates = {(r.label, r.named): r.rate for r in apart.groupBy("label", "named").agg(F.avg("right").alias("rate")).collect()}
    assert min(rates.values()) > 0.95, rates
    keys = [("AKIA" + "Q7ZP2MX4LR8TB5WD", 1), ("ghp_" + "a8Kd92LmQpZx71RtYw3VbN6cHs0JfE5uGi4T", 1), ("order-2024-11-05-0000417", 0)]
    texts = [f"use {k} for this" for k, _ in keys] + ["postgres://admin:hunter2x@db.example/main"]
    docs = spark.createDataFrame([(i, t, "notes.txt") for i, t in enumerate(texts)], "doc_id long, text string, path string")
    assert {r.doc_id: r.secret for r in secrets.secret_findings(docs).collect()} == {0: True, 1: True, 2: False, 3: True}


def test_archive_audit_finds_each_damaged_record(spark):
    rows = [("a", 70_000 * i, bytes([i]) * 9) for i in range(50)] + [("b", 0, b""), ("b", 5, None), (None, 1, b"x")]
    tree = lambda r: warc_fixity.merkle_nodes(spark.createDataFrame(r, "file string, offset long, record binary"))
    other = [r for r in rows if r[1] != 140_000] + [("b", 9, b"new")]
    other[0] = ("a", 0, b"changed")
    got = {tuple(r) for r in warc_fixity.damaged_records(tree(rows), tree(other)).collect()}
    assert got == {("a", 0, "changed"), ("a", 140_000, "missing"), ("b", 9, "extra")}


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = lambda i: f"<html><nav><a href=x>Home {i}</a></nav><article><h1>T{i}</h1><p>{' '.join(_words(30, i))} &amp;\n more.<p>End {i}.</article><footer>(c) {i}</footer><script>var a</script></html>"
    pages = [(i, None, page(i)) for i in range(60)] + [(70, "u", None), (71, "u", "")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id int, url string, html string"), fit_pages=40).collect()}
    assert got[70] == got[71] == ""
    assert all(got[i] == f"T{i}\n\n{' '.join(_words(30, i))} & more.\n\nEnd {i}." for i in range(60))


def test_text_probabilities_count_tokens(spark):
    docs = spark.createDataFrame([(1, "A b a", False), (2, "b zzz", True), (3, None, False)], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in lattice_lm.text_probabilities(docs).collect()}
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in (1, 2, 3)] == [(4, 4, 5), (3, 2, 5), (1, 1, 5)]
    assert got[1].base_score == pytest.approx(np.log10([2.1, 1.1, 2.1, 2.1]).sum() - 4 * np.log10(5.4)) and all(r.score < 0 for r in got.values())


def test_each_letter_of_a_long_unseen_word_costs(spark):
    draw = random.Random(9)
    word = "".join(draw.choices(string.ascii_letters + string.digits, k=4000))  # made up
    docs = [(0, "a few known words", False), *((n, word[:n], True) for n in (500, 1000, 4000))]
    got = {r.doc_id: r.score for r in lattice_lm.text_probabilities(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean")).collect()}
    assert got[1000] < 1.8 * got[500] and got[4000] < 3.6 * got[1000]


def test_copies_of_a_page_do_not_fill_the_sample(spark):
    pages = spark.createDataFrame([(f"<p>copied {i % 3}",) for i in range(300)] + [(f"<p>{i}",) for i in range(20)] + [(None,)], "html string")
    assert sorted(page_text._drawn(pages, 50)) == sorted({f"<p>copied {i}" for i in range(3)} | {f"<p>{i}" for i in range(20)})
    assert len(set(page_text._drawn(pages, 10))) == 10


def test_formulas_stay_in_their_paragraph():
    row = "<mtr><mtd><mn>1</mn></mtd><mtd><mn>0</mn></mtd></mtr>"
    html = f"<p>Here <math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math> holds, and <math><mtable>{row}{row}</mtable></math> too.</p>"
    assert [text for _, text, _ in page_text.page_blocks(html)] == ["Here E=mc2 holds, and 1 0 1 0 too."]


def test_blocks_are_described_by_all_their_words_and_names():
    long = " ".join(_words(100, 1))
    x = page_text._described([(("p",), long, 0.0), (("p",), long[: long.rindex(" ")] + " changed", 0.0)])
    assert (x[0] != x[1]).any()
    names = " ".join(f"n{i}" for i in range(20))
    assert page_text.page_blocks(f'<div class="{names} article">x</div>')[0][0][-1] == "article"


def test_a_source_without_words_gets_no_target(spark):
    docs = [(i, "full", 10) for i in range(20)] + [(i, "empty", 0) for i in range(20, 23)]
    out = mixing.mixed_copies(spark.createDataFrame(docs, "doc_id long, source string, size long")).collect()
    assert {(r.target, r.copies) for r in out if r.source == "empty"} == {(0.0, 0)}
    assert sum(r.copies for r in out if r.source == "full") == 20
    only = spark.createDataFrame(docs[20:], "doc_id long, source string, size long")
    assert {r.copies for r in mixing.mixed_copies(only).collect()} == {0}


@pytest.mark.parametrize("gap", [" " * 90, "\n" * 300, "\t \n" * 100])
def test_a_credential_far_from_its_name_is_found(spark, gap):
    """The key is made up and opens nothing."""
    docs = spark.createDataFrame([(1, f'password ={gap}"3f9a0c77d1e24b5896aa0b1c" end', "web")], "doc_id long, text string, path string")
    assert [(r.value, r.secret) for r in secrets.secret_findings(docs).collect()] == [("3f9a0c77d1e24b5896aa0b1c", True)]


def test_links_are_resolved_like_a_browser_does(spark):
    from urllib.parse import urljoin

    from pyspark.sql import functions as F

    page = "http://Site.org/a/b/page.html?x=1#top"
    links = ["next.html", "./next.html", "../up.html", "../../../far.html", "/root.html", "//other.org/p", "https://other.org/q?r=1", "?only=query", "deep/../er/./x.html?q=../1"]
    rows = spark.createDataFrame([(link, page) for link in [*links, "/p?a=1&amp;b=2"]], "link string, url string")
    got = [r[0] for r in rows.select(url_rules.resolved(F.col("link"), F.col("url"))).collect()]
    assert [g.lower() for g in got] == [urljoin(page, link).lower() for link in [*links, "/p?a=1&b=2"]]


def test_a_short_host_is_not_cut_down_to_its_top_domain(spark):
    pages = [(1, "http://m.com/x", None), (2, "http://www.com/x", None), (3, "http://www.m.com/x", None), (4, "http://m.org/y", None)]
    rules = spark.createDataFrame([("m.com/", "block")], "rule string, action string")
    got = {r.page_id: r.verdict for r in url_rules.judged_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_a_long_unspaced_text_is_read_in_bounded_stretches():
    word = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(700_000)).encode()
    parts = lattice_lm.stretches(word)
    assert b"".join(parts) == word and max(map(len, parts)) <= lattice_lm.STRETCH
    for part in parts[:100]:
        part.decode()
    assert lattice_lm.stretches(b"\x80" * 500)[0] == b"\x80" * (lattice_lm.STRETCH - 3)
    lattice = lattice_lm.vocabulary_lattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    begin = time.monotonic()
    both = lattice.words([word, b"ab", word[: len(word) // 2]])
    assert time.monotonic() - begin < 60
    assert both[0] < both[2] < both[1] < 0


def test_a_page_of_a_hundred_thousand_blocks_needs_little_time_and_memory():
    blocks = [(("html", "body", "td"), f"cell {i} {i % 9}", 0.0) for i in range(100_000)]
    before, begin = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, time.monotonic()
    long, short = page_text.BlockLabeller().predict([blocks, blocks[:5]])
    assert len(long) == 100_000 and len(short) == 5
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 200 << 10  # KB
    assert time.monotonic() - begin < 60


def test_pages_read_side_by_side_are_judged_as_if_alone():
    pages = [[(("html", "p"), f"words {i} {k}", 0.0) for k in range(n)] for i, n in enumerate((3, 900, 1, 40, 1500))]
    model = page_text.BlockLabeller()
    for page, together in zip(pages, model.predict(pages)):
        assert together == pytest.approx(model.predict([page])[0], abs=1e-5)


def test_copies_are_sorted_out_once_for_all_steps_that_compare_sets(spark, monkeypatch, capsys):
    read, verified = [], near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, profiles, *rest: read.append(profiles) or verified(pairs, profiles, *rest))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "u v w x y z")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    capsys.readouterr()
    for profiles in read:
        profiles.explain()
    assert read and "Join" not in capsys.readouterr().out


def test_example_findings_do_not_carry_their_texts_in_every_plan(spark):
    """The driver keeps the plans of past queries, so a plan of several MB would fill its memory."""
    assert len(secrets.example_findings(spark)._jdf.queryExecution().toString()) < 200_000


def test_arrays_of_many_tasks_are_put_together(spark):
    """Each of 40 tasks adds an array of several pieces, the last of them shorter."""
    size = 2 * loads.PIECE + 5
    count = lambda batches: np.bincount(np.concatenate([b.column(0).to_numpy() for b in batches]), minlength=size)
    ids = spark.range(0, 4 * size, 1, 40).selectExpr(f"id % {size} AS id")
    assert (loads.summed_arrays(ids, count, size, np.int64) == 4).all()
    known = loads.HashFilter.of(spark.range(0, 4000, 2, 40), "id")
    assert (known.may_hold(np.arange(4000)) == (np.arange(4000) % 2 == 0)).all()
    assert not loads.HashFilter.of(spark.range(0), "id").may_hold(np.arange(9)).any()
