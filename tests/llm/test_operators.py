"""Each operator against a brute-force version, a round trip or held-out accuracy. All
texts, pages and vectors here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from vitalflow.llm import components, fingerprints, html_text, labelled, mixing, near_dedup, packing, quality, ranks, sharding, text_words, token_counts, topk_search, toxicity
from vitalflow.llm.bin_plan import plan_bins
from vitalflow.sources.tables import read_table

WORDS = "river stone under Light seven quiet harbour green over old maps Paper told winter the a of and".split()
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts(n: int) -> list[str | None]:
    """Random texts, some with one word changed, repeated, empty, blank, null or odd."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(n)]
    changed = [f"{t} {rng.choice(WORDS)}" for t in texts[: n // 2]]
    return [*texts, *changed, *texts[:5], None, "", " \t\n", "one", "Two words", "Ünïcode stays \U0001f600  x", "long " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4]) for i, t in enumerate(made_up_texts(60))]
    return spark.createDataFrame([*rows, (None, "no key here", "a")], "doc_id long, text string, source string").repartition(3)


def plain_simhash(text: str | None) -> int:
    words = [w for w in (text or "").encode().lower().replace(b"\n", b" ").replace(b"\t", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def reachable(nodes: list, linked) -> dict:
    smallest, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in product(nodes, nodes):
            if linked(a, b) and smallest[b] < smallest[a]:
                smallest[a], changed = smallest[b], True
    return smallest


@pytest.mark.parametrize("bits", [2, 3])
def test_near_duplicate_groups_match_all_pairs(docs, bits):
    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    prints = {r["doc_id"]: plain_simhash(r["text"]) for r in rows}
    want = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
    got = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(docs, 3, bits).collect()}
    assert {k: int(r["fingerprint"], 16) for k, r in got.items() if k is not None} == prints
    assert {k: r["component_id"] for k, r in got.items() if k is not None} == want
    kept = near_dedup.drop_near_duplicates(docs, 3, bits)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.filter("doc_id is not null").collect()) == sorted(set(want.values()))


def test_one_row_stays_of_each_near_duplicate_group(spark):
    rows = [(1, "a b c d e", 1), (1, "a b c d e", 2), (2, "a b c d e", 3), (None, "a b c d e", 4), (None, "only keyless rows", 5), (None, "only keyless rows", 6),
            (None, "another keyless text", 7), (3, None, 8), (4, "", 9), (5, "one of its own", 10), (5, "the key again", 11)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept_id int")
    got = near_dedup.drop_near_duplicates(df, 3, 2)
    assert got.columns == df.columns
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in got.collect()) == sorted([
        ("1", "a b c d e"), ("None", "only keyless rows"), ("None", "another keyless text"), ("3", ""), ("5", "one of its own"), ("5", "the key again")])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(60)] + [(1000 + i, 500) for i in range(1, 40)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {1000 + i: 500 for i in range(1, 40)}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-300, 300, 12).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[i][1]) for i in range(40)] + [(400, [5, 5]), (401, [2**40, -3]), (402, [0] * 12), (403, None), (None, [1] * 12)]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    asked = {i: v for i, v in vectors if i is not None and v and i % 7 == 0}
    got = defaultdict(list)
    for r in topk_search.search(topk_search.build_index(df, "vec_id", "vector"), df.filter("vec_id % 7 = 0"), 5, "vec_id", "vector").orderBy("rank").collect():
        got[r["query_id"]].append((r["key"], r["score"]))
    for i, q in asked.items():
        scores = [(-sum(a * b for a, b in zip(q, v)), k) for k, v in vectors if k is not None and v and k != i and len(v) == len(q)]
        assert got[i] == [(k, -s) for s, k in sorted(scores)[:5]]


@pytest.mark.parametrize("shift, copies", [(0, 0), (10_000, 0), (0, 1500)])
def test_search_reads_part_of_the_postings_and_loses_no_member(shift, copies):
    rng = np.random.default_rng(3)
    values = rng.normal(shift, 60, (4000, 16)).astype(np.int64)
    values[:copies] = values[0]
    block, read = topk_search.PostingBlock(values), 0
    for i in range(0, 4000, 200):
        members, postings = block.possible_members(values[i], np.arange(4000) == i, 5)
        scores = np.delete(values @ values[i], i)
        good = np.flatnonzero(values @ values[i] >= np.sort(scores)[-5])
        assert set(good) - {i} <= set(members) and i not in members
        read += postings
    assert read < 0.7 * 20 * values.size


def test_search_keeps_every_vector_where_all_tie():
    block = topk_search.PostingBlock(np.full((50, 3), 7))
    for query in ([0, 0, 0], [1, -2, 5]):
        assert len(block.possible_members(np.array(query), np.arange(50) == 3, 5)[0]) == 49


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks_ = scores.argsort().argsort() + 1
    ones = labels.sum()
    return (ranks_[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(labels) - ones))


def test_classifiers_rank_held_out_documents(spark, medium_dir):
    docs, labels = read_table(spark, medium_dir, "documents"), read_table(spark, medium_dir, "labels")
    held = docs.join(labels, "doc_id").filter(labelled.is_held_out(F.col("doc_id")))
    model, chain = quality.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels)
    scored = held.select("quality", "toxic", quality.quality_score(F.col("text"), model).alias("q"), toxicity.toxicity_scores(F.col("text"), chain)["toxic"].alias("t")).toPandas()
    assert auc(scored["q"].to_numpy(), scored["quality"].to_numpy()) > 0.9
    assert auc(scored["t"].to_numpy(), scored["toxic"].to_numpy()) > 0.9


def test_words_have_forms_of_their_own():
    words = [f"{a}{b}{c}" for a, b, c in product("bdfgklmnprst", "aeiou", "bdfgklmnprst")]
    assert len(set(quality.WordForms().of(" ".join(words)).tolist())) > 0.98 * len(words)


def test_held_out_rows_follow_the_checksum_of_their_key(spark):
    rows = spark.range(50).select("id", labelled.is_held_out(F.col("id")).alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 4 == 2) for r in rows)


def test_classifiers_without_labels_give_even_scores(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model, chain = quality.fit_quality(docs, none), toxicity.fit_toxicity(docs, none)
    row = docs.select(F.min(quality.quality_score(F.col("text"), model)), F.max(toxicity.toxicity_scores(F.col("text"), chain)["toxic"])).first()
    assert row[0] == pytest.approx(0.5) and row[1] == pytest.approx(0.5)


def plain_fingerprint(spark, text: str | None) -> list[int]:
    words = (text or "").lower().split()
    parts = [f"{a} {b}" for a, b in zip(words, words[1:])] or words
    if not parts:
        return [0, 0]
    out = []
    for seed in fingerprints.SEEDS:
        hashed = spark.createDataFrame([(p,) for p in parts], "t string").select("t", F.xxhash64(F.lit(seed), "t").alias("h")).collect()
        total = sum(len(r["t"]) for r in hashed)
        out.append(sum(1 << b for b in range(64) if 2 * sum(len(r["t"]) for r in hashed if r["h"] >> b & 1) > total))
    return out


def test_fingerprints_match_plain_votes_and_the_radius_search_all_pairs(spark, docs):
    got = fingerprints.fingerprints(docs.filter("doc_id is not null"), ["doc_id"])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = {r["doc_id"]: (r["f0"], r["f1"]) for r in got.collect()}
    for i in (0, 7, 95, 96, 97, 98, 99):
        assert [x % 2**64 for x in rows[i]] == plain_fingerprint(spark, texts[i])
    distinct = set(rows.values())
    bits = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))
    want = {(a, b) for a in distinct for b in distinct if bits(a, b) <= 12}
    found = fingerprints.within_radius(got, got, 12).collect()
    assert sorted(((r["query_f0"], r["query_f1"]), (r["f0"], r["f1"])) for r in found) == sorted(want)
    for radius in (0, 3):
        near = {r["doc_id"]: r["n_near"] for r in fingerprints.near_counts(got.where("doc_id % 5 = 0"), got, radius).collect()}
        assert near == {i: sum(bits(rows[i], other) <= radius for other in rows.values()) for i in rows if i % 5 == 0}


def test_terms_of_a_fold_are_chosen_without_it(spark):
    """Insults are made-up words; each stands in documents of one fold alone."""
    rows = [(f"plain {i} zorkface{i % 5} x", 1, i % 5) for i in range(50)] + [(f"plain {i}", 0, i % 5) for i in range(200)]
    own, *without = toxicity.abusive_terms(spark.createDataFrame(rows, "text string, label int, fold int"))
    for k, chosen in enumerate(without):
        insults = [toxicity.terms_of(f"zorkface{i}")[0] for i in range(5)]
        assert [t in chosen for t in insults] == [i != k for i in range(5)] and all(t in own for t in insults)


def test_next_below_runs_in_a_circle(spark):
    ids = [5, -3, 9, 9, None, 100, 42]
    got = {r["k"]: r["next"] for r in ranks.next_below(spark.createDataFrame([(i,) for i in ids], "k long").repartition(4), "k").collect()}
    assert got == {100: 42, 42: 9, 9: 5, 5: -3, -3: 100}


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs, [5, 2, 1], 1.5, 2).collect()
    text = {r["doc_id"]: r for r in docs.collect()}
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        source = text[r["doc_id"]]["source"]
        assert r["size"] == len([w for w in (text[r["doc_id"]]["text"] or "").split() if w] if " " not in (text[r["doc_id"]]["text"] or "") else "Ünïcode stays x x".split(" "))
        sizes[source] += r["size"]
        taken[source] += r["size"] * r["copies"]
        largest[source] = max(largest[source], r["size"])
        target[source] = r["target"]
        assert r["copies"] in (0, 1, 2)
    weights, want, full = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        want = {s: 2 * sizes[s] if s in full else left * weights[s] / sum(w for t, w in weights.items() if t not in full) for s in weights}
        over = {s for s in weights if want[s] > 2 * sizes[s] + 1e-9}
        if not over:
            break
        full |= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6 for s in weights)
    mixed = mixing.mixed_documents(docs, [5, 2, 1], 1.5, 2)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})


def test_shards_are_even_and_share_the_mixture(spark):
    rows = spark.range(5003).selectExpr("id as doc_id", "case when id % 3 = 0 then 'hot' when id % 11 = 0 then null else concat('s', id % 5) end as source", "id as place", "id as slot")
    got = sharding.interleave_into_shards(rows, 7).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == 5003 and sizes.max() - sizes.min() <= 1 and list(sizes.index) == list(range(7))
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    shares = got.groupby([got["source"].fillna("-"), "shard"]).size().unstack()
    assert (shares.max(axis=1) - shares.min(axis=1)).max() <= 2


def test_rows_of_many_small_sources_spread_over_all_shards(spark):
    rows = spark.range(24_000).selectExpr("id as doc_id", "case when id < 8000 then concat('own', id) else 'large' end as source")
    small = sharding.interleave_into_shards(rows, 20).filter("source != 'large'").groupBy("shard").count().collect()
    assert len(small) == 20 and all(300 < r["count"] < 500 for r in small)


def test_packed_pieces_hold_the_tokenizers_ids(docs):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    pieces = packing.tokenize_pieces(docs.filter("doc_id is not null"), BYTE_BPE, 64, 2, with_ids=True)
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_pieces(pieces, 64).orderBy("doc_id", "piece").collect():
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and (r["length"] == 64 or r["piece"] == 0)
        ids[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in docs.filter("doc_id is not null").collect():
        assert ids[r["doc_id"]] == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_ids_of_odd_texts_are_those_of_the_whole_text():
    tokenizer, rng = Tokenizer.from_file(BYTE_BPE), random.Random(6)
    parts = [*" \n\t\r\x0b\x1c\x1f\x85\xa0\u2003\u3000\u200b'!.-sx\u00e97\u0301", "  ", "   ", "'ll", "<|endoftext|>", "<|endo", "word", "\U0001f600", "\u0e01\u0e33"]
    texts = [" " * 1_500_000, "a <|endoftext|> b<|endoftext|>", "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000))]
    ids, edges = text_words.WordEncoder(BYTE_BPE).encode_texts(pa.array([*texts, None]))
    for text, start, end in zip([*texts, ""], edges, edges[1:]):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:99])


def test_bin_plans_are_complete_and_near_the_bound():
    rng = np.random.default_rng(4)
    for n in (1, 3, 50, 20_000):
        counts = np.bincount(rng.integers(1, 129, n), minlength=129)
        plan = plan_bins(counts, 128)
        held = np.zeros(129, int)
        for bins in plan:
            assert sum(length * k for length, k in bins.contents) <= 128
            for length, k in bins.contents:
                held[length] += bins.count * k
        assert (held == counts).all()
        assert sum(b.count for b in plan) <= 1.02 * (counts * np.arange(129)).sum() / 128 + 2


PAGE = """<html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body class="header"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a><li>About</ul></nav><div class="ad">Buy this</div><div id="cookie-notice">We use cookies</div>{open}
<h1>A  title</h1><p>First <b>bold</b> &amp; <a href="x>y">linked</a><br>text.<p>Short.<form><input name=q><p>Search here</p></form><aside>Side</aside><!-- gone <p>x</p> -->
<p>Last paragraph of the article, which is long enough to be one, with more than eighty-six characters in a row.</p>{shut}
<section class="comments"><article class="comment"><p>Reader says something quite long that should not be in the text at all, not at all.</p></article></section>
<footer>&copy; 2024</footer></body></html>"""


@pytest.mark.parametrize("parts", [("<article>", "</article>"), ("<div>", "</div>")])
def test_html_keeps_the_article_alone(parts):
    text = html_text.main_text(PAGE.format(open=parts[0], shut=parts[1]))
    assert text == ("A title\n\nFirst bold & linked text.\n\nShort.\n\nLast paragraph of the article, which is long enough to be one, "
                    "with more than eighty-six characters in a row.")


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<script>x", "<!-- x", "<article></article>"])
def test_html_without_text(page):
    assert html_text.main_text(page) in ("", "<", "<p")


def test_html_after_a_script_that_compares():
    page = "<script>for(i=0;i<n;i++)f(i)</SCRIPT ><article><p>The article.</p><style>a<b{}</style><p>Its end.</p></article><script>x<y</script>"
    assert html_text.main_text(page) == "The article.\n\nIts end."


@pytest.mark.parametrize("around", ['<div class="content-sidebar-wrap">{}</div>', '<div class="layout with-sidebar"><div id="has-menu">{}</div></div>', '<form id="page">{}</form>'])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_html_article_in_an_element_with_a_marked_word(around, article):
    text = "A paragraph of the article that is made long enough to be taken for one on a page without marks."
    inside = article.format(f"<p>{text}</p>") + '<div class="sidebar"><p>Beside it.</p></div><aside><article>Another one.</article></aside>'
    assert html_text.main_text(f"<nav>Home</nav>{around.format(inside)}<footer>End</footer>") == text


def test_html_keeps_blocks_of_links_in_an_article():
    sources = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(4))
    page = f"<a href=/>Home</a><article><h1><a href=/t>Title</a></h1><p>Text.</p><ul>{sources}</ul><p>More.</p><p><a href=/n>Last</a></p></article>"
    assert html_text.main_text(page).split("\n\n") == ["Title", "Text.", *(f"Source {i}" for i in range(4)), "More.", "Last"]


@pytest.mark.parametrize("part", ['<h2 id="related-work">Kept.</h2>', '<section id="search-methods"><p>Kept.</p></section>', '<p class="social-history">Kept.</p>',
                                  '<h3 id="comments">Kept.</h3>', '<p class="notice">Kept.</p>', '<div class="menu-engineering">Kept.</div>'])
def test_html_keeps_article_parts_named_after_their_topic(part):
    assert html_text.main_text(f"<article><p>Before.</p>{part}<p>After.</p></article>") == "Before.\n\nKept.\n\nAfter."


def test_html_leaves_marked_parts_of_an_article_out():
    parts = '<div class="share-buttons">A</div><ul class="box related-posts"><li>B</ul><div role="complementary">C</div><div class="ad">D</div>'
    assert html_text.main_text(f"<article><p>Text.</p>{parts}</article>") == "Text."


def test_html_without_marks_keeps_title_and_end():
    text = "A paragraph that is long enough to be taken for the article of a page without any marks at all."
    links = "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(5))
    page = f"<ul>{links}</ul><h1><a href=/t>Title</a></h1><p>{text}</p><ul>{links}</ul><p>The end.</p><ul>{links}</ul>"
    assert html_text.main_text(page).split("\n\n") == ["Title", text, *(f"Link {i}" for i in range(5)), "The end."]


@pytest.mark.parametrize("part", ["a<b c ", "<!", "<a \"", "<div class=a ", "<div class='", "<p class=ad>", "</p>", "<!--", "<script>", "&", "<div>"])
def test_html_time_grows_with_the_length(part):
    """Made-up broken markup of a megabyte, alone, in a tag and with an end."""
    for page in (part * (1_000_000 // len(part)), f"<div {part * (1_000_000 // len(part))}>", part * (1_000_000 // len(part)) + ">\"'>"):
        start = time.process_time()
        html_text.main_text(page)
        assert time.process_time() - start < 5


def test_html_long_comments_do_not_replace_a_short_article():
    comments = f'<section id="comments"><article><p>{"A reader writes more. " * 20}</p></article></section>'
    for page in ("<article><p>Short.</p>{}</article>", "<article><p>Short.</p></article>{}", f"<div><p>{'Short. ' * 15}</p></div>{{}}"):
        assert set(html_text.main_text(page.format(comments)).split()) == {"Short."}


def test_token_counts_match_the_unigram_tokenizer(spark, docs, small_dir):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = token_counts.unigram_vocabulary(model)
    bytes_ = [(f"<0x{i:02X}>", -1000.0) for i in range(256)]
    lowest = min(score for _, score in vocabulary)
    whole = Tokenizer(models.Unigram([("<unk>", lowest), *vocabulary, *[(b, lowest) for b, _ in bytes_]], unk_id=0, byte_fallback=True))
    whole.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
    spaced = [" " * 16 + "x", "if a:" + " " * 8 + "b  c", "a ", "  ", " " * 40, "a▁ b ▁▁c", "\t  tab"]
    assert token_counts.WordTokens(vocabulary).of_text(spaced[0]) == 2
    assert not any("▁" in piece.lstrip("▁") for piece, _ in vocabulary)
    texts = docs.select("text").unionByName(read_table(spark, small_dir, "documents").select("text")).unionByName(spark.createDataFrame([(t,) for t in spaced], "text string"))
    for r in texts.select("text", token_counts.token_count(F.col("text"), model).alias("n")).collect():
        assert r["n"] == len(whole.encode(r["text"] or "", add_special_tokens=False).ids), r["text"]


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_dedup.near_duplicate_groups(none, 3, 2).count() == 0
    assert mixing.mix_sources(none, [5, 2, 1], 1.5).count() == 0
    assert sharding.interleave_into_shards(none.drop("text"), 4).count() == 0
    assert packing.pack_pieces(packing.tokenize_pieces(none, BYTE_BPE, 64, 2), 64).count() == 0
    assert fingerprints.fingerprints(none, ["doc_id"]).count() == 0
    assert none.select(html_text.extract_text(F.col("text"))).count() == 0
    vectors = spark.createDataFrame([], "k long, v array<long>")
    assert topk_search.search(topk_search.build_index(vectors, "k", "v"), vectors, 5, "k", "v").count() == 0
