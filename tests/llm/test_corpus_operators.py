"""Corpus operators against plain Python on small rows: nulls, empty texts, ties and repeated rows included."""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from biomecast.llm import (
    chat, cover_tree, decontamination, mixing, recompression, repeated_bytes, repeats, simhash, token_files,
    toxicity, url_filter,
)
from biomecast.llm.components import connected_components

DOCS = "doc_id long, text string, source string, key string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["é́à", "x" * 300]
    passage = " ".join(rng.choices(words, k=60))
    out = [None, "", " \n ", "one two", "la " * 50, "ab cd " * 60]
    for i in range(60):
        body = " ".join(rng.choices(words, k=rng.randint(1, 150)))
        out.append(body if i % 3 else body + "\n" + passage[rng.randint(0, 40):] + " " + body[:30])
    return out + out[8:12]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``key`` clashes with a name the operators use themselves."""
    rows = [(i, t, [None, "a", "b"][i % 3], "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], DOCS).repartition(3)


def test_repeated_passages_match_plain_search(docs, texts):
    listed = [(t or "").encode().split() for t in texts]
    first = {}
    for i, words in enumerate(listed):
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), i)
    for r in recompression.remove_repeated_passages(docs).collect():
        words = listed[r.doc_id]
        gone = {k for at in range(len(words) - 12) if first[tuple(words[at:at + 13])] < r.doc_id for k in range(at, at + 13)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.text.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeated_strings_match_plain_search(docs, texts):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    rows = [*data.values(), data[len(texts) - 1]]
    seen = Counter(t[at:at + 200] for t in rows for at in range(len(t) - 199))
    for r in repeated_bytes.remove_repeated_strings(docs).collect():
        t = data[r.doc_id]
        gone = bytearray(len(t))
        for at in range(len(t) - 199):
            if seen[t[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(t), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))))
        assert bytes(r.rest) == bytes(b for b, g in zip(t, gone) if not g)


def test_many_different_strings_under_one_anchor_stay_apart(spark):
    rows = spark.range(300_000).selectExpr("id as key", "id as doc_id", "lpad(id, 8, '0') as text")
    found = repeats.repeated_windows(
        rows, 8, repeated_bytes.read_bytes,
        lambda u: (np.zeros(len(u.names), dtype=np.uint64), np.ones(len(u.names), dtype=bool)), earlier_only=False)
    assert found.count() == 0


def test_near_duplicate_groups_match_all_pairs(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for a in got:
        reached, todo = {a}, [a]
        while todo:
            x = todo.pop()
            near = {b for b in got if (got[x].fp ^ got[b].fp).bit_count() <= 3 and (got[x].fp ^ got[b].fp) >= 0
                    or ((got[x].fp ^ got[b].fp) & (2**64 - 1)).bit_count() <= 3} - reached
            reached |= near
            todo += near
        assert got[a].component_id == min(reached)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id + 1 AS a", "id AS b").union(spark.sql("SELECT 900L, 901L UNION ALL SELECT 5L, 5L"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts, out_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, out_dir + "/t", path, end_id=2, pieces=token_files.WORD_PIECES)
    plain, start = Tokenizer.from_file(path), 0
    for r in token_files.read_token_files(spark, out_dir + "/t").orderBy("start").collect():
        want = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.tokens) == (start, len(want), want)
        start += len(want)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), ["a", "b", "c", None][min(3, i % 7)], "k") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    sized, plan = mixing.mixing_plan(docs, (1, 2, 3), 3, 17)
    total = sum(1 + i % 40 for i in range(3000))
    targets = {r.source: r for r in plan.collect()}
    assert abs(sum(r.target for r in targets.values()) - total) < 1e-6 * total
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    for source, r in targets.items():
        assert r.target <= 3 * r.source_size and abs(taken[source] - r.target) <= 40
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_preferred_documents_are_sampled_more_often(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "'a b c' AS text", "if(id % 4 = 0, 'x', 'y') AS source")
    mixed = mixing.mix_sources(docs, weights=(1, 1), preference=F.when(F.col("doc_id") % 8 < 4, 4.0).otherwise(1.0))
    n = {r.p: r["count"] for r in mixed.where("source = 'y'").groupBy((F.col("doc_id") % 8 < 4).alias("p")).count().collect()}
    assert n[True] > 1.3 * n[False]


def test_chat_examples_survive_control_strings(spark):
    # Made-up turns that hold the template's own control strings.
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "a\\<|b<\\|c\\", None, ""]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(odd)] + [(1, 4, "us\ner", "end"), (2, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    for conv in (1, 2):
        mine = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(mine), len(loss))
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.chat_examples(turns).where("loss_chars > 0").count() == 1


def test_replaced_words_do_not_hide_a_benchmark_passage(spark):
    item = [f"b{i}" for i in range(30)]
    changed = [("zz" if i % 6 == 5 else w) for i, w in enumerate(item)]
    rows = [(1, "start " + " ".join(item) + " end"), (2, "Start, " + ", ".join(changed).upper()), (3, " ".join(item[:8])),
            (4, None), (5, ""), (1, "start " + " ".join(item) + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "b1 b2")], "item_id long, text string")
    for limit in (10**6, 0):
        got = decontamination.contaminated(docs, items, broadcast_rows=limit).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (2, 7)]


def test_nearest_vectors_match_sorting_all(spark):
    rng = random.Random(1)
    vectors = {i: [rng.randint(-9, 9) for _ in range(6)] for i in range(400)} | {i: [1] * 6 for i in range(400, 500)}
    rows = spark.createDataFrame([*vectors.items(), (999, None)], "vec_id long, vector array<long>")
    got = cover_tree.exact_top_k(rows, rows.where("vec_id % 20 = 0"), 7, data_block=150, query_block=10).collect()
    want = []
    for q in range(0, 500, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == want


def test_url_rules_and_trees(spark):
    cases = [("http://A.com/x", "a.com", "/x", "com/", "allow"), ("http://a.com", "a.com", "", None, None),
             ("http://www.example.com/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("https://b.example.com/en/", "b.example.com", "/en/", "example.com/en/", "block"),
             ("x://q.net/es/1", "q.net", "/es/1", "net/es/", "block"), ("no scheme", "", "", None, None), (None, "", "", None, None)]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    labelled = spark.range(400).selectExpr(
        "if(id % 2 = 0, concat('http://a.org/', id, '?a=1&b=2'), concat('http://b.org/read/', id)) AS url", "1 - id % 2 AS blocked")
    for r in url_filter.filter_urls(pages, labelled, trees=3).collect():
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if verdict else ("allow", "block"))
    fresh = spark.createDataFrame([(1, "http://c.org/77?a=1&b=2"), (2, "http://c.org/read/78")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.filter_urls(fresh, labelled, trees=3).collect()} == {1: "block", 2: "allow"}
    assert {r.verdict for r in url_filter.filter_urls(fresh, labelled.limit(0)).collect()} == {"allow"}


def test_toxicity_on_unseen_documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices([f"w{k}" + "abc"[k % 3] * 3 for k in range(80)], k=40) + ["vile"] * (i % 4 == 0)),
             int(i % 4 == 0), int(i % 8 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, rude int, threat int")
    chain = toxicity.ToxicityChain.fit(table, table.where("doc_id < 800"), ["rude", "threat"])
    got = chain.score(table.where("doc_id >= 800").union(spark.sql("SELECT 5000L, NULL, 0, 0"))).collect()
    assert sum((r.p_rude >= 0.5) == bool(r.rude) for r in got) >= 0.98 * len(got)
    empty = toxicity.ToxicityChain.fit(table, table.limit(0), ["rude"]).score(table.limit(3)).collect()
    assert all(r.p_rude < 0.5 for r in empty)


def test_piecewise_encoding_equals_encoding_whole_texts():
    """Random strings of characters that the tokenizer composes, lower-cases, joins or drops."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    letters = "aeSsTtLlDdMmRrVv''''  .,!12éÉ́̇İiIß  　\n\x0b\x85-_ñΣ中👍"
    drawn = random.Random(3)
    texts = pa.array(["".join(drawn.choices(letters, k=40)) for _ in range(2000)] + ["", None])
    got = token_files.Encoder(tokenizer, token_files.WORD_PIECES)(texts)
    want = token_files.Encoder(tokenizer)(texts)
    assert got.ids.tolist() == want.ids.tolist() and got.offsets.tolist() == want.offsets.tolist()


def test_widely_spread_vectors_still_split_into_nodes():
    points = np.random.default_rng(3).normal(size=(2000, 64))
    leaves, stack = [], [cover_tree.cover_tree(points, np.arange(2000), 256)]
    while stack:
        node = stack.pop()
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
        stack.extend(node.children)
        leaves.extend([] if node.children else [node.rows])
    assert max(map(len, leaves)) <= 256
    assert sorted(np.concatenate(leaves)) == list(range(2000))


def test_short_benchmark_items_are_found_with_every_allowed_replacement(spark):
    docs, items = [], []
    for n in range(3, 16):
        item = [f"n{n}w{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for gone in combinations(range(n), n // 5):
            docs.append((len(docs) * 100 + n, " ".join("zz" if i in gone else w for i, w in enumerate(item))))
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted((d, d % 100) for d, _ in docs)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    docs = spark.createDataFrame([(5, one), (4, one), (4, one), (None, one), (None, two), (None, two), (4, three)],
                                 "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(one, 4), (two, None), (three, 4)]


def test_a_very_common_url_does_not_crowd_out_the_others(spark):
    labelled = spark.range(400).selectExpr(
        "if(id % 2 = 0, concat('http://a.org/', id, '?a=1&b=2'), concat('http://b.org/read/', id)) AS url", "1 - id % 2 AS blocked")
    first = labelled.orderBy(F.xxhash64("url")).limit(1)
    common = first.crossJoin(spark.range(1000)).select("url", "blocked")
    fresh = spark.createDataFrame([(1, "http://c.org/77?a=1&b=2"), (2, "http://c.org/read/78")], "page_id long, url string")
    got = url_filter.filter_urls(fresh, labelled.unionByName(common), max_training_rows=300, trees=3).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow"}
