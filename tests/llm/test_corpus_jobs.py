"""The corpus jobs and the pipeline over a folder of small tables, against plain Python.

All texts, URLs and chat turns are made up for the test.
"""

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from biomecast.llm import (
    cover_tree, decontamination, mixing, recompression, repeated_bytes, simhash, token_files, toxicity, url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = [f"w{i}" for i in range(400)] + ["É", "x\x85y", "<|endoftext|>", "A<|startoftext|>b"]
    out = {i: " ".join(rng.choices(words, k=rng.randint(1, 120))) for i in range(90)}
    out |= {90: None, 91: "", 92: " \n", 93: out[5], 94: out[5] + " more", 95: "long " * 60_000, 96: "vile " * 30, 97: "  " + out[6]}
    return out


@pytest.fixture(scope="module")
def items(texts):
    """Items from documents, one with a replaced word, one that is in no document."""
    cut = texts[next(i for i in range(90) if len(texts[i].split()) > 60)].split()
    return {1: " ".join(cut[5:40]), 2: " ".join(w if k % 9 else "other" for k, w in enumerate(cut[20:50])), 3: " ".join(f"n{i}" for i in range(20)), 4: None}


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(1)
    docs = [(i, t, "en", [None, "a", "b", "c"][i % 4], len(t or "")) for i, t in texts.items()]
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(130)] + [(130, None), (140, [None] * 5), (160, [float("inf")] * 5)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": (list(items.items()), "item_id long, text string"),
        "labels": ([(i, 1, int(i == 96)) for i in range(0, 98)], "doc_id long, quality int, toxic int"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
        "pages": ([(1, "http://a.com/x"), (2, "http://q.net/es/1"), (3, None)], "page_id long, url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def test_neighbours_use_rounded_components(spark, folder):
    data = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = []
    for q in (i for i in data if i % 20 == 0):
        best = sorted((-int(np.dot(data[q], v)), i) for i, v in data.items() if i != q)[:20]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(tuple(r)[:4] for r in cover_tree.embedding_neighbours(spark, folder).collect()) == sorted(want)


def test_token_checksums_follow_the_tokenizer(spark, folder, texts):
    from tokenizers import Tokenizer
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    got = {r.doc_id: r for r in token_files.document_tokens(spark, folder).collect()}
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_special_tokens_can_be_read_as_letters(spark, out_dir):
    docs = spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for special in (True, False):
        token_files.write_token_files(docs, f"{out_dir}/{special}", path, 2, token_files.WORD_PIECES, special_tokens=special)
        assert (49407 in token_files.read_token_files(spark, f"{out_dir}/{special}").first().tokens) == special


def test_mix_targets_match_filling_by_hand(spark, folder, texts):
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    source = {i: [None, "a", "b", "c"][i % 4] for i in texts}
    own = {s: sum(n for i, n in size.items() if source[i] == s) for s in ("a", "b", "c", None)}
    weight, target, open_ = dict(zip(own, (1, 2, 3, 1))), {}, set(own)
    while open_:  # fill sources up to three times their size until none is above
        left = sum(own.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * own[s]}
        target |= {s: 3 * own[s] for s in full} or share
        open_ -= full or open_
    taken = dict.fromkeys(own, 0)
    for r in mixing.source_mix(spark, folder).collect():
        assert (r["size"], r.source_size) == (size[r.doc_id], own[source[r.doc_id]]) and r.taken <= 3 * r["size"]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(n for i, n in size.items() if source[i] == s) for s in own)


def test_fingerprints_match_counting_bits(spark, folder, texts):
    for r in simhash.document_groups(spark, folder).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        if len(words) > 5000:
            continue
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert int(r.fingerprint, 16) == sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert len(r.fingerprint) == 16 and r.component_id <= r.doc_id


def test_benchmark_overlaps_match_sliding_windows(spark, folder, texts, items):
    def words(t):
        return re.findall(r"[^\W_]+", (t or "").lower())
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(spark, folder).collect()}
    want = set()
    for i, t in texts.items():
        d = words(t)[:2000]
        for k, item in items.items():
            b = words(item)
            for shift in range(-len(b), len(d)):
                same = [0 <= shift + j < len(d) and d[shift + j] == w for j, w in enumerate(b)]
                if any(sum(same[a:a + 15]) >= 12 for a in range(len(b) - 14)):
                    want.add((i, k))
    assert got == want and {k for _, k in want} == {1, 2}


def test_other_jobs_cover_every_row(spark, folder, texts):
    assert {r.page_id: r.rule for r in url_filter.page_verdicts(spark, folder).collect()} == {1: "com/", 2: "net/es/", 3: None}
    for job in (recompression.passages_removed, repeated_bytes.strings_removed, toxicity.document_toxicity):
        assert sorted(r.doc_id for r in job(spark, folder).collect()) == sorted(texts)


def test_pipeline_runs_and_numbers_all_tokens(spark, folder):
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert rows and [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    left = {r.doc_id for r in rows}
    assert 93 not in left  # a copy of an earlier document
    assert not left & {r.doc_id for r in decontamination.benchmark_overlaps(spark, folder).collect()}


def test_stages_hand_on_columns_of_any_name(spark, folder):
    names = ["p_toxic", "odds", "whole", "in_rank", "first_rank", "_row", "row", "number", "content", "copies", "a.b", "p", "_source"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").unionByName(spark.sql(
        "SELECT CAST(NULL AS long) AS doc_id, text, 'en' AS lang, source, n_chars FROM parquet.`{0}/documents.parquet` WHERE doc_id < 90".format(folder)))
    docs = docs.select("*", *[F.concat(F.lit(n), F.coalesce("source", F.lit(""))).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[n] == n + (r["source"] or "") for r in rows for n in names)
        assert stage(spark, docs.limit(0), folder).count() == 0
    leaked = corpus_pipeline.drop_contaminated(spark, docs, folder)
    found = {r.doc_id for r in decontamination.benchmark_overlaps(spark, folder).collect()}
    lost = docs.where(F.col("doc_id").isin(*found)).select("text").distinct()
    assert leaked.join(lost, "text", "left_semi").count() == 0
