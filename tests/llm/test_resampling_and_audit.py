"""Importance resampling, source divergence and embedding groups against plain Python on small rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from biomecast.llm import divergence, embedding_duplicates, importance

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, long, without words, with letters beyond ASCII, and repeated."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"] + ["É́A", "no-break\xa0space", "3rd", "中文", "İ"]
    texts = [None, "", " \n", "...", "B" * 200_000, "one two"]
    texts += [" ".join(rng.choices(words[:5 + i % 24], k=rng.randint(1, 90))) for i in range(80)]
    out = [(i, t, [None, "en", "de"][i % 3], ["s1", "s2", None, "s3", ""][i % 5], "x", "y") for i, t in enumerate(texts)]
    return out + out[-2:]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """``n`` and ``p`` clash with names that the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n string, p string").repartition(3)


def test_resampling_matches_a_plain_ranking(spark, docs, rows):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        found = word.findall((text or "").translate(LOWER))
        return len(found), [zlib.crc32(f.encode()) % 97 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    target = ["ax ay az", "中文 3rd, AX", None]
    corpus, wanted = Counter(), Counter()
    for r in rows:
        corpus.update(features(r[1])[1])
    for t in target:
        wanted.update(features(t)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 97) / ((corpus[b] + 1) * (t_all + 97)))) for b in range(97)]
    want, able = [], []
    for i, text, *_ in rows:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        (able if n >= 20 else want).append((i, len(found), weight, score, None))
    able.sort(key=lambda r: (-r[3], r[0]))
    want += [(*r[:4], k + 1 if k < len(able) * 25 // 100 else None) for k, r in enumerate(able)]
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for head in (5, 1000):  # frequent features are only a short cut
        got = importance.resample(docs, targets, buckets=97, sample_docs=20, head_size=head).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert importance.resample(docs.limit(0), targets).count() == 0
    assert importance.resample(docs, targets.limit(0)).count() == len(rows)


def test_divergence_matches_exact_sums(docs, rows):
    term = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = term.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    want = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]
        groups = [g for g in counts if g[0] == lang]

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        own = {s: shares(counts[lang, s]) for _, s in groups}
        whole = shares(sum((counts[g] for g in groups), Counter()))
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-((p[t] - q) ** 2 // q), t.encode()) for t, q in whole.items() if counts[lang, s][t] and p[t] > q]
            want += [(lang, s, "pair", o.decode(), -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))]
            want += [(lang, s, "term", o.decode(), -v, i + 1) for i, (v, o) in enumerate(sorted(terms)[:7])]
    for block_rows in (10, 200_000):
        assert sorted(map(tuple, divergence.source_divergence(docs, top=7, block_rows=block_rows).collect())) == sorted(want)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_few_shares_at_a_time_give_the_same_sums(monkeypatch):
    import pyarrow as pa
    terms = pa.table({"source": ["a", "b", "a", "c"], "term": ["t", "t", "u", "v"], "p": [5, 9, 7, 4]})
    groups = pa.table({"of": ["en"] * 3, "name": ["a", "b", "c"], "absent": [1, 2, 3]})
    want = divergence.pair_sums(terms, groups)
    monkeypatch.setattr(divergence, "CELLS", 3)
    assert divergence.pair_sums(terms, groups) == want


@pytest.mark.parametrize("spread", [0.02, 0.04])
def test_embedding_groups_find_the_links_of_all_pairs(spark, spread):
    """Single vectors, pairs, and two large groups of copies; at the wider spread some copies are no longer linked."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 32)) / np.sqrt(32)
    copies = np.concatenate([np.repeat(base[:1], 300, axis=0), np.repeat(base[1:2], 40, axis=0), base[100:160]])
    vectors = np.concatenate([base, copies + spread * rng.normal(size=copies.shape)])
    vectors[7] *= 1e-200
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[-1], (2000, None), (2001, [0.0] * 32), (2002, [float("nan")] + [1.0] * 31), (2003, [None, 1.0]), (2004, []), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    unit = vectors / np.abs(vectors).max(axis=1)[:, None]
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    want, reached = linked.sum(axis=1) - 1, np.arange(len(unit))
    for _ in range(20):
        reached = np.where(linked, reached[None, :], len(unit)).min(axis=1)
    got = {r.vec_id: r for r in embedding_duplicates.duplicate_vectors(table, block=64).collect()}
    assert set(got) == {*range(len(unit)), *range(2000, 2005)}
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i in range(2000, 2005))
    found = np.array([got[i].n_links for i in range(len(unit))])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum() > 0
    assert np.mean([got[i].component_id == reached[i] for i in range(len(unit))]) >= 0.99
    assert embedding_duplicates.duplicate_vectors(table.limit(0)).count() == 0
