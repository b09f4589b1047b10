"""Min-max near copies, whitened vectors and fill-in-the-middle texts against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tarmac.llm import fill_in_middle, min_max_copies, whitening

ODD_TEXTS = [(None, "a b c"), (901, None), (902, ""), (903, " \t\n"), (904, "x" * 200_000), (904, "twice the same id"), (905, "Same"), (905, "sAME")]
SCHEMA = "doc_id long, text string"


def components_of_all_pairs(rows, n=5, percent=85):
    """The set sizes and the smallest linked id of each row, with every pair compared."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], len(s), ids[g], r[0] == ids[g]) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("at_once", [(1 << 13, 1 << 20), (16, 2_000)])
def test_components_are_those_of_all_pairs(spark, monkeypatch, at_once):
    """Also with large groups in many blocks, some members of which are linked only through others."""
    monkeypatch.setattr(min_max_copies, "SIGNATURES_AT_ONCE", at_once[0])
    monkeypatch.setattr(min_max_copies, "GRAMS_AT_ONCE", at_once[1])
    monkeypatch.setattr(min_max_copies, "HOT_KEYS", 50)
    pick = random.Random(4)
    base = [[f"W{pick.randrange(300)}" for _ in range(size)] for size in (150, 60, 30, 9, 6, 4, 2)]
    rows = []
    for k in range(400):
        text = list(base[0] if k % 2 else pick.choice(base))
        for _ in range(pick.choice([0, 1, 2, 3, 5])):
            text[pick.randrange(len(text))] = f"w{pick.randrange(300)}"
        rows.append((k, pick.choice([" ", "\n", " \r\t"]).join(text)))
    rows += ODD_TEXTS
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], f"{SCHEMA}, key string, size int")
    found = min_max_copies.near_copies(documents)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == components_of_all_pairs(rows)


def test_no_documents_have_no_components(spark):
    assert min_max_copies.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_min_max_signatures_estimate_similarity():
    gram, estimates = np.random.default_rng(1), []
    for _ in range(60):
        a = gram.integers(0, 1 << 63, 300).astype(np.uint64)
        values = min_max_copies.signatures([a[:260], a[40:]])
        estimates.append((values[0] == values[1]).mean())
    assert abs(np.mean(estimates) - 220 / 300) < 0.01
    assert np.var(estimates) < 0.73 * 0.27 / (2 * min_max_copies.HASHES) * 1.5


def whitened_locally(vectors):
    x = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    places = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    return n, ((n * x - sums) ** 2).sum(axis=1), places, values[::-1] / values.sum()


def test_whitened_vectors_are_those_of_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 8)
    monkeypatch.setattr(whitening, "BLOCKS_AT_ONCE", 2)
    vectors = np.random.default_rng(3).normal(size=(80, 5)) * [5, 4, 3, 2, 1]
    vectors[40:] = vectors[0]
    rows = [(k, v.tolist(), k) for k, v in enumerate(vectors)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [1.0, float("-inf"), 1.0, 1.0, 1.0]]
    rows += [(100 + k, v, 0) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row long").repartition(7)
    found = whitening.whitened(df, components=3).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(k, c) for k in range(80) for c in (1, 2, 3)]
    n, deviation, places, explained = whitened_locally(vectors)
    assert {r.n for r in found} == {n} == {40}
    assert [r.deviation for r in found[::3]] == deviation.tolist()
    got = np.array([r.whitened for r in found]).reshape(-1, 3)
    signs = np.sign((got * places[:, :3]).sum(axis=0))
    assert np.allclose(got * signs, places[:, :3], atol=1e-9)
    assert np.allclose([r.explained for r in found[:3]], explained[:3])
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert whitening.whitened(df).collect() == []


def test_vectors_of_other_lengths_are_an_error(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="length"):
        whitening.whitened(df)


def training_text(doc_id, text):
    """Number of lines, form, lengths and training text by slicing the whole text."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [5, 1 << 16])
def test_frames_are_cut_like_whole_texts_and_restore_them(monkeypatch, frame):
    monkeypatch.setattr(fill_in_middle, "FRAME", frame)
    pick = random.Random(1)
    for k in range(1500):
        text = "".join(pick.choice(["a\n", "é", "\n", "b c", "𝄞", "<", "P>", "S", "<S", "\r"]) for _ in range(pick.randint(0, 40)))
        marked = any(mark in text for mark in ("<P>", "<S>", "<M>"))
        *facts, stream = fill_in_middle.arrange(k, fill_in_middle.frames_of(text.encode(), frame), marked, "7", 100, 50)
        assert (*facts, b"".join(fill_in_middle.pieces(stream)).decode()) == training_text(k, text)
        assert b"".join(fill_in_middle.restored(stream, facts[1])).decode() == text


def test_training_texts_and_digests_of_documents(spark):
    long = "".join(f"line {k} é\n" for k in range(40_000))
    rows = [*ODD_TEXTS, (906, long), (907, long + "<M>"), (908, "one\ntwo\nthree"), (909, "\n\n\n")]
    stored = fill_in_middle.store(spark.createDataFrame([(*r, "x") for r in rows], f"{SCHEMA}, frames string"))
    want = sorted(((i, *training_text(i, t or "")) for i, t in rows), key=str)
    found = fill_in_middle.fill_in_middle(stored).collect()
    assert sorted(((*r[:-1], b"".join(fill_in_middle.pieces(bytes(r.output))).decode()) for r in found), key=str) == want
    digests = {tuple(r) for r in fill_in_middle.digests(stored).collect()}
    sha = {(i, t): hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}
    assert digests == {
        (i, *(facts := training_text(i, t or ""))[:-1], hashlib.sha256(facts[-1].encode()).hexdigest(), sha[i, t]) for i, t in rows
    }
    unchanged = fill_in_middle.fill_in_middle(stored, changed=0)
    assert {r.form for r in unchanged.collect()} == {"plain"}
    assert fill_in_middle.digests(stored.limit(0)).collect() == []
