"""Quality scores, hash-tree proofs and filter audits against plain versions on small rows made up for the tests."""

import hashlib
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import filteraudit, merkle, scorer

RNG = np.random.default_rng(5)
GOOD = [" ".join(RNG.choice(["tor", "mel", "quin", "übar", "lo", "ses", "Ada."], n)) for n in (1, 49, 50, 60, 300)]
VARIED = " ".join(f"w{i}" for i in range(80))
# Invented rows: copies, NULLs, blank, shouting, symbols, a repeated id and a missing one.
TEXTS = [*GOOD, GOOD[3], VARIED, VARIED, VARIED.upper(), VARIED + " #", None, "", "", " \n", "É" * 90, "same " * 70, VARIED * 40]
ROWS = [(i * 3 % 17, t, ["a", None, "b", ""][i % 4], "x", "y") for i, t in enumerate(TEXTS)]
ODD = [(5, dict((r[0], r[1]) for r in ROWS)[5], "a", "x", "y"), (None, VARIED, "b", "x", "y")]
SCHEMA = "doc_id bigint, text string, source string, part string, failed string"
LABELS = [(0, 1, 1), (3, 1, 0), (6, 0, 1), (9, 1, None), (9, 0, 1), (12, None, 0), (99, 1, 1), (None, 1, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with extra columns named like those the operators add."""
    return spark.createDataFrame(ROWS + ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")


def failed_filters(text: str, copy: bool) -> set[str]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    broken = [
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search("[#$%&*|]", text) is not None, copy,
    ]
    return {name for name, b in zip("ABCDE", broken) if b}


def test_audit_equals_applying_every_order(docs, labels):
    first = {}
    for d, t, *_ in sorted(ROWS):
        first.setdefault(t or "", d)
    good, toxic = {d for d, q, _ in LABELS if q == 1 and d is not None}, {d for d, _, x in LABELS if x == 1 and d is not None}
    rows = [(s or "", d, failed_filters(t or "", d is not None and first[t or ""] < d)) for d, t, s, *_ in ROWS + ODD]
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filteraudit.audit(docs, labels).collect()}
    assert len(got) == 3 * 120 * 5
    for part in ("", "a", "b"):
        mine = [r for r in rows if r[0] == part]
        every = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[2]]
                left = [r for r in left if name not in r[2]]
                every[name] += len(gone)
                want = (
                    len(left), len(gone), sum(name in r[2] for r in mine) - len(gone), sum(r[2] == {name} for r in mine),
                    sum(r[1] in good for r in gone), sum(r[1] in toxic for r in gone),
                )
                assert got[part, "".join(order), step][:-1] == want
        assert {(o[s - 1], v[-1]) for (p, o, s), v in got.items() if p == part} == set(every.items())
    assert filteraudit.audit(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 1000])
def test_carry_save_counts(n):
    found = RNG.integers(0, 2**32, n).astype(np.uint32)
    assert filteraudit.bit_counts(found).tolist() == [int((found >> b & 1).sum()) for b in range(32)]


def joined(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """The root, and for each leaf the digests left and right of its path."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for a in runs:
            for k, leaves in enumerate(under[a : a + fanout]):
                for i in leaves:
                    paths[i].append((nodes[a : a + k], nodes[a + k + 1 : a + fanout]))
        nodes, under = [joined(*nodes[a : a + fanout]) for a in runs], [sum(under[a : a + fanout], []) for a in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, span", [(2, 2), (3, 1), (8, 5)])
def test_proofs_equal_a_plain_tree(spark, fanout, span):
    sizes = {None: 5, "": 1, "Z": 9, "a": 40, "é": 2}
    rows = [(tree, key if key else None, joined(f"{tree}{key}"), joined("forged") if key % 4 == 3 else None) for tree, n in sizes.items() for key in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, key bigint, leaf string, claimed string").repartition(3)
    trees = [plain_tree([r[2] for r in rows if r[0] == tree], fanout) for tree in sizes]
    root, tops = plain_tree([t[0] for t in trees], fanout)
    paths = [(subroot, own + top) for (subroot, found), top in zip(trees, tops) for own in found]
    got = {r.leaf: r for r in merkle.prove(leaves, fanout, span).collect()}
    assert len(got) == len(rows)
    for (_, key, leaf, claimed), (subroot, path) in zip(rows, paths):
        r, digest = got[leaf], claimed or leaf
        for before, after in path:
            digest = joined(*before, digest, *after)
        assert (r.key, r.subroot, r.root, r.folded_root) == (key, subroot, root, digest)
        assert r.proof_sha256 == joined(*[d for before, after in path for d in before + after])
        assert r.verified == (claimed is None)
    assert merkle.prove(leaves.limit(0), fanout, span).count() == 0


def test_row_digests_tell_null_from_text(spark):
    row = spark.createDataFrame([("é-", None, 7)], "a string, b string, c bigint")
    assert row.select(merkle.row_digest([F.col("a"), F.col("b"), F.col("c")])).first()[0] == joined("3:é--1:7")


def test_scores_tell_good_from_bad_where_labels_were_held_out(spark):
    # Invented texts: plain ones, ones full of symbols and ones that only repeat a word.
    kinds = [lambda: " ".join(f"w{RNG.integers(900)}" for _ in range(60)), lambda: "###&& ".join(["tor"] * 9), lambda: "mel " * 60]
    rows = [(i, kinds[max(0, i % 4 - 1)](), "x", "y") for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, "one"), (1003, "z " * 50_000)]
    docs = spark.createDataFrame(rows + [(*r, "x", "y") for r in odd], "doc_id bigint, text string, features string, score string").repartition(3)
    truth = {i: int(i % 4 < 2) for i in range(400)}
    # The labels of held-out rows are turned round: reading them would show.
    labels = spark.createDataFrame([(i, q if i % 3 else 1 - q) for i, q in truth.items()] + [(7, None), (2000, 1)], "doc_id bigint, quality int")
    held_out = docs["doc_id"] % 3 == 0
    got = {r.doc_id: r for r in scorer.score(docs, labels, held_out).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    tested = [i for i in truth if got[i].held_out]
    assert len(tested) == 134 and np.mean([got[i].predicted == truth[i] for i in tested]) > 0.97
    few = scorer.score(docs, labels, held_out, settings=scorer.Settings(max_rows=150)).collect()
    assert np.mean([r.predicted == truth[r.doc_id] for r in few if r.held_out and r.doc_id in truth]) > 0.9
    assert {r.score for r in scorer.score(docs, labels.limit(0), held_out).collect()} == {0.5}
    assert scorer.score(docs.limit(0), labels, held_out).count() == 0


def test_pairs_learn_what_single_features_cannot():
    x = RNG.random((4000, 3))
    good = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert np.mean((scorer.fit(x[:3000], good[:3000]).score(x[3000:]) >= 0.5) == good[3000:]) > 0.9
