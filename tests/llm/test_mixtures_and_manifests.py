"""Source mixtures and Merkle manifests against plain versions. All texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from thermoflow.llm import merkle, mixing
from thermoflow.llm.ranks import numbered

DOCS = "doc_id long, text string, source string, lang string, size string, target string, place int"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    made = [(i, "One tiny\tWord " * pick.randint(0, 30), "web" if i % 3 else pick.choice(["a", "é", "Z", "b"]),
             pick.choice(["en", "en", "en", "de", "é"]), "clash", None, 1) for i in range(1400)]
    odd = [(2000, None, "a", "en"), (2001, "", None, None), (2002, " \n", "empty", "lone"), (2003, "long " * 40_000, None, None),
           (None, "two words", "b", "en"), (None, "two words", "b", "en"), (5, made[5][1], made[5][2], made[5][3])]
    return made + [(*r, "clash", None, 1) for r in odd]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(7)


def plain_targets(sizes, weights, words, most):
    capped = {}
    while True:
        free = [s for s in sizes if s not in capped and weights.get(s)]
        left = words - sum(capped.values())
        targets = {s: Fraction(left * weights[s], sum(weights[f] for f in free)) for s in free}
        over = [s for s in free if targets[s] > most * sizes[s]]
        if not over:
            return {s: 0 for s in sizes} | targets | capped
        capped |= {s: most * sizes[s] for s in over}


def test_mixtures_meet_their_targets(spark, docs, rows):
    sizes, weights = {}, {"web": 1, "a": 2, "é": 3, "Z": 1, "b": 2, None: 3, "unused": 9}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    total = sum(sizes.values())
    for words, most in ((None, 3), (1000, 3), (total, 1)):
        found = mixing.mixture(docs, given, words=words, most_epochs=most).collect()
        assert sorted((r.id is not None, r.id, r.size) for r in found) == sorted(
            (r[0] is not None, r[0], len((r[1] or "").split())) for r in rows)
        targets = plain_targets(sizes, weights, words or total, most)
        for source, size in sizes.items():
            own = [r for r in found if r.source == source]
            assert {r.source_size for r in own} == {size}
            assert own[0].target == pytest.approx(float(targets[source]))
            assert sum(r.taken for r in own) == round(own[0].target)
            # All documents are taken equally often, but for one that is cut.
            epochs = round(own[0].target) // size if size else 0
            assert sum(r.taken not in (epochs * r.size, (epochs + 1) * r.size) for r in own) <= 1
            assert all(r.taken <= most * r.size for r in own)
    again = mixing.mixture(docs.repartition(3), given, words=total, most_epochs=1).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mixed_documents_hold_the_words_taken(spark, docs, rows):
    unique = docs.where("doc_id is not null and doc_id != 5")
    given = spark.createDataFrame([("web", 1), ("a", 5), (None, 1)], "source string, weight int")
    taken = mixing.mixture(unique, given, seed=3)
    texts = {r[0]: r[1] for r in rows}
    words = {}
    for row in mixing.mixed_documents(unique, taken).collect():
        words[row.doc_id] = words.get(row.doc_id, 0) + len(row.text.split())
        assert texts[row.doc_id].startswith(row.text) and row.size == "clash"
    assert words == {r.id: r.taken for r in taken.collect() if r.taken}


def test_words_are_counted_and_cut_across_stretches(monkeypatch):
    monkeypatch.setattr(mixing, "BYTES_AT_ONCE", 5)
    for text in (b"", b" ", b"abcdefgh ij", b"  a\x0bb\x1cc d ", "é ü x y".encode(), b"abcde fghij klmno"):
        words = text.decode().encode().split()
        assert mixing.count_words(text) == len(words)
        for n in range(len(words) + 1):
            assert mixing.first_words(text, n).split() == words[:n] and text.startswith(mixing.first_words(text, n))


def joint(digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_proofs(foot):
    """The root over ``foot`` and each leaf's siblings, level by level."""
    proofs, level, at = [[] for _ in foot], list(foot), list(range(len(foot)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            start = place - place % 8
            proofs[leaf] += level[start:place] + level[place + 1:start + 8]
        level, at = [joint(level[i:i + 8]) for i in range(0, len(level), 8)], [p // 8 for p in at]
    return level[0], proofs


def test_manifests_equal_a_plain_tree(docs, rows):
    columns = [F.col(c) for c in ("doc_id", "source", "text", "target")]
    changed = F.when(F.col("doc_id") % 4 == 0, merkle.leaf_digest(*columns, F.lit("x"))).otherwise(merkle.leaf_digest(*columns))
    found = merkle.manifest(docs, merkle.leaf_digest(*columns), changed).withColumns({
        "folded": merkle.folded_root(F.col("claimed"), F.col("proof")), "siblings": merkle.proof_digest(F.col("proof"))})
    trees = {}
    for key, text, source, lang, *_ in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, source, text, None)]
        trees.setdefault(lang, []).append((-1 if key is None else key, joint(fields)))
    order = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    subroots, want = {}, []
    for lang in order:
        trees[lang].sort()
        subroots[lang], proofs = plain_proofs([leaf for _, leaf in trees[lang]])
        want += [(key, leaf, lang, proof) for (key, leaf), proof in zip(trees[lang], proofs)]
    root, upper = plain_proofs([subroots[k] for k in order])
    want = [(key, leaf, subroots[lang], root, joint(proof + upper[order.index(lang)])) for key, leaf, lang, proof in want]
    rows_found = found.collect()
    assert sorted((-1 if r.id is None else r.id, r.leaf, r.subroot, r.root, r.siblings) for r in rows_found) == sorted(want)
    assert all((r.folded == r.root) == (r.id is None or r.id % 4 != 0) for r in rows_found)


def test_lone_rows_and_empty_tables(spark, docs):
    leaf = merkle.leaf_digest(F.col("doc_id"))
    lone = merkle.manifest(docs.where("doc_id = 7"), leaf).first()
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []
    assert merkle.manifest(docs.limit(0), leaf).count() == 0
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.mixture(docs.limit(0), weights).count() == 0
    assert {r.taken for r in mixing.mixture(docs, weights.limit(0)).collect()} == {0}


def test_places_follow_the_order_within_groups(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2500, "hot").otherwise("cold").alias("g"), (-F.col("id")).alias("v"))
    found = numbered(rows.repartition(5), "g", ["v"]).collect()
    for group, size, low in (("hot", 2500, -2499), ("cold", 500, -2999)):
        own = sorted((r.place, r.v, r.size) for r in found if r.g == group)
        assert own == [(i, low + i, size) for i in range(size)]
