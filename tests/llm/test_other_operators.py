"""Embeddings, archives, URL rules, transcripts and components. All rows are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from thermoflow.llm import caps, chat, urls, warc
from thermoflow.operators.components import connected_components
from thermoflow.session import new_work_dir


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(5, i) for i in range(100, 140)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    want = {i: 10 for i in range(10, 61)} | {i: 5 for i in range(100, 140)} | {5: 5, 300: 300, 301: 300}
    assert dict(found) == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


@pytest.mark.parametrize("group", [caps.GROUP, 8])
def test_vectors_link_as_in_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(caps, "GROUP", group)
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((12, 16))
    vectors = [c + 0.1 * s * pick.standard_normal(16) for c in centres for s in (0, 0, 0.5, 1, 1, 1.5, 2)]
    rows = [(i, [float(x) for x in v], i % 12 % 2, "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 0, None) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, None), (2001, [2.0, 4.0], 0, None)]
    found = {r.id: r for r in caps.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies string")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 12 % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :]) & ~np.eye(len(vectors), dtype=bool)
    low = np.arange(len(vectors))
    for _ in vectors:
        low = np.minimum(low, np.where(linked, low[None, :], 10**6).min(axis=1))
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [found[i].component for i in range(len(vectors))] == low.tolist()
    assert {i: found[i].n_links for i in found if i >= 1000} == {1000 + i: 0 for i in range(6)} | {1006: 1, 2000: 0, 2001: 1}
    assert found[2001].component == 1006 and not found[2001].kept and found[1006].kept


def test_vectors_belong_to_every_direction_above_the_threshold():
    code = caps.ProductCode(16, codewords=64, caps=60)
    vectors = caps.unit_vectors(np.random.default_rng(5).standard_normal((40, 16)))
    left, right = ((vectors @ code.rotation)[:, a:b] @ w.T for a, b, w in zip(code.cuts, code.cuts[1:], code.words))
    above = (left[:, :, None] + right[:, None, :] >= code.least).reshape(len(vectors), -1)
    row, cap = code.directions(vectors)
    many = np.flatnonzero(above.sum(axis=1) >= caps.LEAST_CAPS)
    assert above.sum(axis=1).max() > 60
    assert all(sorted(cap[row == i]) == np.flatnonzero(above[i]).tolist() for i in many)


@pytest.mark.parametrize("size", [2, 16, 384])
def test_rounded_vectors_never_hide_a_link(size):
    pick = np.random.default_rng(size)
    one = caps.unit_vectors(pick.standard_normal((300, size)))
    aside = pick.standard_normal((300, size))
    aside = caps.unit_vectors(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    other = 0.98 * one + (1 - 0.98 ** 2) ** 0.5 * aside
    vectors = np.concatenate([one, other])
    cosines = vectors @ vectors.T
    possible = caps.may_link(caps.rounded(vectors), 0.98 - 1e-12)
    np.fill_diagonal(cosines, 0)
    assert possible[cosines >= 0.98 - 1e-12].all() and possible[np.arange(300), np.arange(300, 600)].all()
    assert not possible[cosines < 0.94].any()


@pytest.mark.parametrize("archive_bytes", [warc.ARCHIVE_BYTES, 500])
def test_archives_give_back_every_page(spark, archive_bytes):
    page, large = "<p>" + "page " * 300, random.Random(1).randbytes(9_000_000).hex()
    pages = [(1, "http://a.example/ü b", page), (2, None, page), (3, "x\r\ny", page), (4, "u", None), (5, "u", ""),
             (6, "u", "short"), (7, "u", "short"), (8, "u", large), (None, "u", page), (9, "u", "HTTP\r\n\r\nWARC/1.1\r\n\r\n")]
    path = new_work_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path, archive_bytes=archive_bytes)
    assert spark.read.format("binaryFile").load(path).count() > (3 if archive_bytes == 500 else 0)
    found = warc.read_archives(spark, path).collect()
    refers = {1: 3, 2: 3}
    want = {i: (len(b), hashlib.sha1(b).hexdigest(), "revisit" if i in refers else "response", refers.get(i),
                None if i in refers else b) for i, _, h in pages for b in [(h or "").encode()]}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)
                        if r.payload is None or r.payload else b"") for r in found} == want
    assert len(found) == len(pages)


def test_pages_that_share_an_id_keep_their_payloads(spark):
    pages = [(5, "u", "a" * 2000), (5, "u", "b" * 2000), (9, "u", "a" * 2000), (5, "u", "a" * 2000)]
    path = new_work_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")[:1]) for r in warc.read_archives(spark, path).collect())
    assert found == [(5, 0, b"b"), (5, 9, b""), (5, 9, b""), (9, 0, b"a")]


def test_damaged_archives_are_refused():
    import zlib
    record = warc.record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    archive = packer.compress(record) + packer.flush()
    assert [warc.parse_record(m)[-1] for m in warc.members(archive + warc.EMPTY_MEMBER + archive)] == [b"payload"] * 2
    with pytest.raises(warc.BrokenRecord):
        list(warc.members(archive[:-9]))
    for broken in (record.replace(b"payload\r", b"pAyload\r"), record[:-1]):
        with pytest.raises(warc.BrokenRecord):
            warc.parse_record(broken)


def test_url_rules_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(urls, "RULES_AT_ONCE", 3)
    rules = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("block", "a.example.net", "/en/x"),
             urls.Rule("allow", "example.net", "/en/x/y"), urls.Rule("block", "ample.net", "/"), urls.Rule("allow", "net", "/"),
             urls.Rule("block", "com", "")]
    pick = random.Random(4)
    hosts = ["net", "example.net", "A.Example.net", "b.a.example.net", "ample.net", "xample.net", "org", "example.com", "net.", ""]
    tails = ["", "/", "/en/", "/en/x", "/en/x/y?q#f", "?q", "#f", "/EN/"]
    made = [f"http://{pick.choice(hosts)}{pick.choice(tails)}" for _ in range(300)] + [None, "", "no scheme", "//x.net/"]
    found = urls.judge_urls(spark.createDataFrame([(i, u, "clash") for i, u in enumerate(made)], "page_id long, url string, host string"), rules)
    for row in found.collect():
        host, path = urls.split_url(made[row.page_id])
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=urls.precedence, default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best and best.host + best.path, best.verdict if best else "allow")
    assert urls.split_url("https://User@Ex.COM:80/a/B?c#d") == ("user@ex.com:80", "/a/B")
    assert {r.verdict for r in urls.judge_urls(found.drop("rule"), []).collect()} == {"allow"}


def test_roles_are_recovered_from_unseen_transcripts(spark):
    pick = random.Random(6)
    rows, turns = [], {}
    for key in range(400):
        marks = (("User: ", "Bot: "), ("Q: ", "A: "))[key % 2]
        lines, roles, said = [], [], []
        for turn in range(pick.randint(1, 6)):
            role, text = ("user", "assistant")[turn % 2], ["what is this?", "it is a stone\nand a river\n\nwith more: much more"][turn % 2]
            lines += (marks[turn % 2] + text).split("\n") + [""]
            roles += [role] + [None] * (text.count("\n") + 1)
            said.append((role, text))
        rows.append((key, "\n".join(lines), roles))
        turns[key] = said
    data = spark.createDataFrame([*rows, (900, None, None), (901, " \n", None), (902, "no marker at all", None)],
                                 "id long, text string, line_roles array<string>")
    model = chat.learn_roles(data.where("id < 300"))
    found = {}
    for row in sorted(chat.format_transcripts(data, model).collect(), key=lambda r: (r.id, r.turn)):
        assert row.rendered == f"<|{row.role}|>\n{row.text}\n<|end|>\n"
        found.setdefault(row.id, []).append((row.role, row.text))
    assert [k for k in turns if found[k] != turns[k]] == []
    assert 900 not in found and 901 not in found and found[902][0][1] == "no marker at all"
    untrained = chat.learn_roles(data.limit(0))
    assert chat.format_transcripts(data, untrained).count() >= 401


def test_parts_of_a_transcript_read_like_the_whole(spark):
    # Made-up chat turns; every third has no marker, so its role follows from the turn before.
    turns = [("user", "assistant")[i % 2] for i in range(90)]
    said = [("" if i % 3 == 2 else ("User: ", "Bot: ")[i % 2]) + f"line {i} of the talk." for i in range(90)]

    def part(key, number, start, end):
        return key, number, "\n\n".join(said[start:end]) + "\n\n", [r for role in turns[start:end] for r in (role, None)] + [None]

    rows = [part(key, at // size, at, at + size) for key, size in ((1, 90), (2, 5), (None, 5)) for at in range(0, 90, size)]
    data = spark.createDataFrame(rows, "id long, part long, text string, line_roles array<string>").repartition(5)
    model = chat.learn_roles(data.where("id = 1"))
    found = chat.format_transcripts(data, model, part_col="part").collect()
    for key in (1, 2, None):
        own = sorted((r.turn, r.part, r.role) for r in found if r.id == key)
        assert own == [(i, 0 if key == 1 else i // 5, role) for i, role in enumerate(turns)]


def test_rare_speakers_are_known_among_many_short_lines(spark):
    # Made-up chat turns: 676 one-word lines are all more frequent than the speaker "Helper".
    words = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(i, "\n".join(["User: a list, please.", *words]), ["user"] + [None] * len(words)) for i in range(5)]
    rare = "User: a word, please.\nHelper: here it is."
    rows += [(i, rare, ["user", "assistant"]) for i in (5, 6)]
    model = chat.learn_roles(spark.createDataFrame(rows, "id long, text string, line_roles array<string>"))
    assert model.turns(rare) == [("user", "a word, please."), ("assistant", "here it is.")]
    few = chat.learn_roles(spark.createDataFrame(rows, "id long, text string, line_roles array<string>"), markers=5)
    assert len(few.emits) < 30 and few.turns(rare) == model.turns(rare)


def test_few_markers_are_counted_apart(spark):
    counts = [(0, "marker a:", 9), (1, "marker a:", 2), (2, "marker b:", 4), (2, "marker c:", 4), (3, "marker d:", 50), (1, "size 3", 7)]
    found = chat.with_few_markers(spark.createDataFrame(counts, "state int, feature string, n long"), 2).collect()
    assert sorted(map(tuple, found)) == [(0, "marker a:", 9), (1, "marker a:", 2), (1, "size 3", 7), (2, "marker ?", 4),
                                         (2, "marker b:", 4), (3, "marker ?", 50)]


def test_empty_tables_of_vectors_pages_and_chats(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert caps.near_duplicate_vectors(vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, path := new_work_dir(spark, "archive-test"))
    assert warc.read_archives(spark, path).count() == 0
    assert urls.judge_urls(pages, [urls.Rule("block", "net", "/")]).count() == 0
    chats = spark.createDataFrame([], "id long, text string, line_roles array<string>")
    assert chat.format_transcripts(chats, chat.learn_roles(chats)).count() == 0
