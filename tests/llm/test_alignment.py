"""Alignment of two tokenizers against a plain version. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import pytest

from thermoflow.llm import alignment
from thermoflow.llm.fragments import ID_BITS, Fragment, at_cut

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
WORDS = "river, stone cloud's amber-violet storm\ngentle harbor  silent\tmeadow 12345 ünderstanding Ελλάδα 東京都 naïve … \r\n {x} </s>".split(" ")


@pytest.fixture(scope="module")
def tool():
    return alignment.aligner(*PATHS)


def plain_groups(tool, text):
    """Groups as lists of ids, and linked pairs, from encoding the whole text."""
    whole = " " + text
    a, b = tool.a.encode(whole, add_special_tokens=False).ids, tool.b.encode(text)
    ends = []
    for ids, size in ((a, tool.a_bytes), (b, tool.b_bytes)):
        if b"".join(size[i] for i in ids) != whole.encode():
            return [], [], [], []
        at, own = 0, []
        for i in ids:
            own.append((at, at := at + len(size[i]), i))
        ends.append(own)
    cuts = sorted({e for _, e, _ in ends[0]} & {e for _, e, _ in ends[1]})
    groups = [[[i for s, e, i in side if last < e <= cut] for side in ends] for last, cut in zip([0, *cuts], cuts)]
    return a, b, groups, [(i, j) for s, e, i in ends[0] for t, f, j in ends[1] if s < f and t < e]


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


@pytest.mark.parametrize("size", [alignment.RANGE_BYTES, 40])
def test_alignment_equals_a_plain_version(spark, tool, monkeypatch, size):
    monkeypatch.setattr(alignment, "RANGE_BYTES", size)
    monkeypatch.setattr(alignment, "JOINED", 3)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 900)
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 90))) for _ in range(40)]
    texts += [None, "", " ", "   lead", "tail  ", "x" * 300, "a ▁ b", "▁" * 60, "<|endoftext|> <s>", texts[0], "東" * 70 + " end", "\n\n a  b　c"]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(None, texts[1], None, 5), (3, texts[3], None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a int").repartition(3)
    plain = [(key, *(plain_groups(tool, text) if text else ([], [], [], []))) for key, text, *_ in rows]
    counts = Counter(link for *_, links in plain for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    want = [(key, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             written(groups), hashlib.sha256(written(groups).encode()).hexdigest() if a else "") for key, a, b, groups, links in plain]
    found = [(*r[:7], (r.groups or b"").decode(), r.sha256) for r in alignment.align_tokenizers(docs, *PATHS, keep_groups=True).select(
        "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "sha256").collect()]
    assert sorted(map(str, found)) == sorted(map(str, want))
    assert alignment.align_tokenizers(docs.limit(0), *PATHS).count() == 0


def test_fragments_join_in_any_order(tool):
    pick = random.Random(4)
    for _ in range(60):
        text = " ".join(pick.choices(WORDS, k=12))
        a, b, groups, links = plain_groups(tool, text)
        sides = [[int(e) << ID_BITS | i for e, i in zip(ends, ids)] for ids, ends in ((a, tool.a_sizes[a].cumsum()), (b, tool.b_sizes[b].cumsum()))]
        cuts = sorted(pick.sample(range(1, len(text.encode())), 6))
        parts = [tool.fragment(*([x for x in side if low < x >> ID_BITS <= high] for side in sides))
                 for low, high in zip([0, *cuts], [*cuts, len(text.encode()) + 1])]
        parts = [at_cut(), Fragment(), *parts]
        straight = reduce(tool.joined, parts)
        while len(parts) > 1:
            at = pick.randrange(len(parts) - 1)
            parts[at:at + 2] = [tool.joined(*parts[at:at + 2])]
        for whole in (straight, parts[0]):
            assert whole.head == whole.tail == ([], [])
            assert b"".join(r.groups for r in whole.runs)[:-1].decode() == written(groups)
            assert sum(len(r.links) // 8 for r in whole.runs) == len(links)


def test_words_start_where_both_tokenizers_break(tool):
    pick = random.Random(5)
    marks = " \n\t\r  　\x85\x1c.,aZ9é東😀'-▁\x00"
    for _ in range(400):
        text = "".join(pick.choices(marks, k=25))
        found = [tool.encoded([w]) for w in alignment.words_of(text.encode())]
        if "▁" in text:
            assert any(f is None for f in found)
            continue
        assert [i for a, _, _, _ in found for i in a] == tool.a.encode(" " + text, add_special_tokens=False).ids
        assert [i for _, _, b, _ in found for i in b] == tool.b.encode(text)


def test_every_character_but_the_space_mark_is_given_back(tool):
    for start in range(0, 0x110000, 4096):
        text = "".join(chr(c) for c in range(start, start + 4096) if not 0xD800 <= c < 0xE000 and chr(c) != "▁")
        assert not text or tool.encoded([text.encode()])
