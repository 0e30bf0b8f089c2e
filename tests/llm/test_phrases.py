"""Phrase mining against counting every phrase by hand; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from wxlake.llm import phrases


def _by_hand(rows, longest, least, covered, top):
    uses, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            uses.update((lang, *found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1))
    out = []
    candidates = {p: a for p, a in uses.items() if len(p) > 2 and a >= least}
    inside = {}
    for p, a in candidates.items():
        for n in range(2, len(p) - 1):
            for i in range(1, len(p) - n + 1):
                part = (p[0], *p[i : i + n])
                inside[part] = max(inside.get(part, 0), a)
    for p, a in candidates.items():
        if 100 * inside.get(p, 0) >= covered * a:
            continue
        parts = [(uses[p[: k + 1]], uses[p[0], *p[k + 1 :]]) for k in range(1, len(p) - 1)]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        out.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right))
    ranks, found = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            found.append((lang, ranks[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "NEW", "york", "x#", "\x85"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    found = []
    for number in range(240):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 150))
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice([["new", "York", "city"], ["A", "b", "c", "d"], ["q", "q", "q", "q", "q"], ["b", "c"]])
        found.append(("".join(w + rng.choice([" ", " ", " \t ", ", ", "\n", " . "]) for w in words), rng.choice(["en", "de", None])))
    return [*found, (None, "en"), ("", "de"), (" ,. ", None), ("solo", "fr"), ("hot pair " * 3000, "en"), *found[:9], ("new york city", "")]


@pytest.mark.parametrize(("leaves", "dealt", "part"), [(1 << 22, 1024, 1 << 21), (900, 1024, 3000), (900, 3, 1 << 21)])
def test_phrases_equal_counting_by_hand(spark, rows, monkeypatch, leaves, dealt, part):
    monkeypatch.setattr(phrases, "DEALT", dealt)
    monkeypatch.setattr(phrases, "PART", part)  # long texts are cut when a task reads in this process only
    documents = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, phrase string, uses int").repartition(5)
    for longest, top in ((4, 2000), (4, 7), (2, 50)):
        found = phrases.mine_phrases(documents, longest=longest, least=20, top=top, leaves=leaves)
        assert sorted(map(tuple, found.collect())) == _by_hand(rows, longest, 20, 80, top)


def test_long_texts_are_cut_between_pieces(rows, monkeypatch):
    import numpy as np
    import pyarrow as pa

    text = "; ".join(text for text, _ in rows if text)
    batch = pa.record_batch({"text": [text], "language": ["en"], "language_hash": pa.array([7], pa.int64())})
    whole = [(p.hashes, p.follows) for p, _ in phrases._parts([batch])]
    monkeypatch.setattr(phrases, "PART", 100)
    parts = [(p.hashes, p.follows) for p, _ in phrases._parts([batch])]
    assert len(whole) == 1 and len(parts) > 100
    for one, many in zip(whole[0], zip(*parts)):
        assert np.array_equal(one, np.concatenate(many))


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
