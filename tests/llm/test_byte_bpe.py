"""Byte-level BPE against merging by hand, and the round trip of odd texts, all made up for the tests."""

import base64
import os

import pytest
import regex

from wxlake.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def merges(ranks):
    with open(ranks, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in file)}


def _by_hand(text, merges):
    """Merge the neighbours of lowest rank, one pair at a time."""
    ids = []
    for stretch in regex.findall(byte_bpe.PATTERN, text):
        parts = [bytes([b]) for b in stretch.encode()]
        while True:
            ranked = [(merges.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            if not ranked or min(ranked)[0] == 1 << 30:
                break
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        ids += [merges[part] for part in parts]
    return ids


TEXTS = [
    "It's 12 o'clock, they'll say:\n\n  we've  had\tenough... <|endoftext|> ",
    "Übergrößenträger à l'été — 東京都は、晴れ。明日も晴れ！ 👩‍👩‍👧   x\x1cy\x85z",
    "", None, " ", "\n", "a" * 700, "!?" * 300, " \n" * 40 + "x", "'s's 's", "x'", "1a1a 1a.b_c",
]


@pytest.mark.parametrize("part", [1, 7, 1 << 19])
def test_parts_have_the_ids_of_the_whole_text(ranks, merges, monkeypatch, part):
    monkeypatch.setattr(byte_bpe, "PART", part)
    codec = byte_bpe.Codec.of(ranks)
    for text in TEXTS:
        ids = codec.encode(text or "")
        assert ids.tolist() == _by_hand(text or "", merges)
        assert codec.decode(ids) == (text or "").encode()


@pytest.mark.parametrize("end", ["", "x", "\nx", ". "])
def test_long_runs_of_white_space(ranks, monkeypatch, end):
    codec = byte_bpe.Codec.of(ranks)
    for space in (" ", "\n", " \n", "　"):
        text = "a" + space * 5000 + end  # short enough for the pattern to handle whole
        assert codec.encode(text).tolist() == codec._split.encode_ordinary(text)
    text = "a" + " " * 3_000_000 + end
    assert codec.decode(codec.encode(text)) == text.encode()


def test_tables_round_trip(spark, ranks, merges):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)] + [(None, "a b", "clash", 2), (3, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, data int").repartition(3)
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, ranks), ranks).collect()
    key = lambda row: (str(row[0]), row[1])
    assert sorted(((r.doc_id, r.ids, bytes(r.data)) for r in found), key=key) == sorted(
        ((r[0], _by_hand(r[1] or "", merges), (r[1] or "").encode()) for r in rows), key=key
    )
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(documents.limit(0), ranks), ranks).count() == 0
