"""Phrases whose words occur together more often than apart.

Every phrase of a corpus is a path from the root of the suffix tree of its
word sequences, and it occurs as often as there are leaves below the path's
end.  The tree is never built as a whole:

1. Words are counted.  A phrase with a rare word is rare itself, so suffixes
   end before the first rare word, and none is deeper than the longest phrase.
2. Suffixes are partitioned by their first words.  A prefix with more leaves
   than fit in memory is extended by a word, and prefixes are packed into
   groups that fit.
3. Each group's subtree is built by itself, from its sorted suffixes, and the
   counts are read from the leaf totals of its nodes.

Words are 64-bit hashes of their language and text on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.llm.store import keep
from wxlake.llm.words import byte_table, give_back, mix, pieces, split

#: Suffixes whose subtree is built in one task.
LEAVES = 1 << 22
#: Bytes of text that are read at once, and suffixes that are packed together.
PART, PACKED = 1 << 21, 1 << 21
#: Groups that each task deals suffixes to; with more, suffixes are dealt in two steps.
DEALT = 1024
#: log2 of the bits that tell frequent words from rare ones.
SLOT_BITS = 24

_ENDS = b".,;:!?\n\v\f\r"
_WORD = byte_table(b" \t" + _ENDS)
_END = ~byte_table(_ENDS)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Part:
    """The words of some text: their hashes, and whether the next word continues the same piece."""

    def __init__(self, texts: pa.Array, language: np.ndarray):
        self.words = words = split(texts, _WORD, lower=True)
        self.hashes = mix(words.hashes() + language[words.text] * _STEP)
        piece = np.cumsum(_END[words.data], dtype=np.int32)[words.start]
        self.follows = np.zeros(len(piece), bool)
        self.follows[:-1] = (piece[1:] == piece[:-1]) & (words.text[1:] == words.text[:-1])

    def reach(self, frequent: np.ndarray, longest: int) -> np.ndarray:
        """The number of frequent words from each word on, within its piece, ``longest`` at most."""
        slot = (self.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        known = (frequent[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
        reach = known.astype(np.int8)
        for _ in range(longest - 1):
            reach[:-1] = known[:-1] * (1 + self.follows[:-1] * reach[1:])
        return reach


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Part, pa.Array]]:
    """The words of all texts and the texts' languages; a long text is cut where a piece ends."""
    for batch in batches:
        for rows in pieces(batch, "text", PART):
            texts = rows.column("text").fill_null("").cast(pa.large_binary())
            language = rows.column("language_hash").to_numpy().view(np.uint64)
            if rows.num_rows > 1 or len(texts[0].as_py()) <= PART:
                yield _Part(texts, language), rows.column("language")
                continue
            data = np.frombuffer(texts[0].as_buffer(), np.uint8)
            at = 0
            while at < len(data):
                to, more = min(at + PART, len(data)), 0
                while to < len(data) and not more:
                    ends = np.flatnonzero(_END[data[to : to + PART]])
                    more = len(ends)
                    to = to + int(ends[0]) + 1 if more else min(to + PART, len(data))
                yield _Part(pa.array([data[at:to].tobytes()], pa.large_binary()), language), rows.column("language")
                at = to
        give_back()


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of numbers as one binary value."""
    data = np.ascontiguousarray(rows).tobytes()
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize if len(rows) else 0)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, language in _parts(batches):
        different, where, uses = np.unique(part.hashes, return_index=True, return_counts=True)
        words, raw = part.words, part.words.data.tobytes()
        text = [raw[a:b] for a, b in zip(words.start[where].tolist(), words.end[where].tolist())]
        slot = (different >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [language.take(pa.array(words.text[where])), _binary(different[:, None]), pa.array(slot), pa.array(text, pa.binary()).cast(pa.string()), pa.array(uses, pa.int64())],
            ["language", "key", "slot", "word", "uses"],
        )


def _prefixes(part: _Part, reach: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, ... words from each word on; only those within ``reach`` mean anything."""
    found = [part.hashes]
    for size in range(1, longest):
        longer = found[-1].copy()
        longer[: len(longer) - size] = mix(longer[: len(longer) - size] * _STEP + part.hashes[size:])
        found.append(longer)
    return found


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _count_prefixes(frequent: np.ndarray, heavy: np.ndarray, longest: int, least_share: float):
    """Prefixes of two words and more, below heavy words, that are frequent in a part of the text.

    A prefix is left out of parts where it has less than half of its share, so
    at least half of a heavy one's leaves are counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in _parts(batches):
            reach = part.reach(frequent, longest)
            prefixes = _prefixes(part, reach, longest - 1)
            below = _among(part.hashes, heavy)
            for size in range(2, longest):
                found, uses = np.unique(prefixes[size - 1][below & (reach >= size)], return_counts=True)
                many = uses >= least_share * len(reach) / 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(int(many.sum()), size, np.int32)), pa.array(found[many].view(np.int64)), pa.array(uses[many], pa.int64())],
                    ["size", "prefix", "uses"],
                )

    return run


RECORD = "block int, groups binary, counts binary, words binary, suffixes binary, uses binary"
RECORD_ARROW = pa.schema([("block", pa.int32()), *((n, pa.binary()) for n in ("groups", "counts", "words", "suffixes", "uses"))])
#: Suffixes with their groups and uses; a suffix is a row of four numbers into ``words``, 0 where it has ended.
Leaves = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _merge(leaves: list[Leaves]) -> Leaves:
    """Several sets of leaves with one table of words."""
    groups, suffixes, uses, tables = zip(*leaves)
    words = np.unique(np.concatenate(tables))
    suffixes = [np.searchsorted(words, table).astype(np.uint32)[local] for table, local in zip(tables, suffixes)]
    return np.concatenate(groups), np.concatenate(suffixes), np.concatenate(uses), words


def _sort(leaves: Leaves, *before: np.ndarray) -> Leaves:
    """Leaves in the order of ``before``, their groups and their words, equal ones added up."""
    group, suffixes, uses, words = leaves
    pairs = suffixes.astype(np.uint64)
    pairs = pairs[:, ::2] << np.uint64(32) | pairs[:, 1::2]
    order = np.lexsort((pairs[:, 1], pairs[:, 0], group, *before))
    group, pairs = group[order], pairs[order]
    at = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (pairs[1:] != pairs[:-1]).any(1)]))
    return group[at], suffixes[order[at]], np.add.reduceat(uses[order], at), words


def _records(leaves: Leaves, blocks: int) -> pa.RecordBatch:
    """Leaves packed for the shuffle: one record for every block of groups, or more if it has very many words."""

    def record(a: int, b: int) -> Iterator[tuple]:
        used, local = np.unique(np.append(suffixes[a:b].T.ravel(), 0), return_inverse=True)
        if len(used) > 1 << 16:
            yield from record(a, (a + b) // 2)
            yield from record((a + b) // 2, b)
            return
        groups, counts = np.unique(group[a:b], return_counts=True)
        columns = pa.compress(local[:-1].astype(np.uint16).tobytes(), "zstd", asbytes=True)
        packed = groups.astype(np.int32), counts.astype(np.uint32), words[used]
        yield int(group[a] % blocks), *(x.tobytes() for x in packed), columns, uses[a:b].astype(np.uint32).tobytes()

    group, suffixes, uses, words = _sort(leaves, leaves[0] % blocks)
    edges = np.flatnonzero(np.diff(group % blocks, prepend=-1, append=-1)).tolist()
    columns = list(zip(*(r for a, b in zip(edges[:-1], edges[1:]) for r in record(a, b))))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RECORD_ARROW)], schema=RECORD_ARROW)


def _unpack(record: dict) -> Leaves:
    counts = np.frombuffer(record["counts"], np.uint32)
    size = int(counts.sum())
    columns = pa.decompress(record["suffixes"], 8 * size, "zstd", asbytes=True)
    group = np.repeat(np.frombuffer(record["groups"], np.int32), counts)
    suffixes = np.frombuffer(columns, np.uint16).reshape(4, size).T
    return group, suffixes, np.frombuffer(record["uses"], np.uint32), np.frombuffer(record["words"], np.uint64)


def _gather(leaves: Iterator[Leaves], blocks: int) -> Iterator[pa.RecordBatch]:
    """Records of many leaves at a time, so that they share their words and repeats are added up."""
    held, size = [], 0
    for more in leaves:
        held.append(more)
        size += len(more[0])
        if size >= PACKED:
            yield _records(_merge(held), blocks)
            held, size = [], 0
    if size:
        yield _records(_merge(held), blocks)
    give_back()


def _deal(frequent: np.ndarray, heavy: list[np.ndarray], groups: list[int], longest: int, blocks: int):
    """The suffixes of all texts, dealt to the groups of their prefixes."""
    first, groups = np.cumsum([0, *groups]), np.array(groups)

    def suffixes(part: _Part) -> Leaves:
        reach = part.reach(frequent, longest)
        prefixes = _prefixes(part, reach, longest)
        at = np.flatnonzero(reach > 1)
        words, local = np.unique(np.append(part.hashes[reach > 0], np.uint64(0)), return_inverse=True)
        numbers = np.zeros(len(reach) + longest, np.uint32)
        numbers[: len(reach)][reach > 0] = local[:-1]
        suffix = np.zeros((len(at), 4), np.uint32)
        for size in range(longest):
            suffix[:, size] = numbers[at + size] * (reach[at] > size)
        size, prefix = np.ones(len(at), np.int64), part.hashes[at]
        for length in range(1, longest):
            # All suffixes below a heavy prefix leave its group, also one that ends with it.
            extend = (size == length) & (reach[at] >= length) & _among(prefix, heavy[length - 1])
            size += extend
            prefix = np.where(extend & (reach[at] > length), prefixes[length][at], prefix)
        group = first[size - 1] + (prefix >> np.uint64(8)).astype(np.int64) % groups[size - 1]
        return group.astype(np.int32), suffix, np.ones(len(at), np.uint32), words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _gather((suffixes(part) for part, _ in _parts(batches)), blocks)

    return run


def _deal_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records for blocks of groups, packed anew for single groups."""
    yield from _gather((_unpack(record) for batch in batches for record in batch.to_pylist()), (1 << 31) - 1)


def _subtree(groups: list[int], longest: int, least: int):
    """The nodes of one group's subtree, two words deep and more, with their leaf totals.

    Nodes above the group's prefixes have leaves in other groups too; they are
    returned however few they have here.
    """
    first = np.cumsum(groups)

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        prefix = 1 + int(np.searchsorted(first, key[0].as_py(), "right"))
        _, leaves, uses, words = _sort(_merge([_unpack(record) for record in table.to_pylist()]))
        uses = uses.astype(np.int64)
        change = np.concatenate([[True], leaves[1:, 0] != leaves[:-1, 0]])
        keys, totals = [], []
        for size in range(2, longest + 1):
            change[1:] |= leaves[1:, size - 1] != leaves[:-1, size - 1]
            at = np.flatnonzero(change)
            total = np.add.reduceat(uses, at)
            kept = (leaves[at, size - 1] > 0) & ((total >= least) | (size < prefix))
            keys.append(_binary(words[leaves[at[kept], :size]]))
            totals.append(total[kept])
        give_back()
        return pa.table({"phrase": pa.concat_arrays(keys), "uses": np.concatenate(totals)})

    return run


def count_phrases(texts: DataFrame, words: DataFrame, *, longest: int, least: int, leaves: int) -> DataFrame:
    """``phrase`` (the keys of its words) and ``uses`` of phrases of 2 to ``longest`` words.

    ``words`` holds the counts of all words; phrases with fewer than ``least`` uses are left out.
    """
    spark = texts.sparkSession
    common = words.where(F.col("uses") >= least)
    # A bounded table of bits: a bit is set if any frequent word falls on it.
    bits = common.groupBy((F.col("slot") / 8).cast("int").alias("byte")).agg(F.expr("bit_or(shiftleft(1, slot % 8))").alias("bits"))
    bits = bits.toArrow()
    frequent = np.zeros(1 << SLOT_BITS - 3, np.uint8)
    frequent[bits.column("byte").to_numpy()] = bits.column("bits").to_numpy()

    limit = max(1, leaves // 8)
    total, mass, heavy_mass = words.agg(
        F.sum("uses"), F.sum(F.when(F.col("uses").between(least, limit), F.col("uses"))), F.sum(F.when(F.col("uses") > F.greatest(F.lit(limit), F.lit(least - 1)), F.col("uses")))
    ).first()
    # Heavy prefixes are few: there are at most 8 for each group of suffixes.
    rows = common.where(F.col("uses") > limit).select("key").toArrow()
    heavy = [np.sort(np.frombuffer(b"".join(rows.column("key").to_pylist()), np.uint64))]
    masses = [mass or 0, heavy_mass or 0]
    found = None
    if len(heavy[0]) and longest > 2:
        counted = texts.mapInArrow(_count_prefixes(frequent, heavy[0], longest, limit / total), "size int, prefix long, uses long")
        found = counted.groupBy("size", "prefix").agg(F.sum("uses").alias("uses")).where(F.col("uses") > limit / 2).toArrow()
    for size in range(2, longest):
        here = found.filter(np.equal(found.column("size").to_numpy(), size)) if found else None
        heavy.append(np.sort(here.column("prefix").to_numpy().view(np.uint64)) if found else np.empty(0, np.uint64))
        masses.append(2 * int(here.column("uses").to_numpy().sum()) if found else 0)
    groups = [max(1, -(-2 * m // leaves)) for m in masses]

    count = sum(groups)
    blocks = count if count <= DEALT else int(count**0.5) + 1
    dealt = texts.mapInArrow(_deal(frequent, heavy, groups, longest, blocks), RECORD)
    if blocks < count:
        dealt = dealt.repartition(blocks, "block").mapInArrow(_deal_again, RECORD)
    nodes = dealt.groupBy("block").applyInArrow(_subtree(groups, longest, least), "phrase binary, uses long")
    return nodes.groupBy("phrase").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least)


def mine_phrases(
    documents: DataFrame, *, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000, leaves: int = LEAVES
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts end a piece at punctuation marks and line ends; words lie between
    spaces and tabs, with A-Z in lower case.  Candidates are phrases of 2 to
    ``longest`` (at most 4) words with ``least`` uses or more.  Cut in two, a candidate
    has ``score`` = 2,000,000 x uses / (uses of both parts), and its worst cut
    counts.  A candidate inside a longer one that has ``covered`` percent of
    its uses is dropped.

    Null texts have no words, a null language is ``und``, and repeated rows
    count as often as they occur.  Columns: ``lang``, ``rank``, ``phrase``, its
    uses ``a``, the uses ``l`` and ``r`` of its parts, the language's words
    ``n``, and ``score``.  Ties go to the more frequent, then to the first by bytes.
    """
    if not 2 <= longest <= 4:
        raise ValueError("phrases have 2 to 4 words")
    language = F.coalesce(F.col("lang"), F.lit("und"))
    texts = documents.select("text", language.alias("language"), F.xxhash64(language).alias("language_hash"))
    counted = texts.mapInArrow(_count_words, "language string, key binary, slot int, word string, uses long")
    words = keep(counted.groupBy("language", "key", "slot", "word").agg(F.sum("uses").alias("uses")), "words")
    phrases = keep(count_phrases(texts, words, longest=longest, least=least, leaves=leaves), "phrases")

    common = words.where(F.col("uses") >= least)
    known = phrases.select("phrase", "uses", F.lit(None).cast("string").alias("language")).union(common.select("key", "uses", "language"))
    size = F.length("phrase") / 8
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size.cast("int") - 1)))
    cuts = cuts.select("phrase", "uses", "k", F.expr("substring(phrase, 1, 8 * k)").alias("left"), F.expr("substring(phrase, 8 * k + 1)").alias("right"))
    cuts = cuts.join(known.select(F.col("phrase").alias("left"), F.col("uses").alias("l"), "language"), "left")
    cuts = cuts.join(known.select(F.col("phrase").alias("right"), F.col("uses").alias("r")), "right")
    score = F.expr("(cast(uses as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)")
    scored = cuts.groupBy("phrase", "uses").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.max("language").alias("lang"))

    inside = phrases.where(size > 2).select(
        F.col("uses").alias("longer"),
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, cast(length(phrase) / 8 as int) - 1),"
                " n -> transform(sequence(0, cast(length(phrase) / 8 as int) - n), at -> substring(phrase, 8 * at + 1, 8 * n))))"
            )
        ).alias("phrase"),
    )
    inside = inside.groupBy("phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(inside, "phrase", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("uses")))

    free = free.select("lang", "phrase", F.col("uses").alias("a"), "cut.l", "cut.r", "cut.score")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = free.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= top).drop("rank")
    spelt = best.select("phrase", F.posexplode(F.expr("transform(sequence(0, cast(length(phrase) / 8 as int) - 1), at -> substring(phrase, 8 * at + 1, 8))")).alias("at", "key"))
    spelt = spelt.join(common.select("key", "word"), "key").groupBy("phrase")
    spelt = spelt.agg(F.expr("array_join(transform(array_sort(collect_list(struct(at, word))), x -> x.word), ' ')").alias("text"))
    best = best.join(spelt, "phrase").withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "text")))
    totals = words.groupBy(F.col("language").alias("lang")).agg(F.sum("uses").alias("n"))
    return best.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score"
    )
