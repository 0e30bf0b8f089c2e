"""Corpus operators against brute-force versions over small rows, odd ones included.

All texts are made up for the tests.
"""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wxlake.llm import chat, decontaminate, html_text, mixing, ngram_join, quality_classifier, quality_rules
from wxlake.llm import substring_dedup, token_files, warc
from wxlake.llm.chat_template import TemplateError, compile_template
from wxlake.llm.fm_index import FMIndex
from wxlake.llm.wavelet import WaveletMatrix

SPACED = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row long, spans int"


def _texts() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "ÉTÉ", "x#", "7"]
    base = [rng.choices(vocabulary, k=120) for _ in range(12)]
    rows = []
    for number in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 9])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if number % 7 == 0:
            words = rng.choices(vocabulary, k=rng.randint(1, 60)) + base[0][20:50]
        rows.append((number, rng.choice([" ", "\n", " \t "]).join(words)))
    long = " ".join(rng.choices(vocabulary, k=30_000))
    rows += [(200, None), (201, ""), (202, " \n "), (203, "a b"), (204, "A b"), (205, long), (206, long), (None, rows[1][1]), rows[5], (7, rows[3][1])]
    return [(i, t, rng.choice(["en", None]), rng.choice(["s", "t", None]), "clash", 1, 2) for i, t in rows]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.mark.parametrize(("ngram", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_equal_all_pairs(documents, texts, ngram, percent):
    sets = []
    for row in texts:
        words = re.findall(SPACED, _lower(row[1]))
        grams = [tuple(words[i : i + ngram]) for i in range(len(words) - ngram + 1)] or ([tuple(words)] if words else [])
        sets.append(set(grams))
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    least = {}
    for g, row in zip(group, texts):
        if row[0] is not None:
            least[g] = min(least.get(g, row[0]), row[0])
    want = Counter((row[0], len(s), least.get(g)) for row, s, g in zip(texts, sets, group))
    assert Counter(map(tuple, ngram_join.similar_documents(documents, ngram=ngram, percent=percent).collect())) == want


def test_repeats_are_cut_from_later_documents(documents, texts):
    last = 1 << 62
    words = [(last if r[0] is None else r[0], re.findall(SPACED, r[1] or "")) for r in texts]
    source = {}
    for number, own in words:
        for i in range(len(own) - 12):
            source[tuple(own[i : i + 13])] = min(source.get(tuple(own[i : i + 13]), number), number)
    want = Counter()
    for (number, own), row in zip(words, texts):
        kept = [True] * len(own)
        for i in range(len(own) - 12):
            if source[tuple(own[i : i + 13])] < number:
                kept[i : i + 13] = [False] * 13
        want[row[0], len(own), " ".join(w for w, k in zip(own, kept) if k)] += 1
    found = substring_dedup.without_repeats(documents, size=13).select("doc_id", "n_words", "kept").collect()
    assert Counter(map(tuple, found)) == want


def test_benchmark_passages_are_found_and_cut(spark, documents, texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [("b", " ".join(texts[1][1].split()[5:40])), ("a", "A, b!"), ("none", None), ("none", "!"), (None, texts[2][1])]
    phrases = defaultdict(set)
    for item, text in items:
        words = re.findall(pattern, _lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[i : i + 10])].add(item)
    want = Counter()
    for row in texts:
        words = re.findall(pattern, _lower(row[1]))
        hit, found = [0] * len(words), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in phrases:
                    hit[i : i + size] = [1] * size
                    found |= phrases[tuple(words[i : i + size])] - {None}
        want[row[0], len(words), sum(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = decontaminate.find_passages(documents, benchmark, size=10).collect()
    assert Counter((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in rows) == want
    cut = decontaminate.without_passages(documents, benchmark, size=10)
    assert decontaminate.find_passages(cut, benchmark, size=10).where("size(spans) > 0").count() == 0
    assert cut.where("doc_id >= 200").count() == 5


def test_index_locates_every_occurrence():
    rng = np.random.default_rng(1)
    values = rng.integers(1, 4, 400)
    values[[50, 51, 399]] = 0
    index = FMIndex(values, 3)
    phrases = np.array(list(itertools.product([1, 2, 3], repeat=4)))
    for phrase, start, end in zip(phrases, *index.search(phrases)):
        want = [i for i in range(397) if (values[i : i + 4] == phrase).all()]
        assert sorted(index.locate(np.arange(start, end)).tolist()) == want


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(2).integers(0, 300, 1000).astype(np.uint16)
    matrix = WaveletMatrix.of(values, 9)
    assert (WaveletMatrix.join(matrix.planes, 1000) == values).all()
    assert (matrix.access(np.arange(1000)) == values).all()
    for value in (0, 7, int(values[3])):
        assert matrix.rank([value], [600])[0] == (values[:600] == value).sum()
        assert matrix.select(value).tolist() == np.flatnonzero(values == value).tolist()


def test_token_files_hold_the_tokenizers_ids(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = token_files.token_folder(documents)
    manifest = token_files.write_tokens(documents, folder, path)
    rows, at, want = sorted(texts, key=lambda r: (r[0] is not None, r[0], r[1] or "")), 0, Counter()
    for row in rows:
        ids = np.array([*Tokenizer.from_file(path).encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        want[row[0], at, len(ids), zlib.crc32(ids)] += 1
        at += len(ids)
    assert Counter(map(tuple, token_files.read_tokens(manifest, folder).collect())) == want
    first = manifest.orderBy("start").first()
    ends = token_files.open_tokens(folder, first["file"]).select(2)
    assert len(ends) >= len(first["docs"])


def test_encoder_cuts_change_no_id():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, parts = random.Random(5), [" ", "  ", "\n", " \n ", "a", "é", "'s", "<|endoftext|>", "1", "　", "\x85", "漢", "don't"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)]
    ids, counts = token_files.Encoder.of(path).encode(pa.array(texts), 2)
    want = [[*e.ids, 2] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [len(w) for w in want] == counts.tolist()
    assert list(itertools.chain(*want)) == ids.tolist()


def test_archives_return_every_page(spark):
    pages = [(1, "u", "same"), (2, "http://a/é\n", "same"), (3, None, None), (4, "u", ""), (5, "u", "<p>é"), (None, "u", "same"), (2, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = warc.archive_folder(frame)
    found = warc.read_archives(warc.write_archives(frame, folder), folder).collect()
    groups = defaultdict(list)
    for number, _, text in pages:
        groups[text or ""].append(number)
    want = Counter()
    for number, _, text in pages:
        data, last = (text or "").encode(), max(n for n in groups[text or ""] if n is not None)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[number, len(data), digest, "response" if number == last else "revisit", None if number == last else last] += 1
    assert Counter(map(tuple, found)) == want


def test_main_text_leaves_the_surroundings_out():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use them</div>"
        "<article><h1>Title &amp; more</h1><p><b>First<br><p>Second\n  with <a href=y>a link</a>.</p><script>var t='</p>';</script></article>"
        "<div class=comments><p>A reader says a lot, far more than the whole article has to say about it.</p></div><footer>End</footer>"
    )
    assert html_text.main_text(page) == "Title & more\nFirst\nSecond with a link."
    assert [html_text.main_text(p) for p in (None, "", "a < b", "<p>a<p>b<!-- c", "<div>" * 2000 + "x")] == ["", "", "a < b", "a\nb", "x"]


def test_main_text_keeps_all_sections_and_the_title():
    title, long, short = "T" * 60, "<p>" + "x" * 100, "<p>" + "y" * 100
    sections = f"<section>{long * 20}</section><section>{short * 5}</section>"
    want = "\n".join([title, *["x" * 100] * 20, *["y" * 100] * 5])
    menu = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    for page in (
        f"<article><h1>{title}</h1>{sections}</article>",
        f"<div><h1>{title}</h1><article>{sections}</article></div>",
        f"<div class=post><h2>{title}</h2><div class=post-body>{sections}</div></div>",
        f"<h2>{title}</h2><div>{sections}</div>",
    ):
        assert html_text.main_text(f"<body>{menu}{page}<footer>End</footer></body>") == want


def test_main_text_drops_nothing_but_the_surroundings():
    prose = "Plain words of an article, long enough to be dense. " * 4
    text = prose.strip()
    menu = "<ul><li><a href=a>One thing</a><li><a href=b>Another thing</a></ul>"
    pages = {
        f"<body><form action=x><div><p>{prose}</p><p>{prose}</p></div></form></body>": [text, text],
        f"<body><article><p>{prose}</p></article><form>Your name <input name=n></form></body>": [text],
        f"<body><article><svg/><p>{prose}</p><svg class='a' /><p>{prose}</p></article></body>": [text, text],
        f"<article><p title=don't>{prose}</p><p>It's here</p><p title='a>b'>End</p></article>": [text, "It's here", "End"],
        f"<article><p>{prose}</p><section id='related-work'><p>Work</p></section><p class='social-history'>Past</p></article>": [text, "Work", "Past"],
        f"<article><p>{prose}</p><div class='related-posts'><p>More</p></div><p title='a hidden door'>End</p></article>": [text, "End"],
        f"<div id=content>{menu}<article><p>{prose}</p>{menu}</article></div>": [text, "One thing", "Another thing"],
        f"<div id=content>{menu}<p>{prose}</p><p>{prose}</p></div>": [text, text],
        f"<article><p>{prose}<span class='advert'>Buy <b>now</b></span></p><p>End<span hidden>x</span></p></article>": [text, "End"],
        f"<article><p>{prose}</p><pre>x <span class='comment'># why</span></pre></article>": [text, "x # why"],
    }
    for page, want in pages.items():
        assert html_text.main_text(page).split("\n") == want, page


def test_chat_texts_come_back_from_the_formatted_text(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n", "\\<\\|", "", None]
    turns = [(c, t, r, x) for c, x in enumerate(texts) for t, r in enumerate(["user", "assistant", "<|user|>"])]
    frame = spark.createDataFrame([*turns, (None, None, None, "alone")], "conv_id long, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(frame)).collect()}
    for number, text in enumerate(texts):
        assert [tuple(t) for t in rows[number].turns] == [(r, text or "") for r in ("user", "assistant", "<|user|>")]
        assert rows[number].learnt == [text or ""]
    assert [tuple(t) for t in rows[None].turns] == [("", "alone")]


def test_templates_fold_constants_and_stay_in_their_sandbox():
    render = compile_template("{% if 1 == 2 %}no{% elif a.b %}{{ 'x' + 1 }}{{ a['b'] | up }}{% else %}-{% endif %}", {"up": str.upper})
    assert render({"a": {"b": "q"}})[0] == "x1Q"
    assert render({"a": "text"})[0] == "-"
    assert compile_template("{{ a.__class__ }}", {})({"a": "text"})[0] == ""
    for wrong in ("{% for x %}", "{{ f() }}", "{% if a %}", "{{ 'a }}", "{% endfor %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})


def test_quality_measures_equal_plain_counts(documents, texts):
    want = Counter()
    for row in texts:
        text = row[1] or ""
        words = re.findall(SPACED, text)
        lines = [line for line in text.split("\n") if re.search(SPACED, line)]
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want[row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)] += 1
    assert Counter(tuple(r)[:6] for r in quality_rules.apply_rules(documents).collect()) == want


def test_lines_of_many_documents_count_against_a_host(spark):
    own = [" ".join(chr(97 + i % 26) * (1 + i // 26) + f"w{k}" for k in range(60)) for i in range(40)]
    menu = " ".join(f"menu{k}" for k in range(100))
    rows = [(i, f"{menu} {i % 10}\n{text}" if i % 2 else text, "h") for i, text in enumerate(own)]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), line_documents=10)
    assert {r.doc_id for r in found.where("kept").collect()} == {i for i in range(40) if i % 2 == 0}


def test_a_document_can_fail_for_its_common_lines_alone(spark):
    notice = " ".join(f"notice{k}" for k in range(20))
    rows = [(i, " ".join(f"own{i}w{k}" for k in range(40 + i)) + f"\n{notice}", "h") for i in range(30)]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert not found.where("base_failed").count()
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(10, 30))


def test_kept_texts_lose_their_hosts_common_lines(spark):
    own = [" ".join(f"own{i}w{k}" for k in range(60)) for i in range(30)]
    rows = [(i, f"\n \nAll rights reserved {i % 10}\n{text}\n\n{"end" * (i + 1)}", "h") for i, text in enumerate(own)]
    frame = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")
    found = quality_rules.without_common_lines(frame, line_documents=20)
    want = [(i, f"\n \n{text}\n\n{"end" * (i + 1)}", "h") for i, text in enumerate(own)]
    assert Counter(map(tuple, found.collect())) == Counter([*want, want[0]])


def test_lines_are_common_on_a_host_of_any_size(spark):
    rows = [(i, f"own{'x' * (i % 60)} {chr(97 + i // 60) * 3}" + "\nA notice in few texts" * (i < 25), "h") for i in range(1500)]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where("n_own_words < n_words").collect()} == set(range(25))


def test_quality_is_learnt_for_documents_held_out(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "e", "ol", "un")]
    rows = [(i, " ".join(w + "###" * (i % 3 == 0) for w in rng.choices(words, k=80))) for i in range(600)]
    documents = spark.createDataFrame([*rows, (-1, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    scores = quality_classifier.score_quality(documents, labels).collect()
    assert len(scores) == 602 and all(0 <= r.score <= 1 for r in scores)
    held = [r for r in scores if r.held_out and r.doc_id >= 0]
    assert len(held) > 80 and np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.95


def test_raking_meets_all_marginals():
    tokens = np.array([40.0, 30, 20, 10])
    groups, targets = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.6, 0.4]), np.array([0.5, 0.5])]
    weights = mixing.rake(tokens, groups, targets)
    for group, target in zip(groups, targets):
        assert np.allclose(np.bincount(group, weights * tokens) / 100, target, atol=1e-6)


def test_a_topic_of_one_document_gets_its_own_centre(spark):
    common, rare = [" ".join(f"{kind}{k}" for k in range(12)) for kind in ("sea", "rock")]
    rows = [(i, f"{common} {i % 50}", "en", "s") for i in range(20_000)] + [(-1, f"{rare} 1", "en", "s")]
    found = mixing.mix_weights(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), topics=2)
    topics = {(r.doc_id < 0, r.topic) for r in found.select("doc_id", "topic").distinct().collect()}
    assert len(topics) == 2 and len({topic for _, topic in topics}) == 2


def test_mixing_reaches_targets_that_need_strong_weights(spark):
    rows = [(i, f"word{i} and more", "de" if i % 10 == 0 else "en", "s") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    wanted = {"lang": {"de": 0.5, "en": 0.5}}
    found = mixing.mix_weights(frame, topics=1, targets=wanted, repeats=5).collect()
    for column, error in (("weight", 1e-6), ("copies", 0.05)):
        share = sum(r[column] for r in found if r.lang == "de") / sum(r[column] for r in found)
        assert abs(share - 0.5) < error
    assert abs(sum(r.copies for r in found) - 2000) < 100
    # All 200 German documents and as many others are the largest such sample without repeats.
    single = mixing.mix_weights(frame, topics=1, targets=wanted, sample=0.2, repeats=1).collect()
    assert {r.copies for r in single} == {0, 1} and all(r.kept == (r.copies > 0) for r in single)
    assert sum(r.kept for r in single if r.lang == "de") == 200
    assert abs(sum(r.kept for r in single) - 400) < 50


def test_repeats_are_limited_and_the_sample_keeps_its_size(spark):
    rows = [(i, f"word{i} and more", "de" if i % 10 == 0 else "en", "s", 7, i, None) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int, row long, topic string")
    drawn = mixing.draw_sample(frame, topics=1, targets={"lang": {"de": 0.5, "en": 0.5}}, repeats=2)
    assert drawn.schema == frame.schema
    taken = Counter(map(tuple, drawn.collect()))
    assert set(taken) <= set(rows) and max(taken.values()) == 2
    assert sum(n for row, n in taken.items() if row[2] == "de") == 400
    assert abs(sum(taken.values()) - 2000) < 100


def test_empty_tables_give_empty_results(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = warc.archive_folder(pages)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for frame in (
        ngram_join.similar_documents(nothing),
        substring_dedup.without_repeats(nothing),
        decontaminate.find_passages(nothing, benchmark),
        quality_rules.apply_rules(nothing),
        quality_classifier.score_quality(nothing, labels),
        mixing.mix_weights(nothing),
        html_text.extract_text(pages),
        warc.read_archives(warc.write_archives(pages, folder), folder),
        chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
        token_files.read_tokens(token_files.write_tokens(nothing, folder, tokenizer), folder),
    ):
        assert frame.count() == 0


def test_mixing_keeps_every_row_and_odd_columns(documents, texts):
    rows = mixing.mix_weights(documents, sample=0.5, repeats=1).collect()
    assert len(rows) == len(texts)
    assert all(0 < r.weight <= 1 for r in rows)
    assert all(r.kept for r in rows if not (r.text or "").strip())
