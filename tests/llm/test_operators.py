"""The text operators against plain brute-force versions, on small rows that hold odd cases."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import bpe, chat, extraction, language, lattice, near_duplicates, packing, quality, repeated_passages, site_lines
from reelrank.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def prose(rng, n, words="alpha beta gamma delta eps zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau phi".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, a shared passage, periodic and very long text, nulls and blanks."""
    rng = random.Random(5)
    base = [prose(rng, rng.choice((3, 30, 120))) for _ in range(25)]
    passage = prose(rng, 40)
    texts = base + base[:6] + [t.replace("a", "A", 3) for t in base[6:9]] + [" ".join(t.split()[1:]) for t in base[9:19]]
    texts += [f"{prose(rng, 9)} {passage}\n{prose(rng, 5)}" for _ in range(5)]
    texts += [None, "", "  \n\t", "x", "x", "12 34", "é" * 300, "ab" * 200, prose(rng, 20_000), "a line\nb line\na line\n\n", "</s> <|endoftext|> [INST]"]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "site", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def grouped(ids, linked):
    """Smallest reachable id of each, by comparing everything with everything."""
    of = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and of[a] != of[b] and linked(a, b):
                low, high = sorted((of[a], of[b]))
                of = {i: low if x == high else x for i, x in of.items()}
    return of


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, width):
    sets = {}
    for i, text in texts_of(docs).items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k: k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    expected = grouped(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = near_duplicates.near_duplicates(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("bits", [32, 9])
def test_near_misses_stay_out_of_a_group_of_near_copies(spark, monkeypatch, bits):
    # with few bits left, many shingles agree by chance, and links fail to be confirmed
    half_sets = near_duplicates._sets

    def coarse(width):
        def run(batches):
            for batch in half_sets(width)(batches):
                lists = batch.column("shingles")
                flat = lists.flatten().to_numpy() >> (32 - bits)
                yield pa.RecordBatch.from_arrays([batch.column("rep"), pa.ListArray.from_arrays(lists.offsets, pa.array(flat, pa.int32()))], ["rep", "shingles"])
        return run

    monkeypatch.setattr(near_duplicates, "_sets", coarse)
    # made-up texts: one text with few to many of its words replaced, so that similarities lie on both sides of the threshold
    rng, base, texts = random.Random(8), [f"w{i}" for i in range(120)], {}
    for i in range(90):
        words = list(base)
        for k in rng.sample(range(120), (1, 4, 9, 12)[i % 4]):
            words[k] = f"new{rng.randrange(3)}x{k}"
        texts[i] = " ".join(words)
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts.items()}
    expected = grouped(sets, lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert 1 < len(set(expected.values())) < 80
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == expected


def test_likely_partners_meet_in_one_list():
    # sets of 10 shingles that are their own sketches: 1 and 2 are alike, 3 shares two lists with them by chance
    member = lambda rep, values, keys: {"rep": rep, "component": rep, "n_shingles": 10, "to_head": None, "sketch": values, "keys": keys}
    x, y = [member(1, list(range(10)), [3, 5]), member(3, [3, 5, *range(20, 28)], [3, 5])], [member(2, list(range(1, 11)), [3, 5])]
    kind = pa.list_(pa.struct([("rep", pa.int64()), ("component", pa.int64()), ("n_shingles", pa.int64()), ("to_head", pa.float64()),
                               ("sketch", pa.list_(pa.int32())), ("keys", pa.list_(pa.int32()))]))
    batch = pa.RecordBatch.from_arrays([pa.array([3, 5], pa.int32()), pa.array([x, x], kind), pa.array([y, y], kind)], ["key", "x", "y"])
    assert [b.to_pylist() for b in near_duplicates._partnered(80, 0.6)([batch])] == [[{"key": 3, "rep": 1}, {"key": 3, "rep": 2}]]


def without_repeats(texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k: k + 100] in seen:
                gone[k: k + 100] = b"\1" * 100
            seen.add(data[k: k + 100])
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    return expected


def test_repeated_passages(docs):
    expected = without_repeats(texts_of(docs))
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs).collect()} == expected
    whole = repeated_passages.cleaned_texts(docs)
    assert whole.columns == docs.columns
    assert {r.doc_id: r.text for r in whole.collect()} == {i: t.decode("utf-8", "ignore") for i, t in expected.items()}


def test_no_task_sorts_all_surroundings_of_a_frequent_line(spark, monkeypatch):
    rng, most, suffix_sorted = random.Random(9), 20_000, repeated_passages._suffix_sorted
    line, passage = prose(rng, 12)[:90], prose(rng, 20)[:120]
    texts = {i: f"{prose(rng, 20)}\n{(line, passage)[i % 3 == 0]}\n{prose(rng, 20)}" for i in range(600)}

    def watched(length):
        def run(batches):
            def seen():
                sizes = {}
                for batch in batches:
                    for marker, data in zip(batch.column("marker").to_pylist(), batch.column("bytes").to_pylist()):
                        sizes[marker] = sizes.get(marker, 0) + len(data)
                        assert sizes[marker] <= most
                    yield batch
            return suffix_sorted(length)(seen())
        return run

    monkeypatch.setattr(repeated_passages, "HELD", most)
    monkeypatch.setattr(repeated_passages, "_suffix_sorted", watched)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(frame).collect()} == without_repeats(texts)


def test_suffix_sort_orders_suffixes():
    from reelrank.llm.texthash import prefix_sums

    buf = np.frombuffer(bytes(random.Random(2).choices(b"ab", k=400)), np.uint8)
    at = np.arange(350)
    order = repeated_passages.suffix_sort(buf, prefix_sums(buf), at, at // 175, 40)
    assert order.tolist() == sorted(at, key=lambda i: (i // 175, buf[i: i + 40].tobytes()))


def test_quality_ledger(docs):
    got = {r.doc_id: r for r in quality.quality_ledger(docs).collect()}
    for i, text in texts_of(docs).items():
        words, windows = WORD.findall(text), {}
        for k in range(len(words) - 7):
            windows.setdefault(tuple(words[k: k + 8]), []).append(k)
        repeated = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert bool(r.failures & 1) == (len(words) < 20) and bool(r.failures & 2) == (100 * len(repeated) > 30 * len(words))


def test_ablations_count_what_a_rule_alone_costs(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 3), (5, 2)], "doc_id long, failures long")
    assert {r.rule: (r.n_failed, r.n_only) for r in quality.ablations(ledger, 1).collect()} == {"few_words": (3, 2), "repeated_words": (2, 1)}
    assert [r.doc_id for r in quality.apply_policy(ledger, 1).where("kept").collect()] == [1]


def test_site_lines(spark):
    rows = [(i, f"own {i}\n shared line \nrare {i % 4}", "a", "x") for i in range(40)] + [(40, "shared line", "b", "x"), (41, None, "a", "x"), (42, "p\n\nq", None, "x")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, lines string")
    got = {r.doc_id: r for r in site_lines.drop_boilerplate(pages, ratio=0.5).collect()}
    assert got[3].text == "own 3\nrare 3" and got[3].n_dropped == 1 and got[3].lines == "x"
    assert got[40].text == "shared line" and got[41].text is None and got[42].text == "p\n\nq" and len(got) == 43


def test_lines_on_one_page_in_twenty_are_boilerplate(spark):
    rng = random.Random(7)
    own = [prose(rng, 12) for _ in range(200)]
    pages = spark.createDataFrame([(i, t + "\nread more" * (i % 20 == 0) + "\nby hand" * (i % 50 == 0), "a") for i, t in enumerate(own)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in site_lines.drop_boilerplate(pages).collect()} == {i: t + "\nby hand" * (i % 50 == 0) for i, t in enumerate(own)}


@pytest.mark.parametrize("n_own", [5, 10, 40])
def test_thin_pages_lose_the_menu(spark, n_own):
    rng = random.Random(11)
    menu = "\n".join(prose(rng, 15) for _ in range(8))
    own = [prose(rng, n_own) for _ in range(60)]
    pages = spark.createDataFrame([(i, f"{menu}\n{t}", "a") for i, t in enumerate(own)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in site_lines.drop_boilerplate(pages).collect()} == dict(enumerate(own))


def test_near_copies_that_fill_most_of_a_site_keep_their_text(spark):
    # made-up pages: 40 of 50 are one text with a few words changed
    rng = random.Random(12)
    lines, texts = [prose(rng, 40) for _ in range(4)], [prose(rng, 60) for _ in range(10)]
    for i in range(40):
        words = [line.split() for line in lines]
        words[i % 4][i % 40] = f"new{i}"
        texts.append("\n".join(map(" ".join, words)))
    pages = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in site_lines.drop_boilerplate(pages).collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("changed", [0, 2])
def test_copies_do_not_make_their_own_text_boilerplate(spark, changed):
    # made-up pages: a third of the site is one page, whole or with a few words changed
    import corpus_pipeline

    rng = random.Random(6)
    lines = [prose(rng, 40) for _ in range(4)]
    texts = [f"{prose(rng, 60)}\nthe menu of the site\n{prose(rng, 50)}" for _ in range(60)]
    for i in range(30):
        words = [line.split() for line in lines]
        for k in range(changed):
            words[rng.randrange(4)][rng.randrange(40)] = f"new{i}x{k}"
        texts.append("\n".join(map(" ".join, words)))
    docs = spark.createDataFrame([(i, t, "en", "site", len(t), None) for i, t in enumerate(texts)], DOCS)
    for stage in (corpus_pipeline.without_boilerplate, corpus_pipeline.without_near_duplicates, corpus_pipeline.without_repeats):
        docs = stage(spark, docs, "")
    left = texts_of(docs)
    assert [left[i] for i in left if i >= 60] == [texts[60]]
    assert len(left) == 61 and not any("the menu of the site" in t for t in left.values())


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").where(held).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).head()[0]
    assert right >= 0.97


def test_language_of_odd_texts(docs):
    found = {r.doc_id: r for r in language.identify_languages(docs, language.learn_languages(docs)).collect()}
    for i, text in texts_of(docs).items():
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text)) and 0 <= found[i].score <= 1
    unknown = language.identify_languages(docs, language.learn_languages(docs.where("false"))).where("lang_pred is null")
    assert unknown.count() == sum(any(c.isalpha() for c in t) for t in texts_of(docs).values())


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    letters = [chr(i) for i in range(0x20, 0x500)] + [" "] * 300 + ["\n", "\t", "'s", "<|endoftext|>", "你", "é"]
    return ["", "it's  I'LL 12³ ", *("".join(rng.choices(letters, k=60)) for _ in range(300))]


def test_bpe_equals_the_tokenizers_library(spark, odd_texts):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, text = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*odd_texts, None])], "doc_id long, text string")
    for r in bpe.decode_ids(bpe.encode_texts(frame, text), text).collect():
        expected = library.encode([*odd_texts, ""][r.doc_id], add_special_tokens=False).ids
        assert r.ids == expected and r.text == library.decode(expected, skip_special_tokens=False)


def test_packing_cuts_every_document_into_powers_of_two(spark, docs, odd_texts):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    frame = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string"))
    pieces = packing.pack(frame, bpe.read_tokenizer(path)).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    in_order = [(p.sequence_id >> 33, p.length) for p in sorted(pieces, key=lambda p: p.sequence_id)]  # partition and bucket
    assert in_order == sorted(in_order)
    by_doc = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.length & (p.length - 1) == 0 and p.length <= 2048 and p.offset == 0
        ids = by_doc.setdefault(p.doc_id, [])
        assert p.start == len(ids)
        ids += np.frombuffer(p.ids, "<u4").tolist()
    assert by_doc == {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in texts_of(frame).items()}


def test_chat_escapes_and_reads_back(spark):
    # texts made up from control strings and their escaped forms
    rng = random.Random(1)
    parts = [*chat.CONTROLS, "<", "\\", "|turn|>", "s>", "[", "INST]", "a"]
    odd = ["".join(rng.choices(parts, k=5)) for _ in range(400)]
    assert all(chat.unescape(chat.escape(t)) == t and not any(c in chat.escape(t) for c in chat.CONTROLS) for t in odd)
    rows = [(i // 4, i % 4, ("user", "assistant")[i % 2], t) for i, t in enumerate(odd)] + [(-1, 0, None, None), (-1, 0, "assistant", "x"), (-1, 0, "assistant", "x")]
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got[-1].n_turns == 3 and got[-1].said == "\n\nassistant\nx\nassistant\nx\n" and got[-1].loss_text == "xx"
    assert all(got[i].loss_text == odd[4 * i + 1] + odd[4 * i + 3] for i in range(100))


def test_chat_detects_templates_that_rewrite_history():
    forgetful = lambda messages: "".join(f"[{text if i == len(messages) - 1 else '...'}]" for i, (_, text) in enumerate(messages))
    assert chat.render([("user", "a")], forgetful)[1] and chat.render([("user", "a"), ("user", "b")], forgetful)[1] is None


def test_extraction_leaves_page_furniture_out(spark):
    page = ('<title>T</title><header>Top</header><nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="cookie-notice">We use</div>'
            '<div><h1>Head &amp; title</h1><p>One <b>two</b>three<br>four  five<p>A longer second block of text here</div><form><p>Mail</form>'
            '<script>var x = "<p>no</p>";</script><section id="comments"><p>Nice words from a reader</section><footer>&copy; me</footer>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "plain text &lt;b&gt;"), (5, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_main_text(pages, extraction.learn_weights(pages)).collect()}
    assert got[1] == "Head & title One twothree four five A longer second block of text here"
    assert got[2] == got[3] == "" and got[4] == "plain text <b>"


def test_extraction_reads_pages_whose_wrappers_are_named_for_their_layout():
    text = '<div class="article-header"><h1>A head line of some words</h1></div><p>One two three four five six seven</p>'
    aside = '<div class="sidebar"><p>Not this</p></div>'
    wrappers = ['<body class="has-sidebar">{}</body>', '<body class="sidebar">{}</body>', '<body><div class="no-sidebar">{}</div></body>',
                '<div id="social"><div class="menu widget">{}</div></div>', '<div class="related"><article class="share">{}</article></div>', "<main id=banner>{}</main>"]
    for wrapper in wrappers:
        assert extraction.main_text(wrapper.format(text + aside), {}) == "A head line of some words One two three four five six seven", wrapper
    assert "a caption" in extraction.main_text(f"{text}<figure><figcaption>Here a caption</figcaption></figure><p>Eight nine ten eleven", {})
    comments = f'<section id="comments"><p>{"Nice words " * 20}</p></section>'  # made up
    for page in (text + comments, f"<article>{text}</article>" + comments):
        assert extraction.main_text(page, {}) == "A head line of some words One two three four five six seven"


def test_extraction_keeps_paragraphs_whose_class_only_holds_a_noise_word():
    text = '<header><h1>The head line</h1></header><p class="share-price">Shares rose by two</p><p class="ad-hoc">A group met today</p><p>The rest of the text</p>'
    for page in (f"<article>{text}</article>", f"<nav>Menu</nav><article>{text}<p class='lead ad'>Buy this</p></article><header>Top of page</header>"):
        assert extraction.main_text(page, {}) == "The head line Shares rose by two A group met today The rest of the text"


def test_extraction_of_broken_pages_takes_time_in_proportion_to_their_length():
    # made-up broken markup; at a quadratic cost each page would take minutes
    n = 60_000
    for page in ("<a " * n, "<script " * n, "<!x " * n, "<a '\"" * n, '<div class="ad">x ' * n, "<div>" * n + "<p>x</p>" * n, "</p>" * n, "<" * n, "&#" + "9" * n + ";"):
        start = time.perf_counter()
        extraction.main_text(page, {})
        assert time.perf_counter() - start < 10, page[:20]


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [centres[i % 40] + rng.normal(size=16) * 0.12 for i in range(160)]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + [(200 + i, vectors[0].tolist(), 0) for i in range(3)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, vectors[0].tolist(), None), (304, [1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    near = lambda a, b: a in unit and b in unit and label[a] == label[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93
    expected = {i: sum(near(i, j) for j in label if i != j) for i in label}
    got = {r.vec_id: r for r in lattice.near_vectors(frame).collect()}
    assert all(got[i].n_links <= n for i, n in expected.items())
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(expected.values())
    assert got[203 - 1].component_id == 0 and all(got[i].component_id == i for i in (300, 301, 302, 303, 304))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(500, 400), (400, 400)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 301)} | {400: 400, 500: 400}


def test_empty_tables(docs):
    none = docs.where("false")
    tables = [near_duplicates.near_duplicates(none), repeated_passages.cleaned_texts(none), quality.quality_ledger(none),
              site_lines.drop_boilerplate(none), language.identify_languages(none, language.learn_languages(none))]
    assert [t.count() for t in tables] == [0] * len(tables)
