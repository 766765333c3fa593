"""Operators on texts against brute force, round trips and held-out rows.

All texts are made up from random syllables.  Odd rows (null, empty, repeated,
very long) are among them.
"""

import os
import random
import tracemalloc
import tempfile

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgercube.llm import decontaminate, language, page_text, pieces, similar_sets, toxicity

SYLLABLES = {"xx": "ba ko lu mi ne po ra su ti vo".split(), "yy": "zhe grü önt schta pfli krä wöl dunk".split()}


def sentence(rng, words, kind="xx"):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long")


@pytest.mark.parametrize("few", [3, 16])  # most buckets in blocks, and pair by pair
def test_similar_groups_equal_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(similar_sets, "BLOCK_BYTES", 1000)  # several blocks a bucket
    monkeypatch.setattr(similar_sets, "FEW", few)
    rng = random.Random(2)
    texts = [None, "", " \n ", "one two", "One  two", "one two three four five six", "a " * 5000]
    for size in (8, 30, 90, 300):
        base = sentence(rng, size).split()
        for edits in (0, 0, 1, 2, 3, size // 40, size // 25, size // 15):
            copy = list(base)
            for i in rng.sample(range(size), edits):
                copy[i] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    # A common passage with tails of its own: some are links, in chains, many are not.
    passage = sentence(rng, 60)
    for _ in range(12):
        tail = sentence(rng, 40).split()
        texts += [" ".join([passage, *tail[:words]]) for words in (rng.randint(5, 20), 28, 40)]

    def shingles(text):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = sorted(similar_sets.similar_groups(documents(spark, texts)).collect())
    assert [tuple(r) for r in got] == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_edited_benchmark_items_are_found_and_others_left_alone(spark):
    rng = random.Random(3)
    items = [sentence(rng, 40) for _ in range(5)]
    edited = items[1].split()
    edited[10:12], edited[25] = ["other", "words", "here"], "changed"
    clean = sentence(rng, 300)
    texts = [None, "", clean, f"{clean} {items[0].upper()}. {clean}", f"{clean} {' '.join(edited)}", items[2]]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(spark, texts), bench).collect()}
    assert found == {(3, 0), (4, 1), (5, 2)}


def test_partial_copies_of_an_item_are_found_beside_an_exact_one(spark):
    rng = random.Random(8)
    items = [sentence(rng, 40).split() for _ in range(2)]
    edited = [f"new{i}" if i % 5 == 4 else word for i, word in enumerate(items[0])]
    copies = [items[0], edited, items[1], items[1][:18]]
    texts = [f"{sentence(rng, 50)} {' '.join(words)} {sentence(rng, 50)}" for words in copies]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(spark, texts), bench).collect()}
    assert found == {(0, 0), (1, 0), (2, 1), (3, 1)}


def test_short_items_and_unnamed_documents_leak_too(spark):
    rng = random.Random(9)
    item, clean = sentence(rng, 30), sentence(rng, 60)
    docs = spark.createDataFrame(
        [(None, f"{clean} {item}"), (None, clean), (1, clean), (1, item), (2, "so it is: one two three, is it"), (3, "one two")], "doc_id long, text string")
    bench = spark.createDataFrame([(0, item), (1, "One two three")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()} == {(None, 0), (1, 0), (2, 1)}
    bench.write.parquet(folder := f"{tempfile.mkdtemp()}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmark(spark, docs, os.path.dirname(folder)).collect()
    assert sorted(kept, key=str) == sorted([(None, clean), (1, clean), (3, "one two")], key=str)


def test_many_distinct_words_are_encoded_in_little_memory():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("abdeghilnorstué", k=rng.randint(3, 15))) for _ in range(200_000))
    model = pieces.PieceModel.load(path)
    model.encode("a few words")
    tracemalloc.start()
    ids = model.encode(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert peak < 90 * len(text)


def test_pieces_equal_the_library_and_round_trip(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(5)
    parts = [" ", "   ", "the", "ing", "é", "①", "\n", "x" * 50, "\U0001f600", "한", "1", "Th"]
    texts = [None, "", *("".join(rng.choices(parts, k=9)) for _ in range(200))]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode_documents(documents(spark, texts), pieces.PieceModel.load(path)).collect():
        assert r.piece_ids == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_language_on_held_out_texts(spark):
    rng = random.Random(6)
    net = language.fit([sentence(rng, 30, k) for k in ("xx", "yy") * 60], ["xx", "yy"] * 60)
    texts = [None, "", "123 !!", *(sentence(rng, n, k).upper() for n in (5, 900) for k in ("xx", "yy"))]
    rows = language.identify_language(documents(spark, texts), net).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] * 3 + ["xx", "yy"] * 2
    assert all(0 <= r.score <= 1 for r in rows)


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    net = toxicity.new_network(None)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, present, y = rng.normal(size=(6, 4, toxicity.INPUTS)), np.ones((6, 4), bool), np.array([0, 1, 1, 0])
    _, grads = net.gradients(x, present, y)
    for name, weight in net.weights.items():
        spot = tuple(0 for _ in weight.shape)
        old, losses = weight[spot], []
        for change in (1e-3, -1e-3):
            weight[spot] = old + change
            losses.append(net.gradients(x, present, y)[0])
        weight[spot] = old
        assert grads[name][spot] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.05, abs=1e-4), name
    losses = []
    for change in (1e-3, -1e-3):
        moved = x.copy()
        moved[2, 1, 0] += change
        losses.append(net.gradients(moved, present, y)[0])
    assert grads["inputs"][2, 1, 0] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.05, abs=1e-4)


def test_toxic_words_are_learned_and_found_anywhere():
    rng = random.Random(7)

    def mark(text, bad):
        words = text.split()
        words[rng.randrange(len(words))] = "vileword" if bad else "word"
        return " ".join(words)

    labels = [i % 2 for i in range(1500)]
    net = toxicity.fit([mark(sentence(rng, 60), bad) for bad in labels], labels)
    long = sentence(rng, 3000)
    scores = toxicity.score_texts(pa.array([None, "", long, long + " vileword", mark(sentence(rng, 9), True)]), net)
    assert (scores >= 0.7).tolist() == [False, False, False, True, True]


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>t</title><script>'</p>'</script></head><body><nav>menu</nav><div class='x cookie-notice'>ok?</div>"
        "<article><h1>A &amp; B</h1><p>one\n <b>two</b>three<br>four<p>five &lt; 6<aside>see</aside>"
        "<div class=comments>nice</div></article><footer>f</footer></body></html>"
    )
    plain = "<body><div>Same words on each page</div><p>own {}</p></body>"
    rows = [(1, "http://h/1", page), (2, "http://h/2", None), (3, None, ""), (4, None, "no markup")]
    rows += [(10 + i, f"http://k/{i}", plain.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\n\none twothree four\n\nfive < 6"
    assert (got[2], got[3], got[4]) == ("", "", "no markup")
    assert [got[10 + i] for i in range(8)] == [f"own {i}" for i in range(8)]


def test_wrappers_named_after_a_sidebar_keep_their_text():
    for page in (
        "<body class='has-sidebar'><p>own</p><div class='sidebar'>x</div></body>",
        "<body><div class='content with-sidebar'><article><p>own</p></article><div class='sidebar'>x</div></div></body>",
        "<main><article class='post comments-open'>own<div class='comments'><article>x</article></div></article></main>",
        "<html><head><title>x</title><meta charset='utf-8'><body><article>own</article></body></html>",
        "<body><form><nav>x</nav><main>own</main><footer>x</footer></form></body>",
        "<main><div class='share-price'>own</div><div class='share-buttons'>x</div></main>",
        "<body><div class='layout-header-fixed'><p>own</p></div></body>",
        "<body><div class='content with-sidebar'><p>own</p><div class='sidebar'>x</div></div></body>",
        "<body><header>x</header><article><header><h1>own</h1></header><footer>x</footer></article></body>",
        "<body><aside><article>x</article></aside><main>own</main></body>",
    ):
        assert page_text.main_text(page, set()) == "own"


def test_classes_keep_one_order_and_do_not_interleave():
    orders = page_text.class_orders
    classes = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20}
    nested = orders([1, 4, 5, 4, 5, 2, 9, 3], classes)
    assert None not in nested.values() and set(nested) == {10, 20}
    assert orders([1, 4, 2, 5, 3], classes) == {10: nested[10], 20: None}
    assert orders([1, 3, 2], classes)[10] != nested[10]
    assert orders([1, 2, 3, 2, 1, 3], classes)[10] is None


def test_texts_of_two_pages_are_a_template(spark):
    rows = [(i, f"http://h/{i}", f"<div>On both pages</div><p>own {i}</p><div>And below</div>") for i in range(2)]
    rows += [(2, "http://i/", "<div>On one page</div><p>own</p>")]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(got)] == ["own 0", "own 1", "On one page\n\nown"]


def test_copies_of_a_page_are_not_a_template(spark):
    pages = ["the copied text"] * 6 + [f"own {i}" for i in range(5)]
    rows = [(i, f"http://h/{i}", f"<body><div>On each page</div><p>{text}</p></body>") for i, text in enumerate(pages)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(got)] == pages


def test_documents_without_an_id_and_other_texts_of_an_id_are_kept(spark):
    rng = random.Random(12)
    a, b, c = (sentence(rng, 30) for _ in range(3))
    rows = [(None, a), (None, a), (1, b), (1, b), (1, c), (2, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, a), (1, b), (1, c)])


def test_segments_are_packed_in_parts_of_bounded_size(monkeypatch):
    monkeypatch.setattr(similar_sets, "PACKED", 1000)
    texts = pa.array([" ".join(f"w{i}x{j}" for j in range(100)) for i in range(200)])
    found = list(similar_sets._sign(3)(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
    sizes = [sum(len(hashes.as_py()) // 4 for hashes in batch.column("hashes")) for batch in found]
    assert len(sizes) > 1 and max(sizes) < 1500
