"""Corpus operators against brute force, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from response_mart.llm import (byte_bpe, co_training, decontamination, host_rules, near_duplicates, page_text,
                               piece_lengths, repeated_spans, token_files, warc)
from response_mart.llm.common import tokenizer_path
from response_mart.llm.pieces import PATTERN, split_pieces
from response_mart.session import new_run_dir

DOCUMENTS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, n_words bigint, text_hash string, "
             "document string, node string, w string")


def words(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdeéß") for _ in range(chosen.randint(2, 6))) for _ in range(n)]


def make_documents(spark, texts: list[tuple]):
    rows = [(doc_id, text, "en", f"site{(doc_id or 0) % 3}", len(text or ""), -1, "x", "x", "x", "x") for doc_id, text in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Made-up texts: shared passages, copies with small changes, repeated rows and ids, blanks, NULLs, one long text.
PASSAGE = words(1, 60)
TEXTS = [
    (1, " ".join(words(2, 80) + PASSAGE)), (2, " ".join(PASSAGE + words(3, 90))), (3, " ".join(words(2, 80) + PASSAGE)),
    (4, " ".join(words(4, 200))), (5, " ".join([*words(4, 100), "changed", *words(4, 200)[101:]])), (6, None), (7, ""),
    (8, " \n\t "), (9, "ab " * 300), (10, "x\ny\nx\n\nx$ #"), (None, " ".join(words(5, 70))), (12, "Same row"),
    (12, "Same row"), (13, " ".join(words(6, 40))), (13, " ".join(words(7, 40))), (14, " ".join(words(8, 9000))),
    (15, "it's  12 ½ 中文 🙂 \x1c end "),
]


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents(spark, TEXTS)


def test_byte_bpe_equals_the_library_and_decodes_back(documents):
    import tiktoken

    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = byte_bpe.encode_documents(documents, path).collect()
    want = [(text or "", library.encode_ordinary(text or "")) for _, text in TEXTS]
    assert sorted((row.decoded, np.frombuffer(row.ids, "<u4").tolist()) for row in found) == sorted(want)


def test_transducer_on_long_pieces():
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    import tiktoken

    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    transducer = byte_bpe.MergeTransducer(ranks, most_moves=50)
    for text in ("a" * 5000, "thth" * 900 + "é" * 300, " " * 3000 + "x"):
        assert [i for piece in split_pieces(text) for i in transducer.encode(piece.encode())] == library.encode_ordinary(text)


def test_utf8_stream_waits_for_whole_characters():
    text = "aé中🙂b"
    stream = byte_bpe.Utf8Stream()
    assert "".join(stream.feed(bytes([byte])) for byte in text.encode()) + stream.close() == text
    assert stream.feed(b"\xf0\x9f") + stream.close() == "�"


def test_token_files_hold_every_document_in_order(spark, documents):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    found = token_files.read_token_files(token_files.write_token_files(documents, path, 2, new_run_dir(spark, "test"))).collect()
    library, at, want = Tokenizer.from_file(path), 0, []
    found.sort(key=lambda row: row.start)
    assert [row.doc_id for row in found] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    by_id = Counter()
    for doc_id, text in TEXTS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        by_id[doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in found) == by_id
    for row in found:
        assert row.start == at
        at += row.n_tokens


def test_piece_counts_equal_greedy_splitting(documents):
    path = tokenizer_path("word_bpe_49k.json")
    entries = set(piece_lengths.read_entries(path))

    def greedy(word: bytes) -> int:
        symbols, n = (*word[:-1], word[-1] + 256), 0
        while symbols:
            symbols, n = symbols[next(k for k in range(len(symbols), 0, -1) if symbols[:k] in entries):], n + 1
        return n

    for row in piece_lengths.count_tokens(documents.where("doc_id in (1, 4, 6, 9, 15)"), path).collect():
        found = piece_lengths.WORDS((dict(TEXTS)[row.doc_id] or "").lower())
        assert (row.n_words, row.n_tokens) == (len(found), sum(greedy(word.encode()) for word in found))


def test_repeated_spans_equal_brute_force(documents):
    want, seen = [], set()
    rows = list(dict.fromkeys(TEXTS))
    kept_of = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(found)
        for i in range(len(found) - 19):
            if (span := tuple(found[i:i + 20])) in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(span)
        kept_of[doc_id, text] = [word for word, cut in zip(found, gone) if not cut]
    want = sorted((doc_id or -1, " ".join(kept_of[doc_id, text])) for doc_id, text in TEXTS)
    found = repeated_spans.remove_repeats(documents)
    assert found.columns == documents.columns
    assert sorted((row.doc_id or -1, " ".join((row.text or "").encode().split() and re.findall(r"[^\x20\x09-\x0D]+", row.text)))
                  for row in found.collect()) == want
    assert {row.text for row in found.where("doc_id in (6, 7, 8, 15)").collect()} == {None, "", " \n\t ", TEXTS[-1][1]}


def test_near_duplicates_meet_in_classes(documents):
    found = near_duplicates.group_near_duplicates(documents).collect()
    assert {(row.doc_id, row.class_id) for row in found if row.doc_id} == {
        (i, {3: 1, 5: 4}.get(i, i)) for i, _ in TEXTS if i}
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert Counter(row.doc_id for row in kept.collect()) == Counter(i for i, _ in TEXTS if i not in (3, 5)) - Counter([12])


def test_near_copies_on_pages_with_a_long_template_meet(spark):
    # Made-up pages of one site: 85 % of the words are the same on all, and each page has one near copy.
    template, texts = words(50, 340), []
    for i in range(300):
        own = words(1000 + i, 60)
        texts += [(2 * i, " ".join(template + own)), (2 * i + 1, " ".join(template + own[:18] + words(5000 + i, 42)))]
    found = near_duplicates.group_near_duplicates(make_documents(spark, texts)).collect()
    assert sum(row.class_id == row.doc_id // 2 * 2 for row in found) >= 0.995 * len(found)


def test_short_texts_that_differ_by_a_word_at_an_end_meet(spark):
    texts = []
    for i in range(20):
        text = words(700 + i, 10)
        texts += [(2 * i, " ".join(text[:8 + i % 2])), (2 * i + 1, " ".join(text[:9 + i % 2]))]
    found = near_duplicates.group_near_duplicates(make_documents(spark, texts)).collect()
    assert {(row.doc_id, row.class_id) for row in found} == {(i, i // 2 * 2) for i in range(40)}


def grow_copies(seed: int, n: int) -> list[tuple[int, str]]:
    """Made-up copies of one text with one to thirty words replaced, so that many pairs are unlike each other."""
    chosen, original, texts = random.Random(seed), words(seed, 150), []
    for i in range(n):
        copy = list(original)
        for at in chosen.sample(range(150), chosen.randint(1, 30)):
            copy[at] = f"new{chosen.randrange(10**9)}"
        texts.append((i, " ".join(copy)))
    return texts


def test_classes_of_many_uneven_copies_equal_brute_force(spark):
    texts = grow_copies(91, 300)
    runs = [near_duplicates.word_runs(near_duplicates.hash_words(text)) for _, text in texts]
    class_of = list(range(300))
    for i in range(300):
        for j in range(i):
            if class_of[i] != class_of[j] and near_duplicates.are_similar(runs[i], runs[j], 0.8):
                low, high = sorted((class_of[i], class_of[j]))
                class_of = [low if name == high else name for name in class_of]
    found = {row.doc_id: row.class_id for row in near_duplicates.group_near_duplicates(make_documents(spark, texts)).collect()}
    assert len(set(class_of)) < 290 and all(class_of[found[i]] == class_of[i] for i in range(300))
    assert sum(found[i] == class_of[i] for i in range(300)) >= 0.97 * 300


def test_comparisons_grow_with_the_texts(spark, monkeypatch):
    compare, counts = near_duplicates._compare, []

    def counting(pairs, runs, least):
        counts[-1] += pairs.count()
        return compare(pairs, runs, least)

    monkeypatch.setattr(near_duplicates, "_compare", counting)
    for n in (200, 400):
        counts.append(0)
        near_duplicates.group_near_duplicates(make_documents(spark, grow_copies(92, n))).count()
    assert counts[0] <= 200 * near_duplicates.SKETCHES and counts[1] <= 2.6 * counts[0]


def test_regular_patterns_of_two_words_differ():
    # Sums modulo a power of two cannot tell these made-up patterns apart.
    pattern = [i.bit_count() % 2 for i in range(1024)]
    one, other = ("".join("ab"[bit ^ flip] for bit in pattern) for flip in (0, 1))
    assert len(set(near_duplicates.hash_words(f"{one} {other}").tolist())) == 2


def test_alignment_equals_longest_common_subsequence():
    chosen = np.random.default_rng(3)
    for _ in range(60):
        a, b = (chosen.integers(0, 6, chosen.integers(1, 40)).astype("<u4") for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert near_duplicates.aligned_runs(a, b, 40, rows=7) == best[-1, -1]
        similar = best[-1, -1] / (len(a) + len(b) - best[-1, -1]) >= 0.5
        assert near_duplicates.are_similar(a, b, 0.5) == similar


def test_contamination_equals_brute_force(spark, documents):
    items = [(1, " ".join(PASSAGE[5:40]).upper()), (2, "ab ab"), (3, None), (4, "!!"), (1, " ".join(PASSAGE[5:40])),
             (None, " ".join(words(4, 200)[20:36]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    want = Counter()
    for doc_id, text in TEXTS:
        found, hit, sources = split(text), set(), set()
        for item_id, item in items:
            wanted = split(item)
            size = min(13, len(wanted))
            spans = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else ()
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in spans:
                    hit |= set(range(i, i + size))
                    sources |= {str(item_id)} if item_id else set()
        want[doc_id, len(found), len(hit), tuple(sorted(sources))] += 1
    for most in (64 << 20, 0):
        found = decontamination.find_contamination(documents, benchmark, broadcast_bytes=most).collect()
        assert Counter((row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in found) == want


def test_documents_send_out_few_fingerprints(spark):
    texts = spark.createDataFrame([(1, " ".join(str(i * i) for i in range(20000)))], "doc_id bigint, text string")
    assert 0 < decontamination._document_marks(texts, []).count() < 0.3 * 20000


def test_rules_equal_brute_force_and_bad_hosts_fail(spark, documents):
    want = Counter()
    for doc_id, text in TEXTS:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        times, seen, repeated = Counter(windows), Counter(), set()
        for i, window in enumerate(windows):
            repeated |= {i, i + 1, i + 2} if times[window] > 1 else set()
        seen = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        want[doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
             sum(seen.values()) - len(seen), len(repeated)] += 1
    assert Counter(tuple(row) for row in host_rules.measure_texts(documents).drop("source").collect()) == want

    rows = [(i, "too short", "bad") for i in range(40)] + [(99, " ".join(words(9, 90)), "bad"), (98, " ".join(words(9, 90)), None)]
    rows += [(100 + i, " ".join(words(i, 60)), f"good{i % 9}") for i in range(90)]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {row.doc_id for row in judged.where("kept").collect()} == {98, *range(100, 190)}


def test_quality_model_learns_from_both_views(spark):
    # Made-up junk: shouted words.
    texts = [(i, " ".join(words(i, 60)) if i % 3 else " ".join(words(i, 60)).upper() + "!!") for i in range(300)]
    documents = make_documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id bigint, quality int")
    kept = co_training.drop_low_quality(documents, labels)
    assert kept.columns == documents.columns
    right = sum(bool(i % 3) == (i in {row.doc_id for row in kept.select("doc_id").collect()}) for i in range(1, 300, 2))
    assert right >= 0.97 * 150
    none = co_training.drop_low_quality(make_documents(spark, TEXTS), labels.limit(0))
    assert none.count() == len(TEXTS)


def test_toxic_words_are_learnt_from_labels(spark):
    # Made-up insults: two invented words mark toxic texts.
    insults = ["zorkface", "Blimhead"]
    texts = [(i, " ".join([*words(i, 30 + i % 37), *([insults[i // 10 % 2]] if i % 5 == 0 else []), *words(i + 1000, 900 if i == 50 else 9)]))
             for i in range(500)] + [(None, " ".join([*words(5000, 50), "Zorkface"])), (900, None), (901, " \n")]
    documents = make_documents(spark, texts)
    labels = spark.createDataFrame([(i, None if i % 4 else 1, int(i % 5 == 0)) for i in range(0, 500, 2)] + [(None, 0, 1), (7777, 0, 1)],
                                   "doc_id bigint, quality int, toxic int")
    model = co_training.train_document_model(documents, labels)
    assert set(model.telling) == {b"zorkface", b"blimhead"}
    kept = {row.doc_id for row in co_training.drop_low_quality(documents, labels).select("doc_id").collect()}
    assert kept == {i for i in range(500) if i % 5} | {900, 901}


PAGES = "page_id bigint, url string, html string, text string, host string"


def test_archive_round_trip(spark):
    rows = [(3, "http://a.example/x y", "<p>é</p>", "", ""), (1, None, "<p>é</p>", "", ""), (2, "http://b.example", None, "", ""),
            (5, "u", "", "", ""), (None, "u", "<p>é</p>", "", ""), (4, "u", "a\r\n\r\nb" * 5000, "", "")]
    root = new_run_dir(spark, "test")
    whole = warc.write_archives(spark.createDataFrame(rows, PAGES), f"{root}/a")
    found = {row.page_id: row for row in warc.read_archives(warc.normalise_archives(whole, f"{root}/b")).collect()}
    assert {i: (row.record_type, row.refers_to) for i, row in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        import base64
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())


def test_main_text_and_site_template(spark):
    rows = [(i, f"http://a.example/{i}", f"<body><div>Site menu <a>home</a></div><div><p>Story {i}<p>ends {i} &amp; stays</div></body>",
             "", "") for i in range(8)]
    rows += [(20, "http://b.example/", "<nav>no</nav><article><h1>T</h1><p>a\n b<br>c<section class='comments'>no</section></article>x", "", ""),
             (21, None, None, "", ""), (22, "http://b.example/", "1 < 2 <b>and", "", "")]
    found = {row.page_id: row.text for row in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {**{i: f"Story {i}\nends {i} & stays" for i in range(8)}, 20: "T\na b c", 21: "", 22: "1 < 2 and"}


def test_notices_inside_marked_articles_go_and_copied_articles_stay(spark):
    notice = "<div class='x'><p>Prices include tax</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<main><h1>Title {i}</h1>{notice}<p>A long story about {i}</p></main>", "", "") for i in range(8)]
    rows += [(10 + i, f"http://a.example/{i}", f"<i>{i}</i><article><p>The same text</p><p>on every page</p></article>", "", "") for i in range(8)]
    found = {row.page_id: row.text for row in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {**{i: f"Title {i}\nA long story about {i}" for i in range(8)}, **{10 + i: "The same text\non every page" for i in range(8)}}


def test_names_that_only_contain_a_listed_word_stay(spark):
    page = ("<article><p class='share-price'>Prices rose.</p><div id='ad-hoc-committee'>They met.</div><p class='related-work x'>Others wrote."
            "</p><div class='x sidebar'>Gone</div></article>")
    rows = spark.createDataFrame([(1, "http://a.example.com", page)], "page_id bigint, url string, html string")
    assert [row.text for row in page_text.extract_text(rows).collect()] == ["Prices rose.\nThey met.\nOthers wrote."]


@pytest.mark.parametrize("tags", ["<div>x", "<b>x</i><p>", "<article><section>word</p>"])
def test_long_pages_of_broken_markup_are_read(tags):
    texts, owners, parents, *_ = page_text.read_blocks(tags * (1_000_000 // len(tags)))
    assert len(texts) == len(owners) and len(parents) > 50_000


def test_longest_block_outside_equals_a_search(spark):
    chosen = random.Random(8)
    for _ in range(40):
        page = "<main>" + "".join(chosen.choice(["<div>", "</div>", "<p>", f"{'w' * chosen.randint(1, 5)} ", "<b>", "</b>"]) for _ in range(60))
        texts, owners, parents, *_ = page_text.read_blocks(page)
        found = page_text._longest_others(texts, owners, parents)
        for element in range(len(parents)):
            def within(owner):
                while owner != element and owner > 0:
                    owner = parents[owner]
                return owner == element
            others = [text for text, owner in zip(texts, owners) if not within(owner)]
            if len(others) == len(texts):
                assert found[element] is None
            else:
                assert found[element] == (zlib.crc32(max(others, key=lambda text: (len(text), text)).encode()) + 1 if others else 0)


def test_foreign_archives_are_normalised(spark, tmp_path):
    # A made-up archive in every legal spelling of a header.
    import gzip

    records = [b"WARC/1.0\r\nWARC-Type:response\r\nwarc-record-id:  <urn:page:7>\r\nX-Note: one\r\n  two \xe9\r\ncontent-LENGTH:9\r\n\r\nA: b\r\n\r\nx\r\n\r\n",
               b"WARC/1.0\nWARC-TYPE:\tresponse\nWARC-Record-ID: <urn:page:8>\nContent-Length: 4\n\n\r\n\r\n\r\n\r\n"]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    made = warc.normalise_archives(spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz",)], "path string"), new_run_dir(spark, "foreign"))
    assert sorted((row.page_id, row.payload_bytes, row.record_type) for row in warc.read_archives(made).collect()) == [(7, 1, "response"), (8, 0, "response")]


def test_empty_tables(spark, documents):
    none, pages = documents.limit(0), spark.createDataFrame([], PAGES)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    root = new_run_dir(spark, "test")
    manifest = token_files.write_token_files(none, tokenizer_path("byte_bpe_50k.json"), 2, root)
    for frame in (token_files.read_token_files(manifest), near_duplicates.keep_one_of_each(none), repeated_spans.remove_repeats(none),
                  decontamination.drop_contaminated(none, benchmark), host_rules.judge_documents(none),
                  co_training.drop_low_quality(none, labels), page_text.extract_text(pages),
                  warc.read_archives(warc.normalise_archives(warc.write_archives(pages, root), root)),
                  byte_bpe.encode_documents(none, tokenizer_path("byte_bpe_multi_50k.tiktoken"))):
        assert frame.count() == 0
    assert decontamination.drop_contaminated(documents, benchmark).count() == len(TEXTS)


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    encoded = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0.5 * documents.count() < encoded.count() < documents.count()
    assert encoded.where("n_tokens = 0").count() == 0
