"""Operators on small made-up rows, each against a plain version of its rule."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ladderlake.llm import bpe, contamination, jaccard, language, licences, lines, lists, nearest, pages, queries, suffixes

WORDS = "river stone quiet lantern orchard velvet thunder meadow copper harbor willow ember".split()


def made_up(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def frame(spark):
    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make


def test_bpe_equals_the_tokenizer_library(frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "Don't  stop\n1234 ΑΣ é", "a" * 3000, "x<|endoftext|>y <|end", made_up(1, 300), made_up(1, 300)]
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encode_and_decode(frame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string"), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_licence_places_and_labels(frame):
    rows = [(1, "Under the GNU General Public License; the gnu-general public\nlicense."), (2, None), (3, "gnu general license"), (4, "CC BY-NC and MIT License"),
            (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"), (5, "")]
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licences.scan_licences(frame(rows)).collect()), key=str)
    assert got == [(1, 11, 2, 2, 7, "gpl", "gpl"), (2, 0, 0, None, None, "", ""), (3, 3, 0, None, None, "", ""), (4, 6, 2, 0, 4, "cc-by,mit", "cc-by,cc-by-nc,mit"),
                   (5, 0, 0, None, None, "", ""), (5, 16, 0, None, None, "", "mit")]


def test_a_notice_may_lack_its_rarest_word(frame):
    # Made up: one word of the notice differs, and the other documents make the original word the rarest.
    changed = "Permission is hereby granted, free of charge, to any person acquiring a copy of this software"
    others = [(i, "permission hereby granted free charge person copy software") for i in range(2, 6)]
    for rows in ([(1, changed)], [(1, changed), *others], [(1, changed), *others, (9, "obtaining")]):
        assert [r.labels for r in licences.scan_licences(frame(rows)).filter("doc_id = 1").collect()] == ["mit"]


def test_later_windows_of_lines_go(frame):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\nb\n\nc\ny"), (3, "q\nq\nq\nq\nq"), (4, "a\nb"), (5, None), (None, "a\nb\nc"), (6, "b\nc\nd\na\nb\nc")]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(frame(rows)).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("q\nq\nq", 2), 4: ("a\nb", 0), 5: (None, 0), None: ("a\nb\nc", 0), 6: ("", 6)}
    assert lines.remove_repeated_lines(frame([])).count() == 0


def test_cut_lines_equal_a_plain_search(frame):
    draw = random.Random(3)
    rows = [(i, "\n".join(draw.choice("abc ") for _ in range(draw.randrange(12)))) for i in range(40)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        split, own, gone = text.split("\n"), {}, set()
        filled = [i for i, x in enumerate(split) if x.strip()]
        for places in zip(filled, filled[1:], filled[2:]):
            window = tuple(split[i] for i in places)
            lines_of = range(places[0], places[2] + 1)
            if window in seen:
                gone.update(lines_of)
            elif window in own:
                gone.update(set(lines_of) - set(own[window]))
            else:
                own[window] = lines_of
        seen |= own.keys()
        expected[doc_id] = ("\n".join(x for i, x in enumerate(split) if i not in gone), len(gone))
    assert {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(frame(rows)).collect()} == expected


def test_language_of_held_out_texts(frame):
    speech = {"en": "the house of the old man and the sea was that with this", "de": "das haus und der alte mann nicht mit einer schönen straße",
              "fr": "la maison du vieil homme et les oiseaux dans une forêt", "es": "la casa del hombre viejo y los pájaros con una montaña"}
    rng = random.Random(3)
    text = lambda lang: " ".join(rng.choice(speech[lang].split()) for _ in range(40))
    rows = [(i, text(lang), lang if i % 5 else None, "host.example.org") for i, lang in enumerate(list(speech) * 25)] + [(1000, None, "en", None), (1001, "12 %% 34", "en", "")]
    got = {r.doc_id: r for r in language.identify_language(frame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].lang == lang and got[i].accepted for i, lang in enumerate(list(speech) * 25))
    assert not got[1000].accepted and not got[1001].accepted


def test_address_tells_the_language_of_a_doubtful_text(frame):
    rows = [(i, "bla bla", lang, "h", None) for i, lang in enumerate(["de", "fr"] * 10)] + [(50, "bla bla", None, "h", "https://x.example.de/a"), (51, "bla bla", None, "h", "https://x.example.com/fr/a")]
    got = {r.doc_id: r.lang for r in language.identify_language(frame(rows, "doc_id long, text string, lang string, source string, url string"), address="url").collect()}
    assert (got[50], got[51]) == ("de", "fr")


def test_pages_are_judged_by_markup_address_and_host(spark, frame, scratch):
    page = lambda lang, text="bla bla": f"<!DOCTYPE html><html class=x{lang and f' lang="{lang}"'}><body><article>{text}</article></body></html>"
    rows = [(i, f"http://{lang}{i}.example.com/", page(lang)) for i, lang in enumerate(["de", "fr"] * 10)]
    rows += [(50, "https://x.example.org/de/7", page("")), (51, "https://x.example.fr/7", page("")), (52, "https://y.example.org/7", page("fr-CA")), (53, None, None), (54, "https://x.example.org/", page("de", ""))]
    # Two hosts whose other pages are plainly in one language.
    rows += [(60 + i, f"http://{host}.example.net/{i}", page(lang, text)) for i, (host, lang, text) in enumerate([("a", "de", "qqq qqq"), ("b", "fr", "zzz zzz")] * 15)]
    rows += [(90, "http://a.example.net/", page("")), (91, "http://b.example.net/", page(""))]
    frame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: (r.lang, r.accepted) for r in queries.page_languages(spark, scratch).collect()}
    assert len(got) == len(rows)
    assert [got[i][0] for i in (50, 51, 52, 53, 54, 90, 91)] == ["de", "fr", "fr", "und", "und", "de", "fr"]
    assert not got[53][1] and not got[54][1]


def test_bytes_of_earlier_documents_go(frame):
    base = made_up(5, 60)
    rows = [(3, base), (1, "é" + base[40:200] + "!"), (2, None), (4, base[:49]), (5, "z" * 200), (6, "z" * 60 + base[100:160]), (7, base), (None, base)]
    seen, expected = set(), {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, w in enumerate(windows):
            if w in seen:
                gone[k:k + 50] = b"\1" * 50
        seen |= set(windows)
        expected[i] = bytes(c for c, g in zip(data, gone) if not g)
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeated_bytes(frame(rows)).collect()}
    assert got == expected | {None: base.encode()}


def test_parts_of_the_hashes_are_even():
    data = np.random.default_rng(1).integers(0, 256, 1 << 20, dtype=np.uint8)
    least = suffixes.stretches(data)[2] >> np.uint64(64 - suffixes.HASH_BITS)
    sizes = np.bincount(suffixes.part_of(least, suffixes.part_bounds(64, suffixes.LENGTH)), minlength=64)
    assert len(sizes) == 64 and sizes.max() < 1.5 * sizes.mean() and sizes.min() > sizes.mean() / 1.5


def test_only_hashes_of_two_documents_are_sorted(frame, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK", 2_000)
    # Texts made up for this test; the last one starts like the fourth.
    texts = ["".join(random.Random(i).choices("abcdefghij", k=1500)) for i in range(20)]
    texts[19] = texts[3][:300] + texts[19]
    least = [set((suffixes.stretches(np.frombuffer(t.encode(), dtype=np.uint8))[2] >> np.uint64(64 - suffixes.HASH_BITS)).tolist()) for t in texts]
    blocks = suffixes.blocks_of(frame(list(enumerate(texts))))
    assert blocks.count() > 5
    asked = suffixes.repeated_hashes(blocks, 4, 50).collect()
    assert len({r.block for r in asked}) == 2
    assert {h for r in asked for h in suffixes.unpacked(r["keys"]).cumsum().tolist()} == least[3] & least[19]


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(1)
    runs = [sorted({bytes(rng.choices(b"ab", k=rng.randrange(1, 9))) for _ in range(rng.randrange(30))}) for _ in range(7)]
    coded = [suffixes.read_run(*suffixes.front_coded(r), r) for r in runs]
    assert [s for _, s, _ in suffixes.merge_runs(coded)] == sorted(x for r in runs for x in r)


def test_page_text_without_its_template(frame):
    page = lambda i: (f"<html><head><title>t</title><script>var a='<p>'</script></head><body><div class='site-nav'><a>Home</a></div><div id=c><p>Read on</p>"
                      f"<p>Story&nbsp;{i} &amp; <b>mo</b>re\n text</p><p>{made_up(i, 20)}</p></div><div class='comments'><p>nice</p></div><footer>f</footer>")
    rows = [(i, f"http://h.example.com/{i}", page(i)) for i in range(12)] + [(20, None, "<article><h1>A</h1>b<nav>n</nav></article>c"), (21, "http://h.example.com/x", None)]
    got = {r.page_id: r.text for r in pages.extract_main_text(frame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more text {made_up(i, 20)}" for i in range(12)} | {20: "A b", 21: ""}


def test_articles_keep_what_other_pages_of_the_host_repeat(frame):
    story = [made_up(i, 20) for i in range(4)]
    page = lambda i, quote="": f"<body><div>Read on</div><article><h1>{story[0]}</h1><p>{story[1]}</p><p>Edition {i}</p>{quote}<p>{story[2]}</p></article></body>"
    rows = [(i, f"http://copies.example.com/{i}", page(i)) for i in range(15)]
    rows += [(i, f"http://copies.example.com/{i}", page(0, f"<blockquote>{story[3]}</blockquote>")) for i in range(15, 30)]
    got = {r.page_id: r.text for r in pages.extract_main_text(frame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: " ".join([*story[:2], f"Edition {i}", story[2]]) for i in range(15)} | {i: " ".join([*story[:2], "Edition 0", story[3], story[2]]) for i in range(15, 30)}


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><article><p>A</p></article></div>", "A"),
    ("<div class='no-sidebar'><main><div class='content has-sidebar'><p>A</p></div></main></div>", "A"),
    ("<div class='sidebar-left'><article class='post comments-open'><div class='entry-header'><h1>A</h1></div>b</article></div>", "A b"),
    ("<form id=f><nav>n</nav><article>A<form>Your name</form></article></form>", "A"),
    ("<form id=f><nav>n</nav><div><p>A</p></div></form>", "A"),
    ("<article>A<ol class='comment-list'><li><article>c</article></ol></article><aside><article>d</article></aside><div class='ad'><article>e</article></div>", "A"),
])
def test_articles_in_wrappers_named_for_the_layout(page, text):
    assert pages.main_text(f"<html><body>{page}</body></html>", set(), None) == text


def test_nearest_vectors_are_exact(frame):
    rng = np.random.default_rng(2)
    points = rng.integers(-20, 20, (700, 8)).astype(float)
    points[50:60] = points[50]
    vectors = frame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    got = {}
    for r in nearest.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=7, shard_rows=200, block_rows=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 700, 50):
        scores = points @ points[q]
        assert got[q] == [(i, int(scores[i])) for i in sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:7]]


def test_reordered_benchmark_passages_are_found(frame):
    item = made_up(9, 40)
    w = item.split()
    moved = " ".join(w[20:] + ["and"] + w[:20])
    rows = [(1, made_up(8, 500) + " " + moved.upper() + ". end"), (2, " ".join(w[:20])), (3, made_up(7, 90)), (4, None), (5, item), (5, item)]
    got = {(r.doc_id, r.item_id, r.n_covered) for r in contamination.find_contamination(frame(rows), frame([(7, item), (8, None), (9, "")], "item_id long, text string")).collect()}
    assert got == {(1, 7, 40), (5, 7, 40)}


def test_copies_of_repetitive_benchmark_items_are_found(frame):
    item = " ".join(WORDS[:8] * 8)
    docs = frame([(1, f"{made_up(8, 30)} {item} {made_up(7, 30)}"), (1, f"{made_up(8, 30)} {item} {made_up(7, 30)}"), (2, " ".join(WORDS[:8] * 2))])
    got = [(r.doc_id, r.item_id, r.n_covered) for r in contamination.find_contamination(docs, frame([(7, item), (7, item)], "item_id long, text string")).collect()]
    assert got == [(1, 7, 64)]


def test_components_of_similar_texts(frame):
    base = made_up(4, 200).split()
    edited = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(base))
    rows = [(9, edited()), (2, edited(0)), (5, edited(0, 50, 100, 150)), (4, edited(10, 30, 60, 90, 120, 150, 180)), (7, "one two"), (3, "ONE  two"), (6, None), (8, "")]
    got = {r.doc_id: r.component_id for r in jaccard.similar_documents(frame(rows)).collect()}
    assert got == {9: 2, 2: 2, 5: 2, 4: 4, 7: 3, 3: 3, 6: 6, 8: 8}


def test_stages_drop_only_the_rejected_text_of_an_id(spark, frame, scratch):
    clean, item = made_up(11, 60), made_up(12, 40)
    docs = frame([(i, made_up(i, 60), "en", "a") for i in range(20, 30)] + [(None, clean, "en", "a"), (None, "", None, "a"), (7, clean, "en", "a"), (7, None, None, "a")], "doc_id long, text string, lang string, source string")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).filter("doc_id IS NULL OR doc_id = 7").collect()]
    assert sorted(got, key=str) == [(7, clean), (None, clean)]
    frame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = frame([(7, item), (7, clean), (None, item), (None, clean)])
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()]
    assert sorted(got, key=str) == [(7, clean), (None, clean)]


def test_captures_meet_the_list_of_their_day(frame):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = frame([("bad.example.com", day(5), "add"), ("bad.example.com", day(9), "remove"), ("example.org", day(2), "add"), (None, day(1), "add")], "pattern string, listed_at timestamp, action string")
    captures = frame([("http://bad.example.com/a", day(4)), ("http://www.BAD.example.com:80/a", day(5)), ("http://bad.example.com/a", day(9)), ("https://u@a.b.example.org", day(3)), (None, day(3)), ("http://example.org", None)], "url string, fetched_at timestamp")
    got = sorted(str((r.url, r.fetched_at and r.fetched_at.day, r.blocked_by)) for r in lists.filter_captures(captures, entries).collect())
    assert got == sorted(map(str, [("http://bad.example.com/a", 4, []), ("http://www.BAD.example.com:80/a", 5, ["bad.example.com"]), ("http://bad.example.com/a", 9, []),
                                   ("https://u@a.b.example.org", 3, ["example.org"]), (None, 3, []), ("http://example.org", None, [])]))
