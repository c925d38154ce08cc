"""Callers' own columns survive whatever names operators use inside, and broken or oddly named pages keep their text. All rows are made up."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ladderlake.llm import lines, lists, pages, suffixes

INTERNAL = ["version", "covered_lines", "repeated", "fixed", "richest", "listings", "key_check", "others", "lang"]


def with_own_columns(df, *more):
    return df.select("*", *[F.lit(f"mine {c}").alias(c) for c in (*INTERNAL, *more)])


def own(row, *more):
    return all(row[c] == f"mine {c}" for c in (*INTERNAL, *more))


def test_columns_of_texts_are_kept(spark):
    passage = "first line\nsecond line\nthird line, which makes it long enough for a string"
    docs = with_own_columns(spark.createDataFrame([(1, passage), (2, passage + "\nown"), (3, None)], "doc_id long, text string"), "host")
    cut = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert [cut[i].text for i in (1, 2, 3)] == [passage, "own", None] and all(own(r, "host") for r in cut.values())
    assert lines.remove_repeated_lines(docs).columns == [*docs.columns, "n_lines", "n_removed"]
    kept = {r.doc_id: r for r in suffixes.remove_repeated_bytes(docs).collect()}
    assert [bytes(kept[i].kept) for i in (1, 2, 3)] == [passage.encode(), b"\nown", b""] and all(own(r, "host") for r in kept.values())


def test_columns_of_pages_and_captures_are_kept(spark):
    web = with_own_columns(spark.createDataFrame([(1, "http://a.example.com/x", "<article>A</article>"), (2, None, None)], "page_id long, url string, html string"), "host")
    got = {r.page_id: r for r in pages.extract_main_text(web).collect()}
    assert [(got[i].text, got[i].n_chars) for i in (1, 2)] == [("A", 1), ("", 0)] and all(own(r, "host") for r in got.values())
    day = dt.datetime(2025, 1, 1)
    captures = with_own_columns(spark.createDataFrame([("http://a.example.com/x", day), (None, day)], "url string, fetched_at timestamp"))
    entries = spark.createDataFrame([("example.com", day, "add")], "pattern string, listed_at timestamp, action string")
    judged = lists.filter_captures(captures, entries).collect()
    assert sorted((r.blocked, r.host) for r in judged if own(r)) == [(False, None), (True, "a.example.com")]


@pytest.mark.parametrize("inside, text", [
    ("<p class='advert'>Buy</p><p>A</p><p class='notice'>Mind</p>", "A"),
    ("<section class='related-work'>A</section><section class='social-history'>B</section>", "A B"),
    ("<section id='search-results'>A</section><div id='login-flow'>B</div><blockquote class='alert-level'>C</blockquote>", "A B C"),
    ("A<div class='related-articles'>r</div><div class='share-buttons'>s</div><div class='ad-slot-3'>b</div><ul class='social-links'><li>t</li></ul>", "A"),
    ("A<a title='x > y'>b</a> 1 < 2", "Ab 1 < 2"),
    ("A<br title=\"never closed>B<p>C</p>", "A B C"),
])
def test_parts_of_an_article(inside, text):
    assert pages.main_text(f"<body><article>{inside}</article></body>", set(), None) == text


def test_declarations_are_no_text():
    assert pages.main_text("<!DOCTYPE html><?xml version='1.0'?><body><p>A</p></ ></body><!-- c -->", set(), None) == "A"
    assert pages.main_text("<!DOCTYPE html><article></article>", set(), None) == ""


@pytest.mark.parametrize("broken", ["<a \"' ", "<a ", "<!", "</", "<div ", "<p class='", "<div>"])
def test_long_broken_pages_are_read_in_linear_time(broken):
    start = time.process_time()
    pages.main_text("<p>A</p>" + broken * (1_000_000 // len(broken)), set(), None)
    assert time.process_time() - start < 10
