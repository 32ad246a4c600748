"""Near duplicates, benchmark matches, language model, language identification and main text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import  main_text, near_duplicates


def texts_of(page):
    return [b.text for b in main_text.describe(main_text.parse(page))[0] if b.text]


def test_pages_without_optional_end_tags():
    assert texts_of("<html><head><title>T</title><meta name=a><style>p {}</style><body><p>One<p>Two") == ["One", "Two"]
    assert texts_of("<head><title>T</title><p>One") == ["One"]
    assert texts_of("<div><p hidden>No<p>One</div><ul><li aria-hidden=true>No <b>no</b><li>Two</ul><p hidden>No</p>Three") == ["One", "Two", "Three"]
    assert texts_of("<div><p hidden>No</div>One<div hidden><div>No</div><p>No</div>Two") == ["One", "Two"]


def test_hidden_elements_without_end_tags_end_with_their_parent():
    assert texts_of("<div><button>Menu</div><article><p>One</article>") == ["One"]
    assert texts_of("<div><button>Menu</div><p>One</p><button>Go</button><p>Two</p>") == ["One", "Two"]
    assert texts_of("<div>A<span hidden>No</div><p>One <span>two</span></p>") == ["A", "One two"]
    assert texts_of("<div><div><span hidden>No<div>no</div></div>A</div>") == ["A"]
    assert texts_of("<div>A<script>'</div>'</script>B</div>") == ["AB"]
    assert texts_of("<p>One<script>var a") == ["One"]


def test_blocks_nested_too_deeply_close_only_themselves():
    page = main_text.parse("<article>" + "<div>" * 260 + "x" + "</div>" * 260 + "<p>One</p></article><p>Two</p>")
    article, after = page.children
    assert (article.tag, after.tag) == ("article", "p") and [c.tag for c in article.children] == ["div", "p"]


def test_only_real_attributes_hide():
    shown = ["title='a hidden gem'", 'class="story hidden md:block"', "data-note='display:none'", "aria-hidden=false", "title='aria-hidden=true'"]
    for attributes in shown:
        assert texts_of(f"<p {attributes}>One <a {attributes}>two</a></p>") == ["One two"]
    for attributes in ("hidden", "HIDDEN=''", "id=a hidden", "style='color: red; display : none'", 'aria-hidden="true"'):
        assert texts_of(f"<p {attributes}>No</p><p>One <a {attributes}>no</a></p>") == ["One"]
