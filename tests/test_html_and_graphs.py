"""Badly closed pages, long chains of links and strict parsing of small values."""

import random

from conflux.functions import html
from conflux.operators.postings import parse_tag_column


def test_pages_with_very_many_unclosed_tags_are_read():
    card = '<li><a class="base-card__full-link" href="/x">t</a>'
    assert len(html.cards(card * 20_000)) == 20_000
    assert html.main_text("<p>a" * 100_000).count("a") == 100_000
    assert html.main_text("<div>" * 100_000 + "deep" + "</b>" * 100_000) == "deep"


def test_nested_lists_stay_nested():
    rows = html.cards('<ul><li><h3 class="base-search-card__title">out</h3><ul><li>in</ul></ul><ul><li>next</ul>')
    assert [r["title"] for r in rows] == ["out", "Unknown Title", "Unknown Title"]
