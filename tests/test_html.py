"""Page field extraction on hand-written pages, including malformed markup."""

from __future__ import annotations

import pytest

from aromalytics.functions.html import extract_fields

CASES = [
    ('<h1 itemprop="name"> A <i>B</i> &amp; C </h1>', ("A B & C", "N/A", "0", False, True)),
    ('<span itemprop="ratingValue">4.1</span><span itemprop="ratingValue">3</span>', ("Unknown", "4.1", "0", True, False)),
    ('<span itemprop="ratingValue"></span><b>X</b>', ("X", "", "0", False, True)),
    ('<meta itemprop="ratingValue" content="4"><span itemprop="ratingCount">12</span>', ("Unknown", "N/A", "12", False, False)),
    ("<h1>X</h1><b>Y</b>", ("Y", "N/A", "0", False, True)),
    ("<b>X<br>Z</b><b>Y</b>", ("Y", "N/A", "0", False, True)),
    ("<b><i>Deep</i></b>", ("Deep", "N/A", "0", False, True)),
    ('<!-- <span itemprop="ratingValue">4</span> --><script>x = \'<h1 itemprop="name">S</h1>\'</script>',
     ("Unknown", "N/A", "0", False, False)),
    ('<p>Rating <span itemprop="ratingValue"> 4.29 </span> from <span itemprop="ratingCount">23,259</span>'
     ' votes<p><p>unclosed <b>Brand &amp; Co', ("Brand & Co", "4.29", "23,259", True, True)),
    ('<h1 itemprop="name"></h1><b>Y</b>', ("", "N/A", "0", False, True)),
    ('<span itemprop="ratingValue">4<script>var a=1</script></span>', ("Unknown", "4", "0", True, False)),
    ("", ("Unknown", "N/A", "0", False, False)),
    (None, ("Unknown", "N/A", "0", False, False)),
    ("<div><span itemprop='ratingValue'>8.6</span></div></span></div></html>", ("Unknown", "8.6", "0", True, False)),
    ("<<<>>> <b", ("Unknown", "N/A", "0", False, False)),
]


@pytest.mark.parametrize("html,expected", CASES)
def test_extract_fields(html, expected):
    assert extract_fields(html) == expected


def test_deeply_nested_unclosed_tags():
    html = "<p>" * 20000 + '<span itemprop="ratingValue">4.5</span>'
    assert extract_fields(html)[1] == "4.5"
