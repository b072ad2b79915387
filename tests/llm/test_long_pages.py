"""Hidden parts of web pages, on made-up pages that never close them."""

from __future__ import annotations

import re
import time

from dosewise.llm import warc


def test_hidden_parts_equal_one_pattern_for_all():
    whole = re.compile(r"<!--.*?-->|<(script|style|noscript|template|svg|head)\b[^>]*>.*?</\1\s*>", re.I | re.S)
    pages = ["a<!-- b -->c", "a<!-- b", "<SCRIPT x='1'>y</script >z<style>", "<head><title>t</title></head>b<svg>c", "<!--><b>-->d", "", "a < b > c", "<style>a</style><!--x--><!--y--><script>"]
    assert [warc.without_hidden(p) for p in pages] == [whole.sub(" ", p) for p in pages]


def test_pages_full_of_open_tags_take_no_longer():
    start = time.process_time()
    for piece in ("<!--", "<script>", "<script ", "<p", "<!-- > "):
        assert isinstance(warc.visible_text(piece * (4_000_000 // len(piece))), str)
    assert time.process_time() - start < 30
