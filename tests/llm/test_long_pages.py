"""Long and broken pages.  Were the work to grow with the square of the length, these would take many minutes."""

import numpy as np
import pytest

from cinesift.llm.main_text import main_text

WEIGHTS = np.array([-2.0, 3.0, -4.0, 1.5, 0.3])
SENTENCE = "This is a sentence of the article, with enough words in it to count."


def test_a_page_of_ten_megabytes():
    page = f"<article><p>{SENTENCE}</p></article><nav><li><a href=x>Home</a></li></nav>" * 80_000
    assert main_text(page, WEIGHTS) == "\n".join([SENTENCE] * 80_000)


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<!", "</x>", '<a "', "<svg>", "<script", "<li>"])
def test_a_megabyte_of_unclosed_tags_after_the_article(piece):
    page = f"<article><p>{SENTENCE}</p></article>" + piece * (1_000_000 // len(piece))
    assert main_text(page, WEIGHTS).startswith(SENTENCE)


def test_ends_of_elements_that_are_not_open():
    page = "<div>" * 100_000 + "</x>" * 100_000 + f"<article><p>{SENTENCE}</p></article>"
    assert main_text(page, WEIGHTS) == SENTENCE
