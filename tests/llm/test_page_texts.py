"""Which parts of a page are its main text."""

import pytest

from tillwise.llm.extraction import extract_text
from tillwise.llm.language import has_letter

PROSE = "The harbour was quiet when we came down to it, and the boats lay on the sand as they had for days."
MORE = "In the evening the wind turned to the north and with it came the rain that all of them had feared."
LINKS = "<p>" + " ".join(f'<a href="/{i}">the boats of the harbour {i}</a>' for i in range(4)) + "</p>"


@pytest.mark.parametrize("attributes", ['class="share"', 'class="ad-hoc"', 'id="related-work"'])
def test_article_parts_with_doubtful_names_stay(attributes):
    page = f"<article><p>{PROSE}</p><div {attributes}><p>{MORE}</p></div></article>"
    assert extract_text(page) == f"{PROSE} {MORE}"


def test_boilerplate_inside_an_article_goes():
    page = (f"<article><p>{PROSE}</p><div class='ad'>{MORE}</div><nav>{MORE}</nav>"
            f"<div class='share'><a href='/a'>Share</a> <a href='/b'>Print</a></div>"
            f"<section class='comments'>{MORE}</section></article><p>{MORE}</p>")
    assert extract_text(page) == PROSE


def test_a_paragraph_of_links_inside_an_article_stays():
    assert extract_text(f"<article><p>{PROSE}</p>{LINKS}</article>").startswith(
        f"{PROSE} the boats of the harbour 0 the boats")


def test_pages_without_an_article_are_decided_by_density():
    page = (f"<div class='menu'>{MORE}</div>{LINKS}<h1>Harbour</h1><p>{PROSE}</p><p>Short one.</p><p>{MORE}</p>"
            f"{LINKS}<div>© 2024 Harbour News</div>")
    assert extract_text(page) == f"Harbour {PROSE} Short one. {MORE}"


def test_numbers_are_no_letters():
    assert not any(map(has_letter, ["", "½ ² ①", "12 _ !", "\U0001f600"]))
    assert all(map(has_letter, ["½a", "你", "1 é", "_ß"]))
