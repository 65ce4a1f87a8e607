import pytest

from cairn.llm.page_text import main_text


@pytest.mark.parametrize("inside, want", [
    ('<h2 id="related-work">Related work</h2><p id="social-effects">It spread.</p>', "Related work\nIt spread."),
    ("<p data-a=don't>One</p><p>Two, isn't it</p>", "One\nTwo, isn't it"),
    ('<p title="a > b" lang = \'en\'>One</p><p title="open>Two</p>', "One\nTwo"),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> hold</p>", "Let x=2 hold"),
    ('<p data-id="social">Kept</p><p class="advert">Buy</p><div id="comments"><p>First!</p></div>', "Kept")])
def test_article_text_stays(inside, want):
    assert main_text(f"<body><nav>Menu</nav><article>{inside}</article></body>", set()) == want


def test_deeply_nested_page():
    assert main_text("<article>" + "<div class=a>" * 100_000 + "deep" + "</div>" * 100_000 + "<p>end</p></article>", set()) == "deep\nend"
