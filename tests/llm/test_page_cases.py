"""Pages that mark their parts in unusual ways; all of them are made up for the tests."""

import pytest

from betaframe.llm.page_text import main_text

STORY = "The river rose again last night and the old bridge was closed to all traffic until the morning came."
PAGES = {
    f'<article><div style="overflow: hidden"><p>{STORY}</p></div></article>': STORY,
    f'<article><div class="row hidden-xs"><p>{STORY}</p></div></article>': STORY,
    f'<article><div title="not hidden here"><p>{STORY}</p></div></article>': STORY,
    f'<article><p>{STORY}</p><div hidden><p>{STORY}</p></div><div class="a" hidden=""><p>{STORY}</p></div></article>': STORY,
    f"<article><p>{STORY}</p><div style='color: red; display:none'><p>{STORY}</p></div></article>": STORY,
    "<body><h1>Title</h1><p>Short article text.</p>": "Title\n\nShort article text.",
    f"<body><nav><a href=x>Home</a> <a href=y>News</a></nav><h1>Title</h1><p>{STORY}</p><footer>All rights</footer>": f"Title\n\n{STORY}",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]
