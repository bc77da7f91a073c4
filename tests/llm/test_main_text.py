"""The main text of made-up pages whose marks and names mislead."""

from __future__ import annotations

import time

from cardscreen.llm.main_text import extract

COSTS = {"p": 1.0, "div": 1.0, "a": 5.0, "li": 5.0}


def test_marked_elements_never_cut_the_text(prose):
    a, b, c = (prose(40, s) for s in range(3))
    card = '<article class="card"><p>Read this next</p></article>'
    assert extract(f"<div><p>{a}</p>{card}<p>{b}</p></div>", COSTS) == f"{a}\nRead this next\n{b}"
    parts = "".join(f"<article><p>{x}</p></article>" for x in (a, b, c))
    assert extract(f"<body>{parts}</body>", COSTS) == f"{a}\n{b}\n{c}"


def test_marked_elements_widen_the_text(prose):
    links = "<ul>" + "<li><a>more</a></li>" * 5 + "</ul>"
    text = f"<main>{links}<article><p>By</p><a></a><p>{prose(40, 1)}</p><a></a><p>End</p></article>{links}</main>"
    assert extract(text, COSTS) == f"By\n{prose(40, 1)}\nEnd"


def test_names_and_forms_around_the_text_do_not_hide_it(prose):
    text, menu = prose(40, 1), f'<div class="menu"><p>{prose(30, 2)}</p></div>'
    for around in ('<div class="content has-sidebar">{}</div>', '<div id="search-results">{}</div>',
                   '<form id="aspnetForm">{}</form>'):
        assert extract(f"<body>{around.format(f'{menu}<p>{text}</p>')}</body>", COSTS) == text
        page = f"<body>{around.format(f'<article><p>{text}</p></article>')}{menu * 3}</body>"
        assert extract(page, COSTS) == text


def test_small_asides_stay_out(prose):
    text = prose(60, 1)
    aside = ('<form><p>Your name and address</p></form>'
             '<div class="comments"><article class="comment"><p>I like this text</p></article></div>')
    assert extract(f"<body><p>{text}</p>{aside}</body>", COSTS) == text


def test_icons_and_elements_of_other_names_hide_nothing(prose):
    a, b = prose(40, 1), prose(40, 2)
    for icon in ('<svg class="i"/>', "<svg><title>x</title><path d='M0'/></svg>", "<title-card></title-card>", "<svg>"):
        assert extract(f"<body>{icon}<article><p>{a}</p>{icon}<p>{b}</p></article></body>", COSTS) == f"{a}\n{b}"
    assert extract(f"<article><p>{a}</p><script>{b}", COSTS) == a  # a browser reads no text from there on
    assert extract(f"<article><p>{a}</p><!-- {b} > x", COSTS) == a


def test_an_articles_headline_belongs_to_it(prose):
    text = prose(40, 1)
    page = "<header><h1>Site</h1></header><article><header><h1>Headline</h1></header><p>{}</p></article>"
    assert extract(page.format(text), COSTS) == f"Headline\n{text}"


def test_unclosed_tags_take_linear_time(prose):
    text = f"<article><p>{prose(40, 1)}</p></article>"
    for junk in ("<a ", "<!x", "<a '"):
        start = time.perf_counter()
        assert extract(text + junk * 300_000, COSTS).startswith(prose(40, 1))
        assert time.perf_counter() - start < 20
