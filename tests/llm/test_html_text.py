"""Test main text extraction on synthetic HTML pages with various layouts."""

import time

import pytest

from edgewalk.llm.html_text import extract_main_text, main_text

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers blame the old weir, which was due for repair; the council, however, disagrees."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINES = [FIRST_PARAGRAPH, SECOND_PARAGRAPH]
MENU_HTML = "<ul>" + "<li><a href='/x'>A section of the site</a>" * 20 + "</ul>"
COMMENTS_HTML = (
    "<p>I have lived here for years, and I must say, with respect, that this is wrong.</p>"
    * 9
)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            f"<header>Daily, News.</header><nav>{MENU_HTML}</nav><article><h1>Flood</h1>{STORY}"
            f"</article><footer>{COMMENTS_HTML}</footer>",
            ["Flood", *LINES],
        ),
        (
            f"<div><div>{MENU_HTML}</div><div class=a1>Buy now!</div><div class=b2><h2>Flood"
            f"</h2>{STORY}</div><div class=c3>© 2031, Example.</div></div>",
            ["Flood", *LINES],
        ),
        (f"<table><tr><td class=l>Weather today<td class=r>{STORY}</table>", LINES),
        (
            f"<body class=sidebar><div class='wrap has-sidebar'>{STORY}"
            f"<div id=userComments>{COMMENTS_HTML}</div></div>",
            LINES,
        ),
        (
            f"<article>{STORY}<aside>{COMMENTS_HTML}</aside><div class='ad-slot'>Sale.</div>"
            f"<form>{COMMENTS_HTML}</form></article>",
            LINES,
        ),
        (
            f"<div>{STORY}<ul><li>One<li>Two</ul><table><tr><td>3<td>4</table></div>",
            [*LINES, "One", "Two", "3", "4"],
        ),
        (
            f"<article><header><h1><a href=/>Flood</a></h1><p>By A.</header><section><div>{STORY}"
            "</div></section><section class=x>End</section></article>",
            ["Flood", *LINES, "End"],
        ),
        (
            f"<div class='cookie-notice'>{COMMENTS_HTML}</div><article><p>Of.</article>",
            ["Of."],
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p><p>no'</script><!-- <p>no -->"
            "<P>a &amp;lt;\n b&#33; 1 < 2",
            ["a &lt; b! 1 < 2"],
        ),
        (
            "<p title='a>b'><b>un<i>closed<br>line<p>next</span><span hidden>no</span><svg>"
            "<text>no</text></svg> one</div>",
            ["unclosed line", "next one"],
        ),
        (
            f"<form><div class=sidebar-left><h1>Flood</h1>{STORY}</div></form>",
            ["Flood", *LINES],
        ),
        (
            f"<div><h1>Flood</h1><div class=t>{STORY}</div></div><div>Thanks!</div>",
            ["Flood", *LINES],
        ),
        (
            f"<article><h1>Brief</h1></article><div class=z9>{COMMENTS_HTML}</div>",
            ["Brief"],
        ),
        (
            f"<div role=main><section id=a>{STORY}</section><section id=b>End</div>",
            [*LINES, "End"],
        ),
        (f"<div class=z9>{COMMENTS_HTML}</div><main>{STORY}</main>", LINES),
        (f"<nav>{MENU_HTML}</nav><footer>Only furniture.</footer>", []),
        (
            f"<article>{STORY}<section><h2>9 Comments</h2>{COMMENTS_HTML}</section>End",
            [*LINES, "End"],
        ),
        (
            f"<article><h2>Comments</h2>{COMMENTS_HTML}<h2>Loops</h2>{STORY}</article>",
            ["Loops", *LINES],
        ),
        (
            f"<main><article><h1>Flood</h1>{STORY}</article><article>{COMMENTS_HTML}",
            ["Flood", *LINES],
        ),
        (
            f"<div><h1>Flood</h1>{STORY}</div><div class=z9><p>{FIRST_PARAGRAPH}</div>",
            ["Flood", *LINES],
        ),
        (
            f"<p>{FIRST_PARAGRAPH}<span class=ad>Sale.</span><div aria-label=Advertisement>Sale.",
            [FIRST_PARAGRAPH],
        ),
        (
            f"<app-sidebar>{COMMENTS_HTML}</app-sidebar><app-story>{STORY}</app-story>Thanks!",
            LINES,
        ),
        ("<p>One <x-time>day</x-time>, one line.", ["One day, one line."]),
    ],
    ids=lambda value: str(len(value)),
)
def test_extracts_main_text_across_layouts(html, expected):
    assert main_text(html) == "\n".join(expected)


@pytest.mark.parametrize(
    "piece", ["<div>a. ", "<a ", "<!--", "</b>", "<script>", '<p x="', "<"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(frame):
    rows = [(1, None), (2, ""), (None, STORY), (None, STORY), (3, STORY * 10_000)]
    pages = frame(rows, "page_id BIGINT, html STRING").selectExpr("*", "0 AS text")
    texts = [row.text for row in extract_main_text(pages).collect()]
    assert texts == [
        "",
        "",
        "\n".join(LINES),
        "\n".join(LINES),
        "\n".join(LINES * 10_000),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
