"""Tests for HTML text extraction. All pages, including their adverts and reader comments, are synthetic."""

import html
import itertools
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from furrow.llm.html_blocks import split_blocks
from furrow.llm.jobs import page_texts
from tests.llm.corpus import slow_test_settings, generate_text

TITLE = "A headline for the day"
LINES = [
    " ".join(generate_text(n, length).split())
    for n, length in enumerate([60, 2, 45, 70, 3])
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n + 100, 3)}</a>' for n in range(6))
    + "</ul>"
)
NOISE = f"<p>{generate_text('noise', 40)}</p>"
COMMENTS = "".join(
    f"<div class=c><b>Reader {n}</b><p>{generate_text(-n, 70)}</p></div>"
    for n in range(1, 6)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}</h1></header>
        {BODY}<footer>{NOISE}</footer></article><section id="comments"><article>{COMMENTS}</article></section></main>
        <aside>{NOISE}</aside><form><label>Your name</label><input><button>Send</button></form><footer>{NOISE}""",
    "among articles": f"""<main><article><h3>A teaser</h3>{NOISE}</article><article><h1>{TITLE}</h1>{BODY}
        <div><article>{NOISE}</article></div></article><div>{NOISE * 30}</div></main>""",
    "without headings": f"""<div>{NOISE * 2}</div><div><div>{TITLE}</div>{BODY}</div><div>{NOISE * 7}</div>""",
    "named": f"""<div class="cookieNotice">{NOISE}</div><div class="page has-sidebar"><div id="menu">{LINKS}</div>
        <div class="post-body"><h2>{TITLE}</h2>{BODY}<div class="ad-slot">{NOISE}</div></div>
        <div class="sidebar"><div class="content">{NOISE * 3}</div></div>
        <div class="comment-list">{COMMENTS}</div></div>""",
    "unnamed": f"""<div><div>{LINKS}</div><div>{NOISE}</div><div><h1>{TITLE}</h1><div>{BODY}</div></div>
        <div><h3>Five replies</h3>{COMMENTS}</div><div>{LINKS}{NOISE}</div></div>""",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{LINKS}{NOISE}<td><h1>{TITLE}</h1>{"<br><br>".join(LINES)}
        <tr><td>&copy; {generate_text(0, 8)}</table>""",
    "in a form": f"""<form id="page"><div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY.replace("p>", "div>")}</div>
        <div style="display: none">{NOISE * 9}</div></form>""",
    "in sections": f"""<nav>{LINKS}</nav><div><h1>{TITLE}</h1>{"".join(f"<div><p>{line}</p></div>" for line in LINES)}
        </div><div>{LINKS}</div><div>{NOISE}</div>""",
}


@slow_test_settings
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[&#;='\" x9",
                "<p",
                "</p>",
                "<li>",
                "<td>",
                "<a href",
                "<script>",
                "<![",
            ]
        )
    )
)
def test_arbitrary_markup_yields_nonempty_whitespace_normalized_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(fragments))
    )
