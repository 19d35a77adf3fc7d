"""Synthetic web pages, randomly assembled from common layout sections, with their expected main text."""

import random
from html import escape

from tests.llm.corpus import generate_text

# How sections are marked up: semantic HTML elements, descriptive class names, generated class names, or plain divs.
MARKUP_STYLES = ("elements", "classes", "generated", "bare")

# The semantic element and common class names for each section.
_PAGE_SECTIONS = {
    "header": ("header", ["site-header", "masthead", "top"]),
    "menu": ("nav", ["menu", "navbar", "links"]),
    "article": ("article", ["post", "story", "entry-content", "text"]),
    "sidebar": ("aside", ["sidebar", "rail", "related"]),
    "advert": ("aside", ["ad", "sponsored", "promo-box"]),
    "notice": ("dialog", ["cookie-banner", "notice", "alert"]),
    "comments": ('section id="comments"', ["comments", "discussion", "feedback"]),
    "footer": ("footer", ["footer", "site-info", "bottom"]),
}


class PageGenerator:
    """Generates a single page from a seed."""

    def __init__(self, seed: int, style: str):
        self._draw = random.Random(f"{style} {seed}")
        self._style = style
        self._lines: list[str] = []

    def make(self) -> tuple[str, str]:
        """Return the page's HTML and its expected main text."""
        rng = self._draw
        headline = self._phrase(4, 10)
        site = self._phrase(1, 2)
        title = rng.choice(
            [headline, f"{headline} | {site}", f"{site} - {headline}", site]
        )
        main = self._article(headline) + self._maybe(0.6, self._comments())
        columns = [
            rng.choice([main, f"<div>{main}</div>"]),
            self._maybe(0.7, self._sidebar()),
        ]
        rng.shuffle(columns)
        notice = self._maybe(
            0.5, self._part("notice", f"<p>{self._text(15, 40)}</p><button>OK</button>")
        )
        logo = rng.choice(
            [
                f'<a href="/">{site}</a>',
                f'<h1><a href="/">{site}</a></h1>',
                f"<div>{site}</div>",
            ]
        )
        header = self._part(
            "header", logo + self._maybe(0.4, f"<p>{self._text(4, 12)}</p>")
        )
        footer = self._part(
            "footer",
            self._maybe(0.6, self._links()) + f"<p>&copy; {self._text(5, 35)}</p>",
        )
        body = f"{header}{self._part('menu', self._links())}<div>{''.join(columns)}</div>{footer}"
        body = rng.choice([notice + body, body + notice])
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n".join(self._lines),
        )

    def _article(self, headline: str) -> str:
        rng = self._draw
        heading = self._content(rng.choice(["h1", "h1", "h2"]), headline)
        body = self._content("p", self._text(20, 90))
        for _ in range(rng.randint(0, 7)):
            block_type = rng.choice(
                [
                    "heading",
                    "list",
                    "quote",
                    "short",
                    "advert",
                    "links",
                    "none",
                    "none",
                    "none",
                ]
            )
            if block_type == "heading":
                body += self._content("h3", self._phrase(2, 6))
            elif block_type == "list":
                body += f"<ul>{''.join(self._content('li', self._phrase(2, 12)) for _ in range(3))}</ul>"
            elif block_type == "quote":
                body += (
                    f"<blockquote>{self._content('p', self._text(6, 30))}</blockquote>"
                )
            elif block_type == "short":
                body += self._content("p", self._text(1, 6))
            elif block_type == "advert":
                body += self._part("advert", f'<a href="/buy">{self._text(5, 20)}</a>')
            elif block_type == "links":
                body += self._part("sidebar", self._links())
            body += self._content("p", self._text(15, 110))
        return self._part("article", heading + rng.choice([body, f"<div>{body}</div>"]))

    def _content(self, tag: str, text: str) -> str:
        self._lines.append(text)
        words = escape(text).split()
        if len(words) > 12 and self._draw.random() < 0.4:
            words[3], words[6] = f'<a href="/more">{words[3]}', f"{words[6]}</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _comments(self) -> str:
        rng = self._draw
        template = rng.choice(
            [
                "<div><b>{}</b><p>{}</p></div>",
                '<div><div><a href="/u">{}</a></div><div>{}</div></div>',
                "<p>{}: {}</p>",
            ]
        )
        comments = "".join(
            template.format(self._phrase(1, 2), self._text(5, 90))
            for _ in range(rng.randint(1, 8))
        )
        form = self._maybe(
            0.5, f"<form><p>{self._text(6, 14)}</p><textarea></textarea></form>"
        )
        return self._part(
            "comments",
            self._maybe(0.7, f"<h3>{self._phrase(1, 2)}</h3>") + comments + form,
        )

    def _sidebar(self) -> str:
        template = '<div><h4><a href="/t">{}</a></h4><p>{}</p></div>'
        teasers = [
            template.format(self._phrase(3, 8), self._text(10, 35))
            for _ in range(self._draw.randint(0, 4))
        ]
        about = self._maybe(
            0.5, f"<h2>{self._phrase(1, 2)}</h2><p>{self._text(20, 60)}</p>"
        )
        return self._part("sidebar", about + self._links() + "".join(teasers))

    def _links(self) -> str:
        items = [
            f'<li><a href="/{n}">{self._phrase(1, 4)}</a></li>'
            for n in range(self._draw.randint(2, 8))
        ]
        return f"<ul>{''.join(items)}</ul>"

    def _part(self, section: str, inner_html: str) -> str:
        element, class_names = _PAGE_SECTIONS[section]
        opening_tag = {
            "elements": element,
            "classes": f'div class="{self._draw.choice(class_names)}"',
            "generated": f'div class="x{self._draw.randrange(1000)}"',
            "bare": "div",
        }[self._style]
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._draw.random() < probability else ""

    def _phrase(self, min_words: int, max_words: int) -> str:
        return self._text(min_words, max_words).replace(".", "")

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            generate_text(
                self._draw.random(), self._draw.randint(min_words, max_words)
            ).split()
        )
