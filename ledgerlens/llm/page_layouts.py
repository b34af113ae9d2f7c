"""Labelled pages to learn from: common page layouts, each with its main text.

Pages are composed of the parts that real sites are built from, under the names that sites commonly
give them, with made-up sentences as text.  Some parts get names that say nothing, so that the shape
of the text has to count as well.
"""

from __future__ import annotations

import random
from html import escape

WORDS = (
    "the river la old market von a winter de under harbour und quiet light der garden moved el slowly through every open window "
    "because nobody had asked where les small boats went after rain con ihre friends said that work would begin again next year"
).split()

#: How sites mark the main text, and what they wrap around the whole page.
MAIN = ["article", "main", "article.post", "div#content", "div.post-content", "div.entry-content", "div.article-body", "section.story", "div.text", "div#main", "div.article", "div.body-copy", "td", "div", "div[role=main]"]
WRAPPERS = ["", "", "div#page", "div.wrapper", "div.container", "div.site.row", "div.layout-grid", "table"]
NEUTRAL = ["div", "div.box", "div.row", "section", "div.inner", "div.block"]

#: Everything else on a page, by kind.
OTHER = {
    "menu": ["nav", "nav", "ul.menu", "div.navigation", "div#nav", "div.navbar", "div.breadcrumbs", "ul.tabs", "div.toc-links", "nav.pagination"],
    "header": ["header", "header", "div.header", "div#masthead", "div.top-bar", "div.banner", "div.site-title", "header.site-header"],
    "footer": ["footer", "footer", "div.footer", "div#footer", "div.copyright", "div.bottom", "p.legal"],
    "sidebar": ["aside", "aside", "div.sidebar", "div#sidebar", "div.widget", "div.related", "section.recommended", "div.popular", "div.right-rail", "div.teaser", "div.trending"],
    "notice": ["div.cookie-notice", "div.cookie-banner", "div.consent", "div.alert", "div.notice", "div.gdpr", "div.modal", "div.popup", "div.overlay", "div.paywall", "div[role=alert]", "div[role=dialog]", "p.disclaimer"],
    "advert": ["div.ad", "div.ad", "div.ads", "div.advert", "div.advertisement", "aside.sponsored", "div.promo", "div.promotion", "div.ad-slot", "div.sponsor", "ins.adsbygoogle"],
    "form": ["form", "form.search", "form.newsletter", "div.subscribe", "div.signup", "form.login", "div.contact-form"],
    "comments": ["section.comments", "div#comments", "div.comment-list", "ol.commentlist", "div.disqus", "div.replies", "div.discussion", "div.responses", "section.user-comments"],
    "share": ["div.share", "ul.social", "div.sharing", "div.tags", "div.author-links"],
}


def _sentence(rng: random.Random, least: int, most: int) -> str:
    words = [rng.choice(WORDS) for _ in range(rng.randint(least, most))]
    words = [w + "," if rng.random() < 0.08 else w for w in words[:-1]] + words[-1:]
    return " ".join(words).capitalize()


def _paragraph(rng: random.Random) -> str:
    sentences = 1 if rng.random() < 0.3 else rng.randint(2, 7)
    return " ".join(_sentence(rng, 1 if rng.random() < 0.15 else 4, 22) + rng.choice("....?!") for _ in range(sentences))


def _element(name: str, content: str) -> str:
    """``content`` in an element written like ``div.big.box``, ``div#top`` or ``div[role=main]``."""
    tag, attribute = name, ""
    for mark, key in (("[role=", "role"), ("#", "id"), (".", "class")):
        if mark in name:
            tag, value = name.split(mark, 1)
            attribute = f' {key}="{value.rstrip("]").replace(".", " ")}"'
            break
    if tag in ("td", "table"):
        return f"<table><tr><td{attribute}>{content}</td></tr></table>"
    return f"<{tag}{attribute}>{content}</{tag}>"


def _links(rng: random.Random, item: str) -> str:
    links = [f'<a href="/{i}">{_sentence(rng, 1, 5)}</a>' for i in range(rng.randint(2, 8))]
    return "".join(f"<{item}>{link}</{item}>" for link in links)


def _other(rng: random.Random, kind: str) -> str:
    """A part of the page that is not main text."""
    name = rng.choice(NEUTRAL if rng.random() < 0.02 else OTHER[kind])
    said = "".join(f"<p>{_paragraph(rng)}</p>" for _ in range(rng.randint(1, 3)))
    if kind in ("menu", "share"):
        return _element(name, _links(rng, "li") if rng.random() < 0.7 else _links(rng, "span"))
    if kind == "header":
        return _element(name, rng.choice(["<h1>{}</h1>", "<p>{}</p>", "<a href='/'>{}</a>", "{}"]).format(_sentence(rng, 1, 5)) + (_links(rng, "li") if rng.random() < 0.3 else ""))
    if kind == "footer":
        return _element(name, f"&copy; {rng.randint(1999, 2030)} {_sentence(rng, 1, 4)}" + rng.choice(["", " &middot; " + _sentence(rng, 2, 9) + ".", _links(rng, "li"), said]))
    if kind == "form":
        return _element(name, f"<label>{_sentence(rng, 1, 4)}</label><input name=q><button>Go</button>" + rng.choice(["", f"<p>{_sentence(rng, 4, 12)}.</p>"]))
    if kind == "comments":
        item = rng.choice(["div.comment", "li", "article.comment", "div"])
        each = [_element(item, f"<b>{_sentence(rng, 1, 2)}</b> <p>{_paragraph(rng)}</p>") for _ in range(rng.randint(1, 5))]
        return _element(name, f"<h3>{_sentence(rng, 1, 3)}</h3>" * rng.randint(0, 1) + "".join(each))
    if kind == "sidebar":
        return _element(name, f"<h3>{_sentence(rng, 1, 4)}</h3>" * rng.randint(0, 1) + rng.choice([_links(rng, "li"), said]))
    return _element(name, rng.choice([said, _sentence(rng, 2, 14) + ".", _sentence(rng, 1, 6)]))


def _main_block(rng: random.Random) -> tuple[str, list[str]]:
    """A block of the main text as markup and as lines."""
    kind = rng.random()
    if kind < 0.72:
        line = _paragraph(rng)
        tag = "p" if rng.random() < 0.85 else "div"
        linked = line.split(" ", 1)
        if rng.random() < 0.15 and len(linked) == 2:
            return f'<{tag}><a href="/x">{linked[0]}</a> {linked[1]}</{tag}>', [line]
        return rng.choice([f"<{tag}>{line}</{tag}>", f"<{tag}>{line}</{tag}>", f"<{tag}><b>{line}<br>" if tag == "p" else f"<div>{line}</div>"]), [line]
    if kind < 0.82:
        line = _sentence(rng, 1, 7)
        return _element(rng.choice(["h2", "h3", "h4"]), line), [line]
    if kind < 0.92:
        lines = [_sentence(rng, 2, 12) for _ in range(rng.randint(2, 5))]
        return _element(rng.choice(["ul", "ol"]), "".join(f"<li>{x}</li>" for x in lines)), lines
    if kind < 0.95:
        lines = [_sentence(rng, 1, 4) for _ in range(4)]
        return "<table><tr><td>{}</td><td>{}</td></tr><tr><td>{}</td><td>{}</td></tr></table>".format(*lines), lines
    line = _paragraph(rng)
    return _element(rng.choice(["blockquote", "pre", "figcaption"]), line), [line]


def labelled_page(rng: random.Random) -> tuple[str, str]:
    """One page as ``html, main text``."""

    def some(kinds: list[str], chance: float) -> str:
        return "".join(_other(rng, kind) for kind in kinds if rng.random() < chance)

    title = _sentence(rng, 2, 12)
    heading = f"<h1>{title}</h1>"
    parts, lines = [rng.choice([heading, heading, f"<header>{heading}</header>"])], [title]
    for _ in range(rng.randint(1, 14)):
        markup, text = _main_block(rng)
        parts.append(markup)
        lines += text
        parts.append(some([rng.choice(["advert", "share", "sidebar", "form"])], 0.08))
    inside = some(["share", "sidebar", "comments"], 0.15)
    main = _element(rng.choice(MAIN), "".join(parts) + inside)
    before = some(["notice", "header", "menu", "advert", "form", "sidebar"], 0.45)
    after = some(["share", "form", "comments", "sidebar", "advert", "menu", "footer", "notice"], 0.45)
    wrapper = rng.choice(WRAPPERS)
    body = before + main + after
    return f"<html><head><title>{escape(title)}</title></head><body>{_element(wrapper, body) if wrapper else body}</body></html>", "\n".join(lines)


def labelled_pages(count: int = 700, seed: int = 11) -> list[tuple[str, str]]:
    """``count`` pages as ``html, main text``; the same ones for the same seed."""
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
