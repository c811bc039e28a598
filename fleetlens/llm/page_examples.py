"""Labelled web pages that the main-text model is trained on.

The pages are made up: common page layouts filled with random words. An
attribute marks which elements belong to the article (``keep``) and which do
not (``drop``); elements without a mark inherit their parent's.
"""

from __future__ import annotations

import random

from fleetlens.llm.secret_examples import WORDS

ARTICLES = [
    "<article {m}>{t}</article>", "<main {m}><article>{t}</article></main>", "<main {m}>{t}</main>", '<div id="content" {m}>{t}</div>',
    '<div class="post-content entry" {m}>{t}</div>', '<section class="article-body story" {m}>{t}</section>', '<div class="text" {m}>{t}</div>',
    '<div class="main-content" {m}><div class="body">{t}</div></div>', "<div {m}>{t}</div>", "<table><tr><td {m}>{t}</td></tr></table>",
    '<article class="post" {m}><header><h1>{w}</h1></header><div>{t}</div></article>', '<div role="main" {m}>{t}</div>',
]

MENUS = [
    "<nav {d}><ul>{l}</ul></nav>", '<div class="menu navbar" {d}><ul>{l}</ul></div>', '<ul id="nav" class="navigation" {d}>{l}</ul>',
    '<header {d}><a href="/">{w}</a><nav><ul>{l}</ul></nav></header>', '<div id="header" class="site-header masthead" {d}><h1>{w}</h1><p>{s}</p></div>',
    '<header {d}><h2>{w}</h2><p>{s}</p></header>', '<div class="breadcrumb breadcrumbs" {d}>{k}</div>', '<div class="topbar toolbar" {d}>{k}</div>',
]

ASIDES = [
    "<aside {d}><h3>{w}</h3><p>{s}</p><ul>{l}</ul></aside>", '<div class="sidebar widget" {d}><h3>{w}</h3><p>{s}</p><p>{s}</p></div>',
    '<div id="sidebar" {d}><div><p>{s}</p></div>{k}</div>', '<div class="ad" {d}>{s}</div>', '<div class="ads advert advertisement" {d}><p>{s}</p></div>',
    '<div class="promo sponsored banner" {d}><p>{s}</p>{k}</div>', '<div id="cookie" class="cookie-notice consent" {d}><p>{s}</p><button>{w}</button></div>',
    '<div class="notice alert gdpr privacy" {d}>{s}</div>', '<div role="alert" class="message popup modal" {d}><p>{s}</p></div>',
    '<form {d}><p>{s}</p><label>{w}</label><input name="q"><button>{w}</button></form>', '<div class="newsletter subscribe signup" {d}><p>{s}</p><form><input></form></div>',
    '<div class="search login" {d}><form><input><button>{w}</button></form></div>', '<div class="related recommended more" {d}><h3>{w}</h3><ul>{l}</ul></div>',
    '<div class="share social" {d}>{k}</div>', '<div class="tags meta byline" {d}>{k}</div>',
]

COMMENTS = [
    '<section class="comments" {d}><h3>{w}</h3><div class="comment"><p>{s}</p><p>{s}</p></div><div class="comment"><p>{s}</p></div></section>',
    '<div id="comments" {d}><ol class="comment-list"><li><p>{s}</p></li><li><p>{s} {s}</p></li></ol></div>',
    '<div class="comment-section discussion" {d}><article class="comment"><p>{s}</p></article><article class="comment"><p>{s}</p></article></div>',
    '<ul class="replies reviews responses" {d}><li>{s}</li><li>{s} {s}</li></ul>', '<div id="disqus_thread" class="reader-comments" {d}><p>{s}</p><p>{s}</p></div>',
]

FOOTERS = [
    "<footer {d}>&copy; {w} {s}</footer>", '<div id="footer" class="site-footer" {d}><p>{s}</p>{k}</div>', '<div class="copyright legal" {d}>{s}</div>',
    '<footer {d}><p>{s}</p><ul>{l}</ul></footer>', '<div class="pagination pager" {d}>{k}</div>',
]

PARAGRAPHS = ["<p>{s}</p>", "<p>{s} {s}</p>", "<p>{s} {s} {s}</p>", "<p><b>{w}</b> {s}<br>", "<h2>{w}</h2><p>{s}</p>", "<ul><li>{s}</li><li>{w}</li></ul>", "<blockquote>{s}</blockquote>", "<p>{w}</p>", "<div>{s} {s}</div>", '<p>{s} <a href="/x">{w}</a> {s}</p>', "<pre>{w} {w}</pre>", "<figure><img><figcaption>{s}</figcaption></figure>", "<table><tr><td>{w}</td><td>{s}</td></tr></table>"]


def labelled_pages(count: int = 1_000, seed: int = 3) -> list[str]:
    """``count`` marked pages, the same in every run."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(draw.choice(WORDS) for _ in range(draw.randint(least, most))).capitalize()

    def fill(template: str, **parts: str) -> str:
        while "{s}" in template or "{w}" in template or "{l}" in template or "{k}" in template:
            template = template.replace("{s}", words(4, 40) + ".", 1).replace("{w}", words(1, 5), 1)
            links = [f'<a href="/{i}">{words(1, 3)}</a>' for i in range(draw.randint(1, 7))]
            template = template.replace("{l}", "".join(f"<li>{a}</li>" for a in links), 1).replace("{k}", " ".join(links), 1)
        for name, value in parts.items():
            template = template.replace("{" + name + "}", value)
        return template

    def some(templates: list[str], most: int) -> list[str]:
        return [fill(draw.choice(templates), d="drop") for _ in range(draw.randint(0, most))]

    pages = []
    for _ in range(count):
        text = [fill(draw.choice(PARAGRAPHS[: 3 if draw.random() < 0.5 else None])) for _ in range(draw.randint(1, 12))]
        if draw.random() < 0.7:
            text.insert(0, f"<h1>{words(2, 9)}</h1>")
        if draw.random() < 0.3:
            text.insert(draw.randint(1, len(text)), fill(draw.choice(ASIDES), d="drop"))
        if draw.random() < 0.15:
            text.append(fill(draw.choice(COMMENTS), d="drop"))
        parts = [*some(MENUS, 2), *some(ASIDES, 2), fill(draw.choice(ARTICLES), m="keep", t="".join(text)), *some(COMMENTS, 1), *some(ASIDES, 2), *some(FOOTERS, 2)]
        body = "".join(parts)
        if draw.random() < 0.4:
            body = f'<div id="{draw.choice(["page", "wrapper", "container", "root"])}">{body}</div>'
        pages.append(f"<html><head><title>{words(2, 6)}</title></head><body drop>{body}</body></html>")
    return pages
