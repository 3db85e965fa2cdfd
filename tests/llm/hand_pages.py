"""Handwritten synthetic HTML pages modelled on real sites, each paired with its expected article lines."""

TITLE = "Harbour bridge opens again"
FIRST_PARAGRAPH = "The old harbour bridge opened to traffic again on Monday, after two years of repairs to its deck and cables."
SECOND_PARAGRAPH = "Engineers replaced more than four hundred rivets, and say that the bridge should now last another century."
THIRD_PARAGRAPH = "Cyclists will get a lane of their own in spring, once the ramps on the northern bank have been finished."
UNRELATED_PARAGRAPH = "Our summer sale has begun, with garden chairs, tables and parasols at half of their usual price."

_MENU = '<nav><a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a></nav>'
_FOOTER = "<footer><p>&copy; The Harbour Gazette. All rights reserved.</p></footer>"
_BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
_H1 = f"<h1>{TITLE}</h1>"
_H2 = f"<h2>{TITLE}</h2>"
_LINKS = '<ul><li><a href="/1">Ferry fares rise</a></li><li><a href="/2">A new lighthouse keeper</a></li></ul>'
_ARTICLE_LINES = [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH]

_CONTENT_CASES = {
    "category in a class": (
        f'<article class="post category-social">{_H2}{_BODY}</article>',
        _ARTICLE_LINES,
    ),
    "wrapper that has a sidebar": (
        f'<div class="layout has-sidebar"><article>{_H2}{_BODY}</article></div>',
        _ARTICLE_LINES,
    ),
    "body with a sidebar": (
        f'<article>{_H1}<div class="article-body with-sidebar">{_BODY}</div></article>',
        _ARTICLE_LINES,
    ),
    "open comments": (
        f'<article>{_H1}<div class="entry-content comments-open">{_BODY}</div></article>',
        _ARTICLE_LINES,
    ),
    "section called discussion": (
        f'<article>{_H1}{_BODY}<section id="discussion"><h2>Discussion</h2><p>{THIRD_PARAGRAPH}</p></section></article>',
        [*_ARTICLE_LINES, "Discussion", THIRD_PARAGRAPH],
    ),
    "advert between paragraphs": (
        f'<article>{_H1}<p>{FIRST_PARAGRAPH}</p><div class="advertising">{UNRELATED_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}</p></article>',
        _ARTICLE_LINES,
    ),
    "custom element in a paragraph": (
        f"<article>{_H1}<p>{FIRST_PARAGRAPH} <x-date>3 May</x-date> {SECOND_PARAGRAPH}</p></article>",
        [TITLE, f"{FIRST_PARAGRAPH} 3 May {SECOND_PARAGRAPH}"],
    ),
    "sidebar inside a wrapper named after it": (
        f'<div id="content-sidebar-wrap"><main>{_H2}{_BODY}</main><div class="sidebar"><p>{UNRELATED_PARAGRAPH}</p></div></div>',
        _ARTICLE_LINES,
    ),
    "body with a second unknown name": (
        f'<article>{_H1}<div class="story-text sharing-target js-ads-container">{_BODY}</div></article>',
        _ARTICLE_LINES,
    ),
    "discussion among readers": (
        f'<article>{_H1}{_BODY}<section id="discussion"><h2>Discussion</h2>'
        f'<div><a href="/u/1">Kim</a><p>{THIRD_PARAGRAPH}</p></div><div><a href="/u/2">Ola</a><p>{UNRELATED_PARAGRAPH}</p></div></section>',
        _ARTICLE_LINES,
    ),
    "paper with related work": (
        f'<main>{_H1}<section id="introduction"><h2>Introduction</h2>{_BODY}</section>'
        f'<section id="related-work"><h2>Related work</h2><p>{THIRD_PARAGRAPH}</p></section></main>',
        [
            TITLE,
            "Introduction",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            "Related work",
            THIRD_PARAGRAPH,
        ],
    ),
    "related links": (
        f'<article>{_H1}{_BODY}<div class="related"><h3>Read on</h3>{_LINKS}</div></article>',
        _ARTICLE_LINES,
    ),
    "comment list in one word": (
        f'<div class="post">{_H2}{_BODY}</div><ol class="commentlist"><li><p>{THIRD_PARAGRAPH} {UNRELATED_PARAGRAPH} {THIRD_PARAGRAPH}</p></li></ol>',
        _ARTICLE_LINES,
    ),
    "commentary": (
        f'<article class="commentary">{_H1}{_BODY}</article><aside><p>{UNRELATED_PARAGRAPH}</p></aside>',
        _ARTICLE_LINES,
    ),
    "form around the page": (
        f'<form id="page"><div id="main">{_H1}{_BODY}</div><div id="side">{_LINKS}</div>',
        _ARTICLE_LINES,
    ),
    "cookie notice and sign-up": (
        f'<div class="cookie-banner"><p>{UNRELATED_PARAGRAPH}</p></div><article>{_H1}{_BODY}'
        "<form><label>Get our newsletter every morning.</label><input></form></article>",
        _ARTICLE_LINES,
    ),
    "list and quotation": (
        f"<article>{_H1}<p>{FIRST_PARAGRAPH}</p><ul><li>New deck<li>New cables</ul><blockquote>{SECOND_PARAGRAPH}</blockquote></article>",
        [TITLE, FIRST_PARAGRAPH, "New deck", "New cables", SECOND_PARAGRAPH],
    ),
    "no article": (f"<aside><h2>Most read</h2>{_LINKS}</aside>", []),
}

HANDWRITTEN_PAGES = {
    name: (f"<html><body>{_MENU}{content}{_FOOTER}", lines)
    for name, (content, lines) in _CONTENT_CASES.items()
}
