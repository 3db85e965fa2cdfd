"""Full HTML pages in the markup of common site builders, each paired with its expected article lines. All text is synthetic."""

from tests.llm.hand_pages import (
    FIRST_PARAGRAPH,
    UNRELATED_PARAGRAPH,
    SECOND_PARAGRAPH,
    THIRD_PARAGRAPH,
    TITLE,
)

_READER_COMMENT = "I crossed it this morning, and I must say that the queue was just as long as it was before they closed it."
_READER_REPLY = "That is hardly fair, since half of the town came out only to see whether the new deck would carry them all."
_COOKIE_NOTICE = "We store small files on your device to remember your choices. By going on you agree to that."
_ABOUT = "The Harbour Gazette has brought news from the coast to its readers every week for over ninety years."
_COPYRIGHT = "Copyright 2024 The Harbour Gazette. All rights reserved."

_H1 = f"<h1>{TITLE}</h1>"
_H2 = f"<h2>{TITLE}</h2>"
_P1, _P2, _P3 = (
    f"<p>{text}</p>" for text in (FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH)
)
_BODY = _P1 + _P2 + _P3
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
_RELATED_LINKS = '<ul><li><a href="/1">Ferry fares rise again</a></li><li><a href="/2">A new lighthouse keeper</a></li></ul>'
_ARTICLE_LINES = [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]

_BODY_CASES = {
    "blog with threaded comments": (
        f'<a class="skip-link" href="#content">Skip to content</a><header id="masthead"><p class="site-title">'
        f'<a href="/">Gazette</a></p><nav>{_MENU}</nav></header><div id="content" class="site-content"><main>'
        f'<article class="post-7 post type-post hentry tag-ads"><header class="entry-header">{_H1}</header>'
        f'<div class="entry-content">{_BODY}</div><footer class="entry-footer">Posted in <a href="/n">News</a></footer>'
        f'</article><div id="comments" class="comments-area"><h2>2 thoughts</h2><ol class="comment-list">'
        f'<li><article class="comment-body"><div class="comment-content"><p>{_READER_COMMENT}</p></div></article>'
        f'<li><article class="comment-body"><div class="comment-content"><p>{_READER_REPLY}</p></div></article></ol></div>'
        f'</main><aside class="widget-area"><p>{_ABOUT}</p></aside></div><footer id="colophon">{_COPYRIGHT}</footer>',
        _ARTICLE_LINES,
    ),
    "grid of columns": (
        f'<nav class="navbar navbar-dark">{_MENU}</nav><div class="container"><div class="row"><div class="col-md-8">'
        f'{_H1}{_BODY}</div><div class="col-md-4"><div class="card"><h5 class="card-header">Most read</h5>'
        f'<div class="card-body">{_RELATED_LINKS}</div></div></div></div></div><footer class="py-5"><p>{_COPYRIGHT}</p></footer>',
        _ARTICLE_LINES,
    ),
    "article in a card": (
        f'<nav>{_MENU}</nav><main><div class="card"><div class="card-header">{_H1}</div>'
        f'<div class="card-body">{_BODY}</div></div></main><footer>{_COPYRIGHT}</footer>',
        _ARTICLE_LINES,
    ),
    "utility classes": (
        f'<div class="flex text-sm">{_MENU}</div><div class="mx-auto max-w-2xl"><h1 class="text-3xl">{TITLE}</h1>'
        f'<div class="mt-4 text-gray-800">{_BODY}</div></div><footer class="text-xs"><p class="text-gray-400">'
        f"{_COPYRIGHT}</p></footer>",
        _ARTICLE_LINES,
    ),
    "generated class names": (
        f'<div id="__next"><div class="Header_root__x1">{_MENU}</div><div class="Article_root__k9">{_H1}'
        f'<div class="Article_body__p0">{_P1}<div class="AdSlot_box__q2"><span>Advertisement</span></div>{_P2}{_P3}'
        f'</div></div><div class="Footer_root__z8"><p>{_COPYRIGHT}</p></div></div>',
        _ARTICLE_LINES,
    ),
    "landmark roles": (
        f'<div role="banner"><p>{_ABOUT}</p></div><div role="navigation">{_MENU}</div><div role="main">{_H1}{_BODY}'
        f'</div><div role="complementary"><p>{UNRELATED_PARAGRAPH}</p></div><div role="contentinfo">{_COPYRIGHT}</div>',
        _ARTICLE_LINES,
    ),
    "encyclopaedia": (
        f'<div id="content" class="mw-body"><h1 id="firstHeading">{TITLE}</h1><div id="bodyContent">{_P1}'
        f'<div id="toc" class="toc" role="navigation"><h2>Contents</h2>{_RELATED_LINKS}</div><h2><span>Repairs</span></h2>{_P2}'
        f'<h2><span>Plans</span></h2>{_P3}</div></div><div id="mw-panel">{_MENU}</div><div id="footer">{_COPYRIGHT}</div>',
        [TITLE, FIRST_PARAGRAPH, "Repairs", SECOND_PARAGRAPH, "Plans", THIRD_PARAGRAPH],
    ),
    "manual with anchored headings": (
        f'<nav>{_MENU}</nav><main><article>{_H1}{_P1}<h2 id="navigation">Navigation</h2>{_P2}'
        f'<h2 id="comments-in-code">Comments in code</h2><pre><code>span = 400</code></pre>{_P3}</article></main>',
        [
            TITLE,
            FIRST_PARAGRAPH,
            "Navigation",
            SECOND_PARAGRAPH,
            "Comments in code",
            "span = 400",
            THIRD_PARAGRAPH,
        ],
    ),
    "manual with named sections": (
        f'<div class="body" role="main"><section id="harbour-bridge">{_H1}{_P1}<section id="side-walks">'
        f'<h2>Side walks</h2>{_P2}</section><section id="notice-to-cyclists"><h2>Notice to cyclists</h2>{_P3}'
        f'</section></section></div><div class="sphinxsidebar">{_MENU}</div><div class="footer">{_COPYRIGHT}</div>',
        [
            TITLE,
            FIRST_PARAGRAPH,
            "Side walks",
            SECOND_PARAGRAPH,
            "Notice to cyclists",
            THIRD_PARAGRAPH,
        ],
    ),
    "title in the header of main": (
        f"<header><nav>{_MENU}</nav></header><main><header>{_H1}</header><section>{_BODY}</section></main>"
        f"<footer>{_COPYRIGHT}</footer>",
        _ARTICLE_LINES,
    ),
    "title in a page header": (
        f'<div class="navbar">{_MENU}</div><div class="container"><div class="page-header">{_H1}</div>{_BODY}</div>'
        f'<div class="footer">{_COPYRIGHT}</div>',
        _ARTICLE_LINES,
    ),
    "site name as top heading": (
        f'<header><h1><a href="/">The Harbour Gazette</a></h1><nav>{_MENU}</nav></header><article>{_H2}{_BODY}'
        f"</article><footer>{_COPYRIGHT}</footer>",
        _ARTICLE_LINES,
    ),
    "a wrapper for each paragraph": (
        f'<header>{_MENU}</header><main><article><div data-block="headline">{_H1}</div>'
        + "".join(
            f'<div data-block="text"><div class="sc-18f">{paragraph}</div></div>'
            for paragraph in (_P1, _P2, _P3)
        )
        + f"</article></main><footer>{_COPYRIGHT}</footer>",
        _ARTICLE_LINES,
    ),
    "teasers as articles": (
        f"<nav>{_MENU}</nav><main><article>{_H1}{_BODY}</article><section><h2>More stories</h2>"
        f'<article><h3><a href="/1">Ferry fares rise</a></h3><p>{_ABOUT}</p></article>'
        f'<article><h3><a href="/2">Summer sale</a></h3><p>{UNRELATED_PARAGRAPH}</p></article></section></main>',
        _ARTICLE_LINES,
    ),
    "comments as nested articles": (
        f"<nav>{_MENU}</nav><article>{_H1}{_BODY}<section><h2>Comments</h2>"
        f"<article><footer>Kim</footer><p>{_READER_COMMENT}</p></article>"
        f"<article><footer>Ola</footer><p>{_READER_REPLY}</p></article></section></article>",
        _ARTICLE_LINES,
    ),
    "comments under a bare heading": (
        f"<nav>{_MENU}</nav><main><article>{_H1}{_BODY}</article><section><h2>Comments</h2>"
        f"<p>{_READER_COMMENT}</p><p>{_READER_REPLY}</p></section></main>",
        _ARTICLE_LINES,
    ),
    "far more comments than article": (
        f'<nav>{_MENU}</nav><div class="post">{_H1}{_P1}</div><div id="comments">'
        + f'<div class="comment"><b>Kim</b><p>{_READER_COMMENT} {_READER_REPLY}</p></div>'
        * 30
        + "</div>",
        [TITLE, FIRST_PARAGRAPH],
    ),
    "hosted comment thread": (
        f'<nav>{_MENU}</nav><main><article>{_H1}{_BODY}</article><div id="disqus_thread"><p>{_READER_COMMENT}</p>'
        f"<p>{_READER_REPLY}</p></div></main>",
        _ARTICLE_LINES,
    ),
    "labelled advert": (
        f'<article>{_H1}{_P1}<div aria-label="Advertisement"><p>{UNRELATED_PARAGRAPH}</p></div>{_P2}{_P3}</article>',
        _ARTICLE_LINES,
    ),
    "advert slot": (
        f'<article>{_H1}{_P1}<div data-ad-slot="77"><p>{UNRELATED_PARAGRAPH}</p></div>{_P2}'
        f'<ins class="adsbygoogle">{_ABOUT}</ins>{_P3}</article>',
        _ARTICLE_LINES,
    ),
    "custom elements as landmarks": (
        f"<site-header><p>{_ABOUT}</p></site-header><cookie-banner><p>{_COOKIE_NOTICE}</p></cookie-banner>"
        f"<article>{_H1}{_P1}<amp-ad><p>{UNRELATED_PARAGRAPH}</p></amp-ad>{_P2}{_P3}</article><site-footer>{_COPYRIGHT}</site-footer>",
        _ARTICLE_LINES,
    ),
    "aside and sign-up within the article": (
        f'<article>{_H1}{_P1}<aside><p>{UNRELATED_PARAGRAPH}</p></aside>{_P2}<div class="newsletter-signup"><h3>Stay informed</h3>'
        f'<p>{_ABOUT}</p></div>{_P3}<div class="share"><a href="/f">Share</a> <a href="/m">Mail</a></div></article>',
        _ARTICLE_LINES,
    ),
    "consent dialog": (
        f'<div id="onetrust-consent-sdk"><div role="alertdialog"><h2>Your privacy</h2><p>{_COOKIE_NOTICE * 8}</p></div></div>'
        f"<div>{_H1}{_BODY}</div>",
        _ARTICLE_LINES,
    ),
    "names in another language": (
        f'<div id="topo">{_MENU}</div><div id="conteudo"><div class="noticia">{_H1}{_BODY}</div>'
        f'<div class="lateral"><h3>Leia mais</h3>{_RELATED_LINKS}</div></div><div id="rodape">&copy; {_COPYRIGHT}</div>',
        _ARTICLE_LINES,
    ),
    "layout table": (
        f'<table><tr><td colspan=2><a href="/">Home</a> | <a href="/n">News</a><tr><td width=150>{_MENU}<td>{_H2}'
        f"{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}<tr><td colspan=2><small>&copy; {_COPYRIGHT}</small></table>",
        _ARTICLE_LINES,
    ),
    "interview": (
        f"<nav>{_MENU}</nav><article>{_H1}{_P1}<p><b>Why now?</b></p><p>Rust.</p><p><b>And next?</b></p>"
        f"{_P3}</article>",
        [TITLE, FIRST_PARAGRAPH, "Why now?", "Rust.", "And next?", THIRD_PARAGRAPH],
    ),
    "figures in a table and a list of terms": (
        f'<nav>{_MENU}</nav><article>{_H1}{_P1}<table><thead><tr class="header"><th>Part<th>Cost<tbody><tr><td>Deck'
        f"<td>12</table><dl><dt>Rivet<dd>A pin that holds two plates.</dl>{_P2}</article>",
        [
            TITLE,
            FIRST_PARAGRAPH,
            "Part",
            "Cost",
            "Deck",
            "12",
            "Rivet",
            "A pin that holds two plates.",
            SECOND_PARAGRAPH,
        ],
    ),
    "paragraph that is one link": (
        f'<nav>{_MENU}</nav><article>{_H1}{_P1}<p><a href="/r">{SECOND_PARAGRAPH}</a></p>{_P3}</article>',
        _ARTICLE_LINES,
    ),
    "lead above the body": (
        f'<div class="menu">{_MENU}</div><div class="story">{_H1}<p class="standfirst">{FIRST_PARAGRAPH}</p>'
        f'<div class="story__body">{_P2}{_P3}</div></div><div class="site-info">{_COPYRIGHT}</div>',
        _ARTICLE_LINES,
    ),
    "nothing but paragraphs": (_BODY, _ARTICLE_LINES[1:]),
    "one short line": (
        f"<header>{_MENU}</header><article><p>Closed today.</p></article><footer><p>{_ABOUT}</p></footer>",
        ["Closed today."],
    ),
    "title in a band of its own": (
        f'<nav>{_MENU}</nav><section class="hero"><div class="wrap">{_H1}</div></section><section class="s2">'
        f'<div class="wrap">{_BODY}</div></section><footer><p>{_COPYRIGHT}</p></footer>',
        _ARTICLE_LINES,
    ),
    "body in two parts": (
        f'<nav>{_MENU}</nav><article>{_H1}<div class="col">{_P1}{_P2}</div><div class="ad-break">{UNRELATED_PARAGRAPH}</div>'
        f'<div class="col">{_P3}</div></article><footer><p>{_COPYRIGHT}</p></footer>',
        _ARTICLE_LINES,
    ),
    "every part is called a widget": (
        f"<nav>{_MENU}</nav><main>"
        + "".join(
            f'<div class="widget"><div class="widget-box">{element}</div></div>'
            for element in (_H1, _P1, _P2, _P3)
        )
        + f"</main><footer><p>{_COPYRIGHT}</p></footer>",
        _ARTICLE_LINES,
    ),
    "live report": (
        f"<nav>{_MENU}</nav><article>{_H1}<article>{_P1}</article><article>{_P2}</article><article>{_P3}</article>"
        f"</article><footer><p>{_COPYRIGHT}</p></footer>",
        _ARTICLE_LINES,
    ),
    "fact box": (
        f'<nav>{_MENU}</nav><article>{_H1}{_P1}<div class="box"><strong>In short</strong>{_P2}</div>{_P3}</article>'
        f"<footer><p>{_COPYRIGHT}</p></footer>",
        [TITLE, FIRST_PARAGRAPH, "In short", SECOND_PARAGRAPH, THIRD_PARAGRAPH],
    ),
    "footer longer than the article": (
        f"<nav>{_MENU}</nav><article>{_H1}{_BODY}</article><footer>"
        + f"<p>{_COPYRIGHT} {_COOKIE_NOTICE}</p>" * 9
        + "</footer>",
        _ARTICLE_LINES,
    ),
    "log-in page": (
        f"<nav>{_MENU}</nav><main><form><h2>Log in</h2><label>Name</label><input><p>{_COOKIE_NOTICE}</p></form></main>"
        f"<footer>{_COPYRIGHT}</footer>",
        [],
    ),
}

SITE_PAGES = {
    name: (f"<!doctype html><html><body>{body}</body>", lines)
    for name, (body, lines) in _BODY_CASES.items()
}
