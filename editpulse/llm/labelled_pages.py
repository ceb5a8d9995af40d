"""Labelled pages from which the page model learns.

All texts and layouts here are made up. Each page puts article text into one of
the usual containers, or straight into the body, and other page parts before,
inside and after it. The attribute data-main marks where article text starts ("1")
and stops ("0").
"""

import re
from random import Random

CONTAINERS = (
    '<article data-main="1">{}</article>',
    '<main data-main="1">{}</main>',
    '<main data-main="1"><article class="post">{}</article></main>',
    '<div class="content" data-main="1">{}</div>',
    '<div id="main-content" data-main="1"><div class="text">{}</div></div>',
    '<div class="wrapper"><div class="post-body entry-content" data-main="1">{}</div></div>',
    '<div class="container"><section class="article story" data-main="1">{}</section></div>',
    '<div role="main" data-main="1"><div class="body">{}</div></div>',
    '<div class="page"><div class="main"><article data-main="1"><header><h1>Of lamps</h1></header>{}</article></div></div>',
)
#: Text that stands in the body without an element of its own.
STRAIGHT = (
    "The lamps of the harbour are older than the town hall, and most of them still burn oil.<br><br>",
    "On feast days the children carry small lamps of paper along the pier, and the boats answer with their horns.<br>",
    "<b>Of lamps</b><br>",
    "See also <a href='/glass'>the glass makers</a>.<br>",
    "It is so.<br>",
)
PARTS = (
    '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/shop">Shop</a></li></ul></nav>',
    '<div class="menu navigation"><a href="/a">First</a> <a href="/b">Second</a> <a href="/c">Third</a></div>',
    '<header class="header site-header"><div class="logo">The Paper</div><p>All the news of the day</p></header>',
    '<div id="header" class="banner masthead"><a href="/">The Paper</a></div>',
    '<footer><p>Copyright The Paper. All rights are reserved by their owners.</p><ul><li><a href="/t">Terms</a></li></ul></footer>',
    '<div class="footer" id="footer">Made in town. <a href="/privacy">Privacy</a></div>',
    '<aside class="sidebar widget"><h3>Most read</h3><ul><li><a href="/1">One long title of a story</a></li></ul></aside>',
    '<div class="sidebar related recommended"><h2>Related</h2><p><a href="/2">Another story that you may like</a></p></div>',
    '<div class="ad">Buy two lamps today and pay for one of them only.</div>',
    '<div class="ads advert advertisement sponsored promo"><p>Our partner has a fine offer for you.</p></div>',
    '<div class="cookie notice consent popup modal overlay"><p>We use cookies so that this site works. You can change this at any time.</p></div>',
    '<div class="alert message notification" role="alert">This site will be down for a short while on Sunday night.</div>',
    '<form class="search login newsletter subscribe signup"><label>Your mail</label><input name="m"><button>Send</button></form>',
    '<div class="share social"><a href="/s">Share</a> <a href="/m">Mail</a></div>',
    '<div class="breadcrumb breadcrumbs pagination pager"><a href="/">Home</a> <a href="/n">News</a></div>',
    '<section class="comments" id="comments"><h2>Comments</h2><div class="comment"><p>I have read this with joy. My father had such a lamp, and he told me a lot about it when I was small.</p></div></section>',
    '<div class="comment-list replies discussion respond"><div class="reply"><p>No, this is wrong.</p></div></div>',
)
TEXTS = (
    "<h1>The old lamps of the harbour</h1>",
    "<h2>What came next</h2>",
    "<p>Short one.</p>",
    "<p>It is.</p>",
    "<p>When the ships came in at night, the keepers lit the lamps one by one, and the whole town could see them from the hill above the harbour.</p>",
    "<p>Nobody knows who built the first of them. An old book says it was a smith, and <a href='/smith'>another one</a> says it was his daughter.</p>",
    "<ul><li>Oil for the winter</li><li>Glass from the north</li></ul>",
    "<p><a href='/keepers'>The keepers of the northern pier</a></p>",
    "<ul><li><a href='/oil'>On oil</a></li><li><a href='/glass'>On glass</a></li><li><a href='/rope'>On rope and tar</a></li></ul>",
    "<blockquote><p>We saw the light before we saw the land.</p></blockquote>",
    "<div><p>The council has since voted to keep them, at least for the next ten years, as long as the money lasts.</p></div>",
    "<table><tr><th>Year</th><td>Lamps</td></tr><tr><td>1880</td><td>Forty</td></tr></table>",
    "<pre>one lamp, two lamps</pre>",
    "<figure><figcaption>The lamp at the pier</figcaption></figure>",
    "<p>The light falls off as <math><mi>I</mi><mo>=</mo><mi>P</mi><mo>/</mo><msup><mi>r</mi><mn>2</mn></msup></math> with the way it goes.</p>",
    "<section><h3>Sources</h3><p>Letters of the keepers, kept in the town hall.</p></section>",
)


def labelled_pages(number: int = 600, seed: int = 11) -> list[str]:
    draw, pages = Random(seed), []
    for k in range(number - number // 3):
        body = draw.choices(TEXTS, k=draw.randint(2, 9))
        if draw.random() < 0.4:
            inner = draw.choice(PARTS).replace(" ", ' data-main="0" ', 1) if draw.random() < 0.9 else ""
            inner = inner if 'data-main="0"' in inner.split(">")[0] else ""
            body.insert(draw.randint(1, len(body)), inner)
        before, after = draw.sample(PARTS, draw.randint(1, 4)), draw.sample(PARTS, draw.randint(1, 4))
        main = CONTAINERS[k % len(CONTAINERS)].format("".join(body))
        # The head may stay open and the body's tag be left out.
        start = draw.choice(("<body>", "<head><title>The Paper</title></head><body>", "<head><title>The Paper</title>"))
        pages.append(f"<html>{start}{''.join(before)}{main}{''.join(after)}")
    for k in range(number // 3):
        body = draw.choices(STRAIGHT, k=draw.randint(1, 5)) if k % 3 else []
        body += draw.choices(TEXTS, k=draw.randint(2, 7)) if k % 3 < 2 else []
        draw.shuffle(body)
        before, after = (
            "".join(re.sub(r"^<(\w+)", r'<\1 data-main="0"', part) for part in draw.sample(PARTS, draw.randint(0, 3)))
            for _ in range(2)
        )
        pages.append(f'<html><body data-main="1">{before}{"".join(body)}{after}</body></html>')
    return pages
