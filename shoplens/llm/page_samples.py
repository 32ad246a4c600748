"""Pages composed for training: real paragraphs in made-up layouts.

Article paragraphs begin with ``MARK``, so that after parsing the place of
each is known, whatever the markup around it.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterator

MARK = "\ue000"

ARTICLE_FRAMES = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
                  '<div id="main-content"><div class="post-body">{}</div></div>', '<div class="entry-content">{}</div>',
                  '<section class="story">{}</section>', '<div id="content">{}</div>', '<div class="wrap"><div class="text">{}</div></div>',
                  '<article class="post">{}</article>', '<div role="main">{}</div>', '<div>{}</div>']
MENU_FRAMES = ["<nav>{}</nav>", '<div class="menu">{}</div>', '<ul class="nav">{}</ul>', '<div id="breadcrumbs">{}</div>', "<header><nav>{}</nav></header>"]
# Blocks of sentences that are no part of the article.
ASIDE_FRAMES = ['<div class="ad">{}</div>', '<div class="advert banner">{}</div>', "<aside>{}</aside>", '<div class="sidebar">{}</div>',
                '<div class="cookie-notice">{}</div>', '<div class="newsletter">{}</div>', '<div id="related">{}</div>',
                '<div class="notice" role="alert">{}</div>', '<aside class="widget">{}</aside>', '<div class="sponsored">{}</div>',
                '<form class="signup"><label>{}</label><input></form>', "<form>{}</form>", '<div class="share">{}</div>', '<div class="promo">{}</div>']
COMMENT_FRAMES = ['<div id="comments">{}</div>', '<section class="comments">{}</section>', '<ol class="comment-list">{}</ol>', '<div class="replies">{}</div>']
FOOT_FRAMES = ["<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="copyright">{}</div>', '<footer class="site-footer">{}</footer>']


def labelled_pages(paragraphs: list[str], count: int, seed: int) -> Iterator[str]:
    """``count`` pages with one article each, in any arrangement of the frames above."""
    if not paragraphs:
        return
    pick = random.Random(seed)

    def sentence(most: int) -> str:
        words = pick.choice(paragraphs).split()
        start = pick.randrange(len(words))
        return html.escape(" ".join(words[start:start + pick.randint(1, most)]))

    def aside() -> str:
        inner = sentence(40)
        return pick.choice(ASIDE_FRAMES).format(inner if pick.random() < 0.6 else f"<p>{inner}</p><p>{sentence(30)}</p>")

    def paragraph() -> str:
        text = MARK + html.escape(pick.choice(paragraphs)) if pick.random() < 0.8 else MARK + sentence(8)
        kind = pick.random()
        if kind < 0.75:
            return f"<p>{text}</p>"
        if kind < 0.85:
            return f"<p><b>{text}<br>"
        if kind < 0.9:
            return f"<blockquote><p>{text}</p></blockquote>"
        return f"<ul><li>{text}</li><li>{MARK}{sentence(12)}</li></ul>" if kind < 0.95 else f"<h2>{MARK}{sentence(8)}</h2>"

    for _ in range(count):
        links = "".join(f'<li><a href="#">{sentence(3)}</a></li>' for _ in range(pick.randint(2, 12)))
        menu = pick.choice(MENU_FRAMES).format(f"<ul>{links}</ul>")
        body = [paragraph() for _ in range(pick.choice((1, 1, 2, 3, 5, 8, 13, 25)))]
        if pick.random() < 0.3:
            body.insert(pick.randint(0, len(body)), aside())
        title = f"<h1>{MARK}{sentence(12)}</h1>"
        article = pick.choice(ARTICLE_FRAMES).format(title + "".join(body))
        parts = [menu, *(aside() for _ in range(pick.randint(0, 2))), article, *(aside() for _ in range(pick.randint(0, 2)))]
        if pick.random() < 0.4:
            talk = "".join(f'<div class="comment"><p>{sentence(50)}</p></div>' for _ in range(pick.randint(1, 6)))
            parts.append(pick.choice(COMMENT_FRAMES).format(talk))
        parts.append(pick.choice(FOOT_FRAMES).format(f"&copy; {sentence(3)} &middot; {sentence(25)}"))
        page = "".join(parts)
        yield f'<html><body>{page if pick.random() < 0.7 else f"<div class=page>{page}</div>"}</body></html>'
