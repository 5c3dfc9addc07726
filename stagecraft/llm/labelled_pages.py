"""Labelled web pages, made up for training the extraction of main text.

In each layout ``+`` stands before the elements that belong to the article. ``P`` is a
paragraph, ``S`` a short phrase and ``L`` a run of links; they are filled with invented words.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    # An article element with a menu, an advert and a footer.
    "<nav><ul><li>L<li>L</ul></nav><div class=ad>P</div><article>+<h1>S</h1>+<p>P</p>+<p>P+<p>P</article>"
    "<footer>&copy; S</footer>",
    "<nav><ul><li>L<li>L<li>L</ul></nav><div class=ad>S</div><article>+<h1>P</h1>+<p><b>P<br>+<p>P</p></article>"
    "<footer>&copy; S. P</footer>",
    "<nav>L</nav><div class='ad'>P</div><article>+<h1>S</h1>+<p>S</p>+<p>S</p></article><footer>&copy; P</footer>",
    "<header><div class=logo>S</div><nav>L</nav></header><main><article>+<h1>S</h1><div class='meta byline'>S</div>"
    "+<p>P</p>+<h2>S</h2>+<ul>+<li>S+<li>P</ul>+<blockquote>P</blockquote><aside class=related>L</aside>+<p>P</p>"
    "</article></main><section class=comments><h3>S</h3><div class=comment><p>P</p></div><div class=comment><p>P</p>"
    "</div></section><footer><p>S</p></footer>",
    # No semantic elements, only classes and ids.
    "<div id=header>S</div><div id=menu class=navigation>L</div><div class=sidebar><h3>S</h3><p>P</p>L</div>"
    "<div id=content class=post>+<h1>S</h1>+<p>P</p>+<p>P</p>+<p>P</p></div><div id=comments><h3>S</h3><ol "
    "class=commentlist><li><p>P</p><li><p>P</p></ol><form><label>S</label><button>S</button></form></div>"
    "<div id=footer>S L</div>",
    "<div class='cookie-notice banner'><p>P</p><button>S</button></div><div class=topbar>L</div><div class=main-content>"
    "<div class=entry>+<h2>S</h2>+<div>P</div>+<div>P</div><div class='advert sponsored'>P</div>+<div>P</div></div></div>"
    "<div class=widget><h4>S</h4>L</div><div class=copyright>S</div>",
    "<div role=dialog class=consent>P</div><header><h2>S</h2></header><aside><p>P</p><p>P</p></aside><div class=article-body>"
    "+<h1>S</h1>+<p>P</p>+<table>+<tr>+<td>S+<td>S</table>+<pre>P</pre>+<p>P</p></div><form class=newsletter><p>P</p>"
    "<select><option>S<option>S</select></form><footer>L<p>P</p></footer>",
    "<table class=layout><tr><td class=nav>L<td class=text>+<p>P</p>+<p>P</p>+<p>S</p><td class=ads><p>P</p></table>"
    "<div class=footer>S</div>",
    "<div class=alert>S</div><ul class=breadcrumb><li>S<li>S</ul><main>+<h1>S</h1>+<p>P</p>+<h3>S</h3>+<p>P</p>"
    "<div class=promo><p>P</p></div>+<p>P</p><div class='share social'>L</div></main><div class='reader-comments responses'>"
    "<p>P</p><p>P</p></div><footer>S</footer>",
    "+<h1>S</h1>+<p>P</p>+<p>P</p>+<p>P</p><footer>S</footer>",
    "<nav>L</nav><section class=story>+<h1>S</h1>+<p>P</p>+<figure>+<figcaption>S</figcaption></figure>+<p>P</p></section>"
    "<section class=subscribe><h3>S</h3><form><p>S</p></form></section><div class=disqus><p>P</p></div>",
]
_PART = re.compile(r"\+?<[^>]*>|[PSL]|[^<PSL+]+")
#: Stands at the start of a block that belongs to the article.
MARK = "\x02"


def labelled_pages(copies: int = 25, seed: int = 1) -> list[str]:
    """Pages in every layout; text of the article begins with MARK."""
    rng = random.Random(seed)

    def phrase(low: int, high: int) -> str:
        words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize()

    def fill(layout: str) -> str:
        out, main = [], False
        for part in _PART.findall(layout):
            if part[0] in "+<":
                main = part[0] == "+" if not part.startswith("</") else main
                out.append(part.lstrip("+"))
            elif part == "L":
                out.append("".join(f"<a href=/x>{phrase(1, 3)}</a> " for _ in range(rng.randint(2, 6))))
            elif part in "PS":
                text = phrase(8, 90) + "." if part == "P" else phrase(1, 8) + rng.choice(["", ".", ""])
                out.append((MARK if main else "") + text)
            else:
                out.append(part)
        return "<body>" + "".join(out) + "</body>"

    return [fill(layout) for layout in LAYOUTS for _ in range(copies)]
