"""Labelled pages from which the extraction of main texts learns.

Each layout is a page in which ``main`` marks elements of the main text and ``rest``
what isn't part of it, the nearest mark counting. Texts and names vary from page to page:

* ``[one|two|]`` is one of the choices,
* ``{...}`` occurs one to six times,
* ``@p``, ``@s``, ``@w`` are a paragraph, a sentence and one to three words of made-up text.
"""

from __future__ import annotations

import random
import re



def _in(inside: str, *elements: str) -> str:
    """``inside`` within one of the elements."""
    return "[" + "|".join(f"<{e}>{inside}</{e.split()[0]}>" for e in elements) + "]"


# Parts that many layouts share.
PARTS = {
    "MENU": _in('{<li><a href="/x">@w</a></li>}', "nav", 'div class="[menu|navbar|main-nav|navigation|topnav]"', 'ul id="[nav|menu]"'),
    "HEAD": _in('<a href="/">@w</a> <span>@s</span>', "header", 'div id="[header|masthead|banner|top]"'),
    "FOOT": _in('[<p>|]&copy; 2020 @w. [All rights reserved.|@s|]{ <a href="/x">@w</a>}', "footer",
                'div class="[footer|site-footer|bottom|colophon]"'),
    "SIDE": _in('<h3>[Related|Popular|Recent posts|@w]</h3><ul>{<li><a href="/x">@s</a></li>}</ul>[<p>@p</p>|]', "aside",
                'div class="[sidebar|widget-area|secondary|right-rail|related-posts|recommended]"'),
    "ADVERT": '<div class="[ad|ads|advert|ad-slot|sponsored|promo|banner-ad]">[<p>|][@s|@p|Advertisement]</div>',
    "NOTICE": '<div [class|id]="[cookie|cookie-notice|consent|notice|alert|popup|gdpr|newsletter]"><p>[We use cookies on this site. @s|@s|'
              'Subscribe to our newsletter.]</p><button>Accept</button></div>',
    "FORM": '<form rest class="[search|login|subscribe|contact|]"><label>[Search|E-mail|Name|@w]</label><input><p>@s</p><button>Send</button></form>',
    "REMARKS": _in('[<h3>[Comments|3 replies|@w]</h3>{<div class="[comment|reply]"><span class="author">@w</span><p>[@s|@p]</p>'
                   '<a href="/x">Reply</a></div>}|{<p>[@s|@p]</p>}]', 'section rest class="[comments|responses]"', 'div rest id="[comments|discussion|disqus]"',
                   'ol rest class="comment-list"'),
    "SHARE": '<div rest class="[share|social|tags|breadcrumbs|byline|meta|pagination]">{<a href="/x">@w</a> }</div>',
    "BODY": '[<p>@w.</p>|]{<p>[@p|@p|@s|<b>@s</b><br>@p|@p <a href="/x">@w</a> @s|<em>@w</em>]</p>}[<h2>@w</h2><p>@p</p>|<h3>@s</h3><p>@p</p>|'
            '<ul>{<li>@s</li>}</ul>|<blockquote><p>@s</p></blockquote>|<table><tr><td>@w</td><td>@s</td></tr></table>|<pre>@s</pre>|'
            '<figure><figcaption>@s</figcaption></figure>|]{<p>[@p|@s]</p>}',
}

LAYOUTS = [
    "MENU[ADVERT|]<article main><h1>@s</h1>BODY</article>FOOT",
    "MENU ADVERT<article main><h1>[@w|@s]</h1>{<p>[@w|@s]</p>}[REMARKS|]</article>[FOOT|]",
    "HEAD MENU<main main><article><header><h1>@s</h1></header>BODY[<aside rest><p>@s</p></aside>|]BODY</article></main>SIDE FOOT",
    'NOTICE HEAD MENU<div class="[content|container|wrapper]"><div main class="[post|entry|article-body|story|post-content|entry-content]"><h1>@s</h1>'
    "BODY</div>[SHARE|][REMARKS|]</div>SIDE[FORM|]FOOT",
    'HEAD<div id="[main|content|page]"><article main>SHARE<h1>@s</h1>BODY<div rest class="ad">@s</div>BODY REMARKS</article>SIDE</div>FOOT[NOTICE|]',
    'MENU<div id="[main-content|primary|body]" main><h1>@s</h1>BODY</div>[REMARKS|ADVERT|]FORM FOOT',
    "HEAD MENU SIDE<div main><h1>@w</h1>BODY</div>FOOT",
    "MENU<h1 main>@s</h1><div main>BODY</div>ADVERT FOOT",
    '<form id="page">HEAD MENU<div main class="[text|content]"><h1>@s</h1>BODY</div>FOOT</form>',
    '<table><tr><td class="menu">{<a href="/x">@w</a><br>}</td><td main>BODY</td></tr></table>FOOT',
    'HEAD NOTICE<section main class="[article|news|blog-post]"><h2>@s</h2>BODY FORM</section>SIDE REMARKS FOOT',
]

CHOICE, REPEATED = re.compile(r"\[([^\[\]]*)\]"), re.compile(r"\{([^{}]*)\}")
SYLLABLES = "ka lo mi ren ta sol ver an due pri sta ment on er fal ig".split()


def _words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def _text(draw: random.Random, kind: str) -> str:
    if kind == "w":
        return _words(draw, draw.randint(1, 3))
    sentences = draw.randint(1, 9) if kind == "p" else 1
    return " ".join(_words(draw, draw.randint(1, 20)).capitalize() + draw.choice([".", ".", "!", "?", "", " |", "***"]) for _ in range(sentences))


def labelled_page(draw: random.Random) -> str:
    """One page of a random layout."""
    page = draw.choice(LAYOUTS)
    for name, part in PARTS.items():
        page = page.replace(name, part)
    # Repeats are written out from the inside, so that each copy makes its own choices.
    while "{" in page:
        page = REPEATED.sub(lambda m: m[1] * draw.randint(1, 6), page)
    while "[" in page:
        page = CHOICE.sub(lambda m: draw.choice(m[1].split("|")), page)
    return "<body>" + re.sub("@([psw])", lambda m: _text(draw, m[1]), page) + "</body>"
