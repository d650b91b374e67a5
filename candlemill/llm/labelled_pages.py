"""Synthetic HTML pages used as the default training data for the main-text decision tree.

Every article is rendered in every layout, so that the tree cannot overfit to the length of one
article or the block order of one layout. Main-text blocks start with ``MAIN_CONTENT_MARKER``.
"""

import itertools

MAIN_CONTENT_MARKER = "¶"

_SAMPLE_SENTENCE = (
    "The harbour board met again to discuss the repair of the old sea wall. "
)
_NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a><li><a href=/c>Contact us</a></ul>"
_PAGE_FRAGMENTS = {
    "links": _NAV_LINKS_HTML,
    "link_row": "<a href=/>Home</a> | <a href=/n>News and views</a> | <a href=/c>Contact</a>",
    "teaser": "<a href=/x>Why the ferry to the islands no longer runs on Sundays</a> 3 May",
    "notice": "We use cookies to run this site and to count visits. By reading on you accept them.",
    "advert": "Boots for every weather, now at half price.",
    "comment": "I walked past there last week and it looked much worse than this report suggests.",
    "rights": "&copy; The Coast Gazette",
}

_SAMPLE_ARTICLES = (
    (
        "Sea wall to be repaired",
        f"<p>¶{_SAMPLE_SENTENCE * 4}<p>¶{_SAMPLE_SENTENCE * 2}<p>¶{_SAMPLE_SENTENCE * 6}</p>",
    ),
    (
        "Tides",
        f"<p>¶{_SAMPLE_SENTENCE * 3}<h2>¶What comes next</h2><p>¶Nothing.<p>¶Not yet.<p>¶Wait and see."
        f"<p>¶{_SAMPLE_SENTENCE * 2} See <a href=/r>the full report</a>.<p>¶It rained.</p>",
    ),
    (
        "Five things to take along on a long winter walk by the sea",
        f"<p>¶Be ready.<p>¶{_SAMPLE_SENTENCE * 2}<ul><li>¶A map<li>¶Tea<li>¶Dry socks and a hat</ul>"
        f"<blockquote>¶{_SAMPLE_SENTENCE}</blockquote><p>¶Ask <a href=/g>the coast guard</a> about tides."
        f"<p>¶{_SAMPLE_SENTENCE * 3}</p>{_NAV_LINKS_HTML}",
    ),
    (
        "Catch of the week",
        f"<p>¶{_SAMPLE_SENTENCE * 3}<table><tr><th>¶Fish<td>¶Price</table><div>¶{_SAMPLE_SENTENCE * 2}</div>"
        f"<p>¶From <a href=/m>the weekly market survey</a>, page 2.<p>¶{_SAMPLE_SENTENCE * 2}</p>",
    ),
)

_PAGE_LAYOUTS = (
    # Semantic HTML elements.
    "<header><h1>The Coast Gazette</h1><nav>{links}</nav></header><div>{notice}</div><main>"
    "<article><header><h1>¶{title}</h1></header>{story}<aside>{advert}</aside>"
    "<footer>Filed under harbour</footer></article><section><h2>2 replies</h2><p>{comment}"
    "<p>{comment} {comment}</section></main><aside><p>{teaser}</aside><footer>{rights}</footer>",
    "<nav>{links}</nav><div class=ad>{advert}</div><h1>¶{title}</h1><article>{story}"
    "<form><p>Get our letter every week</form><div id=comments><p>{comment} {comment}</div>"
    "</article><p>{advert}<footer>{rights}</footer>",
    "<div><h1>The Coast Gazette</h1>{links}</div><article><h2>¶{title}</h2><div>{story}</div>"
    "<div><p>¶Thanks.<p>¶{comment}</div></article><article><p>{comment}</article>",
    # Descriptive class names.
    "<div id=header><h1>The Coast Gazette</h1>{links}</div><div class=cookie-bar><p>{notice}</div>"
    "<div id=content><h1>¶{title}</h1>{story}<div class=promo><p>{advert}</div></div>"
    "<div class=sidebar><h3>About us</h3><p>{notice} {notice}</div><div id=footer>{rights}</div>",
    "<div class=notice>{notice}</div><div class=masthead><h1>The Coast Gazette</h1></div>"
    "<div class=post><p>{link_row}<p>¶Monday.<p>¶{title}</p>{story}<div>¶The end.</div></div>"
    "{links}<div class=widget><h1>Most read</h1><p>{teaser}</div>",
    # Misleading class names on main text, and the same names on boilerplate.
    "<nav>{links}</nav><article><h1>¶{title}</h1><div class=social-history>{story}</div>"
    "<div class=share-it>Send this on</div><div class=related-reads>{links}</div></article>"
    "<div class=discussion><p>{comment}<p>Agreed.</div><div class=legal><p>{notice}</div>",
    "<div>{links}</div><div><h1>¶{title}</h1>{story}<div class=legal-view><h2>¶In court</h2>"
    "{story}</div><div class=share-it>Print</div></div><div class=legal>{rights}</div>",
    # No class names or IDs.
    "<div>{links}</div><div>{notice}</div><div><h1>¶{title}</h1>{story}</div>"
    "<div><div><b>Ann</b><p>{comment}</div><div><b>Bo</b><p>Agreed.</div></div><div>{rights}</div>",
    "<table><tr><td>{link_row}<td><h2>¶{title}</h2>{story}<td><p>{advert}<p>{teaser}</table>"
    "<center>{rights}</center>",
    "<body><div>The Coast Gazette</div><p>{link_row}<h1>¶{title}</h1>{story}<p>{link_row}"
    "<h3>More stories</h3><p>{teaser}<p>{teaser}<p>{rights}</body>",
    "<body>{links}<div>{advert}</div><h2>¶{title}</h2>{story}<div>Share this</div>{links}"
    "<div>{rights}</div></body>",
    "{story}",
    "{story}{links}<div>{rights}</div>",
    "<h1>¶{title}</h1><div>¶High tide</div><div>¶Noon</div><div>¶Low tide at six</div>{story}",
    # No class names or IDs, and an article that spans several containers.
    "<div>{links}</div><div><p>{notice}</div><div><h1>¶{title}</h1>{story}</div><div>Print</div>"
    "<div>{story}</div><div><p>{teaser}<p>{teaser}</div><div>{rights}</div><div>{link_row}</div>",
    "<div><h1>¶{title}</h1></div><div>{story}</div><div>{link_row}</div><div>{story}</div>"
    "<div>Back to top</div><div><div><b>Ann</b><p>{comment}</div></div>",
)

# Blocks between article sections. A bare phrase is labelled as main text only inside <article>.
_NEIGHBOUR_BLOCKS = (
    f"<div><p>¶{_SAMPLE_SENTENCE * 3}</div>",
    f"<div>¶{_SAMPLE_SENTENCE}</div>",
    f"<div>¶{_SAMPLE_SENTENCE * 3}</div>",
    "<div><p>¶Not yet.</div>",
    "<div>{mark}Print</div>",
    "<div>{mark}Send this to a friend</div>",
    "<div>{links}</div>",
    "<div><p>{teaser}</div>",
)


def build_labelled_pages() -> list[str]:
    """Return the HTML of each training page, in short and long boilerplate variants.

    Additional pages place every pair of neighbour blocks around the longest article section, so
    that the tree classifies those blocks by their own words and links rather than by position.
    """
    long_fragments = {
        name: f"{_PAGE_FRAGMENTS[name]} " * 4
        for name in ("notice", "advert", "comment")
    }
    pages = [
        layout.format(title=title, story=story, **_PAGE_FRAGMENTS | overrides)
        for layout, (title, story), overrides in itertools.product(
            _PAGE_LAYOUTS, _SAMPLE_ARTICLES, ({}, long_fragments)
        )
    ]
    for outer, inner in itertools.product(_NEIGHBOUR_BLOCKS, repeat=2):
        body = f"{outer}{inner}<div><p>¶{_SAMPLE_SENTENCE * 4}</div>{inner}{outer}"
        pages.append(body.format(mark="", **_PAGE_FRAGMENTS))
        pages.append(
            f"<article>{body}</article>".format(
                mark=MAIN_CONTENT_MARKER, **_PAGE_FRAGMENTS
            )
        )
    return pages
