"""A small labelled training set for the default block classifier.

Common page layouts are combined with articles of varying structure. All text is synthetic.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.html_blocks import extract_text_blocks

_SHORT_TEXT = "The harbour reopened on Monday."
_MEDIUM_TEXT = "Crews worked through the night to clear the channel, and the first ferry left shortly after dawn."
_LONG_TEXT = (
    "The council had closed the quay in March, when divers found that the storm had shifted several of the stones "
    "under the northern wall. Repairs took longer than planned, because the old drawings did not match what the "
    "engineers found, and each block had to be measured and cut on site before it could be lowered into place."
)
_BLURB = "The Gazette has covered the towns along the coast since 1921 and is owned by its readers."
_COMMENT = (
    "I have lived here all my life and I remember when the fishing boats came in every evening and the whole street "
    "smelled of tar. Nobody asked us what we wanted then and nobody asks us now, but I suppose that I should be glad "
    "that somebody still takes the trouble to write about the place."
)
_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World news", "Sport", "About us")
)
_LINK_BAR = '<a href="/">Home</a> | <a href="/map">Site map</a> | <a href="/contact">Contact</a>'
_TEASERS = '<h3>More stories</h3><ul><li><a href="/1">Why the lighthouse keeper never left the island</a></li></ul>'
_COOKIE_NOTICE = "We use cookies to improve this site. By continuing to browse you agree to our use of them."
_ADVERT = "Save twenty percent on garden furniture this week only."
_COPYRIGHT_NOTICE = "&copy; Coast Gazette. All rights reserved."

_ARTICLES = (
    f"<h1>Harbour reopens</h1><p>{_LONG_TEXT}</p><p>{_MEDIUM_TEXT}</p><p>{_LONG_TEXT}</p>",
    f"<h1>{_SHORT_TEXT}</h1><p>{_SHORT_TEXT}</p><p>{_LONG_TEXT}</p><p>Yes.</p><p>No.</p><h2>Costs</h2><p>{_LONG_TEXT}</p><p>It held.</p>",
    f"<h1>What to bring</h1><p>{_MEDIUM_TEXT}</p><ul><li>Boots</li><li>A warm coat</li></ul><p>{_LONG_TEXT} {_LONG_TEXT}</p>",
    f'<p>{_MEDIUM_TEXT} See <a href="/r">the full report</a>.</p><blockquote>{_SHORT_TEXT}</blockquote><p>{_MEDIUM_TEXT}</p>',
    f'<h2>Tides</h2><p>{_LONG_TEXT}</p><p>Read <a href="/t">the tables</a> before you sail.</p><pre>high 06:10</pre>',
    f"<p>{_LONG_TEXT} {_LONG_TEXT}</p><h2>What comes next</h2><p>{_LONG_TEXT}</p>",
    f"<h1>In brief</h1><p>{_MEDIUM_TEXT}</p><p>{_SHORT_TEXT}</p>",
)
# Articles that can only be identified as content by the surrounding semantic markup.
_BARE_ARTICLES = (
    "<h1>Closed</h1><p>Closed</p>",
    f'<h1>Fares</h1><p>They follow <a href="/f">the rules agreed with the islands last year</a>.</p><p>{_SHORT_TEXT}</p>',
    f'<p>See <a href="/n">the notice to mariners</a>.</p><p>{_LONG_TEXT}</p><p><a href="/s">The full statement</a></p>',
    f'<h1><a href="/self">Timetable</a></h1><table><tr><td>Ferry</td><td>07:00</td></tr></table><div>{_MEDIUM_TEXT}</div>',
)

_SEMANTIC_LAYOUTS = (
    f"<header><h1>Coast Gazette</h1></header><nav><ul>{_LINKS}</ul></nav><article>{{}}</article>"
    f"<aside><p>{_COMMENT}</p>{_TEASERS}</aside><footer><p>{_COPYRIGHT_NOTICE}</p></footer>",
    f'<div class="cookie-notice"><p>{_COOKIE_NOTICE}</p></div><main><article>{{}}<div class="ad">{_ADVERT}</div>'
    f'<section id="comments"><h2>Comments</h2><p>{_COMMENT}</p><p>Thanks for this!</p></section>'
    f"</article>{_TEASERS}</main>",
    f"<div>{_LINK_BAR}</div><div><p>{_COOKIE_NOTICE}</p></div><main>{{}}<form><p>Get our newsletter every week.</p></form>"
    f'<div class="share">{_LINK_BAR}</div></main><div><h2>Readers say</h2><p>{_COMMENT} {_COMMENT}</p></div>'
    f"<p>{_COPYRIGHT_NOTICE}</p>",
    f"<div>{_ADVERT}</div><article><div>{_LINK_BAR}</div>{{}}<ul>{_LINKS}</ul>"
    f"<footer>Filed under harbours</footer></article><div><p>{_COMMENT}</p></div>",
    f'<div class="promo"><h2>Offer of the week</h2><p>{_COMMENT}</p></div><article>{{}}</article>',
    f'<aside><h3>About us</h3><p>{_BLURB}</p><p><a href="/more">Read more</a></p></aside><main>{{}}</main>',
)
_NON_SEMANTIC_LAYOUTS = (
    f'<div id="header">Coast Gazette</div><ul class="menu">{_LINKS}</ul><div id="content">{{}}</div>'
    f'<div class="sidebar"><p>{_BLURB}</p></div><div class="comments"><p>{_COMMENT}</p></div>'
    f'<p id="footer">{_COPYRIGHT_NOTICE}</p>',
    f"<div><ul>{_LINKS}</ul></div><div>{_ADVERT}</div><div>{{}}</div><div>{_TEASERS}</div><div>{_COPYRIGHT_NOTICE}</div>",
    f"<table><tr><td>{_LINK_BAR}<tr><td><ul>{_LINKS}</ul><td>{{}}<tr><td><p>{_COPYRIGHT_NOTICE}</p></table>",
    f"<p>{_LINK_BAR}</p>{{}}<ul>{_LINKS}</ul>",
    f"<ul>{_LINKS}</ul>{{}}<ul>{_LINKS}</ul><div>{_COPYRIGHT_NOTICE}</div>",
    "{}",
)
# (layout, article) pairs for pages whose content is not a single sequence of paragraphs.
_SCATTERED_PAGES = (
    (
        f"<div>{_LINK_BAR}</div>{{}}<div>{_COPYRIGHT_NOTICE}</div>",
        f"<div>{_LONG_TEXT}</div><div>{_LONG_TEXT}</div>" * 3,
    ),
    (
        f"<ul>{_LINKS}</ul>{{}}<div>{_LINK_BAR}</div>",
        f"<div><h1>Storm damage</h1></div><div><p>{_LONG_TEXT}</p></div>",
    ),
    (
        f"<div>{_COOKIE_NOTICE}</div><ul>{_LINKS}</ul>{{}}",
        f"<div><h2>Stones</h2><p>{_LONG_TEXT}</p><p>{_LONG_TEXT}</p></div>" * 6,
    ),
    (
        f"<div>{_ADVERT}</div>{{}}",
        f"<div><h1>{_SHORT_TEXT}</h1></div><div><p>{_MEDIUM_TEXT}</p><p>{_LONG_TEXT}</p></div>",
    ),
    (
        "{}",
        f"<h2>Tides and weather</h2><div>{_LONG_TEXT} {_LONG_TEXT}</div><h2>Fares</h2><div>{_MEDIUM_TEXT} {_LONG_TEXT}</div>",
    ),
    ("{}", _MEDIUM_TEXT),
    ("{}", "Closed today"),
)


def example_pages(spark: SparkSession) -> DataFrame:
    """Return several dozen labelled pages with ``html`` and its expected ``main_text``."""
    layout_article_pairs = [
        *(
            (layout, article)
            for layout in _SEMANTIC_LAYOUTS
            for article in _ARTICLES + _BARE_ARTICLES
        ),
        *(
            (layout, article)
            for layout in _NON_SEMANTIC_LAYOUTS
            for article in _ARTICLES
        ),
        *_SCATTERED_PAGES,
    ]
    pages = [
        (
            layout.format(article),
            "\n\n".join(text for text, _ in extract_text_blocks(article)),
        )
        for layout, article in layout_article_pairs
    ]
    return spark.createDataFrame(pages, "html string, main_text string")
