"""One article rendered in hand-written HTML layouts that differ from the training layouts. All content is synthetic."""

FIRST_PARAGRAPH = "The river rose by two metres overnight, and the old bridge was closed to traffic before dawn on Monday."
SECOND_PARAGRAPH = "Engineers expect to inspect the piers once the water falls, which may take until the end of the week."
READER_COMMENT = (
    "I have lived by that river for forty years and have never seen anything like it, nor has my neighbour. "
    * 4
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
TITLE = "<h1>Bridge &amp; road\n closed</h1>"
BODY = f"""<p>{FIRST_PARAGRAPH.replace("old bridge", '<a href="/b">old <i>bridge</i></a>')}
    <h2>What next</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Take the ferry</ul><p>More soon.</p>"""
ARTICLE_HTML = TITLE + BODY
ARTICLE_TEXT = "\n\n".join(
    [
        "Bridge & road closed",
        FIRST_PARAGRAPH,
        "What next",
        SECOND_PARAGRAPH,
        "Take the ferry",
        "More soon.",
    ]
)


def render_page(article_html: str, menu: str = MENU, comments: int = 2) -> str:
    comments_html = f'<div class="comment"><p>{READER_COMMENT}</p></div>' * comments
    return f"""<header><h1>Valley Post</h1></header><nav>{menu}</nav>{article_html}<div id="comments">{comments_html}</div>
        <form><button>Join</button></form><footer>All rights reserved.</footer>"""


def render_page_with_markup(markup: str) -> str:
    return render_page(
        f"<article>{ARTICLE_HTML.replace('the piers ', f'the piers {markup}')}</article>"
    )


PAGES = {
    "semantic": f"""<header><h1>Valley Post</h1><p>News since 1900</p></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}
        <div class="ad">Buy boots today and save a fifth.</div></article><section id="comments"><h2>Comments</h2>
        <article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside>
        <form><label>Your address</label><input><button>Join</button></form><footer>All rights reserved.</footer>""",
    "classes": f"""<div class="cookie-banner">We use cookies to improve your visit. By going on you agree.</div>
        <div id="mainMenu">{MENU}</div><div class="wrap"><div class="post-content">{ARTICLE_HTML}<div class="share-links">
        <a href="/s">Share</a></div></div><div class="comment-list"><div class="comment">{READER_COMMENT}</div></div>
        <div class="sidebar"><h3>About</h3><p>{SECOND_PARAGRAPH} Really.</p></div></div><div class="site-footer">Imprint</div>""",
    "unmarked": f'<div>{MENU}</div><div><div>{ARTICLE_HTML}</div></div><div><a href="/i">Imprint</a> 2024</div>',
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>{MENU}</table>",
    "divs": f'<div class="nav">{MENU}</div><div class="post">{ARTICLE_HTML.replace("p>", "div>")}</div>',
    "bare": ARTICLE_HTML,
    **{
        f"article of class {class_names}": render_page(
            f'<article class="{class_names}">{ARTICLE_HTML}</article>'
        )
        for class_names in (
            "post category-legal",
            "post tag-social",
            "comments-open",
            "legal",
            "story sponsored-by-none",
        )
    },
    "wrapper named after its neighbour": render_page(
        f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article><aside><p>{READER_COMMENT}</p></aside></div>'
    ),
    "story in a widget": render_page(
        f'<article><div class="widget-container">{ARTICLE_HTML}</div></article>'
    ),
    "body in a widget": render_page(
        f'<article>{TITLE}<div class="widget-container">{BODY}</div></article>'
    ),
    "form around the article": render_page(
        f"<form><article>{ARTICLE_HTML}</article></form>"
    ),
    "form around the page": f"<form>{render_page(f'<article>{ARTICLE_HTML}</article>')}</form>",
    "unclosed button": render_page(
        f"<article>{ARTICLE_HTML}</article>", menu=f"<button>Menu{MENU}"
    ),
    "long thread": render_page(f"<article>{ARTICLE_HTML}</article>", comments=300),
    "inline advert": render_page_with_markup(
        '<ins class="adsbygoogle ad">Buy boots today.</ins>'
    ),
    "hidden advert": render_page_with_markup(
        '<span class="ad" hidden>Buy <span>warm</span> boots.</span>'
    ),
    "nested drawings": render_page_with_markup(
        "<svg><svg><text>inner</text></svg><path/><text>tail</text></svg>"
    ),
    "nested templates": render_page_with_markup(
        "<template><template>inner</template><p>tail</p></template>"
    ),
    "script with a slash": render_page_with_markup(
        "<script src=/js/>track(1)</script>"
    ),
}

# Written after the features and training pages were finalized, and not used to tune either.
HELD_OUT_PAGES = {
    "blog theme": f"""<div id="page" class="site"><header id="masthead" class="site-header"><p class="site-title">
        <a href="/">Valley Post</a></p><nav class="main-navigation">{MENU}</nav></header><div class="site-content">
        <main class="site-main"><article class="post-7 post type-post hentry category-news tag-ads">
        <header class="entry-header">{TITLE}</header><div class="entry-content">{BODY}</div>
        <footer class="entry-footer">Posted in <a href="/c">News</a></footer></article><div class="comments-area">
        <ol class="comment-list"><li class="comment even"><article class="comment-body"><div class="comment-content">
        <p>{READER_COMMENT}</p></div></article></li></ol></div></main><aside class="widget-area"><section class="widget">
        <p>{READER_COMMENT}</p></section></aside></div><footer class="site-footer">Proudly made by hand.</footer></div>""",
    "manual": f"""<div class="docs-wrapper"><div class="docs-sidebar">{MENU * 4}</div><div class="docs-body">
        <ul class="breadcrumbs"><li><a href="/">Docs</a><li>Bridge</ul><div role="main" class="document">
        <section id="bridge-closed">{ARTICLE_HTML}</section></div>
        <div class="docs-footer">Built last night.</div></div></div>""",
    "grid": f"""<div class="navbar navbar-dark">{MENU}</div><div class="container"><div class="row">
        <div class="col-md-8">{ARTICLE_HTML}</div><div class="col-md-4"><div class="card"><h5>Sections</h5>{MENU}</div></div>
        </div></div><div class="py-5 bg-dark"><p>&copy; 2024 Valley Post</p></div>""",
    "page builder": render_page(
        f"""<main><div class="builder-section"><div class="builder-widget builder-widget-heading">
        <div class="builder-widget-container">{TITLE}</div></div><div class="builder-widget builder-widget-text-editor">
        <div class="builder-widget-container">{BODY}</div></div></div></main>"""
    ),
    "hashed classes": f"""<div id="root"><div class="x1f3"><div class="q9z">{MENU}</div><div class="k2p"><article
        class="css-1a2b">{TITLE}<section class="css-9x8y">{BODY}</section></article></div><div class="z7w"><p>Get the
        app for a better read, wherever you happen to be.</p></div></div></div>""",
    "teasers below": render_page(
        f"""<main><article>{ARTICLE_HTML}</article><section class="more-stories"><h2>More stories</h2><article><h3>
        <a href="/1">Ferry fares rise</a></h3><p>A ticket will cost a fifth more from next spring.</p></article>
        </section></main>"""
    ),
    "microdata": f"""<div id="top">{MENU}</div><div itemscope itemtype="NewsArticle">{TITLE}
        <div itemprop="articleBody">{BODY}</div></div><div id="newsletter-box"><p>Sign up to hear from us every
        morning.</p></div><div id="bottom">{MENU}</div>""",
    "encyclopedia": f"""<div id="content" role="main">{TITLE}<div id="bodyContent"><div id="jump-to-nav">
        <a href="#n">Jump to navigation</a></div><div class="parser-output">{BODY}</div><div id="catlinks">{MENU}</div>
        </div></div><div id="panel">{MENU * 3}</div><div id="footer" role="contentinfo">Last edited today.</div>""",
    "old table": f"""<center><table width="760"><tr><td colspan="2"><font size="2">{MENU}</font></td></tr><tr>
        <td width="160" class="leftnav">{MENU * 2}</td><td valign="top">{ARTICLE_HTML}</td></tr><tr><td colspan="2">
        <font size="1">&copy; 1999 Valley Post</font></td></tr></table></center>""",
    "consent wall": f"""<div class="consent-overlay" role="dialog"><h1>We value your privacy</h1><p>{READER_COMMENT}</p>
        <p>{READER_COMMENT}</p><button>Agree</button></div>
        <div class="page with-sidebar"><div class="story">{ARTICLE_HTML}</div></div>""",
    "layout named after the sidebar": f"""<div class="layout sidebar-right"><div class="primary">{ARTICLE_HTML}</div>
        <div class="secondary sidebar"><h3>About us</h3><p>{READER_COMMENT}</p></div></div><div class="footer">{MENU}</div>""",
    "adverts between paragraphs": render_page(
        f"""<article>{ARTICLE_HTML.replace("<h2>", '<div class="ad-slot"><span>Advertisement</span></div><h2>')}
        <aside class="read-more"><h3>Read more</h3>{MENU}</aside></article>"""
    ),
}
