"""Small pages with known parts, from which the block classifier learns its weights.

Every page was written for this purpose. A text block that begins with ``+``
belongs to the main text of its page, all other blocks do not.
"""

from __future__ import annotations

LONG = ("+The river rose by two metres in one night, and the people of the lower town carried "
        "what they could to the school on the hill. By noon the bridge was closed.")

PAGES = [
    # News page with an article element.
    f"""<body><nav><ul><li><a>Home</a><li><a>World</a></ul></nav><div class="ad">Buy two, pay for one.</div>
    <article><h1>+Flood in the lower town</h1><p>{LONG}<p>+It was over.<p>+Nobody was hurt<p>{LONG}
    <div class="ad-slot">Boots that last for years.</div><p>+More rain is expected.</p>
    <div class="share-buttons"><a>Share</a> this page</div></article><footer>All rights reserved.</footer>""",
    # Blog post with comments and a side column.
    f"""<body><header><h2>The garden blog</h2><p>Notes from a small garden.</p></header><main>
    <div class="entry-header"><h1>+Beans</h1></div><p>{LONG}<p>+Water them</p><ul><li>+two beans<li>+a pot</ul>
    <section id="related-work"><h2>+Related work</h2><p>+Others grow peas.</p><p>{LONG}</p></section>
    <section id="comments"><h3>Two comments</h3><p>I tried this last year, and it worked very well for me.</p>
    <p>Thanks!</p></section></main><aside><h3>About me</h3><p>I have grown beans since I was a child.</p></aside>
    <footer><p>Written in the garden.</p></footer>""",
    # Pages without any structure.
    "<body><p>+I wrote this</p><p>+Seven and <b>eight</b></p></body>",
    f"<body><h1>+My page</h1><p>{LONG}</p><p>+Bye</p></body>",
    f"<body><p>+hello</p><ul><li>+one<li>+two words</ul><p>{LONG}</p><p><a>Home</a> <a>Next</a></p></body>",
    # Named containers instead of elements with a meaning.
    f"""<body><div class="header"><p>The daily paper, read by all.</p></div><div id="menu"><a>Start</a></div>
    <div id="content"><div class="post-header"><h1>+The vote</h1></div><p>{LONG}</p><p>+It passed.</p>
    <p>+Nobody spoke</p><div class="notice">We changed our terms of use.</div></div>
    <div class="sidebar"><p>Read our other reports on the vote and on the budget.</p></div>
    <div class="cookie-banner"><p>We use cookies to make this site better.</p><p>Accept</p></div>
    <div class="footer"><p>Printed on paper.</p></div>""",
    # A page inside one form, with a newsletter form in the article.
    f"""<body><form><div>Skip to content</div><article><header><h1>+Bread</h1><p>+A short guide</p></header>
    <p>{LONG}<p>+Let it rest.<h2 id="menu">+What to serve</h2><p>+Soup</p><form><p>Get our letter every week.</p>
    </form><div class="related"><ul><li><a>Cake for beginners</a><li><a>Rolls</a></ul></div></article></form>
    <div>Last changed in May</div>""",
]
