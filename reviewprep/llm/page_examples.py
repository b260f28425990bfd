"""Small labelled pages that the content model is trained on.

The pages are made up. They show common layouts; the texts in them do not matter. What stands
in an element with ``data-main`` is main text, except inside one with ``data-rest``.
"""

PAGES = [
    # News article with menu, advert and footer.
    """<body><header class="site-header"><a href="/">Paper</a><nav><ul><li><a>World</a></li><li><a>Sport</a></li></ul></nav>
    </header><div class="ad">Buy now</div><article data-main><h1>Title</h1><p>One.</p><p>Two <a href="/x">linked</a> words.</p>
    <aside data-rest class="related"><h3>Related</h3><ul><li><a>Other</a></li></ul></aside><p>Three.</p></article>
    <footer><p>Imprint</p><a>Terms</a></footer></body>""",
    # Blog with sidebar and reader comments.
    """<body><nav id="menu"><a>Home</a><a>About</a></nav><div id="wrapper"><main data-main><h1>Post</h1><h2>Part</h2><p>Text.</p>
    <blockquote>Quote.</blockquote><ul><li>Point</li><li>Point</li></ul><pre>code</pre><section data-rest id="comments" class="comments">
    <h3>Comments</h3><div class="comment"><p>I agree.</p></div><form><label>Name</label><button>Send</button></form></section></main>
    <aside class="sidebar widget"><h4>Tags</h4><a>one</a><a>two</a></aside></div><footer class="footer">Copyright</footer></body>""",
    # Old layout without sectioning elements.
    """<body><div id="header"><h1>Site</h1></div><div id="nav" class="navigation"><ul><li><a>A</a></li><li><a>B</a></li></ul></div>
    <div id="container"><div id="content" class="content" data-main><h2>Head</h2><p>One <b>bold</b> and <i>slanted</i>.</p><div data-rest class="ad">Sale</div><p>Two.</p>
    <table><tr><th>Key</th><td>Value</td></tr></table></div><div id="sidebar"><p>Follow us</p><div class="banner advert">Sale</div></div>
    </div><div id="footer"><p>Contact</p></div></body>""",
    # Notices above and a sign-up form inside the text.
    """<body><div class="cookie-notice notice" role="alert"><p>We use cookies.</p><button>Accept</button></div><nav><a>Start</a></nav>
    <article class="post entry" data-main><h1>Title</h1><div class="entry-content"><p>One.</p><figure><figcaption>Picture</figcaption></figure>
    <form data-rest class="newsletter subscribe"><p>Sign up</p><label>Mail</label></form><p>Two <em>weighty</em> <span>words</span>.</p></div>
    <div data-rest class="share social"><a>Share</a></div></article><div class="popup modal"><p>Wait!</p></div><footer><span>Legal</span></footer></body>""",
    # Documentation with breadcrumbs and a table of contents.
    """<body><header role="banner"><span>Docs</span><form role="search"><label>Find</label></form></header><div class="breadcrumb"><a>Docs</a>
    </div><div class="toc menu"><ul><li><a>One</a></li></ul></div><div role="main" class="main body" data-main><h1>Guide</h1><p>Do <code>this</code>.</p>
    <ol><li>First</li><li>Then</li></ol><h3>More</h3><dl><dt>Term</dt><dd>Sense</dd></dl><div data-rest class="ads sponsored">Offer</div><p>End.</p></div>
    <footer role="contentinfo"><ul><li><a>Privacy</a></li></ul></footer></body>""",
    # Discussion below a story, with promotion between.
    """<body><ul class="menu"><li><a>Top</a></li><li><a>New</a></li></ul><section class="story article" data-main><h1>Story</h1><p>One.</p>
    <p><strong>Two</strong>.</p><div data-rest class="ad ads">Sale</div><p>Three.</p></section><section class="promo"><h2>Our offers</h2><p>Cheap</p></section><div class="discussion replies">
    <div class="comment"><p>Nice.</p></div><div class="comment reply"><p>Thanks.</p></div></div><div class="warning notice">Old browser</div>
    <address>Street</address></body>""",
    # A plain article; the notice and the comments stand inside it.
    """<body><header><h1>Daily</h1><nav><a>Start</a></nav></header><article data-main><h1>Title</h1><p>One.</p><div data-rest class="notice">
    <p>Read on with a subscription</p></div><h2>Part</h2><p>Two.</p><p>Three.</p><div data-rest class="comments"><h2>Comments</h2><ul><li>First!</li>
    </ul></div></article><aside><h2>Most read</h2><p><a>Story</a></p></aside><footer>Imprint</footer></body>""",
    # Pages that mark little.
    """<body><nav><ul><li><a>A</a></li></ul></nav><div class="ad">Offer</div><article data-main><h1>Title</h1><p>One.</p><p>Two.</p></article>
    <footer>Legal</footer></body>""",
    """<body><header>Site</header><main data-main><article><h2>Title</h2><p>One.</p><p>Two.</p><p>Three.</p></article></main><form><p>Search</p>
    <label>Word</label></form><aside>Weather</aside><footer><p>Legal</p></footer></body>""",
    # Lists in the text.
    """<body><nav><ul><li><a>A</a></li><li><a>B</a></li></ul></nav><article data-main><h1>Recipe</h1><p>One.</p><ul><li>Flour</li><li>Water</li>
    <li>Salt</li></ul><p>Two.</p><ol><li>Mix</li><li>Knead</li><li>Wait</li><li>Bake <a>hot</a></li></ol><p>Three.</p></article><footer><p>Legal</p>
    </footer></body>""",
    """<body><header>Site</header><article data-main><h1>Tips</h1><ul><li>One</li><li>Two</li><li>Three</li><li>Four</li></ul><div><p>Text.</p><div>
    <p>More.</p></div></div><ul><li>Five</li><li>Six</li></ul></article><footer>Legal</footer></body>""",
    # Paragraphs and lists in the text that are nothing but links.
    """<body><header><a>Site</a></header><article data-main><h1>Links</h1><p>One.</p><p><a>A source</a></p><ul><li><a>First</a></li><li><a>Second</a></li>
    </ul><p><a>Another</a></p><p>Two.</p><p><a>Last</a></p></article><nav><a>Next</a></nav><footer><a>Legal</a></footer></body>""",
    """<body><nav class="menu"><ul><li><a>A</a></li></ul></nav><main data-main><h1>Reading</h1><ol><li><a>Book</a></li><li><a>Paper</a></li><li><a>Talk</a></li></ol>
    <p><a>All of them</a></p></main><aside class="sidebar"><ul><li><a>Tag</a></li></ul></aside><footer><p><a>Terms</a></p></footer></body>""",
]

# Pages without an element for the article: all is main text except inside ``data-rest``.
PLAIN_PAGES = [
    """<html><body><h1>Title</h1><p>One.</p><p>Two.</p><h2>Part</h2><p>Three.</p><ul><li>Point</li><li>Point</li></ul></body></html>""",
    """<html><body><div><h1>Title</h1><p>One.</p><div><p>Two.</p><table><tr><th>Key</th><td>Value</td></tr></table></div></div></body></html>""",
    """<html><body><nav data-rest><ul><li><a>Home</a></li><li><a>About</a></li></ul></nav><h1>Title</h1><p>One.</p><div data-rest class="ad ads">
    <p>Sale</p></div><p>Two.</p><p><a>Source</a></p><footer data-rest><p>Legal</p><a>Terms</a></footer></body></html>""",
    """<html><body><header data-rest class="header"><h1>Site</h1><nav><a>Start</a></nav></header><div><div><p>One.</p><pre>code</pre></div><p>Two.</p></div>
    <aside data-rest class="sidebar widget"><h3>Tags</h3><ul><li><a>one</a></li></ul></aside><div data-rest id="footer" class="footer">
    <p>Contact</p></div></body></html>""",
    """<html><body><div data-rest id="header" class="header banner"><p>Site</p></div><div data-rest id="nav" class="nav menu navigation"><a>A</a><a>B</a></div><h2>Title</h2>
    <blockquote>Quote.</blockquote><p>One.</p><div data-rest class="cookie notice popup" role="alert"><p>Cookies</p></div><dl><dt>Term</dt><dd>Sense</dd></dl>
    <form data-rest class="search newsletter"><p>Find</p><label>Word</label></form><div data-rest id="comments" class="comments"><h3>Comments</h3>
    <div class="comment"><p>Nice.</p></div></div><div data-rest class="advert promo sponsored"><p>Offer</p></div></body></html>""",
    """<html><body><div><p>One.</p></div><div><div><div><p>Two.</p></div></div></div><div><h2>Part</h2><p>Three.</p></div><div>Four.</div></body></html>""",
    """<html><body><header data-rest>Site</header><div><p>One.</p><div><div>Two.</div></div></div><div><span>Three.</span></div><footer data-rest><p>Legal</p></footer>
    </body></html>""",
    """<body><div><div><h1>Title</h1><p>One.</p><p>Two.</p></div></div><div><ul><li>Point</li></ul></div><footer data-rest>Legal</footer></body>""",
]
