"""Web pages labelled by hand, made up for the tests of main-text extraction.

Elements marked ``main`` hold main text, elements marked ``rest`` do not; what
lies inside an element without a mark of its own is labelled like it.
"""

PAGES = [
    """<html><head><title>Harbour news</title></head><body rest>
    <header class="site-header"><div class="logo">The Harbour Post</div><div class="search"><form><label>Search</label><input></form></div></header>
    <nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li></ul></nav>
    <div class="ad banner">Buy two sails, get one free.</div>
    <article main><h1>Ferry line returns after ten years</h1><p>The first ferry left the old quay at dawn, with forty passengers and a band on board.</p>
    <p>The operator expects two sailings a day until spring. Tickets are sold at the pier.</p><h2>What changes</h2>
    <ul><li>Bicycles travel free of charge.</li><li>Dogs need a ticket of their own.</li></ul>
    <blockquote><p>We have waited for this day, said the harbour master.</p></blockquote></article>
    <footer><p>Copyright The Harbour Post. All rights reserved.</p></footer></body></html>""",
    """<html><body rest><div id="cookie-notice" class="notice"><p>This site uses cookies to remember your settings.</p><button>Accept</button></div>
    <div id="top" class="header"><ul class="nav"><li><a href="/a">Recipes</a></li><li><a href="/b">About</a></li></ul></div>
    <div id="wrapper"><div id="content" class="post" main><h1>Rye bread in two days</h1><p>Start the evening before. Mix flour, water and the sour starter, and leave the bowl in a warm place.</p>
    <table><tr><td>Rye flour</td><td>500 g</td></tr><tr><td>Water</td><td>420 g</td></tr></table>
    <ol><li>Knead for ten minutes.</li><li>Let the dough rest until it has doubled.</li></ol><p>Bake it dark; the crust keeps the bread fresh.</p></div>
    <div id="sidebar" class="widget"><h3>Popular posts</h3><ul><li><a href="/1">Ten soups</a></li><li><a href="/2">Cold brew</a></li></ul><p>Follow us for more.</p></div>
    <div id="comments" class="comments"><h3>2 comments</h3><div class="comment"><p>Worked on the first try, thank you for writing this down!</p></div>
    <div class="comment"><p>Mine turned out too wet, what did I do wrong with the water?</p></div><form class="reply"><textarea></textarea><p>Leave a reply</p></form></div></div>
    <div id="footer" class="footer"><p>Imprint and contact</p></div></body></html>""",
    """<html><body rest><main main><section><h1>Measuring rainfall</h1><p>A gauge should stand clear of trees and walls. Read it at the same hour every day.</p>
    <div class="advert sponsored" rest><p>Sponsored: weather stations from 40 euros.</p></div>
    <h2>Errors</h2><p>Wind carries drops past the funnel, so open ground reads low.</p><pre>mm = volume / area</pre>
    <figure><figcaption>A simple gauge on a post.</figcaption></figure></section></main>
    <aside class="related"><h4>Related</h4><p>How to read a barometer, and why it falls before storms.</p></aside>
    <section class="newsletter subscribe"><p>Get our letter every Friday.</p><form><input><button>Sign up</button></form></section>
    <footer class="site-footer"><ul><li><a href="/p">Privacy</a></li><li><a href="/t">Terms</a></li></ul></footer></body></html>""",
    """<html><body rest><div class="topbar alert"><p>Our shop is closed on Monday.</p></div><div class="breadcrumb"><a href="/">Home</a> / <a href="/g">Guides</a></div>
    <article class="entry" main><header rest><p>Posted by the editors in Guides</p></header><h1>Choosing a bicycle</h1>
    <div class="entry-content"><p>Frame size matters more than the number of gears.</p><p>Ride it before you buy it, uphill if you can.</p><div><p>Used bicycles should be checked for rust.</p></div>
    <dl><dt>Saddle</dt><dd>Level, and as high as your hip.</dd></dl></div>
    <div class="share social" rest><ul><li><a href="/s">Share</a></li><li><a href="/m">Mail</a></li></ul></div>
    <nav class="pagination" rest><a href="/prev">Previous</a><a href="/next">Next</a></nav>
    <footer rest><p>Filed under guides. Tagged bicycle, city.</p></footer>
    <section class="comments" id="responses" rest><h2>Reader comments</h2><article class="comment"><p>I would add that the brakes need a look as well.</p></article></section></article>
    <aside id="sidebar" class="ads promo"><p>Helmets at half price this week only.</p></aside></body></html>""",
    """<html><body rest><div class="page"><div class="masthead"><h2>City library</h2></div><div class="navigation menu"><ul><li><a href="/o">Opening hours</a></li></ul></div>
    <div class="article-body" main><h1>Reading room reopens</h1><p>After repairs to the roof the reading room is open again from nine to six.</p><p>The map collection stays closed until June.</p></div>
    <div class="disclaimer notice"><p>The library takes no liability for linked pages.</p></div><div class="popup modal banner"><p>Take part in our survey and win a book.</p></div>
    <form action="/ask"><p>Ask a librarian</p><fieldset><legend>Your question</legend></fieldset></form></div></body></html>""",
]
