"""Labelled web pages to train the main-text model on.

Pages are put together from parts whose role is known: containers that hold
main text, and elements around and inside them that do not.  Both hold the same
kinds of blocks and the same sentences, so that a model learns from the
structure and its names rather than from the wording.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

#: Elements that hold a page's main text.
MAIN = [
    "article", "article", "article", 'article class="post"', 'article class="entry"', "main", "section", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="entry-content"',
    'div class="article-body"', 'div class="story text"', 'div id="main"', 'div role="main"', 'div class="post-content"', "div", "", "", "", ""]
#: Elements that never do.
REST = """header nav footer aside form header nav footer aside form""".split()
#: Words in the class or id of elements that hold no main text.
REST_NAMES = """header masthead topbar toolbar logo nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar side widget
    aside footer copyright imprint legal disclaimer ad ads advert advertisement adverts banner promo promotion sponsor sponsored notice notices
    cookie cookies consent gdpr privacy alert warning popup modal overlay newsletter subscribe signup login register search form contact share
    sharing social follow related recommended recommendations popular trending comments comment commentlist reader reply replies respond responses
    discussion feedback reviews rating tags byline""".split()
SENTENCES = [
    "Yes.", "Read it here.", "The ferry leaves at dawn.", "We use the settings of your last visit.", "All of it was repaired, and the room is open again from nine to six.",
    "After ten years the old line returns, with two sailings a day until spring, and tickets are sold at the pier.",
    "Wind carries drops past the funnel, so open ground reads low. Trees and walls do harm as well, and the hour of reading matters more than most people think.",
    "Thank you for writing this down, it worked on the first try!", "Half price this week only, for members and their friends."]


def _blocks(random: Random, n: int) -> str:
    text = lambda: random.choice(SENTENCES)
    kinds = [
        lambda: f"<p>{text()}</p>", lambda: f"<p>{text()} {text()}</p>", lambda: f"<p>{text()}</p>", lambda: f"<p>{text()} <a>{text()}</a></p>",
        lambda: f"<ul><li>{text()}</li><li>{text()}</li></ul>", lambda: f"<ul>{''.join(f'<li>{text()}</li>' for _ in range(4))}</ul>",
        lambda: f"<div>{text()}</div>", lambda: f"<div><p>{text()}</p></div>", lambda: f"<h{random.randint(2, 4)}>{text()}</h2>"]
    return "".join(random.choice(kinds)() for _ in range(n))


def _rest(random: Random) -> str:
    name = random.choice(REST_NAMES)
    tag = random.choice([*REST, *["div"] * 20, "section", "section", "ul"])
    named = random.choice(["", f' class="{name}"']) if tag in REST else random.choice([f' class="{name}"', f' id="{name}"', f' class="{name} box" id="{name}"'])
    links = "".join(f"<li><a>{random.choice(SENTENCES[:3])}</a></li>" for _ in range(random.randint(2, 6)))
    title = f"<h{random.randint(1, 3)}>{random.choice(SENTENCES[:3])}</h1>"
    entry = "".join(f'<article class="{name}">{_blocks(random, 1)}</article>' for _ in range(random.randint(1, 2)))
    table = f"<table><tr><td>{random.choice(SENTENCES)}</td></tr></table>"
    inner = random.choice([f"<ul>{links}</ul>", f"<ul>{links}</ul>", _blocks(random, 1), _blocks(random, 2), _blocks(random, 4), random.choice(SENTENCES), title, title + _blocks(random, 2), entry, table])
    return f"<{tag}{named} rest>{inner}</{tag}>"


def _main(random: Random) -> str:
    extra = ["<blockquote><p>We waited for this.</p></blockquote>", "<table><tr><td>Flour</td><td>500 g</td></tr></table>", "<pre>mm = volume / area</pre>",
             "<figure><figcaption>A gauge on a post.</figcaption></figure>", "<ol><li>Knead.</li><li>Rest.</li></ol>", "<dl><dt>Saddle</dt><dd>Level.</dd></dl>",
             f"<ul>{''.join(f'<li><a>{random.choice(SENTENCES[:5])}</a></li>' for _ in range(random.randint(2, 4)))}</ul>"]
    parts = [_blocks(random, random.randint(1, 5)), *random.sample(extra, random.randint(0, 2)), *(_rest(random) for _ in range(random.choice([0, 0, 1, 2, 4, 8, 12])))]
    random.shuffle(parts)
    title = f"<h1>{random.choice(SENTENCES)}</h1>" if random.random() < 0.6 else ""
    return title + "".join(parts)


def labelled_pages(n: int = 600, seed: int = 1) -> Iterator[str]:
    """``n`` pages.  Elements marked ``main`` hold main text, elements marked
    ``rest`` do not, and others are like the element around them."""
    random = Random(seed)
    for _ in range(n):
        container = random.choice(MAIN)
        before, after = ("".join(_rest(random) for _ in range(random.randint(0, 4))) for _ in range(2))
        if not container and random.random() < 0.5:
            before = after = ""
        if container:
            middle, body = f"<{container} main>{_main(random)}</{container.split()[0]}>", "rest"
            if random.random() < 0.3:
                before, after = f"<div>{before}", f"{after}</div>"
        else:
            middle, body = random.choice([_main(random), _main(random), random.choice(SENTENCES)]), "main"
        yield f"<html><body {body}>{before}{middle}{after}</body></html>"
