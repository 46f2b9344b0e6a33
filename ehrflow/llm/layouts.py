"""Page layouts with known roles, on which the block labeller learns.

Words and sentences come from the pages to be labelled, those of each role
from blocks that clearly have it.  The layouts around them are drawn from the
names that web pages commonly give to their parts, so the labeller also knows
pages built unlike those at hand.
"""

from __future__ import annotations

import html
import random
import re

from ehrflow.llm.pageblocks import PageBlock

#: Common names of the element that holds the article.
MAIN = """<article> <main> <article>.post <div>#content <div>.content <div>.post-content <div>.entry-content <div>.article-body <div>.article
<section>.story <div>.story-body <div>.text <div>.main-content <div>#main <div>.body <div>.post <section>#article <div>.page-content""".split()
#: Parts around the article, by the kind of text they hold.
LINKS = """<nav> <nav> <ul>.menu <div>.nav <div>#menu <div>.navbar <div>.breadcrumbs <div>.related <div>.related-posts <aside> <aside>.sidebar <div>.sidebar
<div>#sidebar <div>.widget <div>.tags <div>.pagination <div>.share <div>.social-links <header> <header>.site-header <footer> <div>.footer-links""".split()
PROSE = """<div>.ad <div>.ad <div>.ads <div>.advert <div>.advertisement <div>.banner <div>.sponsored <div>.promo <aside>.promo <div>.cookie-notice
<div>#cookie-banner <div>.notice <div>.consent <div>.newsletter <div>.subscribe <div>.popup <div>.modal <header> <div>.header <div>#header <footer> <footer>
<div>.footer <div>#footer <div>.copyright <div>.legal <div>.disclaimer <aside> <div>.sidebar <form> <form>.search <form>.login <div>.alert <div>.author-bio""".split()
COMMENTS = """<div>.comments <section>#comments <section>.comments <div>.comment-list <ol>.commentlist <div>#disqus_thread <div>.replies <div>.discussion <div>.user-comments""".split()

#: What notices say that often stand in elements without a telling name.
NOTICES = """We use cookies to improve your experience. By using this site you accept our cookie policy.|This website uses cookies. Accept all cookies
Subscribe to our newsletter and never miss an update. Enter your email address|Sign up for our free newsletter|All rights reserved. Privacy policy. Terms of use.
Advertisement|Sponsored content|Please enable JavaScript to view this page|Share this article on social media|Follow us on Facebook and Twitter
Wir verwenden Cookies. Mit der Nutzung dieser Website stimmen Sie der Verwendung von Cookies zu.|Jetzt unseren Newsletter abonnieren|Anzeige|Alle Rechte vorbehalten. Impressum. Datenschutz
Ce site utilise des cookies pour améliorer votre expérience. Accepter les cookies|Abonnez-vous à notre newsletter|Publicité|Tous droits réservés. Mentions légales
Utilizamos cookies para mejorar su experiencia. Aceptar las cookies|Suscríbase a nuestro boletín|Publicidad|Todos los derechos reservados. Aviso legal""".replace("\n", "|").split("|")


def spec_names(specs: list[str]) -> set[str]:
    """The words by which elements like these are known: their names, or their tags without one."""
    parts = [spec[1:].partition(">") for spec in specs]
    return {word for tag, _, name in parts for word in (re.findall("[a-z]+", name) or [f"<{tag}>"])} - {"<div>", "<section>", "<ul>", "<ol>", "site", "list", "user", "post", "body", "text", "page", "author"}


ROLES = {"comments": spec_names(COMMENTS), "links": spec_names(LINKS), "prose": spec_names(PROSE), "main": spec_names(MAIN)}


def texts_by_role(blocks: list[PageBlock]) -> dict[str, list[str]]:
    """The texts of each role, told by the innermost element with a name for one; all texts where a role has none."""
    found: dict[str, list[str]] = {role: [] for role in ROLES}
    for block in blocks:
        role = next((role for names in reversed(block.path) for role, known in ROLES.items() if known.intersection(names)), None)
        if role:
            found[role].append(block.text)
    return {role: texts or [b.text for b in blocks] or ["text"] for role, texts in found.items()}


#: Class names that say how an element looks, not what it is.
LOOKS = "flex flex-col grid block w-full w-64 px-4 py-6 mt-2 mb-8 mx-auto text-sm text-lg font-bold bg-white border border-l rounded shadow-sm relative hidden row col-md-8 clearfix".split()


def element(spec: str, inner: str, looks: list[str] | None = None) -> str:
    tag, _, name = spec[1:].partition(">")
    classes = " ".join([*(looks or []), *([name[1:]] if name.startswith(".") else [])])
    named = (f' class="{classes}"' if classes else "") + (f' id="{name[1:]}"' if name.startswith("#") else "")
    return f"<{tag}{named}>{inner}</{tag}>"


def made_page(draw: random.Random, texts: dict[str, list[str]]) -> tuple[str, list[int]]:
    """A page in a random layout, and for each of its text blocks whether it belongs to the article."""
    labels: list[int] = []
    styled = draw.random() < 0.4

    def looks() -> list[str]:
        return draw.sample(LOOKS, draw.randint(1, 12)) if styled and draw.random() < 0.7 else []

    def words(most: int, role: str) -> str:
        # An article may say what other parts say; there, its place decides.
        source = texts[draw.choice(list(texts))] if role == "main" and draw.random() < 0.25 else texts[role]
        text = draw.choice(NOTICES if source is not texts[role] and draw.random() < 0.3 else source).split()
        start = draw.randrange(len(text))
        return html.escape(" ".join(text[start : start + draw.randint(1, most)]))

    def block(tag: str, most: int, role: str) -> str:
        labels.append(int(role == "main"))
        text = words(most, role)
        return f"<{tag}>{f'<a href=#>{text}</a>' if tag == 'li' and draw.random() < 0.8 else text}</{tag}>"

    def around(inside: bool = False) -> str:
        kind = draw.random()
        if kind < 0.4 and not inside:
            return element(draw.choice(LINKS), "<ul>" + "".join(block("li", 3, "links") for _ in range(draw.randint(2, 8))) + "</ul>", looks())
        if kind > 0.75 and not inside:
            labels.append(0)
            notice = " ".join(draw.sample(NOTICES, draw.randint(1, 3))).split()
            start = draw.randrange(max(1, len(notice) - 8))
            return element(draw.choice(["<p>", "<div>", "<section>"]), html.escape(" ".join(notice[start : start + draw.randint(8, 40)])), looks())
        tag = draw.choice(["p", "div", "span", "p"])
        return element(draw.choice(PROSE), "".join(block("p" if tag == "span" else tag, 25, "prose") for _ in range(draw.choice([1, 1, 1, 2, 3]))), looks())

    def comments() -> str:
        return element(draw.choice(COMMENTS), "".join(element("<div>.comment", block("p", 40, "comments")) for _ in range(draw.randint(1, 5))), looks())

    labels.append(0)
    head = f"<html><head><title>{words(12, 'main')}</title></head><body>"
    before = "".join(around() for _ in range(draw.randint(0, 3)))
    body = block("h1", 12, "main") if draw.random() < 0.8 else ""
    for _ in range(draw.choice([1, 2, 3, 5, 8, 12, 20])):
        chance = draw.random()
        tag = "p" if chance < 0.8 else draw.choice(["h2", "h3", "blockquote", "li", "td", "div", "pre"])
        body += block(tag, draw.choice([2, 10, 60, 150]), "main")
        if draw.random() < 0.06:
            body += around(inside=True)
    if draw.random() < 0.2:
        body += comments()
    body = element(draw.choice(MAIN), body, looks())
    after = (comments() if draw.random() < 0.3 else "") + "".join(around() for _ in range(draw.randint(0, 3)))
    wrapper, wraps = draw.choice(["<div>.container", "<div>.wrapper", "<div>#page", "<main>"]), draw.random()
    if wraps < 0.3:
        body = element(wrapper, body, looks())
    page = before + body + after
    return head + (element(wrapper, page, looks()) if wraps > 0.7 and wrapper != "<main>" else page) + "</body></html>", labels
