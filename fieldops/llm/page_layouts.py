"""Page layouts with known main text, to learn from.

Raw pages carry no marks of what is main text.  These layouts do: elements that
hold none of it have the attribute ``data-aside``.  They combine the ways in which
sites wrap articles and what they put around and into them.
"""

from __future__ import annotations

import random

MARK = "data-aside"

SYLLABLES = "ka lo mi ten sur ver ald ise por ani que sto rem ul dri na os et"

# Wrappers of main text: tag and attributes.
MAIN = ["article", "main", "article class=post", "div class=content", "div id=content", "div class=article-body",
        "div class=entry-content", "div class=story", "div id=main", "section class=post", "div", "div class=text",
        "div itemprop=articleBody", "section", "td", "div class=page-content", "div role=main"]

# Wrappers of main text together with what surrounds it, up to all of the page.
OUTER = ["div class=wrapper", "div id=page", "div class=container", "div", "section", "div class=row", "div class=layout",
         "div class=site", "div id=wrapper"]

# What surrounds main text or is set into it: tag, attributes and kind of inside.
BOILERPLATE = {
    "links": ["nav", "nav class=menu", "div class=nav", "div id=navigation", "ul class=menu", "div class=breadcrumb",
              "div class=related", "aside class=related-posts", "div class=share", "ul class=social", "div class=tags",
              "div class=pagination", "div role=navigation", "div id=toc", "div"],
    "short": ["header", "header class=site-header", "div id=header", "div class=banner", "div class=topbar", "footer",
              "footer class=site-footer", "div id=footer", "div class=copyright", "div class=legal", "div role=contentinfo",
              "div class=byline-widget", "div role=banner"],
    "site": ["header", "header class=site-header", "header class=site-header", "header id=masthead", "div id=header", "div class=header",
             "div class=site-header", "header role=banner"],
    "words": ["aside", "aside class=sidebar", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=ad",
              "div class=ads", "div class=advert", "div class=advertisement", "div id=ad-slot", "div class=sponsored",
              "div class=promo", "div class=notice", "div class=cookie-notice", "div id=cookie-banner", "div class=popup",
              "div class=modal", "div class=newsletter", "div class=alert", "p class=ad", "section class=promo",
              "div role=alert", "div class=consent", "div class=disclaimer", "div role=complementary"],
    "comments": ["div class=comments", "section id=comments", "ol class=comment-list", "div id=disqus", "div class=replies",
                 "section class=comments", "div class=comment", "div class=discussion", "div class=responses", "ul class=comments"],
    "form": ["form", "div class=search", "form class=subscribe", "div class=login", "form id=search-form", "div class=contact-form"],
}


class Layouts:
    """Draws pages; the same seed gives the same pages."""

    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        syllables = SYLLABLES.split()
        words = ["".join(self.rng.choices(syllables, k=self.rng.choice((1, 1, 2, 3)))) for _ in range(self.rng.randint(low, high))]
        for i in range(0, len(words), self.rng.randint(6, 14)):
            words[i] = words[i].capitalize()
            words[i - 1] += self.rng.choice((".", ".", ","))
        return " ".join(words)

    def element(self, spec: str, inside: str, aside: bool = False) -> str:
        tag, *attributes = spec.split(" ")
        named = "".join(' {}="{}"'.format(*a.split("=")) for a in attributes)
        return f"<{tag}{named}{f' {MARK}' if aside else ''}>{inside}</{tag}>"

    def boilerplate(self, kind: str) -> str:
        pick, rng = self.rng.choice, self.rng
        link = lambda: f'<a href="/{rng.randint(1, 99)}">{self.words(1, 4)}</a>'
        inside = {
            "links": lambda: "".join(f"<li>{link()}</li>" if rng.random() < 0.7 else link() for _ in range(rng.randint(2, 12))),
            "short": lambda: self.words(2, 14) + (link() if rng.random() < 0.5 else ""),
            "site": lambda: self.element(pick(("h1", "h2", "p", "div", "a")), pick((self.words(1, 4), link()))) + pick(
                ("", "", f"<p>{self.words(2, 8)}</p>", f"<nav>{link()}{link()}{link()}</nav>")),
            "words": lambda: pick((self.words(4, 40), f"<p>{self.words(4, 60)}</p>", f"<h3>{self.words(1, 4)}</h3><p>{self.words(5, 40)}</p>{link()}")),
            "comments": lambda: "".join(self.element(pick(("div", "li", "p", "article", "div class=comment")), f"<p>{self.words(3, 60)}</p>")
                                        for _ in range(rng.randint(1, 6))),
            "form": lambda: f"<label>{self.words(1, 3)}</label><input type=text><button>{self.words(1, 2)}</button>",
        }[kind]()
        return self.element(pick(BOILERPLATE[kind]), inside, aside=True)

    def main_text(self) -> str:
        rng, parts = self.rng, []
        if rng.random() < 0.8:
            title = f"<h1>{self.words(3, 12)}</h1>"
            parts.append(f"<header>{title}</header>" if rng.random() < 0.15 else title)
        for _ in range(rng.choice((1, 2, 3, 5, 8, 12))):
            draw = rng.random()
            if draw < 0.7:
                link = f' <a href="/x">{self.words(1, 3)}</a> {self.words(1, 9)}' if rng.random() < 0.25 else ""
                parts.append(self.element(rng.choice(("p", "p", "p", "div")), self.words(1, 120) + link))
            elif draw < 0.8:
                parts.append(f"<h2>{self.words(1, 7)}</h2>")
            elif draw < 0.88:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif draw < 0.92:
                parts.append(f"<blockquote><p>{self.words(5, 50)}</p></blockquote>")
            elif draw < 0.95:
                cells = "".join(f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr>" for _ in range(rng.randint(2, 5)))
                parts.append(f"<table>{cells}</table>")
            else:
                parts.append(f"<figure><img src=x><figcaption>{self.words(2, 14)}</figcaption></figure>")
            if rng.random() < 0.08:
                parts.append(self.boilerplate(rng.choice(("links", "words", "words", "form"))))
        return "".join(parts)

    def page(self) -> str:
        rng = self.rng
        around = lambda kinds, most: [self.boilerplate(rng.choice(kinds)) for _ in range(rng.randint(0, most))]
        main = self.element(rng.choice(MAIN), self.main_text())
        if rng.random() < 0.4:
            main = self.element(rng.choice([*OUTER, "main"]), "".join([*around(("links", "words"), 2), main, *around(("words", "links", "comments"), 2)]))
        if rng.random() < 0.05:
            main = self.main_text()
        body = "".join([*around(("links", "short", "words", "form"), 4), main, *around(("comments", "words", "links", "short"), 4)])
        if rng.random() < 0.5:
            body = self.boilerplate("site") + body
        if rng.random() < 0.4:
            body = self.element(rng.choice(OUTER), body)
        return f"<html><body>{body}</body></html>"
