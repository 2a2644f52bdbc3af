"""Synthetic HTML pages with random layouts. Ground-truth main text is recorded during generation, not by heuristics."""

import random

WORDS = (
    "river mill otter water walk summer bridge council plan year school market road garden winter price train harbour "
    "the a of and to in that with for from was were has have will new old small early people work said found near"
).split()
COMMENTER_NAMES = "Sam Alex Kim Robin Jo Noor Toni Chris Lee Andrea".split()


class PageBuilder:
    """Build a random page in reading order, recording the article's text blocks in ``main``."""

    def __init__(self, seed: int):
        self.chance, self.main = random.Random(seed), []
        self.markup = self.pick("tags", "names", "names", "nothing")

    def pick(self, *options):
        return self.chance.choice(options)

    def maybe(self, probability: float, build_fragment) -> str:
        return build_fragment() if self.chance.random() < probability else ""

    def some(self, min_count: int, max_count: int, build_fragment) -> str:
        return "".join(
            build_fragment() for _ in range(self.chance.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.chance.choices(WORDS, k=self.chance.randint(min_words, max_words))
        ).capitalize()

    def prose(self, max_sentences: int = 4) -> str:
        return self.some(1, max_sentences, lambda: self.words(6, 22) + ". ").strip(
            self.pick(*" " * 7, ". ")
        )

    def box(self, content: str, tag: str = "div", *classes: str) -> str:
        """Wrap content in a semantic tag, a div with a descriptive class, or a div with an opaque class."""
        if self.markup == "tags" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        class_name = (
            self.pick(*classes)
            if classes and self.markup != "nothing"
            else f"x{self.chance.randrange(99)}"
        )
        return f'<div class="{class_name}">{content}</div>'

    def kept(
        self, tag: str, text: str, attributes: str = "", linked: bool = False
    ) -> str:
        self.main.append(text)
        return (
            f'<{tag}{attributes}>{f"<a href=/x>{text}</a>" if linked else text}</{tag}>'
        )

    def links(self, max_words: int = 2) -> str:
        return f"<ul>{self.some(2, 7, lambda: f'<li><a href=/x>{self.words(1, max_words)}</a>')}</ul>"

    def notice(self) -> str:
        return self.pick(
            f"We use cookies. {self.prose(3)}",
            f"This website uses cookies. {self.prose(2)}",
            f"Sign up for our newsletter. {self.prose(1)}",
            "Advertisement",
            "Share this story",
            f"Read more: <a href=/x>{self.words(4, 9)}</a>",
        )

    def rights(self) -> str:
        return self.pick(
            f"© 2021 {self.words(1, 3)}", f"{self.words(1, 3)}. All rights reserved."
        )

    def advert(self) -> str:
        text = self.pick(
            self.prose(2), self.prose(), f"<a href=/x>{self.words(3, 9)}</a>"
        )
        content = (
            text
            if self.markup == "nothing"
            else self.pick(text, f"<p>{text}</p>", f"<h4>Offer</h4><p>{text}</p>")
        )
        return self.box(
            content,
            self.pick("div", "div", "aside"),
            "ad",
            "ad-slot",
            "promo-inline",
            "banner",
            "sponsor",
        )

    def form(self) -> str:
        return f"<form>{self.maybe(0.4, lambda: f'<h3>{self.words(2, 4)}</h3>')}<p>{self.prose(2)}</p><input></form>"

    def inset(self) -> str:
        share_links = self.box(self.links(1), "div", "share", "social-icons")
        return self.pick(
            self.advert(),
            self.advert(),
            f"<p>{self.notice()}</p>",
            self.form(),
            share_links,
        )

    def sidebar(self) -> str:
        def build_widget() -> str:
            title = f"<h3>{self.words(1, 3)}</h3>"
            content = self.pick(self.links(8), f"<p>{self.prose()}</p>")
            return self.pick(title, title, f"<header>{title}</header>") + content

        return self.box(
            self.some(1, 3, build_widget),
            "aside",
            "sidebar",
            "right-rail",
            "side-column",
            "related",
        )

    def blurb(self) -> str:
        return self.box(self.some(1, 2, lambda: f"<p>{self.prose()}</p>"))

    def comments(self) -> str:
        author_tag = self.pick("b", "b", "p", "h4")
        tag = self.pick("div", "li", "article")
        has_metadata = self.pick(0, 1, 1)
        heading = self.pick(
            "",
            "",
            "3 comments",
            "Comments",
            "Comments",
            "Responses",
            "Comments (4)",
            "Discussion",
        )

        def build_comment() -> str:
            byline = self.pick(*COMMENTER_NAMES) + (
                self.pick(" says:", ", 2 days ago")
                if has_metadata or author_tag == "h4"
                else ""
            )
            reply_link = "<p><a href=#r>Reply</a></p>" if has_metadata else ""
            return f"<{tag}><{author_tag}>{byline}</{author_tag}>{self.some(1, 2, lambda: f'<p>{self.prose()}</p>')}{reply_link}</{tag}>"

        is_text_only = "omments" in heading and self.pick(0, 0, 1)
        posts = self.some(
            1, 6, (lambda: f"<p>{self.prose()}</p>") if is_text_only else build_comment
        )
        content = (heading and f"<h3>{heading}</h3>") + (
            f"<ol>{posts}</ol>" if tag == "li" and not is_text_only else posts
        )
        return self.pick(
            content,
            *[self.box(content, self.pick("div", "section"), "comments", "discussion")]
            * 3,
        )

    def paragraphs(self, max_count: int = 4, attributes: str = "") -> str:
        return self.some(1, max_count, lambda: self.kept("p", self.prose(), attributes))

    def section(self, heading: str) -> str:
        return self.kept("h2", heading) + self.paragraphs()

    def titled(self, tag: str) -> str:
        return f"<{tag}>{self.kept('h4', self.words(1, 4))}{self.paragraphs(2)}</{tag}>"

    def interview(self) -> str:
        speakers = self.chance.sample(COMMENTER_NAMES, 2)
        turns = [(speakers[0], "?"), (speakers[1], ".")] * self.chance.randint(1, 3)
        return "".join(
            f"<div>{self.kept('b', name)}{self.kept('p', self.words(5, 40) + punct)}</div>"
            for name, punct in turns
        )

    def table(self) -> str:
        def build_row() -> str:
            return "<tr>" + self.some(2, 2, lambda: self.kept("td", self.words(1, 2)))

        return f"<table>{self.some(2, 3, build_row)}</table>"

    def passage(self) -> str:
        ambiguous_heading = self.pick("Responses", "Comments", "Discussion")
        return self.pick(
            *[self.paragraphs] * 3,
            *[lambda: self.section(self.words(1, 6))] * 2,
            *[lambda: self.inset() + self.paragraphs()] * 3,
            lambda: self.kept("p", self.words(1, 5)),
            lambda: self.kept("p", self.words(2, 9), linked=True) + self.paragraphs(),
            lambda: self.kept("p", f"{self.words(3, 9)} use cookies. {self.prose()}"),
            lambda: self.kept("pre", self.words(2, 30)),
            lambda: f"<ul>{self.some(2, 5, lambda: self.kept('li', self.words(1, 12)))}</ul>",
            lambda: f"<blockquote>{self.paragraphs(2)}</blockquote>",
            lambda: f"<figure><img>{self.kept('figcaption', self.words(3, 12))}</figure>",
            lambda: self.some(2, 3, lambda: self.titled("section")),
            lambda: f"<ol>{self.some(2, 4, lambda: self.titled('li'))}</ol>",
            lambda: self.section(ambiguous_heading) + self.section(self.words(1, 4)),
            lambda: f'<div class="{self.pick("side-by-side", "social-history", "wide")}">{self.paragraphs()}</div>',
            lambda: self.paragraphs(
                2, f' class="{self.pick("search-tips", "legal-opinion", "drop-cap")}"'
            ),
            lambda: self.section("Discussion"),
            lambda: f"<div>{self.kept('b', self.words(1, 2))}{self.paragraphs(1)}</div>{self.paragraphs()}",
            lambda: self.kept("span", self.prose(8)) + "<p></p>",
            self.interview,
            self.table,
        )()

    def article(self, headline: str) -> str:
        is_tiny = self.chance.random() < 0.12
        header = self.maybe(
            0.5 if is_tiny else 0.97,
            lambda: self.kept(self.pick("h1", "h1", "h1", "h2"), headline),
        )
        header += (lead := self.maybe(0.3 * bool(header), lambda: self.paragraphs(1)))
        header = self.pick(
            header,
            header,
            f"<header>{header}</header>",
            self.box(header, "header", "entry-header"),
        )
        body = self.some(
            is_tiny,
            2 * is_tiny,
            lambda: self.kept("p", self.words(1, 5) + self.pick("", ".")),
        )
        body = body or self.maybe(0.15, self.inset) + self.paragraphs() + self.some(
            0, 4, self.passage
        )
        classes = (
            *["post-body", "entry-content", "text"] * 5,
            "legal-text",
            "story share-tools",
            "x" if lead else "legal",
        )
        body = self.pick(body, self.box(body, "div", *classes))
        after_body = self.maybe(0.3, self.inset) + self.maybe(
            0.2, lambda: f"<footer>{self.prose(1)}</footer>"
        )
        after_body += self.maybe(0.15, lambda: self.links(8)) + self.maybe(
            0.3, self.comments
        )
        return self.box(
            header + body + after_body, "article", "post", "content", "story"
        )

    def page(self) -> str:
        headline = self.words(4, 10)
        site = self.words(1, 2)
        if self.chance.random() < 0.08:
            return self.article(headline)
        if self.chance.random() < 0.06:
            return f"{self.links()}{self.kept('h1', headline)}{self.paragraphs()}<p>{self.rights()}</p>"
        site_header = self.pick(
            f"<h1><a href=/>{site}</a></h1>",
            f"<div>{site}</div><p>{self.words(4, 9)}</p>",
        )
        before = [
            self.maybe(
                0.6, lambda: self.box(site_header, "header", "site-header", "masthead")
            ),
            self.maybe(0.9, lambda: self.box(self.links(), "nav", "menu", "navbar")),
            self.maybe(
                0.3,
                lambda: self.box(
                    self.pick(self.notice(), self.prose(2)),
                    "div",
                    "cookie-note",
                    "notice",
                ),
            ),
            self.maybe(0.4, self.advert),
            self.maybe(0.15, self.sidebar),
            self.maybe(0.15, self.blurb),
        ]
        content = (
            self.article(headline)
            + self.maybe(0.3, self.comments)
            + self.maybe(0.4, self.sidebar)
        )
        content += self.maybe(0.2, self.blurb)
        content = self.pick(
            content, content, self.box(content, "main", "wrap has-sidebar", "main")
        )
        footer = self.pick(
            self.rights(), self.prose(2), f"<p>{self.prose(2)}</p>{self.links()}"
        )
        after = self.maybe(0.2, self.form) + self.maybe(
            0.9, lambda: self.box(footer, "footer", "footer", "site-foot")
        )
        title = self.pick(f"{headline} | {site}", headline, site)
        return f"<html><head><title>{title}</title></head><body>{''.join(before)}{content}{after}</body></html>"


def composed_page(seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its ground-truth main text."""
    builder = PageBuilder(seed)
    return builder.page(), " ".join(builder.main)
