"""Synthetic HTML pages with known main text, for training an extractor without labelled data.

Layouts vary to mimic real sites: sections are marked with semantic tags, with descriptive class
names, or not at all, and an article may be shorter than its comment thread.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Page section -> (candidate HTML tags, typical CSS class names).
_MARKUP_BY_SECTION = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "header": ("header", "header masthead topbar site-header"),
    "footer": ("footer", "footer site-footer legal bottom"),
    "sidebar": ("aside", "sidebar widget rail related-content"),
    "notice": ("div dialog", "cookie-notice consent alert banner"),
    "advert": ("div aside p", "ad ads advert sponsored promo"),
    "form": ("form", "search newsletter login signup"),
    "comments": ("section div", "comments comment-list discussion replies"),
    "comment": ("article div", "comment reply item post"),
    "title": ("header", "entry-header post-title heading article-header"),
    "extras": ("div footer aside", "share tags related post-meta byline"),
    "article": (
        "article article main",
        "content post entry-content story article-body",
    ),
    "wrapper": (
        "main div div",
        "page container wrapper main row content sidebar-layout",
    ),
}
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter",
    "Advertisement",
    "",
    "",
    "",
)
_LETTERS = "etaoinshrdlcumwfgypb"


class _SyntheticSite:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(("tags", "tags", "names", "names", "bare"))
        self.vocabulary = [self.word() for _ in range(150)]
        self.blocks: list[str] = []

    def word(self) -> str:
        return "".join(self.random.choices(_LETTERS, k=self.random.randint(2, 9)))

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(self.random.choices(self.vocabulary, k=count))

    def prose(self, min_words: int = 4, max_words: int = 90) -> str:
        return self.words(min_words, max_words) + self.maybe(0.85, ".")

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def several(self, min_count: int, max_count: int, build_html) -> str:
        return "".join(
            build_html() for _ in range(self.random.randint(min_count, max_count))
        )

    def part(self, section: str, inner_html: str, force_markup: bool = False) -> str:
        tag, css_class = (
            self.random.choice(options.split())
            for options in _MARKUP_BY_SECTION[section]
        )
        if self.style == "bare" and not force_markup:
            tag = "div"
            css_class = f"x{self.random.randrange(99)}"
        elif self.style != "tags" or (tag == "p" and "<p" in inner_html):
            tag = "div"
        elif tag not in ("div", "section", "p"):
            css_class = self.maybe(0.3, css_class)
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def links(self, max_words: int = 2) -> str:
        def build_link() -> str:
            return f'<a href="/">{self.words(1, max_words)}</a>'

        if self.random.random() < 0.3:
            return self.several(2, 7, lambda: build_link() + " | ")
        return f"<ul>{self.several(2, 8, lambda: f'<li>{build_link()}</li>')}</ul>"

    def loose(self, text: str) -> str:
        return self.random.choice((text, f"<p>{text}</p>"))

    def notice(self, section: str, force_markup: bool = False) -> str:
        text = f"{self.random.choice(_NOTICES)} {self.prose(3, 40)}"
        action = self.random.choice(
            ("", "", "<button>OK</button>", ' <a href="/">more</a>')
        )
        return self.part(section, self.loose(text) + action, force_markup)

    def form(self) -> str:
        fields = f"<label>{self.words(1, 3)}</label><input><button>Go</button>"
        return self.part(
            "form", self.maybe(0.5, f"<p>{self.prose(4, 25)}</p>") + fields
        )

    def sidebar(self, force_markup: bool = False) -> str:
        def build_widget() -> str:
            text = f"<p>{self.prose(8, 70)}</p>"
            teaser = (
                f'<article><h3><a href="/">{self.words(3, 8)}</a></h3>{text}</article>'
            )
            title = self.maybe(0.6, f"<h3>{self.words(1, 3)}</h3>")
            return title + self.random.choice(
                (self.links(7), self.links(3), text, teaser)
            )

        return self.part("sidebar", self.several(1, 3, build_widget), force_markup)

    def comments(self, force_markup: bool = False) -> str:
        author_template = self.random.choice(
            ("<b>{}</b> says:", '<a href="/">{}</a>', "<div>{}</div>", "")
        )

        def build_comment() -> str:
            body = self.several(1, 2, lambda: f"<p>{self.prose(4, 150)}</p>")
            return self.part("comment", author_template.format(self.words(1, 2)) + body)

        title = self.maybe(
            0.6, f"<h3>{self.random.choice(('Comments', self.words(1, 2)))}</h3>"
        )
        thread = (
            title + self.several(1, 6, build_comment) + self.maybe(0.3, self.form())
        )
        return self.part("comments", thread, force_markup)

    def content(self, tag: str, text: str) -> str:
        """Record and render a main-text block, numbered so it differs from matching boilerplate."""
        self.blocks.append(f"{len(self.blocks)}{text}")
        first, *rest = self.blocks[-1].split(" ", 1)
        first_html = self.random.choice(
            (first, first, first, f'<a href="/">{first}</a>')
        )
        return f"<{tag}>{' '.join([first_html, *rest])}</{tag}>"

    def passage(self, tag: str) -> str:
        draw = self.random.random()
        if draw < 0.07:
            return self.content("h2", self.words(1, 8)) + self.content(
                tag, self.prose()
            )
        if draw < 0.12:
            return f"<ul>{self.several(2, 5, lambda: self.content('li', self.words(2, 20)))}</ul>"
        if draw < 0.15:
            rows = (
                self.several(3, 3, lambda: self.content("td", self.words(2, 5)))
                for _ in "ab"
            )
            return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
        if draw < 0.19:
            return f"<blockquote>{self.content('p', self.prose())}</blockquote>"
        if draw < 0.23:
            return self.notice(self.random.choice(("advert", "advert", "notice")), True)
        if draw < 0.25:
            return self.random.choice((self.sidebar(True), self.form()))
        return self.content(tag, self.prose(1, 200))

    def article(self) -> str:
        title = (
            self.content("h1", self.prose(1, 12)) if self.random.random() < 0.85 else ""
        )
        title += self.maybe(0.2, self.part("extras", self.words(2, 6), True))
        title = self.maybe(0.3, self.part("title", title)) or title
        tag = self.random.choice(("p", "p", "p", "p", "div"))

        def build_section() -> str:
            max_passages = self.random.choice((0, 2, 6, 14))
            opening = self.content(tag, self.prose(1, 200))
            return opening + self.several(
                max_passages // 2, max_passages, lambda: self.passage(tag)
            )

        def build_titled_section() -> str:
            return f"<section>{self.content('h2', self.words(1, 6))}{build_section()}</section>"

        def build_wrapped_paragraph() -> str:
            return f"<div>{self.content('p', self.prose(1, 200))}</div>"

        layout_draw = self.random.random()
        if layout_draw < 0.12:
            body = title + self.several(2, 3, build_titled_section)
        elif layout_draw < 0.24:
            advert = self.maybe(0.7, self.notice("advert", True))
            body = f"<div>{title}{build_section()}</div>{advert}<div>{build_section()}</div>"
        elif layout_draw < 0.3:
            body = title + self.several(2, 9, build_wrapped_paragraph)
        else:
            body = title + (
                f"<div>{build_section()}</div>"
                if layout_draw < 0.5
                else build_section()
            )
        extras = self.maybe(0.25, self.part("extras", self.links()))
        return self.part(
            "article", body + extras + self.maybe(0.15, self.comments(True))
        )

    def page(self) -> str:
        maybe, part = self.maybe, self.part
        brand_template = self.random.choice(
            ("<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>")
        )
        brand = brand_template.format(self.words(1, 3)) + maybe(
            0.4, f"<p>{self.words(3, 12)}</p>"
        )
        header = maybe(
            0.6,
            part("header", brand + maybe(0.5, self.links()) + maybe(0.2, self.form())),
        )
        header += maybe(0.8, part("menu", self.links())) + maybe(
            0.4, self.notice("advert")
        )
        main = (
            self.article()
            + maybe(0.2, self.notice("advert"))
            + maybe(0.45, self.comments())
        )
        main = maybe(0.4, part("wrapper", main)) or main
        columns = (maybe(0.2, self.sidebar()), main, maybe(0.4, self.sidebar()))
        main = maybe(0.4, part("wrapper", "".join(columns))) or "".join(columns)
        footer = self.loose(maybe(0.7, "&copy; ") + self.prose(2, 40)) + maybe(
            0.4, self.links()
        )
        body = (
            header + main + maybe(0.2, self.form()) + maybe(0.9, part("footer", footer))
        )
        body = (
            maybe(0.2, self.notice("notice"))
            + body
            + maybe(0.15, self.notice("notice"))
        )
        return (
            maybe(0.03, f"<form>{body}</form>")
            or maybe(0.3, f"<div>{body}</div>")
            or body
        )

    def table_page(self) -> str:
        """Generate a legacy page with a table-based layout."""
        text = self.content(self.random.choice(("h1", "h2")), self.words(1, 9))
        text += self.several(1, 8, lambda: self.content("p", self.prose(2, 150)))
        advert_cell = self.maybe(0.5, f"<td>{self.notice('advert')}</td>")
        rows = (
            self.maybe(0.6, f"<td>{self.words(1, 6)}</td>"),
            f"<td>{self.links()}</td><td>{text}</td>{advert_cell}",
            self.maybe(
                0.8, f"<td>{self.maybe(0.7, '&copy; ')}{self.prose(2, 20)}</td>"
            ),
        )
        return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows if row)}</table>"

    def plain_page(self) -> str:
        """Generate a few paragraphs with minimal markup and an optional menu and footer."""
        self.style = self.random.choice(("tags", "names"))
        title = (
            self.content("h1", self.words(1, 9)) if self.random.random() < 0.5 else ""
        )
        text = title + self.several(1, 4, lambda: self.content("p", self.prose(1, 120)))
        if len(self.blocks) == 1 and self.random.random() < 0.5:
            text = self.blocks[0]
        text = self.maybe(0.3, self.part("article", text)) or text
        menu = self.part("menu", self.links())
        footer = self.part("footer", self.prose(2, 20))
        return self.maybe(0.4, menu) + text + self.maybe(0.4, footer)

    def empty_page(self) -> str:
        """Generate a page that contains only boilerplate."""
        self.style = self.random.choice(("tags", "names"))
        sections = [
            self.part("menu", self.links()),
            self.part("footer", self.prose(2, 30)),
        ]
        sections += [
            self.notice("advert"),
            self.notice("notice"),
            self.form(),
            self.sidebar(),
        ]
        return "".join(self.random.sample(sections, self.random.randint(1, 4)))


def example_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the synthetic page for ``seed``."""
    site = _SyntheticSite(seed)
    layouts = (site.page, site.plain_page, site.table_page, site.empty_page)
    [build_body] = site.random.choices(layouts, (16, 3, 2, 1))
    return f"<html><body>{build_body()}</body></html>", "\n\n".join(site.blocks)


def generate_labelled_pages(spark: SparkSession, count: int = 1000) -> DataFrame:
    """Generate ``count`` synthetic pages with columns ``html`` and ``main_text``."""
    pages, texts = zip(*map(example_page, range(count)))
    return spark.createDataFrame(pa.table({"html": pages, "main_text": texts}))
