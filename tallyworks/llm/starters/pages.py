"""Synthetic web pages labelled with their main text."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.frames import literal_rows
from tallyworks.llm.html_tree import ATTRIBUTE_KINDS
from tallyworks.llm.starters.prose import generate_sentence, word


class _PageBuilder:
    """Builds one page, with sections identified by semantic tags, by attributes, or not at all."""

    def __init__(self, rng: Random):
        self.rng, self.blocks = rng, []
        self.style = rng.choice(["tags", "attributes", "bare"])
        self.clutter = rng.choice([0, 0.4, 1, 1, 1])
        # Without semantic markup, an article can only be identified as the longest prose on the page.
        self.longest = rng.choice(
            [50, 90] if self.style == "bare" and self.clutter else [3, 15, 40, 90]
        )

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.rng.random() < probability else ""

    def around(self, probability: float, markup: str) -> str:
        return self.maybe(probability * self.clutter, markup)

    def box(self, inner_html: str, kind: str = "", tag: str = "") -> str:
        rng = self.rng
        if tag and self.style == "tags" and rng.random() < 0.7:
            return f"<{tag}>{inner_html}</{tag}>"
        css_class = (
            rng.choice(ATTRIBUTE_KINDS[kind].split())
            if kind and self.style != "bare"
            else f"c{rng.randrange(99)}"
        )
        if kind and self.style != "bare" and rng.random() < 0.15:
            css_class = f"{rng.choice(['main', 'post', 'site', 'page'])}-{css_class}"
        tag = tag if tag and self.style == "tags" else "div"
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def links(self, max_words: int) -> str:
        rng = self.rng
        links = [
            f'<a href="/{word(rng)}">{generate_sentence(rng, 1, max_words)}</a>'
            for _ in range(rng.randint(1, 6))
        ]
        list_items = "".join(f"<li>{link}</li>" for link in links)
        return rng.choice([f"<ul>{list_items}</ul>", " | ".join(links)])

    def remark(self, max_words: int) -> str:
        text = generate_sentence(self.rng, 2, max_words) + self.maybe(
            0.3, f' <a href="/">{word(self.rng)}</a>'
        )
        return self.rng.choice([text, f"<p>{text}</p>"])

    def caption(self) -> str:
        return self.maybe(0.6, f"<h3>{generate_sentence(self.rng, 2, 3)}</h3>")

    def insert(self) -> str:
        """Generate a boilerplate element that can appear anywhere, including inside the article."""
        kind = self.rng.choice(
            ["form", "links"]
            + ["advert", "advert", "notice", "prompt"] * (self.style != "bare")
        )
        if kind == "form":
            return f"<form>{self.remark(20)}<label>{word(self.rng)}</label><input><button>Send</button></form>"
        if kind == "links":
            return self.box(self.caption() + self.links(8), "side", "aside")
        return self.box(self.remark(self.rng.choice([12, 50])), kind)

    def inserts(self, probability: float) -> str:
        return self.insert() if self.rng.random() < probability * self.clutter else ""

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.maybe(
                0.7, self.box(f'<a href="/user">{word(self.rng)}</a> 12 May')
            )
            body = self.remark(self.rng.choice([15, 70]))
            body = self.rng.choice([body, self.box(body, "content")])
            return self.box(
                author + body,
                self.rng.choice(["comment", ""]),
                self.rng.choice(["article", "", ""]),
            )

        return self.box(
            self.caption()
            + "".join(build_comment() for _ in range(self.rng.randint(1, 4))),
            "comment",
        )

    def kept(self, tag: str, max_words: int) -> str:
        """Generate a main-content block and record its text as expected output."""
        words = generate_sentence(self.rng, 1, max_words).split()
        self.blocks.append(" ".join(words))
        if len(words) > 3 and self.rng.random() < 0.3:
            words[1:3] = [f'<a href="/more">{words[1]} {words[2]}</a>']
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"<hr>{' '.join(words)}<hr>"
        )

    def passage(self, paragraph_tag: str) -> str:
        rng = self.rng
        match rng.choice(
            ["list", "table", "quotation", "heading", "heading", *["paragraph"] * 14]
        ):
            case "list":
                return f"<ul>{''.join(self.kept('li', 12) for _ in range(rng.randint(2, 4)))}</ul>"
            case "table":
                rows = [
                    f"<tr>{self.kept('td', 3)}{self.kept('td', 3)}</tr>"
                    for _ in range(2)
                ]
                return f"<table>{''.join(rows)}</table>"
            case "quotation":
                return self.kept(rng.choice(["blockquote", "pre", "figcaption"]), 25)
            case "heading":
                return self.kept(rng.choice(["h2", "h3"]), 6) + self.kept(
                    paragraph_tag, self.longest
                )
        return self.kept(paragraph_tag, self.longest)

    def article(self) -> str:
        rng = self.rng
        title = (
            self.kept(rng.choice(["h1", "h1", "h1", "h2"]), 10)
            if rng.random() < 0.8
            else ""
        )
        title += self.maybe(
            0.2 * (self.style != "bare"), self.box(self.remark(5), "prompt")
        )
        if self.style != "bare" and rng.random() < 0.25:
            title = self.box(title, "edge", "header")
        paragraph_tag = rng.choice(["p"] * 6 + ["div", ""])
        has_sections = rng.random() < 0.15
        n_passages = rng.choice([1, 1, 2, 4, 7, 12] * 6 + [60]) + 2 * (
            self.style == "bare" and self.clutter > 0
        )
        passages = [self.passage(paragraph_tag) for _ in range(n_passages)]
        body = "".join(
            (self.box(passage) if has_sections else passage) + self.inserts(0.1)
            for passage in passages
        )
        body = rng.choice([body, body, self.box(body, "content")])
        body += self.around(
            0.2, self.box(self.links(2), "menu", "footer")
        ) + self.around(0.1, self.comments())
        wrapped = self.box(
            title + body,
            rng.choice(["content"] * 4 + [""]),
            rng.choice(["article"] * 4 + [""]),
        )
        return wrapped if rng.random() < 0.5 + 0.4 * self.clutter else title + body

    def markup(self) -> str:
        rng = self.rng
        menu = self.box(self.links(2), "menu", "nav")
        brand = rng.choice(
            ["<h1>{}</h1>", "<div>{}</div>", '<a href="/">{}</a>']
        ).format(generate_sentence(rng, 2, 3))
        header = self.box(
            brand + self.maybe(0.3, self.remark(12)) + self.maybe(0.5, menu),
            "edge",
            "header",
        )
        widget = (
            self.caption()
            + self.maybe(0.5, self.remark(60))
            + self.maybe(0.8, self.links(7))
        )
        sidebar = self.around(0.5, self.box(widget, "side", "aside"))
        article = self.article() if rng.random() < 0.85 else ""
        middle = article + self.around(0.35, self.comments()) + self.inserts(0.2)
        middle = rng.choice([middle, self.box(middle, "content", "main")])
        columns = rng.sample([middle, sidebar], 2)
        table = f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"
        middle = rng.choice(
            [
                table,
                *[
                    "".join(columns),
                    self.box("".join(columns), rng.choice(["", "content"])),
                ]
                * 4,
            ]
        )
        footer = self.box(
            self.remark(rng.choice([10, 50])) + self.maybe(0.4, self.links(2)),
            "edge",
            "footer",
        )
        top = (
            self.inserts(0.2)
            + self.around(0.6, header)
            + self.around(0.7, menu)
            + self.inserts(0.5)
        )
        page = top + middle + self.around(0.9, footer) + self.inserts(0.2)
        wrappers = (
            ["{}"] * 12
            + ["<div>{}</div>"] * 6
            + ['<div class="has-sidebar">{}</div>', "<form>{}</form>"]
        )
        return self.maybe(0.9, "<html><body>") + rng.choice(wrappers).format(page)


def labelled_pages(spark: SparkSession, count: int = 1200, seed: int = 0) -> DataFrame:
    """Generate articles of varying length with menus, headers, footers, sidebars, notices, ads, forms and comments."""
    rng = Random(seed)
    pages = [_PageBuilder(rng) for _ in range(count)]
    return literal_rows(
        spark,
        "html STRING, text STRING",
        ((page.markup(), "\n".join(page.blocks)) for page in pages),
    )
