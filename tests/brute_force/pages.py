"""Reference page extraction using a full element tree built with the standard library's HTML parser."""

from html.parser import HTMLParser

VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Node:
    def __init__(self, tag, attributes, ancestors):
        self.tag = tag
        self.attributes = attributes
        self.ancestors = ancestors
        self.texts = []

    def has(self, css_class):
        return css_class in self.attributes.get("class", "").split()


class HtmlTreeParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.nodes, self.open = [], []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.nodes.append(
            Node(tag, {name: value or "" for name, value in attrs}, list(self.open))
        )
        if tag not in VOID_TAGS:
            self.open.append(self.nodes[-1])

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if not self.open or self.open[-1].tag not in ("script", "style"):
            for node in self.open:
                node.texts.append(data.strip())


def extract_onclick_handlers(page):
    clickable_nodes = [
        node for node in HtmlTreeParser(page).nodes if "onclick" in node.attributes
    ]
    rows = [node for node in clickable_nodes if node.tag == "div" and node.has("row")]
    primary_rows = [
        node
        for node in rows
        if any(
            ancestor.tag == "section" and ancestor.has("table-body")
            for ancestor in node.ancestors
        )
    ]
    fallback_rows = [
        node
        for node in clickable_nodes
        if node in rows or node.tag == "tr" or node.has("item")
    ]
    return [node.attributes["onclick"] for node in primary_rows or fallback_rows]


def extract_title_candidates(page):
    nodes = HtmlTreeParser(page).nodes
    selectors = [
        lambda node: node.tag == "h1" and node.has("title"),
        lambda node: node.tag == "h2"
        and any(ancestor.has("info-box") for ancestor in node.ancestors),
        lambda node: node.attributes.get("id") == "main-title",
    ]
    texts = [
        next(("".join(node.texts) for node in nodes if selector(node)), None)
        for selector in selectors
    ]
    meta_nodes = [
        node
        for node in nodes
        if node.tag == "meta" and node.attributes.get("property") == "og:title"
    ]
    return (*texts, meta_nodes[0].attributes.get("content") if meta_nodes else None)


def resolve_title_with_source(page):
    heading, *fallbacks = extract_title_candidates(page)
    candidates = zip(
        ("h1_text", "h2_text", "id_text", "og_title"), (heading or None, *fallbacks)
    )
    return next(
        (candidate for candidate in candidates if candidate[1] not in (None, "N/A")),
        ("none", "N/A"),
    )


def title(page):
    return "N/A" if page is None else resolve_title_with_source(page)[1]


def anchors(page):
    return [
        node.attributes["href"]
        for node in HtmlTreeParser(page).nodes
        if node.tag == "a" and "href" in node.attributes
    ]
