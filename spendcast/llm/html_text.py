"""Main text of web pages: boosted trees over DOM nodes, decoded along the hierarchy."""

from __future__ import annotations

import math
import random
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that run on within a line of text, that never hold content, and whose content is no page text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr input link meta param source track".split())
SILENT = set("script style head title noscript template textarea select button svg iframe object canvas".split())
# What a head can hold; anything else ends it, as its end tag may be left out.
HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that hold running text.
PROSE = set("text p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
# Words in tag names, classes, ids and roles that speak for and against main text.
MAIN_WORDS = set("article main content post entry story body text prose".split())
SIDE_WORDS = set("ad ads advert advertisement aside banner breadcrumb comment comments complementary consent cookie "
                 "disclaimer footer form header login menu nav navbar navigation newsletter notice pagination "
                 "popup promo related reply search share sidebar social sponsored subscribe toolbar widget".split())
MAIN_NAMES, SIDE_NAMES = sorted(MAIN_WORDS), sorted(SIDE_WORDS)
TAGS = set("article main nav aside footer header form".split())


class Page(HTMLParser):
    """Block elements of a page, each parent before its children, and the blocks of text in document order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.hints, self.links = ["page"], [-1], [0], [set()], [0]
        self.blocks: list[tuple[int, str]] = []
        self.block_links: list[int] = []
        self.stack, self.run, self.run_links, self.in_link, self.silent = [0], [], 0, False, []
        self.feed(html)
        self.close()
        self.end_block()
        self.part_loose_text()

    def add(self, tag: str, parent: int, depth: int, hints: set[str]) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(depth)
        self.hints.append(hints)
        self.links.append(0)
        return len(self.tags) - 1

    def end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.blocks.append((self.stack[-1], text))
            self.block_links.append(self.run_links)
        self.run, self.run_links = [], 0

    def part_loose_text(self) -> None:
        """Make text that stands directly in the page or beside other elements an element of its own."""
        holders = {0, *self.parents}
        for at, (node, text) in enumerate(self.blocks):
            if node in holders or self.tags[node] in ("html", "body"):
                node = self.add("text", node, self.depths[node] + 1, set())
                self.blocks[at] = node, text
            self.links[node] += self.block_links[at]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent[:1] == ["head"] and (tag == "body" or self.silent == ["head"] and tag not in HEAD):
            self.silent = []
        if tag in SILENT:
            self.silent.append(tag)
        if self.silent or tag in VOID:
            return
        if tag in INLINE:
            self.in_link = tag == "a" or self.in_link
            self.run += [" "] if tag == "br" else []
            return
        self.end_block()
        open_tag = self.tags[self.stack[-1]]
        if open_tag == "p" or (open_tag == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option")):
            self.stack.pop()
        words = " ".join([tag, *(value or "" for name, value in attrs if name in ("class", "id", "role"))])
        hints = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", words).lower()))
        self.stack.append(self.add(tag, self.stack[-1], len(self.stack), hints))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
            return
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self.end_block()
        for at in range(len(self.stack) - 1, 0, -1):
            if self.tags[self.stack[at]] == tag:
                del self.stack[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.run.append(data)
            self.run_links += len(data) * self.in_link

    def features(self) -> np.ndarray:
        """Per element: depth, text and links of its subtree, the same of its parent, running text beside it, hint words.

        Of the hint words at and above an element, the nearest count, and how little of the page's text an element
        named like a side part holds: a wrapper with such a name holds most of it.
        """
        count = len(self.tags)
        parent = np.array(self.parents)
        chars, links, nodes, commas = np.zeros(count), np.array(self.links, float), np.ones(count), np.zeros(count)
        for node, text in self.blocks:
            chars[node] += len(text)
            commas[node] += text.count(",") + text.count(".")
        for node in range(count - 1, 0, -1):
            for sums in (chars, links, nodes, commas):
                sums[parent[node]] += sums[node]
        share = chars / (chars[0] + 1)
        main = np.array([bool(h & MAIN_WORDS) for h in self.hints], float)
        side = np.array([bool(h & SIDE_WORDS) for h in self.hints], float)
        nearest, least_side = main - 2 * side, np.where(side > 0, share, 1)
        for node in range(1, count):
            nearest[node] = nearest[node] or nearest[parent[node]]
            least_side[node] = min(least_side[node], least_side[parent[node]])
        siblings = np.bincount(parent[1:], minlength=count)[parent] if count > 1 else np.ones(count)
        density = links / (chars + 1)
        prose = np.array([tag in PROSE for tag in self.tags], float)
        running = np.bincount(parent[1:], (chars * prose)[1:], count)
        return np.column_stack([
            self.depths, np.log1p(chars), density, chars / nodes, share, commas / (chars + 1), siblings,
            chars / (chars[parent] + 1), main, side, nearest, least_side, prose, share[parent], density[parent],
            np.log1p(running), np.log1p(running[parent]), running[parent] / (running.max() + 1)])

    def kept(self, chances: np.ndarray) -> np.ndarray:
        """The likeliest labels in which no element without main text has a descendant with it."""
        yes, no = np.log(chances), np.log(1 - chances)
        for node in range(len(chances) - 1, 0, -1):
            yes[self.parents[node]] += max(yes[node], no[node])
            no[self.parents[node]] += no[node]
        keep = yes > no
        for node in range(1, len(keep)):
            keep[node] &= keep[self.parents[node]]
        return keep


def sample_page(rng: random.Random) -> str:
    """A generated page whose blocks of main text start with @.

    Half of the side parts that their content gives away have no telling name, and elements around the main text may
    be named after side parts, so names alone do not tell what an element holds.
    """
    def prose(low: int, high: int) -> str:
        return " ".join("x" * rng.randint(2, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(low, high)))

    def link(high: int = 3) -> str:
        return f'<a href="#">{prose(1, high)}</a>'

    def element(word: str, inner: str) -> str:
        tag = word if word in TAGS and rng.random() < .5 else "div"
        name = f' class="{rng.choice(["", "has-", "page-"])}{word}"' if word and tag == "div" else ""
        return f"<{tag}{name}>{inner}</{tag}>"

    def side_part() -> str:
        if rng.random() < .1:
            return f"<div>{link()}</div>{prose(2, 12)}<div>{link()}</div>"
        telling, inner = rng.choice([
            (False, lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 12))) + "</ul>"),
            (False, lambda: rng.choice([" ", " | "]).join(link() for _ in range(rng.randint(2, 9)))),
            (False, lambda: "".join(f"<div>{link(9)} {prose(1, 6)}</div>" for _ in range(rng.randint(2, 6)))),
            (False, lambda: f"{prose(3, 25)} {rng.choice(['', link()])}"),
            (False, lambda: f"<p>{prose(3, 25)}</p>{rng.choice(['', link()])}"),
            (True, lambda: "".join(f"<p>{prose(3, 60)}</p>" for _ in range(rng.randint(1, 5))))])
        return element(rng.choice(SIDE_NAMES) if telling or rng.random() < .5 else "", inner())

    def main_block() -> str:
        if rng.random() < .1:
            return "<ul>" + "".join(f"<li>@{prose(2, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>"
        if rng.random() < loose:
            return f" @{prose(3, rng.choice([20, 60, 200]))}<br>"
        end = f" {link()} {prose(3, 20)}" if rng.random() < .2 else ""
        return f"<p>@{prose(1, rng.choice([5, 60, 200]))}{end}</p>"

    loose = rng.choice([0, 0, 0, .3, 1])
    if rng.random() < .05:
        return rng.choice(["{}", "<body>{}</body>"]).format(f"@{prose(1, rng.choice([5, 200]))}")
    page = f"<h1>@{prose(1, 12)}</h1>" * (rng.random() < .8) + f"<p>@{prose(20, 60)}</p>" * (rng.random() < .8) + "".join(
        main_block() + (side_part() if rng.random() < .1 else "") for _ in range(rng.randint(1, 12)))
    if rng.random() < .8:
        page = element(rng.choice(["", *MAIN_NAMES]), page)
    for _ in range(rng.randint(0, 3)):
        page = "".join(side_part() for _ in range(rng.randint(0, 3))) + page + "".join(side_part() for _ in range(rng.randint(0, 3)))
        page = element(rng.choice(["", rng.choice(MAIN_NAMES), rng.choice(SIDE_NAMES)]), page)
    if rng.random() < .1:
        return page
    before, after = ("".join(side_part() for _ in range(rng.randint(0, 3))) for _ in range(2))
    name = rng.choice(["", "", f' class="has-{rng.choice(SIDE_NAMES)}"'])
    return f"<html><body{name}>{before}{page}{after}</body></html>"


def sample_elements(count: int, seed: int = 5) -> list[tuple[list[float], float]]:
    """Features of the elements of generated pages, and whether they hold main text."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        page = Page(sample_page(rng))
        holds = np.zeros(len(page.tags))
        for node, text in page.blocks:
            while text.startswith("@") and node >= 0:
                holds[node] = 1
                node = page.parents[node]
        rows += zip(page.features().tolist(), holds.tolist())
    return rows


def fit_trees(spark: SparkSession, pages: int = 600) -> np.ndarray:
    """Boosted trees as an array (tree, node, [feature, threshold, left, right, value])."""
    rows = spark.createDataFrame(sample_elements(pages), "x array<double>, label double")
    model = GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.3, seed=3).fit(
        rows.select(array_to_vector("x").alias("features"), "label").coalesce(1))
    trees = []
    for weight, text in zip(model.treeWeights, re.split(r"\n  Tree \d+.*\n", model.toDebugString)[1:]):
        lines, nodes = iter(text.strip("\n").split("\n")), []

        def add() -> int:
            line, at = next(lines), len(nodes)
            nodes.append([0, math.inf, at, at, 0])
            if "Predict" in line:
                nodes[at][4] = weight * float(line.split(":")[1])
            else:
                feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
                left = add()
                next(lines)
                nodes[at][:4] = int(feature), float(threshold), left, add()
            return at

        add()
        trees.append(nodes + [[0, math.inf, 0, 0, 0]] * (31 - len(nodes)))
    return np.array(trees)


def main_text(html: str | None, trees: np.ndarray) -> str:
    page = Page(html or "")
    if not page.blocks:
        return ""
    x = page.features()
    tree, row = np.arange(len(trees)), np.arange(len(x))[:, None]
    at = np.zeros((len(x), len(trees)), int)
    for _ in range(4):
        feature, threshold, left, right, _ = np.moveaxis(trees[tree, at], -1, 0)
        at = np.where(x[row, feature.astype(int)] <= threshold, left, right).astype(int)
    margin = trees[tree, at, 4].sum(1)
    keep = page.kept(np.clip(1 / (1 + np.exp(-2 * margin)), 1e-4, 1 - 1e-4))
    return "\n\n".join(text for node, text in page.blocks if keep[node])


def extract_text(pages: DataFrame, trees: np.ndarray) -> DataFrame:
    """page_id, url, text and n_chars of every row of pages (page_id, url, html).

    Blocks of main text stand in page order, parted by an empty line. Null and
    empty html and pages without main text give an empty text.
    """
    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, trees) for html in htmls], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"), fit_trees(spark))
