"""Main text of web pages: boosted trees judge the blocks, a pass over the page reconciles them.

No page comes with marks of its main text. So training pages are laid out anew: paragraphs and short
pieces of pages in the table are put into layouts in common use, with menus, notices, sidebars,
adverts, forms and reader comments around and between the main text. There it is known which is
which, with telling names on the elements and without.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.llm.batches import slices
from binwatch.llm.boosting import BoostedTrees, fit_boosted_trees
from binwatch.llm.dom import Block, features, lines, read_page
from binwatch.sources.tables import table_path

KEEP = "data-keep"
#: Layouts of the main text and of what surrounds it: element and class, some without a name.
MAIN_FRAMES = (
    "article", "article", "main", "div content", "div post-content", "section story", "div entry", "div", "section",
    "div article-body",
)
AROUND_FRAMES = {
    "links": ("nav", "ul menu", "div navbar", "div breadcrumbs", "aside", "div sidebar", "div related", "ul", "div"),
    "short": ("div ad", "div cookie-notice", "div banner", "header", "div share", "aside promo", "div newsletter"),
    "talk": ("div comments", "section comments", "ol comment-list", "div replies", "div disqus_thread"),
    "form": ("form", "form search", "div login-form", "form comment-form"),
    "end": ("footer", "div footer", "footer", "div copyright"),
}


def framed(frame: str, inner: str, keep: bool | None = None) -> str:
    tag, _, name = frame.partition(" ")
    named = f' class="{name}"' if name else ""
    mark = "" if keep is None else f' {KEEP}="{int(keep)}"'
    return f"<{tag}{named}{mark}>{inner}</{tag}>"


def lay_out(paragraphs: list[str], short: list[str], dice: random.Random) -> str:
    """A page with one to twelve paragraphs of main text among other parts, all of them marked."""

    def some(count: int, of: list[str]) -> list[str]:
        return [html.escape(dice.choice(of)) for _ in range(count)]

    def para(texts: list[str]) -> str:
        return "".join(f"<p>{t}</p>" for t in texts)

    def around(kind: str) -> str:
        if kind == "links":
            items = "".join(f'<li><a href="#">{t}</a></li>' for t in some(dice.randint(3, 12), short))
            inner = items if dice.random() < 0.5 else f"<ul>{items}</ul>"
        elif kind == "talk":
            talk = (framed("div comment", para(some(dice.randint(1, 2), paragraphs + short)))
                    for _ in range(dice.randint(1, 6)))
            inner = "<h3>" + some(1, short)[0] + "</h3>" + "".join(talk)
        elif kind == "form":
            inner = f"<label>{some(1, short)[0]}</label><input name='q'><p>{some(1, short)[0]}</p>"
        else:
            inner = dice.choice([" ".join, para])(some(dice.randint(1, 3), short))
        return framed(dice.choice(AROUND_FRAMES[kind]), inner, keep=False)

    texts = [f"<p>{t}</p>" for t in some(dice.randint(1, 12), paragraphs + short[:3])]
    for kind in ("short", "links", "short"):
        if dice.random() < 0.25:
            texts.insert(dice.randint(0, len(texts)), around(kind))
    for tag in ("h2", "blockquote", "ul"):
        if dice.random() < 0.2:
            line = some(1, paragraphs if tag == "blockquote" else short)[0]
            texts.insert(dice.randint(0, len(texts)), f"<{tag}>{'<li>' * (tag == 'ul')}{line}</{tag}>")
    title = f"<h1>{some(1, short)[0]}</h1>"
    main = framed(dice.choice(MAIN_FRAMES), title + "".join(texts), keep=True)
    before = [around(k) for k in ("short", "links", "short", "form") if dice.random() < 0.5]
    after = [around(k) for k in ("links", "short", "talk", "form", "end") if dice.random() < 0.5]
    inner = "".join([*before, main, *after])
    return f"<html><body>{framed('div wrapper', inner) if dice.random() < 0.4 else inner}</body></html>"


def marks(blocks: list[Block]) -> np.ndarray:
    """1 for blocks that hold main text, 0 for others, from the marks of a laid-out page."""
    kept = np.zeros(len(blocks))
    for at in range(1, len(blocks)):
        mark = blocks[at].attributes.get(KEEP)
        kept[at] = kept[blocks[at].parent] if mark is None else int(mark)
    for at in range(len(blocks) - 1, 0, -1):  # what holds main text has to stay
        kept[blocks[at].parent] = max(kept[blocks[at].parent], kept[at])
    return kept


def fit_page_model(pages: DataFrame, sample: int = 400, layouts: int = 1500, seed: int = 7) -> BoostedTrees:
    """Learn from `layouts` pages made of pieces of about `sample` rows of `pages` (page_id, html)."""
    chosen = pages.dropna(subset=["html"]).orderBy(F.xxhash64("page_id", "html")).select("html").limit(sample)
    found = [x for r in chosen.collect() for b in read_page(r["html"]) for x in lines(b) if isinstance(x, str)]
    paragraphs = [x for x in found if len(x) >= 120] or ["A sentence, and another one. " * 8]
    short = [x for x in found if len(x) < 120] or ["A few words"]
    dice = random.Random(seed)
    read = [read_page(lay_out(paragraphs, short, dice)) for _ in range(layouts)]
    return fit_boosted_trees(
        np.concatenate([features(b)[1:] for b in read]), np.concatenate([marks(b)[1:] for b in read])
    )


def reconciled(blocks: list[Block], chances: np.ndarray) -> np.ndarray:
    """The likeliest choice of blocks in which nothing inside a dropped block is kept.

    From the innermost blocks outwards, each knows how likely its best choice is if it stays, and
    how likely it is that all of it goes.
    """
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    stay, go = np.log(chances), np.log(1 - chances)
    best = np.maximum(stay, go)
    for at in range(len(blocks) - 1, 0, -1):
        best[at] = max(stay[at], go[at])
        stay[blocks[at].parent] += best[at]
        go[blocks[at].parent] += go[at]
    kept = np.ones(len(blocks), bool)
    for at in range(1, len(blocks)):
        kept[at] = kept[blocks[at].parent] and stay[at] >= go[at]
    return kept


def text_of(blocks: list[Block], kept: np.ndarray) -> str:
    """The lines of the kept blocks in page order."""
    found: list[str] = []
    waiting: list[str | int] = [0]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            found.append(part)
        elif kept[part]:
            waiting += reversed(lines(blocks[part]))
    return "\n".join(found)


def main_texts(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """page_id, url and the main text of every row of `pages` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by a line feed. A null or empty page, or one without main text, has an empty text.
    Repeated rows keep a row each; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            read = [read_page(h) for h in part.column("html").to_pylist()]
            chances = model.probability(np.concatenate([features(b) for b in read]))
            ends = np.cumsum([len(b) for b in read])[:-1]
            texts = [
                text_of(b, reconciled(b, c)) for b, c in zip(read, np.split(chances, ends), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def main_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return main_texts(pages, fit_page_model(pages)).withColumn("n_chars", F.length("text").cast("long"))
