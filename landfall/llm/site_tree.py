"""The main text of web pages, found by comparing the pages of a site.

The pages of a host are merged into one tree of styles: an element's style is the
chain of tags and classes down to it.  For each style, the entropy of what its
elements hold over the site's pages says how important it is.  The same menu on
every page has entropy 0, articles that all differ have 1.  A branch of the tree
is as important as the mean of its nodes, weighted by their characters, and
branches of little importance are removed from each page.  Elements that the
markup itself declares a menu, a footer, an advert or reader comments go in any
case, and those it declares main text stay (see :mod:`landfall.llm.markup`).

Nodes are counted by Spark aggregates, so no task holds a site.  The list of
removed styles of a host is short: each of them is on a share of its pages.

Edge cases: a null or empty page has an empty text; pages without a host are
judged by their markup alone; repeated pages count once, and get equal texts; an
empty table gives an empty result; input columns named like a result column are
replaced, all others kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.markup import read_page, style_hash
from landfall.llm.text import carried
from landfall.session import materialize, ship_package

PART_SQL = "host string, page long, style long, content long, chars long, above array<long>, main boolean"
PART = pa.schema(
    [("host", pa.string()), ("page", pa.int64()), ("style", pa.int64()), ("content", pa.int64()), ("chars", pa.int64())]
    + [("above", pa.list_(pa.int64())), ("main", pa.bool_())]
)
#: Rows that a task passes on at once.
PART_ROWS = 20_000


def host_of(url: Column) -> Column:
    """The host that a url names, in lower case; null where it names none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.when(host != "", host)


def _page_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, what its elements hold; a row without content for each style, and one for the page."""
    rows = []
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            page = style_hash(text := html.as_py())
            found = {(0, None): (0, [], False)}
            for part in read_page(text).parts:
                style = part.above[0]
                main = part.main or found.get((style, None), (0, [], False))[2]
                found[style, None] = 0, part.above, main
                held = found.get((style, part.content), (0,))[0]
                found[style, part.content] = held + part.chars, None, None
            for (style, content), (chars, above, main) in found.items():
                rows.append({"host": host, "page": page, "style": style, "content": content, "chars": chars, "above": above, "main": main})
            if len(rows) >= PART_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema=PART)
                rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=PART)


def style_importance(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The style tree of each host: ``host``, ``style``, ``pages``, ``share`` of the host's pages, and ``importance``."""
    ship_package(pages.sparkSession)
    read = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).where("host IS NOT NULL AND html IS NOT NULL")
    # Copies of a page are one page.
    parts = read.mapInArrow(_page_parts, PART_SQL).groupBy("host", "style", "content", "page").agg(
        F.max("chars").alias("chars"), F.first("above", ignorenulls=True).alias("above"), F.max("main").alias("main")
    )
    held = parts.groupBy("host", "style", "content").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("chars").alias("chars"),
        F.first("above", ignorenulls=True).alias("above"),
        F.max("main").alias("main"),
    )
    held = materialize(held, "style-contents")
    styles = held.where("content IS NULL").drop("content", "chars")
    spread = held.where("content IS NOT NULL").select("host", "style", "chars", F.col("pages").alias("having"))
    # The entropy of the contents, with the number of pages as base: what is on one page counts in full, what is on all not at all.
    differing = F.when(F.col("pages") > 1, 1 - F.ln("having") / F.ln("pages")).otherwise(1.0)
    nodes = (
        spread.join(styles, ["host", "style"])
        .groupBy("host", "style")
        .agg(F.sum(F.col("chars") * differing).alias("differing"), F.sum("chars").alias("chars"))
    )
    branches = (
        styles.join(nodes, ["host", "style"])
        .select("host", F.explode("above").alias("style"), "differing", "chars", "main")
        .groupBy("host", "style")
        .agg((F.sum("differing") / F.sum("chars")).alias("mean"), F.max("main").alias("main"))
    )
    sizes = styles.where("style = 0").select("host", F.col("pages").alias("all"))
    return (
        branches.join(styles.select("host", "style", "pages"), ["host", "style"])
        .join(sizes, "host")
        .select("host", "style", "pages", (F.col("pages") / F.col("all")).alias("share"), F.when(F.col("main"), 1.0).otherwise(F.col("mean")).alias("importance"))
    )


def extract_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    least_importance: float = 0.2,
    least_pages: int = 5,
    least_share: float = 0.01,
) -> DataFrame:
    """``pages`` with ``main_text``: one line for each block of text that is neither markup nor furniture.

    A style counts as furniture when it is on ``least_pages`` pages and on
    ``least_share`` of its host's, and less important than ``least_importance``.
    """
    tree = style_importance(pages, url, html)
    low = tree.where((F.col("importance") < least_importance) & (F.col("pages") >= least_pages) & (F.col("share") >= least_share))
    removed = materialize(low.groupBy("host").agg(F.collect_list("style").alias("removed")), "removed-styles")

    @F.pandas_udf("string")
    def main_text(htmls: pd.Series, removed: pd.Series) -> pd.Series:
        styles = (() if r is None else frozenset(r) for r in removed)
        return pd.Series(["\n".join(read_page(h, r).texts) for h, r in zip(htmls, styles, strict=True)], dtype=object)

    whole = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"))
    return whole.join(removed, "host", "left").select(
        *carried(pages, ["main_text"]), main_text(F.col("row")[html], "removed").alias("main_text")
    )
