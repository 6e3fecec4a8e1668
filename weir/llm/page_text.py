"""Main text of web pages, without what a site puts on all of them.

Pages of one host come from a template.  It is deduced from occurrence vectors: how often a
piece of text stands at its place in each of the host's pages.  Pieces with the same vector
form an equivalence class; classes of several pieces that span much of the host are the
template's fixed text, and so is a single piece outside the article on nearly all of them.
Classes nest: outside the article, a part that only some pages have is judged by those pages.
Pages with the same article, or without one the same text, count once, so copies of an article
don't pass for template.  A place in the structure where nearly everything is fixed belongs
to the template as a whole.  The other places are its slots, and their text is the page's own.

From the slots, what markup declares to be navigation, notices, adverts, forms or comments
is left out on any page, so hosts with too few pages for a template are handled too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from weir.llm.components import checkpointed
from weir.llm.groups import join_groups
from weir.llm.html_blocks import text_blocks


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2**63


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's pieces of text; text 0 stands for the place itself, and path 0 for the page."""
    names = ["page", "host", "path", "main", "text", "n", "chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        rows = []
        for page, host, html in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html"))):
            blocks = list(text_blocks(html or ""))
            own = [b for b in blocks if not b.aside]
            page = _number("\n".join(b.text for b in [b for b in own if b.main] or own)) if own else page
            found = Counter((_number(b.path), b.main, _number(b.text), len(b.text)) for b in blocks)
            rows += [(page, host, path, main, text, n, n * chars) for (path, main, text, chars), n in found.items()]
            rows += [(page, host, path, False, 0, 1, 0) for path in {0, *(path for path, main, *_ in found if not main)}]
        if rows:
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)


def _template_paths(pages: DataFrame, least_pages: int, least_share: float, least_fixed: float) -> DataFrame:
    """(host, paths): the places where the host's pages have template text only."""
    pieces = pages.mapInArrow(_pieces, "page long, host string, path long, main boolean, text long, n long, chars long")
    once = pieces.groupBy("host", "path", "main", "text", "page").agg(F.max("n").alias("n"), F.max("chars").alias("chars"))
    vectors = checkpointed(once.groupBy("host", "path", "main", "text").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages"), F.sum("chars").alias("chars")
    ))
    spans = vectors.where("text = 0").select("host", F.col("path").alias("part"), F.col("pages").alias("span"))
    often = vectors.where((F.col("text") != 0) & (F.col("pages") >= least_pages))
    classes = often.groupBy("host", "vector", "pages").agg(F.count("*").alias("members"))
    fixed = (
        often.join(classes, ["host", "vector", "pages"])
        .where("members > 1 or not main")
        .withColumn("part", F.when(F.col("main") | (F.col("members") == 1), 0).otherwise(F.col("path")))
        .join(spans, ["host", "part"])
        .where(F.col("pages") >= F.col("span") * F.when(F.col("members") == 1, least_fixed).otherwise(least_share))
        .groupBy("host", "path").agg(F.sum("chars").alias("fixed"))
    )
    return (
        vectors.groupBy("host", "path").agg(F.sum("chars").alias("chars"))
        .join(fixed, ["host", "path"])
        .where(F.col("fixed") >= F.col("chars") * least_fixed)
        .groupBy("host").agg(F.collect_list("path").alias("paths"))
    )


@F.arrow_udf(StringType())
def _own_text(html: pa.Array, paths: pa.Array) -> pa.Array:
    texts = []
    for page, template in zip(html, paths):
        fixed = set(template.as_py() or ())
        found = list(text_blocks(page.as_py() or ""))
        slots = [b for b in found if _number(b.path) not in fixed]
        if not any(b.main and not b.aside for b in slots):  # a template leaves room for an article
            slots += [b for b in found if b.main and _number(b.path) in fixed]
        blocks = [b for b in slots if not b.aside]
        if any(b.main for b in blocks):
            blocks = [b for b in blocks if b.main]
        texts.append("\n".join(b.text for b in blocks))
    return pa.array(texts, pa.string())


def extract_page_text(pages: DataFrame, least_pages: int = 3, least_share: float = 0.3, least_fixed: float = 0.9) -> DataFrame:
    """``pages`` with the column ``text`` added, in place of one so named.

    A template class spans at least ``least_pages`` pages and ``least_share`` of its host's, or
    of those with its part; a place belongs to the template if at least ``least_fixed`` of its
    characters do.  A text that shares its vector with no other must be outside the article and span ``least_fixed`` of the
    host's pages.  Of an article or main element, where there is one, all other places are
    taken, and the whole if there are none.  Blocks are joined by a
    line feed.  Null and empty pages give an empty text; pages without a readable host are
    taken as those of one host.
    """
    host = F.coalesce(_host(F.col("url")), F.lit(""))
    rows = pages.select(F.struct("*").alias("row"), host.alias("from_host"), "html", F.xxhash64("page_id").alias("page"))
    hosted = pages.select(F.xxhash64("page_id").alias("page"), host.alias("host"), "html")
    templates = _template_paths(hosted, least_pages, least_share, least_fixed)
    return join_groups(rows, templates, {"from_host": "host"}, F.col("page"), "left").select(
        *(F.col("row")[c].alias(c) for c in pages.columns if c != "text"), _own_text("html", "paths").alias("text")
    )
