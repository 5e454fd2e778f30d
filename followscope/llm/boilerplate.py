"""Lines that a site repeats on many of its pages, found by frequency within the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that end a line of text.
BLOCKS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|html|"
    "li|main|nav|ol|option|p|pre|section|select|table|tbody|td|tfoot|th|thead|title|tr|ul"
)
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port or a leading `www.`; "" if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def html_lines(html: Column) -> Column:
    """Visible lines of a page, trimmed, without empty ones; null gives no lines."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|[\r\n]+", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCKS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"</?[A-Za-z][^>]*>", "")
    for name, character in ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(character))
    return F.filter(F.transform(F.split(text, r"\n"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_boilerplate(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    ratio: float = 0.3,
    least_pages: int = 3,
) -> DataFrame:
    """Text of every page without the lines that its site repeats.

    A line is boilerplate on a host when at least `least_pages` of the host's
    pages hold it and they are more than `ratio` of all its pages; so a host with
    fewer pages than that keeps every line, as nothing shows what it repeats.
    Pages without a host, null URLs included, count as one host "". A null page
    has no lines. Repeated page ids count as pages of their own. An empty table
    gives an empty result.

    A host has at most (mean lines per page / ratio) boilerplate lines however many
    pages it has, so they travel as one array per host. The pages of a large host are
    dealt over several groups, each with its own copy of the array.

    Returns page_id, host, text (kept lines joined by line feeds), n_lines, n_dropped.
    """
    read = pages.select(
        F.col(id_column).alias("page_id"), host_of(F.col(url_column)).alias("host"), html_lines(F.col(html_column)).alias("lines")
    )
    totals = pages.groupBy(host_of(F.col(url_column)).alias("host")).agg(F.count(F.lit(1)).alias("pages"))
    large = large_hosts(totals, pages.count(), int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = F.coalesce("groups", F.lit(1))
    frequent = (
        read.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("holders"))
        .filter(F.col("holders") >= least_pages)
        .join(totals, "host")
        .filter(F.col("holders") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
        .join(F.broadcast(large), "host", "left")
        .select("host", "boilerplate", F.explode(F.sequence(F.lit(0), groups - 1)).alias("group"))
    )
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("boilerplate", line), F.lit(False)))
    return (
        read.join(F.broadcast(large), "host", "left")
        .withColumn("group", F.pmod(F.xxhash64("page_id", "lines"), groups).cast("int"))
        .join(frequent, ["host", "group"], "left")
        .withColumn("kept", kept)
        .select(
            "page_id",
            "host",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("kept")).alias("n_dropped"),
        )
    )


def large_hosts(totals: DataFrame, all_pages: int, parts: int) -> DataFrame:
    """Hosts with more than one of `parts` equal shares of all pages, and the number of `groups` that makes theirs no larger.

    There are fewer than `parts` such hosts, so the result can be broadcast.
    """
    shares = F.col("pages") * parts / max(all_pages, 1)
    return totals.filter(shares > 1).select("host", F.ceil(shares).cast("int").alias("groups"))
