"""Dated URL lists, applied as they stood when each page was fetched.

List entries name a domain, an action and the time it was listed.  An entry
holds from then until the next entry for the same domain.  A capture is judged
by the entries in force at its fetch time; the most specific domain decides.
Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventsieve.llm.stored import small, stored


def host(url: str | Column) -> Column:
    """The lower-case host name of a URL, null if it has none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """``(domain, action, start, end)``: each entry's time in force, open-ended
    for a domain's last one.

    Of entries for one domain at the same time only the first action by name
    counts; entries without domain, action or time are void.
    """
    known = entries.select(F.lower("domain").alias("domain"), "action", F.col("listed_at").alias("start")).na.drop()
    once = known.groupBy("domain", "start").agg(F.min("action").alias("action"))
    return once.withColumn("end", F.lead("start").over(W.partitionBy("domain").orderBy("start")))


def judge(captures: DataFrame, entries: DataFrame, url: str = "url", time: str = "fetched_at") -> DataFrame:
    """The captures with ``host``, and the entry that decides: ``list_domain``,
    ``list_action`` and ``listed_at``, null where none was in force.

    Entries meet the distinct hosts first and what they say is stored, so a host
    with very many captures is looked up once, and Spark can split its captures
    over tasks.  Each capture joins one row.  A column of the captures
    with one of these names is replaced.
    """
    added = ["host", "list_domain", "list_action", "listed_at"]
    captures = captures.drop(*added).withColumn("host", host(url))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = captures.select("host").na.drop().distinct().select("host", F.posexplode(domains).alias("depth", "domain"))
    rules = stored(
        hosts.join(validity(entries), "domain")
        .groupBy("host")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "start", "end", "domain", "action"))).alias("_rules"))
    )
    at = F.col(time)
    active = F.filter("_rules", lambda r: (r["start"] <= at) & (r["end"].isNull() | (at < r["end"])))
    return (
        captures.join(small(rules), "host", "left")
        .withColumn("_rules", F.get(active, F.lit(0)))
        .withColumns({"list_domain": F.col("_rules.domain"), "list_action": F.col("_rules.action"), "listed_at": F.col("_rules.start")})
        .drop("_rules")
    )


def allowed(captures: DataFrame, entries: DataFrame, url: str = "url", time: str = "fetched_at") -> DataFrame:
    """:func:`judge` with ``kept``: false where a ``block`` entry decides."""
    return judge(captures, entries, url, time).withColumn("kept", ~F.col("list_action").eqNullSafe(F.lit("block")))
