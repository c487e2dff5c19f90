"""Allow or block pages by url rules and, beyond them, by what is known of their host.

A host's share of bad pages is estimated from labelled pages. Few hosts have
many of those, so each estimate is drawn towards that of the registered
domain, which is drawn towards that of the suffix (beta-binomial priors whose
strength is fitted to how much the shares differ at each level).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host and path) of the url rules; the longest that fits decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Names under which country domains are commonly registered, as in ``co.uk``.
SECOND_LEVEL = r"^(ac|co|com|edu|go|gob|gov|ne|net|nom|or|org)\.[a-z]{2}$"
#: Numeric addresses have no domain above them.
ADDRESS = r"^([0-9.]+|\[.*)$"
#: A host is blocked when its share of bad pages exceeds this with the given certainty.
MAX_BAD_SHARE = 0.3
#: One-sided 95 % of a normal distribution, for the posterior's lower bound.
BOUND_DEVIATIONS = 1.645
#: A title is its document's first line as HTML, cut after this many characters.
TITLE_CHARS = 60
ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty for null or other texts."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def host_name(host: Column) -> Column:
    """The host without user names before an ``@``, port, or full stops at its end."""
    return F.regexp_replace(host, r"^.*@|\.*(:[0-9]*)?$", "")


def _suffix(name: Column, suffixes: Sequence[str]) -> Column:
    """The part of a host name under which domains are registered; of addresses, all of it."""
    last = [F.substring_index(name, ".", -n) for n in range(1, 5)]
    listed = [F.when(part.isin(list(suffixes)), part) for part in reversed(last)] if suffixes else []
    two = F.when(last[1].rlike(SECOND_LEVEL), last[1])
    return F.when(name.rlike(ADDRESS), name).otherwise(F.coalesce(*listed, two, last[0]))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; empty for null or other texts."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules=URL_RULES) -> Column:
    """(rule, verdict) of the longest rule that fits the host or a parent of it, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        at, _, start = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _prior_strength(counts: DataFrame) -> float:
    """Pages that the level above is worth, by the moments of the beta-binomial."""
    t = counts.filter("n > 0").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("between"),
    ).first()
    if not t["n"] or not 0 < t["bad"] < t["n"] or t["groups"] < 2:
        return 10.0
    p = t["bad"] / t["n"]
    spread = (t["between"] - t["n"] * p * p) / (p * (1 - p)) - (t["groups"] - 1)
    room = t["n"] - t["squares"] / t["n"] - (t["groups"] - 1)
    alike = spread / room if room > 0 else 0.0
    return min(1000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 1000.0


def host_reputation(outcomes: DataFrame, pages: DataFrame | None = None, suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior share of bad pages per host from ``outcomes`` (url, bad 0/1, and perhaps a count n).

    The registered domain is the label before the host's suffix: the longest of
    ``suffixes`` that fits (such as a public list of them), else a common second
    level of a country, else the last label. Ports don't tell hosts apart.

    Hosts of ``pages`` (url) that have no outcomes are estimated too, from
    their domain's pages, else their suffix's, else all. Returns host, n, bad,
    bad_share (posterior mean) and bad_share_least (its lower bound). Rows
    without a host or an outcome are left out; without any outcome there are
    no hosts.
    """
    host = host_name(url_host(F.col("url"))).alias("host")
    n = (F.col("n") if "n" in outcomes.columns else F.lit(1)).cast("long")
    seen = outcomes.filter("bad is not null").select(host, n.alias("n"), (n * F.col("bad")).alias("bad"))
    if pages is not None:
        seen = seen.union(pages.select(host, F.lit(0).cast("long"), F.lit(0).cast("long")))
    hosts = seen.filter("host != ''").groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    hosts = hosts.withColumn("suffix", _suffix(F.col("host"), suffixes))
    labels = F.size(F.split("suffix", r"\.")) + 1
    domain = F.when(F.col("host") == F.col("suffix"), F.col("host")).otherwise(
        F.array_join(F.reverse(F.slice(F.reverse(F.split("host", r"\.")), F.lit(1), labels)), ".")
    )
    hosts = stored(hosts.select("host", domain.alias("domain"), "suffix", "n", "bad"), "hosts")
    add = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*add)
    suffixes = domains.groupBy("suffix").agg(*add)
    total = suffixes.agg(*add).first()
    if not total["n"]:
        hosts = hosts.limit(0)
    overall = (total["bad"] + 1) / (total["n"] + 2) if total["n"] else 0.5
    k = [_prior_strength(level) for level in (suffixes, domains, hosts)]
    suffixes = suffixes.select("suffix", ((F.col("bad") + k[0] * overall) / (F.col("n") + k[0])).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", ((F.col("bad") + k[1] * F.col("suffix_share")) / (F.col("n") + k[1])).alias("domain_share")
    )
    mean = (F.col("bad") + k[2] * F.col("domain_share")) / (F.col("n") + k[2])
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + k[2] + 1))
    return hosts.join(domains, "domain").select(
        "host", "n", "bad", mean.alias("bad_share"),
        F.greatest(F.lit(0.0), mean - BOUND_DEVIATIONS * deviation).alias("bad_share_least"),
    )


def judge_urls(pages: DataFrame, reputation: DataFrame, rules=URL_RULES, max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Verdict for every page: its rule's, else block where the host's bound is too high.

    Hosts that ``reputation`` lacks, and urls without a host, are allowed.
    Repeated rows are judged each time. Returns page_id, host, path, rule,
    verdict, bad_share, bad_share_least.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select(F.col("page_id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", rule_of(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("bad_share_least") > max_bad_share, "block").otherwise("allow")
    known = reputation.select(F.col("host").alias("name"), "bad_share", "bad_share_least")
    return judged.withColumn("name", host_name(F.col("host"))).join(known, "name", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_host).alias("verdict"),
        "bad_share", "bad_share_least",
    )


def _title_key(html: Column) -> Column:
    """Hash of a title's text, whatever its white space."""
    for char, entity in reversed(ENTITIES):
        html = F.replace(html, F.lit(entity), F.lit(char))
    return F.xxhash64(F.trim(F.regexp_replace(html, r"\s+", " ")))


def _title_of(text: Column) -> Column:
    """The title that a page gives to a document beginning with ``text``."""
    for char, entity in ENTITIES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return F.substring(text, 1, TITLE_CHARS)


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, n, bad) of the pages that show a document with a quality label.

    ``url`` stops at its host, and ``n`` pages of that host have the same title.

    A page's title is the first line of its document, or its beginning where
    the title runs on into the next line. Where labelled documents begin
    alike, the page is bad if most of them are.
    """
    title = F.regexp_extract("html", r"(?s)<title>(.*?)</title>", 1)
    start = F.substring("text", 1, TITLE_CHARS)
    titles = F.array_distinct(F.array(*[_title_key(_title_of(t)) for t in (F.substring_index(start, "\n", 1), start)]))
    known = (
        docs.filter("text != ''").select("doc_id", titles.alias("titles"))
        .join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
        .select(F.explode("titles").alias("title"), "quality")
        .groupBy("title").agg(F.avg(1 - F.col("quality")).alias("bad"))
    )
    shown = pages.filter(F.trim(title) != "").select(
        F.concat(F.lit("://"), url_host(F.col("url"))).alias("url"), _title_key(title).alias("title")
    )
    # Counted first: a title that very many pages share is one row for each host.
    shown = shown.groupBy("url", "title").agg(F.count("*").alias("n"))
    return shown.join(known, "title").select("url", "n", (F.col("bad") > 0.5).cast("int").alias("bad"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every url of ``pages``, with hosts judged by the labelled documents they show."""
    pages, docs, labels = (read_table(spark, tables_dir, t) for t in ("pages", "documents", "labels"))
    return judge_urls(pages, host_reputation(page_outcomes(pages, docs, labels), pages))
