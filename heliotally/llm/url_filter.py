"""Allow or block pages using URL rules and trust propagation over the host link graph.

Rules classify the pages they match, whose hosts become seeds. Trust propagates from allowed hosts
along outgoing links (TrustRank; Gyöngyi, Garcia-Molina and Pedersen 2004). Distrust propagates
from blocked hosts back to the hosts that link to them (Anti-TrustRank; Krishnan and Raj 2006).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.llm.frames import ascii_lower, broadcast_if_small
from heliotally.llm.link_rank import PageRankConfig, personalised_pagerank
from heliotally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# HTML comments and scripts match with an empty host, so links inside them are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = 0.01,
    distrust_ratio: float = 3.0,
    config: PageRankConfig = PageRankConfig(),
) -> DataFrame:
    """Add the columns of ``apply_rules``, the host's ``trust`` and ``distrust``, and a verdict.

    A page with no matching rule is blocked if its host's distrust is at least ``min_distrust`` and
    exceeds ``distrust_ratio`` times its trust. A host's seed weights are the fractions of its
    pages that the rules allow (trust) and block (distrust). Hosts unreachable from any seed are
    allowed, as are null and malformed URLs. A null ``html`` has no links. Each input row is
    returned once, and duplicate rows are counted separately.
    """
    labeled = apply_rules(pages, rules)
    scores = score_hosts(extract_host_links(pages), _build_seeds(labeled), config)
    scored = labeled.drop("trust", "distrust").join(
        broadcast_if_small(scores, scores.count()), "host", "left"
    )
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    is_suspect = (distrust >= min_distrust) & (distrust > distrust_ratio * trust)
    verdict = F.coalesce("verdict", F.when(is_suspect, BLOCK).otherwise(ALLOW))
    return scored.withColumns(
        {"trust": trust, "distrust": distrust, "verdict": verdict}
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the best matching ``rule`` and its ``verdict`` (null if none).

    A rule (host, path, verdict) matches its host and all subdomains by path prefix. Precedence is
    longest host, then longest path, then block over allow. Rules containing a null are ignored.
    A URL that is null or lacks ``://`` has an empty host and path.
    """
    rules = rules.select(
        ascii_lower("host").alias("domain"), "path", "verdict"
    ).dropna()
    candidate = F.struct(
        F.length("domain").alias("host_length"),
        "path",
        "verdict",
        F.concat("domain", "path").alias("rule"),
    )
    # Match rules once per distinct host, so each page only checks its host's few candidates.
    hosts = pages.select(_host().alias("host")).distinct()
    max_labels = rules.agg(F.max(_label_count(F.col("domain")))).first()[0] or 1
    candidates = materialize(
        hosts.withColumn(
            "domain", F.explode(_domain_suffixes(F.col("host"), max_labels))
        )
        .join(rules, "domain")
        .groupBy("host")
        .agg(F.collect_set(candidate).alias("rule"))
    )
    best_match = F.array_max(
        F.filter("rule", lambda rule: F.col("path").startswith(rule["path"]))
    )
    return (
        pages.drop("rule")
        .withColumns({"host": _host(), "path": _url_part(2)})
        .join(candidates, "host", "left")
        .withColumn("rule", best_match)
        .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return cross-host edges (``source``, ``target``), with the page count as ``weight``."""
    targets = F.transform(
        F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1), ascii_lower
    )
    links = pages.select(_host(), F.explode(F.array_distinct(targets))).toDF(
        "source", "target"
    )
    source, target = F.col("source"), F.col("target")
    external_links = links.filter((source != "") & (target != "") & (source != target))
    return external_links.groupBy("source", "target").agg(F.count("*").alias("weight"))


def score_hosts(
    links: DataFrame, seeds: DataFrame, config: PageRankConfig = PageRankConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for hosts reachable from seeds (host, verdict, weight)."""
    links = materialize(links)
    edge_columns = ("graph", "node", "target", "weight")
    forward_edges = links.select(F.lit(ALLOW), "source", "target", "weight").toDF(
        *edge_columns
    )
    reverse_edges = links.select(F.lit(BLOCK), "target", "source", "weight").toDF(
        *edge_columns
    )
    seed_nodes = seeds.select("verdict", "host", "weight").toDF(
        "graph", "node", "weight"
    )
    ranks = personalised_pagerank(
        forward_edges.union(reverse_edges), seed_nodes, config
    )
    trust, distrust = (
        F.sum(F.when(F.col("graph") == graph, F.col("score")).otherwise(0.0))
        for graph in (ALLOW, BLOCK)
    )
    by_host = ranks.groupBy(F.col("node").alias("host"))
    return materialize(by_host.agg(trust.alias("trust"), distrust.alias("distrust")))


def _build_seeds(labeled: DataFrame) -> DataFrame:
    fractions = (
        F.avg(F.col("verdict").eqNullSafe(v).cast("int")).alias(v)
        for v in (ALLOW, BLOCK)
    )
    hosts = labeled.groupBy("host").agg(*fractions)
    return hosts.unpivot("host", [ALLOW, BLOCK], "verdict", "weight").filter(
        F.col("weight") > 0
    )


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _host() -> Column:
    return ascii_lower(_url_part(1))


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to those with at most ``max_labels`` labels.

    Longer suffixes cannot match any rule, and their total size is quadratic in the host's length.
    """
    label_counts = F.sequence(F.lit(1), F.least(_label_count(host), F.lit(max_labels)))
    return F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
