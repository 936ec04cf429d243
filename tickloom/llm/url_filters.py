"""URL filtering by a curated rule list, with mined association rules as a fallback.

FP-growth, or level-wise counting for long URLs, finds the frequent itemsets of URL tokens associated with a label.
Those with enough support and confidence become rules, which are matched through an inverted index from token to rule.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_sort,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    getbit,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.expressions import find_all, index_range, lower_ascii, text_or_empty
from tickloom.llm.rows import restore_columns, adaptive_join, stash_columns, materialise
from tickloom.operators.skew import lookup_join
from tickloom.session import get_parallelism

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and sampling limits for association rule mining."""

    # Minimum fraction and minimum count of labelled URLs that contain a rule's tokens and have its verdict.
    min_support: float = 0.01
    min_urls: int = 10
    # Of the URLs that contain a rule's tokens, the minimum fraction that must have its verdict.
    min_confidence: float = 0.95
    max_rule_tokens: int = 3
    # Rules are fitted on at most this many distinct labelled URLs, sampled by hash.
    max_training_urls: int = 100_000
    # FP-growth enumerates itemsets of every size, so their number doubles with each token. If a URL has more
    # frequent tokens than this, level-wise counting is used instead. Both methods produce the same rules.
    max_basket_tokens: int = 12
    # A block rule mined from the curated list is kept only if the list covers at least this fraction of its matches.
    min_listed_share: float = 0.5


def url_host(url: Column) -> Column:
    """Extract the ASCII-lower-cased host, from the first ``://`` to a ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(regexp_extract(url, _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``."""
    return regexp_extract(url, _URL_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Tokenise a URL into distinct words, each prefixed with its URL component, such as ``path:casino``."""

    def tokenise(component: str, group: int) -> Column:
        words = find_all(
            lower_ascii(regexp_extract(url, _URL_PATTERN, group)), r"\p{L}+"
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(tokenise("host", 1), tokenise("path", 2), tokenise("query", 3))
    )


def match_list_rules(urls: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each distinct ``url`` that matches a curated rule.

    ``curated_rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest rule takes precedence, and block rules win ties. A null path
    matches every path; rules with a null host or verdict are ignored.
    """
    rules = curated_rules.dropna(subset=["host", "verdict"])
    rules = rules.select(
        lower_ascii(col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 0
    parsed = urls.select(
        "url", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    depths = index_range(least(size(split("host", r"\.")), lit(max_depth)))
    domains = transform(
        depths,
        lambda i: call_function("substring_index", col("host"), lit("."), -i - 1),
    )
    candidates = adaptive_join(
        parsed.withColumn("domain", explode(domains)), rules, "domain", ["url"]
    )
    rule = concat("domain", "prefix").alias("rule")
    best_rule = F.max(struct(length(rule), "verdict", rule)).alias("best")
    best_matches = (
        candidates.filter(startswith("path", "prefix")).groupBy("url").agg(best_rule)
    )
    return best_matches.select("url", "best.rule", "best.verdict")


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules from the ``url`` and ``verdict`` columns.

    The result has sorted ``tokens``, ``verdict``, ``support`` and ``confidence``. A rule is dropped if a proper
    subset of its tokens predicts the same verdict with at least the same confidence. Rows with a null URL or a
    verdict other than allow or block are skipped, duplicate rows count once, and empty input yields no rules.
    """
    valid_rows = labelled.select("url", "verdict").filter(
        isnotnull("url") & col("verdict").isin(ALLOW, BLOCK)
    )
    sample = (
        valid_rows.distinct()
        .orderBy(xxhash64("url"), "verdict")
        .limit(config.max_training_urls)
    )
    sample = materialise(sample.repartition("url"))
    num_urls, block_share = sample.agg(count("*"), avg(_is_block())).first()
    min_support = max(config.min_support, config.min_urls / max(num_urls, 1))

    items = sample.select("*", explode(url_tokens(col("url"))).alias("token"))
    frequent_tokens = materialise(
        items.groupBy("token")
        .agg(count("*").alias("urls"))
        .filter(col("urls") >= min_support * num_urls)
    )
    rarest_first = sort_array(collect_list(struct("urls", "token")))["token"]
    baskets = (
        adaptive_join(items, frequent_tokens, "token", ["url"])
        .groupBy("url", "verdict")
        .agg(rarest_first.alias("tokens"))
    )
    baskets = sample.join(baskets, ["url", "verdict"], "left")
    baskets = materialise(
        baskets.select(coalesce("tokens", array()).alias("tokens"), "verdict")
    )

    max_basket_size = baskets.agg(F.max(size("tokens"))).first()[0] or 0
    if max_basket_size <= config.max_basket_tokens:
        rules = _rules_by_fp_growth(baskets, min_support, config)
    else:
        rules = _rules_by_level(baskets, num_urls, min_support, config)
    return materialise(_drop_redundant_rules(materialise(rules)))


def match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matched ``url`` with the ``tokens``, ``verdict`` and ``confidence`` of its best mined rule.

    Rules are ranked by confidence, then by support, and block rules win ties.
    """
    matches = _join_matching_rules(urls.select("url").distinct(), rules)
    best_matches = matches.groupBy("url").agg(
        F.max(struct("confidence", "support", "verdict", "tokens")).alias("best")
    )
    return best_matches.select("url", "best.tokens", "best.verdict", "best.confidence")


def classify_urls(
    pages: DataFrame,
    curated_rules: DataFrame,
    labelled: DataFrame | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Return ``pages`` with the ``host``, ``path`` and ``verdict`` of each ``url``.

    A match in ``curated_rules`` takes precedence and is reported in ``rule``. Otherwise the best rule mined from
    ``labelled`` applies, and is reported in ``mined_tokens`` and ``mined_confidence``. Unmatched URLs are allowed.
    If ``labelled`` is omitted, the curated list's verdicts on these pages are used as labels, which generalises
    the list to similar URLs, subject to ``MiningConfig.min_listed_share``. A null URL, or one without ``://``,
    has an empty host and path and is allowed. Duplicate rows get the same verdict, and empty input yields no rows.
    """
    rows = stash_columns(pages, url=text_or_empty("url"))
    urls = rows.select("url").unionByName(
        match_list_rules(rows, curated_rules), allowMissingColumns=True
    )
    urls = materialise(
        urls.groupBy("url").agg(
            F.max("rule").alias("rule"), F.max("verdict").alias("verdict")
        )
    )
    mined_rules = (
        _mine_rules_from_list(urls, config)
        if labelled is None
        else mine_rules(labelled, config)
    )
    mined_matches = match_mined_rules(urls.filter(isnull("rule")), mined_rules)
    verdicts = urls.dropna(subset="rule").unionByName(
        mined_matches, allowMissingColumns=True
    )
    salted = rows.withColumn("spread", xxhash64(struct("*").cast("string")))
    return restore_columns(
        lookup_join(salted, verdicts, ["url"], ["spread"], "left"),
        pages,
        host=url_host(col("url")),
        path=url_path(col("url")),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(ALLOW)),
        mined_tokens=col("tokens"),
        mined_confidence=col("confidence"),
    )


def _rules_by_fp_growth(
    baskets: DataFrame, min_support: float, config: MiningConfig
) -> DataFrame:
    fp_growth = FPGrowth(
        minSupport=min(min_support, 1.0), minConfidence=config.min_confidence
    )
    items = baskets.select(array_append("tokens", col("verdict")).alias("items"))
    rules = fp_growth.fit(items).associationRules.select(
        array_sort("antecedent").alias("tokens"),
        col("consequent")[0].alias("verdict"),
        "support",
        "confidence",
    )
    return rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (size("tokens") <= config.max_rule_tokens)
    )


def _rules_by_level(
    baskets: DataFrame, num_urls: int, min_support: float, config: MiningConfig
) -> DataFrame:
    """Mine rules level by level, extending each prefix (``start``) by one of the basket's remaining tokens (``rest``).

    An itemset is pruned once all its extensions would be infrequent or redundant: it is below minimum support, all
    its URLs have the same verdict, or it matches the same URLs as its prefix. Identical baskets are pre-aggregated.
    """
    url_count = col("urls")
    block_count = col("blocked")
    min_hits = max(math.ceil(min_support * num_urls), 1)
    itemset = array_append("start", col("token"))
    frontier = baskets.repartition(
        get_parallelism(baskets.sparkSession), "tokens"
    ).groupBy(col("tokens").alias("rest"))
    frontier = materialise(
        frontier.agg(count("*").alias("urls"), F.sum(_is_block()).alias("blocked"))
    )
    frontier = frontier.withColumn("start", F.slice("rest", 1, 0))
    levels = []
    for _ in range(config.max_rule_tokens):
        candidates = frontier.select("*", posexplode("rest").alias("at", "token"))
        counts = candidates.groupBy("start", "token").agg(
            F.sum(url_count).alias("urls"), F.sum(block_count).alias("blocked")
        )
        counts = counts.filter(
            greatest(block_count, url_count - block_count) >= min_hits
        )
        if levels:
            counts = counts.join(
                levels[-1].select(itemset.alias("start"), "urls"),
                ["start", "urls"],
                "left_anti",
            )
        levels.append(materialise(counts))
        mixed_itemsets = levels[-1].filter(block_count.between(1, url_count - 1))
        extensions = materialise(
            mixed_itemsets.groupBy("start").agg(collect_list("token").alias("useful"))
        )
        frontier = adaptive_join(frontier, extensions, "start", ["rest"]).withColumn(
            "rest", array_intersect("rest", "useful")
        )
        frontier = frontier.select("*", posexplode("rest").alias("at", "token")).select(
            itemset.alias("start"),
            F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
            url_count,
            block_count,
        )

    verdict_counts = explode(
        create_map(lit(ALLOW), url_count - block_count, lit(BLOCK), block_count)
    ).alias("verdict", "hits")
    rules = reduce(DataFrame.unionByName, levels).select(
        array_sort(itemset).alias("tokens"), url_count, verdict_counts
    )
    hits = col("hits")
    rules = rules.filter(
        (hits >= min_hits) & (hits / url_count >= config.min_confidence)
    )
    return rules.select(
        "tokens",
        "verdict",
        (hits / num_urls).alias("support"),
        (hits / url_count).alias("confidence"),
    )


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``urls`` to every rule whose tokens all appear in its ``url``.

    Each rule is indexed by its least frequent token across all rules, which limits the candidate rules per URL.
    """
    postings = rules.select("*", explode("tokens").alias("token"))
    postings = adaptive_join(
        postings, postings.groupBy("token").count(), "token", ["tokens"]
    )
    index = postings.groupBy(*rules.columns).agg(
        F.min(struct("count", "token"))["token"].alias("token")
    )

    tokenised = urls.withColumn("held", url_tokens(col("url")))
    candidates = adaptive_join(
        tokenised.withColumn("token", explode("held")),
        materialise(index),
        "token",
        ["url"],
    )
    return candidates.filter(size(array_except("tokens", "held")) == 0)


def _mine_rules_from_list(urls: DataFrame, config: MiningConfig) -> DataFrame:
    """Mine rules from the curated list's verdicts on ``urls``, dropping block rules with low list coverage.

    The list is a biased sample: if its only .com site is blocked, ``host:com`` becomes a block rule with 100%
    confidence. Each block rule is therefore matched against all URLs to measure the fraction that the list covers.
    """
    rules = mine_rules(urls, config)
    flagged_urls = urls.select("url", isnotnull("rule").cast("int").alias("is_listed"))
    block_matches = _join_matching_rules(
        flagged_urls, rules.filter(col("verdict") == BLOCK)
    )
    coverage = block_matches.groupBy(*rules.columns).agg(
        avg("is_listed").alias("listed_share")
    )
    valid_block_rules = coverage.filter(
        col("listed_share") >= config.min_listed_share
    ).drop("listed_share")
    return materialise(
        rules.filter(col("verdict") == ALLOW).unionByName(valid_block_rules)
    )


def _is_block() -> Column:
    return (col("verdict") == BLOCK).cast("int")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a proper subset of its tokens predicts the same verdict with at least the same confidence.

    Subsets are enumerated with bit masks.
    """
    masks = index_range(F.pow(2, size("tokens")).cast("int") - 1)
    subsets = transform(
        masks, lambda mask: F.filter("tokens", lambda _, bit: getbit(mask, bit) == 1)
    )
    subset_rules = rules.selectExpr(
        "tokens as subset", "verdict", "confidence as simpler_confidence"
    )
    rule_pairs = rules.withColumn("subset", explode(subsets)).join(
        subset_rules, ["subset", "verdict"]
    )
    redundant = rule_pairs.filter("simpler_confidence >= confidence").select(
        "tokens", "verdict"
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")
