"""Allow or block URLs using rules, falling back to boosted trees on lexical features.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from weektwo.llm.skew import salted_lookup_join
from weektwo.sources.folders import materialize

MAX_BROADCAST_SUFFIXES = 200_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SUFFIXES = {
    "top_level": "substring_index(regexp_replace(host, ':[0-9]*$', ''), '.', -1)",
    "domain": "substring_index(regexp_replace(host, ':[0-9]*$', ''), '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$', 1))",
}
_NUM_FOLDS = 4
_SMOOTHING = 10


@dataclass(frozen=True)
class Rule:
    """Matches a host and its subdomains, for paths that start with `path`."""

    host: str
    path: str
    block: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return in_domain & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class SuffixStatistics:
    """Per-fold `seen` and `blocked` counts of labelled URLs for each hashed `suffix`."""

    counts: DataFrame
    fits_in_memory: bool
    block_share: float

    def add_to(self, urls: DataFrame, own_fold: Column) -> DataFrame:
        """Add out-of-fold frequency and block-rate features for each URL's suffixes."""
        for kind, suffix in _suffix_hashes().items():
            urls = urls.withColumn("suffix", suffix)
            if self.fits_in_memory:
                urls = urls.join(F.broadcast(self.counts), "suffix", "left")
            else:
                urls = salted_lookup_join(urls, self.counts, "suffix", "spread")
            seen, blocked = (
                sum(
                    F.coalesce(F.when(own_fold != i, F.col(name)[i]), F.lit(0))
                    for i in range(_NUM_FOLDS)
                )
                for name in ("seen", "blocked")
            )
            block_rate = (blocked + _SMOOTHING * self.block_share) / (seen + _SMOOTHING)
            features = {
                f"{kind}_seen": F.floor(F.log1p(seen)),
                f"{kind}_blocked": F.round(16 * block_rate),
            }
            urls = urls.withColumns(features).drop("suffix", "seen", "blocked")
        return urls


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    trees: BoostedTrees


def split_urls(df: DataFrame) -> DataFrame:
    """Parse `url` after its first `://` into `host` (ASCII-lowercased), `path` and `query` columns.

    All three are empty if the URL is null or has no `://`.
    """
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    return df.withColumns({"url": url, "host": host, "path": path, "query": query})


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each parsed URL's longest matching `rule` and its `blocked` flag, or nulls if none match.

    Ties are broken by the longer host, then in favour of the blocking rule.
    """
    null_outcome = F.lit(None).cast("struct<rule: string, blocked: boolean>")
    case_expr = F.when(F.lit(False), null_outcome)
    for rule in sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.block), reverse=True
    ):
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.block).alias("blocked")
        )
        case_expr = case_expr.when(rule.fits(), outcome)
    return urls.withColumns(
        {"rule": case_expr["rule"], "blocked": case_expr["blocked"]}
    )


def lexical_features() -> dict[str, Column]:
    """Return the lexical features of a parsed URL, each quantized to a small integer."""

    def log_length(column: str) -> Column:
        return F.floor(6 * F.log2(F.length(column) + 1))

    def digit_ratio(column: str) -> Column:
        num_digits = F.length(column) - F.length(F.translate(column, "0123456789", ""))
        return F.floor(32 * num_digits / F.greatest(F.length(column), F.lit(1)))

    return {
        "length": log_length("url"),
        "host_length": log_length("host"),
        "path_length": log_length("path"),
        "host_depth": F.regexp_count("host", F.lit("[^.]+")),
        "host_hyphens": F.regexp_count("host", F.lit("-")),
        "depth": F.regexp_count("path", F.lit("[^/]+")),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": F.floor(8 * entropy(F.col("url"))),
        "parameters": F.regexp_count("query", F.lit("[^&]+")),
    }


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for empty text."""
    chars = F.array_remove(F.array_distinct(F.split(text, "")), "")
    probabilities = F.transform(
        chars, lambda char: 1 - F.length(F.replace(text, char)) / F.length(text)
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def fit_url_model(
    labelled_df: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_broadcast: int = MAX_BROADCAST_SUFFIXES,
) -> UrlModel:
    """Fit the model on the `url` and `blocked` columns, using all rows with a non-null label.

    Suffix statistics are computed out of fold to prevent target leakage. They are broadcast if
    there are at most `max_broadcast` suffixes; otherwise a salted join is used.
    """
    urls = split_urls(
        labelled_df.filter("blocked IS NOT NULL").select("url", "blocked")
    )
    urls = urls.select(
        "*", F.xxhash64("url").alias("spread"), F.expr("int(blocked) AS label")
    )
    urls = urls.withColumn("fold", F.pmod("spread", F.lit(_NUM_FOLDS))).drop("blocked")

    def count_by_fold(condition: Column) -> Column:
        return F.array(
            *(F.count_if(condition & (F.col("fold") == i)) for i in range(_NUM_FOLDS))
        )

    suffix = F.explode(F.array(*_suffix_hashes().values())).alias("suffix")
    aggregations = count_by_fold(F.lit(True)).alias("seen"), count_by_fold(
        F.col("label") == 1
    ).alias("blocked")
    counts = urls.select(suffix, "fold", "label").groupBy("suffix").agg(*aggregations)
    counts = materialize(counts, "url-suffixes")
    seen, blocked = (
        F.sum(sum(counts[name][i] for i in range(_NUM_FOLDS)))
        for name in ("seen", "blocked")
    )
    num_suffixes, block_rate = counts.agg(F.count("*"), blocked / seen).first()
    suffix_stats = SuffixStatistics(
        counts, num_suffixes <= max_broadcast, block_rate or 0.0
    )

    features_df = suffix_stats.add_to(urls, F.col("fold")).withColumns(
        lexical_features()
    )
    feature_columns = [name for name in features_df.columns if name not in urls.columns]
    return UrlModel(
        suffix_stats, fit_boosted_trees(features_df, feature_columns, "label", params)
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_score` for each page's `url`.

    A matching rule determines the verdict, `allow` or `block`. Otherwise a URL is blocked if its
    score exceeds `threshold`; a model trained without labels scores 0.5. Null URLs are treated as
    empty, duplicate rows and null ids are preserved, and other columns are ignored.
    """
    urls = split_urls(
        pages.select("page_id", "url", F.xxhash64("page_id", "url").alias("spread"))
    )
    features_df = model.suffixes.add_to(urls, own_fold=F.lit(-1)).withColumns(
        lexical_features()
    )
    scored_df = apply_rules(
        features_df.withColumn("block_score", model.trees.probability()), rules
    )
    is_blocked = F.coalesce("blocked", F.col("block_score") > threshold)
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return scored_df.select("page_id", "host", "path", "rule", verdict, "block_score")


def _suffix_hashes() -> dict[str, Column]:
    return {
        kind: F.xxhash64(F.lit(kind), F.expr(sql)) for kind, sql in _SUFFIXES.items()
    }
