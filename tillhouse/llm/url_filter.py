"""Match URLs against an allow/block list of any size.

Each URL has only a few lookup keys: its canonical form, and each parent domain combined with each
path prefix. A blocked Bloom filter built from the rules eliminates most keys map-side. Only the
remaining candidates go through an exact hash join with the rules, which removes false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.sql import identifier
from tillhouse.llm import bloom
from tillhouse.llm.frames import (
    join_lookup,
    let,
    lower_ascii,
    null_to_empty,
    unique_column_name,
)
from tillhouse.runtime.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid|mc_[ce]id|ref)(=|$)"
_URL_KEY, _PREFIX_KEY = "url ", "prefix "


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL so that variants of the same page compare equal.

    Removes the scheme, user info, ``www.``, default ports, repeated and trailing slashes, index
    files, tracking parameters and the fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(
        regexp_replace(url_path(url), "/+", "/"), r"/(index\.\w+)?$", ""
    )
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    return concat_ws("?", concat(host, path), query)


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    bits_per_entry: float = bloom.BITS_PER_KEY,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules_df`` has an ``entry``, a ``verdict`` (``allow`` or ``block``) and a ``scope``:

    - ``url``: the entry matches a single page, i.e. any URL with the same :func:`canonical_url`.
    - ``prefix``: an entry such as ``example.org/es/`` matches URLs on that host or its subdomains
      whose path starts with the entry's path.

    ``url`` rules take precedence over ``prefix`` rules. Ties go to the longest entry, then the
    longest host, then ``block``. Rules containing nulls are ignored. Unmatched URLs get a null rule
    and the ``default`` verdict, as do URLs that are null or lack ``://``, whose host and path are
    empty. Duplicate rows are preserved, and either input may be empty.

    Pages ruled out by the Bloom filter are not shuffled. The filter is capped at 64 MB, about 30
    million entries; a longer list only sends more URLs to the exact join.
    """
    lookup_df = materialize(_build_rule_lookup(rules_df))
    hashes_df = lookup_df.select(xxhash64("key").alias("hash"))
    bloom_filter, _ = bloom.build_filters(
        hashes_df, bits_per_entry, bloom.MAX_BROADCAST_BYTES
    )

    keys_col, bloom_hits_col, best_match_col = (
        unique_column_name(pages_df, base_name)
        for base_name in ("keys", "passed", "best")
    )
    url = null_to_empty("url")
    # Explode a single-element array so Spark computes the keys once instead of inlining them.
    probed_df = pages_df.withColumn(
        keys_col, explode(array(_build_lookup_keys(url, lookup_df)))
    ).withColumn(
        bloom_hits_col,
        bloom_filter.may_hold(transform(keys_col, lambda key: xxhash64(key))),
    )
    candidate_keys = F.filter(keys_col, lambda _, index: col(bloom_hits_col)[index])
    candidates_df = materialize(
        probed_df.select(
            url.alias("url"), explode(candidate_keys).alias("key")
        ).distinct()
    )
    rules_by_key_df = lookup_df.select("key", "match")
    if bloom_filter.n_pages > 1:
        # Hint only large lists. With a few thousand entries, Spark broadcasts the list if it fits.
        rules_by_key_df = rules_by_key_df.hint("shuffle_hash")
    best_matches_df = materialize(
        join_lookup(candidates_df, col("key"), rules_by_key_df, "match", col("url"))
        .filter("match IS NOT NULL")
        .groupBy("url")
        .agg(F.max("match").alias("match"))
    )

    has_bloom_hit = array_contains(bloom_hits_col, True)
    row_values = array(
        *(col(identifier(name)).cast("string") for name in pages_df.columns)
    )
    joined_df = join_lookup(
        probed_df.filter(has_bloom_hit).drop(keys_col, bloom_hits_col),
        url,
        best_matches_df,
        best_match_col,
        row_values,
    )
    bloom_misses_df = probed_df.filter(~has_bloom_hit).drop(keys_col, bloom_hits_col)
    return (
        joined_df.union(bloom_misses_df.withColumn(best_match_col, lit(None)))
        .withColumns(
            {
                "host": url_host(url),
                "path": url_path(url),
                "rule": col(best_match_col).rule,
                "verdict": coalesce(col(best_match_col).verdict, lit(default)),
            }
        )
        .drop(best_match_col)
    )


def _build_rule_lookup(rules_df: DataFrame) -> DataFrame:
    """Build one row per lookup ``key``, with a ``match`` struct that sorts by precedence.

    Prefix rules also record their domain label count and path length.
    """
    entry = col("entry")
    url = when(entry.rlike(r"^\w+://"), entry).otherwise(concat(lit("://"), entry))
    is_page = col("scope") == "url"
    host, path = url_host(url), url_path(url)
    rule = when(is_page, canonical_url(url)).otherwise(concat(host, path))
    match = struct(
        is_page.alias("is_page"),
        length(rule).alias("length"),
        length(host).alias("host_length"),
        col("verdict"),
        rule.alias("rule"),
    )
    key = concat(when(is_page, _URL_KEY).otherwise(_PREFIX_KEY), rule)
    is_valid = col("scope").isin("url", "prefix") & col("verdict").isin(
        "allow", "block"
    )
    return (
        rules_df.filter(is_valid & (host != ""))
        .groupBy(key.alias("key"))
        .agg(
            F.max(match).alias("match"),
            F.max(when(~is_page, size(split(host, r"\.")))).alias("n_labels"),
            F.max(when(~is_page, length(path))).alias("path_length"),
        )
    )


def _build_lookup_keys(url: Column, lookup_df: DataFrame) -> Column:
    """Build lookup keys for ``url``, using the rules' domain label counts and path lengths."""
    # Safe to collect: the size of both integer sets is bounded by the length of the longest entry.
    prefix_sizes = lookup_df.agg(
        collect_set("n_labels"), collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in prefix_sizes
    )

    def build_prefix_keys(host: Column, path: Column) -> Column:
        def get_domain_suffix(n_labels: Column) -> Column:
            return call_function("substring_index", host, lit("."), -n_labels)

        def build_domain_keys(domain: Column) -> Column:
            valid_lengths = F.filter(path_lengths, lambda n: n <= length(path))
            return transform(
                valid_lengths, lambda n: concat(lit(_PREFIX_KEY), domain, left(path, n))
            )

        return flatten(
            transform(
                array_distinct(transform(label_counts, get_domain_suffix)),
                build_domain_keys,
            )
        )

    host_and_path = array(url_host(url), url_path(url))
    page_key = concat(lit(_URL_KEY), canonical_url(url))
    return array_append(
        let(host_and_path, lambda parts: build_prefix_keys(parts[0], parts[1])),
        page_key,
    )
