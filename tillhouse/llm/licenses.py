"""Detect license notices with prioritised signature rules, using only DataFrame functions.

The scan is a single projection with no shuffle. It tokenises each text, prefilters the rules by
keyword, evaluates only the candidate rules and resolves overlapping detections.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    expr,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tillhouse.functions.sql import literal, literals
from tillhouse.llm.frames import let, lower_ascii, null_to_empty, unpack_struct
from tillhouse.llm.license_rules import RULES, Rule

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan ``text`` with ``rules`` (highest priority first) and add the following columns.

    - ``n_words``: the word count after ASCII lowercasing.
    - ``detections``: all matches sorted by position, with zero-based ``first_word`` and
      ``last_word``, ``rank`` (index in ``rules``), ``label``, ``confidence`` and ``suppressed``.
    - ``licenses``: the sorted distinct labels of unsuppressed detections.
    - ``score``: the highest confidence among those detections, or 0 if there are none.

    A detection contained in a longer one is suppressed, e.g. "general public license" in "lesser
    general public license". Among the rest, a detection is suppressed if it overlaps one from a
    higher-priority rule. Rule order also breaks ties between equal spans; within a rule, the
    earlier match takes precedence.

    Null and empty texts have no words and no detections. Each row is scanned independently,
    regardless of its id or any duplicates, in time linear in the text length.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def scan_words(words: Column) -> Column:
        keyword_hits = array_intersect(words, expr(f"array({literals(keywords)})"))
        matches = let(
            keyword_hits,
            lambda hits: when(size(hits) > 0, _match_rules(words, hits, rules)),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            let(coalesce(matches, array()), _flag_suppressed).alias("detections"),
        )

    words = regexp_extract_all(lower_ascii(null_to_empty("text")), lit(WORD), 0)
    license_hits = F.filter(
        "detections", lambda hit: ~hit.suppressed & hit.label.isNotNull()
    )
    return unpack_struct(docs, let(words, scan_words)).withColumns(
        {
            "licenses": sort_array(array_distinct(license_hits["label"])),
            "score": coalesce(array_max(license_hits["confidence"]), lit(0.0)),
        }
    )


def _match_rules(words: Column, keywords: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules triggered by ``keywords``, sorted by position."""
    # Prefix words with their index (" 0:some 1:words ") to locate matches without a second search.
    indexed_words = transform(
        words, lambda word, i: concat(i.cast("string"), lit(":"), word)
    )
    indexed_text = concat(lit(" "), array_join(indexed_words, " "), lit(" "))
    candidates = F.filter(
        _build_rule_table(rules), lambda rule: arrays_overlap(rule.keywords, keywords)
    )

    def build_detection(rule: Column, match: Column) -> Column:
        last_token = substring_index(match, " ", -1)
        return struct(
            substring_index(match, ":", 1).cast("long").alias("first_word"),
            substring_index(last_token, ":", 1).cast("long").alias("last_word"),
            *(rule[name].alias(name) for name in ("rank", "label", "confidence")),
        )

    def search(text: Column, rule: Column) -> Column:
        matches = regexp_extract_all(text, rule.regex, 1)
        return transform(matches, lambda match: build_detection(rule, match))

    rule_hits = let(
        indexed_text,
        lambda text: transform(candidates, lambda rule: search(text, rule)),
    )
    return sort_array(flatten(rule_hits))


def _build_rule_table(rules: Sequence[Rule]) -> Column:
    def to_sql(rank: int, rule: Rule) -> str:
        indexed_pattern = rule.pattern.replace(" ", r"(?: \d+:)")
        regex = rf" (?=(\d+:(?:{indexed_pattern})) )"
        label = "string(null)" if rule.label is None else literal(rule.label)
        return (
            f"named_struct('rank', {rank}, 'label', {label}, 'confidence', {rule.confidence}D, "
            f"'keywords', array({literals(rule.keywords)}), 'regex', {literal(regex)})"
        )

    return expr(
        f"array({', '.join(to_sql(*ranked_rule) for ranked_rule in enumerate(rules))})"
    )


def _flag_suppressed(found: Column) -> Column:
    """Add a ``suppressed`` flag to each detection. The input must be sorted by position."""

    def contains(other: Column, hit: Column) -> Column:
        covers = (other.first_word <= hit.first_word) & (
            other.last_word >= hit.last_word
        )
        is_longer = (other.first_word < hit.first_word) | (
            other.last_word > hit.last_word
        )
        return covers & (is_longer | (other["rank"] < hit["rank"]))

    def outranks(other: Column, hit: Column) -> Column:
        overlaps = (other.first_word <= hit.last_word) & (
            other.last_word >= hit.first_word
        )
        is_earlier = (other["rank"] == hit["rank"]) & (
            other.first_word < hit.first_word
        )
        return (
            ~other.suppressed & overlaps & ((other["rank"] < hit["rank"]) | is_earlier)
        )

    # A rule matches at most once per word, which bounds the array distance between overlapping hits.
    max_span = array_max(
        transform(found, lambda hit: hit.last_word - hit.first_word + 1)
    )
    max_distance = (max_span * size(array_distinct(found["rank"]))).cast("int")
    hits = transform(found, lambda hit: hit.withField("suppressed", lit(False)))
    return let(
        max_distance,
        lambda radius: _suppress(_suppress(hits, radius, contains), radius, outranks),
    )


def _suppress(
    found: Column, radius: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    def flag_hit(hits: Column, hit: Column, index: Column) -> Column:
        nearby_hits = F.slice(
            hits, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
        )
        is_suppressed = exists(nearby_hits, lambda other: suppresses(other, hit))
        return hit.withField("suppressed", hit.suppressed | is_suppressed)

    return let(
        found,
        lambda hits: transform(hits, lambda hit, index: flag_hit(hits, hit, index)),
    )
