"""Secret scanning backed by a trigram index, using only built-in DataFrame functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import select_key_and_text, with_join_hint
from riskloom.llm.staging import stored
from riskloom.llm.trigram_query import Query, build_trigram_query

# Each posting is a bitmap over 64 consecutive ids. Rows with the same id share a bit, which only adds candidates.
DOC_BLOCK_EXPR = "shiftright(coalesce(key.doc_id, 0), 6)"
DOC_BIT_EXPR = "shiftleft(1L, CAST(coalesce(key.doc_id, 0) & 63 AS int))"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. The secret is capture ``group``, which must end where the match ends.
    Secrets shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of other common credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 4),
)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of the lower-cased texts, with a ``docs`` bitmap per byte ``trigram`` and ``block``.

    The index is independent of the rules, so it can be written once and reused by later scans. Each row covers one
    block, so a trigram that appears in every document does not cause skew.
    """
    lowercased = select_key_and_text(docs).selectExpr(
        f"{DOC_BLOCK_EXPR} AS block",
        f"{DOC_BIT_EXPR} AS bit",
        "CAST(lower(text) AS binary) AS bytes",
    )
    positions = lowercased.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS place"
    )
    return positions.groupBy(
        F.expr("substring(bytes, place, 3) AS trigram"), "block"
    ).agg(F.bit_or("bit").alias("docs"))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret, with ``key``, ``rule`` (its index in ``rules``), ``kind``, ``start`` and ``end``.

    ``match_start`` is the start of the full match, such as the variable name in an assignment. Offsets are zero-based
    code points, end exclusive. Each pattern runs only on documents that satisfy its trigram query, or on all
    documents if it has none. Pass ``index`` to reuse the output of ``build_trigram_index`` for these documents.
    Secrets from different rules may overlap. Null and empty texts have no matches; duplicate rows are reported once.
    """
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    texts = select_key_and_text(docs)
    if queries:
        candidates = stored(
            find_candidate_blocks(
                build_trigram_index(docs) if index is None else index, queries
            )
        )
        texts = texts.withColumn("block", F.expr(DOC_BLOCK_EXPR)).join(
            with_join_hint(candidates, 100 + 8 * len(rules)), "block", "left"
        )
    match_cols = [
        F.when(
            (
                F.expr(f"(rule_{rule_id} & {DOC_BIT_EXPR}) != 0")
                if rule_id in queries
                else F.lit(True)
            ),
            _matches(rule),
        )
        for rule_id, rule in enumerate(rules)
    ]
    matches_by_rule = texts.select(
        "key", F.posexplode(F.array(*match_cols)).alias("rule", "matches")
    )
    matches = matches_by_rule.select(
        "key", "rule", F.posexplode("matches").alias("ordinal", "match")
    )
    cumulative_window = (
        Window.partitionBy("key", "rule")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.distinct().withColumn(
        "end", F.sum("match.advance").over(cumulative_window)
    )
    return with_offsets.filter(
        F.col("match.length")
        >= F.lit([rule.min_length for rule in rules])[F.col("rule")]
    ).select(
        "key",
        "rule",
        F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind"),
        (F.col("end") - F.col("match.length")).alias("start"),
        "end",
        (F.col("end") - F.col("match.whole_length")).alias("match_start"),
    )


def find_candidate_blocks(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a ``rule_<id>`` bitmap of the documents satisfying each query."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    col_names = {trigram: f"posting_{i}" for i, trigram in enumerate(query_trigrams)}
    trigram_str = F.col("trigram").cast("string")
    postings = index.filter(trigram_str.isin(query_trigrams)).groupBy("block")
    posting_map = F.map_from_entries(F.collect_list(F.struct(trigram_str, "docs")))
    bitmaps = postings.agg(posting_map.alias("postings")).select(
        "block",
        *[
            F.coalesce(F.col("postings")[trigram], F.lit(0)).alias(name)
            for trigram, name in col_names.items()
        ],
    )
    rule_cols = {
        f"rule_{rule_id}": query.bitmap(lambda trigram: F.col(col_names[trigram]))
        for rule_id, query in queries.items()
    }
    return (
        bitmaps.withColumns(rule_cols)
        .select("block", *rule_cols)
        .filter(" OR ".join(f"{name} != 0" for name in rule_cols))
    )


def _matches(rule: Rule) -> Column:
    """Return each match's full length, secret length and end offset relative to the end of the previous match."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    match_lengths = F.transform(
        F.filter(segments, lambda segment: segment.whole.isNotNull()),
        lambda segment: F.struct(
            (F.length(segment.gap) + F.length(segment.whole)).alias("advance"),
            F.length(segment.whole).alias("whole_length"),
            F.length(segment.secret).alias("length"),
        ),
    )
    return F.when(F.rlike("text", pattern), match_lengths)
