"""License detection using an exact set-similarity join of text blocks and notice templates.

Adapts the filters from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008), to containment. Tokens are word bigrams, ordered by ascending corpus frequency.
A block that contains `needed` of a template's tokens must contain one of its first
`size - needed + 1`. This prefix filter lets the join use only rare tokens as keys, with no false
negatives. Documents are processed entirely with Spark's built-in functions.
"""

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import unique_column_name
from stockwright.llm.license_notices import PHRASES, TEMPLATES
from stockwright.sources.scratch import materialize

# Matches runs of lowercase letters, digits and non-ASCII characters.
WORD = "[a-z0-9\x80-\U0010ffff]+"
# Dotted capital I and the Kelvin sign: non-ASCII characters that yield ASCII when lowercased.
_NON_ASCII_CAPITALS = "\u0130\u212a"

Notices = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    containment: float = 0.8,
    stride: int = 32,
) -> DataFrame:
    """Label each row with the licenses mentioned in its full text, replacing `text_col` with:

    n_words: the number of case-insensitive `WORD` matches.
    n_base, first_word, last_word, base_labels: the number of matches of `phrases`, the zero-based
    word offsets of the first and last match (null if there are none), and the matched labels.
    labels: base_labels plus the label of each template with at least the fraction `containment`
    (inclusive) of its distinct tokens in one block. Labels are unique, sorted and comma-separated.
    score: the highest such fraction, 1 for a phrase match, or 0 if nothing matches.

    Blocks are sliding windows of 2 * `stride` words that start every `stride` words, so a notice of
    up to `stride` words fits in one block regardless of line breaks. Null text is treated as empty,
    and duplicate rows are each labeled. Other columns are preserved, including nulls, unless
    replaced by an output of the same name. Empty input returns an empty result.
    """
    tokenized = [(label, sorted(extract_bigrams(text))) for label, text in templates]
    if not (
        0 < containment <= 1 and tokenized and all(tokens for _, tokens in tokenized)
    ):
        raise ValueError(
            "containment must be in (0, 1], and templates need two words or more"
        )
    vocabulary = sorted({token for _, tokens in tokenized for token in tokens})
    id_col, words_col, hits_col, blocks_col, summary_col = (
        unique_column_name(docs, name)
        for name in ("row", "words", "places", "blocks", "found")
    )
    features = {
        "n_words": F.size(words_col).cast("long"),
        hits_col: _find_phrase_matches(F.col(words_col), phrases),
        blocks_col: _extract_known_tokens(F.col(words_col), vocabulary),
        id_col: F.monotonically_increasing_id(),
    }
    with_words = docs.withColumn(words_col, _split(F.col(text_col))).drop(text_col)
    scanned = with_words.withColumns(features).drop(words_col)
    scanned = materialize(
        scanned.withColumn(blocks_col, _build_token_blocks(F.col(blocks_col), stride))
    )

    blocks = scanned.select(
        F.col(id_col).alias("row"), F.explode(blocks_col).alias("tokens")
    )
    summary = F.struct(
        F.collect_set("label").alias("labels"), F.max("share").alias("share")
    )
    matches = _containment_join(blocks, tokenized, vocabulary, containment)
    summaries = matches.groupBy(F.col("row").alias(id_col)).agg(
        summary.alias(summary_col)
    )

    phrase_starts = F.col(hits_col)["start"]
    phrase_labels = F.col(hits_col)["label"]
    template_labels = F.coalesce(F.col(summary_col)["labels"], F.array())
    outputs = {
        "n_base": F.size(hits_col).cast("long"),
        "first_word": F.array_min(phrase_starts).cast("long"),
        "last_word": F.array_max(phrase_starts).cast("long"),
        "base_labels": _format_labels(phrase_labels),
        "labels": _format_labels(F.concat(phrase_labels, template_labels)),
        "score": F.coalesce(
            F.when(F.size(hits_col) > 0, 1.0), F.col(summary_col)["share"], F.lit(0.0)
        ),
    }
    return (
        scanned.join(summaries, id_col, "left")
        .withColumns(outputs)
        .drop(id_col, hits_col, blocks_col, summary_col)
    )


def extract_bigrams(text: str) -> set[str]:
    """Return the distinct word bigrams in `text`."""
    return set(map(" ".join, pairwise(_words(text))))


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _split(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for char in _NON_ASCII_CAPITALS:
        text = F.replace(text, F.lit(char), F.lit("�"))
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _find_phrase_matches(words: Column, phrases: Notices) -> Column:
    """Return an array with a (start, label) struct for each phrase occurrence."""
    empty_array = _literal([], "array<struct<start: int, label: string>>")

    def match_phrase(label: str, terms: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_, (F.get(words, start + i) == term for i, term in enumerate(terms))
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
        matches = F.transform(
            starts,
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )
        has_all_terms = reduce(and_, (F.array_contains(words, term) for term in terms))
        return F.when(has_all_terms, matches).otherwise(empty_array)

    return F.concat(
        empty_array, *(match_phrase(label, _words(text)) for label, text in phrases)
    )


def _extract_known_tokens(words: Column, vocabulary: list[str]) -> Column:
    """Return the bigram starting at each word, or null if it cannot match any template."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def get_token(word: Column, position: Column) -> Column:
        token = F.concat(word, F.lit(" "), F.get(words, position + 1))
        return F.when(word.isin(first_words) & token.isin(vocabulary), token)

    return F.transform(words, get_token)


def _build_token_blocks(tokens: Column, stride: int) -> Column:
    """Return the distinct tokens in each sliding-window block, dropping empty blocks."""

    def build_block(start: Column) -> Column:
        # Inside a lambda, `slice` would copy the whole array for every block.
        positions = F.sequence(start, start + 2 * stride - 2)
        block_tokens = F.transform(
            positions, lambda position: F.try_element_at(tokens, position)
        )
        return F.array_compact(F.array_distinct(block_tokens))

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(tokens) - stride, F.lit(1)), F.lit(stride)
    )
    return F.filter(F.transform(starts, build_block), lambda block: F.size(block) > 0)


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, list[str]]],
    vocabulary: list[str],
    containment: float,
) -> DataFrame:
    """Return (row, label, share) for each block-template pair that meets the containment threshold.

    The collected token counts and the broadcast index are bounded by the size of the templates.
    """
    token_counts = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: -token_counts.get(token, 0)
    )
    token_ranks = {token: rank for rank, token in enumerate(tokens_by_frequency, 1)}
    postings = []
    for label, tokens in templates:
        ranks = sorted((token_ranks[token] for token in tokens), reverse=True)
        needed = math.ceil(Fraction(str(containment)) * len(ranks))
        template = {"label": label, "template": ranks, "needed": needed}
        postings += [
            template | {"token": token} for token in ranks[: len(ranks) - needed + 1]
        ]
    schema = "struct<token: long, label: string, template: array<long>, needed: int>"
    index = blocks.sparkSession.range(1).select(
        F.inline(_literal(postings, f"array<{schema}>"))
    )

    min_overlap = min(posting["needed"] for posting in postings)
    order = _literal(tokens_by_frequency, "array<string>")
    block_ranks = F.sort_array(
        F.transform("tokens", lambda t: F.array_position(order, t)), False
    )
    candidates = blocks.where(F.size("tokens") >= min_overlap).select(
        "row", block_ranks.alias("block")
    )
    prefix = F.slice("block", 1, F.size("block") - min_overlap + 1)
    probes = candidates.select(
        "*", F.posexplode_outer(prefix).alias("position", "token")
    )

    length_filter = F.size("block") >= F.col("needed")
    positional_filter = F.size("block") - F.col("position") >= F.col("needed")
    overlap = F.size(F.array_intersect("block", "template"))
    return (
        probes.join(F.broadcast(index), "token")
        .where(length_filter & positional_filter & (overlap >= F.col("needed")))
        .select("row", "label", (overlap / F.size("template")).alias("share"))
    )
