"""Weakly supervised quality filtering: rules vote or abstain, and a label model weights the votes.

Unlike filters that require every rule to pass, one failed rule does not reject a good document.
All document processing uses Spark's built-in functions. The model is fitted on the corpus-wide
counts of vote patterns, of which there are at most 3 ** len(rules).
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import unique_column_name
from stockwright.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from stockwright.sources.scratch import materialize

# Spark regexes recognize only ASCII whitespace: space, and tab through carriage return.
WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Ratios are too noisy below this word count, so every rule abstains.
_MIN_WORDS_TO_VOTE = 20

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on the columns from `measure`. Abstains if neither is true."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        abstain_if_short = F.when(F.col("n_words") < _MIN_WORDS_TO_VOTE, ABSTAIN)
        label = abstain_if_short.when(F.expr(self.bad_if), BAD).when(
            F.expr(self.good_if), GOOD
        )
        return label.otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters >= 0.92 * word_chars", "n_letters < 0.8 * word_chars"),
    Rule(
        "bare_words", "n_bare_words <= 0.05 * n_words", "n_bare_words > 0.2 * n_words"
    ),
    Rule(
        "short_words",
        "n_short_words >= 0.15 * n_words",
        "n_short_words < 0.08 * n_words",
    ),
    Rule("capitals", "n_capitals <= 0.1 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations <= 0.02 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule(
        "sentences", "n_stops BETWEEN 0.03 * n_words AND 0.2 * n_words", "n_stops = 0"
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct >= 4 * sqrt(n_words)",
        "n_distinct < 2 * sqrt(n_words)",
    ),
    Rule(
        "phrases", "n_repeat_words <= 0.2 * n_words", "n_repeat_words > 0.4 * n_words"
    ),
    Rule("lines", "n_lines > 2 AND n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts used by the rules, computed over the full text. Null is treated as empty.

    n_words, n_distinct: total and distinct words, split on ASCII whitespace.
    n_short_words, n_bare_words: space-delimited words of two or three characters (a proxy for
    function words), and space-delimited single non-letter characters.
    word_chars, n_letters, n_capitals: code points in words; those that are not ASCII punctuation
    or digits; those that are uppercase.
    n_symbols, n_exclamations, n_stops: characters matching `SYMBOL`; `!`; `.`.
    n_lines, n_dup_lines: non-blank lines, and those that duplicate an earlier line.
    n_repeat_words: words covered by repeated trigrams, including the first occurrence.
    """
    text = F.coalesce(text_col, F.lit(""))
    words_col, lines_col, ngrams_col = (
        unique_column_name(docs, stem) for stem in ("words", "lines", "windows")
    )
    tokenized = docs.withColumns(
        {
            words_col: F.regexp_extract_all(text, F.lit(WORD), 0),
            lines_col: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    word_chars = F.length(F.concat_ws("", words_col))
    counts = {
        "n_words": F.size(words_col),
        "n_distinct": F.size(F.array_distinct(words_col)),
        "n_short_words": F.regexp_count(text, F.lit(r" \S\S\S?(?= )")),
        "n_bare_words": F.regexp_count(text, F.lit(r" \P{L}(?= )")),
        "word_chars": word_chars,
        "n_letters": word_chars - F.regexp_count(text, F.lit(r"[\p{Punct}\d]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_exclamations": _count_occurrences(text, "!"),
        "n_stops": _count_occurrences(text, "."),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_words_in_repeats(F.col(ngrams_col)),
    }
    return (
        tokenized.withColumn(ngrams_col, _sorted_windows(F.col(words_col)))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop(words_col, lines_col, ngrams_col)
    )


def fit_rules(doc_stats: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents in `doc_stats`."""
    vote_counts = doc_stats.groupBy(
        *(rule.vote().alias(rule.name) for rule in rules)
    ).count()
    model = fit_label_model(
        {tuple(row[:-1]): row[-1] for row in vote_counts.collect()}, len(rules)
    )
    for rule, on_good, on_bad in zip(
        rules, model.accuracy_on_good, model.accuracy_on_bad
    ):
        _log.info(
            "%s is right on %.3f of good and %.3f of bad texts",
            rule.name,
            on_good,
            on_bad,
        )
    return model


def classify_documents(
    doc_stats: DataFrame,
    model: LabelModel,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add base_failed, kept, quality_probability and objections (the rules that voted `BAD`)."""
    log_odds = F.lit(model.prior_log_odds)
    for rule_index, rule in enumerate(rules):
        vote_weights = F.lit(
            [model.evidence(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)]
        )
        log_odds += vote_weights[rule.vote() - BAD]
    probability = 1 / (1 + F.exp(-log_odds))
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    violated_rules = (F.when(rule.vote() == BAD, rule.name) for rule in rules)
    return doc_stats.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (probability >= min_probability),
            "quality_probability": probability,
            "objections": F.concat_ws(",", *violated_rules),
        }
    )


def apply_quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Compute statistics, fit the label model and classify documents in one pass over the texts.

    A document is always rejected if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or more than `MAX_REPEAT_PERCENT` of its words are in repeated n-grams. Otherwise it is
    kept if its quality probability is greater than or equal to `min_probability`. Every row,
    including duplicates, is classified on its full text alone.

    The text column is dropped. Other columns pass through, including nulls, unless overwritten by
    an output column with the same name. Empty input returns an empty result.
    """
    doc_stats = materialize(measure(docs, text_col).drop(text_col))
    return classify_documents(
        doc_stats, fit_rules(doc_stats, rules), rules, min_probability
    )


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(ascii_character))
    )


def _sorted_windows(words: Column) -> Column:
    """Return each n-gram's words and `start` offset, sorted so that equal n-grams are adjacent."""
    num_ngrams = F.size(words) - WINDOW_WORDS + 1
    shifted_words = [
        F.slice(words, i + 1, num_ngrams).alias(f"w{i}") for i in range(WINDOW_WORDS)
    ]
    starts = F.sequence(F.lit(0), num_ngrams - 1).alias("start")
    return F.when(num_ngrams > 1, F.sort_array(F.arrays_zip(*shifted_words, starts)))


def _count_words_in_repeats(ngrams: Column) -> Column:
    def matches_at(offset: int) -> Callable[[Column, Column], Column]:
        def predicate(ngram: Column, index: Column) -> Column:
            neighbour = F.get(ngrams, index + offset)
            is_equal = F.lit(True)
            for i in reversed(range(WINDOW_WORDS)):
                is_equal &= ngram[f"w{i}"] == neighbour[f"w{i}"]
            return is_equal

        return predicate

    repeated = F.filter(
        ngrams, lambda ngram, i: matches_at(-1)(ngram, i) | matches_at(1)(ngram, i)
    )
    word_positions = F.transform(
        repeated["start"], lambda i: F.sequence(i, i + WINDOW_WORDS - 1)
    )
    return F.coalesce(
        F.array_size(F.array_distinct(F.flatten(word_positions))), F.lit(0)
    )
