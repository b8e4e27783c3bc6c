"""Text quality scoring with weak supervision, using only built-in Spark functions.

Each labeling rule votes good or bad on a document, or abstains. No ground-truth labels are needed:
expectation-maximisation (EM) uses agreement between rules to estimate each rule's vote
probabilities on good and bad documents. Documents are filtered on their posterior probability of
being good, so a single weak rule cannot reject a document, but a highly accurate one can.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import text_digest, text_or_empty, exclude_by_digest
from claimloom.scratch import materialize

BAD, ABSTAIN, GOOD = VOTES = -1, 0, 1

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit"),
    *("le", "la", "de", "et", "les", "des", "un", "du"),
    *("el", "que", "y", "en", "los", "se", "del", "las"),
)

_PUNCTUATION_WORD_PATTERN = r"\p{Punct}(?<!\S\S)\p{Punct}*+(?!\S)"
_PRIOR_DOCUMENTS = 50
_PRIOR_GOOD_FRACTION = 0.9
_VOTE_PRIOR_GIVEN_GOOD = {BAD: 0.01, ABSTAIN: 0.39, GOOD: 0.60}
_VOTE_PRIOR_GIVEN_BAD = {BAD: 0.25, ABSTAIN: 0.39, GOOD: 0.36}

_VoteCounts = Sequence[tuple[tuple[int, ...], int]]
_VoteRates = Sequence[Mapping[int, float]]


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on the `compute_text_metrics` columns. The rule abstains if neither is true."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("capitals", bad="n_capitals > 0.5 * word_chars"),
    LabelingRule("exclamations", bad="n_exclamations > 0.25 * n_words"),
    LabelingRule(
        "clutter", bad="n_marks > 0.6 * n_words", good="n_marks < 0.35 * n_words"
    ),
    LabelingRule(
        "legible",
        bad="n_legible < 0.75 * word_chars",
        good="n_legible > 0.92 * word_chars",
    ),
    LabelingRule("stray_marks", bad="n_bare_marks > 0.2 * n_words"),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    LabelingRule("stop_words", good="n_stop_words > 0.1 * n_words"),
    LabelingRule(
        "variety", bad="n_distinct_words < least(0.5 * n_words, 3 * sqrt(n_words))"
    ),
    LabelingRule("stutter", bad="n_doubled_words > 0.25 * n_words"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's vote probabilities per class."""

    rules: Sequence[LabelingRule]
    share_good: float
    on_good: _VoteRates
    on_bad: _VoteRates

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        prior_good = self.share_good
        prior_bad = 1 - self.share_good
        return {
            rule.name: (prior_good * on_good[GOOD] + prior_bad * on_bad[BAD])
            / (prior_good * (1 - on_good[ABSTAIN]) + prior_bad * (1 - on_bad[ABSTAIN]))
            for rule, on_good, on_bad in zip(self.rules, self.on_good, self.on_bad)
        }

    def log_odds(self) -> tuple[float, list[dict[int, float]]]:
        """Return the prior log odds of being good and each rule's log-likelihood ratio per vote."""
        return math.log(self.share_good / (1 - self.share_good)), [
            {vote: math.log(on_good[vote] / on_bad[vote]) for vote in VOTES}
            for on_good, on_bad in zip(self.on_good, self.on_bad)
        ]

    def judge(self, metrics_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the `base_failed`, `kept` and `p_good` (posterior probability) columns."""
        logit, weights = self.log_odds()
        for rule, weight in zip(self.rules, weights):
            logit = logit + F.lit([weight[vote] for vote in VOTES])[rule.vote() - BAD]
        p_good = 1 / (1 + F.exp(-F.lit(logit)))
        is_kept = ~_fails_base_checks() & (p_good >= threshold)
        return metrics_df.withColumns(
            {"base_failed": _fails_base_checks(), "kept": is_kept, "p_good": p_good}
        )


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the text metrics, `base_failed`, `kept` and `p_good` in a single scan.

    Null, empty, too short or highly repetitive texts are rejected regardless of the votes.
    Returns one row per input row, even for null or duplicate ids. Other columns are ignored.
    """
    metrics_df = materialize(compute_text_metrics(docs, F.col("doc_id")), "measures")
    return fit_label_model(metrics_df, rules).judge(metrics_df, threshold)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all columns unchanged."""
    metrics_df = materialize(
        compute_text_metrics(docs, text_digest().alias("digest")), "measures"
    )
    rejected_df = (
        fit_label_model(metrics_df, rules)
        .judge(metrics_df, threshold)
        .filter("NOT kept")
    )
    return exclude_by_digest(
        docs, materialize(rejected_df.select("digest").distinct(), "rejected")
    )


def compute_text_metrics(docs: DataFrame, key: Column) -> DataFrame:
    """Return each row's `key` and metrics computed over its full `text`, without a shuffle.

    Words are split on ASCII whitespace. Null is treated as an empty string.
    """
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    # Strip ASCII lowercase letters and whitespace so that the character counts scan less data.
    rare_chars = F.regexp_replace(text, r"[a-z\s]+", "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_metrics(parsed: Column) -> Column:
        words = parsed["words"]
        rare_chars = parsed["rare"]
        lines = parsed["lines"]
        word_chars = parsed["word_chars"]
        hashes = parsed["hashes"]

        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(rare_chars, f"[^{char_class}]+", ""))

        def equals_previous(word_hash: Column, index: Column) -> Column:
            return word_hash == F.get(hashes, index - 1)

        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars(r"#*$%\&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, hashes),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(*STOP_WORDS))
            ),
            "n_doubled_words": F.size(F.filter(hashes, equals_previous)),
            "n_legible": word_chars
            - F.length(F.regexp_replace(rare_chars, r"[\p{L}\p{M}\p{N}]+", "")),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_marks": count_chars(r"\p{P}\p{S}"),
            "n_bare_marks": F.regexp_count(text, F.lit(_PUNCTUATION_WORD_PATTERN)),
            "n_exclamations": count_chars("!"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    def build_parsed_text(words: Column) -> Column:
        return F.struct(
            words.alias("words"),
            F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            rare_chars.alias("rare"),
            lines.alias("lines"),
        )

    # A generator stops the optimizer from duplicating this work in downstream filters and projections.
    return docs.select(
        key,
        F.inline_outer(
            F.transform(F.array(_let(words, build_parsed_text)), compute_metrics)
        ),
    )


def fit_label_model(
    metrics_df: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the label model with EM on all documents, aggregated to a count per vote combination.

    There are at most 3 ** MAX_RULES combinations. A prior that rules are better than chance,
    weighted as a few dozen documents, prevents label switching and keeps the fit stable on small
    or empty tables.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can be weighed together")
    vote_rows = (
        metrics_df.groupBy(F.array(*(rule.vote() for rule in rules))).count().collect()
    )
    vote_counts = sorted((tuple(votes), count) for votes, count in vote_rows)

    model = _m_step(rules, [], [])
    for _ in range(max_iterations):
        previous_model = model
        model = _m_step(rules, vote_counts, _e_step(model, vote_counts))
        if abs(model.share_good - previous_model.share_good) < 1e-9:
            break
    return model


def _e_step(model: LabelModel, vote_counts: _VoteCounts) -> list[float]:
    """Return the posterior probability of being good for each vote combination."""
    prior_logit, weights = model.log_odds()
    logits = (
        prior_logit + sum(map(dict.get, weights, votes)) for votes, _ in vote_counts
    )
    return [(1 + math.tanh(logit / 2)) / 2 for logit in logits]


def _m_step(
    rules: Sequence[LabelingRule], vote_counts: _VoteCounts, p_good: Sequence[float]
) -> LabelModel:
    """Return the maximum a posteriori model given `p_good` for each vote combination."""

    def estimate_rates(
        posteriors: Sequence[float], prior: Mapping[int, float]
    ) -> tuple[float, _VoteRates]:
        rule_counts = [
            {vote: _PRIOR_DOCUMENTS * prior[vote] for vote in VOTES} for _ in rules
        ]
        expected_docs = 0.0
        for (votes, count), posterior in zip(vote_counts, posteriors):
            expected_docs += count * posterior
            for by_vote, vote in zip(rule_counts, votes):
                by_vote[vote] += count * posterior
        total = expected_docs + _PRIOR_DOCUMENTS
        return expected_docs, [
            {vote: by_vote[vote] / total for vote in VOTES} for by_vote in rule_counts
        ]

    n_good, on_good = estimate_rates(p_good, _VOTE_PRIOR_GIVEN_GOOD)
    n_bad, on_bad = estimate_rates(
        [1 - posterior for posterior in p_good], _VOTE_PRIOR_GIVEN_BAD
    )
    prior_good = (n_good + _PRIOR_DOCUMENTS * _PRIOR_GOOD_FRACTION) / (
        n_good + n_bad + _PRIOR_DOCUMENTS
    )
    return LabelModel(rules, prior_good, on_good, on_bad)


def _fails_base_checks() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by any `REPEAT_WINDOW`-word window that occurs more than once.

    Hashes select the few candidate duplicates. Only those are built as strings and compared exactly.
    """

    def find_duplicate_starts(
        starts: Column, key_fn: Callable[[Column], Column]
    ) -> Column:
        keyed = F.transform(
            starts,
            lambda start: F.struct(key_fn(start).alias("key"), start.alias("at")),
        )
        return _let(F.sort_array(keyed), select_adjacent_duplicates)

    def select_adjacent_duplicates(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["key"].isin(
                *(F.get(sorted_windows, index + offset)["key"] for offset in (-1, 1))
            )

        return F.filter(sorted_windows, is_duplicate)["at"]

    def compute_union_size(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    def count_covered_words(window_hashes: Column) -> Column:
        candidates = find_duplicate_starts(starts, lambda pos: window_hashes[pos - 1])
        duplicates = find_duplicate_starts(
            candidates, lambda pos: F.concat_ws(" ", F.slice(words, pos, REPEAT_WINDOW))
        )
        all_distinct = F.size(F.array_distinct(window_hashes)) == F.size(window_hashes)
        return F.when(all_distinct, 0).otherwise(
            _let(F.sort_array(duplicates), compute_union_size)
        )

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    window_hashes = _hash_word_windows(hashes, REPEAT_WINDOW)
    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(window_hashes, count_covered_words)
    ).otherwise(0)


def _hash_word_windows(hashes: Column, width: int) -> Column:
    """Hash the `width`-word window at each position by combining the hashes of its two halves."""
    if width == 1:
        return hashes

    def combine_halves(halves: Column) -> Column:
        return F.transform(
            halves, lambda half, index: F.xxhash64(half, F.get(halves, index + offset))
        )

    offset = width // 2
    return _let(_hash_word_windows(hashes, width - offset), combine_halves)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` reads it repeatedly."""
    return F.transform(F.array(value), body)[0]
