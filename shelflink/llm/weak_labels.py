"""Weak supervision: heuristic labeling functions vote, and their accuracies are estimated from their agreement."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, lit

# SQL over the counts of ``text_statistics``: true votes for a good document, false for a bad one, and null abstains.
LABELING_FUNCTIONS = {
    "symbols": "CASE WHEN n_symbols > 2 + 0.1 * n_words THEN false END",
    "shouting": "CASE WHEN n_capitals > 5 + 0.3 * word_chars THEN false END",
    "numbers": "CASE WHEN n_digits > 10 + 0.4 * word_chars THEN false END",
    "stutter": "CASE WHEN n_echo_words > 2 + 0.25 * n_words THEN false END",
    "loops": "CASE WHEN n_repeat_words > 0.8 * n_words THEN false END",
    "punctuation": """CASE WHEN n_marks > 5 + 0.5 * n_words THEN false
        WHEN n_marks BETWEEN 0.03 * n_words AND 2 + 0.3 * n_words AND n_new_pairs > 0.7 * n_words THEN true END""",
    "variety": """CASE WHEN n_new_pairs <= 0.4 * n_words THEN false
        WHEN n_new_pairs > 0.7 * n_words AND n_symbols + n_digits <= 0.02 * word_chars THEN true END""",
    "letters": """CASE WHEN n_marks + n_digits + n_capitals > 20 + 0.3 * word_chars THEN false
        WHEN n_marks + n_digits + n_capitals < 0.1 * word_chars AND n_new_pairs > 0.5 * n_words THEN true END""",
}

BAD, GOOD, ABSTAIN = range(3)
# Caps the vote patterns collected to the driver at 3 ** 12, regardless of the number of documents.
MAX_LABELING_FUNCTIONS = 12


def votes(labeling_functions: Mapping[str, str]) -> Column:
    """Build an array column with each labeling function's vote on a row."""
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there must be from 1 to {MAX_LABELING_FUNCTIONS} labellers")
    return array(
        *(
            coalesce(expr(rule).cast("int"), lit(ABSTAIN))
            for rule in labeling_functions.values()
        )
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Models labeling functions as conditionally independent given the true class (Dawid and Skene, 1979).

    ``chances[true_class, labeling_function, vote]`` is the probability of a vote. Abstaining counts as a vote, because
    an abstention is informative when a labeling function only ever casts negative votes.
    """

    prior: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_steps: int = 500
    ) -> "LabelModel":
        """Fit to vote patterns and their counts by expectation-maximization, initialized from the majority vote."""
        one_hot = patterns[:, :, None] == np.arange(3)
        p_good = (one_hot[:, :, GOOD].sum(axis=1) + 0.5) / (
            (patterns != ABSTAIN).sum(axis=1) + 1
        )
        for _ in range(max_steps):
            weights = counts * np.stack([1 - p_good, p_good])
            vote_counts = np.einsum("tp,plv->tlv", weights, one_hot) + 0.5
            model = cls(
                (weights.sum(axis=1) + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    @classmethod
    def learn(cls, df: DataFrame, n_labeling_functions: int) -> "LabelModel":
        """Fit to the ``votes`` column, which Spark first aggregates to one count per pattern."""
        pattern_counts = df.groupBy("votes").count().toArrow()
        patterns = (
            pattern_counts["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_labeling_functions)
        )
        return cls.fit(patterns, pattern_counts["count"].to_numpy())

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each vote pattern."""
        log_likelihood_ratios = np.log(self.chances[GOOD] / self.chances[BAD])[
            np.arange(patterns.shape[1]), patterns
        ]
        return sigmoid(
            np.log(self.prior[GOOD] / self.prior[BAD])
            + log_likelihood_ratios.sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeling function's estimated accuracy, excluding abstentions."""
        joint = self.prior[:, None, None] * self.chances[:, :, :ABSTAIN]
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint.sum(axis=(0, 2))
