"""Distinguish random strings from ordinary identifiers using two character-level Markov chains.

Training counts character transitions in labelled samples with Spark. The model is a table of
log-likelihood ratios embedded in the query plan as one literal, so scoring runs entirely in the JVM.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import sanitize_text
from starloom.llm.sampling import bounded_sample, take_by_hash

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Interpolation weight of the character-class model in each chain. This smoothing keeps words from
# languages missing from the samples from scoring as random just because their bigrams are unseen.
CLASS_WEIGHT = 0.5

# SQL expressions that format a phrase as an identifier, or encode a digest as a key.
IDENTIFIER_STYLES = (
    "replace(lower(phrase), ' ', '_')",
    "replace(lower(phrase), ' ', '-')",
    "replace(phrase, ' ', '/')",
    "replace(phrase, ' ', '')",
    "replace(initcap(phrase), ' ', '')",
    "replace(upper(phrase), ' ', '_')",
    "concat_ws('_', replace(phrase, ' ', '_'), pmod(hash(phrase), 3000))",
    "concat_ws('-', pmod(hash(phrase), 3000), pmod(hash(phrase), 97), replace(phrase, ' ', '-'))",
    "replace(phrase, ' ', repeat(substr('-_/+xXA0', 1 + pmod(hash(phrase), 8), 1), 4))",
)
KEY_STYLES = (
    "hex(digest)",
    "lower(hex(digest))",
    "base64(digest)",
    "translate(base64(digest), '+/', '-_')",
    "translate(base64(digest), '+/', '')",
    "conv(hex(left(digest, 8)), 16, 36) || conv(hex(substr(digest, 9, 8)), 16, 36)",
    "lower(conv(hex(left(digest, 8)), 16, 36) || conv(hex(substr(digest, 9, 8)), 16, 36))",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every character bigram over ``ALPHABET``."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Train on all samples, each with a string ``value`` and an ``is_random`` label.

        Nulls and characters outside the alphabet are skipped. With no samples, every score is 0.
        """
        bigrams = samples.select(
            "is_random", F.explode(_transitions(F.col("value"))).alias("step")
        )
        counts = bigrams.groupBy("step").agg(
            F.expr("count_if(is_random) AS random"),
            F.expr("count_if(NOT is_random) AS ordinary"),
        )
        all_bigrams = samples.sparkSession.range(len(ALPHABET) ** 2).toDF("step")
        table = all_bigrams.join(counts, "step", "left").fillna(0)
        log_ratio = F.log(
            _transition_probability(F.col("random"))
            / _transition_probability(F.col("ordinary"))
        )
        return cls(
            tuple(
                value for _, value in sorted(table.select("step", log_ratio).collect())
            )
        )

    def score(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string. Positive scores suggest it is random."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        bigrams = F.array_compact(_transitions(value))
        return F.aggregate(bigrams, F.lit(0.0), lambda acc, bigram: acc + table[bigram])


def bootstrap_samples(
    docs: DataFrame,
    max_documents: int = 1_000,
    max_phrases: int = 20_000,
    text: str = "text",
) -> DataFrame:
    """Generate samples from an unlabelled corpus: one key and one identifier per sampled phrase.

    Identifiers are built from the corpus's own words, so that its language is treated as ordinary.
    Keys are digests in encodings commonly used for credentials, and are labelled as random.
    """
    texts = bounded_sample(
        docs.select(sanitize_text(text).alias("text")), max_documents
    )
    word_trigrams = F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z])[A-Za-z]+( [A-Za-z]+){2}"), 0
    )
    phrases = texts.select(F.explode(word_trigrams).alias("phrase")).distinct()
    sampled = take_by_hash(phrases, max_phrases)
    return sampled.selectExpr(
        "phrase", "left(unhex(sha2(phrase, 256)), 24) AS digest"
    ).selectExpr(
        f"stack(2, {_pick_style_sql(KEY_STYLES)}, true, {_pick_style_sql(IDENTIFIER_STYLES)}, false)"
        " AS (value, is_random)"
    )


def _pick_style_sql(styles: tuple[str, ...]) -> str:
    return f"elt(int(1 + pmod(xxhash64(digest), {len(styles)})), {', '.join(styles)})"


def _transitions(value: Column) -> Column:
    """Encode each bigram as an index, or null if either character is outside the alphabet."""
    char_indices = F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(ALPHABET), character) - 1
    )
    return F.zip_with(
        char_indices,
        F.slice(char_indices, 2, F.length(value)),
        lambda left, right: F.when(
            F.least(left, right) >= 0, left * len(ALPHABET) + right
        ),
    )


def _transition_probability(count: Column) -> Column:
    """Return P(next character | current), interpolated with the class transition probability."""
    from_char = F.expr(f"step DIV {len(ALPHABET)}")
    to_char = F.col("step") % len(ALPHABET)
    classes = F.lit(
        [class_id for class_id, chars in enumerate(CHARACTER_CLASSES) for _ in chars]
    )
    from_class = classes[from_char.cast("int")]
    to_class = classes[to_char.cast("int")]
    class_size = F.lit([len(chars) for chars in CHARACTER_CLASSES])[to_class]

    def sum_counts(*extra_keys: Column) -> Column:
        return F.sum(count).over(Window.partitionBy(from_class, *extra_keys))

    class_prob = (
        (sum_counts(to_class) + 1)
        / (sum_counts() + len(CHARACTER_CLASSES))
        / class_size
    )
    char_prob = (count + class_prob) / (sum_counts(from_char) + 1)
    return CLASS_WEIGHT * class_prob + (1 - CLASS_WEIGHT) * char_prob
