"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A clause's weight depends on its attacks, their targets, and whether they are negated or in reported speech (see
`toxicity_grammar`). A text's score is a logistic function of its total clause weight and its weight per word.
Language-specific insults and the logistic coefficients are learned from labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ratemart.llm import toxicity_grammar as grammar
from ratemart.llm.corpus import map_texts, with_struct_fields
from ratemart.llm.shingles import min_hashes, shingle_sets
from ratemart.llm.tokens import RaggedArray, tokenize
from ratemart.llm.training import fit_logistic, labelled_sample, sigmoid
from ratemart.session import materialize

REJECT_THRESHOLD = 0.7

_STEM_LENGTH = 5
_SENTENCE_WORDS = 30
_CLAUSE_TYPE = pa.struct(
    {"pattern": pa.string(), "weight": pa.float64(), "words": pa.string()}
)
_SCORES_TYPE = pa.struct(
    {
        "toxicity": pa.float64(),
        "weight": pa.float64(),
        "n_words": pa.int64(),
        "clauses": pa.list_(_CLAUSE_TYPE),
    }
)


class _Match(NamedTuple):
    """A matched clause's token span, highest-weighted pattern, and total weight across patterns."""

    span: slice
    pattern: str
    weight: float


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon and logistic coefficients for scoring toxicity.

    `insults` maps lowercase words and stems (five letters followed by `*`) to strengths between 0 and 1.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(grammar.COMMON_INSULTS, 1.0)
    )
    coefficients: tuple[float, ...] = (-6.0, 5.5, 0.5)

    def score(self, texts: pa.Array) -> pa.StructArray:
        tokens = tokenize(texts)
        words = tokens.lower_vocabulary
        is_word = pc.match_substring_regex(words, r"^[\pL\pN]").to_numpy(
            zero_copy_only=False
        )
        strengths = np.maximum(
            _look_up(words, self.insults, 0.0),
            _look_up(_stems(words), self.insults, 0.0),
        )
        open_class = np.select(
            [strengths > 0, is_word], [grammar.INSULT, grammar.WORD], grammar.LINK
        )
        closed_class = _look_up(words, grammar.WORD_CLASSES, -1)
        symbols = tokens.look_up(
            np.where(closed_class < 0, open_class, closed_class).astype(np.int8)
        )

        matches = list(
            _match_clauses(
                symbols,
                tokens.look_up(np.where(closed_class < 0, strengths, 1.0)).values,
            )
        )
        vocab = tokens.vocabulary.to_numpy(zero_copy_only=False)
        clauses = [
            (
                match.pattern,
                match.weight,
                " ".join(vocab[tokens.ids.values[match.span]]),
            )
            for match in matches
        ]
        offsets = np.searchsorted(
            [match.span.start for match in matches], symbols.offsets
        )
        clause_weights = RaggedArray(
            np.array([match.weight for match in matches], float), offsets
        )

        weight = clause_weights.reduce(np.add)
        n_words = tokens.look_up(is_word.astype(np.int64)).reduce(np.add)
        clause_lists = pa.ListArray.from_arrays(
            clause_weights.offsets.astype(np.int32), pa.array(clauses, _CLAUSE_TYPE)
        )
        toxicity = sigmoid(_features(weight, n_words) @ self.coefficients)
        return pa.StructArray.from_arrays(
            [toxicity, weight, n_words, clause_lists], type=_SCORES_TYPE
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full `text`, adding `toxicity` (0 to 1), the matched `clauses`, their total `weight`, and `n_words`.

    Null and empty texts get the same score as any text without a match. All rows are kept, including duplicates and
    null ids. Existing columns with those four names are overwritten and the rest pass through. No shuffle is needed.
    """
    return with_struct_fields(docs, _score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with their columns unchanged."""
    return docs.where(_score_column(docs.sparkSession, model)["toxicity"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    seed_terms: Iterable[str] = tuple(grammar.COMMON_INSULTS),
) -> ToxicityModel:
    """Learn up to `max_terms` insults and the logistic coefficients from up to `max_examples` labelled documents.

    `labels` has `doc_id` and `label` columns (see `labelled_sample`). If either class is missing, return the
    untrained model with `seed_terms` as its lexicon.
    """
    sample = materialize(labelled_sample(docs, labels, max_examples))
    deduped = sample.join(
        F.broadcast(materialize(_find_near_duplicates(sample))), "draw", "left_anti"
    )
    class_counts = dict(deduped.groupBy("label").count().collect())
    model = ToxicityModel(dict.fromkeys(seed_terms, 1.0))
    if len(class_counts) < 2:
        return model

    learned_insults = _learn_insults(
        deduped, class_counts, list(model.insults), max_terms
    )
    model = replace(model, insults={**model.insults, **learned_insults})
    scored = (
        score_toxicity(deduped, model)
        .select("draw", "label", "weight", "n_words")
        .toArrow()
        .sort_by("draw")
    )
    features = _features(scored["weight"].to_numpy(), scored["n_words"].to_numpy())
    coefficients = fit_logistic(
        features, scored["label"].to_numpy(), np.array(model.coefficients)
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_texts(
        spark,
        lambda texts: broadcast_model.value.score(texts),
        from_arrow_type(_SCORES_TYPE),
    )


def _match_clauses(symbols: RaggedArray, strengths: np.ndarray) -> Iterable[_Match]:
    """Yield grammar matches in clause order. Clauses without an insult or harm word can't match and are skipped."""
    transducer = grammar.clause_grammar()
    classes = _drop_unclosed_quotes(symbols)
    stops = np.flatnonzero(classes == grammar.STOP)
    quotes = np.flatnonzero(classes == grammar.QUOTE)
    bounds = np.sort(np.concatenate([symbols.offsets, stops, stops + 1]))
    attacks = np.flatnonzero((classes == grammar.INSULT) | (classes == grammar.HARM))
    for clause_idx in np.unique(np.searchsorted(bounds, attacks, side="right")):
        start = bounds[clause_idx - 1]
        end = bounds[clause_idx]
        prefix = grammar.QUOTE if np.searchsorted(quotes, start) % 2 else grammar.LINK
        weights = transducer.weigh(
            [prefix, *classes[start:end].tolist()],
            [1.0, *strengths[start:end].tolist()],
        )
        if weights:
            yield _Match(
                slice(start, end),
                grammar.pattern_name(max(weights, key=weights.get)),
                sum(weights.values()),
            )


def _drop_unclosed_quotes(symbols: RaggedArray) -> np.ndarray:
    """Reclassify each text's unclosed quotation mark as `LINK` so later attacks aren't discounted as quoted speech."""
    classes = symbols.values.copy()
    quotes = np.flatnonzero(classes == grammar.QUOTE)
    quote_offsets = np.searchsorted(quotes, symbols.offsets)
    classes[quotes[quote_offsets[1:][np.diff(quote_offsets) % 2 == 1] - 1]] = (
        grammar.LINK
    )
    return classes


def _features(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log-scaled total weight, and log-scaled weight per 100 words.

    Word counts are floored at one sentence's length so a weak match in a very short text doesn't get a high density.
    """
    weight_per_100_words = 100 * weight / np.maximum(n_words, _SENTENCE_WORDS)
    return np.column_stack(
        [np.ones(len(weight)), np.log1p(weight), np.log1p(weight_per_100_words)]
    )


def _look_up(words: pa.Array, table: Mapping[str, float], default: float) -> np.ndarray:
    indices = pc.index_in(words, value_set=pa.array(list(table), words.type)).fill_null(
        len(table)
    )
    return np.array([*table.values(), default])[indices.to_numpy()]


def _stems(words: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(words, _STEM_LENGTH, 2**30, "*")


def _find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return the `draw` of each example that shares any of its four MinHashes with an earlier example.

    Without deduplication, every rare word in a frequently copied toxic text would be learned as an insult.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = min_hashes(shingle_sets(texts), 4).astype(
            np.int64
        ) * 4 + np.arange(4)
        return pa.array(signatures.tolist(), pa.list_(pa.int64()))

    hashes = sample.select(
        "draw",
        F.explode(
            map_texts(sample.sparkSession, compute_signatures, "array<long>")
        ).alias("hash"),
    )
    first_seen_counts = (
        hashes.groupBy("hash").agg(F.min("draw").alias("draw")).groupBy("draw").count()
    )
    return sample.select("draw").join(
        first_seen_counts.where(F.col("count") == 4), "draw", "left_anti"
    )


def _learn_insults(
    sample: DataFrame,
    class_counts: Mapping[int, int],
    seed_terms: list[str],
    max_terms: int,
) -> dict:
    """Learn a mapping from insult terms to their strengths.

    Strength is the fraction of a term's texts that are toxic, times the posterior probability that it is an insult.
    The posterior compares two hypotheses: the term's texts are clean at 1/20 of the base rate, or at the base rate.
    A stem is counted once per distinct matching word in a text.
    """

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts, marks=False)
        words = tokens.lower_vocabulary.cast(pa.string()).dictionary_encode()
        word_ids = tokens.look_up(words.indices.to_numpy()).distinct()
        return word_ids.with_values(words.dictionary.take(word_ids.values)).to_arrow()

    words = F.explode(
        map_texts(sample.sparkSession, extract_distinct_words, "array<string>")
    ).alias("word")
    stem = F.when(
        F.length("word") >= _STEM_LENGTH,
        F.concat(F.left("word", F.lit(_STEM_LENGTH)), F.lit("*")),
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("clean")
    is_seed = F.col("term").isin(seed_terms)
    n_examples = sum(class_counts.values())
    clean_rate = class_counts[0] / n_examples
    prior_log_odds = F.when(is_seed, math.log(20)).otherwise(-math.log(n_examples))
    log_odds = (
        prior_log_odds
        + n_toxic * math.log((1 - clean_rate / 20) / (1 - clean_rate))
        - n_clean * math.log(20)
    )
    strength = n_toxic / (n_toxic + n_clean) / (1 + F.exp(-log_odds))
    return dict(
        sample.select("draw", "label", words)
        .withColumn("term", F.explode(F.array("word", stem)))
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - F.col("label")).alias("clean"),
            (F.min("draw") < F.max("draw")).alias("in_several_texts"),
        )
        .where(is_seed | F.col("in_several_texts") & (log_odds > 0))
        .orderBy(is_seed.desc(), log_odds.desc(), "term")
        .limit(max_terms)
        .select("term", F.when(log_odds > 0, strength).otherwise(0.0))
        .collect()
    )
