"""Lexicon-based toxicity scoring by term weight per word, with weights and calibration learned from labels."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import Lookup, with_struct_fields
from wickline.llm.lexicon import Lexicon, normalize_text
from wickline.llm.texts import decode_texts, make_text_udf
from wickline.session import materialize

# English insults and threats that seed the lexicon before training.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "disgusting",
    "dumbass",
    "fuck you",
    "go to hell",
    "i hate you",
    "idiot",
    "idiots",
    "imbecile",
    "kill yourself",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "piece of shit",
    "scum",
    "scumbag",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
# Benign phrases that contain a seed term.
EXCEPTION_PHRASES = (
    "gainers and losers",
    "idiot proof",
    "keep it simple stupid",
    "pond scum",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "winners and losers",
)
MAX_EXAMPLES = 200_000
MAX_WEIGHT = 5.0
MIN_WEIGHT = 0.05
# Length smoothing: added to every word count so that one match in a short text does not saturate the score.
PADDING_WORDS = 100
# Pseudo-count of toxic examples added to each seed term.
SEED_EXAMPLES = 10
# Prior log odds against a word being toxic.
PRIOR_EVIDENCE = 5.0
# Prior rates (term weight per word) for clean and toxic text.
CLEAN_RATE, TOXIC_RATE = 0.002, 0.05

_RESULT_TYPE = pa.struct([("toxic_weight", pa.float64()), ("score", pa.float64())])


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and calibration. The odds of toxicity are ``(weight per word / pivot) ** steepness``."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, MAX_WEIGHT)
    )
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    pivot: float = math.sqrt(CLEAN_RATE * TOXIC_RATE)
    steepness: float = 2.0


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``toxic_weight`` (total weight of matched terms) and a ``score`` in [0, 1]. Both are 0 if no term matches."""
    score_batch = partial(
        _score_texts,
        lexicon=Lexicon(model.weights, model.exceptions),
        pivot=model.pivot,
        power=model.steepness,
    )
    return with_struct_fields(docs, make_text_udf(score_batch, _RESULT_TYPE)("text"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``max_examples`` ids by hash and extends the seeds with every word in the sample whose weight
    reaches ``MIN_WEIGHT``. Null ids and null labels are ignored. Duplicate texts count as one example, which is toxic
    if any of its labels is. Falls back to a seed-only model unless both classes are present.
    """
    is_toxic = F.max(F.col("toxic").cast("int") == 1).alias("toxic")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(is_toxic)
    )
    # Every partition contributes its own top-k to the limit, so prefilter ids whose hash is too high to be sampled.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.filter(
        sample_key * doc_labels.count() <= 2 * max_examples + 100
    )
    sample = Lookup(candidates.orderBy(sample_key).limit(max_examples), ["doc_id"])
    examples = materialize(
        sample.join(docs.select("doc_id", "text"), "text").groupBy("text").agg(is_toxic)
    )

    words = make_text_udf(_distinct_words, pa.list_(pa.string()))("text")
    occurrences = examples.select("toxic", words.alias("terms")).select(
        "toxic", F.explode("terms").alias("term")
    )
    term_counts = materialize(
        occurrences.groupBy("term").agg(
            F.count_if("toxic").alias("toxic"), F.count("*").alias("total")
        )
    )
    base_rate = term_counts.agg(F.try_divide(F.sum("toxic"), F.sum("total"))).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel(dict.fromkeys(seeds, MAX_WEIGHT), exceptions)

    terms, toxic, clean = _select_candidate_terms(term_counts, base_rate, seeds)
    # Calibrate on leave-one-out weights, so each example is scored as if it were unseen.
    loo_weights = [
        _compute_term_weights(terms, toxic, clean - 1, base_rate),
        _compute_term_weights(terms, toxic - 1, clean, base_rate),
    ]
    calibration = _fit_calibration(
        examples, [Lexicon(weights, exceptions) for weights in loo_weights]
    )
    return ToxicityModel(
        _compute_term_weights(terms, toxic, clean, base_rate), exceptions, *calibration
    )


def _select_candidate_terms(
    term_counts: DataFrame, base_rate: float, seeds: Sequence[str]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the candidate terms with their toxic and clean example counts.

    Candidates are the seeds and the words that reach ``MIN_WEIGHT`` when one clean example is left out.
    """

    def weight_upper_bound(toxic: pa.Array, total: pa.Array) -> pa.Array:
        return pa.array(
            _weighted_log_odds(
                toxic.to_numpy(), total.to_numpy() - toxic.to_numpy() - 1, base_rate
            )
        )

    seeds = [normalize_text(seed).lower().strip() for seed in seeds]
    is_candidate = (F.col("toxic") > 1) & (
        F.arrow_udf(weight_upper_bound, "double")("toxic", "total") >= MIN_WEIGHT
    )
    candidates = dict.fromkeys(seeds, (SEED_EXAMPLES, 0))
    for term, toxic, total in sorted(
        term_counts.filter(F.col("term").isin(seeds) | is_candidate).collect()
    ):
        candidates[term] = (toxic + SEED_EXAMPLES * (term in seeds), total - toxic)
    return (
        list(candidates),
        *np.array(list(candidates.values()), float).reshape(-1, 2).T,
    )


def _compute_term_weights(
    terms: list[str], toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> dict[str, float]:
    return {
        term: weight
        for term, weight in zip(
            terms, _weighted_log_odds(toxic, clean, base_rate).tolist()
        )
        if weight >= MIN_WEIGHT
    }


def _weighted_log_odds(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each term's capped log odds ratio, weighted by the probability that the association is not due to chance.

    ``base_rate`` is the expected fraction of toxic examples among those containing a neutral word.
    """
    toxic = toxic + base_rate
    clean = np.maximum(clean, 0) + 1 - base_rate
    toxic_log_ratio = np.log(toxic / (toxic + clean) / base_rate)
    clean_log_ratio = np.log(clean / (toxic + clean) / (1 - base_rate))
    log_likelihood_ratio = toxic * toxic_log_ratio + clean * clean_log_ratio
    return np.minimum(toxic_log_ratio - clean_log_ratio, MAX_WEIGHT) * _sigmoid(
        log_likelihood_ratio - PRIOR_EVIDENCE
    )


def _fit_calibration(
    examples: DataFrame, lexicons: Sequence[Lexicon]
) -> tuple[float, float]:
    """Fit the pivot and steepness by logistic regression on a histogram of the examples' log rates."""
    rate = make_text_udf(partial(_rates_by_label, lexicons=lexicons), pa.float64())(
        "text", "toxic"
    )
    bins = (
        examples.select("toxic", rate.alias("rate"))
        .filter("rate > 0")
        .groupBy(F.round(F.log("rate"), 2), "toxic")
    )
    prior_bins = [
        (math.log(CLEAN_RATE), False, SEED_EXAMPLES),
        (math.log(TOXIC_RATE), True, SEED_EXAMPLES),
    ]
    log_rates, is_toxic, counts = np.array(
        sorted([*map(tuple, bins.count().collect()), *prior_bins]), float
    ).T

    default_model = ToxicityModel()
    features = np.column_stack(
        (np.ones_like(log_rates), log_rates - math.log(default_model.pivot))
    )
    prior_coefs = np.array([0, default_model.steepness])
    # Newton steps with a fixed Hessian bound never overshoot (Boehning and Lindsay, 1988). A unit ridge penalty keeps
    # the fit near the default when the classes are separable.
    inv_hessian = np.linalg.inv(features.T * counts @ features / 4 + np.eye(2))
    coefs = prior_coefs
    for _ in range(2000):
        coefs = coefs + inv_hessian @ (
            features.T @ (counts * (is_toxic - _sigmoid(features @ coefs)))
            - (coefs - prior_coefs)
        )
    steepness = max(float(coefs[1]), 1.0)
    return default_model.pivot * math.exp(-coefs[0] / steepness), steepness


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _distinct_words(texts: pa.Array) -> list[list[str]]:
    return [
        list(set(normalize_text(text).lower().split())) for text in decode_texts(texts)
    ]


def _weight_and_rate(text: str, lexicon: Lexicon) -> tuple[float, float]:
    normalized = normalize_text(text)
    weight = lexicon.weigh(normalized)
    return weight, weight / (len(normalized.split()) + PADDING_WORDS)


def _rates_by_label(
    texts: pa.Array, is_toxic: pa.Array, lexicons: Sequence[Lexicon]
) -> list[float]:
    return [
        _weight_and_rate(text, lexicons[label])[1]
        for text, label in zip(decode_texts(texts), is_toxic.to_pylist())
    ]


def _score_texts(
    texts: pa.Array, lexicon: Lexicon, pivot: float, power: float
) -> list[tuple[float, float]]:
    weights_and_rates = (
        _weight_and_rate(text, lexicon) for text in decode_texts(texts)
    )
    return [
        (weight, _sigmoid(power * math.log(rate / pivot)) if rate > 0 else 0.0)
        for weight, rate in weights_and_rates
    ]
