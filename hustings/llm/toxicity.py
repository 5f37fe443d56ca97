"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderators label toxic text but rarely label clean text. Non-negative positive-unlabelled (PU)
learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) needs no clean examples: the loss on clean
text is the loss on unlabelled text minus the part that the class prior attributes to toxic text.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import from_lists, parent_indices, to_lists, to_structs
from hustings.llm.batches import make_text_udf
from hustings.llm.fitting import minimise_with_adam, sample_texts
from hustings.llm.words import WordSpans, hash_spans
from hustings.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3
_STEM_BYTES = (4, 5, 6)
# Chi-squared critical value for p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
_TYPICAL_WORDS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed words and stems."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1; null or empty text scores like any non-toxic text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, term_indices, values = _extract_features(texts, self.terms)
            margins = (
                np.bincount(rows, self.weights[term_indices] * values, len(texts))
                + self.bias
            )
            return pa.array(_sigmoid(margins))

        return make_text_udf(score_batch, "double")(F.lower(text))


def train_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Fit a model with the ``confirmed`` ids as positives and all ``documents`` as unlabelled.

    ``prior`` is the estimated fraction of documents that are toxic. Training uses the full text of
    at most ``max_confirmed`` toxic and ``max_unlabelled`` unlabelled documents, and learns a
    weight for every term associated with the toxic ones. Null ids are ignored and duplicate ids
    count once. With no confirmed documents, as in an empty table, the model flags nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")

    def sample(ids: DataFrame, label: bool, limit: int) -> DataFrame:
        return sample_texts(
            documents, ids.select("doc_id", F.lit(label).alias("label")), limit
        )

    with scratch_scope(documents.sparkSession):
        positive = sample(confirmed, True, max_confirmed)
        unlabelled = sample(documents, False, max_unlabelled)
        examples = materialize(
            positive.union(unlabelled).withColumn("text", F.lower("text"))
        )
        label_counts = dict(examples.groupBy("label").count().collect())
        if True not in label_counts:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        terms = _select_significant_terms(
            examples, label_counts[True] / label_counts[False], prior
        )

        def vectorize(texts: pa.Array) -> pa.Array:
            rows, term_indices, values = _extract_features(texts, terms)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            return to_lists(to_structs(term=term_indices, value=values), offsets)

        vector = make_text_udf(vectorize, "array<struct<term: long, value: double>>")(
            "text"
        )
        table = examples.select("label", "doc_id", vector.alias("vector")).toArrow()
    table = table.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    params = _minimise_risk(
        table["vector"].combine_chunks(), table["label"].to_numpy(), len(terms), prior
    )
    return ToxicityModel(terms, params[:-1], float(params[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    Each row is scored independently on its full text, so duplicate rows and null ids are
    preserved. Existing columns with these two names are overwritten.
    """
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose full text scores below ``threshold``, unchanged.

    Null or empty text scores like any non-toxic text. Duplicate rows, null ids and all columns
    are preserved, and empty input gives empty output.
    """
    return documents.where(model.score("text") < threshold)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _hash_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and of its stems (fixed-length prefixes)."""
    text_indices = [words.owners()]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        text_indices.append(text_indices[0][long_words])
        hashes.append(
            ~hash_spans(
                words.data, words.starts[long_words], np.full(len(long_words), size)
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    text_indices, terms = _hash_terms(WordSpans(texts, bare=True))
    first = np.flatnonzero(~pd.Index(terms + text_indices).duplicated())
    first = first[np.argsort(text_indices[first], kind="stable")]
    return to_lists(
        terms[first], np.searchsorted(text_indices[first], np.arange(len(texts) + 1))
    )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix of log-scaled term counts in COO form: rows, columns and values.

    Counts are normalized by text length to avoid false positives on long texts.
    """
    words = WordSpans(texts, bare=True)
    text_indices, terms = _hash_terms(words)
    columns = pd.Index(vocabulary).get_indexer(terms)
    flat_indices, counts = np.unique(
        (text_indices * len(vocabulary) + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(vocabulary), 1))
    return (
        rows,
        columns,
        np.log2(1 + counts) / np.sqrt(1 + words.counts[rows] / _TYPICAL_WORDS),
    )


def _select_significant_terms(
    examples: DataFrame, ratio: float, prior: float
) -> np.ndarray:
    """Select the terms that are significantly overrepresented in confirmed documents.

    ``ratio`` is the number of confirmed examples per unlabelled one. A document containing the
    term must also have an estimated probability of at least 0.4 of being toxic.
    """
    with_terms = examples.withColumn(
        "terms", make_text_udf(_distinct_terms, "array<long>")("text")
    )
    observed = F.col("seen")
    expected = F.col("expected")
    counts = (
        with_terms.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("label").alias("seen"),
            (ratio * (F.count_if(~F.col("label")) + 0.5)).alias("expected"),
        )
    )
    significant_terms = (
        counts.where((observed > expected) & (prior * observed >= 0.4 * expected))
        .withColumn(
            "surprise",
            2 * (observed * F.log(observed / expected) - observed + expected),
        )
        .where(F.col("surprise") >= _SIGNIFICANCE_THRESHOLD)
    )
    return np.sort(significant_terms.select("term").toArrow()["term"].to_numpy())


def risk_gradient(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk (sigmoid loss) with respect to the margins.

    A negative estimate of the loss on clean text indicates overfitting. In that case the gradient
    of the negated estimate is returned, so that a descent step moves it back towards zero.
    """
    probabilities = _sigmoid(margins)
    toxic_weights = is_positive * prior / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    weights = (
        clean_weights - toxic_weights
        if clean_weights @ probabilities >= 0
        else -clean_weights
    )
    return weights * probabilities * (1 - probabilities)


def _minimise_risk(
    vectors: pa.Array,
    is_positive: np.ndarray,
    term_count: int,
    prior: float,
    l2_penalty: float = 1e-4,
) -> np.ndarray:
    """Minimise the PU risk with Adam and return the term weights, followed by the bias."""
    entries, offsets = from_lists(vectors)
    rows = parent_indices(offsets)
    term_indices, values = (field.to_numpy() for field in entries.flatten())

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(rows, params[term_indices] * values, len(is_positive))
            + params[-1]
        )
        margin_grads = risk_gradient(margins, is_positive, prior)
        weight_grads = np.bincount(
            term_indices, margin_grads[rows] * values, term_count
        )
        return np.append(weight_grads, margin_grads.sum()) + l2_penalty * params

    initial_params = np.append(np.ones(term_count), -2.0)
    return minimise_with_adam(compute_gradient, initial_params, steps=300, rate=0.1)
