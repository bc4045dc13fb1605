"""Language identification with averaged subword embeddings and a linear softmax classifier.

A text is represented by the mean embedding of its hashed character n-grams (Joulin et al., "Bag of
Tricks for Efficient Text Classification", 2017). The model is trained by stochastic gradient
descent on a bounded sample and broadcast; each text is then scored in full, without a shuffle.

Averaging discards the text length, so the logits are scaled by a power of the subword count. The
scaling is fitted on a separate calibration set, so that the score is the probability of a correct
prediction. Texts with a low score are rejected.
"""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.llm.arrays import (
    Ragged,
    chunked_udf,
    chunks,
    extend_hashes,
    split_words,
    make_struct_array,
)
from indexloom.llm.frames import (
    FOLDS,
    is_held_out,
    let,
    broadcast_model,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 4_000
MIN_SCORE = 0.6
BUCKETS = 2**18
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4
# Each training document yields one example for each of these word counts, so that the model is
# trained and calibrated on short texts as well as long ones.
EXAMPLE_WORDS = (1, 2, 4, 8, 16, 32, 64)
_LETTERS = r"\p{L}\p{M}"
# Scripts without spaces are split into training words of at most this many letters.
_MAX_WORD_LENGTH = 32
_BATCH_SIZE = 32
# Confidence stops growing at about the length of the longest examples.
_EVIDENCE_CAP = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings (one column per bucket), output weights and logit calibration parameters."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and the subword count of each text."""
        words, vocabulary = split_words(texts)
        subwords = _hash_subwords(vocabulary)

        def sum_per_text(word_sums: np.ndarray) -> np.ndarray:
            return words.with_values(word_sums.take(words.values)).sums(np.float64)

        counts = sum_per_text(subwords.lengths)
        sums = [
            sum_per_text(
                subwords.with_values(row.take(subwords.values)).sums(np.float32)
            )
            for row in self.embeddings
        ]
        return (sums / np.maximum(counts, 1)).T @ self.weights, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        scales = self.sharpness * np.minimum(counts, _EVIDENCE_CAP) ** self.growth
        return _softmax(logits * scales[:, None])


def fit(
    docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS, steps: int = 600, seed: int = 0
) -> LanguageModel | None:
    """Train on the ``text`` and non-null ``lang`` of documents that are not held out.

    At most ``max_docs`` documents are sampled by id hash, with an equal share for each language.
    Each contributes at most ``sum(EXAMPLE_WORDS)`` words, evenly spaced over its text. Rows with a
    null id or no letters are skipped, and duplicate rows count once. Returns None if no rows
    remain. ``steps`` is the number of gradient steps; increase it with the number of languages.
    """
    sample = _sample_documents(docs, max_docs)
    if not sample:
        return None
    languages = tuple(sorted({language for language, _ in sample}))
    training, calibration = [], []
    for _, language_docs in itertools.groupby(
        sorted(sample, key=lambda doc: doc[0]), lambda doc: doc[0]
    ):
        for index, doc in enumerate(language_docs, 1):
            (training if index % FOLDS else calibration).append(doc)
    model = _train_sgd(
        languages,
        *_build_examples(training, languages),
        steps,
        np.random.default_rng(seed),
    )
    return _calibrate(model, *_build_examples(calibration or training, languages))


def with_language(
    docs: DataFrame, model: LanguageModel | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``rejected``, based only on ``text``.

    A text is rejected if its score is below ``min_score``, but still gets the most likely language,
    with ties broken alphabetically. A text that is null or has no letters is ``und`` with score 0
    and is rejected. Without a model every text is ``und``, but only null or letterless texts are
    rejected.

    Rows are scored independently, so duplicates are preserved and empty input gives an empty
    result. Existing columns are kept unless an output column has the same name.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_language(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        has_no_letters = ~has_letter.to_numpy(zero_copy_only=False)
        local_model = model_broadcast.value
        if local_model is None:
            undetermined = pa.repeat(UNDETERMINED, len(texts))
            return make_struct_array(
                lang_pred=undetermined,
                score=np.zeros(len(texts)),
                rejected=has_no_letters,
            )
        probabilities = local_model.probabilities(*local_model.logits(texts))
        predictions = pa.array(local_model.languages).take(
            pa.array(probabilities.argmax(axis=1), mask=has_no_letters)
        )
        scores = np.where(has_no_letters, 0.0, probabilities.max(axis=1))
        rejected = has_no_letters | (scores < min_score)
        return make_struct_array(
            lang_pred=predictions.fill_null(UNDETERMINED),
            score=scores,
            rejected=rejected,
        )

    predict_udf = chunked_udf(
        predict_language, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8("text")))


def _hash_subwords(texts: pa.Array) -> Ragged:
    """Return the n-gram hash buckets of each run of letters, padded with a space at both ends."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), f"[^{_LETTERS}]+", " ")
    padded = pc.binary_join_element_wise("", letters.cast(pa.string()), "", " ")
    joined = Ragged.of(padded).values.tobytes().decode()
    code_points = np.frombuffer(
        (joined + " " * MAX_SUBWORD_LENGTH).encode("utf-32-le"), np.uint32
    )
    n_chars = len(joined)
    is_letter = code_points != ord(" ")

    hashes = np.zeros(n_chars, np.uint64)
    buckets = np.empty((n_chars, MAX_SUBWORD_LENGTH), np.int32)
    is_subword = np.empty(buckets.shape, bool)
    for offset in range(MAX_SUBWORD_LENGTH):
        extend_hashes(hashes, code_points[offset : offset + n_chars])
        buckets[:, offset] = hashes & np.uint64(BUCKETS - 1)
        if offset < 2:
            is_subword[:, offset] = (
                is_letter[:n_chars] | is_letter[offset : offset + n_chars]
            )
        else:
            is_subword[:, offset] = (
                is_subword[:, offset - 1] & is_letter[offset - 1 :][:n_chars]
            )
    all_ngrams = Ragged(
        buckets.ravel(), MAX_SUBWORD_LENGTH * pc.utf8_length(padded).to_numpy()
    )
    return all_ngrams.where(is_subword.ravel())


def _sample_documents(docs: DataFrame, max_docs: int) -> list[tuple[str, list[str]]]:
    """Sample up to ``max_docs`` documents and return each one's language and evenly spaced words."""
    labelled = docs.select("doc_id", "lang", "text").where(
        F.isnotnull("lang") & ~is_held_out(F.col("doc_id"))
    )
    language_counts = labelled.groupBy("lang").count().collect()
    if not language_counts:
        return []
    sampling_rates = F.map_from_arrays(
        F.lit([language for language, _ in language_counts]),
        F.lit(
            [max_docs / len(language_counts) / count for _, count in language_counts]
        ),
    )
    # Scale the hash so that roughly each language's quota of documents has a key below 1.
    sample_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5) / sampling_rates[F.col("lang")]

    def subsample_words(words: Column) -> Column:
        stride = F.ceil(F.size(words) / sum(EXAMPLE_WORDS))
        return F.filter(words, lambda _, index: index % stride == 0)

    words = F.regexp_extract_all(
        "text", F.lit(f"[{_LETTERS}]{{1,{_MAX_WORD_LENGTH}}}"), 0
    )
    sampled = labelled.where((sample_key < 1) & F.col("text").rlike(r"\p{L}")).select(
        sample_key.alias("turn"),
        "lang",
        F.array_join(let(words, subsample_words), " ").alias("words"),
    )
    rows = sampled.distinct().orderBy("turn", "lang", "words").limit(max_docs).collect()
    return [(row.lang, row.words.split(" ")) for row in rows]


def _build_examples(
    sample: list[tuple[str, list[str]]], languages: tuple[str, ...]
) -> tuple[pa.Array, np.ndarray]:
    bounds = [0, *itertools.accumulate(EXAMPLE_WORDS)]
    examples = [
        (" ".join(words[start:end]), languages.index(language))
        for language, words in sample
        for start, end in itertools.pairwise(bounds)
        if start < len(words)
    ]
    texts, labels = zip(*examples)
    return pa.array(texts), np.array(labels)


def _train_sgd(
    languages: tuple[str, ...],
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimise cross-entropy by mini-batch SGD, decaying the learning rate linearly from 1 to 0."""
    hashed_chunks = [_hash_subwords(texts[chunk]) for chunk in chunks(texts, 500_000)]
    features = Ragged(*map(np.concatenate, zip(*hashed_chunks)))
    # Subwords unseen in training keep a zero embedding and favour no language.
    embeddings = np.zeros((DIMENSIONS, BUCKETS), np.float32)
    weights = rng.normal(size=(DIMENSIONS, len(languages)))
    for learning_rate in np.linspace(1, 0, steps, endpoint=False):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = features.take(batch_indices)
        buckets, sizes = batch.values.astype(np.intp), np.maximum(batch.lengths, 1)
        means = [
            batch.with_values(row[buckets]).sums(np.float32) for row in embeddings
        ] / sizes
        errors = _softmax(means.T @ weights)
        errors[np.arange(_BATCH_SIZE), labels[batch_indices]] -= 1
        updates = (learning_rate * weights @ errors.T / sizes).astype(np.float32)
        weights -= learning_rate * means @ errors / _BATCH_SIZE
        for row, update in zip(embeddings, updates):
            np.subtract.at(row, buckets, np.repeat(update, batch.lengths))
    if len(languages) < DIMENSIONS:
        # Merging the two linear layers gives the same logits with fewer embedding rows.
        embeddings, weights = (weights.T @ embeddings).astype(np.float32), np.eye(
            len(languages)
        )
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the logit scaling and return the model with the lowest log loss."""
    logits, counts = model.logits(texts)

    def log_loss(candidate: LanguageModel) -> float:
        label_probabilities = candidate.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probabilities + 1e-12).mean()

    grid = itertools.product(np.geomspace(0.01, 10, 31), np.linspace(0, 1, 6))
    return min(
        (replace(model, sharpness=scale, growth=exponent) for scale, exponent in grid),
        key=log_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
