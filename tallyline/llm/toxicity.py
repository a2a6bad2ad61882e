"""Detect toxic passages as high-scoring segments of token log-odds.

1. A token's score is its log-odds of coming from a toxic document, under a Dirichlet prior (Monroe,
   Colaresi and Quinn, Political Analysis, 2008). A word's prior is centred on the other words with
   its stem, and a stem's prior on the corpus. A fixed per-token penalty gives ordinary text a
   negative drift.
2. A linear scan finds all maximal-scoring segments of a document.
3. In ``n`` clean tokens, about ``rate * n * exp(-decay * s)`` segments reach the score ``s``. Both
   parameters are fitted to the upper tail of the maximum scores of held-out clean documents, and
   only segments in that tail count as evidence.
   A document's p-value is that of the sum of its top segments (Karlin and Altschul, PNAS, 1993),
   so a single insult in a long text is neither averaged away nor overstated relative to chance.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrow_words import (
    MAX_BATCH_BYTES,
    TokenizedTexts,
    chunk_by_size,
    split_words,
    split_text_batches,
)
from tallyline.llm.joins import unique_column_name
from tallyline.llm.segments import max_segment_scores, find_high_scoring_segments
from tallyline.llm.text import WHITESPACE, bind_once, null_to_empty, shingle_hashes
from tallyline.operators.group_totals import with_group_totals
from tallyline.storage import materialise

_SEPARATORS = WHITESPACE + string.punctuation
# Non-ASCII punctuation, trimmed from both ends of a token.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿·• 。，！？"
_STEM_LETTERS = 4
# Longer words are scored by their stem, which bounds the lexicon's size in bytes.
_MAX_TERM_LENGTH = 64
# Scores are fixed-point integers (thousandths), so sums do not depend on how texts are batched.
_SCORE_SCALE = 1000
# One in this many clean examples is held out of the term counts for calibration.
_CALIBRATION_MODULUS = 5
_TAIL_QUANTILE = 0.8
# Caps a word's contribution to its stem at this many observations, however frequent the word is.
_MAX_STEM_LOG_ODDS = 3

_COUNT_COLUMNS = ("toxic_texts", "clean_texts", "toxic_uses", "clean_uses")
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_PREDICTION_SCHEMA = (
    "score double, p_value double, "
    "passages array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A log-odds lexicon, the per-token penalty and the tail distribution of clean scores.

    The lexicon is keyed and sorted by ``is_stem`` and then by ``term``.
    """

    lexicon: pa.Table
    drift: float
    tail_start: int
    decay: float
    log_rate: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 250_000,
    prior_count: float = 10.0,
    drift: float = 1.0,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the matching documents' text.

    At most ``max_examples`` labelled ids are sampled. The lexicon, which is broadcast, grows with
    the words and stems in that sample. Rows with a null id or label are ignored, and an id with
    conflicting labels is treated as toxic. Unless both classes are present, nothing is flagged.
    """
    examples_df = _sample_training_examples(documents, labels, max_examples)
    texts_df = documents.select("doc_id", null_to_empty("text").alias("text"))
    bucket = F.pmod(
        F.xxhash64("doc_id", F.lit("calibration")), F.lit(_CALIBRATION_MODULUS)
    )
    is_holdout = ~F.col("toxic") & (bucket == 0)
    train_df = texts_df.join(F.broadcast(examples_df.filter(~is_holdout)), "doc_id")
    lexicon = _build_lexicon(_count_terms(train_df), prior_count)
    holdout_df = texts_df.join(F.broadcast(examples_df.filter(is_holdout)), "doc_id")
    return ToxicityModel(
        lexicon, drift, *_fit_extreme_value_tail(holdout_df, lexicon, drift)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 2e-3
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, ``p_value`` and significant ``passages``.

    ``p_value`` is the probability that a clean text of the same length has passages scoring at
    least as high. ``score`` rises from 0 to 1 as the p-value falls, and is 0.5 at ``significance``.
    Each passage has ``start`` and ``end`` offsets in code points, its ``log_odds``, and an
    ``e_value``, the number of such passages expected by chance. A passage is included if it is
    significant on its own or jointly with others.

    Only the text is used, so identical texts score the same. Null or empty text has p-value 1.
    """
    prediction = _predict_toxicity(documents, model, significance).alias("verdict")
    return documents.select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, significance: float = 2e-3
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below 0.5, with all their columns."""
    score_col = unique_column_name(documents, "score")
    scored_df = documents.withColumn(
        score_col, _predict_toxicity(documents, model, significance)["score"]
    )
    return scored_df.filter(F.col(score_col) < 0.5).drop(score_col)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return their ``doc_id``, ``toxic`` and ``weight``.

    The weights of a near-duplicate cluster sum to about 1; otherwise every word of a heavily
    duplicated toxic text would look toxic. Near-duplicates almost always share their minimum or
    maximum shingle hash.
    """
    valid_df = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    valid_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Downsample first so the single task that applies the limit does not receive every label.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    candidates_df = valid_df.filter(sample_key * valid_df.count() <= 2 * max_examples)
    sampled_df = materialise(
        candidates_df.orderBy(sample_key, "doc_id").limit(max_examples), "labels"
    )
    min_max_hashes = bind_once(
        shingle_hashes("text", 3), lambda h: F.array(F.array_min(h), F.array_max(h))
    )
    examples_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_df), "doc_id"
    )
    cluster_key = F.explode(F.array_distinct(min_max_hashes)).alias("mark")
    examples_df = materialise(
        examples_df.select("doc_id", "toxic", cluster_key), "marks"
    )
    clusters_df = with_group_totals(
        examples_df, "mark", "doc_id", {"family": F.count(F.lit(1))}
    )
    weights_df = clusters_df.groupBy("doc_id", "toxic").agg(
        (1 / F.max("family")).alias("weight")
    )
    return materialise(weights_df, "examples")


def _count_terms(examples_df: DataFrame) -> DataFrame:
    """Compute the weighted document frequency and term frequency of each ``term`` per class."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, terms, term_ids = _tokens(batch["text"])
            pairs, freqs = np.unique(
                words.owners() * len(terms) + term_ids, return_counts=True
            )
            doc_indices, term_indices = np.divmod(pairs, max(len(terms), 1))
            weights = np.ceil(batch["weight"].to_numpy() * _SCORE_SCALE**2)[doc_indices]
            toxic = weights * batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            counts = (toxic, weights - toxic, toxic * freqs, (weights - toxic) * freqs)
            sums = (
                np.bincount(term_indices, values, len(terms)).astype(np.int64)
                for values in counts
            )
            yield pa.record_batch(
                [terms.cast(pa.string()), *sums], ["term", *_COUNT_COLUMNS]
            )

    schema = ", ".join(["term string", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    aggs = ((F.sum(name) / _SCORE_SCALE**2).alias(name) for name in _COUNT_COLUMNS)
    return materialise(
        examples_df.mapInArrow(count_batches, schema).groupBy("term").agg(*aggs),
        "terms",
    )


def _build_lexicon(counts_df: DataFrame, prior_count: float) -> pa.Table:
    """Build the ``log_odds`` table, with words before stems and each group sorted by ``term``.

    Term frequency overweights a word that one toxic text repeats. Document frequency overweights
    common words when toxic texts are shorter. Each word therefore gets the lower of both estimates.
    """
    sums = counts_df.agg(
        *(F.coalesce(F.sum(name), F.lit(0.0)) for name in _COUNT_COLUMNS)
    ).first()
    toxic_doc_freq, clean_doc_freq, toxic_term_freq, clean_term_freq = (
        sums if all(sums) else (1, 1, 1, 1)
    )
    base_rate = F.lit(round(toxic_doc_freq / (toxic_doc_freq + clean_doc_freq), 9))

    def posterior_mean(successes: Column, trials: Column, prior: Column) -> Column:
        return (successes + prior_count * prior) / (trials + prior_count)

    def lexicon_columns(term_col: str, toxic_rate: Column) -> list[Column]:
        return [
            F.col(term_col).alias("term"),
            F.lit(term_col == "stem").alias("is_stem"),
            (_logit(toxic_rate) - _logit(base_rate)).alias("log_odds"),
        ]

    word_total = F.col("toxic_texts") + F.col("clean_texts")
    toxic_mass = (
        base_rate * F.col("toxic_uses") * round(clean_term_freq / toxic_term_freq, 9)
    )
    term_freq_rate = toxic_mass / (toxic_mass + (1 - base_rate) * F.col("clean_uses"))
    word_toxic = F.least("toxic_texts", word_total * term_freq_rate)
    stem_toxic = F.col("stem_toxic")
    stem_total = F.col("stem_all")
    discount = _MAX_STEM_LOG_ODDS / (word_total + _MAX_STEM_LOG_ODDS)
    discounted_toxic = discount * word_toxic
    discounted_total = discount * word_total
    stem_aggs = {
        "stem_toxic": F.sum(discounted_toxic),
        "stem_all": F.sum(discounted_total),
    }
    stemmed_df = counts_df.filter(F.lit(all(sums)))
    stemmed_df = stemmed_df.withColumn("stem", F.substring("term", 1, _STEM_LETTERS))
    stem_rate = posterior_mean(stem_toxic, stem_total, base_rate)
    leave_one_out_rate = posterior_mean(
        stem_toxic - discounted_toxic, stem_total - discounted_total, base_rate
    )
    words_df = with_group_totals(stemmed_df, "stem", "term", stem_aggs).select(
        *lexicon_columns(
            "term", posterior_mean(word_toxic, word_total, leave_one_out_rate)
        )
    )
    stems_df = stemmed_df.groupBy("stem").agg(
        *(agg.alias(name) for name, agg in stem_aggs.items())
    )
    entries_df = words_df.union(stems_df.select(*lexicon_columns("stem", stem_rate)))
    entries_df = entries_df.filter(F.length("term") <= _MAX_TERM_LENGTH)
    lexicon = materialise(entries_df, "lexicon").toArrow()
    return lexicon.sort_by(
        [("is_stem", "ascending"), ("term", "ascending")]
    ).combine_chunks()


def _fit_extreme_value_tail(
    clean_df: DataFrame, lexicon: pa.Table, drift: float
) -> tuple[int, float, float]:
    """Fit the tail of the documents' maximum scores and return its threshold, decay and log rate.

    Documents below the threshold are censored observations. For a given decay the maximum
    likelihood rate has a closed form, so one aggregation covers a grid search over decays. A weak
    prior, worth one document, gives a decay of 1 (that of exact log-odds) when there is no data.
    """
    broadcast_lexicon = clean_df.sparkSession.sparkContext.broadcast(lexicon)

    def compute_max_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, _, scores = _score_tokens(
                batch["text"], broadcast_lexicon.value, drift
            )
            stats = {
                "tokens": np.diff(words.bounds),
                "best": max_segment_scores(scores, words.bounds),
            }
            yield pa.record_batch({"weight": batch["weight"], **stats})

    maxima_df = materialise(
        clean_df.mapInArrow(
            compute_max_scores, "weight double, tokens long, best long"
        ),
        "maxima",
    )
    maxima_df = maxima_df.filter(F.col("tokens") > 0)
    tail_start = int(
        maxima_df.agg(F.percentile("best", _TAIL_QUANTILE)).first()[0] or 0
    )
    prior_row = [F.lit(1.0), F.lit(100), F.lit(tail_start + 1)]
    weight = F.col("weight")
    excess = F.greatest(F.col("best") - tail_start, F.lit(0)) / _SCORE_SCALE
    tail_weight = F.when(F.col("best") > tail_start, weight)
    decay_grid = F.lit([2 ** (step / 16) for step in range(-96, 65)])
    sums_df = (
        maxima_df.union(clean_df.sparkSession.range(1).select(*prior_row))
        .withColumn("decay", F.explode(decay_grid))
        .groupBy("decay")
        .agg(
            F.sum(tail_weight).alias("observed"),
            F.sum(weight * excess).alias("excess"),
            F.sum(weight * F.col("tokens") * F.exp(-F.col("decay") * excess)).alias(
                "exposure"
            ),
        )
    )
    decay = F.col("decay")
    observed = F.col("observed")
    log_rate = F.log(observed / F.col("exposure"))
    log_likelihood = observed * (log_rate + F.log(decay)) - decay * (
        F.col("excess") + 1
    )
    log_rate_at_zero = F.round(log_rate + decay * tail_start / _SCORE_SCALE, 6)
    return (
        tail_start,
        *sums_df.orderBy(F.desc(log_likelihood))
        .select(decay, log_rate_at_zero)
        .first(),
    )


def _predict_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float
) -> Column:
    if not 0 < significance < 0.5:
        raise ValueError("The significance level must lie between 0 and 0.5.")
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(model.lexicon)
    model_params = (model.drift, model.tail_start, model.decay, model.log_rate)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        worker_model = ToxicityModel(broadcast_lexicon.value, *model_params)
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES)
        return pa.concat_arrays(
            [_judge(texts[chunk], worker_model, significance) for chunk in chunks]
        )

    return predict(null_to_empty("text"))


def _judge(
    texts: pa.Array, model: ToxicityModel, significance: float
) -> pa.StructArray:
    words, term_ids, scores = _score_tokens(texts, model.lexicon, model.drift)
    log_expected = model.log_rate + np.log(np.maximum(np.diff(words.bounds), 1))
    # Only segments expected less than once per text by chance (E-value < 1) can add evidence.
    thresholds = np.ceil(log_expected / model.decay * _SCORE_SCALE).clip(
        max(model.tail_start, 0) + 1
    )
    segments = np.array(
        list(find_high_scoring_segments(scores, words.bounds, thresholds)), np.int64
    ).reshape(-1, 4)
    doc_indices = segments[:, 0]
    log_odds = segments[:, 3] / _SCORE_SCALE
    starts, ends = words.span(segments[:, 1], segments[:, 2] - 1)
    norm_scores = model.decay * log_odds - log_expected[doc_indices]
    e_values = np.exp(-norm_scores)
    top_terms = [
        term_ids[start + scores[start:end].argmax()] for _, start, end, _ in segments
    ]

    p_values = np.ones(len(texts))
    passages = [[] for _ in range(len(texts))]
    for doc_index, group in groupby(
        np.lexsort((-norm_scores, doc_indices)).tolist(), doc_indices.__getitem__
    ):
        ranked = list(group)
        # Words recur within a text, so segments with the same top term count as evidence only once.
        best_by_term = {top_terms[index]: index for index in reversed(ranked)}
        independent = [
            index for index in ranked if best_by_term[top_terms[index]] == index
        ]
        p_values[doc_index], num_summed = _min_sum_p_value(
            norm_scores[independent].tolist()
        )
        significant = (
            independent[:num_summed] if p_values[doc_index] <= significance else []
        )
        significant_terms = {top_terms[index] for index in significant}
        passages[doc_index] = [
            (starts[index], ends[index], log_odds[index], e_values[index])
            for index in sorted(ranked)
            if top_terms[index] in significant_terms
            or 2 * e_values[index] <= significance
        ]
    columns = [significance / (significance + p_values), p_values]
    return pa.StructArray.from_arrays(
        [*map(pa.array, columns), pa.array(passages, pa.list_(_PASSAGE_TYPE))],
        ["score", "p_value", "passages"],
    )


def _min_sum_p_value(norm_scores: list[float]) -> tuple[float, int]:
    """Return the minimum p-value over sums of the top r normalised scores, and the matching r.

    Scores must be in descending order. Each p-value is multiplied by ``2 ** r`` to correct for
    multiple testing.
    """
    min_log_p, best_count, total = 0.0, 0, 0.0
    for count, score in enumerate(norm_scores, 1):
        total += score
        # The tail approximation is only valid beyond its mode.
        if total > count - 1:
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            log_p = (
                (count - 1) * math.log(total)
                - total
                - log_factorials
                + count * math.log(2)
            )
            if log_p < min_log_p:
                min_log_p, best_count = log_p, count
    return math.exp(min_log_p), best_count


def _tokens(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokenized texts, their distinct lowercase terms and each token's term id."""
    words = split_words(texts, _SEPARATORS)
    terms = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION)
    ).dictionary_encode()
    return words, terms.dictionary, terms.indices.to_numpy()[words.codes]


def _score_tokens(
    texts: pa.Array, lexicon: pa.Table, drift: float
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts and each token's term id and score.

    Scores are looked up by word, falling back to the stem. Consecutive repeats score at most 0.
    """
    words, terms, term_ids = _tokens(texts)
    stem_offset = len(lexicon) - pc.sum(lexicon["is_stem"], min_count=0).as_py()
    stems = pc.utf8_slice_codeunits(terms, 0, _STEM_LETTERS).dictionary_encode()
    stem_log_odds = _lookup_log_odds(stems.dictionary, lexicon[stem_offset:]).take(
        stems.indices
    )
    term_log_odds = pc.coalesce(
        _lookup_log_odds(terms, lexicon[:stem_offset]), stem_log_odds, 0.0
    ).to_numpy()
    scores = np.rint((term_log_odds - drift) * _SCORE_SCALE).astype(np.int64)[term_ids]
    is_repeat = np.diff(term_ids, prepend=-1) == 0
    is_repeat[words.bounds[words.bounds < len(term_ids)]] = False
    scores[is_repeat] = np.minimum(scores[is_repeat], 0)
    return words, term_ids, scores


def _lookup_log_odds(keys: pa.Array, entries: pa.Table) -> pa.ChunkedArray:
    """Look up each key's log-odds in the sorted ``entries``, returning null for missing keys.

    Uses a vectorised binary search so that a batch does not have to scan the whole lexicon.
    """
    if not len(entries):
        return pa.chunked_array([pa.nulls(len(keys), pa.float64())])
    terms = entries["term"]
    indices = np.zeros(len(keys), np.int64)
    span = len(entries)
    keys = keys.cast(terms.type)
    while half := span // 2:
        indices += half * pc.less_equal(terms.take(indices + half), keys).to_numpy()
        span -= half
    return pc.if_else(
        pc.equal(terms.take(indices), keys), entries["log_odds"].take(indices), None
    )


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
