"""Term extraction and selection of the terms that predict a document class.

A term is a lowercased word or a stem: the word's first four to eight characters, followed by ``*``. Stems
let a model generalise to unseen inflections in any language with word separators.
"""

import math
import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.llm.batches import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    distinct,
    slice_text_batches,
)
from airstats.llm.corpus import materialise, semi_join_ids
from airstats.workspace import Stored

_STEM_LENGTHS = range(4, 9)
_UNICODE_PUNCTUATION = "«»‹›‘’‚“”„…–—¡¿\xa0"
_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_MIN_SUPPORT = 3
_SCREEN_ONE_IN = 8
_ROUNDING_MARGIN = 1e-4


class WordIndex:
    """An index of the words in a batch of texts. Each distinct word is normalised and looked up only once."""

    def __init__(self, texts: pa.Array):
        data, offsets = get_bytes_and_offsets(texts)
        normalised = to_binary_array(
            np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8),
            offsets,
        )
        word_lists = pc.ascii_split_whitespace(normalised.view(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        self._rows = pc.list_parent_indices(word_lists).to_numpy()
        self._numbers = encoded.indices.to_numpy()
        words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _UNICODE_PUNCTUATION)
        lengths = pc.utf8_length(words)
        self._forms = [pc.if_else(pc.greater(lengths, 0), words, None)]
        for length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(words, length, np.iinfo(np.int32).max, "*")
            self._forms.append(
                pc.if_else(pc.greater_equal(lengths, length), stems, None)
            )

    def terms(self) -> pa.Array:
        """Return the distinct terms in the texts."""
        return pc.unique(pa.concat_arrays(self._forms)).drop_null()

    def find(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and ``vocabulary`` indices of all distinct (text, term) matches."""
        pair_keys = []
        for form in self._forms:
            term_indices = (
                pc.index_in(form, vocabulary).fill_null(-1).to_numpy()[self._numbers]
            )
            hits = np.flatnonzero(term_indices >= 0)
            pair_keys.append(self._rows[hits] * len(vocabulary) + term_indices[hits])
        return np.divmod(distinct(np.concatenate(pair_keys)), max(len(vocabulary), 1))


def _count_terms(batches: Batches, wanted: pa.Array | None) -> Batches:
    for batch in slice_text_batches(batches):
        word_index = WordIndex(batch["text"])
        terms = (
            word_index.terms()
            if wanted is None
            else wanted.filter(pc.is_in(wanted, word_index.terms()))
        )
        rows, term_indices = word_index.find(terms)
        weights = batch["weight"].to_numpy()[rows]
        support = np.bincount(term_indices, weights, len(terms)).astype(float)
        positives = np.bincount(
            term_indices, weights * batch["target"].to_numpy()[rows], len(terms)
        ).astype(float)
        yield pa.record_batch({"term": terms, "holders": support, "marked": positives})


def _collect_terms_if_small(terms: Stored) -> pa.Array | None:
    """Collect ``terms`` if their measured size allows, so tasks can filter out other terms before the shuffle."""
    return (
        terms.frame.select("term").toArrow()["term"].combine_chunks()
        if terms.small
        else None
    )


def _count_terms_per_slice(examples: DataFrame, wanted: pa.Array | None) -> DataFrame:
    count_fn = partial(_count_terms, wanted=wanted)
    schema = "term string, holders double, marked double"
    return examples.select("text", "target", "weight").mapInArrow(count_fn, schema)


def _term_counts(examples: DataFrame, wanted: pa.Array | None = None) -> DataFrame:
    """Return each term's weighted document frequency (``holders``) and positive weight (``marked``).

    If ``wanted`` is given, only those terms are counted.
    """
    counts = _count_terms_per_slice(examples, wanted)
    # Round off floating-point differences caused by summation order, so that reruns select the same terms.
    return counts.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("holders", "marked"))
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's counts under its own positive rate versus ``base_rate``."""
    cells = (
        (F.col("marked"), base_rate),
        (F.col("holders") - F.col("marked"), 1 - base_rate),
    )
    return sum(
        F.when(n > 0, n * F.log(n / (F.col("holders") * prior))).otherwise(0.0)
        for n, prior in cells
    )


def _prune_candidate_terms(
    candidates: Stored, examples: DataFrame, precision: float, min_positives: float
) -> DataFrame:
    """Drop the ``candidates`` that provably cannot reach a positive weight of ``min_positives`` at ``precision``.

    In ``candidates``, ``holders`` counts only examples with a target of at least 0.5. Any other example containing
    a term lowers its precision, so a term that fails on a subset of these negatives also fails on the full set.
    Scanning a few partitions is therefore enough to prune common words.
    """
    support = F.col("holders") * (1 + _ROUNDING_MARGIN)
    # In the best case, as many negatives as the precision allows each contribute a target just below 0.5.
    # This bounds the positive weight at support * precision / (2 * precision - 1).
    frequent = candidates.reduced_to(
        candidates.frame.filter(
            support * precision >= min_positives * (2 * precision - 1)
        )
    )
    negatives = examples.filter(
        (F.col("target") < 0.5) & (F.spark_partition_id() % _SCREEN_ONE_IN == 0)
    )
    counts = frequent.frame.withColumn("marked", support).unionByName(
        _count_terms_per_slice(negatives, _collect_terms_if_small(frequent))
    )
    precision_margin = F.sum(F.col("marked") - F.col("holders") * precision).alias(
        "spare"
    )
    return (
        counts.groupBy("term")
        .agg(precision_margin)
        .filter(F.col("spare") > 0)
        .select("term")
    )


def select_predictive_terms(
    examples: DataFrame, min_precision: float, max_terms: int
) -> list[str]:
    """Return up to ``max_terms`` terms significantly associated with a high ``target``, most significant first.

    ``examples`` has ``text``, a ``target`` between 0 and 1 and a ``weight``. Every term with minimum support among
    the positive examples is a candidate, so rare predictive terms are found however many common words there are.
    A term is selected if the mean target of the examples containing it reaches ``min_precision`` and its
    log-likelihood ratio passes a multiple-testing threshold. Candidates that survive pruning are counted on all
    examples.
    """
    base_rate = examples.select(
        F.try_divide(F.sum(F.col("target") * F.col("weight")), F.sum("weight"))
    ).first()[0]
    if not base_rate or base_rate >= 1:
        return []
    llr = _log_likelihood_ratio(base_rate)
    precision = max(min_precision, (1 + base_rate) / 2)
    meets_precision = F.col("marked") >= F.col("holders") * precision
    supported = _term_counts(examples.filter(F.col("target") >= 0.5)).filter(
        F.col("holders") >= _MIN_SUPPORT
    )
    with materialise(supported.select("term", "holders")) as candidates:
        min_llr = math.log(candidates.rows + 1)
        # For a term that meets the precision, each unit of positive weight adds at most -log(base_rate) to the LLR.
        remaining = materialise(
            _prune_candidate_terms(
                candidates, examples, precision, min_llr / -math.log(base_rate)
            )
        )
    with remaining:
        counts = _term_counts(examples, _collect_terms_if_small(remaining)).filter(
            meets_precision & (llr >= min_llr)
        )
        selected = (
            counts if remaining.small else semi_join_ids(counts, remaining, "term")
        )
        return [
            row.term
            for row in selected.orderBy(llr.desc(), "term").limit(max_terms).collect()
        ]
