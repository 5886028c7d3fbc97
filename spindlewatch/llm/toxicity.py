"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise interactions capture combinations that single-term weights cannot, such as an insult together with the
mention of a group. A text's score is the maximum over its overlapping passages, so clean text cannot dilute a toxic
passage. The model is fitted on a bounded sample, broadcast, and applied during the scan.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.arrays import hashes, letters_only, split_words, iter_text_slices
from spindlewatch.llm.examples import sample_examples, stratified_sample
from spindlewatch.llm.expressions import sanitized_text
from spindlewatch.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
    fit_factorization_machine,
)
from spindlewatch.llm.joins import with_join_hint

# Caps the model size, at 24 bytes per term with the default rank.
TERM_BITS = 22
# Each word's prefix is also a term, so learned weights generalise to the word's inflections.
STEM_LETTERS = 5
# Number of words between passage starts. Each passage is twice this long.
PASSAGE_STRIDE = 128
TEXT_BYTES_PER_STEP = 1 << 20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_bytes: int = 40 << 20,
    training: TrainingSettings = TrainingSettings(),
) -> FactorizationMachine:
    """Fit a toxicity model on ``(doc_id, text)`` documents and ``(doc_id, toxic)`` labels of 0 or 1.

    Training uses at most ``max_examples`` distinct texts and about ``max_bytes``, split evenly between the classes.
    Rows with a null id, a null text or any other label are ignored, and rows are deduplicated. Without examples of
    both classes, every text gets the same score, which is 0.5 or higher only if all examples are toxic.
    """
    valid_labels = labels.selectExpr("doc_id", "toxic AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    # Sample the labels before the join to avoid shuffling the documents, however many are labelled.
    sampled_labels, _ = stratified_sample(valid_labels, "doc_id", max_examples)
    labelled = documents.select("doc_id", F.make_valid_utf8("text").alias("text")).join(
        with_join_hint(sampled_labels), "doc_id"
    )
    return _fit_on_passages(
        sample_examples(labelled, max_examples, max_bytes), training
    )


def with_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full ``text``, where 0.5 or higher means toxic.

    Rows are scored independently. A text that is null, empty or has no known terms is scored from the bias alone.
    An existing ``toxicity`` column is replaced, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = FactorizationMachine(*broadcast_model.value)
        scores = np.empty(len(texts))
        for chunk in iter_text_slices(texts, TEXT_BYTES_PER_STEP):
            passages, text_starts = _passage_rows(texts[chunk])
            scores[chunk] = np.maximum.reduceat(
                local_model.probabilities(passages), text_starts
            )
        return pa.array(scores)

    return documents.withColumn("toxicity", score(sanitized_text()))


def _fit_on_passages(
    sample: pa.Table, training: TrainingSettings
) -> FactorizationMachine:
    chunks = list(iter_text_slices(sample["text"], TEXT_BYTES_PER_STEP)) or [
        slice(0, 0)
    ]
    parts = [
        _passage_rows(sample["text"][chunk].combine_chunks(), overlapping=False)
        for chunk in chunks
    ]
    offsets = np.cumsum([0, *(rows.height for rows, _ in parts)]).tolist()
    text_starts = np.concatenate(
        [local_starts + offset for (_, local_starts), offset in zip(parts, offsets)]
    )
    passages = SparseRows(
        offsets[-1],
        np.concatenate(
            [rows.rows + offset for (rows, _), offset in zip(parts, offsets)]
        ),
        np.concatenate([rows.columns for rows, _ in parts]),
        np.concatenate([rows.values for rows, _ in parts]),
    )
    del parts
    return fit_factorization_machine(
        passages, text_starts, sample["label"].to_numpy(), training
    )


def _passage_rows(
    texts: pa.Array, overlapping: bool = True
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse passage-by-term feature matrix and the row index of each text's first passage.

    Terms are hashed, and each value is ``sqrt(term count / full passage length)``.
    """
    text_indices, word_ids, words = split_words(letters_only(texts))
    lengths = np.bincount(text_indices, minlength=len(texts))
    width = 2 * PASSAGE_STRIDE
    stride = PASSAGE_STRIDE if overlapping else width
    passage_counts = 1 + np.maximum(0, -((width - lengths) // stride))
    text_starts = np.cumsum(passage_counts) - passage_counts
    last_passage = (
        np.arange(len(text_indices)) - (np.cumsum(lengths) - lengths)[text_indices]
    ) // stride

    stems = pc.utf8_slice_codeunits(words, 0, STEM_LETTERS)
    word_terms, stem_terms = (
        (hashes(form) % (1 << TERM_BITS)).astype(np.int64)[word_ids]
        for form in (words, stems)
    )
    keys = []
    for lag in range(width // stride):
        passage_bits = (text_starts[text_indices] + last_passage - lag) << TERM_BITS
        in_bounds = (lag <= last_passage) & (
            last_passage - lag < passage_counts[text_indices]
        )
        keys += [
            (passage_bits | word_terms)[in_bounds],
            (passage_bits | stem_terms)[in_bounds & (word_terms != stem_terms)],
        ]
    keys, term_counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = (keys >> TERM_BITS).astype(np.int32)
    columns = (keys % (1 << TERM_BITS)).astype(np.int32)
    return (
        SparseRows(
            int(passage_counts.sum()),
            rows,
            columns,
            np.sqrt(term_counts / width, dtype=np.float32),
        ),
        text_starts,
    )
