"""Language identification using a byte-level recurrent network over the full text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from fieldlens.llm import ragged
from fieldlens.llm.batches import describe_texts, valid_text
from fieldlens.llm.byte_gru import ByteGru
from fieldlens.llm.frames import stratified_sample
from fieldlens.sources.scratch import materialize

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its output classes."""

    languages: list[str]
    network: ByteGru

    def describe(self, texts: pa.Array) -> dict:
        """Compute the :func:`identify_language` output columns for a batch of texts."""
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(self.languages)
        normalized = pc.if_else(is_scorable, pc.utf8_lower(texts), "")
        probs = self.network.text_probabilities(*ragged.from_bytes(normalized)).clip(
            0, 1
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        n_languages = len(self.languages)
        return {
            "lang_pred": labels.take(
                np.where(is_scorable, probs.argmax(axis=1), n_languages)
            ),
            "score": probs.max(axis=1),
            "lang_scores": pa.MapArray.from_arrays(
                ragged.lengths_to_offsets(is_scorable * n_languages).astype(np.int32),
                labels.take(np.tile(np.arange(n_languages), is_scorable.sum())),
                probs[is_scorable].ravel(),
            ),
        }


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    per_language: int = 1000,
    max_examples: int = 20_000,
    excerpt_chars: int = 512,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on a bounded sample of rows with a language label and at least one letter.

    The sample contains about ``per_language`` distinct texts per language, up to ``max_examples``
    in total, each cropped to ``excerpt_chars`` characters at a pseudorandom offset. Sampling uses
    a hash of the text, so the model does not depend on partitioning or row order. Increase
    ``hidden_size`` and ``steps`` for dozens of languages. If there are no valid training rows, the
    model predicts ``und`` for every text.
    """
    valid_df = docs.select(
        valid_text(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    valid_df = valid_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    valid_df = valid_df.withColumn("draw", xxhash64("text", lit(seed)))
    distinct_keys = materialize(valid_df.drop("text").distinct())
    sampled_keys = stratified_sample(distinct_keys, "lang", per_language, max_examples)
    start = pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
        "int"
    )
    excerpt = substring("text", start + 1, excerpt_chars)
    sample = valid_df.join(broadcast(sampled_keys), ["lang", "draw"]).withColumn(
        "text", excerpt
    )
    sample = (
        sample.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteGru(max(len(languages), 1), hidden_size, seed)
    if len(languages) > 1:
        texts = pc.utf8_lower(sample["text"].combine_chunks())
        network.fit(*ragged.from_bytes(texts), labels, steps, seed)
    return LanguageModel(languages.tolist(), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each text's most likely language as ``lang_pred`` and its probability as ``score``.

    The network predicts language probabilities for every byte, using bidirectional context within
    a 64-byte window. ``lang_scores`` maps each language to its mean over all bytes, so it reflects
    the proportions in mixed-language text. Ties go to the first language in code point order. Null
    texts and texts without letters get ``und``, score 0 and an empty map. Duplicate rows are kept.
    """
    output_schema = "lang_pred string, score double, lang_scores map<string, double>"
    return describe_texts(docs, text, model.describe, output_schema)
