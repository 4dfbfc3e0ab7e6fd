"""Score toxicity after reversing obfuscation intended to evade filters.

There is no built-in word list. An unsupervised character n-gram model is fitted on all documents,
and toxic terms are learned from the deobfuscated text of the labelled ones.
"""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from playledger.llm.batches import map_texts
from playledger.llm.char_model import fit_ngram_costs
from playledger.llm.cues import CueModel, fit_cue_model
from playledger.llm.deobfuscation import LatticeDecoder
from playledger.llm.documents import get_valid_labels, sanitize_text
from playledger.operators.selection import top_k
from playledger.sources.workspace import stage

MAX_EXAMPLES = 30_000
MAX_CUES = 1_000


class Deobfuscator:
    """Deobfuscates text with a character model fitted on ``docs``. The broadcast is always 10 MB."""

    def __init__(self, docs: DataFrame) -> None:
        self._costs = docs.sparkSession.sparkContext.broadcast(fit_ngram_costs(docs))

    def restore(self, text: Column) -> Column:
        """Return the most likely decoding of each text as lowercase words. Nulls become empty."""
        return map_texts(self.restore_all, text, "string")

    def restore_all(self, texts: pa.Array) -> list[str]:
        """Deobfuscate one batch of texts within a task. See :meth:`restore`."""
        return self._restorer.restore(texts.fill_null("").to_pylist())

    @cached_property
    def _restorer(self) -> LatticeDecoder:
        return LatticeDecoder(self._costs.value)


class ToxicityModel:
    """A classifier trained on ``docs`` and ``labels (doc_id, label)``, where 1 means toxic.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and keeps at most
    ``max_cues`` words and stems as features. Rows with a null id or label are ignored, and
    duplicate ids contribute one example per label.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_cues: int = MAX_CUES,
    ) -> None:
        self.deobfuscator = Deobfuscator(docs)
        shuffled_labels = get_valid_labels(labels, like=docs).orderBy(
            xxhash64("doc_id"), "doc_id", "label"
        )
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        labelled_docs = texts.join(
            broadcast(shuffled_labels.limit(max_examples)), "doc_id"
        )
        examples = top_k(labelled_docs, ["doc_id", "label"], ["text"], 1).select(
            "label", self.deobfuscator.restore(col("text")).alias("restored")
        )
        self.cues: CueModel = fit_cue_model(stage(examples, "examples"), max_cues)

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that each text is toxic."""
        return map_texts(self._score_all, text, "double")

    def _score_all(self, texts: pa.Array) -> list[float]:
        return [*map(self.cues.probability, self.deobfuscator.restore_all(texts))]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for each row, without a shuffle.

    The score depends only on the text; null or empty text scores the same as text with no cues.
    Null ids and duplicate rows are scored normally, and other columns are ignored. Cues count at
    any position but carry less weight in longer texts. Empty input returns no rows.
    """
    return docs.select("doc_id", model.score(sanitize_text()).alias("score"))
