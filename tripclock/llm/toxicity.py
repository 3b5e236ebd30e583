"""Score texts for toxicity by comparing toxic and non-toxic Kneser-Ney language models.

The raw score is a text's per-token log-likelihood ratio (LLR) between the two models. A logistic curve
fitted on the labelled texts maps it to a score from 0 to 1. Scores depend only on the text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, struct, xxhash64

from tripclock.frames import require_columns
from tripclock.llm.arrays import split_batches_by_size
from tripclock.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    temp_column_name,
    text_or_empty,
)
from tripclock.llm.expressions import MAX_BROADCAST_ENTRIES
from tripclock.llm.kneser_ney import (
    ClassModels,
    fit_class_models,
    joined_log_likelihoods,
)
from tripclock.llm.scratch import scratch_tables
from tripclock.settings import SEED

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000

# Calibration uses an arcsinh scale: linear up to this fraction of the gap between the classes and
# logarithmic beyond it. This way a few insults in a long text still count, and outliers do not dominate.
_LINEAR_SHARE = 1 / 30
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Calibration:
    """An increasing mapping from log-likelihood ratio to probability. The default instance always returns 0."""

    centre: float = 0.0
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    def fit(
        cls, llr: np.ndarray, is_toxic: np.ndarray, baseline_llr: float
    ) -> "Calibration":
        """Fit by Platt scaling, whose smoothed targets keep the slope finite when the classes are separable.

        ``baseline_llr`` is the LLR of a text with no discriminative expressions. The curve is centred on
        the larger of that baseline and the median LLR of non-toxic texts.
        """
        if is_toxic.all() or not is_toxic.any():
            return cls()
        centre = max(np.median(llr[~is_toxic]), baseline_llr)
        scale = _LINEAR_SHARE * (llr[is_toxic].mean() - centre)
        if scale < 1e-9:
            return cls()
        design_matrix = np.c_[np.arcsinh((llr - centre) / scale), np.ones(len(llr))]
        target = np.where(
            is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
        )
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            fitted = _sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T * (fitted * (1 - fitted)) @ design_matrix
            step = np.linalg.lstsq(hessian, design_matrix.T @ (target - fitted))[0]
            coefficients += step / max(np.linalg.norm(step), 1)
        return cls(centre, scale, *coefficients)

    def __call__(self, llr: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.slope * np.arcsinh((llr - self.centre) / self.scale) + self.intercept
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted language models and their calibration. ``shared_pairs`` holds the bigrams if too large to broadcast."""

    models: ClassModels
    shared_pairs: DataFrame | None
    calibration: Calibration = Calibration()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and the per-token log-likelihoods ``ordinary_loglik`` and ``toxic_loglik``.

        Empty or null text is treated as just the end token, which scores like a non-toxic word. No shuffle
        is needed unless the bigrams have to be joined.
        """
        broadcast_models = docs.sparkSession.sparkContext.broadcast(self.models)
        calibration = self.calibration
        output_cols = ["score", "ordinary_loglik", "toxic_loglik"]
        result_col = temp_column_name()
        schema = ", ".join(f"{name} double" for name in output_cols)

        def calibrate(ordinary_loglik: pa.Array, toxic_loglik: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [
                    calibration(np.subtract(toxic_loglik, ordinary_loglik)),
                    ordinary_loglik,
                    toxic_loglik,
                ],
                output_cols,
            )

        def score_texts(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_size([pa.record_batch({"text": texts})])
            return calibrate(
                *np.hstack(
                    [
                        broadcast_models.value.mean_log_likelihoods(batch["text"])
                        for batch in batches
                    ]
                )
            )

        if self.shared_pairs is None:
            scored = docs.withColumn(
                result_col,
                arrow_udf(score_texts, schema)(text_or_empty().cast("binary")),
            )
        else:
            loglik_cols = temp_column_name(), temp_column_name()
            with_logliks = join_results(
                docs,
                joined_log_likelihoods(docs, self.models, self.shared_pairs).toDF(
                    *KEY_COLUMNS, *loglik_cols
                ),
            )
            scored = with_logliks.withColumn(
                result_col, arrow_udf(calibrate, schema)(*loglik_cols)
            ).drop(*loglik_cols)
        return scored.withColumns(
            {name: col(result_col)[name] for name in output_cols}
        ).drop(result_col)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        scored = self.score(docs.select(struct("*").alias("row"), "doc_id", "text"))
        return scored.filter(col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_broadcast_pairs: int = MAX_BROADCAST_ENTRIES,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled document IDs, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are ignored. Identical texts are
    deduplicated and treated as toxic if at least half of their labels are toxic. If either class is missing
    or the classes are indistinguishable, the model scores every text 0. A model with more bigrams than
    ``max_broadcast_pairs`` falls back to a join and produces the same scores.
    """
    require_columns(docs, ("doc_id", "text"), "learning toxicity")
    require_columns(labels, ("doc_id", "toxic"), "learning toxicity")
    sampled_labels = (
        labels.select(
            "doc_id", (col("toxic").cast("double") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(avg("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(SEED), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    with scratch_tables(docs.sparkSession) as materialize:
        examples = materialize(
            docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg((avg("toxic") >= 0.5).cast("int").alias("label"))
        )
        model = ToxicityModel(
            *fit_class_models(examples, materialize, max_broadcast_pairs)
        )
        scored = model.score(examples.withColumn("doc_id", col("label")))
        scored = materialize(
            scored.selectExpr("toxic_loglik - ordinary_loglik AS evidence", "label")
        )
        scored = (
            scored.orderBy(xxhash64("evidence"), "label").limit(max_examples).toArrow()
        )
    baseline_llr = np.diff(
        model.models.mean_log_likelihoods(pa.array([b""])), axis=0
    ).item()
    calibration = Calibration.fit(
        scored["evidence"].to_numpy(), scored["label"].to_numpy() == 1, baseline_llr
    )
    return replace(model, calibration=calibration)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
