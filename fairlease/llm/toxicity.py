"""Score toxicity using weak supervision.

1. Manual labels, if available, are used to mine toxic words and stems from the corpus. These become labelling
   functions (LFs) alongside the seed lexicons and patterns, from which benign words are removed (``voters``).
2. The LFs are applied to all documents, and a generative model learns their accuracies and correlations
   from the vote pattern counts (``label_model``).
3. A sample of documents is labelled with the model's posterior, or with the manual label where one exists. A
   logistic regression on these soft labels also learns terms that merely co-occur with those the LFs cover.

Scores depend only on the text. Null or empty texts score the same as a text with no known terms, and long
texts are not truncated. Null labels and labels with no matching document are ignored, and conflicting labels are
averaged. Duplicate documents and rows count once in training. Without labels, only the seed LFs contribute. There
is no limit on the number of LFs or significant terms; terms are hashed into a fixed number of slots.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    crc32,
    exp,
    explode,
    left,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    split,
    when,
    xxhash64,
)

from fairlease.llm.batches import apply_text_udf
from fairlease.llm.corpus import training_sample
from fairlease.llm.families import one_per_family
from fairlease.llm.label_model import VotePatterns, LabelModel, fit_label_model
from fairlease.llm.voters import (
    PREFIX_LENGTH,
    SEED_LABELLING_FUNCTIONS,
    SIZE_CLASSES,
    SLOTS,
    STEM_MARKER,
    LabellingFunction,
    hash_terms,
    extract_terms,
    build_labelling_functions,
)
from fairlease.operators.joins import lookup
from fairlease.schemas import TEXT, make_schema
from fairlease.sources.scratch import materialize, materialize_steps, scratch_scope
from fairlease.sources.tables import create_small_df

# Label smoothing: keeps soft labels away from 0 and 1 so the regression weights stay finite.
_SIGNIFICANCE_LEVEL = 1e-3
# Terms with a lower document frequency cannot reach significance, so they do not count as tested.
_MIN_TESTABLE = 5


@dataclass(frozen=True)
class Training:
    """Training limits and hyperparameters for the classifier. The label model always uses every document.

    LFs are mined from at most ``labelled_documents`` manual labels, and the regression is trained on about
    ``weakly_labelled_documents``. A term is significant if its odds ratio for toxicity is at least ``min_odds_ratio``
    and it passes a multiple-testing correction. ``penalty`` is the L2 penalty relative to the summed loss.
    If the distinct vote patterns contain at most ``local_votes`` votes, they are collected to the driver once instead
    of being aggregated on the cluster in every iteration; the resulting model is the same.
    """

    labelled_documents: int = 30_000
    weakly_labelled_documents: int = 30_000
    min_odds_ratio: float = 20.0
    penalty: float = 0.05
    local_votes: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over binary term features, with the LFs and label model used to train it.

    ``weights`` is keyed by the slots from ``hash_terms``. ``openings`` holds the hashed prefixes of those terms;
    only words with one of these prefixes can produce a weighted term.
    """

    intercept: float
    weights: Mapping[int, float]
    openings: frozenset[int]
    voters: Sequence[LabellingFunction]
    label_model: LabelModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Collection[LabellingFunction] = SEED_LABELLING_FUNCTIONS,
    training: Training = Training(),
) -> ToxicityModel:
    """Train a model on the documents and ``labels``, a possibly empty table of ``doc_id`` and ``toxic`` (0 or 1)."""
    with scratch_scope(docs.sparkSession):
        manual_labels = broadcast(_sample_labels(labels, training))
        texts = docs.select("doc_id", "text")
        seed_terms = set().union(*[seed.lexicon for seed in seeds])
        term_stats = _compute_term_stats(
            _build_training_examples(texts.join(manual_labels, "doc_id"), col("toxic")),
            training,
        )
        benign_df = term_stats.filter(col("term").isin(sorted(seed_terms))).filter(
            "n > 1 and not raises_odds"
        )
        benign_terms = {row.term for row in benign_df.collect()}
        mined_terms = _select_significant_terms(term_stats)
        is_stem = col("term").endswith(STEM_MARKER)
        word_slots, stem_slots, prefix_slots = _collect_slots(
            mined_terms,
            when(~is_stem, _term_slot()),
            when(is_stem, _term_slot()),
            _prefix_slot(),
        )
        lfs = build_labelling_functions(seeds, word_slots, stem_slots, benign_terms)
        vote_fn = _make_vote_function(
            lfs, prefix_slots | hash_terms(term[:PREFIX_LENGTH] for term in seed_terms)
        )
        label_model = _fit_label_model_from_votes(
            texts.join(manual_labels, "doc_id", "left"), lfs, vote_fn, training
        )

        sample = training_sample(
            texts, training.weakly_labelled_documents, "text"
        ).join(manual_labels, "doc_id", "left")
        posterior = apply_text_udf(
            lambda text: label_model.posterior(np.array([vote_fn(text)]))[0],
            pa.float64(),
        )
        examples = _build_training_examples(sample, coalesce("toxic", posterior))
        base_terms = SIZE_CLASSES.union(
            *[
                seed.lexicon - benign_terms if seed.says_toxic else seed.lexicon
                for seed in seeds
            ]
        )
        base_terms = create_small_df(
            docs.sparkSession, [[term] for term in base_terms], make_schema(term=TEXT)
        )
        terms = materialize(
            _select_significant_terms(_compute_term_stats(examples, training))
            .union(mined_terms)
            .union(base_terms),
            "vocabulary",
        )
        slots, prefix_slots = _collect_slots(terms, _term_slot(), _prefix_slot())
        return ToxicityModel(
            *_fit_classifier(examples, terms, sorted(slots), training),
            prefix_slots,
            lfs,
            label_model,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1. Requires no shuffle."""
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score below the threshold, unchanged."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    weights = dict(model.weights)
    prefix_slots = model.openings

    def sum_weights(text: bytes) -> float:
        return math.fsum(
            weights.get(slot, 0)
            for slot in hash_terms(
                extract_terms(text.decode(errors="replace"), prefix_slots)
            )
        )

    return 1 / (1 + exp(-(apply_text_udf(sum_weights, pa.float64()) + model.intercept)))


def _make_vote_function(
    lfs: Sequence[LabellingFunction], prefix_slots: frozenset[int]
) -> Callable[[bytes], list[bool]]:
    """Return a function that reports which labelling functions fire on a text."""

    def apply_lfs(encoded: bytes) -> list[bool]:
        text = encoded.decode(errors="replace")
        slots = hash_terms(extract_terms(text, prefix_slots))
        return [lf.fires(text, slots) for lf in lfs]

    return apply_lfs


def _sample_labels(labels: DataFrame, training: Training) -> DataFrame:
    """Sample at most ``labelled_documents`` rows of ``doc_id`` and ``toxic``, so the result is safe to broadcast."""
    size = training.labelled_documents
    sampled_labels = training_sample(
        labels.filter("doc_id is not null and toxic in (0, 1)"), size, "doc_id"
    )
    mean_labels = sampled_labels.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
    return materialize(mean_labels.orderBy(xxhash64("doc_id")).limit(size), "labels")


def _term_slot() -> Column:
    return crc32("term") % SLOTS


def _prefix_slot() -> Column:
    return crc32(left("term", lit(PREFIX_LENGTH))) % SLOTS


def _collect_slots(terms: DataFrame, *slot_cols: Column) -> list[frozenset[int]]:
    """Collect each column's distinct values to the driver. Each set has at most ``SLOTS`` elements."""
    return [
        frozenset(values) for values in terms.agg(*map(collect_set, slot_cols)).first()
    ]


def _build_training_examples(docs: DataFrame, label: Column) -> DataFrame:
    """Return ``terms`` and ``toxic`` for one document per family of duplicates.

    Without deduplication, every word of a duplicated toxic text would appear to predict toxicity.
    """
    terms = apply_text_udf(
        lambda text: " ".join(sorted(extract_terms(text.decode(errors="replace")))),
        pa.string(),
    )
    deduplicate = partial(
        one_per_family, docs, terms.alias("terms"), label.alias("toxic")
    )
    return materialize_steps(docs.sparkSession, "examples", deduplicate).withColumn(
        "terms", split("terms", " ")
    )


def _compute_term_stats(examples: DataFrame, training: Training) -> DataFrame:
    """Compute document frequency ``n``, the odds ratio flag ``raises_odds`` and significance ``margin`` per term."""
    occurrences = examples.select(explode("terms").alias("term"), "toxic").filter(
        ~col("term").isin(*SIZE_CLASSES)
    )
    term_counts = occurrences.groupBy("term").agg(
        count("*").alias("n"), F.sum("toxic").alias("n_toxic")
    )
    term_counts = materialize(term_counts.filter("n > 1"), "terms")
    n_tested, base_rate = term_counts.agg(
        count_if(col("n") >= _MIN_TESTABLE), F.sum("n_toxic") / F.sum("n")
    ).first()
    base_rate = min(max(base_rate or 0, _SIGNIFICANCE_LEVEL), 1 - _SIGNIFICANCE_LEVEL)

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("n") * expected_rate))
        ).otherwise(0)

    n_toxic = col("n_toxic")
    n_clean = col("n") - col("n_toxic")
    return term_counts.select(
        "term",
        "n",
        (
            n_toxic * (1 - base_rate) >= training.min_odds_ratio * n_clean * base_rate
        ).alias("raises_odds"),
        (
            log_likelihood_ratio(n_toxic, base_rate)
            + log_likelihood_ratio(n_clean, 1 - base_rate)
            - math.log(n_tested + 1)
        ).alias("margin"),
    )


def _select_significant_terms(term_stats: DataFrame) -> DataFrame:
    return term_stats.filter("raises_odds and margin > 0").select("term")


def _fit_label_model_from_votes(
    docs: DataFrame,
    lfs: Sequence[LabellingFunction],
    vote_fn: Callable[[bytes], list[bool]],
    training: Training,
) -> LabelModel:
    votes = apply_text_udf(vote_fn, pa.list_(pa.bool_()))
    votes_toxic = np.array([lf.says_toxic for lf in lfs])
    label = when(col("toxic").isin(0, 1), col("toxic")).otherwise(math.nan)
    deduplicated = docs.select(
        xxhash64("text"), votes.alias("votes"), label.alias("label")
    ).distinct()
    patterns = materialize(deduplicated.groupBy("votes", "label").count(), "patterns")

    def to_vote_patterns(rows: pa.Table | pa.RecordBatch) -> VotePatterns:
        fired = np.array(pc.list_flatten(rows["votes"]), bool).reshape(
            -1, len(votes_toxic)
        )
        return VotePatterns(fired, rows["count"].to_numpy(), rows["label"].to_numpy())

    def count_pairs_distributed(
        directions: np.ndarray, model: LabelModel | None
    ) -> np.ndarray:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = to_vote_patterns(batch).pair_counts(directions, model).ravel()
                yield pa.record_batch({"cell": np.arange(len(counts)), "n": counts})

        cell_totals = (
            patterns.mapInArrow(count_partition, "cell long, n double")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        return (
            cell_totals.sort_by("cell")[1]
            .to_numpy()
            .reshape(2, len(directions) + 1, -1)
        )

    if patterns.count() * len(lfs) > training.local_votes:
        return fit_label_model(count_pairs_distributed, votes_toxic)
    return fit_label_model(
        to_vote_patterns(patterns.toArrow()).pair_counts, votes_toxic
    )


def _fit_classifier(
    examples: DataFrame, terms: DataFrame, slots: list[int], training: Training
) -> tuple[float, dict[int, float]]:
    """Fit the logistic regression and return its intercept and weights.

    Each soft label is expanded into a toxic row and a clean row whose sample weights sum to one.
    """
    n_examples = examples.count()
    if not n_examples:
        return math.log(_SIGNIFICANCE_LEVEL), {}
    # Every example has a size class term, so the semi join drops no examples.
    examples_with_id = examples.withColumn("example", monotonically_increasing_id())
    matched_terms = lookup(
        examples_with_id.select("example", "toxic", explode("terms").alias("term")),
        terms,
        ["term"],
        "left_semi",
    )
    example_slots = matched_terms.groupBy("example", "toxic").agg(
        collect_set(_term_slot().cast("string")).alias("slots")
    )
    encoder = CountVectorizerModel.from_vocabulary(
        list(map(str, slots)), inputCol="slots", outputCol="features"
    )
    soft_label = _SIGNIFICANCE_LEVEL + (1 - 2 * _SIGNIFICANCE_LEVEL) * col("toxic")
    weighted_features = (
        encoder.transform(example_slots)
        .groupBy("features")
        .agg(array(F.sum(1 - soft_label), F.sum(soft_label)).alias("weights"))
    )
    train_df = materialize(
        weighted_features.select(
            "features", posexplode("weights").alias("label", "weight")
        ),
        "rows",
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=training.penalty / n_examples,
        standardization=False,
        maxIter=60,
    )
    model = regression.fit(
        train_df.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    )
    weights = {
        slot: weight
        for slot, weight in zip(slots, model.coefficients.toArray().tolist())
        if weight
    }
    return model.intercept, weights
