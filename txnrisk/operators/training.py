"""Model candidates, fold assignment, fitting and scoring.

Candidates come from a grid table (one row per candidate, a null parameter
meaning the library default).  Folds are assigned from a hash of the row id,
so they are disjoint, deterministic and independent of partitioning.  The
minority class is balanced inside each training fold only, and validation
rows are never resampled.  Candidates are fitted concurrently from driver
threads; Spark runs their jobs side by side on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import curves
from txnrisk.operators.features import MODEL_INPUTS
from txnrisk.session import cut_lineage

MODEL_SEED = 42
TREE_MEMORY_MB = 1024


@dataclass(frozen=True)
class Candidate:
    candidate_id: int
    family: str
    params: dict = field(default_factory=dict)

    def name(self) -> str:
        """Family and its non-default parameters, e.g. ``logistic_regression(reg_param=0.5)``."""
        inner = ", ".join(f"{k}={v:g}" if isinstance(v, float) else f"{k}={v}"
                          for k, v in self.params.items())
        return f"{self.family}({inner})"


_PARAMS = {
    "logistic_regression": {"reg_param": "regParam", "elastic_net_param": "elasticNetParam"},
    "random_forest": {"num_trees": "numTrees", "max_depth": "maxDepth", "max_bins": "maxBins"},
    "gradient_boosted_trees": {"max_depth": "maxDepth", "max_iter": "maxIter",
                               "max_bins": "maxBins"},
}
GRID_PARAMS = ["reg_param", "elastic_net_param", "num_trees", "max_depth", "max_iter", "max_bins"]


def candidates_from_grid(grid: DataFrame) -> list[Candidate]:
    """The candidate list (a fixed, small table) in candidate_id order."""
    out = []
    for r in grid.orderBy("candidate_id").collect():
        params = {p: r[p] for p in GRID_PARAMS if r[p] is not None}
        out.append(Candidate(int(r["candidate_id"]), r["family"], params))
    return out


def estimator(c: Candidate, seed: int = MODEL_SEED):
    """The MLlib classifier for a candidate; unset parameters keep their defaults."""
    mapping = _PARAMS[c.family]
    kwargs = {mapping[k]: v for k, v in c.params.items() if k in mapping}
    common = {"featuresCol": "features", "labelCol": "label"}
    # Execution settings only (the fitted trees are the same): more nodes are
    # split per pass over the data.  Rows walk the few levels of a tree anew;
    # keeping their node ids costs more time, and memory for each tree and row.
    trees = {"cacheNodeIds": False, "maxMemoryInMB": TREE_MEMORY_MB}
    if c.family == "logistic_regression":
        return LogisticRegression(**common, **kwargs)
    if c.family == "random_forest":
        return RandomForestClassifier(**common, seed=seed, **trees, **kwargs)
    if c.family == "gradient_boosted_trees":
        return GBTClassifier(**common, seed=seed, **trees, **kwargs)
    raise ValueError(f"unknown model family {c.family!r}")


def fold_column(id_col: str = "row_idx", folds: int = 2, seed: int = MODEL_SEED):
    """Fold number 0..folds-1 from a hash of the row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(folds)).cast("int")


def training_vectors(model_df: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Rows with all model inputs present as ``features`` vector and ``label``."""
    complete = model_df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in MODEL_INPUTS)))
    return complete.select(
        array_to_vector(F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS])).alias("features"),
        F.col(label_col).cast("double").alias("label"))


def fraud_probability(scored: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` (class-1 probability) and a 0.5-threshold ``prediction``."""
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumns({"fraud_probability": p,
                               "prediction": F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))})


#: Most rows in a partition of a training set.  A forest of 50 trees keeps about
#: 350 bytes of each in memory, and every pass sends node statistics per partition.
PARTITION_ROWS = 400_000


def fitting_set(vectors: DataFrame) -> DataFrame:
    """Checkpoint a training set, dealt evenly over partitions for iterative fits.

    Tree and logistic fits run one job per level or iteration over the same
    rows, and each waits for its largest partition.  There is one partition
    per core, more when they would hold over :data:`PARTITION_ROWS` rows.
    The rows are kept while they are counted and dealt: balancing them again
    would search for neighbours twice.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    kept = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    dealt = cut_lineage(kept.repartition(max(cores, -(-kept.count() // PARTITION_ROWS))))
    kept.unpersist()
    return dealt


def fit(c: Candidate, train_vec: DataFrame, seed: int = MODEL_SEED) -> PipelineModel:
    """Fit one candidate; returned as a one-stage pipeline so it saves and loads generically."""
    return PipelineModel([estimator(c, seed).fit(train_vec)])


def score_auc(model: PipelineModel, vec: DataFrame) -> float | None:
    """Exact ROC area of the model's fraud probability on ``vec``."""
    scored = fraud_probability(model.transform(vec))
    return curves.roc_auc(scored, "fraud_probability", "label").first()["auc"]


def run_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = 4) -> list:
    """Run driver-side tasks (each submitting Spark jobs) from a thread pool."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


# Expected fitting cost by family, longest first: submitting long fits first
# keeps them off the end of the critical path.
_COST_ORDER = {"gradient_boosted_trees": 0, "random_forest": 1, "logistic_regression": 2}


def fold_sets(model_df: DataFrame, balance: Callable[[DataFrame], DataFrame], folds: int = 2,
              seed: int = MODEL_SEED) -> list[tuple[int, DataFrame, DataFrame, int]]:
    """Per fold: balanced training vectors of the other folds, the fold's own
    validation vectors and its row count; folds are prepared concurrently
    and checkpointed once, to be shared by every candidate."""
    assigned = model_df.withColumn("_fold", fold_column("row_idx", folds, seed))

    def prepare(f: int):
        train_part = assigned.where(F.col("_fold") != f).drop("_fold")
        valid_part = assigned.where(F.col("_fold") == f).drop("_fold")
        train_vec = fitting_set(training_vectors(balance(train_part)))
        valid_vec = cut_lineage(training_vectors(valid_part))
        return f, train_vec, valid_vec, valid_vec.count()

    return run_parallel([lambda f=f: prepare(f) for f in range(folds)], folds)


def cross_validate(model_df: DataFrame, cands: Sequence[Candidate],
                   balance: Callable[[DataFrame], DataFrame], folds: int = 2,
                   seed: int = MODEL_SEED, parallelism: int = 4) -> list[dict]:
    """ROC areas per (candidate, fold).

    For each fold, the other folds' rows are balanced with ``balance`` and
    every candidate is fitted on them; the area is measured on the fold's
    own, unbalanced rows.  All (candidate, fold) fits are submitted together,
    the costliest families first.
    """
    sets = fold_sets(model_df, balance, folds, seed)
    ordered = sorted(cands, key=lambda c: (_COST_ORDER.get(c.family, 9), c.candidate_id))

    def task(c: Candidate, fold: int, tv: DataFrame, vv: DataFrame, n: int) -> dict:
        model = fit(c, tv, seed)
        return {"candidate_id": c.candidate_id, "fold": fold, "family": c.family,
                "validation_rows": n, "auc": score_auc(model, vv)}

    jobs = [lambda c=c, s=s: task(c, *s) for c in ordered for s in sets]
    results = run_parallel(jobs, parallelism)
    return sorted(results, key=lambda r: (r["candidate_id"], r["fold"]))
