"""Matrix factorization of units over (entity, context) cells by alternating least squares.

The model is Spark ML's explicit ALS. It minimises
``sum (r - x_e . y_c)^2 + reg * (sum_e n_e |x_e|^2 + sum_c n_c |y_c|^2)``
with ``n`` the id's rating count (weighted-lambda regularisation), no bias
terms, and optionally non-negative factors. Every repeated rating counts as
its own observation and zero units are real observations.

ALS takes 32-bit ids, so entities are numbered before a fit and get their own
ids back afterwards. The seed is always passed, and the block counts follow the
cluster's task slots, so a fit repeats on the same cluster. ALS checkpoints its
factors to the session's checkpoint folder every few iterations.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.functions.errors import metric_aggregates
from thermocast.operators.joins import broadcast_if_small
from thermocast.session import saved, shared_dir

#: Context factors are broadcast up to this many contexts.
MAX_BROADCAST_CONTEXTS = 1_000_000
#: Entity numbers (12 bytes each) are broadcast up to this many entities.
MAX_BROADCAST_ENTITIES = 2_000_000
#: Entities are numbered side by side in this many buckets of their hash.
NUMBER_BUCKETS = 1024
#: Contexts are dealt over this many blocks by their id, so that busy neighbours rarely share one.
CONTEXT_BLOCKS = 64
#: Ratings, and the entities' blocks, are dealt over more tasks than slots where a task would get more than this.
MAX_BLOCK_RATINGS = 10_000_000
#: Models are fitted side by side on up to this many ratings (some 300 MB in each fit).
MAX_SHARED_RATINGS = 20_000_000


@dataclass(frozen=True)
class FactorSettings:
    """Hyper-parameters of one factor model."""

    rank: int = 4
    max_iter: int = 12
    reg_param: float = 0.1
    nonnegative: bool = True
    seed: int = 5

    def with_(self, **kw) -> "FactorSettings":
        return replace(self, **kw)


DEFAULT_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class FactorModel:
    """Fitted factors of entities and contexts, each ``id BIGINT, features ARRAY<FLOAT>``."""

    entities: DataFrame
    contexts: DataFrame


def copies(train: DataFrame) -> F.Column:
    """How many ratings a row of ``train`` stands for: its ``copies`` if it has that column, else one."""
    return F.col("copies") if "copies" in train.columns else F.lit(1)


def equal_ratings(train: DataFrame, context_col: str = "context_id") -> DataFrame:
    """The distinct ratings ``entity_id, context_id, units`` of ``train``, with how many ``copies`` it holds of each."""
    return train.groupBy(F.col("entity_id").cast("bigint").alias("entity_id"),
                         F.col(context_col).cast("int").alias("context_id"), "units").agg(
        F.sum(copies(train)).cast("int").alias("copies"))


def each_copy(rows: DataFrame) -> DataFrame:
    """``rows`` with each repeated as often as its ``copies`` say, without that column."""
    return rows.select(*[c for c in rows.columns if c != "copies"],
                       F.explode(F.sequence(F.lit(1), "copies")).alias("copies")).drop("copies")


def entity_numbers(train: DataFrame) -> DataFrame:
    """A 32-bit ``number`` for each distinct ``entity_id``, counted within buckets of its hash, and its ``n_ratings``."""
    ids = train.groupBy(F.col("entity_id").cast("bigint").alias("id")).agg(F.sum(copies(train)).alias("n_ratings"))
    bucket = F.pmod(F.xxhash64("id"), F.lit(NUMBER_BUCKETS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("id"))
    return ids.withColumn("bucket", bucket).select(
        "id", (F.col("bucket") + F.lit(NUMBER_BUCKETS) * (place - F.lit(1))).cast("int").alias("number"), "n_ratings")


def fit_factor_model(train: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS,
                     context_col: str = "context_id", distinct: bool = False) -> FactorModel:
    """Fit on training ratings ``entity_id, <context_col>, units``; contexts are 32-bit ids.

    A row with a number of ``copies`` counts as so many ratings. Saved ratings that are
    ``distinct`` already, with their copies, are read as they are. Others are
    computed once and travel as distinct ones with their counts. ALS gets every
    copy, next to its like, so that its blocks take little room in shuffles and on
    disk. The ratings of one block of entities or contexts are solved in one task,
    and blocks wait on disk, so executors hold only those being solved.
    """
    spark = train.sparkSession
    shared_dir(spark)
    counted = train if distinct else saved(equal_ratings(train, context_col), "training")
    numbers = entity_numbers(counted).checkpoint()
    n_ratings = numbers.agg(F.sum("n_ratings")).first()[0] or 0
    numbers = numbers.select("id", "number")
    tasks = max(spark.sparkContext.defaultParallelism, -(-n_ratings // MAX_BLOCK_RATINGS))
    ratings = counted.select(F.col("entity_id").alias("id"), F.col(context_col if distinct else "context_id").alias("context"),
                              F.col("units").cast("float").alias("units"), "copies")
    ratings = ratings.join(broadcast_if_small(numbers, MAX_BROADCAST_ENTITIES), "id").repartition(
        tasks, "number").sortWithinPartitions("number", "context", "units")
    ratings = ratings.select("number", "context", "units", F.explode(F.sequence(F.lit(1), "copies")))
    als = ALS(rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg_param,
              nonnegative=settings.nonnegative, seed=settings.seed, userCol="number",
              itemCol="context", ratingCol="units", numItemBlocks=CONTEXT_BLOCKS,
              numUserBlocks=tasks, intermediateStorageLevel="DISK_ONLY")
    fitted = als.fit(ratings.select("number", "context", "units"))
    entities = fitted.userFactors.withColumnRenamed("id", "number").join(numbers, "number")
    return FactorModel(entities.select("id", "features"),
                       fitted.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features"))


def dot(x: str, y: str) -> F.Column:
    """Dot product of two factor arrays as DOUBLE; null when either is null."""
    products = F.zip_with(x, y, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, v: total + v)


def training_objective(model: FactorModel, train: DataFrame, reg_param: float,
                       context_col: str = "context_id") -> DataFrame:
    """``objective, train_rmse`` of a model over its training ratings, in one row.

    An id's penalty is its squared norm times its rating count, so each rating
    adds the squared norms of both its factors.
    """
    r, k = F.col("units").cast("double"), copies(train)
    cells = train.groupBy(F.col("entity_id").alias("e"), F.col(context_col).alias("c")).agg(
        F.sum(F.when(r.isNotNull(), k)).alias("n"), F.sum(k * r).alias("s"), F.sum(k * r * r).alias("ss"))
    x = model.entities.select(F.col("id").alias("e"), F.col("features").alias("x"))
    y = model.contexts.select(F.col("id").alias("c"), F.col("features").alias("y"))
    cells = cells.join(x, "e").join(broadcast_if_small(y, MAX_BROADCAST_CONTEXTS), "c")
    p, n = dot("x", "y"), F.col("n")
    error = F.col("ss") - F.lit(2.0) * p * F.col("s") + n * p * p
    penalty = n * (dot("x", "x") + dot("y", "y"))
    return cells.agg((F.sum(error) + F.lit(reg_param) * F.sum(penalty)).alias("objective"),
                     F.sqrt(F.greatest(F.sum(error), F.lit(0.0)) / F.sum(n)).alias("train_rmse"))


def save_model(model: FactorModel, path: str) -> None:
    """Save a fitted model into a new folder for later scoring."""
    model.entities.write.parquet(f"{path.rstrip('/')}/entities")
    model.contexts.write.parquet(f"{path.rstrip('/')}/contexts")


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """A model that ``save_model`` wrote."""
    return FactorModel(*(spark.read.parquet(f"{path.rstrip('/')}/{side}")
                         for side in ("entities", "contexts")))


def side_by_side(train: DataFrame, parallelism: int) -> int:
    """How many models to fit at once: one at a time where the ratings alone keep every executor busy.

    Copies count, since the solver gets each of them.
    """
    n_ratings = train.agg(F.sum(copies(train))).first()[0] or 0
    return parallelism if n_ratings <= MAX_SHARED_RATINGS else 1


def fit_concurrently(jobs: dict, parallelism: int = 4) -> dict:
    """Fit several independent models at once, as ``CrossValidator(parallelism=...)`` does.

    ``jobs`` maps a name to a zero-argument callable returning a fitted
    model. Each fit submits its own Spark jobs from its own thread, so small
    fits overlap instead of leaving executors idle between stages.
    """
    if parallelism <= 1 or len(jobs) <= 1:
        return {name: fn() for name, fn in jobs.items()}
    spark = SparkSession.getActiveSession()
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        futures = {name: pool.submit(inheritable_thread_target(spark)(fn))
                   for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def predict_all(models: dict[str, tuple[FactorModel, str]], rows: DataFrame) -> DataFrame:
    """Adds one prediction column per entry of ``{column: (model, context column)}``.

    A prediction is the factor dot product, null for unseen ids. The entity
    factors of all models are put side by side first, so the rows are joined to
    entities once, however many models there are.
    """
    names = list(models)
    tagged = None
    for i, (model, _) in enumerate(models.values()):
        part = model.entities.select("id", F.lit(i).alias("m"), "features")
        tagged = part if tagged is None else tagged.unionByName(part)
    sides = tagged.groupBy(F.col("id").alias("_e")).agg(*[
        F.first(F.when(F.col("m") == i, F.col("features")), ignorenulls=True).alias(f"_x{i}")
        for i in range(len(names))])
    out = rows.join(sides, F.col("entity_id") == F.col("_e"), "left")
    for i, (model, context_col) in enumerate(models.values()):
        ctx = model.contexts.select(F.col("id").alias(f"_c{i}"), F.col("features").alias(f"_y{i}"))
        out = out.join(broadcast_if_small(ctx, MAX_BROADCAST_CONTEXTS),
                       F.col(context_col) == F.col(f"_c{i}"), "left")
    return out.select(*rows.columns, *[dot(f"_x{i}", f"_y{i}").alias(n) for i, n in enumerate(names)])


def predict(model: FactorModel, rows: DataFrame, context_col: str = "context_id",
            prediction_col: str = "prediction") -> DataFrame:
    """Adds ``prediction_col`` (DOUBLE): the factor dot product, null for unseen ids."""
    return predict_all({prediction_col: (model, context_col)}, rows)


def score(model: FactorModel, tests: DataFrame, context_col: str = "context_id") -> DataFrame:
    """One metrics row over test ratings: ``n_test, n_scored, mae, rmse, rmsle``.

    A rating is scored when its entity and context both had training
    ratings; the others count in ``n_test`` only.
    """
    return predict(model, tests, context_col).agg(*metric_aggregates())


def factor_table(model: FactorModel) -> DataFrame:
    """``side, id, features`` for every entity and context with a factor."""
    return model.entities.select(F.lit("entity").alias("side"), "id", "features").unionByName(
        model.contexts.select(F.lit("context").alias("side"), "id", "features"))
