"""Learned listing types and location clusters.

Training and scoring run as Spark jobs; only counts per type and cluster
centers reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.functions.parse import decimal_or_null
from kegline.functions.text import standardize
from kegline.operators.versions import snapshot_listings
from kegline.session import ensure_checkpoint_dir, stored

# Ids whose last character is one of these are held out for evaluation.
HOLDOUT_ENDINGS = ("0", "1", "2")


def is_holdout(id_col: str = "id"):
    return F.substring(F.col(id_col), -1, 1).isin(*HOLDOUT_ENDINGS)


def with_valid_type(listings: DataFrame, types: DataFrame) -> DataFrame:
    """Adds ``valid``: the raw type is exactly one of the type codes."""
    codes = types.select(F.col("type_code").alias("_code")).distinct()
    joined = listings.join(codes, listings["type"] == codes["_code"], "left")
    return joined.withColumn("valid", F.col("_code").isNotNull()).drop("_code")


def text_terms(text: Column) -> Column:
    """The words of a text and the pairs of neighbouring words, none for a null text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}_]+"), lambda w: w != "")
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def predict_labels(train: DataFrame, rows: DataFrame, min_rows: int = 2) -> DataFrame:
    """``rows`` (id, terms, ...) with the label that their terms suggest, as ``predicted``.

    Multinomial naive Bayes over ``train`` (label, terms).  What it learns is
    a table with one row per term, joined to the terms to score, so the
    vocabulary may grow with the data; only one number per label reaches the
    driver.  Terms in fewer than ``min_rows`` training rows say little and
    are left out.
    """
    labels = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "label").collect()
    if not labels:
        return rows.withColumn("predicted", F.lit(None).cast("string"))
    each = range(len(labels))
    terms = train.select("label", "terms", F.posexplode("terms").alias("at", "term"))
    first = F.array_position("terms", F.col("term")) == F.col("at") + 1
    counts = stored(terms.groupBy("term").agg(
        *(F.count(F.when(F.col("label") == r.label, 1)).alias(f"n{i}") for i, r in enumerate(labels)),
        F.count(F.when(first, 1)).alias("rows")).where(F.col("rows") >= min_rows), "term-counts")
    total = counts.agg(F.count(F.lit(1)).alias("terms"), *(F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in each)).first()
    weights = counts.select("term", *(F.log((F.col(f"n{i}") + 1) / (total[f"n{i}"] + total.terms)).alias(f"w{i}") for i in each))
    sums = (rows.select("id", F.explode("terms").alias("term")).join(weights, "term")
            .groupBy("id").agg(*(F.sum(f"w{i}").alias(f"w{i}") for i in each)))
    # Rounded, so that the order of summation can't decide between equal labels.
    scores = F.array(*(F.round(F.coalesce(f"w{i}", F.lit(0.0)) + math.log(r.n), 9) for i, r in enumerate(labels)))
    best = F.array_position(scores, F.array_max(scores)).cast("int")
    return rows.join(sums, "id", "left").withColumn(
        "predicted", F.element_at(F.array(*(F.lit(r.label) for r in labels)), best)).drop(*(f"w{i}" for i in each))


def type_classifier(records: DataFrame, types: DataFrame, stamp: str | None = None) -> DataFrame:
    """Predict a listing's type from its name; report held-out listings.

    Examples are the latest snapshot's listings with a name and a valid
    type; ids ending in 0, 1 or 2 are the test set, the rest train.
    """
    listings = with_valid_type(snapshot_listings(records, stamp), types)
    examples = stored(listings.where(F.col("valid") & F.col("name").isNotNull()).select(
        "id", F.col("type").alias("label"), text_terms(F.col("name")).alias("terms")), "examples")
    return predict_labels(examples.where(~is_holdout()), examples.where(is_holdout())).select("id", "label", "predicted")


def _name_and_town() -> Column:
    """A listing's name and, as one more word, its cleaned city and state.

    Towns share names across states, so the two only tell something together.
    """
    town = [F.regexp_replace(F.coalesce(standardize(c), F.lit("none")), r"[^\p{L}\p{Nd}]+", "_") for c in ("city", "state")]
    return F.concat_ws(" ", "name", F.concat_ws("_", F.lit("in"), *town))


def missing_type_fill(records: DataFrame, types: DataFrame, stamp: str | None = None,
                      holdout: bool = False) -> DataFrame:
    """Current listings with missing or invalid types filled by a model
    trained on valid ones (name, city and state as input).

    With ``holdout`` the model is trained without held-out valid ids, so
    its accuracy on them can be measured.
    """
    listings = stored(with_valid_type(snapshot_listings(records, stamp), types).select(
        "id", "type", "valid", text_terms(_name_and_town()).alias("terms")), "listings")
    train = listings.where(F.col("valid")).withColumn("label", F.col("type"))
    if holdout:
        train = train.where(~is_holdout())
    filled = F.when(F.col("valid"), F.col("type")).otherwise(F.col("predicted"))
    return predict_labels(train, listings).select(
        "id", "type", filled.alias("filled"), (~F.col("valid")).alias("imputed"), "predicted")


def coordinate_points(records: DataFrame, stamp: str | None = None) -> DataFrame:
    """Current listings with parsable, in-range coordinates (degrees)."""
    listings = snapshot_listings(records, stamp).select(
        "id", decimal_or_null("latitude").alias("lat"), decimal_or_null("longitude").alias("lon"))
    return listings.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def _nearest(centers: list[tuple[float, float]]):
    """Index of the nearest center (squared distance in degree space,
    lowest index on ties)."""
    best_d, best_i = None, None
    for i, (clat, clon) in enumerate(centers):
        d = (F.col("lat") - F.lit(clat)) ** 2 + (F.col("lon") - F.lit(clon)) ** 2
        if best_d is None:
            best_d, best_i = d, F.lit(i)
        else:
            best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
            best_d = F.least(d, best_d)
    return best_i


def location_clusters(records: DataFrame, k: int = 20, seed: int = 7, stamp: str | None = None,
                      tolerance: float = 1e-9) -> DataFrame:
    """k-means clusters of current listings by (latitude, longitude).

    Spark ML's k-means|| gives the start; Lloyd rounds then run until no
    point changes cluster or no center moves by more than ``tolerance``, so every center is exactly the mean of its
    points and every point is nearest to its own center.  Each round
    assigns points with built-in expressions against the ``k`` centers and
    averages per cluster; only the ``k`` centers return to the driver.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    points = coordinate_points(records, stamp).checkpoint()
    n_points = points.count()
    if n_points == 0:
        return points.select("id", F.lit(0).alias("cluster"), F.col("lat").alias("center_lat"),
                             F.col("lon").alias("center_lon")).limit(0)
    vec = points.select("id", "lat", "lon", F.array("lat", "lon").alias("_a"))
    km = KMeans(k=min(k, n_points), seed=seed, featuresCol="features", maxIter=50, tol=1e-9)
    model = km.fit(vec.withColumn("features", array_to_vector("_a")))
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while True:
        # Assignment is a function of the centers alone, so each round is one
        # partial aggregate of k groups plus one filter, with no join.
        means = (points.withColumn("cluster", _nearest(centers)).groupBy("cluster")
                 .agg(F.avg("lat").alias("mlat"), F.avg("lon").alias("mlon")).collect())
        by_cluster = {r["cluster"]: (r["mlat"], r["mlon"]) for r in means}
        # Clusters that lost all points keep their center, so indices stay stable.
        updated = [by_cluster.get(i, centers[i]) for i in range(len(centers))]
        moved = points.where(_nearest(updated) != _nearest(centers)).limit(1).count()
        shift = max(abs(a - b) for old, new in zip(centers, updated, strict=True) for a, b in zip(old, new, strict=True))
        centers = updated
        if moved == 0 or shift <= tolerance:
            break
    assigned = points.withColumn("cluster", _nearest(centers))
    center_rows = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centers)],
                                        "cluster int, center_lat double, center_lon double")
    return assigned.join(center_rows, "cluster").select("id", F.col("cluster").cast("int"), "center_lat", "center_lon")
