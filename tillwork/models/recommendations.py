"""Top-k recommendations of products that a buyer has not yet purchased.

A purchase is a distinct (buyer, product) pair, counted in three popularity rankings ("shelves").
A product's score on a shelf is its purchase count there times a per-buyer weight. With ``n`` as
the purchase count, the weights are:

- shop (global): ``prior / n(shop) / (n(buyer) + prior)``;
- category: the shop weight plus ``n(buyer, category) / n(category) / (n(buyer) + prior)``,
  which smooths the buyer's preferences towards the global ones with ``prior`` as a pseudocount;
- peers (buyers with the same signature product): ``1 / (n(peers) + PEER_SMOOTHING)``.

The final score is the maximum across the buyer's shelves. Scores follow each shelf's ranking, so
only the first ``k`` unpurchased products per shelf are candidates. Scoring only those gives the
exact top ``k`` without a buyer-product cross join or a product self-join.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.models.evaluation import compare_to_baseline
from tillwork.operators.frames import run_in_parallel, create_literal_df, union_all
from tillwork.operators.lookup import join_dimensions
from tillwork.operators.ordering import number_rows
from tillwork.sources.scratch import materialize

SHOP = "shop"
CATEGORY = "category:"
PEERS = "peers:"

# Bounds on the prior, measured in purchases.
MIN_PRIOR, MAX_PRIOR = 0.5, 1000.0

# Peer groups with far fewer purchases than this are heavily downweighted.
PEER_SMOOTHING = 200

# Products above this share of all purchases are too popular to indicate a buyer's preferences.
POPULAR_PRODUCT_SHARE = 0.02

# Chunk size for candidate generation; buyers who own much of the catalogue have many candidates.
SLOTS_PER_RUN = 1024

# Purchase counts are stored for this many top products per shelf to prune candidates early.
NUM_TOP_SELLERS = 32


@dataclass(frozen=True)
class PreferenceModel:
    """A fitted recommendation model.

    ``shelves`` ranks each shelf's products by descending purchases, in consecutive ``slot`` numbers.
    ``extents`` holds per-shelf statistics, and ``tastes`` counts each buyer's purchases per shelf.
    """

    shelves: DataFrame
    extents: DataFrame
    tastes: DataFrame
    prior: float

    def to_tables(self) -> dict[str, DataFrame]:
        prior_df = create_literal_df(
            self.tastes.sparkSession, [{"prior": self.prior}], {"prior": "double"}
        )
        tables = {
            "shelves": self.shelves,
            "shelf_extents": self.extents,
            "tastes": self.tastes,
        }
        return tables | {"taste_prior": prior_df}


def distinct_purchases(order_lines: DataFrame) -> DataFrame:
    """Deduplicate priced orders to one row per buyer and product."""
    return materialize(
        order_lines.select("user_id", "product_id", "category").distinct()
    )


def fit(purchases: DataFrame) -> PreferenceModel:
    """Aggregate purchase counts per shelf and estimate the smoothing prior."""
    with_signature = join_dimensions(
        purchases,
        {"user_id": _select_signature_products(purchases)},
        spread_by="product_id",
    )
    shelf_keys = F.array(
        F.lit(SHOP),
        F.concat(F.lit(CATEGORY), "category"),
        F.concat(F.lit(PEERS), "signature"),
    )
    exploded = with_signature.select(
        "user_id", "product_id", F.explode(shelf_keys).alias("shelf")
    )
    product_counts = exploded.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    (shelves, _), tastes = run_in_parallel(
        partial(
            number_rows,
            product_counts,
            ["shelf", F.desc("buyers"), "product_id"],
            "slot",
        ),
        partial(
            materialize,
            exploded.groupBy("user_id", "shelf").agg(F.count("*").alias("owned")),
        ),
    )
    shelf_stats, prior = run_in_parallel(
        partial(_summarize_shelves, shelves), partial(_estimate_prior, shelves, tastes)
    )
    return PreferenceModel(shelves, shelf_stats, tastes, prior)


def recommend(model: PreferenceModel, purchases: DataFrame, k: int) -> DataFrame:
    """Return each buyer's top ``k`` products by score, excluding those already purchased."""
    products = model.shelves.select("slot", "product_id", "buyers")
    slots = _candidate_slots(model, k)
    candidates = join_dimensions(
        slots, {"slot": products}, spread_by="user_id", exploded=True
    )
    scored = candidates.select(
        "user_id", "product_id", F.expr("buyers * weight").alias("score")
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        scored.groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "product_id", "score")
    )


def evaluate(
    model: PreferenceModel,
    purchases: DataFrame,
    recs: DataFrame,
    holdout_orders: DataFrame,
    k: int,
) -> DataFrame:
    """Compare recommendation hits on the holdout orders with a global popularity baseline."""
    holdout_purchases = holdout_orders.select("user_id", "product_id").distinct()
    # Only returning buyers can produce a hit, so compute the baseline for them alone.
    returning_buyers = holdout_orders.select("user_id").distinct()
    baseline_model = replace(
        model,
        shelves=model.shelves.where(_is_shelf_type(SHOP)),
        tastes=model.tastes.where(_is_shelf_type(SHOP)).join(
            returning_buyers, "user_id", "left_semi"
        ),
    )
    all_recs = union_all(
        df.select("user_id", "product_id", F.lit(1).alias(name))
        for name, df in (
            ("model", recs),
            ("baseline", recommend(baseline_model, purchases, k)),
        )
    )
    hits = all_recs.join(holdout_purchases, ["user_id", "product_id"])
    return compare_to_baseline(hits, "hits", F.count("model"), F.count("baseline"))


def _is_shelf_type(prefix: str) -> Column:
    return F.col("shelf").startswith(prefix)


def _select_signature_products(purchases: DataFrame) -> DataFrame:
    """Select each buyer's best-selling product in their most purchased category.

    Products above ``POPULAR_PRODUCT_SHARE`` are used only as a fallback.
    """
    popularity = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    is_informative = F.col("buyers") <= POPULAR_PRODUCT_SHARE * purchases.count()
    sort_key = F.struct(is_informative.alias("telling"), "buyers", "product_id")
    signature_product = F.max_by(
        "best.product_id", F.struct("best.telling", "owned", "best")
    )
    return materialize(
        join_dimensions(purchases, {"product_id": popularity}, spread_by="user_id")
        .groupBy("user_id", "category")
        .agg(F.count("*").alias("owned"), F.max(sort_key).alias("best"))
        .groupBy("user_id")
        .agg(signature_product.cast("string").alias("signature"))
    )


def _estimate_prior(shelves: DataFrame, tastes: DataFrame) -> float:
    """Estimate the prior from the observed same-category rate versus that expected by chance.

    Both rates are the fraction of distinct-product pairs that share a category. Buyers are weighted
    equally; otherwise a shared account, with no clear preference and most pairs, would dominate.
    """

    def same_category_rate(pairs: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(_is_shelf_type(CATEGORY), pairs)),
            F.sum(F.when(_is_shelf_type(SHOP), pairs)),
        )

    owned, buyers = (F.col(name).cast("decimal(14,0)") for name in ("owned", "buyers"))
    per_buyer = tastes.groupBy("user_id").agg(
        same_category_rate(owned * (owned - 1)).alias("share")
    )
    per_shelf = shelves.groupBy("shelf").agg(
        (F.sum(buyers) * F.sum(buyers) - F.sum(buyers * buyers)).alias("pairs")
    )
    (observed,), (expected,) = run_in_parallel(
        per_buyer.agg(F.avg("share")).first,
        per_shelf.agg(same_category_rate(F.col("pairs"))).first,
    )
    if observed is None or observed <= expected:
        return MAX_PRIOR
    return min(max(float((1 - observed) / (observed - expected)), MIN_PRIOR), MAX_PRIOR)


def _summarize_shelves(shelves: DataFrame) -> DataFrame:
    shelf_window = Window.partitionBy("shelf").orderBy("slot")
    top_seller_counts = (
        shelves.withColumn("place", F.row_number().over(shelf_window))
        .where(F.col("place") <= NUM_TOP_SELLERS)
        .select("shelf", F.col("buyers").alias("leader"))
    )
    return materialize(
        union_all([shelves, top_seller_counts])
        .groupBy("shelf")
        .agg(
            F.min("slot").alias("first_slot"),
            F.count("slot").alias("slots"),
            F.sum("buyers").alias("purchases"),
            F.sort_array(F.collect_list("leader"), asc=False).alias("leaders"),
        )
    )


def _candidate_slots(model: PreferenceModel, k: int) -> DataFrame:
    """Generate each buyer's candidate slots, with the buyer's weight for the slot's shelf.

    The first ``k + owned`` slots of a shelf hold at least ``k`` unpurchased products, so the last
    one's score is a lower bound for the top ``k``. Slots below the highest such bound are pruned.
    """
    buyer_shelves = join_dimensions(
        model.tastes, {"shelf": model.extents}, spread_by="user_id"
    )

    # Each buyer has one row per shelf, so the window maximum gives the shop-wide counts.
    buyer_window = Window.partitionBy("user_id")
    category_share = F.when(
        _is_shelf_type(CATEGORY), F.col("owned") / F.col("purchases")
    ).otherwise(0.0)
    prior_share = model.prior / F.max("purchases").over(buyer_window)
    weight = F.when(
        _is_shelf_type(PEERS), 1 / (F.col("purchases") + PEER_SMOOTHING)
    ).otherwise(
        (category_share + prior_share)
        / (F.max("owned").over(buyer_window) + model.prior)
    )

    max_rank = (F.col("owned") + k).cast("int")
    lower_bound = F.coalesce(F.get("leaders", max_rank - 1), F.lit(0)) * F.col("weight")
    num_eligible = F.size(
        F.filter("leaders", lambda n: n * F.col("weight") >= F.col("bar"))
    )
    num_slots = F.least(
        max_rank, "slots", F.when(num_eligible < F.size("leaders"), num_eligible)
    )
    chunk_starts = F.sequence("first_slot", "last_slot", F.lit(SLOTS_PER_RUN))
    chunks = materialize(
        buyer_shelves.withColumns(
            {"leaders": F.slice("leaders", 1, max_rank), "weight": weight}
        )
        .withColumn("bar", F.max(lower_bound).over(buyer_window))
        .withColumn("last_slot", F.col("first_slot") + num_slots - 1)
        .where(F.col("last_slot") >= F.col("first_slot"))
        .select(
            "user_id", "weight", "last_slot", F.explode(chunk_starts).alias("start")
        )
        .repartition("user_id", "start")
    )
    slots = F.sequence(
        "start", F.least("last_slot", F.col("start") + SLOTS_PER_RUN - 1)
    )
    return chunks.select("user_id", "weight", F.explode(slots).alias("slot"))
