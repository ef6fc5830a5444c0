"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions import measures
from starwake.functions.calendar import utc_day
from starwake.operators.joins import lookup_join
from starwake.plans.reports import get_customer_id_lookup
from starwake.sources.scratch import materialize
from starwake.sources.tables import TableSnapshot

_RFM_COLUMNS = ("recency_days", "distinct_orders", "net_revenue")


def build_rfm_profiles(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return each customer's recency, order count and net revenue.

    Recency is the number of days from the customer's last order to the latest order across all customers.
    """
    sales = lookup_join(
        facts.filter("order_date IS NOT NULL"),
        get_customer_id_lookup(warehouse),
        "customer_key",
        "inner",
    )
    aggregations = (
        F.max(utc_day("order_date")).alias("last_day"),
        measures.distinct_orders(),
        measures.net_revenue(),
    )
    customers = materialize(sales.groupBy("customer_id").agg(*aggregations))
    recency = F.datediff(customers.selectExpr("max(last_day)").scalar(), "last_day")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )


def customer_segments(
    facts: DataFrame, warehouse: TableSnapshot, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return the ``build_rfm_profiles`` rows with a ``segment`` column, numbered from 0 by ascending revenue.

    K-means runs on the log-transformed, standardized RFM features, so that no single feature or large
    customer dominates the distances.
    """
    profiles = build_rfm_profiles(facts, warehouse)
    log_exprs = [
        f"ln(1 + IF({name} > 0 AND {name} < double('Infinity'), {name}, 0))"
        for name in _RFM_COLUMNS
    ]
    stats = profiles.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.selectExpr("*", "0 AS segment")

    scaled_columns = {
        f"scaled_{name}": F.expr(f"({expr} - {mean}D) / {stddev or 1}D")
        for name, expr, (mean, stddev) in zip(
            _RFM_COLUMNS, log_exprs, stats, strict=True
        )
    }
    features = VectorAssembler(
        inputCols=list(scaled_columns), outputCol="features"
    ).transform(profiles.withColumns(scaled_columns))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features)
    cluster_revenues = [
        (center[-1], cluster) for cluster, center in enumerate(model.clusterCenters())
    ]
    segment_ids = ", ".join(
        str(sorted(cluster_revenues).index(entry)) for entry in cluster_revenues
    )
    return model.transform(features).selectExpr(
        *profiles.columns, f"array({segment_ids})[prediction] AS segment"
    )
