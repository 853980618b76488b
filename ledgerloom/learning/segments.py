"""K-means customer segmentation on transaction activity and product usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join
from ledgerloom.operators.frames import project, summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import checkpoint
from ledgerloom.sources.store import TableStore

SEGMENT_CENTRES = "segment_centres"

MEASURES = ("transaction_count", "event_count", "active_days")

# Log-transform the features so that a few very heavy users don't dominate the clusters.
_FEATURE_EXPRS = [f"log1p({measure})" for measure in MEASURES]


def segment_customers(
    activity: DataFrame, store: TableStore, segment_count: int = 5
) -> DataFrame:
    """Assign each customer a `segment` and a `distance` to its centre, and persist the cluster centres and sizes.

    Segments are numbered from the least to the most active.
    """
    activity = checkpoint(activity.selectExpr("customer_id", *MEASURES))
    fitted_centres = _fit_centres(activity, segment_count)
    distances = f"array({comma_join(_distance_expr([f'{x!r}d' for x in centre]) for centre in fitted_centres)})"
    assigned = project(
        activity,
        "*",
        segment=f"int(array_position({distances}, array_min({distances})) - 1)",
    )

    mean_exprs = {
        f"log_{measure}": f"avg({x})"
        for measure, x in zip(MEASURES, _FEATURE_EXPRS, strict=True)
    }
    with store.transaction() as transaction:
        segments = summarise(assigned, ["segment"], **mean_exprs, customers="count(*)")
        centres = transaction.replace(SEGMENT_CENTRES, segments)
    with_centres = join_dimension(assigned, centres, ["segment"], "inner")
    return project(
        with_centres, *assigned.columns, distance=_distance_expr(list(mean_exprs))
    )


def _distance_expr(centre: list[str]) -> str:
    squared_diffs = [
        f"pow({x} - {c}, 2)" for x, c in zip(_FEATURE_EXPRS, centre, strict=True)
    ]
    return f"sqrt({' + '.join(squared_diffs)})"


def _fit_centres(activity: DataFrame, segment_count: int) -> list[list[float]]:
    """Fit k-means on distinct feature vectors weighted by customer count, as there are far fewer vectors than customers."""
    points = summarise(
        activity,
        MEASURES,
        weight="double(count(*))",
        point=f"array({comma_join(_FEATURE_EXPRS)})",
    )
    points = checkpoint(points)
    if points.isEmpty():
        return [[0.0] * len(MEASURES)]
    kmeans = KMeans(k=segment_count, weightCol="weight", seed=1, maxIter=200, tol=1e-3)
    model = kmeans.fit(
        points.select("weight", array_to_vector("point").alias("features"))
    )
    return sorted((centre.tolist() for centre in model.clusterCenters()), key=sum)
