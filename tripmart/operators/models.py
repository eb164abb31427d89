"""Statistical models over clean trips: a least-squares fare model, a duration predictor, a
daily demand forecast and demand-shape clusters. Fitting statistics are distributed
aggregations; only fixed-size results (a few sums, small matrices) reach the driver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast

# --- least squares ------------------------------------------------------------------------------


def least_squares(df: DataFrame, y: str, xs: list[str]) -> tuple[list[float], float]:
    """Ordinary least squares of ``y`` on ``xs`` with an intercept; returns (coefs, r_squared).

    Two passes keep the normal equations well conditioned: first the means, then the
    centred cross-products. The k x k system (k = number of features) is solved on the driver;
    a third pass computes the residual sum of squares exactly for r squared.
    """
    import numpy as np

    cols = [y, *xs]
    means_row = df.agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("_n")).first()
    if not means_row["_n"]:
        return [float("nan")] * (len(xs) + 1), float("nan")
    mean = {c: float(means_row[c]) for c in cols}
    centred = {c: F.col(c) - F.lit(mean[c]) for c in cols}
    prods = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            prods.append(F.sum(centred[a] * centred[b]).alias(f"{a}*{b}"))
    s = df.agg(*prods).first()

    def cov(a: str, b: str) -> float:
        key = f"{a}*{b}" if cols.index(a) <= cols.index(b) else f"{b}*{a}"
        return float(s[key])

    sxx = np.array([[cov(a, b) for b in xs] for a in xs])
    sxy = np.array([cov(a, y) for a in xs])
    slopes = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = mean[y] - float(np.dot(slopes, [mean[x] for x in xs]))
    coefs = [intercept, *map(float, slopes)]
    pred = F.lit(intercept)
    for b, x in zip(slopes, xs):
        pred = pred + F.lit(float(b)) * F.col(x)
    rss = df.agg(F.sum((F.col(y) - pred) ** 2)).first()[0]
    tss = cov(y, y)
    r2 = 1.0 - rss / tss if tss else float("nan")
    return coefs, r2


def fare_linear_model(clean: DataFrame) -> DataFrame:
    """Fare as b0 + b1 * distance + b2 * duration over all valid trips, with r squared."""
    xs = ["trip_distance", "trip_duration_minutes"]
    coefs, r2 = least_squares(clean.select("fare_amount", *xs), "fare_amount", xs)
    rows = [(term, float(c), float(r2)) for term, c in zip(["intercept", *xs], coefs)]
    return clean.sparkSession.createDataFrame(rows, "term string, coefficient double, r_squared double")


# --- duration predictor ---------------------------------------------------------------------------

#: Groups whose trips may take longer or shorter than others of the same distance, and how many trips of a
#: group weigh as much as the assumption that they don't.
DURATION_GROUPS: tuple[tuple[str, ...], ...] = (
    ("pickup_hour", "weekday"), ("pickup_location_id", "dropoff_location_id"))
SHRINK = 20.0
_ACCURACY = 10_000


def _features(clean: DataFrame) -> DataFrame:
    """Clean trips with their weekday and distance band; a band is about a quarter longer than the one before."""
    band = F.floor(4 * F.log(F.least(F.col("trip_distance"), F.lit(1e9)) + 0.25)).cast("int")
    return clean.select("*", F.dayofweek("pickup_date").alias("weekday"), band.alias("band"))


def predict_durations(train: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` plus ``predicted_minutes``, learned from the trips of ``train``.

    A trip is expected to take the median duration of its distance band, times a factor for its hour and weekday
    and one for its route. A factor is the group's median ratio to the band's duration, drawn towards 1 when the
    group has few trips. Distances and groups without training trips fall back to the median of all and to 1.
    Every table that the trips meet holds one row for each band, hour or route, never trips.
    """
    known = _features(train)
    overall = known.select(F.percentile_approx("trip_duration_minutes", 0.5, _ACCURACY)).first()[0] or 0.0
    bands = bounded_broadcast(known.groupBy("band").agg(F.percentile_approx("trip_duration_minutes", 0.5, _ACCURACY).alias("usual")))
    ratios = known.join(bands, "band").where("usual > 0").withColumn("ratio", F.col("trip_duration_minutes") / F.col("usual"))
    found, minutes = _features(trips).join(bands, "band", "left"), F.coalesce("usual", F.lit(overall))
    for i, keys in enumerate(DURATION_GROUPS):
        n = F.count(F.lit(1))
        factor = (n * F.percentile_approx("ratio", 0.5, _ACCURACY) + SHRINK) / (n + SHRINK)
        found = found.join(bounded_broadcast(ratios.groupBy(*keys).agg(factor.alias(f"factor_{i}"))), list(keys), "left")
        minutes = minutes * F.coalesce(f"factor_{i}", F.lit(1.0))
    return found.select(*trips.columns, minutes.alias("predicted_minutes"))


def trip_duration_model(clean: DataFrame, split_at: dt.datetime = dt.datetime(2026, 1, 25)) -> DataFrame:
    """Predicted and true duration of every trip from ``split_at`` on, learned from the trips before."""
    later = F.col("pickup_datetime") >= F.lit(split_at).cast("timestamp_ntz")
    return predict_durations(clean.where(~later), clean.where(later)).select(
        "pickup_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "trip_duration_minutes", "predicted_minutes")


# --- demand forecast ------------------------------------------------------------------------------

def history_end(daily: DataFrame, min_share_of_median: float = 0.1) -> dt.date:
    """The last date whose trip count is at least a share of the median day (stray dates and
    thin trailing days are not the end of the history)."""
    med = daily.select(F.percentile_approx("total_trip", 0.5, 10_000)).first()[0]
    return (daily.where(F.col("total_trip") >= min_share_of_median * med)
            .select(F.max("pickup_date")).first()[0])


def daily_demand_forecast(clean: DataFrame, zones: DataFrame, end: dt.date, horizon: int = 7,
                          half_life: float = 28.0) -> DataFrame:
    """Trips per pickup zone for each of ``horizon`` days after ``end``.

    The forecast for a day is the zone's mean trips on the same weekday over the whole history up to ``end``, days
    without trips counting as 0. A day weighs half as much as one ``half_life`` days later.
    """
    def weight(day: str):
        return F.pow(F.lit(0.5), F.datediff(F.lit(end), F.col(day)) / half_life)

    counts = clean.where(F.col("pickup_date") <= F.lit(end)).groupBy("pickup_location_id", "pickup_date").agg(F.count(F.lit(1)).alias("n"))
    trips = counts.groupBy("pickup_location_id", F.dayofweek("pickup_date").alias("dow")).agg(F.sum(F.col("n") * weight("pickup_date")).alias("trips"))
    days = (clean.where(F.col("pickup_date") <= F.lit(end)).agg(F.min("pickup_date").alias("first"))
            .select(F.explode(F.sequence("first", F.lit(end))).alias("day")))
    weights = days.groupBy(F.dayofweek("day").alias("dow")).agg(F.sum(weight("day")).alias("weight"))
    ahead = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon)))
    return (zones.select(F.col("location_id").alias("pickup_location_id"), F.explode(ahead).alias("forecast_date"))
            .withColumn("dow", F.dayofweek("forecast_date"))
            .join(trips, ["pickup_location_id", "dow"], "left").join(weights, "dow", "left")
            .select("pickup_location_id", "forecast_date", F.coalesce(F.col("trips") / F.col("weight"), F.lit(0.0)).alias("forecast_trips")))


# --- demand-shape clusters ------------------------------------------------------------------------

def hourly_profiles(clean: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its pickups in each hour 0-23 (a 24-vector)."""
    counts = clean.groupBy("pickup_location_id").pivot("pickup_hour", list(range(24))).agg(
        F.count(F.lit(1))).na.fill(0)
    hours = [F.col(str(h)) for h in range(24)]
    total = sum(hours[1:], hours[0])
    return counts.select("pickup_location_id", total.alias("trips"),
                         *[(F.col(str(h)) / total).alias(f"h{h}") for h in range(24)])


def zone_demand_clusters(clean: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means (Spark ML) on each zone's hourly pickup shape; one row per zone with pickups."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    prof = hourly_profiles(clean)
    vec = VectorAssembler(inputCols=[f"h{h}" for h in range(24)], outputCol="features").transform(prof)
    n = vec.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    peak = F.array_position(F.array(*[F.col(f"h{h}") for h in range(24)]),
                            F.array_max(F.array(*[F.col(f"h{h}") for h in range(24)]))) - 1
    return (model.transform(vec)
            .select("pickup_location_id", F.col("cluster").cast("int").alias("cluster"),
                    F.col("trips").cast("long").alias("trips"),
                    peak.cast("int").alias("peak_hour")))
