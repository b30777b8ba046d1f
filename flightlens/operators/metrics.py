"""Counts, means and rankings over flights.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot key (the hub airport, a large carrier) is reduced inside each task before
the shuffle and never lands whole in one task. Rankings are global top-k
(``TakeOrderedAndProject``): each task keeps its own k best rows and only
those reach the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.flight_exprs import truncate
from flightlens.operators.cleaning import clean_flight_times


def airport_visits(flights: DataFrame) -> DataFrame:
    """Two rows per flight: its origin and its destination, as ``airport``."""
    return flights.select(F.explode(F.array("origin", "dest")).alias("airport"))


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport; a flight from X to X counts twice."""
    return airport_visits(flights).groupBy("airport").agg(F.count(F.lit(1)).alias("flights"))


def combine_airport_counts(flights: DataFrame) -> DataFrame:
    """Per-origin and per-destination counts, unioned with duplicates kept and summed.

    Equals :func:`airport_traffic`; kept for jobs that save the two partial
    counts separately and merge them later.
    """
    departures = flights.groupBy(F.col("origin").alias("airport")).agg(F.count(F.lit(1)).alias("flights"))
    arrivals = flights.groupBy(F.col("dest").alias("airport")).agg(F.count(F.lit(1)).alias("flights"))
    return merge_counts(departures.unionByName(arrivals), ["airport"], "flights")


def merge_counts(partials: DataFrame, keys, column: str = "flights") -> DataFrame:
    """Sum saved partial counts per key."""
    return partials.groupBy(*keys).agg(F.sum(column).cast("long").alias(column))


def mean_delay(flights: DataFrame, keys, measure: str, name: str = "mean_delay") -> DataFrame:
    """Mean of the non-null ``measure`` per key; null where a key has none."""
    return flights.groupBy(*keys).agg(F.avg(measure).alias(name))


def truncated_mean_delay(flights: DataFrame, keys, measure: str, names) -> DataFrame:
    """Mean ``measure`` per key truncated toward zero, as ``average_delay``.

    ``names`` renames the key columns in the output.
    """
    means = mean_delay(flights, keys, measure, "_mean")
    return means.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                        truncate(F.col("_mean")).alias("average_delay"))


def airport_carrier_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per origin airport and carrier, truncated."""
    return truncated_mean_delay(flights, ["origin", "carrier"], "dep_delay", ["airport", "carrier"])


def route_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per directed route, truncated."""
    return truncated_mean_delay(flights, ["origin", "dest"], "dep_delay", ["airport", "destination"])


def route_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route, truncated."""
    return truncated_mean_delay(flights, ["origin", "dest"], "arr_delay", ["origin", "destination"])


def carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier code."""
    return mean_delay(flights, ["carrier"], "arr_delay")


def weekday_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per reported day of the week."""
    return mean_delay(flights, ["day_of_week"], "arr_delay")


def delay_totals(flights: DataFrame, keys=("airline_id",), measure: str = "arr_delay") -> DataFrame:
    """Partial totals: sum and count of the non-null ``measure`` per key."""
    return (flights.where(F.col(measure).isNotNull())
            .groupBy(*keys)
            .agg(F.sum(measure).alias("delay_sum"), F.count(F.lit(1)).alias("delay_count")))


def merge_delay_totals(partials: DataFrame, keys=("airline_id",)) -> DataFrame:
    """Final totals and mean from saved partial totals.

    A batch saved twice repeats its rows exactly, so rows that are equal in every
    column count once; ``partials`` names the batch of each row. The mean is total
    sum over total count, never a mean of per-batch means.
    """
    return (partials.distinct().groupBy(*keys)
            .agg(F.sum("delay_sum").alias("delay_sum"), F.sum("delay_count").cast("long").alias("delay_count"))
            .withColumn("mean_delay", F.col("delay_sum") / F.col("delay_count")))


def top_k(df: DataFrame, order, k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1 to k.

    ``order`` must break every tie (end it with the key columns), so the
    ranking is deterministic. The limit runs as a per-task top-k; the rank is
    numbered over the k survivors only.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def _asc(*cols) -> list[Column]:
    return [F.col(c).asc() for c in cols]


def top_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """Busiest airports by departures plus arrivals; ties by airport code."""
    return top_k(airport_traffic(flights), [F.col("flights").desc(), F.col("airport").asc()], k)


def rank_lowest(means: DataFrame, keys, k: int = 10, measure: str = "mean_delay") -> DataFrame:
    """The k rows with the lowest non-null ``measure``; ties by the keys."""
    return top_k(means.where(F.col(measure).isNotNull()), _asc(measure, *keys), k)


def best_carriers(flights: DataFrame, k: int = 10) -> DataFrame:
    """Carrier codes with the lowest mean arrival delay."""
    return rank_lowest(carrier_arrival_delay(flights), ["carrier"], k)


def best_weekdays(flights: DataFrame, k: int = 10) -> DataFrame:
    """Weekdays by rising mean arrival delay."""
    return rank_lowest(weekday_arrival_delay(flights), ["day_of_week"], k)


def best_airlines(flights: DataFrame, k: int = 10) -> DataFrame:
    """Airlines by numeric id with the lowest mean arrival delay, from sum and count totals."""
    totals = delay_totals(flights.where(F.col("airline_id").isNotNull()))
    means = totals.select("airline_id", (F.col("delay_sum") / F.col("delay_count")).alias("mean_delay"))
    return rank_lowest(means, ["airline_id"], k)


def airline_ranking_from_partials(partials: DataFrame, k: int = 10) -> DataFrame:
    """Merge saved partial totals and rank the airlines with the lowest mean arrival delay."""
    merged = merge_delay_totals(partials.where(F.col("airline_id").isNotNull()))
    ranked = rank_lowest(merged, ["airline_id"], k)
    return ranked.select("rank", "airline_id", "mean_delay", "delay_sum", "delay_count")


def best_pairs(flights: DataFrame, keys, measure: str, names, k: int = 10) -> DataFrame:
    """The k key pairs with the lowest untruncated mean ``measure``, over all pairs."""
    means = mean_delay(flights, keys, measure, "mean_delay")
    renamed = means.select(*[F.col(a).alias(b) for a, b in zip(keys, names)], "mean_delay")
    return rank_lowest(renamed, names, k)


def label_airlines(ranking: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add each ranked airline's code, name and years of service.

    A left join from the ranking (at most k rows), so an id missing from the
    airline table keeps its row with null labels. Adaptive execution
    broadcasts the airline table only when its measured size is small; the
    ranking side is bounded by k either way.
    """
    labels = airlines.select("airline_id", "carrier", "airline_name", "first_year", "last_year")
    return ranking.join(labels, "airline_id", "left").select(
        *ranking.columns, "carrier", "airline_name", "first_year", "last_year")


def carrier_code_reuse(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Carrier codes flown by more than one airline id, per (code, airline).

    Gives the years the airline's flights carry the code and its number of
    flights under it, with the airline's name and service years from the
    airline table. Flights without an airline id are left out. One partial
    aggregate reduces the flights to (code, airline) pairs; the rest works on
    that small table.
    """
    pairs = (flights.where(F.col("airline_id").isNotNull())
             .groupBy("carrier", "airline_id")
             .agg(F.min("year").alias("first_flight_year"), F.max("year").alias("last_flight_year"),
                  F.count(F.lit(1)).alias("flights")))
    shared = pairs.select("*", F.count(F.lit(1)).over(Window.partitionBy("carrier")).alias("_airlines"))
    labels = airlines.select("airline_id", "airline_name", "first_year", "last_year")
    return (shared.where(F.col("_airlines") > 1).join(labels, "airline_id", "left")
            .select("carrier", "airline_id", "airline_name", "first_year", "last_year",
                    "first_flight_year", "last_flight_year", "flights"))


def route_carrier_ranking(flights: DataFrame, k: int = 10) -> DataFrame:
    """For every directed route, its ``k`` carriers with the lowest mean arrival delay.

    Flights are reduced to one row per route and carrier first. The limit per
    route then runs in each task before rows are dealt out by route, so a busy
    route is never sorted whole. Ties go to the lower carrier code.
    """
    means = (flights.where(F.col("arr_delay").isNotNull())
             .groupBy("origin", F.col("dest").alias("destination"), "carrier")
             .agg(F.avg("arr_delay").alias("mean_delay"), F.count(F.lit(1)).alias("flights")))
    order = Window.partitionBy("origin", "destination").orderBy("mean_delay", "carrier")
    ranked = means.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("origin", "destination", "rank", "carrier", "mean_delay", "flights")


def route_delay_by_month(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route and month of ``flight_date``, truncated."""
    months = flights.select("origin", "dest", "arr_delay", F.year("flight_date").alias("year"),
                            F.month("flight_date").alias("month"))
    return truncated_mean_delay(months, ["origin", "dest", "year", "month"], "arr_delay",
                                ["origin", "destination", "year", "month"])


def airline_monthly_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline and month: flights, cancellations, diversions, mean delay, and that of a year before.

    The month comes from ``flight_date``. Flights without an airline id form one
    group a month. The year before is looked up by its distance in months, so
    missing months don't shift it; the window runs over one row per airline and
    month.
    """
    months = flights.groupBy("airline_id", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("cancelled").alias("cancelled"),
        F.count_if("diverted").alias("diverted"), F.avg("arr_delay").alias("mean_delay"))
    year_before = Window.partitionBy("airline_id").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    months = months.withColumn("previous_mean_delay", F.max("mean_delay").over(year_before))
    return months.join(airlines.select("airline_id", "airline_name"), "airline_id", "left").select(
        "airline_id", "airline_name", "year", "month", "flights", "cancelled", "diverted", "mean_delay",
        "previous_mean_delay")


def knock_on_delays(flights: DataFrame, minutes: int = 60) -> DataFrame:
    """Per airport, the mean departure delay after late and after punctual arrivals.

    A departure's inbound delay is the mean delay of the flights that landed at its
    airport in the ``minutes`` before it, on the same date. Flights that land after
    midnight are left out, and so are departures without such an arrival.

    Departures of one minute share their inbound delay. So flights are first summed
    per airport, date and minute, and a window looks back over at most 1,440 rows a
    day; no departure is ever paired with single arrivals. Both work on flights dealt
    out by airport and date, so a task holds the minutes of its own days only. The
    number of parts is given, or Spark would join small parts into fewer large ones.
    """
    clean = clean_flight_times(flights)
    same_day = F.col("arr_minute") >= F.col("dep_minute")
    parts = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = clean.select("flight_date", F.explode(F.array(
        F.struct(F.col("origin").alias("airport"), F.col("dep_minute").alias("minute"),
                 F.col("dep_delay").alias("departed"), F.lit(None).cast("double").alias("arrived")),
        F.struct(F.col("dest").alias("airport"), F.when(same_day, F.col("arr_minute")).alias("minute"),
                 F.lit(None).cast("double").alias("departed"), F.col("arr_delay").alias("arrived")),
    )).alias("end")).select("flight_date", "end.*")
    by_minute = (ends.where(F.col("minute").isNotNull() & F.coalesce("departed", "arrived").isNotNull())
                 .repartition(parts, "airport", "flight_date").groupBy("airport", "flight_date", "minute")
                 .agg(F.sum("departed").alias("delay_sum"), F.count("departed").alias("departures"),
                      F.sum("arrived").alias("arrived")))
    before = Window.partitionBy("airport", "flight_date").orderBy("minute").rangeBetween(-minutes, -1)
    inbound = (by_minute.withColumn("late", F.sum("arrived").over(before) > 0)
               .where(F.col("late").isNotNull() & (F.col("departures") > 0)))

    def count_and_sum(late: Column) -> tuple[Column, Column]:
        return F.sum(F.when(late, F.col("departures")).otherwise(0)), F.sum(F.when(late, F.col("delay_sum")))

    late_count, late_sum = count_and_sum(F.col("late"))
    punctual_count, punctual_sum = count_and_sum(~F.col("late"))
    return inbound.groupBy("airport").agg(
        late_count.alias("after_late"), (late_sum / F.nullif(late_count, F.lit(0))).alias("late_mean"),
        punctual_count.alias("after_punctual"),
        (punctual_sum / F.nullif(punctual_count, F.lit(0))).alias("punctual_mean"))
