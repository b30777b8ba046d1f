"""Forecast of a flight's arrival delay at take-off, learnt from earlier flights.

The model is a linear regression of the delay gained or made up in the air
(arrival minus departure delay) on both airports, the carrier, the hour, the
weekday and the departure delay. Spark solves it in one pass over the flights.
What reaches the driver grows with the number of airports and carriers, not with
the flights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CODES = ["_origin", "_dest", "_carrier", "_hour", "_weekday"]
#: An effect seen in this many flights is trusted by half; rarer ones are drawn further towards the mean.
PRIOR_FLIGHTS = 100


def _features(flights: DataFrame) -> DataFrame:
    values = [F.col("origin"), F.col("dest"), F.col("carrier"), F.floor(F.col("dep_time") / 100), F.col("day_of_week")]
    # the encoder takes no empty names, so each value gets a sign in front; a null is the sign alone
    return flights.withColumns({name: F.concat(F.lit("="), F.coalesce(value.cast("string"), F.lit("")))
                                for name, value in zip(_CODES, values)})


def train_forecast(flights: DataFrame) -> PipelineModel | None:
    """Learn from all flights with both delays; None if there are none."""
    known = flights.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    gained = F.col("arr_delay") - F.col("dep_delay")
    count, spread = known.agg(F.count(F.lit(1)), F.stddev_pop(gained)).first()
    if not count:
        return None
    numbers, flags = [f"{c}_number" for c in _CODES], [f"{c}_flags" for c in _CODES]
    return Pipeline(stages=[
        StringIndexer(inputCols=_CODES, outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=flags),
        VectorAssembler(inputCols=[*flags, "dep_delay"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_gained", predictionCol="_forecast",
                         # the regression divides its penalty by the label's standard deviation
                         regParam=PRIOR_FLIGHTS * spread / count, standardization=False),
    ]).fit(_features(known).withColumn("_gained", gained))


def forecast_arrival(model: PipelineModel | None, flights: DataFrame) -> DataFrame:
    """Add ``predicted_delay`` to flights with a departure delay; null without a model.

    An airport or carrier that the model has not seen counts as an average one.
    """
    departed = flights.where(F.col("dep_delay").isNotNull())
    if model is None:
        return departed.withColumn("predicted_delay", F.lit(None).cast("double"))
    return model.transform(_features(departed)).select(
        *flights.columns, (F.col("dep_delay") + F.col("_forecast")).alias("predicted_delay"))


def forecast_errors(forecasts: DataFrame, mean_gained: float) -> DataFrame:
    """Root mean square error of the forecasts, next to that of departure delay plus ``mean_gained``."""
    def error(predicted):
        return F.sqrt(F.avg(F.pow(F.col("arr_delay") - predicted, F.lit(2))))

    return forecasts.where(F.col("arr_delay").isNotNull()).agg(
        F.count(F.lit(1)).alias("flights"), error(F.col("predicted_delay")).alias("forecast_error"),
        error(F.col("dep_delay") + F.lit(mean_gained)).alias("simple_rule_error"))
