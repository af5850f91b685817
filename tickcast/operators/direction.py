"""One shared forecaster of the next tick's price, trained on all symbols together.

Prices are rounded and bounce between bids and offers, so a rise is more often followed by a fall
than by another rise. A logistic regression on the directions of a tick's last moves learns how
often. The forecast goes from the last price in the likelier direction, by the symbol's smallest
recent move times the lead of that direction. Trades come in bursts of small moves with jumps between
them, so a larger step would overshoot most of the moves that it gets right. The forecast is thus
mainly one of direction. Training sums over all ticks in Spark, and scoring is one pass, where the
per-tick models fit every window.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.operators.ordering import DEFAULT_CHUNK_ROWS, chunk_by_ordinal

MOVES = 1  # last moves whose directions the model sees; more of them did not help on later ticks
WINDOW_SIZE = 100


def with_recent_moves(numbered: DataFrame, moves: int = MOVES, size: int = WINDOW_SIZE,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``move_1``, ... (1 up, -1 down, 0 neither), ``least_move``, ``next_price`` and ``next_timestamp``.

    ``least_move`` is the smallest log-price move other than 0 among the last ``size`` prices; 0
    without any. Next values are null on a symbol's last tick.
    """
    chunked = chunk_by_ordinal(numbered, halo=size + moves, chunk_rows=max(chunk_rows, size + moves + 1), ahead=1)
    in_order = Window.partitionBy("symbol", "_chunk").orderBy("k")
    move = F.log("price") - F.log(F.lag("price").over(in_order))
    known = chunked.withColumns({"_move": move, "next_price": F.lead("price").over(in_order),
                                 "next_timestamp": F.lead("timestamp").over(in_order)})
    least = F.min(F.when(F.col("_move") != 0, F.abs("_move"))).over(in_order.rowsBetween(2 - size, 0))
    directions = {f"move_{i + 1}": F.coalesce(F.signum(F.lag("_move", i).over(in_order)), F.lit(0.0)) for i in range(moves)}
    return (known.withColumns({**directions, "least_move": F.coalesce(least, F.lit(0.0))})
            .where(~F.col("_halo")).drop("_chunk", "_halo", "_move"))


def train_direction_model(ticks: DataFrame, moves: int = MOVES) -> PipelineModel:
    """Fit the model to ticks from ``with_recent_moves``. Ticks without a next price, or with an equal one, teach nothing."""
    known = ticks.where("next_price <> price").withColumn("rises", (F.col("next_price") > F.col("price")).cast("double"))
    if known.isEmpty():
        raise ValueError("no tick is followed by another price, so there is nothing to learn from")
    features = VectorAssembler(inputCols=[f"move_{i + 1}" for i in range(moves)], outputCol="moves")
    chance = LogisticRegression(featuresCol="moves", labelCol="rises", probabilityCol="chance", fitIntercept=False)
    return Pipeline(stages=[features, chance]).fit(known)


def forecast_direction(ticks: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``forecast``, the next tick's price, to ticks from ``with_recent_moves``."""
    lead = 2 * vector_to_array("chance")[1] - 1
    return (model.transform(ticks).withColumn("forecast", F.col("price") * F.exp(F.col("least_move") * lead))
            .drop("moves", "chance", "rawPrediction", "prediction"))
