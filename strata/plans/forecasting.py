"""Models over the retail data: order cancellation scoring and category
demand forecasting.

Both run as distributed Spark jobs: features are built with DataFrame
expressions, the cancellation model is a Spark ML pipeline (logistic
regression over one-hot channel and segment plus numeric features), and the
demand forecast is a per-category least-squares trend computed with SQL
regression aggregates on monthly totals.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.reports import CALENDAR_MONTH, SUM_QTY, sales_model
from strata.plans.retail import Bronze, dim_customer, gold_from_folder, silver
from strata.session import new_workspace

CATEGORICAL = ["canal_venta", "segmento"]
NUMERIC = ["log_total", "lag_days", "order_month", "order_weekday"]


def cancellation_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per silver order with its label and model inputs.

    ``orders`` carries ``landed_at``; ``customers`` is the customer dimension
    (segment NULL when the customer is absent)."""
    seg = customers.select("customer_id", "segmento")
    rows = orders.join(seg, "customer_id", "left")
    total = F.coalesce(F.col("total_pedido").cast("double"), F.lit(0.0))
    return rows.select(
        "order_id",
        (F.col("estado_pedido") == "cancelado").cast("double").alias("label"),
        F.coalesce(F.col("canal_venta"), F.lit("(none)")).alias("canal_venta"),
        F.coalesce(F.col("segmento"), F.lit("(none)")).alias("segmento"),
        (F.signum(total) * F.log1p(F.abs(total))).alias("log_total"),
        F.coalesce(F.datediff(F.to_date("landed_at"), F.col("fecha_pedido")),
                   F.lit(0)).cast("double").alias("lag_days"),
        F.month("fecha_pedido").cast("double").alias("order_month"),
        F.dayofweek("fecha_pedido").cast("double").alias("order_weekday"),
    )


def cancellation_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                        handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=0.001)
    return Pipeline(stages=[idx, enc, vec, lr])


def order_cancellation_model(spark: SparkSession, folder: str,
                             model_path: str | None = None) -> DataFrame:
    """Train on orders whose id is not divisible by 5, store the fitted model
    and score the held-out orders (score = probability of cancellation).

    The model is saved to ``model_path`` (which must not exist yet) or to a
    fresh folder below the storage root."""
    b = Bronze.read(spark, folder)
    orders = silver("pedidos", b.pedidos, ["landed_at"])
    feats = cancellation_features(orders, dim_customer(silver("clientes", b.clientes)))
    held = (F.col("order_id") % 5) == 0
    model = cancellation_pipeline().fit(feats.where(~held))
    path = model_path or f"{new_workspace(spark, 'cancellation_model')}/model"
    model.write().save(path)
    # Score with the stored model, as a separate scoring job would.
    scored = PipelineModel.load(path).transform(feats.where(held))
    return scored.select("order_id",
                         vector_to_array("probability")[1].cast("double").alias("score"))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's units sold per product category.

    Monthly units per category come from the sales dataset (calendar month
    of the order date, so dates outside the calendar are left out; category
    from the product dimension, removed products under NULL). For each category
    a least-squares line through all its months is extended one month past the
    latest month in the data; negative forecasts are floored at 0. Columns: categoria,
    forecast_month, forecast_units, last_month_units, trend_per_month,
    months_used.
    """
    m = sales_model(gold_from_folder(spark, folder))
    monthly = m.summarize([CALENDAR_MONTH, "categoria"], [SUM_QTY]).where(
        F.col("mes").isNotNull())
    idx = (F.year("mes") * 12 + F.month("mes")).alias("t")
    monthly = monthly.select("categoria", "mes", idx, F.col("SUM_QTY").alias("units"))
    last = monthly.agg(F.max("t").alias("t_last"))
    recent = monthly.join(F.broadcast(last))
    w = Window.partitionBy("categoria").orderBy(F.col("t").desc())
    recent = recent.withColumn("_rn", F.row_number().over(w))
    fit = recent.groupBy("categoria", "t_last").agg(
        F.regr_slope("units", "t").alias("slope"),
        F.regr_intercept("units", "t").alias("intercept"),
        F.avg("units").alias("mean_units"),
        F.max(F.when(F.col("_rn") == 1, F.col("units"))).alias("last_month_units"),
        F.count(F.lit(1)).alias("months_used"))
    nxt = F.col("t_last") + 1
    pred = F.coalesce(F.col("intercept") + F.col("slope") * nxt, F.col("mean_units"))
    return fit.select(
        "categoria",
        F.make_date(F.floor((nxt - 1) / 12).cast("int"), (nxt - 1) % 12 + 1, F.lit(1)).alias("forecast_month"),
        F.greatest(pred, F.lit(0.0)).cast("double").alias("forecast_units"),
        F.col("last_month_units").cast("bigint"),
        F.coalesce(F.col("slope"), F.lit(0.0)).cast("double").alias("trend_per_month"),
        "months_used")
