"""The retail model: four raw feeds, their silver tables and the gold star.

Feeds (Spanish column names are fixed by the files): ``clientes``
(customers, CSV), ``productos`` (products, CSV), ``pedidos`` (order headers,
JSON) and ``detalle_pedidos`` (order lines, JSON). A bronze table holds every
field as delivered text plus ``_rescued_data`` (content that fit no column),
``landing_file`` and ``landed_at`` (the file a record came in and when it
landed).

Silver types and cleans the fields and applies the named rules. Gold holds
``dim_cliente`` (latest valid version per customer), ``dim_producto`` (one row
per product, then price and stock rules), ``dim_fecha`` (generated calendar)
and ``fact_ventas`` (order-line grain with checked keys).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.convert import (
    date_key,
    to_day,
    to_decimal,
    to_int,
    to_money,
    trim_spaces,
)
from strata.functions.predicates import (
    in_range,
    matches,
    non_negative,
    not_null,
    one_of,
    positive,
)
from strata.operators.dimensional import calendar, latest_per_key, lookup_key, one_per_key
from strata.operators.history import version_intervals
from strata.operators.quality import DROP, FAIL, Rule, enforce

# Feed name -> bronze table name.
BRONZE_TABLES = {
    "clientes": "clientes_raw",
    "productos": "productos_raw",
    "pedidos": "pedidos_raw",
    "detalle_pedidos": "detalle_pedidos_raw",
}
FEEDS = list(BRONZE_TABLES)
LINEAGE = ["landing_file", "landed_at"]

# Columns each feed is known to deliver (bronze keeps any discovered extras).
FEED_COLUMNS = {
    "clientes": ["customer_id", "nombre", "apellido", "email", "ciudad", "pais",
                 "fecha_registro", "segmento"],
    "productos": ["product_id", "nombre_producto", "categoria", "subcategoria",
                  "precio_unitario", "proveedor", "stock_actual"],
    "pedidos": ["order_id", "customer_id", "fecha_pedido", "canal_venta", "estado_pedido",
                "total_pedido"],
    "detalle_pedidos": ["order_item_id", "order_id", "product_id", "cantidad",
                        "precio_unitario", "descuento"],
}
# Keys of the JSON feeds that are kept as rescued content, not as columns.
RESCUED_KEYS = {"pedidos": ["cupon"], "detalle_pedidos": ["nota"]}
FEED_FORMAT = {"clientes": "csv", "productos": "csv", "pedidos": "json",
               "detalle_pedidos": "json"}

CUSTOMER_COLUMNS = FEED_COLUMNS["clientes"]
PRODUCT_COLUMNS = FEED_COLUMNS["productos"]
ORDER_COLUMNS = FEED_COLUMNS["pedidos"]
LINE_COLUMNS = FEED_COLUMNS["detalle_pedidos"]
FACT_COLUMNS = ["order_item_id", "order_id", "customer_key", "product_key", "fecha_pedido",
                "date_key", "canal_venta", "estado_pedido", "total_pedido", "cantidad",
                "precio_unitario", "descuento"]

# Email rule: local part of ASCII letters, digits or ._%+-, then @, a domain of
# letters only, then .com; the whole text must match.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z]+\.com\z"

SEGMENTS = ["Retail", "Premium"]
ORDER_STATUSES = ["completado", "en_proceso", "cancelado"]

CUSTOMER_RULES = [
    Rule("customer_id_not_null", lambda: not_null("customer_id"), DROP),
    Rule("pattern_email", lambda: matches("email", EMAIL_PATTERN), DROP),
    Rule("category_segmento", lambda: one_of("segmento", SEGMENTS), DROP),
]
PRODUCT_RULES = [
    Rule("product_id_not_null", lambda: not_null("product_id"), FAIL),
]
ORDER_RULES = [
    Rule("order_id_not_null", lambda: not_null("order_id"), FAIL),
    Rule("customer_id_not_null", lambda: not_null("customer_id"), FAIL),
    Rule("valid_estado_pedido", lambda: one_of("estado_pedido", ORDER_STATUSES), DROP),
    Rule("valid_fecha_pedido", lambda: not_null("fecha_pedido"), DROP),
]
LINE_RULES = [
    Rule("order_item_id_not_null", lambda: not_null("order_item_id"), FAIL),
    Rule("order_id_not_null", lambda: not_null("order_id"), FAIL),
    Rule("product_id_not_null", lambda: not_null("product_id"), FAIL),
]
PRODUCT_DIM_RULES = [
    Rule("precio_unitario_positive", lambda: positive("precio_unitario"), DROP),
    Rule("stock_actual_non_negative", lambda: non_negative("stock_actual"), DROP),
]
FACT_RULES = [
    Rule("cantidad_positive", lambda: positive("cantidad"), DROP),
    Rule("precio_unitario_positive", lambda: positive("precio_unitario"), DROP),
    Rule("valid_descuento", lambda: in_range("descuento", 0, 1), DROP),
    Rule("total_pedido_non_negative", lambda: non_negative("total_pedido"), DROP),
    Rule("valid_customer_id", lambda: not_null("customer_key"), DROP),
    Rule("valid_product_id", lambda: not_null("product_key"), DROP),
]
SILVER_TABLES = {"clientes": "clientes", "productos": "productos", "pedidos": "pedidos",
                 "detalle_pedidos": "detalle_pedidos"}
SILVER_RULES = {"clientes": CUSTOMER_RULES, "productos": PRODUCT_RULES,
                "pedidos": ORDER_RULES, "detalle_pedidos": LINE_RULES}
# Feeds whose rescued rows never reach silver (customers keep theirs).
DROPS_RESCUED = {"clientes": False, "productos": True, "pedidos": True,
                 "detalle_pedidos": True}


# ---------------------------------------------------------------- conversion

def typed_customers(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Customer rows typed and trimmed; email lower-cased."""
    return bronze.select(
        to_int("customer_id").alias("customer_id"),
        trim_spaces("nombre").alias("nombre"),
        trim_spaces("apellido").alias("apellido"),
        F.lower(trim_spaces("email")).alias("email"),
        trim_spaces("ciudad").alias("ciudad"),
        trim_spaces("pais").alias("pais"),
        to_day("fecha_registro").alias("fecha_registro"),
        trim_spaces("segmento").alias("segmento"),
        *(keep or []))


def typed_products(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return bronze.select(
        to_int("product_id").alias("product_id"),
        trim_spaces("nombre_producto").alias("nombre_producto"),
        trim_spaces("categoria").alias("categoria"),
        trim_spaces("subcategoria").alias("subcategoria"),
        to_money("precio_unitario").alias("precio_unitario"),
        trim_spaces("proveedor").alias("proveedor"),
        to_int("stock_actual").alias("stock_actual"),
        *(keep or []))


def typed_orders(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return bronze.select(
        to_int("order_id").alias("order_id"),
        to_int("customer_id").alias("customer_id"),
        to_day("fecha_pedido").alias("fecha_pedido"),
        trim_spaces("canal_venta").alias("canal_venta"),
        trim_spaces("estado_pedido").alias("estado_pedido"),
        to_money("total_pedido").alias("total_pedido"),
        *(keep or []))


def typed_lines(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return bronze.select(
        to_int("order_item_id").alias("order_item_id"),
        to_int("order_id").alias("order_id"),
        to_int("product_id").alias("product_id"),
        to_int("cantidad").alias("cantidad"),
        to_money("precio_unitario").alias("precio_unitario"),
        to_decimal("descuento", 5, 2).alias("descuento"),
        *(keep or []))


TYPERS = {"clientes": typed_customers, "productos": typed_products, "pedidos": typed_orders,
          "detalle_pedidos": typed_lines}


def not_rescued(bronze: DataFrame) -> DataFrame:
    """Rows whose content fit the feed's columns."""
    return bronze.where(F.col("_rescued_data").isNull())


def checked_rows(feed: str, bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The converted rows a feed's silver rules look at (rescued rows of
    products, orders and lines are removed first)."""
    src = not_rescued(bronze) if DROPS_RESCUED[feed] else bronze
    return TYPERS[feed](src, keep)


def silver(feed: str, bronze: DataFrame, keep: list[str] | None = None,
           observation: Observation | None = None, strict: bool = True,
           rules: list[Rule] | None = None) -> DataFrame:
    """Silver rows of a feed from its bronze rows (batch or streaming), by its
    own ``rules`` unless others are given.

    ``keep`` carries extra bronze columns (such as lineage) through. With
    ``strict=False`` fail rules only set their rows aside instead of failing
    the update; monitoring uses this to count downstream rule violations
    even when an update would stop."""
    rules = SILVER_RULES[feed] if rules is None else rules
    if not strict:
        rules = [Rule(r.name, r.check, DROP) for r in rules]
    return enforce(checked_rows(feed, bronze, keep), rules,
                   table=SILVER_TABLES[feed], observation=observation)


# ---------------------------------------------------------------------- gold

def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Latest valid version of each customer: latest fecha_registro (NULL
    lowest), ties to the greatest nombre, apellido, email, ciudad, pais,
    segmento. No history is kept."""
    return latest_per_key(silver_customers.select(*CUSTOMER_COLUMNS), ["customer_id"],
                          ["fecha_registro"])


def customer_history(silver_customers: DataFrame) -> DataFrame:
    """Every valid version of each customer with the dates between which it held
    (``valid_to`` exclusive). The rows with ``is_current`` are ``dim_cliente``."""
    return version_intervals(silver_customers.select(*CUSTOMER_COLUMNS), "customer_id",
                             "fecha_registro")


def dim_product(silver_products: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per product (the greatest copy), then drop the product when the
    kept copy's price is not above 0 or its stock is negative; a bad kept
    copy removes the product even if another copy was good."""
    kept = one_per_key(silver_products.select(*PRODUCT_COLUMNS), ["product_id"])
    return enforce(kept, PRODUCT_DIM_RULES, table="dim_producto", observation=observation)


def dim_calendar(spark: SparkSession) -> DataFrame:
    """Calendar from 2000-01-01 to the later of 2050-12-31 and today."""
    return calendar(spark)


def fact_candidates(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                    products: DataFrame, line_keep: list[str] | None = None,
                    order_keep: list[str] | None = None,
                    keep_missing_keys: bool = True) -> DataFrame:
    """Order lines paired with their order headers, with checked keys, before
    the fact rules.

    The customer check runs on order headers and the product check on lines,
    before the line-to-order join, so the big joined rows are shuffled only
    once (by order_id). Keys are checked against silver, not the dimensions.
    An order present twice pairs with each of its lines twice. Without
    ``keep_missing_keys`` rows whose customer or product is unknown are
    removed by semi joins instead of being kept with a NULL key.
    """
    line_keep = line_keep or []
    order_keep = order_keep or []
    o = lookup_key(orders.select(*ORDER_COLUMNS, *order_keep),
                   customers.select("customer_id"), "customer_id", "customer_key",
                   keep_missing_keys)
    ln = lookup_key(lines.select(*LINE_COLUMNS, *line_keep),
                    products.select("product_id"), "product_id", "product_key",
                    keep_missing_keys)
    j = ln.join(o, "order_id")
    return j.select(
        "order_item_id", "order_id", "customer_key", "product_key", "fecha_pedido",
        date_key("fecha_pedido").alias("date_key"), "canal_venta", "estado_pedido",
        "total_pedido", "cantidad", "precio_unitario", "descuento",
        *line_keep, *order_keep)


def fact_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
               observation: Observation | None = None, line_keep: list[str] | None = None,
               order_keep: list[str] | None = None) -> DataFrame:
    """The sales fact at order-line grain (``fact_ventas``).

    Keeps rows with cantidad > 0, precio_unitario > 0, descuento in [0, 1],
    total_pedido >= 0 and both keys found. With ``observation`` the rows
    dropped per rule are counted; that needs the rows with a missing key, so
    keys are looked up with left joins and the rules stay above the joins.
    Without it, keys are checked with semi joins and Catalyst pushes the
    value rules below the joins, which is the cheaper plan for reports."""
    counting = observation is not None
    cand = fact_candidates(lines, orders, customers, products, line_keep, order_keep,
                           keep_missing_keys=counting)
    return enforce(cand, FACT_RULES, table="fact_ventas", observation=observation)


# ------------------------------------------------------------ table bundles

@dataclass
class Bronze:
    """The four bronze tables (raw rows with lineage)."""

    clientes: DataFrame
    productos: DataFrame
    pedidos: DataFrame
    detalle_pedidos: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, suffix: str = ".parquet") -> "Bronze":
        """Read ``<folder>/<bronze table><suffix>`` for each feed."""
        return cls(**{f: spark.read.parquet(f"{folder}/{t}{suffix}")
                      for f, t in BRONZE_TABLES.items()})

    def feed(self, name: str) -> DataFrame:
        return getattr(self, name)


@dataclass
class Silver:
    """The four silver tables."""

    clientes: DataFrame
    productos: DataFrame
    pedidos: DataFrame
    detalle_pedidos: DataFrame

    @classmethod
    def from_bronze(cls, bronze: Bronze, keep: list[str] | None = None,
                    strict: bool = True, rules: dict[str, list[Rule]] | None = None) -> "Silver":
        return cls(**{f: silver(f, bronze.feed(f), keep, strict=strict, rules=(rules or {}).get(f))
                      for f in FEEDS})

    def feed(self, name: str) -> DataFrame:
        return getattr(self, name)


@dataclass
class Gold:
    """The star schema: three dimensions around the sales fact."""

    dim_cliente: DataFrame
    dim_producto: DataFrame
    dim_fecha: DataFrame
    fact_ventas: DataFrame

    @classmethod
    def from_silver(cls, spark: SparkSession, s: Silver,
                    observations: dict[str, Observation] | None = None) -> "Gold":
        obs = observations or {}
        return cls(
            dim_cliente=dim_customer(s.clientes),
            dim_producto=dim_product(s.productos, obs.get("dim_producto")),
            dim_fecha=dim_calendar(spark),
            fact_ventas=fact_sales(s.detalle_pedidos, s.pedidos, s.clientes, s.productos,
                                   obs.get("fact_ventas")),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_cliente": self.dim_cliente, "dim_producto": self.dim_producto,
                "dim_fecha": self.dim_fecha, "fact_ventas": self.fact_ventas}


def gold_from_folder(spark: SparkSession, folder: str) -> Gold:
    """Gold computed straight from the bronze tables in ``folder``."""
    return Gold.from_silver(spark, Silver.from_bronze(Bronze.read(spark, folder)))
