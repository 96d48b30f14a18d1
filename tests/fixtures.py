"""A hand-worked set of raw feed rows that trips every drop rule.

The rows are made up for the tests; spaces around some values are deliberate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans.retail import Bronze

LANDED = dt.datetime(2024, 3, 5, 8, 0)

CUSTOMERS = [
    ("1", "Ana", "Ruiz", "ana@example.com", "Lima", "Peru", "2023-01-10", "Retail"),
    ("1", " Ana ", "Ruiz", " ANA@Example.COM ", "Cusco", "Peru", "2024-03-01", "Premium"),
    ("2", "Luis", "Paz", "luis@example.com", "Quito", "Ecuador", "2023-05-05", " Retail"),
    ("2", "Luis", "Paz", "luis@example.org", "Cuenca", "Ecuador", "2024-05-05", "Premium"),
    ("3", "Eva", "Sol", "eva@mail.example.com", "Cali", "Colombia", "2023-06-01", "Retail"),
    ("4", "Leo", "Mar", "leo@example.com", "Lima", "Peru", "2023-07-01", "retail"),
    (None, "Sin", "Clave", "x@example.com", "Lima", "Peru", "2023-08-01", "Retail"),
    ("5", "Noa", "Rey", "noa@example.com", "Lima", "Peru", None, "Premium"),
]
PRODUCTS = [
    ("10", " Laptop ", "Tech", "Computers", "1000.00", "Acme", "5"),
    ("10", "Laptop", "Tech", "Computers", "1000.00", "Acme", "5"),
    ("11", "Mug", "Home", "Kitchen", "9.995", "Casa", "0"),
    ("12", "Cable", "Tech", "Parts", "0.00", "Acme", "3"),
    ("13", "Lamp", "Home", "Light", "20.00", "Casa", "-1"),
]
ORDERS = [
    ("100", "1", "2024-01-15", "web", "completado", "1020.00"),
    ("101", "2", "2024-02-29", " tienda ", "cancelado", "15.00"),
    ("102", "5", "1999-12-31", "web", "en_proceso", "30.00"),
    ("103", "3", "2024-01-20", "web", "completado", "10.00"),
    ("104", "1", "2024-02-30", "app", "completado", "10.00"),
    ("105", "1", "2024-03-01", "app", "devuelto", "10.00"),
    ("106", "1", "2024-03-02", "app", "completado", "-1.00"),
]
LINES = [
    ("1", "100", "10", "1", "1000", "0"),
    ("2", "100", "11", "2", "10", "1"),
    ("3", "101", "12", "3", "5", "0.1"),
    ("4", "102", "11", "3", "10", "0"),
    ("5", "103", "11", "1", "10", "0"),
    ("6", "104", "11", "1", "10", "0"),
    ("7", "106", "11", "1", "10", "0"),
    ("8", "100", "99", "1", "10", "0"),
    ("9", "100", "11", "0", "10", "0"),
    ("10", "100", "11", "1", "0", "0"),
    ("11", "100", "11", "1", "10", "15"),
    ("12", "100", "11", "1", "10", None),
]


def _table(spark: SparkSession, rows, cols: list[str], feed: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in cols)
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "CAST(NULL AS STRING) AS _rescued_data",
                         f"'landing/{feed}/{feed}_batch_1' AS landing_file",
                         f"TIMESTAMP '{LANDED:%Y-%m-%d %H:%M:%S}' AS landed_at")


def golden_bronze(spark: SparkSession) -> Bronze:
    return Bronze(
        clientes=_table(spark, CUSTOMERS, ["customer_id", "nombre", "apellido", "email",
                                           "ciudad", "pais", "fecha_registro", "segmento"],
                        "clientes"),
        productos=_table(spark, PRODUCTS, ["product_id", "nombre_producto", "categoria",
                                           "subcategoria", "precio_unitario", "proveedor",
                                           "stock_actual"], "productos"),
        pedidos=_table(spark, ORDERS, ["order_id", "customer_id", "fecha_pedido", "canal_venta",
                                       "estado_pedido", "total_pedido"], "pedidos"),
        detalle_pedidos=_table(spark, LINES, ["order_item_id", "order_id", "product_id",
                                              "cantidad", "precio_unitario", "descuento"],
                               "detalle_pedidos"),
    )
