"""The load works on the tables of a layer at the same time."""

from __future__ import annotations

import json
import threading

import pytest
from strata.session import side_by_side

# One record of each feed, made up for the tests.
RECORDS = {
    "clientes": {"customer_id": "1", "nombre": "Ana", "apellido": "Paz", "email": "ana@example.com", "ciudad": "Lima",
                 "pais": "Peru", "fecha_registro": "2024-01-01", "segmento": "Premium"},
    "productos": {"product_id": "7", "nombre_producto": "Mesa", "categoria": "Hogar", "subcategoria": "Muebles",
                  "precio_unitario": "10.00", "stock_actual": "3", "proveedor": "P"},
    "pedidos": {"order_id": "5", "customer_id": "1", "fecha_pedido": "2024-02-01", "canal_venta": "web",
                "estado_pedido": "completado", "total_pedido": "10.00"},
    "detalle_pedidos": {"order_item_id": "9", "order_id": "5", "product_id": "7", "cantidad": "1",
                        "precio_unitario": "10.00", "descuento": "0.00"},
}


def deliver(root, feed, name, **changes):
    record = {k: v for k, v in (RECORDS[feed] | changes).items() if v is not None}
    folder = root / "landing" / feed
    folder.mkdir(parents=True, exist_ok=True)
    if feed in ("clientes", "productos"):
        (folder / f"{name}.csv").write_text(",".join(RECORDS[feed]) + "\n" + ",".join(
            record.get(k, "") for k in RECORDS[feed]) + "\n")
    else:
        (folder / f"{name}.json").write_text(json.dumps([record]))


def test_all_end_before_an_error_is_raised(spark):
    ended = []

    def step(n):
        if n == 1:
            raise ValueError("first")
        ended.append(n)
        return n * 2
    with pytest.raises(ValueError, match="first"):
        side_by_side(step, [1, 2, 3])
    assert sorted(ended) == [2, 3]
    assert side_by_side(step, [4, 3, 2]) == [8, 6, 4] and side_by_side(step, []) == []
