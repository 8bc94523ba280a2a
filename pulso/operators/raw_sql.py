"""DuckDB SQL stating what the raw-table and message controls return."""

DUPLICATE_AUDIT_SQL = """
SELECT id_cliente, id_producto, fecreg, monto, count(*) AS repeticiones
FROM eventos_bruto GROUP BY id_cliente, id_producto, fecreg, monto HAVING count(*) > 1
"""

LATEST_ROWS_SQL = """
SELECT id_cliente, producto, precio, monto, fecreg FROM eventos_bruto
ORDER BY fecreg DESC NULLS LAST, id_cliente ASC NULLS LAST, producto ASC NULLS LAST, precio ASC NULLS LAST, monto ASC NULLS LAST
LIMIT 5
"""

REDELIVERY_AUDIT_SQL = """
SELECT huella, count(*) AS entregas, min(ts_ingesta) AS primera, max(ts_ingesta) AS ultima
FROM mensajes GROUP BY huella HAVING count(*) > 1
"""

DEDUP_REDELIVERIES_SQL = """
SELECT payload, huella, ts_ingesta, fuente FROM (
  SELECT *, row_number() OVER (PARTITION BY huella ORDER BY ts_ingesta, payload, fuente) AS rn FROM mensajes
) WHERE rn = 1
"""
