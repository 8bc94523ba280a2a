"""DuckDB SQL stating what the marts and questions return, over a
relation named ``curated`` with the curated columns. Each is a template:
``{curated}`` is replaced by the query that yields curated trades.

Half-cent means use integer cents: for positive two-place values,
``(2 * cents + n) // (2 * n)`` is the mean rounded half away from zero.
"""


def _mean_2dp(col: str) -> str:
    """Exact mean of a positive decimal column rounded to 2 places, half
    up, computed on integer nano-units."""
    nanos = f"CAST(sum({col}) * 1000000000 AS HUGEINT)"
    return (
        f"CAST(CAST((2 * {nanos} + count(*) * 10000000) // (2 * count(*) * 10000000) AS DECIMAL(38, 0)) * 0.01"
        " AS DECIMAL(38, 9))"
    )


def _pct_2dp(part: str, whole: str) -> str:
    """Exact 100 x part / whole of positive decimals rounded to 2 places,
    half up, on integer nano-units; null when whole is 0."""
    p = f"CAST({part} * 1000000000 AS HUGEINT)"
    w = f"CAST(nullif({whole}, 0) * 1000000000 AS HUGEINT)"
    return f"CAST(CAST((2 * {p} * 10000 + {w}) // (2 * {w}) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 9))"


PRODUCT_MART_SQL = f"""
WITH curated AS ({{curated}})
SELECT producto, min(sector) AS sector, count(*) AS n_flujoeventos, CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total,
       {_mean_2dp('precio')} AS precio_prom,
       min(precio) AS precio_min, max(precio) AS precio_max,
       CAST(round(max(precio) - min(precio), 2) AS DECIMAL(38, 9)) AS rango_precio,
       round(stddev_samp(CAST(precio AS DOUBLE)) / avg(CAST(precio AS DOUBLE)), 4) AS coef_variacion
FROM curated GROUP BY producto
"""

PAYMENT_MART_SQL = f"""
WITH curated AS ({{curated}})
SELECT forma_pago, count(*) AS n_flujoeventos, CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total,
       {_mean_2dp('monto')} AS ticket_promedio
FROM curated GROUP BY forma_pago
"""

MINUTE_MART_SQL = f"""
WITH curated AS ({{curated}})
SELECT date_trunc('minute', fecreg) AS minuto, producto, count(*) AS n_flujoeventos,
       CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total,
       {_mean_2dp('precio')} AS precio_prom
FROM curated GROUP BY 1, 2
"""

TOP_REVENUE_SQL = """
WITH curated AS ({curated}), mart AS (""" + PRODUCT_MART_SQL.replace("WITH curated AS ({curated})", "") + """)
SELECT producto, sector, n_flujoeventos, unidades, monto_total, precio_prom FROM mart
ORDER BY monto_total DESC, producto ASC NULLS LAST, sector ASC NULLS LAST, n_flujoeventos, unidades, precio_prom
LIMIT 10
"""

UNCLASSIFIED_SQL = """
WITH curated AS ({curated})
SELECT producto, count(*) AS n_flujoeventos, CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total
FROM curated WHERE sector = 'Sin clasificar' GROUP BY producto
"""

RECONCILIATION_SQL = """
WITH curated AS ({curated})
SELECT r.n AS filas_raw, c.n AS filas_clean, r.n - c.n AS filas_descartadas,
       CAST(round(CAST(r.n - c.n AS DECIMAL(20, 0)) * 100 / nullif(CAST(r.n AS DECIMAL(20, 0)), 0), 2) AS DOUBLE) AS pct_descarte
FROM (SELECT count(*) AS n FROM eventos_bruto) r, (SELECT count(*) AS n FROM curated) c
"""

INCOHERENT_SQL = """
WITH curated AS ({curated})
SELECT id_cliente, id_producto, fecreg, monto, producto, precio, cantidad, monto_calculado,
       CAST(CAST(monto AS DECIMAL(37, 9)) - CAST(monto_calculado AS DECIMAL(37, 9)) AS DECIMAL(38, 9)) AS diferencia
FROM curated WHERE NOT monto_coherente
"""

TOP_VOLATILITY_SQL = """
WITH curated AS ({curated}), mart AS (""" + PRODUCT_MART_SQL.replace("WITH curated AS ({curated})", "") + """)
SELECT producto, sector, precio_min, precio_max, precio_prom, rango_precio, coef_variacion FROM mart
WHERE n_flujoeventos >= 5
ORDER BY rango_precio DESC, producto ASC NULLS LAST, sector ASC NULLS LAST, precio_min, precio_max, precio_prom,
         coef_variacion ASC NULLS LAST
LIMIT 10
"""

PAYMENT_SHARE_SQL = """
WITH curated AS ({curated}), mart AS (""" + PAYMENT_MART_SQL.replace("WITH curated AS ({curated})", "") + """),
tot AS (SELECT sum(monto_total) AS t FROM mart)
SELECT forma_pago, n_flujoeventos, monto_total, """ + _pct_2dp("monto_total", "tot.t") + """ AS pct_monto, ticket_promedio
FROM mart, tot ORDER BY monto_total DESC, forma_pago ASC NULLS LAST
"""

RECENT_PULSE_SQL = """
WITH curated AS ({curated}), mart AS (""" + MINUTE_MART_SQL.replace("WITH curated AS ({curated})", "") + """)
SELECT minuto, CAST(sum(n_flujoeventos) AS BIGINT) AS flujoeventos, CAST(sum(monto_total) AS DECIMAL(38, 9)) AS monto_total
FROM mart WHERE minuto >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 60 MINUTE
GROUP BY minuto ORDER BY minuto
"""

FRESHNESS_SQL = """
WITH curated AS ({curated}), latest AS (SELECT max(fecreg) AS ultimo_registro FROM curated),
elapsed AS (
  SELECT ultimo_registro,
         CAST(trunc((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') - epoch_us(ultimo_registro)) / 60000000.0) AS BIGINT)
           AS minutos_sin_datos
  FROM latest
)
SELECT ultimo_registro, minutos_sin_datos,
       CASE WHEN minutos_sin_datos > 5 THEN 'ALERTA: flujo detenido' ELSE 'OK: flujo activo' END AS estado_flujo
FROM elapsed
"""

LIVE_VIEW_SQL = """
WITH curated AS ({curated})
SELECT id_cliente, cliente, genero, id_producto, producto, precio, cantidad, monto, forma_pago, fecreg,
       fecha, hora, dia_semana, franja_horaria, sector, monto_calculado, date_trunc('minute', fecreg) AS minuto
FROM curated
"""

SECTOR_MART_SQL = """
WITH curated AS ({curated}), agg AS (
  SELECT sector, count(DISTINCT producto) AS productos, count(*) AS n_flujoeventos,
         CAST(sum(cantidad) AS BIGINT) AS unidades, CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total
  FROM curated GROUP BY sector
),
tot AS (SELECT sum(monto_total) AS t FROM agg)
SELECT sector, productos, n_flujoeventos, unidades, monto_total, """ + _pct_2dp("monto_total", "tot.t") + """ AS pct_monto
FROM agg, tot ORDER BY monto_total DESC, sector
"""

CUSTOMER_CONCENTRATION_SQL = """
WITH curated AS ({curated}),
per AS (SELECT id_cliente, count(*) AS n_flujoeventos, CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total FROM curated GROUP BY id_cliente),
top AS (SELECT * FROM per ORDER BY monto_total DESC, id_cliente LIMIT 10),
tot AS (SELECT sum(monto) AS t FROM curated),
run AS (SELECT *, sum(monto_total) OVER (ORDER BY monto_total DESC, id_cliente ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acum
        FROM top)
SELECT CAST(row_number() OVER (ORDER BY monto_total DESC, id_cliente) AS INTEGER) AS puesto, id_cliente, n_flujoeventos, monto_total,
       """ + _pct_2dp("monto_total", "tot.t") + """ AS pct_monto,
       """ + _pct_2dp("acum", "tot.t") + """ AS pct_acumulado
FROM run, tot ORDER BY puesto
"""

HOURLY_PROFILE_SQL = f"""
WITH curated AS ({{curated}})
SELECT CAST(isodow(fecha) AS INTEGER) AS n_dia, dia_semana, hora, count(*) AS n_flujoeventos,
       CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total, {_mean_2dp('monto')} AS ticket_promedio
FROM curated GROUP BY 1, 2, 3 ORDER BY n_dia, hora
"""

PAYMENT_BY_SECTOR_SQL = """
WITH curated AS ({curated}),
agg AS (SELECT sector, forma_pago, count(*) AS n_flujoeventos, CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total
        FROM curated GROUP BY sector, forma_pago),
tot AS (SELECT *, sum(monto_total) OVER (PARTITION BY sector) AS t FROM agg)
SELECT sector, forma_pago, n_flujoeventos, monto_total, """ + _pct_2dp("monto_total", "t") + """ AS pct_sector
FROM tot ORDER BY sector, monto_total DESC, forma_pago
"""

DAILY_CUSTOMER_ACTIVITY_SQL = """
WITH curated AS ({curated}),
daily AS (SELECT fecha, count(DISTINCT id_cliente) AS clientes_activos, count(*) AS n_flujoeventos,
                 CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total FROM curated GROUP BY fecha),
firsts AS (SELECT min(fecha) AS fecha FROM curated GROUP BY id_cliente),
newcomers AS (SELECT fecha, count(*) AS clientes_nuevos FROM firsts GROUP BY fecha)
SELECT d.fecha, d.clientes_activos, CAST(coalesce(n.clientes_nuevos, 0) AS BIGINT) AS clientes_nuevos, d.n_flujoeventos, d.monto_total
FROM daily d LEFT JOIN newcomers n ON d.fecha = n.fecha ORDER BY d.fecha
"""

PRICE_BANDS_SQL = f"""
WITH curated AS ({{curated}}),
ext AS (SELECT producto, min(precio) AS lo, max(precio) AS hi FROM curated GROUP BY producto),
banded AS (
  SELECT c.*, CAST(least(coalesce(
           (CAST((c.precio - e.lo) * 1000000000 AS HUGEINT) * 5) // nullif(CAST((e.hi - e.lo) * 1000000000 AS HUGEINT), 0),
           0), 4) + 1 AS INTEGER) AS banda
  FROM curated c JOIN ext e ON c.producto IS NOT DISTINCT FROM e.producto
)
SELECT producto, banda, count(*) AS n_flujoeventos, CAST(sum(monto) AS DECIMAL(38, 9)) AS monto_total,
       {_mean_2dp('precio')} AS precio_prom
FROM banded GROUP BY producto, banda
"""

BUYER_RETENTION_SQL = """
WITH curated AS ({curated}),
weeks AS (SELECT DISTINCT id_cliente, CAST(date_trunc('week', fecha) AS DATE) AS semana FROM curated),
agg AS (
  SELECT w.semana, count(*) AS clientes,
         CASE WHEN w.semana < (SELECT max(semana) FROM weeks) THEN count(n.id_cliente) END AS vuelven
  FROM weeks w LEFT JOIN weeks n ON n.id_cliente = w.id_cliente AND n.semana = w.semana + INTERVAL 7 DAY
  GROUP BY w.semana
)
SELECT semana, clientes, vuelven,
       """ + _pct_2dp("CAST(vuelven AS DECIMAL(20, 0))", "CAST(clientes AS DECIMAL(20, 0))") + """ AS pct_vuelven
FROM agg ORDER BY semana
"""
