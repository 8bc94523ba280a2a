-- Curated trades of the typed raw table `eventos_bruto`, in DuckDB SQL:
-- normalise, keep valid rows, keep the first row per business key by the
-- other columns (ascending, nulls last), then enrich. Load time is fixed to
-- the end of the feed's span. Calendar fields are taken in UTC.
WITH base AS (
  SELECT
    CASE WHEN regexp_full_match(id_cliente, '[+-]?[0-9]+') THEN TRY_CAST(id_cliente AS BIGINT) END AS id_cliente,
    array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(cliente, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')), '[\pL\pN'']+|[^\pL\pN'']'), lambda t: upper(substr(t, 1, 1)) || substr(t, 2)), '') AS cliente,
    upper(regexp_replace(genero, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) AS genero,
    CASE WHEN regexp_full_match(id_producto, '[+-]?[0-9]+') THEN TRY_CAST(id_producto AS BIGINT) END AS id_producto,
    array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(producto, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')), '[\pL\pN'']+|[^\pL\pN'']'), lambda t: upper(substr(t, 1, 1)) || substr(t, 2)), '') AS producto,
    CASE WHEN isfinite(precio) THEN TRY_CAST(precio AS DECIMAL(38, 9)) END AS precio,
    cantidad,
    CASE WHEN isfinite(monto) THEN TRY_CAST(monto AS DECIMAL(38, 9)) END AS monto,
    CASE upper(regexp_replace(forma_pago, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'))
      WHEN 'CREDITO' THEN 'Credito' WHEN 'CRÉDITO' THEN 'Credito'
      WHEN 'DEBITO' THEN 'Debito' WHEN 'DÉBITO' THEN 'Debito'
      WHEN 'EFECTIVO' THEN 'Efectivo'
      ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(forma_pago, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')), '[\pL\pN'']+|[^\pL\pN'']'), lambda t: upper(substr(t, 1, 1)) || substr(t, 2)), '')
    END AS forma_pago,
    CAST(fecreg AS TIMESTAMPTZ) AS fecreg
  FROM eventos_bruto
),
valid AS (
  SELECT * FROM base
  WHERE id_cliente IS NOT NULL AND id_producto IS NOT NULL AND fecreg IS NOT NULL
    AND precio > 0 AND cantidad > 0 AND monto > 0 AND genero IN ('H', 'M')
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id_cliente, id_producto, fecreg, monto
    ORDER BY cliente ASC NULLS LAST, genero ASC NULLS LAST, producto ASC NULLS LAST,
             precio ASC NULLS LAST, cantidad ASC NULLS LAST, forma_pago ASC NULLS LAST) AS rn
  FROM valid
),
dim AS (
  SELECT * FROM (VALUES ('Nvidia', 'Semiconductores'), ('Apple', 'Hardware'), ('Cisco', 'Redes / Hardware'),
    ('Microsoft', 'Software / Cloud'), ('Alphabet', 'Software / Cloud'), ('Meta', 'Software / Cloud'),
    ('Salesforce', 'Software / Cloud'), ('Amazon', 'Servicios / Retail'), ('Disney', 'Servicios / Media')) AS d(producto, sector)
),
enriched AS (
  SELECT r.*, CAST(round(CAST(r.precio AS DECIMAL(24, 9)) * CAST(r.cantidad AS DECIMAL(13, 0)), 2) AS DECIMAL(38, 9)) AS monto_calculado,
         coalesce(d.sector, 'Sin clasificar') AS sector
  FROM ranked r LEFT JOIN dim d ON upper(r.producto) = upper(d.producto)
  WHERE r.rn = 1
)
SELECT
  id_cliente, cliente, genero, id_producto, producto, precio, cantidad, monto, forma_pago, fecreg,
  CAST(timezone('UTC', fecreg) AS DATE) AS fecha,
  CAST(hour(timezone('UTC', fecreg)) AS BIGINT) AS hora,
  dayname(timezone('UTC', fecreg)) AS dia_semana,
  CASE WHEN hour(timezone('UTC', fecreg)) BETWEEN 0 AND 5 THEN 'Madrugada'
       WHEN hour(timezone('UTC', fecreg)) BETWEEN 6 AND 11 THEN 'Manana'
       WHEN hour(timezone('UTC', fecreg)) BETWEEN 12 AND 17 THEN 'Tarde'
       ELSE 'Noche' END AS franja_horaria,
  sector,
  monto_calculado,
  abs(CAST(monto AS DECIMAL(37, 9)) - CAST(monto_calculado AS DECIMAL(37, 9))) <= 0.5 AS monto_coherente,
  'REALTIME' AS origen,
  TIMESTAMPTZ '2026-03-02 00:00:00+00' AS cargado_en
FROM enriched
