"""Column names, labels and thresholds that give the tables their meaning.

They are the defaults of every operator; callers may pass other values.
"""

from __future__ import annotations

# The ten fields of a trade record, in declared order. Webhook validation
# reports missing keys in this order, and the raw tables use it as their
# column order.
TRADE_FIELDS = (
    "id_cliente", "cliente", "genero", "id_producto", "producto",
    "precio", "cantidad", "monto", "forma_pago", "fecreg",
)

# Business key of a trade: two trades with these equal values are the same.
BUSINESS_KEY = ("id_cliente", "id_producto", "fecreg", "monto")

# Non-key cleaned columns, in table order; they decide which copy of a
# business key survives deduplication.
SURVIVOR_ORDER = ("cliente", "genero", "producto", "precio", "cantidad", "forma_pago")

# Product-to-sector dimension rows (product name, sector).
PRODUCT_SECTORS = (
    ("Nvidia", "Semiconductores"),
    ("Apple", "Hardware"),
    ("Cisco", "Redes / Hardware"),
    ("Microsoft", "Software / Cloud"),
    ("Alphabet", "Software / Cloud"),
    ("Meta", "Software / Cloud"),
    ("Salesforce", "Software / Cloud"),
    ("Amazon", "Servicios / Retail"),
    ("Disney", "Servicios / Media"),
)
UNCLASSIFIED_SECTOR = "Sin clasificar"

# Payment labels: upper-cased, trimmed spellings and their canonical label.
# Any other spelling is title-cased instead.
PAYMENT_LABELS = (
    ("CREDITO", "Credito"),
    ("CRÉDITO", "Credito"),
    ("DEBITO", "Debito"),
    ("DÉBITO", "Debito"),
    ("EFECTIVO", "Efectivo"),
)

VALID_GENDERS = ("H", "M")

# Parts of the day by UTC hour: (first hour, last hour, label); later hours
# fall to DAY_PART_OTHER.
DAY_PARTS = (
    (0, 5, "Madrugada"),
    (6, 11, "Manana"),
    (12, 17, "Tarde"),
)
DAY_PART_OTHER = "Noche"

# Declared amount may differ from price x quantity by this much and still be
# coherent (inclusive).
AMOUNT_TOLERANCE = "0.5"

ORIGIN_REALTIME = "REALTIME"

# Freshness monitor.
FRESHNESS_MINUTES = 5
FEED_STOPPED = "ALERTA: flujo detenido"
FEED_ACTIVE = "OK: flujo activo"

# Recent pulse look-back.
PULSE_MINUTES = 60

# Business questions.
TOP_K = 10
MIN_TRADES_FOR_VOLATILITY = 5
LATEST_ROWS_K = 5

# Webhook.
DEFAULT_SOURCE_LABEL = "subastas.example.net"
REASON_NOT_OBJECT = "el registro no es un objeto JSON"
REASON_MISSING_PREFIX = "faltan campos: "
REASON_NOT_NUMERIC = "precio/cantidad/monto no son numericos"
REASON_NOT_POSITIVE = "precio/cantidad/monto deben ser mayores a 0"
NUMERIC_FIELDS = ("precio", "cantidad", "monto")
STATUS_OK = 200
STATUS_BAD_BODY = 400

# Audit log of refreshes.
AUDIT_PROCESS = "etl_limpia"
AUDIT_OK = "OK"
AUDIT_NO_DATA = "SIN_DATOS"
AUDIT_ERROR = "ERROR"
AUDIT_MSG_OK = "Refresco de capa limpia completado."
AUDIT_MSG_NO_DATA = "No hay registros en EventosBruto; se omite el refresco."

# Decimal type of money columns.
MONEY = "decimal(38,9)"
