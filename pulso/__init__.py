"""pulso: real-time auction-trade analytics on Apache Spark.

Webhook bodies are validated and fingerprinted into broker messages, landed
into a raw trade table, cleaned into a curated table and an always-current
live view, and aggregated into product, payment and per-minute marts that
answer the business questions and feed data-quality controls.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
