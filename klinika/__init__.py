"""klinika: a Spark-native data mart for clinic visit registrations.

The package reads raw patient, registration and lookup tables, masks contact
details, enriches each registration with patient attributes, diagnosis and
medicine, and publishes the result with a run log. Around that core it offers
file ingestion, upserts, data-quality checks, reports, synthetic data
generators and streaming variants of the ingestion and enrichment steps.

Layout:
    functions/  Column-level expressions (masks, ids, normalisation, seeded draws)
    operators/  DataFrame-to-DataFrame building blocks (joins, numbering, dedupe, ...)
    sources/    Reading and writing tables, JSON files, table stores
    plans/      End-to-end jobs and reports composed from the operators
    streaming/  Structured Streaming versions of ingestion and enrichment
"""

__all__ = ["schemas"]
