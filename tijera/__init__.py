"""tijera: analytics for appointment-based businesses with many locations, on Spark.

Operational tables (customers, staff, salons, services, products, appointments and
their line items) are read with declared schemas, validated, loaded incrementally into a
star schema in batch or as a stream, and reported on with DataFrame plans.
"""
