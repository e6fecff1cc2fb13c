"""shelfline: a Spark-native engine for book-shop catalogue data.

It extracts listings from stored shop pages, turns messy price, rating and
availability text into typed columns, imputes or rejects bad values with an
audit, converts currency, normalises the result into a category dimension and
a book fact table, and answers catalogue queries over those tables through both
Spark SQL and the DataFrame API.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
